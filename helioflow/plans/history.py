"""Jobs over the order of things: outages, versions, flaring periods, and what came just before.

All of them compare a row with its predecessors in a table of any size; see
:mod:`helioflow.operators.ordered` for how that is spread over tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.operators import admission, records
from helioflow.operators.ordered import latest_before, with_earlier, with_run
from helioflow.plans.analytics import current_flares, current_notifications
from helioflow.schemas import FLARES
from helioflow.session import work_dir
from helioflow.sources.tables import Tables


def _whole_seconds(start: Column, end: Column) -> Column:
    """From ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def latest_flares(notifications: DataFrame, flares: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each notification with the flare that had most recently begun when it was issued.

    Of flares that begin together the one with the smallest id counts. Notifications
    without an issue time are left out; those before the first flare stay, with NULLs.
    """
    issued = notifications.filter(F.col("message_issue_time").isNotNull()).select("message_id", "message_issue_time")
    facts = flares.select(F.col("begin_time").alias("message_issue_time"), F.struct("flr_id", "class_type").alias("fact"))
    found = latest_before(issued, facts, "message_issue_time", ranges)
    return found.select(
        "message_id",
        "message_issue_time",
        "fact.flr_id",
        F.col("fact_at").alias("begin_time"),
        "fact.class_type",
        _whole_seconds(F.col("fact_at"), F.col("message_issue_time")).alias("lag_seconds"),
    )


def outages(polls: DataFrame, ranges: int | None = None) -> DataFrame:
    """Runs of failed requests of each feed, and the valid responses just before and after.

    A run is known by the valid response before it, which also leads the next valid
    response to the run that it ends.
    """
    valid = F.col(admission.ELEMENTS).isNotNull()
    told = admission.parse_polls(polls).select("feed", "poll_id", "fetched_at", valid.alias("valid"))
    ok = F.when(F.col("valid"), F.struct("feed", "poll_id", "fetched_at"))
    told = with_earlier(told, ["feed", "poll_id"], ranges, ok=("max", ok))
    told = told.withColumn("ok", F.when(F.col("ok.feed") == F.col("feed"), F.struct("ok.poll_id", "ok.fetched_at")))
    failed = F.when(~F.col("valid"), F.col("poll_id"))
    runs = told.groupBy("feed", "ok").agg(
        F.min(failed).alias("first_poll_id"),
        F.max(failed).alias("last_poll_id"),
        F.count(failed).alias("failed_polls"),
        F.max(F.when(F.col("valid"), F.col("fetched_at"))).alias("next_ok_at"),
    )
    spans = ["first_poll_id", "last_poll_id", "failed_polls", F.col("ok.fetched_at").alias("last_ok_at"), "next_ok_at"]
    return runs.filter("failed_polls > 0").select("feed", *spans)


def revisions(store: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every stored version of each flare, numbered, with the columns that changed.

    Rows that repeat an id and offset are copies and count once. ``changed`` is NULL for a
    flare's first version and empty where a later write repeats the values before it.
    """
    compared = [c for c in FLARES.column_names if c != FLARES.key_column]
    order = [FLARES.key_column, "source_offset"]
    rows = store.dropDuplicates(order)
    rows = with_earlier(rows, order, ranges, last=("max", F.struct(*order, *compared)), place=("sum", F.lit(1)))
    place = F.coalesce("place", F.lit(0))
    later = F.coalesce(F.col("last.flr_id") == F.col("flr_id"), F.lit(False))
    first = rows.filter(~later).select("flr_id", place.alias("first_place"))
    changes = F.array_compact(F.array(*[F.when(~F.col(f"last.{c}").eqNullSafe(F.col(c)), F.lit(c)) for c in compared]))
    return rows.join(first, "flr_id").select(
        *FLARES.store_names,
        (place - F.col("first_place") + 1).cast("int").alias("version"),
        F.when(later, changes).alias("changed"),
    )


def periods(flares: DataFrame, ranges: int | None = None) -> DataFrame:
    """Uninterrupted spans with at least one flare in progress, ends included.

    Begins and ends are passed in order of time, begins first, counting flares in progress.
    A begin with none before it opens a period, and the moment before it closed the last.
    """
    timed = flares.filter(F.col("end_time") >= F.col("begin_time")).select("flr_id", "begin_time", "end_time", "class_type_encoded")
    moments = timed.select(
        "flr_id",
        "class_type_encoded",
        F.inline(F.array(
            F.struct(F.col("begin_time").alias("at"), F.lit(0).alias("ends")),
            F.struct(F.col("end_time").alias("at"), F.lit(1).alias("ends")),
        )),
    )
    order = ["at", "ends", "flr_id"]
    change = 1 - 2 * F.col("ends")
    moments = with_earlier(moments, order, ranges, running=("sum", change), last_at=("max", F.col("at")))
    running = F.coalesce("running", F.lit(0))
    opened = F.when(running == 0, F.struct("at", "last_at"))
    moments = moments.select(*order, "class_type_encoded", (running + change).alias("running"), opened.alias("opened"))
    moments = with_earlier(moments, order, ranges, period=("max", F.col("opened"))).withColumn("period", F.coalesce("opened", "period"))
    score = F.col("class_type_encoded")
    # The smallest is the strongest; NULL comes last, and not-a-number first as in sorting.
    strength = F.struct(score.isNull(), ~F.isnan(score), -score, "flr_id")
    found = moments.groupBy("period").agg(
        F.max("at").alias("period_end"),
        F.sum("ends").alias("flares"),
        F.max("running").alias("max_at_once"),
        F.min(strength).getField("flr_id").alias("strongest_flr_id"),
    )
    quiet = _whole_seconds(F.col("period.last_at"), F.col("period.at")).alias("quiet_seconds")
    return found.select(F.col("period.at").alias("period_start"), "period_end", "flares", "max_at_once", "strongest_flr_id", quiet)


# ---------------------------------------------------------------------------
# Flare history: what the feed reported, and when it held

_SPAN = ["first_poll_id", "polls", "valid_from"]


def reported_versions(polls: DataFrame) -> DataFrame:
    """Each flare as each valid response reports it: table columns and a span of one poll.

    Of several copies in a response the one at the highest position counts.
    """
    elements = admission.flare_elements(polls).filter(F.col("id").isNotNull())
    last = elements.groupBy("id", "poll_id").agg(F.max(F.struct("pos", "value", "fetched_at")).alias("last"))
    found = last.select(F.col("poll_id").alias("first_poll_id"), F.lit(1).cast("bigint").alias("polls"), F.col("last.fetched_at").alias("valid_from"), "last.value")
    return records.to_rows(records.parse_stored(found, FLARES), FLARES, *_SPAN)


def history(spans: DataFrame, ranges: int | None = None) -> DataFrame:
    """Joins neighbouring spans of equal versions of each flare, and dates their ends.

    Spans may be single polls or rows of an earlier history, so a history goes on with
    ``history(old.unionByName(reported_versions(new_polls), allowMissingColumns=True))``
    when the new polls come after the old ones.
    """
    columns = FLARES.column_names
    spans = spans.select(*columns, *_SPAN)
    runs = with_run(spans, ["flr_id"], "first_poll_id", F.struct(*columns), ranges)
    # The first span of a run also tells the run before it when that one ended.
    ended = runs.filter(F.col("previous_run").isNotNull()).select("flr_id", F.col("previous_run").alias("run"), F.col("valid_from").alias("valid_to"))
    first = F.struct("first_poll_id", "valid_from", *[c for c in columns if c != "flr_id"])
    joined = runs.groupBy("flr_id", "run").agg(F.min(first).alias("first"), F.sum("polls").alias("polls"))
    rest = [F.col(f"first.{c}") for c in columns if c != "flr_id"]
    return joined.join(ended, ["flr_id", "run"], "left").select("flr_id", *rest, "first.first_poll_id", "polls", "first.valid_from", "valid_to")


def flares_at(history: DataFrame, moment: Column) -> DataFrame:
    """The flare table as the feed showed it at ``moment``."""
    held = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.filter(held).select(*FLARES.column_names)


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def notification_latest_flare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current notification with the flare that had most recently begun, and how long before."""
    tables = Tables(spark, data_dir)
    return latest_flares(current_notifications(tables), current_flares(tables))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's runs of consecutive failed requests, and the time they leave uncovered."""
    return outages(Tables(spark, data_dir).feed_polls())


def flare_revision_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored version of each flare and what changed in it, to audit revisions."""
    return revisions(Tables(spark, data_dir).flare_store())


def flaring_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods with at least one flare in progress, how many overlapped, and the quiet before."""
    return periods(current_flares(Tables(spark, data_dir)))


def flare_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each flare's history as the feed reported it, and return it."""
    path = os.path.join(work_dir(spark, "flare_history"), "history")
    history(reported_versions(Tables(spark, data_dir).feed_polls())).write.parquet(path)
    return spark.read.parquet(path)
