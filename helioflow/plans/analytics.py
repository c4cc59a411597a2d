"""Reports over the flare and notification tables: dashboards, data quality and sketches.

Dashboards read the *current* rows: the stored table merged with what the topic
carries (see :func:`helioflow.plans.tables.merged_rows`). Each has a ``*_of``
form that takes those rows as a DataFrame, so a scheduled run can merge once
(``flare_store_upsert`` writes the merged table) and feed every dashboard from it. Quality reports read
the topic or the stored rows directly. Every report is a grouped aggregate that
Spark combines map-side before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioflow import functions as hf
from helioflow import schemas
from helioflow.functions.json import canonical, parse_one
from helioflow.operators import envelopes, records
from helioflow.operators.latest import latest_per_key
from helioflow.plans.tables import current_topic_rows, merged_rows, topic_table_rows
from helioflow.schemas import FLARES, NOTIFICATIONS
from helioflow.sources.tables import Tables

# A solar rotation as seen from Earth, in days.
ROTATION_DAYS = 27

# Relative standard deviation asked of distinct-count sketches; 0.01 keeps the
# estimate within 5% with a wide margin.
DISTINCT_RSD = 0.01

# Rank accuracy of quantile sketches: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10000

# Items a heavy-hitter sketch tracks; its count error stays below 3.5 / this of the total.
TOP_ITEMS_TRACKED = 10000


def _max_score() -> Column:
    return F.max("class_type_encoded").cast("double").alias("max_score")


def current_flares(tables: Tables) -> DataFrame:
    """Stored flare rows merged with the topic: one current row per flare id."""
    return merged_rows(tables.flare_store(), tables.topic(), FLARES)


def current_notifications(tables: Tables) -> DataFrame:
    """Stored notification rows merged with the topic: one current row per id."""
    return merged_rows(tables.alert_store(), tables.topic(), NOTIFICATIONS)


def accepted_flare_messages(topic: DataFrame, fields: list[str] | None = None, *keep: str) -> DataFrame:
    """Every flare message with an id, repeats included, parsed as ``record``."""
    routed = envelopes.routed(topic, schemas.FLARE_KEY, *keep)
    return records.accepted(records.parse(routed, FLARES, fields), FLARES)


def winning_flare_messages(topic: DataFrame) -> DataFrame:
    """Per flare id, the message that wins (highest offset, then partition), with its value text."""
    msgs = accepted_flare_messages(topic, ["flrID"]).select(
        F.col("record.flrID").alias("flr_id"), "value", "partition", "offset"
    )
    return latest_per_key(msgs, ["flr_id"], ["offset", "partition"])


# ---------------------------------------------------------------------------
# Dashboards


def flares_per_class_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flares, mean duration and peak score per class letter and UTC month."""
    return flares_per_class_month_of(current_flares(Tables(spark, data_dir)))


def flares_per_class_month_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("begin_time").isNotNull())
    return rows.groupBy(hf.utc_month(F.col("begin_time")).alias("month"), "class_letter").agg(
        F.count(F.lit(1)).alias("flares"),
        F.avg("duration").cast("double").alias("avg_duration"),
        _max_score(),
    )


def strongest_flares_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten flares with the highest class score, ties by flare id."""
    return strongest_flares_top10_of(current_flares(Tables(spark, data_dir)))


def strongest_flares_top10_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("class_type_encoded").isNotNull())
    top = rows.orderBy(F.col("class_type_encoded").desc(), F.col("flr_id").asc()).limit(10)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("class_type_encoded").desc(), F.col("flr_id").asc())),
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "flr_id",
        "class_type",
        "class_type_encoded",
        "begin_time",
        "active_region_num",
    )


def active_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flares, strong flares, peak score and first/last begin per active region."""
    return active_region_activity_of(current_flares(Tables(spark, data_dir)))


def active_region_activity_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("active_region_num").isNotNull())
    return rows.groupBy("active_region_num").agg(
        F.count(F.lit(1)).alias("flares"),
        F.count_if(F.col("class_letter").isin("M", "X")).alias("strong_flares"),
        _max_score(),
        F.min("begin_time").alias("first_begin"),
        F.max("begin_time").alias("last_begin"),
    )


def daily_flare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flares, total flaring seconds and peak score per UTC day."""
    return daily_flare_summary_of(current_flares(Tables(spark, data_dir)))


def daily_flare_summary_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("begin_time").isNotNull())
    return rows.groupBy(hf.utc_day(F.col("begin_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("flares"),
        F.sum("duration").cast("bigint").alias("total_duration"),
        _max_score(),
    )


def duration_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, minimum, maximum and mean duration per class letter."""
    return duration_stats_by_class_of(current_flares(Tables(spark, data_dir)))


def duration_stats_by_class_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("duration").isNotNull())
    return rows.groupBy("class_letter").agg(
        F.count(F.lit(1)).alias("flares"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").cast("double").alias("avg_duration"),
    )


def rise_time_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes from begin to peak per class letter."""
    return rise_time_by_class_of(current_flares(Tables(spark, data_dir)))


def rise_time_by_class_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(
        F.col("begin_time").isNotNull() & F.col("peak_time").isNotNull()
    )
    return rows.groupBy("class_letter").agg(
        F.count(F.lit(1)).alias("flares"),
        F.avg(hf.minutes_between(F.col("begin_time"), F.col("peak_time"))).alias("avg_rise_minutes"),
    )


def rotation_rolling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flares per UTC day and in the trailing solar rotation, for every day of the range.

    The rolling window runs over one row per calendar day, so its input is
    bounded by the length of the observed period, not by the number of flares.
    """
    return rotation_rolling_counts_of(current_flares(Tables(spark, data_dir)))


def rotation_rolling_counts_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("begin_time").isNotNull())
    daily = rows.groupBy(hf.utc_day(F.col("begin_time")).alias("day")).agg(F.count(F.lit(1)).alias("flares"))
    days = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    filled = days.join(daily, "day", "left").select("day", F.coalesce("flares", F.lit(0)).alias("flares"))
    day_number = F.unix_date(F.col("day"))
    window = Window.orderBy(day_number).rangeBetween(-(ROTATION_DAYS - 1), 0)
    return filled.select(
        "day",
        F.col("flares").cast("bigint").alias("flares"),
        F.sum("flares").over(window).cast("bigint").alias("flares_27d"),
    )


def notifications_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications per UTC issue day and the mean length of their summaries."""
    return notifications_per_day_of(current_notifications(Tables(spark, data_dir)))


def notifications_per_day_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current notification rows."""
    rows = current.filter(F.col("message_issue_time").isNotNull())
    return rows.groupBy(hf.utc_day(F.col("message_issue_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg(F.char_length("message_body")).cast("double").alias("avg_summary_chars"),
    )


# ---------------------------------------------------------------------------
# Current-row checks


def _topic_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_topic_rows(Tables(spark, data_dir).topic(), FLARES)


def open_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flares that still have no end time."""
    return open_flares_of(_topic_flares(spark, data_dir))


def open_flares_of(current: DataFrame) -> DataFrame:
    """The same check over already loaded current flare rows."""
    return current.filter(F.col("end_time").isNull()).select("flr_id", "begin_time", "class_type")


def invalid_class_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flares whose class text gives no numeric score."""
    return invalid_class_flares_of(_topic_flares(spark, data_dir))


def invalid_class_flares_of(current: DataFrame) -> DataFrame:
    """The same check over already loaded current flare rows."""
    return current.filter(F.col("class_type_encoded").isNull()).select("flr_id", "class_type", "class_letter")


def negative_duration_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flares that end before they begin."""
    return negative_duration_flares_of(_topic_flares(spark, data_dir))


def negative_duration_flares_of(current: DataFrame) -> DataFrame:
    """The same check over already loaded current flare rows."""
    return current.filter(F.col("duration") < 0).select("flr_id", "begin_time", "end_time", "duration")


# ---------------------------------------------------------------------------
# Topic and table quality


def record_version(record: Column) -> Column:
    """A parsed flare record in a form that is equal for equal records."""

    def event(entries: Column) -> Column:
        return F.array_sort(F.transform(F.map_entries(entries), lambda e: F.struct(e["key"], canonical(e["value"]))))

    def comparable(name: str, kind: T.DataType) -> Column:
        value = record.getField(name)
        if name == "linkedEvents":
            return F.transform(value, event)
        if name == "instruments":
            return F.transform(value, canonical)
        return canonical(value) if isinstance(kind, T.StringType) else value

    return F.struct(*[comparable(f.name, f.dataType).alias(f.name) for f in FLARES.wire.fields])


def republished_flares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare ids published more than once, with how many distinct versions they carried.

    A version is the record as parsed against the fixed schema (undeclared fields
    ignored). Spacing and key order do not matter, also inside nested JSON.
    """
    msgs = accepted_flare_messages(Tables(spark, data_dir).topic()).select(
        F.col("record.flrID").alias("flr_id"), record_version(F.col("record")).alias("version"), "offset"
    )
    per_id = msgs.groupBy("flr_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("version").alias("versions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return per_id.filter(F.col("messages") >= 2)


def summary_marker_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notification messages by which summary and notes markers their body holds."""
    routed = envelopes.routed(Tables(spark, data_dir).topic(), schemas.NOTIFICATION_KEY)
    msgs = records.accepted(records.parse(routed, NOTIFICATIONS, ["messageID", "messageBody"]), NOTIFICATIONS)
    body = F.col("record.messageBody")
    return msgs.groupBy(hf.marker_case(body).alias("marker_case")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(hf.summary(body) == F.lit("")).alias("empty_summaries"),
    )


def flare_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wire field, how many flare messages lack it or fail to parse it."""
    routed = envelopes.routed(Tables(spark, data_dir).topic(), schemas.FLARE_KEY)
    parsed = records.parse(routed, FLARES)
    times = {"beginTime", "peakTime", "endTime"}

    def missing(name: str) -> Column:
        field = F.col("record").getField(name)
        value = hf.feed_time(field) if name in times else field
        return F.count_if(value.isNull()).alias(name)

    names = [f.name for f in FLARES.wire.fields]
    counts = parsed.agg(F.count(F.lit(1)).alias("messages"), *[missing(n) for n in names])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr("messages", f"stack({len(names)}, {pairs}) AS (field, missing)").select(
        "field", F.col("messages").cast("bigint").alias("messages"), F.col("missing").cast("bigint").alias("missing")
    )


def flare_derivation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flare rows whose duration, class letter or score disagree with a re-derivation."""
    rows = Tables(spark, data_dir).flare_store().dropDuplicates(["flr_id", "source_offset"])
    checks = {
        "duration": hf.duration_seconds(F.col("begin_time"), F.col("end_time")).eqNullSafe(F.col("duration")),
        "class_letter": hf.class_letter(F.col("class_type")).eqNullSafe(F.col("class_letter")),
        "class_type_encoded": hf.class_score(F.col("class_type"))
        .cast("float")
        .eqNullSafe(F.col("class_type_encoded")),
    }
    bad = F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]),
        lambda c: c.isNotNull(),
    )
    return rows.select("flr_id", "source_offset", F.explode(bad).alias("column_name"))


def instrument_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flares per observing instrument, read from the winning messages."""
    winners = winning_flare_messages(Tables(spark, data_dir).topic())
    items = F.try_variant_get(F.try_parse_json("value"), "$.instruments", "array<variant>")

    def name(item: Column) -> Column:
        kind = F.schema_of_variant(item)
        return (
            F.when(kind == F.lit("STRING"), F.try_variant_get(item, "$", "string"))
            .when(kind.startswith("OBJECT"), F.try_variant_get(item, "$.displayName", "string"))
        )

    names = winners.select("flr_id", F.explode(F.transform(items, name)).alias("instrument"))
    return (
        names.filter(F.col("instrument").isNotNull())
        .groupBy("instrument")
        .agg(F.countDistinct("flr_id").alias("flares"))
    )


def _winning_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    winners = winning_flare_messages(Tables(spark, data_dir).topic())
    linked = F.try_variant_get(F.try_parse_json("value"), "$.linkedEvents", "array<variant>")
    ids = F.transform(linked, lambda event: F.try_variant_get(event, "$.activityID", "string"))
    return winners.select("flr_id", F.explode(ids).alias("activity_id")).filter(F.col("activity_id").isNotNull())


def activity_kind(activity_id: Column) -> Column:
    """First '-'-separated part made only of letters A-Z, e.g. 'CME'; NULL if none."""
    parts = F.filter(F.split(activity_id, "-"), lambda p: p.rlike("^[A-Z]+$"))
    return F.get(parts, 0)


def linked_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current flares and links per kind of linked activity."""
    acts = _winning_activities(spark, data_dir).distinct()
    return acts.groupBy(activity_kind(F.col("activity_id")).alias("kind")).agg(
        F.countDistinct("flr_id").alias("flares"),
        F.count(F.lit(1)).alias("links"),
    )


# ---------------------------------------------------------------------------
# Sketches for large tables


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per class letter."""
    return duration_quantiles_approx_of(current_flares(Tables(spark, data_dir)))


def duration_quantiles_approx_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("class_letter").agg(F.count(F.lit(1)).alias("flares"), q.alias("q"))
    return agg.select(
        "class_letter",
        "flares",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def distinct_regions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flares and an estimate of distinct active regions per UTC month."""
    return distinct_regions_approx_of(current_flares(Tables(spark, data_dir)))


def distinct_regions_approx_of(current: DataFrame) -> DataFrame:
    """The same report over already merged current flare rows."""
    rows = current.filter(
        F.col("begin_time").isNotNull() & F.col("active_region_num").isNotNull()
    )
    return rows.groupBy(hf.utc_month(F.col("begin_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("flares"),
        F.approx_count_distinct("active_region_num", DISTINCT_RSD).alias("regions"),
    )


def distinct_flares_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flare messages and an estimate of distinct flare ids per UTC day of arrival."""
    msgs = accepted_flare_messages(Tables(spark, data_dir).topic(), ["flrID"], "timestamp")
    return msgs.groupBy(hf.utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("record.flrID", DISTINCT_RSD).alias("flares"),
    )


def top_republished_flares_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flare ids that dominate flare traffic, with sketch-estimated message counts."""
    msgs = accepted_flare_messages(Tables(spark, data_dir).topic(), ["flrID"]).select(
        F.col("record.flrID").alias("flr_id")
    )
    top = msgs.agg(F.expr(f"approx_top_k(flr_id, 10, {TOP_ITEMS_TRACKED})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("flr_id"), F.col("t.count").cast("bigint").alias("messages")
    )
    order = Window.orderBy(F.col("messages").desc(), F.col("flr_id").asc())
    return items.select(F.row_number().over(order).cast("int").alias("rank"), "flr_id", "messages")


def class_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flares whose class letter differs between their first and their current message
    on the topic (provisional classes later corrected).

    First and current versions are a grouped ``min`` and ``max`` over (offset,
    partition), combined map-side, so a flare with many revisions is reduced per
    task instead of being gathered in one.
    """
    rows = topic_table_rows(Tables(spark, data_dir).topic(), FLARES)
    version = F.struct("offset", "partition", "class_letter", "class_type")
    per = rows.groupBy("flr_id").agg(
        F.min(version).alias("first"), F.max(version).alias("current"), F.count(F.lit(1)).alias("messages")
    )
    return per.filter(~F.col("first.class_letter").eqNullSafe(F.col("current.class_letter"))).select(
        "flr_id",
        F.col("first.class_type").alias("first_class_type"),
        F.col("current.class_type").alias("current_class_type"),
        F.col("first.class_letter").alias("first_class_letter"),
        F.col("current.class_letter").alias("current_class_letter"),
        "messages",
    )


def rejected_message_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of message time: topic messages, how many no route takes, how many
    are routed but carry no id, and the share of the two together."""
    decoded = envelopes.decode(Tables(spark, data_dir).topic(), "timestamp")
    is_flare = F.col("key") == F.lit(schemas.FLARE_KEY)
    is_note = F.col("key") == F.lit(schemas.NOTIFICATION_KEY)
    message_id = (
        F.when(is_flare, parse_one(F.col("value"), "struct<flrID:string>").getField("flrID"))
        .when(is_note, parse_one(F.col("value"), "struct<messageID:string>").getField("messageID"))
    )
    routed = F.coalesce(is_flare | is_note, F.lit(False))
    flagged = decoded.select(
        hf.utc_day(F.col("timestamp")).alias("day"),
        routed.alias("routed"),
        F.inline_outer(F.array(F.struct(message_id.alias("id")))),
    )
    per_day = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("routed")).alias("unrouted"),
        F.count_if(F.col("routed") & F.col("id").isNull()).alias("rejected"),
    )
    return per_day.withColumn(
        "bad_share", (F.col("unrouted") + F.col("rejected")) / F.col("messages")
    )
