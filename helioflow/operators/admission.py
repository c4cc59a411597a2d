"""Admission of feed records: which landed elements get published to the topic.

Feeds take no cursor, so successive responses overlap. An element is admitted
when its id is not yet stored and did not appear in an earlier poll ("the
first poll wins"); every copy of it within that first poll is admitted. The
notification feed admits at most one element per response: the first flare
notification in it.

Admission is computed set-wise over any number of polls at once, so the
result does not depend on how polls are grouped into runs, as long as runs
follow poll order:

* elements with an id are grouped once per ``(id, poll_id)``, which spreads an id
  that recurs in every poll over many partitions; each body is parsed once and the
  grouping's shuffle is shared by the steps below,
* the first poll of each id is a grouped ``min`` over those groups (combined
  map-side, so a recurring id costs one row per task, not one task),
* known ids are removed with an anti join between two one-row-per-id sides,
* the first-poll groups are kept with a join on ``(id, poll_id)`` against one row
  per new id, which needs no second shuffle of the elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioflow import functions as hf
from helioflow import schemas

ELEMENTS = "elements"


def parse_polls(polls: DataFrame, feed: str | None = None) -> DataFrame:
    """Poll rows with ``elements``: the body's array elements as JSON texts, NULL
    unless the status is 200 and the body is a JSON array."""
    if feed is not None:
        polls = polls.filter(F.col("feed") == F.lit(feed))
    ok = F.col("status") == F.lit(200)
    return polls.withColumn(ELEMENTS, F.when(ok, hf.array_elements(F.col("body"))))


def valid_polls(polls: DataFrame, feed: str | None = None) -> DataFrame:
    """Successful polls (status 200, body a JSON array) with their ``elements``."""
    return parse_polls(polls, feed).filter(F.col(ELEMENTS).isNotNull())


def _explode(parsed: DataFrame, items, *keep: str) -> DataFrame:
    """One row per array item, keeping ``keep``; polls without items give no row.

    An outer explode followed by a filter on its own output: Spark cannot push that
    filter below the explode, so the body is parsed once instead of once per filter.
    """
    exploded = parsed.select(*keep, F.posexplode_outer(items).alias("pos", "item"))
    return exploded.filter(F.col("pos").isNotNull())


def poll_elements(polls: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per element of every successful poll, in order: ``feed, poll_id,
    fetched_at, pos, value`` where ``value`` is the element's JSON text."""
    parsed = parse_polls(polls, feed)
    rows = _explode(parsed, F.col(ELEMENTS), "feed", "poll_id", "fetched_at")
    return rows.select("feed", "poll_id", "fetched_at", "pos", F.col("item").alias("value"))


def _id_of(field: str):
    return lambda x: hf.text_field(x, field)


def element_id(feed: str | None = None):
    """The element's id field as text: ``flrID`` for flares, ``messageID`` for notifications."""
    if feed == schemas.FLARE_FEED:
        return hf.text_field(F.col("value"), schemas.FLARES.id_field)
    if feed == schemas.NOTIFICATION_FEED:
        return hf.text_field(F.col("value"), schemas.NOTIFICATIONS.id_field)
    return (
        F.when(F.col("feed") == schemas.FLARE_FEED, hf.text_field(F.col("value"), schemas.FLARES.id_field))
        .when(
            F.col("feed") == schemas.NOTIFICATION_FEED,
            hf.text_field(F.col("value"), schemas.NOTIFICATIONS.id_field),
        )
    )


def flare_elements(polls: DataFrame) -> DataFrame:
    """Elements of successful flare polls with their id in ``id`` (NULL when missing):
    ``poll_id, fetched_at, pos, value, id``; each body is parsed once."""
    parsed = parse_polls(polls, schemas.FLARE_FEED)
    items = F.transform(
        F.col(ELEMENTS),
        lambda x: F.struct(x.alias("value"), _id_of(schemas.FLARES.id_field)(x).alias("id")),
    )
    rows = _explode(parsed, items, "poll_id", "fetched_at")
    return rows.select("poll_id", "fetched_at", "pos", "item.value", "item.id")


def known_ids(store: DataFrame, key: str) -> DataFrame:
    """Distinct ids a sink table holds, as ``id``, compared exactly."""
    return store.select(F.col(key).cast("string").alias("id")).distinct()


def group_by_poll(candidates: DataFrame) -> DataFrame:
    """Candidates with an id, grouped per ``(id, poll_id)`` with their copies.

    Keyed on the pair, so an id that recurs in every poll is spread over many
    partitions. Both the first-poll aggregate and the final match read this one
    grouping, so its shuffle is computed once and reused.
    """
    payload = [c for c in candidates.columns if c not in ("id", "poll_id")]
    return (
        candidates.filter(F.col("id").isNotNull() & F.col("poll_id").isNotNull())
        .groupBy("id", "poll_id")
        .agg(F.collect_list(F.struct(*payload)).alias("copies"))
    )


def _fresh_groups(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """The ``(id, poll_id)`` groups of new ids in their first poll.

    The first poll per id is read from the grouped rows (so the grouping's shuffle is
    shared, not recomputed from the bodies), and known ids are removed after the
    per-id reduction: the condition on the reduced value keeps Spark from moving the
    anti join down onto raw elements.
    """
    grouped = group_by_poll(candidates)
    first = grouped.groupBy("id").agg(F.min(F.struct("poll_id", F.size("copies").alias("n"))).alias("first"))
    first = first.select("id", F.col("first.poll_id").alias("poll_id"))
    fresh = first.join(
        known.withColumnRenamed("id", "known_id"),
        (F.col("id") == F.col("known_id")) & F.col("poll_id").isNotNull(),
        "left_anti",
    )
    # An inner join against one row per id keeps exactly the first-poll groups; unlike a
    # semi join it is not pushed below the grouping.
    return grouped.join(fresh, ["id", "poll_id"], "inner")


def admit(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Candidates admitted under the first-poll-wins rule: every copy of a new id
    within the first poll that holds it."""
    groups = _fresh_groups(candidates, known)
    return groups.select("id", "poll_id", F.inline("copies"))


def admitted_versions(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """The one admitted element per new id that is stored: its highest position in
    its first poll (copies sort by position first)."""
    groups = _fresh_groups(candidates, known)
    return groups.select("id", "poll_id", F.inline(F.array(F.array_max("copies"))))


def first_flare_notifications(polls: DataFrame) -> DataFrame:
    """Per successful notification poll, its lowest-position element whose
    ``messageType`` is exactly ``FLR``, chosen within the row without a shuffle.

    Returns ``poll_id, fetched_at, status, pos, value, id``.
    """
    typed = F.transform(
        F.col(ELEMENTS),
        lambda x, i: F.struct(
            i.alias("pos"),
            x.alias("value"),
            hf.text_field(x, "messageType").alias("type"),
            _id_of(schemas.NOTIFICATIONS.id_field)(x).alias("id"),
        ),
    )
    flare_only = F.filter(typed, lambda e: e.getField("type") == F.lit(schemas.FLARE_MESSAGE_TYPE))
    parsed = parse_polls(polls, schemas.NOTIFICATION_FEED)
    listed = parsed.select(
        "poll_id",
        "fetched_at",
        "status",
        F.posexplode_outer(flare_only).alias("rank", "first"),
    )
    return listed.filter(F.col("rank") == 0).select(
        "poll_id",
        "fetched_at",
        "status",
        F.col("first.pos").alias("pos"),
        F.col("first.value").alias("value"),
        F.col("first.id").alias("id"),
    )


def admit_flares(polls: DataFrame, flare_store: DataFrame, *payload: str) -> DataFrame:
    """Admitted flare elements: ``id, poll_id, pos`` plus the ``payload`` columns asked
    for (``value``, ``fetched_at``). Only what is asked for travels through the shuffle."""
    candidates = flare_elements(polls).select("poll_id", "pos", "id", *payload)
    return admit(candidates, known_ids(flare_store, "flr_id"))


def admit_notifications(polls: DataFrame, alert_store: DataFrame, *payload: str) -> DataFrame:
    """Admitted notification elements, at most one per poll: ``id, poll_id, pos`` plus
    the ``payload`` columns asked for."""
    candidates = first_flare_notifications(polls).select("poll_id", "pos", "id", *payload)
    return admit(candidates, known_ids(alert_store, "message_id"))


def poll_outcomes(polls: DataFrame, flare_store: DataFrame, alert_store: DataFrame) -> DataFrame:
    """Label every poll ``sent``, ``already_noted`` or ``failed`` with its admitted count."""
    admitted = admit_flares(polls, flare_store).select("poll_id")
    return label_polls(polls, admitted.unionByName(admit_notifications(polls, alert_store).select("poll_id")))


def label_polls(polls: DataFrame, admitted: DataFrame) -> DataFrame:
    """Outcome of every poll, given one row with ``poll_id`` for each record it admitted.

    What the response itself tells is read in one parse of its body. It is stacked on the
    admitted rows and combined with one grouping on ``poll_id`` instead of a chain of joins.
    Returns ``poll_id, feed, outcome, admitted``.
    """

    def is_flare_notification(element):
        return F.coalesce(hf.text_field(element, "messageType") == F.lit(schemas.FLARE_MESSAGE_TYPE), F.lit(False))

    responses = parse_polls(polls).select(
        "poll_id",
        "feed",
        ((F.col("feed") == F.lit(schemas.FLARE_FEED)) & F.col(ELEMENTS).isNotNull()).alias("valid"),
        ((F.col("feed") == F.lit(schemas.NOTIFICATION_FEED)) & F.exists(ELEMENTS, is_flare_notification)).alias("has_flare"),
        F.lit(0).alias("admitted"),
    )
    records = admitted.select("poll_id", F.lit(1).alias("admitted"))
    stacked = responses.unionByName(records, allowMissingColumns=True)
    per_poll = stacked.groupBy("poll_id").agg(
        F.max("feed").alias("feed"),
        F.coalesce(F.max("valid"), F.lit(False)).alias("valid"),
        F.coalesce(F.max("has_flare"), F.lit(False)).alias("has_flare"),
        F.sum("admitted").cast("int").alias("admitted"),
    )
    is_flare = F.col("feed") == F.lit(schemas.FLARE_FEED)
    is_note = F.col("feed") == F.lit(schemas.NOTIFICATION_FEED)
    outcome = (
        F.when(is_flare & F.col("valid"), F.lit("sent"))
        .when(is_note & F.col("has_flare") & (F.col("admitted") > 0), F.lit("sent"))
        .when(is_note & F.col("has_flare"), F.lit("already_noted"))
        .otherwise(F.lit("failed"))
    )
    admitted = F.when(outcome == F.lit("failed"), F.lit(0)).otherwise(F.col("admitted"))
    return per_poll.select("poll_id", "feed", outcome.alias("outcome"), admitted.cast("int").alias("admitted"))
