"""Wire, topic and table schemas of the two feeds.

The flare and notification feeds deliver JSON records whose field names are
case-sensitive. The wire schemas below are what the records are parsed
against; the table schemas are what the sink tables hold. Both are fixed:
nothing is inferred and nothing evolves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Record-type keys on the multiplexed topic (exact, case-sensitive).
FLARE_KEY = "data"
NOTIFICATION_KEY = "notifications"

# Feed names used in landed poll rows.
FLARE_FEED = "flare"
NOTIFICATION_FEED = "notification"

# The notification feed is asked for flare notifications only.
FLARE_MESSAGE_TYPE = "FLR"

# Names the sink tables are served under.
FLARE_TABLE = "solar_data"
NOTIFICATION_TABLE = "notifications"

FLARE_WIRE = T.StructType(
    [
        T.StructField("flrID", T.StringType()),
        T.StructField("instruments", T.ArrayType(T.StringType())),
        T.StructField("beginTime", T.StringType()),
        T.StructField("peakTime", T.StringType()),
        T.StructField("endTime", T.StringType()),
        T.StructField("classType", T.StringType()),
        T.StructField("sourceLocation", T.StringType()),
        T.StructField("activeRegionNum", T.IntegerType()),
        T.StructField("linkedEvents", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        T.StructField("link", T.StringType()),
    ]
)

NOTIFICATION_WIRE = T.StructType(
    [
        T.StructField("messageType", T.StringType()),
        T.StructField("messageID", T.StringType()),
        T.StructField("messageURL", T.StringType()),
        T.StructField("messageIssueTime", T.StringType()),
        T.StructField("messageBody", T.StringType()),
    ]
)

# Broker source schema of the topic, as a Kafka source delivers it.
TOPIC = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One landed feed request.
FEED_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FLARE_COLUMNS = T.StructType(
    [
        T.StructField("flr_id", T.StringType()),
        T.StructField("begin_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("peak_time", T.TimestampType()),
        T.StructField("class_letter", T.StringType()),
        T.StructField("class_type", T.StringType()),
        T.StructField("class_type_encoded", T.FloatType()),
        T.StructField("source_location", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("active_region_num", T.IntegerType()),
        T.StructField("duration", T.IntegerType()),
    ]
)

NOTIFICATION_COLUMNS = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("message_url", T.StringType()),
        T.StructField("message_issue_time", T.TimestampType()),
        T.StructField("message_body", T.StringType()),
    ]
)

# Physical sink tables carry where each row came from and when it was written,
# so that the current row per key can be chosen on read.
_LINEAGE = [
    T.StructField("source_offset", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
]

FLARE_STORE = T.StructType(FLARE_COLUMNS.fields + _LINEAGE)
ALERT_STORE = T.StructType(NOTIFICATION_COLUMNS.fields + _LINEAGE)

REJECTS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass(frozen=True)
class RecordSpec:
    """Everything that distinguishes one record type from the other."""

    name: str
    topic_key: str
    feed: str
    wire: T.StructType
    id_field: str
    key_column: str
    columns: T.StructType
    store: T.StructType
    table: str
    stored_fields: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.columns.fields]

    @property
    def store_names(self) -> list[str]:
        return [f.name for f in self.store.fields]


FLARES = RecordSpec(
    name="flare",
    topic_key=FLARE_KEY,
    feed=FLARE_FEED,
    wire=FLARE_WIRE,
    id_field="flrID",
    key_column="flr_id",
    columns=FLARE_COLUMNS,
    store=FLARE_STORE,
    table=FLARE_TABLE,
    # Wire fields the table keeps or derives from; instruments and linked events are dropped.
    stored_fields=("flrID", "beginTime", "peakTime", "endTime", "classType", "sourceLocation", "activeRegionNum", "link"),
)

NOTIFICATIONS = RecordSpec(
    name="notification",
    topic_key=NOTIFICATION_KEY,
    feed=NOTIFICATION_FEED,
    wire=NOTIFICATION_WIRE,
    id_field="messageID",
    key_column="message_id",
    columns=NOTIFICATION_COLUMNS,
    store=ALERT_STORE,
    table=NOTIFICATION_TABLE,
    # Wire fields the table keeps; the message type is dropped.
    stored_fields=("messageID", "messageURL", "messageIssueTime", "messageBody"),
)
