"""Parse routed topic messages against a wire schema and derive table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helioflow import functions as hf
from helioflow import schemas
from helioflow.functions.json import parse_one
from helioflow.schemas import RecordSpec

RECORD = "record"


def wire_schema(spec: RecordSpec, fields: list[str] | None = None) -> T.StructType:
    """The spec's wire schema, narrowed to ``fields`` when given so that the JSON
    parser skips everything else."""
    if fields is None:
        return spec.wire
    return T.StructType([f for f in spec.wire.fields if f.name in set(fields)])


def parse(routed: DataFrame, spec: RecordSpec, fields: list[str] | None = None) -> DataFrame:
    """Add the parsed record as struct column ``record``.

    Parsing is permissive: unknown fields are ignored, a mistyped field is NULL,
    nested JSON in a text field is kept as its JSON text and broken JSON gives
    NULL everywhere.

    The record comes out of a one-row generator: Spark can push a filter on its
    fields (such as "has an id") below a plain projection, which would parse every
    message a second time, but not below a generator.
    """
    parsed = F.struct(parse_one(F.col("value"), wire_schema(spec, fields).simpleString()).alias(RECORD))
    return routed.select("*", F.inline_outer(F.array(parsed)))


def record_id(spec: RecordSpec) -> Column:
    """The parsed record's id field."""
    return F.col(RECORD).getField(spec.id_field)


def accepted(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parsed messages that carry an id and can be stored."""
    return parsed.filter(record_id(spec).isNotNull())


def rejects(parsed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parsed messages without an id, with why they cannot be stored."""
    reason = F.when(hf.is_json_object(F.col("value")), F.lit("no_id")).otherwise(F.lit("bad_json"))
    return parsed.filter(record_id(spec).isNull()).select(
        "partition", "offset", reason.alias("reason"), "value"
    )


def flare_columns(record: Column) -> list[Column]:
    """Table columns of a parsed flare record, in table order."""
    begin = hf.feed_time(record.getField("beginTime"))
    end = hf.feed_time(record.getField("endTime"))
    class_type = record.getField("classType")
    return [
        record.getField("flrID").alias("flr_id"),
        begin.alias("begin_time"),
        end.alias("end_time"),
        hf.feed_time(record.getField("peakTime")).alias("peak_time"),
        hf.class_letter(class_type).alias("class_letter"),
        class_type.alias("class_type"),
        hf.class_score(class_type).cast("float").alias("class_type_encoded"),
        record.getField("sourceLocation").alias("source_location"),
        record.getField("link").alias("link"),
        record.getField("activeRegionNum").alias("active_region_num"),
        hf.duration_seconds(begin, end).alias("duration"),
    ]


def notification_columns(record: Column) -> list[Column]:
    """Table columns of a parsed notification record; the body becomes its summary."""
    return [
        record.getField("messageID").alias("message_id"),
        record.getField("messageURL").alias("message_url"),
        hf.feed_time(record.getField("messageIssueTime")).alias("message_issue_time"),
        hf.summary(record.getField("messageBody")).alias("message_body"),
    ]


def table_columns(spec: RecordSpec) -> list[Column]:
    """Table columns of a parsed record of the spec's type."""
    record = F.col(RECORD)
    if spec is schemas.FLARES:
        return flare_columns(record)
    return notification_columns(record)


def parse_stored(routed: DataFrame, spec: RecordSpec) -> DataFrame:
    """Parse only the wire fields the table keeps or derives from."""
    return parse(routed, spec, list(spec.stored_fields))


def to_rows(parsed: DataFrame, spec: RecordSpec, *keep: str) -> DataFrame:
    """Accepted messages as table rows, keeping lineage columns named in ``keep``."""
    return accepted(parsed, spec).select(*table_columns(spec), *keep)
