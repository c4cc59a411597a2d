"""Sink tables in the catalog: creation, compaction and connector writes.

The sink tables are Parquet tables that only ever get appended to; the current
row per key is chosen on read. Compaction rewrites a table down to its current
rows in a new folder and then points the catalog table at it, a single
metadata change, so a reader sees either all old files or all new ones.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.operators.latest import latest_per_key
from helioflow.schemas import FLARES, NOTIFICATIONS, RecordSpec

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def _ddl(spec: RecordSpec) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.store.fields)


def create_table(spark: SparkSession, name: str, spec: RecordSpec, location: str) -> None:
    """Create an append-only sink table over ``location`` if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(spec)}) USING parquet "
        f"OPTIONS (compression 'snappy') LOCATION '{location}'"
    )


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the namespace and both sink tables, idempotently."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for spec in (FLARES, NOTIFICATIONS):
        create_table(spark, f"{database}.{spec.table}", spec, os.path.join(location, spec.table))


def current_rows(table: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per key, every stored column kept: the row with the highest source offset."""
    return latest_per_key(table, [spec.key_column], ["source_offset"]).select(*spec.store_names)


def compact(spark: SparkSession, name: str, spec: RecordSpec, location_root: str) -> str:
    """Rewrite table ``name`` to its current rows and switch the table to them.

    The new files go to a fresh folder under ``location_root``; the old folder
    is left in place for readers that are still on it. Files that writers append to the
    old folder meanwhile are carried over, before and after the switch. A write that ends
    later still, into the old folder, has to be repeated. Returns the new location.
    """
    target = os.path.join(location_root, f"{spec.table}-{uuid.uuid4().hex[:12]}")
    source = table_location(spark, name)
    done = _files(spark, source, spec)
    current_rows(_rows(spark, done, spec), spec).write.option("compression", "snappy").parquet(target)

    def carry_appended() -> None:
        added = [f for f in _files(spark, source, spec) if f not in done]
        if added:
            append_parquet(_rows(spark, added, spec), target)
            done.extend(added)

    carry_appended()
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
    carry_appended()
    spark.catalog.refreshTable(name)
    return target


def table_location(spark: SparkSession, name: str) -> str:
    """The folder (or file) a catalog table reads."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Location")
    return unquote(details.first()["data_type"])


def _files(spark: SparkSession, location: str, spec: RecordSpec) -> list[str]:
    """The data files under ``location`` now."""
    return [unquote(f) for f in spark.read.schema(spec.store).parquet(location).inputFiles()]


def _rows(spark: SparkSession, files: list[str], spec: RecordSpec) -> DataFrame:
    reader = spark.read.schema(spec.store)
    return reader.parquet(*files) if files else spark.createDataFrame([], spec.store)


def connector_available(spark: SparkSession, class_name: str) -> bool:
    """Whether a JVM class (a connector) is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(class_name)
        return True
    except Exception:
        return False


def write_wide_column(rows: DataFrame, keyspace: str, table: str) -> None:
    """Append rows through the Cassandra connector; its primary key makes a later write
    replace an earlier one."""
    rows.write.format(CASSANDRA_FORMAT).options(keyspace=keyspace, table=table).mode("append").save()


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append rows to a Parquet sink table, where the current row is chosen on read."""
    rows.write.mode("append").option("compression", "snappy").parquet(path)


def stamp(rows: DataFrame) -> DataFrame:
    """Add the write time to rows about to be written."""
    return rows.withColumn("written_at", F.current_timestamp())
