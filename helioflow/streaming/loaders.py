"""Checkpointed streams from the topic into the append-only sink tables.

Each loader is one streaming query: decode, route by record-type key, parse,
then per micro-batch append the accepted rows (with the offset and partition
they came from and the write time) to the table and the keyless rows to a
rejects table. Readers take the current row per key, so the order in which
micro-batches land does not matter.

Exactly-once output without a table format: micro-batch ``N`` writes to its own
``batch_id=N`` folder, and readers take only folders whose write has ended. After a crash
the checkpoint re-runs an unfinished micro-batch with the same input; what it had already
written in full stays.

Compaction keeps a table small while it is loaded. It writes the current rows of all
batches up to ``N`` into a folder ``upto=N``. The moment that folder is complete, readers
take it in place of those batches.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from helioflow import schemas
from helioflow.operators import envelopes, records
from helioflow.operators.latest import latest_per_key
from helioflow.schemas import RecordSpec

BATCH_COLUMN = "batch_id"
COMPACTED = "upto"

# Sink table rows: the table columns, where they came from and when they were written.
SOURCE_COLUMNS = [
    T.StructField("source_offset", T.LongType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
]


def loaded_schema(spec: RecordSpec) -> T.StructType:
    """Columns of a loaded table: the table columns plus where and when each row was written."""
    return T.StructType(spec.columns.fields + SOURCE_COLUMNS)


def batch_path(root: str, batch_id: int) -> str:
    """The folder micro-batch ``batch_id`` writes under ``root``."""
    return os.path.join(root, f"{BATCH_COLUMN}={batch_id}")


def ensure_dir(path: str, spark: SparkSession | None = None) -> None:
    """Create a folder if needed, on the file system that the path names."""
    sc = (spark or SparkSession.active()).sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).mkdirs(folder)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows that micro-batches wrote under ``root``; only batches below ``before`` when given."""
    ensure_dir(root, spark)
    df = spark.read.schema(T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])).parquet(root)
    if before is not None:
        df = df.filter(F.col(BATCH_COLUMN) < F.lit(before))
    return df


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ended."""
    sc = spark.sparkContext
    mark = sc._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return mark.getFileSystem(sc._jsc.hadoopConfiguration()).exists(mark)


def complete_folders(spark: SparkSession, root: str) -> dict[str, dict[int, str]]:
    """Folders ``name=N`` under ``root`` whose write has ended: paths by number, by name."""
    ensure_dir(root, spark)
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(root)
    fs = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    found: dict[str, dict[int, str]] = {BATCH_COLUMN: {}, COMPACTED: {}}
    for status in fs.listStatus(folder):
        path = status.getPath()
        name, _, number = path.getName().partition("=")
        if name in found and fs.exists(hadoop.Path(path, "_SUCCESS")):
            found[name][int(number)] = path.toString()
    return found


@dataclass(frozen=True)
class Connector:
    """An external system that takes rows through a Spark data source, such as ``kafka`` or a database."""

    format: str
    options: dict[str, str] = field(default_factory=dict)

    def append(self, rows: DataFrame) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save()

    def read(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read.format(self.format).options(**self.options)
        return (reader.schema(schema) if schema else reader).load()


@dataclass
class TableLoader:
    """Loads one record type from the topic into its sink table and rejects table.

    With ``store``, a database whose primary key makes a later write replace an earlier one,
    rows go there instead of to files.
    """

    spec: RecordSpec
    table_path: str
    rejects_path: str
    checkpoint: str
    name: str = ""
    store: Connector | None = None
    #: Folders of the table that this loader has written.
    _written: set[str] = field(default_factory=set, repr=False)

    def rows(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Table rows and rejects of one batch of routed messages."""
        parsed = records.parse_stored(batch, self.spec)
        rows = records.to_rows(parsed, self.spec, "offset", "partition").select(
            *self.spec.column_names,
            F.col("offset").alias("source_offset"),
            F.col("partition").alias("source_partition"),
            F.current_timestamp().alias("written_at"),
        )
        return rows, records.rejects(parsed, self.spec)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows, rejects = self.rows(batch)
            self.write_rows(rows, batch_id)
            self.write_rejects(rejects, batch_id)
        finally:
            batch.unpersist()

    def write_rows(self, rows: DataFrame, batch_id: int) -> None:
        if self.store:
            self.store.append(self._latest(rows).select(*self.spec.column_names))
        elif not is_complete(rows.sparkSession, batch_path(self.table_path, batch_id)):
            self._write(rows, batch_path(self.table_path, batch_id))

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        rejects.write.mode("overwrite").parquet(batch_path(self.rejects_path, batch_id))

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self._written.add(os.path.basename(folder))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.spec.key_column], ["source_offset", "source_partition"])

    def start(self, topic_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the loader on a topic stream; ``trigger`` as for ``DataStreamWriter.trigger``."""
        ensure_dir(self.table_path)
        ensure_dir(self.rejects_path)
        routed = envelopes.routed(topic_stream, self.spec.topic_key)
        writer = (
            routed.writeStream.foreachBatch(self.write_batch)
            .option("checkpointLocation", self.checkpoint)
            .outputMode("append")
            .trigger(**(trigger or {"availableNow": True}))
        )
        if self.name:
            writer = writer.queryName(self.name)
        return writer.start()

    def begin_with(self, store: DataFrame) -> None:
        """Start the table from rows stored earlier (``source_offset``, ``written_at``); once only."""
        if not complete_folders(store.sparkSession, self.table_path)[COMPACTED]:
            rows = store.withColumn("source_partition", F.lit(None).cast("int")).select(*loaded_schema(self.spec).names)
            self._write(self._latest(rows), os.path.join(self.table_path, f"{COMPACTED}=-1"))

    def loaded(self, spark: SparkSession) -> DataFrame:
        """The rows in the table's files: superseded ones stay until a compaction."""
        return self._read(spark, self._current_folders(spark)[1])

    def _current_folders(self, spark: SparkSession) -> tuple[int, list[str]]:
        """The last batch that readers see, and the folders that hold all rows up to it."""
        found = complete_folders(spark, self.table_path)
        base = max(found[COMPACTED], default=None)
        batches = {n: path for n, path in found[BATCH_COLUMN].items() if base is None or n > base}
        folders = ([] if base is None else [found[COMPACTED][base]]) + list(batches.values())
        return max(batches, default=-1 if base is None else base), folders

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = loaded_schema(self.spec)
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def current(self, spark: SparkSession, *keep: str) -> DataFrame:
        """One current row per key: highest source offset, then partition."""
        if self.store:
            return self.store.read(spark, self.spec.columns)
        return self._latest(self.loaded(spark)).select(*self.spec.column_names, *keep)

    def compact(self, spark: SparkSession) -> None:
        """Drop superseded and repeated rows from the files that readers see.

        May run at any time, also while the loader does, but one compaction at a time. One
        that failed is simply repeated. Earlier files stay for readers that still use them;
        see :meth:`remove_superseded`.
        """
        last, folders = self._current_folders(spark)
        if len(folders) > 1 or (folders and f"{COMPACTED}=" not in folders[0]):
            self._write(self._latest(self._read(spark, folders)), os.path.join(self.table_path, f"{COMPACTED}={last}"))

    def remove_superseded(self, spark: SparkSession) -> None:
        """Remove files that a compaction has replaced, as far as this loader wrote them.

        For moments when no reader is left that began before the last compaction.
        """
        found = complete_folders(spark, self.table_path)
        base = max(found[COMPACTED], default=-1)
        old = [p for n, p in found[BATCH_COLUMN].items() if n <= base] + [p for n, p in found[COMPACTED].items() if n < base]
        sc = spark.sparkContext
        for path in old:
            if os.path.basename(path) in self._written:
                folder = sc._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.rejects_path, schemas.REJECTS)


@dataclass
class FailingLoader(TableLoader):
    """For drills: fails once in each micro-batch of ``fail_at``, after its table rows are written."""

    fail_at: set[int] = field(default_factory=set)

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        if batch_id in self.fail_at:
            self.fail_at.discard(batch_id)
            raise RuntimeError(f"injected failure in micro-batch {batch_id}")
        super().write_rejects(rejects, batch_id)


def loader_for(spec: RecordSpec, root: str, kind: type[TableLoader] = TableLoader, **more) -> TableLoader:
    """A loader whose table, rejects and checkpoint live under ``root``."""
    return kind(
        spec=spec,
        table_path=os.path.join(root, spec.table),
        rejects_path=os.path.join(root, f"{spec.table}_rejects"),
        checkpoint=os.path.join(root, "_checkpoints", spec.table),
        name=f"load_{spec.table}",
        **more,
    )


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.2) -> None:
    """Wait until every query has finished; if any fails, stop the rest and raise its error."""
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if q.awaitTermination(poll_seconds):
                    pending.remove(q)
    except BaseException:
        for q in pending:
            q.stop()
        raise
