"""Named input tables of the ingest: landed polls, the topic and the two sink tables.

Tables are Parquet, read with their fixed schemas so that no footer is scanned
for inference. A table lives at ``<root>/<name>.parquet`` (a file or a folder
of files) or at ``<root>/<name>``. Polls may also be landed as one file per response.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from helioflow import schemas
from helioflow.session import REPEATED_KEYS
from helioflow.sources.feeds import read_landed_files

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_polls": schemas.FEED_POLLS,
    "topic_messages": schemas.TOPIC,
    "flare_store": schemas.FLARE_STORE,
    "alert_store": schemas.ALERT_STORE,
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    plain = os.path.join(root, name)
    if "://" not in root and not os.path.exists(plain + ".parquet") and os.path.exists(plain):
        return plain
    return plain + ".parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table with its fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """The ingest's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        spark.conf.set(REPEATED_KEYS, "true")
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def feed_polls(self) -> DataFrame:
        """Landed polls: the table or, where there is none, the response files in ``<root>/responses``."""
        responses = os.path.join(self.root, "responses")
        if self._exists(responses) and not self._exists(self.path("feed_polls")):
            return read_landed_files(self.spark, responses)
        return read_table(self.spark, self.root, "feed_polls")

    def _exists(self, path: str) -> bool:
        sc = self.spark.sparkContext
        found = sc._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(sc._jsc.hadoopConfiguration()).exists(found)

    def topic(self) -> DataFrame:
        return read_table(self.spark, self.root, "topic_messages")

    def flare_store(self) -> DataFrame:
        return read_table(self.spark, self.root, "flare_store")

    def alert_store(self) -> DataFrame:
        return read_table(self.spark, self.root, "alert_store")

    def store(self, spec: schemas.RecordSpec) -> DataFrame:
        return self.flare_store() if spec is schemas.FLARES else self.alert_store()
