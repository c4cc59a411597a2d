"""Token ids of a corpus as compressed files in document order.

A file set is a Parquet folder. Documents are dealt to shards by ranges of their
ids and sorted; each shard is written in segments of consecutive documents. A
segment row holds one frequency table and independent blocks of entropy-coded ids.
Every block has its lanes' states (where decoding starts) and a checksum, so
segments and blocks can be read in parallel and damage is noticed where it is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.llm import range_coding
from helioflow.llm.range_coding import BLOCK, FrequencyTable
from helioflow.llm.token_counts import word_tokenizer

#: A segment ends with the document that brings it to this many ids.
SEGMENT = 4 * BLOCK

_SEGMENT_SCHEMA = (
    "shard int, start long, n_tokens long, keys array<long>, lengths array<long>, table binary,"
    " blocks array<struct<count:int,states:binary,words:binary,checksum:long>>"
)
_BLOCK_TYPE = pa.list_(
    pa.struct([("count", pa.int32()), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])
)


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, key: str, text: str, bounds: list[float]) -> DataFrame:
    """``key``, ``shard`` and ``ids``: little-endian 16-bit ids with ``end_id`` last."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end, edges = np.array([end_id], "<u2").tobytes(), np.array(bounds)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(spec.value)
        if tokenizer.kind != "<u2":
            raise ValueError("ids must fit in 16 bits")
        return pc.binary_join_element_wise(tokenizer.encode(texts), end, b"")

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(zero_copy_only=False)), pa.int32())

    first = bounds[0] if bounds else 0
    return docs.select(
        F.col(key).alias("key"),
        shard_of(F.coalesce(F.col(key), F.lit(first)).cast("double")).alias("shard"),
        encode(F.col(text)).alias("ids"),
    )


def _segment(shard: int, start: int, keys: list, texts: list[bytes]) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(texts), dtype="<u2")
    table = FrequencyTable.of(tokens)
    blocks = []
    for at in range(0, len(tokens), BLOCK):
        block = tokens[at : at + BLOCK]
        states, words = range_coding.encode(block, table)
        blocks.append({"count": len(block), "states": states, "words": words, "checksum": zlib.crc32(block.tobytes())})
    columns = {
        "shard": pa.array([shard], pa.int32()),
        "start": pa.array([start], pa.int64()),
        "n_tokens": pa.array([len(tokens)], pa.int64()),
        "keys": pa.array([keys], pa.list_(pa.int64())),
        "lengths": pa.array([[len(t) // 2 for t in texts]], pa.list_(pa.int64())),
        "table": pa.array([table.to_bytes()], pa.binary()),
        "blocks": pa.array([blocks], _BLOCK_TYPE),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard's documents in order, as segments."""
    keys: list = []
    texts: list[bytes] = []
    shard = start = size = 0
    for batch in batches:
        for key, shard_now, ids in zip(batch["key"].to_pylist(), batch["shard"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            shard = shard_now
            keys.append(key)
            texts.append(ids)
            size += len(ids) // 2
            if size >= SEGMENT:
                yield _segment(shard, start, keys, texts)
                keys, texts, start, size = [], [], start + size, 0
    if keys:
        yield _segment(shard, start, keys, texts)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize every text and write the ids to the new folder ``path`` in ascending order of ``key``.

    ``key`` holds integers; NULL keys come first, and rows that share a key are ordered
    by their ids. NULL and empty texts have only ``end_id``.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.col(key).cast("double").alias("key")).approxQuantile("key", [i / shards for i in range(1, shards)], 0.1 / shards)
    ids = tokenized(docs, tokenizer_path, end_id, key, text, sorted(set(bounds)))
    ordered = ids.repartitionById(shards, "shard").sortWithinPartitions("shard", "key", "ids")
    ordered.mapInArrow(_segments, _SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            table = FrequencyTable.from_bytes(row["table"])
            parts = []
            for block in row["blocks"]:
                ids = range_coding.decode(block["states"], block["words"], block["count"], table)
                if zlib.crc32(ids.astype("<u2").tobytes()) != block["checksum"]:
                    raise ValueError(f"damaged block in shard {row['shard']} after id {row['start']}")
                parts.append(ids.astype("<u4"))
            data = np.concatenate(parts).tobytes()
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            for lo in range(0, len(ends), 1000):
                some = slice(lo, lo + 1000)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["keys"][some], pa.int64()),
                        pa.array(starts[some] + row["start"] + row["before"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts[some], ends[some], strict=True)], pa.binary()),
                    ],
                    ["key", "start", "ids"],
                )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a file set: ``key``, ``start`` (ids of all documents before it)
    and ``ids`` (little-endian unsigned 32-bit integers). Raises on a damaged block."""
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    totals = {r.shard: r.n for r in segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect()}
    before, rows = 0, []
    for shard in sorted(totals):
        rows.append((shard, before))
        before += totals[shard]
    offsets = spark.createDataFrame(rows, "shard int, before long")
    return (
        segments.join(F.broadcast(offsets), "shard")
        .select("shard", "start", "before", "keys", "lengths", "table", "blocks")
        .mapInArrow(_documents, "key long, start long, ids binary")
        .withColumnRenamed("key", key)
    )
