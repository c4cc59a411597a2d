"""Removal of benchmark passages from training documents.

Benchmark texts become normalised windows of consecutive words. Their hashes go to
every worker; documents are scanned window by window, and each hash hit is compared
word by word before it counts. A benchmark too large for one broadcast is scanned for
in several blocks, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioflow.llm.columns import unused_name
from helioflow.llm.words import ALPHANUMERIC, Words, portions, windows

WINDOW = 13
#: Distinct windows sent to the workers at once, about 200 bytes each.
BLOCK_WINDOWS = 1_000_000


def benchmark_windows(items: DataFrame, key: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``size, hash, words, items``: each distinct window with the items that hold it.

    An item of fewer words than ``window`` is one window; one without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Words(batch["text"], ALPHANUMERIC)
            rows: dict[str, list] = {"size": [], "hash": [], "words": [], "item": []}
            for item, lo, hi in zip(batch["item"].to_pylist(), found.first[:-1], found.first[1:], strict=True):
                size = min(window, int(hi - lo))
                hashes = windows(found.hashes[lo:hi], size).view(np.int64) if size else []
                for i, value in enumerate(hashes):
                    rows["size"].append(size)
                    rows["hash"].append(value)
                    rows["words"].append(found.text_of(lo + i, lo + i + size))
                    rows["item"].append(item)
            yield pa.RecordBatch.from_pydict(rows, pa.schema([("size", pa.int32()), ("hash", pa.int64()), ("words", pa.binary()), ("item", pa.string())]))

    rows = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "size int, hash long, words binary, item string").groupBy("size", "hash", "words").agg(F.collect_set("item").alias("items"))


class _Index:
    """Windows of one block by size: sorted hashes, and what each stands for."""

    def __init__(self, rows: list) -> None:
        self.known: dict[int, dict[bytes, list[str]]] = {}
        for r in rows:
            self.known.setdefault(r.size, {})[bytes(r.words)] = r.items
        self.hashes = {n: np.unique(np.array([r.hash for r in rows if r.size == n], dtype=np.int64).view(np.uint64)) for n in self.known}

    def hits(self, found: Words) -> Iterator[tuple[int, int, list[str]]]:
        """``(first word, size, items)`` of every occurrence inside one text, by word."""
        for size, hashes in self.hashes.items():
            values = windows(found.hashes, size)
            at = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
            for i in np.flatnonzero(hashes[at] == values):
                doc = np.searchsorted(found.first, i, "right") - 1
                if i + size <= found.first[doc + 1]:
                    items = self.known[size].get(found.text_of(i, i + size))
                    if items is not None:
                        yield int(i), size, items


_RESULT = "struct<n_words:long,spans:array<struct<start:int,end:int,from:int,to:int>>,items:array<string>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("from", pa.int32()), ("to", pa.int32())])


def _scan(index: _Index, texts: pa.Array) -> pa.Array:
    found = Words(texts, ALPHANUMERIC)
    hit = np.zeros(len(found.hashes) + 1, dtype=np.int32)
    items: list[set[str]] = [set() for _ in range(len(found))]
    for i, size, names in index.hits(found):
        hit[i] += 1
        hit[i + size] -= 1
        items[np.searchsorted(found.first, i, "right") - 1].update(names)
    covered = np.cumsum(hit) > 0
    spans = []
    for n, names in enumerate(items):
        lo, hi, runs = found.first[n], found.first[n + 1], []
        if names:
            edges = np.flatnonzero(np.diff(covered[lo:hi].astype(np.int8), prepend=0, append=0))
            text = found.offsets[n]
            for a, b in edges.reshape(-1, 2):
                runs.append({"start": a, "end": b, "from": found.starts[lo + a] - text, "to": found.ends[lo + b - 1] - text})
        spans.append(runs)
    columns = [pa.array(found.counts, pa.int64()), pa.array(spans, pa.list_(_SPAN)), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
    return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, block: int = BLOCK_WINDOWS, to: str = "contamination"
) -> DataFrame:
    """Add column ``to``: what of each document occurs in ``benchmark`` (``item_id, text``).

    A struct of ``n_words``; ``spans``, the hit stretches as word positions ``start``
    to ``end`` and byte positions ``from`` to ``to``; and ``items``, the distinct ids (as
    text, NULL as '') of the items with a window in the document, sorted. NULL and empty
    texts have no words and no hits; so does everything if the benchmark is empty.
    """
    spark = docs.sparkSession
    known = benchmark_windows(benchmark, window=window)
    blocks = max(1, -(-known.count() // block))
    parts: list[Column] = []
    for n in range(blocks):
        rows = known.filter(F.pmod("hash", F.lit(blocks)) == n).collect()
        index = spark.sparkContext.broadcast(_Index(rows))
        # Each block's index stays alive through its own function.
        parts.append(_finder(index)(F.col(text)))
    if blocks == 1:
        return docs.withColumn(to, parts[0])
    names = [unused_name(docs, f"block_{n}") for n in range(blocks)]
    found = docs.withColumns(dict(zip(names, parts, strict=True)))
    merged = F.struct(
        F.col(names[0])["n_words"].alias("n_words"),
        F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names]))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names])))).alias("items"),
    )
    return found.withColumn(to, merged).drop(*names)


def _finder(index):
    @F.arrow_udf(_RESULT)
    def find(texts: pa.Array) -> pa.Array:
        found = [_scan(index.value, texts[a:b]) for a, b in portions(texts)]
        return pa.concat_arrays(found or [_scan(index.value, texts)])

    return find


def hit_words(contamination: Column | str) -> Column:
    """How many words lie in hit stretches; stretches from several blocks may overlap."""
    spans = (F.col(contamination) if isinstance(contamination, str) else contamination)["spans"]
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))

    def add(total: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], total["end"]))
        return F.struct((total["hit"] + fresh).alias("hit"), F.greatest(total["end"], span["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda total: total["hit"].cast("long"))


def is_contaminated(contamination: Column | str) -> Column:
    """Whether at least one word in twenty is hit."""
    column = F.col(contamination) if isinstance(contamination, str) else contamination
    hit = hit_words(column)
    return (hit > 0) & (hit * 20 >= column["n_words"])


def decontaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", spans_only: bool = False) -> DataFrame:
    """``docs`` without contaminated documents, or with only their hit stretches cut out.

    Documents below the threshold stay as they are in either case.
    """
    hits = unused_name(docs, "contamination")
    found = with_contamination(docs, benchmark, text, to=hits)
    if not spans_only:
        return found.filter(~is_contaminated(hits)).select(*docs.columns)
    data = F.encode(text, "UTF-8")
    start = F.struct(F.lit(0).alias("at"), F.encode(F.lit(""), "UTF-8").alias("kept"))

    def skip(done: Column, span: Column) -> Column:
        piece = F.substring(data, done["at"] + 1, F.greatest(F.lit(0), span["from"] - done["at"]))
        return F.struct(F.greatest(done["at"], span["to"]).alias("at"), F.concat(done["kept"], piece).alias("kept"))

    def finish(done: Column) -> Column:
        return F.decode(F.concat(done["kept"], F.substring(data, done["at"] + 1, F.octet_length(text))), "UTF-8")

    cut = F.aggregate(F.col(hits)["spans"], start, skip, finish)
    return found.withColumn(text, F.when(is_contaminated(hits), cut).otherwise(F.col(text))).select(*docs.columns)
