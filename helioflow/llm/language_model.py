"""Language-model scores from a log-frequency Bloom filter of word pairs.

Word counts are exact. Pair counts are quantised to powers of two: a pair of level q is
in the filter q times, as (pair, 1) to (pair, q), and its count is found by asking for
one level after the other until the first miss. Counting, and building the filter, is
dealt over tasks by ranges of hashes. The model reaches the workers in small blocks, so
the driver never holds more than one of them. What the workers hold at once has a fixed
most size; a larger model takes several passes, whose answers are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioflow.llm.packing import counted, gathered, part_of, place_of
from helioflow.llm.words import SPACED, Words, in_portions, mix, portions, windows
from helioflow.session import checkpoint_root, work_dir

#: Most bytes of word counts and filters that a pass over the documents uses.
PASS_BYTES = 160 << 20
#: Bytes of them that go through the driver at once, unless one part holds more.
BLOCK_BYTES = 16 << 20
#: Bits of the filter for each level of each pair, and bits set for it.
BITS, SET = 10, 4
#: More levels than a 64-bit count can have.
LEVELS = 64
#: Share of the probability taken from pairs, where the first word is known.
PAIRS = 0.2

END = np.uint64(0x5EED)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with END after each text; and the number of tokens of each text."""
    found = Words(texts, SPACED)
    counts = found.counts
    out = np.full(len(found.hashes) + len(counts), END)
    out[np.arange(len(found.hashes)) + np.repeat(np.arange(len(counts)), counts)] = found.hashes
    return out, counts + 1


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; END stands before a text."""
    return windows(np.concatenate([[END], tokens]), 2)


def _probes(places: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair at one level: a hash that picks a 64-bit cell, and the bits set in it."""
    hashes = mix(places + np.uint64(level << 56))
    bits = np.zeros(len(places), dtype=np.uint64)
    for i in range(SET):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return hashes >> np.uint64(32), bits


def _build(part: int, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter of one part, as 64-bit cells."""
    levels = np.log2(np.maximum(counts, 1)).astype(np.int64) + 1
    cells = np.zeros(int(levels.sum()) * BITS // 64 + 1, dtype=np.uint64)
    places = keys.astype(np.uint64) | np.uint64(part << 32)
    for level in range(1, int(levels.max(initial=0)) + 1):
        cell, bits = _probes(places[levels >= level], level)
        np.bitwise_or.at(cells, cell * np.uint64(len(cells)) >> np.uint64(32), bits)
    return cells


class _Block:
    """Word counts and filters of parts ``low`` to ``high`` - 1 of ``parts``.

    Travels as byte strings, of which the arrays are views.
    """

    def __init__(self, parts: int, low: int, high: int, words: bytes, counts: bytes, cells: bytes, sizes: list[int]):
        self.state = parts, low, high, words, counts, cells, sizes
        self.parts, self.low, self.high = parts, low, high
        self.words, self.counts, self.cells = np.frombuffer(words, "<u8"), np.frombuffer(counts, "<i8"), np.frombuffer(cells, "<u8")
        #: Where the cells of each part begin, and the end.
        self.edges = np.concatenate([[0], np.cumsum(sizes)])

    def __reduce__(self):
        return _Block, self.state

    def _own(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes belong to this block, and their parts."""
        part = part_of(hashes, self.parts).astype(np.int64)
        own = np.flatnonzero((part >= self.low) & (part < self.high))
        return own, part[own]

    def add_word_counts(self, tokens: np.ndarray, counts: np.ndarray) -> None:
        """Set the counts of the tokens that this block knows."""
        own, _ = self._own(tokens)
        if len(self.words) and len(own):
            at = np.minimum(np.searchsorted(self.words, tokens[own]), len(self.words) - 1)
            known = self.words[at] == tokens[own]
            counts[own[known]] = self.counts[at[known]]

    def add_pair_levels(self, pairs: np.ndarray, levels: np.ndarray) -> None:
        """Set the levels of the pairs that this block's filter knows."""
        left, part = self._own(pairs)
        places, part = place_of(pairs[left], self.parts), part - self.low
        start, size = self.edges[part], np.diff(self.edges)[part].astype(np.uint64)
        for level in range(1, LEVELS + 1):
            if not len(left):
                break
            cell, bits = _probes(places, level)
            hit = self.cells[start + (cell * size >> np.uint64(32)).astype(np.int64)] & bits == bits
            left, places, start, size = left[hit], places[hit], start[hit], size[hit]
            levels[left] = level


_TABLE = "keys binary, counts binary, cells binary, total long, n long, part int"


def _counts(texts: DataFrame, parts: int) -> DataFrame:
    """A row for each part of the hashes: word counts in full, pair counts as a filter."""

    def deal(pairs: bool):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_portions(batches):
                tokens, _ = _tokens(batch["text"])
                yield counted(_pairs(tokens), parts) if pairs else counted(tokens, parts, "<u8")

        return count

    def row(part: int, keys: bytes, counts: bytes, cells: bytes, total: int, n: int) -> pa.RecordBatch:
        names = [c.split()[0] for c in _TABLE.split(", ")]
        values = [*(pa.array([b], pa.binary()) for b in (keys, counts, cells)), *(pa.array([v], pa.int64()) for v in (total, n)), pa.array([part], pa.int32())]
        return pa.RecordBatch.from_arrays(values, names)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, counts = gathered(batches, "<u8")
        if len(keys):
            yield row(part, keys.tobytes(), counts.astype("<i8").tobytes(), b"", int(counts.sum()), len(keys))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, counts = gathered(batches)
        if len(keys):
            yield row(part, b"", b"", _build(part, keys, counts).tobytes(), 0, 0)

    packed = "part int, keys binary, counts binary"
    dealt = [texts.mapInArrow(deal(kind), packed).repartitionById(parts, "part").mapInArrow(finish, _TABLE) for kind, finish in ((False, words), (True, pairs))]
    return dealt[0].union(dealt[1])


def _load(rows: list, parts: int, low: int, high: int) -> _Block:
    rows.sort(key=lambda r: r.part)
    sizes = [0] * (high - low)
    for r in rows:
        sizes[r.part - low] += len(r.cells) // 8
    words, counts, cells = (b"".join(r[column] for r in rows) for column in ("keys", "counts", "cells"))
    return _Block(parts, low, high, words, counts, cells, sizes)


def _asker(blocks: list, first: bool):
    """Adds what some blocks know of each token to earlier answers: 8 bytes of count, then 1 of level."""

    @F.arrow_udf("binary")
    def ask(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array((value for a, b in portions(texts) for value in answers(texts[a:b], known[a:b])), pa.binary())

    def answers(texts: pa.Array, known: pa.Array) -> Iterator[bytes]:
        tokens, sizes = _tokens(texts)
        pairs = _pairs(tokens)
        counts, levels = np.zeros(len(tokens), "<i8"), np.zeros(len(tokens), np.uint8)
        for block in blocks:
            block.value.add_word_counts(tokens, counts)
            block.value.add_pair_levels(pairs, levels)
        ends = np.cumsum(sizes)
        for begin, end, before in zip(ends - sizes, ends, known, strict=True):
            count, level = counts[begin:end], levels[begin:end]
            if not first:
                old = before.as_buffer()
                count = np.maximum(count, np.frombuffer(old, "<i8", end - begin))
                level = np.maximum(level, np.frombuffer(old, np.uint8, end - begin, 8 * (end - begin)))
            yield count.tobytes() + level.tobytes()

    return ask


def _summary(total: int, distinct: int, ends: int, pairs_share: float):
    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def summarise(known: pa.Array) -> pa.Array:
        rows = []
        for value in known:
            data = value.as_buffer()
            n = len(data) // 9
            count = np.frombuffer(data, "<i8", n).astype(np.float64)
            level = np.frombuffer(data, np.uint8, n, 8 * n).astype(np.float64)
            single = (count + 1) / (total + distinct + 1)
            before = np.concatenate([[ends], count[:-1]])
            # A level holds counts from 2 ** (level - 1) up to twice that.
            pair = np.where(level > 1, 1.4, 1) * np.exp2(level - 1) * (level > 0)
            both = (1 - pairs_share) * single + pairs_share * np.minimum(1, pair / np.maximum(before, 1))
            smoothed = np.where(before > 0, both, single)
            rows.append((n, int((count > 0).sum()), float(np.log10(single).sum()), float(np.log10(smoothed).sum())))
        columns = list(zip(*rows, strict=True)) or [(), (), (), ()]
        types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_tokens", "n_known", "base_score", "score"])

    return summarise


def with_scores(docs: DataFrame, training: Column, text: str = "text", pass_bytes: int = PASS_BYTES, block_bytes: int = BLOCK_BYTES, pairs_share: float = PAIRS) -> DataFrame:
    """Add ``lm``: log10 probabilities of each text by a model of the rows where ``training`` holds.

    Tokens are the words between white space, A-Z lower-cased, and one end for each
    text. The struct has ``n_tokens``; ``n_known``, tokens that occur in training;
    ``train_tokens``; ``base_score``, by add-one smoothed word counts; and ``score``, where
    each word's probability is mixed with that of following the word before it.
    NULL and empty texts are one end. Without training rows every word is equally unlikely.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "likelihoods") + "/model"
    _counts(docs.filter(training).select(F.col(text).alias("text")), parts).write.partitionBy("part").parquet(path)
    # Read by part, only the files of that part are opened.
    table = spark.read.schema(_TABLE).parquet(path)
    bytes_of = F.sum(F.octet_length("keys") + F.octet_length("counts") + F.octet_length("cells"))
    sizes = table.groupBy("part").agg(bytes_of.alias("bytes"), F.sum("total").alias("total"), F.sum("n").alias("n")).sort("part").collect()
    total, distinct = sum(r.total for r in sizes), sum(r.n for r in sizes)
    bytes_by_part = {r.part: r.bytes for r in sizes}
    scored = docs.withColumn("lm", F.lit(None).cast("binary"))
    ends = np.zeros(1, "<i8")
    for number, (low, high) in enumerate(_spans(bytes_by_part, 0, parts, pass_bytes)):
        blocks = []
        for first, last in _spans(bytes_by_part, low, high, block_bytes):
            block = _load(table.filter(F.col("part").between(first, last - 1)).collect(), parts, first, last)
            block.add_word_counts(np.array([END]), ends)
            blocks.append(spark.sparkContext.broadcast(block))
            del block
        if number:
            scored = scored.checkpoint()
        scored = scored.withColumn("lm", _asker(blocks, number == 0)(F.col(text), F.col("lm")))
    result = scored.withColumn("lm", _summary(total, distinct, int(ends[0]), pairs_share)("lm"))
    return result.withColumn("lm", F.col("lm").withField("train_tokens", F.lit(total).cast("long")))


def _spans(sizes: dict[int, int], low: int, high: int, most: int) -> list[tuple[int, int]]:
    """Consecutive ranges of parts from ``low`` to ``high`` that hold about ``most`` bytes each."""
    bounds, filled = [low], 0
    for part in range(low, high):
        size = sizes.get(part, 0)
        if filled and filled + size > most:
            bounds.append(part)
            filled = 0
        filled += size
    return list(zip(bounds, [*bounds[1:], high], strict=True))
