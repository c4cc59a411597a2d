"""Alignment of the tokens of two tokenizers, with corpus-wide counts of linked ids.

Both tokenizers cut the same bytes. Tokens whose bytes overlap are linked, and places
where both cut divide a text into groups. How many documents hold a pair of ids linked is
counted once for the whole corpus: the distinct pairs of each part get numbers from a
minimal perfect hash, and the counts of portions of the corpus are added up in a dense
vector in that order. A second pass aligns the documents again and looks the counts up,
checking each key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helioflow.llm.byte_pairs import SPLIT_PATTERN
from helioflow.llm.packing import counted, part_of
from helioflow.llm.perfect_hash import PerfectHash, build
from helioflow.llm.pieces import by_bytes
from helioflow.session import work_dir

#: Most bytes of hashes, keys and counts sent to the workers at once.
BLOCK_BYTES = 96 << 20
#: Tokens aligned at once.
PORTION = 1 << 18

_32 = np.uint64(32)
#: Odd multipliers that spread first ids over all parts, and back.
_SPREAD = 0x9E3779B1
_GATHER = pow(_SPREAD, -1, 1 << 32)


def byte_level_pieces(tokenizer: str) -> list[bytes]:
    """The byte strings of a byte-level BPE vocabulary by id, special tokens left out.

    Such files write each byte as one character: visible ones as themselves, the others
    from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    model = json.loads(tokenizer)
    special = {token["content"] for token in model["added_tokens"]}
    by_id = {i: bytes(map(byte_of.__getitem__, piece)) for piece, i in model["model"]["vocab"].items() if piece not in special}
    if sorted(by_id) != list(range(len(by_id))):
        raise ValueError("ids must run from 0 without gaps")
    return [by_id[i] for i in range(len(by_id))]


class Tokenizers:
    """Both tokenizers, built by each process on first use. Ids travel as ``kind``."""

    def __init__(self, byte_level: str, sentencepiece_model: bytes):
        self.files = byte_level, sentencepiece_model

    def __reduce__(self):
        return Tokenizers, self.files

    @cached_property
    def first_pieces(self) -> list[bytes]:
        return byte_level_pieces(self.files[0])

    @cached_property
    def first(self):
        import tiktoken

        # Merging by rank is what such a file's merges say, as ids follow their order.
        ranks = {piece: i for i, piece in enumerate(self.first_pieces)}
        return tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def second(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def second_pieces(self) -> list[bytes]:
        model = self.second
        texts = map(model.id_to_piece, range(model.get_piece_size()))
        return [bytes([int(t[3:5], 16)]) if model.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(p) for p in pieces]) for pieces in (self.first_pieces, self.second_pieces))

    @cached_property
    def kind(self) -> str:
        return "<u2" if max(len(self.first_pieces), len(self.second_pieces)) <= 1 << 16 else "<u4"

    @cached_property
    def numerals(self) -> np.ndarray:
        """Ids in decimal, each followed by a mark: rows are ``,`` ``|`` and ``;``."""
        ids = range(max(len(self.first_pieces), len(self.second_pieces)))
        return np.array([[f"{i}{mark}".encode() for i in ids] for mark in ",|;"])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of both, or none where the tokens do not join to a space and the text."""
        pairs = []
        for group in by_bytes(t.as_py() for t in texts):
            spaced = [" " + text for text in group]
            for text, plain, other in zip(spaced, self.first.encode_ordinary_batch(spaced, num_threads=1), self.second.encode(group, num_threads=1), strict=True):
                whole = text.encode()
                same = len(whole) > 1 and all(b"".join(map(p.__getitem__, ids)) == whole for p, ids in ((self.first_pieces, plain), (self.second_pieces, other)))
                pairs.append([np.array(ids if same else [], self.kind).tobytes() for ids in (plain, other)])
        return pa.StructArray.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])


class _Aligned:
    """The links and groups of a portion of documents, from the ids of both tokenizers."""

    def __init__(self, batch: pa.RecordBatch, tokenizers: Tokenizers):
        width = np.dtype(tokenizers.kind).itemsize
        self.ids, self.firsts, ends = [], [], []
        for column, lengths in zip(("a", "b"), tokenizers.lengths, strict=True):
            joined = b"".join(batch[column].to_pylist())
            ids = np.frombuffer(joined, tokenizers.kind).astype(np.int64)
            self.ids.append(ids)
            #: Tokens of document i: firsts[i] to firsts[i + 1].
            sizes = pc.binary_length(batch[column]).to_numpy(zero_copy_only=False) // width
            self.firsts.append(np.concatenate([[0], np.cumsum(sizes)]))
            ends.append(np.cumsum(lengths[ids]))
        a, b = ends
        # Each stretch of bytes between two cuts lies in one token of each kind.
        cuts = np.sort(np.concatenate([a, b]), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=-1) > 0]
        at = [np.searchsorted(e, cuts) for e in ends]
        self.keys = (self.ids[0][at[0]].astype(np.uint64) * np.uint64(_SPREAD) & np.uint64(0xFFFFFFFF)) << _32 | self.ids[1][at[1]].astype(np.uint64)
        #: Links of document i, like its tokens.
        self.links = np.searchsorted(at[0], self.firsts[0])
        shared = np.flatnonzero(b[np.minimum(np.searchsorted(b, a), max(0, len(b) - 1))] == a) if len(a) else at[0]
        #: The last tokens of each group.
        self.last = shared, np.searchsorted(b, a[shared])
        self.groups = np.searchsorted(shared, self.firsts[0])

    def listings(self, tokenizers: Tokenizers) -> Iterator[str]:
        """SHA-256 of each document's groups, ids in decimal; '' without tokens."""
        (a, b), (last_a, last_b) = self.ids, self.last
        marks = [np.zeros(len(ids), dtype=np.int64) for ids in (a, b)]
        marks[0][last_a], marks[1][last_b] = 1, 2
        # Before a token of the first kind stand the second kind's tokens of earlier groups, and so on.
        group_a = np.searchsorted(last_a, np.arange(len(a)))
        group_b = np.searchsorted(last_b, np.arange(len(b)))
        until_a, until_b = np.concatenate([[0], last_b + 1]), last_a + 1
        written = np.empty(len(a) + len(b), dtype=tokenizers.numerals.dtype)
        written[np.arange(len(a)) + until_a[group_a]] = tokenizers.numerals[marks[0], a]
        written[np.arange(len(b)) + until_b[group_b]] = tokenizers.numerals[marks[1], b]
        for start, end in zip(self.firsts[0] + self.firsts[1], (self.firsts[0] + self.firsts[1])[1:], strict=False):
            # Numerals are padded with zero bytes; the last mark ends no group.
            yield sha256(written[start:end].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if end > start else ""


def _in_portions(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about PORTION tokens of the first kind."""
    filled = np.cumsum(pc.binary_length(batch["a"]).to_numpy(zero_copy_only=False) // width)
    start = 0
    while start < len(batch):
        before = filled[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(filled, before + PORTION, "right")))
        yield batch.slice(start, end - start)
        start = end


_TABLE = "part int, sizes array<int>, bits binary, keys binary, counts binary"


def _pair_counts(encoded: DataFrame, tokenizers, parts: int) -> DataFrame:
    """For each part of the first ids: a perfect hash of its pairs, and in its order keys and counts.

    A count is doubled, plus 1 if no other pair with the same first id has more.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _in_portions(batch, np.dtype(tokenizers.value.kind).itemsize):
                found = _Aligned(rows, tokenizers.value)
                spans = zip(found.links[:-1], found.links[1:], strict=True)
                distinct = [np.unique(found.keys[start:end]) for start, end in spans]
                yield counted(np.concatenate(distinct), parts, "<u8")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = 0, []
        for batch in batches:
            for number, keys, counts in zip(*(batch[c] for c in ("part", "keys", "counts")), strict=True):
                part = number.as_py()
                rows.append((np.frombuffer(keys.as_py(), "<u8"), np.frombuffer(counts.as_py(), "<u4")))
        if not rows:
            return
        distinct = np.unique(np.concatenate([keys for keys, _ in rows]))
        sizes, bits = build(distinct)
        number = PerfectHash([sizes], bits)
        keys, total = np.empty(len(distinct), "<u8"), np.zeros(len(distinct), "<i8")
        keys[number(distinct, np.zeros(len(distinct), np.int64))] = distinct
        for some, counts in rows:
            total[number(some, np.zeros(len(some), np.int64))] += counts
        firsts, which = np.unique(keys >> _32, return_inverse=True)
        most = np.zeros(len(firsts), "<i8")
        np.maximum.at(most, which, total)
        values = [[part], [sizes], [bits.tobytes()], [keys.tobytes()], [(total * 2 + (total == most[which])).tobytes()]]
        types = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], ["part", "sizes", "bits", "keys", "counts"])

    dealt = encoded.select("tokens.a", "tokens.b").mapInArrow(pairs, "part int, keys binary, counts binary")
    return dealt.repartitionById(parts, "part").mapInArrow(add_up, _TABLE)


class _Counts:
    """Counts of the pairs of some parts. Travels as byte strings, of which the arrays are views."""

    def __init__(self, parts: int, numbers: list[int], sizes: list[list[int]], bits: bytes, keys: bytes, counts: bytes):
        self.state = parts, numbers, sizes, bits, keys, counts
        self.parts = parts
        #: The place of each part in this block, or -1.
        self.place = np.full(parts, -1)
        self.place[numbers] = np.arange(len(numbers))
        self.keys, self.counts = np.frombuffer(keys, "<u8"), np.frombuffer(counts, "<i8")

    def __reduce__(self):
        return _Counts, self.state

    @cached_property
    def number(self) -> PerfectHash:
        return PerfectHash(self.state[2], np.frombuffer(self.state[3], "<u8"))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The counts of ``keys``; 0 for those of other blocks."""
        place = self.place[part_of(keys, self.parts).astype(np.int64)]
        own = np.flatnonzero(place >= 0)
        at = self.number(keys[own], place[own])
        if not np.array_equal(self.keys[at], keys[own]):
            raise RuntimeError("documents hold pairs of ids that were not counted")
        out = np.zeros(len(keys), dtype=np.int64)
        out[own] = self.counts[at]
        return out


_COUNTED = "n_best long, count_sum long"
_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " + _COUNTED


def _summary(tokenizers, counts, whole: bool):
    """What is known of each document: all of it, or (not ``whole``) only what one block of counts tells."""

    @F.arrow_udf(_FIELDS if whole else _COUNTED)
    def summarise(a: pa.Array, b: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([a, b], ["a", "b"])
        columns: dict[str, list] = {}
        for rows in _in_portions(batch, np.dtype(tokenizers.value.kind).itemsize):
            found = _Aligned(rows, tokenizers.value)
            values = counts.value.of(found.keys)
            known = {}
            if whole:
                sizes = {"n_a": found.firsts[0], "n_b": found.firsts[1], "n_groups": found.groups, "n_links": found.links}
                known = {name: np.diff(edges) for name, edges in sizes.items()} | {"groups_sha256": found.listings(tokenizers.value)}
            for name, each in (("n_best", values & 1), ("count_sum", values >> 1)):
                known[name] = np.diff(np.concatenate([[0], np.cumsum(each)])[found.links])
            for name, column in known.items():
                columns.setdefault(name, []).extend(column)
        names = [field.split()[0] for field in (_FIELDS if whole else _COUNTED).split(", ")]
        types = [pa.string() if name == "groups_sha256" else pa.int64() for name in names]
        return pa.StructArray.from_arrays([pa.array(columns.get(n, []), t) for n, t in zip(names, types, strict=True)], names)

    return summarise


def _load(table: DataFrame, parts: int, low: int, high: int) -> _Counts:
    rows = table.filter(F.col("part").between(low, high - 1)).sort("part").toArrow()
    joined = [b"".join(v.as_buffer() for v in rows[c]) for c in ("bits", "keys", "counts")]
    return _Counts(parts, rows["part"].to_pylist(), rows["sizes"].to_pylist(), *joined)


def read_tokenizers(byte_level_path: str, sentencepiece_path: str) -> Tokenizers:
    with open(byte_level_path, encoding="utf-8") as first, open(sentencepiece_path, "rb") as second:
        return Tokenizers(first.read(), second.read())


def with_alignment(docs: DataFrame, tokenizers: Tokenizers, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with column ``alignment`` in place of the text.

    The first tokenizer (byte-level BPE) encodes a space and the text, the second
    (sentencepiece, which adds that space itself) the text; strings of special tokens are
    plain text. The struct holds ``n_a`` and ``n_b``, the tokens of each; ``n_groups``;
    ``n_links``, pairs of overlapping tokens; ``groups_sha256`` of ``a1,a2|b1;a3|b2,b3``, the
    ids of each group; ``n_best``, links whose pair is in as many documents as any pair with
    the same first id; and ``count_sum``, the documents of each link's pair, added up.

    A text that is NULL or empty, or that one of the two does not keep byte for byte, has
    no tokens: zeros and ''. Repeated rows count as documents of their own.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizers)
    rest = [c for c in docs.columns if c not in (text, "alignment")]

    @F.arrow_udf("a binary, b binary")
    def encode(texts: pa.Array) -> pa.Array:
        return shared.value.encode(texts)

    path = work_dir(spark, "alignment") + "/ids"
    others = F.struct(*rest) if rest else F.lit(None).cast("string")
    tokens = encode.asNondeterministic()(F.col(text))
    docs.select(others.alias("others"), F.monotonically_increasing_id().alias("row"), tokens.alias("tokens")).write.parquet(path)
    encoded = spark.read.parquet(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table_path = path.removesuffix("ids") + "counts"
    _pair_counts(encoded, shared, parts).write.parquet(table_path)
    table = spark.read.schema(_TABLE).parquet(table_path)
    sizes = table.select("part", sum(F.octet_length(c) for c in ("bits", "keys", "counts")).alias("bytes")).sort("part").collect()
    bounds, filled = [0], 0
    for row in sizes:
        if filled and filled + row.bytes > block_bytes:
            bounds.append(row.part)
            filled = 0
        filled += row.bytes
    bounds.append(parts)
    result = None
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        counts = spark.sparkContext.broadcast(_load(table, parts, low, high))
        summary = _summary(shared, counts, result is None).asNondeterministic()("tokens.a", "tokens.b")
        if result is None:
            result = encoded.select("others", "row", summary.alias("alignment"))
            continue
        more = encoded.select("row", summary.alias("more")).checkpoint()
        both = [F.col(f"alignment.{c}") + F.col(f"more.{c}") for c in ("n_best", "count_sum")]
        result = result.join(more, "row").withColumn("alignment", F.col("alignment").withField("n_best", both[0]).withField("count_sum", both[1])).drop("more")
    return result.select("others.*", "alignment") if rest else result.select("alignment")
