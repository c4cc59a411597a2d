"""Byte-level BPE encoding and decoding through a generated sentencepiece model.

A rank file lists byte strings with their merge ranks. Each byte string is written
as text, one printable character per byte, and becomes a piece scored by its
negative rank; with identity normalisation sentencepiece then merges exactly as the
ranks say. Texts are first cut by the vocabulary's split pattern. Decoding maps ids
back to their byte strings.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from helioflow.llm.pieces import PieceCache, by_bytes, spaced_pieces

#: How the vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: One character per byte, from U+0100 on: none is white space or combining.
BYTE_CHARACTERS = [chr(0x100 + b) for b in range(256)]
_TO_CHARACTERS = dict(enumerate(BYTE_CHARACTERS))


def read_ranks(data: bytes) -> list[bytes]:
    """Byte strings by rank, from the text of a rank file (base64 string, space, rank)."""
    ranks = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in data.splitlines() if line)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message: text or message, integer, or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of ``pieces``.

    Byte strings become pieces of ``BYTE_CHARACTERS`` scored by negative rank. The
    unknown piece that the format requires comes last and is never produced, since
    every single byte is a piece.
    """
    missing = set(range(256)) - {p[0] for p in pieces if len(p) == 1}
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    normal, unknown, bpe = 1, 2, 2
    out = bytearray()
    for rank, piece in enumerate(pieces):
        text = "".join(map(_TO_CHARACTERS.__getitem__, piece)).encode()
        out += _field(1, _field(1, text) + _field(2, float(-rank)) + _field(3, normal))
    out += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    no_id = (1 << 64) - 1
    out += _field(2, _field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces)) + b"".join(_field(n, no_id) for n in (41, 42, 43)))
    out += _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return bytes(out)


class BytePairs:
    """Encoder for one vocabulary; ids travel as little-endian 32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        import sentencepiece

        self.pieces = read_ranks(ranks)
        self.whole = {p: struct.pack("<I", i) for i, p in enumerate(self.pieces)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.pieces))
        self.split = regex.compile(pattern).findall
        self.cuttable = pattern == SPLIT_PATTERN
        self.cache = PieceCache()

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of texts that are cut by the pattern here; each distinct part is merged once."""
        cut = [self.split(piece) for piece in pieces]
        ids = {part: self.whole.get(part.encode()) for part in set(chain.from_iterable(cut))}
        rest = [part for part, known in ids.items() if known is None]
        merged = self.model.encode(["".join(map(_TO_CHARACTERS.__getitem__, part.encode())) for part in rest], num_threads=1)
        ids.update(zip(rest, (struct.pack(f"<{len(m)}I", *m) for m in merged), strict=True))
        return [b"".join(map(ids.__getitem__, parts)) for parts in cut]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; NULL as the empty text."""
        for group in by_bytes(texts):
            cut = [spaced_pieces(text) if self.cuttable else None for text in group]
            distinct = set().union(*filter(None, cut))
            ids = dict(zip(distinct, self.cache.look_up(distinct, self._encode), strict=True))
            for text, pieces in zip(group, cut, strict=True):
                yield self._encode([text])[0] if pieces is None else b"".join(map(ids.__getitem__, pieces))


class _Vocabulary:
    """A rank file's text, and what each process builds of it on first use.

    It is broadcast, so a worker that goes on with another job lets go of all this.
    """

    def __init__(self, ranks: bytes, pattern: str):
        self.ranks, self.pattern = ranks, pattern

    @cached_property
    def encoder(self) -> BytePairs:
        return BytePairs(self.ranks, self.pattern)

    @cached_property
    def pieces(self) -> list[bytes]:
        return read_ranks(self.ranks)


def decoded(ids: bytes, pieces: list[bytes]) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(pieces.__getitem__, memoryview(ids).cast("I")))


class BytePairColumns(NamedTuple):
    """Functions from a column to a column."""

    encode: Callable[..., Column]
    decode: Callable[..., Column]
    round_trip: Callable[..., Column]


def byte_pair_columns(spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN) -> BytePairColumns:
    """The column functions of one vocabulary.

    ``encode`` turns text into ids as one binary value of little-endian unsigned
    32-bit integers (NULL and empty text: no ids); ``decode`` turns such a value into
    the text's UTF-8 bytes. ``round_trip`` does both in one Python worker and gives a
    struct of ``ids`` and ``decoded``. The rank file is read once, here, and sent to
    the workers.
    """
    with open(ranks_path, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(_Vocabulary(file.read(), pattern))

    def ids_of(text: pa.Array) -> pa.Array:
        return pa.array(vocabulary.value.encoder.encode(t.as_py() for t in text), pa.binary())

    def bytes_of(ids: pa.Array, pieces: list[bytes]) -> pa.Array:
        return pa.array((decoded(i.as_buffer() or b"", pieces) for i in ids), pa.binary())

    @F.arrow_udf("binary")
    def encode(text: pa.Array) -> pa.Array:
        return ids_of(text)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return bytes_of(ids, vocabulary.value.pieces)

    @F.arrow_udf("ids binary, decoded binary")
    def round_trip(text: pa.Array) -> pa.Array:
        ids = ids_of(text)
        return pa.StructArray.from_arrays([ids, bytes_of(ids, vocabulary.value.encoder.pieces)], ["ids", "decoded"])

    # Spark may compute a deterministic function again for each use of its result, which
    # would encode the texts several times.
    return BytePairColumns(encode.asNondeterministic(), decode, round_trip.asNondeterministic())
