"""Token counts of whole texts, for budgets and length filters.

Texts are taken in portions of about equal bytes. Each is cut at white space where the
tokenizer drops it, and before marks that end a piece where it never joins them to the
word. What a worker has not met yet is encoded together, and only lengths leave the
Arrow function.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioflow.llm.pieces import PieceCache, by_bytes
from helioflow.llm.words import portions

#: Stands between pieces that are encoded as one text; texts hardly ever hold it.
MARK = "\x01"
#: Letters and digits, and marks that may close a piece after them: "word," holds the same word as "word".
LETTERS = string.digits + string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
CLOSING = "!#$%&*,.:;?"
_CLOSED = f"([{LETTERS}])([{CLOSING}]+)$"
#: Characters of pieces that are encoded as one text.
JOINED = 1 << 14
#: Texts of so many bytes are cut together; pieces per generation of the cache.
PORTION, CACHED = 8 << 20, 500_000


def _joined(parts: pa.ListArray, ids_of: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """The ids of each list of strings as one value; ``ids_of`` gets the distinct strings."""
    coded = parts.values.dictionary_encode()
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids_of(coded.dictionary).take(coded.indices)), b"")


class WordTokenizer:
    """A tokenizer file with a cache of the ids of each piece between white space.

    Ids are little-endian and of type ``kind``: 16-bit integers if the vocabulary allows.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.cache = PieceCache(CACHED)
        one, two, both, mark, marked = self._ids(["Ab,", " Ab,\n", "Ab, Ab,", MARK, f"Ab, {MARK} Ab,"])
        #: Whether texts may be cut at white space; other tokenizers take them whole.
        self.cuttable = one == two and both == one + one
        #: Whether closing marks may be cut off a piece.
        self.parts_closing = self.cuttable and self._parts_closing()
        #: The one id of MARK, if it has one.
        self.mark = mark[0] if len(mark) == 1 and marked == one + mark + one else None

    def _parts_closing(self) -> bool:
        """Whether a mark after a letter always begins a new word for the tokenizer's model."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        if split is None or set(added) & set(CLOSING):
            return False
        glued, apart = (" ".join(a + gap + b for a in LETTERS for b in CLOSING) for gap in ("", " "))
        words = [[w for w, _ in split.pre_tokenize_str(normal.normalize_str(t) if normal else t)] for t in (glued, apart)]
        return words[0] == words[1]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _each(self, texts: list[str]) -> Iterator[bytes]:
        return (np.array(ids, self.kind).tobytes() for ids in self._ids(texts))

    def _pieces(self, pieces: list[str]) -> Iterator[bytes]:
        """Ids of each piece; a call for every single one would take twice as long."""
        for group in by_bytes(pieces, JOINED):
            ids = np.array(self._ids([f" {MARK} ".join(group)])[0], self.kind)
            marks = np.flatnonzero(ids == self.mark) if self.mark is not None else ids[:0]
            if len(marks) != len(group) - 1:  # a piece holds the mark itself
                yield from self._each(group)
                continue
            data, width = ids.tobytes(), self.kind.itemsize
            starts, ends = [0, *((marks + 1) * width).tolist()], [*(marks * width).tolist(), len(data)]
            yield from (data[a:b] for a, b in zip(starts, ends, strict=True))

    def _portion(self, texts: pa.Array) -> pa.Array:
        if not self.cuttable:
            return pa.array(self._each(texts.to_pylist()), pa.binary())
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        return _joined(pieces, self._without_closing if self.parts_closing else self._looked_up)

    def _without_closing(self, pieces: pa.Array) -> pa.Array:
        return _joined(pc.split_pattern(pc.replace_substring_regex(pieces, _CLOSED, r"\1 \2"), " "), self._looked_up)

    def _looked_up(self, pieces: pa.Array) -> pa.Array:
        # By way of numpy, strings reach Python many times faster than with to_pylist.
        return pa.array(self.cache.look_up(pieces.to_numpy(zero_copy_only=False).tolist(), self._pieces), pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as one binary value; NULL as the empty text."""
        found = [self._portion(texts.slice(start, end - start).fill_null("")) for start, end in portions(texts, PORTION)]
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())


@lru_cache(maxsize=1)
def word_tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(spec)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_path`` is a tokenizers JSON file, read once here. No tokens are added
    at a text's ends; special strings inside texts count as the tokenizer counts them.
    NULL and empty texts have 0 bytes and 0 tokens. Other columns stay; columns that
    already have one of the three names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(spec.value)
        return pc.divide(pc.binary_length(tokenizer.encode(texts)), tokenizer.kind.itemsize).cast(pa.int64())

    n_tokens = count(F.col(text))
    return docs.withColumns(
        {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )
