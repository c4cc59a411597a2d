"""Vectorised word hashing over the UTF-8 bytes of Arrow text batches.

Both word rules used here are decided by single bytes (every byte of a non-ASCII
character is 0x80 or more), so words are found on the raw buffer of a batch, with
A-Z lower-cased through the same 256-entry table. Buffers are worked through in
slices that end between words, so memory follows the slice, not the batch or the
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_codes = np.arange(256, dtype=np.uint8)
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)

#: Bytes of words separated by white space: anything but 0x20 and 0x09-0x0D.
SPACED = ~((_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D)))
#: Bytes of words made of letters, digits and non-ASCII characters.
ALPHANUMERIC = ((LOWER >= 97) & (LOWER <= 122)) | ((_codes >= 48) & (_codes <= 57)) | (_codes >= 128)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


_BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1024)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return self.up, self.down


_POWERS = _Powers()


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a text column; NULL counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    if len(bounds) == 0:
        return raw[:0], np.zeros(1, dtype=np.int64)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(texts: pa.Array, most: int = 4 * SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``most`` bytes, for work that needs many times a text's size."""
    _, offsets = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield start, end
        start = end


def in_portions(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 8 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, by the bytes of a text column."""
    for batch in batches:
        for start, end in portions(batch[column], most):
            yield batch.slice(start, end - start)


def _slices(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut points about SLICE_BYTES apart that no word crosses."""
    start, total = 0, len(data)
    while start < total:
        end = min(start + SLICE_BYTES, total)
        while end < total:
            gap = np.flatnonzero(~is_word[data[end : end + 4096]])
            bound = offsets[np.searchsorted(offsets, end)]
            if len(gap) or bound <= end + 4096:
                end = min(end + int(gap[0]) if len(gap) else total, int(bound))
                break
            end += 4096
        end = min(end, total)
        yield start, end
        start = end


class Words:
    """The words of a batch of texts: hashes, byte spans, and the first word of each text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, is_word: np.ndarray = SPACED):
        self.data, self.offsets = text_buffer(column)
        hashes, starts, ends = [], [], []
        for lo, hi in _slices(self.data, self.offsets, is_word):
            piece = self.data[lo:hi]
            flags = np.zeros(len(piece) + 1, dtype=bool)
            flags[:-1] = is_word[piece]
            first, last = flags[:-1].copy(), flags[:-1] & ~flags[1:]
            first[1:] &= ~flags[:-2]
            # Texts follow each other without a gap: a text's edge also ends a word.
            edges = self.offsets[np.searchsorted(self.offsets, lo, "right") : np.searchsorted(self.offsets, hi)] - lo
            edges = np.unique(edges)
            first[edges] |= flags[edges]
            last[edges - 1] |= flags[edges - 1]
            a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
            up, down = _POWERS.of(len(piece) + 1)
            sums = np.zeros(len(piece) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[piece] * up[: len(piece)], out=sums[1:])
            hashes.append(mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)))
            starts.append(a + lo)
            ends.append(b + lo)
        empty = np.empty(0, dtype=np.int64)
        self.hashes = np.concatenate(hashes) if hashes else empty.astype(np.uint64)
        self.starts = np.concatenate(starts) if starts else empty
        self.ends = np.concatenate(ends) if ends else empty
        #: Words of text i: first[i] to first[i + 1].
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, i: int, j: int) -> bytes:
        """Words i to j - 1, lower-cased and joined by single spaces."""
        return b" ".join(LOWER[self.data[a:b]].tobytes() for a, b in zip(self.starts[i:j], self.ends[i:j], strict=True))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for j in range(size):
        out *= np.uint64(_BASE)
        out += hashes[j : j + n]
    return mix(out)
