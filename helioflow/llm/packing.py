"""Hash tables dealt over tasks as packed arrays instead of rows.

Counting the n-grams of a corpus row by row costs 30 bytes and a sort step for each.
Here every Arrow batch sends one row per part with its hashes packed in a binary
column; a part holds one range of hashes, so low 32 bits identify a hash inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_32 = np.uint64(32)


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each hash; rises with the hash."""
    return (hashes >> _32) * np.uint64(parts) >> _32


def place_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part and low bits as one number: what a packed table knows of a hash."""
    return part_of(hashes, parts) << _32 | hashes & np.uint64(0xFFFFFFFF)


def edges_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """For ascending hashes, where each part begins, and the end."""
    return np.searchsorted(part_of(hashes, parts), np.arange(parts + 1, dtype=np.uint64))


def counted(hashes: np.ndarray, parts: int, keys: str = "<u4") -> pa.RecordBatch:
    """Rows ``part, keys, counts`` of a batch: distinct hashes and how often each occurs.

    ``keys``: as what hashes are kept, low 32 bits or (``<u8``) all of them.
    """
    values, counts = np.unique(hashes, return_counts=True)
    edges = edges_of(values, parts)
    low, counts = values.astype(keys), counts.astype("<u4")
    spans = [(n, a, b) for n, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([n for n, _, _ in spans], pa.int32()),
            pa.array([low[a:b].tobytes() for _, a, b in spans], pa.binary()),
            pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary()),
        ],
        ["part", "keys", "counts"],
    )


def gathered(batches: Iterator[pa.RecordBatch], kind: str = "<u4") -> tuple[int, np.ndarray, np.ndarray]:
    """All of one part: its number, ascending distinct keys, and summed counts."""
    part, keys, counts = 0, [], []
    for batch in batches:
        if len(batch):
            part = batch["part"][0].as_py()
        keys += [np.frombuffer(x.as_buffer(), kind) for x in batch["keys"]]
        counts += [np.frombuffer(x.as_buffer(), "<u4") for x in batch["counts"]]
    if not keys:
        return part, np.empty(0, kind), np.empty(0, np.int64)
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.diff(joined, prepend=~joined[:1]))
    return part, joined[first], np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), first)
