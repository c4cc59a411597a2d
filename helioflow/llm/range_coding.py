"""Static range asymmetric numeral system over token ids, vectorised across lanes.

A block of ids is dealt round-robin to many lanes, each with a 64-bit state. All
lanes share one output of 32-bit words: at every step the lanes that overflow write
one word each, in lane order, which is also the order in which the decoder needs
them. Frequencies come from a table that several blocks share.
"""

from __future__ import annotations

import zlib

import numpy as np

LOW = np.uint64(1 << 31)
STEPS, MOST_LANES = 256, 4096
BLOCK = STEPS * MOST_LANES
_32 = np.uint64(32)


class FrequencyTable:
    """Frequencies of ids scaled to a sum of ``2 ** bits``, at least 1 for each id that occurs."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray, bits: int):
        self.ids, self.frequencies, self.bits = ids, frequencies, bits
        self.starts = np.cumsum(frequencies) - frequencies
        self.of_slot = np.repeat(np.arange(len(ids)), frequencies.astype(np.int64))

    @classmethod
    def of(cls, tokens: np.ndarray) -> FrequencyTable:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        counts = counts[ids]
        bits = min(24, max(8, int(len(ids) - 1).bit_length() + 4))
        scaled = np.maximum(1, counts * (1 << bits) // counts.sum())
        spare = (1 << bits) - int(scaled.sum())
        order = np.argsort(-scaled, kind="stable")
        while spare < 0:  # the ones given to rare ids come out of the most frequent
            take = np.minimum(scaled[order] // 2, -(spare // len(ids)))
            take = np.where(np.cumsum(take) <= -spare, take, 0)
            if not take.any():
                take[0] = min(-spare, scaled[order[0]] - 1)
            scaled[order] -= take
            spare += int(take.sum())
        scaled[order[0]] += spare
        return cls(ids.astype(np.uint32), scaled.astype(np.uint64), bits)

    def to_bytes(self) -> bytes:
        steps = np.diff(self.ids, prepend=np.uint32(0)).astype("<u4")
        return bytes([self.bits]) + zlib.compress(steps.tobytes() + self.frequencies.astype("<u4").tobytes(), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        steps, frequencies = np.frombuffer(zlib.decompress(data[1:]), dtype="<u4").reshape(2, -1)
        return cls(np.cumsum(steps, dtype=np.uint32), frequencies.astype(np.uint64), data[0])


def encode(tokens: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """``(states, words)`` of one block of at least one and at most BLOCK ids."""
    lanes = min(MOST_LANES, max(1, len(tokens) // STEPS))
    steps = -(-len(tokens) // lanes)
    place = np.zeros(int(table.ids[-1]) + 1, dtype=np.int64)
    place[table.ids] = np.arange(len(table.ids))
    symbols = np.full(steps * lanes, int(np.argmax(table.frequencies)), dtype=np.int64)
    symbols[: len(tokens)] = place[tokens]
    frequencies = table.frequencies[symbols].reshape(steps, lanes)
    starts = table.starts[symbols].reshape(steps, lanes)
    bits, room = np.uint64(table.bits), np.uint64(63 - table.bits)
    state = np.full(lanes, LOW)
    words = []
    for f, start in zip(frequencies[::-1], starts[::-1], strict=True):
        full = state >= f << room
        words.append(state[full].astype("<u4"))
        state = np.where(full, state >> _32, state)
        times = state // f
        state = (times << bits) + (state - times * f) + start
    return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))


def decode(states: bytes, words: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The ``count`` ids of one block."""
    state = np.frombuffer(states, dtype="<u8").copy()
    stream = np.frombuffer(words, dtype="<u4").astype(np.uint64)
    steps = -(-count // len(state))
    bits, mask = np.uint64(table.bits), np.uint64((1 << table.bits) - 1)
    out = np.empty((steps, len(state)), dtype=np.int64)
    at = 0
    for row in out:
        slot = state & mask
        row[:] = symbol = table.of_slot[slot]
        state = table.frequencies[symbol] * (state >> bits) + slot - table.starts[symbol]
        low = np.flatnonzero(state < LOW)
        state[low] = state[low] << _32 | stream[at : at + len(low)]
        at += len(low)
    return table.ids[out.ravel()[:count]]
