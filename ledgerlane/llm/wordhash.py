"""64-bit hashes of the words of many texts at once.

A batch of texts is one byte array to numpy: word ends are found with a lookup
table and every word's polynomial hash is a difference of running sums.  ASCII
letters count as lower case; words are separated by space and characters 9-13.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# A fixed odd random number for every byte; upper-case ASCII letters have those of lower-case ones.
BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64 up to the exponent ``2**bits``."""
    out = np.ones(1, np.uint64)
    for i in range(bits + 1):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << i, 1 << 64))])
    return out


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin (with the end appended).

    Null texts have no words.
    """
    binary = texts.fill_null("").cast(pa.large_string()).cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(binary) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0] if len(binary) else np.zeros(1, np.int64)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(binary) + 1, np.int64)
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bits = max(16, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTES[data] * _powers(BASE, bits)[: len(data)], out=sums[1:])
    hashes = (sums[last] - sums[first]) * _powers(pow(BASE, -1, 1 << 64), bits)[first]
    return mix(hashes), np.searchsorted(first, offsets)


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 21) -> list[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each, one row at least."""
    lengths = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(lengths // size)) + 1).tolist(), batch.num_rows]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
