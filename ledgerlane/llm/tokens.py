"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern and every piece is merged on its
own.  A segment tree over the piece's byte positions keeps the leftmost pair of
lowest rank at its root; a merge changes the pairs of the two live neighbours
only, so a piece of n bytes takes O(n log n) however long it is.

The rank file has a fixed size and is read once, where the job is started, so
executors need no copy of it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import slices

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A task forgets the pieces it has seen once it knows this many, and all of them when it ends.
CACHED_PIECES = 200_000
# Texts are tokenized about this many bytes at a time, and decoded this many rows at a time.
SLICE_BYTES = 1 << 19
SLICE_ROWS = 256
# Pieces up to this many bytes are merged together, longer ones each by itself.
SHORT_PIECE = 65


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the leftmost adjacent pair of lowest rank merges first."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    none = (len(ranks) + 1) * n
    leaves = 1 << max(0, n - 2).bit_length()
    following, before = list(range(1, n + 2)), list(range(-1, n))

    def pair(i: int) -> int:
        """Rank and position of the pair that starts at byte ``i``, as one number."""
        j = following[i]
        if j >= n:
            return none
        rank = ranks.get(piece[i : following[j]])
        return none if rank is None else rank * n + i

    tree = [none] * leaves + [pair(i) for i in range(n - 1)] + [none] * (leaves - n + 1)
    for i in range(leaves - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    def put(i: int, value: int) -> None:
        i += leaves
        tree[i] = value
        while i > 1:
            i >>= 1
            low = min(tree[2 * i], tree[2 * i + 1])
            if tree[i] == low:
                break
            tree[i] = low

    while tree[1] < none:
        i = tree[1] % n
        gone = following[i]
        following[i] = following[gone]
        before[following[gone]] = i
        if gone < n - 1:
            put(gone, none)
        put(i, pair(i))
        if i:
            put(before[i], pair(before[i]))

    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : following[i]]])
        i = following[i]
    return ids


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


@lru_cache(maxsize=2)
def _pairs(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every way to join two tokens to a third: sorted keys ``left * size + right``, and the rank."""
    ranks = vocabulary(rank_file)
    found = [
        (ranks[token[:i]] * len(ranks) + ranks[token[i:]], rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    keys, joined = np.array(sorted(found), np.int64).reshape(-1, 2).T
    return np.ascontiguousarray(keys), np.ascontiguousarray(joined)


def merge_together(pieces: list[bytes], rank_file: bytes) -> list[bytes]:
    """``merge`` for many short pieces at once: row r of every array belongs to piece r.

    The ids of a piece are given as the bytes of 32-bit integers, which take a
    fraction of a list's memory and join without a loop.
    """
    ranks, (keys, joined) = vocabulary(rank_file), _pairs(rank_file)
    longest = max(map(len, pieces))
    leaves = 1 << max(0, longest - 2).bit_length()
    width, none = leaves + 2, np.iinfo(np.int64).max
    single = np.array([ranks[bytes([b])] for b in range(256)])
    lengths = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
    live = np.arange(width) < lengths[:, None]
    token = np.where(live, single[data], -1)
    following = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (len(pieces), 1))
    before = np.tile(np.arange(-1, width - 1), (len(pieces), 1))

    def pair(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        key = left * len(ranks) + right
        place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where((keys[place] == key) & (left >= 0) & (right >= 0), joined[place] * width + at, none)

    tree = np.full((len(pieces), 2 * leaves), none)
    tree[:, leaves:] = pair(token[:, :leaves], token[:, 1 : leaves + 1], np.arange(leaves))
    for i in range(leaves - 1, 0, -1):
        tree[:, i] = np.minimum(tree[:, 2 * i], tree[:, 2 * i + 1])

    def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray | int) -> None:
        node = at + leaves
        tree[rows, node] = value
        for _ in range(leaves.bit_length() - 1):
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    rows = np.arange(len(pieces))
    while len(rows := rows[tree[rows, 1] < none]):
        rank, at = np.divmod(tree[rows, 1], width)
        gone = following[rows, at]
        after = following[rows, gone]
        token[rows, at], token[rows, gone], live[rows, gone] = rank, -1, False
        following[rows, at], before[rows, after] = after, at
        inner = gone < leaves
        put(rows[inner], gone[inner], none)
        put(rows, at, pair(rank, token[rows, after], at))
        left = before[rows, at]
        some = left >= 0
        put(rows[some], left[some], pair(token[rows[some], left[some]], rank[some], left[some]))
    ids = token[live].astype(np.int32).tobytes()
    ends = (4 * np.cumsum(live.sum(axis=1))).tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def _known_pieces(rank_file: bytes) -> dict[str, bytes]:
    return {}


def encode_texts(texts: list[str], rank_file: bytes) -> pa.ListArray:
    """Token ids of each text; pieces seen before are looked up."""
    ranks, known = vocabulary(rank_file), _known_pieces(rank_file)
    if len(known) > CACHED_PIECES:
        known.clear()
    split = [regex.findall(SPLIT, text) for text in texts]
    groups: dict[int, list[str]] = {}
    long: dict[str, bytes] = {}
    for piece in set().union(*split).difference(known):
        raw = piece.encode()
        if raw in ranks:
            known[piece] = np.int32(ranks[raw]).tobytes()
        elif len(raw) > SHORT_PIECE:
            long[piece] = np.array(merge(raw, ranks), np.int32).tobytes()
        else:
            groups.setdefault((len(raw) - 2).bit_length(), []).append(piece)
    for pieces in groups.values():
        known.update(zip(pieces, merge_together([p.encode() for p in pieces], rank_file), strict=True))
    known.update(long)
    ids = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
    for piece in long:
        del known[piece]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids`` instead of ``text``; a null text has no tokens."""
    rank_file = Path(rank_path).read_bytes()
    names = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "__text", SLICE_BYTES):
                found = encode_texts([t or "" for t in rows.column("__text").to_pylist()], rank_file)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], found], [*names, ids])
        # Workers outlive their tasks and should not hold memory that the next stage needs.
        _known_pieces(rank_file).clear()
        pa.default_memory_pool().release_unused()

    fields = [docs.schema[c] for c in names]
    schema = docs.select(*[F.col(f"`{f.name}`") for f in fields], F.array().cast("array<int>").alias(ids)).schema
    return docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`").alias("__text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """``encoded`` with the bytes of every row's tokens added as ``data``."""
    rank_file = Path(rank_path).read_bytes()
    names = [c for c in encoded.columns if c != data]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in vocabulary(rank_file).items()}  # ranks may have gaps
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                rows = part.column(names.index(ids))
                found = pa.array([b"".join(map(tokens.__getitem__, row.values.tolist() if row.is_valid else ())) for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*names, data])
        pa.default_memory_pool().release_unused()

    kept = encoded.select(*[F.col(f"`{c}`") for c in names])
    return kept.mapInArrow(run, kept.select("*", F.lit(b"").alias(data)).schema)
