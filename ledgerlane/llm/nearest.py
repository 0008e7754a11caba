"""Exact top-k search by inner product.

Vectors are dealt to shards of bounded size.  Each shard is cut into the leaves
of a KD-tree: median splits along the widest side, with the tight bounding box of
every leaf.  The largest inner product a query can have inside a box bounds what
its leaf can offer, so leaves are visited best first and only by the queries whose
k-th score so far they can beat.  Queries travel in blocks, and a leaf answers all
queries that visit it with one matrix product.

Rows are packed into short byte strings before they are moved.  Every shard moves
once, every block once per shard, and only the k best rows of each meeting are
shuffled.  The plan does not grow with the number of shards and nothing is
collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SHARD_ROWS = 131_072
# Shards get smaller, down to this, while there are fewer than cores.
SMALL_SHARD = 8192
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
LEAF_ROWS = 1024
NO_ID = 2**63 - 1
HITS = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, v`` with every component x as floor(256 x); vectors with missing or non-finite parts are left out."""
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    whole = vectors.filter(F.col(vector).isNotNull() & ~F.exists(vector, odd))
    return whole.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("long")).alias("v"))


@dataclass
class Tree:
    """Leaf i has the rows ``edges[i]`` to ``edges[i + 1]``, by id, and a box; no row is longer than ``reach``."""

    ids: np.ndarray
    rows: np.ndarray
    edges: list[int]
    low: np.ndarray
    high: np.ndarray
    reach: float

    @classmethod
    def build(cls, ids: np.ndarray, rows: np.ndarray, leaf_rows: int) -> Tree:
        order, edges = np.arange(len(ids)), [0, len(ids)]
        while max(np.diff(edges)) > leaf_rows:
            middles = []
            for a, b in zip(edges, edges[1:]):
                part, middle = rows[order[a:b]], (b - a) // 2
                side = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
                order[a:b] = order[a:b][np.argpartition(part[:, side], middle)]
                middles.append(a + middle)
            edges = sorted({*edges, *middles})
        for a, b in zip(edges, edges[1:]):
            order[a:b] = order[a:b][np.argsort(ids[order[a:b]])]
        rows = rows[order]
        low, high = (of.reduceat(rows, edges[:-1], axis=0).astype(np.float64) for of in (np.minimum, np.maximum))
        return cls(ids[order], rows, edges, low, high, _longest(rows))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` best rows per query, ties to the smaller id; places left over have ``NO_ID``."""
        # Sums of whole numbers are exact in single precision below 2**24.
        exact = np.float32 if self.reach * _longest(queries) < 2**24 else np.float64
        rows, wide, queries = self.rows.astype(exact, copy=False), queries.astype(np.float64), queries.astype(exact)
        bounds = np.maximum(wide, 0) @ self.high.T + np.minimum(wide, 0) @ self.low.T
        score, found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), NO_ID)
        for leaf in np.argsort(-bounds.max(axis=0)):
            q = np.flatnonzero(bounds[:, leaf] >= score[:, -1])
            if len(q):
                a, b = self.edges[leaf], self.edges[leaf + 1]
                scores = queries[q] @ rows[a:b].T
                hit = scores.max(axis=1) >= score[q, -1]
                if hit.any():
                    q = q[hit]
                    score[q], found[q] = _best(score[q], found[q], scores[hit], self.ids[a:b], own[q])
        return score, found


def _longest(rows: np.ndarray) -> float:
    return float(np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64).max(initial=0)))


def _best(score: np.ndarray, found: np.ndarray, scores: np.ndarray, ids: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best of each query's ``score`` and ``found`` and its new ``scores`` for the ascending ``ids``."""
    n, k = score.shape
    worst = score[:, -1:].astype(scores.dtype)
    better = ((scores > worst) | ((scores == worst) & (ids < found[:, -1:]))) & (ids != own[:, None])
    if np.count_nonzero(better) > 8 * k * n:
        # A stable sort leaves equal scores in the order of their ids.
        first = np.argsort(np.where(better, -scores, np.inf), axis=1, kind="stable")[:, :k]
        kept = np.zeros_like(better)
        np.put_along_axis(kept, first, True, axis=1)
        better &= kept
    i, j = np.nonzero(better)
    query = np.concatenate([np.repeat(np.arange(n), k), i])
    score, found = np.concatenate([score.ravel(), scores[i, j]]), np.concatenate([found.ravel(), ids[j]])
    order = np.lexsort((found, -score, query))
    query = query[order]
    order = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
    return score[order].reshape(n, k), found[order].reshape(n, k)


def _packed(rows: DataFrame, n: int, name: str) -> DataFrame:
    """Rows in ``n`` packs: ``name``, the ids, and all components in ``{name}_width`` bytes each."""

    def pack(table: pa.Table) -> pa.Table:
        flat = table["v"].combine_chunks().flatten().to_numpy()
        width = 2 if np.abs(flat).max(initial=0) < 2**15 else 8
        pack = [table[name][0].as_py()], [table["id"].to_numpy().tobytes()], [flat.astype(f"i{width}").tobytes()], [width]
        return pa.table([pa.array(x, t) for x, t in zip(pack, (pa.int32(), pa.binary(), pa.binary(), pa.int32()))], [name, f"{name}_ids", f"{name}_rows", f"{name}_width"])

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name), "id", "v")
    return dealt.groupBy(name).applyInArrow(pack, f"{name} int, {name}_ids binary, {name}_rows binary, {name}_width int")


def _unpacked(ids: bytes, rows: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(rows, f"i{width}").reshape(len(ids), -1).astype(np.float32 if width == 2 else np.float64)


def _meet(pairs: DataFrame, k: int) -> DataFrame:
    """Search the shard of every row of ``pairs`` for the queries of its block."""
    leaf_rows = LEAF_ROWS

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, tree = None, None
        for frame in frames:
            for number, *packs in frame.itertuples(index=False):
                if number != shard:
                    shard, tree = number, Tree.build(*_unpacked(*packs[:3]), leaf_rows)
                own, queries = _unpacked(*packs[3:])
                for a in range(0, len(own), QUERY_ROWS):
                    part = own[a : a + QUERY_ROWS]
                    score, found = tree.search(queries[a : a + QUERY_ROWS], part, k)
                    q, place = np.nonzero(found != NO_ID)
                    yield pd.DataFrame({"query_id": part[q], "vec_id": found[q, place], "score": score[q, place].astype(np.int64)})

    columns = [f"{name}_{part}" for name in ("shard", "block") for part in ("ids", "rows", "width")]
    return pairs.select("shard", *columns).mapInPandas(run, HITS)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best rows for each query other than itself.

    Both inputs have ``id, v`` as given by ``quantized``, with vectors of one
    length.  Scores are exact while they stay below 2**53.
    """
    n = vectors.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    n_shards = max(-(-n // SHARD_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, -(-n // SMALL_SHARD)))
    blocks = _packed(queries, max(1, -(-queries.count() // BLOCK_ROWS)), "block")
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    # Shards hold all vectors, so none may be broadcast; sorted by shard, a task also builds each tree once.
    hits = _meet(pairs.join(_packed(vectors, n_shards, "shard").hint("merge"), F.col("other") == F.col("shard")), k)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
