"""How the filters of a pipeline overlap, for every order they could run in.

Each document fails a set of filters.  Counting documents by that set gives what
any coalition of filters would remove together, and every figure of every order
is a difference between two coalitions, so texts are read once for all orders.

A filter's fair share of the removals is its Shapley value.  It is the solution
of a least-squares problem: shares that add up to what all filters remove and
come closest to what every coalition removes, coalitions weighted by the Shapley
kernel.  Its normal equations are solved in fractions, so the shares are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir
from .columns import let, words

LEAST_WORDS = 50
LEAST_DISTINCT = 65  # per cent of the words
MOST_CAPITALS = 5  # per cent of the characters
SYMBOLS = r"[#$%&*|]"
FILTERS = "ABCDE"
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failed_rules(text: Column) -> Column:
    """Bits of the rules A to D that a text fails: short, repetitive, in capitals, with symbols."""
    text = F.coalesce(text, F.lit(""))
    few = lambda w: F.when(F.size(w) < LEAST_WORDS, 1).otherwise(0)
    repetitive = lambda w: F.when(100 * F.size(F.array_distinct(w)) < LEAST_DISTINCT * F.size(w), 2).otherwise(0)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (
        let(words(text), lambda w: few(w) + repetitive(w))
        + F.when(100 * capitals > MOST_CAPITALS * F.length(text), 4).otherwise(0)
        + F.when(text.rlike(SYMBOLS), 8).otherwise(0)
    )


def failures(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "source") -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each part by the set of filters they fail.

    ``failed`` has a bit for each filter.  The fifth filter drops a text that a
    smaller key has as well, wherever that is: only the rows of a text's smallest
    key pass it, and these are found by key, so no group of copies meets in one
    task.  A row without a key is no copy of another.  Null texts and parts are
    empty; labels repeated for a key count once.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        failed_rules(F.col(text)).alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"),
    ).checkpoint()
    first = rows.filter("key is not null").groupBy("digest").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    judged = labels.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.coalesce((F.col("quality") == 1).cast("long"), F.lit(0))).alias("good"),
        F.max(F.coalesce((F.col("toxic") == 1).cast("long"), F.lit(0))).alias("toxic"),
    )
    known = rows.filter("key is not null").join(first, ["key", "digest"], "left").join(judged, "key", "left")
    copy = F.when(F.col("first").isNull(), 16).otherwise(0)
    known = known.select("part", (F.col("failed") + copy).alias("failed"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    unknown = rows.filter("key is null").select("part", "failed", F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    return known.unionByName(unknown).groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Exact solutions of a regular system for several right-hand sides, by elimination."""
    n = len(matrix)
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


@lru_cache(maxsize=4)
def shapley_weights(m: int) -> np.ndarray:
    """What each coalition's removals add to each filter's share, times the number of orders.

    The shares minimise the weighted squares of ``removed(S) - sum of shares in S``
    over all coalitions S but none and all, while they add up to ``removed(all)``.
    The equations are linear in the removals, so one solution serves all parts.
    """
    inner = range(1, (1 << m) - 1)
    has = lambda s, i: s >> i & 1
    kernel = {s: Fraction(m - 1, comb(m, s.bit_count()) * s.bit_count() * (m - s.bit_count())) for s in inner}
    # The last unknown is the multiplier of the condition that shares add up.
    matrix = [[sum((kernel[s] for s in inner if has(s, i) and has(s, j)), Fraction(0)) for j in range(m)] + [Fraction(1)] for i in range(m)]
    matrix.append([Fraction(1)] * m + [Fraction(0)])
    right = [[kernel[s] * has(s, i) if s in kernel else Fraction(0) for s in range(1 << m)] for i in range(m)]
    right.append([Fraction(int(s == (1 << m) - 1)) for s in range(1 << m)])
    shares = [[x * factorial(m) for x in row] for row in solve(matrix, right)[:m]]
    if any(x.denominator != 1 for row in shares for x in row):
        raise ArithmeticError("shares over all orders are whole numbers")
    return np.array([[int(x) for x in row] for row in shares], np.int64)


def coalition_removals(counts: np.ndarray) -> np.ndarray:
    """From documents by the set they fail to documents that each coalition removes."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets[None]) > 0).astype(np.int64)


def audit(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of ``failures``.

    At each step: documents ``kept`` so far, ``removed`` here, ``redundant`` (they
    fail this filter but were removed before), ``unique_fails`` (they fail no
    other), removed ones that labels call good or toxic, and ``shapley``, the
    filter's removals summed over all orders.
    """
    m = len(filters)
    full = (1 << m) - 1
    orders = [p for p in permutations(range(m))]
    names = [name for p in orders for name in ["".join(filters[i] for i in p)] * m]
    here = np.array([i for p in orders for i in p])
    before = np.array([sum(1 << i for i in p[:k]) for p in orders for k in range(m)])
    after = before | (1 << here)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                counts = np.zeros((3, full + 1), np.int64)
                for entry in row.entries:
                    counts[:, entry["failed"]] += [entry["n"], entry["good"], entry["toxic"]]
                removed, good, toxic = coalition_removals(counts)
                step = removed[after] - removed[before]
                yield pd.DataFrame(
                    {
                        "part": row.part,
                        "filter_order": names,
                        "step": np.tile(np.arange(1, m + 1, dtype=np.int32), len(orders)),
                        "kept": counts[0].sum() - removed[after],
                        "removed": step,
                        "redundant": removed[1 << here] - step,
                        "unique_fails": removed[full] - removed[full ^ (1 << here)],
                        "good_lost": good[after] - good[before],
                        "toxic_lost": toxic[after] - toxic[before],
                        "shapley": (shapley_weights(m) @ removed)[here],
                    }
                )

    # A part has as many entries as there are sets of filters, at most.
    parts = failed.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("entries"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in [*STEP_COLUMNS, "shapley"])
    return parts.mapInPandas(run, schema)
