"""Mixing sources to target weights.

Each source gets a target number of words.  A source is cut into blocks of
documents by a seeded hash, and the mix draws whole passes over its blocks plus
part of one more, so a document is never taken more often than the cap.  The
exact number of blocks each source gives is then split among the output shards
by a binary tree: at every node a random half of the blocks goes left and the
other half right, which makes the counts per source a multivariate
hypergeometric draw.  Shards hold disjoint blocks and are shuffled locally.

Everything is a function of the seed and the row, so reruns agree.  Planning
shuffles only sums per source and block; the number of blocks is bounded by a
parameter and the number of sources, not by the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir
from .columns import words

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCKS = 4096
SHARD_LEVELS = 4
WORDS_PER_PIECE = 32_000_000
SEED = 20240229
# One row per source is copied to every executor up to this many sources.
MAX_BROADCAST_SOURCES = 4096


def _over_all(value: Column) -> Column:
    return value.over(Window.partitionBy())


def placed(docs: DataFrame, text: str = "text", source: str = "source", key: tuple[str, ...] = ("doc_id", "text"), seed: int = SEED) -> DataFrame:
    """Add ``__size`` (words), ``__source`` and the row's random place ``__h`` in its source.

    Rows equal in all of ``key`` share a place, hence a fate.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in key]), 1)
    return docs.select(
        "*", F.size(words(F.col(f"`{text}`"))).cast("long").alias("__size"), F.col(f"`{source}`").alias("__source"), place.alias("__h")
    )


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = MAX_REPEATS) -> DataFrame:
    """``__source, source_size, target``: all words shared out by weight.

    Sources, ordered by name with the missing name last, take the weights in
    turn.  A target stops at ``cap`` times the source's size and the excess is
    shared among the others by weight.  Ordered by the level at which a source
    is full, full sources come first, so the level common to the others
    follows from running sums over one row per source.
    """
    name = F.col("__source").asc_nulls_last()
    turn = (F.row_number().over(Window.orderBy(name)) - 1) % len(weights)
    limit = cap * F.col("source_size")
    weighted = (
        rows.groupBy("__source")
        .agg(F.sum("__size").alias("source_size"))
        .withColumn("w", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("full", limit / F.col("w"))
    )
    before = Window.orderBy("full", name).rowsBetween(Window.unboundedPreceding, -1)
    spent, closed = F.coalesce(F.sum(limit).over(before), F.lit(0)), F.coalesce(F.sum("w").over(before), F.lit(0.0))
    leveled = weighted.withColumn("level", (_over_all(F.sum("source_size")) - spent) / (_over_all(F.sum("w")) - closed))
    # The first source that the level does not fill; of equal ones the first has the highest level.
    common = -_over_all(F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", -F.col("level")))))["col2"]
    target = F.least(F.coalesce(common, F.col("full")) * F.col("w"), limit.cast("double"))
    return leveled.select("__source", "source_size", target.alias("target"))


def _block(n_blocks: Column) -> Column:
    """Blocks are equal ranges of the upper 31 bits of the place."""
    return F.shiftright(F.shiftright(F.col("__h"), 32) * n_blocks, 31).cast("int")


def source_plan(rows: DataFrame, blocks: int = BLOCKS, levels: int = SHARD_LEVELS, seed: int = SEED) -> DataFrame:
    """What each source gives, one row per source.

    ``passes`` whole passes, then the rows placed up to ``cut``; ``shards``
    holds the output shard of every block drawn, pass after pass.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    size = F.greatest("source_size", F.lit(1))
    share = F.col("source_size") / F.greatest(_over_all(F.sum("source_size")), F.lit(1))
    sources = (
        source_targets(rows)
        .withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(share * blocks)).cast("long"))
        .withColumn("passes", F.floor(F.col("target") / size).cast("int"))
        .select(F.col("__source").alias("s"), "source_size", "target", "n_blocks", "passes", (F.col("target") - F.col("passes") * F.col("source_size")).alias("rest"))
        .checkpoint()
    )
    in_blocks = rows.select("__source", "__h", "__size").join(_small(sources), F.col("__source").eqNullSafe(F.col("s")))
    in_blocks = in_blocks.select("s", "rest", "__h", "__size", _block(F.col("n_blocks")).alias("block"))

    # Running sums over blocks find the block in which the last pass ends; only its rows are then ordered.
    upto = F.sum("words").over(Window.partitionBy("s").orderBy("block"))
    ends = (
        in_blocks.groupBy("s", "rest", "block")
        .agg(F.sum("__size").alias("words"))
        .withColumn("upto", upto)
        .filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
        .select(F.col("s").alias("e"), F.col("block").alias("end"), (F.col("rest") - F.col("upto") + F.col("words")).alias("room"))
        .checkpoint()
    )
    last = in_blocks.join(_small(ends), F.col("s").eqNullSafe(F.col("e")) & (F.col("block") == F.col("end")))
    # A row is in if at least half of it fits, which leaves the smallest miss.
    fits = F.sum("words").over(Window.partitionBy("e").orderBy("__h")) - F.col("words") / 2 <= F.col("room")
    cuts = (
        last.groupBy("e", "end", "room", "__h")
        .agg(F.sum("__size").alias("words"))
        .withColumn("fits", fits)
        .groupBy(F.col("e").alias("c"), "end")
        .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("__h"))), F.min("__h") - 1).alias("cut"))
    )
    quotas = sources.join(cuts, F.col("s").eqNullSafe(F.col("c")), "left").select(
        sources["*"], F.coalesce("cut", F.lit(-1)).alias("cut"), (F.col("passes") * F.col("n_blocks") + F.coalesce("end", F.lit(0)) + 1).alias("quota")
    )
    shards = split_quotas(quotas.select("s", "quota"), levels, seed)
    return quotas.join(shards, F.col("s").eqNullSafe(F.col("d")), "left").drop("d", "rest", "quota").checkpoint()


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """``d`` (a source) and ``shards``: the tree's leaf for each block of its quota."""
    draws = quotas.select(F.col("s").alias("d"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("quota") - 1)).alias("draw"), F.lit(0).alias("node"))
    for level in range(levels):
        node = Window.partitionBy("node")
        shuffled = node.orderBy(F.xxhash64(F.lit(seed + level + 1), "d", "draw"), "d", "draw")
        right = (2 * F.row_number().over(shuffled) > F.count(F.lit(1)).over(node)).cast("int")
        draws = draws.select("d", "draw", (2 * F.col("node") + right).alias("node"))
    leaves = draws.groupBy("d").agg(F.sort_array(F.collect_list(F.struct("draw", "node"))).alias("x"))
    return leaves.select("d", F.col("x.node").alias("shards"))


def _small(per_source: DataFrame) -> DataFrame:
    """Broadcast a checkpointed table of one row per source, if its size allows."""
    return F.broadcast(per_source) if per_source.count() <= MAX_BROADCAST_SOURCES else per_source


def draw(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's figures, ``taken`` words and ``__shards``, one shard for each copy taken.

    A text without words adds nothing to the mix and is taken once at most.
    """
    partial = (F.col("__h") <= F.col("cut")).cast("int")
    copies = F.when(F.col("__size") > 0, F.col("passes") + partial).otherwise(F.least(F.col("passes") + partial, F.lit(1)))
    first = _block(F.col("n_blocks"))
    drawn = F.sequence(first, first + (copies - 1) * F.col("n_blocks").cast("int"), F.col("n_blocks").cast("int"))
    shards = F.when(copies > 0, F.transform(drawn, lambda i: F.get(F.col("shards"), i))).otherwise(F.array().cast("array<int>"))
    return rows.join(_small(plan), F.col("__source").eqNullSafe(F.col("s"))).select(
        *rows.columns, "source_size", "target", (copies * F.col("__size")).alias("taken"), shards.alias("__shards")
    )


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy taken, dealt to shards.

    Shards too large for one task are spread over pieces.  An empty table
    gives an empty mix; documents without a source form one source.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = docs.select(F.struct("*").alias("__own"), *[F.col(f"`{c}`") for c in dict.fromkeys((text, source, *key))])
    rows = placed(own, text, source, key)
    narrow = rows.select("__source", "__h", "__size").checkpoint()
    total = narrow.agg(F.sum("__size")).first()[0] or 0
    pieces = max(1, total // (WORDS_PER_PIECE << SHARD_LEVELS))
    copies = draw(rows, source_plan(narrow)).select("__own", "__h", F.posexplode("__shards").alias("copy", "shard"))
    order = F.xxhash64("copy", "__h")
    return copies.repartition("shard", F.pmod("__h", F.lit(pieces))).sortWithinPartitions("shard", order).select("__own.*")
