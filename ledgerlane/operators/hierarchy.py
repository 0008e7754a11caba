"""Roots and depths in a parent-pointer hierarchy, by pointer jumping.

Each round replaces every row's pointer by its pointer's pointer and adds
the distances, so a chain of length d is resolved in about log2(d) rounds
of one join each, however deep the tree.  A round that resolves no new row
proves the rest sit on a cycle or lead into one (any longer finite chain
would have a member resolving in that round).  Rounds are checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir


def ancestry(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``node, root, depth, in_cycle`` for every row of ``nodes``.

    A node whose parent is NULL or names no existing node is a root at
    depth 0.  Nodes on a parent cycle, or whose parents lead into one, get
    NULL root and depth and ``in_cycle`` true.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    links = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    ids = links.select(F.col("id").alias("pid")).distinct()
    with_parent = links.join(ids, F.col("parent") == F.col("pid"), "left")
    is_root = F.col("pid").isNull()
    state = with_parent.select(
        "id",
        F.when(is_root, F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(is_root, F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        is_root.alias("is_root"),
    )
    roots = state.filter("is_root").select(F.col("id").alias("rid"))
    state = state.join(roots, F.col("ptr") == F.col("rid"), "left").select(
        "id", "ptr", "dist", F.col("rid").isNotNull().alias("done")
    ).checkpoint()
    # Resolved rows all point at their root, so only the others are joined again.
    done, rest = state.filter("done"), state.filter("not done")
    while not rest.isEmpty():
        hop = done.unionByName(rest).toDF("hid", "hptr", "hdist", "hdone")
        moved = rest.join(hop, F.col("ptr") == F.col("hid")).select(
            "id", F.col("hptr").alias("ptr"), (F.col("dist") + F.col("hdist")).alias("dist"), F.col("hdone").alias("done")
        ).checkpoint()
        rest = moved.filter("not done")
        resolved = moved.filter("done")
        if resolved.isEmpty():
            break
        done = done.unionByName(resolved)
    state = done.unionByName(rest)
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        (~F.col("done")).alias("in_cycle"),
    )
