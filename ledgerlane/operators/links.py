"""Rows linked by foreign keys, as one narrow table.

A *link* is a row that names a key: the key, the row's table and identifier (its
first column, a whole number) and the keys that other rows know it by.  All
tables are reduced to links once, in a single job; walks then go from keys to
rows and on to their keys without reading a table again.

A step of a walk joins the links with the keys of the rows found last.  Few keys
are broadcast, as their number is known, so the links stay where they are; many are joined
by a shuffle of links, which are narrow.  Links that name one of the few keys with very
many rows are left out of that shuffle, as they would all meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir
from .constraints import Edge
from .joins import DEFAULT_BROADCAST_ROWS

Tables = dict[str, DataFrame]
NODE = ["table_name", "row_id"]
KEY = ["target", "key"]
HOLDS = "array<struct<target int, key array<string>>>"
# A key that more links name than this is looked up where the links are.
FREQUENT = 200_000
LINKS = f"edge int, target int, key array<string>, table_name string, row_id bigint, flag int, holds {HOLDS}"


def _targets(edges: list[Edge]) -> list[tuple[str, tuple[str, ...]]]:
    """The referenced keys; foreign keys to one key share its number."""
    return list(dict.fromkeys((e.parent, e.parent_columns) for e in edges))


def _key(target: int, columns, types) -> Column:
    """A key as texts of the referenced columns' types; NULL if a part is missing."""
    parts = [F.col(c).try_cast(t).cast("string") for c, t in zip(columns, types)]
    complete = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
    return F.when(complete, F.struct(F.lit(target).alias("target"), F.array(*parts).alias("key")))


def _complete(keys: list[Column]) -> Column:
    return F.array_compact(F.array(*keys)).cast(HOLDS) if keys else F.array().cast(HOLDS)


def _node(table: str, tables: Tables, edges: list[Edge], flag: str | None) -> list[Column]:
    """``table_name, row_id, flag, holds`` of a table's rows; ``holds`` are the keys they are known by."""
    types = dict(tables[table].dtypes)
    held = [_key(i, cols, [types[c] for c in cols]) for i, (t, cols) in enumerate(_targets(edges)) if t == table]
    return [
        F.lit(table).alias("table_name"),
        F.col(tables[table].columns[0]).cast("bigint").alias("row_id"),
        (F.col(flag) if flag in types else F.lit(None)).cast("int").alias("flag"),
        _complete(held).alias("holds"),
    ]


def nodes(tables: Tables, edges: list[Edge], rows: Tables, flag: str | None = None) -> DataFrame:
    """The given rows of each table, as places where a walk can start."""
    return _union([df.select(*_node(t, tables, edges, flag)) for t, df in rows.items()])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def links(tables: Tables, edges: list[Edge], eligible: dict[str, Column] | None = None, flag: str | None = None) -> DataFrame:
    """``edge, target, key`` and the node of every row that names a complete key.

    ``edge`` is the foreign key's place in ``edges``.  ``eligible`` restricts
    which rows of a table take part; ``flag`` names a column that they carry along.
    """
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    targets, parts = _targets(edges), [spark.createDataFrame([], LINKS)]
    for t in dict.fromkeys(e.child for e in edges):
        named = []
        for i, e in enumerate(edges):
            if e.child == t:
                types = dict(tables[e.parent].dtypes)
                key = _key(targets.index((e.parent, e.parent_columns)), e.child_columns, [types[c] for c in e.parent_columns])
                named.append(F.when(key.isNotNull(), F.struct(F.lit(i).alias("edge"), key["target"].alias("target"), key["key"].alias("key"))))
        rows = tables[t].filter(eligible[t]) if eligible and t in eligible else tables[t]
        found = rows.select(F.explode(F.array_compact(F.array(*named))).alias("__link"), *_node(t, tables, edges, flag))
        parts.append(found.select("__link.*", *NODE, "flag", "holds"))
    return _union(parts).checkpoint()


def held_keys(rows: DataFrame) -> DataFrame:
    """``target, key, table_name, row_id`` for every key that the given nodes are known by."""
    return rows.select(F.explode("holds").alias("__held"), *NODE).select("__held.*", *NODE)


def shared_keys(holders: DataFrame) -> DataFrame | None:
    """Those of the ``held_keys`` that several rows are known by, with these rows; ``None`` if there are none.

    Exact copies of a row have one identifier and count as one.
    """
    several = holders.groupBy(*KEY).agg(F.min("row_id").alias("a"), F.max("row_id").alias("b")).filter("a <> b").select(*KEY).checkpoint()
    n = several.count()
    return holders.join(F.broadcast(several) if n <= DEFAULT_BROADCAST_ROWS else several, KEY).checkpoint() if n else None


def frequent_keys(linked: DataFrame) -> DataFrame:
    """The keys that more than ``FREQUENT`` links name; with n links there are at most n / ``FREQUENT``."""
    return linked.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > FREQUENT).select(*KEY).checkpoint()


def naming(linked: DataFrame, keys: DataFrame, frequent: DataFrame) -> DataFrame:
    """The links that name one of ``keys``, when these are too many to be broadcast."""
    # Many rows may be known by one key; without copies they are reduced before they are moved.
    keys = keys.distinct()
    # Merged, links are read in parts of bounded size; a late switch to a broadcast would read all that one task wrote.
    others = linked.join(F.broadcast(frequent), KEY, "left_anti").join(keys.hint("merge"), KEY, "left_semi")
    return others.unionByName(linked.join(F.broadcast(frequent.join(keys, KEY, "left_semi")), KEY, "left_semi"))


def walk(linked: DataFrame, start: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """``start`` and every node that names the key of a node found before, with its least ``depth``.

    With ``shared``, a key is followed only once all rows that are known by it
    are found.  The walk ends at a fixed point, so cycles are no special case.
    """
    small = lambda df, rows: F.broadcast(df) if rows <= DEFAULT_BROADCAST_ROWS else df
    found = start.filter("row_id is not null").dropDuplicates(NODE).withColumn("depth", F.lit(0)).checkpoint()
    visited, depth, new = found, 0, found.count()
    n, frequent = new, None
    while new:
        keys = held_keys(found).select(*KEY)
        if shared is not None:
            keys = keys.join(shared.join(visited.select(*NODE), NODE, "left_anti").select(*KEY).distinct(), KEY, "left_anti")
        depth += 1
        # A row is known by a few keys, so the rows found bound the keys as well.
        if new <= DEFAULT_BROADCAST_ROWS:
            found = linked.join(F.broadcast(keys), KEY, "left_semi")
        else:
            frequent = frequent or frequent_keys(linked)
            found = naming(linked, keys, frequent)
        found = found.select(*NODE, "flag", "holds").dropDuplicates(NODE)
        found = found.join(small(visited.select(*NODE), n), NODE, "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        new = found.count()
        if new:
            visited, n = visited.unionByName(found), n + new
        if depth % 16 == 0:
            visited = visited.checkpoint()
    return visited


def upwards(edges: list[Edge]) -> list[Edge]:
    """The same foreign keys, to be walked from rows to the rows they name."""
    return [Edge(e.name, e.parent, e.parent_columns, e.child, e.child_columns) for e in edges]
