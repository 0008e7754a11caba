"""Validating rows against declared constraints.

Enabling a constraint in a database makes it scan every row; here that
scan is an ordinary Spark job per constraint: a grouped count for keys, a
filter for checks and a count of named and existing keys for foreign keys,
each reading only its own columns.  Keys are counted before they are moved,
so a parent that a tenth of all rows refer to is one row per task, not a
group.  Results of all constraints are unioned into one report, so the whole
validation is a single job graph and violations are counted where they are
found.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir
from . import links
from .constraints import CHECK, FOREIGN, PRIMARY, Constraint, Edge, by_name, enabled_edges, excluding
from .joins import looked_up

Tables = dict[str, DataFrame]

KEY_SCHEMA = "constraint_name string, table_name string, key_values array<string>, kind string, row_count bigint"
ROW_SCHEMA = "constraint_name string, table_name string, row_id bigint"
# Keys counted by one task.  Keys shrink so much in a shuffle that its size says little about the memory they take.
KEY_ROWS = 500_000


def row_id(df: DataFrame):
    """A table's row identifier: its first column."""
    return F.col(df.columns[0]).cast("bigint")


def _union(frames: list[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, empty)


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def violating_key_groups(df: DataFrame, c: Constraint) -> DataFrame:
    """Key groups breaking a primary or unique key, NULLs grouped together.

    Nearly all keys differ, so those of a large table are dealt to as many tasks
    as they need and counted there.
    """
    cols = list(c.columns)
    tasks = -(-df.count() // KEY_ROWS)
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        # Rows without any part of a unique key break nothing, and would all meet in one task.
        df = (df if c.kind == PRIMARY else df.dropna("all", subset=cols)).select(*cols).repartition(tasks, *cols)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in cols])
    all_null = reduce(lambda a, b: a & b, [F.col(k).isNull() for k in cols])
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    if c.kind == PRIMARY:
        kind = F.when(any_null, "null").when(F.col("row_count") >= 2, "duplicate")
    else:
        kind = F.when(~all_null & (F.col("row_count") >= 2), "duplicate")
    return groups.withColumn("kind", kind).filter(F.col("kind").isNotNull())


def key_violations(tables: Tables, constraints: list[Constraint]) -> DataFrame:
    """Duplicate or NULL values of every enabled primary and unique key."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for c in constraints:
        if not (c.enabled and c.is_key) or c.table not in tables:
            continue
        g = violating_key_groups(tables[c.table], c)
        parts.append(
            g.select(
                F.lit(c.name).alias("constraint_name"),
                F.lit(c.table).alias("table_name"),
                F.array(*[F.col(k).cast("string") for k in c.columns]).alias("key_values"),
                "kind",
                F.col("row_count").cast("bigint"),
            )
        )
    return _union(parts, _empty(spark, KEY_SCHEMA))


def check_rows(df: DataFrame, c: Constraint) -> DataFrame:
    """Rows for which a CHECK rule is false; an unknown result passes."""
    return df.filter(~F.coalesce(F.expr(c.rule), F.lit(True)))


def check_violations(tables: Tables, constraints: list[Constraint]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for c in constraints:
        if c.kind != CHECK or not c.enabled or c.table not in tables or not c.rule:
            continue
        df = tables[c.table]
        parts.append(
            check_rows(df, c).select(
                F.lit(c.name).alias("constraint_name"), F.lit(c.table).alias("table_name"), row_id(df).alias("row_id")
            )
        )
    return _union(parts, _empty(spark, ROW_SCHEMA))


def orphan_rows(child: DataFrame, child_cols, parent: DataFrame, parent_cols) -> DataFrame:
    """Child rows with a complete key and no parent row (an anti-join)."""
    complete = child.dropna(subset=list(child_cols))
    keys = looked_up(parent.select(*[F.col(p).alias(f"__k{i}") for i, p in enumerate(parent_cols)]), parent.count())
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__k{i}") for i, c in enumerate(child_cols)])
    return complete.join(keys, cond, "left_anti")


def orphan_keys(tables: Tables, edges: list[Edge]) -> DataFrame:
    """``constraint_name, key, row_count``: complete keys that rows name but no parent row has.

    Named and existing keys are counted together, so one aggregate does the
    work of a join and neither side is sorted.
    """
    parts = []
    for e in edges:
        keys = [f"__k{i}" for i in range(len(e.child_columns))]
        side = lambda df, cols, n, exists: df.select(*[F.col(c).alias(k) for c, k in zip(cols, keys)], F.lit(n).cast("bigint").alias("n"), F.lit(exists).alias("exists"))
        named = side(tables[e.child].dropna(subset=list(e.child_columns)), e.child_columns, 1, False)
        both = named.unionByName(side(tables[e.parent], e.parent_columns, 0, True))
        lost = both.groupBy(*keys).agg(F.sum("n").alias("row_count"), F.bool_or("exists").alias("exists")).filter(~F.col("exists"))
        parts.append(lost.select(F.lit(e.name).alias("constraint_name"), F.array(*[F.col(k).cast("string") for k in keys]).alias("key"), "row_count"))
    return _union(parts, _empty(next(iter(tables.values())).sparkSession, "constraint_name string, key array<string>, row_count bigint"))


def _keys_per_constraint(keys: DataFrame) -> dict[str, int]:
    """How many keys each constraint has; constraints with none are absent."""
    return {r["constraint_name"]: r["n"] for r in keys.groupBy("constraint_name").agg(F.count(F.lit(1)).alias("n")).collect()}


def fk_violations(tables: Tables, constraints: list[Constraint]) -> DataFrame:
    """Child rows whose complete foreign key matches no parent row.

    The orphaned keys are found first and then looked up in the child tables,
    so rows with a parent are not moved.
    """
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    edges = enabled_edges(constraints, set(tables))
    lost = orphan_keys(tables, edges).checkpoint()
    counts = _keys_per_constraint(lost)
    parts = []
    for e in [e for e in edges if e.name in counts]:
        child, types = tables[e.child], dict(tables[e.child].dtypes)
        keys = lost.filter(F.col("constraint_name") == e.name).select(*[F.get("key", F.lit(i)).cast(types[c]).alias(f"__k{i}") for i, c in enumerate(e.child_columns)])
        same = [F.col(c) == F.col(f"__k{i}") for i, c in enumerate(e.child_columns)]
        rows = child.join(looked_up(keys, counts[e.name]), same, "left_semi")
        parts.append(rows.select(F.lit(e.name).alias("constraint_name"), F.lit(e.child).alias("table_name"), row_id(child).alias("row_id")))
    return _union(parts, _empty(spark, ROW_SCHEMA))


def new_violations(before: Tables, after: Tables, constraints: list[Constraint]) -> DataFrame:
    """Rows of ``after`` whose foreign key matches nothing there, though it did or they were absent before."""
    return fk_violations(after, constraints).join(fk_violations(before, constraints), ["constraint_name", "table_name", "row_id"], "left_anti")


def violation_counts(tables: Tables, constraints: list[Constraint], names: set[str]) -> DataFrame:
    """``(constraint_name, violations)`` for the named constraints, whatever their flag.

    Keys count the rows of violating groups, checks and foreign keys their
    violating rows.  Constraints with none are absent.
    """
    chosen = [replace(c, enabled=True) for c in constraints if c.name in names and c.table in tables]
    resolvable = chosen + [c for c in constraints if c.is_key and c.name not in names]
    keys = key_violations(tables, [c for c in chosen if c.is_key])
    key_counts = keys.groupBy("constraint_name").agg(F.sum("row_count").alias("violations"))
    row_counts = check_violations(tables, chosen).groupBy("constraint_name").agg(F.count(F.lit(1)).alias("violations"))
    orphans = orphan_keys(tables, enabled_edges(resolvable, set(tables))).groupBy("constraint_name").agg(F.sum("row_count").alias("violations"))
    return key_counts.unionByName(row_counts).unionByName(orphans)


def constraint_report(
    tables: Tables,
    constraints: list[Constraint],
    names: list[str],
) -> DataFrame:
    """Per named constraint: type, columns, violation count and status.

    ``blocked`` marks a foreign key whose referenced key has violations;
    otherwise ``violated`` or ``valid``.  Constraints are evaluated whatever
    their enabled flag, since the caller chose them.
    """
    spark = next(iter(tables.values())).sparkSession
    cmap = by_name(constraints)
    refs = {cmap[n].ref for n in names if cmap[n].kind == FOREIGN and cmap[n].ref in cmap}
    # One small row per constraint; materialised once because it is read twice.
    ensure_checkpoint_dir(spark)
    counts = violation_counts(tables, constraints, set(names) | refs).checkpoint()
    meta = spark.createDataFrame(
        [
            (
                cmap[n].name,
                cmap[n].table,
                cmap[n].kind,
                list(cmap[n].columns),
                cmap[n].ref if cmap[n].kind == FOREIGN else None,
                i,
            )
            for i, n in enumerate(names)
        ],
        "constraint_name string, table_name string, constraint_type string, columns array<string>, ref string, ord int",
    )
    ref_counts = counts.select(F.col("constraint_name").alias("ref"), F.col("violations").alias("ref_violations"))
    report = (
        meta.join(counts, "constraint_name", "left")
        .join(ref_counts, "ref", "left")
        .withColumn("violations", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint"))
    )
    status = (
        F.when(F.coalesce(F.col("ref_violations"), F.lit(0)) > 0, "blocked")
        .when(F.col("violations") > 0, "violated")
        .otherwise("valid")
    )
    return report.select(
        "constraint_name", "table_name", "constraint_type", "columns", "violations", status.alias("status"), "ord"
    )


def validate_tables(
    tables: Tables,
    constraints: list[Constraint],
    strict: bool = False,
    exclude: str | None = None,
) -> DataFrame:
    """Report every enabled constraint; ``strict`` raises on the first failure.

    ``exclude`` is a table-name glob whose constraints are skipped.
    """
    chosen = [c.name for c in excluding(constraints, exclude) if c.enabled and c.table in tables]
    report = constraint_report(tables, constraints, chosen)
    if strict:
        bad = report.filter(F.col("status") != "valid").orderBy("ord").limit(1).collect()
        if bad:
            raise ValueError(f"constraint {bad[0]['constraint_name']} is {bad[0]['status']}")
    return report.drop("ord")


def suspended_by_load(constraints: list[Constraint], loaded: set[str] | None) -> list[str]:
    """Enabled constraints a load suspends.

    For a table load: the loaded tables' own foreign keys, their primary
    keys and the foreign keys referencing those primary keys.  For a whole
    schema load (``loaded`` is ``None``): every enabled constraint.
    """
    if loaded is None:
        return [c.name for c in constraints if c.enabled]
    pks = {c.name for c in constraints if c.kind == PRIMARY and c.enabled and c.table in loaded}
    names = []
    for c in constraints:
        if not c.enabled:
            continue
        own_fk = c.kind == FOREIGN and c.table in loaded
        own_pk = c.name in pks
        into_pk = c.kind == FOREIGN and c.ref in pks
        if own_fk or own_pk or into_pk:
            names.append(c.name)
    return names


def load_tables(tables: Tables, batches: Tables, mode: str = "replace") -> Tables:
    """Tables after an unchecked load: ``replace`` swaps them, ``append`` unions rows."""
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown load mode: {mode}")
    out = dict(tables)
    for name, df in batches.items():
        out[name] = df if mode == "replace" or name not in tables else tables[name].unionByName(df)
    return out


def validate_load(
    tables: Tables,
    constraints: list[Constraint],
    batches: Tables,
    mode: str = "replace",
    whole_schema: bool = False,
) -> tuple[Tables, DataFrame]:
    """Load without checks, then validate exactly what the load suspended."""
    loaded = load_tables(tables, batches, mode)
    names = suspended_by_load(constraints, None if whole_schema else set(batches))
    return loaded, constraint_report(loaded, constraints, names).drop("ord")


def quarantine_rows(tables: Tables, constraints: list[Constraint]) -> DataFrame:
    """``(table_name, row_id, constraints)`` for every row breaking an enabled constraint.

    Keys that break their constraint are found first and then looked up in their
    tables, so rows with a good key are not moved.
    """
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    parts = [check_violations(tables, constraints), fk_violations(tables, constraints)]
    bad = key_violations(tables, constraints).checkpoint()
    counts = _keys_per_constraint(bad)
    for c in [c for c in constraints if c.name in counts]:
        df, types = tables[c.table], dict(tables[c.table].dtypes)
        groups = bad.filter(F.col("constraint_name") == c.name).select(*[F.get("key_values", F.lit(i)).cast(types[k]).alias(f"__g{i}") for i, k in enumerate(c.columns)])
        cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__g{i}")) for i, k in enumerate(c.columns)])
        parts.append(
            df.join(looked_up(groups, counts[c.name]), cond, "left_semi").select(
                F.lit(c.name).alias("constraint_name"), F.lit(c.table).alias("table_name"), row_id(df).alias("row_id")
            )
        )
    rows = _union(parts, _empty(spark, ROW_SCHEMA))
    return rows.groupBy("table_name", "row_id").agg(
        F.array_sort(F.collect_set("constraint_name")).alias("constraints")
    )


def inconsistent_rows(tables: Tables, constraints: list[Constraint]) -> DataFrame:
    """The rows to set aside so that every enabled constraint holds on the others.

    ``(table_name, row_id, direct, constraints, lost_keys)``, one row per
    identifier.  ``direct`` rows break a constraint as the tables stand;
    ``constraints`` names what they break.  The others only lose a parent that
    was set aside, or lose one that way in turn: their foreign keys match no
    remaining row.  A key is lost when the last row that is known by it goes.
    ``lost_keys`` names the foreign keys of a row that match nothing in the end.

    The search starts at the direct rows and follows links, so its rounds read
    what is below them, not the tables.
    """
    edges = enabled_edges(constraints, set(tables))
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    direct = quarantine_rows(tables, constraints).checkpoint()
    rows = links.nodes(tables, edges, tables)
    linked = links.links(tables, edges)
    holders = links.held_keys(rows).checkpoint()
    gone = links.walk(linked, rows.join(direct, links.NODE, "left_semi"), links.shared_keys(holders)).select(*links.NODE).checkpoint()

    named = linked.join(gone, links.NODE, "left_semi").select("edge", *links.KEY, *links.NODE).checkpoint()
    remaining = holders.join(named.select(*links.KEY).distinct(), links.KEY, "left_semi").join(gone, links.NODE, "left_anti")
    names = F.array(*[F.lit(e.name) for e in edges]).cast("array<string>")
    lost = named.join(remaining, links.KEY, "left_anti").groupBy(*links.NODE).agg(F.array_sort(F.collect_set(F.get(names, F.col("edge")))).alias("lost_keys"))
    # Rows without an identifier are no one's parent; they are set aside if they break something themselves.
    aside = gone.unionByName(direct.filter("row_id is null").select(*links.NODE))
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"d.{c}")) for c in links.NODE]
    none = F.array().cast("array<string>")
    return aside.alias("a").join(direct.alias("d"), on, "left").join(lost.alias("l"), [F.col(f"a.{c}") == F.col(f"l.{c}") for c in links.NODE], "left").select(
        *[F.col(f"a.{c}").alias(c) for c in links.NODE],
        F.col("constraints").isNotNull().alias("direct"),
        F.coalesce("constraints", none).alias("constraints"),
        F.coalesce("lost_keys", none).alias("lost_keys"),
    )
