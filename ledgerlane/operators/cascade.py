"""Soft delete, purge and restore along foreign keys, as DataFrame jobs.

Rows are identified by their table's first column.  Foreign keys are the
enabled ``Edge`` list; a child row is adjacent to a parent row when all its
key columns are non-NULL and equal the parent's key position by position.

The walk over rows is a frontier loop over a narrow table of links
(``operators.links``): the tables are read once, before the first round,
and every round's new rows are checkpointed to the shared checkpoint
folder, so lineage stays one round deep and a lost executor only repeats
the current round.  Rounds stop at a fixed point, which also covers
self-references and cycles, however deep the data.  No business row
reaches the driver; the driver only counts what a round found.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import ensure_checkpoint_dir
from . import links
from .constraints import Edge

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Audit:
    """Names of the audit columns: deleted flag (0/1), actor and time."""

    flag: str = "deleted"
    actor: str = "deleted_by"
    at: str = "deleted_at"

    def on(self, df: DataFrame) -> bool:
        return all(c in df.columns for c in (self.flag, self.actor, self.at))

    def marked(self, actor: str | None) -> Column:
        """Rows deleted by ``actor``, or by anyone if it is ``None``."""
        deleted = F.col(self.flag) == 1
        return deleted if actor is None else deleted & (F.col(self.actor) == F.lit(actor))


AUDIT = Audit()


def timestamp(now: dt.datetime) -> Column:
    """A timestamp without time zone literal, independent of the session zone."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def rid_name(df: DataFrame) -> str:
    return df.columns[0]


def _keys(df: DataFrame, cols, prefix: str) -> DataFrame:
    """Distinct complete key tuples of ``cols``, renamed ``prefix0..``."""
    out = df.select(*[F.col(c).alias(f"{prefix}{i}") for i, c in enumerate(cols)])
    return out.dropna().distinct()


def _matches(child: DataFrame, child_cols, keys: DataFrame, prefix: str, how: str = "left_semi") -> DataFrame:
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{prefix}{i}") for i, c in enumerate(child_cols)])
    return child.join(keys, cond, how)


def referencing(child: DataFrame, edge: Edge, parents: DataFrame) -> DataFrame:
    """Rows of ``child`` whose complete foreign key matches a row of ``parents``."""
    return _matches(child, edge.child_columns, _keys(parents, edge.parent_columns, "__p"), "__p")


def _seed_rows(df: DataFrame, seed, match_on: str | None = None) -> DataFrame:
    """Rows named by a predicate or by a frame of row ids; ``match_on`` adds every row sharing that column's value."""
    if isinstance(seed, DataFrame):
        key = seed.columns[0]
        rows = df.join(seed.select(F.col(key).alias(rid_name(df))).distinct(), rid_name(df), "left_semi")
    else:
        rows = df.filter(F.coalesce(seed, F.lit(False)))
    if match_on:
        return df.join(rows.select(match_on).dropna().distinct(), match_on, "left_semi").select(*df.columns)
    return rows


def _narrow(tables: Tables, edges: list[Edge], audit: Audit) -> Tables:
    """Each table reduced to its row id, audit columns and key columns."""
    out = {}
    for name, df in tables.items():
        cols = [rid_name(df)]
        for e in edges:
            if e.child == name:
                cols += list(e.child_columns)
            if e.parent == name:
                cols += list(e.parent_columns)
        if audit.on(df):
            cols += [audit.flag, audit.actor, audit.at]
        out[name] = df.select(*dict.fromkeys(cols))
    return out


def walk(
    tables: Tables,
    edges: list[Edge],
    start: Tables,
    eligible: dict[str, Column] | None = None,
    audit: Audit = AUDIT,
) -> Tables:
    """Rows reachable from ``start`` along ``edges``, parent to child, per table.

    ``start`` rows have depth 0; every other row gets its least number of
    edges from a start row.  ``eligible`` restricts, per child table, which
    rows may be entered (others are neither returned nor walked through).
    Returns, per table with rows, their identifiers, deleted flag (if the
    table has one) and ``__depth``.
    """
    edges = [e for e in edges if e.child in tables and e.parent in tables]
    found = links.walk(links.links(tables, edges, eligible, audit.flag), links.nodes(tables, edges, start, audit.flag))
    present = {r.table_name for r in found.select("table_name").distinct().collect()}  # one row per table
    out = {}
    for t in [t for t in tables if t in present]:
        rid, flag = tables[t].columns[0], [F.col("flag").alias(audit.flag)] if audit.on(tables[t]) else []
        types = dict(tables[t].dtypes)
        out[t] = found.filter(F.col("table_name") == t).select(F.col("row_id").cast(types[rid]).alias(rid), *flag, F.col("depth").alias("__depth"))
    return out


def dependent_rows(
    tables: Tables, edges: list[Edge], root: str, seed, audit: Audit = AUDIT
) -> DataFrame:
    """Every row reachable from the seed, as ``(table_name, row_id, depth)``; changes nothing."""
    narrow = _narrow(tables, edges, audit)
    start = {root: _seed_rows(tables[root], seed).select(*narrow[root].columns)}
    reached = walk(narrow, edges, start, audit=audit)
    parts = [
        rows.select(F.lit(t).alias("table_name"), F.col(rid_name(narrow[t])).cast("bigint").alias("row_id"), F.col("__depth").cast("int").alias("depth"))
        for t, rows in reached.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], "table_name string, row_id bigint, depth int"))


def _stamp(df: DataFrame, ids: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Set ``values`` on the rows of ``df`` whose row id is in ``ids``."""
    rid = rid_name(df)
    hits = ids.select(F.col(ids.columns[0]).alias(rid)).distinct().withColumn("__hit", F.lit(True))
    return df.join(hits, rid, "left").select(*_stamped(df, F.col("__hit"), values))


def _stamped(df: DataFrame, hit: Column, values: dict[str, Column]) -> list[Column]:
    """The columns of ``df``, with ``values`` where ``hit`` is true."""
    types = dict(df.dtypes)
    return [F.when(hit, values[c].cast(types[c])).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in df.columns]


def _stamp_seed(df: DataFrame, seed, match_on: str | None, state: Column, values: dict[str, Column]) -> DataFrame:
    """Set ``values`` on seed rows in the given state; a plain predicate needs no join."""
    if isinstance(seed, DataFrame) or match_on:
        return _stamp(df, _seed_rows(df, seed, match_on).filter(state).select(rid_name(df)), values)
    return df.select(*_stamped(df, seed & state, values))


def _deleted_values(audit: Audit, actor: str, now: dt.datetime) -> dict[str, Column]:
    return {audit.flag: F.lit(1), audit.actor: F.lit(actor), audit.at: timestamp(now)}


def soft_delete(df: DataFrame, seed, actor: str, now: dt.datetime, audit: Audit = AUDIT) -> DataFrame:
    """Stamp flag, actor and time on seed rows that are still live."""
    return _stamp_seed(df, seed, None, F.col(audit.flag) == 0, _deleted_values(audit, actor, now))


def restore(
    df: DataFrame, seed, actor: str, now: dt.datetime, match_on: str | None = None, audit: Audit = AUDIT
) -> DataFrame:
    """Clear the flag on deleted seed rows, stamping the restoring actor and time.

    ``match_on`` widens the seed to every row sharing that column's value.
    """
    values = {audit.flag: F.lit(0), audit.actor: F.lit(actor), audit.at: timestamp(now)}
    return _stamp_seed(df, seed, match_on, F.col(audit.flag) == 1, values)


@dataclass
class CascadeResult:
    """Tables after a run and, per table, the row ids it changed."""

    tables: Tables
    changed: Tables

    def changes(self, value_col: str | None = None) -> DataFrame:
        """``(table_name, row_id[, value_col])`` over all tables."""
        parts = []
        for t, rows in self.changed.items():
            cols = [F.lit(t).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_id")]
            if value_col:
                cols.append(F.col(value_col))
            parts.append(rows.select(*cols))
        return reduce(DataFrame.unionByName, parts) if parts else None


def _audited_edges(tables: Tables, edges: list[Edge], audit: Audit) -> list[Edge]:
    return [e for e in edges if e.child in tables and e.parent in tables and audit.on(tables[e.child]) and audit.on(tables[e.parent])]


def cascade_soft_delete(
    tables: Tables,
    edges: list[Edge],
    root: str,
    seed,
    actor: str,
    now: dt.datetime,
    audit: Audit = AUDIT,
) -> CascadeResult:
    """Soft-delete live seed rows, then every audited row under a row marked by ``actor``.

    Rows already deleted by someone else are restamped when reached.  The
    walk goes only through audited tables.  If no seed row is live nothing
    changes.  ``changed`` holds ``(row id, was_deleted)`` per table.
    """
    narrow = _narrow(tables, edges, audit)
    rid = rid_name(narrow[root])
    seeds = _seed_rows(tables[root], seed).select(*narrow[root].columns).filter(F.col(audit.flag) == 0)
    seeds = seeds.checkpoint()
    if seeds.isEmpty():
        return CascadeResult(dict(tables), {})
    follow = _audited_edges(tables, edges, audit)
    audited = [t for t in tables if audit.on(tables[t])]
    start = {}
    for t in audited:
        pre = narrow[t].filter(audit.marked(actor))
        start[t] = pre.unionByName(seeds) if t == root else pre
    eligible = {t: ~F.coalesce(audit.marked(actor), F.lit(False)) for t in audited}
    reached = walk(narrow, follow, start, eligible, audit)
    changed = {}
    for t, rows in reached.items():
        r = rid_name(narrow[t])
        new = rows.filter(F.col("__depth") > 0)
        if t == root:
            new = new.unionByName(rows.join(seeds.select(r), r, "left_semi"))
        changed[t] = new.select(r, F.col(audit.flag).alias("was_deleted")).dropDuplicates([r])
    out = dict(tables)
    for t, ids in changed.items():
        out[t] = _stamp(tables[t], ids, _deleted_values(audit, actor, now))
    return CascadeResult(out, changed)


def delete_unaudited(child: DataFrame, edge: Edge, parent: DataFrame, actor: str, audit: Audit = AUDIT) -> tuple[DataFrame, DataFrame]:
    """Split an unaudited child into rows kept and rows removed because their parent is marked."""
    marked = parent.filter(audit.marked(actor))
    keys = _keys(marked, edge.parent_columns, "__p")
    removed = _matches(child, edge.child_columns, keys, "__p", "left_semi")
    kept = _matches(child, edge.child_columns, keys, "__p", "left_anti")
    return kept, removed


def mark_orphans(
    child: DataFrame, edge: Edge, parent: DataFrame, actor: str, now: dt.datetime, audit: Audit = AUDIT
) -> tuple[DataFrame, DataFrame]:
    """Stamp child rows whose complete key matches no parent row; returns (table, orphans).

    Orphans are stamped whatever their flag; ``orphans`` carries
    ``was_deleted``.
    """
    complete = child.dropna(subset=list(edge.child_columns))
    orphans = _matches(complete, edge.child_columns, _keys(parent, edge.parent_columns, "__p"), "__p", "left_anti")
    orphans = orphans.select(rid_name(child), *edge.child_columns, F.col(audit.flag).alias("was_deleted"))
    return _stamp(child, orphans, _deleted_values(audit, actor, now)), orphans


def tables_below(root: str, edges: list[Edge]) -> list[str]:
    """The root and every table reachable from it in the table-level graph."""
    seen = [root]
    changed = True
    while changed:
        changed = False
        for e in edges:
            if e.parent in seen and e.child not in seen:
                seen.append(e.child)
                changed = True
    return seen


@dataclass
class PurgeResult:
    tables: Tables
    removed: Tables
    released: DataFrame


def purge(
    tables: Tables,
    edges: list[Edge],
    root: str,
    actor: str | None,
    audit: Audit = AUDIT,
    gone: Tables | None = None,
    required: dict[str, set[str]] | None = None,
) -> PurgeResult:
    """Remove rows marked by ``actor`` from the root and the audited tables below it.

    A marked row that an unmarked row still references (through any
    enabled edge) is blocked and kept; on a kept row, every foreign key
    whose parent row is removed is set to NULL.  Marked rows that only
    reference each other, cycles included, go together.  Rows deleted by
    other actors are not marked and stay; without an ``actor`` every deleted
    row is marked.

    ``gone`` holds rows removed before, whose keys are set to NULL likewise.
    ``required`` names, per table, columns that may not be NULL, besides the
    row id: reading a table in which one would have to be fails.
    """
    gone, required = gone or {}, required or {}
    spark = next(iter(tables.values())).sparkSession
    ensure_checkpoint_dir(spark)
    scope = [t for t in tables_below(root, edges) if t in tables and audit.on(tables[t])]
    marked = {t: tables[t].filter(F.coalesce(audit.marked(actor), F.lit(False))) for t in scope}
    blocked: Tables = {}
    for e in edges:
        if e.parent not in marked or e.child not in tables:
            continue
        child = tables[e.child]
        unmarked = child.filter(~F.coalesce(audit.marked(actor), F.lit(False))) if audit.on(child) else child
        refs = _keys(unmarked, e.child_columns, "__c")
        hit = _matches(marked[e.parent], e.parent_columns, refs, "__c").select(rid_name(tables[e.parent]))
        blocked[e.parent] = hit if e.parent not in blocked else blocked[e.parent].unionByName(hit)
    removed: Tables = {}
    kept_blocked: Tables = {}
    for t in scope:
        rid = rid_name(tables[t])
        rows = marked[t]
        if t in blocked:
            # Written once: the union of hits must be settled before it is grouped, and many steps read it.
            b = blocked[t].checkpoint().distinct()
            removed[t] = rows.join(b, rid, "left_anti")
            kept_blocked[t] = rows.join(b, rid, "left_semi")
        else:
            removed[t] = rows
    out = dict(tables)
    released_parts = []
    for t in scope:
        rid = rid_name(tables[t])
        remaining = tables[t].join(removed[t].select(rid), rid, "left_anti")
        if t in kept_blocked:
            nulls = []
            for e in edges:
                absent = removed.get(e.parent, gone.get(e.parent))
                if e.child != t or absent is None:
                    continue
                hit = referencing(kept_blocked[t], e, absent).select(rid)
                nulls.append((e, hit))
            kb = kept_blocked[t].select(rid)
            tags = kb.withColumn("__cols", F.array().cast("array<string>"))
            for e, hit in nulls:
                flag = hit.distinct().withColumn("__h" + e.name, F.lit(True))
                tags = tags.join(flag, rid, "left").withColumn(
                    "__cols",
                    F.when(
                        F.col("__h" + e.name),
                        F.concat(F.col("__cols"), F.array(*[F.lit(c) for c in e.child_columns])),
                    ).otherwise(F.col("__cols")),
                ).drop("__h" + e.name)
            tags = tags.withColumn("nulled", F.array_distinct("__cols")).drop("__cols")
            released_parts.append(tags.select(F.lit(t).alias("table_name"), F.col(rid).cast("bigint").alias("row_id"), "nulled"))
            cols_by_row = tags.select(F.col(rid).alias("__r"), "nulled")
            joined = remaining.join(cols_by_row, F.col(rid) == F.col("__r"), "left")
            fk_cols = list(dict.fromkeys(c for e, _ in nulls for c in e.child_columns))
            types = dict(tables[t].dtypes)
            sel = []
            for c in tables[t].columns:
                if c in fk_cols:
                    null = F.lit(None)
                    if c == rid or c in required.get(t, ()):
                        null = F.raise_error(F.lit(f"{t}.{c} refers to a removed row and may not be null"))
                    sel.append(
                        F.when(F.coalesce(F.array_contains("nulled", c), F.lit(False)), null.cast(types[c]))
                        .otherwise(F.col(c))
                        .alias(c)
                    )
                else:
                    sel.append(F.col(c))
            remaining = joined.select(*sel)
        out[t] = remaining
    empty = spark.createDataFrame([], "table_name string, row_id bigint, nulled array<string>")
    released = reduce(DataFrame.unionByName, released_parts, empty)
    return PurgeResult(out, removed, released)


def release_blocked(tables: Tables, edges: list[Edge], root: str, actor: str, audit: Audit = AUDIT) -> DataFrame:
    """Marked rows a purge must keep because unmarked rows still reference them.

    One row per kept row: ``(table_name, row_id, nulled)``, ``nulled`` being
    its foreign-key columns set to NULL because their parent row is removed
    (in catalog key order, empty when none).  The tables with those keys
    nulled are ``purge(...).tables``.
    """
    return purge(tables, edges, root, actor, audit).released


@dataclass
class HardDeleteResult:
    tables: Tables
    soft: CascadeResult
    unaudited_removed: Tables
    orphans: Tables
    purge: PurgeResult

    def actions(self) -> DataFrame:
        """``(table_name, row_id, action)``: ``removed`` rows and kept rows with keys ``nulled``."""
        spark = next(iter(self.tables.values())).sparkSession
        parts = []
        for t, rows in list(self.unaudited_removed.items()) + list(self.purge.removed.items()):
            parts.append(rows.select(F.lit(t).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_id"), F.lit("removed").alias("action")))
        parts.append(
            self.purge.released.filter(F.size("nulled") > 0).select("table_name", "row_id", F.lit("nulled").alias("action"))
        )
        empty = spark.createDataFrame([], "table_name string, row_id bigint, action string")
        return reduce(DataFrame.unionByName, parts, empty)


def cascade_hard_delete(
    tables: Tables,
    edges: list[Edge],
    root: str,
    seed,
    actor: str,
    now: dt.datetime,
    audit: Audit = AUDIT,
    required: dict[str, set[str]] | None = None,
) -> HardDeleteResult:
    """Physical deletion: mark, remove unaudited children, mark their orphans, purge.

    Rows below those orphans and removed children go as well, however deep,
    so no key is left that names a removed row.  ``required`` is as in ``purge``.
    """
    soft = cascade_soft_delete(tables, edges, root, seed, actor, now, audit)
    return finish_hard_delete(soft, edges, root, actor, now, audit, required)


def _clear_below(current: Tables, edges: list[Edge], removed: Tables, orphans: Tables, actor: str, now: dt.datetime, audit: Audit) -> None:
    """Remove unaudited rows and mark audited ones below ``removed`` and ``orphans``, updating all three."""

    def opens(e: Edge) -> bool:
        # Audited children of removed rows are orphans already.
        return e.child in current and (e.parent in orphans or e.parent in removed and not audit.on(current[e.child]))

    if not any(opens(e) for e in edges):
        return
    narrow = _narrow(current, edges, audit)
    start = {t: rows.select(*narrow[t].columns) for t, rows in removed.items()}
    start |= {t: narrow[t].join(rows.select(rid_name(narrow[t])).distinct(), rid_name(narrow[t]), "left_semi") for t, rows in orphans.items()}
    eligible = {t: ~F.coalesce(audit.marked(actor), F.lit(False)) for t in current if audit.on(current[t])}
    for t, rows in walk(narrow, edges, start, eligible, audit).items():
        rid, below = rid_name(current[t]), rows.filter(F.col("__depth") > 0)
        if t in eligible:
            marked = below.select(rid, F.col(audit.flag).alias("was_deleted"))
            orphans[t] = orphans[t].unionByName(marked, allowMissingColumns=True) if t in orphans else marked
            current[t] = _stamp(current[t], marked, _deleted_values(audit, actor, now))
        else:
            lost = current[t].join(below.select(rid), rid, "left_semi")
            removed[t] = removed[t].unionByName(lost) if t in removed else lost
            current[t] = current[t].join(below.select(rid), rid, "left_anti")


def finish_hard_delete(
    soft: CascadeResult,
    edges: list[Edge],
    root: str,
    actor: str,
    now: dt.datetime,
    audit: Audit = AUDIT,
    required: dict[str, set[str]] | None = None,
) -> HardDeleteResult:
    """The physical steps after marking: shared by a full run and a resumed one."""
    current = dict(soft.tables)
    removed_unaudited: Tables = {}
    shrunk = set()
    for e in edges:
        child, parent = e.child, e.parent
        if child in current and parent in current and not audit.on(current[child]) and audit.on(current[parent]):
            kept, removed = delete_unaudited(current[child], e, current[parent], actor, audit)
            current[child] = kept
            removed_unaudited[child] = (
                removed if child not in removed_unaudited else removed_unaudited[child].unionByName(removed)
            )
            shrunk.add(child)
    orphans: Tables = {}
    for e in edges:
        if e.parent in shrunk and e.child in current and audit.on(current[e.child]):
            current[e.child], orphans[e.child] = mark_orphans(current[e.child], e, current[e.parent], actor, now, audit)
    _clear_below(current, edges, removed_unaudited, orphans, actor, now, audit)
    result = purge(current, edges, root, actor, audit, removed_unaudited, required)
    return HardDeleteResult(result.tables, soft, removed_unaudited, orphans, result)


def resume_hard_delete(
    tables: Tables,
    edges: list[Edge],
    root: str,
    actor: str,
    now: dt.datetime,
    audit: Audit = AUDIT,
) -> HardDeleteResult:
    """Finish a physical deletion that stopped part-way.

    Whatever the stopped run committed is already in ``tables``: rows it
    marked carry the actor.  Marking restarts from every row the actor
    marked, so levels already done are not repeated and levels not reached
    are completed.  Marked rows must still be there: a child whose parent
    is gone cannot be told from one that never had a parent, and stays.
    Running it on a finished state changes nothing.
    """
    narrow = _narrow(tables, edges, audit)
    follow = _audited_edges(tables, edges, audit)
    audited = [t for t in tables if audit.on(tables[t])]
    start = {t: narrow[t].filter(audit.marked(actor)) for t in audited}
    eligible = {t: ~F.coalesce(audit.marked(actor), F.lit(False)) for t in audited}
    reached = walk(narrow, follow, start, eligible, audit)
    changed = {}
    out = dict(tables)
    for t, rows in reached.items():
        r = rid_name(narrow[t])
        changed[t] = rows.filter(F.col("__depth") > 0).select(r, F.col(audit.flag).alias("was_deleted"))
        out[t] = _stamp(tables[t], changed[t], _deleted_values(audit, actor, now))
    return finish_hard_delete(CascadeResult(out, changed), edges, root, actor, now, audit)


def cascade_restore(
    tables: Tables,
    edges: list[Edge],
    root: str,
    seed,
    actor: str,
    now: dt.datetime,
    audit: Audit = AUDIT,
    match_on: str | None = None,
) -> CascadeResult:
    """Restore deleted seed rows, then deleted audited rows under live rows restored by ``actor``.

    Seed rows get the current time; revived children get a NULL time.
    Children are revived whoever deleted them, even when another parent
    is still deleted.  ``match_on`` widens the seed as in ``restore``.
    ``changed`` holds ``(row id, deleted_at)``.
    """
    narrow = _narrow(tables, edges, audit)
    seeds = _seed_rows(tables[root], seed, match_on).select(*narrow[root].columns).filter(F.col(audit.flag) == 1).checkpoint()
    if seeds.isEmpty():
        return CascadeResult(dict(tables), {})
    follow = _audited_edges(tables, edges, audit)
    audited = [t for t in tables if audit.on(tables[t])]
    restored_by_actor = (F.col(audit.flag) == 0) & (F.col(audit.actor) == F.lit(actor))
    start = {}
    for t in audited:
        pre = narrow[t].filter(F.coalesce(restored_by_actor, F.lit(False)))
        start[t] = pre.unionByName(seeds) if t == root else pre
    eligible = {t: F.col(audit.flag) == 1 for t in audited}
    reached = walk(narrow, follow, start, eligible, audit)
    changed = {}
    out = dict(tables)
    r_root = rid_name(narrow[root])
    root_ids = seeds.select(r_root)
    for t, rows in reached.items():
        r = rid_name(narrow[t])
        kids = rows.filter(F.col("__depth") > 0).select(r, F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
        if t == root:
            kids = kids.join(root_ids, r, "left_anti")
            kids = kids.unionByName(root_ids.select(r, timestamp(now).alias("deleted_at")))
        changed[t] = kids
    for t, ids in changed.items():
        now_col = timestamp(now)
        base = tables[t]
        if t == root:
            base = _stamp(base, root_ids, {audit.flag: F.lit(0), audit.actor: F.lit(actor), audit.at: now_col})
            ids = ids.join(root_ids, r_root, "left_anti")
        out[t] = _stamp(base, ids, {audit.flag: F.lit(0), audit.actor: F.lit(actor), audit.at: F.lit(None)})
    return CascadeResult(out, changed)


def change_report(before: Tables, after: Tables, edges: list[Edge], audit: Audit = AUDIT) -> DataFrame:
    """Per table, rows marked, removed, restored and with keys nulled between two states.

    Each row counts once among removed, marked and restored, in that
    order; ``nulled`` may overlap.  A full outer join on the row id per
    table, then one aggregate.
    """
    parts = []
    for t, b in before.items():
        rid = rid_name(b)
        a = after[t]
        fk_cols = list(dict.fromkeys(c for e in edges if e.child == t for c in e.child_columns))
        audited = audit.on(b)
        keep = [rid] + fk_cols + ([audit.flag, audit.actor, audit.at] if audited else [])
        bb = b.select(*[F.col(c).alias(f"b_{c}") for c in keep])
        aa = a.select(*[F.col(c).alias(f"a_{c}") for c in keep]).withColumn("__present", F.lit(True))
        j = bb.join(aa, F.col(f"b_{rid}") == F.col(f"a_{rid}"), "left")
        removed = F.col("__present").isNull()
        if audited:
            bf, af = F.col(f"b_{audit.flag}"), F.col(f"a_{audit.flag}")
            changed_stamp = ~F.col(f"b_{audit.actor}").eqNullSafe(F.col(f"a_{audit.actor}")) | ~F.col(
                f"b_{audit.at}"
            ).eqNullSafe(F.col(f"a_{audit.at}"))
            marked = ~removed & (((bf == 0) & (af == 1)) | ((bf == 1) & (af == 1) & changed_stamp))
            restored = ~removed & ~marked & (bf == 1) & (af == 0)
        else:
            marked = F.lit(False)
            restored = F.lit(False)
        nulled = F.lit(False)
        for c in fk_cols:
            nulled = nulled | (F.col(f"b_{c}").isNotNull() & F.col(f"a_{c}").isNull())
        nulled = ~removed & nulled
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.count_if(removed).alias("removed"),
                F.count_if(F.coalesce(marked, F.lit(False))).alias("marked"),
                F.count_if(F.coalesce(restored, F.lit(False))).alias("restored"),
                F.count_if(F.coalesce(nulled, F.lit(False))).alias("nulled"),
            ).select(F.lit(t).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)
