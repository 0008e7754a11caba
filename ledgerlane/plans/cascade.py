"""Cascading delete and restore jobs over the asset registry.

The registry is five tables (assets, units, listings, tags, tag log); the
catalog table declares their keys.  Deletion seeds are assets of kind
``nave`` plus one named asset; restore seeds every deleted asset.  Runs
are stamped with a fixed actor and time so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cascade as ops
from ..operators import integrity
from ..operators.constraints import Edge, enabled_edges, from_catalog, parent_first, required_columns
from ..sources.storage import new_output_dir, publish_tables
from ..sources.tables import CATALOG_TABLE, REGISTRY_TABLES, read_table, read_tables

ROOT = "assets"
DELETE_ACTOR = "cascade_run_1"
RESTORE_ACTOR = "restore_run_1"
RUN_AT = dt.datetime(2027, 1, 1)
NAMED_ASSET = 100000001
MODES = ("logical", "physical")


def delete_seed() -> Column:
    """Assets of kind ``nave`` (exact match) and one named asset."""
    return (F.col("asset_kind") == F.lit("nave")) | (F.col("asset_id") == F.lit(NAMED_ASSET))


def restore_seed() -> Column:
    """Every deleted asset, whoever deleted it."""
    return F.col("deleted") == 1


def registry(spark: SparkSession, source_dir: str) -> tuple[dict[str, DataFrame], list[Edge]]:
    """The five registry tables and the enabled foreign keys among them."""
    tables = read_tables(spark, source_dir, REGISTRY_TABLES)
    cons = from_catalog(read_table(spark, source_dir, CATALOG_TABLE))
    return tables, enabled_edges(cons, set(tables))


def _rows(frames: list[DataFrame], schema: str, spark: SparkSession) -> DataFrame:
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], schema))


def soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    assets = read_table(spark, source_dir, ROOT)
    out = ops.soft_delete(assets, delete_seed(), DELETE_ACTOR, RUN_AT)
    return out.select("asset_id", "deleted", "deleted_by", "deleted_at")


def restore(spark: SparkSession, source_dir: str) -> DataFrame:
    assets = read_table(spark, source_dir, ROOT)
    out = ops.restore(assets, restore_seed(), RESTORE_ACTOR, RUN_AT)
    return out.select("asset_id", "deleted", "deleted_by", "deleted_at")


def dependent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, edges = registry(spark, source_dir)
    return ops.dependent_rows(tables, edges, ROOT, delete_seed())


def cascade_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the deletion seed would reach per table and depth, and how many are already deleted."""
    tables, edges = registry(spark, source_dir)
    reached = ops.dependent_rows(tables, edges, ROOT, delete_seed())
    parts = []
    for name, df in tables.items():
        rid = df.columns[0]
        audited = ops.AUDIT.on(df)
        mine = reached.filter(F.col("table_name") == name)
        if audited:
            flags = df.select(F.col(rid).cast("bigint").alias("row_id"), "deleted")
            mine = mine.join(flags, "row_id", "left")
            already = F.count_if(F.col("deleted") == 1).cast("long")
        else:
            already = F.lit(None).cast("long")
        parts.append(
            mine.groupBy("table_name", "depth").agg(
                F.count(F.lit(1)).alias("reached"), already.alias("already_deleted")
            ).withColumn("audited", F.lit(audited))
        )
    return _rows(parts, "table_name string, depth int, reached bigint, already_deleted bigint, audited boolean", spark)


def _soft(spark: SparkSession, source_dir: str):
    tables, edges = registry(spark, source_dir)
    return tables, edges, ops.cascade_soft_delete(tables, edges, ROOT, delete_seed(), DELETE_ACTOR, RUN_AT)


def cascade_soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, result = _soft(spark, source_dir)
    changes = result.changes("was_deleted")
    return changes if changes is not None else spark.createDataFrame([], "table_name string, row_id bigint, was_deleted int")


def delete_unaudited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags removed because their asset was marked by the run."""
    tables, edges, soft = _soft(spark, source_dir)
    e = next(e for e in edges if e.child == "asset_tags" and e.parent == ROOT)
    _, removed = ops.delete_unaudited(soft.tables["asset_tags"], e, soft.tables[ROOT], DELETE_ACTOR)
    return removed.select("tag_id", "asset_id")


def mark_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag log rows stamped because their tag is gone after the run."""
    tables, edges, soft = _soft(spark, source_dir)
    tag_edge = next(e for e in edges if e.child == "asset_tags" and e.parent == ROOT)
    kept, _ = ops.delete_unaudited(soft.tables["asset_tags"], tag_edge, soft.tables[ROOT], DELETE_ACTOR)
    log_edge = next(e for e in edges if e.child == "tag_history" and e.parent == "asset_tags")
    _, orphans = ops.mark_orphans(soft.tables["tag_history"], log_edge, kept, DELETE_ACTOR, RUN_AT)
    return orphans.select("event_id", "tag_id", "was_deleted")


def purge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a purge removes right after marking (tags still present block their assets)."""
    _, edges, soft = _soft(spark, source_dir)
    result = ops.purge(soft.tables, edges, ROOT, DELETE_ACTOR)
    parts = [
        rows.select(F.lit(t).alias("table_name"), F.col(rows.columns[0]).cast("bigint").alias("row_id"))
        for t, rows in result.removed.items()
    ]
    return _rows(parts, "table_name string, row_id bigint", spark)


def release_blocked(spark: SparkSession, source_dir: str) -> DataFrame:
    _, edges, soft = _soft(spark, source_dir)
    return ops.release_blocked(soft.tables, edges, ROOT, DELETE_ACTOR)


def _hard(spark: SparkSession, source_dir: str):
    tables, edges = registry(spark, source_dir)
    return tables, edges, ops.cascade_hard_delete(tables, edges, ROOT, delete_seed(), DELETE_ACTOR, RUN_AT)


def cascade_hard_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, result = _hard(spark, source_dir)
    return result.actions()


def cascade_restore(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, edges = registry(spark, source_dir)
    result = ops.cascade_restore(tables, edges, ROOT, restore_seed(), RESTORE_ACTOR, RUN_AT)
    changes = result.changes("deleted_at")
    return changes if changes is not None else spark.createDataFrame(
        [], "table_name string, row_id bigint, deleted_at timestamp_ntz"
    )


def change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, edges, result = _hard(spark, source_dir)
    return ops.change_report(tables, result.tables, edges)


def _publish(spark, tables: dict[str, DataFrame], edges: list[Edge], output_dir: str | None, label: str) -> dict[str, DataFrame]:
    """Write the registry parent-first, all tables or none, and read them back."""
    order = parent_first(list(tables), edges)
    destination = output_dir or new_output_dir(spark, label)
    paths = publish_tables(
        spark,
        {t: tables[t] for t in order},
        destination,
        sort_by={t: [tables[t].columns[0]] for t in order},
    )
    return {t: spark.read.parquet(p) for t, p in paths.items()}


def run_cascade_delete(
    spark: SparkSession, source_dir: str, mode: str, output_dir: str | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], list[Edge], object]:
    """Run a logical or physical deletion and publish the five tables.

    Returns the input tables, the written tables, the edges and the
    operator result.
    """
    if mode not in MODES:
        raise ValueError(f"delete mode must be one of {MODES}, not {mode!r}")
    tables, edges = registry(spark, source_dir)
    if mode == "logical":
        result = ops.cascade_soft_delete(tables, edges, ROOT, delete_seed(), DELETE_ACTOR, RUN_AT)
    else:
        result = ops.cascade_hard_delete(tables, edges, ROOT, delete_seed(), DELETE_ACTOR, RUN_AT)
    written = _publish(spark, result.tables, edges, output_dir, f"registry_{mode}_delete")
    return tables, written, edges, result


def _counts_per_table(spark, written: dict[str, DataFrame], changed: dict[str, DataFrame], label: str) -> DataFrame:
    rows = []
    for t in REGISTRY_TABLES:
        n = written[t].count()
        c = changed[t].count() if t in changed else 0
        rows.append((t, n, c))
    return spark.createDataFrame(rows, f"table_name string, rows_written bigint, {label} bigint")


def cascade_delete_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Logical deletion of the seed assets and everything audited below them."""
    _, written, _, result = run_cascade_delete(spark, source_dir, "logical", output_dir)
    return _counts_per_table(spark, written, result.changed, "marked")


def cascade_purge_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, mode: str = "physical"
) -> DataFrame:
    """Physical deletion; reports what changed between the given and the written tables."""
    tables, written, edges, _ = run_cascade_delete(spark, source_dir, mode, output_dir)
    return ops.change_report(tables, written, edges)


def cascade_restore_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Restore every deleted asset and the deleted audited rows below them."""
    tables, edges = registry(spark, source_dir)
    result = ops.cascade_restore(tables, edges, ROOT, restore_seed(), RESTORE_ACTOR, RUN_AT)
    written = _publish(spark, result.tables, edges, output_dir, "registry_restore")
    return _counts_per_table(spark, written, result.changed, "restored")


def purchase_lot_restore_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Restore every deleted asset bought on the same day as a warehouse, and what was deleted below it."""
    tables, edges = registry(spark, source_dir)
    result = ops.cascade_restore(tables, edges, ROOT, F.col("asset_kind") == "nave", RESTORE_ACTOR, RUN_AT, match_on="acquired_on")
    _publish(spark, result.tables, edges, output_dir, "registry_lot_restore")
    changes = result.changes("deleted_at")
    return changes if changes is not None else spark.createDataFrame([], "table_name string, row_id bigint, deleted_at timestamp_ntz")


def deleted_backlog_purge_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove all soft-deleted registry rows but those that rows still in use refer to.

    A kept row loses its keys to removed rows; the job fails before writing if
    such a key may not be null.  It also fails if a foreign key of the written
    tables has a violation that it did not have.
    """
    tables, edges = registry(spark, source_dir)
    constraints = from_catalog(read_table(spark, source_dir, CATALOG_TABLE))
    result = ops.purge(tables, edges, ROOT, None)
    removed = _rows(
        [df.select(F.lit(t).alias("table_name"), integrity.row_id(df).alias("row_id")) for t, df in result.removed.items()], "table_name string, row_id bigint", spark
    )
    kept = result.released.select("table_name", "row_id", F.lit("kept").alias("action"), F.array_sort("nulled").alias("nulled"))
    outcome = removed.select("*", F.lit("removed").alias("action"), F.array().cast("array<string>").alias("nulled")).unionByName(kept).checkpoint()
    for t, columns in required_columns(constraints).items():
        needed = F.array(*[F.lit(c) for c in sorted(columns)])
        stuck = outcome.filter((F.col("table_name") == t) & F.arrays_overlap("nulled", needed)).first()
        if stuck:
            raise ValueError(f"{t} row {stuck['row_id']} refers to a removed row by a column that may not be null")
    written = _publish(spark, result.tables, edges, output_dir, "registry_backlog_purge")
    broken = integrity.new_violations(tables, written, constraints).first()
    if broken:
        raise ValueError(f"{broken['constraint_name']}: row {broken['row_id']} has lost its parent")
    return outcome


def resume_hard_delete(spark: SparkSession, tables: dict[str, DataFrame], edges: list[Edge]) -> DataFrame:
    """Finish a stopped physical deletion of the registry; returns the affected rows."""
    return ops.resume_hard_delete(tables, edges, ROOT, DELETE_ACTOR, RUN_AT).actions()


def live_rows_with_deleted_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live rows still referencing a soft-deleted parent row, per foreign key."""
    tables, edges = registry(spark, source_dir)
    parts = []
    for e in edges:
        child, parent = tables[e.child], tables[e.parent]
        if not ops.AUDIT.on(parent):
            continue
        live = child.filter(F.col("deleted") == 0) if ops.AUDIT.on(child) else child
        live = live.dropna(subset=list(e.child_columns))
        dead = parent.filter(F.col("deleted") == 1).select(
            F.col(parent.columns[0]).cast("bigint").alias("parent_id"),
            F.col("deleted_by").alias("parent_deleted_by"),
            *[F.col(c).alias(f"__p{i}") for i, c in enumerate(e.parent_columns)],
        )
        cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"__p{i}") for i, c in enumerate(e.child_columns)])
        parts.append(
            live.join(dead, cond).select(
                F.lit(e.name).alias("constraint_name"),
                F.lit(e.child).alias("table_name"),
                F.col(child.columns[0]).cast("bigint").alias("row_id"),
                "parent_id",
                "parent_deleted_by",
            )
        )
    return _rows(
        parts,
        "constraint_name string, table_name string, row_id bigint, parent_id bigint, parent_deleted_by string",
        spark,
    )


AUDITED_TABLES = ("assets", "asset_units", "commercial_info", "tag_history", "expense_shares")


def deletion_audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deleted, restored and live rows per audited table and actor."""
    parts = []
    for name in AUDITED_TABLES:
        df = read_table(spark, source_dir, name)
        parts.append(
            df.groupBy("deleted_by").agg(
                F.count_if(F.col("deleted") == 1).alias("deleted_rows"),
                F.count_if((F.col("deleted") == 0) & F.col("deleted_by").isNotNull()).alias("restored_rows"),
                F.count_if((F.col("deleted") == 0) & F.col("deleted_by").isNull()).alias("live_rows"),
                F.max(F.when(F.col("deleted") == 1, F.col("deleted_at"))).alias("last_deleted_at"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def unit_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root unit and depth of every unit, flagging units caught in parent cycles."""
    from ..operators.hierarchy import ancestry

    units = read_table(spark, source_dir, "asset_units")
    tree = ancestry(units, "unit_id", "parent_unit_id")
    return units.select("unit_id", "asset_id").join(tree, "unit_id").select(
        "unit_id", "asset_id", F.col("root").alias("root_unit_id"), "depth", "in_cycle"
    )
