"""Whole-database jobs on assets: removing them, and copying them elsewhere.

An asset reaches beyond the registry: loans are secured by it and expenses are
charged to it.  The keys for that are declared but suspended in the catalog;
these jobs follow them as well.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity, links
from ..operators.constraints import Constraint, enabled_edges, from_catalog, with_enabled
from ..operators.joins import looked_up
from ..sources.storage import new_output_dir, publish_tables
from ..sources.tables import CATALOG_TABLE, REGISTRY_TABLES, read_table, read_tables
from .cascade import ROOT, delete_seed

ESTATE_TABLES = (*REGISTRY_TABLES, "expense_shares", "loan_contracts", "rate_revisions")
SUSPENDED_KEYS = {"fk_shares_asset", "fk_contracts_asset"}
# Rows below these tables' missing parents go with a deletion, whoever removed the parent.
SWEPT_TABLES = ("tag_history", "rate_revisions")


def _estate(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> tuple[dict[str, DataFrame], list[Constraint]]:
    constraints = from_catalog(read_table(spark, source_dir, CATALOG_TABLE))
    return read_tables(spark, source_dir, names), with_enabled(constraints, SUSPENDED_KEYS)


def _chosen(df: DataFrame, table: str, found: DataFrame, how: str) -> DataFrame:
    """Rows of a table that were found (``left_semi``) or not (``left_anti``)."""
    ids = found.filter(F.col("table_name") == table).select(F.col("row_id").alias("__rid"))
    return df.join(looked_up(ids, ids.count()), integrity.row_id(df) == F.col("__rid"), how)


def _counted(tables: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """``table_name, row_id, copies``: how many rows each identifier found stands for."""
    parts = [df.select(F.lit(t).alias("table_name"), integrity.row_id(df).alias("row_id")) for t, df in tables.items()]
    rows = reduce(DataFrame.unionByName, parts).join(looked_up(found.select(*links.NODE), found.count()), links.NODE, "left_semi")
    return rows.groupBy(*links.NODE).agg(F.count(F.lit(1)).alias("copies"))


def estate_deletion_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove the seed assets and every row that names a removed row, in all tables.

    Tag log rows and revisions whose parent is missing go too, however long it
    has been missing.  Without a live seed asset nothing is removed.  All tables
    are published, whole or not at all.
    """
    tables, constraints = _estate(spark, source_dir, ESTATE_TABLES)
    edges = enabled_edges(constraints, set(tables))
    seed = tables[ROOT].filter(F.coalesce(delete_seed(), F.lit(False)) & (F.col("deleted") == 0))
    start = links.nodes(tables, edges, {ROOT: seed})
    if seed.isEmpty():
        removed = start.select(*links.NODE)
    else:
        for e in edges:
            if e.child in SWEPT_TABLES:
                orphans = integrity.orphan_rows(tables[e.child], e.child_columns, tables[e.parent], e.parent_columns)
                start = start.unionByName(links.nodes(tables, edges, {e.child: orphans}))
        removed = links.walk(links.links(tables, edges), start).select(*links.NODE).checkpoint()
    remaining = {t: _chosen(df, t, removed, "left_anti") for t, df in tables.items()}
    publish_tables(spark, remaining, output_dir or new_output_dir(spark, "estate_deletion"))
    return _counted(tables, removed)


def asset_extract_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy the seed assets, all that belongs to them and every parent row that these name.

    Rows are found downwards first and upwards then, so a parent brings its own
    parents but nothing else below it.  The job fails if a key that has a parent
    in the full tables has none in the extract.
    """
    tables, constraints = _estate(spark, source_dir, (*ESTATE_TABLES, "expense_headers"))
    edges = enabled_edges(constraints, set(tables))
    below = links.walk(links.links(tables, edges), links.nodes(tables, edges, {ROOT: tables[ROOT].filter(delete_seed())}))
    below = below.select(*links.NODE, F.when(F.col("depth") == 0, "seed").otherwise("below").alias("role")).checkpoint()
    up = links.upwards(edges)
    found = links.walk(links.links(tables, up), links.nodes(tables, up, {t: _chosen(df, t, below, "left_semi") for t, df in tables.items()}))
    roles = found.select(*links.NODE).join(below, links.NODE, "left").withColumn("role", F.coalesce("role", F.lit("parent"))).checkpoint()
    paths = publish_tables(spark, {t: _chosen(df, t, roles, "left_semi") for t, df in tables.items()}, output_dir or new_output_dir(spark, "asset_extract"))
    lost = integrity.new_violations(tables, {t: spark.read.parquet(p) for t, p in paths.items()}, constraints).limit(1).collect()
    if lost:
        raise ValueError(f"{lost[0]['constraint_name']}: row {lost[0]['row_id']} has lost its parent in the extract")
    return roles.join(_counted(tables, roles), links.NODE)
