"""Constraint validation jobs over a folder of Parquet tables.

The catalog table declares the constraints; each job reads the tables it
names, validates with ``ledgerlane.operators.integrity`` and, for the
enable and load jobs, publishes the updated catalog to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity
from ..operators.constraints import FOREIGN, Constraint, by_name, from_catalog
from ..operators.joins import looked_up
from ..sources.storage import ensure_checkpoint_dir, new_output_dir, publish_table, publish_tables
from ..sources.tables import CATALOG_TABLE, CONSTRAINED_TABLES, read_table, read_tables


def _load(spark: SparkSession, source_dir: str, names=CONSTRAINED_TABLES):
    catalog = read_table(spark, source_dir, CATALOG_TABLE)
    return read_tables(spark, source_dir, names), from_catalog(catalog), catalog


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, cons, _ = _load(spark, source_dir)
    return integrity.key_violations(tables, cons)


def check_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, cons, _ = _load(spark, source_dir)
    return integrity.check_violations(tables, cons)


def fk_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, cons, _ = _load(spark, source_dir)
    return integrity.fk_violations(tables, cons)


def validate_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    tables, cons, _ = _load(spark, source_dir)
    return integrity.validate_tables(tables, cons)


def validate_load(
    spark: SparkSession, source_dir: str, loaded: tuple[str, ...] = ("expense_shares", "rate_revisions")
) -> DataFrame:
    """Replace the ``loaded`` tables by their given rows, then validate what that suspended."""
    tables, cons, _ = _load(spark, source_dir)
    batches = {name: tables[name] for name in loaded}
    _, report = integrity.validate_load(tables, cons, batches, mode="replace")
    return report


def _updated_catalog(catalog: DataFrame, enable: set[str], disable: set[str] = frozenset()) -> DataFrame:
    flag = F.col("enabled")
    if enable:
        flag = F.when(F.col("constraint_name").isin(*sorted(enable)), F.lit(True)).otherwise(flag)
    if disable:
        flag = F.when(F.col("constraint_name").isin(*sorted(disable)), F.lit(False)).otherwise(flag)
    return catalog.withColumn("enabled", flag)


def _counts(tables, cons: list[Constraint], names: list[str]) -> dict[str, int]:
    """Violation counts of a few constraints; one small row per constraint reaches the driver."""
    report = integrity.constraint_report(tables, cons, names)
    return {r["constraint_name"]: r["violations"] for r in report.select("constraint_name", "violations").collect()}


def settle_disabled(cons: list[Constraint], counts: dict[str, int], order: list[str]) -> dict[str, bool]:
    """Decide which disabled constraints can be enabled, keys and checks first.

    A foreign key also needs its referenced key enabled and valid.
    """
    cmap = by_name(cons)
    enabled = {c.name for c in cons if c.enabled}
    outcome: dict[str, bool] = {}
    for name in order:
        c = cmap[name]
        ok = counts.get(name, 0) == 0
        if c.kind == FOREIGN:
            ok = ok and c.ref in enabled and counts.get(c.ref, 0) == 0
        outcome[name] = ok
        if ok:
            enabled.add(name)
    return outcome


def schema_constraint_enable_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Try to enable every disabled constraint, keys and checks before foreign keys."""
    tables, cons, catalog = _load(spark, source_dir)
    disabled = [c for c in cons if not c.enabled and c.table in tables]
    order = [c.name for c in disabled if c.kind != FOREIGN] + [c.name for c in disabled if c.kind == FOREIGN]
    refs = [c.ref for c in disabled if c.kind == FOREIGN and c.ref]
    counts = _counts(tables, cons, list(dict.fromkeys(order + refs)))
    outcome = settle_disabled(cons, counts, order)
    if strict:
        failed = [n for n in order if not outcome[n]]
        if failed:
            raise ValueError(f"constraint {failed[0]} cannot be enabled")
    publish_table(
        spark,
        _updated_catalog(catalog, {n for n, ok in outcome.items() if ok}),
        output_dir or new_output_dir(spark, "constraint_catalog"),
    )
    cmap = by_name(cons)
    rows = [(n, cmap[n].kind, int(counts.get(n, 0)), outcome[n]) for n in order]
    return spark.createDataFrame(
        rows, "constraint_name string, constraint_type string, violations bigint, enabled_after boolean"
    )


def table_constraint_enable_job(
    spark: SparkSession,
    source_dir: str,
    listed: tuple[str, ...] = ("expense_shares", "loan_contracts"),
    output_dir: str | None = None,
) -> DataFrame:
    """Enable the listed tables' disabled foreign keys, then any other disabled
    constraint; failures are recorded and the run carries on."""
    tables, cons, catalog = _load(spark, source_dir)
    disabled = [c for c in cons if not c.enabled and c.table in tables]
    is_listed = {c.name: c.kind == FOREIGN and c.table in listed for c in disabled}
    order = [c.name for c in disabled if is_listed[c.name]] + [c.name for c in disabled if not is_listed[c.name]]
    counts = _counts(tables, cons, order)
    cmap = by_name(cons)
    enabled = {c.name for c in cons if c.enabled} | {n for n in order if counts.get(n, 0) == 0 and cmap[n].kind != FOREIGN}
    outcome = {}
    for n in order:
        c = cmap[n]
        ok = counts.get(n, 0) == 0 and (c.kind != FOREIGN or c.ref in enabled)
        outcome[n] = ok
        if ok:
            enabled.add(n)
    publish_table(
        spark,
        _updated_catalog(catalog, {n for n, ok in outcome.items() if ok}),
        output_dir or new_output_dir(spark, "constraint_catalog"),
    )
    rows = [(n, cmap[n].table, is_listed[n], int(counts.get(n, 0)), outcome[n]) for n in order]
    return spark.createDataFrame(
        rows, "constraint_name string, table_name string, listed boolean, violations bigint, enabled_after boolean"
    )


def _bulk_load_report(spark, tables, cons, catalog, names, output_dir) -> DataFrame:
    report = integrity.constraint_report(tables, cons, names).withColumn(
        "enabled_after", F.col("status") == "valid"
    )
    decided = {r["constraint_name"]: r["enabled_after"] for r in report.select("constraint_name", "enabled_after").collect()}
    publish_table(
        spark,
        _updated_catalog(catalog, {n for n, ok in decided.items() if ok}, {n for n, ok in decided.items() if not ok}),
        output_dir or new_output_dir(spark, "constraint_catalog"),
    )
    return report.orderBy("ord").select("constraint_name", "table_name", "violations", "status", "enabled_after")


def schema_bulk_load_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Suspend everything, take the tables as loaded, re-enable what the data satisfies."""
    tables, cons, catalog = _load(spark, source_dir)
    fks_first = [c.name for c in cons if c.kind == FOREIGN] + [c.name for c in cons if c.kind != FOREIGN]
    names = [n for n in fks_first if by_name(cons)[n].table in tables]
    return _bulk_load_report(spark, tables, cons, catalog, names, output_dir)


def table_bulk_load_job(
    spark: SparkSession, source_dir: str, table: str = "expense_headers", output_dir: str | None = None
) -> DataFrame:
    """Suspend one table's keys and the foreign keys into it, load it, re-enable what holds."""
    tables, cons, catalog = _load(spark, source_dir)
    names = integrity.suspended_by_load(cons, {table})
    return _bulk_load_report(spark, tables, cons, catalog, names, output_dir)


def _split(tables: dict[str, DataFrame], aside: DataFrame) -> dict[str, DataFrame]:
    """``clean/<table>`` and ``quarantine/<table>``; quarantined rows carry what ``aside`` says about them.

    Tables are looked up in the identifiers alone; only quarantined rows are moved to what is said about them.
    """
    found = aside.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col("row_id").isNull()).alias("unnamed")).collect()
    sizes = {r["table_name"]: (r["n"], r["unnamed"]) for r in found}
    out = {}
    for name, df in tables.items():
        n, unnamed = sizes.get(name, (0, False))
        said = aside.filter(F.col("table_name") == name).drop("table_name").withColumnRenamed("row_id", "__rid")
        rid, ids = integrity.row_id(df), looked_up(said.select("__rid"), n)
        same = rid.eqNullSafe(F.col("__rid")) if unnamed else rid == F.col("__rid")
        out[f"clean/{name}"] = df.join(ids, same, "left_anti")
        out[f"quarantine/{name}"] = df.join(ids, same, "left_semi").join(said, same, "inner").drop("__rid")
    return out


def quarantine_invalid_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split every table into clean rows and quarantined rows with the constraints they break."""
    tables, cons, _ = _load(spark, source_dir)
    ensure_checkpoint_dir(spark)
    # Quarantined rows are few; materialise them once for all the table splits.
    bad = integrity.quarantine_rows(tables, cons).checkpoint()
    publish_tables(spark, _split(tables, bad), output_dir or new_output_dir(spark, "quarantine"))
    return bad


def consistent_load_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Set aside rows until every enabled constraint holds on the rest, and publish both parts.

    Unlike ``quarantine_invalid_rows`` this also sets aside rows whose parents
    were.  The clean part is validated as written; the job fails if a constraint
    does not hold on it.
    """
    tables, cons, _ = _load(spark, source_dir)
    aside = integrity.inconsistent_rows(tables, cons).checkpoint()
    written = publish_tables(spark, _split(tables, aside), output_dir or new_output_dir(spark, "consistent_load"))
    clean = {name: spark.read.parquet(written[f"clean/{name}"]) for name in tables}
    integrity.validate_tables(clean, cons, strict=True)
    return aside.drop("constraints")
