"""Reading the Parquet tables a job works on."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

LOAN_TABLES = ("loan_contracts", "rate_revisions", "holidays", "contract_feed")
SHARE_TABLES = ("expense_headers", "expense_shares")
REGISTRY_TABLES = ("assets", "asset_units", "commercial_info", "asset_tags", "tag_history")
CATALOG_TABLE = "constraint_catalog"
CONSTRAINED_TABLES = REGISTRY_TABLES + SHARE_TABLES + (
    "loan_contracts",
    "rate_revisions",
    "holidays",
)


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one table lazily; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}
