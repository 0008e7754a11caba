"""Share reconciliation jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import shares as ops
from ..sources.storage import ensure_checkpoint_dir, new_output_dir, publish_table, publish_tables
from ..sources.tables import read_table


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "expense_shares"), read_table(spark, source_dir, "expense_headers")


def share_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ops.share_residuals(read_table(spark, source_dir, "expense_shares"))


def adjustment_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    shares, headers = _tables(spark, source_dir)
    return ops.adjustment_targets(shares, headers).drop("version")


def rebalance_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    shares, headers = _tables(spark, source_dir)
    return ops.rebalance_shares(shares, headers)


def unbalanced_groups_report(spark: SparkSession, source_dir: str) -> DataFrame:
    shares, headers = _tables(spark, source_dir)
    return ops.unbalanced_groups(shares, headers)


def share_rebalance_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, selected=None
) -> DataFrame:
    """Rebalance every selected group, publish the whole shares table, list the changes.

    The table goes to ``output_dir`` (a new folder under the session's
    shared folder by default), never over the input.
    """
    shares, headers = _tables(spark, source_dir)
    destination = output_dir or new_output_dir(spark, "expense_shares")
    publish_table(spark, ops.rebalance_shares(shares, headers, selected), destination, sort_by=["share_id"])
    return ops.rebalance_changes(shares, headers, selected)


def expense_allocation_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Charge every expense to its assets and publish the allocation beside the expenses left out."""
    ensure_checkpoint_dir(spark)
    allocation, left_out = ops.expense_allocation(*_tables(spark, source_dir))
    paths = publish_tables(
        spark,
        {"allocation": allocation, "left_out": left_out},
        output_dir or new_output_dir(spark, "expense_allocation"),
        sort_by={"allocation": ["group_id", "share_id"], "left_out": ["group_id"]},
    )
    return spark.read.parquet(paths["allocation"])
