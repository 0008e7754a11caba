"""Contract intake jobs: text feed in, typed contracts and schedules out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import intake, loans
from ..sources.storage import new_output_dir, publish_tables
from ..sources.tables import read_table, table_path


def read_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed with its declared all-text schema (no inference)."""
    return spark.read.schema(intake.FEED_SCHEMA).parquet(table_path(source_dir, "contract_feed"))


def parse_contract_text(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = intake.parse_contract_text(read_feed(spark, source_dir))
    return intake.distinct_feed_rows(parsed).drop("received_at")


def feed_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return intake.feed_redeliveries(intake.parse_contract_text(read_feed(spark, source_dir)))


def run_contract_intake(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> dict[str, str]:
    """Publish ``contracts`` and ``quarantine`` together; returns their paths.

    The pair is written whole or not at all, and the result depends only on
    the feed, so a rerun after a stop gives the same tables.
    """
    parsed = intake.parse_contract_text(read_feed(spark, source_dir))
    destination = output_dir or new_output_dir(spark, "contract_intake")
    return publish_tables(
        spark,
        {
            "contracts": intake.latest_good_contracts(parsed),
            "quarantine": intake.bad_feed_rows(parsed),
        },
        destination,
        sort_by={"contracts": ["contract_id"], "quarantine": ["feed_row_id"]},
    )


def contract_intake(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed contracts, one per contract id, read back from the published table."""
    paths = run_contract_intake(spark, source_dir, output_dir)
    return spark.read.parquet(paths["contracts"]).select(*intake.CONTRACT_OUTPUT)


def _amortization_job(
    spark: SparkSession, source_dir: str, method: str, output_dir: str | None
) -> DataFrame:
    parsed = intake.parse_contract_text(read_feed(spark, source_dir))
    contracts = intake.latest_good_contracts(parsed).filter(F.col("method") == method)
    contracts = loans.spread_contracts(contracts)
    schedule = loans.amortization_schedule(contracts, read_table(spark, source_dir, "holidays"))
    destination = output_dir or new_output_dir(spark, f"{method}_schedule")
    paths = publish_tables(
        spark,
        {"schedule": schedule.select(*loans.SCHEDULE_COLUMNS), "quarantine": intake.bad_feed_rows(parsed)},
        destination,
        sort_by={"schedule": ["contract_id", "installment_no"], "quarantine": ["feed_row_id"]},
    )
    return spark.read.parquet(paths["schedule"])


def french_amortization_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Text feed to a holiday-adjusted level-payment schedule table."""
    return _amortization_job(spark, source_dir, "french", output_dir)


def german_amortization_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Text feed to a holiday-adjusted constant-principal schedule table."""
    return _amortization_job(spark, source_dir, "german", output_dir)
