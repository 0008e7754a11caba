"""Publishing a set of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.tables import write_tables as write
from ..sources.storage import new_output_dir
from ..sources.tables import REGISTRY_TABLES, read_tables


def write_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the five registry tables, each ordered by its first column, and count the rows written."""
    tables = read_tables(spark, source_dir, REGISTRY_TABLES)
    destination = output_dir or new_output_dir(spark, "registry")
    paths = write(spark, tables, destination, sort_by={t: [df.columns[0]] for t, df in tables.items()})
    rows = [(t, spark.read.parquet(p).count()) for t, p in paths.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")
