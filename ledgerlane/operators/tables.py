"""Table updates without an in-place table format.

Parquet tables cannot be updated in place, so a merge returns the new
version of the target and a write publishes a set of tables to a new
folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import publish_tables

_MATCHED = "__merge_matched"


def merge_update(
    target: DataFrame,
    source: DataFrame,
    on: list[str],
    assignments: dict[str, Column],
    where: Column | None = None,
    check_unique_source: bool = True,
) -> DataFrame:
    """``MERGE ... WHEN MATCHED [AND where] THEN UPDATE SET ...`` as a left join.

    ``assignments`` and ``where`` refer to ``target.<col>`` and
    ``source.<col>``; assignments see the old values.  Unmatched target rows
    pass through; source rows without a target are ignored.  NULL keys never
    match.  A target row matched by two source rows raises, as a database
    merge would; callers whose source is unique by construction (one row
    per key from an aggregate) pass ``check_unique_source=False`` to skip
    that extra pass over the source.
    """
    if check_unique_source:
        repeated = source.groupBy(*on).count().filter(F.col("count") > 1)
        dup = repeated.join(target.select(*on), on, "left_semi").limit(1).collect()
        if dup:
            raise ValueError(f"source has more than one row for key {dup[0].asDict()}")
    t = target.alias("target")
    s = source.withColumn(_MATCHED, F.lit(True)).alias("source")
    cond = None
    for key in on:
        eq = F.col(f"target.{key}") == F.col(f"source.{key}")
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "left")
    hit = F.col(f"source.{_MATCHED}").isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    types = dict(target.dtypes)
    out = []
    for col in target.columns:
        old = F.col(f"target.{col}")
        if col in assignments:
            out.append(F.when(hit, assignments[col].cast(types[col])).otherwise(old).alias(col))
        else:
            out.append(old.alias(col))
    return joined.select(*out)


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    path: str,
    sort_by: dict[str, list[str]] | None = None,
) -> dict[str, str]:
    """Save tables to ``path/<name>``, ordered within files, all or nothing.

    ``path`` must not exist yet, so inputs are never overwritten.
    """
    return publish_tables(spark, tables, path, sort_by)
