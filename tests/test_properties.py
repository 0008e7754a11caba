"""Properties that must hold whatever the data: partitioning independence, delete then restore."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlane.operators import cascade as ops
from ledgerlane.operators import loans, shares
from ledgerlane.plans import cascade as jobs
from ledgerlane.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_schedule_does_not_depend_on_partitioning(spark, small_dir):
    contracts = read_table(spark, small_dir, "loan_contracts")
    holidays = read_table(spark, small_dir, "holidays")
    one = loans.amortization_schedule(contracts.coalesce(1), holidays)
    many = loans.amortization_schedule(contracts.repartition(13), holidays)
    spread = loans.amortization_schedule(loans.spread_contracts(contracts, rows_per_task=1000), holidays)
    assert _rows(one) == _rows(many) == _rows(spread)


def test_rebalance_does_not_depend_on_partitioning(spark, small_dir):
    s = read_table(spark, small_dir, "expense_shares")
    h = read_table(spark, small_dir, "expense_headers")
    assert _rows(shares.rebalance_shares(s.coalesce(1), h)) == _rows(shares.rebalance_shares(s.repartition(11), h))


def test_delete_then_restore_returns_live_flags(spark, small_dir):
    tables, edges = jobs.registry(spark, small_dir)
    live = {}
    for name, df in tables.items():
        if ops.AUDIT.on(df):
            df = df.withColumn("deleted", F.lit(0)).withColumn("deleted_by", F.lit(None).cast("string")).withColumn(
                "deleted_at", F.lit(None).cast("timestamp_ntz")
            )
        live[name] = df
    now = dt.datetime(2027, 1, 1)
    soft = ops.cascade_soft_delete(live, edges, "assets", jobs.delete_seed(), "run_a", now)
    assert soft.changed
    back = ops.cascade_restore(soft.tables, edges, "assets", jobs.delete_seed(), "run_a", now)
    for name, df in back.tables.items():
        if ops.AUDIT.on(df):
            assert df.filter(F.col("deleted") != 0).count() == 0, name
    restored = {(r.table_name, r.row_id) for r in back.changes().collect()}
    stamped = {(r.table_name, r.row_id) for r in soft.changes().collect()}
    assert restored == stamped
