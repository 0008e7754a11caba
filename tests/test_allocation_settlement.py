"""Expenses split to the cent, and revisions recorded late, against plain versions."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerlane.operators import shares as ops
from ledgerlane.plans import loans, shares
from ledgerlane.sources.tables import read_table

SHARES = "share_id bigint, group_id bigint, member_id bigint, share decimal(9,2), version bigint"
HEADERS = "group_id bigint, expense_no bigint, total_amount decimal(16,2)"


def allocated(spark, rows, headers):
    d = lambda x: None if x is None else Decimal(x)
    made = spark.createDataFrame([(i, g, m, d(s), 1) for i, (g, m, s) in enumerate(rows)], SHARES)
    found, left = ops.expense_allocation(made, spark.createDataFrame([(g, n, d(t)) for g, n, t in headers], HEADERS))
    amounts = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r.share_id):
        amounts[r.group_id].append((str(r.share), str(r.amount)))
    return amounts, {r.group_id: r.reason for r in left.collect()}


def test_cents_left_by_rounding_go_to_the_smallest_share(spark):
    thirds, halves = ["33.33", "33.33", "33.34"], ["50.00", "50.00"]
    rows = [(1, m, s) for m, s in enumerate(thirds)] + [(2, m, s) for m, s in enumerate(halves)] + [(3, m, s) for m, s in enumerate(halves)]
    rows += [(4, 1, None), (4, 2, "70.00"), (5, 1, "40.00"), (6, 1, None), (7, 1, "100.00"), (8, 1, "100.00"), (9, 2, "60.00"), (9, 1, "40.00")]
    headers = [(1, 11, "100.00"), (2, 12, "0.01"), (3, 13, "-0.01"), (4, 14, "10.00"), (5, None, "9.00"), (6, 16, "9.00"), (7, 17, None), (9, None, "0.03"), (10, 18, "1.00")]
    amounts, left = allocated(spark, rows, headers)
    assert amounts[1] == [("33.33", "33.33"), ("33.33", "33.33"), ("33.34", "33.34")]
    # Half a cent each is rounded to a whole one; the first row gives its cent back.
    assert amounts[2] == [("50.00", "0.00"), ("50.00", "0.01")] and amounts[3] == [("50.00", "0.00"), ("50.00", "-0.01")]
    assert amounts[4] == [("30.00", "3.00"), ("70.00", "7.00")] and amounts[9] == [("60.00", "0.02"), ("40.00", "0.01")]
    assert left == {5: "unbalanced", 6: "null_shares", 7: "no_amount", 8: "no_header", 10: "no_shares"}


def test_allocation_follows_the_rebalanced_shares(spark, small_dir, out_dir):
    found = {r.share_id: r for r in shares.expense_allocation_job(spark, small_dir, f"{out_dir}/allocation").collect()}
    totals = {r.group_id: r.total_amount for r in read_table(spark, small_dir, "expense_headers").collect()}
    balanced, before = defaultdict(list), {r.share_id: r.share for r in read_table(spark, small_dir, "expense_shares").collect()}
    for r in shares.rebalance_shares(spark, small_dir).collect():
        balanced[r.group_id].append(r)
    expected = {}
    for group, rows in balanced.items():
        total = totals.get(group)
        if total is None or sum(r.share or 0 for r in rows) != 100:
            continue
        own = {r.share_id: (total * (r.share or 0) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP) for r in rows}
        target = min(rows, key=lambda r: (before[r.share_id] or 0, r.member_id, r.share_id)).share_id
        own[target] += total - sum(own.values())
        expected |= {r.share_id: (r.share or 0, own[r.share_id]) for r in rows}
    assert {i: (r.share, r.amount) for i, r in found.items()} == expected
    left = spark.read.parquet(f"{out_dir}/allocation/left_out")
    assert {r.group_id for r in left.collect()} == (set(totals) | set(balanced)) - {r.group_id for r in found.values()}


def test_settlement_compares_both_schedules(spark, mid_dir):
    revised = loans.loans.revised_contracts(read_table(spark, mid_dir, "loan_contracts"), read_table(spark, mid_dir, "rate_revisions"))
    revised = revised.select("contract_id", "revision_id", "from_installment", F.to_date("recorded_at").alias("day"))
    old = loans.portfolio_schedule(spark, mid_dir).select("contract_id", "installment_no", "effective_date", F.col("payment").alias("charged"))
    new = loans.resume_schedule(spark, mid_dir).select("contract_id", "installment_no", F.col("payment").alias("owed"))
    late = old.join(revised, "contract_id").filter("installment_no >= from_installment and effective_date <= day").join(new, ["contract_id", "installment_no"])
    expected = late.groupBy("contract_id", "revision_id", "from_installment").agg(F.count("*").alias("n"), F.sum("charged").alias("c"), F.sum("owed").alias("o"))
    expected = {(r.contract_id, r.revision_id, r.from_installment, r.n, r.c, r.o, r.o - r.c) for r in expected.collect()}
    assert expected and {tuple(r) for r in loans.late_revision_settlement(spark, mid_dir).collect()} == expected
