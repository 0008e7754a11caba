"""Loan jobs that build on the schedule: successive revisions, new holidays, yearly costs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from ledgerlane.operators import loans as ops
from ledgerlane.plans import loans, shares
from ledgerlane.sources.tables import read_table

REVISIONS = "revision_id long, contract_id long, from_installment int, annual_rate_pct decimal(9,4), recorded_at timestamp_ntz"


def cents(x):
    return int((2 * abs(x) + 1) // 2) * (1 if x >= 0 else -1)


def test_each_revision_reprices_what_the_ones_before_left(spark, small_dir):
    day = dt.datetime(2020, 1, 1)
    contract = [(1, day.date(), 24, 12, Decimal("10000.01"), Decimal("3.5"), 1, "german"), (2, day.date(), 24, 12, Decimal("5000.00"), Decimal("2"), 4, "french")]
    made = [(10, 1, 7, "4"), (11, 1, 13, "5.25"), (12, 1, 9, "0.75"), (12, 1, 9, "0.75"), (13, 1, 30, "9"), (14, 1, 9, None), (15, 1, 24, "1"), (16, 2, 4, "1")]
    revisions = [(i, c, k, None if rate is None else Decimal(rate), day + dt.timedelta(i)) for i, c, k, rate in made]
    contracts = spark.createDataFrame(contract, read_table(spark, small_dir, "loan_contracts").select(*ops.CONTRACT_COLUMNS).schema)
    found = ops.successive_schedule(contracts, spark.createDataFrame(revisions, REVISIONS), read_table(spark, small_dir, "holidays")).orderBy("contract_id", "installment_no").collect()
    german = [r for r in found if r.contract_id == 1]
    assert [r.revision_id for r in german] == [None] * 6 + [10] * 2 + [12] * 15 + [15]
    first, principal, rate = 1, 1000001, Fraction("3.5")
    for k, r in enumerate(german, 1):
        if k in (7, 9, 24):
            principal, first, rate = cents(Fraction(principal * (24 - k + 1), 24 - first + 1)), k, {7: Fraction(4), 9: Fraction("0.75"), 24: Fraction(1)}[k]
        balance = Fraction(principal * (24 - k + 1), 24 - first + 1)
        assert (int(r.opening_balance * 100), int(r.interest * 100)) == (cents(balance), cents(balance * rate / 1200))
    assert all(a.closing_balance == b.opening_balance for a, b in zip(found, found[1:]) if a.contract_id == b.contract_id)
    assert [r.installment_no for r in found if r.contract_id == 2] == list(range(4, 25))


def test_single_revisions_match_the_revised_portfolio(spark, small_dir, out_dir):
    found = loans.successive_revisions_job(spark, small_dir, f"{out_dir}/all")
    latest = loans.rate_revision_job(spark, small_dir, f"{out_dir}/latest")
    several = read_table(spark, small_dir, "rate_revisions").select("contract_id", "revision_id").distinct().groupBy("contract_id").count().filter("count > 1")
    one = lambda df: df.select(*latest.columns).join(several, "contract_id", "left_anti")
    assert one(found).exceptAll(one(latest)).isEmpty() and one(latest).exceptAll(one(found)).isEmpty()
    assert found.count() == latest.count()


def test_published_holidays_only_move_dates_later(spark, small_dir, out_dir):
    moved = loans.holiday_publication_job(spark, small_dir, output_dir=f"{out_dir}/holidays").collect()
    assert moved and all(r.new_effective_date > r.old_effective_date >= r.due_date for r in moved)
    updated, whole = spark.read.parquet(f"{out_dir}/holidays/updated").drop("old_effective_date"), loans.portfolio_schedule(spark, small_dir)
    assert updated.exceptAll(whole).isEmpty() and updated.count() == whole.count()


def test_yearly_costs_add_up_to_both_sources(spark, small_dir, out_dir):
    found = {(r.asset_id, r.year): (r.expenses, r.loan_interest, r.loan_principal) for r in loans.asset_cost_statement(spark, small_dir).collect()}
    expected = defaultdict(lambda: [Decimal(0)] * 3)
    issued = read_table(spark, small_dir, "expense_headers").select("group_id", F.year("issued_on").alias("year"))
    for r in shares.expense_allocation_job(spark, small_dir, f"{out_dir}/charged").join(issued, "group_id").collect():
        expected[r.member_id, r.year][0] += r.amount
    secured = read_table(spark, small_dir, "loan_contracts").filter("asset_id is not null").select("contract_id", "asset_id")
    for r in loans.rate_revision_job(spark, small_dir, f"{out_dir}/loans").join(secured, "contract_id").collect():
        sums = expected[r.asset_id, r.effective_date.year]
        sums[1], sums[2] = sums[1] + r.interest, sums[2] + r.principal_paid
    assert found == {k: tuple(v) for k, v in expected.items()}


def test_schedule_rows_come_in_the_order_of_their_contracts(spark):
    day = dt.date(2020, 1, 1)
    made = [(i, day, 6, 12, Decimal("1000.00"), Decimal("3.5"), 1, "french") for i in reversed(range(200))]
    contracts = spark.createDataFrame(made, "contract_id long, start_date date, installments int, payments_per_year int, principal decimal(16,2), annual_rate_pct decimal(9,4), first_installment int, method string")
    holidays = spark.createDataFrame([], "holiday_id long, year int, month int, day_start int, day_end int")
    rows = [(r.contract_id, r.installment_no) for r in ops.amortization_schedule(ops.spread_contracts(contracts), holidays).collect()]
    assert rows == [(i, k) for i in range(200) for k in range(1, 7)]
