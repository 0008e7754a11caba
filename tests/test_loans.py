from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlane.operators import calendar, loans

D = Decimal

CONTRACT_SCHEMA = (
    "contract_id bigint, start_date date, installments int, payments_per_year int, "
    "principal decimal(16,2), annual_rate_pct decimal(9,4), first_installment int, method string"
)
HOLIDAY_SCHEMA = "holiday_id bigint, year int, month int, day_start int, day_end int"


def _holiday_rows(years):
    ranges = [(1, 1, 1), (1, 6, 6), (4, 9, 10), (5, 1, 1), (8, 1, 31), (10, 12, 12), (12, 6, 8), (12, 25, 26)]
    rows = []
    for y in years:
        for month, a, b in ranges:
            rows.append((len(rows) + 1, y, month, a, b))
    return rows


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame(_holiday_rows(range(2015, 2051)), HOLIDAY_SCHEMA)


@pytest.fixture(scope="module")
def contracts(spark):
    rows = [
        (1, dt.date(2019, 5, 31), 360, 12, D("40000.00"), D("1.99"), 1, "french"),
        (2, dt.date(2016, 1, 15), 120, 12, D("10000.00"), D("0.99"), 1, "french"),
        (3, dt.date(2019, 5, 31), 360, 12, D("39015.28"), D("0.52"), 13, "french"),
        (4, dt.date(2020, 5, 31), 348, 12, D("39015.28"), D("0"), 1, "french"),
        (11, dt.date(2017, 8, 15), 360, 12, D("40000.00"), D("1.99"), 1, "german"),
    ]
    return spark.createDataFrame(rows, CONTRACT_SCHEMA)


@pytest.fixture(scope="module")
def schedule(contracts, holidays):
    rows = loans.amortization_schedule(contracts, holidays).collect()
    return {(r.contract_id, r.installment_no): r for r in rows}


@pytest.mark.parametrize(
    "cid,k,due,payment,interest,principal_paid,opening",
    [
        (1, 1, "2019-06-30", "147.65", "66.33", "81.32", "40000.00"),
        (1, 2, "2019-07-31", "147.65", "66.20", "81.45", "39918.69"),
        (1, 13, "2020-06-30", "147.65", "64.70", "82.95", "39015.28"),
        (1, 360, "2049-05-31", "147.65", "0.24", "147.41", "147.40"),
        (2, 1, "2016-02-15", "87.56", "8.25", "79.31", "10000.00"),
        (2, 120, "2026-01-15", "87.56", "0.07", "87.49", "87.49"),
        (3, 13, "2020-06-30", "120.80", "16.91", "103.89", "39015.28"),
        (3, 360, "2049-05-31", "120.80", "0.05", "120.75", "120.75"),
        (4, 1, "2020-06-30", "112.11", "0.00", "112.11", "39015.28"),
        (4, 348, "2049-05-31", "112.11", "0.00", "112.11", "112.11"),
        (11, 1, "2017-09-15", "177.44", "66.33", "111.11", "40000.00"),
        (11, 13, "2018-09-15", "175.23", "64.12", "111.11", "38666.67"),
        (11, 360, "2047-08-15", "111.29", "0.18", "111.11", "111.11"),
    ],
)
def test_golden_rows(schedule, cid, k, due, payment, interest, principal_paid, opening):
    r = schedule[(cid, k)]
    assert r.due_date == dt.date.fromisoformat(due)
    assert (r.payment, r.interest, r.principal_paid, r.opening_balance) == (
        D(payment),
        D(interest),
        D(principal_paid),
        D(opening),
    )


def test_principal_sums_and_row_counts(schedule):
    sums, counts = {}, {}
    for (cid, _), r in schedule.items():
        sums[cid] = sums.get(cid, D(0)) + r.principal_paid
        counts[cid] = counts.get(cid, 0) + 1
    assert sums == {1: D("40000.83"), 2: D("9999.92"), 3: D("39014.32"), 4: D("39014.28"), 11: D("39999.60")}
    assert counts == {1: 360, 2: 120, 3: 348, 4: 348, 11: 360}


def test_closing_is_next_opening_and_payment_splits(schedule):
    for (cid, k), r in schedule.items():
        assert r.payment == r.interest + r.principal_paid
        nxt = schedule.get((cid, k + 1))
        assert r.closing_balance == (nxt.opening_balance if nxt else D("0.00"))


def test_revision_reproduces_resumed_contract(spark, contracts, holidays, schedule):
    revisions = spark.createDataFrame(
        [(1, 1, 13, D("0.52"), dt.datetime(2020, 1, 1))],
        "revision_id bigint, contract_id bigint, from_installment int, annual_rate_pct decimal(9,4), recorded_at timestamp_ntz",
    )
    seeds = loans.revision_seed_contracts(contracts, revisions).collect()
    assert [(s.contract_id, s.principal, s.first_installment) for s in seeds] == [(1, D("39015.28"), 13)]
    resumed = {r.installment_no: r for r in loans.resume_schedule(contracts, revisions, holidays).collect()}
    for k, r in resumed.items():
        ref = schedule[(3, k)]
        assert (r.payment, r.interest, r.opening_balance, r.effective_date) == (
            ref.payment,
            ref.interest,
            ref.opening_balance,
            ref.effective_date,
        )
    merged = loans.revised_portfolio_schedule(contracts, revisions, holidays)
    rows = {r.installment_no: r for r in merged.filter("contract_id = 1").collect()}
    assert len(rows) == 360
    assert rows[12].payment == D("147.65") and rows[13].payment == D("120.80")


def test_roll_forward_second_row(contracts):
    rows = {(r.contract_id, r.installment_no): r for r in loans.roll_forward(contracts).collect()}
    assert rows[(1, 1)].opening_balance == D("40000.00")
    assert rows[(1, 2)].opening_balance == D("39918.68")
    for r in rows.values():
        assert r.closing_balance == r.opening_balance - r.principal_paid


def test_month_end_start(spark):
    df = spark.createDataFrame([(dt.date(2019, 4, 30), 1), (dt.date(2019, 1, 31), 1)], "start_date date, installment_no int")
    from ledgerlane.functions.dates import months_after

    got = [r[0] for r in df.select(months_after(F.col("start_date"), F.col("installment_no"))).collect()]
    assert got == [dt.date(2019, 5, 31), dt.date(2019, 2, 28)]


@pytest.mark.parametrize(
    "due,effective,rule",
    [
        ("2020-08-15", "2020-08-17", 1),
        ("2018-08-15", "2018-08-16", 2),
        ("2021-08-15", "2021-08-16", 2),
        ("2019-06-30", "2019-07-01", 3),
        ("2020-10-11", "2020-10-13", 3),
        ("2022-08-14", "2022-08-15", 3),
        ("2019-12-25", "2019-12-27", 4),
        ("2021-05-01", "2021-05-02", 4),
        ("2019-08-20", "2019-08-20", 5),
        ("2019-08-31", "2019-08-31", 5),
    ],
)
def test_roll_rules(spark, holidays, due, effective, rule):
    rows = spark.createDataFrame([(dt.date.fromisoformat(due),)], "due_date date")
    r = calendar.roll_due_dates(rows, holidays).first()
    assert (r.effective_date, r.rule) == (dt.date.fromisoformat(effective), rule)


def test_overlapping_ranges_take_latest_end(spark):
    hol = spark.createDataFrame([(1, 2020, 3, 2, 4), (2, 2020, 3, 3, 6), (3, 2020, 3, 3, 6), (4, 2020, 8, 1, 31)], HOLIDAY_SCHEMA)
    cal = {r.holiday_date: r for r in calendar.holiday_calendar(hol).collect()}
    assert cal[dt.date(2020, 3, 3)].range_end == dt.date(2020, 3, 6)
    assert cal[dt.date(2020, 3, 3)].ranges == 3
    assert dt.date(2020, 8, 10) not in cal
    pairs = {(r.holiday_id_a, r.holiday_id_b): r for r in calendar.holiday_overlaps(hol).collect()}
    assert pairs[(1, 2)].overlap_days == 2 and not pairs[(1, 2)].same_range
    assert pairs[(2, 3)].same_range and pairs[(2, 3)].overlap_days == 4


def test_contract_checks(spark):
    rows = [
        (1, dt.date(2020, 1, 1), 12, 12, None, D("1"), 1, "french"),
        (2, dt.date(2020, 1, 1), 12, 5, D("1"), None, 1, "french"),
        (3, dt.date(2020, 1, 1), 12, 5, D("1"), D("1"), 1, "french"),
        (4, dt.date(2020, 1, 1), 12, 12, D("1"), D("1"), 13, "german"),
        (5, dt.date(2020, 1, 1), 12, 12, D("1"), D("1"), 1, "german"),
    ]
    df = spark.createDataFrame(rows, CONTRACT_SCHEMA)
    got = {r.contract_id: r.reason for r in loans.contract_checks(df).collect()}
    assert got == {1: "principal_null", 2: "rate_null", 3: "bad_frequency", 4: "starts_after_end"}


def test_ledger_gap_matches_row_by_row_difference(contracts, holidays, schedule):
    ledger = {(r.contract_id, r.installment_no): r for r in loans.roll_forward(contracts).collect()}
    expected = {}
    for (cid, k), led in sorted(ledger.items()):
        gap = abs(schedule[(cid, k)].opening_balance - led.opening_balance)
        best = expected.get(cid)
        if best is None or gap > best[0]:
            expected[cid] = (gap, k, None)
    for (cid, k), led in ledger.items():
        if k == max(kk for c, kk in ledger if c == cid):
            expected[cid] = (expected[cid][0], expected[cid][1], led.closing_balance)
    got = {r.contract_id: (r.max_gap, r.gap_installment, r.final_ledger_balance) for r in loans.ledger_gap(contracts, holidays).collect()}
    assert got == expected
    assert got[1][0] >= D("0.01")


def test_ledger_comes_in_bounded_batches_and_is_exact_for_large_principals(monkeypatch):
    n = 400
    frame = pd.DataFrame(
        {
            "contract_id": range(n),
            "first_installment": 1,
            "installments": 30,
            "payments_per_year": 12,
            "payment_c": 35 * 10**13,
            "principal_c": [9_999_999_999_999_999 - i for i in range(n)],
            "rate_e4": 51_234,
        }
    )
    whole = pd.concat(loans._ledger_batches([frame]), ignore_index=True)
    monkeypatch.setattr(loans, "LEDGER_ROWS", 1000)
    parts = list(loans._ledger_batches([frame]))
    assert len(parts) > 10 and max(map(len, parts)) <= 1030
    pd.testing.assert_frame_equal(pd.concat(parts, ignore_index=True), whole)
    balance = 9_999_999_999_999_999
    for row in whole[whole.contract_id == 0].itertuples():
        interest = int((D(balance) * 51_234 / 12_000_000).quantize(D(1), "ROUND_HALF_UP"))
        assert (row.opening_c, row.interest_c) == (balance, interest)
        balance -= 35 * 10**13 - interest


def test_large_level_payment_loans_are_exact_to_the_cent(spark, holidays):
    start = dt.date(2020, 1, 15)
    rows = [
        (1, start, 360, 12, D("12345678901.23"), D("4.3217"), 1, "french"),
        (2, start, 240, 4, D("987654321098.77"), D("0.0001"), 5, "french"),
        (3, start, 1200, 12, D("99999999999999.99"), D("9.9999"), 1, "french"),
        (4, start, 7, 1, D("21415926535897.93"), D("250"), 7, "french"),
        (5, start, 90, 6, D("77777777777777.77"), D("0"), 1, "french"),
    ]
    contracts = spark.createDataFrame(rows, CONTRACT_SCHEMA)
    found = {(r.contract_id, r.installment_no): r for r in loans.french_schedule(contracts, holidays).collect()}
    carried = {r.contract_id: r.payment for r in loans.roll_forward(contracts).filter("installment_no = 7").collect()}
    revisions = spark.createDataFrame([(c, c, 7, D("1"), dt.datetime(2021, 1, 1)) for c in range(1, 6)], "revision_id long, contract_id long, from_installment int, annual_rate_pct decimal(9,4), recorded_at timestamp")
    seeds = {r.contract_id: r.principal for r in loans.revision_seed_contracts(contracts, revisions).collect()}
    cent = lambda x: x.quantize(D("0.01"), ROUND_HALF_UP)
    with localcontext() as context:
        context.prec = 80
        for key, _, last, a_year, principal, rate, first, _ in rows:
            i = rate / 100 / a_year
            factor = lambda m: (1 - (1 + i) ** -m) / i if i else D(m)
            level = principal / factor(last - first + 1)
            assert carried[key] == cent(level) and seeds[key] == cent(level * factor(last - 6))
            for k in range(first, last + 1):
                opening, closing = level * factor(last - k + 1), level * factor(last - k)
                row = found.pop((key, k))
                assert (row.payment, row.interest, row.opening_balance, row.closing_balance) == tuple(map(cent, (level, opening * i, opening, closing)))
                assert row.principal_paid == row.payment - row.interest
    assert not found
