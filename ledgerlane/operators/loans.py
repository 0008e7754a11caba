"""Loan amortization schedules as one lazy Spark plan per portfolio.

A contract row expands to one row per installment with ``explode(sequence)``;
every amount is a closed form of the installment number, so no window,
no self-join and no shuffle of schedule rows is needed.  Balances of the
next installment are computed by the same closed form rather than by a
``lead`` over a window.

Level-payment (French) amounts run in doubles, in cents, rounded half away
from zero, and from ``EXACT_FROM`` on in decimals of 37 places, as a double no
longer settles every cent there; constant-principal (German) amounts, and any
loan without interest, run in exact integers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import months_after
from ..functions.money import cents_to_money, exact_round_div, round_cents, to_cents, wide
from .calendar import CalendarRules, roll_due_dates

FREQUENCIES = (1, 2, 3, 4, 6, 12)
METHODS = ("french", "german")

CONTRACT_COLUMNS = [
    "contract_id",
    "start_date",
    "installments",
    "payments_per_year",
    "principal",
    "annual_rate_pct",
    "first_installment",
    "method",
]

SCHEDULE_COLUMNS = [
    "contract_id",
    "installment_no",
    "previous_no",
    "remaining",
    "periodic_rate",
    "due_date",
    "effective_date",
    "payment",
    "interest",
    "principal_paid",
    "opening_balance",
    "closing_balance",
]

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("installment_no", T.IntegerType()),
        T.StructField("previous_no", T.IntegerType()),
        T.StructField("remaining", T.IntegerType()),
        T.StructField("periodic_rate", T.DoubleType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("payment", T.DecimalType(16, 2)),
        T.StructField("interest", T.DecimalType(16, 2)),
        T.StructField("principal_paid", T.DecimalType(16, 2)),
        T.StructField("opening_balance", T.DecimalType(16, 2)),
        T.StructField("closing_balance", T.DecimalType(16, 2)),
    ]
)

def _k0() -> Column:
    return F.col("first_installment")


def _n() -> Column:
    return F.col("installments")


def _ppy() -> Column:
    return F.col("payments_per_year")


def periodic_rate(rate_pct: Column, payments_per_year: Column) -> Column:
    """Annual percentage to the rate of one period, as a double."""
    return F.try_divide(rate_pct.cast("double"), F.lit(100.0) * payments_per_year.cast("double"))


def annuity_factor(rate: Column, periods: Column) -> Column:
    """(1 - (1 + i)^-m) / i, or m at a zero rate.

    Written with ``expm1`` and ``log1p`` so that tiny rates keep their digits.
    """
    m = periods.cast("double")
    return F.when(rate == 0, m).otherwise(-F.expm1(-m * F.log1p(rate)) / rate)


# From this principal on, level-payment amounts at a positive rate are decimals.
EXACT_FROM = 10_000_000
FRACTION = "decimal(38,37)"
NEAR_POWERS = 32


def _is_exact() -> Column:
    return (F.col("method") == "french") & (F.abs("principal") >= EXACT_FROM) & (F.col("annual_rate_pct") > 0)


def _discounted(periods: Column) -> Column:
    """(1 + i)^-periods as a fraction, by squaring once per binary digit."""
    year = _ppy() * 1_000_000
    factor = (year.cast("decimal(38,30)") / (year + (F.col("annual_rate_pct") * 10_000).cast("long")).cast("decimal(10,0)")).cast(FRACTION)
    one = F.lit(1).cast(FRACTION)

    def step(power: Column, digit: Column) -> Column:
        return ((power * power).cast(FRACTION) * F.when(digit == "1", factor).otherwise(one)).cast(FRACTION)

    return F.aggregate(F.split(F.bin(periods), ""), one, step)


def _with_powers(contracts: DataFrame) -> DataFrame:
    """Powers of a large contract's discount factor: the first few, and every ``NEAR_POWERS``-th.

    Any installment's power is then one product of two; other contracts carry nulls.
    """
    powers = lambda count, step: F.when(_is_exact(), F.transform(F.sequence(F.lit(0), count), lambda j: _discounted(j * step)))
    n = _n() - _k0() + 1
    return contracts.withColumns({"_near": powers(F.lit(NEAR_POWERS - 1), 1), "_far": powers(F.floor(n / NEAR_POWERS).cast("int"), NEAR_POWERS)})


def _exact_payment(whole: Column) -> Column:
    """Level payment in cents, to six places; ``whole`` is 1 - (1 + i)^-n."""
    cents = to_cents(F.col("principal")).cast("decimal(18,0)")
    return (cents * F.col("annual_rate_pct").cast("decimal(9,4)") / (whole * (_ppy() * 100).cast("decimal(4,0)"))).cast("decimal(24,6)")


def _exact_balance(left: Column, whole: Column) -> Column:
    """Balance in whole cents; ``left`` is 1 - (1 + i)^-m for the m installments that are left."""
    return F.round(to_cents(F.col("principal")).cast("decimal(18,0)") * left / whole, 0).cast("long")


def schedulable(contracts: DataFrame) -> Column:
    """Contracts that can be scheduled: known principal and rate, a period that
    divides the year into whole months, and a first installment not after the last."""
    return (
        F.col("principal").isNotNull()
        & F.col("annual_rate_pct").isNotNull()
        & _ppy().isin(*FREQUENCIES)
        & (_k0() <= _n())
    )


def contract_checks(contracts: DataFrame) -> DataFrame:
    """Contracts that cannot be scheduled, with the first failing check."""
    reason = (
        F.when(F.col("principal").isNull(), "principal_null")
        .when(F.col("annual_rate_pct").isNull(), "rate_null")
        .when(~_ppy().isin(*FREQUENCIES) | _ppy().isNull(), "bad_frequency")
        .when(_k0() > _n(), "starts_after_end")
    )
    return contracts.select("contract_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def _expanded(until: str | None, since: str | None) -> tuple[Column, Column]:
    """First and last installment to generate."""
    return F.greatest(_k0(), F.col(since)) if since else _k0(), F.col(until) if until else _n()


def expand_installments(
    contracts: DataFrame, until: str | None = None, since: str | None = None
) -> DataFrame:
    """One row per installment k from ``first_installment`` to ``installments``.

    ``until`` and ``since`` name columns that narrow the range (both
    inclusive); counters and amounts still refer to the whole contract.
    Contract columns are kept so later steps can use them.
    """
    first, last = _expanded(until, since)
    return (
        contracts.filter((_k0() <= _n()) & (first <= last))
        .withColumn("periodic_rate", periodic_rate(F.col("annual_rate_pct"), _ppy()))
        .withColumn("installment_no", F.explode(F.sequence(first, last)))
        .withColumns(
            {
                "previous_no": F.col("installment_no") - 1,
                "remaining": _n() - F.col("installment_no"),
            }
        )
    )


def due_dates(rows: DataFrame, month_step: int | None = None) -> DataFrame:
    """Nominal due date: start plus k periods, always counted from the start.

    A period is 12 / payments_per_year months, so rows whose frequency does
    not divide the year are dropped; ``month_step`` forces a fixed step.
    """
    if month_step is None:
        rows = rows.filter(_ppy().isin(*FREQUENCIES))
        step = F.lit(12) / _ppy()
    else:
        step = F.lit(month_step)
    months = (F.col("installment_no") * step).cast("int")
    return rows.withColumn("due_date", months_after(F.col("start_date"), months))


def annuity_terms(rows: DataFrame) -> DataFrame:
    """Unrounded factor a(remaining + 1) and level payment P / a(n) per row."""
    i = F.col("periodic_rate")
    n = _n() - _k0() + 1
    return rows.filter(F.col("principal").isNotNull() & i.isNotNull()).withColumns(
        {
            "factor": annuity_factor(i, F.col("remaining") + 1),
            "level_payment": F.col("principal").cast("double") / annuity_factor(i, n),
        }
    )


AMOUNTS = ("payment", "interest", "principal_paid", "opening_balance", "closing_balance")

# Below this bound every German product fits a long with room for the rounding terms.
_LONG_SAFE = 2.0**61


def _fits_long() -> Column:
    bound = (
        F.abs(F.col("principal").cast("double")) * 100
        * F.col("installments").cast("double")
        * (F.abs(F.col("annual_rate_pct").cast("double")) * 10000 + 1)
    )
    return bound < F.lit(_LONG_SAFE)


def _has_annuity() -> Column:
    """Without interest a level payment is a constant share of the principal."""
    return (F.col("method") == F.lit("french")) & (F.col("annual_rate_pct") != 0)


def _struct(payment: Column, interest: Column, principal_paid: Column, opening: Column, closing: Column) -> Column:
    values = (payment, interest, principal_paid, opening, closing)
    return F.struct(*[v.cast("bigint").alias(name) for name, v in zip(AMOUNTS, values)])


def _exact_french(m: Column) -> Column:
    """Amounts in cents of the installment that leaves ``m - 1`` to pay, from the contract's powers."""
    power = lambda k: F.get("_near", k % NEAR_POWERS) * F.get("_far", F.floor(k / NEAR_POWERS).cast("int"))
    covered = lambda k: (1 - power(k).cast(FRACTION)).cast(FRACTION)
    whole, left = covered(_n() - _k0() + 1), covered(m)
    payment = F.round(_exact_payment(whole), 0).cast("long")
    interest = F.round(_exact_payment(whole) * left, 0).cast("long")
    return _struct(payment, interest, payment - interest, _exact_balance(left, whole), _exact_balance(covered(m - 1), whole))


def _exact_german(m: Column) -> Column:
    """Constant-principal amounts as ratios of ``DECIMAL(38,0)`` integers, each rounded once."""
    # B = P * m / n; interest = B * rate / (100 * ppy), and rate * 10^4 is an integer.
    n, cents = _n() - _k0() + 1, to_cents(F.col("principal"))
    paid = exact_round_div(cents, n)
    interest = exact_round_div(cents * wide(m) * wide(F.col("annual_rate_pct") * F.lit(10000)), wide(n) * wide(_ppy()) * F.lit(1000000))
    return _struct(paid + interest, interest, paid, exact_round_div(cents * wide(m), n), exact_round_div(cents * wide(m - 1), n))


def _with_terms(contracts: DataFrame, first: Column, last: Column) -> DataFrame:
    """What the installments of a contract share, computed once per contract.

    Contracts too large for doubles or longs get their amounts here, one struct
    per installment from ``first`` to ``last``, so that the code of the expanded
    rows needs no decimals wider than a long.
    """
    n, i = (_n() - _k0() + 1).cast("bigint"), periodic_rate(F.col("annual_rate_pct"), _ppy())
    near = _has_annuity() & ~_is_exact()
    level = F.col("principal").cast("double") / annuity_factor(i, n)
    whole = ~_has_annuity() & _fits_long()
    cents = (F.col("principal") * F.lit(100)).cast("bigint")
    amounts = lambda of: F.transform(F.sequence(first, last), lambda k: of(_n() - k + 1))
    return (
        _with_powers(contracts)
        .withColumns(
            {
                "_first": first,
                "_settled": F.when(_is_exact(), amounts(_exact_french)).when(~near & ~whole, amounts(_exact_german)),
                "_level": F.when(near, level),
                "_rate": F.when(near, i),
                "_decay": F.when(near, -F.log1p(i)),
                "_fixed": F.when(near, round_cents(level * 100)).when(whole, exact_round_div(cents, n, False)),
                "_cents": F.when(whole, cents),
                "_cents_rate": F.when(whole, cents * (F.col("annual_rate_pct") * F.lit(10000)).cast("bigint")),
                "_periods": n,
                "_year_periods": n * _ppy() * F.lit(1000000),
            }
        )
        .drop("_near", "_far")
    )


def _apart(value: Column) -> Column:
    """``value`` unchanged, with the projection it stands in kept out of whole-stage code.

    Whole-stage code puts all projections of a row into one method, which gets so
    long here that the JVM interprets it or compiles it for half a minute.  Lambda
    functions have no such code, so Spark generates the projection by itself, in
    short methods that are compiled at once.  ``value`` itself is interpreted, so
    it should be needed by few rows only.
    """
    return F.get(F.transform(F.array(value), lambda x: x), F.lit(0))


def _with_cents(rows: DataFrame) -> DataFrame:
    """The five amounts of every installment as bigint cents, ``payment_c`` and so on."""
    m = (F.col("remaining") + 1).cast("bigint")
    owed = lambda periods: F.col("_level") * (-F.expm1(periods.cast("double") * F.col("_decay")) / F.col("_rate"))
    near = F.col("_rate").isNotNull()
    rows = rows.withColumns({"_open": owed(m), "_close": owed(F.col("remaining"))})
    # Looked at only where the contract's terms give no amount.
    settled = lambda name: _apart(F.get("_settled", F.col("installment_no") - F.col("_first"))[name])
    either = lambda french, num, den: F.when(near, round_cents(french)).otherwise(exact_round_div(num, den, False))
    interest = either(F.col("_open") * F.col("_rate") * 100, F.col("_cents_rate") * m, F.col("_year_periods"))
    fixed = F.col("_fixed")
    cents = {
        "payment": F.when(near, fixed).otherwise(fixed + interest),
        "interest": interest,
        "principal_paid": F.when(near, fixed - interest).otherwise(fixed),
        "opening_balance": either(F.col("_open") * 100, F.col("_cents") * m, F.col("_periods")),
        "closing_balance": either(F.col("_close") * 100, F.col("_cents") * (m - 1), F.col("_periods")),
    }
    return rows.withColumns({f"{name}_c": F.coalesce(value, settled(name)) for name, value in cents.items()})


def amortization_schedule(
    contracts: DataFrame,
    holidays: DataFrame,
    rules: CalendarRules = CalendarRules(),
    until: str | None = None,
    since: str | None = None,
    in_cents: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Schedule of every schedulable French or German contract, by its own method.

    With ``in_cents`` the five amounts come as exact bigint cents (columns
    suffixed ``_c``) for reports that aggregate them before converting.
    ``carry`` names contract columns that every row keeps.

    Columns are ``SCHEDULE_SCHEMA``.  One scan of the contracts, one
    explode, two broadcast lookups into the holiday calendar and one
    projection; the output keeps the contracts' partitioning.
    """
    valid = contracts.filter(schedulable(contracts) & F.col("method").isin(*METHODS))
    first, last = _expanded(until, since)
    valid = _with_terms(valid.filter(first <= last), first, last)
    out = _with_cents(roll_due_dates(due_dates(expand_installments(valid, until, since)), holidays, rules))
    if in_cents:
        amounts = [f"{name}_c" for name in AMOUNTS]
    else:
        amounts = [cents_to_money(F.col(f"{name}_c")).alias(name) for name in AMOUNTS]
    return out.select(
        "contract_id",
        "method",
        F.col("installment_no").cast("int"),
        F.col("previous_no").cast("int"),
        F.col("remaining").cast("int"),
        "periodic_rate",
        "due_date",
        "effective_date",
        *amounts,
        *carry,
    )


def french_schedule(contracts: DataFrame, holidays: DataFrame, rules: CalendarRules = CalendarRules()) -> DataFrame:
    """Level-payment schedule of the French-method contracts."""
    only = contracts.filter(F.col("method") == "french")
    return amortization_schedule(only, holidays, rules).select(*SCHEDULE_COLUMNS)


def german_schedule(contracts: DataFrame, holidays: DataFrame, rules: CalendarRules = CalendarRules()) -> DataFrame:
    """Constant-principal schedule of the German-method contracts."""
    only = contracts.filter(F.col("method") == "german")
    return amortization_schedule(only, holidays, rules).select(*SCHEDULE_COLUMNS)


def opening_balance_at(installment: Column) -> Column:
    """Rounded opening balance of ``installment`` in a contract's own schedule, in cents."""
    i = periodic_rate(F.col("annual_rate_pct"), _ppy())
    n = _n() - _k0() + 1
    m = _n() - installment + 1
    level = F.col("principal").cast("double") / annuity_factor(i, n)
    french = round_cents(level * annuity_factor(i, m) * 100)
    exact = _exact_balance((1 - _discounted(m)).cast(FRACTION), (1 - _discounted(n)).cast(FRACTION))
    german = exact_round_div(to_cents(F.col("principal")) * wide(m), n)
    with_interest = (F.col("method") == "french") & (F.col("annual_rate_pct") != 0)
    return F.when(_is_exact(), exact).when(with_interest, french).otherwise(german)


def applicable_revisions(revisions: DataFrame) -> DataFrame:
    """Per contract, the revision that counts: known rate, latest recorded,
    ties to the larger revision id.  A partial aggregate, so exact copies
    and arrival order do not matter."""
    latest = F.max(F.struct("recorded_at", "revision_id", "from_installment", "annual_rate_pct"))
    return (
        revisions.filter(F.col("annual_rate_pct").isNotNull())
        .groupBy("contract_id")
        .agg(latest.alias("r"))
        .select(
            "contract_id",
            F.col("r.revision_id").alias("revision_id"),
            F.col("r.from_installment").alias("from_installment"),
            F.col("r.annual_rate_pct").alias("revised_rate_pct"),
            F.col("r.recorded_at").alias("recorded_at"),
        )
    )


def revised_contracts(contracts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Schedulable contracts joined to their applicable revision, kept only when
    the revision starts within the contract's installments."""
    valid = contracts.filter(schedulable(contracts) & F.col("method").isin(*METHODS))
    r = F.col("from_installment")
    return valid.join(applicable_revisions(revisions), "contract_id").filter((_k0() <= r) & (r <= _n()))


def revision_seed_contracts(contracts: DataFrame, revisions: DataFrame) -> DataFrame:
    """The contract record that resumes each revised contract at its new rate.

    The principal is the original schedule's rounded opening balance at the
    revision installment, computed in closed form.
    """
    return resumed(revised_contracts(contracts, revisions))


def resumed(revised: DataFrame) -> DataFrame:
    """The contract records that continue ``revised_contracts`` from their revisions on."""
    return revised.select(
        "contract_id",
        "start_date",
        "installments",
        "payments_per_year",
        cents_to_money(opening_balance_at(F.col("from_installment"))).alias("principal"),
        F.col("revised_rate_pct").cast("decimal(9,4)").alias("annual_rate_pct"),
        F.col("from_installment").alias("first_installment"),
        "method",
    )


def resume_schedule(
    contracts: DataFrame, revisions: DataFrame, holidays: DataFrame, rules: CalendarRules = CalendarRules()
) -> DataFrame:
    """Reprice each revised contract from its revision installment to maturity."""
    return amortization_schedule(revision_seed_contracts(contracts, revisions), holidays, rules)


def late_settlement(
    contracts: DataFrame, revisions: DataFrame, holidays: DataFrame, rules: CalendarRules = CalendarRules()
) -> DataFrame:
    """What each contract owes or gets back because its revision was recorded late.

    Late installments had their effective date on or before the day of recording
    and were charged at the old rate.  Payment dates only ever move forward, so
    the last installment due by that day bounds them: only rows between the
    revision and that day are generated, at both rates, however long a loan runs.
    """
    recorded = F.to_date("recorded_at")
    # Installment k is due k periods after the start, at the earliest on the first of that month.
    months = (F.year(recorded) - F.year("start_date")) * 12 + F.month(recorded) - F.month("start_date")
    due = F.floor(months * _ppy() / 12).cast("int")
    late = revised_contracts(contracts, revisions).withColumns({"_until": F.least(_n(), due), "recorded_on": recorded}).filter("from_installment <= _until").checkpoint()
    old = amortization_schedule(late, holidays, rules, until="_until", since="from_installment", in_cents=True)
    new = resumed(late).join(late.select("contract_id", "_until"), "contract_id")
    new = amortization_schedule(new, holidays, rules, until="_until", in_cents=True)
    rows = old.select("contract_id", "effective_date", F.lit(1).alias("n"), F.col("payment_c").alias("charged"), F.lit(0).alias("owed")).unionByName(
        new.select("contract_id", "effective_date", F.lit(0).alias("n"), F.lit(0).alias("charged"), F.col("payment_c").alias("owed"))
    )
    found = rows.join(late.select("contract_id", "revision_id", "from_installment", "recorded_on"), "contract_id").filter("effective_date <= recorded_on")
    money = lambda cents: cents_to_money(cents, 26)
    return found.groupBy("contract_id", "revision_id", "from_installment").agg(
        F.sum("n").alias("installments"), money(F.sum("charged")).alias("charged"), money(F.sum("owed")).alias("owed"), money(F.sum("owed") - F.sum("charged")).alias("difference")
    )


def revised_portfolio_schedule(
    contracts: DataFrame, revisions: DataFrame, holidays: DataFrame, rules: CalendarRules = CalendarRules(), in_cents: bool = False
) -> DataFrame:
    """Portfolio schedule with revised contracts repriced from their revision on.

    Built as two row ranges per revised contract (original rows before the
    revision, resumed rows from it) rather than by joining and replacing
    schedule rows, so nothing is shuffled at installment level.
    """
    revised = revised_contracts(contracts, revisions).select("contract_id", "from_installment")
    original = contracts.join(revised, "contract_id", "left").withColumn(
        "_until", F.coalesce(F.col("from_installment") - 1, _n())
    ).drop("from_installment")
    seeds = revision_seed_contracts(contracts, revisions).withColumn("_until", _n())
    keep = CONTRACT_COLUMNS + ["_until"]
    both = original.select(*keep).unionByName(seeds.select(*keep))
    # The joins above re-partition the contracts; spread them again before expanding.
    return amortization_schedule(spread_contracts(both), holidays, rules, until="_until", in_cents=in_cents)


def repriced_periods(contracts: DataFrame, revisions: DataFrame) -> DataFrame:
    """Contracts cut into periods of one rate, after every revision in the order of recording.

    Each row is a contract record that starts at its period's first installment
    and counts up to ``until``; ``revision_id`` is the revision that set its rate,
    NULL before the first.  A revision replaces all that comes after it, so a
    later one may undo the periods of an earlier one.  Revisions are applied one
    per contract and round, on contract records only.
    """
    valid = contracts.filter(schedulable(contracts) & F.col("method").isin(*METHODS)).select(*CONTRACT_COLUMNS)
    periods = valid.withColumns({"until": _n(), "revision_id": F.lit(None).cast("long")})
    order = Window.partitionBy("contract_id").orderBy("recorded_at", "r_id")
    known = revisions.filter("annual_rate_pct is not null").select(
        "contract_id", F.col("revision_id").alias("r_id"), F.col("from_installment").alias("r"), F.col("annual_rate_pct").alias("r_rate"), "recorded_at"
    )
    applied = known.distinct().join(valid.select("contract_id", "first_installment", "installments"), "contract_id").filter((_k0() <= F.col("r")) & (F.col("r") <= _n()))
    applied = applied.select("contract_id", "r_id", "r", "r_rate", F.row_number().over(order).alias("turn")).checkpoint()
    revised = periods.join(applied.select("contract_id").distinct(), "contract_id", "left_semi")
    for turn in range(1, (applied.agg(F.max("turn")).first()[0] or 0) + 1):
        met = revised.join(applied.filter(F.col("turn") == turn), "contract_id", "left").withColumn("r", F.coalesce("r", _n() + 1))
        before = met.filter(_k0() < F.col("r")).withColumn("until", F.least("until", F.col("r") - 1))
        after = met.filter((_k0() <= F.col("r")) & (F.col("r") <= F.col("until"))).withColumns(
            {
                "principal": cents_to_money(opening_balance_at(F.col("r"))),
                "annual_rate_pct": F.col("r_rate").cast("decimal(9,4)"),
                "first_installment": F.col("r"),
                "until": _n(),
                "revision_id": F.col("r_id"),
            }
        )
        revised = before.select(*periods.columns).unionByName(after.select(*periods.columns)).checkpoint()
    return periods.join(applied.select("contract_id").distinct(), "contract_id", "left_anti").unionByName(revised)


def successive_schedule(contracts: DataFrame, revisions: DataFrame, holidays: DataFrame, rules: CalendarRules = CalendarRules()) -> DataFrame:
    """Portfolio schedule with every revision of a contract applied in turn, not only the latest."""
    periods = spread_contracts(repriced_periods(contracts, revisions))
    return amortization_schedule(periods, holidays, rules, until="until", carry=("revision_id",))


def maturity_dates(contracts: DataFrame) -> DataFrame:
    """Nominal due date of the last installment of each schedulable contract."""
    valid = contracts.filter(schedulable(contracts) & F.col("method").isin(*METHODS))
    months = (_n() * (F.lit(12) / _ppy())).cast("int")
    return valid.withColumn("maturity", months_after(F.col("start_date"), months))


def spread_contracts(contracts: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """Range-partition contracts by id into enough tasks for the rows they expand to.

    One cheap aggregate over the contracts sizes the expansion, so a task
    generates about ``rows_per_task`` installments however long individual
    schedules are.  Range partitioning on ``contract_id`` satisfies every
    later per-contract grouping, so those aggregates need no further
    shuffle.  It is used rather than hash partitioning because a hash
    repartition equal to an upstream aggregate's partitioning is dropped by
    the planner, after which adaptive execution may coalesce that small
    shuffle into one task, leaving the whole expansion to a single core.
    Contracts are sorted within their task, and expand in that order, so
    schedule rows need no sort of their own.
    """
    spark = contracts.sparkSession
    expected = contracts.select(
        F.sum(F.greatest(_n() - _k0() + 1, F.lit(0))).cast("long")
    ).first()[0] or 0
    # At least two tasks per core, so a few long schedules do not leave cores idle.
    tasks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(expected / rows_per_task))
    return contracts.repartitionByRange(tasks, "contract_id").sortWithinPartitions("contract_id", "first_installment")


# --- ledger-style balances -------------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("contract_id", T.LongType()),
        T.StructField("installment_no", T.IntegerType()),
        T.StructField("payment_c", T.LongType()),
        T.StructField("opening_c", T.LongType()),
        T.StructField("interest_c", T.LongType()),
        T.StructField("principal_c", T.LongType()),
        T.StructField("closing_c", T.LongType()),
    ]
)


# A contract has some ten thousand installments at most, so a task holds little more than this.
LEDGER_ROWS = 1_000_000


def _ledger_batches(batches):
    """Ledger rows of every contract, about ``LEDGER_ROWS`` at a time."""
    for pdf in batches:
        rows = (pdf["installments"] - pdf["first_installment"] + 1).clip(lower=0)
        for _, part in pdf.groupby(rows.cumsum() // LEDGER_ROWS):
            yield _carried(part)


def _carried(pdf):
    """Carry balances forward for all given contracts at once.

    The loop runs over installment steps; each step is one vectorised
    operation over the contracts still running, writing straight into
    preallocated output columns.  Interest is an exact rounded integer
    ratio: opening * rate_e4 / (10^6 * payments_per_year).
    """
    ids = pdf["contract_id"].to_numpy(np.int64)
    k0 = pdf["first_installment"].to_numpy(np.int64)
    pay = pdf["payment_c"].to_numpy(np.int64)
    rate = pdf["rate_e4"].to_numpy(np.int64)
    den = pdf["payments_per_year"].to_numpy(np.int64) * 1_000_000
    balance = pdf["principal_c"].to_numpy(np.int64)
    steps = (pdf["installments"].to_numpy(np.int64) - k0 + 1).clip(min=0)
    # Products beyond 2^62 fall back to Python integers, which are exact.
    exact = np.any(np.abs(balance).astype(float) * np.abs(rate).astype(float) * 4 > 2.0**62)
    if exact:
        balance, rate, den, pay = (a.astype(object) for a in (balance, rate, den, pay))
    total = int(steps.sum())
    offsets = np.concatenate(([0], np.cumsum(steps)[:-1]))
    out_open = np.empty(total, dtype=np.int64)
    out_interest = np.empty(total, dtype=np.int64)
    order = np.argsort(-steps, kind="stable")
    live_count = len(order)
    for t in range(int(steps.max()) if len(steps) else 0):
        while live_count and steps[order[live_count - 1]] <= t:
            live_count -= 1
        live = order[:live_count]
        b = balance[live]
        num = b * rate[live]
        q = (2 * np.abs(num) + den[live]) // (2 * den[live])
        interest = np.where(num < 0, -q, q)
        pos = offsets[live] + t
        out_open[pos] = b.astype(np.int64)
        out_interest[pos] = interest.astype(np.int64)
        balance[live] = b - (pay[live] - interest)
    beside = {"beside_c": np.concatenate([np.empty(0, np.int64), *pdf["beside_c"]])} if "beside_c" in pdf else {}
    row_contract = np.repeat(np.arange(len(ids)), steps)
    local_step = np.arange(total) - np.repeat(offsets, steps)
    payment = np.repeat(pay.astype(np.int64), steps)
    principal = payment - out_interest
    return pd.DataFrame(
        {
            "contract_id": ids[row_contract],
            "installment_no": (k0[row_contract] + local_step).astype(np.int32),
            "payment_c": payment,
            "opening_c": out_open,
            "interest_c": out_interest,
            "principal_c": principal,
            "closing_c": out_open - principal,
            **beside,
        }
    )


def roll_forward(contracts: DataFrame, beside: str | None = None) -> DataFrame:
    """French balances carried from row to row with cent rounding at each step.

    The recurrence is sequential within a contract, so each contract is
    carried inside one task by ``mapInPandas``; contracts are independent
    and spread over tasks, and nothing is shuffled.  The level payment is
    the French schedule's.  ``beside`` names an array column with one amount in
    cents per installment; every row then gets its own as ``beside``.
    """
    valid = contracts.filter(
        schedulable(contracts) & (F.col("method") == "french")
    )
    i = periodic_rate(F.col("annual_rate_pct"), _ppy())
    n = _n() - _k0() + 1
    prepared = valid.select(
        "contract_id",
        "first_installment",
        "installments",
        "payments_per_year",
        F.when(_is_exact(), F.round(_exact_payment((1 - _discounted(n)).cast(FRACTION)), 0).cast("long"))
        .when(i == 0, exact_round_div(to_cents(F.col("principal")), n))
        .otherwise(round_cents(F.col("principal").cast("double") / annuity_factor(i, n) * 100))
        .alias("payment_c"),
        to_cents(F.col("principal")).cast("long").alias("principal_c"),
        (F.col("annual_rate_pct") * 10000).cast("long").alias("rate_e4"),
        *([F.col(beside).alias("beside_c")] if beside else []),
    )
    schema = T.StructType(LEDGER_SCHEMA.fields + ([T.StructField("beside_c", T.LongType())] if beside else []))
    ledger = prepared.mapInPandas(_ledger_batches, schema)
    return ledger.select(
        "contract_id",
        "installment_no",
        cents_to_money(F.col("payment_c")).alias("payment"),
        cents_to_money(F.col("opening_c")).alias("opening_balance"),
        cents_to_money(F.col("interest_c")).alias("interest"),
        cents_to_money(F.col("principal_c")).alias("principal_paid"),
        cents_to_money(F.col("closing_c")).alias("closing_balance"),
        *([cents_to_money(F.col("beside_c")).alias("beside")] if beside else []),
    )


def ledger_gap(contracts: DataFrame, holidays: DataFrame) -> DataFrame:
    """How far ledger balances drift from the closed-form schedule, per French contract.

    ``max_gap`` is the largest absolute difference between the two opening
    balances over the contract's installments, ``gap_installment`` the first
    installment where it occurs, and ``final_ledger_balance`` what the ledger
    leaves unpaid (or overpaid, if negative) after the last installment.
    The closed-form balances of a contract travel with it to where its ledger is
    carried, so schedule rows are neither joined nor shuffled.
    """
    french = contracts.filter(F.col("method") == "french")
    terms = [c for c in CONTRACT_COLUMNS if c not in ("contract_id", "method")]
    closed = amortization_schedule(french, holidays, in_cents=True, carry=tuple(terms)).groupBy(*CONTRACT_COLUMNS)
    # A set, as exact copies of a contract have the same balances.
    openings = F.sort_array(F.collect_set(F.struct("installment_no", "opening_balance_c")))
    both = roll_forward(closed.agg(openings["opening_balance_c"].alias("closed")), beside="closed")
    gap = F.abs(F.col("beside") - F.col("opening_balance"))
    return both.groupBy("contract_id").agg(
        F.max(gap).cast("decimal(16,2)").alias("max_gap"),
        F.min_by("installment_no", F.struct((-gap).alias("g"), F.col("installment_no"))).alias("gap_installment"),
        F.max_by("closing_balance", "installment_no").alias("final_ledger_balance"),
    )
