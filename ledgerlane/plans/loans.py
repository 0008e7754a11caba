"""Loan jobs over a folder of Parquet tables.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame;
the caller decides whether to write, count or collect it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import cents_to_money
from ..operators import calendar, loans, shares
from ..sources.storage import ensure_checkpoint_dir, new_output_dir, publish_table
from ..sources.tables import read_table


def _contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "loan_contracts")


def _holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "holidays")


def _spread(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.spread_contracts(_contracts(spark, source_dir))


def _schedule_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The portfolio schedule with exact bigint cents, for reports that sum amounts."""
    return loans.amortization_schedule(_spread(spark, source_dir), _holidays(spark, source_dir), in_cents=True)


def _money_sum(col: str, precision: int = 26):
    return cents_to_money(F.sum(col), precision)


def holiday_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each holiday date outside August with the day payments resume."""
    return calendar.holiday_calendar(_holidays(spark, source_dir))


def holiday_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday ranges of the same month that overlap or repeat."""
    return calendar.holiday_overlaps(_holidays(spark, source_dir))


def expand_installments(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = loans.expand_installments(_spread(spark, source_dir))
    return rows.select("contract_id", "installment_no", "previous_no", "remaining", "periodic_rate")


def due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = loans.due_dates(loans.expand_installments(_spread(spark, source_dir)))
    return rows.select("contract_id", "installment_no", "due_date")


def roll_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = loans.due_dates(loans.expand_installments(_spread(spark, source_dir)))
    rolled = calendar.roll_due_dates(rows, _holidays(spark, source_dir))
    return rolled.select("contract_id", "installment_no", "due_date", "effective_date", "rule")


def annuity_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = loans.annuity_terms(loans.expand_installments(_spread(spark, source_dir)))
    return rows.select("contract_id", "installment_no", "factor", "level_payment")


def french_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.french_schedule(_spread(spark, source_dir), _holidays(spark, source_dir))


def german_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.german_schedule(_spread(spark, source_dir), _holidays(spark, source_dir))


def portfolio_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every schedulable contract by its own method."""
    return loans.amortization_schedule(_spread(spark, source_dir), _holidays(spark, source_dir))


def contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.contract_checks(_contracts(spark, source_dir))


def revision_seed_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    revisions = read_table(spark, source_dir, "rate_revisions")
    return loans.revision_seed_contracts(_contracts(spark, source_dir), revisions)


def resume_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    revisions = read_table(spark, source_dir, "rate_revisions")
    seeds = loans.spread_contracts(loans.revision_seed_contracts(_contracts(spark, source_dir), revisions))
    return loans.amortization_schedule(seeds, _holidays(spark, source_dir))


def roll_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    return loans.roll_forward(_spread(spark, source_dir))


def schedule_ledger_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per French contract, the largest gap between closed-form and ledger balances."""
    return loans.ledger_gap(_spread(spark, source_dir), _holidays(spark, source_dir))


def schedule_principal_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far rounded principal repayments miss the amount financed, per contract."""
    contracts = _spread(spark, source_dir)
    sched = loans.amortization_schedule(contracts, _holidays(spark, source_dir), in_cents=True)
    totals = sched.groupBy("contract_id", "method").agg(
        F.count(F.lit(1)).alias("installments_generated"),
        _money_sum("principal_paid_c").alias("principal_paid_total"),
    )
    return totals.join(contracts.select("contract_id", "principal"), "contract_id").select(
        "contract_id",
        "method",
        "installments_generated",
        "principal",
        "principal_paid_total",
        (F.col("principal_paid_total") - F.col("principal")).cast("decimal(26,2)").alias("drift"),
    )


def contract_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime totals and key dates per scheduled contract."""
    sched = _schedule_cents(spark, source_dir)
    return sched.groupBy("contract_id", "method").agg(
        F.min("due_date").alias("first_due"),
        F.max("due_date").alias("maturity"),
        F.max_by("effective_date", "installment_no").alias("last_effective"),
        _money_sum("payment_c").alias("total_payment"),
        _money_sum("interest_c").alias("total_interest"),
        _money_sum("principal_paid_c").alias("total_principal"),
    )


def monthly_cash_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected cash per calendar month of the effective payment date.

    Partial aggregation runs inside each schedule task; only one row per
    (task, month) is shuffled.  Distinct contracts per month are counted
    exactly by first reducing to (month, contract) pairs.
    """
    sched = _schedule_cents(spark, source_dir).withColumn("month", F.trunc("effective_date", "month"))
    per_contract = sched.groupBy("month", "contract_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("payment_c").alias("payment_c"),
        F.sum("interest_c").alias("interest_c"),
        F.sum("principal_paid_c").alias("principal_paid_c"),
    )
    return per_contract.groupBy("month").agg(
        F.sum("n").cast("long").alias("installments"),
        F.count(F.lit(1)).cast("long").alias("contracts"),
        _money_sum("payment_c").alias("payment"),
        _money_sum("interest_c").alias("interest"),
        _money_sum("principal_paid_c").alias("principal_paid"),
    )


AS_OF = dt.date(2026, 12, 31)


def outstanding_balance_at_date(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Outstanding principal of each contract on a reporting date."""
    sched = _schedule_cents(spark, source_dir)
    paid = F.col("effective_date") <= F.lit(as_of)
    agg = sched.groupBy("contract_id").agg(
        F.max(F.when(paid, F.col("installment_no"))).alias("last_paid_no"),
        F.count_if(paid).alias("paid_installments"),
        F.max_by("closing_balance_c", F.when(paid, F.col("installment_no"))).alias("_closing"),
        F.min_by("opening_balance_c", "installment_no").alias("_opening"),
    )
    return agg.select(
        "contract_id",
        F.col("last_paid_no").cast("int"),
        F.col("paid_installments").cast("long"),
        cents_to_money(
            F.when(F.col("last_paid_no").isNull(), F.col("_opening")).otherwise(F.col("_closing"))
        ).alias("outstanding"),
    )


def holiday_shift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installments moved by each calendar rule per year, and by how many days."""
    rolled = roll_due_dates(spark, source_dir)
    moved = F.datediff("effective_date", "due_date")
    return rolled.groupBy(F.year("due_date").alias("year"), "rule").agg(
        F.count(F.lit(1)).alias("installments"),
        F.sum(moved).cast("long").alias("days_moved"),
        F.max(moved).cast("int").alias("max_days"),
    )


def interest_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interest and principal per contract and calendar year of payment."""
    sched = _schedule_cents(spark, source_dir)
    return sched.groupBy("contract_id", F.year("effective_date").alias("year")).agg(
        F.count(F.lit(1)).alias("installments"),
        _money_sum("interest_c").alias("interest"),
        _money_sum("principal_paid_c").alias("principal_paid"),
        _money_sum("payment_c").alias("payment"),
    )


def revision_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Installment and interest change caused by each contract's rate revision.

    The old and new schedules from the revision installment on are two
    ranges of the same row generator; both are reduced per contract in
    their own tasks before a contract-level join.
    """
    contracts = _contracts(spark, source_dir)
    holidays = _holidays(spark, source_dir)
    revisions = read_table(spark, source_dir, "rate_revisions")
    revised = loans.revised_contracts(contracts, revisions)
    old_part = revised.select(
        *loans.CONTRACT_COLUMNS, F.col("from_installment").alias("_from")
    )
    old_rows = loans.amortization_schedule(loans.spread_contracts(old_part), holidays, since="_from")
    old = old_rows.groupBy("contract_id").agg(
        F.min_by("payment", "installment_no").alias("old_payment"),
        F.sum("interest").alias("old_interest"),
    )
    seeds = loans.revision_seed_contracts(contracts, revisions)
    new = loans.amortization_schedule(loans.spread_contracts(seeds), holidays).groupBy("contract_id").agg(
        F.min_by("payment", "installment_no").alias("new_payment"),
        F.sum("interest").alias("new_interest"),
    )
    return (
        revised.select(
            "contract_id",
            "method",
            "from_installment",
            F.col("annual_rate_pct").alias("old_rate"),
            F.col("revised_rate_pct").cast("decimal(9,4)").alias("new_rate"),
        )
        .join(old, "contract_id")
        .join(new, "contract_id")
        .select(
            "contract_id",
            "method",
            "from_installment",
            "old_rate",
            "new_rate",
            "old_payment",
            "new_payment",
            (F.col("new_interest") - F.col("old_interest")).cast("decimal(26,2)").alias("interest_change"),
        )
    )


def maturity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Portfolio principal by year of final maturity and method."""
    mat = loans.maturity_dates(_contracts(spark, source_dir))
    return mat.groupBy(F.year("maturity").alias("maturity_year"), "method").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("principal").cast("decimal(26,2)").alias("principal"),
        F.avg(F.col("annual_rate_pct").cast("double")).alias("avg_rate"),
    )


def merge_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts with the rate of their latest revision merged in where it differs."""
    from ..operators.tables import merge_update as merge

    contracts = _contracts(spark, source_dir)
    latest = loans.applicable_revisions(read_table(spark, source_dir, "rate_revisions")).select(
        "contract_id", F.col("revised_rate_pct").alias("annual_rate_pct")
    )
    return merge(
        contracts,
        latest,
        on=["contract_id"],
        assignments={"annual_rate_pct": F.col("source.annual_rate_pct")},
        where=~F.col("source.annual_rate_pct").eqNullSafe(F.col("target.annual_rate_pct")),
        # The latest revision is one row per contract by construction.
        check_unique_source=False,
    )


def rate_revision_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Portfolio schedule with revised contracts repriced from their revision on, published.

    Rows before a revision and unrevised contracts are exactly the original
    schedule's; rows from the revision on are the resumed schedule's.  Both
    ranges come from one row generator, so the upsert by (contract,
    installment) needs no join of schedule rows.
    """
    revisions = read_table(spark, source_dir, "rate_revisions")
    merged = loans.revised_portfolio_schedule(_contracts(spark, source_dir), revisions, _holidays(spark, source_dir))
    destination = output_dir or new_output_dir(spark, "revised_schedule")
    publish_table(spark, merged, destination)
    return spark.read.parquet(destination)


def schedule_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the portfolio schedule, ordered within files, and count what was written."""
    destination = output_dir or new_output_dir(spark, "portfolio_schedule")
    publish_table(spark, portfolio_schedule(spark, source_dir), destination, sort_by=["contract_id", "installment_no"])
    written = spark.read.parquet(destination)
    return written.groupBy("method").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("contract_id").alias("contracts")
    )


def late_revision_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers owe or get back for installments charged before their revision was recorded."""
    ensure_checkpoint_dir(spark)
    return loans.late_settlement(_contracts(spark, source_dir), read_table(spark, source_dir, "rate_revisions"), _holidays(spark, source_dir))


def successive_revisions_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the schedule of variable-rate loans over their whole life, every revision applied in turn."""
    ensure_checkpoint_dir(spark)
    schedule = loans.successive_schedule(_contracts(spark, source_dir), read_table(spark, source_dir, "rate_revisions"), _holidays(spark, source_dir))
    destination = output_dir or new_output_dir(spark, "successive_revisions")
    publish_table(spark, schedule, destination)
    return spark.read.parquet(destination)


PUBLISHED_YEAR = 2029


def holiday_publication_job(spark: SparkSession, source_dir: str, year: int = PUBLISHED_YEAR, output_dir: str | None = None) -> DataFrame:
    """Move the payment dates that a year's newly published holidays affect.

    The schedule as it stood without those holidays is written first, then the
    updated one.  Only effective dates change, so rows are looked up in the full
    calendar again and neither joined with one another nor recomputed.
    """
    holidays = _holidays(spark, source_dir)
    destination = output_dir or new_output_dir(spark, "holiday_publication")
    existing = loans.amortization_schedule(_spread(spark, source_dir), holidays.filter(F.col("year") != year))
    publish_table(spark, existing, f"{destination}/existing")
    existing = spark.read.parquet(f"{destination}/existing")
    updated = calendar.roll_due_dates(existing.withColumnRenamed("effective_date", "old_effective_date"), holidays)
    publish_table(spark, updated.select(*existing.columns, "old_effective_date"), f"{destination}/updated")
    moved = spark.read.parquet(f"{destination}/updated").filter("effective_date <> old_effective_date")
    return moved.select("contract_id", "installment_no", "due_date", "old_effective_date", F.col("effective_date").alias("new_effective_date"))


def asset_cost_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per asset and year: expenses charged to it, and interest and principal of the loans it secures.

    Loans are reduced to one row per contract and year where their schedule is
    generated; both sides are then added up together, so neither needs a match.
    """
    ensure_checkpoint_dir(spark)
    contracts, revisions = _contracts(spark, source_dir), read_table(spark, source_dir, "rate_revisions")
    schedule = loans.revised_portfolio_schedule(contracts, revisions, _holidays(spark, source_dir), in_cents=True)
    yearly = schedule.groupBy("contract_id", F.year("effective_date").alias("year")).agg(F.sum("interest_c").alias("interest"), F.sum("principal_paid_c").alias("principal"))
    secured = yearly.join(contracts.filter("asset_id is not null").select("contract_id", "asset_id"), "contract_id")
    headers = read_table(spark, source_dir, "expense_headers")
    charged, _ = shares.expense_allocation(read_table(spark, source_dir, "expense_shares"), headers)
    issued = charged.join(headers.select("group_id", F.year("issued_on").alias("year")), "group_id")
    none = F.lit(0).cast("long")
    rows = issued.select(F.col("member_id").alias("asset_id"), "year", (F.col("amount") * 100).cast("decimal(28,0)").alias("expenses"), none.alias("interest"), none.alias("principal"))
    rows = rows.unionByName(secured.select("asset_id", "year", none.cast("decimal(28,0)").alias("expenses"), "interest", "principal"))
    return rows.groupBy("asset_id", "year").agg(
        _money_sum("expenses").alias("expenses"), _money_sum("interest").alias("loan_interest"), _money_sum("principal").alias("loan_principal")
    )
