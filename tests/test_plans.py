"""Plan shapes: no Python row UDFs or cartesian products, and no shuffle of schedule rows."""

from __future__ import annotations

import re

import pytest

from ledgerlane.plans import cascade, integrity, loans, shares


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        loans.portfolio_schedule,
        loans.contract_totals,
        loans.monthly_cash_flow,
        shares.rebalance_shares,
        integrity.validate_tables,
        cascade.live_rows_with_deleted_parent,
    ],
)
def test_no_row_udf_or_cartesian(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_schedule_rows_are_not_shuffled(spark, small_dir):
    plan = loans.portfolio_schedule(spark, small_dir)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # The only exchanges sit below the explode (contracts) or build the broadcast calendar.
    generate_at = text.index("Generate")
    above_generate = text[:generate_at]
    assert "Exchange" not in above_generate


def test_per_contract_totals_reuse_contract_partitioning(spark, small_dir):
    text = _plan(loans.contract_totals(spark, small_dir))
    assert text.count("partitioning(contract_id") == 1


def test_schedule_code_is_short_enough_to_be_compiled(spark, small_dir):
    """Long generated methods run interpreted, or take the JVM half a minute to compile."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        query = loans.portfolio_schedule(spark, small_dir)._jdf.queryExecution()
        mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", query.explainString(mode))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sizes and max(sizes) < 3000


def test_only_amounts_settled_with_the_contract_are_interpreted(spark, small_dir):
    """Lambda functions are interpreted row by row, so ordinary amounts must not pass through one."""
    plan = _plan(loans.portfolio_schedule(spark, small_dir))
    values = re.findall(r"transform\(array\((\w+)", plan[: plan.index("Generate")])
    assert set(values) == {"_settled"}
