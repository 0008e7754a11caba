"""Compare queries with independent DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pytest

from ledgerlane.plans import cascade, intake, loans, duckdb_sql, shares, tables

QUERY_FUNCTIONS = {
    "portfolio_schedule": loans.portfolio_schedule,
    "french_schedule": loans.french_schedule,
    "german_schedule": loans.german_schedule,
    "contract_totals": loans.contract_totals,
    "revision_seed_contracts": loans.revision_seed_contracts,
    "resume_schedule": loans.resume_schedule,
    "rate_revision_job": loans.rate_revision_job,
    "revision_impact": loans.revision_impact,
    "schedule_principal_drift": loans.schedule_principal_drift,
    "monthly_cash_flow": loans.monthly_cash_flow,
    "outstanding_balance_at_date": loans.outstanding_balance_at_date,
    "interest_by_year": loans.interest_by_year,
    "holiday_shift_report": loans.holiday_shift_report,
    "expand_installments": loans.expand_installments,
    "due_dates": loans.due_dates,
    "holiday_calendar": loans.holiday_calendar,
    "holiday_overlaps": loans.holiday_overlaps,
    "contract_checks": loans.contract_checks,
    "maturity_profile": loans.maturity_profile,
    "merge_update": loans.merge_update,
    "share_residuals": shares.share_residuals,
    "adjustment_targets": shares.adjustment_targets,
    "rebalance_shares": shares.rebalance_shares,
    "unbalanced_groups_report": shares.unbalanced_groups_report,
    "soft_delete": cascade.soft_delete,
    "restore": cascade.restore,
    "deletion_audit_summary": cascade.deletion_audit_summary,
    "parse_contract_text": intake.parse_contract_text,
    "contract_intake": intake.contract_intake,
    "feed_redeliveries": intake.feed_redeliveries,
    "annuity_terms": loans.annuity_terms,
    "roll_due_dates": loans.roll_due_dates,
    "schedule_export": loans.schedule_export,
    "write_tables": tables.write_tables,
    "live_rows_with_deleted_parent": cascade.live_rows_with_deleted_parent,
    "french_amortization_job": intake.french_amortization_job,
    "german_amortization_job": intake.german_amortization_job,
}

# Level-payment amounts are doubles rounded to cents; either engine may land
# on the other neighbouring cent when the exact value sits on a half cent.
CENT_TOLERANT = {
    "portfolio_schedule",
    "french_schedule",
    "contract_totals",
    "revision_seed_contracts",
    "resume_schedule",
    "rate_revision_job",
    "revision_impact",
    "french_amortization_job",
    "schedule_principal_drift",
    "monthly_cash_flow",
    "outstanding_balance_at_date",
    "interest_by_year",
}


def _norm(v):
    if not isinstance(v, (list, np.ndarray)) and pd.isna(v):
        return None
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, np.ndarray)):
        return str([_norm(x) for x in v])
    if isinstance(v, (Decimal, np.integer, np.floating, int, float)) and not isinstance(v, bool):
        return float(v)
    return v


def _missing(v) -> bool:
    return v is None or (not isinstance(v, (list, np.ndarray)) and pd.isna(v))


def _frame(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = pd.Series([_norm(v) for v in out[c].tolist()], dtype=object)
    return out.sort_values(keys, na_position="first").reset_index(drop=True)


@pytest.fixture(scope="module")
def duck(mid_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(mid_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(duckdb_sql.QUERIES))
def test_matches_duckdb_sql(spark, mid_dir, duck, name):
    keys = duckdb_sql.KEYS[name]
    got = QUERY_FUNCTIONS[name](spark, mid_dir).toPandas()
    want = duck.execute(duckdb_sql.QUERIES[name]).df()
    assert sorted(got.columns) == sorted(want.columns)
    assert len(got) == len(want)
    got, want = _frame(got, keys), _frame(want[got.columns], keys)
    for c in got.columns:
        a, b = got[c].tolist(), want[c].tolist()
        bad = 0
        for x, y in zip(a, b):
            if x == y or (_missing(x) and _missing(y)):
                continue
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) <= 1e-9 * max(1.0, abs(x)):
                    continue
                if name in CENT_TOLERANT and abs(x - y) <= 0.0100001 * (1 if "total" not in c else 50):
                    continue
            bad += 1
        assert bad == 0, f"{name}.{c}: {bad} rows differ"
