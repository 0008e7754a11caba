"""DuckDB SQL that states what some queries return, used to test them.

Each constant is plain SQL over views named after the tables.  The SQL is
written independently of the Spark plans: ranges are expanded with
``generate_series``, constant-principal amounts use exact ``HUGEINT``
arithmetic and level-payment amounts use ``pow`` in doubles.
"""

from __future__ import annotations

# Contracts that can be scheduled, with their period rate and length.
_SCHEDULABLE = """
    SELECT *, CAST(annual_rate_pct AS DOUBLE) / (100.0 * payments_per_year) AS i,
           installments - first_installment + 1 AS n
    FROM {source}
    WHERE principal IS NOT NULL AND annual_rate_pct IS NOT NULL
      AND payments_per_year IN (1, 2, 3, 4, 6, 12)
      AND first_installment <= installments
      AND method IN ('french', 'german')
"""

# Day-level holiday calendar outside August.
_CALENDAR = """
    SELECT make_date(year, month, 1) + CAST(d - 1 AS INTEGER) AS holiday_date,
           max(make_date(year, month, 1) + CAST(day_end - 1 AS INTEGER)) AS range_end,
           count(*) AS ranges
    FROM (SELECT *, unnest(generate_series(day_start, day_end)) AS d FROM holidays WHERE month <> 8)
    GROUP BY 1
"""

_ROWS = """
    SELECT c.*, k AS installment_no, installments - k + 1 AS m,
           CAST(CASE WHEN start_date = last_day(start_date)
                     THEN last_day(start_date + to_months(k * (12 // payments_per_year)))
                     ELSE start_date + to_months(k * (12 // payments_per_year)) END AS DATE) AS due_date
    FROM (SELECT *, unnest(generate_series(first_installment, installments)) AS k FROM schedulable) c
"""

_ROLLED = """
    SELECT r.*,
      CASE WHEN month(due_date) = 8 AND day(due_date) = 15 AND dayofweek(due_date + 1) = 0 THEN due_date + 2
           WHEN month(due_date) = 8 AND day(due_date) = 15 THEN due_date + 1
           WHEN dayofweek(due_date) = 0 THEN coalesce(c1.range_end + 1, due_date + 1)
           WHEN c0.range_end IS NOT NULL THEN c0.range_end + 1
           ELSE due_date END AS effective_date,
      CASE WHEN month(due_date) = 8 AND day(due_date) = 15 AND dayofweek(due_date + 1) = 0 THEN 1
           WHEN month(due_date) = 8 AND day(due_date) = 15 THEN 2
           WHEN dayofweek(due_date) = 0 THEN 3
           WHEN c0.range_end IS NOT NULL THEN 4
           ELSE 5 END AS rule
    FROM schedule_rows r
    LEFT JOIN calendar c0 ON c0.holiday_date = r.due_date
    LEFT JOIN calendar c1 ON c1.holiday_date = r.due_date + 1
"""

# Level payment: factor(x) = (1 - (1+i)^-x) / i, or x at a zero rate; cents rounded half up.
_AMOUNTS = """
    SELECT *,
      CASE WHEN method = 'french' THEN floor(lvl * 100 + 0.5)
           ELSE (2 * pc + n) // (2 * n) END AS pay_principal_c,
      CASE WHEN method = 'french' THEN floor(lvl * fm * i * 100 + 0.5)
           ELSE (2 * pc * m * r4 + CAST(n AS HUGEINT) * payments_per_year * 1000000) // (2 * CAST(n AS HUGEINT) * payments_per_year * 1000000) END AS interest_c,
      CASE WHEN method = 'french' THEN floor(lvl * fm * 100 + 0.5)
           ELSE (2 * pc * m + n) // (2 * n) END AS opening_c,
      CASE WHEN method = 'french' THEN floor(lvl * fm1 * 100 + 0.5)
           ELSE (2 * pc * (m - 1) + n) // (2 * n) END AS closing_c
    FROM (
      SELECT *,
        CAST(principal AS DOUBLE) / (CASE WHEN i = 0 THEN n ELSE (1 - pow(1 + i, -n)) / i END) AS lvl,
        CASE WHEN i = 0 THEN m ELSE (1 - pow(1 + i, -m)) / i END AS fm,
        CASE WHEN i = 0 THEN m - 1 ELSE (1 - pow(1 + i, -(m - 1))) / i END AS fm1,
        CAST(principal * 100 AS HUGEINT) AS pc,
        CAST(annual_rate_pct * 10000 AS HUGEINT) AS r4
      FROM rolled_rows)
"""

_SCHEDULE_CTE_TEMPLATE = f"""
WITH {{extra}}schedulable AS ({_SCHEDULABLE}),
calendar AS ({_CALENDAR}),
schedule_rows AS ({_ROWS}),
rolled_rows AS ({_ROLLED}),
amounts AS ({_AMOUNTS}),
portfolio AS (
    SELECT contract_id, method, CAST(installment_no AS INTEGER) AS installment_no,
           CAST(installment_no - 1 AS INTEGER) AS previous_no,
           CAST(installments - installment_no AS INTEGER) AS remaining,
           i AS periodic_rate, due_date, effective_date,
           CAST(CASE WHEN method = 'french' THEN pay_principal_c ELSE pay_principal_c + interest_c END / 100 AS DECIMAL(16,2)) AS payment,
           CAST(interest_c / 100 AS DECIMAL(16,2)) AS interest,
           CAST(CASE WHEN method = 'french' THEN pay_principal_c - interest_c ELSE pay_principal_c END / 100 AS DECIMAL(16,2)) AS principal_paid,
           CAST(opening_c / 100 AS DECIMAL(16,2)) AS opening_balance,
           CAST(closing_c / 100 AS DECIMAL(16,2)) AS closing_balance
    FROM amounts)
"""


def _schedule_ctes(source: str = "loan_contracts", extra: str = "") -> str:
    """The schedule CTE chain over contracts read from ``source`` (a table or CTE name)."""
    return _SCHEDULE_CTE_TEMPLATE.replace("{source}", source).replace("{extra}", extra)


_SCHEDULE_CTES = _schedule_ctes()

_SCHEDULE_COLUMNS = (
    "contract_id, installment_no, previous_no, remaining, periodic_rate, due_date, effective_date, "
    "payment, interest, principal_paid, opening_balance, closing_balance"
)

PORTFOLIO_SCHEDULE = _SCHEDULE_CTES + "SELECT * FROM portfolio"
FRENCH_SCHEDULE = _SCHEDULE_CTES + f"SELECT {_SCHEDULE_COLUMNS} FROM portfolio WHERE method = 'french'"
GERMAN_SCHEDULE = _SCHEDULE_CTES + f"SELECT {_SCHEDULE_COLUMNS} FROM portfolio WHERE method = 'german'"

CONTRACT_TOTALS = _SCHEDULE_CTES + """
SELECT contract_id, method, min(due_date) AS first_due, max(due_date) AS maturity,
       arg_max(effective_date, installment_no) AS last_effective,
       CAST(sum(payment) AS DECIMAL(26,2)) AS total_payment,
       CAST(sum(interest) AS DECIMAL(26,2)) AS total_interest,
       CAST(sum(principal_paid) AS DECIMAL(26,2)) AS total_principal
FROM portfolio GROUP BY contract_id, method
"""

SCHEDULE_PRINCIPAL_DRIFT = _SCHEDULE_CTES + """
SELECT p.contract_id, p.method, count(*) AS installments_generated, c.principal,
       CAST(sum(p.principal_paid) AS DECIMAL(26,2)) AS principal_paid_total,
       CAST(sum(p.principal_paid) - c.principal AS DECIMAL(26,2)) AS drift
FROM portfolio p JOIN loan_contracts c USING (contract_id)
GROUP BY p.contract_id, p.method, c.principal
"""

MONTHLY_CASH_FLOW = _SCHEDULE_CTES + """
SELECT CAST(date_trunc('month', effective_date) AS DATE) AS month, count(*) AS installments,
       count(DISTINCT contract_id) AS contracts,
       CAST(sum(payment) AS DECIMAL(26,2)) AS payment,
       CAST(sum(interest) AS DECIMAL(26,2)) AS interest,
       CAST(sum(principal_paid) AS DECIMAL(26,2)) AS principal_paid
FROM portfolio GROUP BY 1
"""

OUTSTANDING_BALANCE_AT_DATE = _SCHEDULE_CTES + """
SELECT contract_id,
       CAST(max(installment_no) FILTER (WHERE effective_date <= DATE '2026-12-31') AS INTEGER) AS last_paid_no,
       count(*) FILTER (WHERE effective_date <= DATE '2026-12-31') AS paid_installments,
       CAST(coalesce(arg_max(closing_balance, installment_no) FILTER (WHERE effective_date <= DATE '2026-12-31'),
                     arg_min(opening_balance, installment_no)) AS DECIMAL(16,2)) AS outstanding
FROM portfolio GROUP BY contract_id
"""

INTEREST_BY_YEAR = _SCHEDULE_CTES + """
SELECT contract_id, CAST(year(effective_date) AS INTEGER) AS year, count(*) AS installments,
       CAST(sum(interest) AS DECIMAL(26,2)) AS interest,
       CAST(sum(principal_paid) AS DECIMAL(26,2)) AS principal_paid,
       CAST(sum(payment) AS DECIMAL(26,2)) AS payment
FROM portfolio GROUP BY 1, 2
"""

# Per contract, the revision that counts, and the contract record that resumes from it.
_REVISION_SEEDS = """
latest AS (
    SELECT contract_id,
           arg_max(from_installment, (recorded_at, revision_id)) AS r,
           arg_max(annual_rate_pct, (recorded_at, revision_id)) AS new_rate
    FROM rate_revisions WHERE annual_rate_pct IS NOT NULL GROUP BY contract_id),
originals AS (
    SELECT c.*, l.r, l.new_rate,
           CAST(c.annual_rate_pct AS DOUBLE) / (100.0 * c.payments_per_year) AS oi,
           c.installments - c.first_installment + 1 AS on_
    FROM loan_contracts c JOIN latest l USING (contract_id)
    WHERE c.principal IS NOT NULL AND c.annual_rate_pct IS NOT NULL
      AND c.payments_per_year IN (1, 2, 3, 4, 6, 12)
      AND c.first_installment <= c.installments AND c.method IN ('french', 'german')
      AND c.first_installment <= l.r AND l.r <= c.installments),
seeds AS (
    SELECT contract_id, start_date, installments, payments_per_year,
           CAST(CASE WHEN method = 'french' THEN
                  floor(CAST(principal AS DOUBLE)
                        / (CASE WHEN oi = 0 THEN on_ ELSE (1 - pow(1 + oi, -on_)) / oi END)
                        * (CASE WHEN oi = 0 THEN installments - r + 1
                                ELSE (1 - pow(1 + oi, -(installments - r + 1))) / oi END) * 100 + 0.5)
                ELSE (2 * CAST(principal * 100 AS HUGEINT) * (installments - r + 1) + on_) // (2 * on_) END
                / 100 AS DECIMAL(16,2)) AS principal,
           CAST(new_rate AS DECIMAL(9,4)) AS annual_rate_pct,
           CAST(r AS INTEGER) AS first_installment, method
    FROM originals),
"""

REVISION_SEED_CONTRACTS = "WITH " + _REVISION_SEEDS.rstrip().rstrip(",") + """
SELECT contract_id, start_date, installments, payments_per_year, principal, annual_rate_pct, first_installment, method
FROM seeds
"""

RESUME_SCHEDULE = _schedule_ctes("seeds", _REVISION_SEEDS) + "SELECT * FROM portfolio"

RATE_REVISION_JOB = f"""
SELECT p.* FROM ({PORTFOLIO_SCHEDULE}) p
LEFT JOIN (SELECT contract_id, first_installment AS r FROM ({REVISION_SEED_CONTRACTS})) s USING (contract_id)
WHERE s.r IS NULL OR p.installment_no < s.r
UNION ALL
SELECT * FROM ({RESUME_SCHEDULE})
"""

REVISION_IMPACT = f"""
SELECT s.contract_id, s.method, s.first_installment AS from_installment,
       c.annual_rate_pct AS old_rate, s.annual_rate_pct AS new_rate,
       o.old_payment, n.new_payment,
       CAST(n.new_interest - o.old_interest AS DECIMAL(26,2)) AS interest_change
FROM ({REVISION_SEED_CONTRACTS}) s
JOIN loan_contracts c USING (contract_id)
JOIN (SELECT p.contract_id, arg_min(p.payment, p.installment_no) AS old_payment, sum(p.interest) AS old_interest
      FROM ({PORTFOLIO_SCHEDULE}) p
      JOIN ({REVISION_SEED_CONTRACTS}) s2 ON p.contract_id = s2.contract_id AND p.installment_no >= s2.first_installment
      GROUP BY p.contract_id) o USING (contract_id)
JOIN (SELECT contract_id, arg_min(payment, installment_no) AS new_payment, sum(interest) AS new_interest
      FROM ({RESUME_SCHEDULE}) GROUP BY contract_id) n USING (contract_id)
"""

ANNUITY_TERMS = """
SELECT contract_id, CAST(k AS INTEGER) AS installment_no,
       CASE WHEN i = 0 THEN installments - k + 1 ELSE (1 - pow(1 + i, -(installments - k + 1))) / i END AS factor,
       CAST(principal AS DOUBLE) / (CASE WHEN i = 0 THEN installments - first_installment + 1
                                         ELSE (1 - pow(1 + i, -(installments - first_installment + 1))) / i END)
         AS level_payment
FROM (SELECT *, CAST(annual_rate_pct AS DOUBLE) / (100.0 * payments_per_year) AS i,
             unnest(generate_series(first_installment, installments)) AS k
      FROM loan_contracts
      WHERE first_installment <= installments AND principal IS NOT NULL AND annual_rate_pct IS NOT NULL
        AND payments_per_year <> 0)
"""

SCHEDULE_EXPORT = _SCHEDULE_CTES + """
SELECT method, count(*) AS rows, count(DISTINCT contract_id) AS contracts FROM portfolio GROUP BY method
"""

WRITE_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ("assets", "asset_units", "commercial_info", "asset_tags", "tag_history")
)

LIVE_ROWS_WITH_DELETED_PARENT = """
SELECT 'fk_units_asset' AS constraint_name, 'asset_units' AS table_name, u.unit_id AS row_id,
       a.asset_id AS parent_id, a.deleted_by AS parent_deleted_by
FROM asset_units u JOIN assets a ON u.asset_id = a.asset_id WHERE u.deleted = 0 AND a.deleted = 1
UNION ALL
SELECT 'fk_units_parent', 'asset_units', u.unit_id, p.unit_id, p.deleted_by
FROM asset_units u JOIN asset_units p ON u.parent_unit_id = p.unit_id WHERE u.deleted = 0 AND p.deleted = 1
UNION ALL
SELECT 'fk_info_asset', 'commercial_info', i.info_id, a.asset_id, a.deleted_by
FROM commercial_info i JOIN assets a ON i.asset_id = a.asset_id WHERE i.deleted = 0 AND a.deleted = 1
UNION ALL
SELECT 'fk_info_unit', 'commercial_info', i.info_id, u.unit_id, u.deleted_by
FROM commercial_info i JOIN asset_units u ON i.asset_id = u.asset_id AND i.unit_id = u.unit_id
WHERE i.deleted = 0 AND u.deleted = 1
UNION ALL
SELECT 'fk_tags_asset', 'asset_tags', t.tag_id, a.asset_id, a.deleted_by
FROM asset_tags t JOIN assets a ON t.asset_id = a.asset_id WHERE a.deleted = 1
"""

ROLL_DUE_DATES = f"""
WITH schedulable AS (
    SELECT * , 0 AS i, 0 AS n FROM loan_contracts
    WHERE first_installment <= installments AND payments_per_year IN (1, 2, 3, 4, 6, 12)),
calendar AS ({_CALENDAR}),
schedule_rows AS ({_ROWS}),
rolled_rows AS ({_ROLLED})
SELECT contract_id, CAST(installment_no AS INTEGER) AS installment_no, due_date, effective_date,
       CAST(rule AS INTEGER) AS rule
FROM rolled_rows
"""

HOLIDAY_SHIFT_REPORT = f"""
WITH schedulable AS (
    SELECT * , 0 AS i, 0 AS n FROM loan_contracts
    WHERE first_installment <= installments AND payments_per_year IN (1, 2, 3, 4, 6, 12)),
calendar AS ({_CALENDAR}),
schedule_rows AS ({_ROWS}),
rolled_rows AS ({_ROLLED})
SELECT CAST(year(due_date) AS INTEGER) AS year, CAST(rule AS INTEGER) AS rule,
       count(*) AS installments,
       CAST(sum(effective_date - due_date) AS BIGINT) AS days_moved,
       CAST(max(effective_date - due_date) AS INTEGER) AS max_days
FROM rolled_rows GROUP BY 1, 2
"""

EXPAND_INSTALLMENTS = """
SELECT contract_id, CAST(k AS INTEGER) AS installment_no, CAST(k - 1 AS INTEGER) AS previous_no,
       CAST(installments - k AS INTEGER) AS remaining,
       CAST(annual_rate_pct AS DOUBLE) / (100.0 * payments_per_year) AS periodic_rate
FROM (SELECT *, unnest(generate_series(first_installment, installments)) AS k
      FROM loan_contracts WHERE first_installment <= installments)
"""

DUE_DATES = """
SELECT contract_id, CAST(k AS INTEGER) AS installment_no,
       CAST(CASE WHEN start_date = last_day(start_date)
                 THEN last_day(start_date + to_months(k * (12 // payments_per_year)))
                 ELSE start_date + to_months(k * (12 // payments_per_year)) END AS DATE) AS due_date
FROM (SELECT *, unnest(generate_series(first_installment, installments)) AS k
      FROM loan_contracts
      WHERE first_installment <= installments AND payments_per_year IN (1, 2, 3, 4, 6, 12))
"""

HOLIDAY_CALENDAR = f"""
SELECT holiday_date, range_end, range_end + 1 AS resume_date, ranges FROM ({_CALENDAR})
"""

HOLIDAY_OVERLAPS = """
SELECT a.holiday_id AS holiday_id_a, b.holiday_id AS holiday_id_b, a.year, a.month,
       (a.day_start = b.day_start AND a.day_end = b.day_end) AS same_range,
       CAST(least(a.day_end, b.day_end) - greatest(a.day_start, b.day_start) + 1 AS INTEGER) AS overlap_days
FROM holidays a JOIN holidays b
  ON a.year = b.year AND a.month = b.month AND a.holiday_id < b.holiday_id
 AND a.day_start <= b.day_end AND b.day_start <= a.day_end
 AND a.day_start <= a.day_end AND b.day_start <= b.day_end
"""

CONTRACT_CHECKS = """
SELECT contract_id,
  CASE WHEN principal IS NULL THEN 'principal_null'
       WHEN annual_rate_pct IS NULL THEN 'rate_null'
       WHEN payments_per_year IS NULL OR payments_per_year NOT IN (1, 2, 3, 4, 6, 12) THEN 'bad_frequency'
       WHEN first_installment > installments THEN 'starts_after_end' END AS reason
FROM loan_contracts
WHERE principal IS NULL OR annual_rate_pct IS NULL
   OR payments_per_year IS NULL OR payments_per_year NOT IN (1, 2, 3, 4, 6, 12)
   OR first_installment > installments
"""

MATURITY_PROFILE = """
SELECT CAST(year(CASE WHEN start_date = last_day(start_date)
                 THEN last_day(start_date + to_months(installments * (12 // payments_per_year)))
                 ELSE start_date + to_months(installments * (12 // payments_per_year)) END) AS INTEGER) AS maturity_year,
       method, count(*) AS contracts, CAST(sum(principal) AS DECIMAL(26,2)) AS principal,
       avg(CAST(annual_rate_pct AS DOUBLE)) AS avg_rate
FROM loan_contracts
WHERE principal IS NOT NULL AND annual_rate_pct IS NOT NULL
  AND payments_per_year IN (1, 2, 3, 4, 6, 12) AND first_installment <= installments
  AND method IN ('french', 'german')
GROUP BY 1, 2
"""

MERGE_UPDATE = """
WITH latest AS (
    SELECT contract_id, arg_max(annual_rate_pct, (recorded_at, revision_id)) AS new_rate
    FROM rate_revisions WHERE annual_rate_pct IS NOT NULL GROUP BY contract_id)
SELECT c.contract_id, c.start_date, c.installments, c.payments_per_year, c.principal,
       CASE WHEN l.contract_id IS NOT NULL AND c.annual_rate_pct IS DISTINCT FROM l.new_rate
            THEN l.new_rate ELSE c.annual_rate_pct END AS annual_rate_pct,
       c.first_installment, c.method, c.asset_id, c.created_at
FROM loan_contracts c LEFT JOIN latest l USING (contract_id)
"""

SHARE_RESIDUALS = """
SELECT group_id, CAST(100 - sum(share) AS DECIMAL(21,2)) AS residual,
       count(*) AS members, count(*) FILTER (WHERE share IS NULL) AS null_shares
FROM expense_shares GROUP BY group_id
"""

ADJUSTMENT_TARGETS = """
WITH picked AS (
    SELECT * FROM expense_shares
    WHERE group_id IN (SELECT group_id FROM expense_headers WHERE expense_no IS NOT NULL)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY coalesce(share, 0), member_id, share_id) AS rn,
           CAST(100 - sum(share) OVER (PARTITION BY group_id) AS DECIMAL(21,2)) AS residual
    FROM picked)
SELECT group_id, share_id, member_id, share, residual FROM ranked WHERE rn = 1
"""

REBALANCE_SHARES = f"""
WITH targets AS ({ADJUSTMENT_TARGETS})
SELECT s.share_id, s.group_id, s.member_id,
       CASE WHEN t.residual IS NOT NULL AND t.residual <> 0
            THEN CAST(coalesce(s.share, 0) + t.residual AS DECIMAL(9,2)) ELSE s.share END AS share,
       CASE WHEN t.residual IS NOT NULL AND t.residual <> 0 THEN s.version + 1 ELSE s.version END AS version,
       s.deleted, s.deleted_by, s.deleted_at
FROM expense_shares s LEFT JOIN targets t ON t.share_id = s.share_id
"""

UNBALANCED_GROUPS_REPORT = f"""
SELECT r.group_id, h.expense_no, h.concept, h.issued_on, r.residual, r.members, r.null_shares
FROM ({SHARE_RESIDUALS}) r LEFT JOIN expense_headers h USING (group_id)
WHERE r.residual IS NULL OR r.residual <> 0
"""

SOFT_DELETE = """
SELECT asset_id,
       CASE WHEN (asset_kind = 'nave' OR asset_id = 100000001) AND deleted = 0 THEN 1 ELSE deleted END AS deleted,
       CASE WHEN (asset_kind = 'nave' OR asset_id = 100000001) AND deleted = 0 THEN 'cascade_run_1' ELSE deleted_by END AS deleted_by,
       CASE WHEN (asset_kind = 'nave' OR asset_id = 100000001) AND deleted = 0
            THEN TIMESTAMP '2027-01-01 00:00:00' ELSE deleted_at END AS deleted_at
FROM assets
"""

RESTORE = """
SELECT asset_id,
       CASE WHEN deleted = 1 THEN 0 ELSE deleted END AS deleted,
       CASE WHEN deleted = 1 THEN 'restore_run_1' ELSE deleted_by END AS deleted_by,
       CASE WHEN deleted = 1 THEN TIMESTAMP '2027-01-01 00:00:00' ELSE deleted_at END AS deleted_at
FROM assets
"""

DELETION_AUDIT_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, deleted_by,
       count(*) FILTER (WHERE deleted = 1) AS deleted_rows,
       count(*) FILTER (WHERE deleted = 0 AND deleted_by IS NOT NULL) AS restored_rows,
       count(*) FILTER (WHERE deleted = 0 AND deleted_by IS NULL) AS live_rows,
       max(deleted_at) FILTER (WHERE deleted = 1) AS last_deleted_at
FROM {t} GROUP BY deleted_by"""
    for t in ("assets", "asset_units", "commercial_info", "tag_history", "expense_shares")
)

# Text feed: trim, then accept only the exact formats; the first bad field names the error.
_PARSED_FEED = """
    SELECT feed_row_id, received_at,
      CASE WHEN regexp_matches(cr, '^[0-9]+$') THEN TRY_CAST(cr AS BIGINT) END AS contract_id,
      CASE WHEN regexp_matches(sd, '^[0-9]{2}/[0-9]{2}/[0-9]{2}$')
           THEN TRY_CAST(try_strptime(substr(sd, 1, 6) ||
                CAST(CASE WHEN CAST(substr(sd, 7, 2) AS INTEGER) < 50 THEN 2000 ELSE 1900 END
                     + CAST(substr(sd, 7, 2) AS INTEGER) AS VARCHAR), '%d/%m/%Y') AS DATE) END AS start_date,
      CASE WHEN regexp_matches(ni, '^[0-9]+$') THEN TRY_CAST(ni AS INTEGER) END AS installments,
      CASE WHEN regexp_matches(pp, '^[0-9]+$') THEN TRY_CAST(pp AS INTEGER) END AS payments_per_year,
      CASE WHEN regexp_matches(pr, '^[0-9]+(,[0-9]{1,2})?$') THEN TRY_CAST(replace(pr, ',', '.') AS DECIMAL(16,2)) END AS principal,
      CASE WHEN regexp_matches(ra, '^[0-9]+(,[0-9]{1,4})?$') THEN TRY_CAST(replace(ra, ',', '.') AS DECIMAL(9,4)) END AS annual_rate_pct,
      CASE WHEN regexp_matches(fi, '^[0-9]+$') THEN TRY_CAST(fi AS INTEGER) END AS first_installment,
      CASE WHEN lower(me) IN ('french', 'german') THEN lower(me) END AS method
    FROM (
      SELECT feed_row_id, received_at,
        nullif(regexp_replace(contract_ref, '^\\s+|\\s+$', '', 'g'), '') AS cr,
        nullif(regexp_replace(start_date, '^\\s+|\\s+$', '', 'g'), '') AS sd,
        nullif(regexp_replace(installments, '^\\s+|\\s+$', '', 'g'), '') AS ni,
        nullif(regexp_replace(payments_per_year, '^\\s+|\\s+$', '', 'g'), '') AS pp,
        nullif(regexp_replace(principal, '^\\s+|\\s+$', '', 'g'), '') AS pr,
        nullif(regexp_replace(annual_rate, '^\\s+|\\s+$', '', 'g'), '') AS ra,
        nullif(regexp_replace(first_installment, '^\\s+|\\s+$', '', 'g'), '') AS fi,
        nullif(regexp_replace(method, '^\\s+|\\s+$', '', 'g'), '') AS me
      FROM (SELECT DISTINCT ON (feed_row_id) * FROM contract_feed))
"""

_WITH_ERROR = f"""
    SELECT *,
      CASE WHEN contract_id IS NULL THEN 'contract_ref'
           WHEN start_date IS NULL THEN 'start_date'
           WHEN installments IS NULL THEN 'installments'
           WHEN payments_per_year IS NULL THEN 'payments_per_year'
           WHEN principal IS NULL THEN 'principal'
           WHEN annual_rate_pct IS NULL THEN 'annual_rate'
           WHEN first_installment IS NULL THEN 'first_installment'
           WHEN method IS NULL THEN 'method' END AS error
    FROM ({_PARSED_FEED})
"""

PARSE_CONTRACT_TEXT = f"""
SELECT feed_row_id, contract_id, start_date, installments, payments_per_year, principal,
       annual_rate_pct, first_installment, method, error FROM ({_WITH_ERROR})
"""

CONTRACT_INTAKE = f"""
SELECT contract_id, start_date, installments, payments_per_year, principal, annual_rate_pct,
       first_installment, method, feed_row_id
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY received_at DESC, feed_row_id DESC) AS rn
      FROM ({_WITH_ERROR}) WHERE error IS NULL)
WHERE rn = 1
"""

FEED_REDELIVERIES = f"""
SELECT contract_id, count(*) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received,
       count(DISTINCT (start_date, installments, payments_per_year, principal, annual_rate_pct,
                       first_installment, method)) > 1 AS differs
FROM ({_WITH_ERROR}) WHERE error IS NULL
GROUP BY contract_id HAVING count(*) >= 2
"""

QUERIES: dict[str, str] = {
    "portfolio_schedule": PORTFOLIO_SCHEDULE,
    "french_schedule": FRENCH_SCHEDULE,
    "german_schedule": GERMAN_SCHEDULE,
    "contract_totals": CONTRACT_TOTALS,
    "revision_seed_contracts": REVISION_SEED_CONTRACTS,
    "resume_schedule": RESUME_SCHEDULE,
    "rate_revision_job": RATE_REVISION_JOB,
    "revision_impact": REVISION_IMPACT,
    "schedule_principal_drift": SCHEDULE_PRINCIPAL_DRIFT,
    "monthly_cash_flow": MONTHLY_CASH_FLOW,
    "outstanding_balance_at_date": OUTSTANDING_BALANCE_AT_DATE,
    "interest_by_year": INTEREST_BY_YEAR,
    "holiday_shift_report": HOLIDAY_SHIFT_REPORT,
    "expand_installments": EXPAND_INSTALLMENTS,
    "due_dates": DUE_DATES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "holiday_overlaps": HOLIDAY_OVERLAPS,
    "contract_checks": CONTRACT_CHECKS,
    "maturity_profile": MATURITY_PROFILE,
    "merge_update": MERGE_UPDATE,
    "share_residuals": SHARE_RESIDUALS,
    "adjustment_targets": ADJUSTMENT_TARGETS,
    "rebalance_shares": REBALANCE_SHARES,
    "unbalanced_groups_report": UNBALANCED_GROUPS_REPORT,
    "soft_delete": SOFT_DELETE,
    "restore": RESTORE,
    "deletion_audit_summary": DELETION_AUDIT_SUMMARY,
    "parse_contract_text": PARSE_CONTRACT_TEXT,
    "contract_intake": CONTRACT_INTAKE,
    "feed_redeliveries": FEED_REDELIVERIES,
}

# Columns that identify a row of each query's result.
KEYS: dict[str, list[str]] = {
    "portfolio_schedule": ["contract_id", "installment_no"],
    "french_schedule": ["contract_id", "installment_no"],
    "german_schedule": ["contract_id", "installment_no"],
    "contract_totals": ["contract_id"],
    "revision_seed_contracts": ["contract_id"],
    "resume_schedule": ["contract_id", "installment_no"],
    "rate_revision_job": ["contract_id", "installment_no"],
    "revision_impact": ["contract_id"],
    "schedule_principal_drift": ["contract_id"],
    "monthly_cash_flow": ["month"],
    "outstanding_balance_at_date": ["contract_id"],
    "interest_by_year": ["contract_id", "year"],
    "holiday_shift_report": ["year", "rule"],
    "expand_installments": ["contract_id", "installment_no"],
    "due_dates": ["contract_id", "installment_no"],
    "holiday_calendar": ["holiday_date"],
    "holiday_overlaps": ["holiday_id_a", "holiday_id_b"],
    "contract_checks": ["contract_id"],
    "maturity_profile": ["maturity_year", "method"],
    "merge_update": ["contract_id"],
    "share_residuals": ["group_id"],
    "adjustment_targets": ["group_id"],
    "rebalance_shares": ["share_id"],
    "unbalanced_groups_report": ["group_id"],
    "soft_delete": ["asset_id"],
    "restore": ["asset_id"],
    "deletion_audit_summary": ["table_name", "deleted_by"],
    "parse_contract_text": ["feed_row_id"],
    "contract_intake": ["contract_id"],
    "feed_redeliveries": ["contract_id"],
}


def _feed_schedule(method: str) -> str:
    contracts = f"intake_contracts AS ({CONTRACT_INTAKE}),"
    return _schedule_ctes("intake_contracts", contracts) + (
        f"SELECT {_SCHEDULE_COLUMNS} FROM portfolio WHERE method = '{method}'"
    )


FRENCH_AMORTIZATION_JOB = _feed_schedule("french")
GERMAN_AMORTIZATION_JOB = _feed_schedule("german")

QUERIES.update(
    {
        "annuity_terms": ANNUITY_TERMS,
        "roll_due_dates": ROLL_DUE_DATES,
        "schedule_export": SCHEDULE_EXPORT,
        "write_tables": WRITE_TABLES,
        "live_rows_with_deleted_parent": LIVE_ROWS_WITH_DELETED_PARENT,
        "french_amortization_job": FRENCH_AMORTIZATION_JOB,
        "german_amortization_job": GERMAN_AMORTIZATION_JOB,
    }
)
KEYS.update(
    {
        "annuity_terms": ["contract_id", "installment_no"],
        "roll_due_dates": ["contract_id", "installment_no"],
        "schedule_export": ["method"],
        "write_tables": ["table_name"],
        "live_rows_with_deleted_parent": ["constraint_name", "row_id", "parent_id"],
        "french_amortization_job": ["contract_id", "installment_no"],
        "german_amortization_job": ["contract_id", "installment_no"],
    }
)
