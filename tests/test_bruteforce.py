"""Queries without a SQL statement, checked against plain-Python versions."""

from __future__ import annotations

import os
from collections import deque
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

from ledgerlane.plans import cascade as cascade_jobs
from ledgerlane.plans import loans as loan_jobs


def _table(small_dir, name):
    return pd.read_parquet(os.path.join(small_dir, f"{name}.parquet"))


def _round_cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_roll_forward_matches_decimal_recurrence(spark, small_dir):
    got = loan_jobs.roll_forward(spark, small_dir).toPandas()
    payments = loan_jobs.french_schedule(spark, small_dir).select("contract_id", "payment").distinct().toPandas()
    pay = {r.contract_id: r.payment for r in payments.itertuples()}
    contracts = _table(small_dir, "loan_contracts").set_index("contract_id")
    got = got.sort_values(["contract_id", "installment_no"])
    checked = 0
    for cid, rows in got.groupby("contract_id"):
        c = contracts.loc[cid]
        rate = Decimal(str(c.annual_rate_pct)) / (100 * int(c.payments_per_year))
        balance = Decimal(str(c.principal))
        for r in rows.itertuples():
            interest = _round_cents(balance * rate)
            assert r.opening_balance == balance, (cid, r.installment_no)
            assert r.interest == interest
            assert r.payment == pay[cid]
            balance = balance - (pay[cid] - interest)
            assert r.closing_balance == balance
        checked += 1
    assert checked > 100


def test_unit_ancestry_matches_parent_walk(spark, small_dir):
    units = _table(small_dir, "asset_units")
    parent = dict(zip(units.unit_id, units.parent_unit_id))
    expected = {}
    for u in units.unit_id:
        seen, cur, depth = set(), u, 0
        while True:
            p = parent.get(cur)
            if p is None or pd.isna(p) or int(p) not in parent:
                expected[u] = (cur, depth, False)
                break
            if cur in seen:
                expected[u] = (None, None, True)
                break
            seen.add(cur)
            cur, depth = int(p), depth + 1
    got = cascade_jobs.unit_ancestry(spark, small_dir).toPandas()
    assert len(got) == len(units)
    for r in got.itertuples():
        root = None if pd.isna(r.root_unit_id) else int(r.root_unit_id)
        depth = None if pd.isna(r.depth) else int(r.depth)
        assert (root, depth, bool(r.in_cycle)) == expected[r.unit_id], r.unit_id


def _edges():
    return [
        ("asset_units", ("asset_id",), "assets", ("asset_id",)),
        ("asset_units", ("parent_unit_id",), "asset_units", ("unit_id",)),
        ("commercial_info", ("asset_id",), "assets", ("asset_id",)),
        ("commercial_info", ("asset_id", "unit_id"), "asset_units", ("asset_id", "unit_id")),
        ("asset_tags", ("asset_id",), "assets", ("asset_id",)),
        ("tag_history", ("tag_id",), "asset_tags", ("tag_id",)),
    ]


def _index(small_dir):
    tables = {t: _table(small_dir, t) for t in ("assets", "asset_units", "commercial_info", "asset_tags", "tag_history")}
    children = {}
    for child, ccols, parent, pcols in _edges():
        df = tables[child].dropna(subset=list(ccols))
        by_key = {}
        for row in df.itertuples(index=False):
            key = tuple(int(getattr(row, c)) for c in ccols)
            by_key.setdefault(key, []).append(row)
        children.setdefault(parent, []).append((child, pcols, by_key))
    return tables, children


def _seed_ids(assets):
    return set(assets[(assets.asset_kind == "nave") | (assets.asset_id == cascade_jobs.NAMED_ASSET)].asset_id)


def test_dependent_rows_match_breadth_first_search(spark, small_dir):
    tables, children = _index(small_dir)
    depth = {("assets", int(a)): 0 for a in _seed_ids(tables["assets"])}
    rows = {("assets", int(r.asset_id)): r for r in tables["assets"].itertuples(index=False) if ("assets", int(r.asset_id)) in depth}
    queue = deque(depth)
    while queue:
        t, rid = queue.popleft()
        row = rows[(t, rid)]
        for child, pcols, by_key in children.get(t, []):
            if any(pd.isna(getattr(row, c)) for c in pcols):
                continue
            key = tuple(int(getattr(row, c)) for c in pcols)
            for crow in by_key.get(key, []):
                node = (child, int(crow[0]))
                if node not in depth:
                    depth[node] = depth[(t, rid)] + 1
                    rows[node] = crow
                    queue.append(node)
    got = {(r.table_name, r.row_id): r.depth for r in cascade_jobs.dependent_rows(spark, small_dir).collect()}
    assert got == depth


def test_soft_delete_cascade_matches_fixed_point(spark, small_dir):
    tables, children = _index(small_dir)
    audited = {"assets", "asset_units", "commercial_info", "tag_history"}
    actor = cascade_jobs.DELETE_ACTOR
    assets = tables["assets"]
    live_seeds = {int(a) for a in _seed_ids(assets) if int(assets.set_index("asset_id").loc[a, "deleted"]) == 0}
    stamped = {("assets", a) for a in live_seeds}
    rows = {}
    for t in audited:
        for r in tables[t].itertuples(index=False):
            rows[(t, int(r[0]))] = r
    marked = {k for k, r in rows.items() if r.deleted == 1 and r.deleted_by == actor} | stamped
    queue = deque(marked)
    while queue:
        t, rid = queue.popleft()
        row = rows[(t, rid)]
        for child, pcols, by_key in children.get(t, []):
            if child not in audited or any(pd.isna(getattr(row, c)) for c in pcols):
                continue
            key = tuple(int(getattr(row, c)) for c in pcols)
            for crow in by_key.get(key, []):
                node = (child, int(crow[0]))
                if node not in marked:
                    marked.add(node)
                    stamped.add(node)
                    queue.append(node)
    got = {(r.table_name, r.row_id) for r in cascade_jobs.cascade_soft_delete(spark, small_dir).collect()}
    assert got == stamped
