from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlane.operators import integrity, intake, shares
from ledgerlane.operators.constraints import Constraint, Edge
from ledgerlane.plans import integrity as plans

D = Decimal
SHARES = "share_id bigint, group_id bigint, member_id bigint, share decimal(9,2), version bigint"


def test_rebalance_cases(spark):
    cases = {
        1: ["33.33", "33.33", "33.33"],
        2: ["50.00", "30.01", "20.01"],
        3: ["60.00", "40.00"],
        4: ["70.00", None],
        5: [None, None],
        6: ["100.00", "5.00", "1.00"],
        7: ["10.00", "20.00"],
    }
    rows, sid = [], 0
    for g, values in cases.items():
        for m, v in enumerate(values, start=1):
            sid += 1
            rows.append((sid, g, m, D(v) if v is not None else None, 1))
    df = spark.createDataFrame(rows, SHARES)
    headers = spark.createDataFrame([(g, 1000 + g) for g in range(1, 7)] + [(7, None)], "group_id bigint, expense_no bigint")
    out = shares.rebalance_shares(df, headers)
    got = {}
    for r in out.collect():
        got.setdefault(r.group_id, []).append((r.member_id, r.share, r.version))
    got = {g: [x[1:] for x in sorted(v)] for g, v in got.items()}
    assert got[1] == [(D("33.34"), 2), (D("33.33"), 1), (D("33.33"), 1)]
    assert got[2] == [(D("50.00"), 1), (D("30.01"), 1), (D("19.99"), 2)]
    assert got[3] == [(D("60.00"), 1), (D("40.00"), 1)]
    assert got[4] == [(D("70.00"), 1), (D("30.00"), 2)]
    assert got[5] == [(None, 1), (None, 1)]
    assert got[6] == [(D("100.00"), 1), (D("5.00"), 1), (D("-5.00"), 2)]
    assert got[7] == [(D("10.00"), 1), (D("20.00"), 1)]
    again = shares.rebalance_shares(out, headers)
    assert sorted(again.collect()) == sorted(out.collect())
    changes = shares.rebalance_changes(out, headers)
    assert changes.count() == 0


def test_residuals_count_nulls(spark):
    df = spark.createDataFrame([(1, 1, 1, D("40"), 1), (2, 1, 2, None, 1), (3, 2, 1, None, 1)], SHARES)
    got = {r.group_id: (r.residual, r.members, r.null_shares) for r in shares.share_residuals(df).collect()}
    assert got == {1: (D("60.00"), 2, 1), 2: (None, 1, 1)}


def test_parse_contract_text_odd_rows(spark):
    # Feed rows made up for the test, in the delivered text style.
    rows = [
        (1, dt.datetime(2020, 1, 1), " 805 ", "31/05/19", "360", "12", "40000,00", "1,99", "1", "French"),
        (2, dt.datetime(2020, 1, 1), "806", "31/02/19", "360", "12", "40000,00", "1,99", "1", "french"),
        (3, dt.datetime(2020, 1, 1), "807", "15/01/75", "36O", "12", "40.123,45", "1,99", "1", "german"),
        (4, dt.datetime(2020, 1, 1), "808", "15/01/16", "120", "12", "10000", "n/d", "1", "german"),
        (5, dt.datetime(2020, 1, 1), "809", "2020-06-17", "120", "12", "10000", "0", "1", "german"),
        (6, dt.datetime(2020, 1, 1), None, "15/01/16", "120", "12", "10000", "0", "1", "german"),
        (7, dt.datetime(2020, 1, 2), "805", "31/05/19", "360", "12", "40000,00", "0,52", "13", "french"),
    ]
    raw = spark.createDataFrame(rows, intake.FEED_SCHEMA)
    parsed = {r.feed_row_id: r for r in intake.parse_contract_text(raw).collect()}
    assert parsed[1].error is None and parsed[1].start_date == dt.date(2019, 5, 31) and parsed[1].method == "french"
    assert parsed[1].principal == D("40000.00") and parsed[1].annual_rate_pct == D("1.9900")
    assert parsed[2].error == "start_date"
    assert parsed[3].error == "installments" and parsed[3].start_date == dt.date(1975, 1, 15) and parsed[3].principal is None
    assert parsed[4].error == "annual_rate"
    assert parsed[5].error == "start_date"
    assert parsed[6].error == "contract_ref"
    winners = {r.contract_id: r for r in intake.latest_good_contracts(intake.parse_contract_text(raw)).collect()}
    assert winners[805].feed_row_id == 7 and winners[805].first_installment == 13
    redeliv = {r.contract_id: r for r in intake.feed_redeliveries(intake.parse_contract_text(raw)).collect()}
    assert redeliv[805].deliveries == 2 and redeliv[805].differs


def test_constraint_violations(spark):
    t = spark.createDataFrame(
        [(1, "a", 5), (1, "b", 5), (None, "c", -1), (4, None, None), (5, None, 3)],
        "id bigint, code string, qty int",
    )
    child = spark.createDataFrame([(10, 1), (11, 9), (12, None)], "cid bigint, t_id bigint")
    cons = [
        Constraint("pk_t", "t", "P", ("id",)),
        Constraint("uk_code", "t", "U", ("code",)),
        Constraint("ck_qty", "t", "C", ("qty",), rule="qty > 0"),
        Constraint("fk_child", "child", "R", ("t_id",), "pk_t"),
    ]
    tables = {"t": t, "child": child}
    keys = {(r.constraint_name, tuple(r.key_values)): (r.kind, r.row_count) for r in integrity.key_violations(tables, cons).collect()}
    assert keys == {("pk_t", ("1",)): ("duplicate", 2), ("pk_t", (None,)): ("null", 1)}
    checks = sorted(r.row_id for r in integrity.check_violations(tables, cons).collect())
    assert checks == [None]
    fks = [r.row_id for r in integrity.fk_violations(tables, cons).collect()]
    assert fks == [11]
    report = {r.constraint_name: (r.violations, r.status) for r in integrity.validate_tables(tables, cons).collect()}
    assert report == {
        "pk_t": (3, "violated"),
        "uk_code": (0, "valid"),
        "ck_qty": (1, "violated"),
        "fk_child": (1, "blocked"),
    }
    quarantined = {(r.table_name, r.row_id): r.constraints for r in integrity.quarantine_rows(tables, cons).collect()}
    assert quarantined[("t", 1)] == ["pk_t"]
    assert quarantined[("child", 11)] == ["fk_child"]


def test_load_suspends_only_its_keys(spark):
    cons = [
        Constraint("pk_a", "a", "P", ("id",)),
        Constraint("pk_b", "b", "P", ("id",)),
        Constraint("fk_ba", "b", "R", ("a_id",), "pk_a"),
        Constraint("fk_ca", "c", "R", ("a_id",), "pk_a"),
        Constraint("ck_b", "b", "C", ("id",), rule="id > 0"),
    ]
    assert integrity.suspended_by_load(cons, {"a"}) == ["pk_a", "fk_ba", "fk_ca"]
    assert integrity.suspended_by_load(cons, {"b"}) == ["pk_b", "fk_ba"]
    a = spark.createDataFrame([(1,), (2,)], "id bigint")
    b = spark.createDataFrame([(1, 1)], "id bigint, a_id bigint")
    c = spark.createDataFrame([(1, 3)], "id bigint, a_id bigint")
    extra = spark.createDataFrame([(2,)], "id bigint")
    loaded, report = integrity.validate_load({"a": a, "b": b, "c": c}, cons, {"a": extra}, mode="append")
    got = {r.constraint_name: (r.violations, r.status) for r in report.collect()}
    assert got == {"pk_a": (2, "violated"), "fk_ba": (0, "blocked"), "fk_ca": (1, "blocked")}
    assert loaded["a"].count() == 3


def test_merge_update_rejects_repeated_source_keys(spark):
    import pytest
    from pyspark.sql import functions as F

    from ledgerlane.operators.tables import merge_update

    target = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id bigint, v int")
    source = spark.createDataFrame([(1, 11), (3, 33), (4, 44)], "id bigint, v int")
    out = merge_update(target, source, ["id"], {"v": F.col("source.v")}, where=F.col("target.v").isNotNull())
    assert sorted(tuple(r) for r in out.collect()) == [(1, 11), (2, 20), (3, None)]
    twice = source.unionByName(spark.createDataFrame([(1, 12)], "id bigint, v int"))
    with pytest.raises(ValueError):
        merge_update(target, twice, ["id"], {"v": F.col("source.v")})


def test_large_groups_are_summed_before_they_are_shuffled(spark, small_dir):
    from ledgerlane.operators import shares as share_ops
    from ledgerlane.sources.tables import read_table

    rows, headers = (read_table(spark, small_dir, t) for t in ("expense_shares", "expense_headers"))
    plan = share_ops.adjustment_targets(rows, headers)._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Join") < plan.index("partial_min")  # the join stands above the aggregate


def test_orphan_keys_are_counted_without_a_join(spark):
    parents = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (None, None), (3, "y")], "a bigint, b string")
    children = spark.createDataFrame([(1, "x"), (2, None), (2, "x"), (2, "x"), (None, "x"), (4, "y"), (3, "y")], "pa int, pb string")
    found = integrity.orphan_keys({"p": parents, "c": children}, [Edge("fk", "c", ("pa", "pb"), "p", ("a", "b"))])
    assert sorted((r.constraint_name, r.key, r.row_count) for r in found.collect()) == [("fk", ["2", "x"], 2), ("fk", ["4", "y"], 1)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_tables_stay_in_place_when_few_rows_are_set_aside(spark):
    aside = spark.range(10_000_000).filter("id = 5").selectExpr("'t' as table_name", "id as row_id", "array('pk') as constraints").checkpoint()
    parts = plans._split({"t": spark.range(20).selectExpr("id", "id % 7 as v")}, aside)
    assert "SortMergeJoin" not in parts["clean/t"]._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in parts["clean/t"].collect()) == [i for i in range(20) if i != 5]
    assert [tuple(r) for r in parts["quarantine/t"].collect()] == [(5, 5, ["pk"])]


def test_keys_of_a_large_table_are_dealt_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(integrity, "KEY_ROWS", 5)
    df = spark.range(100).selectExpr("id", "if(id < 10, null, id div 2 * 2) as code").filter("code is null or id < 14 or id % 2 = 0")
    unique = Constraint("uk", "t", "U", ("code",))
    groups = integrity.violating_key_groups(df, unique)
    assert "REPARTITION_BY_NUM" in groups._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.code, r.row_count, r.kind) for r in groups.collect()) == [(10, 2, "duplicate"), (12, 2, "duplicate")]
