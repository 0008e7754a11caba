from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlane.operators import cascade as ops
from ledgerlane.operators.constraints import Constraint, enabled_edges

NOW = dt.datetime(2027, 1, 1)
AUDIT = "deleted int, deleted_by string, deleted_at timestamp_ntz"


def _live(*ids):
    return [(i, 0, None, None) for i in ids]


@pytest.fixture()
def registry(spark):
    asset = spark.createDataFrame([(1, 0, None, None), (2, 0, None, None)], f"id bigint, {AUDIT}")
    unit = spark.createDataFrame(
        [(10, 1, None, 0, None, None), (11, 2, 10, 0, None, None), (12, 2, 11, 0, None, None), (13, 2, None, 0, None, None)],
        f"id bigint, asset_id bigint, parent_id bigint, {AUDIT}",
    )
    note = spark.createDataFrame(
        [(100, 10, 1, "other", dt.datetime(2020, 1, 1)), (101, 13, 0, None, None)],
        f"id bigint, unit_id bigint, {AUDIT}",
    )
    tag = spark.createDataFrame([(200, 1), (201, 2)], "id bigint, asset_id bigint")
    tag_log = spark.createDataFrame(
        [(300, 200, 0, None, None), (301, 201, 0, None, None), (302, None, 0, None, None)],
        f"id bigint, tag_id bigint, {AUDIT}",
    )
    tables = {"asset": asset, "unit": unit, "note": note, "tag": tag, "tag_log": tag_log}
    cons = [
        Constraint("pk_asset", "asset", "P", ("id",)),
        Constraint("pk_unit", "unit", "P", ("id",)),
        Constraint("pk_tag", "tag", "P", ("id",)),
        Constraint("fk_unit_asset", "unit", "R", ("asset_id",), "pk_asset"),
        Constraint("fk_unit_parent", "unit", "R", ("parent_id",), "pk_unit"),
        Constraint("fk_note_unit", "note", "R", ("unit_id",), "pk_unit"),
        Constraint("fk_tag_asset", "tag", "R", ("asset_id",), "pk_asset"),
        Constraint("fk_log_tag", "tag_log", "R", ("tag_id",), "pk_tag"),
        Constraint("fk_disabled", "note", "R", ("unit_id",), "pk_unit", enabled=False),
    ]
    return tables, enabled_edges(cons, set(tables))


def _seed():
    return F.col("id") == 1


def test_dependent_rows_depths(registry):
    tables, edges = registry
    got = {(r.table_name, r.row_id): r.depth for r in ops.dependent_rows(tables, edges, "asset", _seed()).collect()}
    assert got == {
        ("asset", 1): 0,
        ("unit", 10): 1,
        ("tag", 200): 1,
        ("unit", 11): 2,
        ("note", 100): 2,
        ("tag_log", 300): 2,
        ("unit", 12): 3,
    }


def test_soft_delete_cascade(registry):
    tables, edges = registry
    result = ops.cascade_soft_delete(tables, edges, "asset", _seed(), "run", NOW)
    stamped = {(r.table_name, r.row_id): r.was_deleted for r in result.changes("was_deleted").collect()}
    assert stamped == {("asset", 1): 0, ("unit", 10): 0, ("unit", 11): 0, ("unit", 12): 0, ("note", 100): 1}
    note = {r.id: r for r in result.tables["note"].collect()}
    assert note[100].deleted_by == "run" and note[101].deleted == 0
    assert result.tables["tag"].count() == 2


def test_soft_delete_without_live_seed_changes_nothing(registry, spark):
    tables, edges = registry
    result = ops.cascade_soft_delete(tables, edges, "asset", F.col("id") == 99, "run", NOW)
    assert result.changed == {}


def test_hard_delete_removes_reached_rows(registry):
    tables, edges = registry
    result = ops.cascade_hard_delete(tables, edges, "asset", _seed(), "run", NOW)
    removed = {(r.table_name, r.row_id) for r in result.actions().filter("action = 'removed'").collect()}
    assert removed == {
        ("asset", 1),
        ("unit", 10),
        ("unit", 11),
        ("unit", 12),
        ("note", 100),
        ("tag", 200),
        ("tag_log", 300),
    }
    assert sorted(r.id for r in result.tables["tag_log"].collect()) == [301, 302]
    # No enabled foreign key gains a violation.
    for e in edges:
        child, parent = result.tables[e.child], result.tables[e.parent]
        orphans = ops._matches(
            child.dropna(subset=list(e.child_columns)), e.child_columns, ops._keys(parent, e.parent_columns, "__p"), "__p", "left_anti"
        )
        assert orphans.count() == 0, e.name


def test_restore_after_soft_delete(registry):
    tables, edges = registry
    soft = ops.cascade_soft_delete(tables, edges, "asset", _seed(), "run", NOW)
    back = ops.cascade_restore(soft.tables, edges, "asset", F.col("id") == 1, "run", NOW)
    revived = {(r.table_name, r.row_id): r.deleted_at for r in back.changes("deleted_at").collect()}
    assert set(revived) == {("asset", 1), ("unit", 10), ("unit", 11), ("unit", 12), ("note", 100)}
    assert revived[("asset", 1)] == NOW and revived[("unit", 10)] is None
    flags = {r.id: r.deleted for r in back.tables["unit"].collect()}
    assert set(flags.values()) == {0}


def test_purge_keeps_blocked_rows_and_nulls_keys(spark, registry):
    tables, edges = registry
    marked = dict(tables)
    marked["asset"] = tables["asset"].withColumn("deleted", F.when(F.col("id") == 1, 1).otherwise(0)).withColumn(
        "deleted_by", F.when(F.col("id") == 1, "run")
    )
    marked["unit"] = tables["unit"].withColumn("deleted", F.when(F.col("id") == 10, 1).otherwise(0)).withColumn(
        "deleted_by", F.when(F.col("id") == 10, "run")
    )
    marked["tag"] = tables["tag"].filter("id <> 200")
    result = ops.purge(marked, edges, "asset", "run")
    assert [r.id for r in result.removed["asset"].collect()] == [1]
    unit10 = result.tables["unit"].filter("id = 10").first()
    assert unit10 is not None and unit10.asset_id is None
    released = {(r.table_name, r.row_id): r.nulled for r in result.released.collect()}
    assert released == {("unit", 10): ["asset_id"]}


def test_composite_keys_match_column_wise(spark):
    parent = spark.createDataFrame([(1, 1, 11, 0, None, None), (2, 11, 1, 0, None, None)], f"id bigint, a bigint, b bigint, {AUDIT}")
    child = spark.createDataFrame([(7, 1, 11, 0, None, None), (8, 11, 1, 0, None, None)], f"id bigint, a bigint, b bigint, {AUDIT}")
    cons = [Constraint("uk", "p", "U", ("a", "b")), Constraint("fk", "c", "R", ("a", "b"), "uk")]
    tables = {"p": parent, "c": child}
    edges = enabled_edges(cons, set(tables))
    got = {(r.table_name, r.row_id) for r in ops.dependent_rows(tables, edges, "p", F.col("id") == 1).collect()}
    assert got == {("p", 1), ("c", 7)}


def test_two_table_cycle_reaches_fixed_point(spark):
    a = spark.createDataFrame([(1, 5, 0, None, None), (2, 6, 0, None, None)], f"id bigint, b_id bigint, {AUDIT}")
    b = spark.createDataFrame([(5, 2, 0, None, None), (6, 1, 0, None, None)], f"id bigint, a_id bigint, {AUDIT}")
    cons = [
        Constraint("pk_a", "a", "P", ("id",)),
        Constraint("pk_b", "b", "P", ("id",)),
        Constraint("fk_ab", "a", "R", ("b_id",), "pk_b"),
        Constraint("fk_ba", "b", "R", ("a_id",), "pk_a"),
    ]
    tables = {"a": a, "b": b}
    edges = enabled_edges(cons, set(tables))
    result = ops.cascade_soft_delete(tables, edges, "a", F.col("id") == 1, "run", NOW)
    stamped = {(r.table_name, r.row_id) for r in result.changes().collect()}
    assert stamped == {("a", 1), ("a", 2), ("b", 5), ("b", 6)}
    purged = ops.purge(result.tables, edges, "a", "run")
    assert purged.tables["a"].count() == 0 and purged.tables["b"].count() == 0


def test_change_report_counts(registry):
    tables, edges = registry
    result = ops.cascade_hard_delete(tables, edges, "asset", _seed(), "run", NOW)
    report = {r.table_name: r for r in ops.change_report(tables, result.tables, edges).collect()}
    assert report["unit"].removed == 3 and report["unit"].rows_before == 4
    assert report["tag"].removed == 1 and report["tag_log"].removed == 1
    assert report["note"].removed == 1 and report["asset"].marked == 0


def test_resume_finishes_a_stopped_run(registry):
    tables, edges = registry
    full = ops.cascade_hard_delete(tables, edges, "asset", _seed(), "run", NOW)
    stopped = dict(tables)
    stopped["asset"] = ops.soft_delete(tables["asset"], _seed(), "run", NOW)
    resumed = ops.resume_hard_delete(stopped, edges, "asset", "run", NOW)
    for t in tables:
        assert sorted(r.id for r in resumed.tables[t].collect()) == sorted(r.id for r in full.tables[t].collect())


def test_deep_chains_resolve_without_a_round_limit(spark):
    from ledgerlane.operators.hierarchy import ancestry

    chain = spark.createDataFrame([(i, i - 1 if i else None) for i in range(90)], "unit long, above long")
    depths = {r.unit: (r.root, r.depth) for r in ancestry(chain, "unit", "above").collect()}
    assert depths == {i: (0, i) for i in range(90)}


@pytest.mark.parametrize("notes_audited", [False, True])
def test_hard_delete_leaves_no_dangling_key_on_deep_graphs(spark, notes_audited):
    """Tags are unaudited; the notes below them and the details below those are both of one kind."""
    extra = (0, None, None) if notes_audited else ()
    columns = f", {AUDIT}" if notes_audited else ""
    tables = {
        "asset": spark.createDataFrame(_live(1, 2), f"id bigint, {AUDIT}"),
        "tag": spark.createDataFrame([(10, 1), (11, 2)], "id bigint, asset_id bigint"),
        "note": spark.createDataFrame([(20, 10, *extra), (21, 11, *extra)], f"id bigint, tag_id bigint{columns}"),
        "detail": spark.createDataFrame([(30, 20, *extra), (31, 21, *extra), (32, None, *extra)], f"id bigint, note_id bigint{columns}"),
    }
    keys = [Constraint(f"pk_{t}", t, "P", ("id",)) for t in tables]
    links = [Constraint(f"fk_{c}", c, "R", (f"{p}_id",), f"pk_{p}") for p, c in [("asset", "tag"), ("tag", "note"), ("note", "detail")]]
    edges = enabled_edges(keys + links, set(tables))
    result = ops.cascade_hard_delete(tables, edges, "asset", _seed(), "run", NOW)
    left = {t: sorted(r.id for r in rows.collect()) for t, rows in result.tables.items()}
    assert left == {"asset": [2], "tag": [11], "note": [21], "detail": [31, 32]}
    removed = {(r.table_name, r.row_id) for r in result.actions().collect()}
    assert removed == {("asset", 1), ("tag", 10), ("note", 20), ("detail", 30)}


def test_purge_refuses_to_null_a_required_key(spark, registry):
    tables, edges = registry
    marked = {t: df.withColumns({"deleted": F.lit(1), "deleted_by": F.lit("run")}) if t in ("asset", "unit") else df for t, df in tables.items()}
    marked["tag"] = tables["tag"].limit(0)
    assert ops.purge(marked, edges, "asset", "run").tables["unit"].filter("id = 13").first().asset_id is None
    with pytest.raises(Exception, match="unit.asset_id refers to a removed row"):
        ops.purge(marked, edges, "asset", "run", required={"unit": {"asset_id"}}).tables["unit"].collect()


def test_a_predicate_is_stamped_without_a_join(registry):
    asset = registry[0]["asset"]
    deleted = ops.soft_delete(asset, _seed(), "run", NOW)
    back = ops.restore(deleted, _seed(), "run", NOW)
    assert "Join" not in back._jdf.queryExecution().executedPlan().toString()
    assert [(r.id, r.deleted, r.deleted_by) for r in deleted.orderBy("id").collect()] == [(1, 1, "run"), (2, 0, None)]
    assert {r.deleted for r in back.collect()} == {0}


def test_restore_takes_every_row_that_shares_a_value(spark):
    lots = spark.createDataFrame([(1, "x", 1, "a", None), (2, "x", 1, "b", None), (3, "y", 1, "a", None), (4, None, 1, "a", None)], f"id bigint, lot string, {AUDIT}")
    unit = spark.createDataFrame([(10, 2, 1, "b", None), (11, 3, 1, "a", None)], f"id bigint, lot_id bigint, {AUDIT}")
    edges = enabled_edges([Constraint("pk", "lots", "P", ("id",)), Constraint("fk", "unit", "R", ("lot_id",), "pk")], {"lots", "unit"})
    assert sorted(r.id for r in ops.restore(lots, _seed(), "run", NOW, match_on="lot").filter("deleted = 0").collect()) == [1, 2]
    result = ops.cascade_restore({"lots": lots, "unit": unit}, edges, "lots", _seed(), "run", NOW, match_on="lot")
    assert {(r.table_name, r.row_id) for r in result.changes().collect()} == {("lots", 1), ("lots", 2), ("unit", 10)}


def test_change_report_over_stored_tables(spark, out_dir):
    """Rows blocked by several foreign keys at once are found whichever way Spark joins each of them."""
    audit = "0 as deleted, cast(null as string) as deleted_by, cast(null as timestamp_ntz) as deleted_at"
    rows = {
        "asset": f"id, {audit}",
        "unit": f"id, id % 300 as asset_id, if(id % 3 = 0, null, id - 1) as parent_id, {audit}",
        "note": f"id, id as unit_id, if(id % 7 = 0, id % 300, null) as asset_id, {audit}",
        "tag": "id, id % 300 as asset_id",
    }
    for name, columns in rows.items():
        spark.sql(f"select {columns} from range({300 if name == 'asset' else 600})").write.parquet(f"{out_dir}/{name}")
    tables = {name: spark.read.parquet(f"{out_dir}/{name}") for name in rows}
    cons = [Constraint(f"pk_{t}", t, "P", ("id",)) for t in ("asset", "unit")] + [
        Constraint("fk_unit_asset", "unit", "R", ("asset_id",), "pk_asset"),
        Constraint("fk_unit_parent", "unit", "R", ("parent_id",), "pk_unit"),
        Constraint("fk_note_unit", "note", "R", ("unit_id",), "pk_unit"),
        Constraint("fk_note_asset", "note", "R", ("asset_id",), "pk_asset"),
        Constraint("fk_tag_asset", "tag", "R", ("asset_id",), "pk_asset"),
    ]
    edges = enabled_edges(cons, set(tables))
    result = ops.cascade_hard_delete(tables, edges, "asset", F.col("id") % 10 == 0, "run", NOW)
    report = {r.table_name: r for r in ops.change_report(tables, result.tables, edges).collect()}
    assert {t: r.rows_before for t, r in report.items()} == {"asset": 300, "unit": 600, "note": 600, "tag": 600}
    assert report["asset"].removed == 30 and report["tag"].removed == 60
    assert report["unit"].removed == report["note"].removed >= 60
