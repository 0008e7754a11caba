"""Whole-database jobs against plain Python versions over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlane.operators import joins, links
from ledgerlane.operators.constraints import Edge, enabled_edges, from_catalog, with_enabled
from ledgerlane.plans import cascade, estate, integrity
from ledgerlane.sources.tables import read_table


class Rows:
    """The tables of a job as Python rows, each known by its table and first column."""

    def __init__(self, tables, edges):
        self.edges = edges
        self.first = {t: df.columns[0] for t, df in tables.items()}
        self.rows = {t: [r.asDict() for r in df.collect()] for t, df in tables.items()}

    def node(self, table, row):
        return table, row[self.first[table]]

    def nodes(self, table, keep):
        return {self.node(table, r) for r in self.rows[table] if keep(r)}

    def naming(self, found, edge):
        """Rows whose key names a row that was found."""
        keys = {tuple(r[c] for c in edge.parent_columns) for r in self.rows[edge.parent] if self.node(edge.parent, r) in found}
        return {self.node(edge.child, r) for r in self.rows[edge.child] if tuple(r[c] for c in edge.child_columns) in keys and None not in [r[c] for c in edge.child_columns]}

    def named(self, found, edge):
        """Rows that a row that was found names."""
        keys = {tuple(r[c] for c in edge.child_columns) for r in self.rows[edge.child] if self.node(edge.child, r) in found}
        return {self.node(edge.parent, r) for r in self.rows[edge.parent] if tuple(r[c] for c in edge.parent_columns) in keys}

    def stranded(self, gone, edge):
        """Rows with a complete key that no remaining row has."""
        keys = {tuple(r[c] for c in edge.parent_columns) for r in self.rows[edge.parent] if self.node(edge.parent, r) not in gone}
        named = [(r, tuple(r[c] for c in edge.child_columns)) for r in self.rows[edge.child]]
        return {self.node(edge.child, r) for r, key in named if None not in key and key not in keys}

    def closed(self, found, step):
        while True:
            more = set().union(found, *(step(found, e) for e in self.edges))
            if more == found:
                return found
            found = more


def is_seed(row):
    return row["asset_kind"] == "nave" or row["asset_id"] == 100000001


def estate_rows(spark, folder, names):
    constraints = with_enabled(from_catalog(read_table(spark, folder, "constraint_catalog")), estate.SUSPENDED_KEYS)
    tables = {t: read_table(spark, folder, t) for t in names}
    return Rows(tables, enabled_edges(constraints, set(tables)))


def by_node(df):
    return {(r.table_name, r.row_id): r for r in df.collect()}


def test_estate_deletion_leaves_no_reference_to_removed_rows(spark, small_dir, out_dir):
    rows = estate_rows(spark, small_dir, estate.ESTATE_TABLES)
    found = by_node(estate.estate_deletion_job(spark, small_dir, f"{out_dir}/estate"))
    start = rows.nodes("assets", lambda r: is_seed(r) and r["deleted"] == 0)
    for e in rows.edges:
        if e.child in estate.SWEPT_TABLES:
            start |= rows.stranded(set(), e)
    assert set(found) == rows.closed(start, rows.naming)
    for t in estate.ESTATE_TABLES:
        left = [r[0] for r in spark.read.parquet(f"{out_dir}/estate/{t}").collect()]
        gone = sum(r.copies for (name, _), r in found.items() if name == t)
        assert len(left) + gone == len(rows.rows[t]) and not any((t, i) in found for i in left)


def test_extract_has_every_parent(spark, small_dir, out_dir):
    rows = estate_rows(spark, small_dir, (*estate.ESTATE_TABLES, "expense_headers"))
    found = by_node(estate.asset_extract_job(spark, small_dir, f"{out_dir}/extract"))
    seed = rows.nodes("assets", is_seed)
    below = rows.closed(seed, rows.naming)
    every = rows.closed(below, rows.named)
    assert {n: r.role for n, r in found.items()} == {n: "seed" if n in seed else "below" if n in below else "parent" for n in every}
    assert sum(r.copies for r in found.values()) == sum(spark.read.parquet(f"{out_dir}/extract/{t}").count() for t in rows.rows)


def test_consistent_load_sets_aside_what_breaks_a_constraint(spark, small_dir, out_dir):
    tables, constraints, _ = integrity._load(spark, small_dir)
    rows = Rows(tables, enabled_edges(constraints, set(tables)))
    direct = set(by_node(integrity.quarantine_invalid_rows(spark, small_dir)))
    gone = rows.closed(direct, rows.stranded)
    found = by_node(integrity.consistent_load_job(spark, small_dir, f"{out_dir}/load"))
    lost = {n: sorted(e.name for e in rows.edges if n in rows.stranded(gone, e)) for n in gone}
    assert {n: (r.direct, r.lost_keys) for n, r in found.items()} == {n: (n in direct, lost[n]) for n in gone}
    clean = {t: spark.read.parquet(f"{out_dir}/load/clean/{t}") for t in tables}
    assert set(by_node(integrity.integrity.quarantine_rows(clean, constraints))) == set()


def test_backlog_purge_keeps_what_rows_in_use_need(spark, small_dir, out_dir):
    tables, edges = cascade.registry(spark, small_dir)
    rows = Rows(tables, edges)
    dead = set().union(*(rows.nodes(t, lambda r: r.get("deleted") == 1) for t in tables))
    used = set().union(*(rows.nodes(t, lambda r: r.get("deleted") != 1) for t in tables))
    kept = dead & set().union(*(rows.named(used, e) for e in edges))
    nulled = {n: sorted({c for e in edges if n in rows.naming(dead - kept, e) for c in e.child_columns}) for n in kept}
    found = by_node(cascade.deleted_backlog_purge_job(spark, small_dir, f"{out_dir}/purge"))
    assert {n: (r.action, r.nulled) for n, r in found.items()} == {n: ("kept", nulled[n]) if n in kept else ("removed", []) for n in dead}


def test_purchase_lots_are_restored_whole(spark, small_dir, out_dir):
    rows = Rows(*cascade.registry(spark, small_dir))
    days = {r["acquired_on"] for r in rows.rows["assets"] if r["asset_kind"] == "nave"} - {None}
    seed = rows.nodes("assets", lambda r: r["deleted"] == 1 and r["acquired_on"] in days)
    found = by_node(cascade.purchase_lot_restore_job(spark, small_dir, f"{out_dir}/lots"))
    assert seed and {n for n, r in found.items() if r.deleted_at == cascade.RUN_AT} == seed
    assert all(r.deleted == 0 for r in spark.read.parquet(f"{out_dir}/lots/assets").filter(F.col("acquired_on").isin(list(days))).collect())


def test_rows_below_a_frequent_key_are_not_gathered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(links, "FREQUENT", 50)
    monkeypatch.setattr(links, "DEFAULT_BROADCAST_ROWS", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        parents = spark.range(20).withColumnRenamed("id", "p")
        children = spark.range(0, 400, 1, 4).selectExpr("id as c", "if(id % 2 = 0, 7, id % 30) as p")
        tables, edges = {"parents": parents, "children": children}, [Edge("fk", "children", ("p",), "parents", ("p",))]
        linked, start = links.links(tables, edges), links.nodes(tables, edges, {"parents": parents})
        reached = {r.row_id for r in links.walk(linked, start).collect() if r.table_name == "children"}
        assert reached == {c for c in range(400) if c % 2 == 0 or c % 30 < 20}
        found = links.naming(linked, links.held_keys(start).select(*links.KEY), links.frequent_keys(linked))
        assert found.filter("key[0] = '7'").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_links_are_read_in_parts_when_few_keys_remain(spark):
    """A broadcast chosen while running would read each writing task's links whole."""
    children = spark.range(400).selectExpr("id as c", "id % 30 as p")
    tables, edges = {"parents": spark.range(20).withColumnRenamed("id", "p"), "children": children}, [Edge("fk", "children", ("p",), "parents", ("p",))]
    linked, start = links.links(tables, edges), links.nodes(tables, edges, {"parents": tables["parents"]})
    found = links.naming(linked, links.held_keys(start).select(*links.KEY), links.frequent_keys(linked))
    assert found.count() == sum(c % 30 < 20 for c in range(400))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan.split("== Initial Plan ==")[0]


def test_many_rows_are_chosen_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_ROWS", 3)
    table = spark.range(20).toDF("asset_id")
    for n, merged in ((2, False), (5, True)):
        found = spark.range(n).selectExpr("'assets' as table_name", "id as row_id")
        rest = estate._chosen(table, "assets", found, "left_anti")
        assert ("SortMergeJoin" in rest._jdf.queryExecution().executedPlan().toString()) == merged
        assert sorted(r.asset_id for r in rest.collect()) == list(range(n, 20))
