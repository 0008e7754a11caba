"""Published tables read back exactly, and publishing never overwrites."""

from __future__ import annotations

import os

import pytest

from ledgerlane.plans import loans, tables
from ledgerlane.sources.storage import publish_tables
from ledgerlane.sources.tables import REGISTRY_TABLES, read_tables


def test_write_tables_round_trip(spark, small_dir, out_dir):
    dest = os.path.join(out_dir, "registry")
    counts = {r.table_name: r.rows for r in tables.write_tables(spark, small_dir, dest).collect()}
    given = read_tables(spark, small_dir, REGISTRY_TABLES)
    assert set(counts) == set(REGISTRY_TABLES)
    for name, df in given.items():
        back = spark.read.parquet(os.path.join(dest, name))
        assert counts[name] == df.count()
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        for part in os.listdir(os.path.join(dest, name)):
            if part.endswith(".parquet"):
                ids = [r[0] for r in spark.read.parquet(os.path.join(dest, name, part)).collect()]
                assert ids == sorted(ids, key=lambda v: (v is not None, v)), (name, part)


def test_schedule_export_reads_back(spark, small_dir, out_dir):
    dest = os.path.join(out_dir, "schedule")
    report = {r.method: (r.rows, r.contracts) for r in loans.schedule_export(spark, small_dir, dest).collect()}
    want = loans.portfolio_schedule(spark, small_dir)
    back = spark.read.parquet(dest)
    assert sum(r for r, _ in report.values()) == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_publish_refuses_existing_folder(spark, small_dir, out_dir):
    df = spark.range(3)
    dest = os.path.join(out_dir, "once")
    publish_tables(spark, {"t": df}, dest)
    with pytest.raises(FileExistsError):
        publish_tables(spark, {"t": df}, dest)
    assert spark.read.parquet(os.path.join(dest, "t")).count() == 3
