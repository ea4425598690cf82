"""Revision handling on small made-up releases: impact counts, and merges in any order equal a rebuild."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from drover.operators import clean, revisions, warehouse
from drover.sources import storage
from drover.sources.tables import EXPORT_OBS, METRIC_CATALOG
from drover.streaming import releases

# Made-up report cells: three releases restating two months, with a repeated
# cell, a subtotal, a null destination, a junk amount and a misnamed folder.
CELLS = [
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 2, 1, "Alpha", "Total Lamb", "10.0"),
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 2, 1, "Alpha", "Total Lamb", "10.0"),
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 3, 1, None, "Total Lamb", "4.5"),
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 4, 1, "Total Asia", "Total Lamb", "99"),
    ("2024-03", "2401_M57DEST.xlsx", "Revised: January  2024 exports", 2, 1, " Alpha ", "Total  Lamb", "12.0"),
    ("2024-03", "2401_M57DEST.xlsx", "Revised: January  2024 exports", 3, 1, None, "Total Lamb", "4.5"),
    ("2024-03", "2402_m57dest.xlsx", "Exports February 2024", 2, 1, "Alpha", "Total Lamb", "7.0"),
    ("2024-03", "2402_m57dest.xlsx", "Exports February 2024", 3, 1, "Beta", "Total Lamb", "1,234.5"),
    ("2024-04", "2402_m57dest.xlsx", "Exports February 2024", 2, 1, "Alpha", "Total Lamb", "7.0"),
    ("2024-04", "2402_m57dest.xlsx", "Exports February 2024", 3, 1, "Beta", "Total Lamb", "3.0"),
    ("202404", "2402_m57dest.xlsx", "Exports February 2024", 2, 1, "Alpha", "Total Lamb", "70.0"),
]
CATALOG = [("Total Lamb", "lamb", "export_volume", "tonnes")]


@pytest.fixture()
def tables(spark):
    return spark.createDataFrame(CELLS, EXPORT_OBS), spark.createDataFrame(CATALOG, METRIC_CATALOG)


def test_release_lateness(spark, tables):
    obs, catalog = tables
    late = lambda cells: {str(r[0]): tuple(r)[1:] for r in revisions.release_lateness(clean.export_rows(cells, catalog)).collect()}
    assert late(obs) == {
        "2024-01-01": ("2024-02", 1, "2024-03", 2),
        "2024-02-01": ("2024-03", 1, "2024-04", 2),
    }
    # Without the one revised figure of February, its last release only repeats what is known.
    assert late(obs.where("destination <> 'Beta'"))["2024-02-01"] == ("2024-03", 1, "2024-03", 1)
    assert late(obs.limit(0)) == {}


def test_revision_impact(spark, tables):
    obs, catalog = tables
    rows = clean.export_rows(obs, catalog)
    got = {r["release_month"]: tuple(r)[1:] for r in revisions.revision_impact(rows).collect()}
    # 2024-03 revises Alpha January (10 -> 12) and confirms the null destination;
    # 2024-04 confirms Alpha February and publishes Beta February for the first time.
    assert got == {"2024-02": (0, 0, 0.0), "2024-03": (1, 1, 2.0), "2024-04": (0, 1, 0.0)}


@pytest.mark.parametrize("order", list(itertools.permutations(["2024-02", "2024-03", "2024-04"]))[:4])
def test_upsert_any_order_equals_rebuild(spark, tables, tmp_path, order):
    obs, catalog = tables
    store = str(tmp_path / "store")
    for release in [*order, order[0]]:
        releases.apply_releases(obs.where(F.col("release_month") == release), catalog, store)
    got = releases.current_exports(spark, store)
    want = clean.clean_exports(obs, catalog)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert releases.applied_releases(spark, store) == sorted(order)
    assert sorted(r["tonnes"] for r in want.filter(F.col("destination").isNotNull()).collect()) == [3.0, 7.0, 12.0]


def test_rows_are_sorted_in_shuffled_partitions_only(spark):
    rows = spark.createDataFrame([("a", "2024-01", "f", 1, 1), ("a", "2024-02", "f", 1, 1)], "k string, release_month string, source_file string, col_idx int, row_idx int")
    latest = revisions.latest_by(rows, ["k"])
    assert [r.release_month for r in latest.collect()] == ["2024-02"]
    # The plan is printed from its result down to its source.
    before_shuffle = latest._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1].split("Exchange")[-1]
    assert "Scan" in before_shuffle and "Sort" not in before_shuffle


def test_sorted_partitions_follow_the_rows_read(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "with space" / "cells.parquet")
    spark.range(100).selectExpr("id k", "'2024-01' release_month", "'f' source_file", "1 col_idx", "1 row_idx").write.parquet(path)
    monkeypatch.setattr(storage, "SORTED_ROWS", 5)
    latest = revisions.latest_by(spark.read.parquet(path), ["k"])
    assert latest.count() == 100 and latest.rdd.getNumPartitions() == 20
    keyed = warehouse.surrogate_key(spark.read.parquet(path), "n", [F.col("k").desc()])
    assert [(r.n, r.k) for r in keyed.orderBy("n").collect()] == [(n, 100 - n) for n in range(1, 101)]
