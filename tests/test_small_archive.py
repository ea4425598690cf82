"""Jobs over a small made-up archive whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from drover.operators import warehouse
from drover.plans import jobs, steps
from drover.sources import tables

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
Q1, Q2 = dt.date(2024, 3, 1), dt.date(2024, 6, 1)

# Made-up report cells: January is revised by the second release; a subtotal, a dash and an unknown metric.
EXPORTS = [
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 2, 1, "Alpha", "Total Lamb", "10"),
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 2, 2, "Alpha", "Total Beef", "20"),
    ("2024-02", "2401_m57dest.xlsx", "Exports January 2024", 3, 1, "Total Asia", "Total Lamb", "99"),
    ("2024-03", "2401_m57dest.xlsx", "Exports January 2024", 2, 1, " Alpha ", "Total  Lamb", "12"),
    ("2024-03", "2402_m57dest.xlsx", "Exports February 2024", 2, 1, "Beta", "Total Lamb", "5"),
    ("2024-03", "2402_m57dest.xlsx", "Exports February 2024", 3, 1, "Beta", "Goat", "7"),
    ("2024-03", "2402_m57dest.xlsx", "Exports February 2024", 4, 1, "Gamma", "Total Beef", "-"),
]
METRICS = [("Total Lamb", "lamb", "export_volume", "tonnes"), ("Total Beef", "beef", "export_volume", "tonnes")]
# Made-up workbook cells: the first quarter is revised; a trend series, a missing value, an unknown workbook, no state.
PRODUCTION = [
    ("2024-03", "lamb_tonnes.xlsx", 10, 1, "Meat ; Lamb ; Total (State) ;", "Original", "A1", "2024-03-01", "100"),
    ("2024-06", "lamb_tonnes.xlsx", 10, 1, "Meat ; Lamb ; Total (State) ;", "Original", "A1", "2024-03-01 00:00:00", "110"),
    ("2024-06", "lamb_tonnes.xlsx", 11, 1, "Meat ; Lamb ; Total (State) ;", "Original", "A1", "2024-06-01", "120"),
    ("2024-06", "lamb_tonnes.xlsx", 11, 2, "Meat ; Lamb ; Victoria ;", "Original", "A2", "2024-06-01", "40"),
    ("2024-06", "lamb_tonnes.xlsx", 11, 3, "Meat ; Lamb ; Victoria ;", "Trend", "A3", "2024-06-01", "41"),
    ("2024-06", "lamb_tonnes.xlsx", 11, 4, "Meat ; Lamb ; Tasmania ;", "Original", "A4", "2024-06-01", ".."),
    ("2024-06", "goat_tonnes.xlsx", 11, 1, "Meat ; Goat ; Victoria ;", "Original", "B1", "2024-06-01", "1"),
    ("2024-06", "lamb_tonnes.xlsx", 11, 5, "Meat ; Lamb ;", "Original", "A5", "2024-06-01", "3"),
]
WORKBOOKS = [("lamb_tonnes", "lamb", "production", "tonnes")]
FILES = [
    (1, "one", "exports/2024-02/2401_m57dest.xlsx", ["Report", "Notes"], 1, None),
    (2, "one", "exports/2024-07/2406_C57DEST.xlsx", ["Sheet9"], 1, None),
    (3, "one", "exports/2024-07/2406_f57dest.xlsx", ["A", "B"], 1, None),
    (4, "one", "exports/2024-07/readme_lamb.xlsx", None, 1, None),
    (5, "one", "production/2024-06/lamb_tonnes.xlsx", ["Data1"], 1, None),
]
GRID = [
    (1, "Report", 0, 0, "Exports  January 2024"), (1, "Report", 1, 0, "Market"), (1, "Report", 1, 1, " Total  Lamb "),
    (1, "Report", 1, 2, "Goat"), (1, "Report", 2, 0, " Alpha"), (1, "Report", 2, 1, "10"), (1, "Report", 2, 2, "3"),
    (1, "Report", 3, 1, "-"), (1, "Notes", 0, 0, "ignored"),
    (2, "Sheet9", 0, 0, "Year to June 2024"), (2, "Sheet9", 1, 1, "Total Beef"), (2, "Sheet9", 2, 0, "Beta"),
    (2, "Sheet9", 2, 1, "8.5"),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive"))
    for name, rows, schema in [
        ("export_obs", EXPORTS, tables.EXPORT_OBS), ("metric_catalog", METRICS, tables.METRIC_CATALOG),
        ("production_obs", PRODUCTION, tables.PRODUCTION_OBS), ("workbook_catalog", WORKBOOKS, tables.WORKBOOK_CATALOG),
        ("release_files", FILES, tables.RELEASE_FILES), ("grid_cells", GRID, tables.GRID_CELLS),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


CLEAN = [(FEB, "Beta", "lamb", 5.0), (JAN, "Alpha", "beef", 20.0), (JAN, "Alpha", "lamb", 12.0)]
CLEAN_COLUMNS = ("report_month", "destination", "product", "tonnes")


@pytest.mark.parametrize("job", [jobs.clean_exports, jobs.processed_table_read, steps.typed_csv_scan, steps.latest_release_exports])
def test_clean_exports_however_stored(spark, root, job):
    assert found(job(spark, root), *CLEAN_COLUMNS) == sorted(CLEAN, key=str)


def test_archive_keeps_each_release(spark, root):
    got = found(steps.release_archive_union(spark, root), "release_month", "report_month", "product", "tonnes")
    assert got == [("2024-02", JAN, "beef", 20.0), ("2024-02", JAN, "lamb", 10.0), ("2024-03", JAN, "lamb", 12.0),
                   ("2024-03", FEB, "lamb", 5.0)]


def test_known_metrics_only(spark, root):
    got = steps.metric_catalog_join(spark, root)
    assert got.count() == 6 and found(got.select("metric_name", "product").distinct(), "*") == [("Total Beef", "beef"), ("Total Lamb", "lamb")]


def test_numbers_follow_the_load_order(spark, root):
    got = found(steps.fact_surrogate_keys(spark, root), "row_id", "report_month", "product")
    assert got == [(1, JAN, "beef"), (2, JAN, "lamb"), (3, FEB, "lamb")]


def test_one_column_a_product(spark, root):
    (row,) = steps.series_pivot(spark, root).collect()
    assert (row["quarter"], row["beef"], row["lamb"]) == ("2024Q1", 20.0, 17.0)


def test_production_steps(spark, root):
    assert found(steps.original_series_filter(spark, root), "series_id") == [(s,) for s in ("A1", "A1", "A1", "A2", "A4", "A5", "B1")]
    assert found(steps.coerce_and_drop(spark, root), "series_id", "date", "value", "state") == [
        ("A1", Q1, 100.0, "Australia"), ("A1", Q1, 110.0, "Australia"), ("A1", Q2, 120.0, "Australia"),
        ("A2", Q2, 40.0, "Victoria"), ("A3", Q2, 41.0, "Victoria"), ("B1", Q2, 1.0, "Victoria")]
    joined = steps.workbook_catalog_join(spark, root)
    assert joined.count() == 7 and found(joined.select("stem", "product", "unit").distinct(), "*") == [("lamb_tonnes", "lamb", "tonnes")]


def test_latest_production_and_its_dates(spark, root):
    latest = [("2024-06", Q1, "A1", 110.0), ("2024-06", Q2, "A1", 120.0), ("2024-06", Q2, "A2", 40.0)]
    columns = ("release_month", "date", "series_id", "value")
    assert found(jobs.clean_production(spark, root), *columns) == latest
    assert found(jobs.clean_production(spark, root, month="2024-03"), *columns) == [("2024-03", Q1, "A1", 100.0)]
    assert found(steps.data_window_filter(spark, root, "2024-04", "2024-06"), *columns) == latest[1:]
    assert found(steps.quarter_calendar(spark, root), "date", "quarter_start_date", "quarter_end_date") == [
        (Q1, JAN, dt.date(2024, 3, 31)), (Q2, dt.date(2024, 4, 1), dt.date(2024, 6, 30))]


def test_report_scopes_from_file_names(spark, root):
    assert found(steps.report_scope_classify(spark, root), "file_id", "report_scope", "is_cumulative", "period_type") == [
        (1, "monthly_flow", 0, "monthly"), (2, "calendar_ytd", 1, "monthly_release"),
        (3, "fiscal_ytd", 1, "monthly_release"), (4, "unknown", 0, "unknown")]


def test_report_grids(spark, root):
    assert found(steps.report_month_from_title(spark, root), "file_id", "report_month") == [(1, JAN), (2, dt.date(2024, 6, 1))]
    columns = ("file_id", "row_idx", "destination", "header", "value")
    assert found(steps.header_promote(spark, root), *columns) == [
        (1, 2, "Alpha", "Goat", "3"), (1, 2, "Alpha", "Total Lamb", "10"), (1, 3, None, "Total Lamb", "-"),
        (2, 2, "Beta", "Total Beef", "8.5")]
    assert found(steps.metric_unpivot(spark, root), "destination", "metric_name", "tonnes") == [
        ("Alpha", "Total Lamb", 10.0), ("Beta", "Total Beef", 8.5)]
    assert jobs.workbook_cells(spark, root).where("source_file = '2401_m57dest.xlsx' and sheet_count = 2").count() == 9


def test_star_schema_is_published_as_a_whole(spark, root, monkeypatch):
    assert jobs.published_star(spark, root) == {}
    loaded = found(jobs.star_schema_load(spark, root), "table_name", "row_count")
    assert loaded == [("dim_destination", 2), ("dim_product", 2), ("dim_state", 2), ("fact_exports", 3), ("fact_production", 3)]
    before = {name: df.inputFiles() for name, df in jobs.published_star(spark, root).items()}
    # A load in which a state has lost its row must not replace the one before.
    whole = warehouse.dim_state
    monkeypatch.setattr(warehouse, "dim_state", lambda facts: whole(facts).where("state_name <> 'Victoria'"))
    with pytest.raises(ValueError, match="fact_production.state"):
        jobs.star_schema_load(spark, root)
    assert {name: df.inputFiles() for name, df in jobs.published_star(spark, root).items()} == before


def test_clean_facts_are_read_lazily_and_pruned(spark, root):
    plan = jobs.dim_state(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "production_obs.parquet" in plan and "ExistingRDD" not in plan


def test_market_summary_is_reused(spark, root):
    first = steps.load_or_build(spark, root)
    assert found(first, "product", "exports_tonnes", "production_tonnes") == [
        ("beef", 20.0, None), ("lamb", 17.0, 110.0), ("lamb", None, 120.0)]
    assert steps.load_or_build(spark, root).inputFiles() == first.inputFiles()


def test_new_release_is_not_answered_from_the_old_summary(spark, root, tmp_path):
    other = str(tmp_path)
    for name in ("export_obs", "production_obs", "metric_catalog", "workbook_catalog"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{other}/{name}.parquet")
    exported = lambda: dict(found(steps.load_or_build(spark, other).where("quarter = '2024Q1'"), "product", "exports_tonnes"))
    assert exported() == {"beef": 20.0, "lamb": 17.0}
    revised = [("2024-04", "2402_m57dest.xlsx", "Exports February 2024", 2, 1, "Beta", "Total Lamb", "6")]
    spark.createDataFrame(revised, tables.EXPORT_OBS).write.mode("append").parquet(f"{other}/export_obs.parquet")
    assert exported() == {"beef": 20.0, "lamb": 18.0}


def test_whole_run_of_one_release_selection(spark, small):
    """The run's tables agree with the single jobs over the same selection."""
    counts = dict(found(jobs.reporting_run(spark, small, start="2023-01", end="2024-12"), "table_name", "row_count"))
    assert counts["exports_clean"] == jobs.clean_exports(spark, small, start="2023-01", end="2024-12").count()
    assert counts["production_latest"] == jobs.clean_production(spark, small, start="2023-01", end="2024-12").count()
    assert counts["production_archive"] > counts["production_latest"] and counts["report_payload"] == 1


def test_report_document(spark, small):
    (row,) = jobs.report_payload_json(spark, small).collect()
    payload = json.loads(row["payload"])
    assert "1970-01-01T00:00:00" in row["payload"] and len(payload) > 5
    (stats,) = jobs.coverage_stats(spark, small).collect()
    assert str(stats["export_rows"]) in row["payload"]


def test_report_tables_are_built_once(spark, small):
    first, second = (found(jobs.cached_report_tables(spark, small), "table_name", "row_count", "reused") for _ in range(2))
    assert [r[:2] for r in first] == [r[:2] for r in second] and all(r[2] for r in second)
    assert first[1][1] == jobs.market_insights(spark, small).count()
