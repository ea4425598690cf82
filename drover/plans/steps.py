"""Single cleaning, revision, calendar and forecast steps as jobs over a whole archive.

The full jobs in :mod:`drover.plans.jobs` chain these steps. Running one step
alone over every row of the published tables shows what that step keeps,
drops or adds, which is how a data team checks a rule after the publisher
changes a layout. Each job takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators import clean, forecast, forecast_tables, reporting, revisions, warehouse
from drover.plans.context import Report
from drover.sources import storage, workbooks
from drover.sources.tables import Archive, read_table

# The default reporting window of the report: 24 months, January 2024 to December 2025.
REPORT_WINDOW = ("2024-01", "2025-12")


# ---------------------------------------------------------------- production steps


def original_series_filter(spark: SparkSession, root: str) -> DataFrame:
    """Production cells of original series only; trend and adjusted variants, and other spellings, are dropped."""
    return Archive(spark, root).production_obs.filter(F.col("series_type") == config.KEPT_SERIES_TYPE)


def series_description_split(spark: SparkSession, root: str) -> DataFrame:
    """measure, animal and state of every production cell's series description."""
    obs = Archive(spark, root).production_obs
    return obs.select("release_month", "source_file", "row_idx", "col_idx", "description",
                      *clean.split_description("description"))


def coerce_and_drop(spark: SparkSession, root: str) -> DataFrame:
    """Production cells with typed date and value; cells whose date, value or state does not parse are dropped."""
    obs = Archive(spark, root).production_obs
    typed = obs.select(
        "release_month", "source_file", "row_idx", "col_idx", "series_id",
        C.iso_date("date_text").alias("date"),
        C.lenient_decimal("value_text").alias("value"),
        clean.split_description("description")[2],
    )
    return typed.dropna(subset=["date", "value", "state"])


def workbook_catalog_join(spark: SparkSession, root: str) -> DataFrame:
    """Production cells tagged with product, metric group and unit of their workbook; unknown workbooks skipped."""
    a = Archive(spark, root)
    catalog = a.workbook_catalog.select("stem", "product", "metric_group", "unit")
    obs = a.production_obs.withColumn("stem", F.regexp_replace("source_file", r"\.xlsx$", ""))
    return obs.join(catalog, "stem", "inner").select(
        "release_month", "source_file", "stem", "row_idx", "col_idx", "series_id", "product", "metric_group", "unit")


def quarter_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observation dates of the production archive with year, quarter label and quarter bounds."""
    dates = Report(spark, root).production_archive.select("date").distinct()
    return dates.select(
        "date",
        F.year("date").alias("year"),
        C.quarter_label("date").alias("quarter"),
        C.quarter_start("date").alias("quarter_start_date"),
        C.quarter_end("date").alias("quarter_end_date"),
    )


def release_archive_union(spark: SparkSession, root: str) -> DataFrame:
    """Clean export rows of every release appended together, duplicates and release lineage kept."""
    a = Archive(spark, root)
    return clean.export_rows(a.export_obs, a.metric_catalog).select(*clean.EXPORT_ROW_COLUMNS)


def latest_release_production(spark: SparkSession, root: str) -> DataFrame:
    """Latest release's row per (date, series_id) of the production archive."""
    a = Archive(spark, root)
    obs = clean.production_observations(a.production_obs, a.workbook_catalog)
    return revisions.latest_release_production(obs).select(*clean.PRODUCTION_COLUMNS)


def data_window_filter(spark: SparkSession, root: str, start: str = REPORT_WINDOW[0],
                       end: str = REPORT_WINDOW[1]) -> DataFrame:
    """Production archive rows dated from the first day of ``start`` through the last day of ``end``."""
    return clean.data_window_filter(Report(spark, root).production_archive, "date", start, end)


# ---------------------------------------------------------------- export steps


def report_scope_classify(spark: SparkSession, root: str) -> DataFrame:
    """Scope, cumulation flag and period type of every export workbook, from its file name."""
    files = workbooks.file_parts(Archive(spark, root).release_files).filter(F.col("family") == "exports")
    return files.select("file_id", "release_month", "file_name", *clean.report_scope_columns("file_name"))


def report_month_from_title(spark: SparkSession, root: str) -> DataFrame:
    """Report month of every export workbook, read from the title cell of its data sheet."""
    a = Archive(spark, root)
    return workbooks.export_report_months(a.release_files, a.grid_cells)


def header_promote(spark: SparkSession, root: str) -> DataFrame:
    """Export report body cells labelled with their column header and row destination."""
    a = Archive(spark, root)
    return workbooks.export_header_cells(a.release_files, a.grid_cells)


def metric_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Export report cells of the known metric columns as (destination, metric_name, tonnes) above zero."""
    a = Archive(spark, root)
    cells = workbooks.export_header_cells(a.release_files, a.grid_cells)
    checked = workbooks.files_with_metrics(cells.select("file_id", F.col("header").alias("metric_name")), a.metric_catalog)
    known = a.metric_catalog.select(F.col("metric_name").alias("header"))
    return cells.join(checked, "file_id").filter("_ok").join(known, "header", "left_semi").select(
        "file_id", "source_file", "row_idx", "col_idx", "destination",
        F.col("header").alias("metric_name"), C.plain_decimal("value").alias("tonnes"),
    ).filter(F.col("tonnes") > 0)


def subtotal_exclusion(spark: SparkSession, root: str) -> DataFrame:
    """Export cells with trimmed destinations, report subtotal rows removed; null destinations stay."""
    obs = Archive(spark, root).export_obs
    trimmed = obs.withColumn("destination", C.strip_ws("destination"))
    return trimmed.filter(~clean.is_subtotal("destination"))


def metric_catalog_join(spark: SparkSession, root: str) -> DataFrame:
    """Export cells whose collapsed metric name is in the catalog, tagged with product, group and unit."""
    a = Archive(spark, root)
    catalog = a.metric_catalog.select("metric_name", "product", "metric_group", "unit")
    obs = a.export_obs.withColumn("metric_name", C.collapse_ws("metric_name"))
    return obs.join(catalog, "metric_name", "inner").select(
        "release_month", "source_file", "row_idx", "col_idx", "metric_name", "product", "metric_group", "unit")


def latest_release_exports(spark: SparkSession, root: str) -> DataFrame:
    """Latest release's row per (report_month, destination, metric_name) of the clean export rows."""
    a = Archive(spark, root)
    rows = clean.export_rows(a.export_obs, a.metric_catalog)
    return revisions.latest_release_exports(rows).select(*clean.EXPORT_COLUMNS)


# ---------------------------------------------------------------- sinks and sources


def run_scoped_sink(spark: SparkSession, root: str, month: str | None = None, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """Write the clean exports as a headered CSV table labelled with the release selection and read it back."""
    workbooks.validate_selection(month, start, end)
    path = storage.table_dir(spark, root, "csv", "exports_clean_" + storage.selection_label(month, start, end))
    report = Report(spark, root, releases=storage.selected_releases(month, start, end))
    storage.write_table(report.exports_clean, path, fmt="csv")
    return spark.read.option("header", True).csv(path)


def typed_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the CSV clean export table back with its declared schema, checking the required columns."""
    path = storage.table_dir(spark, root, "csv", "exports_clean_typed")
    storage.write_table(Report(spark, root).exports_clean, path, fmt="csv")
    return storage.read_processed(spark, path, clean.CLEAN_EXPORT_SCHEMA, required=clean.EXPORT_COLUMNS)


def load_or_build(spark: SparkSession, root: str) -> DataFrame:
    """The market summary stored for these parameters and releases, built and stored first when absent."""
    r = Report(spark, root)
    target = storage.table_dir(spark, root, "cache", "market_summary")
    return storage.load_or_build(spark, target, lambda: r.market_summary, {"root": root, "input": r.input_version})


# ---------------------------------------------------------------- warehouse and report steps


def fact_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Clean export rows numbered 1..n in load order (report month, product, destination, metric)."""
    exports = Report(spark, root).exports_clean
    return warehouse.surrogate_key(
        exports, "row_id",
        [F.col(c).asc_nulls_first() for c in ("report_month", "product", "destination", "metric_name")])


def series_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly exported tonnes of every product as one column per product, gaps filled with 0."""
    quarterly = Report(spark, root).exports_quarterly.groupBy("quarter", "product").agg(
        F.sum("tonnes").alias("tonnes"))
    products = [r["product"] for r in read_table(spark, root, "metric_catalog").select("product").distinct()
                .orderBy("product").collect()]
    return reporting.series_pivot(quarterly, "quarter", "product", "tonnes", products)


# ---------------------------------------------------------------- forecast steps


def _monthly_models(spark: SparkSession, root: str):
    r = Report(spark, root)
    history = forecast_tables.monthly_export_history(r.monthly_totals, r.settings.core_products)
    model = forecast.seasonal_trend_fit(history, ["product"], forecast.MONTHLY)
    return r, model


def seasonal_trend_predict(spark: SparkSession, root: str) -> DataFrame:
    """Fitted monthly export values of each core product over its own history, clipped at zero."""
    r, model = _monthly_models(spark, root)
    history = forecast_tables.monthly_export_history(r.monthly_totals, r.settings.core_products)
    joined = history.join(model, "product", "inner")
    return joined.select(
        "product", forecast.period_label(F.col("pidx"), forecast.MONTHLY).alias("period"),
        F.col("y").alias("actual"),
        forecast.predict(joined, F.col("pidx"), F.col("season")).alias("predicted"),
    )


def scenario_bands(spark: SparkSession, root: str, pct: float = config.DEFAULTS.scenario_pct) -> DataFrame:
    """Conservative, base and high values around each fitted monthly export value."""
    r, model = _monthly_models(spark, root)
    history = forecast_tables.monthly_export_history(r.monthly_totals, r.settings.core_products)
    joined = history.join(model, "product", "inner")
    base = forecast.predict(joined, F.col("pidx"), F.col("season"))
    return joined.select(
        "product", forecast.period_label(F.col("pidx"), forecast.MONTHLY).alias("period"),
        F.inline(forecast.scenario_rows(base, F.col("residual_std"), pct)),
    )
