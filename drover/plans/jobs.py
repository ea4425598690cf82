"""Jobs over a release archive folder: each takes ``(spark, root)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each one builds
its result lazily from :class:`drover.plans.context.Report`; jobs that
publish a table write it below the session's shared folder and return the
stored table, which cuts the lineage for whatever reads it next.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drover import config
from drover.operators import (
    audit, best_method, change_log, clean, development, drivers, forecast, forecast_tables, ledger, reconcile, reporting, revisions, rollup,
    screening, summary, track_record, warehouse,
)
from drover.plans.context import SHARED_EXPORT_COLUMNS, Report
from drover.sources import storage, workbooks
from drover.sources.tables import Archive
from drover.streaming import releases

INSIGHT_COLUMNS = ("insight_id", "product", "period", "comparison_period", "value", "comparison_value",
                   "change_value", "change_pct", "direction")
POINT_COLUMNS = ("insight_id", "product", "value", "comparison_value", "change_value", "change_pct", "direction")
FORECAST_VOLUME_COLUMNS = (
    "forecast_year", "target_metric", "product", "period_type", "period", "scenario", "forecast_value", "unit",
    "model_name", "training_start", "training_end", "training_points", "residual_std", "backtest_mape_pct",
)
STAR_NOT_NULL_EXEMPT = {"product_category", "measure", "animal", "series_type", "series_id"}


def _report(spark: SparkSession, root: str, **kw) -> Report:
    return Report(spark, root, **kw)


def _shared_report(spark: SparkSession, root: str, **kw) -> Report:
    """For jobs that read the clean facts several times: cleaned once, stored with the columns that reports need."""
    return Report(spark, root, share=True, **kw)


def _by_release(rows: DataFrame) -> DataFrame:
    """Rows dealt out by release in partitions of even size, for a table stored by release.

    Each task sorts what it writes, and a split of the raw table can hold many millions of rows.
    """
    return rows.hint("rebalance", "release_month")


# ---------------------------------------------------------------- cleaning


def clean_exports(spark: SparkSession, root: str, month: str | None = None, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Clean export fact of the selected releases, stored partitioned by year.

    Only the folder labelled with the selection (``YYYY_MM``, ``A_to_B`` or
    ``all``) is overwritten; other selections' tables stay as they are.
    """
    workbooks.validate_selection(month, start, end)
    archive = Archive(spark, root)
    obs = archive.export_obs
    if month is not None:
        obs = obs.filter(F.col("release_month") == month)
    elif start is not None:
        obs = obs.filter(F.col("release_month").between(start, end))
    df = clean.clean_exports(obs, archive.metric_catalog)
    path = storage.table_dir(spark, root, "exports_clean", storage.selection_label(month, start, end))
    return storage.write_and_read(df, path, partition_by=["year"])


def release_revision_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per release, how many previously published export figures it revised or confirmed, and the net change."""
    archive = Archive(spark, root)
    rows = clean.export_rows(archive.export_obs, archive.metric_catalog)
    return revisions.revision_impact(rows)


def release_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per report month, how many releases restated it and how many months later its final figures arrived."""
    archive = Archive(spark, root)
    return revisions.release_lateness(clean.export_rows(archive.export_obs, archive.metric_catalog))


def cleaning_ledger(spark: SparkSession, root: str) -> DataFrame:
    """How many delivered cells of each release were kept, superseded or rejected, and why."""
    a = Archive(spark, root)
    return ledger.cleaning_ledger(a.export_obs, a.metric_catalog, a.production_obs, a.workbook_catalog)


def ytd_report_check(spark: SparkSession, root: str) -> DataFrame:
    """Published year-to-date exports against the monthly figures that they should add up to."""
    a = Archive(spark, root)
    return screening.ytd_report_check(clean.export_rows(a.export_obs, a.metric_catalog))


def export_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Monthly exports far off their market's own seasonal trend, to check before they reach reports and forecasts."""
    return screening.export_outliers(_shared_report(spark, root).exports_clean, k)


def destination_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The preferred name of each destination as spelled, and the tonnes counted twice because of the spelling."""
    return screening.destination_spellings(_report(spark, root).exports_clean)


def export_level_breaks(spark: SparkSession, root: str) -> DataFrame:
    """For every market the month in which its exports moved to another level."""
    return screening.export_level_breaks(_report(spark, root).exports_clean)


def expected_final_exports(spark: SparkSession, root: str) -> DataFrame:
    """What each month's exports will be once later releases have revised them, as earlier months were."""
    a = Archive(spark, root)
    known = development.known_at_each_age(clean.export_rows(a.export_obs, a.metric_catalog, scopes=["monthly_flow"]))
    return development.expected_final_exports(storage.write_once(known, "known_exports"))


def production_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every release's typed production rows, stored partitioned by release month."""
    r = _report(spark, root)
    path = storage.table_dir(spark, root, "production_archive", "all")
    return storage.write_and_read(_by_release(r.production_archive), path, partition_by=["release_month"])


def clean_production(spark: SparkSession, root: str, month: str | None = None, start: str | None = None,
                     end: str | None = None) -> DataFrame:
    """Latest production row per (date, series_id) of the selected releases; stores the archive and the latest table."""
    workbooks.validate_selection(month, start, end)
    label = storage.selection_label(month, start, end)
    r = _report(spark, root, releases=storage.selected_releases(month, start, end))
    cells = storage.write_and_read(_by_release(r.production_cells), storage.table_dir(spark, root, "production_archive", label),
                                   partition_by=["release_month"])
    path = storage.table_dir(spark, root, "production_latest", label)
    return storage.write_and_read(clean.latest_production(cells), path, partition_by=["year"])


def production_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each state's yearly change in production, split into animals slaughtered and weight per head."""
    return drivers.production_change_drivers(_report(spark, root).production_latest)


def exports_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly rollup of monthly export flows, stored; no monthly flow at all is an error.

    The rollup is written to a folder of its own first, so an empty one is noticed
    without working it out twice and never replaces a good one.
    """
    found = storage.write_once(_report(spark, root).exports_quarterly, "exports_quarterly")
    if found.isEmpty():
        raise ValueError("no monthly-flow export rows to roll up")
    return storage.write_and_read(found, storage.table_dir(spark, root, "exports_quarterly", "all"))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagship summary per quarter and core product, stored."""
    r = _report(spark, root)
    return storage.write_and_read(r.market_summary, storage.table_dir(spark, root, "market_summary", "all"))


def market_summary_all_products(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return summary.market_summary_all_products(r.exports_quarterly, r.production_latest)


def as_of_market_summary(spark: SparkSession, root: str, as_of: str = "2020-06") -> DataFrame:
    """Market summary from the releases published up to ``as_of`` only."""
    return _report(spark, root, as_of=as_of).market_summary


def market_summary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which published figures of the market summary each release changed, from what to what."""
    r = _report(spark, root)
    return change_log.market_summary_changes(clean.export_rows(r.export_obs, r.metric_catalog), r.production_cells)


# ---------------------------------------------------------------- totals


def monthly_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).monthly_totals


def quarterly_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).quarterly_totals


def national_quarterly_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).national_totals


def annual_market_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).annual


def destination_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).destination_totals


def comparison_years(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).years


def coverage_stats(spark: SparkSession, root: str) -> DataFrame:
    r = _shared_report(spark, root)
    return reporting.coverage_stats(r.exports_clean, r.production_latest, r.market_summary)


# ---------------------------------------------------------------- insights


def exports_yoy(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).exports_yoy.select(*INSIGHT_COLUMNS)


def production_yoy(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).production_yoy.select(*INSIGHT_COLUMNS)


def export_share_change(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root).export_share_change.select(*POINT_COLUMNS)


def product_mix_share(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).product_mix_share.select(*POINT_COLUMNS)


def destination_concentration(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).destination_concentration.select(
        "insight_id", "product", "value", "top_destinations", "direction")


def destination_yoy(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).destination_yoy.select(
        "product", "destination", "previous_tonnes", "current_tonnes", "change", "change_pct")


def destination_gainers(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).destination_gainers.select(
        "insight_id", "product", "rank", "destination", "change", "change_pct", "direction")


def destination_decliners(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).destination_decliners.select(
        "insight_id", "product", "rank", "destination", "change", "change_pct", "direction")


def market_insights(spark: SparkSession, root: str) -> DataFrame:
    """The stacked insight table, stored."""
    r = _shared_report(spark, root)
    return storage.write_and_read(r.market_insights, storage.table_dir(spark, root, "market_insights", "all")) \
        .orderBy("sort_order")


def key_findings(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).key_findings.select(
        "insight_id", "sort_order", "category", "product", "value", "change_pct", "title", "value_label",
        "change_label")


def _movers(r: Report) -> DataFrame:
    return r.destination_gainers.select("insight_id", "destination").unionByName(
        r.destination_decliners.select("insight_id", "destination"))


def insight_market_tag(spark: SparkSession, root: str) -> DataFrame:
    r = _shared_report(spark, root)
    return reporting.insight_market_tag(r.key_findings, _movers(r), r.market_catalog)


def insight_direction_tag(spark: SparkSession, root: str) -> DataFrame:
    return reporting.insight_direction_tag(_shared_report(spark, root).market_insights)


# ---------------------------------------------------------------- report datasets


def production_trend(spark: SparkSession, root: str) -> DataFrame:
    return reporting.production_trend(_report(spark, root).national_totals)


def export_trend(spark: SparkSession, root: str) -> DataFrame:
    return reporting.export_trend(_report(spark, root).monthly_totals)


def export_mix_trend(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return reporting.export_mix_trend(rollup.quarterly_product_totals(r.exports_quarterly, config.MIX_PRODUCTS))


def production_vs_exports(spark: SparkSession, root: str) -> DataFrame:
    return reporting.production_vs_exports(_report(spark, root).market_summary)


def top_destinations(spark: SparkSession, root: str) -> DataFrame:
    return reporting.top_destinations(_report(spark, root).exports_clean)


def latest_period_kpis(spark: SparkSession, root: str) -> DataFrame:
    r = _shared_report(spark, root)
    return reporting.latest_period_kpis(r.exports_clean, r.monthly_totals, r.market_summary)


def report_payload_json(spark: SparkSession, root: str, generated_at: str = "1970-01-01T00:00:00") -> DataFrame:
    """The report page's JSON document, stored as one text file."""
    r = _shared_report(spark, root)
    payload = reporting.report_payload(
        {"start": None, "end": None, "releases": "all"},
        reporting.coverage_stats(r.exports_clean, r.production_latest, r.market_summary),
        reporting.latest_period_kpis(r.exports_clean, r.monthly_totals, r.market_summary),
        reporting.production_trend(r.national_totals),
        reporting.export_trend(r.monthly_totals),
        reporting.export_mix_trend(rollup.quarterly_product_totals(r.exports_quarterly, config.MIX_PRODUCTS)),
        reporting.production_vs_exports(r.market_summary),
        reporting.top_destinations(r.exports_clean, 8),
        r.key_findings,
        r.forecast_cards,
        generated_at,
    )
    path = storage.table_dir(spark, root, "report_payload", "all")
    payload.coalesce(1).write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "payload")


# ---------------------------------------------------------------- forecasts


def forecast_horizon(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).horizon


def seasonal_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal trend model of monthly exports per core product."""
    r = _report(spark, root)
    history = forecast_tables.monthly_export_history(r.monthly_totals, config.CORE_PRODUCTS)
    model = forecast.seasonal_trend_fit(history, ["product"], forecast.MONTHLY)
    return model.select(
        "product", "slope", "season_levels", "residual_std", "training_points",
        forecast.period_label(F.col("t0"), forecast.MONTHLY).alias("training_start"),
        forecast.period_label(F.col("t1"), forecast.MONTHLY).alias("training_end"),
    )


def backtest_mape(spark: SparkSession, root: str) -> DataFrame:
    r = _shared_report(spark, root)
    return forecast_tables.backtests(r.monthly_totals, r.market_summary)


def forecast_monthly_exports(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).monthly_exports_forecast.select(*FORECAST_VOLUME_COLUMNS)


def forecast_quarterly_production(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).quarterly_production_forecast.select(
        "forecast_year", "target_metric", "product", "period_type", "period", "scenario", "forecast_value", "unit",
        "model_name", "training_points", "residual_std", "backtest_mape_pct")


def forecast_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).forecast_rollup.select(
        "target_metric", "product", "period_type", "period", "scenario", "forecast_value", "residual_std",
        "training_points", "backtest_mape_pct")


def forecast_export_share(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).forecast_export_share.select(
        "target_metric", "product", "period_type", "period", "scenario", "forecast_value", "unit", "model_name")


def market_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The published forecast, stored in a folder labelled with the forecast year."""
    r = _shared_report(spark, root)
    year = r.forecast_year_frame.first()["forecast_year"]
    stored = storage.write_and_read(r.market_forecast, storage.table_dir(spark, root, "market_forecast", f"for_{year}"))
    return stored.orderBy(*forecast_tables.forecast_order())


def forecast_destination_series(spark: SparkSession, root: str) -> DataFrame:
    """Many-series forecast; the skipped short series are stored beside it."""
    r = _shared_report(spark, root)
    rows, skipped = forecast_tables.forecast_destination_series(r.exports_clean)
    storage.write_table(skipped, storage.table_dir(spark, root, "forecast_destination_series", "skipped"))
    return rows


def reconciled_export_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly export forecasts per destination that add up to the product's published forecast."""
    r = _shared_report(spark, root)
    core = r.exports_clean.where(F.col("product").isin(*r.settings.core_products))
    return reconcile.reconciled_export_forecast(reconcile.export_parts(core), r.monthly_exports_forecast, r.forecast_year_frame, r.settings.scenario_pct)


def forecast_track_record(spark: SparkSession, root: str) -> DataFrame:
    """The forecast that each past year would have had from the releases known before it, beside what came.

    The cells of all releases are cleaned once and stored; today's figures and the past ones are both taken from there.
    """
    r = _report(spark, root)
    exports = storage.write_once(clean.export_cells(r.export_obs, r.metric_catalog), "export_cells")
    production = storage.write_once(r.production_cells, "production_cells")
    r.__dict__.update({
        "exports_clean": storage.write_once(clean.latest_exports(exports).select(*SHARED_EXPORT_COLUMNS), "exports_clean"),
        "production_latest": clean.latest_production(production),
    })
    return track_record.forecast_track_record(exports, production, r.monthly_totals, r.market_summary)


def destination_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Backtest error per product and destination, which tells the markets whose forecast can be relied on."""
    return forecast_tables.destination_forecast_accuracy(_report(spark, root).exports_clean)


def best_method_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of every market, short series included, by the method that did best on its last year."""
    return best_method.best_method_forecast(_shared_report(spark, root).exports_clean)


def forecast_base_cards(spark: SparkSession, root: str) -> DataFrame:
    return _shared_report(spark, root).forecast_cards


def forecast_scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    return forecast_tables.forecast_scenario_summary(_shared_report(spark, root).market_forecast)


def forecast_headlines(spark: SparkSession, root: str) -> DataFrame:
    return forecast_tables.forecast_headlines(_shared_report(spark, root).forecast_cards)


# ---------------------------------------------------------------- star schema


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return warehouse.dim_product(r.production_latest, r.exports_clean)


def dim_state(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_state(_report(spark, root).production_latest)


def dim_destination(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_destination(_report(spark, root).exports_clean)


def fact_production(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_production(_report(spark, root).production_latest)


def fact_exports(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_exports(_report(spark, root).exports_clean)


def star_tables(r: Report, keep: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> dict[str, DataFrame]:
    """The five tables; ``keep`` may store each, and the dimensions are then read from the stored facts."""
    production = keep("fact_production", warehouse.fact_production(r.production_latest))
    exports = keep("fact_exports", warehouse.fact_exports(r.exports_clean))
    return {
        "dim_product": keep("dim_product", warehouse.dim_product(production, exports)),
        "dim_state": keep("dim_state", warehouse.dim_state(production)),
        "dim_destination": keep("dim_destination", warehouse.dim_destination(exports)),
        "fact_production": production,
        "fact_exports": exports,
    }


STAR_KEYS = {"dim_product": "product_code", "dim_state": "state_name", "dim_destination": "destination_name",
             "fact_production": "production_id", "fact_exports": "export_id"}


def _constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.constraints({
        name: (df, [c for c in df.columns if c not in STAR_NOT_NULL_EXEMPT], STAR_KEYS[name])
        for name, df in tables.items()
    })


def _foreign_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return audit.foreign_keys({
        "fact_production.product": (tables["fact_production"], "product", tables["dim_product"], "product_code"),
        "fact_production.state": (tables["fact_production"], "state", tables["dim_state"], "state_name"),
        "fact_exports.product": (tables["fact_exports"], "product", tables["dim_product"], "product_code"),
        "fact_exports.destination": (tables["fact_exports"], "destination", tables["dim_destination"],
                                     "destination_name"),
    })


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the five star-schema tables, gated by key and reference checks.

    Every load has a folder of its own, where each table is written once and
    then checked: every primary key unique and every fact reference present in
    its dimension. Only then the load's ``loaded`` table is written, which
    publishes all five at once (see :func:`published_star`); a failed gate or a
    stop on the way leaves the load before in place. Returns one row per table
    with its row count and columns.
    """
    load = storage.table_dir(spark, root, "star", f"load={datetime.now(UTC):%Y%m%dT%H%M%S%f}-{_run_id()}")
    tables = star_tables(_report(spark, root), lambda name, df: storage.write_and_read(df, f"{load}/{name}"))
    problems = _constraint_audit(tables).filter((F.col("rule") == "primary_key") & (F.col("violations") > 0)) \
        .unionByName(
        _foreign_key_audit(tables).filter(F.col("orphans") > 0).select(
            F.col("check_name").alias("table_name"), F.lit("foreign_key").alias("column_name"),
            F.lit("foreign_key").alias("rule"), F.col("orphans").alias("violations")))
    bad = problems.limit(20).collect()
    if bad:
        raise ValueError("star schema gate failed: " + "; ".join(
            f"{b['table_name']}.{b['column_name']} {b['rule']}={b['violations']}" for b in bad))
    loaded = storage.write_and_read(audit.table_shapes(tables), f"{load}/loaded")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return loaded


def published_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest load that passed its gate; empty if there is none."""
    marks = storage.finished(spark, storage.table_dir(spark, root, "star", "load=*", "loaded"))
    if not marks:
        return {}
    load = max(marks).rsplit("/", 1)[0]
    return {name: spark.read.parquet(f"{load}/{name}") for name in STAR_KEYS}


# ---------------------------------------------------------------- audits


def audit_table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row count and columns of the clean tables; each fact is cleaned once, stored and counted from there."""
    r = _report(spark, root)
    r.__dict__.update({name: storage.write_once(getattr(r, name), name) for name in ("production_latest", "exports_clean")})
    return audit.table_shapes({
        "production_latest": r.production_latest, "exports_clean": r.exports_clean,
        "exports_quarterly": r.exports_quarterly, "market_summary": r.market_summary,
    })


def audit_product_coverage(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return audit.product_coverage({"production": (r.production_latest, "date"),
                                   "exports": (r.exports_clean, "report_month")})


def audit_distinct_members(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return audit.distinct_members(r.production_latest, r.exports_clean)


def audit_state_totals(spark: SparkSession, root: str) -> DataFrame:
    return audit.state_totals(_report(spark, root).production_latest)


def audit_top_flows(spark: SparkSession, root: str) -> DataFrame:
    return audit.top_flows(_report(spark, root).exports_clean)


PRODUCTION_AUDIT_KEY = ("date", "product", "metric_group", "state", "series_id")


def audit_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return audit.duplicate_keys({
        "production_archive": (r.production_archive, PRODUCTION_AUDIT_KEY),
        "production_latest": (r.production_latest, PRODUCTION_AUDIT_KEY),
        "exports_clean": (r.exports_clean, ("report_month", "destination", "metric_name")),
    })


def audit_superseded_rows(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    return audit.superseded_rows(r.production_archive, r.production_latest)


def audit_preview(spark: SparkSession, root: str) -> DataFrame:
    r = _report(spark, root)
    production = audit.preview(
        r.production_latest, "production", "date", "state", "value",
        [F.col("date"), F.col("product"), F.col("state"), F.col("series_id")])
    exports = audit.preview(
        r.exports_clean, "exports", "report_month", "destination", "tonnes",
        [F.col("report_month"), F.col("product"), F.col("destination").asc_nulls_first(), F.col("metric_name")])
    return production.unionByName(exports)


def audit_period_mapping(spark: SparkSession, root: str) -> DataFrame:
    return audit.period_mapping(_report(spark, root).exports_clean)


def audit_value_counts(spark: SparkSession, root: str) -> DataFrame:
    e = _report(spark, root).exports_clean.withColumn("report_month", F.date_format("report_month", "yyyy-MM-dd"))
    return audit.value_counts(e, ["report_month", "product", "metric_group", "unit", "report_scope"])


def audit_quarter_totals(spark: SparkSession, root: str) -> DataFrame:
    return audit.quarter_totals(_report(spark, root).production_latest)


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows without their dimension row; the facts need no row numbers for it."""
    r = _shared_report(spark, root)
    production, exports = r.production_latest, r.exports_clean
    return _foreign_key_audit({
        "fact_production": production, "fact_exports": exports,
        "dim_product": warehouse.dim_product(production, exports),
        "dim_state": warehouse.dim_state(production), "dim_destination": warehouse.dim_destination(exports),
    })


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return _constraint_audit(star_tables(_report(spark, root)))


# ---------------------------------------------------------------- ingest from workbook grids


def release_scan(spark: SparkSession, root: str, family: str = "exports", month: str | None = None,
                 start: str | None = None, end: str | None = None) -> DataFrame:
    return workbooks.release_scan(Archive(spark, root).release_files, family, month, start, end)


def report_sheet_select(spark: SparkSession, root: str) -> DataFrame:
    """Chosen data sheet per workbook; unresolved workbooks are stored in a quarantine table."""
    selection = workbooks.report_sheet_select(Archive(spark, root).release_files)
    storage.write_table(workbooks.quarantined(selection), storage.table_dir(spark, root, "quarantine", "sheets"))
    return selection.select("file_id", "sheet", "resolved")


def series_header_unpivot(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return workbooks.series_header_unpivot(a.release_files, a.grid_cells)


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    a = Archive(spark, root)
    return workbooks.workbook_cells(a.release_files, a.grid_cells)


def clean_production_grids(spark: SparkSession, root: str) -> DataFrame:
    """Production cleaned from raw grids per archive root; archive and latest tables stored."""
    a = Archive(spark, root)
    obs = workbooks.production_grid_observations(a.release_files, a.grid_cells)
    keys = ["archive_root"]
    archive = clean.production_archive(obs, a.workbook_catalog, extra_keys=keys)
    storage.write_table(archive, storage.table_dir(spark, root, "grids", "production_archive"),
                        partition_by=["archive_root", "release_month"])
    latest = clean.clean_production(obs, a.workbook_catalog, extra_keys=keys).select(
        "archive_root", "release_month", "date", "quarter", "year", "product", "metric_group", "unit", "measure",
        "animal", "state", "series_type", "series_id", "value", "source_file")
    return storage.write_and_read(latest, storage.table_dir(spark, root, "grids", "production_latest"))


def clean_exports_grids(spark: SparkSession, root: str) -> DataFrame:
    """Exports cleaned from raw grids per archive root; unresolved sheets quarantined first."""
    a = Archive(spark, root)
    selection = workbooks.report_sheet_select(a.release_files)
    storage.write_table(workbooks.quarantined(selection), storage.table_dir(spark, root, "quarantine", "sheets"))
    obs = workbooks.export_grid_observations(a.release_files, a.grid_cells, a.metric_catalog)
    df = clean.clean_exports(obs, a.metric_catalog, extra_keys=["archive_root"]).select(
        "archive_root", "release_month", "report_month", "year", "quarter", "destination", "metric_name",
        "product", "report_scope", "is_cumulative", "tonnes", "source_file")
    return storage.write_and_read(df, storage.table_dir(spark, root, "grids", "exports_clean"))


# ---------------------------------------------------------------- stored tables


def processed_table_read(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean exports as headered CSV, then read them back by name with their schema."""
    r = _report(spark, root)
    path = storage.table_dir(spark, root, "csv", "exports_clean_all")
    storage.write_table(r.exports_clean, path, fmt="csv")
    return storage.read_processed(spark, path, clean.CLEAN_EXPORT_SCHEMA, required=clean.EXPORT_COLUMNS)


def cached_report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Insights and forecast reused from storage when built with the same parameters from the same releases.

    Returns one row per table with its row count and whether it was reused.
    """
    r = _shared_report(spark, root)
    params = {"root": root, "start": r.start, "end": r.end, "as_of": r.as_of,
              "settings": repr(r.settings), "forecast_year": r.forecast_year, "input": r.input_version}
    out = []
    for name, builder in (("market_insights", lambda: r.market_insights),
                          ("market_forecast", lambda: r.market_forecast)):
        target = storage.table_dir(spark, root, "cache", name)
        reused = storage.exists(spark, f"{target}/params={storage.fingerprint(params)}")
        df = storage.load_or_build(spark, target, builder, params)
        out.append(df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(reused).alias("reused")))
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- incremental maintenance


def latest_release_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Apply the releases to a fresh store as they might arrive, and return the table that it then holds.

    Half of them come first, whatever their age; the second delivery has the others and
    repeats every tenth of the first.
    """
    a = Archive(spark, root)
    store = storage.table_dir(spark, root, "upsert", _run_id())
    deal = F.pmod(F.xxhash64("release_month"), F.lit(20))
    for delivery in (deal < 10, (deal >= 10) | (deal == 0)):
        releases.apply_releases(a.export_obs.where(delivery), a.metric_catalog, store)
    return releases.current_exports(spark, store).select(
        "release_month", "report_month", "destination", "metric_name", "product", "report_scope",
        "is_cumulative", "tonnes", "source_file")


def export_release_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw export cells into a fresh store and return the table that it then holds."""
    a = Archive(spark, root)
    run = storage.table_dir(spark, root, "stream", _run_id())
    releases.run_export_stream(spark, f"{root.rstrip('/')}/export_obs.parquet", a.metric_catalog, f"{run}/store", f"{run}/checkpoint")
    return releases.current_exports(spark, f"{run}/store").select(
        "release_month", "report_month", "destination", "metric_name", "product", "report_scope", "tonnes",
        "source_file")


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex


# ---------------------------------------------------------------- the whole run


def _stored_report(spark: SparkSession, root: str, store: Callable[..., DataFrame], **options) -> Report:
    """A report whose tables are each written with ``store`` and read back before the next one uses them."""
    base, r = _report(spark, root, **options), _report(spark, root, **options)
    exports = store("exports_clean", base.exports_clean, ["year"])
    archive = store("production_archive", _by_release(base.production_cells), ["release_month"])
    production = store("production_latest", clean.latest_production(archive))
    quarterly = store("exports_quarterly", rollup.exports_quarterly(exports))
    r.__dict__.update({
        "exports_clean": exports, "production_archive": archive, "production_latest": production, "exports_quarterly": quarterly,
        "market_summary": store("market_summary", summary.market_summary(quarterly, production)),
    })
    r.__dict__["market_insights"] = store("market_insights", r.market_insights)
    year = r.forecast_year_frame.first()["forecast_year"]
    r.__dict__["market_forecast"] = store(f"market_forecast_for_{year}", r.market_forecast)
    return r


def reporting_run(spark: SparkSession, root: str, month: str | None = None, start: str | None = None, end: str | None = None,
                  data_start: str | None = None, data_end: str | None = None, forecast_year: int | None = None) -> DataFrame:
    """Clean, roll up, summarise, explain, forecast and package one release selection.

    ``month``, or ``start`` and ``end``, select releases; ``data_start`` and
    ``data_end`` bound the dates that the figures are for.
    Each stage's table is stored and read back before the next stage uses
    it, so no stage recomputes the one before. Returns one row per stored
    table with its row count.
    """
    workbooks.validate_selection(month, start, end)
    label = storage.selection_label(month, start, end)

    def store(name, df, partition_by=()):
        return storage.write_and_read(df, storage.table_dir(spark, root, "run", label, name), partition_by)

    r = _stored_report(spark, root, store, start=data_start, end=data_end, releases=storage.selected_releases(month, start, end), forecast_year=forecast_year)
    r.__dict__["forecast_cards"] = store("forecast_base_cards", r.forecast_cards)
    payload = store("report_payload", reporting.report_payload(
        {"start": data_start, "end": data_end, "releases": label},
        reporting.coverage_stats(r.exports_clean, r.production_latest, r.market_summary),
        reporting.latest_period_kpis(r.exports_clean, r.monthly_totals, r.market_summary),
        reporting.production_trend(r.national_totals),
        reporting.export_trend(r.monthly_totals),
        reporting.export_mix_trend(rollup.quarterly_product_totals(r.exports_quarterly, config.MIX_PRODUCTS)),
        reporting.production_vs_exports(r.market_summary),
        reporting.top_destinations(r.exports_clean, 8),
        r.key_findings,
        r.forecast_cards,
        "1970-01-01T00:00:00",
    ))
    return audit.table_shapes({
        "exports_clean": r.exports_clean, "production_archive": r.production_archive,
        "production_latest": r.production_latest, "exports_quarterly": r.exports_quarterly, "market_summary": r.market_summary,
        "market_insights": r.market_insights, "market_forecast": r.market_forecast, "forecast_base_cards": r.forecast_cards,
        "report_payload": payload,
    }).select("table_name", "row_count")


def scoped_report_run(spark: SparkSession, root: str, month: str | None = None, start: str | None = None, end: str | None = None,
                      data_start: str | None = None, data_end: str | None = None, forecast_year: int | None = None,
                      all_releases: bool = False, all_dates: bool = False) -> DataFrame:
    """The report's seven tables for a release selection, a data window and a forecast year, each with its control total.

    The three options are independent. Releases are one ``month``, a range from ``start`` to
    ``end``, or ``all_releases``; the window is ``data_start`` to ``data_end``, or
    ``all_dates``. Both default to the report's own period. The latest selected release wins
    before the window is applied. Invalid options are refused before any data is read; a
    forecast year that isn't after the history stops the run. The tables are stored under
    labels of the selection and the window, the forecast also under its year.
    """
    some_releases, some_dates = {month, start, end} != {None}, {data_start, data_end} != {None}
    if all_releases and some_releases or all_dates and some_dates:
        raise ValueError("choose all releases or some, and all dates or a window, not both")
    if not (all_releases or some_releases):
        start, end = config.REPORT_PERIOD
    if not (all_dates or some_dates):
        data_start, data_end = config.REPORT_PERIOD
    workbooks.validate_selection(month, start, end)
    clean.validate_window(data_start, data_end)
    labels = f"releases={storage.selection_label(month, start, end)}", f"data={storage.selection_label(None, data_start, data_end)}"

    def store(name, df, partition_by=()):
        return storage.write_and_read(df, storage.table_dir(spark, root, "scoped", *labels, name), partition_by)

    r = _stored_report(spark, root, store, start=data_start, end=data_end, releases=storage.selected_releases(month, start, end), forecast_year=forecast_year)
    return audit.control_totals({
        "production_archive": (r.production_archive, "value"), "clean_production": (r.production_latest, "value"),
        "clean_exports": (r.exports_clean, "tonnes"), "exports_quarterly": (r.exports_quarterly, "tonnes"),
        "market_summary": (r.market_summary, "exports_tonnes"), "market_insights": (r.market_insights, "value"),
        "market_forecast": (r.market_forecast, "forecast_value"),
    })
