"""The processed tables of one reporting job, defined once and shared lazily.

Each property is a lazy DataFrame built from the one below it, so a job that
reads a clean fact once gets one Catalyst plan from a pruned scan of the raw
observations to its result. Two things are written on the way: small
aggregates that several later steps read are checkpointed, and a run that reads
the clean facts several times asks for ``share``, which stores the columns that
reports need once as Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drover import config
from drover.operators import clean, forecast, forecast_tables, insights, reporting, rollup, summary
from drover.sources import storage
from drover.sources.tables import Archive


# What totals, insights, forecasts and report datasets read of the clean facts.
SHARED_EXPORT_COLUMNS = ("release_month", "report_month", "year", "quarter", "destination", "product", "metric_group", "unit",
                         "report_scope", "is_cumulative", "tonnes", "source_file")
SHARED_PRODUCTION_COLUMNS = ("release_month", "date", "quarter", "year", "product", "metric_group", "unit", "state", "value")


class Tables:
    """Processed tables over a release archive, with an optional data window and release cut-off.

    ``as_of`` drops every release after that month before any revision is
    resolved, which gives the figures as they were known then; ``releases`` keeps
    the releases from one month to another. ``start`` and ``end`` bound the
    business dates (data window). With ``share`` the clean facts are stored once
    with the columns of the reports, for runs that read them several times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: str | None = None,
        end: str | None = None,
        as_of: str | None = None,
        settings: config.ReportSettings = config.DEFAULTS,
        releases: tuple[str, str] | None = None,
        share: bool = False,
    ):
        if as_of is not None:
            clean.parse_month(as_of, "as_of")
        self.spark = spark
        self.root = root
        self.start = start
        self.end = end
        self.as_of = as_of
        self.settings = settings
        self.releases = releases
        self.share = share
        self.archive = Archive(spark, root)

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cut the lineage of a small table that several later steps read.

        ``checkpoint`` writes it to the session's shared checkpoint folder, so
        later steps read those files instead of recomputing the cleaning
        chain, and the files survive the loss of an executor.
        """
        storage.shared_dir(self.spark)
        return df.checkpoint(eager=True)

    def _shared(self, df: DataFrame, name: str, columns: tuple[str, ...]) -> DataFrame:
        return storage.write_once(df.select(*columns), name) if self.share else df

    def _released(self, df: DataFrame) -> DataFrame:
        if self.releases is not None:
            df = df.filter(F.col("release_month").between(*self.releases))
        if self.as_of is not None:
            df = df.filter(F.col("release_month") <= self.as_of)
        return df

    @cached_property
    def input_version(self) -> list[str]:
        """Changes with every release that is added to the archive or replaced."""
        return storage.input_version(self.archive.export_obs, self.archive.production_obs)

    @cached_property
    def export_obs(self) -> DataFrame:
        return self._released(self.archive.export_obs)

    @cached_property
    def production_obs(self) -> DataFrame:
        return self._released(self.archive.production_obs)

    @property
    def metric_catalog(self) -> DataFrame:
        return self.archive.metric_catalog

    @property
    def workbook_catalog(self) -> DataFrame:
        return self.archive.workbook_catalog

    @property
    def market_catalog(self) -> DataFrame:
        return self.archive.market_catalog

    @cached_property
    def exports_clean(self) -> DataFrame:
        df = clean.clean_exports(self.export_obs, self.metric_catalog, self.start, self.end)
        return self._shared(df, "exports_clean", SHARED_EXPORT_COLUMNS)

    @cached_property
    def production_cells(self) -> DataFrame:
        """The production archive with each row's cell position, from which the latest rows can be taken."""
        obs = clean.production_observations(self.production_obs, self.workbook_catalog)
        return clean.data_window_filter(obs, "date", self.start, self.end)

    @cached_property
    def production_archive(self) -> DataFrame:
        return clean.production_archive(self.production_obs, self.workbook_catalog, self.start, self.end)

    @cached_property
    def production_latest(self) -> DataFrame:
        df = clean.clean_production(self.production_obs, self.workbook_catalog, self.start, self.end)
        return self._shared(df, "production_latest", SHARED_PRODUCTION_COLUMNS)

    @cached_property
    def exports_quarterly(self) -> DataFrame:
        return rollup.exports_quarterly(self.exports_clean)

    @cached_property
    def market_summary(self) -> DataFrame:
        return self._keep(
            summary.market_summary(self.exports_quarterly, self.production_latest, self.settings.core_products))


class Report(Tables):
    """The report layer over :class:`Tables`: totals, insights, forecasts and cards, all lazy."""

    def __init__(self, *args, forecast_year: int | None = None, **kwargs):
        super().__init__(*args, **kwargs)
        self.forecast_year = forecast_year

    # ------------------------------------------------------------ totals

    @cached_property
    def monthly_totals(self) -> DataFrame:
        return self._keep(rollup.monthly_product_totals(self.exports_clean, self.settings.mix_products))

    @cached_property
    def quarterly_totals(self) -> DataFrame:
        return rollup.quarterly_product_totals(self.exports_quarterly, self.settings.core_products)

    @cached_property
    def national_totals(self) -> DataFrame:
        return rollup.national_quarterly_totals(self.production_latest, self.settings.core_products)

    @cached_property
    def annual(self) -> DataFrame:
        return self._keep(rollup.annual_market_totals(self.market_summary))

    @cached_property
    def destination_totals(self) -> DataFrame:
        return self._keep(rollup.destination_year_totals(self.exports_clean, self.settings.core_products))

    # ------------------------------------------------------------ insights

    @cached_property
    def years(self) -> DataFrame:
        return insights.comparison_years(self.annual)

    @cached_property
    def exports_yoy(self) -> DataFrame:
        return insights.exports_yoy(self.annual, self.years)

    @cached_property
    def production_yoy(self) -> DataFrame:
        return insights.production_yoy(self.annual, self.years)

    @cached_property
    def export_share_change(self) -> DataFrame:
        return insights.export_share_change(self.annual, self.years)

    @cached_property
    def product_mix_share(self) -> DataFrame:
        return insights.product_mix_share(self.exports_clean, self.years, self.settings.mix_products)

    @cached_property
    def destination_concentration(self) -> DataFrame:
        s = self.settings
        return insights.destination_concentration(self.destination_totals, self.years, s.concentration_k,
                                                  s.concentration_threshold)

    @cached_property
    def destination_yoy(self) -> DataFrame:
        return insights.destination_yoy(self.destination_totals, self.years)

    @cached_property
    def destination_gainers(self) -> DataFrame:
        return insights.destination_gainers(self.destination_yoy, self.settings.movers_k)

    @cached_property
    def destination_decliners(self) -> DataFrame:
        return insights.destination_decliners(self.destination_yoy, self.settings.movers_k)

    @cached_property
    def market_insights(self) -> DataFrame:
        return insights.market_insights(
            self.exports_yoy, self.production_yoy, self.export_share_change, self.destination_concentration,
            self.destination_gainers, self.destination_decliners, self.product_mix_share,
            self.settings.core_products, self.settings.mix_products,
        )

    @cached_property
    def key_findings(self) -> DataFrame:
        return reporting.key_findings(self.market_insights, self.settings.findings_n)

    # ------------------------------------------------------------ forecasts

    @cached_property
    def horizon(self) -> DataFrame:
        years = forecast_tables.history_years(self.monthly_totals, self.market_summary, self.settings.core_products)
        return forecast.horizon(years, self.forecast_year)

    @cached_property
    def forecast_year_frame(self) -> DataFrame:
        return forecast_tables.forecast_year_frame(self.horizon)

    @cached_property
    def monthly_exports_forecast(self) -> DataFrame:
        return self._keep(forecast_tables.forecast_monthly_exports(
            self.monthly_totals, self.forecast_year_frame, self.settings.scenario_pct, self.settings.core_products))

    @cached_property
    def quarterly_production_forecast(self) -> DataFrame:
        return self._keep(forecast_tables.forecast_quarterly_production(
            self.market_summary, self.forecast_year_frame, self.settings.scenario_pct, self.settings.core_products))

    @cached_property
    def forecast_rollup(self) -> DataFrame:
        return forecast_tables.forecast_rollup(self.monthly_exports_forecast, self.quarterly_production_forecast)

    @cached_property
    def forecast_export_share(self) -> DataFrame:
        return forecast_tables.forecast_export_share(self.forecast_rollup, self.quarterly_production_forecast)

    @cached_property
    def market_forecast(self) -> DataFrame:
        return forecast_tables.market_forecast(self.monthly_exports_forecast, self.quarterly_production_forecast)

    @cached_property
    def forecast_cards(self) -> DataFrame:
        return forecast_tables.forecast_base_cards(self.market_forecast)
