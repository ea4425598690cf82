"""What became of every delivered report cell: kept, superseded by another row, or rejected, and why.

The rejections follow the rules of :mod:`drover.operators.clean` in their order, so
the cells that pass all of them are exactly those that the clean tables choose from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators.clean import is_subtotal, split_description
from drover.operators.revisions import EXPORT_KEY, PRODUCTION_KEY


def _first_failure(*rules: tuple[str, Column]) -> Column:
    """Name of the first rule whose condition doesn't hold, null conditions included; null if all hold."""
    failure = F.lit(None).cast("string")
    for name, holds in reversed(rules):
        failure = F.when(F.coalesce(holds, F.lit(False)), failure).otherwise(name)
    return failure


def export_rejections(export_obs: DataFrame, metric_catalog: DataFrame) -> DataFrame:
    """Each export cell with its release, its key and ``rejected``, why it can't enter the clean exports, if so."""
    known = metric_catalog.select("metric_name", F.lit(True).alias("known")).distinct()
    cells = export_obs.select(
        "release_month", C.month_from_title("report_title").alias("report_month"), C.strip_ws("destination").alias("destination"),
        C.collapse_ws("metric_name").alias("metric_name"), C.plain_decimal("amount").alias("tonnes"),
    )
    rejected = _first_failure(
        ("malformed_release", C.valid_release_month("release_month")),
        ("no_report_month", F.col("report_month").isNotNull()),
        ("unknown_metric", F.col("known")),
        ("excluded_destination", ~is_subtotal("destination")),
        ("unusable_value", F.col("tonnes") > 0),
    )
    return cells.join(known, "metric_name", "left").select("release_month", *EXPORT_KEY, rejected.alias("rejected"))


def production_rejections(production_obs: DataFrame, workbook_catalog: DataFrame) -> DataFrame:
    """Each production cell with its release, its key and ``rejected``, why it can't enter the clean production, if so."""
    known = workbook_catalog.select("stem", F.lit(True).alias("known")).distinct()
    cells = production_obs.select(
        "release_month", "series_type", "series_id", F.regexp_replace("source_file", r"\.xlsx$", "").alias("stem"),
        C.iso_date("date_text").alias("date"), C.lenient_decimal("value_text").alias("value"), *split_description("description"),
    )
    rejected = _first_failure(
        ("malformed_release", C.valid_release_month("release_month")),
        ("unknown_workbook", F.col("known")),
        ("other_series", F.col("series_type") == config.KEPT_SERIES_TYPE),
        ("unusable_value", F.col("date").isNotNull() & F.col("value").isNotNull() & F.col("state").isNotNull()),
    )
    return cells.join(known, "stem", "left").select("release_month", *PRODUCTION_KEY, rejected.alias("rejected"))


def outcome_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells per ``release_month`` and ``outcome``: why they were rejected, else whether their key kept or superseded them.

    Of the cells with one key one is kept, and it is of the latest release with that key.
    So cells are counted per release and key first, and no order within a release matters.
    """
    clean = F.col("rejected").isNull()
    counted = cells.groupBy("release_month", "rejected", *[F.when(clean, F.col(k)).alias(k) for k in keys]).agg(F.count("*").alias("cells"))
    latest = F.max("release_month").over(Window.partitionBy("rejected", *keys))
    counted = counted.withColumn("kept", F.when(clean & (F.col("release_month") == latest), 1).otherwise(0))
    outcomes = F.array(
        F.struct(F.lit("kept").alias("outcome"), F.col("kept").cast("bigint").alias("cells")),
        F.struct(F.coalesce("rejected", F.lit("superseded")).alias("outcome"), (F.col("cells") - F.col("kept")).alias("cells")),
    )
    counted = counted.select("release_month", F.inline(outcomes)).where("cells > 0")
    return counted.groupBy("release_month", "outcome").agg(F.sum("cells").alias("row_count"))


def cleaning_ledger(export_obs: DataFrame, metric_catalog: DataFrame, production_obs: DataFrame, workbook_catalog: DataFrame) -> DataFrame:
    """``family``, ``release_month``, ``outcome`` and ``row_count`` of all delivered cells; repeated cells count each."""
    exports = outcome_counts(export_rejections(export_obs, metric_catalog), EXPORT_KEY)
    production = outcome_counts(production_rejections(production_obs, workbook_catalog), PRODUCTION_KEY)
    named = lambda counts, family: counts.select(F.lit(family).alias("family"), "release_month", "outcome", "row_count")
    return named(exports, "exports").unionByName(named(production, "production"))


# DuckDB statement of the result, over the raw tables.
CLEANING_LEDGER_SQL = r"""
WITH export_cells AS (
    SELECT release_month, source_file, col_idx, row_idx,
           regexp_extract(report_title, '(January|February|March|April|May|June|July|August|September|October|November|December)\s+[0-9]{4}') AS month,
           regexp_replace(destination, '^\s+|\s+$', '', 'g') AS destination,
           regexp_replace(regexp_replace(metric_name, '\s+', ' ', 'g'), '^ | $', '', 'g') AS metric_name,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(amount AS DOUBLE) END AS tonnes
    FROM export_obs
),
export_rejected AS (
    SELECT *, CASE
        WHEN NOT coalesce(regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'malformed_release'
        WHEN coalesce(month, '') = '' THEN 'no_report_month'
        WHEN NOT coalesce(metric_name IN (SELECT metric_name FROM metric_catalog WHERE metric_name IS NOT NULL), false) THEN 'unknown_metric'
        WHEN destination = '' OR destination IN ('Total Aus', 'All Other Countries') OR regexp_matches(destination, '^(?i)(total|other)\s')
            THEN 'excluded_destination'
        WHEN NOT coalesce(tonnes > 0, false) THEN 'unusable_value' END AS rejected
    FROM export_cells
),
export_outcomes AS (
    SELECT release_month, coalesce(rejected, if(row_number() OVER (
        PARTITION BY rejected, regexp_replace(month, '\s+', ' '), destination, metric_name
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1, 'kept', 'superseded')) AS outcome
    FROM export_rejected
),
production_cells AS (
    SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS day, regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS number,
           list_filter(list_transform(string_split(description, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS parts
    FROM production_obs
),
production_rejected AS (
    SELECT *, TRY_CAST(substr(day, 1, 10) AS DATE) AS date, CASE
        WHEN NOT coalesce(regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])'), false) THEN 'malformed_release'
        WHEN NOT coalesce(regexp_replace(source_file, '\.xlsx$', '') IN (SELECT stem FROM workbook_catalog WHERE stem IS NOT NULL), false)
            THEN 'unknown_workbook'
        WHEN series_type IS DISTINCT FROM 'Original' THEN 'other_series'
        WHEN NOT coalesce(regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?'), false)
          OR TRY_CAST(substr(day, 1, 10) AS DATE) IS NULL
          OR NOT coalesce(regexp_full_match(number, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
          OR parts[3] IS NULL THEN 'unusable_value' END AS rejected
    FROM production_cells
),
production_outcomes AS (
    SELECT release_month, coalesce(rejected, if(row_number() OVER (
        PARTITION BY rejected, date, series_id
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1, 'kept', 'superseded')) AS outcome
    FROM production_rejected
)
SELECT 'exports' AS family, release_month, outcome, count(*) AS row_count FROM export_outcomes GROUP BY ALL
UNION ALL
SELECT 'production', release_month, outcome, count(*) FROM production_outcomes GROUP BY ALL"""
