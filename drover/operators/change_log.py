"""Change log of the market summary: which of its figures each release changed, from what to what.

A figure counts from the release that brings it until a later release revises it. So each
version of a figure adds its amount to one sum of the summary at one release and takes it
away again at another, and running sums over the releases give the summary as it was known
after each of them. No past summary is built by itself: the work grows with the published
figures, not with their number times that of the releases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.operators.clean import EXPORT_ROWS_CTE, PRODUCTION_ARCHIVE_CTE
from drover.operators.revisions import EXPORT_KEY, PRODUCTION_KEY, latest_by

MEASURES = ("exports_tonnes", "production_tonnes", "slaughter_value")


def amounts_by_release(rows: DataFrame, keys: Sequence[str], value: str, measure: Column) -> DataFrame:
    """What each release adds to and takes from the sums that the figures of ``rows`` belong to.

    ``rows`` are clean rows of every release with their cell position. ``measure`` names the
    sum that a row counts in, null for none; a row without one still ends the figure before it.
    Amounts are decimals, so what was added is taken away exactly.
    """
    versions = latest_by(rows, (*keys, "release_month"), extra_order=[F.col(value).desc()], together=keys)
    revised = F.lead("release_month").over(Window.partitionBy(*keys).orderBy("release_month"))
    versions = versions.select("quarter", "product", measure.alias("measure"), F.col(value).cast("decimal(38,6)").alias("amount"),
                               "release_month", revised.alias("revised"))
    return versions.where(F.col("measure").isNotNull()).select("quarter", "product", "measure", F.inline(F.array(
        F.struct("release_month", F.lit(1).alias("figures"), "amount"),
        F.struct(F.col("revised").alias("release_month"), F.lit(-1).alias("figures"), (-F.col("amount")).alias("amount")),
    ))).where(F.col("release_month").isNotNull())


def market_summary_changes(
    export_rows: DataFrame, production_rows: DataFrame, products: Sequence[str] = config.CORE_PRODUCTS,
) -> DataFrame:
    """One row per release, quarter, product and measure whose figure in the market summary changed.

    Figures are rounded to 3 decimals. A null ``old_value`` or ``new_value`` means that the
    summary had no such figure before or after the release.
    """
    flow = (F.col("report_scope") == "monthly_flow") & (F.col("is_cumulative") == 0) & F.col("destination").isNotNull()
    exports = amounts_by_release(export_rows.where(F.col("product").isin(*products)), EXPORT_KEY, "tonnes",
                                 F.when(flow, "exports_tonnes"))
    # A later release may move a series to another product or state, so these are looked at last.
    national = (F.col("state") == config.NATIONAL_STATE) & F.col("product").isin(*products)
    is_production = (F.col("metric_group") == "production") & (F.col("unit") == "tonnes")
    supply = amounts_by_release(production_rows, PRODUCTION_KEY, "value", F.when(national & is_production, "production_tonnes").when(
        national & (F.col("metric_group") == "slaughter"), "slaughter_value"))

    part = lambda column, measure: F.coalesce(F.sum(F.when(F.col("measure") == measure, F.col(column))), F.lit(0))
    changes = exports.unionByName(supply).groupBy("quarter", "product", "release_month").agg(
        *[part(column, m).alias(f"{column}_{m}") for column in ("figures", "amount") for m in MEASURES])

    releases = Window.partitionBy("quarter", "product").orderBy("release_month")
    until_now = releases.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda column: F.sum(column).over(until_now)
    known = changes.select("release_month", "quarter", "product", *[
        F.when(total(f"figures_{m}") > 0, F.round(total(f"amount_{m}"), 3).cast("double")).alias(m) for m in MEASURES])
    # The summary has no row for a quarter with slaughter only.
    listed = F.col("exports_tonnes").isNotNull() | F.col("production_tonnes").isNotNull()
    known = known.withColumn("slaughter_value", F.when(listed, F.col("slaughter_value")))
    known = known.withColumns({f"old_{m}": F.lag(m).over(releases) for m in MEASURES})
    compared = known.select("release_month", "quarter", "product", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_value"), F.col(m).alias("new_value")) for m in MEASURES])))
    return compared.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------- SQL statement of the result

# States the result the long way: the whole summary after each release, compared with the one before.
MARKET_SUMMARY_CHANGES_SQL = "WITH" + EXPORT_ROWS_CTE + "," + PRODUCTION_ARCHIVE_CTE + r""",
releases AS (
    SELECT release_month AS known_at FROM export_obs WHERE regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])')
    UNION
    SELECT release_month FROM production_obs WHERE regexp_full_match(release_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
known_exports AS (
    SELECT known_at, product, report_scope, is_cumulative, destination, tonnes,
           CAST(year(report_month) AS VARCHAR) || 'Q' || CAST(quarter(report_month) AS VARCHAR) AS quarter
    FROM export_rows JOIN releases ON release_month <= known_at
    WHERE product IN ('beef', 'lamb')
    QUALIFY row_number() OVER (
        PARTITION BY known_at, report_month, destination, metric_name
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1
),
known_production AS (
    SELECT known_at, quarter, product, metric_group, unit, state, value
    FROM production_archive JOIN releases ON release_month <= known_at
    QUALIFY row_number() OVER (
        PARTITION BY known_at, date, series_id
        ORDER BY release_month DESC, source_file DESC, col_idx DESC, row_idx DESC) = 1
),
amounts AS (
    SELECT known_at, quarter, product, 'exports_tonnes' AS measure, tonnes AS amount
    FROM known_exports WHERE report_scope = 'monthly_flow' AND is_cumulative = 0 AND destination IS NOT NULL
    UNION ALL
    SELECT known_at, quarter, product, CASE WHEN metric_group = 'slaughter' THEN 'slaughter_value' ELSE 'production_tonnes' END, value
    FROM known_production
    WHERE state = 'Australia' AND product IN ('beef', 'lamb')
      AND (metric_group = 'slaughter' OR (metric_group = 'production' AND unit = 'tonnes'))
),
sums AS (
    SELECT known_at, quarter, product, measure, CAST(round(sum(CAST(amount AS DECIMAL(38, 6))), 3) AS DOUBLE) AS figure
    FROM amounts GROUP BY known_at, quarter, product, measure
),
summaries AS (
    SELECT s.* FROM sums s
    WHERE EXISTS (SELECT 1 FROM sums o WHERE o.known_at = s.known_at AND o.quarter = s.quarter AND o.product = s.product
                  AND o.measure <> 'slaughter_value')
),
compared AS (
    SELECT r.known_at AS release_month, k.quarter, k.product, k.measure, s.figure AS new_value,
           lag(s.figure) OVER (PARTITION BY k.quarter, k.product, k.measure ORDER BY r.known_at) AS old_value
    FROM releases r CROSS JOIN (SELECT DISTINCT quarter, product, measure FROM summaries) k
    LEFT JOIN summaries s ON s.known_at = r.known_at AND s.quarter = k.quarter AND s.product = k.product AND s.measure = k.measure
)
SELECT release_month, quarter, product, measure, old_value, new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value"""
