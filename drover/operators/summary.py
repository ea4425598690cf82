"""Alignment of quarterly exports with national production and slaughter.

Both sides are aggregated to one row per (quarter, product) before they are
joined, so the joins only ever see a few rows per quarter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover import config
from drover.operators import rollup
from drover.operators.clean import CLEAN_PRODUCTION_CTE
from drover.operators.rollup import EXPORTS_QUARTERLY_CTE

SUMMARY_KEY = ["quarter", "product"]


def market_summary(
    quarterly: DataFrame,
    production_latest: DataFrame,
    products: Sequence[str] = config.CORE_PRODUCTS,
) -> DataFrame:
    """Exports beside national production and slaughter per quarter and core product.

    Exports and production are full-outer joined, slaughter left-joined: a
    quarter with only slaughter is absent and a missing side stays null.
    National production and slaughter come from one conditional aggregate,
    so the production table is read and shuffled once; the left join of
    slaughter becomes a filter that drops quarters with neither exports nor
    production.
    """
    exports = rollup.quarterly_product_totals(quarterly, products).withColumnRenamed("tonnes", "exports_tonnes")
    national = production_latest.filter(
        (F.col("state") == config.NATIONAL_STATE) & F.col("product").isin(*products)
    )
    is_production = (F.col("metric_group") == "production") & (F.col("unit") == "tonnes")
    is_slaughter = F.col("metric_group") == "slaughter"
    supply = national.filter(is_production | is_slaughter).groupBy(*SUMMARY_KEY).agg(
        F.sum(F.when(is_production, F.col("value"))).alias("production_tonnes"),
        F.sum(F.when(is_slaughter, F.col("value"))).alias("slaughter_value"),
    )
    return (
        exports.join(supply, SUMMARY_KEY, "full")
        .filter(F.col("exports_tonnes").isNotNull() | F.col("production_tonnes").isNotNull())
        .select(*SUMMARY_KEY, "exports_tonnes", "production_tonnes", "slaughter_value")
    )


def market_summary_all_products(
    quarterly: DataFrame,
    production_latest: DataFrame,
    slaughter_unit: str = config.DEFAULTS.slaughter_unit,
) -> DataFrame:
    """Summary over every exported product with slaughter head counts, all sides full-outer joined."""
    exports = quarterly.groupBy(*SUMMARY_KEY).agg(F.sum("tonnes").alias("exports_tonnes"))
    national = production_latest.filter(F.col("state") == config.NATIONAL_STATE)
    production = (
        national.filter((F.col("metric_group") == "production") & (F.col("unit") == "tonnes"))
        .groupBy(*SUMMARY_KEY).agg(F.sum("value").alias("production_tonnes"))
    )
    slaughter = (
        national.filter((F.col("metric_group") == "slaughter") & (F.col("unit") == slaughter_unit))
        .groupBy(*SUMMARY_KEY).agg(F.sum("value").alias("slaughter_head"))
    )
    return (
        exports.join(production, SUMMARY_KEY, "full")
        .join(slaughter, SUMMARY_KEY, "full")
        .select(*SUMMARY_KEY, "exports_tonnes", "production_tonnes", "slaughter_head")
    )


# ---------------------------------------------------------------- SQL statements of the results


MARKET_SUMMARY_CTE = EXPORTS_QUARTERLY_CTE + "," + CLEAN_PRODUCTION_CTE + r""",
summary_exports AS (
    SELECT quarter, product, sum(tonnes) AS exports_tonnes
    FROM exports_quarterly WHERE product IN ('beef', 'lamb') GROUP BY quarter, product
),
summary_production AS (
    SELECT quarter, product, sum(value) AS production_tonnes
    FROM clean_production
    WHERE state = 'Australia' AND product IN ('beef', 'lamb') AND metric_group = 'production' AND unit = 'tonnes'
    GROUP BY quarter, product
),
summary_slaughter AS (
    SELECT quarter, product, sum(value) AS slaughter_value
    FROM clean_production
    WHERE state = 'Australia' AND product IN ('beef', 'lamb') AND metric_group = 'slaughter'
    GROUP BY quarter, product
),
market_summary AS (
    SELECT coalesce(e.quarter, p.quarter) AS quarter, coalesce(e.product, p.product) AS product,
           e.exports_tonnes, p.production_tonnes, s.slaughter_value
    FROM summary_exports e
    FULL OUTER JOIN summary_production p ON e.quarter = p.quarter AND e.product = p.product
    LEFT JOIN summary_slaughter s
        ON s.quarter = coalesce(e.quarter, p.quarter) AND s.product = coalesce(e.product, p.product)
)"""

MARKET_SUMMARY_SQL = "WITH" + MARKET_SUMMARY_CTE + "\nSELECT * FROM market_summary"

MARKET_SUMMARY_ALL_PRODUCTS_SQL = "WITH" + EXPORTS_QUARTERLY_CTE + "," + CLEAN_PRODUCTION_CTE + r""",
all_exports AS (
    SELECT quarter, product, sum(tonnes) AS exports_tonnes FROM exports_quarterly GROUP BY quarter, product
),
all_production AS (
    SELECT quarter, product, sum(value) AS production_tonnes
    FROM clean_production
    WHERE state = 'Australia' AND metric_group = 'production' AND unit = 'tonnes'
    GROUP BY quarter, product
),
all_slaughter AS (
    SELECT quarter, product, sum(value) AS slaughter_head
    FROM clean_production
    WHERE state = 'Australia' AND metric_group = 'slaughter' AND unit = 'thousand_head'
    GROUP BY quarter, product
),
keys AS (
    SELECT quarter, product FROM all_exports UNION SELECT quarter, product FROM all_production
    UNION SELECT quarter, product FROM all_slaughter
)
SELECT k.quarter, k.product, e.exports_tonnes, p.production_tonnes, s.slaughter_head
FROM keys k
LEFT JOIN all_exports e USING (quarter, product)
LEFT JOIN all_production p USING (quarter, product)
LEFT JOIN all_slaughter s USING (quarter, product)"""

ANNUAL_MARKET_TOTALS_CTE = MARKET_SUMMARY_CTE + r""",
annual_market_totals AS (
    SELECT year, product, exports_tonnes, production_tonnes, slaughter_value,
           CASE WHEN production_tonnes <> 0 THEN exports_tonnes / production_tonnes * 100 END AS export_share_pct
    FROM (
        SELECT CAST(substr(quarter, 1, 4) AS INTEGER) AS year, product,
               coalesce(sum(exports_tonnes), 0) AS exports_tonnes,
               coalesce(sum(production_tonnes), 0) AS production_tonnes,
               coalesce(sum(slaughter_value), 0) AS slaughter_value
        FROM market_summary GROUP BY 1, 2
    )
)"""

ANNUAL_MARKET_TOTALS_SQL = "WITH" + ANNUAL_MARKET_TOTALS_CTE + "\nSELECT * FROM annual_market_totals"

# Releases after the cut-off are hidden by shadowing both raw tables.
AS_OF_MARKET_SUMMARY_SQL = (
    "WITH export_obs AS (SELECT * FROM main.export_obs WHERE release_month <= '2020-06'),\n"
    "production_obs AS (SELECT * FROM main.production_obs WHERE release_month <= '2020-06'),"
    + MARKET_SUMMARY_CTE + "\nSELECT * FROM market_summary"
)
