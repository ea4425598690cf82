"""Year-on-year insights: growth, export share, destination portfolio and product mix.

Insights compare the latest year in the data (the current year) with the year
before. The comparison years are a one-row global aggregate that is attached to
the yearly totals; every insight kind is then a small aggregation or a top-k
window over destinations, and the kinds are stacked into one ordered table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.functions import columns as C
from drover.operators.summary import ANNUAL_MARKET_TOTALS_CTE

INSIGHT_COLUMNS = (
    "insight_id", "category", "metric", "product", "period", "comparison_period", "value",
    "comparison_value", "change_value", "change_pct", "unit", "direction", "business_signal",
    "recommendation", "narrative", "sort_order",
)

# (metric, category, unit) of each insight kind, in the order the report shows them.
INSIGHT_KINDS = (
    ("exports_yoy", "market_growth", "tonnes"),
    ("production_yoy", "supply", "tonnes"),
    ("export_share_of_production", "supply_demand_balance", "percentage_points"),
    ("top4_destination_share", "destination_portfolio", "percent"),
    ("destination_yoy_gain", "destination_portfolio", "tonnes"),
    ("destination_yoy_decline", "destination_portfolio", "tonnes"),
    ("export_mix_share", "product_mix", "percentage_points"),
)
KNOWN_METRICS = tuple(k[0] for k in INSIGHT_KINDS)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row global aggregate to every row of ``df``.

    ``one_row`` comes from a global ``agg`` and so holds exactly one row. It
    is broadcast, and Catalyst plans the constant-key join as a nested loop
    against that single row: one pass over ``df``, never more rows than it
    has.
    """
    key = "_attach_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "inner").drop(key)


def comparison_years(annual: DataFrame) -> DataFrame:
    """One row: the latest year over all products and the year before, which must exist."""
    years = annual.agg(F.max("year").alias("current_year"), F.collect_set("year").alias("_years"))
    previous = F.col("current_year") - 1
    return years.select(
        F.col("current_year").cast("int").alias("current_year"),
        F.when(F.array_contains("_years", previous), previous)
        .otherwise(F.raise_error(F.concat(F.lit("no data for the year before "),
                                          F.coalesce(F.col("current_year").cast("string"), F.lit("<none>")))))
        .cast("int").alias("previous_year"),
    )


def _two_years(df: DataFrame, years: DataFrame) -> DataFrame:
    """Rows of ``df`` in the current or previous year, tagged with both years."""
    tagged = attach_scalars(df, years)
    return tagged.filter((F.col("year") == F.col("current_year")) | (F.col("year") == F.col("previous_year")))


def _yoy(annual: DataFrame, years: DataFrame, measure: str, suffix: str) -> DataFrame:
    both = _two_years(annual, years)
    g = both.groupBy("product", "current_year", "previous_year").agg(
        F.max(F.when(F.col("year") == F.col("current_year"), F.col(measure))).alias("value"),
        F.max(F.when(F.col("year") == F.col("previous_year"), F.col(measure))).alias("comparison_value"),
        F.count_if(F.col("year") == F.col("current_year")).alias("_n_cur"),
        F.count_if(F.col("year") == F.col("previous_year")).alias("_n_prev"),
    ).filter((F.col("_n_cur") > 0) & (F.col("_n_prev") > 0))
    pct = C.pct_change("value", "comparison_value")
    return g.select(
        F.concat_ws("_", "product", F.lit(suffix), F.col("current_year").cast("string")).alias("insight_id"),
        "product",
        F.col("current_year").cast("string").alias("period"),
        F.col("previous_year").cast("string").alias("comparison_period"),
        "value",
        "comparison_value",
        (F.col("value") - F.col("comparison_value")).alias("change_value"),
        pct.alias("change_pct"),
        C.growth_class(pct).alias("direction"),
    )


def exports_yoy(annual: DataFrame, years: DataFrame) -> DataFrame:
    """Year-on-year change of exported tonnes per product."""
    return _yoy(annual, years, "exports_tonnes", "exports_yoy")


def production_yoy(annual: DataFrame, years: DataFrame) -> DataFrame:
    """Year-on-year change of national production per product."""
    return _yoy(annual, years, "production_tonnes", "production_yoy")


def export_share_change(annual: DataFrame, years: DataFrame) -> DataFrame:
    """Point change of export share of production per product."""
    both = _two_years(annual, years)
    g = both.groupBy("product", "current_year", "previous_year").agg(
        F.max(F.when(F.col("year") == F.col("current_year"), F.col("export_share_pct"))).alias("value"),
        F.max(F.when(F.col("year") == F.col("previous_year"), F.col("export_share_pct"))).alias("comparison_value"),
        F.count_if(F.col("year") == F.col("current_year")).alias("_n_cur"),
        F.count_if(F.col("year") == F.col("previous_year")).alias("_n_prev"),
    ).filter((F.col("_n_cur") > 0) & (F.col("_n_prev") > 0))
    change = F.col("value") - F.col("comparison_value")
    return g.select(
        F.concat_ws("_", "product", F.lit("export_share"), F.col("current_year").cast("string")).alias("insight_id"),
        "product",
        F.col("current_year").cast("string").alias("period"),
        F.col("previous_year").cast("string").alias("comparison_period"),
        "value",
        "comparison_value",
        change.alias("change_value"),
        F.lit(None).cast("double").alias("change_pct"),
        C.points_class(change).alias("direction"),
    )


def product_mix_share(
    exports_clean: DataFrame,
    years: DataFrame,
    products: Sequence[str] = config.MIX_PRODUCTS,
) -> DataFrame:
    """Each mix product's share of the year's mix export volume, with its point change.

    Empty unless both comparison years have mix exports; a product absent in a
    year has share 0 there.
    """
    mix = (
        exports_clean.filter(F.col("product").isin(*products))
        .groupBy("year", "product").agg(F.sum("tonnes").alias("tonnes"))
    )
    mix = _two_years(mix, years)
    cur = F.col("year") == F.col("current_year")
    prev = F.col("year") == F.col("previous_year")
    totals = mix.agg(
        F.sum(F.when(cur, F.col("tonnes"))).alias("_cur_total"),
        F.sum(F.when(prev, F.col("tonnes"))).alias("_prev_total"),
        F.first("current_year", ignorenulls=True).alias("_cy"),
        F.first("previous_year", ignorenulls=True).alias("_py"),
    ).filter(F.col("_cur_total").isNotNull() & F.col("_prev_total").isNotNull())
    per_product = mix.groupBy("product").agg(
        F.sum(F.when(cur, F.col("tonnes"))).alias("_cur"),
        F.sum(F.when(prev, F.col("tonnes"))).alias("_prev"),
    )
    wanted = exports_clean.sparkSession.createDataFrame([(p,) for p in products], "product string")
    rows = attach_scalars(wanted, totals).join(per_product, "product", "left")
    value = F.coalesce(F.col("_cur"), F.lit(0.0)) / F.col("_cur_total") * 100
    comparison = F.coalesce(F.col("_prev"), F.lit(0.0)) / F.col("_prev_total") * 100
    change = value - comparison
    return rows.select(
        F.concat_ws("_", "product", F.lit("export_mix_share"), F.col("_cy").cast("string")).alias("insight_id"),
        "product",
        F.col("_cy").cast("string").alias("period"),
        F.col("_py").cast("string").alias("comparison_period"),
        value.alias("value"),
        comparison.alias("comparison_value"),
        change.alias("change_value"),
        F.lit(None).cast("double").alias("change_pct"),
        C.points_class(change).alias("direction"),
    )


def _top_k(df: DataFrame, partition: Sequence[str], order, k: int) -> DataFrame:
    """Rows ranked 1..k per partition; the rank limit is applied before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def destination_concentration(
    dest_totals: DataFrame,
    years: DataFrame,
    k: int = 4,
    threshold: float = 60.0,
) -> DataFrame:
    """Share of current-year volume taken by the top ``k`` destinations per product."""
    cur = attach_scalars(dest_totals, years).filter(F.col("year") == F.col("current_year"))
    totals = cur.groupBy("product", "current_year").agg(F.sum("tonnes").alias("_total"))
    top = _top_k(cur, ["product"], [F.col("tonnes").desc(), F.col("destination").asc()], k)
    top = top.groupBy("product").agg(
        F.sum("tonnes").alias("_top"),
        F.array_sort(F.collect_list(F.struct("rank", "destination"))).alias("_ranked"),
    )
    rows = totals.join(top, "product", "left")
    value = F.when(F.col("_total") != 0, F.col("_top") / F.col("_total") * 100)
    return rows.select(
        F.concat_ws("_", "product", F.lit(f"top{k}_destination_share"),
                    F.col("current_year").cast("string")).alias("insight_id"),
        "product",
        F.col("current_year").cast("string").alias("period"),
        value.alias("value"),
        F.array_join(F.transform("_ranked", lambda x: x["destination"]), ", ").alias("top_destinations"),
        F.when(value >= threshold, "high_concentration").otherwise("balanced").alias("direction"),
    )


def destination_yoy(dest_totals: DataFrame, years: DataFrame) -> DataFrame:
    """Both years' volumes per product and destination with change and percent change.

    A destination absent in a year counts 0 there. Empty when either year has
    no rows at all.
    """
    both = _two_years(dest_totals, years)
    cur = F.col("year") == F.col("current_year")
    prev = F.col("year") == F.col("previous_year")
    present = both.agg(F.count_if(cur).alias("_nc"), F.count_if(prev).alias("_np")).filter(
        (F.col("_nc") > 0) & (F.col("_np") > 0))
    g = both.groupBy("product", "destination", "current_year").agg(
        F.coalesce(F.sum(F.when(prev, F.col("tonnes"))), F.lit(0.0)).alias("previous_tonnes"),
        F.coalesce(F.sum(F.when(cur, F.col("tonnes"))), F.lit(0.0)).alias("current_tonnes"),
    )
    g = attach_scalars(g, present.select(F.lit(1).alias("_present")))
    return g.select(
        "product",
        "destination",
        "previous_tonnes",
        "current_tonnes",
        (F.col("current_tonnes") - F.col("previous_tonnes")).alias("change"),
        C.pct_change("current_tonnes", "previous_tonnes").alias("change_pct"),
        "current_year",
    )


def _movers(dyoy: DataFrame, k: int, descending: bool, label: str) -> DataFrame:
    order = F.col("change").desc() if descending else F.col("change").asc()
    top = _top_k(dyoy, ["product"], [order, F.col("destination").asc()], k)
    return top.select(
        F.concat_ws("_", "product", F.lit(label), F.col("rank").cast("string"),
                    F.col("current_year").cast("string")).alias("insight_id"),
        "product",
        F.col("rank").cast("int").alias("rank"),
        "destination",
        "change",
        "change_pct",
        C.growth_class("change_pct").alias("direction"),
        "previous_tonnes",
        "current_tonnes",
        "current_year",
    )


def destination_gainers(dyoy: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest tonnage changes per product, with no sign filter."""
    return _movers(dyoy, k, True, "destination_gain")


def destination_decliners(dyoy: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` smallest tonnage changes per product, with no sign filter."""
    return _movers(dyoy, k, False, "destination_decline")


# ---------------------------------------------------------------- stacking


def _fmt1(c) -> F.Column:
    return F.format_number(c, 1)


def _tonnes_text(c) -> F.Column:
    return F.concat(F.format_number(c, 0), F.lit(" tonnes"))


def market_insights(
    exports: DataFrame,
    production: DataFrame,
    share: DataFrame,
    concentration: DataFrame,
    gainers: DataFrame,
    decliners: DataFrame,
    mix: DataFrame,
    core_products: Sequence[str] = config.CORE_PRODUCTS,
    mix_products: Sequence[str] = config.MIX_PRODUCTS,
) -> DataFrame:
    """Stack the insight kinds into one table with ids, classes, sentences and a gapless order."""
    spark = exports.sparkSession
    null_d = F.lit(None).cast("double")

    def kind(df, metric, category, unit, section, slot, signal, recommendation, narrative, extra=None):
        cols = {c: F.col(c) for c in df.columns}
        out = df.select(
            "insight_id",
            F.lit(category).alias("category"),
            F.lit(metric).alias("metric"),
            "product",
            cols.get("period", F.lit(None).cast("string")).alias("period"),
            cols.get("comparison_period", F.lit(None).cast("string")).alias("comparison_period"),
            F.col("value").cast("double").alias("value"),
            cols.get("comparison_value", null_d).alias("comparison_value"),
            cols.get("change_value", cols.get("change", null_d)).alias("change_value"),
            cols.get("change_pct", null_d).alias("change_pct"),
            F.lit(unit).alias("unit"),
            "direction",
            signal.alias("business_signal"),
            recommendation.alias("recommendation"),
            narrative.alias("narrative"),
            F.lit(section).alias("_section"),
            (F.lit(slot) if extra is None else extra).alias("_slot"),
        )
        return out

    label = F.initcap(F.regexp_replace("product", "_", " "))
    growth_word = F.when(F.col("change_value") > 0, "rose").when(F.col("change_value") < 0, "fell").otherwise("held")
    parts = [
        kind(
            exports, "exports_yoy", "market_growth", "tonnes", 1, 1,
            F.concat(label, F.lit(" exports "), growth_word, F.lit(" "), _fmt1(F.coalesce("change_pct", F.lit(0.0))),
                     F.lit("% year on year in "), F.col("period"), F.lit(".")),
            F.when(F.col("change_value") > 0,
                   F.lit("Check that supply and market access can carry the higher export volume."))
            .otherwise(F.lit("Look for the destinations behind the weaker export volume.")),
            F.concat(label, F.lit(" exports moved from "), _tonnes_text("comparison_value"), F.lit(" in "),
                     F.col("comparison_period"), F.lit(" to "), _tonnes_text("value"), F.lit(" in "), F.col("period"),
                     F.lit(".")),
        ),
        kind(
            production, "production_yoy", "supply", "tonnes", 1, 2,
            F.concat(label, F.lit(" production "), growth_word, F.lit(" year on year in "), F.col("period"), F.lit(".")),
            F.lit("Read production change beside exports to see whether supply or demand leads."),
            F.concat(label, F.lit(" production moved from "), _tonnes_text("comparison_value"), F.lit(" in "),
                     F.col("comparison_period"), F.lit(" to "), _tonnes_text("value"), F.lit(" in "), F.col("period"),
                     F.lit(".")),
        ),
        kind(
            share, "export_share_of_production", "supply_demand_balance", "percentage_points", 1, 3,
            F.concat(label, F.lit(" exports equalled "), F.coalesce(_fmt1("value"), F.lit("an unknown share")),
                     F.lit("% of production in "), F.col("period"), F.lit(".")),
            F.lit("Track the share to see how dependent the product is on export markets."),
            F.concat(label, F.lit(" export share moved "),
                     F.coalesce(_fmt1("change_value"), F.lit("by an unknown amount")),
                     F.lit(" points against "), F.col("comparison_period"), F.lit(".")),
        ),
        kind(
            concentration, "top4_destination_share", "destination_portfolio", "percent", 2, 1,
            F.concat(F.lit("The top destinations took "), F.coalesce(_fmt1("value"), F.lit("an unknown share of")),
                     F.lit("% of "), label, F.lit(" export volume in "), F.col("period"), F.lit(".")),
            F.when(F.col("direction") == "high_concentration",
                   F.lit("Reduce dependence on a few markets by developing the next tier."))
            .otherwise(F.lit("Keep the spread of markets under review.")),
            F.concat(F.lit("Leading "), label, F.lit(" destinations: "), F.coalesce("top_destinations", F.lit("none")),
                     F.lit(".")),
        ),
        kind(
            gainers.withColumn("comparison_value", F.col("previous_tonnes")).withColumn("value", F.col("current_tonnes"))
            .withColumn("period", F.col("current_year").cast("string"))
            .withColumn("comparison_period", (F.col("current_year") - 1).cast("string")),
            "destination_yoy_gain", "destination_portfolio", "tonnes", 3, 0,
            F.concat(F.coalesce("destination", F.lit("An unnamed destination")), F.lit(" changed by "),
                     F.format_number("change", 0), F.lit(" tonnes of "), label, F.lit(".")),
            F.when(F.col("change") > 0, F.lit("Follow up the growing market while demand is strong."))
            .otherwise(F.lit("Even the best mover fell; review the market portfolio.")),
            F.concat(label, F.lit(" to "), F.coalesce("destination", F.lit("an unnamed destination")),
                     F.lit(" moved from "), _tonnes_text("comparison_value"), F.lit(" to "), _tonnes_text("value"),
                     F.lit(".")),
            extra=F.col("rank"),
        ),
        kind(
            decliners.withColumn("comparison_value", F.col("previous_tonnes")).withColumn("value", F.col("current_tonnes"))
            .withColumn("period", F.col("current_year").cast("string"))
            .withColumn("comparison_period", (F.col("current_year") - 1).cast("string")),
            "destination_yoy_decline", "destination_portfolio", "tonnes", 3, 0,
            F.concat(F.coalesce("destination", F.lit("An unnamed destination")), F.lit(" changed by "),
                     F.format_number("change", 0), F.lit(" tonnes of "), label, F.lit(".")),
            F.when(F.col("change") < 0, F.lit("Check prices, access and competition in the weaker market."))
            .otherwise(F.lit("Even the weakest mover grew; no market is in decline.")),
            F.concat(label, F.lit(" to "), F.coalesce("destination", F.lit("an unnamed destination")),
                     F.lit(" moved from "), _tonnes_text("comparison_value"), F.lit(" to "), _tonnes_text("value"),
                     F.lit(".")),
            extra=F.col("rank") + 3,
        ),
        kind(
            mix, "export_mix_share", "product_mix", "percentage_points", 4, 1,
            F.concat(label, F.lit(" made up "), _fmt1("value"), F.lit("% of the basket's tonnes in "), F.col("period"),
                     F.lit(".")),
            F.lit("Plan chilling and freight for the products whose part of the basket is rising."),
            F.concat(label, F.lit(" had a part of "), _fmt1("comparison_value"), F.lit("% in "),
                     F.col("comparison_period"), F.lit(" and of "), _fmt1("value"), F.lit("% in "), F.col("period"),
                     F.lit(".")),
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    order = spark.createDataFrame(
        [(s, p, i) for s in (1, 2, 3) for i, p in enumerate(core_products)]
        + [(4, p, i) for i, p in enumerate(mix_products)],
        "_section int, product string, _product_order int",
    )
    stacked = stacked.join(F.broadcast(order), ["_section", "product"], "inner")
    # The stacked insights are a few rows per product, so one ordered window is cheap.
    w = Window.orderBy("_section", "_product_order", "_slot", "insight_id")
    return stacked.withColumn("sort_order", F.row_number().over(w).cast("int")).select(*INSIGHT_COLUMNS)


# ---------------------------------------------------------------- SQL statements of the results
#
# DuckDB statements that state what the insight kinds return. The comparison
# years fragment already carries the clean export table.


def _growth_case(pct: str) -> str:
    return (f"CASE WHEN {pct} IS NULL OR isnan({pct}) THEN 'not_available' WHEN {pct} >= 10 THEN 'strong_growth' "
            f"WHEN {pct} >= 3 THEN 'growth' WHEN {pct} <= -10 THEN 'strong_decline' "
            f"WHEN {pct} <= -3 THEN 'decline' ELSE 'stable' END")


def _points_case(points: str) -> str:
    return (f"CASE WHEN {points} IS NULL OR isnan({points}) THEN 'not_available' WHEN {points} >= 3 THEN 'rising' "
            f"WHEN {points} <= -3 THEN 'falling' ELSE 'stable' END")


COMPARISON_YEARS_CTE = ANNUAL_MARKET_TOTALS_CTE + r""",
comparison_years AS (
    SELECT CAST(max(year) AS INTEGER) AS current_year, CAST(max(year) - 1 AS INTEGER) AS previous_year
    FROM annual_market_totals
)"""

COMPARISON_YEARS_SQL = "WITH" + COMPARISON_YEARS_CTE + "\nSELECT * FROM comparison_years"


def _yoy_sql(measure: str, suffix: str) -> str:
    pct = "CASE WHEN p.{m} <> 0 THEN (c.{m} / p.{m} - 1) * 100 END".format(m=measure)
    return "WITH" + COMPARISON_YEARS_CTE + f"""
SELECT c.product || '_{suffix}_' || y.current_year AS insight_id, c.product,
       CAST(y.current_year AS VARCHAR) AS period, CAST(y.previous_year AS VARCHAR) AS comparison_period,
       c.{measure} AS value, p.{measure} AS comparison_value, c.{measure} - p.{measure} AS change_value,
       {pct} AS change_pct, {_growth_case(pct)} AS direction
FROM comparison_years y
JOIN annual_market_totals c ON c.year = y.current_year
JOIN annual_market_totals p ON p.year = y.previous_year AND p.product = c.product
WHERE c.product IN ('beef', 'lamb')"""


EXPORTS_YOY_SQL = _yoy_sql("exports_tonnes", "exports_yoy")
PRODUCTION_YOY_SQL = _yoy_sql("production_tonnes", "production_yoy")

EXPORT_SHARE_CHANGE_SQL = "WITH" + COMPARISON_YEARS_CTE + f"""
SELECT c.product || '_export_share_' || y.current_year AS insight_id, c.product,
       c.export_share_pct AS value, p.export_share_pct AS comparison_value,
       c.export_share_pct - p.export_share_pct AS change_value, CAST(NULL AS DOUBLE) AS change_pct,
       {_points_case("(c.export_share_pct - p.export_share_pct)")} AS direction
FROM comparison_years y
JOIN annual_market_totals c ON c.year = y.current_year
JOIN annual_market_totals p ON p.year = y.previous_year AND p.product = c.product
WHERE c.product IN ('beef', 'lamb')"""

PRODUCT_MIX_SHARE_SQL = "WITH" + COMPARISON_YEARS_CTE + f""",
mix AS (
    SELECT year, product, sum(tonnes) AS tonnes FROM clean_exports
    WHERE product IN ('beef', 'lamb', 'mutton') GROUP BY year, product
),
mix_share AS (SELECT year, product, tonnes / sum(tonnes) OVER (PARTITION BY year) * 100 AS share FROM mix),
mix_products AS (SELECT unnest(['beef', 'lamb', 'mutton']) AS product),
shares AS (
    SELECT y.current_year, y.previous_year, m.product,
           coalesce(c.share, 0) AS value, coalesce(p.share, 0) AS comparison_value
    FROM comparison_years y CROSS JOIN mix_products m
    LEFT JOIN mix_share c ON c.year = y.current_year AND c.product = m.product
    LEFT JOIN mix_share p ON p.year = y.previous_year AND p.product = m.product
    WHERE EXISTS (SELECT 1 FROM mix WHERE year = y.current_year)
      AND EXISTS (SELECT 1 FROM mix WHERE year = y.previous_year)
)
SELECT product || '_export_mix_share_' || current_year AS insight_id, product, value, comparison_value,
       value - comparison_value AS change_value, CAST(NULL AS DOUBLE) AS change_pct,
       {_points_case("(value - comparison_value)")} AS direction
FROM shares"""

DESTINATION_TOTALS_CTE = COMPARISON_YEARS_CTE + r""",
destination_year_totals AS (
    SELECT year, product, destination, sum(tonnes) AS tonnes FROM clean_exports
    WHERE product IN ('beef', 'lamb') AND destination IS NOT NULL
    GROUP BY year, product, destination
)"""

DESTINATION_CONCENTRATION_SQL = "WITH" + DESTINATION_TOTALS_CTE + r""",
ranked AS (
    SELECT d.*, y.current_year,
           row_number() OVER (PARTITION BY d.product ORDER BY d.tonnes DESC, d.destination ASC) AS rank
    FROM destination_year_totals d JOIN comparison_years y ON d.year = y.current_year
),
per_product AS (
    SELECT product, current_year, sum(tonnes) AS total,
           sum(tonnes) FILTER (WHERE rank <= 4) AS top,
           string_agg(destination, ', ' ORDER BY rank) FILTER (WHERE rank <= 4) AS top_destinations
    FROM ranked GROUP BY product, current_year
)
SELECT product || '_top4_destination_share_' || current_year AS insight_id, product,
       CASE WHEN total <> 0 THEN top / total * 100 END AS value, top_destinations,
       CASE WHEN total <> 0 AND top / total * 100 >= 60 THEN 'high_concentration' ELSE 'balanced' END AS direction
FROM per_product"""

DESTINATION_YOY_CTE = DESTINATION_TOTALS_CTE + r""",
destination_yoy AS (
    SELECT d.product, d.destination,
           coalesce(sum(d.tonnes) FILTER (WHERE d.year = y.previous_year), 0) AS previous_tonnes,
           coalesce(sum(d.tonnes) FILTER (WHERE d.year = y.current_year), 0) AS current_tonnes,
           y.current_year
    FROM destination_year_totals d JOIN comparison_years y ON d.year IN (y.current_year, y.previous_year)
    WHERE EXISTS (SELECT 1 FROM destination_year_totals WHERE year = y.current_year)
      AND EXISTS (SELECT 1 FROM destination_year_totals WHERE year = y.previous_year)
    GROUP BY d.product, d.destination, y.current_year
)"""

DESTINATION_YOY_SQL = "WITH" + DESTINATION_YOY_CTE + r"""
SELECT product, destination, previous_tonnes, current_tonnes, current_tonnes - previous_tonnes AS change,
       CASE WHEN previous_tonnes <> 0 THEN (current_tonnes / previous_tonnes - 1) * 100 END AS change_pct
FROM destination_yoy"""


def _movers_sql(order: str, label: str) -> str:
    pct = "CASE WHEN previous_tonnes <> 0 THEN (current_tonnes / previous_tonnes - 1) * 100 END"
    return "WITH" + DESTINATION_YOY_CTE + f""",
ranked AS (
    SELECT *, current_tonnes - previous_tonnes AS change, {pct} AS change_pct,
           CAST(row_number() OVER (PARTITION BY product
                                   ORDER BY current_tonnes - previous_tonnes {order}, destination ASC) AS INTEGER)
               AS rank
    FROM destination_yoy
)
SELECT product || '_{label}_' || rank || '_' || current_year AS insight_id, product, rank, destination,
       change, change_pct, {_growth_case("change_pct")} AS direction
FROM ranked WHERE rank <= 3"""


DESTINATION_GAINERS_SQL = _movers_sql("DESC", "destination_gain")
DESTINATION_DECLINERS_SQL = _movers_sql("ASC", "destination_decline")
