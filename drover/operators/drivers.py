"""What drives a change in meat production: more animals slaughtered, or heavier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drover.functions import columns as C
from drover.operators.clean import CLEAN_PRODUCTION_CTE

SERIES = ["product", "state"]


def production_change_drivers(production_latest: DataFrame) -> DataFrame:
    """Each state's change in production over a year, split into the effects of slaughter and of weight per head.

    Each effect is the change of one factor times the mean of the other, so the two add up
    to the whole change. Quarters need production and slaughter above 0 in both years.
    """
    production = (F.col("metric_group") == "production") & (F.col("unit") == "tonnes")
    slaughter = (F.col("metric_group") == "slaughter") & (F.col("unit") == "thousand_head")
    quarters = production_latest.groupBy("quarter", *SERIES).agg(
        F.sum(F.when(production, F.col("value"))).alias("tonnes"), F.sum(F.when(slaughter, F.col("value"))).alias("heads"),
    ).where("tonnes > 0 and heads > 0")
    start = C.quarter_label_start("quarter")
    now = quarters.select("*", F.add_months(start, -12).alias("start"), (F.col("tonnes") / F.col("heads")).alias("kg_per_head"))
    then = quarters.select(*SERIES, start.alias("start"), F.col("tonnes").alias("tonnes_before"), F.col("heads").alias("heads_before"),
                           (F.col("tonnes") / F.col("heads")).alias("previous_kg_per_head"))
    change = lambda a, b: F.col(a) - F.col(b)
    mean = lambda a, b: (F.col(a) + F.col(b)) / 2
    return now.join(then, [*SERIES, "start"]).select(
        "quarter", *SERIES, "kg_per_head", "previous_kg_per_head", change("tonnes", "tonnes_before").alias("change_tonnes"),
        (change("heads", "heads_before") * mean("kg_per_head", "previous_kg_per_head")).alias("slaughter_effect_tonnes"),
        (change("kg_per_head", "previous_kg_per_head") * mean("heads", "heads_before")).alias("weight_effect_tonnes"),
    )


# DuckDB statement of the result, over the raw tables.
PRODUCTION_CHANGE_DRIVERS_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r""",
quarters AS (
    SELECT year, CAST(substr(quarter, 6, 1) AS INTEGER) AS q, quarter, product, state,
           sum(value) FILTER (WHERE metric_group = 'production' AND unit = 'tonnes') AS tonnes,
           sum(value) FILTER (WHERE metric_group = 'slaughter' AND unit = 'thousand_head') AS heads
    FROM clean_production GROUP BY ALL HAVING tonnes > 0 AND heads > 0
)
SELECT a.quarter, a.product, a.state, a.tonnes / a.heads AS kg_per_head, b.tonnes / b.heads AS previous_kg_per_head,
       a.tonnes - b.tonnes AS change_tonnes,
       (a.heads - b.heads) * (a.tonnes / a.heads + b.tonnes / b.heads) / 2 AS slaughter_effect_tonnes,
       (a.tonnes / a.heads - b.tonnes / b.heads) * (a.heads + b.heads) / 2 AS weight_effect_tonnes
FROM quarters a JOIN quarters b ON b.product = a.product AND b.state = a.state AND b.year = a.year - 1 AND b.q = a.q"""
