"""Star schema: three dimensions and two facts with surrogate keys in load order.

Surrogate keys number fact rows 1..n in a fixed total order without a global
single-partition window. The rows are sorted with a range-partitioned sort,
whose sampled bounds split even a period that holds a third of all rows over
many tasks; each row's position inside its sorted partition plus the count
of rows in the partitions before it is its key. The per-partition counts are
one row per partition, a table bounded by the shuffle partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover import config
from drover.operators.clean import CLEAN_EXPORTS_CTE, CLEAN_PRODUCTION_CTE
from drover.sources.storage import sort_partitions, write_once

FACT_PRODUCTION_COLUMNS = (
    "production_id", "folder_month", "date", "quarter", "year", "product", "metric_group", "unit", "measure",
    "animal", "state", "series_type", "series_id", "value", "source_file",
)
FACT_EXPORT_COLUMNS = (
    "export_id", "folder_month", "report_month", "destination", "metric_name", "product", "metric_group",
    "unit", "tonnes", "source_file",
)


def dim_product(production: DataFrame, exports: DataFrame) -> DataFrame:
    """Distinct products of both facts with display names; category ``meat``."""
    codes = production.select("product").unionByName(exports.select("product")).dropna().distinct()
    names = F.create_map(*[F.lit(x) for pair in config.PRODUCT_NAMES for x in pair])
    return codes.select(
        F.col("product").alias("product_code"),
        F.coalesce(F.element_at(names, F.col("product")), F.initcap(F.regexp_replace("product", "_", " ")))
        .alias("product_name"),
        F.lit("meat").alias("product_category"),
    )


def dim_state(production: DataFrame) -> DataFrame:
    """Distinct non-null states, national row included, with the country."""
    return production.select(F.col("state").alias("state_name")).dropna().distinct().select(
        "state_name", F.lit(config.NATIONAL_STATE).alias("country_name"))


def dim_destination(exports: DataFrame) -> DataFrame:
    """Distinct non-null destinations exactly as cleaned."""
    return exports.select(F.col("destination").alias("destination_name")).dropna().distinct()


def surrogate_key(df: DataFrame, name: str, order: Sequence[Column]) -> DataFrame:
    """Number rows 1..n in ``order``, which must be a total order of the rows.

    The sorted rows are stored with their partition and position, so the count
    pass and the numbering pass read the same partitions even if an executor is
    lost in between.
    """
    tagged = df.repartitionByRange(sort_partitions(df), *order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_pos"))
    tagged = write_once(tagged, "sorted")
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sorted partition, so this ordered window and the broadcast stay small.
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part", "inner")
    return keyed.select((F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias(name),
                        *[tagged[c] for c in df.columns])


def fact_production(production_latest: DataFrame) -> DataFrame:
    """Production fact numbered in (date, product, metric_group, state, series_id) order."""
    keyed = surrogate_key(
        production_latest,
        "production_id",
        [F.col(c).asc_nulls_first() for c in ("date", "product", "metric_group", "state", "series_id",
                                              "release_month", "source_file")],
    )
    return keyed.withColumnRenamed("release_month", "folder_month").select(*FACT_PRODUCTION_COLUMNS)


def fact_exports(exports_clean: DataFrame) -> DataFrame:
    """Export fact numbered in (report_month, product, destination, metric_name) order, nulls first."""
    keyed = surrogate_key(
        exports_clean,
        "export_id",
        [F.col(c).asc_nulls_first() for c in ("report_month", "product", "destination", "metric_name")],
    )
    return keyed.withColumnRenamed("release_month", "folder_month").select(*FACT_EXPORT_COLUMNS)


# ---------------------------------------------------------------- SQL statements of the results

BOTH_CLEAN_CTE = CLEAN_EXPORTS_CTE + "," + CLEAN_PRODUCTION_CTE

DIM_PRODUCT_SQL = "WITH" + BOTH_CLEAN_CTE + r""",
codes AS (SELECT product FROM clean_production UNION SELECT product FROM clean_exports)
SELECT product AS product_code,
       CASE product WHEN 'beef' THEN 'Beef' WHEN 'lamb' THEN 'Lamb' WHEN 'mutton' THEN 'Mutton'
            WHEN 'all_meat' THEN 'All Meat'
            ELSE (SELECT string_agg(upper(substr(w, 1, 1)) || lower(substr(w, 2)), ' ')
                  FROM unnest(string_split(replace(product, '_', ' '), ' ')) AS t(w)) END AS product_name,
       'meat' AS product_category
FROM codes WHERE product IS NOT NULL"""

DIM_STATE_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r"""
SELECT DISTINCT state AS state_name, 'Australia' AS country_name FROM clean_production WHERE state IS NOT NULL"""

DIM_DESTINATION_SQL = "WITH" + CLEAN_EXPORTS_CTE + r"""
SELECT DISTINCT destination AS destination_name FROM clean_exports WHERE destination IS NOT NULL"""

FACT_PRODUCTION_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r"""
SELECT row_number() OVER (ORDER BY date, product, metric_group, state NULLS FIRST, series_id NULLS FIRST)
           AS production_id,
       release_month AS folder_month, date, quarter, year, product, metric_group, unit, measure, animal, state,
       series_type, series_id, value, source_file
FROM clean_production"""

FACT_EXPORTS_SQL = "WITH" + CLEAN_EXPORTS_CTE + r"""
SELECT row_number() OVER (ORDER BY report_month NULLS FIRST, product NULLS FIRST, destination NULLS FIRST,
                                   metric_name NULLS FIRST) AS export_id,
       release_month AS folder_month, report_month, destination, metric_name, product, metric_group, unit,
       tonnes, source_file
FROM clean_exports"""

STAR_CTE = BOTH_CLEAN_CTE + r""",
dim_product AS (
    SELECT product AS product_code FROM (SELECT product FROM clean_production UNION SELECT product FROM clean_exports)
    WHERE product IS NOT NULL
),
dim_state AS (SELECT DISTINCT state AS state_name FROM clean_production WHERE state IS NOT NULL),
dim_destination AS (SELECT DISTINCT destination AS destination_name FROM clean_exports WHERE destination IS NOT NULL)"""
