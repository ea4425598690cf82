"""Data-quality audits of the processed tables and the star schema.

Every audit returns a DataFrame, so it can be stored, compared between runs or
asserted on. Each audit is one scan with a grouped aggregate; none collects
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drover.functions import columns as C
from drover.operators.clean import CLEAN_EXPORTS_CTE, CLEAN_PRODUCTION_CTE
from drover.operators.summary import MARKET_SUMMARY_CTE
from drover.operators.warehouse import (
    FACT_EXPORT_COLUMNS, FACT_PRODUCTION_COLUMNS, STAR_CTE,
)


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and column list of each named table."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.array(*[F.lit(c) for c in df.columns]).alias("columns"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def control_totals(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count of each named table and the sum of the measure named beside it; null measures are skipped."""
    parts = [
        df.agg(F.count("*").alias("row_count"), F.sum(measure).cast("double").alias("control_total"))
        .select(F.lit(name).alias("table_name"), "row_count", "control_total")
        for name, (df, measure) in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def product_coverage(facts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows and date range per product, metric group and unit of each fact."""
    parts = [
        df.groupBy("product", "metric_group", "unit").agg(
            F.count("*").alias("rows"), F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        ).select(F.lit(name).alias("fact"), "product", "metric_group", "unit", "rows", "first_date", "last_date")
        for name, (df, date) in facts.items()
    ]
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def distinct_members(production: DataFrame, exports: DataFrame) -> DataFrame:
    """Distinct states and destinations with the number of members of each type."""
    states = production.select(F.lit("state").alias("member_type"), F.col("state").alias("member"))
    dests = exports.select(F.lit("destination").alias("member_type"), F.col("destination").alias("member"))
    members = states.unionByName(dests).dropna(subset=["member"]).distinct()
    counts = members.groupBy("member_type").agg(F.count("*").alias("member_count"))
    return members.join(F.broadcast(counts), "member_type", "inner").select("member_type", "member", "member_count")


def state_totals(production: DataFrame) -> DataFrame:
    """Total value per state, product, metric group and unit, rounded half away from zero."""
    return production.groupBy("state", "product", "metric_group", "unit").agg(
        C.rounded_sum("value").alias("total"))


def top_flows(exports: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest (destination, product) flows by rounded tonnes, all products."""
    flows = exports.groupBy("destination", "product").agg(C.rounded_sum("tonnes").alias("tonnes"))
    ranked = flows.orderBy(F.col("tonnes").desc(), F.col("destination").asc_nulls_last(),
                           F.col("product").asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col("tonnes").desc(), F.col("destination").asc_nulls_last(), F.col("product").asc_nulls_last())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "destination", "product", "tonnes")


def duplicate_keys(checks: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values seen more than once in each checked table, joined as text with ``|``."""
    parts = []
    for name, (df, keys) in checks.items():
        key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        parts.append(
            df.groupBy(*keys).count().filter(F.col("count") > 1)
            .select(F.lit(name).alias("check_name"), key.alias("key_value"), F.col("count").alias("n"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def superseded_rows(archive: DataFrame, latest: DataFrame, keys: Sequence[str] = ("date", "series_id")) -> DataFrame:
    """Rows beyond the first per key, before and after deduplication."""
    def extra(df, stage):
        return df.groupBy(*keys).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("extra_rows")
        ).select(F.lit(stage).alias("stage"), "extra_rows")
    return extra(archive, "archive").unionByName(extra(latest, "latest"))


def preview(df: DataFrame, fact: str, date: str, place: str, value: str, order, n: int = 20) -> DataFrame:
    """First ``n`` rows in a fixed order, with their position."""
    first = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return first.select(
        F.lit(fact).alias("fact"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col(date).alias("date"),
        "product",
        F.col(place).alias("place"),
        F.col(value).alias("value"),
    )


def period_mapping(exports: DataFrame) -> DataFrame:
    """Distinct release, month, quarter and scope combinations of the clean exports."""
    return exports.select("release_month", "report_month", "quarter", "report_scope").distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of each column, in one scan; nulls are their own value."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])))
    return stacked.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def quarter_totals(production: DataFrame) -> DataFrame:
    """Sum of every row per quarter, product, metric group and unit; states and nation together."""
    return production.groupBy("quarter", "product", "metric_group", "unit").agg(F.sum("value").alias("total"))


def foreign_keys(checks: dict[str, tuple[DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose non-null key has no row in its dimension, per check.

    Dimensions are joined with ``left_anti``; Catalyst broadcasts them when
    their statistics are small and shuffles otherwise.
    """
    parts = []
    for name, (fact, column, dim, dim_key) in checks.items():
        keys = fact.select(F.col(column).alias("_k")).filter(F.col("_k").isNotNull())
        orphans = keys.join(dim.select(F.col(dim_key).alias("_k")), "_k", "left_anti")
        parts.append(orphans.agg(F.count("*").cast("long").alias("orphans"))
                     .select(F.lit(name).alias("check_name"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraints(tables: dict[str, tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Violations of not-null rules (null rows) and primary keys (rows beyond the first per key)."""
    parts = []
    for name, (df, not_null, key) in tables.items():
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        parts.append(nulls.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("not_null").alias("rule"), F.col(c).cast("long").alias("violations"))
            for c in not_null
        ]))))
        dup = df.groupBy(key).count().agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(key).alias("column_name"),
                                F.lit("primary_key").alias("rule"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- SQL statements of the results
#
# DuckDB statements that state what the audits of the clean tables return.

BOTH_CLEAN_CTE = CLEAN_EXPORTS_CTE + "," + CLEAN_PRODUCTION_CTE

PRODUCT_COVERAGE_SQL = "WITH" + BOTH_CLEAN_CTE + r"""
SELECT 'production' AS fact, product, metric_group, unit, count(*) AS rows, min(date) AS first_date,
       max(date) AS last_date
FROM clean_production GROUP BY product, metric_group, unit
UNION ALL
SELECT 'exports', product, metric_group, unit, count(*), min(report_month), max(report_month)
FROM clean_exports GROUP BY product, metric_group, unit"""

DISTINCT_MEMBERS_SQL = "WITH" + BOTH_CLEAN_CTE + r""",
members AS (
    SELECT DISTINCT 'state' AS member_type, state AS member FROM clean_production WHERE state IS NOT NULL
    UNION
    SELECT DISTINCT 'destination', destination FROM clean_exports WHERE destination IS NOT NULL
)
SELECT member_type, member, count(*) OVER (PARTITION BY member_type) AS member_count FROM members"""

STATE_TOTALS_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r"""
SELECT state, product, metric_group, unit, CAST(round(sum(CAST(value AS DECIMAL(38, 6))), 2) AS DOUBLE) AS total
FROM clean_production GROUP BY state, product, metric_group, unit"""

TOP_FLOWS_SQL = "WITH" + CLEAN_EXPORTS_CTE + r""",
flows AS (
    SELECT destination, product, CAST(round(sum(CAST(tonnes AS DECIMAL(38, 6))), 2) AS DOUBLE) AS tonnes
    FROM clean_exports GROUP BY destination, product
)
SELECT CAST(row_number() OVER (ORDER BY tonnes DESC, destination ASC NULLS LAST, product ASC NULLS LAST)
            AS INTEGER) AS rank, destination, product, tonnes
FROM flows
ORDER BY rank
LIMIT 20"""

DUPLICATE_KEYS_SQL = "WITH" + BOTH_CLEAN_CTE + r""",
production_keys AS (
    SELECT 'production_archive' AS check_name,
           concat_ws('|', coalesce(CAST(date AS VARCHAR), ''), coalesce(product, ''), coalesce(metric_group, ''),
                     coalesce(state, ''), coalesce(series_id, '')) AS key_value
    FROM production_archive
    UNION ALL
    SELECT 'production_latest',
           concat_ws('|', coalesce(CAST(date AS VARCHAR), ''), coalesce(product, ''), coalesce(metric_group, ''),
                     coalesce(state, ''), coalesce(series_id, ''))
    FROM clean_production
    UNION ALL
    SELECT 'exports_clean',
           concat_ws('|', coalesce(CAST(report_month AS VARCHAR), ''), coalesce(destination, ''),
                     coalesce(metric_name, ''))
    FROM clean_exports
)
SELECT check_name, key_value, count(*) AS n FROM production_keys GROUP BY check_name, key_value HAVING count(*) > 1"""

SUPERSEDED_ROWS_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r"""
SELECT 'archive' AS stage, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT count(*) AS n FROM production_archive GROUP BY date, series_id)
UNION ALL
SELECT 'latest', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM clean_production GROUP BY date, series_id)"""

PERIOD_MAPPING_SQL = "WITH" + CLEAN_EXPORTS_CTE + r"""
SELECT DISTINCT release_month, report_month, quarter, report_scope FROM clean_exports"""

VALUE_COUNTS_SQL = "WITH" + CLEAN_EXPORTS_CTE + r"""
SELECT 'report_month' AS column_name, CAST(report_month AS VARCHAR) AS value, count(*) AS n
FROM clean_exports GROUP BY 2
UNION ALL SELECT 'product', product, count(*) FROM clean_exports GROUP BY 2
UNION ALL SELECT 'metric_group', metric_group, count(*) FROM clean_exports GROUP BY 2
UNION ALL SELECT 'unit', unit, count(*) FROM clean_exports GROUP BY 2
UNION ALL SELECT 'report_scope', report_scope, count(*) FROM clean_exports GROUP BY 2"""

QUARTER_TOTALS_SQL = "WITH" + CLEAN_PRODUCTION_CTE + r"""
SELECT quarter, product, metric_group, unit, sum(value) AS total
FROM clean_production GROUP BY quarter, product, metric_group, unit"""

PREVIEW_SQL = "WITH" + BOTH_CLEAN_CTE + r"""
SELECT * FROM (
    SELECT 'production' AS fact,
           CAST(row_number() OVER (ORDER BY date, product, state, series_id) AS INTEGER) AS position,
           date, product, state AS place, value
    FROM clean_production
) WHERE position <= 20
UNION ALL
SELECT * FROM (
    SELECT 'exports',
           CAST(row_number() OVER (ORDER BY report_month, product, destination NULLS FIRST, metric_name) AS INTEGER)
               AS position,
           report_month, product, destination, tonnes
    FROM clean_exports
) WHERE position <= 20"""


TABLE_SHAPES_SQL = "WITH" + MARKET_SUMMARY_CTE + r"""
SELECT 'production_latest' AS table_name, count(*) AS row_count,
       ['release_month', 'date', 'quarter', 'quarter_start_date', 'quarter_end_date', 'year', 'product',
        'metric_group', 'unit', 'period_type', 'measure', 'animal', 'state', 'series_type', 'series_id', 'value',
        'source_file'] AS columns
FROM clean_production
UNION ALL
SELECT 'exports_clean', count(*),
       ['release_month', 'report_month', 'year', 'quarter', 'destination', 'metric_name', 'product',
        'metric_group', 'unit', 'period_type', 'report_scope', 'is_cumulative', 'tonnes', 'source_file']
FROM clean_exports
UNION ALL
SELECT 'exports_quarterly', count(*),
       ['year', 'quarter', 'quarter_start_date', 'quarter_end_date', 'destination', 'product', 'metric_group',
        'unit', 'period_type', 'report_scope', 'is_cumulative', 'months_included', 'is_complete_quarter',
        'min_report_month', 'max_report_month', 'source_file_count', 'tonnes']
FROM exports_quarterly
UNION ALL
SELECT 'market_summary', count(*),
       ['quarter', 'product', 'exports_tonnes', 'production_tonnes', 'slaughter_value']
FROM market_summary"""

FOREIGN_KEYS_SQL = "WITH" + STAR_CTE + r"""
SELECT 'fact_production.product' AS check_name, count(*) AS orphans FROM clean_production
WHERE product IS NOT NULL AND product NOT IN (SELECT product_code FROM dim_product)
UNION ALL
SELECT 'fact_production.state', count(*) FROM clean_production
WHERE state IS NOT NULL AND state NOT IN (SELECT state_name FROM dim_state)
UNION ALL
SELECT 'fact_exports.product', count(*) FROM clean_exports
WHERE product IS NOT NULL AND product NOT IN (SELECT product_code FROM dim_product)
UNION ALL
SELECT 'fact_exports.destination', count(*) FROM clean_exports
WHERE destination IS NOT NULL AND destination NOT IN (SELECT destination_name FROM dim_destination)"""


def _constraints_sql() -> str:
    exempt = {"product_category", "measure", "animal", "series_type", "series_id"}
    fact_sources = {
        "fact_production": ("clean_production", FACT_PRODUCTION_COLUMNS, "production_id"),
        "fact_exports": ("clean_exports", FACT_EXPORT_COLUMNS, "export_id"),
    }
    parts = []
    for table, cols, key in (("dim_product", ("product_code", "product_name"), "product_code"),
                             ("dim_state", ("state_name", "country_name"), "state_name"),
                             ("dim_destination", ("destination_name",), "destination_name")):
        for c in cols:
            source = {"product_name": "product_code", "country_name": "'Australia'"}.get(c, c)
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {source} IS NULL) AS violations FROM {table}")
        parts.append(f"SELECT '{table}', '{key}', 'primary_key', count(*) - count(DISTINCT {key}) "
                     f"- CASE WHEN count(*) FILTER (WHERE {key} IS NULL) > 0 THEN 1 ELSE 0 END FROM {table}")
    for table, (source, cols, key) in fact_sources.items():
        for c in cols:
            if c in exempt or c == key:
                continue
            column = "release_month" if c == "folder_month" else c
            parts.append(f"SELECT '{table}', '{c}', 'not_null', count(*) FILTER (WHERE {column} IS NULL) "
                         f"FROM {source}")
        parts.append(f"SELECT '{table}', '{key}', 'not_null', 0 FROM {source} LIMIT 1")
        parts.append(f"SELECT '{table}', '{key}', 'primary_key', 0 FROM {source} LIMIT 1")
    return "WITH" + STAR_CTE + "\n" + "\nUNION ALL\n".join(f"({p})" for p in parts)


CONSTRAINTS_SQL = _constraints_sql()
