"""Readers for the published tables of a release archive.

A release archive is a folder of Parquet tables: the raw observations of every
export report and production workbook, the file listing and cell grids of the
workbooks themselves, and three small lookups. Schemas are declared, never
inferred, and columns are pruned by Catalyst from what each job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EXPORT_OBS = T.StructType([
    T.StructField("release_month", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("report_title", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("destination", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("amount", T.StringType()),
])

PRODUCTION_OBS = T.StructType([
    T.StructField("release_month", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("series_type", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("value_text", T.StringType()),
])

RELEASE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("archive_root", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("sheet_names", T.ArrayType(T.StringType())),
    T.StructField("byte_size", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

GRID_CELLS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

WORKBOOK_CATALOG = T.StructType([
    T.StructField("stem", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("unit", T.StringType()),
])

METRIC_CATALOG = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("unit", T.StringType()),
])

MARKET_CATALOG = T.StructType([
    T.StructField("market_code", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

SCHEMAS = {
    "export_obs": EXPORT_OBS,
    "production_obs": PRODUCTION_OBS,
    "release_files": RELEASE_FILES,
    "grid_cells": GRID_CELLS,
    "workbook_catalog": WORKBOOK_CATALOG,
    "metric_catalog": METRIC_CATALOG,
    "market_catalog": MARKET_CATALOG,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one published table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Archive:
    """Lazy handles on the tables of one release archive folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
