"""Keeping the clean export table current as releases arrive.

The stored table holds the clean cells of every release with their cell position,
partitioned by release. Which of them is the latest is settled on reading, so releases
may arrive in any order, and an older one never replaces a newer one.

* :func:`apply_releases` writes whole releases. Each replaces its own partition only, so
  a repeated release changes nothing, and the partitions tell which releases are applied.
* :func:`run_export_stream` appends cells from a Structured Streaming source, where one
  release can span several micro-batches. A micro-batch replayed after a failure repeats
  rows, and of these reading takes one.

No watermark applies: a release may restate any past month.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from drover.operators.clean import CLEAN_EXPORT_SCHEMA, EXPORT_COLUMNS, EXPORT_ROW_COLUMNS, export_rows
from drover.operators.revisions import latest_release_exports
from drover.sources.tables import EXPORT_OBS


def stored_rows(spark: SparkSession, store: str) -> DataFrame:
    """Clean cells of all stored releases; none if nothing is stored yet."""
    try:
        return spark.read.schema(CLEAN_EXPORT_SCHEMA).parquet(store).select(*EXPORT_ROW_COLUMNS)
    except AnalysisException:
        return spark.createDataFrame([], CLEAN_EXPORT_SCHEMA)


def applied_releases(spark: SparkSession, store: str) -> list[str]:
    """Releases in the store, in order."""
    return sorted(r["release_month"] for r in stored_rows(spark, store).select("release_month").distinct().collect())


def current_exports(spark: SparkSession, store: str) -> DataFrame:
    """The clean export table: of each figure the row of the latest stored release."""
    return latest_release_exports(stored_rows(spark, store)).select(*EXPORT_COLUMNS)


def apply_releases(export_obs: DataFrame, metric_catalog: DataFrame, store: str) -> None:
    """Write the releases in ``export_obs``, each complete, over what the store has of them."""
    rows = export_rows(export_obs, metric_catalog).select(*EXPORT_ROW_COLUMNS)
    # Few files a release, and several for one that is too large for one task.
    writer = rows.hint("rebalance", "release_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("release_month").parquet(store)


def run_export_stream(
    spark: SparkSession,
    source: str,
    metric_catalog: DataFrame,
    store: str,
    checkpoint: str,
    max_bytes_per_trigger: int = 256 << 20,
) -> None:
    """Stream raw export cells from a Parquet table, one file or a folder of them, into the store until it is drained.

    A micro-batch takes files up to ``max_bytes_per_trigger``, and one at least, so an archive
    of many small reports needs no more batches than its size calls for.
    """

    def append(batch: DataFrame, _: int) -> None:
        rows = export_rows(batch, metric_catalog).select(*EXPORT_ROW_COLUMNS)
        rows.hint("rebalance", "release_month").write.mode("append").partitionBy("release_month").parquet(store)

    # As a pattern, the path may name a file as well as a folder; a plain path must be a folder here.
    pattern = f"{source[:-1]}[{source[-1]}]"
    cells = spark.readStream.schema(EXPORT_OBS).option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(pattern)
    query = cells.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
