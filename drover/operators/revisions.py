"""Revision resolution: keep the latest release of every published figure.

Releases repeat and revise earlier figures. For each business key the row of
the latest release wins; ties within a release go to the greatest file name,
then column, then row of the underlying cell, so the winner never depends on
input order.

Rows are dealt out by key before they are ranked, so only the shuffled
partitions are sorted. Their number follows the rows of the tables read, so a task
sorts no more in a large archive than in a small one.

:func:`revision_impact` measures how much each release changed figures that
an earlier release had already published, :func:`release_lateness` how long
each month's figures took to settle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover.sources import storage

# The column with the most values comes first: it settles nearly all comparisons when rows are sorted by key.
PRODUCTION_KEY = ("series_id", "date")
EXPORT_KEY = ("destination", "report_month", "metric_name")
RELEASE_ORDER = ("release_month", "source_file", "col_idx", "row_idx")


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = RELEASE_ORDER,
    extra_order: Sequence[Column] = (),
    together: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (all descending).

    ``together`` names the first few of the keys, if rows that are equal in these are to
    stay in one partition for a later window over them; that then needs no shuffle of its own.
    """
    dealt = df.repartition(storage.sort_partitions(df), *(together or keys))
    by = keys
    if together is None:
        # Most rows are put in order by one number, without a look at their texts.
        dealt, by = dealt.withColumn("_key", F.xxhash64(*keys)), ("_key", *keys)
    w = Window.partitionBy(*by).orderBy(*[F.col(c).desc_nulls_last() for c in order], *extra_order)
    return dealt.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank", "_key")


def latest_release_production(obs: DataFrame, keys: Sequence[str] = PRODUCTION_KEY) -> DataFrame:
    """Latest revision per (date, series_id) of typed production observations."""
    return latest_by(obs, keys, extra_order=[F.col("value").desc_nulls_last()])


def latest_release_exports(rows: DataFrame, keys: Sequence[str] = EXPORT_KEY) -> DataFrame:
    """Latest revision per (report_month, destination, metric_name) of clean export rows."""
    return latest_by(rows, keys, extra_order=[F.col("tonnes").desc_nulls_last()])


def release_figures(rows: DataFrame, keys: Sequence[str] = EXPORT_KEY) -> DataFrame:
    """Each release's own figure per key, and ``previous``, that of the latest earlier release with the key.

    ``rows`` are clean export rows of every release with their cell position.
    Within a release the row that wins the release order stands for the key.
    Rows are reduced to one per release and key before the comparison, so a
    key never has more rows in a task than there are releases.
    """
    within = F.struct(*[c for c in RELEASE_ORDER if c != "release_month"], "tonnes")
    figures = rows.groupBy(*keys, "release_month").agg(F.max_by("tonnes", within).alias("tonnes"))
    w = Window.partitionBy(*keys).orderBy("release_month")
    return figures.withColumn("previous", F.lag("tonnes").over(w))


def revision_impact(rows: DataFrame, keys: Sequence[str] = EXPORT_KEY) -> DataFrame:
    """Per release: keys it revised, keys it left unchanged and the net change, against earlier releases.

    Keys a release publishes for the first time are not compared.
    """
    seen = F.col("previous").isNotNull()
    return release_figures(rows, keys).groupBy("release_month").agg(
        F.count_if(seen & (F.col("tonnes") != F.col("previous"))).cast("long").alias("revised_keys"),
        F.count_if(seen & (F.col("tonnes") == F.col("previous"))).cast("long").alias("unchanged_keys"),
        F.coalesce(F.sum(F.when(seen, F.col("tonnes") - F.col("previous"))), F.lit(0.0)).alias("net_change_tonnes"),
    )


def release_lateness(rows: DataFrame) -> DataFrame:
    """Per report month: how many later releases restated it, and how late its final figures came.

    The final release is the latest that brought a new or a changed figure;
    repeating figures, or leaving some out, does not make a month later.
    """
    news = F.col("previous").isNull() | (F.col("tonnes") != F.col("previous"))
    months = release_figures(rows).groupBy("report_month").agg(
        F.min("release_month").alias("first_release"),
        (F.count_distinct("release_month") - 1).alias("restating_releases"),
        F.max(F.when(news, F.col("release_month"))).alias("final_release"),
    )
    final = F.to_date(F.concat("final_release", F.lit("-01")))
    late = (F.year(final) - F.year("report_month")) * 12 + F.month(final) - F.month("report_month")
    return months.withColumn("months_to_final", late.cast("int"))
