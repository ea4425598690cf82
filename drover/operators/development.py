"""How figures grow with revision, and what that says about months that are still fresh.

The age of a month is the number of months since; a figure known at some age is the one
that the releases up to then give. Growth from each age to the next, measured over all
months that have passed it, is chained into the factor that a fresh month still lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drover.operators.revisions import EXPORT_KEY, latest_by


def _months(later: Column, earlier: Column) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def known_at_each_age(rows: DataFrame) -> DataFrame:
    """``product``, ``report_month``, ``age`` and ``tonnes`` known then, for each age from the first figures to today's.

    ``rows`` are clean export rows of every release with their cell position. Each revision
    of a figure adds its difference to the total of its age, and the totals are summed up;
    decimals keep that exact for figures of up to six decimals.
    """
    release = F.to_date(F.concat("release_month", F.lit("-01")))
    aged = rows.withColumn("age", F.greatest(F.lit(0), _months(release, F.col("report_month"))))
    aged = latest_by(aged, (*EXPORT_KEY, "age"), extra_order=[F.col("tonnes").desc()], together=EXPORT_KEY)
    aged = aged.withColumn("exact", F.col("tonnes").cast("decimal(38,6)"))
    before = F.lag("exact", 1).over(Window.partitionBy(*EXPORT_KEY).orderBy("age"))
    change = aged.withColumn("change", F.col("exact") - F.coalesce(before, F.lit(0)))
    changes = change.groupBy("product", "report_month", "age").agg(F.sum("change").alias("change"), F.max("release_month").alias("newest"))

    # From here on there is one row per product, month and age, so the cells themselves are read once only.
    newest = F.to_date(F.concat(F.max("newest").over(Window.partitionBy()), F.lit("-01")))
    so_far = Window.partitionBy("product", "report_month").orderBy("age")
    totals = changes.withColumns({
        "age_months": F.greatest(F.lit(0), _months(newest, F.col("report_month"))),
        "tonnes": F.sum("change").over(so_far).cast("double"), "following": F.lead("age").over(so_far),
    })
    until = F.coalesce(F.col("following") - 1, "age_months")
    return totals.select("product", "report_month", "age_months", F.explode(F.sequence("age", until)).alias("age"), "tonnes")


def expected_final_exports(known: DataFrame) -> DataFrame:
    """Published tonnes of each month, the growth it can still expect from revision, and the product of both.

    ``known`` comes from :func:`known_at_each_age`. An age that no month has passed yet
    brings no growth.
    """
    following = F.lead("tonnes").over(Window.partitionBy("product", "report_month").orderBy("age"))
    steps = known.withColumn("next", following).where("next is not null")
    growth = steps.groupBy("product", "age").agg((F.sum("next") / F.sum("tonnes")).alias("growth"))
    growth = growth.groupBy("product").agg(F.array_sort(F.collect_list(F.struct("age", "growth"))).alias("growth"))
    ahead = F.filter("growth", lambda step: step["age"] >= F.col("age_months"))
    factor = F.aggregate(F.coalesce(ahead, F.array()), F.lit(1.0), lambda product, step: product * step["growth"])
    latest = known.where("age = age_months").join(growth, "product", "left").withColumn("revision_factor", factor)
    return latest.select(
        "product", "report_month", F.col("age_months").cast("int").alias("age_months"), F.col("tonnes").alias("published_tonnes"),
        "revision_factor", (F.col("tonnes") * F.col("revision_factor")).alias("expected_final_tonnes"),
    )
