"""No release is lost: any order of arrival, repeats, tables in several files and new checkpoints."""

import pytest
from pyspark.sql import functions as F

from drover.operators import clean, forecast
from drover.plans import jobs, steps
from drover.sources.tables import Archive
from drover.streaming import releases

KEY = ["report_month", "destination", "metric_name", "tonnes", "release_month"]


def rows(df):
    return sorted(map(str, df.select(*KEY).collect()))


@pytest.fixture(scope="module")
def archive(spark, small):
    return Archive(spark, small)


@pytest.fixture(scope="module")
def rebuilt(archive):
    return rows(clean.clean_exports(archive.export_obs, archive.metric_catalog))


def test_any_order_repeats_and_restarts_equal_a_rebuild(spark, archive, rebuilt, tmp_path):
    store = str(tmp_path / "store")
    assert releases.applied_releases(spark, store) == [] and releases.current_exports(spark, store).isEmpty()
    months = sorted(r.release_month for r in archive.export_obs.select("release_month").distinct().collect())
    for some in (months[60:], months[:90], months[10:20] + months[100:]):
        releases.apply_releases(archive.export_obs.where(F.col("release_month").isin(some)), archive.metric_catalog, store)
    assert rows(releases.current_exports(spark, store)) == rebuilt
    assert releases.applied_releases(spark, store) == [m for m in months if len(m) == 7]


def test_stream_reads_folders_and_survives_a_new_checkpoint(spark, archive, rebuilt, tmp_path):
    source, store = str(tmp_path / "export_obs.parquet"), str(tmp_path / "store")
    late = F.col("release_month") > "2024-06"
    archive.export_obs.where(late).repartition(2).write.parquet(source)
    releases.run_export_stream(spark, source, archive.metric_catalog, store, str(tmp_path / "first"))
    archive.export_obs.where(~late).repartition(2).write.mode("append").parquet(source)
    releases.run_export_stream(spark, source, archive.metric_catalog, store, str(tmp_path / "second"))
    assert rows(releases.current_exports(spark, store)) == rebuilt


def test_stream_takes_small_files_together(spark, archive, rebuilt, tmp_path):
    source = str(tmp_path / "export_obs.parquet")
    archive.export_obs.repartition(6).write.parquet(source)
    for name, limit, batches in (("together", {}, 1), ("apart", {"max_bytes_per_trigger": 1}, 6)):
        store, log = str(tmp_path / f"{name}_store"), tmp_path / name
        releases.run_export_stream(spark, source, archive.metric_catalog, store, str(log), **limit)
        assert len([c for c in (log / "commits").iterdir() if c.name.isdigit()]) == batches
        assert rows(releases.current_exports(spark, store)) == rebuilt


def test_stream_reads_a_single_file(spark, small, archive, rebuilt, tmp_path):
    store = str(tmp_path / "store")
    releases.run_export_stream(spark, f"{small}/export_obs.parquet", archive.metric_catalog, store, str(tmp_path / "log"))
    assert rows(releases.current_exports(spark, store)) == rebuilt


def test_archives_keep_their_own_tables(spark, small, archive, tmp_path):
    other = str(tmp_path)
    archive.export_obs.where("release_month = '2024-03'").write.parquet(f"{other}/export_obs.parquet")
    archive.metric_catalog.write.parquet(f"{other}/metric_catalog.parquet")
    first = jobs.clean_exports(spark, small)
    count = first.count()
    assert 0 < jobs.clean_exports(spark, other).count() < count == first.count()


def test_sink_writes_only_the_selected_release(spark, small):
    found = steps.run_scoped_sink(spark, small, month="2024-03")
    assert {r.release_month for r in found.select("release_month").distinct().collect()} == {"2024-03"}


def test_four_points_are_refused_whatever_is_selected(spark):
    history = spark.createDataFrame([("beef", i, i % 12 + 1, float(i)) for i in range(4)], "product string, pidx int, season int, y double")
    model = forecast.seasonal_trend_fit(history, ["product"], forecast.MONTHLY)
    with pytest.raises(Exception, match="fewer than 6 points"):
        model.select(forecast.predict(model, F.lit(5), F.lit(1))).collect()
