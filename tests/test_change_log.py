"""The change log leads to the market summary as it was known at any release."""

from __future__ import annotations

import pytest

from drover.operators import change_log
from drover.plans import jobs


@pytest.mark.parametrize("as_of", ["2017-03", "2021-06", "2026-06"])
def test_last_changes_give_the_summary_of_the_time(spark, small, as_of):
    changes = sorted(jobs.market_summary_changes(spark, small).collect(), key=lambda r: r.release_month)
    figures = {}
    for r in changes:
        key = r.quarter, r["product"], r.measure
        assert r.old_value == figures.get(key) != r.new_value
        if r.release_month <= as_of:
            figures[key] = r.new_value
        else:
            break
    summary = jobs.as_of_market_summary(spark, small, as_of).collect()
    want = {(r.quarter, r["product"], m): r[m] for r in summary for m in change_log.MEASURES if r[m] is not None}
    assert {k: v for k, v in figures.items() if v is not None} == pytest.approx(want, abs=0.00051)


def test_a_figure_moves_leaves_and_returns(spark):
    exports = [
        ("2020-02", "a_m57dest", 100.0), ("2020-02", "a_m57dest", 100.0),  # repeated row
        ("2020-03", "b_m57dest", 100.0),  # confirmed, no change
        ("2020-04", "c_c57dest", 900.0),  # a cumulative figure replaces it, so the quarter has none
        ("2020-05", "d_m57dest", 120.5),
    ]
    exports = spark.createDataFrame(exports, "release_month string, source_file string, tonnes double").selectExpr(
        "*", "date'2020-01-01' report_month", "'2020Q1' quarter", "'Japan' destination", "'Beef' metric_name", "'beef' product",
        "if(source_file like '%m57%', 'monthly_flow', 'calendar_ytd') report_scope", "if(source_file like '%m57%', 0, 1) is_cumulative",
        "1 col_idx", "1 row_idx")
    heads = spark.createDataFrame([("2020-01", 7.0), ("2020-05", 8.0)], "release_month string, value double").selectExpr(
        "*", "date'2020-03-01' date", "'2020Q1' quarter", "'beef' product", "'slaughter' metric_group", "'thousand_head' unit",
        "'Australia' state", "'s1' series_id", "'f' source_file", "1 col_idx", "1 row_idx")
    found = change_log.market_summary_changes(exports, heads).collect()
    assert sorted((r.release_month, r.measure, r.old_value, r.new_value) for r in found) == [
        ("2020-02", "exports_tonnes", None, 100.0), ("2020-02", "slaughter_value", None, 7.0),
        ("2020-04", "exports_tonnes", 100.0, None), ("2020-04", "slaughter_value", 7.0, None),
        ("2020-05", "exports_tonnes", None, 120.5), ("2020-05", "slaughter_value", None, 8.0)]
