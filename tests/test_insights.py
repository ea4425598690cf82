"""The stacked insight table, its cards and market tags agree with a plain re-derivation from their parts."""

from __future__ import annotations

import math

import pytest

from drover.plans import jobs
from drover.sources.tables import read_table


def _rows(df):
    return {r["insight_id"]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def parts(spark, medium):
    return {
        "exports": _rows(jobs.exports_yoy(spark, medium)),
        "production": _rows(jobs.production_yoy(spark, medium)),
        "share": _rows(jobs.export_share_change(spark, medium)),
        "concentration": _rows(jobs.destination_concentration(spark, medium)),
        "gainers": _rows(jobs.destination_gainers(spark, medium)),
        "decliners": _rows(jobs.destination_decliners(spark, medium)),
        "mix": _rows(jobs.product_mix_share(spark, medium)),
        "year": jobs.comparison_years(spark, medium).collect()[0]["current_year"],
    }


def _expected_order(parts):
    y = parts["year"]
    ids = []
    for p in ("beef", "lamb"):
        ids += [f"{p}_exports_yoy_{y}", f"{p}_production_yoy_{y}", f"{p}_export_share_{y}"]
    ids += [f"{p}_top4_destination_share_{y}" for p in ("beef", "lamb")]
    for p in ("beef", "lamb"):
        ids += [f"{p}_destination_gain_{k}_{y}" for k in (1, 2, 3)]
        ids += [f"{p}_destination_decline_{k}_{y}" for k in (1, 2, 3)]
    ids += [f"{p}_export_mix_share_{y}" for p in ("beef", "lamb", "mutton")]
    present = set().union(*[set(v) for k, v in parts.items() if k != "year"])
    return [i for i in ids if i in present]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_market_insights(spark, medium, parts):
    got = sorted(jobs.market_insights(spark, medium).collect(), key=lambda r: r["sort_order"])
    assert [r["insight_id"] for r in got] == _expected_order(parts)
    assert [r["sort_order"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        for kind in ("exports", "production", "share", "mix"):
            if r["insight_id"] in parts[kind]:
                src = parts[kind][r["insight_id"]]
                for c in ("value", "comparison_value", "change_value", "change_pct"):
                    assert _same(r[c], src[c])
                assert r["direction"] == src["direction"]
        if r["insight_id"] in parts["concentration"]:
            assert r["comparison_value"] is None and r["change_value"] is None
            assert _same(r["value"], parts["concentration"][r["insight_id"]]["value"])


def test_cards_and_market_tags(spark, medium, parts):
    order = _expected_order(parts)[:12]
    cards = jobs.key_findings(spark, medium).collect()
    assert [r["insight_id"] for r in sorted(cards, key=lambda r: r["sort_order"])] == order
    markets = sorted((r["priority"], r["market_code"], r["market_name"])
                     for r in read_table(spark, medium, "market_catalog").collect())
    destinations = {**{k: v["destination"] for k, v in parts["gainers"].items()},
                    **{k: v["destination"] for k, v in parts["decliners"].items()}}
    want = {}
    for r in cards:
        if r["category"] != "destination_portfolio":
            continue
        if r["insight_id"] in parts["concentration"]:
            want[r["insight_id"]] = ("T4", None)
            continue
        d = destinations.get(r["insight_id"])
        hit = next(((code, name) for _, code, name in markets if d is not None and name in d), (None, None))
        want[r["insight_id"]] = hit
    got = {r["insight_id"]: (r["market_code"], r["market_name"])
           for r in jobs.insight_market_tag(spark, medium).collect()}
    assert got == want
