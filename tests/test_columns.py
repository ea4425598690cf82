"""Column rules on made-up odd values: white space, titles, numbers, dates and subtotals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from drover.functions import columns as C
from drover.operators import clean


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_and_collapse(spark):
    values = ["  Alpha ", " Beta　", "Gamma\x1c", None, "", " Total  Lamb\t"]
    assert _one(spark, values, C.strip_ws) == ["Alpha", "Beta", "Gamma", None, "", "Total  Lamb"]
    assert _one(spark, values, C.collapse_ws) == ["Alpha", "Beta", "Gamma", None, "", "Total Lamb"]


def test_month_from_title(spark):
    titles = [
        "Revised: January  2024 exports",
        "Meat shipments by market, December 2017",
        "Mayday 2024 then June 2023",
        "june 2024",
        "Report 2024 for March 2021",
        "no month here",
        None,
    ]
    assert _one(spark, titles, C.month_from_title) == [
        dt.date(2024, 1, 1), dt.date(2017, 12, 1), dt.date(2023, 6, 1), None, dt.date(2021, 3, 1), None, None,
    ]


def test_numbers(spark):
    amounts = ["12.5", "-3", ".5", "7.", "1,234.5", "NaN", "12d", "-", "", None, " 4.0 "]
    assert _one(spark, amounts, C.plain_decimal) == [12.5, -3.0, 0.5, 7.0, None, None, None, None, None, None, None]
    assert _one(spark, amounts, C.lenient_decimal)[-1] == 4.0


def test_iso_dates(spark):
    texts = ["2024-03-01", "2024-03-01 00:00:00", " 2024-06-01 ", "n.a.", "2024-02-30", None]
    assert _one(spark, texts, C.iso_date) == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), dt.date(2024, 6, 1),
                                              None, None, None]


@pytest.mark.parametrize("name,subtotal", [
    ("Total Asia", True), ("TOTAL asia", True), ("Other Asia", True), ("Total Aus", True),
    ("All Other Countries", True), ("", True), ("Totalia", False), ("Otherland", False),
    ("ALL OTHER COUNTRIES", False), ("Japan", False), (None, False),
])
def test_subtotals(spark, name, subtotal):
    assert _one(spark, [name], clean.is_subtotal) == [subtotal]


def test_description_split(spark):
    df = spark.createDataFrame([
        ("Meat Produced ; Beef ; Total (State) ;",), ("Slaughtered ;; Cattle ; North ; extra",),
        ("Slaughtered ; Lambs",), ("  Slaughtered ;  Lambs  ; West;",),
    ], "d string")
    got = [tuple(r) for r in df.select(*clean.split_description("d")).collect()]
    assert got == [("Meat Produced", "Beef", "Australia"), ("Slaughtered", "Cattle", "North"),
                   ("Slaughtered", "Lambs", None), ("Slaughtered", "Lambs", "West")]


def test_split_parts(spark):
    texts = ["a ; b c ; d ;", ";a;; b", " a\t; b  c ;;d ", "é ; x", "a  ;  b", ";", "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(C.split_parts("t")).collect()]
    want = [None if t is None else [p.strip() for p in t.split(";") if p.strip()] for t in texts]
    assert got == want
