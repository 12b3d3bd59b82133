"""Scalar column functions against hand-made rows and the plain-Python models."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from tests import models


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_price_cleaning_edge_cases(spark):
    texts = ["$1,250.00", "-$40", "1.234,50", "1e3", "5.", ".5", None, "", "free", ".", "1.2.3", "  USD 120.00 "]
    got = _one(spark, C.parse_amount("p"), [(t,) for t in texts], "p string")
    assert got == [1250.0, 40.0, 1.2345, 13.0, 5.0, 0.5, None, None, None, None, None, 120.0]
    usable = _one(spark, F.col("p").isNotNull() & C.has_numeric_text("p"), [(t,) for t in texts], "p string")
    assert usable == [True, True, True, True, True, True, False, False, False, True, True, True]


def test_strict_price_raises(spark):
    import pytest

    df = spark.createDataFrame([("1.2.3",)], "p string")
    with pytest.raises(Exception):
        df.select(C.parse_amount("p", strict=True)).collect()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,$-e ab€", max_size=8), min_size=1, max_size=20))
def test_price_matches_model(spark, texts):
    got = _one(spark, C.parse_amount("p"), [(t,) for t in texts], "p string")
    assert got == [models.price_value(t) for t in texts]


def test_fare_examples(spark):
    rows = [(7.0, 20.0), (20.0, 7.0), (5.0, 15.0), (0.0, 0.0), (-2.0, 0.0), (None, 10.0)]
    got = _one(spark, C.estimate_fare("m", "t"), rows, "m double, t double")
    assert got == [30.5, 56.5, 23.0, 3.0, -2.0, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.floats(-1e6, 1e6), st.floats(-1e6, 1e6)), min_size=1, max_size=20))
def test_fare_matches_model(spark, rows):
    got = _one(spark, C.estimate_fare("m", "t"), rows, "m double, t double")
    for g, (m, t) in zip(got, rows):
        assert math.isclose(g, models.fare(m, t), rel_tol=1e-12, abs_tol=1e-9)


def _page(spark, html, status=200, error=None):
    df = spark.createDataFrame([(status, error, html)], "s int, e string, h string")
    ok = C.is_success("s", "e")
    r = df.select(
        F.when(ok, C.page_description("h")),
        F.when(ok, C.page_reviews("h")),
        F.when(ok, C.page_rating("h")),
    ).first()
    return tuple(r)


def test_page_extraction_cases(spark):
    assert _page(spark, '"metaDescription":"a · b"')[0] == "a · b"
    assert _page(spark, '"metaDescription":"a · b · c · d"')[0] == "c · d"
    assert _page(spark, '"metaDescription":"a · b · "')[0] == ""
    assert _page(spark, '"metaDescription":"x\\ny"')[0] == "x y"
    assert _page(spark, '"metaDescription":"say \\"hi\\""')[0] == "say \\"
    assert _page(spark, '"metaDescription":""')[0] == "Description not found"
    assert _page(spark, "<p>nothing</p>")[0] == "Description not found"
    assert _page(spark, '"reviewCount":12,"reviewCount":40')[1] == "12"
    assert _page(spark, '"reviewCount": 5')[1] == "N/A"
    assert _page(spark, '"starRating":4.90')[2] == "4.90"
    assert _page(spark, '"starRating":null')[2] == "N/A"
    # Arabic-Indic digits count as digits.
    assert _page(spark, '"starRating":٤.٥')[2] == "٤.٥"
    assert _page(spark, '"metaDescription":"","metaDescription":"second"')[0] == "second"


def test_status_messages(spark):
    rows = [(404, None, "x"), (204, None, ""), (None, "timed out", None), (200, None, '"starRating":4.5')]
    df = spark.createDataFrame(rows, "s int, e string, h string")
    summary = C.format_summary(C.page_description("h"), C.page_reviews("h"), C.page_rating("h"))
    got = [r[0] for r in df.select(C.status_message("s", "e", summary)).collect()]
    assert got[0] == "Request failed with status code: 404"
    assert got[1] == "Request failed with status code: 204"
    assert got[2] == "Request error: timed out"
    assert got[3] == "Description: Description not found\n\nReviews: N/A\nRating: 4.5 stars"


def test_blank_text(spark):
    # Made-up ids: blank variants and padded ones.
    texts = [None, "", " \t", " ", "　\n", "c1", "  c1 "]
    got = _one(spark, C.is_blank("t"), [(t,) for t in texts], "t string")
    assert got == [True, True, True, True, True, False, False]


def test_utc_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-01T23:30:00Z",)], "t string").select(F.col("t").cast("timestamp").alias("ts"))
        r = df.select(C.utc_date("ts").cast("string"), F.unix_micros(C.utc_hour_start("ts"))).first()
        assert r[0] == "2026-03-01"
        assert r[1] == 1772407800000000 - 30 * 60 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
