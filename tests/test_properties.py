"""Property tests: random call arguments and random page texts, Spark against the Python models."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.plans import calls as K
from tests import models

KEYS = ["area", "kind", "zip_code", "miles", "minutes", "listing_id", "extra", "Area"]
FUNCTIONS = ["mean_price", "listing_count", "mean_distance", "estimate_fare", "page_summary", "Mean_Price", "", "route_eta"]

json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**65), max_value=2**65),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.text(alphabet="ab é\"\\", max_size=5),
    st.lists(st.integers(0, 3), max_size=2),
)


def _encode(obj: dict, pretty: bool) -> str:
    return json.dumps(obj, indent=2 if pretty else None, ensure_ascii=pretty)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(FUNCTIONS),
            st.one_of(
                st.dictionaries(st.sampled_from(KEYS), json_values, max_size=3),
                st.sampled_from(["{broken", "null", "[1]", "\"text\"", "", "{}"]),
                st.none(),
            ),
            st.booleans(),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_validation_matches_model(spark, cases):
    # Made-up calls: random argument objects, some malformed.
    rows = []
    for i, (fn, args, pretty) in enumerate(cases):
        text = _encode(args, pretty) if isinstance(args, dict) else args
        rows.append((i, fn, text))
    df = spark.createDataFrame(rows, "call_id bigint, function_name string, arguments string")
    got = {r["call_id"]: r["error"] for r in K.validated_calls(df).collect()}
    for i, fn, text in rows:
        assert got[i] == models.call_error(fn, text), (fn, text, got[i])


segments = st.lists(st.text(alphabet="ab \\n·", min_size=0, max_size=4), min_size=1, max_size=5)
page_parts = st.lists(
    st.one_of(
        segments.map(lambda s: '"metaDescription":"' + " · ".join(s) + '"'),
        st.text(alphabet="0123456789٤٥", min_size=0, max_size=4).map(lambda d: '"reviewCount":' + d),
        st.text(alphabet="0123456789.٤", min_size=0, max_size=5).map(lambda d: '"starRating":' + d),
        st.sampled_from(['"reviewCount": 5', '"starRating":null', "<!-- metaDescription -->", ",", "{", "}"]),
        st.text(alphabet='ab"x', max_size=4),
    ),
    max_size=6,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(page_parts.map("".join), min_size=1, max_size=15))
def test_page_fields_match_model(spark, htmls):
    # Made-up page bodies built from marker fragments.
    df = spark.createDataFrame([(h,) for h in htmls], "h string")
    got = df.select(C.page_description("h"), C.page_reviews("h"), C.page_rating("h")).collect()
    for h, g in zip(htmls, got):
        want = models.page_fields({"status_code": 200, "error": None, "html": h})[:3]
        assert tuple(g) == want, (h, tuple(g), want)


def _csv_field(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"'


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.text(alphabet='ab ,"\r\n\té€', max_size=8)),
            st.one_of(st.none(), st.text(alphabet='x "\n;', max_size=5)),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_csv_round_trip_keeps_every_text(spark, rows):
    import os
    import tempfile

    from sparkcalls.sources.csv import read_csv

    folder = tempfile.mkdtemp(prefix="sparkcalls-csv-")
    # Made-up texts: quotes, separators, line breaks, padding, NULL and empty.
    lines = ['"n","a","b"'] + [",".join([_csv_field(str(i)), _csv_field(a), _csv_field(b)]) for i, (a, b) in enumerate(rows)]
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    got = {r["n"]: (r["a"], r["b"]) for r in read_csv(spark, folder, schema="n int, a string, b string").collect()}
    assert got == {i: row for i, row in enumerate(rows)}
