"""Call-log jobs against the plain-Python signature model over the same tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from sparkcalls.plans import calls as K
from tests import models
from tests.conftest import load_pandas
from tests.helpers import assert_rows_match, by_key, none_if_nan


@pytest.fixture(scope="module", params=["odd", "mid"])
def tables(request, odd_dir, mid_dir):
    return {"odd": odd_dir, "mid": mid_dir}[request.param]


def _calls(tables_dir):
    pdf = load_pandas(tables_dir, "tool_calls")
    uniq = {}
    for r in pdf.to_dict("records"):
        r = {k: none_if_nan(v) for k, v in r.items()}
        uniq[r["call_id"]] = r
    return uniq


def test_validation_matches_model(spark, tables):
    calls = _calls(tables)
    got = by_key(K.call_validation(spark, tables).collect(), ["call_id"])
    want = {(i,): {"error": models.call_error(r["function_name"], r["arguments"])} for i, r in calls.items()}
    assert_rows_match(got, want, ["error"])


def test_hand_made_signature_cases(spark):
    # Made-up calls covering each rule and its edge cases.
    rows = [
        (1, "mean_price", '{"area": "Old Mill"}', None),
        (2, "Mean_Price", '{"area": "Old Mill"}', "unknown_function"),
        (3, "mean_price", None, "malformed_arguments"),
        (4, "mean_price", "{broken", "malformed_arguments"),
        (5, "mean_price", "[1, 2]", "malformed_arguments"),
        (6, "mean_price", '{"area": "x", "extra": 1}', "unknown_argument"),
        (7, "listing_count", '{"area": "x"}', "missing_argument"),
        (8, "mean_distance", '{"zip_code": "10001"}', "wrong_type"),
        (9, "mean_distance", '{"zip_code": 10001.0}', "wrong_type"),
        (10, "mean_distance", '{"zip_code": 1e4}', "wrong_type"),
        (11, "mean_distance", '{"zip_code": 3000000000}', "wrong_type"),
        (12, "page_summary", '{"listing_id": 3000000000}', None),
        (13, "estimate_fare", '{"minutes": 20, "miles": 7.5}', None),
        (14, "estimate_fare", '{"miles": "twenty", "minutes": 1}', "wrong_type"),
        (15, "mean_price", '{"area": null}', None),
        (16, "mean_price", '{\n  "\\u0061rea": "Caf\\u00e9"\n}', None),
        (17, "", "{}", "unknown_function"),
        (18, "page_summary", "{}", "missing_argument"),
        (19, "mean_price", "null", "malformed_arguments"),
        (20, "estimate_fare", '{"miles": true, "minutes": 1}', "wrong_type"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "call_id bigint, function_name string, arguments string")
    got = {r["call_id"]: r["error"] for r in K.validated_calls(df).collect()}
    for i, fn, args, want in rows:
        assert got[i] == want, (i, fn, args, got[i])
        assert models.call_error(fn, args) == want, (i, "model")
    dec = {r["call_id"]: r for r in K.decode_calls(df).collect()}
    assert dec[16]["area"] == "Café"
    assert dec[13]["miles"] == 7.5 and dec[13]["minutes"] == 20.0
    assert dec[12]["listing_id"] == 3000000000
    assert dec[15]["area"] is None


def test_decode_matches_model(spark, tables):
    calls = _calls(tables)
    got = by_key(K.call_argument_decode(spark, tables).collect(), ["call_id"])
    want = {}
    for i, r in calls.items():
        if models.call_error(r["function_name"], r["arguments"]) is None:
            want[(i,)] = models.decode(r["function_name"], r["arguments"])
    assert_rows_match(got, want, ["area", "kind", "zip_code", "miles", "minutes", "listing_id"])


def _facts(tables_dir):
    listings = load_pandas(tables_dir, "listings").to_dict("records")
    prices = defaultdict(list)
    counts = defaultdict(int)
    for r in listings:
        a, k = none_if_nan(r["neighbourhood_cleansed"]), none_if_nan(r["room_type"])
        v = models.price_value(none_if_nan(r["price"]))
        if a is not None and v is not None:
            prices[a].append(v)
        if a is not None and k is not None:
            counts[(a, k)] += 1
    dist = defaultdict(list)
    for r in load_pandas(tables_dir, "trips").to_dict("records"):
        z, d = none_if_nan(r["pickup_zip"]), none_if_nan(r["trip_distance"])
        if z is not None and d is not None:
            dist[int(z)].append(d)
    latest = {}
    for r in load_pandas(tables_dir, "listing_pages").to_dict("records"):
        r = {k: none_if_nan(v) for k, v in r.items()}
        cur = latest.get(r["listing_id"])
        if cur is None or r["fetched_at"] > cur["fetched_at"]:
            latest[r["listing_id"]] = r
    summaries = {
        i: models.page_fields(r)[3]
        for i, r in latest.items()
    }
    return prices, counts, dist, summaries


def test_batch_answers_match_model(spark, tables, scratch):
    calls = _calls(tables)
    prices, counts, dist, summaries = _facts(tables)
    want = {}
    for i, r in calls.items():
        err = models.call_error(r["function_name"], r["arguments"])
        row = {"error": err, "value_double": None, "value_count": None, "value_text": None}
        if err is None:
            a = models.decode(r["function_name"], r["arguments"])
            fn = r["function_name"]
            if fn == "mean_price":
                v = prices.get(a["area"])
                row["value_double"] = sum(v) / len(v) if v else None
            elif fn == "listing_count":
                row["value_count"] = counts.get((a["area"], a["kind"]), 0)
            elif fn == "mean_distance":
                v = dist.get(a["zip_code"])
                row["value_double"] = sum(v) / len(v) if v else None
            elif fn == "estimate_fare":
                row["value_double"] = models.fare(a["miles"], a["minutes"])
            else:
                lid = a["listing_id"]
                row["value_text"] = summaries[lid] if lid in summaries else "Request failed with status code: 404"
        want[(i,)] = row
    got = by_key(K.call_batch(spark, tables, output_dir=scratch + "/answers").collect(), ["call_id"])
    assert_rows_match(got, want, ["error", "value_double", "value_count", "value_text"])
    env = by_key(K.call_result_envelope(spark, tables).collect(), ["call_id"])
    assert set(env) == {k for k, v in want.items() if v["error"] is None}
    for k, r in env.items():
        e = json.loads(r["envelope"])
        assert e["is_truncated"] is False and e["columns"] == ["output"]
        w = want[k]
        v = next((w[c] for c in ("value_double", "value_count", "value_text") if w[c] is not None), None)
        got_v = e["rows"][0][0]
        if isinstance(v, float):
            assert math.isclose(got_v, v, rel_tol=1e-9)
        else:
            assert got_v == v


def test_metric_lookup(spark, tables):
    calls = _calls(tables)
    prices, _, _, _ = _facts(tables)
    rows = defaultdict(int)
    for r in load_pandas(tables, "listings").to_dict("records"):
        a = none_if_nan(r["neighbourhood_cleansed"])
        if a is not None:
            rows[a] += 1
    asked = set()
    for r in calls.values():
        if r["function_name"] in ("mean_price", "listing_count") and models.call_error(r["function_name"], r["arguments"]) is None:
            a = models.decode(r["function_name"], r["arguments"])["area"]
            if a is not None:
                asked.add(a)
    want = {(a,): {"mean_price": (sum(prices[a]) / len(prices[a])) if prices.get(a) else None, "listing_rows": rows.get(a, 0)} for a in asked}
    got = by_key(K.metric_lookup(spark, tables).collect(), ["area"])
    assert_rows_match(got, want, ["mean_price", "listing_rows"])


def test_monitoring(spark, tables):
    calls = _calls(tables)
    per_fn = defaultdict(lambda: defaultdict(int))
    daily = defaultdict(lambda: {"calls": 0, "conv": set(), "failed": 0})
    conv = defaultdict(lambda: {"calls": 0, "fns": set(), "failed": 0, "ts": []})
    for r in calls.values():
        e = models.call_error(r["function_name"], r["arguments"])
        f = per_fn[r["function_name"]]
        f["calls"] += 1
        f["failed"] += e is not None
        if e:
            f[e] += 1
        d = daily[(r["called_at"].tz_convert("UTC").date(), r["function_name"])]
        d["calls"] += 1
        d["conv"].add(r["conversation_id"])
        d["failed"] += e is not None
        c = conv[r["conversation_id"]]
        c["calls"] += 1
        c["fns"].add(r["function_name"])
        c["failed"] += e is not None
    want = {(k,): {c: v.get(c, 0) for c in ["calls", "failed", *K.ERRORS]} for k, v in per_fn.items()}
    assert_rows_match(by_key(K.function_error_rate(spark, tables).collect(), ["function_name"]), want, ["calls", "failed", *K.ERRORS])
    want_d = {k: {"calls": v["calls"], "conversations": len(v["conv"]), "failed": v["failed"]} for k, v in daily.items()}
    assert_rows_match(by_key(K.call_usage_daily(spark, tables).collect(), ["call_date", "function_name"]), want_d, ["calls", "conversations", "failed"])
    want_c = {(k,): {"calls": v["calls"], "functions": len(v["fns"]), "failed": v["failed"]} for k, v in conv.items()}
    assert_rows_match(by_key(K.conversation_call_summary(spark, tables).collect(), ["conversation_id"]), want_c, ["calls", "functions", "failed"])


def test_chain_roots_match_model(spark, tables):
    calls = _calls(tables)
    want = {}
    for i in calls:
        seen, cur, depth = {i}, i, 0
        while True:
            p = calls[cur]["parent_call_id"]
            if p is None or p not in calls:
                want[(i,)] = {"root_call_id": cur, "depth": depth}
                break
            if p in seen:
                want[(i,)] = {"root_call_id": None, "depth": None}
                break
            seen.add(p)
            cur, depth = p, depth + 1
    got = by_key(K.call_chain_roots(spark, tables).collect(), ["call_id"])
    assert_rows_match(got, want, ["root_call_id", "depth"])


def test_generic_object_decoding_matches_typed_columns(spark, tables):
    schema = ", ".join(f"{name}: {t}" for name, t in K.ARGUMENT_COLUMNS.items())
    calls = K.read_calls(spark, tables).select("call_id", "function_name", "arguments")
    valid = K.validated_calls(calls).where("error IS NULL")
    generic = valid.select("call_id", K.decode_json_object("arguments", schema).alias("a")).select("call_id", "a.*")
    typed = K.decode_calls(calls).drop("function_name")
    got = {r["call_id"]: tuple(r)[1:] for r in generic.collect()}
    want = {r["call_id"]: tuple(r)[1:] for r in typed.collect()}
    assert got == want
