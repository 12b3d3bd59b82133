"""Answers that calls could have reused, over a few rows made up for the test."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from sparkcalls.plans.history import reusable_call_answers

START = datetime(2026, 3, 1)


def at(hours):
    return START + timedelta(hours=hours)


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_answers_are_reusable_until_their_rows_change(spark, scratch):
    calls = [
        (1, "mean_price", {"area": "x"}, 1), (2, "mean_price", {"area": "x"}, 5), (3, "mean_price", {"area": "x"}, 10), (4, "mean_price", {"area": "y"}, 11),
        (5, "listing_count", {"area": "x", "kind": "a"}, 1), (6, "listing_count", {"kind": "a", "area": "x"}, 10),
        (7, "mean_distance", {"zip_code": 1}, 2), (8, "mean_distance", {"zip_code": 1}, 2), (9, "mean_distance", {"zip_code": 1}, 90),
        (10, "estimate_fare", {"miles": 1, "minutes": 0}, 1), (11, "estimate_fare", {"minutes": -0.0, "miles": 1.0}, 70),
        (12, "page_summary", {"listing_id": 3}, 1), (13, "page_summary", {"listing_id": 3}, 4), (14, "page_summary", {"listing_id": 3}, 5),
        (15, "mean_price", {"area": None}, 1), (16, "mean_price", {"area": None}, 99), (17, "mean_price", {}, 100),
    ]
    logged = [(i, f, json.dumps(a), at(h)) for i, f, a, h in calls]
    save(spark, scratch, "tool_calls", logged + logged[:2], "call_id long, function_name string, arguments string, called_at timestamp")
    # The row without a price is dated as the third call, and counts; its kind is not the one that was counted.
    listed = [("x", "a", "$5", at(0)), ("x", "b", None, at(10)), (None, "a", "$5", at(50))]
    save(spark, scratch, "listings", listed, "neighbourhood_cleansed string, room_type string, price string, last_scraped timestamp")
    save(spark, scratch, "trips", [(1, 2.0, at(2)), (1, 2.0, None)], "pickup_zip int, trip_distance double, tpep_pickup_datetime timestamp")
    save(spark, scratch, "listing_pages", [(3, at(4)), (4, at(5))], "listing_id long, fetched_at timestamp")
    got = {r["call_id"]: (r["previous_call_id"], r["reusable"]) for r in reusable_call_answers(spark, scratch).collect()}
    assert got == {
        1: (None, False), 2: (1, True), 3: (2, False), 4: (None, False), 5: (None, False), 6: (5, True),
        7: (None, False), 8: (7, True), 9: (8, True), 10: (None, False), 11: (10, True),
        12: (None, False), 13: (12, False), 14: (13, True), 15: (None, False), 16: (15, True),
    }
