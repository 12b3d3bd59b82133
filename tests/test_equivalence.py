"""The same question answered four ways agrees: the DataFrame job over all keys,
the SQL function applied to a column of keys, a call bound by name, and the
batch answer of a logged call."""

from __future__ import annotations

import math

from sparkcalls.functions.sql import call_named
from sparkcalls.plans import calls as K
from sparkcalls.plans import listings as L
from sparkcalls.plans import pages as P
from sparkcalls.plans import trips as T


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_sql_functions_over_key_columns(spark, mid_dir):
    L.register_listing_functions(spark, L.read_listings(spark, mid_dir))
    T.register_distance_function(spark, T.read_trips(spark, mid_dir))
    P.register_page_function(spark, P.read_pages(spark, mid_dir))
    by_area = {r[0]: r[1] for r in L.mean_price_by_area(spark, mid_dir).collect()}
    spark.createDataFrame([(a,) for a in by_area] + [("no such area",)], "area string").createOrReplaceTempView("asked_areas")
    sql = {r[0]: r[1] for r in spark.sql("SELECT area, mean_price(area) FROM asked_areas").collect()}
    assert sql.pop("no such area") is None
    assert sql.keys() == by_area.keys() and all(_same(sql[a], by_area[a]) for a in by_area)

    by_zip = {r["pickup_zip"]: r["mean_distance"] for r in T.mean_distance_by_zip(spark, mid_dir).collect()}
    spark.createDataFrame([(z,) for z in by_zip], "zip int").createOrReplaceTempView("asked_zips")
    sql = {r[0]: r[1] for r in spark.sql("SELECT zip, mean_distance(zip) FROM asked_zips").collect()}
    assert all(_same(sql[z], by_zip[z]) for z in by_zip)

    lookup = {r["id"]: r["summary"] for r in P.page_lookup(spark, mid_dir).collect()}
    spark.createDataFrame([(i,) for i in lookup], "id bigint").createOrReplaceTempView("asked_ids")
    sql = {r[0]: r[1] for r in spark.sql("SELECT id, page_summary(id) FROM asked_ids").collect()}
    assert sql == lookup


def test_named_call_and_batch_answer_agree(spark, mid_dir):
    L.register_listing_functions(spark, L.read_listings(spark, mid_dir))
    answers = K._answers(spark, mid_dir).where("error IS NULL AND function_name = 'listing_count'")
    decoded = {r["call_id"]: (r["area"], r["kind"]) for r in K.call_argument_decode(spark, mid_dir).collect()}
    for row in answers.limit(5).collect():
        area, kind = decoded[row["call_id"]]
        named = call_named(spark, "listing_count", {"kind": kind, "area": area}).first()["output"]
        assert named == row["value_count"]
