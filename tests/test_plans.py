"""Physical plans: filters reach the scan, per-key work combines before the
shuffle, and no job needs a Python worker."""

from __future__ import annotations

import pytest

from sparkcalls.plans import calls, listings, pages, trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_literal_key_is_pushed_to_parquet(spark, mid_dir):
    p = _plan(trips.mean_distance_for_zip(spark, mid_dir, 10001))
    assert "EqualTo(pickup_zip,10001)" in p
    assert "ReadSchema: struct<trip_distance:double,pickup_zip:int>" in p
    p = _plan(spark.sql("SELECT mean_distance(10001) AS m"))
    assert "EqualTo(pickup_zip,10001)" in p


@pytest.mark.parametrize(
    "job",
    [
        listings.mean_price_by_area,
        listings.listing_latest_snapshot,
        trips.mean_distance_by_zip,
        pages.listing_page_latest,
        calls.call_validation,
    ],
    ids=lambda j: j.__name__,
)
def test_per_key_work_combines_before_the_shuffle(spark, mid_dir, job):
    p = _plan(job(spark, mid_dir))
    assert "partial_" in p, p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_no_python_workers_in_answers(spark, mid_dir):
    for df in (pages.page_summary(spark, mid_dir), calls.call_result_envelope(spark, mid_dir), trips.trip_fare_estimate(spark, mid_dir)):
        p = _plan(df)
        assert "EvalPython" not in p and "MapInPandas" not in p


def test_top_k_never_sorts_everything(spark, mid_dir):
    assert "TakeOrderedAndProject" in _plan(trips.top_pickup_zips(spark, mid_dir))
    assert "WindowGroupLimit" in _plan(pages.best_listing_by_area(spark, mid_dir))


def test_function_over_a_key_column_scans_facts_once(spark, mid_dir):
    listings.register_listing_functions(spark, listings.read_listings(spark, mid_dir))
    spark.createDataFrame([("Harbor Flats",), ("Old Mill",)], "area string").createOrReplaceTempView("plan_areas")
    p = _plan(spark.sql("SELECT area, mean_price(area) AS m FROM plan_areas"))
    assert p.count("listings.parquet") == 1
    assert "Join" in p and "Subquery" not in p


def test_daily_jobs_ignore_the_session_time_zone(spark, odd_dir):
    from sparkcalls.plans import payments

    jobs = [trips.zip_daily_distance, calls.call_usage_daily, pages.page_fetch_health_daily, payments.payment_error_summary]
    before = [sorted(tuple(str(v) for v in r) for r in job(spark, odd_dir).collect()) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = [sorted(tuple(str(v) for v in r) for r in job(spark, odd_dir).collect()) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
