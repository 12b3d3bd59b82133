"""Streaming jobs: files arriving over several batches, a stop and a restart
from the checkpoint, and repeats that arrive after the restart."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sparkcalls.plans import calls as K
from sparkcalls.plans import pages as G
from sparkcalls.plans import trips as T
from sparkcalls.sources.tables import read_table
from sparkcalls.streaming import jobs


def _append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _slices(df, n):
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    cuts = pos.approxQuantile("_pos", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_pos") > lo
        if hi is not None:
            cond &= F.col("_pos") <= hi
        out.append(pos.where(cond).drop("_pos"))
    return out


def test_trip_streams_survive_restart(spark, odd_dir, scratch):
    trips = read_table(spark, odd_dir, "trips")
    parts = _slices(trips, 4)
    src, ck_means, ck_hours = scratch + "/src", scratch + "/ck_means", scratch + "/ck_hours"
    for p in parts[:2]:
        _append(p, src)
    jobs.zip_means_stream(spark, src, ck_means, scratch + "/means", max_files_per_trigger=1)
    jobs.hourly_counts_stream(spark, src, ck_hours, scratch + "/hours", max_files_per_trigger=1)
    for p in parts[2:]:
        _append(p, src)
    means = {r["pickup_zip"]: r for r in jobs.zip_means_stream(spark, src, ck_means, scratch + "/means", 1).collect()}
    want = {r["pickup_zip"]: r for r in T.mean_distance_by_zip(spark, odd_dir).collect()}
    assert set(means) == set(want)
    for z, w in want.items():
        assert means[z]["trips"] == w["trips"]
        assert (means[z]["mean_distance"] is None) == (w["mean_distance"] is None)
        if w["mean_distance"] is not None:
            assert math.isclose(means[z]["mean_distance"], w["mean_distance"], rel_tol=1e-9)
    hours = {(r["pickup_zip"], r["window_start"]): r["trips"] for r in jobs.hourly_counts_stream(spark, src, ck_hours, scratch + "/hours", 1).collect()}
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW trips AS SELECT * FROM read_parquet('{odd_dir}/trips.parquet')")
    by_sql = {
        (z, w.astimezone(timezone.utc).replace(tzinfo=None)): n for z, w, n in con.execute(T.HOURLY_TRIP_COUNTS_SQL).fetchall()
    }
    assert by_sql == hours
    ref = (
        trips.where(F.col("pickup_zip").isNotNull())
        .groupBy("pickup_zip", F.date_trunc("hour", "tpep_pickup_datetime").alias("w"))
        .count()
        .collect()
    )
    assert hours == {(r["pickup_zip"], r["w"]): r["count"] for r in ref}


def test_payment_stream_drops_repeats_across_restarts(spark, scratch):
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    # Made-up transactions: valid, blank ids, bad amounts, NaN, and a repeat.
    rows = [
        (1, "CU1", 10.0, t0),
        (2, " \t", 5.0, t0 + timedelta(minutes=1)),
        (3, "CU2", 0.0, t0 + timedelta(minutes=2)),
        (4, "CU3", float("nan"), t0 + timedelta(minutes=3)),
        (5, None, None, t0 + timedelta(minutes=4)),
    ]
    schema = "txn_id bigint, customer_id string, amount double, created_at timestamp"
    src = scratch + "/pay_src"
    _append(spark.createDataFrame(rows[:3], schema), src)
    _append(spark.createDataFrame(rows[3:], schema), src)
    jobs.validate_payment_stream(spark, src, scratch + "/pay_ck", scratch + "/pay_out", 1)
    # After the restart, transaction 1 is delivered again, late.
    _append(spark.createDataFrame([rows[0], (6, "CU4", 1.0, t0 - timedelta(days=2))], schema), src)
    out = jobs.validate_payment_stream(spark, src, scratch + "/pay_ck", scratch + "/pay_out", 1)
    got = {r["txn_id"]: r["error"] for r in out.collect()}
    assert got == {1: None, 2: "blank_customer_id", 3: "amount_not_positive", 4: None, 5: "blank_customer_id", 6: None}
    tables = jobs.read_payment_tables(spark, scratch + "/pay_out")
    assert sorted(r["txn_id"] for r in tables["clean"].collect()) == [1, 4, 6]
    assert sorted(r["txn_id"] for r in tables["quarantine"].collect()) == [2, 3, 5]


def test_call_stream_equals_batch_with_redelivery(spark, odd_dir, scratch):
    calls = read_table(spark, odd_dir, "tool_calls")
    parts = _slices(calls, 3)
    src = scratch + "/calls_src"
    _append(parts[0], src)
    jobs.answer_call_stream(spark, src, odd_dir, scratch + "/calls_ck", scratch + "/calls_out", 1)
    _append(parts[1], src)
    _append(parts[2], src)
    _append(parts[0].limit(20), src)
    out = jobs.answer_call_stream(spark, src, odd_dir, scratch + "/calls_ck", scratch + "/calls_out", 1)
    got = sorted(tuple(r) for r in out.collect())
    batch = K.answer_calls(calls, *(read_table(spark, odd_dir, t) for t in ("listings", "trips", "listing_pages")))
    want = sorted(tuple(r) for r in batch.select(*K.RESULT_COLUMNS).collect())
    assert len(got) == len(want) == len({r[0] for r in got})
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[4:] == w[4:]
        assert (g[3] is None and w[3] is None) or math.isclose(g[3], w[3], rel_tol=1e-9)


def test_page_stream_keeps_every_row_once(spark, odd_dir, scratch):
    pages = read_table(spark, odd_dir, "listing_pages")
    parts = _slices(pages, 3)
    src = scratch + "/pages_src"
    _append(parts[0], src)
    jobs.page_summary_stream(spark, src, scratch + "/pages_ck", scratch + "/pages_out", 1)
    _append(parts[1], src)
    _append(parts[2], src)
    out = jobs.page_summary_stream(spark, src, scratch + "/pages_ck", scratch + "/pages_out", 1)
    got = sorted(tuple(str(x) for x in r) for r in out.collect())
    want = sorted(tuple(str(x) for x in r) for r in G.page_summary(spark, odd_dir).collect())
    assert got == want


def test_rerun_batch_is_read_once(spark, scratch):
    from sparkcalls.streaming.common import batch_writer, latest_result_path, read_batches

    write = batch_writer(scratch + "/out")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(first, 0)
    # The same batch written again, as after a failure before its commit was recorded.
    write(first, 0)
    write(spark.createDataFrame([(1, "c")], "k int, v string"), 1)
    rows = sorted((r["batch_id"], r["k"], r["v"]) for r in read_batches(spark, scratch + "/out").collect())
    assert rows == [(0, 1, "a"), (0, 2, "b"), (1, 1, "c")]
    assert "batch_id=1/" in latest_result_path(spark, scratch + "/out")


def test_changelog_compaction_keeps_latest_rows(spark, scratch):
    from sparkcalls.streaming.common import changelog_writer, read_changelog

    write = changelog_writer(scratch + "/log", ["k"], compact_every=2)
    schema = "k int, n bigint"
    write(spark.createDataFrame([(1, 1), (2, 1)], schema), 0)
    write(spark.createDataFrame([(1, 2)], schema), 1)  # compacted after this batch
    write(spark.createDataFrame([(3, 1)], schema), 2)
    write(spark.createDataFrame([(2, 5)], schema), 3)  # and after this one
    write(spark.createDataFrame([(1, 7)], schema), 4)
    got = sorted((r["k"], r["n"]) for r in read_changelog(spark, scratch + "/log", ["k"]).collect())
    assert got == [(1, 7), (2, 5), (3, 1)]


def test_streams_without_a_row_return_none(spark, scratch):
    trips = "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int"
    pages = "listing_id bigint, fetched_at timestamp, status_code int, error string, html string"
    payments = "txn_id bigint, customer_id string, amount double, created_at timestamp"
    for schema, job in ((trips, jobs.zip_means_stream), (trips, jobs.hourly_counts_stream), (pages, jobs.page_summary_stream), (payments, jobs.validate_payment_stream)):
        folder = f"{scratch}/{job.__name__}"
        spark.createDataFrame([], schema).write.parquet(f"{folder}/in")
        assert job(spark, f"{folder}/in", f"{folder}/state", f"{folder}/out").collect() == []
