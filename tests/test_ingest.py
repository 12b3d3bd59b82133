"""CSV ingest, schema inference and snapshot merges on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sparkcalls.plans import ingest
from sparkcalls.plans.ingest import ingest_csv, merge_latest, store_snapshot
from sparkcalls.sources.csv import infer_csv_types, read_csv, schema_report

SCHEMA = "id bigint, last_scraped timestamp, name string, price string, bedrooms double, nights int"

# Made-up export: quotes, commas, CRLF and LF inside fields, padding, accents,
# NULL (unquoted empty) and empty text ("").
CSV_TEXT = (
    '"id","last_scraped","name","price","bedrooms","nights"\n'
    '"1","2026-01-02T03:04:05.123456Z","Loft ""Sunny"", by the park","$1,250.00","2.0","3"\n'
    '"2","2026-02-02T00:00:00.000000Z","line one\r\nline two",,"",""\n'
    '"3","2026-03-02T00:00:00.000001Z","  padded  ","","1.5",\n'
    '"2","2026-02-02T00:00:00.000000Z","line one\r\nline two",,"",""\n'
    '"4294967296","2026-04-02T12:00:00.000000Z","Café\nrow","€95",,"7"\n'
)


def _write(folder: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(CSV_TEXT)
    return folder


def test_read_keeps_every_text_byte(spark, scratch):
    path = _write(scratch + "/csv")
    rows = sorted(read_csv(spark, path, schema=SCHEMA).collect(), key=lambda r: (r["id"], str(r["name"])))
    assert len(rows) == 5
    assert rows[0]["name"] == 'Loft "Sunny", by the park'
    assert rows[1]["name"] == "line one\r\nline two" and rows[1]["price"] is None and rows[1]["bedrooms"] is None
    assert rows[3]["name"] == "  padded  " and rows[3]["price"] == "" and rows[3]["nights"] is None
    assert rows[4]["id"] == 4294967296 and rows[4]["name"] == "Café\nrow"
    assert rows[0]["last_scraped"].microsecond == 123456


def test_schema_inference_report(spark, scratch):
    path = _write(scratch + "/csv")
    got = [(r["position"], r["name"], r["type"]) for r in infer_csv_types(spark, path).orderBy("position").collect()]
    assert got == [
        (1, "id", "bigint"),
        (2, "last_scraped", "timestamp"),
        (3, "name", "string"),
        (4, "price", "string"),
        (5, "bedrooms", "double"),
        (6, "nights", "int"),
    ]
    declared = [(r["position"], r["type"]) for r in schema_report(read_csv(spark, path, schema=SCHEMA)).collect()]
    assert declared[0] == (1, "bigint") and declared[5] == (6, "int")


def test_ingest_twice_gives_same_rows(spark, scratch):
    path = _write(scratch + "/csv")
    first = ingest_csv(spark, path, "ingest_test", "listings", scratch + "/tables", schema=SCHEMA, show=False)
    assert first.count() == 5
    again = ingest_csv(spark, path, "ingest_test", "listings", scratch + "/tables", schema=SCHEMA, show=True)
    assert again.count() == 5
    assert spark.table("ingest_test.listings").where(F.col("id") == 2).count() == 2


def test_snapshot_merge_is_idempotent(spark, scratch):
    rows = [
        (1, "2026-01-01T00:00:00Z", "a"),
        (1, "2026-03-01T00:00:00Z", "b"),
        (2, "2026-02-01T00:00:00Z", "c"),
        (3, "2026-08-01T00:00:00Z", "d"),
        (1, "2026-09-01T00:00:00Z", "e"),
        (1, "2026-09-01T00:00:00Z", "e"),
        (2, "2026-01-15T00:00:00Z", "old update"),
    ]
    df = spark.createDataFrame(rows, "id bigint, ts string, v string").select(
        "id", F.col("ts").cast("timestamp").alias("last_scraped"), "v"
    )
    cutoff = F.lit("2026-07-01T00:00:00Z").cast("timestamp")
    base = df.where(F.col("last_scraped") < cutoff).where(F.col("v") != "old update")
    updates = df.where((F.col("last_scraped") >= cutoff) | (F.col("v") == "old update"))
    store_snapshot(spark, base, "snapshot_test", scratch + "/snap")
    merge_latest(spark, "snapshot_test", updates, scratch + "/snap")
    first = sorted((r["id"], r["v"]) for r in spark.table("snapshot_test").collect())
    merge_latest(spark, "snapshot_test", updates, scratch + "/snap")
    second = sorted((r["id"], r["v"]) for r in spark.table("snapshot_test").collect())
    assert first == second == [(1, "e"), (2, "c"), (3, "d")]


def _scrapes(spark, rows):
    """Made-up scrapes: (id, day of 2026, text)."""
    day = F.timestamp_seconds(F.lit(1767225600) + F.col("day") * 86400)
    return spark.createDataFrame(rows, "id bigint, day int, v string").select("id", day.alias("last_scraped"), "v")


def test_merge_leaves_files_of_unchanged_parts(spark, scratch):
    base = [(i, 10, "old") for i in range(400)]
    store_snapshot(spark, _scrapes(spark, base), "parts_test", scratch + "/snap", parts=16)
    before = set(spark.table("parts_test").inputFiles())
    # A newer row, a new id, an older row and an equal one: only the first two change anything.
    updates = _scrapes(spark, [(7, 20, "new"), (1000, 5, "added"), (8, 5, "late"), (9, 10, "old"), (7, 20, "new")])
    merged = merge_latest(spark, "parts_test", updates, scratch + "/snap")
    want = {i: "old" for i in range(400)} | {7: "new", 1000: "added"}
    rows = merged.collect()
    assert len(rows) == 401 and {r["id"]: r["v"] for r in rows} == want
    after = set(spark.table("parts_test").inputFiles())
    rewritten = {f.split("id_part=")[1].split("/")[0] for f in before - after}
    assert 1 <= len(rewritten) <= 2
    merge_latest(spark, "parts_test", updates, scratch + "/snap")
    assert set(spark.table("parts_test").inputFiles()) == after


def test_merge_stopped_midway_is_finished_by_the_next(spark, scratch, monkeypatch):
    store_snapshot(spark, _scrapes(spark, [(i, 10, "old") for i in range(60)]), "stop_test", scratch + "/s", parts=8)
    updates = _scrapes(spark, [(i, 20, "new") for i in range(0, 80, 2)])
    point_parts = ingest.point_parts

    def stop_after_three(spark, name, part, locations):
        point_parts(spark, name, part, dict(list(locations.items())[:3]))
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest, "point_parts", stop_after_three)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_latest(spark, "stop_test", updates, scratch + "/s")
    halfway = spark.table("stop_test").collect()
    assert len({r["id"] for r in halfway}) == len(halfway) >= 60
    monkeypatch.setattr(ingest, "point_parts", point_parts)
    rows = merge_latest(spark, "stop_test", updates, scratch + "/s").collect()
    want = {i: "old" for i in range(60)} | {i: "new" for i in range(0, 80, 2)}
    assert len(rows) == len(want) and {r["id"]: r["v"] for r in rows} == want


def test_snapshot_of_no_rows_takes_updates(spark, scratch):
    store_snapshot(spark, _scrapes(spark, []), "empty_test", scratch + "/s")
    assert merge_latest(spark, "empty_test", _scrapes(spark, []), scratch + "/s").count() == 0
    assert merge_latest(spark, "empty_test", _scrapes(spark, [(1, 1, "a")]), scratch + "/s").count() == 1


def test_tables_by_bare_and_three_part_names(spark, scratch):
    from sparkcalls.plans.listings import preview
    from sparkcalls.sources.catalog import create_namespace, save_table, use_namespace

    create_namespace(spark, "names_test", scratch + "/names_test")
    rows = spark.createDataFrame([(i, f"r{i}") for i in range(12)], "id bigint, v string")
    save_table(rows, "names_test.t", scratch + "/t")
    assert spark.table("spark_catalog.names_test.t").count() == 12
    previous = use_namespace(spark, "names_test")
    try:
        assert spark.table("t").count() == 12
        assert preview(spark.table("t")).count() == 5
        assert [r["id"] for r in preview(spark.table("t"), 3, ["id"]).collect()] == [0, 1, 2]
    finally:
        spark.catalog.setCurrentDatabase(previous)
    # Replacing the table switches it to a new version; the old files stay untouched.
    save_table(rows.where("id < 4"), "names_test.t", scratch + "/t")
    assert spark.table("names_test.t").count() == 4
