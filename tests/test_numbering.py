"""Places within groups, where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkcalls.operators.ranking import number_in_groups


def test_places_go_on_over_the_ranges_of_a_large_group(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 10 == 0, F.lit(None)).when(F.col("id") % 10 == 1, "small").otherwise("large").alias("host"),
        F.when(F.col("id") % 3 > 0, F.col("id") % 7).alias("day"),
        "id",
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = number_in_groups(rows, "host", ["day", "id"], "place").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for host in (None, "small", "large"):
        group = sorted((r for r in got if r["host"] == host), key=lambda r: (r["day"] is not None, r["day"] or 0, r["id"]))
        assert [r["place"] for r in group] == list(range(1, len(group) + 1))
    assert len(got) == 5000


def test_no_rows_have_no_places(spark):
    rows = spark.createDataFrame([], "host string, id long")
    assert number_in_groups(rows, "host", ["id"], "place").collect() == []
