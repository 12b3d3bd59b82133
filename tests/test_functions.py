"""Defining, calling, replacing and dropping SQL and Python functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkcalls.functions.sql import (
    Param,
    call_named,
    define_python,
    define_sql,
    drop_function,
    function_exists,
    project_call,
)
from sparkcalls.sources.catalog import create_namespace, save_table, use_namespace


def test_catalog_function_over_saved_table(spark, scratch):
    create_namespace(spark, "fn_test", scratch + "/fn_test")
    rows = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "area string, v double")
    save_table(rows, "fn_test.facts", scratch + "/facts")
    define_sql(
        spark,
        "spark_catalog.fn_test.mean_v",
        [Param("area", "STRING", "Area to average")],
        "DOUBLE",
        "SELECT avg(v) FROM spark_catalog.fn_test.facts WHERE area = mean_v.area",
        comment="Mean of v in one area",
        temporary=False,
    )
    assert spark.sql("SELECT spark_catalog.fn_test.mean_v('a') AS m").first()["m"] == 2.0
    previous = use_namespace(spark, "fn_test")
    try:
        assert spark.sql("SELECT mean_v('b') AS m").first()["m"] == 5.0
    finally:
        spark.catalog.setCurrentDatabase(previous)


def test_python_function_matches_sql_signature(spark):
    def fare(miles: float, minutes: float) -> float:
        if miles is None or minutes is None:
            return None
        return 3.0 + miles * 2.5 + minutes * 0.5

    plain = define_python(spark, fare, "double", name="fare_py")
    typed = define_python(
        spark,
        fare,
        "double",
        name="fare_typed",
        params=[Param("miles", "DOUBLE", "Miles"), Param("minutes", "DOUBLE", "Minutes", default="20")],
        comment="Fare estimate in Python",
    )
    assert spark.sql(f"SELECT {plain}(7.0D, 20.0D) AS f").first()["f"] == 30.5
    # Decimal literals and named arguments are cast to the declared types first.
    assert spark.sql(f"SELECT {typed}(minutes => 7, miles => 20) AS f").first()["f"] == 56.5
    assert call_named(spark, typed, {"miles": 7}).first()["output"] == 30.5
    df = spark.createDataFrame([(7.0, 20.0), (None, 1.0)], "m double, t double")
    got = [r["output"] for r in project_call(df, typed, ["m", "t"]).collect()]
    assert got == [30.5, None]


def test_replace_and_drop(spark):
    define_sql(spark, "answer_fn", [Param("x", "INT")], "INT", "answer_fn.x + 1")
    assert spark.sql("SELECT answer_fn(1) AS a").first()["a"] == 2
    define_sql(spark, "answer_fn", [Param("x", "INT")], "INT", "answer_fn.x + 10")
    assert spark.sql("SELECT answer_fn(1) AS a").first()["a"] == 11
    drop_function(spark, "answer_fn")
    assert not function_exists(spark, "answer_fn")
    drop_function(spark, "answer_fn")
    with pytest.raises(Exception):
        spark.sql("SELECT answer_fn(1)").collect()


def test_call_named_binds_by_name(spark):
    define_sql(
        spark,
        "fare_sql",
        [Param("miles", "DOUBLE"), Param("minutes", "DOUBLE", default="0")],
        "DOUBLE",
        "3.0D + fare_sql.miles * 2.5D + fare_sql.minutes * 0.5D",
    )
    assert call_named(spark, "fare_sql", {"minutes": 20.0, "miles": 7.0}).first()["output"] == 30.5
    assert call_named(spark, "fare_sql", {"miles": 0.0}).first()["output"] == 3.0
    assert spark.range(1).select(F.call_function("fare_sql", F.lit(20.0), F.lit(7.0)).alias("f")).first()["f"] == 56.5
