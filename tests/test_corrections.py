"""Cases that are easy to get wrong: replaced tables, text beside JSON, empty inputs, lenient casts."""

from pyspark.sql import functions as F

from sparkcalls.functions.sql import Param, define_sql
from sparkcalls.operators.sinks import write_split
from sparkcalls.plans.calls import parse_whole_json
from sparkcalls.plans.definitions import apply_catalog_state
from sparkcalls.plans.library import register_functions
from sparkcalls.plans.trips import register_fare_function
from sparkcalls.sources.catalog import create_namespace, save_table
from sparkcalls.sources.csv import infer_csv_types


def test_a_table_takes_new_columns_and_formats(spark, scratch):
    create_namespace(spark, "corrections", f"{scratch}/schema")
    save_table(spark.createDataFrame([(1, "a")], "id bigint, a string"), "corrections.t", f"{scratch}/t")
    save_table(spark.createDataFrame([("x", 2.5)], "id string, b double"), "corrections.t", f"{scratch}/t")
    assert [r.asDict() for r in spark.table("corrections.t").collect()] == [{"id": "x", "b": 2.5}]
    save_table(spark.createDataFrame([("y", 3.5)], "id string, b double"), "corrections.t", f"{scratch}/t", "orc")
    assert [tuple(r) for r in spark.table("corrections.t").collect()] == [("y", 3.5)]


def test_text_beside_a_json_value_is_no_json(spark):
    # Made-up argument texts, most of them broken on purpose.
    good = ['{"area": "x"}', ' {"a": [1, {"b": "]}"}]} \n', "{}", "3"]
    bad = ['{"area": "x"} trailing', '{"area": "x"}}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] [', '{"a":1}],"w":[{"b":2}', "", "{", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r["t"]: r["ok"] for r in rows.select("t", parse_whole_json(F.col("t")).isNotNull().alias("ok")).collect()}
    assert got == dict.fromkeys(good, True) | dict.fromkeys(bad, False)


def test_an_empty_split_reads_back(spark, scratch):
    split = write_split(spark.createDataFrame([], "id long, error string"), f"{scratch}/split")
    assert split.all_rows(spark).columns == ["id", "error"]
    assert split.clean(spark).count() == split.quarantine(spark).count() == 0


def test_types_need_plain_numbers_and_full_dates(spark, scratch):
    lines = ["a,b,c,d,e", "12d,10:30,1.5,2026-01-02 10:30:00,7", "3f,11:00,1e3,2026-01-03,8"]
    spark.createDataFrame([("\n".join(lines),)], "value string").write.text(f"{scratch}/types")
    assert [r["type"] for r in infer_csv_types(spark, f"{scratch}/types").collect()] == ["string", "string", "double", "timestamp", "int"]


def test_a_function_redefined_in_python_loses_its_old_definition(spark):
    define_sql(spark, "estimate_fare", [Param("miles", "DOUBLE", ""), Param("minutes", "DOUBLE", "")], "DOUBLE", "-1.0D")
    log = spark.createDataFrame(
        [(1, "estimate_fare", "REPLACE", "PYTHON", "return 0")],
        "def_id long, function_name string, action string, language string, body string",
    ).withColumns({"defined_at": F.current_timestamp(), "params": F.lit(None), "return_type": F.lit("DOUBLE"), "comment": F.lit("")})
    assert apply_catalog_state(spark, log) == {"estimate_fare": "dropped: not a SQL body"}
    apply_catalog_state(spark, log, {"estimate_fare": register_fare_function})
    assert spark.sql("SELECT estimate_fare(7.0D, 20.0D)").first()[0] == 30.5


def test_one_call_registers_all_functions(spark, small_dir):
    register_functions(spark, small_dir)
    row = spark.sql(
        "SELECT mean_price('none'), listing_count('none', 'none'), mean_distance(-1), estimate_fare(1.0D, 2.0D), page_summary(-1)"
    ).first()
    assert tuple(row) == (None, 0, None, 6.5, "Request failed with status code: 404")


def test_functions_of_a_schema_answer_like_those_of_the_session(spark, small_dir):
    register_functions(spark, small_dir)
    register_functions(spark, small_dir, schema="answers")
    area, kind = spark.table("listing_prices").where("price_value > 0").select("neighbourhood_cleansed", "room_type").dropna().first()
    page = spark.table("listing_page_latest").where("summary is not null").first()["listing_id"]
    zip_code = spark.table("trip_distances").dropna().first()["pickup_zip"]
    calls = {
        "mean_price": "(:area)", "listing_count": "(:area, :kind)", "mean_distance": "(:zip)", "page_summary": "(:page)",
        "estimate_fare": "(1.0D, 2.0D)",
    }
    for name, given in calls.items():
        row = spark.sql(
            f"SELECT {name}{given}, answers.{name}{given}", args={"area": area, "kind": kind, "zip": zip_code, "page": page}
        ).first()
        assert row[0] is not None and row[0] == row[1], name
