"""Jobs over the log of function calls made by a chat assistant.

A call names one of five functions and passes its arguments as a JSON
object. Calls are checked against the known signatures, decoded into typed
columns, and answered in bulk: the facts behind each function are aggregated
once per key, the four per-key tables are stacked into one lookup keyed by
(function, key), and every call is joined to it once -- so a table of a
million calls costs one pass over each fact table and one join, not a million
lookups. JSON is read with
Spark's variant type (``try_parse_json``), which keeps the JSON type of every
value, so a quoted number or a number with a fraction is told apart from an
integer without any Python code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.operators.filters import first_broken_rule
from sparkcalls.operators.graph import resolve_roots
from sparkcalls.operators.latest import drop_redelivered
from sparkcalls.operators.metrics import attach_metric, metrics_by
from sparkcalls.operators.sinks import write_table
from sparkcalls.plans.listings import AREA, KIND, with_price_value
from sparkcalls.plans.pages import _LATEST_PAGES_SQL, PAGE_KEY, latest_pages
from sparkcalls.plans.trips import ZIP
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listing_pages as read_pages
from sparkcalls.sources.tables import listings as read_listings
from sparkcalls.sources.tables import tool_calls as read_calls
from sparkcalls.sources.tables import trips as read_trips

# The five callable functions and their parameters, in declaration order.
# Types: "string" is a JSON string, "number" any JSON number, "int32" and
# "int64" a JSON number without fraction or exponent within 32 or 64 bits.
SIGNATURES: dict[str, list[tuple[str, str]]] = {
    "mean_price": [("area", "string")],
    "listing_count": [("area", "string"), ("kind", "string")],
    "mean_distance": [("zip_code", "int32")],
    "estimate_fare": [("miles", "number"), ("minutes", "number")],
    "page_summary": [("listing_id", "int64")],
}
# Decoded argument columns and their Spark types.
ARGUMENT_COLUMNS: dict[str, str] = {
    "area": "string",
    "kind": "string",
    "zip_code": "int",
    "miles": "double",
    "minutes": "double",
    "listing_id": "bigint",
}
ERRORS = ["unknown_function", "malformed_arguments", "unknown_argument", "missing_argument", "wrong_type"]
RESULT_COLUMNS = ["call_id", "function_name", "error", "value_double", "value_count", "value_text"]

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _value(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type_ok(v: Column, name: str, kind: str) -> Column:
    """True when the argument ``name`` is JSON null or a value of ``kind``."""
    elem = _value(v, name)
    schema = F.schema_of_variant(elem)
    if kind == "string":
        ok = schema == F.lit("STRING")
    elif kind == "number":
        ok = schema.isin("DOUBLE", "FLOAT", *_INTEGER_KINDS) | schema.startswith("DECIMAL")
    elif kind == "int32":
        ok = schema.isin(*_INTEGER_KINDS) & F.try_variant_get(v, f"$.{name}", "int").isNotNull()
    elif kind == "int64":
        ok = schema.isin(*_INTEGER_KINDS)
    else:
        raise ValueError(f"unknown parameter kind {kind!r}")
    return F.is_variant_null(elem) | ok


def _case_by_function(fn: Column, values: dict[str, Column]) -> Column:
    out: Column | None = None
    for name, value in values.items():
        out = F.when(fn == F.lit(name), value) if out is None else out.when(fn == F.lit(name), value)
    return out


ARGS_VARIANT = "_args"


def parse_whole_json(text: Column) -> Column:
    """The one JSON value that a text holds, as a variant; NULL when anything stands beside it.

    Spark's parser stops after the first value. Inside brackets, more values
    make a longer array and other text is an error; a text that closes the
    bracket itself is an error as the value of a key.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(listed) == 1) & keyed.isNotNull(), F.try_parse_json(text))


def with_parsed_arguments(calls: DataFrame, arguments: str = "arguments") -> DataFrame:
    """``calls`` plus the arguments parsed once into a variant column (NULL when not JSON)."""
    return calls.withColumn(ARGS_VARIANT, parse_whole_json(F.col(arguments)))


def call_error(function_name: Column | str = "function_name", parsed: Column | str = ARGS_VARIANT) -> Column:
    """The first problem of a call, or NULL when it matches its function's signature.

    ``parsed`` is the variant made by ``with_parsed_arguments``. Object keys
    are read from the variant itself (as a map of variants), so the JSON text
    is parsed only once per call.
    """
    fn = F.col(function_name) if isinstance(function_name, str) else function_name
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    params = _case_by_function(fn, {f: F.array(*[F.lit(p) for p, _ in sig]) for f, sig in SIGNATURES.items()})
    unknown_argument = F.exists(keys, lambda k: ~F.array_contains(params, k))
    missing_argument = F.exists(params, lambda p: ~F.array_contains(keys, p))
    type_checks = {}
    for f, sig in SIGNATURES.items():
        ok: Column = F.lit(True)
        for p, kind in sig:
            ok = ok & _type_ok(v, p, kind)
        type_checks[f] = ~ok
    wrong_type = _case_by_function(fn, type_checks)
    return first_broken_rule(
        [
            (~fn.isin(*SIGNATURES), "unknown_function"),
            (fn.isNull(), "unknown_function"),
            (~F.coalesce(is_object, F.lit(False)), "malformed_arguments"),
            (unknown_argument, "unknown_argument"),
            (missing_argument, "missing_argument"),
            (wrong_type, "wrong_type"),
        ]
    )


def decoded_arguments(parsed: Column | str = ARGS_VARIANT) -> list[Column]:
    """One typed column per known parameter; NULL when the call lacks it or passes JSON null."""
    v = F.col(parsed) if isinstance(parsed, str) else parsed
    return [F.try_variant_get(v, f"$.{name}", t).alias(name) for name, t in ARGUMENT_COLUMNS.items()]


def decode_json_object(text: Column | str, schema: str) -> Column:
    """A JSON object text as a struct of ``schema`` (a DDL string), fields matched by name.

    Missing keys, JSON nulls and values that do not convert give NULL fields;
    text that is not a JSON object gives a NULL struct.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_variant_get(parse_whole_json(col), "$", f"struct<{schema}>")


def unique_calls(calls: DataFrame) -> DataFrame:
    """Calls with redelivered copies (same call_id, identical rows) counted once."""
    return drop_redelivered(calls, ["call_id"])


def validated_calls(calls: DataFrame) -> DataFrame:
    """Unique calls plus ``error`` and the parsed arguments."""
    return with_parsed_arguments(unique_calls(calls)).withColumn("error", call_error())


def call_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call with the first problem found against its function's signature."""
    calls = read_calls(spark, tables_dir).select("call_id", "function_name", "arguments")
    return validated_calls(calls).select("call_id", "function_name", "error")


def decode_calls(calls: DataFrame) -> DataFrame:
    """Valid unique calls with their arguments as typed columns."""
    checked = validated_calls(calls).where(F.col("error").isNull())
    return checked.select("call_id", "function_name", *decoded_arguments())


def call_argument_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON arguments of every valid call as typed columns."""
    calls = read_calls(spark, tables_dir).select("call_id", "function_name", "arguments")
    return decode_calls(calls)


# ------------------------------------------------------------- answers


@dataclass(frozen=True)
class CallLookups:
    """The facts each function answers from, reduced to one row per key."""

    price_by_area: DataFrame  # area, mean_price
    rows_by_area_kind: DataFrame  # area, kind, n
    distance_by_zip: DataFrame  # zip_code, mean_distance
    page_by_listing: DataFrame  # listing_id, summary

    def unified(self) -> DataFrame:
        """The lookups of areas and zips as one table keyed by (function, key, key2)."""
        return unified_lookup(self)


def call_lookups(listings: DataFrame, trips: DataFrame, pages: DataFrame) -> CallLookups:
    """Aggregate each fact table once, by the key its function is asked about.

    Rows with a NULL key are dropped: a NULL argument matches nothing.
    """
    priced = with_price_value(listings.select(AREA, KIND, "price")).where(F.col(AREA).isNotNull())
    by_pair = priced.groupBy(AREA, KIND).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price_value").alias("_price_sum"),
        F.count("price_value").alias("_price_n"),
    )
    # One scan of listings serves both lookups: rows per (area, kind), and the
    # price mean per area re-aggregated from the per-pair sums.
    rows = by_pair.where(F.col(KIND).isNotNull()).select(
        F.col(AREA).alias("area"), F.col(KIND).alias("kind"), "n"
    )
    price = by_pair.groupBy(F.col(AREA).alias("area")).agg(
        F.try_divide(F.sum("_price_sum"), F.sum("_price_n")).alias("mean_price")
    )
    dist = metrics_by(trips.select(ZIP, "trip_distance"), [ZIP], {"mean_distance": F.avg("trip_distance")})
    dist = dist.withColumnRenamed(ZIP, "zip_code")
    page = latest_pages(pages).select(PAGE_KEY, "summary")
    return CallLookups(price, rows, dist, page)


# Functions answered from the lookup of areas and zips, and the arguments that form its key.
LOOKUP_KEYS: dict[str, tuple[str, str | None]] = {
    "mean_price": ("area", None),
    "listing_count": ("area", "kind"),
    "mean_distance": ("zip_code", None),
}


def unified_lookup(lookups: CallLookups) -> DataFrame:
    """Lookups of areas and zips as one table keyed by (function, key, key2), one value column per type.

    Page summaries stay apart: there is one for every listing, and they would
    keep the few rows of this table from being broadcast.
    """
    null_d, null_n = F.lit(None).cast("double"), F.lit(None).cast("bigint")

    def part(fn, df, k1, k2, d, n):
        return df.select(
            F.lit(fn).alias("_fn"),
            F.col(k1).cast("string").alias("_k1"),
            (F.col(k2) if k2 else F.lit("")).alias("_k2"),
            d.alias("_double"),
            n.alias("_count"),
        )

    return (
        part("mean_price", lookups.price_by_area, "area", None, F.col("mean_price"), null_n)
        .unionByName(part("listing_count", lookups.rows_by_area_kind, "area", "kind", null_d, F.col("n")))
        .unionByName(part("mean_distance", lookups.distance_by_zip, "zip_code", None, F.col("mean_distance"), null_n))
    )


def answer_with(calls: DataFrame, facts: DataFrame, summaries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One answer row per call of ``calls``: an error, or the value its function returns.

    ``calls`` needs call_id, function_name and arguments and must hold each
    call once; the columns named in ``keep`` stay beside the answer; ``facts`` is the unified lookup of areas and zips, ``summaries``
    has one row (listing_id, summary) per stored page. Arguments are validated
    and decoded in one projection; every call is then left-joined to the facts
    on (function, key) and to the summaries on the listing id. Calls that need
    no lookup (errors, fares, NULL arguments) get a key that matches nothing
    and is distinct per call, so they spread over all partitions instead of
    piling up under one NULL key. The facts are small, so that they are
    broadcast and a much asked area is no hot key.
    """
    checked = with_parsed_arguments(calls.select("call_id", "function_name", "arguments", *keep))
    checked = checked.select("call_id", "function_name", *keep, call_error().alias("error"), *decoded_arguments())
    fn = F.col("function_name")
    ok = F.col("error").isNull()
    k1 = _case_by_function(fn, {f: F.col(a).cast("string") for f, (a, _) in LOOKUP_KEYS.items()})
    k2 = _case_by_function(fn, {f: (F.col(b) if b else F.lit("")) for f, (_, b) in LOOKUP_KEYS.items()})
    real = ok & k1.isNotNull() & k2.isNotNull()
    no_key = F.concat(F.lit("no lookup "), F.col("call_id").cast("string"))
    about_page = ok & (fn == "page_summary") & F.col("listing_id").isNotNull()
    keyed = checked.select(
        "*",
        F.when(about_page, F.col("listing_id").cast("string")).otherwise(no_key).alias("_page"),
        F.when(real, fn).otherwise(F.lit("")).alias("_cfn"),
        F.when(real, k1).otherwise(no_key).alias("_ck1"),
        F.when(real, k2).otherwise(F.lit("")).alias("_ck2"),
    )
    stored = summaries.select(
        F.col("listing_id").cast("string").alias("_stored"), F.col("summary").alias("_text"), F.lit(True).alias("_found")
    )
    joined = keyed.join(
        facts,
        (keyed["_cfn"] == facts["_fn"]) & (keyed["_ck1"] == facts["_k1"]) & (keyed["_ck2"] == facts["_k2"]),
        "left",
    ).join(stored, F.col("_page") == F.col("_stored"), "left")
    value_double = F.when(ok & fn.isin("mean_price", "mean_distance"), F.col("_double")).when(
        ok & (fn == "estimate_fare"), C.estimate_fare("miles", "minutes")
    )
    value_count = F.when(ok & (fn == "listing_count"), F.coalesce(F.col("_count"), F.lit(0).cast("bigint")))
    value_text = F.when(
        ok & (fn == "page_summary"),
        F.when(F.col("_found").isNull(), F.lit(C.NO_PAGE_SUMMARY)).otherwise(F.col("_text")),
    )
    return joined.select(
        "call_id",
        "function_name",
        "error",
        value_double.alias("value_double"),
        value_count.alias("value_count"),
        value_text.alias("value_text"),
        *keep,
    )


def answer_calls(calls: DataFrame, listings: DataFrame, trips: DataFrame, pages: DataFrame) -> DataFrame:
    """One answer row per unique call of the log, from the fact tables as they stand."""
    lookups = call_lookups(listings, trips, pages)
    unique = unique_calls(calls.select("call_id", "function_name", "arguments"))
    return answer_with(unique, lookups.unified(), lookups.page_by_listing)


def _answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_calls(
        read_calls(spark, tables_dir),
        read_listings(spark, tables_dir),
        read_trips(spark, tables_dir),
        read_pages(spark, tables_dir),
    )


def call_batch(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer the whole call log in one job and store the answers as a table.

    A bad call yields a row with its error, never a failed job. Answers are
    written under ``output_dir`` (a fresh folder under the checkpoint root by
    default) and the stored table is returned.
    """
    out = output_dir or new_work_dir(spark, "call_batch")
    return write_table(_answers(spark, tables_dir).select(*RESULT_COLUMNS), out)


def result_envelope(answers: DataFrame) -> DataFrame:
    """``call_id`` and the one-column JSON result envelope of every answered call."""

    def wrap(value: Column) -> Column:
        return F.to_json(
            F.struct(
                F.lit(False).alias("is_truncated"),
                F.array(F.lit("output")).alias("columns"),
                F.array(F.array(value)).alias("rows"),
            )
        )

    envelope = (
        F.when(F.col("value_double").isNotNull(), wrap(F.col("value_double")))
        .when(F.col("value_count").isNotNull(), wrap(F.col("value_count")))
        .when(F.col("value_text").isNotNull(), wrap(F.col("value_text")))
        .otherwise(wrap(F.lit(None).cast("string")))
    )
    return answers.where(F.col("error").isNull()).select("call_id", envelope.alias("envelope"))


def call_result_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON result envelope the calling client expects, per successful call."""
    return result_envelope(_answers(spark, tables_dir))


def metric_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and row count for every neighbourhood callers asked about."""
    calls = read_calls(spark, tables_dir).select("call_id", "function_name", "arguments")
    asked = decode_calls(calls).where(F.col("function_name").isin("mean_price", "listing_count"))
    requests = asked.where(F.col("area").isNotNull()).select("area").distinct()
    priced = with_price_value(read_listings(spark, tables_dir).select(AREA, "price"))
    return attach_metric(
        requests,
        priced,
        ["area"],
        [AREA],
        {"mean_price": F.avg("price_value"), "listing_rows": F.count(F.lit(1))},
        zero_fill=["listing_rows"],
    ).select("area", "mean_price", "listing_rows")


# ---------------------------------------------------------- monitoring


def _checked_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls = read_calls(spark, tables_dir).select(
        "call_id", "conversation_id", "function_name", "arguments", "called_at"
    )
    return validated_calls(calls).drop("arguments", ARGS_VARIANT)


def function_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, failures and failures by reason per function name."""
    checked = _checked_log(spark, tables_dir)
    per_error = {e: F.count(F.when(F.col("error") == e, F.lit(1))) for e in ERRORS}
    return metrics_by(
        checked,
        ["function_name"],
        {"calls": F.count(F.lit(1)), "failed": F.count("error"), **per_error},
        drop_null_keys=False,
    )


def call_usage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, conversations and failures per UTC call date and function."""
    checked = _checked_log(spark, tables_dir).withColumn("call_date", C.utc_date("called_at"))
    return metrics_by(
        checked,
        ["call_date", "function_name"],
        {
            "calls": F.count(F.lit(1)),
            "conversations": F.countDistinct("conversation_id"),
            "failed": F.count("error"),
        },
        drop_null_keys=False,
    )


def conversation_call_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per conversation: calls, distinct functions, failures, first and last call."""
    checked = _checked_log(spark, tables_dir)
    return metrics_by(
        checked,
        ["conversation_id"],
        {
            "calls": F.count(F.lit(1)),
            "functions": F.countDistinct("function_name"),
            "failed": F.count("error"),
            "first_called_at": F.min("called_at"),
            "last_called_at": F.max("called_at"),
        },
        drop_null_keys=False,
    )


def call_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every call's originating call and its depth in the chain of calls that fed it."""
    calls = unique_calls(read_calls(spark, tables_dir).select("call_id", "parent_call_id"))
    return resolve_roots(calls, "call_id", "parent_call_id", root_col="root_call_id", depth_col="depth")


def call_delivery_delay_daily(
    spark: SparkSession, tables_dir: str, late_after_seconds: float = 3600.0, accuracy: int = 10_000
) -> DataFrame:
    """How long logged calls take to reach the log, per UTC call date and function.

    The delay is ``received_at - called_at`` in seconds. The median and 99th
    percentile come from one bounded-memory quantile summary per group; late
    calls are those delayed more than ``late_after_seconds``. Redelivered
    copies are counted once, at their first delivery.
    """
    calls = read_calls(spark, tables_dir).select("call_id", "function_name", "called_at", "received_at")
    first = calls.groupBy("call_id").agg(
        F.first("function_name").alias("function_name"),
        F.min("called_at").alias("called_at"),
        F.min("received_at").alias("received_at"),
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("called_at")) / F.lit(1_000_000.0)
    dated = first.withColumn("call_date", C.utc_date("called_at")).withColumn("delay_s", delay)
    q = metrics_by(
        dated,
        ["call_date", "function_name"],
        {
            "calls": F.count(F.lit(1)),
            "_q": F.percentile_approx("delay_s", [0.5, 0.99], accuracy),
            "max_delay_s": F.max("delay_s"),
            "late_calls": F.count(F.when(F.col("delay_s") > late_after_seconds, F.lit(1))),
        },
    )
    return q.select(
        "call_date",
        "function_name",
        "calls",
        F.col("_q")[0].alias("median_delay_s"),
        F.col("_q")[1].alias("p99_delay_s"),
        "max_delay_s",
        "late_calls",
    )


# ------------------------------------------- the same results in SQL (DuckDB)

_JSON_INTEGER_TYPES_SQL = "('UBIGINT', 'BIGINT')"


def _type_ok_sql(name: str, kind: str) -> str:
    t = f"json_type(arguments, '$.{name}')"
    v = f"TRY_CAST(json_extract_string(arguments, '$.{name}') AS HUGEINT)"
    if kind == "string":
        ok = f"{t} = 'VARCHAR'"
    elif kind == "number":
        ok = f"{t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
    elif kind == "int32":
        ok = f"({t} IN {_JSON_INTEGER_TYPES_SQL} AND {v} BETWEEN -2147483648 AND 2147483647)"
    else:
        ok = f"({t} IN {_JSON_INTEGER_TYPES_SQL} AND {v} BETWEEN -9223372036854775808 AND 9223372036854775807)"
    return f"({t} = 'NULL' OR {ok})"


def _validation_sql() -> str:
    params = " ".join(
        f"WHEN '{f}' THEN [{', '.join(repr(p) for p, _ in sig)}]" for f, sig in SIGNATURES.items()
    )
    wrong = " ".join(
        f"WHEN '{f}' THEN NOT ({' AND '.join(_type_ok_sql(p, k) for p, k in sig)})" for f, sig in SIGNATURES.items()
    )
    return f"""
WITH c AS (SELECT DISTINCT ON (call_id) * FROM tool_calls),
k AS (SELECT *,
             CASE WHEN json_valid(arguments) AND json_type(arguments) = 'OBJECT' THEN json_keys(arguments) END AS keys,
             CASE function_name {params} END AS params
      FROM c)
SELECT call_id, conversation_id, function_name, called_at, arguments,
       CASE WHEN params IS NULL THEN 'unknown_function'
            WHEN keys IS NULL THEN 'malformed_arguments'
            WHEN NOT list_has_all(params, keys) THEN 'unknown_argument'
            WHEN NOT list_has_all(keys, params) THEN 'missing_argument'
            WHEN CASE function_name {wrong} END THEN 'wrong_type' END AS error
FROM k"""


_VALIDATED_CALLS_SQL = _validation_sql()

CALL_VALIDATION_SQL = f"SELECT call_id, function_name, error FROM ({_VALIDATED_CALLS_SQL})"

FUNCTION_ERROR_RATE_SQL = f"""
SELECT function_name, count(*) AS calls, count(error) AS failed,
       count(*) FILTER (WHERE error = 'unknown_function') AS unknown_function,
       count(*) FILTER (WHERE error = 'malformed_arguments') AS malformed_arguments,
       count(*) FILTER (WHERE error = 'unknown_argument') AS unknown_argument,
       count(*) FILTER (WHERE error = 'missing_argument') AS missing_argument,
       count(*) FILTER (WHERE error = 'wrong_type') AS wrong_type
FROM ({_VALIDATED_CALLS_SQL}) GROUP BY function_name"""

CALL_USAGE_DAILY_SQL = f"""
SELECT CAST(make_timestamp(epoch_us(called_at)) AS DATE) AS call_date, function_name, count(*) AS calls,
       count(DISTINCT conversation_id) AS conversations, count(error) AS failed
FROM ({_VALIDATED_CALLS_SQL}) GROUP BY 1, 2"""

CONVERSATION_CALL_SUMMARY_SQL = f"""
SELECT conversation_id, count(*) AS calls, count(DISTINCT function_name) AS functions, count(error) AS failed,
       min(called_at) AS first_called_at, max(called_at) AS last_called_at
FROM ({_VALIDATED_CALLS_SQL}) GROUP BY conversation_id"""

CALL_ARGUMENT_DECODE_SQL = f"""
SELECT call_id, function_name,
       json_extract_string(arguments, '$.area') AS area,
       json_extract_string(arguments, '$.kind') AS kind,
       TRY_CAST(json_extract_string(arguments, '$.zip_code') AS INTEGER) AS zip_code,
       TRY_CAST(json_extract_string(arguments, '$.miles') AS DOUBLE) AS miles,
       TRY_CAST(json_extract_string(arguments, '$.minutes') AS DOUBLE) AS minutes,
       TRY_CAST(json_extract_string(arguments, '$.listing_id') AS BIGINT) AS listing_id
FROM ({_VALIDATED_CALLS_SQL}) WHERE error IS NULL"""

_DECODED_SQL = CALL_ARGUMENT_DECODE_SQL

METRIC_LOOKUP_SQL = f"""
WITH asked AS (SELECT DISTINCT area FROM ({_DECODED_SQL})
               WHERE function_name IN ('mean_price', 'listing_count') AND area IS NOT NULL),
priced AS (SELECT neighbourhood_cleansed,
                  CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+\\.?[0-9]*|\\.[0-9]+')
                       THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price_value
           FROM listings)
SELECT a.area, avg(p.price_value) AS mean_price, count(p.neighbourhood_cleansed) AS listing_rows
FROM asked a LEFT JOIN priced p ON p.neighbourhood_cleansed = a.area
GROUP BY a.area"""

CALL_BATCH_SQL = f"""
WITH v AS ({_VALIDATED_CALLS_SQL}),
d AS (SELECT call_id, function_name, error,
             json_extract_string(arguments, '$.area') AS area,
             json_extract_string(arguments, '$.kind') AS kind,
             TRY_CAST(json_extract_string(arguments, '$.zip_code') AS INTEGER) AS zip_code,
             TRY_CAST(json_extract_string(arguments, '$.miles') AS DOUBLE) AS miles,
             TRY_CAST(json_extract_string(arguments, '$.minutes') AS DOUBLE) AS minutes,
             TRY_CAST(json_extract_string(arguments, '$.listing_id') AS BIGINT) AS listing_id
      FROM v WHERE error IS NULL
      UNION ALL
      SELECT call_id, function_name, error, NULL, NULL, NULL, NULL, NULL, NULL FROM v WHERE error IS NOT NULL),
priced AS (SELECT neighbourhood_cleansed AS area,
                  CASE WHEN regexp_full_match(regexp_replace(price, '[^0-9.]', '', 'g'), '[0-9]+\\.?[0-9]*|\\.[0-9]+')
                       THEN CAST(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE) END AS price_value
           FROM listings WHERE neighbourhood_cleansed IS NOT NULL),
price AS (SELECT area, avg(price_value) AS mean_price FROM priced GROUP BY area),
cnt AS (SELECT neighbourhood_cleansed AS area, room_type AS kind, count(*) AS n FROM listings
        WHERE neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL GROUP BY 1, 2),
dist AS (SELECT pickup_zip, avg(trip_distance) AS mean_distance FROM trips
         WHERE pickup_zip IS NOT NULL GROUP BY pickup_zip),
page AS (SELECT listing_id, summary FROM ({_LATEST_PAGES_SQL}))
SELECT d.call_id, d.function_name, d.error,
       CASE WHEN d.error IS NULL AND d.function_name = 'mean_price' THEN price.mean_price
            WHEN d.error IS NULL AND d.function_name = 'mean_distance' THEN dist.mean_distance
            WHEN d.error IS NULL AND d.function_name = 'estimate_fare'
              THEN 3.0::DOUBLE + d.miles * 2.5 + d.minutes * 0.5 END AS value_double,
       CASE WHEN d.error IS NULL AND d.function_name = 'listing_count' THEN coalesce(cnt.n, 0) END AS value_count,
       CASE WHEN d.error IS NULL AND d.function_name = 'page_summary'
              THEN CASE WHEN page.listing_id IS NULL THEN 'Request failed with status code: 404' ELSE page.summary END
            END AS value_text
FROM d
LEFT JOIN price ON d.function_name = 'mean_price' AND price.area = d.area
LEFT JOIN cnt ON d.function_name = 'listing_count' AND cnt.area = d.area AND cnt.kind = d.kind
LEFT JOIN dist ON d.function_name = 'mean_distance' AND dist.pickup_zip = d.zip_code
LEFT JOIN page ON d.function_name = 'page_summary' AND page.listing_id = d.listing_id"""

CALL_CHAIN_ROOTS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (call_id) call_id, parent_call_id FROM tool_calls),
e AS (SELECT c.call_id, p.call_id AS parent FROM c LEFT JOIN c p ON p.call_id = c.parent_call_id),
walk(call_id, cur, depth, path) AS (
  SELECT call_id, call_id, 0, [call_id] FROM e
  UNION ALL
  SELECT w.call_id, e.parent, w.depth + 1, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.call_id = w.cur
  WHERE e.parent IS NOT NULL AND NOT list_contains(w.path, e.parent)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY depth DESC) AS rn FROM walk)
         WHERE rn = 1)
SELECT l.call_id,
       CASE WHEN e.parent IS NULL THEN l.cur END AS root_call_id,
       CASE WHEN e.parent IS NULL THEN CAST(l.depth AS INTEGER) END AS depth
FROM last l JOIN e ON e.call_id = l.cur"""
