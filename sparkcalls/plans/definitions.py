"""Jobs over the log of function definitions: current catalog, versions, the
definition in force for every call, and what a change of a table or function affects.

Events are ordered by ``defined_at`` then ``def_id``. CREATE and REPLACE set a
function's definition; DROP removes it (dropping an absent function does
nothing). Replaying the log gives validity intervals per definition; the
catalog state is the last event of each function, and the version in force
for a call is found with a bucketed interval lookup, not a window over all
calls of one function.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkcalls.functions.sql import Param, define_sql, drop_function
from sparkcalls.operators.graph import longest_chains
from sparkcalls.operators.intervals import interval_lookup
from sparkcalls.operators.latest import drop_redelivered, latest_per_key
from sparkcalls.plans.calls import unique_calls
from sparkcalls.plans.pages import register_page_function
from sparkcalls.plans.trips import register_fare_function
from sparkcalls.sources.tables import function_defs as read_defs
from sparkcalls.sources.tables import listing_pages as read_pages
from sparkcalls.sources.tables import read_table
from sparkcalls.sources.tables import tool_calls as read_calls

DEFINING = ["CREATE", "REPLACE"]


def unique_events(defs: DataFrame) -> DataFrame:
    """Definition events with logged-twice copies (same def_id) counted once."""
    return drop_redelivered(defs, ["def_id"])


def event_intervals(defs: DataFrame) -> DataFrame:
    """Every event with ``next_at``, the time of the same function's next event.

    The window is partitioned by function over the definition log, which holds
    a handful of events per function, not over the calls.
    """
    w = Window.partitionBy("function_name").orderBy("defined_at", "def_id")
    return unique_events(defs).withColumn("next_at", F.lead("defined_at").over(w))


def function_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of every CREATE or REPLACE definition."""
    ev = event_intervals(read_defs(spark, tables_dir))
    return ev.where(F.col("action").isin(*DEFINING)).select(
        "function_name",
        "def_id",
        F.col("defined_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        F.col("next_at").isNull().alias("is_current"),
    )


def catalog_state(defs: DataFrame) -> DataFrame:
    """The definition of every function still defined after the last event."""
    last = latest_per_key(unique_events(defs), ["function_name"], ["defined_at", "def_id"])
    return last.where(F.col("action").isin(*DEFINING)).select(
        "function_name",
        "def_id",
        "defined_at",
        "language",
        "return_type",
        "comment",
        "body",
        F.transform("params", lambda p: p["name"]).alias("param_names"),
        F.transform("params", lambda p: p["type"]).alias("param_types"),
    )


def apply_catalog_state(
    spark: SparkSession, defs: DataFrame, trusted: dict[str, Callable[[SparkSession], None]] | None = None
) -> dict[str, str]:
    """Bring the session's temporary functions in line with the replayed log.

    SQL definitions are created or replaced with their logged signature, comments
    and body; functions whose last event is a DROP are dropped. Python bodies
    are not executed from the log: ``trusted`` may name a function that
    registers an implementation instead. A function without one, and one whose
    SQL body does not analyse in this session (for instance because a table it
    reads is absent), is dropped, so that no older definition keeps answering.
    Returns what happened to each function. The log holds one row per
    definition event, so only the final definitions -- one per function --
    reach the driver.
    """
    last = latest_per_key(unique_events(defs), ["function_name"], ["defined_at", "def_id"])
    outcome: dict[str, str] = {}
    for row in last.collect():
        name = row["function_name"]
        if row["action"] not in DEFINING:
            drop_function(spark, name)
            outcome[name] = "dropped"
            continue
        if (row["language"] or "").upper() != "SQL" or not row["body"]:
            drop_function(spark, name)
            if register := (trusted or {}).get(name):
                register(spark)
            outcome[name] = "defined: trusted implementation" if register else "dropped: not a SQL body"
            continue
        params = [
            Param(p["name"], p["type"], p["comment"], p["default_value"]) for p in (row["params"] or [])
        ]
        try:
            define_sql(spark, name, params, row["return_type"], row["body"], comment=row["comment"])
            outcome[name] = "defined"
        except Exception as exc:
            drop_function(spark, name)
            outcome[name] = f"dropped: body does not analyse ({type(exc).__name__})"
    return outcome


# Tables the logged SQL bodies read by bare name.
BODY_TABLES = ["listings", "trips"]


def function_catalog_state(spark: SparkSession, tables_dir: str, apply: bool = True) -> DataFrame:
    """Current definition of every function after replaying the log.

    With ``apply`` the session's functions are also replaced or dropped to
    match, so later calls see the new state; the tables the logged SQL bodies
    read are made available to them as temporary views of the same names.
    """
    defs = read_defs(spark, tables_dir)
    if apply:
        for name in BODY_TABLES:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        apply_catalog_state(
            spark,
            defs,
            {
                "estimate_fare": register_fare_function,
                "page_summary": lambda session: register_page_function(session, read_pages(session, tables_dir)),
            },
        )
    return catalog_state(defs)


def call_function_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every call, the definition in force when it was made, if any.

    The event in force is the last one of the call's function at or before the
    call time: its def_id when it defines, NULL when it drops.
    """
    calls = unique_calls(read_calls(spark, tables_dir).select("call_id", "function_name", "called_at"))
    ev = event_intervals(read_defs(spark, tables_dir)).select(
        F.col("function_name").alias("_fn"),
        F.col("def_id").alias("_def_id"),
        F.col("action").alias("_action"),
        F.col("defined_at").alias("_from"),
        F.col("next_at").alias("_to"),
    )
    found = interval_lookup(calls, "function_name", "called_at", ev, "_fn", "_from", "_to")
    def_id = F.when(F.col("_action").isin(*DEFINING), F.col("_def_id"))
    return found.select(
        "call_id", "function_name", "called_at", def_id.alias("def_id"), def_id.isNotNull().alias("defined")
    )


# Tables that function bodies may read.
TABLES = ["listings", "trips", "listing_pages"]
WORD = r"[\p{L}\p{Nd}_]+"


def uses(functions: DataFrame, tables: list[str]) -> DataFrame:
    """``changed`` and ``function_name``: each table or other function that a function's body names.

    Names count as whole words in any letter case. A function without a body uses nothing.
    """
    spark = functions.sparkSession
    names = functions.select(F.col("function_name").alias("changed")).union(spark.createDataFrame([(t,) for t in tables], "changed string"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(WORD), F.lit(0)))
    return (
        functions.select("function_name", F.explode(words).alias("word"))
        .join(names.distinct().withColumn("word", F.lower("changed")), "word")
        .where(F.col("changed") != F.col("function_name"))
        .select("changed", "function_name")
    )


def function_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every function affected when a table or function is replaced.

    Redefining by rising ``step`` is safe: a function comes after all affected
    ones that it uses. ``step`` is NULL where functions use each other in a
    cycle, for which no order is safe.
    """
    return longest_chains(uses(catalog_state(read_defs(spark, tables_dir)), TABLES), "changed", "function_name", "step")


# ------------------------------------------- the same results in SQL (DuckDB)

FUNCTION_VERSION_HISTORY_SQL = """
SELECT function_name, def_id, defined_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM (SELECT *, lead(defined_at) OVER (PARTITION BY function_name ORDER BY defined_at, def_id) AS next_at
      FROM (SELECT DISTINCT ON (def_id) * FROM function_defs))
WHERE action IN ('CREATE', 'REPLACE')"""

FUNCTION_CATALOG_STATE_SQL = """
SELECT function_name, def_id, defined_at, language, return_type, comment, body,
       [p.name FOR p IN params] AS param_names, [p.type FOR p IN params] AS param_types
FROM (SELECT *, row_number() OVER (PARTITION BY function_name ORDER BY defined_at DESC, def_id DESC) AS rn
      FROM (SELECT DISTINCT ON (def_id) * FROM function_defs))
WHERE rn = 1 AND action IN ('CREATE', 'REPLACE')"""

CALL_FUNCTION_VERSION_SQL = """
WITH c AS (SELECT DISTINCT ON (call_id) call_id, function_name, called_at FROM tool_calls),
e AS (SELECT DISTINCT ON (def_id) * FROM function_defs),
m AS (SELECT c.call_id, e.def_id, e.action,
             row_number() OVER (PARTITION BY c.call_id ORDER BY e.defined_at DESC, e.def_id DESC) AS rn
      FROM c JOIN e ON e.function_name = c.function_name AND e.defined_at <= c.called_at)
SELECT c.call_id, c.function_name, c.called_at,
       CASE WHEN m.action IN ('CREATE', 'REPLACE') THEN m.def_id END AS def_id,
       coalesce(m.action IN ('CREATE', 'REPLACE'), false) AS defined
FROM c LEFT JOIN (SELECT * FROM m WHERE rn = 1) m ON m.call_id = c.call_id"""

FUNCTION_CHANGE_IMPACT_SQL = rf"""
WITH RECURSIVE f AS (SELECT function_name, lower(body) AS body FROM ({FUNCTION_CATALOG_STATE_SQL})),
names AS (SELECT function_name AS changed FROM f UNION SELECT unnest(['listings', 'trips', 'listing_pages'])),
uses AS (SELECT DISTINCT changed, function_name FROM names JOIN f ON changed <> function_name
         AND list_contains(regexp_extract_all(body, '[\p{{L}}\p{{Nd}}_]+'), lower(changed))),
chains AS (SELECT changed, function_name, 1 AS n FROM uses
           UNION SELECT c.changed, u.function_name, n + 1 FROM chains c JOIN uses u ON u.changed = c.function_name
           WHERE n < 2 * (SELECT count(*) FROM names))
SELECT changed, function_name, CASE WHEN max(n) < (SELECT count(*) FROM names) THEN max(n) END AS step
FROM chains GROUP BY changed, function_name"""
