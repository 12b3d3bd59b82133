"""Calls answered by functions that users wrote in Python and put behind a name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.functions.sql import Param, call_on_columns, define_hinted, define_python
from sparkcalls.operators.sinks import write_table
from sparkcalls.plans.calls import decode_calls
from sparkcalls.plans.pages import FETCHED, PAGE_KEY
from sparkcalls.session import new_work_dir
from sparkcalls.sources.tables import listing_pages, tool_calls


def fare(miles: float | None, minutes: float | None) -> float | None:
    """Estimated taxi fare in dollars."""
    if miles is None or minutes is None:
        return None
    return C.FARE_BASE + miles * C.FARE_PER_MILE + minutes * C.FARE_PER_MINUTE


def page_text(status_code: int | None, error: str | None, html: str | None) -> str | None:
    """What a fetched listing page says, or why there is none."""
    if error is not None:
        return C.REQUEST_ERROR_PREFIX + error
    if status_code != 200:
        return None if status_code is None else f"{C.STATUS_FAILED_PREFIX}{status_code}"
    shown = []
    for marker, value in ((C.DESCRIPTION_MARKER, '"([^"]+)"'), (C.REVIEWS_MARKER, r"(\d+)"), (C.RATING_MARKER, r"([\d.]+)")):
        found = re.search(f'"{marker}":{value}', html or "")
        shown.append(found[1] if found else None)
    about, reviews, rating = shown
    segments = (about or C.DESCRIPTION_MISSING).replace("\\n", " ").split(C.SEGMENT_SEPARATOR)
    about = C.SEGMENT_SEPARATOR.join(segments[2:] or segments)
    return C.SUMMARY_TEMPLATE % (about, reviews or C.NUMBER_MISSING, rating or C.NUMBER_MISSING)


def register_python_functions(spark: SparkSession) -> dict[str, tuple[str, str]]:
    """Register ``fare`` and ``page_text`` in both forms; the names by form."""
    number, text = "DOUBLE", "STRING"
    declared_fare = define_python(
        spark, fare, number, "fare_declared", [Param("miles", number, "Trip distance in miles"), Param("minutes", number, "Trip duration")],
        "Estimated taxi fare in dollars",
    )
    declared_page = define_python(
        spark, page_text, text, "page_text_declared",
        [Param("status_code", "INT", "HTTP status"), Param("error", text, "Transport error"), Param("html", text, "Page body")],
        "What a fetched listing page says, or why there is none",
    )
    return {
        "typed": (define_hinted(spark, fare, "fare_typed"), define_hinted(spark, page_text, "page_text_typed")),
        "declared": (declared_fare, declared_page),
    }


def python_function_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged fare and page call, answered by the Python functions in both forms.

    Pages are turned into text once for each listing asked about, before they
    meet the calls.
    """
    calls = decode_calls(tool_calls(spark, tables_dir).select("call_id", "function_name", "arguments"))
    calls = write_table(calls.where(F.col("function_name").isin("estimate_fare", "page_summary")), new_work_dir(spark, "python-calls"))
    pages = listing_pages(spark, tables_dir)
    wanted = calls.where("listing_id IS NOT NULL").select(F.col("listing_id").alias(PAGE_KEY)).distinct()
    latest = pages.join(wanted, PAGE_KEY, "left_semi").groupBy(PAGE_KEY).agg(F.max(FETCHED).alias(FETCHED))
    asked = pages.join(latest, [PAGE_KEY, FETCHED]).dropDuplicates([PAGE_KEY])
    names = register_python_functions(spark)
    texts = asked.select(
        F.col(PAGE_KEY).alias("page_id"),
        *[call_on_columns(page, {"html": "html", "error": "error", "status_code": "status_code"}).alias(f"text_{form}") for form, (_, page) in names.items()],
    )
    answered = calls.join(texts, F.col("listing_id") == F.col("page_id"), "left").withColumns(
        {f"fare_{form}": call_on_columns(name, {"minutes": "minutes", "miles": "miles"}) for form, (name, _) in names.items()}
    )
    on_fares = F.col("function_name") == "estimate_fare"
    text = lambda form: F.when(F.col("page_id").isNull(), F.lit(C.NO_PAGE_SUMMARY)).otherwise(F.col(f"text_{form}"))
    forms = [
        F.struct(F.lit(form).alias("form"), F.when(on_fares, F.col(f"fare_{form}")).alias("value_double"), F.when(~on_fares, text(form)).alias("value_text"))
        for form in names
    ]
    return answered.select("call_id", "function_name", F.explode(F.array(*forms)).alias("answer")).select(
        "call_id", "answer.form", "function_name", "answer.value_double", "answer.value_text"
    )
