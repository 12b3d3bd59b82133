"""Read listing pages after the site has renamed its page fields.

The new names are learned from pages whose values are known from elsewhere: of
all names in these pages, the one whose values agree with the known ones most
often is the field's new name. Only counts per name are shuffled, not pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcalls.functions import columns as C
from sparkcalls.plans.pages import with_found_texts, with_summary

NUMBER = lambda found: C.default_missing(found, C.NUMBER_MISSING)
# For each field: how its value looks in a page, how it is shown, and what is shown for a missing one.
FIELDS = {
    "description": ('"[^"]+"', C.shown_description, C.DESCRIPTION_MISSING),
    "reviews": (r"\d+", NUMBER, C.NUMBER_MISSING),
    "rating": (r"[\d.]+", NUMBER, C.NUMBER_MISSING),
}


def _named_values(html: Column, value: str) -> Column:
    """The first ``value`` after each name in a page, as an array of structs ``name`` and ``value``."""
    found = F.regexp_extract_all(html, F.lit(f'(?U)"[^"]+":{value}'), F.lit(0))
    part = lambda text, n: F.split_part(text, F.lit('"'), F.lit(n))
    held = (lambda text: part(text, 4)) if value.startswith('"') else (lambda text: F.substr(part(text, 3), F.lit(2)))
    names = F.transform(found, lambda text: part(text, 2))
    pairs = F.transform(found, lambda text: F.struct(part(text, 2).alias("name"), held(text).alias("value")))
    return F.filter(pairs, lambda pair, i: F.array_position(names, pair["name"]) == i + 1)


def _points(field: str) -> Column:
    """What each name in a page tells of being the name of ``field``: an array of structs ``field``, ``name`` and ``points``."""
    value, shown, missing = FIELDS[field]
    agrees = lambda found: F.when(shown(found) == F.col(field), 1).when(F.col(field) == missing, -1).otherwise(0)
    return F.transform(
        _named_values(F.col("html"), value),
        lambda pair: F.struct(F.lit(field).alias("field"), pair["name"].alias("name"), agrees(pair["value"]).alias("points")),
    )


def learn_markers(known: DataFrame) -> dict[str, str]:
    """The name that now stands before each field, from pages with ``html`` and the three shown fields.

    A name gains a point for each page where its value is the known one, and
    loses one where it has a value but the field is known to be missing. Ties go
    to the first name. A field for which no name has more than zero points is
    left out.
    """
    counted = known.where("html IS NOT NULL").select(F.inline(F.concat(*map(_points, FIELDS)))).groupBy("field", "name").agg(F.sum("points").alias("points"))
    best = counted.where("points > 0").groupBy("field").agg(F.min_by("name", F.struct(-F.col("points"), "name")).alias("name"))
    return {r["field"]: r["name"] for r in best.collect()}


def read_renamed_pages(pages: DataFrame, known: DataFrame) -> DataFrame:
    """``pages`` with their fields and summary instead of ``html``, by the names learned from ``known``.

    A field whose name could not be learned counts as missing in every page.
    """
    return with_summary(with_found_texts(pages, learn_markers(known)))
