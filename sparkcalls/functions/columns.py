"""Scalar Column builders.

Every builder returns a native Spark ``Column`` expression, so it runs inside
whole-stage code generation with no Python worker. Each one takes column
names or Columns and can be used in ``select``, ``where`` and SQL-function
bodies alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters kept when cleaning a price: the ASCII digits and the dot.
PRICE_DROP_PATTERN = "[^0-9.]"
# A cleaned price or a rating is a number when it is ASCII digits with at most
# one dot and at least one digit: "5.", ".5" and "12" are numbers, "." is not.
PLAIN_DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
PLAIN_INTEGER_PATTERN = r"^[0-9]+$"

# Page fields and the texts of the page summary.
DESCRIPTION_MARKER = "metaDescription"
REVIEWS_MARKER = "reviewCount"
RATING_MARKER = "starRating"
SEGMENT_SEPARATOR = " · "
DESCRIPTION_MISSING = "Description not found"
NUMBER_MISSING = "N/A"
SUMMARY_TEMPLATE = "Description: %s\n\nReviews: %s\nRating: %s stars"
STATUS_FAILED_PREFIX = "Request failed with status code: "
REQUEST_ERROR_PREFIX = "Request error: "
NO_PAGE_SUMMARY = STATUS_FAILED_PREFIX + "404"

# The fixed taxi rate: base fare, per mile and per minute, in dollars.
FARE_BASE = 3.0
FARE_PER_MILE = 2.5
FARE_PER_MINUTE = 0.5

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- prices


def strip_non_numeric(c: ColumnOrName) -> Column:
    """Remove every character except the ASCII digits and '.'.

    Signs, exponents and decimal commas go too: ``-$40`` becomes ``40`` and
    ``1.234,50`` becomes ``1.23450``.
    """
    return F.regexp_replace(_col(c), PRICE_DROP_PATTERN, "")


def has_numeric_text(c: ColumnOrName) -> Column:
    """True when something is left after ``strip_non_numeric`` (NULL stays NULL)."""
    return strip_non_numeric(c) != F.lit("")


def parse_plain_decimal(c: ColumnOrName) -> Column:
    """Read text made of ASCII digits with at most one '.' as a double, else NULL."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_plain_integer(c: ColumnOrName) -> Column:
    """Read text made only of ASCII digits as a bigint, else NULL (also on overflow)."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_amount(c: ColumnOrName, strict: bool = False) -> Column:
    """The number a price text stands for, after ``strip_non_numeric``.

    NULL when the text is NULL, when nothing is left, or when what is left is
    not digits with at most one dot (``.`` or ``1.2.3``). With ``strict=True``
    text that passes the non-empty guard but is no number raises instead.
    """
    cleaned = strip_non_numeric(c)
    value = parse_plain_decimal(cleaned)
    if not strict:
        return value
    return F.when(
        (cleaned != F.lit("")) & value.isNull(),
        F.raise_error(F.concat(F.lit("price text is not a number: "), _col(c))),
    ).otherwise(value)


# ----------------------------------------------------------------- fares


def estimate_fare(
    miles: ColumnOrName,
    minutes: ColumnOrName,
    base: float = FARE_BASE,
    per_mile: float = FARE_PER_MILE,
    per_minute: float = FARE_PER_MINUTE,
) -> Column:
    """``base + miles * per_mile + minutes * per_minute``, left to right, unrounded.

    NULL in gives NULL out; negative inputs are computed as given.
    """
    return (
        F.lit(float(base))
        + _col(miles).cast("double") * F.lit(float(per_mile))
        + _col(minutes).cast("double") * F.lit(float(per_minute))
    )


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minutes from ``start`` to ``end``, fractions kept; negative when end is earlier."""
    seconds = (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)
    return seconds / F.lit(60.0)


# ----------------------------------------------------------- time buckets


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: ColumnOrName) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


# ----------------------------------------------------------------- pages


def _marker_prefix(marker: str) -> str:
    return '"' + re.escape(marker) + '":'


def find_text_field(html: ColumnOrName, marker: str = DESCRIPTION_MARKER) -> Column:
    """The first non-empty quoted value after ``"marker":``, or the empty string.

    This is a pattern search, not JSON parsing: no space may follow the colon
    and an escaped quote ends the value.
    """
    pattern = _marker_prefix(marker) + '"([^"]+)"'
    return F.regexp_extract(_col(html), pattern, 1)


def extract_text_field(html: ColumnOrName, marker: str = DESCRIPTION_MARKER) -> Column:
    """The first non-empty quoted value after ``"marker":``, or NULL."""
    return F.nullif(find_text_field(html, marker), F.lit(""))


def find_number_field(html: ColumnOrName, marker: str, decimal: bool = False) -> Column:
    """The digit run (digits and dots when ``decimal``) right after ``"marker":``.

    Unicode digits count. The text is kept as found; empty when no match.
    """
    run = r"([\d.]+)" if decimal else r"(\d+)"
    pattern = "(?U)" + _marker_prefix(marker) + run
    return F.regexp_extract(_col(html), pattern, 1)


def extract_number_field(html: ColumnOrName, marker: str, decimal: bool = False) -> Column:
    """The number text that ``find_number_field`` finds, or NULL."""
    return F.nullif(find_number_field(html, marker, decimal), F.lit(""))


def unescape_newlines(c: ColumnOrName) -> Column:
    """Replace each backslash followed by ``n`` with one space."""
    return F.replace(_col(c), F.lit("\\n"), F.lit(" "))


def drop_leading_segments(c: ColumnOrName, sep: str = SEGMENT_SEPARATOR, n: int = 2) -> Column:
    """Drop the first ``n`` ``sep``-separated parts when there are more than ``n``.

    Trailing empty parts count, so ``a · b · `` gives the empty string.
    """
    text = _col(c)
    parts = F.split(text, re.escape(sep), -1)
    count = F.size(parts)
    rest = F.array_join(F.slice(parts, n + 1, F.greatest(count - F.lit(n), F.lit(1))), sep)
    return F.when(count > F.lit(n), rest).otherwise(text)


def default_missing(c: ColumnOrName, default: str) -> Column:
    """``c``, or ``default`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(default))


def shown_description(raw: ColumnOrName) -> Column:
    """The description shown in a page summary, from the text found in the page."""
    return default_missing(drop_leading_segments(unescape_newlines(raw)), DESCRIPTION_MISSING)


def page_description(html: ColumnOrName) -> Column:
    """The description shown in a page summary."""
    return shown_description(extract_text_field(html, DESCRIPTION_MARKER))


def page_reviews(html: ColumnOrName) -> Column:
    """The review count text of a page, or ``N/A``."""
    return default_missing(extract_number_field(html, REVIEWS_MARKER, decimal=False), NUMBER_MISSING)


def page_rating(html: ColumnOrName) -> Column:
    """The star rating text of a page, or ``N/A``."""
    return default_missing(extract_number_field(html, RATING_MARKER, decimal=True), NUMBER_MISSING)


def format_summary(description: ColumnOrName, reviews: ColumnOrName, rating: ColumnOrName) -> Column:
    """``Description: d\\n\\nReviews: n\\nRating: r stars``."""
    return F.format_string(SUMMARY_TEMPLATE, _col(description), _col(reviews), _col(rating))


def is_success(status: ColumnOrName, error: ColumnOrName) -> Column:
    """A fetch succeeded when it has no transport error and status 200."""
    return _col(error).isNull() & (F.coalesce(_col(status), F.lit(-1)) == F.lit(200))


def status_message(status: ColumnOrName, error: ColumnOrName, summary: ColumnOrName) -> Column:
    """The summary for a success, else the transport error or the failing status.

    A row with neither an error nor a status gives NULL: there is no code to
    report.
    """
    return (
        F.when(_col(error).isNotNull(), F.concat(F.lit(REQUEST_ERROR_PREFIX), _col(error)))
        .when(
            F.coalesce(_col(status), F.lit(-1)) != F.lit(200),
            F.concat(F.lit(STATUS_FAILED_PREFIX), _col(status).cast("string")),
        )
        .otherwise(_col(summary))
    )


# ---------------------------------------------------------- text checks


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or only Unicode white space (tabs, no-break and ideographic spaces too)."""
    text = _col(c)
    return text.isNull() | text.rlike(r"(?U)^\s*$")
