"""Plain-Python models of the jobs' rules, written from their specifications.

The tests run a job in Spark and the model row by row in Python over the same
table, and compare. The models are deliberately naive: loops and dicts.
"""

from __future__ import annotations

import itertools
import json
import math
import re

from tests.helpers import none_if_nan

PLAIN_DECIMAL = re.compile(r"[0-9]+\.?[0-9]*|\.[0-9]+")
PLAIN_INTEGER = re.compile(r"[0-9]+")


def price_value(price):
    if price is None:
        return None
    cleaned = re.sub(r"[^0-9.]", "", price)
    if PLAIN_DECIMAL.fullmatch(cleaned):
        return float(cleaned)
    return None


def price_usable(price):
    return price is not None and re.sub(r"[^0-9.]", "", price) != ""


def fare(miles, minutes):
    if miles is None or minutes is None:
        return None
    return 3.0 + miles * 2.5 + minutes * 0.5


def _found_after(html, name, ends):
    """The first value after ``"name":`` in a page: up to a quote, or a run of characters that ``ends`` allows."""
    for part in html.split(f'"{name}":')[1:] if html else []:
        if ends is None:
            value = part[1:].split('"')[0] if part.startswith('"') and '"' in part[1:] else ""
        else:
            value = "".join(itertools.takewhile(ends, part))
        if value:
            return value
    return None


def page_fields(page):
    """(description, reviews, rating, summary) of a fetched page."""
    status, error = none_if_nan(page["status_code"]), none_if_nan(page["error"])
    if error is not None:
        return None, None, None, f"Request error: {error}"
    if status != 200:
        return None, None, None, None if status is None else f"Request failed with status code: {int(status)}"
    html = none_if_nan(page["html"])
    about = _found_after(html, "metaDescription", None)
    if about is None:
        about = "Description not found"
    else:
        about = about.replace("\\n", " ")
        if about.count(" · ") > 1:
            about = about.split(" · ", 2)[2]
    reviews = _found_after(html, "reviewCount", str.isdecimal) or "N/A"
    rating = _found_after(html, "starRating", lambda c: c == "." or c.isdecimal()) or "N/A"
    return about, reviews, rating, f"Description: {about}\n\nReviews: {reviews}\nRating: {rating} stars"


def rating_number(text):
    if text is not None and PLAIN_DECIMAL.fullmatch(text) and text.isascii():
        return float(text)
    return None


def reviews_number(text):
    if text is not None and PLAIN_INTEGER.fullmatch(text) and text.isascii():
        return int(text)
    return None


SIGNATURES = {
    "mean_price": [("area", "string")],
    "listing_count": [("area", "string"), ("kind", "string")],
    "mean_distance": [("zip_code", "int32")],
    "estimate_fare": [("miles", "number"), ("minutes", "number")],
    "page_summary": [("listing_id", "int64")],
}


class _Int(int):
    pass


class _Frac(float):
    pass


def _parse(text):
    return json.loads(
        text,
        parse_int=lambda s: _Int(int(s)),
        parse_float=lambda s: _Frac(float(s)),
    )


def _type_ok(value, kind):
    if value is None:
        return True
    if isinstance(value, bool):
        return False
    if kind == "string":
        return isinstance(value, str)
    if kind == "number":
        return isinstance(value, (_Int, _Frac)) and not (isinstance(value, float) and math.isinf(value))
    if kind == "int32":
        return isinstance(value, _Int) and -(2**31) <= value < 2**31
    if kind == "int64":
        return isinstance(value, _Int) and -(2**63) <= value < 2**63
    raise ValueError(kind)


def call_error(function_name, arguments):
    if function_name not in SIGNATURES:
        return "unknown_function"
    try:
        args = _parse(arguments) if arguments is not None else None
    except ValueError:
        args = None
    if not isinstance(args, dict):
        return "malformed_arguments"
    params = [p for p, _ in SIGNATURES[function_name]]
    if any(k not in params for k in args):
        return "unknown_argument"
    if any(p not in args for p in params):
        return "missing_argument"
    if not all(_type_ok(args[p], kind) for p, kind in SIGNATURES[function_name]):
        return "wrong_type"
    return None


def decode(function_name, arguments):
    args = _parse(arguments)
    out = {k: None for k in ["area", "kind", "zip_code", "miles", "minutes", "listing_id"]}
    for k, v in args.items():
        if v is None:
            continue
        out[k] = float(v) if k in ("miles", "minutes") else (int(v) if k in ("zip_code", "listing_id") else v)
    return out


def is_blank(text):
    return text is None or text.strip() == "" or all(ch.isspace() for ch in text)


def payment_error(customer_id, amount):
    if is_blank(customer_id):
        return "blank_customer_id"
    if amount is None or (not math.isnan(amount) and amount <= 0):
        return "amount_not_positive"
    return None


def replay_definitions(events):
    """Replay (def_id, function_name, action, defined_at) events; returns
    (current: name -> def_id, history: def_id -> (valid_from, valid_to))."""
    ordered = sorted(events, key=lambda e: (e["defined_at"], e["def_id"]))
    current = {}
    history = {}
    last_event_of = {}
    for e in ordered:
        prev = last_event_of.get(e["function_name"])
        if prev is not None and prev["action"] in ("CREATE", "REPLACE"):
            history[prev["def_id"]] = (prev["defined_at"], e["defined_at"])
        if e["action"] in ("CREATE", "REPLACE"):
            current[e["function_name"]] = e["def_id"]
            history[e["def_id"]] = (e["defined_at"], None)
        else:
            current.pop(e["function_name"], None)
        last_event_of[e["function_name"]] = e
    return current, history
