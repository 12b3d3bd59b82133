"""Each job with an SQL statement of its result gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from sparkcalls.plans import (
    area_refresh,
    calls,
    definitions,
    fetching,
    history,
    library,
    listings,
    nearby,
    pages,
    payments,
    search,
    spellings,
    trips,
)

PAIRS = [
    (area_refresh.area_metrics_refresh, area_refresh.AREA_METRICS_REFRESH_SQL),
    (history.reusable_call_answers, history.REUSABLE_CALL_ANSWERS_SQL),
    (search.listing_text_search, search.LISTING_TEXT_SEARCH_SQL),
    (nearby.unbeaten_listings, nearby.UNBEATEN_LISTINGS_SQL),
    (definitions.function_change_impact, definitions.FUNCTION_CHANGE_IMPACT_SQL),
    (nearby.nearby_price_comparison, nearby.NEARBY_PRICE_COMPARISON_SQL),
    (listings.listing_row_count, listings.LISTING_ROW_COUNT_SQL),
    (listings.listing_price_parse, listings.LISTING_PRICE_PARSE_SQL),
    (listings.mean_price_for_area, listings.MEAN_PRICE_FOR_AREA_SQL),
    (listings.listing_count_for_area_kind, listings.LISTING_COUNT_FOR_AREA_KIND_SQL),
    (listings.mean_price_by_area, listings.MEAN_PRICE_BY_AREA_SQL),
    (listings.listing_count_by_area_kind, listings.LISTING_COUNT_BY_AREA_KIND_SQL),
    (listings.room_type_share_by_area, listings.ROOM_TYPE_SHARE_BY_AREA_SQL),
    (listings.area_listing_report, listings.AREA_LISTING_REPORT_SQL),
    (listings.price_text_quality, listings.PRICE_TEXT_QUALITY_SQL),
    (listings.listing_latest_snapshot, listings.LISTING_LATEST_SNAPSHOT_SQL),
    (listings.listing_preview, listings.LISTING_PREVIEW_SQL),
    (listings.host_portfolio, listings.HOST_PORTFOLIO_SQL),
    (trips.mean_distance_for_zip, trips.MEAN_DISTANCE_FOR_ZIP_SQL),
    (trips.mean_distance_by_zip, trips.MEAN_DISTANCE_BY_ZIP_SQL),
    (trips.fare_by_zip, trips.FARE_BY_ZIP_SQL),
    (trips.trip_fare_estimate, trips.TRIP_FARE_ESTIMATE_SQL),
    (trips.fare_estimate_error_by_zip, trips.FARE_ESTIMATE_ERROR_BY_ZIP_SQL),
    (trips.zip_daily_distance, trips.ZIP_DAILY_DISTANCE_SQL),
    (trips.zip_distance_rolling_7d, trips.ZIP_DISTANCE_ROLLING_7D_SQL),
    (trips.top_pickup_zips, trips.TOP_PICKUP_ZIPS_SQL),
    (trips.top_zip_pairs, trips.TOP_ZIP_PAIRS_SQL),
    (trips.fare_rate_fit, trips.FARE_RATE_FIT_SQL),
    (trips.trip_validation, trips.TRIP_VALIDATION_SQL),
    (payments.payment_validation, payments.PAYMENT_VALIDATION_SQL),
    (payments.payment_error_summary, payments.PAYMENT_ERROR_SUMMARY_SQL),
    (payments.customer_valid_totals, payments.CUSTOMER_VALID_TOTALS_SQL),
    (pages.page_summary, pages.PAGE_SUMMARY_SQL),
    (pages.listing_page_latest, pages.LISTING_PAGE_LATEST_SQL),
    (pages.page_fetch_health_daily, pages.PAGE_FETCH_HEALTH_DAILY_SQL),
    (pages.best_listing, pages.BEST_LISTING_SQL),
    (pages.best_listing_by_area, pages.BEST_LISTING_BY_AREA_SQL),
    (pages.compare_listings, pages.COMPARE_LISTINGS_SQL),
    (pages.area_rating_summary, pages.AREA_RATING_SUMMARY_SQL),
    (pages.listing_profile, pages.LISTING_PROFILE_SQL),
    (pages.page_lookup, pages.PAGE_LOOKUP_SQL),
    (pages.page_refetch_candidates, pages.PAGE_REFETCH_CANDIDATES_SQL),
    (pages.rating_change_log, pages.RATING_CHANGE_LOG_SQL),
    (definitions.function_version_history, definitions.FUNCTION_VERSION_HISTORY_SQL),
    (calls.call_validation, calls.CALL_VALIDATION_SQL),
    (calls.metric_lookup, calls.METRIC_LOOKUP_SQL),
    (calls.call_batch, calls.CALL_BATCH_SQL),
    (calls.call_chain_roots, calls.CALL_CHAIN_ROOTS_SQL),
    (definitions.call_function_version, definitions.CALL_FUNCTION_VERSION_SQL),
    (definitions.function_catalog_state, definitions.FUNCTION_CATALOG_STATE_SQL),
    (calls.call_argument_decode, calls.CALL_ARGUMENT_DECODE_SQL),
    (calls.function_error_rate, calls.FUNCTION_ERROR_RATE_SQL),
    (calls.call_usage_daily, calls.CALL_USAGE_DAILY_SQL),
    (calls.conversation_call_summary, calls.CONVERSATION_CALL_SUMMARY_SQL),
    (spellings.area_spelling_map, spellings.AREA_SPELLING_MAP_SQL),
    (history.call_answer_history, history.CALL_ANSWER_HISTORY_SQL),
    (library.function_library_install, library.FUNCTION_LIBRARY_INSTALL_SQL),
    (fetching.listing_fetch_plan, fetching.LISTING_FETCH_PLAN_SQL),
]
TABLES = ["listings", "trips", "payments", "listing_pages", "function_defs", "tool_calls", "page_hosts", "host_limits"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_equals_its_sql(spark, tables, duck, job, sql):
    df = job(spark, tables)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = duck.execute(sql)
    names = [d[0] for d in cur.description]
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    assert names == df.columns
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_sort_key), sorted(want, key=_sort_key)):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
