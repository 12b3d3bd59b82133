"""Fetch listing pages for a table of ids, through a transport the caller supplies.

Fetching has side effects: a retried task or a second action fetches again.
So the pages are fetched once, written to a table, and every extraction job
reads the stored pages. Concurrency is bounded by the number of partitions
the ids are spread over; each task fetches its ids one after the other with a
per-request timeout and no retry, and a transport failure becomes a row with
its error text instead of failing the job.

``fetch_paced`` keeps to what each web host allows per minute and asks again
after failures that pass.
"""

from __future__ import annotations

import itertools
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = "listing_id bigint, fetched_at timestamp, status_code int, error string, html string"
PAGES_AT_ONCE = 20

# A transport takes (url, timeout in seconds) and returns (status code, body text);
# it raises on a transport error. An answer without a status code has None.
Transport = Callable[[str, float], tuple[int | None, str | None]]


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """Fetch ``url`` with the standard library; HTTP error statuses are returned, not raised."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, ""


def fetch_pages(
    ids: DataFrame,
    id_column: str,
    url: str | Column,
    transport: Transport | None = None,
    partitions: int = 8,
    timeout: float = 10.0,
) -> DataFrame:
    """One row per distinct id, with the columns of stored pages, fetched in ``partitions`` tasks.

    ``url`` is a column of ``ids``, or a text with one ``{}`` for the id. Write the result to a table
    before using it, so that the pages are fetched only once.
    """
    fetch = transport or http_transport

    def attempt(listing: int, url: str) -> tuple:
        at = pd.Timestamp.now(tz="UTC")
        try:
            status, body = fetch(url, timeout)
            return listing, at, status, None, body if status == 200 else None
        except Exception as failure:
            return listing, at, None, str(failure) or type(failure).__name__, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.iloc[start : start + PAGES_AT_ONCE]
                pages = [attempt(int(i), url) for i, url in zip(part["id"], part["url"])]
                yield pd.DataFrame(pages, columns=["listing_id", "fetched_at", "status_code", "error", "html"]).astype(
                    {"status_code": "Int32"}
                )

    listing = F.col(id_column).cast("bigint")
    if isinstance(url, str):
        url = F.replace(F.lit(url), F.lit("{}"), listing.cast("string"))
    distinct = ids.select(listing.alias("id"), url.alias("url")).where(F.col("id").isNotNull()).dropDuplicates(["id"])
    return distinct.repartition(partitions, "id").mapInPandas(run, PAGE_SCHEMA)


class WallClock:
    """The time in seconds; tests and simulations may pass another one with the same methods."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


def will_pass(status: int | None, error: str | None) -> bool:
    """Whether a failure is worth asking again: transport errors, refusals for haste and server errors."""
    return error is not None or status == 429 or (status or 0) >= 500


def in_minutes(pages: Iterable[Any], per_minute: int | None, clock: Any, ask: Callable[[Any, int], bool]) -> Iterator[tuple[Any, int, int]]:
    """Call ``ask(page, request)`` for all ``pages`` at the allowed pace; yields page, request and minute.

    ``ask`` tells whether the page has to be asked for again, which happens in
    the next minute. A minute is used in full while pages are waiting, and the
    next one never begins sooner than 60 seconds later. At most one minute's
    pages are held at a time; the others are read when their turn comes.
    """
    fresh = ((page, 1) for page in pages)
    again: deque = deque()
    begun = None
    for minute in itertools.count(1):
        waiting = itertools.chain(again, fresh)
        again = deque()
        now = list(itertools.islice(waiting, 1))
        if not now:
            return
        if begun is not None:
            clock.sleep(max(0.0, begun + 60 - clock.now()))
        begun = clock.now()
        for page, request in itertools.chain(now, itertools.islice(waiting, per_minute and per_minute - 1)):
            if ask(page, request):
                again.append((page, request + 1))
            yield page, request, minute


REQUEST_SCHEMA = f"{PAGE_SCHEMA}, request int, host string, minute bigint"


def fetch_paced(pages: DataFrame, tasks: int, transport: Transport | None = None, clock: Any = None, timeout: float = 10.0) -> DataFrame:
    """One row per request for ``pages`` (``listing_id``, ``url``, ``host``, ``per_minute``, ``lane``).

    One task at a time serves a host, or a host's ``lane`` where it has
    several, which only hosts without a limit should. ``{request}`` in an
    address stands for the number of the request. Failures that pass are
    repeated until another answer comes. Write the result to a table before
    using it.
    """
    fetch, clock = transport or http_transport, clock or WallClock()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        found: list[tuple] = []

        def ask(page: Any, request: int) -> bool:
            at, status, error, body = pd.Timestamp(clock.now(), unit="s", tz="UTC"), None, None, None
            try:
                status, body = fetch(page.url.replace("{request}", str(request), 1), timeout)
            except Exception as failure:
                error = str(failure) or type(failure).__name__
            found.append((page.listing_id, at, status, error, body if status == 200 else None))
            return will_pass(status, error)

        def frame(asked: list[tuple]) -> pd.DataFrame:
            answers = [(*answer, request, page.host, minute) for answer, (page, request, minute) in zip(found, asked)]
            found.clear()
            names = ["listing_id", "fetched_at", "status_code", "error", "html", "request", "host", "minute"]
            return pd.DataFrame(answers, columns=names).astype({"status_code": "Int32"})

        for (_, limit, _), own in itertools.groupby(rows, key=lambda r: (r.host, r.per_minute, r.lane)):
            for asked in itertools.batched(in_minutes(own, None if limit < 0 else int(limit), clock, ask), PAGES_AT_ONCE):
                yield frame(list(asked))

    dealt = pages.select("listing_id", "url", "host", F.coalesce("per_minute", F.lit(-1)).alias("per_minute"), "lane")
    return (
        dealt.repartition(tasks, "host", "lane").sortWithinPartitions("host", "lane", "listing_id").mapInPandas(run, REQUEST_SCHEMA)
    )
