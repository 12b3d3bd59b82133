"""A call stream that keeps filters of the calls it has answered."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from sparkcalls.sources.tables import read_table
from sparkcalls.streaming import jobs, once

CALLS = "call_id bigint, conversation_id string, parent_call_id bigint, function_name string, arguments string, called_at timestamp, received_at timestamp"


def made_up_calls(spark, ids, months_late=0):
    """Calls made up for the test: each asks for the fare of as many miles as its id."""
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in ids:
        made = start + timedelta(hours=i)
        asked = f'{{"miles": {i}.0, "minutes": 0.0}}'
        rows.append((i, "c", None, "estimate_fare", asked, made, made + timedelta(days=30 * months_late)))
    return spark.createDataFrame(rows, CALLS).coalesce(1)


@pytest.mark.parametrize("bits", [once.FILTER_BITS, 8])
def test_calls_delivered_again_months_later_are_answered_once(spark, small_dir, scratch, bits):
    """Also with filters so small that they seem to know almost every call."""
    source = scratch + "/in"

    def answers():
        return jobs.answer_long_call_stream(
            spark, source, small_dir, scratch + "/state", scratch + "/out", 1, filters_per_day=2, state_partitions=2, filter_bits=bits
        )

    made_up_calls(spark, [*range(100), 5, 5]).write.mode("append").parquet(source)
    assert sorted(r["call_id"] for r in answers().collect()) == list(range(100))
    made_up_calls(spark, [*range(50, 150), 60], months_late=6).write.mode("append").parquet(source)
    made_up_calls(spark, [0, 149, 150], months_late=9).write.mode("append").parquet(source)
    got = answers().collect()
    assert sorted((r["call_id"], r["value_double"]) for r in got) == [(i, 3 + 2.5 * i) for i in range(151)]


def test_only_calls_that_a_filter_knows_are_looked_up(spark, scratch):
    """Without a folder of stored answers, any lookup would fail."""
    marked = spark.createDataFrame([(1, 7, "f", "{}", False)], once._MARKED)
    assert once.without_answered(marked, 3, scratch + "/none").count() == 1


def test_filters_forget_no_call_and_know_few_others():
    hashes = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 13_000)
    held, others = (once.probes(part, once.FILTER_BITS) for part in (hashes[:6500], hashes[6500:]))
    bits = np.zeros(once.FILTER_BITS, bool)
    bits[held] = True
    assert bits[held].all() and bits[others].all(axis=1).mean() < 0.02


def test_no_calls_no_answers(spark, small_dir, scratch):
    read_table(spark, small_dir, "tool_calls").limit(0).write.parquet(scratch + "/in")
    assert jobs.answer_long_call_stream(spark, scratch + "/in", small_dir, scratch + "/s", scratch + "/o").collect() == []
