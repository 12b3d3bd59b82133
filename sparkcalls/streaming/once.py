"""Answer calls once each, however late one is delivered again, with little state.

Deduplication by call id keeps every id it has seen. Here the state is a Bloom
filter for each day that calls were made on and each share of its call ids:
about ten bits a call. Calls that a filter does not know are new. For the few
it seems to know, the stored answers of their days are searched, and only calls
without one are answered. A filter that holds more calls than it was made for
sends more of them to that search; the answers stay the same.

A call that is delivered again has the time it was first made at, which leads
it to the same filter and to the same day of stored answers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkcalls.plans.calls import RESULT_COLUMNS, answer_with
from sparkcalls.streaming.common import (
    ATTEMPT_COLUMN,
    BATCH_COLUMN,
    commit_attempt,
    read_batches,
    start_with_state_partitions,
    use_rocksdb_state,
    written_rows,
)

DAY = "call_day"
FILTER_BITS = 1 << 16
PROBES = 7
_MARKED = f"{DAY} bigint, call_id bigint, function_name string, arguments string, maybe_answered boolean"


def probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """For every 64-bit hash, the places of its bits in a filter of ``bits`` bits."""
    unsigned = hashes.astype(np.int64).view(np.uint64)
    first, step = unsigned & np.uint64(0xFFFFFFFF), (unsigned >> np.uint64(32)) | np.uint64(1)
    return ((first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)).astype(int)


def mark_known(
    bits: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Each different call of one filter, marked if earlier batches may have held it; then adds them to the filter."""
    packed = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(bits // 8, np.uint8)
    before = np.unpackbits(packed).astype(bool)
    after, passed = before.copy(), set()
    for calls in batches:
        calls = calls.drop_duplicates("call_id")
        calls = calls[~calls["call_id"].isin(passed)]
        passed.update(calls["call_id"])
        places = probes(calls["hash"].to_numpy(), bits)
        after[places] = True
        yield calls[[DAY, "call_id", "function_name", "arguments"]].assign(maybe_answered=before[places].all(axis=1))
    state.update((np.packbits(after).tobytes(),))


def marked_calls(calls: DataFrame, filters_per_day: int, filter_bits: int) -> DataFrame:
    """The stream ``calls`` without repeats inside a batch, each marked if it may have been answered before."""

    def mark(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        return mark_known(filter_bits, key, batches, state)

    day = F.coalesce(F.floor(F.unix_micros("called_at") / F.lit(86_400_000_000)), F.lit(0)).cast("bigint")
    return (
        calls.select(
            day.alias(DAY),
            F.pmod(F.hash("call_id"), F.lit(filters_per_day)).alias("share"),
            F.xxhash64("call_id").alias("hash"),
            "call_id",
            "function_name",
            "arguments",
        )
        .groupBy(DAY, "share")
        .applyInPandasWithState(mark, _MARKED, "bits binary", "append", GroupStateTimeout.NoTimeout)
    )


def without_answered(marked: DataFrame, batch_id: int, output_dir: str) -> DataFrame:
    """The calls of a batch that no earlier batch has answered.

    Only the days of marked calls are read from the stored answers. Earlier
    batches are complete, so an attempt of theirs that was given up adds no id.
    """
    days = [r[0] for r in marked.where("maybe_answered").select(DAY).distinct().collect()]
    if not days or not batch_id:
        return marked
    folders = [f"{output_dir}/{DAY}={day}" for day in days]
    stored = marked.sparkSession.read.option("basePath", output_dir).parquet(*folders)
    answered = stored.where(F.col(BATCH_COLUMN) < batch_id).select(
        F.col("call_id").alias("answered_id"), F.col(DAY).alias("answered_day")
    )
    same = (F.col("call_id") == F.col("answered_id")) & (F.col(DAY) == F.col("answered_day"))
    return marked.join(answered, same & F.col("maybe_answered"), "left_anti")


def answer_writer(facts: DataFrame, summaries: DataFrame, output_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that answers a batch's new calls and stores the answers by day."""

    def write(batch: DataFrame, batch_id: int) -> None:
        marked = batch.persist()
        try:
            attempt = "a" + uuid.uuid4().hex[:12]
            answers = answer_with(without_answered(marked, batch_id, output_dir), facts, summaries, keep=[DAY])
            answers.withColumns({BATCH_COLUMN: F.lit(batch_id), ATTEMPT_COLUMN: F.lit(attempt)}).write.mode(
                "append"
            ).partitionBy(DAY, BATCH_COLUMN, ATTEMPT_COLUMN).parquet(output_dir)
            commit_attempt(batch.sparkSession, output_dir, batch_id, attempt)
        finally:
            marked.unpersist()

    return write


def start_answering_once(
    calls: DataFrame,
    facts: DataFrame,
    summaries: DataFrame,
    checkpoint_dir: str,
    output_dir: str,
    filters_per_day: int = 64,
    state_partitions: int | None = None,
    filter_bits: int = FILTER_BITS,
    **trigger: str | bool,
) -> StreamingQuery:
    """Answer the stream ``calls`` from stored lookups, each call id once for the life of the stream.

    A filter suits about 6,500 calls, so ``filters_per_day`` of them suit
    420,000 calls a day by default. Neither it nor ``filter_bits`` may change
    once a stream has started. ``trigger`` is passed to
    Spark, such as ``processingTime="1 minute"``; by default the query answers
    what has arrived and stops.
    """
    use_rocksdb_state(calls.sparkSession)
    writer = (
        marked_calls(calls, filters_per_day, filter_bits)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(answer_writer(facts, summaries, output_dir))
    )
    return start_with_state_partitions(calls.sparkSession, writer.start, state_partitions)


def read_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every answer stored so far."""
    schema = "call_id bigint, function_name string, error string, value_double double, value_count bigint, value_text string"
    return written_rows(spark, lambda: read_batches(spark, output_dir), schema).select(*RESULT_COLUMNS)
