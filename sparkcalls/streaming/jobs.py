"""Streaming versions of the call, payment, trip and page jobs.

Each job reads a folder of Parquet files as a stream, keeps its state in the
checkpoint folder it is given, and writes its output so that a stop and
restart from the same checkpoint neither loses nor repeats rows. ``trigger``
``"available_now"`` processes what has arrived and stops; ``"continuous"``
keeps the query running every ``interval``. Every ``start_*`` function returns
the running query; every ``read_*`` function reads the current output.

No job sets a watermark: the tables promise late rows (hours or days) but
not a bound on lateness, and no row may be dropped for being late. State is
therefore kept per key for the life of the stream -- one entry per call or
transaction id for deduplication, one per zip or per zip and hour for the
aggregates -- in the RocksDB state store. ``answer_long_call_stream`` keeps
filters of the ids instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkcalls.functions import columns as C
from sparkcalls.operators.filters import validate
from sparkcalls.operators.sinks import CLEAN, QUARANTINE, ROUTE_COLUMN, write_table
from sparkcalls.sources.catalog import point_table
from sparkcalls.plans.calls import RESULT_COLUMNS, answer_with, call_lookups
from sparkcalls.plans.pages import FETCHED, PAGE_KEY, with_page_fields
from sparkcalls.plans.payments import PAYMENT_COLUMNS, payment_rules
from sparkcalls.plans.trips import PICKUP, ZIP
from sparkcalls.sources.tables import listing_pages as read_pages
from sparkcalls.sources.tables import listings as read_listings
from sparkcalls.sources.tables import trips as read_trips
from sparkcalls.streaming.common import (
    batch_writer,
    changelog_writer,
    latest_result_path,
    parquet_stream,
    read_changelog,
    run,
    start_with_state_partitions,
    use_rocksdb_state,
    written_rows,
)
from sparkcalls.streaming.once import FILTER_BITS, read_answers, start_answering_once


_SCHEMAS = {
    "tool_calls": "call_id bigint, conversation_id string, parent_call_id bigint, function_name string, "
    "arguments string, called_at timestamp, received_at timestamp",
    "payments": "txn_id bigint, customer_id string, amount double, created_at timestamp",
    "trips": "tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, trip_distance double, "
    "fare_amount double, pickup_zip int, dropoff_zip int",
    "listing_pages": "listing_id bigint, fetched_at timestamp, status_code int, error string, html string",
}


def _schema(spark: SparkSession, name: str):
    return spark.createDataFrame([], _SCHEMAS[name]).schema


def _writer(df: DataFrame, checkpoint_dir: str, trigger: str, interval: str):
    w = df.writeStream.option("checkpointLocation", checkpoint_dir)
    if trigger == "available_now":
        return w.trigger(availableNow=True)
    return w.trigger(processingTime=interval)


# ---------------------------------------------------------- call answers


def _stored_lookups(spark: SparkSession, tables_dir: str, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """The facts that calls ask for and the page summaries, as they stand now."""
    lookups = call_lookups(read_listings(spark, tables_dir), read_trips(spark, tables_dir), read_pages(spark, tables_dir))
    folder = f"{output_dir}/_lookups/start-{uuid.uuid4().hex[:12]}"
    facts = write_table(lookups.unified(), f"{folder}/facts")
    return facts, write_table(lookups.page_by_listing, f"{folder}/summaries")


def start_call_answers(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Answer calls as the call log arrives, once per call id across batches and restarts.

    The facts (listings, trips, pages) are read as they stand when the stream
    starts, reduced to one row per key and stored next to the checkpoint, so
    each micro-batch joins against small stored lookups instead of re-reading
    the fact tables. Redelivered calls are dropped by streaming deduplication
    on call_id, whose state survives restarts in the checkpoint. The answers
    are a stream-static join appended through the file sink, whose metadata
    log makes each batch's files visible exactly once.
    """
    use_rocksdb_state(spark)
    facts, summaries = _stored_lookups(spark, tables_dir, output_dir)
    calls = parquet_stream(spark, source_dir, _schema(spark, "tool_calls"), max_files_per_trigger)
    unique = calls.select("call_id", "function_name", "arguments").dropDuplicates(["call_id"])
    answers = answer_with(unique, facts, summaries).select(*RESULT_COLUMNS)
    writer = (
        _writer(answers, checkpoint_dir, trigger, interval)
        .format("parquet")
        .option("path", f"{output_dir}/answers")
        .outputMode("append")
    )
    return start_with_state_partitions(spark, writer.start, state_partitions)


def read_call_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every answer the call stream has committed (the file sink's log lists the files)."""
    schema = "call_id bigint, function_name string, error string, value_double double, value_count bigint, value_text string"
    return written_rows(spark, lambda: spark.read.parquet(f"{output_dir}/answers"), schema).select(*RESULT_COLUMNS)


def answer_call_stream(spark: SparkSession, source_dir: str, tables_dir: str, checkpoint_dir: str, output_dir: str,
                       max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Process the calls that have arrived and return all answers so far."""
    run(start_call_answers(spark, source_dir, tables_dir, checkpoint_dir, output_dir, max_files_per_trigger,
                           state_partitions=state_partitions))
    return read_call_answers(spark, output_dir)


def answer_long_call_stream(spark: SparkSession, source_dir: str, tables_dir: str, checkpoint_dir: str, output_dir: str,
                            max_files_per_trigger: int | None = None, filters_per_day: int = 64,
                            state_partitions: int | None = None, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Like ``answer_call_stream``, for a stream that runs for years: about ten bits of state a call."""
    facts, summaries = _stored_lookups(spark, tables_dir, output_dir)
    calls = parquet_stream(spark, source_dir, _schema(spark, "tool_calls"), max_files_per_trigger)
    answers = f"{output_dir}/answers"
    run(start_answering_once(calls, facts, summaries, checkpoint_dir, answers, filters_per_day, state_partitions, filter_bits))
    return read_answers(spark, answers)


# ------------------------------------------------------------- payments


def start_payment_validation(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Validate payments as they arrive, each txn_id once, into clean and quarantine tables."""
    use_rocksdb_state(spark)
    pay = parquet_stream(spark, source_dir, _schema(spark, "payments"), max_files_per_trigger)
    unique = pay.select(*PAYMENT_COLUMNS).dropDuplicates(["txn_id"])
    labelled = validate(unique, payment_rules()).withColumn(
        ROUTE_COLUMN, F.when(F.col("error").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    )
    writer = (
        _writer(labelled, checkpoint_dir, trigger, interval)
        .format("parquet")
        .option("path", output_dir)
        .partitionBy(ROUTE_COLUMN)
        .outputMode("append")
    )
    return start_with_state_partitions(spark, writer.start, state_partitions)


def read_payment_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The clean and quarantine tables written by the payment stream."""
    schema = f"{_SCHEMAS['payments']}, error string, {ROUTE_COLUMN} string"
    rows = written_rows(spark, lambda: spark.read.parquet(output_dir), schema)
    cols = [*PAYMENT_COLUMNS, "error"]
    return {
        CLEAN: rows.where(F.col(ROUTE_COLUMN) == CLEAN).select(*cols),
        QUARANTINE: rows.where(F.col(ROUTE_COLUMN) == QUARANTINE).select(*cols),
    }


def validate_payment_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                            max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Process the payments that have arrived; returns clean and quarantined rows together."""
    run(start_payment_validation(spark, source_dir, checkpoint_dir, output_dir, max_files_per_trigger,
                                 state_partitions=state_partitions))
    tables = read_payment_tables(spark, output_dir)
    return tables[CLEAN].unionByName(tables[QUARANTINE])


# ---------------------------------------------------------------- trips


def start_zip_means(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
    table: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-zip trip counts and distance sums in state; publish the full result each batch.

    The state holds one row per zip, so every batch writes the whole current
    result (complete mode) to a folder of its own; with ``table`` the catalog
    table of that name is then switched to the newest committed result, so
    readers of the table see one complete result or the next.
    """
    use_rocksdb_state(spark)
    trips = parquet_stream(spark, source_dir, _schema(spark, "trips"), max_files_per_trigger)
    per_zip = (
        trips.where(F.col(ZIP).isNotNull())
        .groupBy(ZIP)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("distance_sum"),
            F.count("trip_distance").alias("distance_n"),
        )
    )
    mean = F.when(F.col("distance_n") > 0, F.col("distance_sum") / F.col("distance_n"))

    sink = batch_writer(output_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        sink(batch.select(ZIP, "trips", mean.alias("mean_distance")), batch_id)
        if table:
            point_table(spark, table, latest_result_path(spark, output_dir))

    w = _writer(per_zip, checkpoint_dir, trigger, interval).outputMode("complete").foreachBatch(publish)
    return start_with_state_partitions(spark, w.start, state_partitions)


def read_zip_means(spark: SparkSession, output_dir: str) -> DataFrame:
    """The most recently published per-zip result."""
    schema = f"{ZIP} int, trips bigint, mean_distance double"
    rows = written_rows(spark, lambda: spark.read.parquet(latest_result_path(spark, output_dir)), schema)
    return rows.select(ZIP, "trips", "mean_distance")


def zip_means_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                     max_files_per_trigger: int | None = None, table: str | None = None,
                     state_partitions: int | None = None) -> DataFrame:
    """Process the trips that have arrived; returns the current trips and mean distance per zip."""
    run(start_zip_means(spark, source_dir, checkpoint_dir, output_dir, max_files_per_trigger, table=table,
                        state_partitions=state_partitions))
    return read_zip_means(spark, output_dir)


def start_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
    state_partitions: int | None = None,
    compact_every: int = 10,
) -> StreamingQuery:
    """Keep trip counts per pickup zip and UTC hour; late rows update their hour.

    Keys grow with time, so each batch writes only the counts it changed
    (update mode) and the changelog is compacted every ``compact_every`` batches.
    """
    use_rocksdb_state(spark)
    trips = parquet_stream(spark, source_dir, _schema(spark, "trips"), max_files_per_trigger)
    counts = (
        trips.where(F.col(ZIP).isNotNull())
        .withColumn("window_start", C.utc_hour_start(PICKUP))
        .groupBy(ZIP, "window_start")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    sink = changelog_writer(output_dir, [ZIP, "window_start"], compact_every)
    w = _writer(counts, checkpoint_dir, trigger, interval).outputMode("update").foreachBatch(sink)
    return start_with_state_partitions(spark, w.start, state_partitions)


def read_hourly_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current count of every zip and hour."""
    schema = f"{ZIP} int, window_start timestamp, trips bigint"
    rows = written_rows(spark, lambda: read_changelog(spark, output_dir, [ZIP, "window_start"]), schema)
    return rows.select(ZIP, "window_start", "trips")


def hourly_counts_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                         max_files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Process the trips that have arrived; returns the current trip count per zip and UTC hour."""
    run(start_hourly_counts(spark, source_dir, checkpoint_dir, output_dir, max_files_per_trigger,
                            state_partitions=state_partitions))
    return read_hourly_counts(spark, output_dir)


# ---------------------------------------------------------------- pages


def start_page_summaries(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: str = "available_now",
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the summary of every fetch result as it arrives (stateless, file sink)."""
    pages = parquet_stream(spark, source_dir, _schema(spark, "listing_pages"), max_files_per_trigger)
    out = with_page_fields(pages).select(PAGE_KEY, FETCHED, "description", "reviews", "rating", "summary")
    w = _writer(out, checkpoint_dir, trigger, interval).format("parquet").option("path", output_dir)
    return w.outputMode("append").start()


def page_summary_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the fetch results that have arrived; returns every summary written so far."""
    run(start_page_summaries(spark, source_dir, checkpoint_dir, output_dir, max_files_per_trigger))
    schema = f"{PAGE_KEY} bigint, {FETCHED} timestamp, description string, reviews string, rating string, summary string"
    return written_rows(spark, lambda: spark.read.parquet(output_dir), schema)
