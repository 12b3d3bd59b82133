"""Shared pieces of the streaming jobs: file sources, idempotent batch sinks,
the state store, and reading back what a stream has written.

Exactly-once output comes from two mechanisms:

* stateless jobs use Spark's file sink, whose metadata log records which files
  belong to committed batches, so a batch re-run after a failure never shows
  twice;
* jobs whose output is not append-only (aggregates in complete or update
  mode) write every micro-batch attempt with ``foreachBatch`` into a new
  folder and record it in a commit log once written; readers take one
  committed attempt per batch, so a batch re-run after a restart (same id,
  same input, same state version) never shows twice, and nothing written
  earlier is ever deleted.

Deduplication and aggregation state lives in the RocksDB state store, which
keeps state on executor disk and checkpoints it incrementally, so state that
grows with the number of distinct keys does not have to fit in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkcalls.operators.latest import latest_per_key

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_COLUMN = "batch_id"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a query first starts)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


ATTEMPT_COLUMN = "attempt"
COMMITS = "_commits"


def batch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes batch ``n`` without touching earlier output.

    Each attempt at batch ``n`` goes to its own new folder
    ``path/batch_id=n/attempt=<id>``; once it is fully written, a row
    ``(batch_id, attempt)`` is appended to ``path/_commits``. A batch that is
    re-run after a failure (same id, same input, same state) writes another
    attempt with the same rows; readers take one committed attempt per batch,
    so rows never show twice and a half-written attempt is never read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = "a" + uuid.uuid4().hex[:12]
        writer = batch.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}")
        commit_attempt(batch.sparkSession, path, batch_id, attempt)

    return write


def commit_attempt(spark: SparkSession, path: str, batch_id: int, attempt: str) -> None:
    """Record that an attempt at a batch is fully written."""
    commit = spark.createDataFrame([(int(batch_id), attempt)], f"{BATCH_COLUMN} bigint, {ATTEMPT_COLUMN} string")
    commit.write.mode("append").parquet(f"{path}/{COMMITS}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one committed attempt of every batch written by ``batch_writer``."""
    rows = spark.read.parquet(path)
    commits = spark.read.parquet(f"{path}/{COMMITS}").groupBy(BATCH_COLUMN).agg(
        F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN)
    )
    chosen = rows.join(commits, [BATCH_COLUMN, ATTEMPT_COLUMN], "inner").drop(ATTEMPT_COLUMN)
    return chosen.select(*[c for c in rows.columns if c != ATTEMPT_COLUMN])


def written_rows(spark: SparkSession, read: Callable[[], DataFrame], schema: str) -> DataFrame:
    """What ``read`` finds, or no rows of ``schema`` while the stream has not written any."""
    try:
        return read()
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND" and "Unable to infer schema" not in str(failure):
            raise
        return spark.createDataFrame([], schema)


def latest_result_path(spark: SparkSession, path: str) -> str:
    """The folder of the newest committed batch written by ``batch_writer`` (one small read)."""
    commits = spark.read.parquet(f"{path}/{COMMITS}")
    last = commits.groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    row = last.orderBy(F.col(BATCH_COLUMN).desc()).first()
    return f"{path}/{BATCH_COLUMN}={row[BATCH_COLUMN]}/{ATTEMPT_COLUMN}={row[ATTEMPT_COLUMN]}"


def start_with_state_partitions(spark: SparkSession, start: Callable[[], StreamingQuery], partitions: int | None) -> StreamingQuery:
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query fixes its number of state partitions when it first
    starts, from ``spark.sql.shuffle.partitions``, and keeps it in its
    checkpoint for life. The setting is changed only while the query starts
    (the running query works on its own copy of the session settings) and is
    restored afterwards; on a restart the checkpoint's value wins.
    """
    if partitions is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to process what is there."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def _has_commits(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(f"{path}/{COMMITS}").schema
        return True
    except Exception:
        return False


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current row of every key of an update-mode changelog written by ``changelog_writer``.

    The newest compacted snapshot is combined with the changes of the batches
    after it, and each key keeps its row from the most recent batch.
    """
    changes = read_batches(spark, f"{path}/changes")
    if _has_commits(spark, f"{path}/snapshots"):
        snap_path = latest_result_path(spark, f"{path}/snapshots")
        snap_id = int(snap_path.rsplit(f"{BATCH_COLUMN}=", 1)[1].split("/", 1)[0])
        base = spark.read.parquet(snap_path).withColumn(BATCH_COLUMN, F.lit(snap_id).cast("int"))
        newer = changes.where(F.col(BATCH_COLUMN) > snap_id)
        changes = base.unionByName(newer.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("int")))
    return latest_per_key(changes, keys, BATCH_COLUMN).drop(BATCH_COLUMN)


def changelog_writer(path: str, keys: list[str], compact_every: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for update-mode aggregates.

    Each batch's changed rows are written with ``batch_writer`` under
    ``path/changes``; every ``compact_every`` batches the current rows are
    folded into a snapshot under ``path/snapshots``, so reading the current
    result costs one snapshot plus at most ``compact_every`` batches of
    changes instead of the whole history.
    """
    changes = batch_writer(f"{path}/changes")
    snapshots = batch_writer(f"{path}/snapshots")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            snapshots(read_changelog(batch.sparkSession, path, keys), batch_id)

    return write
