"""Helpers for writing streaming micro-batches to a store.

Jobs do not use Spark's state store. Their state is persisted in the store's own tables and
committed atomically with their output.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from pitwall.scratch import scratch_scope
from pitwall.sources.layouts import SCHEMAS
from pitwall.sources.store import Transaction, Store

log = logging.getLogger(__name__)


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively."""
    # By default Spark ignores files a week older than the newest, which could skip late deliveries.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the raw table's schema."""
    return (
        create_file_stream_reader(spark, max_files_per_trigger)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def start_job(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch(txn, batch_df)`` and commits each micro-batch.

    The query triggers every ``interval`` (e.g. ``"1 minute"``), or uses ``availableNow`` if unset.
    Its checkpoint is kept in the store. ``process_batch`` must be idempotent per row: Spark replays
    a batch after a crash, and every file if the checkpoint is lost.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.begin()
        with scratch_scope(store.spark):
            process_batch(txn, batch_df)
        log.info("Batch %d of %s is version %d", batch_id, name, txn.commit().version)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.option(
            "checkpointLocation", store.root / f"_checkpoints/{name}"
        )
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
