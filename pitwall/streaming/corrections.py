"""Streaming jobs for the feed of corrected and late-arriving results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.analytics.measures import build_sum_aggregates
from pitwall.operators.shaping import with_columns, summarise
from pitwall.plans.corrections import stage_corrections
from pitwall.scratch import materialize
from pitwall.sources.store import Transaction, Store
from pitwall.streaming.runner import start_job

CORRECTION_ACTIVITY_TABLE = "correction_activity"
COUNTED_UPDATES_TABLE = "counted_updates"

_ACTIVITY_AGGREGATES = {
    "updates": "count(*)",
    "late_updates": "count_if(late)",
    "keyless_updates": "count_if(race_id IS NULL OR driver_id IS NULL)",
}


def start_fact_upsert(
    updates_df: DataFrame,
    warehouse: Store,
    pit_stops_df: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts facts into an existing warehouse using ``stage_corrections``."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stage_corrections(txn, materialize(batch_df, warehouse.spark), pit_stops_df)

    return start_job("fact_upsert", updates_df, warehouse, process_batch, interval)


def start_correction_activity(
    updates_df: DataFrame,
    store: Store,
    late_threshold_minutes: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly counts of total, late and null-key updates in ``CORRECTION_ACTIVITY_TABLE``.

    Updates are deduplicated by ``update_id`` against ``COUNTED_UPDATES_TABLE`` and windowed by
    ``issued_at``. There is no watermark, so a window can be updated at any time.
    """

    def merge_counts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        max_received_at = "max(last_received_at)"
        combined_df = target_df.unionByName(source_df)
        return summarise(
            combined_df,
            ["window_start"],
            **build_sum_aggregates(_ACTIVITY_AGGREGATES),
            last_received_at=max_received_at,
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_updates_df = materialize(
            batch_df.dropDuplicates(["update_id"]), store.spark
        )
        if COUNTED_UPDATES_TABLE in txn:
            processed_ids_df = txn.rows_near(COUNTED_UPDATES_TABLE, new_updates_df)
            new_updates_df = materialize(
                new_updates_df.join(processed_ids_df, "update_id", "left_anti")
            )
        flagged_df = with_columns(
            new_updates_df,
            window_start=F.window("issued_at", "1 hour")["start"],
            late=f"received_at > issued_at + INTERVAL {late_threshold_minutes:d} MINUTES",
        )
        hourly_counts_df = summarise(
            flagged_df,
            ["window_start"],
            **_ACTIVITY_AGGREGATES,
            last_received_at="max(received_at)",
        )
        txn.merge(
            CORRECTION_ACTIVITY_TABLE,
            materialize(hourly_counts_df),
            ["window_start"],
            merge_counts,
        )
        txn.append(
            COUNTED_UPDATES_TABLE,
            new_updates_df.select("update_id"),
            sort_by=["update_id"],
        )

    return start_job(
        CORRECTION_ACTIVITY_TABLE, updates_df, store, process_batch, interval
    )
