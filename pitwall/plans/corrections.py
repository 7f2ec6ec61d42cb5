"""Merge corrected and late-arriving results into a stored fact table."""

import logging
from datetime import datetime
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.times import audit_timestamp
from pitwall.operators.joins import semi_join
from pitwall.scratch import materialize
from pitwall.session import run_in_parallel
from pitwall.sources.store import Transaction, Store
from pitwall.warehouse.build import add_audit_columns
from pitwall.warehouse.facts import build_facts, with_unresolved_reason
from pitwall.warehouse.schema import FACT, FACT_KEY
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)

REJECTED_UPDATES_TABLE = "set_aside_updates"


def merge_corrections(
    store: Store,
    updates: DataFrame,
    pit_stops: DataFrame | None = None,
    merged_at: datetime | None = None,
) -> Star:
    """Run ``stage_corrections`` in its own transaction. A failure leaves the store unchanged."""
    txn = store.begin()
    stage_corrections(txn, updates, pit_stops, merged_at)
    return Star(txn.commit().table)


def stage_corrections(
    txn: Transaction,
    updates: DataFrame,
    pit_stops: DataFrame | None = None,
    merged_at: datetime | None = None,
) -> None:
    """Stage a full-row upsert of the update with the highest ``update_id`` per race and driver.

    Each fact stores its last applied ``update_id``, so replayed and out-of-order updates are safe.
    The original load timestamp is preserved. Unresolved updates go to ``REJECTED_UPDATES_TABLE``.
    Without ``pit_stops``, updated facts keep their stop count and inserted facts have none.
    """
    star = Star(txn.table)
    preserved_columns = ["loaded_at", "result_id"]
    # Materialize the dimension lookups once for both the new facts and the rejected updates.
    checked_updates = materialize(with_unresolved_reason(updates, star, with_keys=True))
    valid_updates = checked_updates.filter("reason IS NULL")
    if pit_stops is None:
        preserved_columns.append("pit_stops")
    else:
        pit_stops = semi_join(pit_stops, valid_updates, FACT_KEY)

    def upsert_facts() -> None:
        facts = build_facts(
            valid_updates,
            star,
            pit_stops,
            order="update_id",
            keep="last",
            with_keys=True,
        )
        incoming = materialize(add_audit_columns(facts, audit_timestamp(merged_at)))
        txn.upsert(
            FACT.name,
            incoming,
            FACT_KEY,
            version="update_id",
            preserve=preserved_columns,
        )

    def upsert_rejected_updates() -> None:
        unresolved = checked_updates.dropna(subset="reason").select(
            *updates.columns, "reason"
        )
        rejected = materialize(unresolved.dropDuplicates(["update_id"]))
        log.info("Set aside %d updates that cannot be resolved", rejected.count())
        txn.upsert(REJECTED_UPDATES_TABLE, rejected, ["update_id"])

    run_in_parallel(txn.spark, call, [upsert_facts, upsert_rejected_updates])


def classify_correction_outcome() -> Column:
    """Label each fact as ``kept`` (never corrected), ``updated`` or ``inserted`` by a correction."""
    return F.expr(
        "CASE WHEN update_id IS NULL THEN 'kept' "
        "WHEN result_id IS NULL THEN 'inserted' ELSE 'updated' END"
    )
