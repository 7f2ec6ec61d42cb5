"""Load the warehouse: stage dimensions, stage facts, commit atomically, then validate.

No changes are visible before the commit, so an interrupted load is safe to rerun.
"""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.times import audit_timestamp
from pitwall.operators.versions import deduplicate, upsert_rows
from pitwall.plans.ingest import QUARANTINE_TABLE
from pitwall.quality.constraints import enforce_constraints
from pitwall.quality.raw_checks import assert_no_orphans
from pitwall.quality.validation import Validation, validate
from pitwall.scratch import materialize
from pitwall.session import run_in_parallel
from pitwall.sources.deliveries import Deliveries
from pitwall.sources.extract import MASTER_SOURCES, build_sources_from_deliveries
from pitwall.sources.lines import read_lines
from pitwall.sources.raw import Sources
from pitwall.sources.store import Transaction, Snapshot, Store
from pitwall.vocabulary import STATUS_RULES, TextRule
from pitwall.warehouse.build import (
    report_status_categories,
    stage_dimensions,
    stage_facts,
    add_audit_columns,
)
from pitwall.warehouse.facts import build_facts, rekey_facts
from pitwall.warehouse.schema import (
    DIM_STATUS,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    OPTIONAL_SOURCES,
    REQUIRED_SOURCES,
)
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)

ORPHANED_FACTS_TABLE = "orphaned_facts"
UPSERTED_KEYS_TABLE = "upserted_keys"


@dataclass(frozen=True)
class LoadOptions:
    """Options for a warehouse load.

    upsert: retain existing facts that are missing from the input, and keep the last record per
        race and driver. Otherwise overwrite all facts and keep the first record.
    rules: the keyword rules that map statuses to categories.
    refuse_orphans: raise ``OrphanError`` before building anything if a foreign key has no match.
    strict: raise ``ConstraintError`` instead of publishing values that violate a constraint.
    loaded_at: the audit timestamp for the stored rows; defaults to the current time.
    """

    upsert: bool = False
    rules: Sequence[TextRule] = STATUS_RULES
    refuse_orphans: bool = False
    strict: bool = False
    loaded_at: datetime | None = None


@dataclass(frozen=True)
class LoadResult:
    """The published warehouse and its validation results."""

    star: Star
    validation: Validation


def load_deliveries(
    folder: str, store: Store, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load the warehouse from the CSV deliveries in a folder."""
    return load_lines(read_lines(store.spark, folder), store, options)


def load_lines(
    lines: DataFrame, store: Store, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load the warehouse from a DataFrame of CSV lines, quarantining rejected lines."""
    deliveries = Deliveries(lines, REQUIRED_SOURCES + OPTIONAL_SOURCES)
    parsed = deliveries.parse()
    sources = build_sources_from_deliveries(deliveries, parsed)
    sources.require(REQUIRED_SOURCES)
    # The load and validation both read these tables, so materialize them to deduplicate only once.
    master_tables = run_in_parallel(
        store.spark, lambda name: materialize(sources[name]), MASTER_SOURCES
    )
    return load_warehouse(
        sources.replacing(**master_tables), store, options, parsed.quarantine()
    )


def load_warehouse(
    sources: Sources,
    store: Store,
    options: LoadOptions = LoadOptions(),
    quarantine: DataFrame | None = None,
) -> LoadResult:
    """Load the warehouse from raw tables. Validation failures are reported without a rollback."""
    if options.refuse_orphans:
        assert_no_orphans(sources)
    txn = store.begin()
    loaded_at = audit_timestamp(options.loaded_at)
    dimensions = stage_dimensions(txn, sources, loaded_at, options.rules)
    report_status_categories(dimensions.table(DIM_STATUS.name))

    keep = "last" if options.upsert else "first"
    pit_stops = sources.optional("pit_stops")
    base_facts = build_facts(
        sources["results"], dimensions, pit_stops, keep=keep, layout="ranged"
    )
    facts = add_audit_columns(base_facts, loaded_at)
    if options.upsert and FACT.name in txn:
        _stage_upsert(txn, dimensions, facts)
    else:
        stage_facts(txn, facts, "ranged")

    if quarantine is not None:
        txn.replace(QUARANTINE_TABLE, quarantine)
        log.info("Quarantined %d lines", txn.table(QUARANTINE_TABLE).count())
    if options.strict:
        enforce_constraints(Star(txn.table))
    star = Star(txn.commit().table)

    validation = validate(sources, star)
    log.info(
        "Loaded %d facts; left out %d unresolved and %d duplicates",
        *validation.accounting,
    )
    return LoadResult(star, validation)


def get_upsert_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return current and orphaned facts with their ``outcome`` after an incremental upsert."""
    facts = snapshot.table(FACT.name)
    current = facts.join(snapshot.table(UPSERTED_KEYS_TABLE), FACT_KEY, "left").fillna(
        {"outcome": "kept"}
    )
    removed = snapshot.table(ORPHANED_FACTS_TABLE).join(facts, FACT_KEY, "left_anti")
    latest_removed = deduplicate(removed, FACT_KEY, "removed_in_version", keep="last")
    return current.unionByName(
        latest_removed.withColumn("outcome", F.lit("removed")), True
    )


@contextmanager
def logged_run(job: str, log_level: str | None = None) -> Iterator[None]:
    """Time a block under a temporary log level. Exceptions are logged and re-raised."""
    package_logger = logging.getLogger("pitwall")
    previous_level = package_logger.level
    package_logger.setLevel(log_level.upper() if log_level else previous_level)
    start_time = time.monotonic()
    try:
        yield
        log.info("The %s took %.0f s", job, time.monotonic() - start_time)
    except Exception:
        log.exception("The %s failed", job)
        raise
    finally:
        package_logger.setLevel(previous_level)


def _stage_upsert(txn: Transaction, dimensions: Star, facts: DataFrame) -> None:
    """Stage an upsert into the existing fact table.

    Rebuilding the dimensions may change their surrogate keys, so all facts are rekeyed. Facts
    that no longer match a dimension row are moved to ``ORPHANED_FACTS_TABLE``.
    """
    existing = txn.table(FACT.name)
    merged = upsert_rows(
        existing.selectExpr("*", "true AS was_stored", "false AS delivered"),
        facts.selectExpr("*", "false AS was_stored", "true AS delivered"),
        FACT_KEY,
        preserve=["loaded_at", "was_stored"],
    )
    rekeyed = materialize(rekey_facts(merged, dimensions))
    stage_facts(txn, rekeyed.filter("reason IS NULL").select(*existing.columns))

    outcome_expr = "if(was_stored, 'updated', 'inserted') AS outcome"
    txn.replace(
        UPSERTED_KEYS_TABLE,
        rekeyed.filter("delivered").selectExpr(*FACT_KEY, outcome_expr),
    )
    orphans = rekeyed.dropna(subset="reason").select(*existing.columns, "reason")
    if orphan_count := orphans.count():
        log.warning(
            "Moved %d unresolvable facts to %s", orphan_count, ORPHANED_FACTS_TABLE
        )
    orphans_without_sk = orphans.drop(
        *(dimension.surrogate_key for dimension in DIMENSIONS)
    )
    version = F.lit(txn.version + 1)
    txn.append(
        ORPHANED_FACTS_TABLE,
        orphans_without_sk.withColumn("removed_in_version", version),
    )
