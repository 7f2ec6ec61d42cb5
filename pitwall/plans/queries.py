"""Batch jobs that run on a folder of raw data.

Each job returns rows read back from its stored output. An omitted location defaults to a
temporary directory in scratch space.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.shaping import conform_columns, summarise
from pitwall.plans import exploration, reports
from pitwall.plans.corrections import classify_correction_outcome, merge_corrections
from pitwall.plans.ingest import EXTRACT_REPORT_TABLE, ingest
from pitwall.plans.load import (
    LoadOptions,
    load_deliveries,
    load_lines,
    load_warehouse,
    logged_run,
    get_upsert_outcomes,
)
from pitwall.scratch import materialize
from pitwall.sources.deliveries import Deliveries
from pitwall.sources.extract import open_sources
from pitwall.sources.lines import read_archive, read_lines
from pitwall.sources.store import Store
from pitwall.vocabulary import EXTENDED_STATUS_RULES
from pitwall.warehouse.build import build_keyed_star, write_warehouse
from pitwall.warehouse.catalog import publish_catalog
from pitwall.warehouse.schema import (
    DIM_TEAM,
    FACT_COLUMNS,
    FACT_MEASURES,
    OPTIONAL_SOURCES,
)
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)


def discover_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered CSV file's columns, size and first rows, without requiring a schema."""
    return Deliveries(read_lines(spark, folder)).describe()


def csv_results_ingest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Ingest all result files and return typed rows. Malformed lines are quarantined."""
    snapshot = ingest(read_lines(spark, folder), Store(spark, location), ["results"])
    return conform_columns(
        snapshot.table("results").withColumnRenamed("elapsed_ms", "milliseconds"),
        "line_id bigint, folder string, result_id bigint, race_id bigint, driver_id bigint, "
        "constructor_id bigint, status_id bigint, grid int, position_order int, points double, "
        "laps int, milliseconds bigint",
    )


def csv_bundle_extract(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Ingest all 14 sources as typed tables and return file, record and null counts for each."""
    return ingest(read_lines(spark, folder), Store(spark, location)).table(
        EXTRACT_REPORT_TABLE
    )


def warehouse_full_load(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    log_level: str | None = None,
) -> DataFrame:
    """Overwrite the warehouse from CSV deliveries, validate it, and return the stored facts."""
    with logged_run("full load", log_level):
        star = load_deliveries(folder, Store(spark, location)).star
    return conform_columns(
        star.join(star.facts, "driver", "team_era", "category"),
        f"{FACT_COLUMNS}, driver string, team_era string, category string",
    )


def warehouse_upsert_load(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    log_level: str | None = None,
) -> DataFrame:
    """Rebuild the dimensions with the extended status rules, then upsert the delivered results."""
    options = LoadOptions(upsert=True, rules=EXTENDED_STATUS_RULES)
    with logged_run("upsert load", log_level):
        star = load_deliveries(folder, Store(spark, location), options).star
    return conform_columns(
        star.join(star.facts, "category"), f"{FACT_COLUMNS}, category string"
    )


def upsert_load_over_filled_warehouse(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    loaded_at: datetime = datetime(2025, 1, 1),
    revised_at: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Load the deliveries, upsert their partial revision, and return each fact with its outcome.

    The revised dimensions change the surrogate keys. Facts missing from the revision are rekeyed,
    or moved to the orphaned facts table if one of their dimension rows was removed.
    """
    store = Store(spark, location)
    revision = read_archive(spark, f"{folder}/csv_revision_lines.parquet")
    for lines, timestamp in (
        (read_lines(spark, folder), loaded_at),
        (revision, revised_at),
    ):
        options = LoadOptions(
            upsert=True, rules=EXTENDED_STATUS_RULES, loaded_at=timestamp
        )
        load_lines(lines, store, options)
    schema = f"{FACT_COLUMNS}, loaded_at timestamp_ntz, outcome string"
    return conform_columns(get_upsert_outcomes(store.snapshot()), schema).drop("season")


def load_without_optional_sources(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load the warehouse from only the required sources and return each team's totals."""
    sources = open_sources(spark, folder).replacing(**dict.fromkeys(OPTIONAL_SOURCES))
    star = write_warehouse(sources, Store(spark, location))
    totals = summarise(
        star.facts,
        ["team_sk"],
        facts="count(*)",
        points="sum(points)",
        pit_stops="sum(pit_stops)",
    )
    return conform_columns(
        star.table(DIM_TEAM.name).join(totals, "team_sk", "left"),
        "team_id bigint, team_sk bigint, era string, facts bigint, points double, pit_stops bigint",
    ).fillna(0)


def fact_corrections_upsert(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    loaded_at: datetime = datetime(2025, 1, 1),
    merged_at: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Write the warehouse, merge the corrections, and return each fact with its outcome."""
    sources = open_sources(spark, folder)
    store = Store(spark, location)
    write_warehouse(sources, store, loaded_at)
    updates = sources["result_updates"]
    pit_stops = sources.optional("pit_stops")
    facts = merge_corrections(store, updates, pit_stops, merged_at).facts
    return conform_columns(
        facts.withColumn("outcome", classify_correction_outcome()),
        f"race_id bigint, driver_id bigint, team_id bigint, status_id bigint, {FACT_MEASURES}, "
        "loaded_at timestamp_ntz, outcome string",
    )


def published_report_book(
    spark: SparkSession, folder: str, season: int = 2023, location: str | None = None
) -> DataFrame:
    """Publish the catalog, build the five reports from it alone, and return their sorted index."""
    namespace = publish_catalog(build_keyed_star(open_sources(spark, folder)))
    return reports.write_report_bundle(namespace, season, Store(spark, location))


def profiling_run(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write all raw table profiles to ``location`` and return the key findings."""
    sources = open_sources(spark, folder, all_columns=True)
    profiles = exploration.write_profiles(sources, Store(spark, location))
    return exploration.get_key_findings(profiles)


def analysis_report_run(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    season: int = 2023,
    report_location: str | None = None,
) -> DataFrame:
    """Write the warehouse and five standard reports, returning row counts and control totals."""
    warehouse = Store(spark, location)
    write_warehouse(open_sources(spark, folder), warehouse)
    return reports.run_analysis(warehouse, Store(spark, report_location), season)


def dashboard_marts_refresh(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    mart_location: str | None = None,
) -> DataFrame:
    """Write the warehouse and eight dashboard marts, returning row counts and control totals."""
    warehouse = Store(spark, location)
    write_warehouse(open_sources(spark, folder), warehouse)
    return reports.refresh_marts(warehouse, Store(spark, mart_location))


def corrections_to_marts(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    mart_location: str | None = None,
) -> DataFrame:
    """Write the warehouse and marts, apply corrections to both, and return the team changes."""
    sources = open_sources(spark, folder)
    warehouse = Store(spark, location)
    marts = Store(spark, mart_location)
    write_warehouse(sources, warehouse)
    reports.write_reports(warehouse, marts, reports.DASHBOARD_MARTS)
    updates = sources["result_updates"]
    pit_stops = sources.optional("pit_stops")
    return reports.apply_corrections_to_marts(warehouse, marts, updates, pit_stops)


def _build_materialized_star(
    spark: SparkSession, folder: str, loaded_at: datetime | None = None
) -> Star:
    star = build_keyed_star(open_sources(spark, folder), loaded_at)
    return star.with_facts(materialize(star.facts))
