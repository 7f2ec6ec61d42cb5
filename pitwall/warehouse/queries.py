"""Warehouse tables computed directly from a folder of raw data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.shaping import conform_columns, with_columns, value_counts
from pitwall.scratch import new_scratch_path
from pitwall.sources.extract import open_sources
from pitwall.sources.store import Store
from pitwall.vocabulary import MECHANICAL
from pitwall.warehouse import catalog, cleaning
from pitwall.warehouse.build import (
    build_keyed_dimension,
    build_keyed_facts,
    build_keyed_star,
    open_star,
    report_status_categories,
    build_source_star,
)
from pitwall.warehouse.facts import rejected_results
from pitwall.warehouse.schema import (
    DIM_CIRCUIT,
    DIM_DRIVER,
    DIM_RACE,
    DIM_STATUS,
    DIM_TEAM,
    FACT_COLUMNS,
    DimensionSpec,
)

log = logging.getLogger(__name__)

FAILURES_BY_TEAM_SQL = """
    SELECT t.name AS team,
           s.description,
           count(*) AS failures,
           count(DISTINCT f.driver_sk) AS drivers,
           sum(f.laps) AS laps
    FROM fact_result f
    JOIN dim_team t ON t.team_sk = f.team_sk
    JOIN dim_status s ON s.status_sk = f.status_sk
    WHERE f.season = :season AND s.category = :category
    GROUP BY t.name, s.description
"""


def dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Build the driver dimension with dense surrogate keys, full names and parsed birth dates."""
    return _build_dimension(spark, folder, DIM_DRIVER)


def dim_team(spark: SparkSession, folder: str) -> DataFrame:
    """Build the team dimension, labelling each team with the era of its median active year."""
    return _build_dimension(spark, folder, DIM_TEAM)


def dim_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Build the circuit dimension with coordinates as doubles rounded to six decimal places."""
    return with_columns(
        _build_dimension(spark, folder, DIM_CIRCUIT),
        lat="double(lat)",
        lng="double(lng)",
    )


def dim_race(spark: SparkSession, folder: str) -> DataFrame:
    """Build the race dimension with dates, seasons and eras. Keys are ordered by ID, not date."""
    return _build_dimension(spark, folder, DIM_RACE).drop("circuit_id")


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status dimension and log row counts for its five categories."""
    statuses = _build_dimension(spark, folder, DIM_STATUS)
    report_status_categories(statuses)
    return statuses


def fact_result(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table: one row per driver and race, with surrogate keys and derived measures."""
    return conform_columns(build_keyed_facts(open_sources(spark, folder)), FACT_COLUMNS)


def fact_rejects(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return rejected results with their reasons, and write the full rows to ``location``."""
    sources = open_sources(spark, folder)
    transaction = Store(spark, location).begin()
    transaction.replace(
        "rejected_results",
        rejected_results(sources["results"], build_source_star(sources)),
    )
    rejects = transaction.commit().table("rejected_results")
    log.info(
        "Rejected results per reason: %s",
        dict(value_counts(rejects, "reason").collect()),
    )
    return rejects.select(
        "result_id", "race_id", "driver_id", "reason", "kept_result_id"
    )


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts with a null ``grid`` for pit-lane starts and null ``finish`` for retirements."""
    cleaned = cleaning.replace_sentinels_with_null(open_star(spark, folder).facts)
    return conform_columns(
        cleaned,
        "race_id bigint, driver_id bigint, pit_lane_start boolean, grid int, finish int, "
        "places_gained int, time_ms bigint, retired boolean",
    )


def coverage_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag facts to distinguish seasons with no pit-stop data from races with zero stops."""
    sources = open_sources(spark, folder)
    flagged = cleaning.add_pit_stop_coverage(
        build_source_star(sources).facts,
        sources.or_empty("pit_stops"),
        sources["races"],
    )
    return flagged.select(
        "race_id",
        "driver_id",
        "season",
        "has_stop_data",
        "pit_stops",
        "known_pit_stops",
    )


def normalize_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact's points as a fraction of the maximum score in its era."""
    return conform_columns(
        cleaning.normalize_points(open_star(spark, folder).facts),
        "race_id bigint, driver_id bigint, era string, points double, era_max double, "
        "normalized_points double",
    )


def warehouse_create_catalog(
    spark: SparkSession,
    folder: str,
    namespace: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create and load the six catalog tables, and list their columns and sizes.

    Uses a temporary namespace and location by default.
    """
    location = location or new_scratch_path(spark, "catalog")
    star = build_keyed_star(open_sources(spark, folder))
    namespace = catalog.publish_catalog(star, namespace, location)
    # Every deployment runs table creation, so report the state of the catalog after a rerun.
    catalog.create_warehouse(spark, namespace, location)
    return catalog.list_catalog_columns(spark, namespace)


def parameterised_sql(
    spark: SparkSession, folder: str, season: int = 2023, category: str = MECHANICAL
) -> DataFrame:
    """Aggregate a season's results in one category by team and cause, with named SQL parameters."""
    star = build_keyed_star(open_sources(spark, folder))
    return catalog.run_sql(
        star, FAILURES_BY_TEAM_SQL, {"season": season, "category": category}
    )


def _build_dimension(
    spark: SparkSession, folder: str, dimension: DimensionSpec
) -> DataFrame:
    return build_keyed_dimension(
        build_source_star(open_sources(spark, folder)), dimension
    )
