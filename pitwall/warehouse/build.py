"""Build the star schema as lazy views, with surrogate keys, or as stored tables."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.times import audit_timestamp
from pitwall.operators.partitions import Layout
from pitwall.operators.running import surrogate_key
from pitwall.operators.shaping import value_counts
from pitwall.session import run_in_parallel
from pitwall.sources.extract import open_sources
from pitwall.sources.raw import Sources
from pitwall.sources.store import Transaction, Store
from pitwall.vocabulary import STATUS_RULES, TextRule
from pitwall.warehouse import dimensions
from pitwall.warehouse.facts import LOOKUP_COLUMNS, build_facts
from pitwall.warehouse.schema import (
    DIMENSIONS,
    FACT,
    FACT_KEY,
    REQUIRED_SOURCES,
    DimensionSpec,
)
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)


def open_star(spark: SparkSession, location: str) -> Star:
    """Open the warehouse at ``location``, falling back to ``build_source_star`` on its raw data."""
    snapshot = Store(spark, location).snapshot()
    if FACT.name in snapshot:
        return Star(snapshot.table)
    return build_source_star(open_sources(spark, location))


def read_stored_star(spark: SparkSession, location: str) -> Star:
    """Read the latest version of a stored warehouse."""
    return Star(Store(spark, location).snapshot().table)


def build_source_star(
    sources: Sources, rules: Sequence[TextRule] = STATUS_RULES
) -> Star:
    """Build the star schema as lazy views over the raw tables, without surrogate keys.

    This lets Spark prune the columns that a report does not use.
    """
    table_builders = {
        "dim_driver": lambda: dimensions.dim_driver(sources["drivers"]),
        "dim_team": lambda: dimensions.dim_team(
            sources["constructors"],
            sources.optional("constructor_results"),
            sources["races"],
        ),
        "dim_circuit": lambda: dimensions.dim_circuit(sources["circuits"]),
        "dim_race": lambda: dimensions.dim_race(sources["races"]),
        "dim_status": lambda: dimensions.dim_status(sources["statuses"], rules),
        "fact_result": lambda: build_facts_from_sources(sources, star),
    }
    # Key lookups need only a few columns, so avoid the cost of planning the full dimension.
    key_table_builders = {
        "dim_driver": lambda: sources["drivers"],
        "dim_team": lambda: sources["constructors"].withColumnRenamed(
            "constructor_id", "team_id"
        ),
        "dim_circuit": lambda: sources["circuits"],
        "dim_race": lambda: sources["races"].withColumnsRenamed(
            {"race_year": "season", "race_round": "round"}
        ),
        "dim_status": lambda: star.table("dim_status"),
    }
    star = Star(
        lambda name: table_builders[name](), lambda name: key_table_builders[name]()
    )
    return star


def build_facts_from_sources(
    sources: Sources, star: Star, layout: Layout = "scattered"
) -> DataFrame:
    """Build the fact table from the source results and the dimensions of ``star``."""
    return build_facts(
        sources["results"], star, sources.optional("pit_stops"), layout=layout
    )


def build_keyed_dimension(star: Star, dimension: DimensionSpec) -> DataFrame:
    """Add a surrogate key to a dimension from ``build_source_star``."""
    return surrogate_key(
        star.table(dimension.name), [dimension.natural_key], dimension.surrogate_key
    )


def build_keyed_star(sources: Sources, loaded_at: datetime | None = None) -> Star:
    """Build the star schema with surrogate keys and load timestamps, ready for any sink."""
    source_star = build_source_star(sources)
    load_timestamp = audit_timestamp(loaded_at)
    keyed_dimensions = run_in_parallel(
        sources.spark, lambda spec: build_keyed_dimension(source_star, spec), DIMENSIONS
    )
    tables = {
        spec.name: df.withColumn("created_at", load_timestamp)
        for spec, df in keyed_dimensions.items()
    }
    star = Star(tables.__getitem__)
    return star.with_facts(
        build_facts_from_sources(sources, star).withColumn("loaded_at", load_timestamp)
    )


def build_keyed_facts(sources: Sources) -> DataFrame:
    """Build the facts of ``build_keyed_star`` from key lookups instead of full dimensions."""
    source_star = build_source_star(sources)

    def build_key_lookup(spec: DimensionSpec) -> DataFrame:
        keys_df = source_star.key_table(spec.name).select(
            spec.natural_key, *LOOKUP_COLUMNS.get(spec.name, ())
        )
        return surrogate_key(keys_df, [spec.natural_key], spec.surrogate_key)

    key_lookups = run_in_parallel(sources.spark, build_key_lookup, DIMENSIONS)
    return build_facts_from_sources(
        sources, Star({spec.name: df for spec, df in key_lookups.items()}.__getitem__)
    )


def stage_dimensions(
    txn: Transaction,
    sources: Sources,
    load_timestamp: Column,
    rules: Sequence[TextRule] = STATUS_RULES,
) -> Star:
    """Stage all five dimensions in ``txn``. Surrogate keys may change, so facts must be rebuilt."""
    sources.require(REQUIRED_SOURCES)
    source_star = build_source_star(sources, rules)

    def stage_dimension(dimension: DimensionSpec) -> None:
        dimension_df = build_keyed_dimension(source_star, dimension).withColumn(
            "created_at", load_timestamp
        )
        txn.replace(dimension.name, dimension_df)

    run_in_parallel(sources.spark, stage_dimension, DIMENSIONS)
    return Star(txn.table)


def stage_facts(
    txn: Transaction, facts_df: DataFrame, layout: Layout = "scattered"
) -> None:
    """Stage a full fact table overwrite, partitioned by season with one file per range of races."""
    txn.replace(
        FACT.name, facts_df, partition_by=["season"], sort_by=FACT_KEY, layout=layout
    )


def add_audit_columns(facts_df: DataFrame, load_timestamp: Column) -> DataFrame:
    """Add the fact audit columns: load timestamp and source result or update ID."""
    missing_columns = {"result_id", "update_id"}.difference(facts_df.columns)
    return facts_df.withColumns(
        {
            "loaded_at": load_timestamp,
            **{name: F.lit(None).cast("bigint") for name in sorted(missing_columns)},
        }
    )


def write_warehouse(
    sources: Sources, store: Store, loaded_at: datetime | None = None
) -> Star:
    """Overwrite the stored dimensions and facts in one commit, without data quality checks."""
    txn = store.begin()
    load_timestamp = audit_timestamp(loaded_at)
    star = stage_dimensions(txn, sources, load_timestamp)
    stage_facts(
        txn,
        add_audit_columns(
            build_facts_from_sources(sources, star, "ranged"), load_timestamp
        ),
        "ranged",
    )
    return Star(txn.commit().table)


def report_status_categories(statuses_df: DataFrame) -> dict[str, int]:
    """Log and return the number of statuses per category."""
    counts = dict(sorted(value_counts(statuses_df, "category").collect()))
    log.info("Statuses per category: %s", counts)
    return counts
