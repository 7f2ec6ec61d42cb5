"""Data quality queries that run on a folder of raw data."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.quality import reconciliation
from pitwall.scratch import materialize
from pitwall.sources.extract import open_sources
from pitwall.sources.store import Store
from pitwall.warehouse.build import build_keyed_star, build_source_star, write_warehouse


def team_points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the points awarded to teams with the points their cars scored, per season."""
    sources = open_sources(spark, folder)
    return reconciliation.reconcile_team_points(
        build_source_star(sources), sources["constructor_results"]
    )
