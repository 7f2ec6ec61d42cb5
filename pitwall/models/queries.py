"""Run the models on a raw data folder or, if they need no timing tables, a stored warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pitwall.models import circuit_types as clustering
from pitwall.models import effects, networks, pit_strategy, podium, rating, regression
from pitwall.operators.linear import Solution
from pitwall.scratch import materialize
from pitwall.sources.extract import open_sources
from pitwall.sources.store import Store
from pitwall.warehouse.build import open_star, build_source_star

log = logging.getLogger(__name__)


def driver_team_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each driver's finish in an average car, and each car's with an average driver."""
    return _report_solution(
        "The effects", effects.estimate_driver_team_effects(open_star(spark, folder))
    )


def driver_strength_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an all-time driver rating that weights head-to-head wins by teammate strength."""
    return _report_solution(
        "The ratings", rating.compute_driver_strength_rating(open_star(spark, folder))
    )


def teammate_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group drivers into the connected components of the teammate graph."""
    return networks.find_teammate_networks(open_star(spark, folder))


def finish_factor_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress finishing position on grid position, stop count and first stop timing, per era."""
    sources = open_sources(spark, folder)
    return regression.fit_finish_factor_regression(
        build_source_star(sources), sources["pit_stops"]
    )


def podium_probability(
    spark: SparkSession,
    folder: str,
    last_training_season: int = 2019,
    location: str | None = None,
) -> DataFrame:
    """Train and store a podium model on the earlier seasons, then score every later entry."""
    entries = materialize(podium.get_labelled_entries(open_star(spark, folder)))
    is_training = entries["season"] <= last_training_season
    model = podium.train(entries.filter(is_training), Store(spark, location))
    scored = materialize(podium.score(entries.filter(~is_training), model))
    podium.evaluate(scored)
    return scored.select("race_id", "driver_id", "grid", "podium", "probability")


def circuit_types(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Cluster circuits into three types by position changes and accident rate."""
    features = clustering.compute_circuit_features(open_star(spark, folder))
    return clustering.cluster_circuits(features, Store(spark, location))


def pit_strategy_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend stop counts and laps by era, circuit, grid position and driver profile."""
    sources = open_sources(spark, folder)
    profiles = driver_tyre_profiles(spark, folder)
    stops = pit_strategy.get_finisher_stops(
        build_source_star(sources), sources["pit_stops"], profiles
    )
    return pit_strategy.recommend_strategies(stops)


def pit_strategy_backtest(
    spark: SparkSession, folder: str, last_training_season: int = 2014
) -> DataFrame:
    """Backtest whether the stops and laps recommended from earlier seasons gained places later."""
    sources = open_sources(spark, folder)
    timing_tables = sources.or_empty("lap_times"), sources["pit_stops"]
    return pit_strategy.backtest(
        build_source_star(sources), *timing_tables, last_training_season
    ).scores


def driver_tyre_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify drivers as hard or gentle on tyres, the profile used to look up a recommendation."""
    sources = open_sources(spark, folder)
    return pit_strategy.build_driver_profiles(
        sources.or_empty("lap_times"), sources["pit_stops"]
    )


def _report_solution(label: str, solution: Solution) -> DataFrame:
    values, iterations, error_bound = solution
    log.info(
        "%s converged after %d steps; the error is at most %.2g",
        label,
        iterations,
        error_bound,
    )
    return values
