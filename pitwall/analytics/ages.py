"""Reports on driver age on race day. Facts missing a birth date or race date are excluded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of
from pitwall.functions.numbers import exact_mean
from pitwall.functions.times import age_in_years
from pitwall.operators.shaping import (
    conform_columns,
    with_columns,
    explode_selections,
    summarise,
)
from pitwall.vocabulary import ERA_SELECTIONS
from pitwall.warehouse.star import Star


def winner_age_trend(star: Star) -> DataFrame:
    """Summarise winner ages per season, with the change in mean age from the previous season."""
    # The median keeps one counter per age, and the unpartitioned window has one row per season.
    season_stats = summarise(
        _with_age(star, star.facts_of(None).filter("finish = 1")),
        ["season"],
        wins="count(*)",
        avg_age=F.round(exact_mean("age"), 1),
        min_age="min(age)",
        max_age="max(age)",
        median_age="median(age)",
    )
    return conform_columns(
        with_columns(
            season_stats,
            era=era_of(),
            age_change="avg_age - lag(avg_age) OVER (ORDER BY season)",
        ),
        "era string, season int, wins bigint, avg_age double, min_age int, max_age int, "
        "median_age double, age_change double",
    )


def age_baseline(
    trend: DataFrame, selections: Mapping[str, Sequence[str]] = ERA_SELECTIONS
) -> DataFrame:
    """Expand ``winner_age_trend`` by era selection, adding the unweighted mean of season means."""
    return explode_selections(trend, "era", selections).selectExpr(
        "selection",
        *trend.columns,
        "avg(avg_age) OVER (PARTITION BY selection) AS baseline_age"
    )


def summarise_performance_by_age(star: Star) -> DataFrame:
    """Aggregate the results of all entrants by era and age."""
    return summarise(
        _with_age(star, star.facts),
        [era_of().alias("era"), "age"],
        entries="count(*)",
        drivers="count(DISTINCT driver_id)",
        wins="count_if(finish = 1)",
        podiums="count_if(finish <= 3)",
        avg_finish="avg(finish)",
    )


def _with_age(star: Star, facts: DataFrame) -> DataFrame:
    with_dates = star.join(facts, "race_date", "birth_date").dropna(
        subset=["race_date", "birth_date"]
    )
    return with_dates.withColumn("age", age_in_years("birth_date", "race_date"))
