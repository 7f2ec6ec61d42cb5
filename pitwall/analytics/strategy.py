"""Pit stop strategy analytics. In this module, ``era`` is derived from the race's season."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of, stop_strategy
from pitwall.functions.numbers import conditional_rate, exact_mean
from pitwall.operators.distributions import summarise_with_medians
from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import (
    conform_columns,
    with_columns,
    explode_selections,
    summarise,
)
from pitwall.scratch import materialize
from pitwall.vocabulary import ERA_SELECTIONS, FIRST_PIT_STOP_SEASON
from pitwall.warehouse.schema import DIM_RACE, FACT_KEY
from pitwall.warehouse.star import Star


def get_facts_with_stops(
    star: Star, first_season: int = FIRST_PIT_STOP_SEASON
) -> DataFrame:
    """Return facts with a grid start and at least one recorded pit stop, adding ``era``."""
    return _filter_facts_with_stops(star, first_season).filter("grid > 0")


def pit_stop_detail(star: Star, first_season: int = FIRST_PIT_STOP_SEASON) -> DataFrame:
    """Join team and circuit names to ``get_facts_with_stops`` as input for the strategy views."""
    return conform_columns(
        star.join(get_facts_with_stops(star, first_season), "team", "circuit"),
        "race_id bigint, driver_id bigint, pit_stops int, grid int, finish int, "
        "places_gained int, points double, retired boolean, team string, circuit string, "
        "season int, era string",
    )


def strategy_by_era(
    star: Star, min_entries: int = 30, first_season: int = FIRST_PIT_STOP_SEASON
) -> DataFrame:
    """Aggregate results by era and stop strategy, including pit-lane starts (``grid = 0``)."""
    metrics = {
        "avg_finish": exact_mean("finish"),
        "avg_gain": exact_mean("places_gained"),
        "pct_win": conditional_rate("finish = 1"),
        "pct_podium": conditional_rate("finish <= 3"),
        "pct_retired": conditional_rate("retired"),
    }
    return summarise(
        _filter_facts_with_stops(star, first_season).filter("finish IS NOT NULL"),
        ["era", stop_strategy(F.col("pit_stops")).alias("strategy")],
        entries="count(*)",
        **{name: F.round(metric, 1).cast("double") for name, metric in metrics.items()},
    ).filter(F.col("entries") >= min_entries)


def gain_by_stop_count(
    detail: DataFrame,
    selections: Mapping[str, Sequence[str]] = ERA_SELECTIONS,
    max_stops: int = 5,
    min_entries: int = 50,
) -> DataFrame:
    """Compute mean places gained by era selection and stop count, rounded half to even.

    Accepts the output of ``get_facts_with_stops`` or a stored ``pit_stop_detail`` table.
    """
    return summarise(
        explode_selections(
            detail.filter(F.col("pit_stops") <= max_stops), "era", selections
        ),
        ["selection", "pit_stops"],
        avg_gain=F.bround(exact_mean("places_gained"), 1).cast("double"),
        avg_finish="avg(finish)",
        n="count(*)",
    ).filter(F.col("n") >= min_entries)


def win_rate_by_grid(
    detail: DataFrame,
    selections: Mapping[str, Sequence[str]] = ERA_SELECTIONS,
    max_grid: int = 10,
    min_entries: int = 30,
) -> DataFrame:
    """Compute the win rate by era selection and grid position, rounded half to even.

    Accepts the output of ``get_facts_with_stops`` or a stored ``pit_stop_detail`` table.
    """
    return summarise(
        explode_selections(detail.filter(F.col("grid") <= max_grid), "era", selections),
        ["selection", "grid"],
        pct_win=F.bround(conditional_rate("finish = 1"), 1).cast("double"),
        n="count(*)",
    ).filter(F.col("n") >= min_entries)


def get_finishers_with_first_stop(
    star: Star, pit_stops: DataFrame, first_season: int = FIRST_PIT_STOP_SEASON
) -> DataFrame:
    """Return facts for finishers with a grid start and a pit stop, adding ``first_lap``."""
    first_stops = summarise(pit_stops.filter("lap > 0"), FACT_KEY, first_lap="min(lap)")
    finishers = star.facts.filter("NOT retired AND grid > 0 AND finish IS NOT NULL")
    return finishers.filter(F.col("season") >= first_season).join(first_stops, FACT_KEY)


def summarise_pit_timing_by_circuit(
    star: Star, pit_stops: DataFrame, min_entries: int = 5
) -> DataFrame:
    """Aggregate results by circuit and first-stop lap, bucketed into tenths of the race."""
    first_stop_bucket = F.expr(
        "int(least((10L * first_lap + laps - 1) div laps, 10)) AS tenth"
    )
    timing_stats = summarise(
        get_finishers_with_first_stop(star, pit_stops).filter("laps > 0"),
        ["circuit_id", first_stop_bucket],
        entries="count(*)",
        avg_first_lap="avg(first_lap)",
        avg_gain="avg(places_gained)",
        podiums="count_if(finish <= 3)",
    )
    return with_columns(
        timing_stats.filter(F.col("entries") >= min_entries),
        gain_rank="rank() OVER (PARTITION BY circuit_id ORDER BY avg_gain DESC)",
    )


def pit_crew_speed(star: Star, pit_stops: DataFrame) -> DataFrame:
    """Summarise pit stop durations by season and team.

    Pit lanes differ in length, so ``median_excess_ms`` measures stops against their race's median.
    """
    stop_durations = summarise(
        pit_stops.filter("elapsed_ms > 0"),
        [*FACT_KEY, "stop_no"],
        time="min(elapsed_ms)",
    )
    stops = materialize(
        stop_durations.join(star.facts, FACT_KEY).select(
            "race_id", "season", "team_id", "time"
        )
    )
    race_medians = materialize(
        summarise_with_medians(stops, ["race_id"], {"usual_time": "time"})
    )
    stops_with_median = join_group_summary(
        stops.dropna(subset="season"), race_medians, ["race_id"]
    )
    return summarise_with_medians(
        with_columns(stops_with_median, excess="time - usual_time"),
        ["season", "team_id"],
        {"median_ms": "time", "median_excess_ms": "excess"},
        stops="count(*)",
        best_ms="min(time)",
    )


def compute_pit_stop_position_cost(
    star: Star, pit_stops: DataFrame, lap_times: DataFrame
) -> DataFrame:
    """Compute positions lost between the laps before and after a pit stop, per circuit.

    Stops missing a position on either lap are excluded. If a lap has several, the best is used.
    """
    stops = (
        pit_stops.selectExpr(*FACT_KEY, "bigint(lap) AS stop_lap").dropna().distinct()
    )
    adjacent_laps = with_columns(
        stops, lap="explode(array(stop_lap - 1, stop_lap + 1))"
    )
    positions = adjacent_laps.join(
        lap_times.dropna(subset="track_position"), [*FACT_KEY, "lap"]
    )
    position_losses = summarise(
        positions,
        [*FACT_KEY, "stop_lap"],
        lost="min(bigint(track_position)) FILTER (WHERE lap > stop_lap)"
        " - min(track_position) FILTER (WHERE lap < stop_lap)",
    )
    race_circuits = star.table(DIM_RACE.name).select("race_id", "circuit_id")
    return summarise(
        position_losses.join(race_circuits, "race_id").dropna(),
        ["circuit_id"],
        stops="count(*)",
        avg_places_lost="avg(lost)",
        pct_free="100 * count_if(lost <= 0) / count(*)",
    )


def _filter_facts_with_stops(star: Star, first_season: int) -> DataFrame:
    facts_with_stops = star.facts.filter("pit_stops > 0").filter(
        F.col("season") >= first_season
    )
    return facts_with_stops.withColumn("era", era_of())
