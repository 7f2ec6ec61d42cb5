"""Entry points that run each report against an input folder.

The folder contains raw data or, for reports that need no timing tables, a persisted warehouse.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import (
    ages,
    championship,
    circuits,
    drivers,
    on_track,
    overview,
    pace,
    strategy,
    teams,
)
from pitwall.analytics.ordering import sort_report
from pitwall.operators.shaping import explode_selections
from pitwall.scratch import materialize
from pitwall.sources.extract import open_sources
from pitwall.vocabulary import ERA_SELECTIONS
from pitwall.warehouse.build import open_star, build_source_star

Selections = Mapping[str, Sequence[str]]


def standings_progression(
    spark: SparkSession, folder: str, season: int | None = None, max_standing: int = 5
) -> DataFrame:
    """Return the championship leaders and their cumulative points after each round."""
    progression = championship.standings_progression(
        open_star(spark, folder), season, max_standing
    )
    return sort_report("standings_progression", progression)


def leader_trajectories(
    spark: SparkSession, folder: str, season: int | None = None, leaders: int = 5
) -> DataFrame:
    """Return round-by-round points for the top drivers in each season's final standings."""
    progression = _dashboard_progression(spark, folder, season)
    trajectories = championship.leader_trajectories(materialize(progression), leaders)
    return sort_report("leader_trajectories", trajectories)


def final_standings(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    """Return the championship top ten after the last round of each season."""
    progression = _dashboard_progression(spark, folder, season)
    return sort_report("final_standings", championship.final_standings(progression))


def complete_standings(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    """Return the full standings after every round, including drivers who missed the round."""
    return championship.complete_standings(open_star(spark, folder), season)


def division_standings(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    """Return the final standings of each division's separate championship."""
    sources = open_sources(spark, folder)
    divisions = sources.or_empty("race_divisions")
    return championship.compute_division_standings(
        build_source_star(sources), divisions, season
    )


def title_races(spark: SparkSession, folder: str) -> DataFrame:
    """Return each season's champion, winning margin and lead changes."""
    return championship.summarise_title_races(open_star(spark, folder))


def driver_momentum(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    """Return each driver's rolling mean points and scoring streak at every race."""
    return championship.driver_momentum(open_star(spark, folder), season)


def rescore_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate driver season totals under each of the five historical points systems."""
    return championship.rescore_seasons(open_star(spark, folder))


def season_summary(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    """Return the team championship standings for each season."""
    summary = teams.season_summary(open_star(spark, folder), season)
    return sort_report("season_summary", summary)


def season_summary_procedure(
    spark: SparkSession, folder: str, season: int = 2023
) -> DataFrame:
    """Publish a season's team results as the ``season_snapshot`` view; raise if there are none."""
    return teams.publish_season_summary(open_star(spark, folder), season)


def team_leaderboard(
    spark: SparkSession, folder: str, season: int | None = None
) -> DataFrame:
    """Return the top fifteen, ten and eight teams of each season."""
    leaderboard = teams.team_leaderboard(
        teams.summarise_team_seasons(open_star(spark, folder), season)
    )
    return sort_report("team_leaderboard", leaderboard)


def team_efficiency(
    spark: SparkSession, folder: str, max_rank: int | None = 3
) -> DataFrame:
    """Return the most efficient teams per era, ranked by finish rate and then positions gained."""
    top_teams = teams.team_efficiency(open_star(spark, folder), max_rank)
    return sort_report("team_efficiency", top_teams)


def team_efficiency_by_selection(
    spark: SparkSession, folder: str, selections: Selections = ERA_SELECTIONS
) -> DataFrame:
    """Return ``team_efficiency`` per era selection. Only an empty selection includes null eras."""
    by_selection = explode_selections(
        teams.team_efficiency(open_star(spark, folder)), "era", selections
    )
    return sort_report("team_efficiency", by_selection)


def team_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how strongly, and for how many consecutive years, the top three teams dominate."""
    return teams.compute_team_dominance(open_star(spark, folder))


def winning_grid_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of race winners' grid positions per circuit."""
    grid_stats = circuits.winning_grid_by_circuit(open_star(spark, folder))
    return sort_report("winning_grid_by_circuit", grid_stats)


def circuit_extremes(spark: SparkSession, folder: str, top_n: int = 15) -> DataFrame:
    """Return the circuits with the lowest and highest median winning grid, with coordinates."""
    grid_stats = circuits.winning_grid_by_circuit(
        open_star(spark, folder), with_coordinates=True
    )
    return sort_report("circuit_extremes", circuits.circuit_extremes(grid_stats, top_n))


def winner_age_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the season-over-season trend in race winners' ages."""
    return sort_report(
        "winner_age_trend", ages.winner_age_trend(open_star(spark, folder))
    )


def age_baseline(
    spark: SparkSession, folder: str, selections: Selections = ERA_SELECTIONS
) -> DataFrame:
    """Compare winners' ages in each era selection with that selection's mean."""
    trend = ages.winner_age_trend(open_star(spark, folder))
    return sort_report("winner_age_trend", ages.age_baseline(trend, selections))


def age_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the results of all entrants by era and age."""
    return ages.summarise_performance_by_age(open_star(spark, folder))


def pit_stop_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows that have pit stops, enriched with team, circuit and era."""
    return strategy.pit_stop_detail(open_star(spark, folder))


def strategy_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Compare race results by pit stop count in each era."""
    return sort_report(
        "strategy_by_era", strategy.strategy_by_era(open_star(spark, folder))
    )


def strategy_by_selection(
    spark: SparkSession, folder: str, selections: Selections = ERA_SELECTIONS
) -> DataFrame:
    """Return ``strategy_by_era`` for each era selection."""
    strategies = strategy.strategy_by_era(open_star(spark, folder))
    return sort_report(
        "strategy_by_era", explode_selections(strategies, "era", selections)
    )


def gain_by_stop_count(
    spark: SparkSession, folder: str, selections: Selections = ERA_SELECTIONS
) -> DataFrame:
    """Return the average positions gained by pit stop count for each era selection."""
    facts = strategy.get_facts_with_stops(open_star(spark, folder))
    return sort_report(
        "gain_by_stop_count", strategy.gain_by_stop_count(facts, selections)
    )


def win_rate_by_grid(
    spark: SparkSession, folder: str, selections: Selections = ERA_SELECTIONS
) -> DataFrame:
    """Return the win rate from each of the top ten grid positions for each era selection."""
    facts = strategy.get_facts_with_stops(open_star(spark, folder))
    return sort_report("win_rate_by_grid", strategy.win_rate_by_grid(facts, selections))


def pit_timing_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise first pit stop timing per circuit, bucketed into tenths of the race."""
    sources = open_sources(spark, folder)
    return strategy.summarise_pit_timing_by_circuit(
        build_source_star(sources), sources["pit_stops"]
    )


def pit_crew_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Return pit stop times per team and season, adjusted for each race's pit lane."""
    sources = open_sources(spark, folder)
    return strategy.pit_crew_speed(build_source_star(sources), sources["pit_stops"])


def pit_stop_position_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the track positions lost per pit stop at each circuit."""
    sources = open_sources(spark, folder)
    return strategy.compute_pit_stop_position_cost(
        build_source_star(sources), sources["pit_stops"], sources["lap_times"]
    )


def lap_table_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the lap table and add a dense surrogate key ordered by race, driver and lap."""
    return pace.deduplicate_and_key_laps(open_sources(spark, folder)["lap_times"])


def trimmed_lap_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's race pace, excluding the slowest and fastest 1% of all laps."""
    return pace.trimmed_lap_pace(open_sources(spark, folder)["lap_times"])


def stint_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pace and lap time degradation for every stint between pit stops."""
    sources = open_sources(spark, folder)
    return pace.stint_pace(sources["lap_times"], sources.or_empty("pit_stops"))


def circuit_overtaking(spark: SparkSession, folder: str) -> DataFrame:
    """Count overtakes per circuit and era, excluding those due to pit stops and retirements."""
    sources = open_sources(spark, folder)
    timing_tables = sources["lap_times"], sources.or_empty("pit_stops")
    return on_track.circuit_overtaking(*timing_tables, sources["races"])


def safety_car_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Infer safety car periods from lap times, with the time lost and pit stop count for each."""
    sources = open_sources(spark, folder)
    return on_track.safety_car_periods(
        sources["lap_times"], sources.or_empty("pit_stops")
    )


def qualifying_to_result(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each driver's qualifying time with their grid and finishing positions."""
    sources = open_sources(spark, folder)
    return pace.compare_qualifying_to_result(
        build_source_star(sources), sources["qualifying"]
    )


def driver_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's career totals, main team and all-time rank."""
    return drivers.summarise_driver_careers(open_star(spark, folder))


def teammate_duels(spark: SparkSession, folder: str) -> DataFrame:
    """Return teammate head-to-head records, which control for car performance."""
    return drivers.teammate_duels(open_star(spark, folder))


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's driver, team, race and circuit counts and its year range."""
    return overview.headline_kpis(open_star(spark, folder))


def retirement_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare mechanical failures, accidents and other outcomes by season, by era and overall."""
    return overview.summarise_retirement_causes(open_star(spark, folder))


def factor_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shares of finish variance explained by grid, stops, team, driver and circuit."""
    return overview.compute_factor_impact(open_star(spark, folder))


def _dashboard_progression(
    spark: SparkSession, folder: str, season: int | None
) -> DataFrame:
    star = open_star(spark, folder)
    return championship.standings_progression(
        star, season, championship.DASHBOARD_MAX_STANDING
    )
