"""Tests for the stored marts and for reports on a season small enough to verify by hand."""

import pytest

from pitwall.analytics import ages, championship, teams
from pitwall.crosscheck import statement
from pitwall.plans.dashboard import Dashboard
from pitwall.plans.reports import refresh_marts, run_analysis
from pitwall.sources.raw import read_tables
from pitwall.sources.store import MissingTableError, Store
from pitwall.vocabulary import ERAS
from pitwall.warehouse.build import write_warehouse
from pitwall.warehouse.cleaning import replace_sentinels_with_null
from tests.archive import ANA, BEN, CAI
from tests.support import assert_matches_sql, get_executed_plan, rows


@pytest.fixture(scope="module")
def marts(spark, archive):
    warehouse, marts = Store(spark), Store(spark)
    write_warehouse(read_tables(spark, archive), warehouse)
    refresh_marts(warehouse, marts)
    assert warehouse.latest_version() == 1
    return marts.snapshot()


def test_standings_rank_only_race_entrants(season_star):
    standings = championship.standings_progression(season_star, season=2023)
    assert rows(
        standings, "round", "driver", "total_points", "standing", "points_change"
    ) == [
        (1, "Ana Aro", 25, 1, 25),
        (1, "Ben Bö", 18, 2, 18),
        (1, "Cai", 0, 3, 0),
        (2, "Ana Aro", 43, 1, -7),
        (2, "Ben Bö", 43, 1, 7),
        (2, "Cai", 15, 3, 15),
        (3, "Ben Bö", 43, 1, -25),
        (3, "Cai", 27.5, 2, -2.5),
    ]
    with pytest.raises(ValueError, match="between 3 and 10"):
        championship.leader_trajectories(standings, leaders=11)


def test_complete_standings_include_drivers_who_missed_a_race(season_star):
    last_round = championship.complete_standings(season_star).filter("round = 3")
    assert rows(last_round, "driver_id", "entered", "total_points", "standing") == [
        (ANA, False, 43, 1),
        (BEN, True, 43, 1),
        (CAI, True, 27.5, 3),
    ]


def test_season_summary(season_star):
    assert rows(teams.season_summary(season_star, 2023).drop("season", "era")) == [
        ("Blue", 3, 27.5, 1, 3, 2.3, 1, 33.3, 2),
        ("Red", 5, 86, 2, 5, 1.6, 1, 20.0, 1),
    ]
    assert rows(teams.season_summary(season_star, 1900)) == []


def test_publishing_empty_season_raises_and_preserves_snapshot(spark, season_star):
    published = rows(teams.publish_season_summary(season_star, 2023, "kept_snapshot"))
    with pytest.raises(teams.EmptySeasonError, match="1900"):
        teams.publish_season_summary(season_star, 1900, "kept_snapshot")
    snapshot = spark.sql("SELECT * FROM kept_snapshot")
    assert len(published) == 2 and rows(snapshot) == published
    assert "Join" not in get_executed_plan(snapshot)


def test_age_trend_excludes_winners_without_a_birth_date(season_star):
    trend = ages.winner_age_trend(season_star)
    assert rows(trend) == [(ERAS[5], 2023, 2, 29.5, 26, 33, 29.5, None)]


def test_sentinel_replacement_is_idempotent(season_star):
    cleaned = replace_sentinels_with_null(season_star.facts)
    columns = ("result_id", "pit_lane_start", "grid", "finish", "places_gained")
    assert rows(cleaned.filter("result_id IN (5, 7)"), *columns) == [
        (5, True, None, 1, None),
        (7, False, 1, None, None),
    ]
    assert rows(replace_sentinels_with_null(cleaned)) == rows(cleaned)


def test_analysis_requires_a_stored_fact_table(spark):
    with pytest.raises(MissingTableError, match="fact_result"):
        run_analysis(Store(spark), Store(spark), 2023)


@pytest.mark.parametrize(
    "view, report",
    [
        (Dashboard.headline, "headline_kpis"),
        (Dashboard.leader_trajectories, "leader_trajectories"),
        (Dashboard.final_standings, "final_standings"),
        (Dashboard.gain_by_stop_count, "gain_by_stop_count"),
        (Dashboard.win_rate_by_grid, "win_rate_by_grid"),
        (Dashboard.circuit_extremes, "circuit_extremes"),
        (Dashboard.winner_ages, "age_baseline"),
        (Dashboard.team_leaderboard, "team_leaderboard"),
    ],
)
def test_dashboard_views_match_reference_sql(marts, archive, view, report):
    assert_matches_sql(view(Dashboard(marts)), statement(report), archive)


def test_dashboard_filters(marts):
    dashboard = Dashboard(marts, season=2023, selections={"recent": ERAS[-2:]})
    for view in (
        dashboard.strategies(),
        dashboard.efficient_teams(),
        dashboard.winner_ages(),
    ):
        assert set(rows(view, "selection", "era")) == {
            ("recent", era) for era in ERAS[-2:]
        }
    assert set(rows(dashboard.final_standings(), "season")) == {(2023,)}
    assert "PartitionFilters: [isnotnull(season" in get_executed_plan(
        dashboard.team_leaderboard()
    )
