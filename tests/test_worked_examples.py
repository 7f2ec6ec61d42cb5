"""Test reports against hand-calculated expected values. All race data is synthetic."""

import pytest
from pytest import approx

from pitwall.analytics import (
    championship,
    circuits,
    drivers,
    on_track,
    overview,
    pace,
    queries,
    strategy,
    teams,
)
from pitwall.operators.shaping import literal_table
from pitwall.quality.reconciliation import reconcile_team_points
from pitwall.scratch import materialize
from pitwall.vocabulary import ERAS
from pitwall.warehouse import cleaning
from pitwall.warehouse.build import build_source_star
from tests.archive import (
    ANA,
    BEN,
    BLUE,
    CAI,
    ENGINE,
    FINISHED,
    RED,
    make_sources_for_results,
    table,
)
from tests.support import rows

LAP_COLUMNS = "race_id driver_id lap track_position elapsed_ms"
STOP_COLUMNS = "race_id driver_id stop_no lap elapsed_ms"


@pytest.fixture(scope="module")
def star(season_star):
    return season_star.with_facts(materialize(season_star.facts))


def make_single_entry_races(spark, entries, **kwargs):
    """Build source tables with one race per (team, grid, finish, status) entry."""
    results = [(n, n, ANA, *entry[:3], 0, entry[3]) for n, entry in enumerate(entries)]
    return make_sources_for_results(spark, results, **kwargs)


def test_team_efficiency_rounds_before_ranking_and_keeps_ties(spark):
    def make_entries(team, gained, failures=0, count=8):
        statuses = [ENGINE] * failures + [FINISHED] * (count - failures)
        return [
            (team, 5, 5 - gained * (n == 0), status)
            for n, status in enumerate(statuses)
        ]

    # Team 5 falls below min_entries because its eighth entry is an excluded pit-lane start.
    entries = [
        *make_entries(1, 1),
        *make_entries(2, 1),
        *make_entries(3, -1, 1),
        *make_entries(4, 4, 2),
    ]
    entries += [*make_entries(5, 4, count=7), (5, 0, 1, FINISHED)]
    ranked_df = teams.team_efficiency(
        build_source_star(make_single_entry_races(spark, entries)), min_entries=8
    )
    assert rows(ranked_df.drop("era", "wins")) == [
        (1, "T1", 8, 0.13, 100.0, 0.0),
        (1, "T2", 8, 0.13, 100.0, 0.0),
        (3, "T3", 8, -0.13, 87.5, 12.5),
    ]


def test_winning_grid_interpolates_quartiles_and_requires_five_grid_start_wins(spark):
    grids = [1, 1, 2, 3, 4, 10] + [1, 1, 1, 1, 2, None] + [1, 1, 1, 1, 0, 0]
    sources = make_single_entry_races(
        spark,
        [(1, grid, 1, FINISHED) for grid in grids],
        circuit_of=lambda race: race // 6,
    )
    circuits_df = table(
        spark, "circuits", "circuit_id circuit_name", [(0, "A"), (1, None), (2, "C")]
    )
    star = build_source_star(sources.replacing(circuits=circuits_df))
    report = materialize(circuits.winning_grid_by_circuit(star, with_coordinates=True))
    assert rows(report.drop("country", "lat", "lng")) == [
        ("A", 6, 2.5, 1.25, 3.75, 2.5, 33.3, 1, 10),
        (None, 5, 1.0, 1.0, 1.0, 0.0, 80.0, 1, 2),
    ]
    extremes = circuits.circuit_extremes(report, 1)
    assert rows(extremes, "mode", "circuit") == [("open", "A"), ("pole", None)]


def test_strategy_by_era_rounds_half_up_and_groups_four_or_more_stops(spark):
    finishes = [1, 2, 2, 4, None, 1, 1, 1]
    stop_counts = [4, 4, 5, 9, 4, 1, 1, 1]
    sources = make_single_entry_races(
        spark, [(1, 0, finish, FINISHED) for finish in finishes]
    )
    stops = [
        (race, ANA, n, n, None)
        for race, count in enumerate(stop_counts)
        for n in range(count)
    ]
    star = build_source_star(
        sources.replacing(pit_stops=table(spark, "pit_stops", STOP_COLUMNS, stops))
    )
    assert rows(strategy.strategy_by_era(star, min_entries=4)) == [
        (ERAS[-1], "4+ paradas", 4, 2.3, -2.3, 25.0, 75.0, 0.0)
    ]


def test_first_stop_on_bin_boundary_falls_in_earlier_bin(spark):
    first_stop_laps = [1, 6, 7, 12, 60, 99, 30, None]
    finishes = [1, 3, 2, 2, 4, 5, 1, 1]
    sources = make_single_entry_races(
        spark, [(1, 4, finish, FINISHED) for finish in finishes]
    )
    stops = [(race, ANA, 1, lap, None) for race, lap in enumerate(first_stop_laps)]
    pit_stops = table(spark, "pit_stops", STOP_COLUMNS, stops)
    assert rows(
        strategy.summarise_pit_timing_by_circuit(
            build_source_star(sources), pit_stops, 2
        )
    ) == [
        (1, 1, 2, 3.5, 2, 2, 1),
        (1, 2, 2, 9.5, 2, 2, 1),
        (1, 10, 2, 79.5, -0.5, 0, 3),
    ]


def test_dashboard_rates_round_half_to_even(spark):
    entries = [(1, 1, 1, 4), *[(1, 1, 2, 0)] * 14, (1, 1, None, 0)]
    entries += [(2, 2, 1, 1)] * 15 + [(6, 11, 1, 10)] * 16
    schema = "pit_stops int, grid int, finish int, places_gained int"
    detail_df = literal_table(spark, entries, schema)
    unfiltered = {"all": ()}
    assert rows(strategy.gain_by_stop_count(detail_df, unfiltered, min_entries=16)) == [
        ("all", 1, 0.2, approx(29 / 15), 16)
    ]
    rates = strategy.win_rate_by_grid(detail_df, unfiltered, min_entries=16)
    assert rows(rates) == [("all", 1, 6.2, 16)]


def test_final_standings_omit_champion_absent_from_last_race(star):
    standings = championship.final_standings(championship.standings_progression(star))
    assert rows(standings, "place", "driver", "total_points") == [
        (1, "Ben Bö", 43),
        (2, "Cai", 27.5),
    ]
    assert rows(championship.summarise_title_races(star)) == [
        (2023, 3, ANA, 43, 0, 0, 1)
    ]


def test_driver_careers_teammate_duels_and_team_dominance(star):
    careers = drivers.summarise_driver_careers(star)
    assert rows(careers, "driver_id", "entries", "podiums", "poles", "career_rank") == [
        (ANA, 2, 2, 1, 3),
        (BEN, 3, 3, 1, 1),
        (CAI, 3, 3, 1, 2),
    ]
    assert rows(drivers.teammate_duels(star)) == [(ANA, BEN, 2, 1, 1, 1, 0, 43, 43)]
    concentration = approx((86**2 + 27.5**2) / 113.5**2)
    assert rows(teams.compute_team_dominance(star)) == [
        (2023, RED, 1, 86, approx(86 / 113.5), concentration, 1),
        (2023, BLUE, 2, 27.5, approx(27.5 / 113.5), concentration, 1),
    ]


def test_retirements_score_no_points_and_are_counted_by_cause(star):
    rescored_df = championship.rescore_seasons(star)
    assert rows(rescored_df, "driver_id", "points_1950") == [
        (ANA, 14),
        (BEN, 14),
        (CAI, 12),
    ]
    causes = overview.summarise_retirement_causes(star).filter("level = 'total'")
    assert rows(causes, "category", "entries", "pct") == [
        ("Abandono mecanico", 1, 12.5),
        ("Accidente", 1, 12.5),
        ("Finalizado", 6, 75),
    ]


def test_factor_impact_reports_explained_variance_ratio(star):
    explained = dict(rows(overview.compute_factor_impact(star), "factor", "explained"))
    # Excluding the pit-lane start, Red finished 1, 2, 2 and 2, and Blue 3, 3 and 1.
    assert explained["team"] == approx(
        (7**2 / 4 + 7**2 / 3 - 14**2 / 7) / (32 - 14**2 / 7)
    )
    assert explained["circuit"] == 0


def test_stint_pace_pit_crew_speed_and_pit_stop_position_cost(spark, star):
    laps = [(1, 1, 100), (2, 1, 104), (2, 2, 999), (3, 2, 130), (4, 3, 90), (5, 3, 0)]
    lap_times = table(
        spark, "lap_times", LAP_COLUMNS, [(101, ANA, *lap) for lap in laps]
    )
    stops = [
        (ANA, 1, 3, 20),
        (ANA, 1, 3, 99),
        (BEN, 1, 9, 23),
        (CAI, 1, 9, 30),
        (CAI, 2, 20, None),
    ]
    pit_stops = table(
        spark, "pit_stops", STOP_COLUMNS, [(101, *stop) for stop in stops]
    )
    assert rows(pace.stint_pace(lap_times, pit_stops)) == [
        (101, ANA, 1, 1, 2, 2, 102, approx(4)),
        (101, ANA, 2, 4, 4, 1, 90, None),
    ]
    crews = strategy.pit_crew_speed(star, pit_stops)
    assert rows(
        crews, "team_id", "stops", "best_ms", "median_ms", "median_excess_ms"
    ) == [
        (RED, 2, 20, 21.5, -1.5),
        (BLUE, 1, 30, 30, 7),
    ]
    assert rows(
        strategy.compute_pit_stop_position_cost(star, pit_stops, lap_times)
    ) == [(7, 1, 2, 0)]


def test_qualifying_uses_best_session_time_from_first_record(spark, star):
    records = [
        (1, 102, ANA, 1, "1:21.000", "1:20.500"),
        (2, 102, ANA, 9, "1:00.000", None),
        (3, 102, BEN, 2, "1:20.750", "crashed"),
        (4, 102, CAI, 3, "", None),
    ]
    columns = "qualify_id race_id driver_id qualifying_position q1 q2"
    assert rows(
        pace.compare_qualifying_to_result(
            star, table(spark, "qualifying", columns, records)
        )
    ) == [
        (102, ANA, 1, 80_500, 0, 2, 2, 1),
        (102, BEN, 2, 80_750, 250, 0, 1, None),
        (102, CAI, 3, None, None, 1, 3, -2),
    ]


def test_pit_stop_coverage_starts_at_first_stop_and_points_are_normalized_by_era(
    spark, season
):
    entries = [(1950, 0, 0), (2022, 0, 5), (2023, 2, 25), (2024, 0, 10), (None, 0, 0)]
    facts = literal_table(spark, entries, "season int, pit_stops int, points int")
    coverage_df = cleaning.add_pit_stop_coverage(
        facts, season["pit_stops"], season["races"]
    )
    assert [row[-1] for row in rows(coverage_df)] == [None, None, 2, 0, None]
    assert [row[-1] for row in rows(cleaning.normalize_points(facts))] == [
        None,
        0.2,
        1,
        0.4,
        None,
    ]


def test_constructor_points_are_reconciled_with_race_results(spark, star):
    records = [
        (1, 101, RED, 43),
        (2, 101, RED, 1),
        (3, 102, BLUE, None),
        (4, 103, 9, 1),
    ]
    columns = "constructor_result_id race_id constructor_id points"
    assert rows(
        reconcile_team_points(
            star, table(spark, "constructor_results", columns, records)
        )
    ) == [(2023, 1, 1, 4, 1, -15)]


def test_overtakes_exclude_ties_and_pitting_cars(spark, season):
    positions = {1: (1, 5), 2: (2, 3), 3: (3, 3), 4: (3, 2), 5: (40, 1), 6: (4, None)}
    laps = [
        (101, car, lap, pos, 1)
        for car, pair in positions.items()
        for lap, pos in enumerate(pair)
    ]
    report = on_track.circuit_overtaking(
        table(
            spark,
            "lap_times",
            LAP_COLUMNS,
            [*laps, (102, 1, 1, 1, 1), (102, 1, 2, 1, 1)],
        ),
        table(spark, "pit_stops", STOP_COLUMNS, [(101, 1, 1, 0, None)]),
        season["races"],
    )
    assert rows(report) == [(7, ERAS[-1], 1, 4, 4, 100)]


def test_safety_car_period_ends_at_lap_with_too_few_cars(spark):
    times = [900, 100, 130, 131, 150, 200, 200, 100, 100, 100, 100]
    laps = [
        (1, car, lap, None, ms + 5 * car)
        for lap, ms in enumerate(times, start=1)
        for car in ((0, 1) if lap == 6 else (-1, 0, 99))
    ]
    stops = [
        (1, 0, 1, 4, None),
        (1, 0, 2, 4, None),
        (1, 7, 1, 5, None),
        (1, 0, 3, 6, None),
    ]
    lap_times = table(spark, "lap_times", LAP_COLUMNS, laps)
    periods = on_track.safety_car_periods(
        lap_times, table(spark, "pit_stops", STOP_COLUMNS, stops)
    )
    assert rows(periods) == [(1, 4, 5, 100, 81, 2), (1, 7, 7, 100, 100, 0)]


@pytest.mark.usefixtures("many_tasks")
def test_season_summary_is_sorted_by_season_standing_and_team(spark, archive):
    summary = queries.season_summary(spark, archive).collect()
    sort_keys = [
        (row.season, row.standing, row.team is None, row.team or "") for row in summary
    ]
    assert sort_keys == sorted(sort_keys)
