"""Test the models against brute-force results on synthetic races and against held-out seasons."""

import random
from collections import defaultdict
from itertools import count, permutations

import numpy as np
import pytest

from pitwall.models import podium, queries
from pitwall.models.circuit_types import CENTRES_TABLE, cluster_circuits
from pitwall.models.effects import estimate_driver_team_effects, fit_effects
from pitwall.models.networks import find_teammate_networks
from pitwall.models.pit_strategy import (
    backtest,
    build_driver_profiles,
    get_finisher_stops,
    recommend_strategies,
)
from pitwall.models.rating import compute_driver_strength_rating
from pitwall.models.regression import fit_finish_factor_regression
from pitwall.operators.shaping import with_columns, literal_table
from pitwall.scratch import materialize
from pitwall.sources.store import Store
from pitwall.vocabulary import ERAS
from pitwall.warehouse.build import open_star, build_source_star
from tests.archive import ENGINE, FINISHED, make_sources_for_results, table
from tests.support import rows


@pytest.fixture(scope="module")
def star(spark):
    """Random races with ties, retirements, missing positions, two large line-ups and disconnected drivers."""
    rng, ids, results = random.Random(3), count(), []

    def add_result(race, driver, team):
        position = rng.choice([None, -1, *range(1, 9)])
        status = rng.choice([FINISHED] * 5 + [ENGINE])
        results.append((next(ids), race, driver, team, 1, position, 0, status))

    for race in range(30):
        for driver in rng.sample(range(25), 8):
            add_result(race, driver, rng.randrange(4))
    for driver in range(15, 55):
        add_result(31, driver, 0)
    for driver in range(35, 65):
        add_result(35, driver, 1)
    for driver, team in ((70, 7), (71, 7), (80, 8)):
        add_result(33, driver, team)
    star = build_source_star(
        make_sources_for_results(
            spark, results, lambda race: 2020 if race % 2 else None
        )
    )
    return star.with_facts(materialize(star.facts))


def teammate_pairs(facts):
    lineups = defaultdict(list)
    for fact in facts:
        lineups[fact.race_id, fact.team_id].append(fact)
    return [pair for lineup in lineups.values() for pair in permutations(lineup, 2)]


def test_effects_match_closed_form_ridge_solution(star):
    solution = estimate_driver_team_effects(star)
    expected = {}
    finishers = star.facts.filter("NOT retired AND finish IS NOT NULL").collect()
    for era, season in ((ERAS[0], None), (ERAS[-1], 2020)):
        facts = [fact for fact in finishers if fact.season == season]
        entity_pairs = [
            {("driver", fact.driver_id), ("team", fact.team_id)} for fact in facts
        ]
        entities = sorted(set().union(*entity_pairs))
        design = np.array(
            [[entity in pair for entity in entities] for pair in entity_pairs], float
        )
        finishes = np.array([fact.finish for fact in facts])
        normal_matrix = design.T @ design + 10 * np.eye(len(entities))
        effects = np.linalg.solve(
            normal_matrix, design.T @ (finishes - finishes.mean())
        )
        for entity, entries, effect in zip(
            entities, design.sum(axis=0), effects, strict=True
        ):
            expected[era, *entity, entries] = finishes.mean() + effect
    assert solution.error <= 1e-6
    assert {row[:4]: row[4] for row in rows(solution.values)} == pytest.approx(
        expected, abs=1e-6
    )


def test_effects_stay_accurate_when_one_driver_team_pair_dominates(spark):
    pair_stats = [
        (0, 3, 10**7, 3 * 10**7),
        (0, 4, 5, 50),
        (1, 3, 30, 400),
        (2, 4, 9, 99),
    ]
    mean = sum(row[3] for row in pair_stats) / sum(row[2] for row in pair_stats)
    normal_matrix = 10 * np.eye(5)
    residual_sums = np.zeros(5)
    for *entity_ids, entry_count, finish_sum in pair_stats:
        normal_matrix[np.ix_(entity_ids, entity_ids)] += entry_count
        residual_sums[entity_ids] += finish_sum - entry_count * mean
    schema = "era string, driver_id long, team_id long, shared long, total long"
    solution = fit_effects(
        literal_table(spark, [("era", *row) for row in pair_stats], schema)
    )
    actual = [
        finish for _, finish in rows(solution.values, "entity_id", "adjusted_finish")
    ]
    assert solution.error <= 1e-6
    assert actual == pytest.approx(
        mean + np.linalg.solve(normal_matrix, residual_sums), abs=1e-6
    )


def test_ratings_match_exact_pagerank_solution(star):
    facts = star.facts.collect()
    drivers = sorted({fact.driver_id for fact in facts})
    win_matrix = np.zeros((len(drivers), len(drivers)))
    for winner, loser in teammate_pairs(
        [f for f in facts if not f.retired and f.finish]
    ):
        if winner.finish < loser.finish:
            win_matrix[
                drivers.index(winner.driver_id), drivers.index(loser.driver_id)
            ] += 1
    wins = win_matrix.sum(axis=1)
    losses = win_matrix.sum(axis=0)
    transitions = np.where(
        losses > 0, win_matrix / np.maximum(losses, 1), 1 / len(drivers)
    )
    expected = np.linalg.solve(
        np.eye(len(drivers)) - 0.85 * transitions, np.full(len(drivers), 0.15)
    )

    solution = compute_driver_strength_rating(star)
    actual = rows(solution.values)
    assert solution.error <= 1e-6
    assert [row[:3] for row in actual] == list(zip(drivers, wins, losses, strict=True))
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-5)


def test_teammate_networks_match_brute_force_search(star):
    facts = star.facts.collect()
    teammates = {fact.driver_id: set() for fact in facts}
    for left, right in teammate_pairs(facts):
        teammates[left.driver_id].add(right.driver_id)

    def find_component(members):
        expanded = members.union(*(teammates[member] for member in members))
        return members if expanded == members else find_component(expanded)

    assert rows(find_teammate_networks(star)) == [
        (
            driver,
            len(neighbours),
            min(find_component({driver})),
            len(find_component({driver})),
        )
        for driver, neighbours in sorted(teammates.items())
    ]


def test_regression_matches_least_squares_and_returns_nulls_for_degenerate_eras(spark):
    rng = random.Random(1)
    results = []
    stops = []
    sample = []
    for race in (2000, 2010, 2020):
        for driver in range(40):
            grid, first_stop_lap = rng.randint(1, 20), rng.randint(5, 30)
            stop_count = 2 if race == 2000 else rng.randint(1, 3)
            finish = 4 if race == 2010 else rng.randint(1, 20)
            results.append((len(results), race, driver, 1, grid, finish, 0, FINISHED))
            stops += [
                (race, driver, n, first_stop_lap + 9 * n) for n in range(stop_count)
            ]
            sample += (
                [(1, grid, stop_count, first_stop_lap, finish)] if race == 2020 else []
            )
    results.append((len(results), 2020, 40, 1, 0, 1, 0, FINISHED))
    stops.append((2020, 40, 1, None))
    pit_stops = table(spark, "pit_stops", "race_id driver_id stop_no lap", stops)
    sources = make_sources_for_results(spark, results, year_of=lambda race: race)
    fits = fit_finish_factor_regression(
        build_source_star(sources.replacing(pit_stops=pit_stops)), pit_stops
    )
    actual = {era: stats for era, *stats in fits.collect()}

    design = np.array(sample)[:, :4]
    finishes = np.array(sample)[:, 4]
    coefficients, (residual,), *_ = np.linalg.lstsq(design, finishes, rcond=None)
    assert actual[ERAS[5]] == pytest.approx(
        [40, *coefficients, 1 - residual / 40 / finishes.var()]
    )
    assert actual[ERAS[3]] == actual[ERAS[4]] == [40, None, None, None, None, None]


def test_podium_model_beats_base_rate_on_held_out_seasons_without_leakage(
    spark, archive
):
    scored = queries.podium_probability(spark, archive)
    entries = podium.get_labelled_entries(open_star(spark, archive))
    base_rate = np.mean(
        [row.podium for row in entries.filter("season <= 2019").collect()]
    )
    outcomes, probabilities = np.array(rows(scored, "podium", "probability")).T
    assert np.all((0 < probabilities) & (probabilities < 1))
    assert np.mean((probabilities - outcomes) ** 2) < 0.85 * np.mean(
        (base_rate - outcomes) ** 2
    )

    flipped = materialize(
        with_columns(entries, podium="podium = (season <= 2019)").repartition(5)
    )
    model = podium.train(flipped.filter("season <= 2019"), Store(spark))
    columns = ("race_id", "driver_id", "probability")
    assert rows(podium.score(flipped.filter("season > 2019"), model), *columns) == rows(
        scored, *columns
    )


def test_untrained_podium_model_returns_no_scores(spark, season_star):
    entries = materialize(podium.get_labelled_entries(season_star))
    assert (
        rows(podium.score(entries, podium.train(entries.limit(0), Store(spark)))) == []
    )


def test_circuit_clusters_are_compact_and_ordered(spark, archive, tmp_path):
    actual = np.array(rows(queries.circuit_types(spark, archive, str(tmp_path))))
    features = actual[:, 1:3]
    labels = actual[:, 3].astype(int) - 1
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centres = np.array([points[labels == cluster].mean(axis=0) for cluster in range(3)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert ((points - centres[labels]) ** 2).sum() <= 0.5 * (points**2).sum()
    assert np.all(np.diff(centres[:, 0]) > 0)
    stored = rows(Store(spark, str(tmp_path)).snapshot().table(CENTRES_TABLE))
    assert np.array(stored)[:, 1:3] == pytest.approx(centres, abs=0.01)


@pytest.mark.parametrize(
    "shifts, types", [([], []), ([0.1] * 3, [1] * 3), ([5, 2, 5], [2, 1, 2])]
)
def test_cluster_count_is_limited_by_distinct_feature_vectors(spark, shifts, types):
    circuits = [
        (circuit_id, float(shift), 0.1) for circuit_id, shift in enumerate(shifts)
    ]
    features = literal_table(
        spark, circuits, "id long, mean_shift double, accident_share double"
    )
    assert [row[-1] for row in rows(cluster_circuits(features, Store(spark)))] == types


def test_recommended_strategies_outperform_in_held_out_seasons(spark, archive):
    ignored, followed = (
        queries.pit_strategy_backtest(spark, archive).orderBy("followed").collect()
    )
    standard_error = np.hypot(ignored.standard_error, followed.standard_error)
    assert followed.avg_gain - ignored.avg_gain > 2 * standard_error


def make_synthetic_strategy_data(spark, reversal_season=2020):
    """Build a star schema, lap times and pit stops with a known best strategy per driver.

    Even-numbered drivers are gentle on tyres and gain places with one stop; odd-numbered drivers
    gain with five. From ``reversal_season`` on, the profiles swap and many more laps are timed.
    """
    results, stops, laps = [], [], []
    for race in range(40):
        is_reversed = 2000 + race // 2 >= reversal_season
        for driver in range(4):
            hard_on_tyres = driver % 2 != is_reversed
            stop_laps = [30] if (race + driver // 2) % 2 else [25, 30, 35, 40, 50]
            is_optimal = len(stop_laps) == (5 if hard_on_tyres else 1)
            results.append(
                (len(results), race, driver, 1, 5, 2 if is_optimal else 8, 0, FINISHED)
            )
            stops += [
                (race, driver, n, lap)
                for n, lap in enumerate([*stop_laps, stop_laps[0], None])
            ]
            timed_laps = range(1, 20 if is_reversed else 4)
            laps += [
                (race, driver, n, 90_000 + n * (100 if hard_on_tyres else 10))
                for n in timed_laps
            ]
    # A single three-stop win is an outlier and must not become the recommendation.
    results.append((len(results), 40, 0, 1, 5, 1, 0, FINISHED))
    stops += [(40, 0, n, 10 * n) for n in (1, 2, 3)]
    return (
        build_source_star(
            make_sources_for_results(
                spark, results, year_of=lambda race: 2000 + race // 2
            )
        ),
        table(spark, "lap_times", "race_id driver_id lap elapsed_ms", laps),
        table(spark, "pit_stops", "race_id driver_id stop_no lap", stops),
    )


def test_recommends_known_best_strategy_for_each_profile(spark):
    star, lap_times, pit_stops = make_synthetic_strategy_data(spark)
    profiles = build_driver_profiles(lap_times, pit_stops)
    recommendations = materialize(
        recommend_strategies(get_finisher_stops(star, pit_stops, profiles))
    )
    assert (
        len(set(rows(recommendations, "era", "grid_band", "profile")))
        == recommendations.count()
        == 27
    )
    observed = recommendations.filter("entries > 0")
    assert rows(
        observed, "era", "entries", "grid_band", "profile", "stops", "stop_laps"
    ) == sorted(
        (era, entries, "4-10", *strategy)
        for era, entries in zip(ERAS[3:], (12, 16, 12), strict=True)
        for strategy in (("gentle", 1, "30"), ("hard", 5, "25,30,35,40,50"))
    )
    assert set(rows(recommendations, "race_laps")) == {(60,)}
    assert all(
        gain > 0 and margin > 0
        for gain, margin in rows(observed, "expected_gain", "margin")
    )


def test_held_out_seasons_affect_scores_but_not_training(spark):
    baseline, drifted = (
        backtest(*make_synthetic_strategy_data(spark, year), 2009)
        for year in (2020, 2010)
    )
    assert rows(baseline.profiles) == rows(drifted.profiles)
    columns = ("era", "grid_band", "profile", "stops", "lap", "round(expected_gain, 9)")
    assert rows(baseline.advice.selectExpr(*columns)) == rows(
        drifted.advice.selectExpr(*columns)
    )

    ignored, followed = baseline.scores.orderBy("followed").collect()
    assert followed.avg_gain - ignored.avg_gain > 5
    assert (followed.on_time_entries, followed.laps_off) == (
        followed.entries,
        pytest.approx(0),
    )
    assert drifted.scores.filter("followed").first().avg_gain < 0
