"""Recommended pit stop counts and laps by era, circuit, grid position and driver profile.

Recommendations compare finishers' results for each stop count. They reflect correlation with good
results, not necessarily causation; ``entries`` gives the sample size.
"""

from bisect import bisect_left
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.measures import build_sum_aggregates
from pitwall.analytics.pace import stint_pace
from pitwall.functions.labels import bucket_ranges, era_of
from pitwall.operators.distributions import Distribution
from pitwall.operators.joins import join_group_summary, lookup_join
from pitwall.operators.partitions import in_buckets
from pitwall.operators.ranking import top_rows
from pitwall.operators.running import GroupTotal, RunningTotal, with_running
from pitwall.operators.shaping import (
    conform_columns,
    with_columns,
    summarise,
    value_counts,
)
from pitwall.scratch import materialize
from pitwall.vocabulary import ERA_LAST_YEARS, ERAS, FIRST_PIT_STOP_SEASON
from pitwall.warehouse.schema import DIM_RACE, FACT_KEY
from pitwall.warehouse.star import Star

GRID_BANDS = ("1-3", "4-10", "11+")
GRID_BAND_UPPER_BOUNDS = (3, 10)
# Pseudo-count used to shrink each estimate towards that of its parent group.
PRIOR_ENTRIES = 10

PROFILES = ("gentle", "hard", "unknown")
SCENARIO_KEY = ["era", "circuit_id", "grid_band", "profile"]

_ERAS_WITH_STOPS = ERAS[bisect_left(ERA_LAST_YEARS, FIRST_PIT_STOP_SEASON) :]
# Identifies a stop by its strategy's total stop count and its ordinal within that strategy.
_STOP_KEY = ["stops", "ordinal"]
# Aggregates for one such stop over a group of races. Timing is a fraction of the race distance.
_STRATEGY_AGGREGATES = {
    "entries": "count(*)",
    "gains": "sum(gain)",
    "weights": "sum(weight)",
    "timings": "sum(weight * lap / laps)",
}


class BacktestResult(NamedTuple):
    """Profiles and recommendations from the training seasons, with scores on the later ones."""

    profiles: DataFrame
    advice: DataFrame
    scores: DataFrame


def build_driver_profiles(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Assign each driver with lap times a tyre ``profile``: ``hard``, ``gentle`` or ``unknown``.

    A driver is ``hard`` on tyres if most of their laps are in stints that lose pace faster than the
    median stint. Short stints therefore carry little weight, and one stoppage cannot set a profile.
    """
    degradation = "floor(ms_per_lap + 1e-6) AS ms_lost"
    stints = materialize(
        stint_pace(lap_times, pit_stops).selectExpr("driver_id", "laps", degradation)
    )
    median_degradation = (
        Distribution(stints, "ms_lost").quantiles(typical=0.5).select("typical")
    )
    drivers = summarise(
        join_group_summary(stints, median_degradation, ()),
        ["driver_id"],
        stints="count(*)",
        fading_stints="count_if(ms_lost > typical)",
        balance="sum(if(ms_lost > typical, laps, -laps)) FILTER (WHERE ms_lost IS NOT NULL)",
    )
    profile = "CASE WHEN balance > 0 THEN 'hard' WHEN balance <= 0 THEN 'gentle' ELSE 'unknown' END"
    return with_columns(drivers, profile=profile).drop("balance")


def get_finisher_stops(
    star: Star, pit_stops: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per stop a finisher made before their last lap, with no cap on stop count.

    Rows have the entry's ``SCENARIO_KEY`` and ``stops``, and the stop's ``ordinal`` and ``lap``.
    """
    finishers = star.facts.filter(
        f"NOT retired AND grid > 0 AND places_gained IS NOT NULL AND season >= {FIRST_PIT_STOP_SEASON}"
    ).select(*FACT_KEY, "season", "circuit_id", "grid", "laps", "places_gained")
    stop_laps = pit_stops.filter("lap > 0").select(*FACT_KEY, "lap").distinct()
    enriched_finishers = with_columns(
        join_group_summary(
            finishers, profiles.select("driver_id", "profile"), ["driver_id"]
        ),
        grid_band=bucket_ranges(
            F.col("grid"), GRID_BAND_UPPER_BOUNDS, GRID_BANDS, None
        ),
        profile="coalesce(profile, 'unknown')",
        era=era_of(),
        one="1",
    )
    valid_stops = join_group_summary(
        stop_laps, enriched_finishers, FACT_KEY, "inner"
    ).filter("lap < laps")
    counts = {"ordinal": RunningTotal("one"), "stops": GroupTotal("one")}
    return materialize(
        with_running(valid_stops, FACT_KEY, ["lap"], **counts).drop("one")
    )


def recommend_strategies(stops: DataFrame) -> DataFrame:
    """Recommend stops and laps per ``SCENARIO_KEY`` for the circuits in ``get_finisher_stops``.

    A scenario's ``expected_gain`` is shrunk towards the circuit's estimate for that stop count plus
    the effects of era and entrant type. The circuit's estimate is in turn shrunk towards the global
    one, so a small, noisy sample cannot dominate. ``margin`` is the lead over the next best strategy
    observed at the circuit. Laps come from the mean fraction of the race at which each stop was
    made, with similar shrinkage and more weight on successful races.
    """
    strategies = summarise(
        _select_recommended_stops(stops),
        [*SCENARIO_KEY, "stops", "race_laps", "expected_gain", "margin", "entries"],
        first_stop_lap="min(lap)",
        stop_laps="array_join(array_sort(collect_list(lap)), ',')",
    )
    return conform_columns(
        strategies,
        "era string, circuit_id bigint, grid_band string, profile string, stops int, "
        "first_stop_lap int, stop_laps string, race_laps int, expected_gain double, "
        "margin double, entries bigint",
    )


def backtest(
    star: Star,
    lap_times: DataFrame,
    pit_stops: DataFrame,
    last_training_season: int,
    tolerance_laps: int = 3,
) -> BacktestResult:
    """Fit profiles, baselines and recommendations on the training seasons only; score the rest.

    An entry ``followed`` the recommendation if its stop count matched. For those entries,
    ``laps_off`` is the mean absolute deviation from the recommended laps, and ``on_time`` means
    every stop was within ``tolerance_laps``.
    """
    is_training = F.col("season") <= last_training_season
    training_races = star.key_table(DIM_RACE.name).filter(is_training).select("race_id")
    profiles = build_driver_profiles(
        lookup_join(lap_times, training_races, "race_id"), pit_stops
    )
    stops = get_finisher_stops(star, pit_stops, profiles)
    training_stops = stops.filter(is_training)
    recommendations = _select_recommended_stops(training_stops)

    test_stops = _with_gain(stops.filter(~is_training), training_stops)
    strategies = recommendations.filter("ordinal = 1").selectExpr(
        *SCENARIO_KEY, "stops AS advised"
    )
    timings = recommendations.select(*SCENARIO_KEY, *_STOP_KEY, "timing")
    joined = join_group_summary(
        join_group_summary(test_stops, strategies, SCENARIO_KEY, "inner"),
        timings,
        [*SCENARIO_KEY, *_STOP_KEY],
    )
    entries = summarise(
        with_columns(
            joined, followed="stops = advised", off="abs(lap - timing * laps)"
        ),
        [*FACT_KEY, "followed", "gain"],
        laps_off="avg(off)",
        on_time=f"max(off) <= {tolerance_laps:d}",
    )
    scores = summarise(
        entries,
        ["followed"],
        entries="count(*)",
        avg_gain="avg(gain)",
        standard_error="stddev(gain) / sqrt(count(*))",
        laps_off="avg(laps_off)",
        on_time_entries="count_if(on_time)",
        on_time_gain="avg(gain) FILTER (WHERE on_time)",
    )
    return BacktestResult(profiles, recommendations, scores)


def _with_gain(stops: DataFrame, training_stops: DataFrame) -> DataFrame:
    """Add ``gain``: places gained minus the mean for that grid position in ``training_stops``.

    The baseline comes from the same era, falling back to all eras where that is unavailable.
    """
    entries = training_stops.filter("ordinal = 1")
    for name, group_keys in (("in_era", ["era", "grid"]), ("ever", ["grid"])):
        baseline = materialize(
            summarise(entries, group_keys, **{name: "avg(places_gained)"})
        )
        stops = join_group_summary(stops, baseline, group_keys)
    return with_columns(stops, gain="places_gained - coalesce(in_era, ever, 0)")


def _select_recommended_stops(stops: DataFrame) -> DataFrame:
    """Return one row per stop of the best strategy for each scenario."""
    strategies = summarise(
        _options(stops),
        [*SCENARIO_KEY, "stops"],
        entries="max(entries) FILTER (WHERE ordinal = 1)",
        expected_gain="max(expected_gain) FILTER (WHERE ordinal = 1)",
        schedule="collect_list(struct(ordinal, timing))",
    )
    top_two = top_rows(strategies, SCENARIO_KEY, ["expected_gain desc", "stops"], 2)
    runner_up_gain = f"lead(expected_gain) OVER (PARTITION BY {', '.join(SCENARIO_KEY)} ORDER BY place)"
    best_strategies = with_columns(
        top_two, margin=f"expected_gain - {runner_up_gain}"
    ).filter("place = 1")
    # Use the modal lap count, which is robust to outliers.
    race_lengths = summarise(
        value_counts(stops.filter("ordinal = 1"), "laps", ["circuit_id"]),
        ["circuit_id"],
        race_laps="max_by(value, struct(n, value))",
    )
    exploded = best_strategies.join(race_lengths, "circuit_id").selectExpr(
        "*", "inline(schedule)"
    )
    recommendations = exploded.drop("place", "schedule")
    return materialize(
        with_columns(recommendations, lap="greatest(1, int(round(timing * race_laps)))")
    )


def _options(stops: DataFrame) -> DataFrame:
    """Estimate gain and timing per scenario for each stop of each strategy observed at a circuit.

    The aggregates are shuffled by circuit before being exploded into the far more numerous scenarios.
    """
    weighted = with_columns(
        _with_gain(stops, stops), weight="1 / (1 + exp(-greatest(gain, -10)))"
    )
    scenario_stats = materialize(
        summarise(weighted, [*SCENARIO_KEY, *_STOP_KEY], **_STRATEGY_AGGREGATES)
    )

    def explode_values(values: tuple[str, ...]) -> Column:
        return F.explode(F.lit(list(values)))

    global_priors = summarise(
        scenario_stats, _STOP_KEY, **build_sum_aggregates(_STRATEGY_AGGREGATES)
    ).selectExpr(*_STOP_KEY, f"{_shrink_to_prior('gains', 'entries', '0')} AS wider")
    stats_with_priors = join_group_summary(
        scenario_stats, materialize(global_priors), _STOP_KEY
    )
    # The collected list is bounded: a stop has at most one cell per era, grid band and profile.
    circuit_stats = summarise(
        in_buckets(stats_with_priors, ["circuit_id"], scenario_stats.count()),
        ["circuit_id", *_STOP_KEY],
        **build_sum_aggregates(_STRATEGY_AGGREGATES),
        wider="max(wider)",
        cells=F.collect_list(
            F.struct("era", "grid_band", "profile", *_STRATEGY_AGGREGATES)
        ),
    )
    circuit_estimates = with_columns(
        circuit_stats,
        gain=_shrink_to_prior("gains", "entries", "wider"),
        timing="timings / weights",
    )
    entrant_types = circuit_estimates.withColumn(
        "grid_band", explode_values(GRID_BANDS)
    ).withColumn("profile", explode_values(PROFILES))
    entrant_estimates = _with_level_estimates(
        entrant_types, "entrant", "grid_band", "profile"
    )
    scenarios = with_columns(
        _with_level_estimates(
            entrant_estimates.withColumn("era", explode_values(_ERAS_WITH_STOPS)),
            "era",
            "era",
        ),
        gain="era_gain + entrant_gain - gain",
        timing="(era_timing + entrant_timing) / 2",
    )
    return _with_level_estimates(
        scenarios, "own", "era", "grid_band", "profile"
    ).selectExpr(
        *SCENARIO_KEY,
        *_STOP_KEY,
        "bigint(entries) AS entries",
        "own_gain AS expected_gain",
        "own_timing AS timing",
    )


def _with_level_estimates(priors: DataFrame, level: str, *group_keys: str) -> DataFrame:
    """Add ``<level>_gain`` and ``<level>_timing`` from the ``cells`` matching on ``group_keys``."""
    matches_group = " AND ".join(f"cell.{name} = {name}" for name in group_keys)
    sums = {
        name: f"aggregate(own, 0D, (total, cell) -> total + cell.{name})"
        for name in _STRATEGY_AGGREGATES
    }
    estimates = {
        f"{level}_gain": _shrink_to_prior("gains", "entries", "gain"),
        f"{level}_timing": _shrink_to_prior("timings", "weights", "timing"),
    }
    return with_columns(
        with_columns(
            with_columns(priors, own=f"filter(cells, cell -> {matches_group})"), **sums
        ),
        **estimates,
    )


def _shrink_to_prior(total: str, count: str, prior: str) -> str:
    numerator = f"coalesce({total}, 0) + {PRIOR_ENTRIES} * {prior}"
    return f"({numerator}) / (coalesce({count}, 0) + {PRIOR_ENTRIES})"
