"""Lap-level reports on overtakes and safety car periods."""

from fractions import Fraction

from pyspark.sql import DataFrame

from pitwall.analytics.pace import LAP_KEY, get_valid_lap_times
from pitwall.functions.labels import era_of
from pitwall.operators.distributions import Distribution
from pitwall.operators.joins import join_group_summary, semi_join, lookup_join
from pitwall.operators.partitions import in_buckets
from pitwall.operators.ranking import rank_within
from pitwall.operators.running import RunningTotal, with_running
from pitwall.operators.shaping import with_columns, summarise, union_all
from pitwall.scratch import materialize
from pitwall.warehouse.schema import FACT_KEY

# Skew thresholds: a race exceeding the per-lap or total row count is split across several tasks.
LARGE_LAP_ROW_THRESHOLD = 128
CROWDED_RACE_ROWS = 100_000

_RACE_LAP_KEY = ["race_id", "lap"]


def circuit_overtaking(
    lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame
) -> DataFrame:
    """Count overtakes per circuit and era, over laps that at least two cars ran without pitting.

    A car that pits or retires is excluded from that lap, so the positions it loses are not counted.
    """
    positions = _get_lap_positions(lap_times, pit_stops)
    race_sizes = materialize(
        summarise(
            summarise(positions, _RACE_LAP_KEY, n="count(*)"),
            ["race_id"],
            size="sum(n)",
            crowded=f"max(n) > {LARGE_LAP_ROW_THRESHOLD} OR sum(n) > {CROWDED_RACE_ROWS}",
        )
    )
    row_count, large_race_count = summarise(
        race_sizes, n="coalesce(sum(size), 0)", crowds="count_if(crowded)"
    ).first()
    if large_race_count:
        large_races = materialize(race_sizes.filter("crowded").select("race_id"))
        regular_totals = _aggregate_regular_races(
            positions.join(large_races, "race_id", "left_anti"), row_count
        )
        race_totals = regular_totals.unionByName(
            _aggregate_large_races(lookup_join(positions, large_races, "race_id"))
        )
    else:
        race_totals = _aggregate_regular_races(positions, row_count)
    race_circuits = races.select(
        "race_id", "circuit_id", era_of("race_year").alias("era")
    )
    return summarise(
        lookup_join(race_totals, race_circuits.dropna(subset="circuit_id"), "race_id"),
        ["circuit_id", "era"],
        races="count(*)",
        car_laps="sum(car_laps)",
        overtakes="sum(overtakes)",
        per_100_laps="100 * sum(overtakes) / sum(car_laps)",
    )


def safety_car_periods(
    lap_times: DataFrame,
    pit_stops: DataFrame,
    slowdown_factor: float = 1.3,
    min_cars: int = 3,
) -> DataFrame:
    """Find consecutive laps whose median time exceeds ``slowdown_factor`` times the race baseline.

    Each lap median requires at least ``min_cars`` cars, and the baseline is the median of the lap
    medians. The first lap is excluded because of its standing start.
    """
    # Scale lap medians by 2 and the race baseline by 4 so that both remain exact integers.
    median_x2 = "cast(middle_below AS decimal(24,0)) + middle_above"
    lap_medians = materialize(
        _compute_median_lap_times(lap_times.filter("lap > 1"))
        .filter(f"size >= {min_cars:d}")
        .selectExpr(*_RACE_LAP_KEY, f"{median_x2} AS field_x2")
    )
    baselines = Distribution(lap_medians, "field_x2", ["race_id"]).quantiles(middle=0.5)
    numerator, denominator = Fraction(str(slowdown_factor)).as_integer_ratio()
    with_baseline = join_group_summary(
        lap_medians,
        baselines.selectExpr("race_id", f"{median_x2} AS normal_x4"),
        ["race_id"],
    )
    slow_laps = materialize(
        with_baseline.filter(f"{2 * denominator} * field_x2 > {numerator} * normal_x4")
    )
    slow_lap_stops = semi_join(pit_stops.select(*LAP_KEY), slow_laps, _RACE_LAP_KEY)
    stop_counts = summarise(slow_lap_stops.distinct(), _RACE_LAP_KEY, stops="count(*)")
    ranked = rank_within(
        slow_laps.join(stop_counts, _RACE_LAP_KEY, "left"),
        ["race_id"],
        ["lap"],
        [],
        "nth",
    )
    # Gaps and islands: lap number minus rank is constant across consecutive laps.
    return summarise(
        with_columns(ranked, spell="lap - nth"),
        ["race_id", "spell"],
        first_lap="min(lap)",
        last_lap="max(lap)",
        normal_ms="double(max(normal_x4)) / 4",
        lost_ms="double(sum(2 * field_x2 - normal_x4)) / 4",
        stops="coalesce(sum(stops), 0)",
    ).drop("spell")


def _compute_median_lap_times(laps: DataFrame) -> DataFrame:
    """Compute the car count (``size``) and median time (``middle``) per race and lap.

    Regular races need a single shuffle by race. Large races are split across partitions.
    """
    race_sizes = materialize(
        summarise(
            laps,
            ["race_id"],
            size="count(*)",
            crowded=f"count(*) > {CROWDED_RACE_ROWS}",
        )
    )
    row_count, large_race_count = summarise(
        race_sizes, n="coalesce(sum(size), 0)", crowds="count_if(crowded)"
    ).first()
    distributions = []
    if large_race_count:
        large_races = materialize(race_sizes.filter("crowded").select("race_id"))
        large_race_laps = join_group_summary(
            laps, large_races, ["race_id"], "left_semi"
        )
        distributions.append(
            Distribution(get_valid_lap_times(large_race_laps), "ms", _RACE_LAP_KEY)
        )
        laps = join_group_summary(laps, large_races, ["race_id"], "left_anti")
    # Double the size estimate: a task buffers its laps once to deduplicate and once to sort.
    bucketed_laps = in_buckets(laps, ["race_id"], 2 * row_count)
    distributions.append(
        Distribution(
            get_valid_lap_times(bucketed_laps), "ms", _RACE_LAP_KEY, small_groups=True
        )
    )
    return union_all(
        distribution.quantiles(middle=0.5) for distribution in distributions
    )


def _get_lap_positions(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Return end-of-lap positions. Pit stops use sentinel position 0, which takes precedence."""
    positions = lap_times.selectExpr(*LAP_KEY, "track_position AS position").filter(
        "position > 0"
    )
    return positions.union(pit_stops.dropna(subset="lap").selectExpr(*LAP_KEY, "0"))


def _get_position_transitions(positions: DataFrame) -> DataFrame:
    """Return positions ``before`` and ``after`` each lap, excluding pit in-laps and out-laps."""
    lap_boundaries = positions.selectExpr(
        *FACT_KEY,
        "stack(2, bigint(lap), NULL, position, lap + 1L, position, NULL) AS (lap, before, after)",
    )
    transitions = summarise(
        lap_boundaries, LAP_KEY, before="min(before)", after="min(after)"
    )
    return transitions.filter("before > 0 AND after > 0")


def _aggregate_regular_races(positions: DataFrame, size: int) -> DataFrame:
    """Compute ``car_laps`` and ``overtakes`` per race with a single shuffle by race."""
    transitions = _get_position_transitions(in_buckets(positions, ["race_id"], size))
    cars_by_lap = summarise(
        transitions, _RACE_LAP_KEY, cars="collect_list(struct(before, after))"
    )
    passed_cars = (
        "filter(cars, other -> other.before < car.before AND other.after > car.after)"
    )
    return summarise(
        cars_by_lap.filter("size(cars) > 1"),
        ["race_id"],
        car_laps="sum(size(cars))",
        overtakes=f"sum(aggregate(cars, 0, (so_far, car) -> so_far + size({passed_cars})))",
    )


def _aggregate_large_races(positions: DataFrame) -> DataFrame:
    """Compute ``car_laps`` and ``overtakes`` per race without holding a whole lap in one task."""
    transitions = materialize(_get_position_transitions(positions))
    multi_car_laps = materialize(
        summarise(
            transitions,
            _RACE_LAP_KEY,
            cars="count(*)",
            leader="min(before)",
            span="max(before) - min(before)",
        ).filter("cars > 1")
    )
    overtakes = _count_overtakes(
        join_group_summary(transitions, multi_car_laps, _RACE_LAP_KEY, "inner")
    )
    return summarise(multi_car_laps, ["race_id"], car_laps="sum(cars)").join(
        overtakes, "race_id"
    )


def _count_overtakes(transitions: DataFrame) -> DataFrame:
    """Count overtakes per race as position inversions within each lap, without enumerating pairs.

    Two distinct start-of-lap positions share a binary prefix, followed by a 0 for the car ahead and
    a 1 for the car behind. When cars with the same prefix are sorted by end-of-lap position, each
    car with a 0 bit was therefore overtaken by exactly the preceding cars with a 1 bit.
    """
    per_bit = transitions.selectExpr(
        *LAP_KEY,
        "after",
        "before - leader AS gap",
        "explode(sequence(0, length(bin(span)) - 1)) AS bit",
    ).selectExpr(
        *LAP_KEY,
        "after",
        "bit",
        "shiftright(gap, bit + 1) AS prefix",
        "bit_get(gap, bit) AS behind",
    )
    running_counts = with_running(
        per_bit,
        [*_RACE_LAP_KEY, "bit", "prefix"],
        ["after", "behind"],
        spread=["driver_id"],
        passed_by=RunningTotal("behind"),
    )
    return summarise(
        running_counts, ["race_id"], overtakes="sum(if(behind = 0, passed_by, 0))"
    )
