"""Lap, stint and qualifying pace reports built from the timing tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.times import parse_lap_time
from pitwall.operators.distributions import summarise_with_medians, trim_quantiles
from pitwall.operators.joins import join_group_summary
from pitwall.operators.partitions import in_buckets, range_partition
from pitwall.operators.running import Rank, RunningMinimum, surrogate_key, with_running
from pitwall.operators.shaping import conform_columns, with_columns, summarise
from pitwall.operators.versions import deduplicate
from pitwall.warehouse.schema import FACT_KEY
from pitwall.warehouse.star import Star

LAP_KEY = [*FACT_KEY, "lap"]


def deduplicate_and_key_laps(lap_times: DataFrame) -> DataFrame:
    """Deduplicate by race, driver and lap, and assign a dense surrogate key in that order.

    Time and position both come from the fastest record. ``copies`` is the input row count per key.
    """
    # Encode (time, position), nulls last, as one number. Comparing structs would force a sort.
    time_key = f"coalesce(CAST(elapsed_ms AS decimal(19)), {2**63}BD)"
    sort_key = f"{time_key} * {2**33}BD + coalesce(bigint(track_position), {2**31})"
    row_count = lap_times.count()
    laps = summarise(
        range_partition(lap_times, LAP_KEY, row_count),
        LAP_KEY,
        track_position=f"min_by(track_position, {sort_key})",
        seconds="min(elapsed_ms) / 1000",
        copies="count(*)",
    )
    return surrogate_key(laps, LAP_KEY, "lap_sk", row_count)


def trimmed_lap_pace(
    lap_times: DataFrame, low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Compute pace per race and driver, over laps between two exact quantiles of all lap times."""
    pace = summarise_with_medians(
        trim_quantiles(lap_times, "elapsed_ms", low, high),
        FACT_KEY,
        {"median_ms": "elapsed_ms"},
        laps="count(*)",
        best_ms="min(elapsed_ms)",
        mean_ms="avg(elapsed_ms)",
    )
    ranked = with_running(
        pace,
        ["race_id"],
        ["median_ms"],
        spread=["driver_id"],
        quickest=RunningMinimum("median_ms"),
        pace_rank=Rank(["median_ms"]),
    )
    return conform_columns(
        with_columns(ranked, gap_ms="median_ms - quickest"),
        "race_id bigint, driver_id bigint, laps bigint, best_ms bigint, mean_ms double, "
        "median_ms double, gap_ms double, pace_rank int",
    )


def get_valid_lap_times(lap_times: DataFrame) -> DataFrame:
    """Return the minimum positive time as ``ms`` for each race, driver and lap that has one."""
    return summarise(lap_times.filter("elapsed_ms > 0"), LAP_KEY, ms="min(elapsed_ms)")


def stint_pace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Compute each stint's mean lap time and least-squares slope (``ms_per_lap``).

    Laps that end in a pit stop are excluded.
    """
    # One shuffle by race and driver serves the lap deduplication, join and stint aggregation.
    row_count = lap_times.count()
    stop_key = ["stop_race", "stop_driver"]
    laps = get_valid_lap_times(in_buckets(lap_times, FACT_KEY, row_count))
    # Sort only the distinct stop laps, then range-join the much larger lap table to the intervals.
    stop_window = Window.partitionBy(*stop_key).orderBy("stop_lap")
    stint_intervals = (
        in_buckets(
            pit_stops.select(*LAP_KEY).toDF(*stop_key, "stop_lap"), stop_key, row_count
        )
        .dropna()
        .distinct()
        .withColumns(
            {
                "stops_made": F.row_number().over(stop_window),
                "next_stop": F.lead("stop_lap").over(stop_window),
            }
        )
    )
    join_condition = F.expr(
        "race_id = stop_race AND driver_id = stop_driver "
        "AND lap >= stop_lap AND (next_stop IS NULL OR lap < next_stop)"
    )
    return summarise(
        laps.join(stint_intervals, join_condition, "left").filter(
            "NOT lap <=> stop_lap"
        ),
        [*FACT_KEY, F.expr("1 + coalesce(stops_made, 0) AS stint")],
        first_lap="min(lap)",
        last_lap="max(lap)",
        laps="count(*)",
        mean_ms="avg(ms)",
        ms_per_lap="regr_slope(ms, lap)",
    )


def compare_qualifying_to_result(star: Star, qualifying: DataFrame) -> DataFrame:
    """Return each driver's best qualifying time, gap to the fastest, grid position and finish.

    ``grid_drop`` is the number of positions lost between qualifying and the start.
    """
    session_times = (parse_lap_time(F.col(session)) for session in ("q1", "q2", "q3"))
    best_times = qualifying.dropna(subset=FACT_KEY).select(
        *FACT_KEY,
        "qualify_id",
        "qualifying_position",
        F.least(*session_times).alias("best_ms"),
    )
    entries = deduplicate(best_times, FACT_KEY, "qualify_id")
    pole_times = summarise(entries, ["race_id"], pole_ms="min(best_ms)")
    with_results = entries.join(
        star.facts.select(*FACT_KEY, "grid", "finish"), FACT_KEY, "left"
    )
    return join_group_summary(with_results, pole_times, ["race_id"]).selectExpr(
        *FACT_KEY,
        "qualifying_position",
        "best_ms",
        "best_ms - pole_ms AS gap_ms",
        "grid",
        "finish",
        "if(grid > 0, try_subtract(grid, qualifying_position), NULL) AS grid_drop",
    )
