"""Test shuffle counts, partition sizes and skew handling in expensive jobs."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pitwall.analytics import on_track, pace
from pitwall.models import pit_strategy, rating
from pitwall.operators import linear, partitions
from pitwall.operators.shaping import literal_table
from pitwall.plans.corrections import merge_corrections
from pitwall.scratch import RollingCheckpoint
from pitwall.sources.store import Store
from pitwall.vocabulary import ERAS
from pitwall.warehouse.build import write_warehouse
from pitwall.warehouse.star import Star
from tests.archive import (
    ANA,
    FINISHED,
    RED,
    UPDATE_COLUMNS,
    make_sources_for_results,
    table,
)
from tests.support import get_executed_plan, rows, settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LAP_COLUMNS = "race_id driver_id lap track_position elapsed_ms"


def get_shuffles(df):
    """Return the partitioning type and keys of each hash or range shuffle in the executed plan."""
    plan = get_executed_plan(df).split("== Initial Plan ==")[0]
    exchanges = re.findall(r"- Exchange (hash|range)partitioning\((.*)\)", plan)
    return [(kind, *re.findall(r"(\w+)#", keys)) for kind, keys in exchanges]


def spy_on(monkeypatch, target, name):
    """Wrap a function in a pass-through spy and return a live list of its positional call args."""
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def test_rating_aggregates_repeated_duels_and_handles_large_teams(spark, monkeypatch):
    pair_df = spark.range(200).selectExpr(
        "id DIV 2 AS race_id",
        "1L AS team_id",
        "id % 2 AS driver_id",
        "int(id % 2) AS finish",
    )
    large_team_df = spark.range(2, 42).selectExpr("0L", "2L", "id", "int(id % 2)")
    facts_df = pair_df.union(large_team_df).selectExpr("*", "false AS retired")
    solver_calls = spy_on(monkeypatch, rating, "solve_fixed_point")
    ratings = rows(
        rating.compute_driver_strength_rating(Star(lambda name: facts_df)).values
    )

    ((nodes, terms, _),) = solver_calls
    assert (nodes.count(), terms.count()) == (42 + 1, 1 + 40)
    assert [row[1:3] for row in ratings] == [
        (100, 0),
        (0, 100),
        *[(20, 0), (0, 20)] * 20,
    ]
    assert [row[3] for row in ratings] == pytest.approx([1.85 / 1.425, 1 / 1.425] * 21)


@pytest.fixture(scope="module")
def reversed_fields(spark, season):
    """Build 4-car and 200-car races, each with one pit stop, whose order reverses in one lap."""
    laps = [
        (race, car, lap, position, None)
        for race, num_cars in ((101, 4), (102, 200))
        for car in range(1, num_cars + 1)
        for lap, position in ((1, car), (2, num_cars + 1 - car), (2, 999))
    ]
    stops = table(
        spark, "pit_stops", "race_id driver_id lap", [(101, 1, 1), (102, 1, 2)]
    )
    return table(spark, "lap_times", LAP_COLUMNS, laps), stops, season["races"]


def test_overtaking_shuffles_laps_once_without_skew(reversed_fields, monkeypatch):
    laps, stops, races = reversed_fields
    monkeypatch.delattr(on_track, "with_running")
    report = on_track.circuit_overtaking(laps.filter("race_id = 101"), stops, races)
    assert get_shuffles(report) == [("hash", "circuit_id", "era"), ("hash", "race_id")]
    assert rows(report, "races", "car_laps", "overtakes") == [(1, 3, 3)]


def test_overtaking_counts_all_overtakes_in_skewed_race(reversed_fields, monkeypatch):
    with_running_calls = spy_on(monkeypatch, on_track, "with_running")
    report = on_track.circuit_overtaking(*reversed_fields)
    assert rows(with_running_calls[0][0].select("race_id").distinct()) == [(102,)]
    assert rows(report, "races", "car_laps", "overtakes") == [
        (2, 3 + 199, 3 + 199 * 99)
    ]


@pytest.fixture(scope="module")
def slowed_fields(spark):
    """Build races of 4, 40 and 20 cars that slow down on laps 4 and 5.

    The 20-car race has a null ID. Each lap also has an exact duplicate and duplicates with
    slower, zero and null times.
    """
    laps = [
        (race, car, lap, None, elapsed_ms)
        for race, num_cars in ((1, 4), (2, 40), (None, 20))
        for car in (None, *range(1, num_cars))
        for lap, ms in ((None, 900), (2, 100), (3, 100), (4, 200), (5, 300), (6, 100))
        for elapsed_ms in (ms + (car or 0) // 2, ms + (car or 0) // 2, 999, 0, None)
    ]
    stops = [
        (1, 1, 4),
        (1, 1, 4),
        (1, None, 5),
        (1, 2, 6),
        (1, 3, None),
        (None, 1, 4),
        (3, 1, 4),
    ]
    return (
        table(spark, "lap_times", LAP_COLUMNS, laps),
        table(spark, "pit_stops", "race_id driver_id lap", stops),
    )


def test_safety_car_periods_shuffle_laps_once_without_skew(slowed_fields, monkeypatch):
    writes = spy_on(monkeypatch, DataFrameWriter, "parquet")
    on_track.safety_car_periods(*slowed_fields)
    lap_dfs = (
        writer._df
        for writer, _ in writes
        if "elapsed_ms" in get_executed_plan(writer._df)
    )
    assert get_shuffles(next(lap_dfs)) == [("hash", "race_id")]


@pytest.mark.parametrize("crowd, whole", [(10_000, [1, 2, None]), (200, [1])])
def test_safety_car_periods_are_unaffected_by_skew(
    slowed_fields, monkeypatch, crowd, whole
):
    monkeypatch.setattr(on_track, "CROWDED_RACE_ROWS", crowd)
    bucket_calls = spy_on(monkeypatch, on_track, "in_buckets")
    assert rows(on_track.safety_car_periods(*slowed_fields)) == [
        (1, 4, 5, 100.5, 300, 2),
        (2, 4, 5, 109.5, 300, 0),
        (None, 4, 5, 104.5, 300, 0),
    ]
    assert rows(bucket_calls[0][0].select("race_id").distinct()) == [
        (race,) for race in whole
    ]


def test_safety_car_periods_are_empty_without_laps(slowed_fields):
    laps, stops = slowed_fields
    assert rows(on_track.safety_car_periods(laps.limit(0), stops)) == []


def test_solver_step_runs_once_without_aggregating_earlier_residuals(
    spark, monkeypatch
):
    constants = spark.range(9).selectExpr("id", "1D AS b", "1D AS leverage")
    ring_edges = spark.range(9).selectExpr(
        "id", "(id + 1) % 9 AS to_id", "0.5D AS weight"
    )
    checkpoint_calls = spy_on(monkeypatch, RollingCheckpoint, "replace")
    with settings(spark, NO_BROADCAST_SETTINGS):
        solution = linear.solve_fixed_point(constants, ring_edges, ["id"])
        ((_, cycle_df),) = checkpoint_calls
        assert (
            get_shuffles(cycle_df).count(("hash", "target")) == linear.STEPS_PER_CYCLE
        )
    steps = re.findall(r"keys=\[target#.*partial_sum.*", get_executed_plan(cycle_df))
    assert {step.count("partial_sum") for step in steps} == {1}
    assert [x for _, x in rows(solution.values)] == pytest.approx([2] * 9)


def test_upsert_shuffles_stored_rows_once(spark, monkeypatch):
    schema = "key int, season int, version int, value string, stamp int"
    stored = [
        (1, 1, None, "a", 0),
        (2, 1, 5, "b", 0),
        (3, None, 1, "c", 0),
        (4, None, 1, "d", 0),
    ]
    incoming = [
        (1, 1, 2, None, 1),
        (2, 1, 5, "x", 1),
        (3, None, 2, "y", 1),
        (5, 1, 1, "z", 1),
    ]
    txn = Store(spark).begin()
    txn.replace("t", literal_table(spark, stored, schema), ["season"], ["key"])
    writes = spy_on(monkeypatch, DataFrameWriter, "parquet")
    batch_df = literal_table(spark, incoming, schema)
    txn.upsert("t", batch_df, ["key"], version="version", preserve=["stamp"])
    assert get_shuffles(writes[-1][0]._df) == [("range", "season", "key")]
    assert rows(txn.table("t")) == [
        (1, 1, 2, None, 0),
        (2, 1, 5, "b", 0),
        (3, None, 2, "y", 0),
        (4, None, 1, "d", 0),
        (5, 1, 1, "z", 1),
    ]


def test_warehouse_load_shuffles_facts_once(spark, season, season_star, monkeypatch):
    writes = spy_on(monkeypatch, DataFrameWriter, "parquet")
    stored_star = write_warehouse(season, Store(spark))
    fact_shuffle = ("range", "season", "race_id", "driver_id")
    stop_count_shuffle = ("hash", "race_id", "driver_id")
    assert get_shuffles(writes[-1][0]._df) == [fact_shuffle, stop_count_shuffle]
    assert rows(stored_star.facts, *season_star.facts.columns) == rows(
        season_star.facts
    )


def test_lap_surrogate_keys_are_assigned_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    num_laps = 100 * spark.sparkContext.defaultParallelism
    laps = spark.range(2 * num_laps).selectExpr(
        f"id % {num_laps} DIV 10 AS race_id",
        "id % 10 DIV 5 AS driver_id",
        "int(id % 10) AS lap",
        f"int(id DIV {num_laps}) AS track_position",
        "-id AS elapsed_ms",
    )
    writes = spy_on(monkeypatch, DataFrameWriter, "parquet")
    keyed_df = pace.deduplicate_and_key_laps(laps)
    numbered_df = writes[-1][0]._df
    assert get_shuffles(numbered_df) == [("range", "race_id", "driver_id", "lap")] * 2
    assert max(n for _, n in rows(numbered_df.groupBy("_slice").count())) <= 75
    assert rows(
        keyed_df, "lap_sk", F.expr("10 * race_id + lap"), "track_position", "copies"
    ) == [(i + 1, i, 1, 2) for i in range(num_laps)]
    one_car_df = pace.deduplicate_and_key_laps(laps.withColumn("driver_id", F.lit(1)))
    assert rows(one_car_df, "lap_sk", "race_id", "lap") == rows(
        keyed_df, "lap_sk", "race_id", "lap"
    )


def test_stint_pace_shuffles_laps_once(spark):
    times = [(1, 100), (2, 110), (2, 500), (3, 900), (4, 100), (5, 130), (5, 0)]
    laps = table(
        spark, "lap_times", LAP_COLUMNS, [(1, 1, lap, 1, ms) for lap, ms in times]
    )
    stops = table(spark, "pit_stops", "race_id driver_id lap", [(1, 1, 3)])
    with settings(spark, NO_BROADCAST_SETTINGS):
        stints = pace.stint_pace(laps, stops)
        lap_shuffles = [keys for keys in get_shuffles(stints) if "race_id" in keys]
    assert lap_shuffles == [("hash", "race_id", "driver_id")]
    assert rows(stints, "stint", "mean_ms", "ms_per_lap") == [
        (1, 105, 10),
        (2, 115, 30),
    ]


def test_recommend_strategies_does_not_shuffle_scenarios(spark, monkeypatch):
    strategy_stops = [(1, 1, 30, 2), (2, 1, 20, 0), (2, 2, 40, 0)]
    stops = literal_table(
        spark,
        [(ERAS[-1], 7, "1-3", "hard", 3, 60, *stop) for stop in strategy_stops],
        "era string, circuit_id long, grid_band string, profile string, grid int, laps int, "
        "stops long, ordinal long, lap int, places_gained int",
    )
    writes = spy_on(monkeypatch, DataFrameWriter, "parquet")
    recommendations = pit_strategy.recommend_strategies(stops)
    assert not [keys for keys in get_shuffles(writes[-1][0]._df) if "grid_band" in keys]
    assert set(rows(recommendations, "stops", "stop_laps")) == {(1, "30")}
    assert rows(
        recommendations.filter("entries = 1"), "era", "grid_band", "profile"
    ) == [(ERAS[-1], "1-3", "hard")]


def test_large_load_keeps_partition_size_bounded(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    num_rows = 100 * spark.sparkContext.defaultParallelism
    results = [(n, n // 10, n % 10, 1, 1, 1, 0, FINISHED) for n in range(num_rows)]
    facts_df = write_warehouse(
        make_sources_for_results(spark, results), Store(spark)
    ).facts
    rows_per_file = (
        facts_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(n for _, n in rows(rows_per_file)) <= 75
    assert rows(facts_df, "result_id", "pit_stops") == [(n, 0) for n in range(num_rows)]


def test_fact_load_and_correction_merge_each_shuffle_once(spark, season, monkeypatch):
    store = Store(spark)
    update = (1, 101, ANA, RED, 1, 9, 0, FINISHED)
    writes = spy_on(monkeypatch, DataFrameWriter, "parquet")
    write_warehouse(season.replacing(pit_stops=None), store)
    star = merge_corrections(
        store, table(spark, "result_updates", UPDATE_COLUMNS, [update])
    )
    shuffles = [
        get_shuffles(writer._df) for writer, path in writes if "/fact_result/" in path
    ]
    assert shuffles == [[("range", "season", "race_id", "driver_id")]] * 2
    assert rows(star.facts.dropna(subset="update_id"), "result_id", "finish") == [
        (1, 9)
    ]
