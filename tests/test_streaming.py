"""Test streaming jobs with late and duplicate rows, restarting after each input file."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pitwall.plans.corrections import REJECTED_UPDATES_TABLE
from pitwall.sources.store import Transaction, Store
from pitwall.streaming import deliveries
from pitwall.streaming.corrections import (
    CORRECTION_ACTIVITY_TABLE,
    start_correction_activity,
    start_fact_upsert,
)
from pitwall.streaming.deliveries import compute_delivery_totals, start_delivery_ingest
from pitwall.streaming.lap_board import lap_board, start_lap_board
from pitwall.streaming.runner import start_job, read_table_stream
from pitwall.streaming.standings import TEAM_STANDINGS_TABLE, start_team_standings
from pitwall.warehouse.build import build_source_star, write_warehouse
from tests.archive import (
    ANA,
    BEN,
    BLUE,
    FINISHED,
    NOBODY,
    RED,
    RESULT_COLUMNS,
    UPDATE_COLUMNS,
    make_sources_for_results,
    table,
    write_files,
)
from tests.support import rows


@pytest.fixture
def store(spark):
    return Store(spark)


@pytest.fixture
def land(spark, tmp_path):
    """Provide a helper that appends rows to a landing directory and reads it as a stream."""

    def append_and_stream(name, columns, values):
        table(spark, name, columns, values).write.mode("append").parquet(str(tmp_path))
        return read_table_stream(spark, str(tmp_path), name)

    return append_and_stream


def crash_after_commit(monkeypatch, start_query):
    """Run a query that fails after the store commit but before Spark's checkpoint commit."""
    original_commit = Transaction.commit

    def commit_and_crash(txn):
        original_commit(txn)
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Transaction, "commit", commit_and_crash)
        start_query().awaitTermination()


def test_out_of_order_update_does_not_overwrite_newer_update(season, store, land):
    write_warehouse(season, store)
    newer = (5, 101, ANA, BLUE, 1, 7, 6, FINISHED)
    older = (4, 101, ANA, RED, 1, 2, 18, FINISHED)
    invalid = (6, 101, NOBODY, RED, 1, 2, 18, FINISHED)
    for batch in ([newer, invalid], [older, invalid]):
        start_fact_upsert(
            land("result_updates", UPDATE_COLUMNS, batch), store
        ).awaitTermination()
    snapshot = store.snapshot()
    facts = rows(snapshot.table("fact_result"), "update_id", "team_id", "finish")
    assert len(facts) == 8 and facts[0] == (5, BLUE, 7) and facts[1][0] is None
    assert rows(snapshot.table(REJECTED_UPDATES_TABLE), "update_id") == [(6,)]


def test_late_result_with_lower_id_reassigns_team_points(season_star, store, land):
    def ingest_and_get_standings(batch):
        results = land("results", RESULT_COLUMNS, batch)
        start_team_standings(results, season_star, store).awaitTermination()
        return rows(store.snapshot().table(TEAM_STANDINGS_TABLE).drop("season"))

    assert ingest_and_get_standings(
        [
            (5, 101, ANA, BLUE, 1, 1, 25, FINISHED),
            (6, 101, BEN, RED, 2, 2, 18, FINISHED),
        ]
    ) == [(RED, 1, 18, 0, 1, 2), (BLUE, 1, 25, 1, 1, 1)]
    assert ingest_and_get_standings(
        [
            (1, 101, BEN, None, 2, 1, 25, FINISHED),
            (2, 101, ANA, RED, 1, 4, 12, FINISHED),
            (7, 101, BEN, BLUE, 2, 1, 25, FINISHED),
        ]
    ) == [(RED, 2, 30, 0, 1, 1)]


def test_file_is_ingested_exactly_once_on_batch_replay(store, tmp_path, monkeypatch):
    # The malformed line is synthetic test data.
    initial_files = {
        "1/results.csv": 'raceId,points\n1,2.5\n1,NA\n"cut of\n',
        "1/results_old.csv": "raceId\n1\n",
    }
    folder = write_files(tmp_path, initial_files)
    assert rows(compute_delivery_totals(store.snapshot())) == []
    crash_after_commit(monkeypatch, lambda: start_delivery_ingest(folder, store))
    new_files = {
        "2/results.csv": "points,raceId\n4,7\n4,8\n",
        "3/results.csv": "raceId\n",
    }
    write_files(tmp_path, new_files)
    start_delivery_ingest(folder, store).awaitTermination()
    assert rows(compute_delivery_totals(store.snapshot())) == [
        ("1", 2, 1, 1, 2.5),
        ("2", 2, 0, 2, 8.0),
    ]


def test_hourly_activity_includes_late_updates_and_ignores_duplicates(store, land):
    noon = datetime(2025, 1, 1, 12)
    minute = timedelta(minutes=1)
    march = datetime(2025, 3, 1)
    on_time = (1, noon, noon + 10 * minute, 101, ANA)
    late = (2, noon + 59 * minute, march, None, ANA)
    for batch in ([on_time, (3, march, march, 101, ANA)], [late, on_time]):
        updates = land(
            "result_updates", "update_id issued_at received_at race_id driver_id", batch
        )
        start_correction_activity(updates, store).awaitTermination()
    assert rows(store.snapshot().table(CORRECTION_ACTIVITY_TABLE)) == [
        (noon, 2, 1, 1, march),
        (march, 1, 0, 0, march),
    ]


def test_lap_board_handles_crash_duplicates_and_out_of_order_laps(
    store, land, monkeypatch
):
    columns = "race_id driver_id lap track_position elapsed_ms"
    first_batch = [(1, ANA, 65, None, 80), (1, ANA, 64, 1, 0), (1, BEN, 1, None, None)]
    second_batch = [(1, ANA, 65, 3, 99), (1, ANA, 1, 2, 80), (1, ANA, 64, 1, 0)]
    laps = land("lap_times", columns, first_batch)
    crash_after_commit(monkeypatch, lambda: start_lap_board(laps, store))
    start_lap_board(land("lap_times", columns, second_batch), store).awaitTermination()
    assert rows(lap_board(store.snapshot())) == [
        (1, ANA, 3, 65, 3, 80, 1),
        (1, BEN, 1, 1, None, None, None),
    ]


def test_file_is_ingested_exactly_once_after_checkpoint_loss(
    store, tmp_path, monkeypatch
):
    folder = write_files(tmp_path, {"1/results.csv": "raceId\n1\n"})
    start_delivery_ingest(folder, store).awaitTermination()
    write_files(tmp_path, {"2/results.csv": "raceId\n2\n"})
    # Simulate checkpoint loss by restarting the job under a different name.
    monkeypatch.setattr(
        deliveries, "start_job", lambda name, *args: start_job("afresh", *args)
    )
    start_delivery_ingest(folder, store).awaitTermination()
    first, second = rows(store.snapshot().table("results"), "race_id", "line_id")
    assert (first[0], second[0]) == (1, 2) and first[1] < second[1]


def test_batch_replay_is_idempotent_without_stateful_operators(
    store, land, monkeypatch
):
    noon = datetime(2025, 1, 1, 12)
    updates = land(
        "result_updates", "update_id issued_at received_at", [(1, noon, noon)]
    )
    crash_after_commit(monkeypatch, lambda: start_correction_activity(updates, store))
    query = start_correction_activity(updates, store)
    query.awaitTermination()
    assert rows(store.snapshot().table(CORRECTION_ACTIVITY_TABLE)) == [
        (noon, 1, 0, 1, noon)
    ]
    assert query.lastProgress.stateOperators == []


def test_results_batch_rewrites_only_affected_season_partitions(spark, store, land):
    results = [(year, year, ANA, RED, 1, 1, 25, FINISHED) for year in (2021, 2022)]
    late_results = [(1, 2022, ANA, BLUE, 1, 1, 25, FINISHED)]
    star = build_source_star(
        make_sources_for_results(
            spark, results + late_results, year_of=lambda race: race
        )
    )
    files = []
    for batch in (results, late_results):
        start_team_standings(
            land("results", RESULT_COLUMNS, batch), star, store
        ).awaitTermination()
        snapshot = store.snapshot()
        files.append(
            {
                file
                for name in snapshot.names
                for file in snapshot.table(name).inputFiles()
            }
        )
    assert (
        files[0] & files[1]
        == {file for file in files[0] if "season=2021" in file}
        != set()
    )
    assert rows(snapshot.table(TEAM_STANDINGS_TABLE), "season", "team_id") == [
        (2021, RED),
        (2022, BLUE),
    ]
