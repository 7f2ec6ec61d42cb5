import logging
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from pitwall.plans import load, reports
from pitwall.plans.corrections import (
    REJECTED_UPDATES_TABLE,
    classify_correction_outcome,
    merge_corrections,
)
from pitwall.plans.load import (
    ORPHANED_FACTS_TABLE,
    LoadOptions,
    load_warehouse,
    get_upsert_outcomes,
)
from pitwall.plans.queries import warehouse_upsert_load
from pitwall.quality.reconciliation import compute_race_control_totals
from pitwall.sources.raw import MissingSourceError
from pitwall.sources.store import Store
from pitwall.warehouse.build import build_source_star, write_warehouse
from pitwall.warehouse.facts import rejected_results
from pitwall.warehouse.schema import TABLES
from pitwall.warehouse.star import Star
from tests.archive import (
    ANA,
    BEN,
    BLUE,
    CAI,
    ENGINE,
    FINISHED,
    RED,
    RESULT_COLUMNS,
    UPDATE_COLUMNS,
    make_sources_for_results,
    table,
    write_files,
)
from tests.support import rows

JANUARY = datetime(2025, 1, 1)
MAY = datetime(2025, 5, 1)


def collect_tables(star):
    return {spec.name: rows(star.table(spec.name)) for spec in TABLES}


@pytest.fixture(scope="module")
def loaded(spark, season):
    return load_warehouse(season, Store(spark), LoadOptions(loaded_at=JANUARY))


def test_every_result_is_loaded_or_rejected_with_reason(season, loaded):
    assert loaded.validation.accounting == (8, 1, 1)
    assert loaded.validation.failures == [("row_count", "fact_result", "*", 10, 8)]
    rejected_df = rejected_results(season["results"], loaded.star)
    assert rows(rejected_df, "result_id", "reason", "kept_result_id") == [
        (9, "duplicate", 8),
        (10, "unknown_driver", None),
    ]
    columns = ("result_id", "points", "laps", "pit_stops", "places_gained", "retired")
    assert rows(loaded.star.facts.filter("result_id IN (1, 2, 5, 7)"), *columns) == [
        (1, 25, 0, 2, 0, False),
        (2, 18, 0, 0, 1, False),
        (5, 25, 0, 1, -1, False),
        (7, 0, 0, 0, -1, True),
    ]


def test_deduplication_keeps_valid_result_over_earlier_invalid_one(spark, season):
    results = [
        (1, 101, ANA, None, 1, 1, 25, FINISHED),
        (2, 101, ANA, RED, 1, 2, 18, FINISHED),
    ]
    sources = season.replacing(results=table(spark, "results", RESULT_COLUMNS, results))
    assert rows(build_source_star(sources).facts, "result_id") == [(2,)]


def test_failed_refresh_commits_nothing_and_can_be_retried(
    spark, season, loaded, monkeypatch
):
    store = Store(spark)
    partial_sources = season.replacing(races=season["races"].filter("race_id > 101"))
    tables_before = collect_tables(write_warehouse(partial_sources, store))

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(load, "stage_facts", raise_connection_error)
        load_warehouse(season, store)
    assert collect_tables(Star(store.snapshot().table)) == tables_before

    star = load_warehouse(season, store, LoadOptions(loaded_at=JANUARY)).star
    assert collect_tables(star) == collect_tables(loaded.star)
    assert rows(
        compute_race_control_totals(star), "race_id", "race_sk", "winner_id"
    ) == [
        (101, 1, ANA),
        (102, 2, BEN),
        (103, 3, CAI),
    ]


def test_upsert_reassigns_surrogate_keys_of_existing_facts(spark, season):
    store = Store(spark)
    write_warehouse(season, store, JANUARY)
    results = [
        (1, 101, CAI, BLUE, 2, 2, 18, FINISHED),
        (2, 101, CAI, BLUE, None, 9, 0, FINISHED),
        (3, 101, 5, RED, 4, 4, 0, FINISHED),
    ]
    batch = season.replacing(
        drivers=table(spark, "drivers", "driver_id", [(4,), (5,), (ANA,), (CAI,)]),
        results=table(spark, "results", RESULT_COLUMNS, results),
    )
    star = load_warehouse(batch, store, LoadOptions(upsert=True, loaded_at=MAY)).star
    first_race_df = star.facts.filter("race_id = 101")
    assert rows(
        first_race_df, "driver_id", "driver_sk", "grid", "finish", "loaded_at"
    ) == [
        (5, 2, 4, 4, MAY),
        (ANA, 3, 1, 1, JANUARY),
        (CAI, 4, None, 9, JANUARY),
    ]
    assert (
        rows(store.snapshot().table(ORPHANED_FACTS_TABLE), "driver_id") == [(BEN,)] * 3
    )


def test_csv_upsert_is_idempotent(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {
            "drivers.csv": "driverId,surname\n1,Aro\n",
            "constructors.csv": "constructorId,name\n1,Red\n",
            "circuits.csv": "circuitId,name\n1,Ring\n",
            "races.csv": "raceId,year,circuitId\n1,1999,1\n1,2023,1\n",
            "status.csv": "statusId,status\n1,Finished\n2,Radiator\n",
            "results.csv": "raceId,driverId,constructorId,statusId\n1,1,1,1\n1,1,1,2\n1,1,1,3\n",
        },
    )
    warehouse_path = str(tmp_path / "warehouse")
    facts_per_run = []
    for _ in range(2):
        facts_df = warehouse_upsert_load(spark, folder, warehouse_path)
        facts_per_run.append(
            rows(Store(spark, warehouse_path).snapshot().table("fact_result"))
        )
    assert rows(facts_df, "season", "pit_stops", "category") == [
        (2023, 0, "Abandono mecanico")
    ]
    assert facts_per_run[0] == facts_per_run[1]


def test_missing_required_sources_raise_and_log_error(spark, tmp_path, caplog):
    folder = write_files(tmp_path, {"drivers.csv": "driverId\n1\n"})
    missing_sources = "constructors, circuits, races, statuses, results"
    with pytest.raises(MissingSourceError, match=missing_sources):
        warehouse_upsert_load(spark, folder)
    assert "The upsert load failed" in caplog.text


def test_missing_optional_sources_fall_back_to_defaults(season, season_star, caplog):
    assert rows(season_star.table("dim_team"), "era") == [
        ("Era hibrida 2014+",),
        (None,),
    ]
    with caplog.at_level(logging.WARNING):
        star = build_source_star(
            season.replacing(pit_stops=None, constructor_results=None)
        )
        assert set(
            rows(star.join(star.facts, "team_era"), "team_era", "pit_stops")
        ) == {("Desconocido", 0)}
    assert "pit_stops was not delivered" in caplog.text


def test_corrections_replace_whole_rows_and_are_idempotent(spark, season):
    updates = [
        (2, 101, ANA, BLUE, None, 5, None, ENGINE),
        (2, 101, ANA, BLUE, None, 5, None, ENGINE),
        (1, 101, ANA, RED, 1, 2, 18, FINISHED),
        (3, 101, ANA, None, 1, 1, 25, FINISHED),
        (4, 103, ANA, RED, 3, 3, 15, FINISHED),
    ]
    updates_df = table(spark, "result_updates", UPDATE_COLUMNS, updates)
    store = Store(spark)
    write_warehouse(season, store, JANUARY)
    facts_df = merge_corrections(store, updates_df, season["pit_stops"], MAY).facts
    ana_df = facts_df.filter(f"driver_id = {ANA}").withColumn(
        "outcome", classify_correction_outcome()
    )
    assert rows(
        ana_df, "race_id", "team_id", "grid", "pit_stops", "loaded_at", "outcome"
    ) == [
        (101, BLUE, None, 2, JANUARY, "updated"),
        (102, RED, 2, 0, JANUARY, "kept"),
        (103, RED, 3, 1, MAY, "inserted"),
    ]
    assert rows(
        merge_corrections(store, updates_df, season["pit_stops"]).facts
    ) == rows(facts_df)
    rejected_df = store.snapshot().table(REJECTED_UPDATES_TABLE)
    assert rows(rejected_df, "update_id", "reason") == [(3, "unknown_team")]


def test_correction_without_pit_stops_preserves_existing_counts(spark, season):
    store = Store(spark)
    write_warehouse(season, store)
    updates_df = table(
        spark, "result_updates", UPDATE_COLUMNS, [(1, 101, ANA, RED, 1, 9, 0, ENGINE)]
    )
    corrected_df = merge_corrections(store, updates_df).facts.filter("update_id = 1")
    assert rows(corrected_df, "finish", "pit_stops") == [(9, 2)]


@pytest.mark.usefixtures("many_tasks")
def test_single_race_correction_prunes_partitions_and_rewrites_one_file(spark):
    results = [
        (race_id, race_id, ANA, RED, 1, 1, 25, FINISHED) for race_id in range(400)
    ]
    store = Store(spark)
    star = write_warehouse(
        make_sources_for_results(spark, results, lambda race_id: 2020 + race_id % 2),
        store,
    )
    files_before = set(star.facts.inputFiles())
    # Corrupt the other season's partition so that the merge fails if it reads any of those files.
    for file in files_before:
        if "season=2021" in file:
            Path(urlparse(file).path).write_bytes(b"unreadable")

    updates_df = table(
        spark, "result_updates", UPDATE_COLUMNS, [(1, 200, ANA, RED, 1, 9, 0, ENGINE)]
    )
    corrected_star = merge_corrections(store, updates_df)
    assert (
        len(files_before) >= 8
        and len(files_before - set(corrected_star.facts.inputFiles())) == 1
    )
    assert rows(corrected_star.facts_of(2020).groupBy("finish").count()) == [
        (1, 199),
        (9, 1),
    ]
    assert sum("season=2021" in path for path in store.snapshot().live_paths()) == 1


def test_partial_batch_upsert_keeps_updates_inserts_and_removes_facts(spark, season):
    store = Store(spark)
    write_warehouse(season, store, JANUARY)
    results = [
        (1, 101, CAI, RED, 2, 2, 18, FINISHED),
        (2, 103, ANA, RED, 3, 3, 15, FINISHED),
    ]
    statuses = [(FINISHED, "Finished"), (2, "Engine"), (ENGINE, "Engine")]
    batch = season.replacing(
        constructors=table(spark, "constructors", "constructor_id", [(0,), (RED,)]),
        statuses=table(spark, "statuses", "status_id status_text", statuses),
        results=table(spark, "results", RESULT_COLUMNS, results),
    )
    star = load_warehouse(batch, store, LoadOptions(upsert=True, loaded_at=MAY)).star
    columns = (
        "race_id",
        "driver_id",
        "outcome",
        "team_sk",
        "retired",
        "loaded_at",
        "reason",
    )
    assert rows(get_upsert_outcomes(store.snapshot()), *columns) == [
        (101, ANA, "kept", 2, False, JANUARY, None),
        (101, BEN, "kept", 2, False, JANUARY, None),
        (101, CAI, "updated", 2, False, JANUARY, None),
        (102, ANA, "kept", 2, False, JANUARY, None),
        (102, BEN, "kept", 2, False, JANUARY, None),
        (102, CAI, "removed", None, False, JANUARY, "unknown_team"),
        (103, ANA, "inserted", 2, False, MAY, None),
        (103, BEN, "removed", None, True, JANUARY, "unknown_status"),
        (103, CAI, "removed", None, False, JANUARY, "unknown_team"),
    ]
    rerun_star = load_warehouse(batch, store, LoadOptions(upsert=True)).star
    assert rows(rerun_star.facts) == rows(star.facts)


def test_corrected_marts_match_full_refresh(spark):
    results = [(year, year, ANA, RED, 1, 1, 25, FINISHED) for year in (2022, 2023)]
    results.append((1, 2023, BEN, BLUE, 2, 2, 18, FINISHED))
    warehouse, marts = Store(spark), Store(spark)
    write_warehouse(
        make_sources_for_results(spark, results, year_of=lambda race_id: race_id),
        warehouse,
    )
    reports.write_reports(warehouse, marts, reports.DASHBOARD_MARTS)
    updates_df = table(
        spark, "result_updates", UPDATE_COLUMNS, [(1, 2023, ANA, RED, 1, 9, 0, ENGINE)]
    )
    pit_stops_df = table(
        spark, "pit_stops", "race_id driver_id stop_no", [(2023, ANA, 1)]
    )

    changes_df = reports.apply_corrections_to_marts(
        warehouse, marts, updates_df, pit_stops_df
    )
    assert rows(changes_df, "team", "points_after", "standing_after") == [
        ("T1", 0, 2),
        ("T2", 18, 1),
    ]
    full_refresh = reports.write_reports(
        warehouse, Store(spark), reports.DASHBOARD_MARTS
    )
    for name in full_refresh.names:
        assert rows(marts.snapshot().table(name)) == rows(full_refresh.table(name))
