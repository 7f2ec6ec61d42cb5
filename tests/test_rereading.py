"""Test that correction and reporting jobs avoid redundant table scans."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from pitwall.analytics import championship, teams
from pitwall.plans import reports
from pitwall.plans.corrections import REJECTED_UPDATES_TABLE, merge_corrections
from pitwall.sources.store import Store
from pitwall.warehouse.build import build_source_star, write_warehouse
from pitwall.warehouse.facts import build_facts
from pitwall.warehouse.schema import DIMENSIONS
from tests.archive import (
    ANA,
    BEN,
    BLUE,
    CAI,
    ENGINE,
    FINISHED,
    NOBODY,
    RED,
    RESULT_COLUMNS,
    UPDATE_COLUMNS,
    make_sources_for_results,
    table,
)
from tests.support import rows, settings


@pytest.fixture
def scans(spark, monkeypatch):
    """Capture the file scans in the physical plan of every subsequent Parquet write."""
    captured_scans = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        captured_scans.extend(re.findall(r"FileScan .*", plan))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield captured_scans


def test_corrections_read_each_dimension_once(spark, season, scans):
    store = Store(spark)
    update = (1, 101, ANA, RED, 1, 9, 0, FINISHED)
    write_warehouse(season, store)
    scans.clear()
    merge_corrections(store, table(spark, "result_updates", UPDATE_COLUMNS, [update]))
    assert [sum(f"/{spec.name}/" in scan for scan in scans) for spec in DIMENSIONS] == [
        1
    ] * 5


def test_edge_case_corrections_are_merged_or_rejected(spark, season):
    # A race with a null season, a race at an unknown circuit, and a status with null text.
    races = [(101, 2023, 1, 7), (102, None, None, 7), (103, 2023, 3, 8)]
    statuses = [(FINISHED, "Finished"), (ENGINE, None)]
    sources = season.replacing(
        races=table(spark, "races", "race_id race_year race_round circuit_id", races),
        statuses=table(spark, "statuses", "status_id status_text", statuses),
    )
    updates = [
        (1, 101, ANA, RED, 1, 2, 18, FINISHED),
        (2, 101, ANA, BLUE, None, None, None, ENGINE),
        (3, 102, BEN, BLUE, 1, 1, 25, FINISHED),
        (4, None, None, None, 1, 1, 25, None),
        (5, 101, NOBODY, RED, 1, 1, 25, FINISHED),
        (6, 101, ANA, None, 1, 1, 25, FINISHED),
        (7, None, ANA, RED, 1, 1, 25, FINISHED),
        (8, 103, ANA, RED, 1, 1, 25, FINISHED),
        (9, 101, ANA, RED, 1, 1, 25, None),
    ]
    feed = table(spark, "result_updates", UPDATE_COLUMNS, updates * 2)
    store = Store(spark)
    initial_star = write_warehouse(sources, store)
    stops = sources["pit_stops"]
    assert rows(merge_corrections(store, feed.limit(0), stops).facts) == rows(
        initial_star.facts
    )

    corrected = merge_corrections(store, feed, stops).facts.dropna(subset="update_id")
    expected = build_facts(feed, initial_star, stops, order="update_id", keep="last")
    assert rows(corrected, "update_id", "season", "pit_stops") == [
        (2, 2023, 2),
        (3, None, 1),
    ]
    assert rows(corrected, *expected.columns) == rows(expected)
    rejected = store.snapshot().table(REJECTED_UPDATES_TABLE)
    assert rejected.columns == [*feed.columns, "reason"]
    unmatched_dimensions = ["driver", "driver", "team", "race", "circuit", "status"]
    assert rows(rejected, "update_id", "reason") == [
        (update_id, f"unknown_{name}")
        for update_id, name in enumerate(unmatched_dimensions, start=4)
    ]


def test_winner_marts_share_one_fact_table_scan(spark, season, scans):
    # Shared wins, wins with a null grid or season, a duplicate result and a null finish position.
    results = [(race, race, ANA, RED, race, 1, 25, FINISHED) for race in range(8)]
    results += [
        (10, 1, BEN, RED, None, 1, 25, FINISHED),
        (11, 2, CAI, RED, 9, 1, None, FINISHED),
        (11, 2, CAI, RED, 9, 1, None, FINISHED),
        (12, 3, BEN, RED, 1, None, 0, FINISHED),
        (13, 4, BEN, RED, 1, 2, 18, FINISHED),
    ]
    races = [(race, None if race == 7 else 2023, 7, "2023-09-03") for race in range(8)]
    sources = season.replacing(
        results=table(spark, "results", RESULT_COLUMNS, results),
        races=table(spark, "races", "race_id race_year circuit_id race_date", races),
    )
    warehouse = Store(spark)
    star = write_warehouse(sources, warehouse)
    names = ("winning_grid_by_circuit", "winner_age_trend")
    marts = {name: reports.DASHBOARD_MARTS[name] for name in names}
    scans.clear()
    stored = reports.write_reports(warehouse, Store(spark), marts)

    assert sum("/fact_result/" in scan for scan in scans) == 1
    for name, mart in marts.items():
        assert rows(stored.table(name), "wins") == [(8,)]
        assert rows(stored.table(name)) == rows(mart.build(star))


def test_team_and_winner_marts_share_one_fact_table_scan(spark, season, scans):
    # A race with a null season, a duplicate result with null measures, and a duplicate status.
    races = [
        (101, 2023, 7, "2023-02-28"),
        (102, None, 7, None),
        (103, 2022, 7, "2022-09-03"),
    ]
    null_result = table(
        spark,
        "results",
        RESULT_COLUMNS,
        [(11, 103, ANA, RED, None, None, None, ENGINE)],
    )
    statuses = season["statuses"]
    sources = season.replacing(
        races=table(spark, "races", "race_id race_year circuit_id race_date", races),
        results=season["results"].union(null_result).union(null_result),
        statuses=statuses.union(statuses.filter(f"status_id = {ENGINE}")),
    )
    warehouse = Store(spark)
    star = write_warehouse(sources, warehouse)
    names = ("season_summary", "team_efficiency", "winner_age_trend")
    marts = {name: reports.DASHBOARD_MARTS[name] for name in names}
    build_unfiltered_efficiency = partial(
        teams.team_efficiency, max_rank=None, min_entries=0
    )
    marts["team_efficiency"] = marts["team_efficiency"]._replace(
        build=build_unfiltered_efficiency
    )
    scans.clear()
    stored = reports.write_reports(warehouse, Store(spark), marts)

    assert sum("/fact_result/" in scan for scan in scans) == 1
    for name, mart in marts.items():
        assert rows(stored.table(name)) == rows(mart.build(star)) != []


def test_empty_warehouse_yields_empty_marts_except_headline_kpis(spark, season):
    warehouse = Store(spark)
    write_warehouse(season.replacing(results=season["results"].limit(0)), warehouse)
    stored = reports.write_reports(warehouse, Store(spark), reports.DASHBOARD_MARTS)
    assert stored.names == sorted(reports.DASHBOARD_MARTS)
    assert [name for name in stored.names if rows(stored.table(name))] == [
        "headline_kpis"
    ]


@pytest.mark.usefixtures("many_tasks")
def test_standings_compute_cross_partition_carry_over_once(spark, scans, tmp_path):
    results = [(race, race, ANA, RED, 1, 1, 2, FINISHED) for race in range(1, 41)]
    star = build_source_star(make_sources_for_results(spark, results))
    standings = championship.standings_progression(star, max_standing=40)
    standings.write.parquet(str(tmp_path / "standings"))

    assert sum("_ends_slice" in scan for scan in scans) == 1
    assert rows(standings, "race_id", "total_points", "standing", "points_change") == [
        (race, 2 * race, 41 - race, 2 if race == 1 else 0) for race in range(1, 41)
    ]
