"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.analytics import circuits, overview, pace, strategy, teams
from pitwall.models import networks
from pitwall.operators import running
from pitwall.operators.joins import join_group_summary, join_in_tiles
from pitwall.operators.ranking import rank_within, top_rows
from pitwall.operators.shaping import summarise
from pitwall.profiling import outliers
from pitwall.scratch import materialize
from pitwall.sources.raw import read_tables
from pitwall.sources.store import Store
from pitwall.warehouse.build import build_source_star, write_warehouse
from pitwall.warehouse.queries import parameterised_sql
from pitwall.warehouse.star import Star
from tests.support import get_executed_plan, rows, settings

# Lower Spark's thresholds so that small test tables are planned like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def sources(spark, archive):
    return read_tables(spark, archive)


@pytest.fixture(scope="module")
def lopsided(spark):
    """A skewed DataFrame in which a third of the rows share one key and all rows tie on ``v``."""
    key_expr = "if(id % 3 = 0, 0, id) AS key"
    return spark.range(60_000).selectExpr("xxhash64(id) AS id", key_expr, "1 AS v")


@pytest.mark.usefixtures("many_tasks")
def test_skewed_group_of_tied_rows_is_ranked_in_balanced_partitions(
    lopsided, monkeypatch
):
    materialized_dfs = []

    def spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(running, "materialize", spy)
    assert (
        rank_within(lopsided, ["key"], ["v"], ["id"], "r").filter("r = 1").count()
        == 60_000
    )
    assert (
        materialized_dfs[0].groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 12_000
    )


def test_group_summary_join_uses_aqe_skew_handling(spark, lopsided):
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined = join_group_summary(
            lopsided, summarise(lopsided, ["key"], n="count(*)"), ["key"]
        )
        assert "skew=true" in get_executed_plan(joined)


@pytest.mark.parametrize("forced", ["false", "true"])
@pytest.mark.parametrize("column", ["race_id", "driver_id", "constructor_id"])
@pytest.mark.usefixtures("many_tasks")
def test_fact_build_uses_aqe_skew_handling_for_each_join_key(
    spark, sources, column, forced
):
    results = sources["results"]
    hot_key = results.select(F.mode(column)).first()[0]
    skewed_results = results.withColumn(
        column, F.expr(f"if(result_id % 2 = 0, {hot_key}, {column})")
    )
    star = build_source_star(
        sources.replacing(results=materialize(skewed_results.repartition(8)))
    )
    with settings(
        spark,
        {**LARGE_TABLE_SETTINGS, "spark.sql.adaptive.forceOptimizeSkewedJoin": forced},
    ):
        plan = get_executed_plan(star.facts)
    key_pattern = column.replace("constructor", "(constructor|team)")
    assert re.search(rf"skew=true\) \[~?{key_pattern}#", plan)


def test_report_prunes_unused_tables_and_columns(sources):
    plan = get_executed_plan(
        circuits.winning_grid_by_circuit(build_source_star(sources))
    )
    for unused in (
        "pit_stops",
        "constructor_results",
        "elapsed_ms",
        "surname",
        "status_text",
    ):
        assert unused not in plan


def test_season_filter_is_pushed_down_to_scans(spark, sources, season):
    assert "(race_year" in "".join(
        re.findall(
            r"DataFilters: \[.*?= 2023",
            get_executed_plan(build_source_star(sources).facts_of(2023)),
        )
    )
    stored = write_warehouse(season, Store(spark))
    assert re.search(
        r"PartitionFilters: \[.*= 2023",
        get_executed_plan(teams.summarise_team_seasons(stored, 2023)),
    )


def test_top_rows_applies_group_limit_before_shuffle(lopsided):
    plan = get_executed_plan(top_rows(lopsided, ["key"], ["id"], 3))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_reports_avoid_python_udfs_and_non_equi_joins(sources):
    star = build_source_star(sources)
    reports = [
        overview.headline_kpis(star),
        strategy.strategy_by_era(star),
        outliers.LapTimeProfile(sources["lap_times"]).histograms(),
    ]
    for report in reports:
        assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(report))


def test_lap_deduplication_keeps_fastest_timing_without_sorting(spark, monkeypatch):
    timings = {
        1: [(1, 90_001), (9, 90_000), (None, 90_000), (0, None)],
        2: [(None, 80_000), (-(2**31), 80_001)],
        3: [(2**31 - 1, None), (None, None)],
        4: [(7, 2**63 - 1), (1, None)],
    }
    laps = spark.createDataFrame(
        [
            (1, 1, lap, *timing)
            for lap, lap_timings in timings.items()
            for timing in lap_timings
        ],
        "race_id bigint, driver_id bigint, lap int, track_position int, elapsed_ms bigint",
    )
    monkeypatch.setattr(pace, "surrogate_key", lambda df, *_: df)
    deduplicated = pace.deduplicate_and_key_laps(laps)
    assert "Sort" not in get_executed_plan(deduplicated)
    assert rows(deduplicated, "lap", "track_position", "seconds", "copies") == [
        (1, 9, 90.0, 4),
        (2, None, 80.0, 2),
        (3, 2**31 - 1, None, 2),
        (4, 7, 2**63 / 1000, 2),
    ]


def test_user_sql_season_parameter_is_pushed_down_to_scan(spark, archive):
    assert "EqualTo(season,2023)" in get_executed_plan(
        parameterised_sql(spark, archive)
    )


def test_team_efficiency_finds_top_teams_without_full_ranking(sources, monkeypatch):
    monkeypatch.delattr(teams, "rank_within")
    assert (
        teams.team_efficiency(build_source_star(sources))
        .agg(F.max("era_rank"))
        .first()[0]
        == 3
    )


def test_teammate_counts_avoid_pairwise_expansion_of_large_lineups(spark, monkeypatch):
    joined_dfs = []

    def spy(*args):
        joined_dfs.append(join_in_tiles(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(networks, "join_in_tiles", spy)
    facts = spark.range(4000).selectExpr(
        "id DIV 2000 AS race_id", "1L AS team_id", "id - race_id * 1000 AS driver_id"
    )
    actual = networks.find_teammate_networks(Star(lambda name: facts))
    assert rows(actual.groupBy("teammates", "network_size").count()) == [
        (1999, 3000, 2000),
        (2999, 3000, 1000),
    ]
    assert joined_dfs[0].count() == 2
