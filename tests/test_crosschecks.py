"""Cross-check queries that can be expressed in SQL against their DuckDB reference SQL."""

import shutil
from pathlib import Path

import duckdb
import pytest

import pitwall
from pitwall.cli import discover_queries
from pitwall.crosscheck import statement
from pitwall.sources.layouts import SCHEMAS
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {p.stem for p in Path(pitwall.__path__[0]).glob("*/sql/*.sql")}
)
# Queries that partition their groups into slices or tiles.
SPLITTING = [
    "circuit_overtaking",
    "complete_standings",
    "driver_momentum",
    "lap_table_keys",
    "pit_crew_speed",
    "safety_car_periods",
    "season_summary",
    "standings_progression",
    "stint_pace",
    "teammate_duels",
    "trimmed_lap_pace",
]


@pytest.fixture(scope="module")
def lopsided_archive(data_dir, tmp_path_factory):
    """Copy the smallest archive, skewing the race, driver and team keys and injecting nulls."""
    source_dir = data_dir / "sf0.001"
    target_dir = tmp_path_factory.mktemp("lopsided")
    for path in source_dir.glob("*.parquet"):
        if path.stem in SCHEMAS:
            shutil.copyfile(path, target_dir / path.name)

    def inject_skew(column):
        hot_key_sql = f"(SELECT mode({column}) FROM '{source_dir}/results.parquet')"
        return f"if(hash(t, '{column}') % 3 = 0, {hot_key_sql}, {column}) AS {column}"

    def inject_nulls(column):
        return f"if(hash(t, '{column}') % 11 = 0, NULL, {column}) AS {column}"

    key_exprs = [inject_skew("race_id"), inject_skew("driver_id")]
    measure_exprs = [
        inject_nulls("grid"),
        inject_nulls("position_order"),
        inject_nulls("points"),
    ]
    exprs_by_table = {
        "results": [*key_exprs, inject_skew("constructor_id"), *measure_exprs],
        "lap_times": [
            *key_exprs,
            inject_nulls("elapsed_ms"),
            inject_nulls("track_position"),
        ],
        "pit_stops": [*key_exprs, inject_nulls("elapsed_ms"), inject_nulls("lap")],
        "races": [inject_nulls("race_round")],
        "constructors": [inject_nulls("constructor_name")],
    }
    for name, exprs in exprs_by_table.items():
        select_sql = f"SELECT * REPLACE ({', '.join(exprs)}) FROM '{source_dir}/{name}.parquet' t"
        duckdb.execute(f"COPY ({select_sql}) TO '{target_dir}/{name}.parquet'")
    return str(target_dir)


@pytest.mark.parametrize("name", SPLITTING)
@pytest.mark.usefixtures("many_tasks")
def test_query_matches_reference_sql_on_skewed_data(spark, lopsided_archive, name):
    assert_matches_sql(
        QUERIES[name](spark, lopsided_archive), statement(name), lopsided_archive
    )
