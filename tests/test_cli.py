from pathlib import Path

import pytest

from pitwall.cli import discover_queries, main
from pitwall.warehouse.schema import OPTIONAL_SOURCES, REQUIRED_SOURCES
from tests.support import rows


def test_loads_and_queries_persisted_warehouse(spark, season, tmp_path, capsys):
    raw, warehouse, output = (
        str(tmp_path / name) for name in ("raw", "warehouse", "output")
    )
    for name in REQUIRED_SOURCES + OPTIONAL_SOURCES:
        season[name].write.parquet(f"{raw}/{name}.parquet")

    assert main(["load", raw, warehouse, "--refuse-orphans"]) == 1
    assert main(["load", raw, warehouse, "--log-level", "warning"]) == 0
    assert "reconciled_count" in capsys.readouterr().out

    assert main(["compact", warehouse, "fact_result"]) == 0
    args = ["team_leaderboard", warehouse, "--set", "season=2023", "--output", output]
    assert main(["query", *args]) == 0
    assert rows(spark.read.parquet(output), "team", "rounded_points") == [
        ("Blue", 28),
        ("Red", 86),
    ]

    sql = "SELECT full_name FROM dim_driver WHERE full_name != :name"
    assert (
        main(
            ["sql", warehouse, sql, "--set", "name=Cai", "--order-by", "full_name desc"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Cai" not in stdout and stdout.index("Ben") < stdout.index("Ana")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in discover_queries() if f"### `{name}`" not in query_docs
    ] == []


def test_unknown_query_error_lists_available_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "anywhere"])
    assert "standings_progression" in capsys.readouterr().err
