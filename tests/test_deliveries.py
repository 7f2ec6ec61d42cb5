import logging
from decimal import Decimal

import pytest

from pitwall.plans.ingest import (
    EXTRACT_REPORT_TABLE,
    QUARANTINE_TABLE,
    ingest,
    merge_drivers,
)
from pitwall.plans.queries import discover_sources
from pitwall.sources.lines import read_lines
from pitwall.sources.store import Store
from tests.archive import write_files
from tests.support import rows, settings

# Synthetic files with deliberately malformed records.
FILES = {
    "day 1+/results.csv": (
        "\n"
        "resultId,raceId,points,laps\r\n"
        "1,10,2.345,52.7\r\n"
        " \t\r\n"
        '2,"\\N",x,1e10\r\n'
        '3,"cut of\r\n'
        "4,10,1,1,spill\r\n"
        "5"
    ),
    "day 2/results.csv": '"remark","points",resultId\n"a ""b"", c",NA,6\n',
    "day 2/results_old.csv": "resultId\n99\n",
    "day 2/notes.txt": "not a table\n",
    "day 3/seasons.csv": "year,title\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("deliveries"), FILES)


def test_discovers_source_files_from_directory_listing(spark, folder):
    preview = '1,10,2.345,52.7\n2,"\\N",x,1e10\n3,"cut of'
    assert rows(discover_sources(spark, folder)) == [
        ("day 1+", "results.csv", "resultId|raceId|points|laps", 4, 5, preview),
        ("day 2", "results.csv", "remark|points|resultId", 3, 1, '"a ""b"", c",NA,6'),
        ("day 2", "results_old.csv", "resultId", 1, 1, "99"),
        ("day 3", "seasons.csv", "year|title", 2, 0, ""),
    ]


def test_parses_each_file_with_its_own_header(spark, folder, caplog):
    with caplog.at_level(logging.WARNING):
        snapshot = ingest(
            read_lines(spark, folder), Store(spark), ["results", "seasons", "statuses"]
        )
    records = snapshot.table("results").orderBy("line_id").collect()
    assert [(r.result_id, r.race_id, r.points, r.laps, r.extra) for r in records] == [
        (1, 10, Decimal("2.35"), 52, {}),
        (2, None, None, None, {}),
        (5, None, None, None, {}),
        (6, None, None, None, {"remark": 'a "b", c'}),
    ]
    assert rows(snapshot.table(QUARANTINE_TABLE), "folder", "reason", "line_text") == [
        ("day 1+", "broken_quoting", '3,"cut of'),
        ("day 1+", "surplus_fields", "4,10,1,1,spill"),
    ]
    assert rows(snapshot.table(EXTRACT_REPORT_TABLE)) == [
        ("results", 2, 1, 4, 2, 5),
        ("seasons", 1, 2, 0, 0, 0),
        ("status", 0, 3, 0, 0, 0),
    ]
    assert "status.csv is absent from 3 of 3 folders" in caplog.text


def test_preserves_line_order_across_input_partitions(spark, tmp_path):
    names = ("a.csv", "x/b.csv", "x/y/a.csv")
    lines_by_file = {name: [f"{name} {n}" for n in range(400)] for name in names}
    root = write_files(
        tmp_path, {name: "\n".join(lines) for name, lines in lines_by_file.items()}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, root)
    files = [(tmp_path.name, "a.csv"), ("x", "b.csv"), ("x/y", "a.csv")]
    expected = [
        (*file, line)
        for file, name in zip(files, names)
        for line in lines_by_file[name]
    ]
    assert rows(lines) == [
        (line_id, *line) for line_id, line in enumerate(expected, start=1)
    ]


def test_counts_present_and_missing_files_from_directory_listing(
    spark, tmp_path, caplog
):
    files = {
        "d[1]/results.csv": "resultId\n1\n",
        "_late/results.csv": "resultId\n2\n",
        "d2/results.csv": "",
        "d3/notes.txt": "no table here",
        "d3/_draft.csv": "resultId\n3\n",
        "README.txt": "not a delivery",
    }
    root = write_files(tmp_path, files)
    (tmp_path / "d4").mkdir()
    snapshot = ingest(read_lines(spark, root), Store(spark), ["results"])
    assert rows(snapshot.table(EXTRACT_REPORT_TABLE), "files", "folders_missing") == [
        (3, 2)
    ]
    assert rows(snapshot.table("results"), "folder", "result_id") == [
        ("_late", 2),
        ("d[1]", 1),
    ]
    assert "_draft.csv is skipped" in caplog.text


@pytest.mark.parametrize(
    "arrival", ["piling up", "each in a new folder", "each as the input"]
)
def test_incremental_driver_merge_matches_full_load(spark, tmp_path, arrival):
    batches = {
        "1/drivers.csv": "driverId,code,surname\n1,AAA,Aro\n2,BBB,Bo\n\\N,XXX,Nobody\n",
        "2/drivers.csv": "surname,driverId\nAro-Lee,1\nCai,3\nCai,3\n",
    }
    store = Store(spark)
    for step, name in enumerate([*batches, "2/drivers.csv"]):
        root = tmp_path / ("pile" if arrival == "piling up" else f"step{step}")
        write_files(root, {name: batches[name]})
        input_dir = (root / name).parent if arrival == "each as the input" else root
        incremental_df = merge_drivers(read_lines(spark, str(input_dir)), store)
    root = write_files(tmp_path / "all", batches)
    columns = (
        "driver_id",
        "code",
        "full_name",
        "versions",
        "first_folder",
        "last_folder",
    )
    assert rows(incremental_df, *columns) == [
        (1, None, "Aro-Lee", 2, "1", "2"),
        (2, "BBB", "Bo", 1, "1", "1"),
        (3, None, "Cai", 2, "2", "2"),
    ]
    assert rows(merge_drivers(read_lines(spark, root), Store(spark))) == rows(
        incremental_df
    )
