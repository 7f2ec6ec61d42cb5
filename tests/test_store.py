from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from pitwall.operators.shaping import literal_table
from pitwall.scratch import (
    RollingCheckpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from pitwall.sources.store import MissingTableError, Store
from tests.support import rows

SCHEMA = "key int, season int, value string"
ROWS = [(1, 2021, "a"), (2, 2022, "b"), (3, None, "c")]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store + more"))
    txn = store.begin()
    txn.replace("t", literal_table(spark, ROWS, SCHEMA), partition_by=["season"])
    txn.commit()
    return store


def test_writes_are_visible_only_after_commit(spark, store):
    old_snapshot = store.snapshot()
    txn = store.begin()
    txn.replace("t", literal_table(spark, [], SCHEMA), partition_by=["season"])
    txn.append("u", literal_table(spark, ROWS[:1], SCHEMA))
    assert rows(store.snapshot().table("t")) == ROWS
    with pytest.raises(MissingTableError, match="No table u"):
        store.snapshot().table("u")
    txn.commit()
    assert (rows(store.snapshot().table("t")), rows(store.snapshot().table("u"))) == (
        [],
        ROWS[:1],
    )
    assert rows(old_snapshot.table("t")) == ROWS


def test_upsert_rewrites_only_affected_files(spark, store):
    files_before = set(store.snapshot().table("t").inputFiles())
    txn = store.begin()
    txn.upsert(
        "t", literal_table(spark, [(3, None, None), (4, 2021, "d")], SCHEMA), ["key"]
    )
    upserted_df = txn.commit().table("t")
    assert rows(upserted_df) == [*ROWS[:2], (3, None, None), (4, 2021, "d")]
    assert len(files_before & set(upserted_df.inputFiles())) == 2

    txn.compact("t")
    assert len(txn.commit().live_paths()) == 1
    assert rows(store.snapshot().table("t")) == rows(upserted_df)


def test_failed_merge_leaves_table_unchanged(spark, store):
    def failing_merge(stored_df, incoming_df):
        return stored_df.selectExpr(
            "key", "season", "string(raise_error('disk full')) AS value"
        )

    with pytest.raises(PySparkException, match="disk full"):
        store.begin().merge(
            "t", literal_table(spark, ROWS, SCHEMA), ["key"], failing_merge
        )
    assert rows(store.snapshot().table("t")) == ROWS


def test_stale_transaction_cannot_commit(store):
    stale_txn = store.begin()
    for expected_version in range(2, 12):
        store.begin().commit()
        assert store.latest_version() == expected_version
    with pytest.raises(FileExistsError):
        stale_txn.commit()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert inner_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not inner_file.exists()
    assert outer_df.count() == 3


def test_rolling_checkpoint_keeps_only_last_successful_write(spark):
    checkpoint = RollingCheckpoint(spark)
    first_df = checkpoint.replace(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    with scratch_scope(spark):
        second_df = checkpoint.replace(materialize(first_df.selectExpr("id + 1 AS id")))
    with pytest.raises(PySparkException):
        checkpoint.replace(second_df.filter("assert_true(id < 3) IS NULL"))
    assert not first_file.exists()
    assert rows(second_df) == [(1,), (2,), (3,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert get_shared_folder(session) == "/shared"
