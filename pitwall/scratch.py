"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate tables are written there as Parquet, so they survive the loss of any executor.
"""

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pitwall.files import Folder
from pitwall.session import is_local


class _ScratchFolder(Folder):
    """A new, uniquely named temporary folder. This library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/pitwall-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


_scope: ContextVar[_ScratchFolder | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, which must be set on a cluster.

    A local session falls back to ``PITWALL_SCRATCH_DIR``, then to ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.environ.get("PITWALL_SCRATCH_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    parent = _scope.get() or _application_folder(spark, get_shared_folder(spark))
    return parent / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data written inside the block on exit. Required for long-running jobs."""
    folder = _ScratchFolder(spark, get_shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, by default in the same session.

    This truncates the lineage and gives Spark the table's actual size for choosing a join strategy.
    """
    spark = read_session or df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class RollingCheckpoint:
    """A checkpoint for iterative state that stores at most two versions at a time.

    Its lifetime is tied to the scratch scope it was created in, wherever ``replace`` is called.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = new_scratch_path(spark, "rolling")
        self._current: _ScratchFolder | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame and read it back.

        The previous version is deleted only after the write, since ``df`` may depend on it.
        """
        folder = _ScratchFolder(self._spark, self._parent)
        df.write.parquet(folder / "table")
        if self._current is not None:
            self._current.remove()
        self._current = folder
        return self._spark.read.schema(df.schema).parquet(folder / "table")


@cache
def _application_folder(spark: SparkSession, parent: str) -> _ScratchFolder:
    folder = _ScratchFolder(spark, parent)
    folder.remove_at_exit()
    return folder
