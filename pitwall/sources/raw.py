"""Access an archive's raw tables by name."""

import logging
from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from pitwall.files import Folder
from pitwall.operators.shaping import literal_table
from pitwall.sources.layouts import SCHEMAS

log = logging.getLogger(__name__)


class MissingSourceError(LookupError):
    """Raised when a source that a job requires was not delivered."""


class Sources:
    """Raw tables, loaded lazily on first use. ``load_table`` returns None for a missing table."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[str], DataFrame | None]
    ):
        self.spark = spark
        self._find = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        self.require([name])
        return self._find(name)

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, or raise ``MissingSourceError`` listing all missing ones."""
        missing_names = [name for name in names if self._find(name) is None]
        if missing_names:
            raise MissingSourceError(
                f"Required source not delivered: {', '.join(missing_names)}"
            )

    def optional(self, name: str) -> DataFrame | None:
        """Return the table. If it is missing, warn and return None."""
        table = self._find(name)
        if table is None:
            log.warning(
                "Optional source %s was not delivered; going on without it", name
            )
        return table

    def or_empty(self, name: str) -> DataFrame:
        """Return the table. If it is missing, warn and return an empty table with its schema."""
        table = self.optional(name)
        return literal_table(self.spark, [], SCHEMAS[name]) if table is None else table

    def replacing(self, **tables: DataFrame | None) -> "Sources":
        """Return a copy with the given tables overridden. Pass None to mark a table as missing."""

        def load_table(name: str) -> DataFrame | None:
            return tables[name] if name in tables else self._find(name)

        return Sources(self.spark, load_table)


def has_parquet_tables(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains any raw table stored as ``<name>.parquet``."""
    root = Folder(spark, folder)
    return any(root.holds(f"{name}.parquet") for name in SCHEMAS)


def read_tables(spark: SparkSession, folder: str, all_columns: bool = False) -> Sources:
    """Read sources from a folder with one ``<name>.parquet`` per table.

    Only the declared columns are read unless ``all_columns`` is set, which profiling requires.
    """
    root = Folder(spark, folder)

    def load_table(name: str) -> DataFrame | None:
        if not root.holds(f"{name}.parquet"):
            return None
        reader = spark.read if all_columns else spark.read.schema(SCHEMAS[name])
        return reader.parquet(root / f"{name}.parquet")

    return Sources(spark, load_table)
