"""A directory of Parquet tables with atomic multi-table commits.

Plain Parquet cannot be overwritten safely: a job that fails midway leaves facts referencing the
wrong dimension rows. Each write therefore goes to a new directory, and a versioned manifest lists
the paths that make up each table. Readers use the latest manifest. Files are never deleted.

    <location>/_versions/00000003.json
    <location>/fact_result/write=<id>/season=2023/part-....parquet

Tables are partitioned into directories by a column and range-partitioned into files by sort key.
A merge therefore scans only the batch's partitions and rewrites only files with matching keys.

A store supports one writer at a time; a commit fails if a concurrent writer committed first.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.files import Folder
from pitwall.operators.partitions import Layout
from pitwall.operators.versions import upsert_rows
from pitwall.scratch import new_scratch_path

_WRITE_PARTITION_COLUMN = "write"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


class _TableMetadata(NamedTuple):
    schema: dict
    partition_by: list[str]
    sort_by: list[str]
    paths: list[str]


class Snapshot:
    """A view of the store's tables at one version, isolated from later commits."""

    def __init__(self, store: "Store", version: int):
        self.store = store
        self.spark = store.spark
        self.version = version
        manifest = (
            json.loads(store.root.read_text(_get_manifest_path(version)))
            if version
            else {}
        )
        self._tables = {
            name: _TableMetadata(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._scans: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def table(self, name: str) -> DataFrame:
        """Read a table. Filtering on its partition column enables partition pruning."""
        return self._own_columns(name, self._scan(name))

    def rows_near(self, name: str, batch_df: DataFrame) -> DataFrame:
        """Read the rows within a materialized batch's partitions and leading sort key range."""
        return self._own_columns(name, self._narrow_down(name, batch_df)[0])

    def live_paths(self) -> list[str]:
        """Return the directories and files this snapshot references, which cleanup must retain."""
        root = self.store.root
        return [
            root / f"{name}/{path}"
            for name in self.names
            for path in self._tables[name].paths
        ]

    def _scan(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingTableError(
                f"No table {name} is stored in {self.store.root.location}"
            )
        if name not in self._scans:
            self._scans[name] = self._read(name, self._tables[name].paths)
        return self._scans[name]

    def _narrow_down(
        self, name: str, batch_df: DataFrame
    ) -> tuple[DataFrame, list[str], list[str]]:
        """Return a scan pruned to the batch, the paths it reads, and the paths it skips."""
        metadata = self._tables[name]
        leading_key = F.col(metadata.sort_by[0]) if metadata.sort_by else F.lit(0)
        partitions_agg = F.collect_set(F.struct(*metadata.partition_by or [F.lit(0)]))
        min_key, max_key, partitions = batch_df.agg(
            F.min(leading_key), F.max(leading_key), partitions_agg
        ).first()
        scanned_paths, pruned_paths = self._split_paths(
            name, [value for (value,) in partitions]
        )
        scan_df = self._read(name, scanned_paths)
        if isinstance(min_key, int):
            scan_df = scan_df.filter(leading_key.between(min_key, max_key))
        return scan_df, scanned_paths, pruned_paths

    def _split_paths(
        self, name: str, partitions: Iterable
    ) -> tuple[list[str], list[str]]:
        """Return the paths inside and outside the given partitions, without listing their files."""
        metadata = self._tables[name]
        if not metadata.partition_by:
            return metadata.paths, []
        (column,) = metadata.partition_by
        partition_dirs = {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        paths = [path for path in metadata.paths if "/" in path]
        for write_dir in (path for path in metadata.paths if "/" not in path):
            entries = Folder(
                self.spark, self.store.root / f"{name}/{write_dir}"
            ).entries()
            paths += [
                f"{write_dir}/{entry.name}" for entry in entries if entry.is_folder
            ]
        matched_paths = {
            path for path in paths if unquote(path.split("/")[1]) in partition_dirs
        }
        return sorted(matched_paths), sorted(set(paths) - matched_paths)

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        base_path = self.store.root / name
        schema = StructType.fromJson(self._tables[name].schema)
        if not paths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in paths))

    def _own_columns(self, name: str, df: DataFrame) -> DataFrame:
        fields = self._tables[name].schema["fields"]
        return df.selectExpr(*(f"`{field['name']}`" for field in fields))


class Transaction(Snapshot):
    """Staged writes, visible only to this transaction until ``commit``. Discard it to roll back.

    Different tables may be written from different threads.
    """

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        layout: Layout = "scattered",
    ) -> None:
        """Overwrite a table with ``df``. At most one partition column is supported."""
        metadata = _TableMetadata(
            df.schema.jsonValue(), [*partition_by], [*sort_by], []
        )
        self._write(name, df, metadata, layout)

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Iterable
    ) -> None:
        """Overwrite the given partitions, identified by value, with ``df``."""
        if name not in self or not self._tables[name].partition_by:
            raise MissingTableError(
                f"No partitioned table {name} is in {self.store.root.location}"
            )
        retained_paths = self._split_paths(name, partitions)[1]
        self._write(name, df, self._tables[name]._replace(paths=retained_paths))

    def append(self, name: str, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if name in self:
            self._write(name, df, self._tables[name])
        else:
            self.replace(name, df, sort_by=sort_by)

    def merge(
        self,
        name: str,
        source_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        combined: Layout = "scattered",
    ) -> None:
        """Rewrite the files containing a source key with ``merge_fn(their rows, source_df)``.

        A key must not move between partitions. ``source_df`` is read repeatedly and should be
        materialized. A missing table is created from it, partitioned as given and sorted by the
        keys. ``combined`` describes the layout of the rows that ``merge_fn`` returns.
        """
        if name not in self:
            self.replace(name, source_df, partition_by, keys)
            return
        scan_df, candidate_paths, pruned_paths = self._narrow_down(name, source_df)
        layout = "scattered"
        if candidate_paths:
            file_keys_df = scan_df.selectExpr(*keys, "_metadata.file_path AS _file")
            matched_files_df = (
                file_keys_df.join(source_df, list(keys), "left_semi")
                .select("_file")
                .distinct()
            )
            if files_to_rewrite := {
                _to_relative_path(row[0]) for row in matched_files_df.collect()
            }:
                target_df = self._own_columns(
                    name, self._read(name, sorted(files_to_rewrite))
                )
                source_df = merge_fn(target_df, source_df)
                layout = combined
                candidate_paths = _exclude_files(
                    candidate_paths,
                    files_to_rewrite,
                    map(_to_relative_path, scan_df.inputFiles()),
                )
        self._write(
            name,
            source_df,
            self._tables[name]._replace(paths=[*pruned_paths, *candidate_paths]),
            layout,
        )

    def upsert(
        self,
        name: str,
        source_df: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        **options,
    ) -> None:
        """Upsert by key using ``upsert_rows``, forwarding ``version`` and ``preserve`` to it."""
        metadata = self._tables.get(name)
        if metadata and metadata.sort_by == list(keys):
            sort_columns = list(dict.fromkeys([*metadata.partition_by, *keys]))
            merge_fn = partial(upsert_rows, keys=sort_columns, ranged=True, **options)
            self.merge(name, source_df, keys, merge_fn, combined="ranged")
        else:
            self.merge(
                name,
                source_df,
                keys,
                partial(upsert_rows, keys=keys, **options),
                partition_by,
            )

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by incremental writes."""
        self._write(
            name,
            self.table(name).hint("rebalance"),
            self._tables[name]._replace(paths=[]),
        )

    def commit(self) -> Snapshot:
        """Commit atomically. Raises ``FileExistsError`` if another writer committed first."""
        tables = {
            name: metadata._asdict() for name, metadata in sorted(self._tables.items())
        }
        self.store.root.create_text(
            _get_manifest_path(self.version + 1),
            json.dumps({"tables": tables}),
            draft=f"_versions/draft-{uuid.uuid4().hex}",
        )
        self.version += 1
        snapshot = Snapshot(self.store, self.version)
        snapshot._scans.update(self._scans)
        return snapshot

    def _write(
        self,
        name: str,
        df: DataFrame,
        metadata: _TableMetadata,
        layout: Layout = "scattered",
    ) -> None:
        if metadata.sort_by:
            sort_columns = [*metadata.partition_by, *metadata.sort_by]
            partitioned_df = (
                df if layout == "ranged" else df.repartitionByRange(*sort_columns)
            )
            df = partitioned_df.sortWithinPartitions(*sort_columns)
        elif metadata.partition_by:
            # Rebalance to write few files per partition while splitting any too large for one task.
            df = df.hint("rebalance", *metadata.partition_by)
        write_dir = f"{_WRITE_PARTITION_COLUMN}=w{uuid.uuid4().hex}"
        df.write.partitionBy(*metadata.partition_by).parquet(
            self.store.root / f"{name}/{write_dir}"
        )
        self._tables[name] = metadata._replace(paths=[*metadata.paths, write_dir])
        self._scans.pop(name, None)


class Store:
    """A versioned table store at ``location``, which defaults to a temporary scratch path."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = Folder(spark, location or new_scratch_path(spark, "store"))

    def latest_version(self) -> int:
        """Return the latest version by exponential search, as listing slows as history grows."""
        version, step = 0, 1
        while step:
            if self.root.holds(_get_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        return Snapshot(self, self.latest_version())

    def begin(self) -> Transaction:
        """Begin a transaction from the latest committed version."""
        return Transaction(self, self.latest_version())


def _get_manifest_path(version: int) -> str:
    return f"_versions/{version:08d}.json"


def _exclude_files(
    paths: Sequence[str], excluded_files: set[str], files: Iterable[str]
) -> list[str]:
    """Return ``paths`` without the excluded files, expanding only affected directories to files."""
    affected_dirs = {file.rpartition("/")[0] for file in excluded_files}
    expanded_files = {
        file for file in files if file.rpartition("/")[0] in affected_dirs
    }
    return sorted(expanded_files.union(paths) - affected_dirs - excluded_files)


def _to_relative_path(file_uri: str) -> str:
    return unquote(file_uri[file_uri.rindex(f"/{_WRITE_PARTITION_COLUMN}=") + 1 :])
