"""Read delivered text files into a single DataFrame of lines with schema ``LINES_SCHEMA``.

``line_id`` orders rows by delivery, file and line. Empty files, non-CSV files and empty deliveries
each get one placeholder row with a null ``line_id`` and ``line_text``.
"""

import logging
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.files import Entry, Folder
from pitwall.operators.running import RunningTotal, with_running
from pitwall.operators.shaping import literal_table, summarise
from pitwall.scratch import materialize

log = logging.getLogger(__name__)

LINE_ARCHIVE = "csv_lines.parquet"
LINES_SCHEMA = "line_id bigint, folder string, file_name string, line_text string"


def is_archived(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder's deliveries are archived as a table of lines with stable IDs."""
    return Folder(spark, folder).holds(LINE_ARCHIVE)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived lines from Parquet."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all deliveries in a folder.

    The Parquet archive is used if it exists. Otherwise every subfolder is a delivery, regardless
    of its name, and top-level CSV files form a delivery named after the folder itself.
    """
    root = Folder(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"There is no folder {root.location}")
    if is_archived(spark, folder):
        return read_archive(spark, root / LINE_ARCHIVE)
    paths, placeholder_rows = [], []
    for delivery, location, file in _list_files(spark, root):
        if file.name.endswith(".csv") and file.name.startswith(("_", ".")):
            log.warning(
                "%s is skipped, as Spark reads no hidden files", location / file.name
            )
        elif file.name.endswith(".csv") and file.size:
            paths.append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location / file.name))
            continue
        placeholder_rows.append((None, delivery, file.name, None))
    placeholder_df = literal_table(spark, placeholder_rows, LINES_SCHEMA)
    if not paths:
        return placeholder_df
    return number_lines(with_file_metadata(spark.read.text(paths)), root).unionByName(
        placeholder_df
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's file path and block offset. Call directly on a batch or stream text scan."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def number_lines(scanned_lines: DataFrame, root: Folder) -> DataFrame:
    """Assign line IDs, starting at 1, to the unshuffled output of ``with_file_metadata``.

    A large file is split across many tasks. Only per-block line counts are sorted, never the text.
    """
    indexed_lines = materialize(
        scanned_lines.withColumn("row", F.monotonically_increasing_id())
    )
    subfolder_pattern = f"^[^/]*(?://[^/]*)?(?:/[^/]+){{{root.depth()}}}/?(.*)/[^/]+$"
    subfolder = _decode_uri_part(F.regexp_extract("path", subfolder_pattern, 1))
    blocks = summarise(
        indexed_lines, ["path", "block"], size="count(*)", last_row="max(row)"
    ).withColumns(
        {
            "folder": F.when(subfolder == "", root.name).otherwise(subfolder),
            "file_name": _decode_uri_part(F.substring_index("path", "/", -1)),
        }
    )
    sort_columns = ["folder", "file_name", "path", "block"]
    block_line_offsets = with_running(
        blocks, [], sort_columns, last_line=RunningTotal("size")
    )
    return indexed_lines.join(
        materialize(block_line_offsets), ["path", "block"]
    ).selectExpr(
        "last_line - (last_row - row) AS line_id", "folder", "file_name", "line_text"
    )


def _list_files(
    spark: SparkSession, folder: Folder, relative_parts: tuple[str, ...] = ()
) -> Iterator[tuple[str, Folder, Entry]]:
    """Recursively yield ``(delivery name, folder, file)`` for each file.

    An empty delivery yields one placeholder file with an empty name.
    """
    entries = folder.entries() or [Entry("", False, 0)]
    files = [entry for entry in entries if not entry.is_folder]
    if relative_parts or any(file.name.endswith(".csv") for file in files):
        yield from (
            ("/".join(relative_parts) or folder.name, folder, file) for file in files
        )
    for name in (entry.name for entry in entries if entry.is_folder):
        yield from _list_files(
            spark, Folder(spark, folder / name), (*relative_parts, name)
        )


def _decode_uri_part(uri_part: Column) -> Column:
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))
