"""CSV ingestion: discover delivered files, map columns by header and quarantine malformed lines.

Spark's CSV reader is unsuitable for this input: it applies one column order to all files,
supports only one null token, and accepts unclosed quotes.
"""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import parse_decimal, parse_integer
from pitwall.functions.text import (
    has_content,
    is_well_quoted,
    null_if_token,
    split_fields,
)
from pitwall.operators.ranking import top_rows
from pitwall.operators.shaping import with_columns, summarise
from pitwall.scratch import materialize
from pitwall.sources.layouts import LAYOUTS, Field

log = logging.getLogger(__name__)

FILE_KEY = ["folder", "file_name"]

# Map each declared type to a cell kind, and each kind to its parser.
_KIND_BY_TYPE = {
    "int": "integer",
    "bigint": "integer",
    "decimal(5,2)": "score",
    "string": "text",
}
_CELL_PARSERS = {
    "integer": parse_integer,
    "score": lambda cell: parse_decimal(cell, 5, 2),
    "text": lambda cell: cell,
}


class SourceFileCounts(NamedTuple):
    """A source's file count and the number of delivery folders missing its file."""

    files: int
    folders_missing: int


class ParsedLines:
    """Parsed data lines from multiple sources, each either valid or quarantined.

    All sources share generic columns (``integer_0``, ``text_0`` and so on), so they can be parsed
    in a single pass. ``records`` maps these to each source's column names.
    """

    def __init__(self, lines: DataFrame):
        self._lines = lines

    def records(self, source: str) -> DataFrame:
        """Return a source's valid, typed records, with undeclared columns in the ``extra`` map."""
        cast_exprs = (
            f"try_cast({_get_shared_column_name(source, field)} AS {field.type}) AS {field.name}"
            for field in LAYOUTS[source].fields
        )
        valid_lines = self._lines.filter(f"source = '{source}' AND reason IS NULL")
        return valid_lines.selectExpr("line_id", "folder", *cast_exprs, "extra")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines verbatim, with their source file and ``reason``."""
        return self._lines.dropna(subset="reason").select(
            "line_id", *FILE_KEY, "reason", "line_text"
        )

    def counts(self) -> DataFrame:
        """Count valid lines, their null cells and quarantined lines per ``file_name``."""
        return summarise(
            self._lines,
            ["file_name"],
            records="count_if(reason IS NULL)",
            quarantined="count(reason)",
            null_cells="sum(if(reason IS NULL, null_cells, 0))",
        )


class Deliveries:
    """The CSV files in a DataFrame of lines, optionally filtered to the given sources."""

    def __init__(self, lines: DataFrame, sources: Iterable[str] | None = None):
        self.sources = list(LAYOUTS if sources is None else sources)
        file_name = F.col("file_name")
        expected_files = _get_file_names(self.sources)
        file_filter = (
            file_name.endswith(".csv")
            if sources is None
            else file_name.isin(expected_files)
        )
        self._listing = lines.select(*FILE_KEY).distinct()
        self._filled = lines.filter(file_filter & has_content(F.col("line_text")))
        file_metadata = summarise(
            self._filled,
            FILE_KEY,
            header_line="min(line_id)",
            header=split_fields(F.min_by("line_text", "line_id")),
            row_count="count(*) - 1",
        )
        # Materialize so Spark knows the size and can join headers without shuffling the lines.
        self.files = materialize(file_metadata)

    def describe(self, preview_lines: int = 3) -> DataFrame:
        """Return the columns, data row count and a preview of each file that has a header."""
        first_lines = top_rows(
            self._filled, FILE_KEY, ["line_id"], 1 + preview_lines
        ).filter("place > 1")
        previews = summarise(
            first_lines,
            FILE_KEY,
            head="array_sort(collect_list(struct(place, line_text)))",
        )
        return self.files.join(previews, FILE_KEY, "left").selectExpr(
            *FILE_KEY,
            "array_join(header, '|') AS column_names",
            "size(header) AS column_count",
            "row_count",
            "concat_ws('\\n', head.line_text) AS preview",
        )

    def presence(self) -> dict[str, SourceFileCounts]:
        """Count the deliveries with and without each source, and warn about missing files."""
        count_exprs = {
            name: f"count_if(file_name = '{LAYOUTS[name].file_name}')"
            for name in self.sources
        }
        totals = summarise(
            self._listing, folders="count(DISTINCT folder)", **count_exprs
        ).first()
        counts_by_source = {
            name: SourceFileCounts(totals[name], totals.folders - totals[name])
            for name in count_exprs
        }
        for source, (_, missing_count) in counts_by_source.items():
            if missing_count:
                file_name = LAYOUTS[source].file_name
                log.warning(
                    "%s is absent from %d of %d folders",
                    file_name,
                    missing_count,
                    totals.folders,
                )
        return counts_by_source

    def parse(self, sources: Sequence[str] | None = None) -> ParsedLines:
        """Parse each data line using its own file's header, in one pass without a shuffle."""
        sources, line = sources or self.sources, F.col("line_text")
        files = self._files_with_positions(sources)
        tokenized_lines = with_columns(
            self._filled.join(files, FILE_KEY).filter("line_id > header_line"),
            cells=F.transform(split_fields(line), null_if_token),
            well_quoted=is_well_quoted(line),
        )
        # Mapping one parser over all cells of a kind keeps the generated code small.
        validated_lines = with_columns(
            tokenized_lines,
            **{
                kind: F.transform(_select_cells(kind), parser)
                for kind, parser in _CELL_PARSERS.items()
            },
            extra=F.map_from_arrays("undeclared", _select_cells("undeclared")),
            reason="CASE WHEN NOT well_quoted THEN 'broken_quoting' "
            "WHEN size(cells) > size(header) THEN 'surplus_fields' END",
        )
        shared_column_exprs = (
            f"get({kind}, {index}) AS {kind}_{index}"
            for kind in _CELL_PARSERS
            for index in range(
                max(len(_get_headers(source, kind)) for source in sources)
            )
        )
        parsed_lines = validated_lines.selectExpr(
            "line_id",
            *FILE_KEY,
            "reason",
            "if(reason IS NULL, NULL, line_text) AS line_text",
            *shared_column_exprs,
            "extra",
            "size(header) - size(array_compact(cells)) AS null_cells",
            "source",
        )
        return ParsedLines(materialize(parsed_lines, partition_by=["source"]))

    def _files_with_positions(self, sources: Sequence[str]) -> DataFrame:
        """Resolve header indexes once per file, for each cell kind and for undeclared columns."""

        def build_layout_expr(source: str) -> Column:
            headers = (
                F.lit(_get_headers(source, kind)).cast("array<string>").alias(kind)
                for kind in _CELL_PARSERS
            )
            layout = F.struct(F.lit(source).alias("source"), *headers)
            return F.when(F.col("file_name") == LAYOUTS[source].file_name, layout)

        files = (
            self.files.filter(F.col("file_name").isin(_get_file_names(sources)))
            .withColumn("declared", F.coalesce(*map(build_layout_expr, sources)))
            .select(*self.files.columns, "declared.*")
            .withColumn(
                "undeclared", F.array_except("header", F.concat(*_CELL_PARSERS))
            )
        )
        position_exprs = {
            f"{kind}_at": f"transform({kind}, name -> int(array_position(header, name)) - 1)"
            for kind in [*_CELL_PARSERS, "undeclared"]
        }
        return with_columns(files, **position_exprs).drop(*_CELL_PARSERS)


def _get_file_names(sources: Iterable[str]) -> list[str]:
    return [LAYOUTS[source].file_name for source in sources]


def _select_cells(kind: str) -> Column:
    return F.expr(f"transform({kind}_at, at -> get(cells, at))")


def _get_headers(source: str, kind: str) -> list[str]:
    return [
        field.header
        for field in LAYOUTS[source].fields
        if _KIND_BY_TYPE[field.type] == kind
    ]


def _get_shared_column_name(source: str, field: Field) -> str:
    kind = _KIND_BY_TYPE[field.type]
    return f"{kind}_{_get_headers(source, kind).index(field.header)}"
