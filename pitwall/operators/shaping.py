"""Projection, aggregation, filtering and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_columns(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL schema."""
    return df.to(StructType.fromDDL(schema))


def with_columns(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add or replace columns, each given as a ``Column`` or a SQL expression."""
    return df.withColumns({name: _to_column(expr) for name, expr in columns.items()})


def summarise(
    df: DataFrame, by: Sequence[Column | str] = (), /, **aggregations: Column | str
) -> DataFrame:
    """Aggregate per group, or globally if ``by`` is empty, using ``Column`` or SQL expressions."""
    return df.groupBy(*by).agg(
        *(_aliased_column(name, expr) for name, expr in aggregations.items())
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` of a column per group."""
    non_null_df = df.filter(F.isnotnull(column))
    return summarise(non_null_df, [*by, F.col(column).alias("value")], n="count(*)")


def is_selected(column: str, selection: Sequence[str]) -> Column:
    """Build a multi-select filter predicate. An empty selection matches all rows, even nulls."""
    return F.col(column).isin(*selection) if selection else F.lit(True)


def explode_selections(
    df: DataFrame, column: str, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Emit each row once per named ``selection`` it matches, applying all filters in one pass."""
    labels = [
        F.when(is_selected(column, values), name) for name, values in selections.items()
    ]
    return df.withColumn("selection", F.explode(F.array(*labels))).filter(
        "selection IS NOT NULL"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stack_reports(reports: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union reports that have the same columns, adding each report's name as ``label_col``."""
    return union_all(
        report.select(F.lit(name).alias(label_col), "*")
        for name, report in reports.items()
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _aliased_column(name: str, expr: Column | str) -> Column:
    return F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)


def _to_column(expr: Column | str) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr
