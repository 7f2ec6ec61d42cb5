"""SQL access to the warehouse: catalog tables, temporary views and parameterized queries."""

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.shaping import literal_table, stack_reports, summarise
from pitwall.scratch import new_scratch_path
from pitwall.session import run_in_parallel
from pitwall.warehouse.schema import DIMENSIONS, FACT, TABLES, ColumnSpec, TableSpec
from pitwall.warehouse.star import Star


def create_warehouse(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace and its six tables, with comments, if they do not already exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
    )
    for table in TABLES:
        columns_ddl = ", ".join(map(_format_column_definition, table.columns))
        partition_clause = "PARTITIONED BY (season)" if table is FACT else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote_identifier(namespace, table.name)} ({columns_ddl}) "
            f"USING parquet {partition_clause} COMMENT {_quote_literal(table.comment)}"
        )


def load_catalog(spark: SparkSession, namespace: str, star: Star) -> None:
    """Overwrite the catalog tables from a star schema with surrogate keys, dimensions first."""

    def load_table(table: TableSpec) -> None:
        df = star.table(table.name).select(*table.column_names)
        if table is FACT:
            df = df.hint("rebalance", "season")
        df.write.insertInto(_quote_identifier(namespace, table.name), overwrite=True)

    run_in_parallel(spark, load_table, DIMENSIONS)
    load_table(FACT)


def publish_catalog(
    star: Star, namespace: str | None = None, location: str | None = None
) -> str:
    """Create and load the tables and return their namespace, which defaults to a temporary one."""
    spark = star.facts.sparkSession
    namespace = namespace or f"pitwall_{uuid.uuid4().hex}"
    create_warehouse(spark, namespace, location or new_scratch_path(spark, "catalog"))
    load_catalog(spark, namespace, star)
    return namespace


def read_catalog_star(spark: SparkSession, namespace: str) -> Star:
    """Read the star schema from a namespace, refreshing each table to pick up external writes."""

    def read_table(name: str) -> DataFrame:
        spark.catalog.refreshTable(_quote_identifier(namespace, name))
        return spark.table(_quote_identifier(namespace, name))

    return Star(read_table)


def list_catalog_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """Return catalog metadata for every column in a namespace, with its table's row count."""
    catalog_rows = spark.sql(f"SHOW TABLES IN {_quote_identifier(namespace)}").collect()
    table_names = [row.tableName for row in catalog_rows if not row.isTemporary]
    tables = {
        name: spark.table(_quote_identifier(namespace, name)) for name in table_names
    }
    columns_df = literal_table(
        spark,
        [
            (name, column, ordinal, data_type)
            for name, df in tables.items()
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        ],
        "table_name string, column_name string, ordinal int, data_type string",
    )
    if not tables:
        return columns_df.selectExpr("*", "0L AS row_count")
    row_counts = {
        name: summarise(df, row_count="count(*)") for name, df in tables.items()
    }
    return columns_df.join(stack_reports(row_counts, "table_name"), "table_name")


def register_views(star: Star) -> None:
    """Register the six tables as temporary views under their warehouse names."""
    for table in TABLES:
        star.table(table.name).createOrReplaceTempView(table.name)


def run_sql(
    star: Star, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL over the warehouse tables. ``:name`` parameters are bound, never interpolated."""
    register_views(star)
    return star.facts.sparkSession.sql(statement, args=dict(parameters or {}))


def _format_column_definition(column: ColumnSpec) -> str:
    default_clause = f" DEFAULT {column.default}" if column.default else ""
    return f"{_quote_identifier(column.name)} {column.type}{default_clause} COMMENT {_quote_literal(column.comment)}"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
