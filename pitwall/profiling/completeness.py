"""Completeness profiles of the raw tables: row counts, nulls, sentinel values and coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.ranking import top_rows
from pitwall.operators.shaping import with_columns, stack_reports, summarise

PROFILED_TABLES = (
    "races",
    "results",
    "drivers",
    "constructors",
    "circuits",
    "statuses",
    "pit_stops",
    "lap_times",
    "qualifying",
    "constructor_results",
)


def table_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the size and null percentage of each non-empty table, scanning each table once."""
    counts_by_table = {name: _count_nulls(df) for name, df in tables.items()}
    counts = stack_reports(counts_by_table, "table_name")
    return (
        counts.filter("row_count > 0")
        .selectExpr(
            "table_name",
            "row_count",
            "size(nulls) AS column_count",
            "size(array_remove(nulls, 0L)) AS columns_with_nulls",
            "aggregate(nulls, 0L, (total, more) -> total + more) AS null_cells",
        )
        .selectExpr("*", "100 * null_cells / (row_count * column_count) AS pct_null")
    )


def null_profile(df: DataFrame, critical_pct: float = 10) -> DataFrame:
    """Rank columns with nulls by descending null count, flagging those above ``critical_pct``."""
    exploded_counts = F.explode(F.map_from_arrays(F.lit(df.columns), "nulls"))
    null_counts = _count_nulls(df).select(
        "row_count", exploded_counts.alias("column_name", "null_rows")
    )
    null_rates = with_columns(
        null_counts.filter("null_rows > 0"), pct_null="100 * null_rows / row_count"
    )
    null_rates = null_rates.withColumn(
        "critical", F.col("pct_null") > critical_pct
    ).drop("row_count")
    return top_rows(null_rates, (), ["null_rows desc", "column_name"], len(df.columns))


def sentinel_profile(results: DataFrame) -> DataFrame:
    """Count results with the pit-lane sentinel (grid 0) and results with no finishing position."""
    counts = summarise(
        results,
        total="count(*)",
        grid_zero="count_if(grid = 0)",
        finish_missing="count_if(position_order IS NULL)",
    )
    return counts.unpivot(["total"], None, "check_name", "n").selectExpr(
        "check_name", "n", "try_divide(100 * n, total) AS pct"
    )


def compute_coverage_by_year(records: DataFrame, races: DataFrame) -> DataFrame:
    """Return record counts by race year and the number of seasons before coverage starts."""
    counts_by_race = summarise(records, ["race_id"], records="count(*)")
    counts_by_year = summarise(
        races.filter("race_year IS NOT NULL").join(counts_by_race, "race_id", "left"),
        [F.col("race_year").alias("year")],
        records="sum(records)",
    )
    # Both windows are unpartitioned, but process only one row per year.
    covered_years = with_columns(
        counts_by_year, earlier="count(*) OVER (ORDER BY year) - 1"
    ).dropna(subset="records")
    return covered_years.selectExpr(
        "year", "records", "min(earlier) OVER () AS years_before_coverage"
    )


def _count_nulls(df: DataFrame) -> DataFrame:
    null_counts_sql = ", ".join(f"count(*) - count(`{name}`)" for name in df.columns)
    return summarise(df, row_count="count(*)", nulls=f"array({null_counts_sql})")
