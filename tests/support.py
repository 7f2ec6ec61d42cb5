"""Helpers for comparing rows and query plans."""

import math
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def in_order(records):
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return in_order((df.select(*columns) if columns else df).collect())


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df, sql, folder):
    """Assert that a DataFrame matches a DuckDB query over the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        expected = connection.sql(sql)
        assert sorted(expected.columns) == sorted(df.columns)
        # Sort by double columns last so that floating-point error does not affect row order.
        columns = [
            name for name, dtype in sorted(df.dtypes, key=lambda c: c[1] == "double")
        ]
        expected_rows = in_order(
            expected.select(", ".join(f'"{name}"' for name in columns)).fetchall()
        )
    actual_rows = rows(df, *columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, int | float | Decimal):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
