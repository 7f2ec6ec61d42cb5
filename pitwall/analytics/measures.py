"""Fact table aggregate expressions shared by several reports."""

from collections.abc import Iterable

# Retired cars keep their classified position, so they can count as podiums.
RESULT_AGGREGATES = {
    "entries": "count(*)",
    "points": "sum(points)",
    "wins": "count_if(finish = 1)",
    "podiums": "count_if(finish <= 3)",
}


def build_sum_aggregates(columns: Iterable[str]) -> dict[str, str]:
    """Build sum expressions that roll up pre-aggregated columns under the same names."""
    return {column: f"sum({column})" for column in columns}
