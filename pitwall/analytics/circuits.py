"""Reports on the impact of grid position at each circuit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.numbers import conditional_rate
from pitwall.operators.ranking import top_rows
from pitwall.operators.shaping import with_columns, summarise
from pitwall.warehouse.star import Star


def winning_grid_by_circuit(
    star: Star, min_wins: int = 5, with_coordinates: bool = False
) -> DataFrame:
    """Compute the quartiles and range of race winners' grid positions per circuit.

    ``with_coordinates`` also groups by ``lat`` and ``lng``, which separates circuits that share a
    name and country.
    """
    coordinate_cols = ["lat", "lng"] if with_coordinates else []
    circuit_key = ["circuit", "country", *coordinate_cols]
    winners = star.join(star.facts.filter("finish = 1 AND grid > 0"), *circuit_key)
    # The percentile keeps one counter per grid position, regardless of the number of races.
    grid_stats = summarise(
        winners,
        circuit_key,
        wins="count(*)",
        quartiles="percentile(grid, array(0.25, 0.5, 0.75))",
        pct_from_pole=F.round(conditional_rate("grid = 1"), 1),
        best_grid="min(grid)",
        worst_grid="max(grid)",
    )
    return grid_stats.filter(F.col("wins") >= min_wins).selectExpr(
        "circuit",
        "country",
        *(f"double({column}) AS {column}" for column in coordinate_cols),
        "wins",
        "quartiles[1] AS median_grid",
        "quartiles[0] AS p25_grid",
        "quartiles[2] AS p75_grid",
        "quartiles[2] - quartiles[0] AS iqr_grid",
        "double(pct_from_pole) AS pct_from_pole",
        "best_grid",
        "worst_grid",
    )


def circuit_extremes(winning_grids: DataFrame, top_n: int = 15) -> DataFrame:
    """Return circuits with the lowest (mode ``pole``) and highest (``open``) median winning grid.

    Expects the output of ``winning_grid_by_circuit`` with coordinates.
    """
    with_modes = with_columns(winning_grids, mode="explode(array('pole', 'open'))")
    scored = with_columns(
        with_modes, score="if(mode = 'pole', median_grid, -median_grid)"
    )
    circuit_key = ["circuit", "country", "lat", "lng"]
    metric_cols = [
        "wins",
        "median_grid",
        "p25_grid",
        "p75_grid",
        "pct_from_pole",
        "worst_grid",
    ]
    top_circuits = top_rows(scored, ["mode"], ["score", *circuit_key], top_n)
    return top_circuits.select("mode", "place", *circuit_key, *metric_cols)
