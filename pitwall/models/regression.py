"""OLS regression of finishing position on grid position, pit stop count and pit stop timing."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row

from pitwall.analytics.strategy import get_finishers_with_first_stop
from pitwall.functions.labels import era_of
from pitwall.operators.shaping import literal_table, summarise
from pitwall.warehouse.star import Star

# Maps each coefficient name to the SQL expression for its predictor.
PREDICTORS = {
    "intercept": "1",
    "per_grid": "grid",
    "per_stop": "pit_stops",
    "per_first_lap": "first_lap",
}
_TERMS = [*PREDICTORS.values(), "finish"]
_TERM_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))


def fit_finish_factor_regression(star: Star, pit_stops: DataFrame) -> DataFrame:
    """Regress finishing position on ``PREDICTORS`` per era; return coefficients and ``r_squared``.

    Spark computes the exact sums of cross products in one pass. The resulting row for each era is
    solved in rational arithmetic, so a fit is null only if the predictors are collinear or the
    response has zero variance, never because of rounding.
    """
    cross_products_sql = ", ".join(
        f"sum(cast(bigint({_TERMS[i]}) * {_TERMS[j]} AS decimal(28,0)))"
        for i, j in _TERM_PAIRS
    )
    stats_by_era = summarise(
        get_finishers_with_first_stop(star, pit_stops),
        [era_of().alias("era")],
        n="count(*)",
        products=f"array({cross_products_sql})",
    )
    fit_schema = ", ".join(f"{name} double" for name in [*PREDICTORS, "r_squared"])
    fits = [(row.era, row.n, *_fit(row)) for row in stats_by_era.collect()]
    return literal_table(
        stats_by_era.sparkSession, fits, f"era string, n bigint, {fit_schema}"
    )


def _fit(era_stats: Row) -> list[float | None]:
    num_terms = len(_TERMS)
    sums = dict(zip(_TERM_PAIRS, map(Fraction, era_stats.products), strict=True))
    matrix = [
        [sums[min(i, j), max(i, j)] for j in range(num_terms)] for i in range(num_terms)
    ]
    ss_total = matrix[-1][-1] - matrix[0][-1] ** 2 / era_stats.n
    # Gauss-Jordan elimination leaves the coefficients in the last column, above the residual sum
    # of squares. In a Gram matrix, a zero pivot means that the predictors are collinear.
    for col in range(len(PREDICTORS)):
        if not matrix[col][col] or not ss_total:
            return [None] * num_terms
        pivot_row = [value / matrix[col][col] for value in matrix[col]]
        matrix = [
            [value - row[col] * p for value, p in zip(row, pivot_row)] for row in matrix
        ]
        matrix[col] = pivot_row
    *coefficients, ss_residual = (row[-1] for row in matrix)
    return [*map(float, coefficients), float(1 - ss_residual / ss_total)]
