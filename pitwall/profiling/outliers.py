"""Distributions and outliers of grid positions, positions gained and lap times."""

from pyspark.sql import DataFrame

from pitwall.operators.distributions import Distribution, box_plot_summary, histogram
from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import with_columns, summarise, value_counts


def grid_histogram(results: DataFrame, bins: int = 30) -> DataFrame:
    """Return an equal-width histogram of grid positions, excluding pit-lane starts."""
    return histogram(value_counts(results.filter("grid > 0"), "grid"), bins)


def grid_box_summary(results: DataFrame) -> DataFrame:
    """Return quartiles, whiskers and outliers of grid positions, plus the count above 26."""
    return box_plot_summary(
        Distribution(results.filter("grid > 0"), "grid"),
        max_grid="max(value)",
        over_26="coalesce(sum(n) FILTER (WHERE value > 26), 0)",
    )


def gain_distribution(results: DataFrame, bins: int = 50) -> DataFrame:
    """Return an equal-width histogram of positions gained, with min, max and median on each row."""
    gains = results.filter("grid > 0").selectExpr(
        "try_subtract(grid, position_order) AS gain"
    )
    distribution = Distribution(gains, "gain")
    stats = distribution.quantiles(median=0.5).selectExpr(
        "minimum AS min_gain", "maximum AS max_gain", "median AS median_gain"
    )
    return join_group_summary(histogram(distribution.counts, bins), stats, ())


class LapTimeProfile:
    """Lap time outlier profile using the exact 1st and 99th percentiles, computed in one scan."""

    def __init__(self, lap_times: DataFrame):
        distribution = Distribution(lap_times, "elapsed_ms")
        bounds = distribution.quantiles(p01=0.01, p99=0.99).select(
            "p01", "p01_above", "p99", "p99_below"
        )
        self._counts = with_columns(
            join_group_summary(distribution.counts, bounds, ()),
            is_low="value < p01_above",
            is_high="value > p99_below",
        )

    def outliers(self) -> DataFrame:
        """Return one row: both percentiles in seconds and lap counts below, above and between them."""
        return summarise(
            self._counts,
            n="coalesce(sum(n), 0)",
            p01="max(p01) / 1000",
            p99="max(p99) / 1000",
            n_low="coalesce(sum(n) FILTER (WHERE is_low), 0)",
            n_high="coalesce(sum(n) FILTER (WHERE is_high), 0)",
        ).selectExpr("*", "n - n_low - n_high AS n_kept")

    def histograms(self, bins: int = 100) -> DataFrame:
        """Return equal-width lap time histograms in seconds for scopes ``all`` and ``trimmed``."""
        scope_expr = (
            "explode(if(is_low OR is_high, array('all'), array('all', 'trimmed')))"
        )
        counts = self._counts.selectExpr(f"{scope_expr} AS scope", "value", "n")
        return with_columns(
            histogram(counts, bins, ["scope"]),
            bin_low="bin_low / 1000",
            bin_high="bin_high / 1000",
        )
