"""Exact quantiles, histograms and box plot summaries.

Most of these build on ``value_counts``, so rows are partially aggregated before any shuffle.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary
from pitwall.operators.running import GroupTotal, RunningTotal, with_running
from pitwall.operators.shaping import with_columns, summarise, value_counts


class Distribution:
    """Value counts and cumulative counts of a column, per group.

    Unlike Spark's ``percentile``, this never holds all of a group's values in one task's memory,
    at the cost of three shuffles and a materialized copy. If every group is known to be small, set
    ``small_groups`` to skip that cost: each group is then sorted within its partition, and
    duplicate values remain separate rows.
    """

    def __init__(
        self,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        small_groups: bool = False,
    ):
        self._by = list(by)
        totals = {"up_to": RunningTotal("n"), "size": GroupTotal("n")}
        if small_groups:
            values = df.selectExpr(*by, f"`{column}` AS value", "1 AS n")
            window = Window.partitionBy(*by).orderBy("value")
            self._positions = values.filter("value IS NOT NULL").withColumns(
                {name: total.local(window) for name, total in totals.items()}
            )
        else:
            self._positions = with_running(
                value_counts(df, column, by), by, ["value"], **totals
            )

    @property
    def counts(self) -> DataFrame:
        """The underlying value counts: group columns, ``value`` and ``n``."""
        return self._positions.drop("up_to", "size")

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return ``size``, ``minimum``, ``maximum`` and each named quantile per group.

        Each quantile is linearly interpolated between the adjacent values, which are returned as
        ``<name>_below`` and ``<name>_above``. Use those bounds for exact comparisons.
        """
        bound_exprs, quantile_exprs = {}, {}
        for name, probability in probabilities.items():
            numerator, denominator = Fraction(str(probability)).as_integer_ratio()
            scaled_index = f"{numerator} * (size - 1)"
            for side, rounding_offset in (("below", 0), ("above", denominator - 1)):
                index = f"({scaled_index} + {rounding_offset}) div {denominator}"
                bound_exprs[f"{name}_{side}"] = (
                    f"min(value) FILTER (WHERE up_to > {index})"
                )
            delta = f"double({name}_above) - {name}_below"
            quantile_exprs[name] = (
                f"{name}_below + ({delta}) * ({scaled_index} % {denominator}) / {denominator}"
            )
        summary = summarise(
            self._positions,
            self._by,
            size="coalesce(sum(n), 0)",
            minimum="min(value)",
            maximum="max(value)",
            **bound_exprs,
        )
        return with_columns(summary, **quantile_exprs)


def trim_quantiles(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return the rows whose value lies between two exact quantiles of the column, inclusive.

    The bounds are collected as literals, so the filter is pushed down to the scan.
    """
    bounds = Distribution(df, column).quantiles(low=low, high=high).first()
    return df.filter(F.col(column).between(bounds.low_above, bounds.high_below))


def summarise_with_medians(
    df: DataFrame, by: Sequence[str], medians: Mapping[str, str], **aggregations: str
) -> DataFrame:
    """Aggregate like ``summarise`` and add exact medians.

    ``medians`` maps output names to input columns. Each median requires another scan of ``df``, so
    it should be materialized or cheap to recompute.
    """
    summary = (
        summarise(df, by, **aggregations) if aggregations else df.select(*by).distinct()
    )
    for name, column in medians.items():
        median_df = Distribution(df, column, by).quantiles(**{name: 0.5})
        summary = join_group_summary(summary, median_df.select(*by, name), by)
    return summary


def histogram(counts: DataFrame, num_bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Bucket integer value counts into equal-width bins per group: ``bin``, its edges and ``n``.

    Bins span the minimum to the maximum, and only the last bin includes its upper edge. If all
    values are equal, the range is widened by 0.5 on each side. Empty bins are included. Values are
    assigned to bins using exact arithmetic.
    """
    ranges = summarise(counts, by, low="min(value)", high="max(value)", size="sum(n)")
    ranges = with_columns(
        ranges.filter("size > 0"), span="cast(high AS decimal(20,0)) - low"
    )
    bin_expr = f"least((cast(value AS decimal(20,0)) - low) * {num_bins} div span, {num_bins - 1})"
    binned_counts = join_group_summary(counts, ranges, by).selectExpr(
        *by, "low", "span", f"if(span = 0, {num_bins // 2}, {bin_expr}) AS bin", "n"
    )
    zero_counts = ranges.selectExpr(
        *by, "low", "span", f"explode(sequence(0L, {num_bins - 1})) AS bin", "0L AS n"
    )
    totals = summarise(
        binned_counts.unionByName(zero_counts), [*by, "low", "span", "bin"], n="sum(n)"
    )

    def build_edge_expr(index: str) -> str:
        return f"low - if(span = 0, 0.5D, 0D) + double(greatest(span, 1)) * {index} / {num_bins}"

    return totals.selectExpr(
        *by,
        "int(bin) AS bin",
        f"{build_edge_expr('bin')} AS bin_low",
        f"{build_edge_expr('(bin + 1)')} AS bin_high",
        "n",
    )


def box_plot_summary(
    distribution: Distribution, iqr_factor: float = 1.5, **aggregations: str
) -> DataFrame:
    """Return one row with the quartiles, whiskers and outlier count of an ungrouped distribution.

    Whiskers end at the furthest values within ``iqr_factor`` interquartile ranges of the box.
    ``aggregations`` are additional aggregates over the value counts.
    """
    quartiles = distribution.quantiles(p25=0.25, median=0.5, p75=0.75).select(
        "p25", "median", "p75"
    )
    is_inlier = f"value BETWEEN p25 - {iqr_factor} * (p75 - p25) AND p75 + {iqr_factor} * (p75 - p25)"
    return summarise(
        with_columns(
            join_group_summary(distribution.counts, quartiles, ()), inside=is_inlier
        ),
        n="coalesce(sum(n), 0)",
        **{name: F.max(name) for name in quartiles.columns},
        whisker_low="min(value) FILTER (WHERE inside)",
        whisker_high="max(value) FILTER (WHERE inside)",
        outliers="coalesce(sum(n) FILTER (WHERE NOT inside), 0)",
        **aggregations,
    )
