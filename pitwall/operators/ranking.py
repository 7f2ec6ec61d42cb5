"""Sorting, ranks and top-k.

An order is written as in SQL, for example ``["points desc", "team"]``. Null is the largest value:
last when ascending and first when descending.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary
from pitwall.operators.running import Rank, with_running
from pitwall.operators.shaping import summarise
from pitwall.scratch import materialize

_DESC_SUFFIX = " desc"


def sort_rows(frame: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows in the given order."""
    return frame.orderBy(*_sort_keys(order))


def rank_within(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    key: Sequence[str],
    name: str,
) -> DataFrame:
    """Rank every row in its group; ties share a rank and leave gaps.

    ``key`` identifies a row in its group. It does not affect the rank, but lets the rows of one
    huge tie be spread over many tasks.
    """
    return with_running(
        frame, by, _sort_keys(order), spread=key, **{name: Rank(_columns(order))}
    )


def top_ranks(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], limit: int, name: str
) -> DataFrame:
    """The rows whose rank in their group is at most ``limit``, ties included.

    Ranks are worked out from the counts of each group's best ``limit`` values, so tied rows never
    meet in one task. The frame is read twice and should be stored or cheap.
    """
    values = [*by, *_columns(order)]
    best = top_rows(
        summarise(frame, values, _tied="count(*)"), by, order, limit, "_place"
    )
    earlier = Window.partitionBy(*by).orderBy("_place")
    rank = F.sum("_tied").over(earlier) - F.col("_tied") + 1
    ranks = best.select(*values, rank.alias(name)).filter(F.col(name) <= limit)
    # Once stored, the few ranks are known to be small before the frame would be shuffled.
    return join_group_summary(frame, materialize(ranks), values, "inner")


def top_rows(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """The first ``limit`` rows of each group, numbered from 1, even if that cuts a tie.

    Every task keeps only its own first ``limit`` rows per group before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*_sort_keys(order)))
    return frame.withColumn(name, place).filter(F.col(name) <= limit)


def top_rows_in_latest_period(
    frame: DataFrame, by: Sequence[str], period: str, order: Sequence[str], limit: int
) -> DataFrame:
    """``top_rows`` among the rows of each group's highest known ``period``."""
    first = top_rows(
        frame.filter(F.isnotnull(period)), by, [period + _DESC_SUFFIX, *order], limit
    )
    latest = F.col(period) == F.max(period).over(Window.partitionBy(*by))
    return first.withColumn("_latest", latest).filter("_latest").drop("_latest")


def _columns(order: Sequence[str]) -> list[str]:
    return [term.removesuffix(_DESC_SUFFIX) for term in order]


def _sort_keys(order: Sequence[str]) -> list[Column]:
    return [
        F.asc_nulls_last(column) if term == column else F.desc_nulls_first(column)
        for term, column in zip(order, _columns(order), strict=True)
    ]
