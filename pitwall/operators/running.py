"""Skew-tolerant window calculations over ordered groups of any size.

A standard window sorts each group in one task, which fails when a single group holds a third of the
table. Here the rows are range-partitioned by group and sort order, so a large group is split into
*slices*, one per partition. Windows are evaluated within each slice. The last row of each slice
provides the carry-over state for the group's later slices, and those few rows are joined back.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary
from pitwall.operators.partitions import range_partition
from pitwall.operators.shaping import summarise
from pitwall.scratch import materialize

_SLICE_COLUMN = "_slice"


class RunningMeasure(ABC):
    """A window calculation whose state can be carried across slice boundaries."""

    @abstractmethod
    def local(self, row_window: WindowSpec) -> Column:
        """Compute each row's local state from the ordered rows of its group within its slice."""

    @abstractmethod
    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over from the final states of its group's ordered slices."""

    @abstractmethod
    def result(self, state: Column, carry: Column) -> Column:
        """Compute each row's final value. ``carry`` is null if the group has only one slice."""


@dataclass(frozen=True)
class RunningTotal(RunningMeasure):
    """Cumulative sum of a column, including the current row; null counts as 0."""

    column: str

    def local(self, row_window: WindowSpec) -> Column:
        return _zero_if_null(F.sum(self.column).over(_cumulative_window(row_window)))

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        return F.sum(state).over(_preceding_window(slice_window))

    def result(self, state: Column, carry: Column) -> Column:
        return state + _zero_if_null(carry)


@dataclass(frozen=True)
class GroupTotal(RunningMeasure):
    """Sum of a column over the whole group; null counts as 0."""

    column: str

    def local(self, row_window: WindowSpec) -> Column:
        return _zero_if_null(F.sum(self.column).over(_unbounded_window(row_window)))

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        return F.sum(state).over(_unbounded_window(slice_window))

    def result(self, state: Column, carry: Column) -> Column:
        return F.coalesce(carry, state)


@dataclass(frozen=True)
class RunningMinimum(RunningMeasure):
    """Cumulative minimum of a column, including the current row."""

    column: str

    def local(self, row_window: WindowSpec) -> Column:
        return F.min(self.column).over(_cumulative_window(row_window))

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        return F.min(state).over(_preceding_window(slice_window))

    def result(self, state: Column, carry: Column) -> Column:
        return F.least(state, carry)


@dataclass(frozen=True)
class Lag(RunningMeasure):
    """Value of a column in the previous row; null for the first row of a group."""

    column: str

    def local(self, row_window: WindowSpec) -> Column:
        return F.lag(_named_struct(value=F.col(self.column))).over(row_window)

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        return F.lag(self.column).over(slice_window)

    def result(self, state: Column, carry: Column) -> Column:
        return F.when(state.isNull(), carry).otherwise(state["value"])


@dataclass(frozen=True)
class TrailingMean(RunningMeasure):
    """Mean of a non-null column over up to ``size`` preceding rows; null for the first row."""

    column: str
    size: int

    def local(self, row_window: WindowSpec) -> Column:
        value = F.col(self.column).cast("double")
        return F.collect_list(value).over(row_window.rowsBetween(-self.size, -1))

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        tail = F.array_append(state, F.col(self.column).cast("double"))
        preceding_tails = F.collect_list(tail).over(
            slice_window.rowsBetween(-self.size, -1)
        )
        return self._latest(F.flatten(preceding_tails))

    def result(self, state: Column, carry: Column) -> Column:
        values = F.when(carry.isNull(), state).otherwise(
            self._latest(F.concat(carry, state))
        )
        return F.try_divide(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
        )

    def _latest(self, values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, self.size))


@dataclass(frozen=True)
class Streak(RunningMeasure):
    """Number of consecutive rows that satisfy a SQL condition, ending at the current row."""

    condition: str

    def local(self, row_window: WindowSpec) -> Column:
        position = F.row_number().over(row_window)
        break_position = F.when(F.expr(self.condition), None).otherwise(position)
        return _named_struct(
            position=position,
            last_break=F.max(break_position).over(_cumulative_window(row_window)),
        )

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        row_offset = _preceding_row_count(state, slice_window)
        return row_offset - _zero_if_null(
            F.max(row_offset + state["last_break"]).over(
                _preceding_window(slice_window)
            )
        )

    def result(self, state: Column, carry: Column) -> Column:
        return state["position"] - F.coalesce(state["last_break"], -carry, F.lit(0))


@dataclass(frozen=True)
class Rank(RunningMeasure):
    """Rank of each row; ties share a rank. ``columns`` must be the sort columns."""

    columns: Sequence[str]

    def local(self, row_window: WindowSpec) -> Column:
        return _named_struct(
            position=F.row_number().over(row_window), rank=F.rank().over(row_window)
        )

    def carried(self, state: Column, slice_window: WindowSpec) -> Column:
        row_offset = _preceding_row_count(state, slice_window)
        value = F.struct(*self.columns)
        previous_value = F.lag(value).over(slice_window)
        # A slice whose rows all tie with the previous slice's last row contributes no new rank.
        new_rank = F.when(~value.eqNullSafe(previous_value), row_offset + state["rank"])
        return _named_struct(
            before=row_offset,
            value=previous_value,
            rank=F.max(new_rank).over(_preceding_window(slice_window)),
        )

    def result(self, state: Column, carry: Column) -> Column:
        ties_previous_slice = F.struct(*self.columns).eqNullSafe(carry["value"])
        return (
            F.when(carry.isNull(), state["rank"])
            .when(ties_previous_slice, carry["rank"])
            .otherwise(carry["before"] + state["rank"])
        )


def with_running(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    /,
    spread: Sequence[str] = (),
    reread: bool = False,
    **measures: RunningMeasure,
) -> DataFrame:
    """Add running measures over each group of ``by``, sorted by ``order``.

    Rows that tie on ``order`` stay in one slice unless they differ in the ``spread`` columns.
    This triggers a Spark job eagerly: range boundaries are sampled, so the slices are materialized
    to give the rows and the carry-over state the same boundaries. Set ``reread`` if the result will
    be read repeatedly; the carry-over state is then materialized too, so each read scans the slices
    once instead of twice.
    """
    row_window = Window.partitionBy(_SLICE_COLUMN, *by).orderBy(*order)
    slice_window = Window.partitionBy(*by).orderBy(_SLICE_COLUMN)
    state_exprs = {}
    carry_exprs = []
    result_exprs = []
    for name, measure in measures.items():
        state_col = f"_state_{name}"
        carry_col = f"_carry_{name}"
        state_exprs[state_col] = measure.local(row_window)
        carry_exprs.append(
            measure.carried(F.col(state_col), slice_window).alias(carry_col)
        )
        result_exprs.append(
            measure.result(F.col(state_col), F.col(carry_col)).alias(name)
        )

    sliced_df = materialize(
        df.repartitionByRange(*by, *order, *spread)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
        .withColumns(
            {
                **state_exprs,
                "_ends_slice": F.lead(_SLICE_COLUMN).over(row_window).isNull(),
            }
        )
    )
    carry_df = (
        sliced_df.filter("_ends_slice")
        .select(
            _SLICE_COLUMN,
            *by,
            *carry_exprs,
            F.count(_SLICE_COLUMN)
            .over(_unbounded_window(slice_window))
            .alias("_slices"),
        )
        .filter("_slices > 1")
        .drop("_slices")
    )
    if reread:
        carry_df = materialize(carry_df)
    # Safe to broadcast: only a partition's first and last groups span slices, so two rows at most.
    joined = join_group_summary(sliced_df, F.broadcast(carry_df), [_SLICE_COLUMN, *by])
    return joined.select(*df.columns, *result_exprs)


def surrogate_key(
    df: DataFrame, order: Sequence[str], name: str, estimated_rows: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to N by ``order``, which must be unique.

    Rows are numbered within each sorted partition, then offset by the row count of the preceding
    partitions. For a large DataFrame, pass ``estimated_rows`` to bound the partition size.
    """
    numbered_df = materialize(
        range_partition(df, order, estimated_rows)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per partition.
    partition_stats = summarise(
        numbered_df, [_SLICE_COLUMN], size="count(*)", last_id="max(_id)"
    ).collect()
    offsets, last_key = {}, 0
    for partition_id, row_count, last_id in sorted(partition_stats):
        last_key += row_count
        offsets[partition_id] = last_key - last_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return numbered_df.select(
        F.expr(f"_id + array({offsets_sql})[{_SLICE_COLUMN}] AS `{name}`"), *df.columns
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_row_count(state: Column, slice_window: WindowSpec) -> Column:
    return _zero_if_null(F.sum(state["position"]).over(_preceding_window(slice_window)))


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
