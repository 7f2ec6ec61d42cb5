"""Deduplication and upserts for versioned rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.shaping import summarise

Keep = Literal["first", "last"]


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    keep: Keep = "first",
    **aggregations: Column | str,
) -> DataFrame:
    """Keep the first or last row per key, according to the ``order`` column.

    Rows with a null ``order`` are never selected, and rows with the same key and ``order`` must be
    exact duplicates. This runs as an aggregation, so duplicates of a skewed key are combined before
    the shuffle. ``aggregations`` are additional aggregates over all rows of a key; they replace
    columns of the same name.
    """
    agg_func = {"first": "min_by", "last": "max_by"}[keep]
    dedup_exprs = {
        name: f"{agg_func}(`{name}`, `{order}`)"
        for name in df.columns
        if name not in keys
    }
    return summarise(df, keys, **{**dedup_exprs, **aggregations})


def upsert_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    version: str | None = None,
    preserve: Sequence[str] = (),
    ranged: bool = False,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by key. Incoming nulls overwrite stored values.

    Keys must be unique and non-null on both sides. With ``version``, a stored row is kept if its
    version is greater than or equal to the incoming one. Columns in ``preserve`` keep their stored
    values on update. If ``ranged``, the join's shuffle also range-partitions the result by key.
    """
    value_cols = [name for name in stored.columns if name not in keys]
    old_df = stored.select(*keys, F.struct(*value_cols).alias("_old"))
    new_df = incoming.select(*keys, F.struct(*value_cols).alias("_new"))
    keep_old_row = (
        f"_new IS NULL OR _old.`{version}` >= _new.`{version}`"
        if version
        else "_new IS NULL"
    )

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        keep_old_value = "_old IS NOT NULL" if name in preserve else keep_old_row
        return f"if({keep_old_value}, _old.`{name}`, _new.`{name}`) AS `{name}`"

    joined = (
        _sort_based_full_join(old_df, new_df, keys)
        if ranged
        else old_df.join(new_df, list(keys), "full")
    )
    return joined.selectExpr(*map(build_merge_expr, stored.columns))


def _sort_based_full_join(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join by sorting: each key's first row takes ``_new`` from its second, if any."""
    unioned = old_df.unionByName(new_df, allowMissingColumns=True).repartitionByRange(
        *keys
    )
    window = Window.partitionBy(*keys).orderBy(F.isnull("_old"))
    paired = unioned.withColumns(
        {"_next": F.lead("_new").over(window), "_place": F.row_number().over(window)}
    )
    return paired.filter("_place = 1").withColumn("_new", F.coalesce("_new", "_next"))
