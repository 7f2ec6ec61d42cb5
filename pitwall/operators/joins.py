"""Skew-aware join helpers.

None of these forces a broadcast. Spark broadcasts a side if it is small enough, and otherwise
shuffles and splits the skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.shaping import stack_reports, summarise


def lookup_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join on an integer key that is unique in ``lookup``, letting Spark split skewed keys.

    By default Spark skips skew join optimization if an adjacent operator reuses the join's
    partitioning. Joining on the bitwise complement of the key prevents that reuse.
    """
    how = "left_semi" if lookup.columns == [key] else "inner"
    join_condition = F.expr(f"~`{key}` = ~_key")
    return df.join(lookup.withColumnRenamed(key, "_key"), join_condition, how).drop(
        "_key"
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's ``summary`` row using null-safe equality.

    Null-safe join keys get their own partitioning, so skewed groups are split as in
    ``lookup_join``. If ``by`` is empty, the summary is a single row attached as a scalar subquery.
    """
    if not by:
        subquery = summary.select(F.struct(*summary.columns)).scalar()
        return df.withColumn("_summary", subquery).select(*df.columns, "_summary.*")
    aliases = {key: f"_summary_{key}" for key in by}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``members``. Either side may have duplicate keys."""
    return join_group_summary(df, members.select(*keys).distinct(), keys, "left_semi")


def attach_child_count(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each parent's child row count, or 0 if none. Children are aggregated before the join."""
    counts = summarise(children, keys, **{output_col: "count(*)"})
    return parents.join(counts, list(keys), "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(0))
    )


def flag_non_members(
    df: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Flag rows whose ``key`` is null or missing from ``members``, which must be unique on ``key``.

    ``extra_cols`` are also joined from ``members``, and are null in flagged rows.
    """
    lookup = members.select(key, *extra_cols, F.lit(False).alias(flag_col))
    return df.join(lookup, key, "left").withColumn(
        flag_col, F.coalesce(flag_col, F.lit(True))
    )


def find_orphans(
    children: DataFrame, parents: Mapping[str, DataFrame], **aggregations: Column | str
) -> DataFrame:
    """Find orphaned foreign keys: ``column_name``, ``missing_id`` and ``orphans`` (row count).

    ``parents`` maps each foreign key column to a table with a column of the same name. Null counts
    as missing. All columns are checked in one scan, and only their distinct ids are shuffled.
    """
    foreign_keys = list(parents)
    other_cols = [column for column in children.columns if column not in parents]
    join_keys = ["column_name", "missing_id"]
    referenced_ids = summarise(
        children.unpivot(other_cols, foreign_keys, *join_keys),
        join_keys,
        orphans="count(*)",
        **aggregations,
    )
    parent_ids = {
        column: parent.select(column).toDF("missing_id")
        for column, parent in parents.items()
    }
    return referenced_ids.join(
        stack_reports(parent_ids, "column_name"), join_keys, "left_anti"
    )


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size_col: str,
    tile_rows: int = 512,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split large groups into square tiles.

    Both sides must hold their group's row count in ``size_col``. Each side of a group is hashed
    into buckets of about ``tile_rows`` rows, and each pair of buckets (a tile) is joined
    separately. Spark's own skew handling is based on input size, so it misses large outputs.
    """
    num_buckets = F.ceil(F.coalesce(size_col, F.lit(1)) / tile_rows)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), num_buckets))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ).drop(size_col)

    salt_cols = ["_row", "_column"]
    join_keys = [*keys, *salt_cols]
    # A fixed partition count stops AQE coalescing small inputs with a large output into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = salt_and_replicate(left, "_row", "_column").repartition(
        num_partitions, *join_keys
    )
    salted_right = salt_and_replicate(right, "_column", "_row").repartition(
        num_partitions, *join_keys
    )
    return salted_left.join(salted_right, join_keys).drop(*salt_cols)
