"""Repartitioning helpers that bound the number of rows per task.

Spark sizes tasks by compressed bytes and runs a partial aggregation before each shuffle. For highly
compressible rows with high-cardinality keys, that fills task memory without reducing the data.
After repartitioning with these helpers, any grouping that includes the partition keys needs no
further shuffle. Note that all rows with the same key still end up in one task.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000

# Whether rows are already range-partitioned on the required sort order.
Layout = Literal["scattered", "ranged"]


def in_buckets(df: DataFrame, keys: Sequence[str], estimated_rows: int) -> DataFrame:
    """Hash-partition by ``keys``, deriving the partition count from ``estimated_rows``."""
    return df.repartition(*_partition_count_args(df, estimated_rows), *keys)


def range_partition(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> DataFrame:
    """Range-partition by ascending keys, deriving the partition count from ``estimated_rows``."""
    return df.repartitionByRange(*_partition_count_args(df, estimated_rows), *keys)


def _partition_count_args(df: DataFrame, estimated_rows: int) -> list[int]:
    """Return ``[num_partitions]``, or ``[]`` to let Spark choose if one per core is enough."""
    num_partitions = math.ceil(estimated_rows / ROWS_PER_TASK)
    return (
        [num_partitions]
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else []
    )
