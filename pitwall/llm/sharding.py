"""Shards of near-equal bytes from sampled splitters, with built-in functions only.

Keys are sampled in proportion to their bytes, and quantiles of the sample cut the key space into
ranges much smaller than a shard. The ranges are then measured on all rows. Any that is overfull is
sampled and cut again. At last, runs of neighbouring ranges make up the shards.

What is collected, the sample and one row per range, depends on the number of shards and the
tolerance, but not on the size of the corpus.
"""

import json
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    deduplicate_by_doc_id,
    materialise,
    text_or_empty,
    uniform,
)
from pitwall.operators.joins import join_group_summary

# The bytes that a record takes besides its text.
RECORD_OVERHEAD = 16

_SAMPLES_PER_FULL_RANGE = 16


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.02,
    seed: int = 0,
    **carried: Column,
) -> DataFrame:
    """Give each document a ``shard`` from 0 and a gapless ``slot`` in it, in order of key and id.

    ``key`` is an integer column. By default it is a hash of the text, which shuffles the corpus and
    brings equal texts together. Documents of one key stay in one shard unless they fill more than
    ``tolerance`` of it. A shard differs from the mean by about that share plus the largest
    document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus ``RECORD_OVERHEAD``), ``shard``, ``slot`` and the
    expressions in ``carried``.

    A null text is empty, and a null key is 0. With fewer documents than shards, the last shards
    stay empty. Null and repeated ids are treated as in ``identified``. Other columns are ignored,
    and no rows give no rows.
    """
    if shards < 1 or not 0 < tolerance <= 1:
        raise ValueError("shards must be positive, and tolerance must lie in (0, 1]")
    key = (
        F.xxhash64(text_or_empty())
        if key is None
        else F.coalesce(key.cast("bigint"), F.lit(0))
    )
    records = materialise(
        deduplicate_by_doc_id(docs).select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            (F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD).alias(
                "size"
            ),
            key.alias("_key"),
            *(column.alias(name) for name, column in carried.items()),
        )
    )
    limit = (records.agg(F.sum("size")).first()[0] or 1) / shards * tolerance
    records = _with_sort_positions(records, limit)
    splitters, ranges = _compute_range_partitions(records, limit, seed)

    shard_of, first_slot = _assign_ranges_to_shards(ranges, shards, len(splitters) + 1)
    in_range = (
        F.row_number().over(Window.partitionBy("_range").orderBy("_key", "doc_id")) - 1
    )
    return records.withColumn("_range", _range_index(splitters)).select(
        "doc_id",
        "size",
        _array_literal(shard_of, "int")[F.col("_range")].alias("shard"),
        (_array_literal(first_slot, "bigint")[F.col("_range")] + in_range).alias(
            "slot"
        ),
        *carried,
    )


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write the rows to the new folder ``path``, one subfolder per shard, in files of slot order.

    ``shard`` and ``slot`` replace columns of those names. Several tasks share a large shard.
    """
    places = materialise(
        assign_shards(docs, shards, **options).select("doc_id", "shard", "slot")
    )
    rows = deduplicate_by_doc_id(docs).drop("shard", "slot").join(places, "doc_id")
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _with_sort_positions(records: DataFrame, limit: float) -> DataFrame:
    """Add the ``_position`` that splitters are compared with, and the bytes ``_at_position``.

    The documents of a key share a position, unless the key alone would overfill a range.
    """
    keys = records.groupBy("_key").agg(F.sum("size").alias("_at_position"))
    heavy = F.col("_at_position") > limit
    tie = F.when(heavy, F.col("doc_id")).otherwise(0)
    return materialise(
        join_group_summary(records, keys, ["_key"]).withColumns(
            {
                "_position": F.array("_key", tie),
                "_at_position": F.when(heavy, F.col("size")).otherwise(
                    F.col("_at_position")
                ),
            }
        )
    )


def _compute_range_partitions(
    records: DataFrame, limit: float, seed: int
) -> tuple[list, list[Row]]:
    """Splitters and their ranges. None holds over ``limit`` besides its largest position."""
    splitters: list[tuple[int, int]] = []
    for attempt in count():
        placed = records.withColumn("_range", _range_index(splitters))
        measured = placed.groupBy(F.col("_range").alias("number")).agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.max("_at_position").alias("largest"),
        )
        ranges = sorted(measured.collect())
        overfull = {each.number for each in ranges if each.size - each.largest > limit}
        if not overfull:
            return splitters, ranges

        step = limit / _SAMPLES_PER_FULL_RANGE
        is_overfull = _array_literal(
            [n in overfull for n in range(len(splitters) + 1)], "boolean"
        )
        drawn = uniform(seed, F.lit(attempt), "doc_id") * step < F.col("size")
        sample = placed.filter(drawn & is_overfull[F.col("_range")]).select(
            "_position", "size"
        )
        weighted = sorted(
            (tuple(position), max(size, step)) for position, size in sample.collect()
        )
        splitters = sorted({*splitters, *_quantiles(weighted, limit / 3)})


def _quantiles(sample: Sequence[tuple[tuple, float]], spacing: float) -> list[tuple]:
    """The positions that cut a sorted, weighted sample into parts of at most ``spacing``."""
    cuts, filled = [], 0.0
    for position, weight in sample:
        if filled + weight > spacing:
            cuts.append(position)
            filled = 0.0
        filled += weight
    return cuts


def _range_index(splitters: Sequence[tuple[int, int]]) -> Column:
    """The number of splitters at or before a row's position, by binary search."""
    table = _array_literal(splitters, "array<bigint>")
    strides = _array_literal(
        [2**bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(passed: Column, stride: Column) -> Column:
        reached = F.get(table, passed + stride - 1) <= F.col("_position")
        return F.when(reached, passed + stride).otherwise(passed)

    return F.aggregate(strides, F.lit(0), advance)


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int, numbers: int
) -> tuple[list, list]:
    """Each range's shard and first slot. A shard ends nearest to its fair share of what is left."""
    shard_of = [0] * numbers
    first_slot = [0] * numbers
    shard = 0
    filled = 0
    rows = 0
    left = sum(each.size for each in ranges)
    for done, each in enumerate(ranges):
        full = filled + each.size / 2 > left / (shards - shard)
        if rows and (full or len(ranges) - done < shards - shard):
            shard, filled, rows, left = shard + 1, 0, 0, left - filled
        shard_of[each.number], first_slot[each.number] = shard, rows
        filled = filled + each.size
        rows = rows + each.rows
    return shard_of, first_slot


def _array_literal(values: Sequence, element: str) -> Column:
    """A constant array as a single node of the plan, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element}>")
