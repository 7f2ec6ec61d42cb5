"""Find candidate positions for duplicate passages using repeated anchors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.corpus import rebatch_by_size

# Approximate text size per batch when pre-aggregating anchor counts before the shuffle.
_COUNT_BATCH_SIZE = 2**23


def find_repeated_anchors(
    documents: DataFrame,
    extract_anchors: Callable[[bytes], Iterable[tuple]],
    *extra_cols: str,
) -> DataFrame:
    """Return ``doc_id``, ``anchor``, ``start`` and ``extra_cols`` per repeated anchor occurrence.

    ``extract_anchors`` yields parallel arrays for a text: 64-bit anchors, then 32-bit start
    offsets and ``extra_cols`` values.

    Only one representative row per anchor and batch is shuffled by anchor, and it receives the
    total ``occurrences``. The other rows are known duplicates, so they get null and are spread
    evenly across partitions. This limits skew: a hot key sends one row per batch to its partition.
    """
    column_names = ["anchor", "start", *extra_cols]

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _COUNT_BATCH_SIZE):
            anchor_arrays = [
                (np.full(len(arrays[0]), doc_id), *arrays)
                for doc_id, text in zip(
                    batch["doc_id"].to_pylist(), batch["text"].to_pylist()
                )
                for arrays in extract_anchors(text)
            ]
            if anchor_arrays:
                columns = dict(
                    zip(
                        ["doc_id", *column_names],
                        map(np.concatenate, zip(*anchor_arrays)),
                    )
                )
                yield pa.record_batch(
                    {**columns, "seen": _counts_at_first_occurrence(columns["anchor"])}
                )

    schema = ", ".join(
        ["doc_id bigint, anchor bigint", *(f"{name} int" for name in column_names[1:])]
    )
    is_representative = F.col("seen") > 0
    partition_key = F.when(is_representative, F.col("anchor")).otherwise(
        F.xxhash64("doc_id", "start")
    )
    total_count = F.sum("seen").over(Window.partitionBy(partition_key))
    # Sort so that batches and partition keys are deterministic across task retries.
    return (
        documents.sortWithinPartitions("doc_id")
        .mapInArrow(count_in_batches, f"{schema}, seen int")
        .select(
            "doc_id",
            *column_names,
            F.when(is_representative, total_count).alias("occurrences"),
        )
        .filter("NOT occurrences <=> 1")
    )


def intervals_to_mask(length: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Convert half-open, possibly overlapping intervals to a boolean mask of size ``length``."""
    max_stops = np.zeros(length, np.int32)
    np.maximum.at(max_stops, starts, stops.astype(np.int32))
    return np.maximum.accumulate(max_stops) > np.arange(length, dtype=np.int32)


def mask_to_intervals(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, stop)`` row for each maximal run of true values in the mask."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _counts_at_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return an array with each value's count at its first occurrence and 0 elsewhere."""
    sort_indices = np.argsort(values)
    sorted_values = values[sort_indices]
    group_starts = np.flatnonzero(
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    )
    counts = np.zeros(len(values), np.int32)
    counts[np.minimum.reduceat(sort_indices, group_starts)] = np.diff(
        group_starts, append=len(values)
    )
    return counts
