"""Byte-level substring deduplication using suffix arrays built by bucket-pointer refinement.

A *window* is the first ``min_bytes`` of a suffix. The suffix array of a corpus does not fit in one
task, so suffixes are partitioned into small *blocks* that co-locate identical windows:

1. A window's *anchor* is its minimizer, the smallest hash of its short substrings. Adjacent windows
   usually share an anchor and are shuffled together as one *segment* of text.
2. Segments are partitioned into blocks by anchor. Those with a unique anchor are skipped.
3. Each block's suffixes are sorted (Schuermann and Stoye, 2007). All windows in a final bucket are
   identical, and all but the earliest are duplicates.
4. Skewed anchors (``crowded``) are salted across multiple blocks. The first occurrences from each
   block are then deduplicated by aggregating on a 128-bit fingerprint.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pitwall.llm.anchors import (
    intervals_to_mask,
    find_repeated_anchors,
    mask_to_intervals,
)
from pitwall.llm.corpus import encode_utf8, deduplicate_by_doc_id, map_rows, materialise

# Suffixes are initially bucketed by their first q bytes, which fit in one machine word.
_Q_GRAM_BYTES = 8
_MAX_ANCHOR_BYTES = 32
_MAX_SEGMENT_WINDOWS = 256
# Long texts are hashed in chunks of this many windows.
_CHUNK_SIZE = 2**17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, block_segments: int = 400, crowd: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross
    documents, and are matched against the original input. ``block_segments`` is the mean number of
    segments per block, and ``crowd`` is the occurrence count above which an anchor is salted;
    neither changes the result.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed spans, as byte offsets ``start``
    and ``stop``) and ``kept``, which is binary because a span may end inside a character.

    Null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Among
    identical texts, only the first keeps its bytes. Null and duplicate ids are handled as in
    ``deduplicate_by_doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < _Q_GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_Q_GRAM_BYTES}")
    texts = encode_utf8(deduplicate_by_doc_id(docs))
    segments = materialise(
        find_repeated_anchors(
            texts, partial(_split_into_segments, min_bytes=min_bytes), "windows"
        )
    )
    num_blocks = max(1, math.ceil(segments.count() / block_segments))
    skewed_anchors = segments.filter(F.col("occurrences") > crowd).select(
        "anchor", F.ceil(F.col("occurrences") / crowd).alias("spread")
    )
    segments = segments.join(
        materialise(skewed_anchors.distinct()), "anchor", "left"
    ).fillna({"spread": 1})
    salt = F.pmod(F.xxhash64("doc_id", "start"), "spread")
    block_id = F.pmod(F.xxhash64("anchor", salt), F.lit(num_blocks))
    block_results = materialise(
        _with_segment_bytes(texts, segments, min_bytes)
        .withColumn("block", block_id)
        .selectExpr("block", "doc_id", "start", "bytes", "spread > 1 AS crowded")
        .groupBy("block")
        .applyInArrow(
            lambda table: _search_block(table, min_bytes),
            "doc_id bigint, start bigint, stop bigint, fingerprint binary",
        )
    )
    duplicates = block_results.filter("fingerprint IS NULL").unionByName(
        _find_cross_block_duplicates(block_results)
    )
    spans = duplicates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("cuts")
    )
    return map_rows(
        texts.join(spans, "doc_id", "left").select(
            "doc_id", "text", "cuts.start", "cuts.stop"
        ),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start long, stop long>>, kept binary",
    )


def compute_bucket_pointers(
    data: bytes, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes and return the start of each suffix's bucket.

    ``suffix_lengths`` is the length of each suffix up to the end of its own text. Two suffixes of
    at least ``depth`` bytes get the same pointer if and only if their first ``depth`` bytes match.

    A bucket with a common prefix of d bytes is sorted by the pointers at offsets d, 2d, and so on.
    Those were refined in the previous pass, so d grows geometrically. Singleton buckets are final.
    """
    pointer_bits = max(1, len(data).bit_length())
    pointers = np.zeros(len(data), np.uint64)
    suffixes = np.flatnonzero(suffix_lengths >= _Q_GRAM_BYTES)
    ranks = np.arange(len(suffixes), dtype=np.uint64)
    keys = _q_grams(data)[suffixes]
    sorted_depth = _Q_GRAM_BYTES
    while len(suffixes):
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        pointers[suffixes] = np.maximum.accumulate(ranks * is_boundary[:-1])
        if sorted_depth >= depth:
            break
        next_depth = min(depth, sorted_depth * (64 // pointer_bits))
        unresolved = np.flatnonzero(
            ~(is_boundary[:-1] & is_boundary[1:])
            & (suffix_lengths[suffixes] >= next_depth)
        )
        suffixes = suffixes[unresolved]
        ranks = ranks[unresolved]
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys <<= np.uint64(pointer_bits)
            keys |= pointers[min(offset, next_depth - sorted_depth) :][suffixes]
        sorted_depth = next_depth
    return pointers


def _q_grams(data: bytes) -> np.ndarray:
    return np.ndarray(
        max(0, len(data) - _Q_GRAM_BYTES + 1), ">u8", data, strides=(1,)
    ).astype(np.uint64)


def _split_into_segments(text: bytes, min_bytes: int) -> Iterator[tuple]:
    """Yield the anchor, start offset and window count of each segment."""
    for chunk_start in range(0, len(text) - min_bytes + 1, _CHUNK_SIZE):
        hashes = _short_string_hashes(
            text[chunk_start : chunk_start + _CHUNK_SIZE + min_bytes - 1], min_bytes
        )
        num_windows = min(_CHUNK_SIZE, len(text) - min_bytes + 1 - chunk_start)
        anchors = _sliding_minimum(hashes, len(hashes) - num_windows + 1)
        is_start = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        # Split segments that may repeat internally, so that their anchor is detected as repeated.
        is_start |= _find_periodic_splits(hashes, anchors, is_start)
        starts = np.flatnonzero(is_start).astype(np.int32)
        window_counts = np.diff(starts, append=np.int32(num_windows))
        yield anchors[starts].view(np.int64), starts + chunk_start, window_counts


def _short_string_hashes(data: bytes, min_bytes: int) -> np.ndarray:
    hashes = _q_grams(data) * _HASH_MULTIPLIER
    width = _Q_GRAM_BYTES
    while 2 * width <= min(_MAX_ANCHOR_BYTES, min_bytes // 2):
        head = hashes[:-width]
        hashes = ((head ^ (head >> np.uint64(29))) + hashes[width:]) * _HASH_MULTIPLIER
        width *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_periodic_splits(
    hashes: np.ndarray, anchors: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return a mask of split points for segments whose anchor re-enters the sliding window.

    Identical windows contain their anchor at the same offsets, so it must re-enter between any two
    of them. Such a segment is split after its first window, then at fixed intervals to bound its
    length.
    """
    incoming_hashes = hashes[len(hashes) - len(anchors) + 1 :]
    anchor_repeats = ~is_start[1:] & (incoming_hashes == anchors[1:])
    if not anchor_repeats.any():
        return is_start
    positions = np.arange(len(anchors))
    segment_start = np.maximum.accumulate(positions * is_start)
    is_periodic = np.isin(segment_start, segment_start[1:][anchor_repeats])
    return is_periodic & ((positions - segment_start) % _MAX_SEGMENT_WINDOWS == 1)


def _with_segment_bytes(
    texts: DataFrame, segments: DataFrame, min_bytes: int
) -> DataFrame:
    def slice_segments(doc_id, text, starts, window_counts, anchors, salt_counts):
        slices = [
            text[start : start + count + min_bytes - 1]
            for start, count in zip(starts, window_counts)
        ]
        yield doc_id, starts, slices, anchors, salt_counts

    fields = ["start", "windows", "anchor", "spread"]
    segments_by_doc = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("all")
    )
    return map_rows(
        texts.join(
            segments_by_doc.select("doc_id", *(f"all.{name}" for name in fields)),
            "doc_id",
        ),
        slice_segments,
        "doc_id bigint, start array<int>, bytes array<binary>, anchor array<bigint>, "
        "spread array<bigint>",
    ).select("doc_id", F.inline(F.arrays_zip("start", "bytes", "anchor", "spread")))


def _search_block(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return a block's duplicate byte spans and its fingerprinted cross-block candidate windows.

    Identical segments have identical suffixes, so only the first occurrence needs sorting.
    """
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    content_ids = (
        segments["bytes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_first = np.diff(np.maximum.accumulate(content_ids), prepend=-1) > 0
    duplicates = segments.filter(~is_first)
    starts = duplicates["start"].to_numpy().astype(np.int64)
    duplicate_spans = {
        "doc_id": duplicates["doc_id"],
        "start": starts,
        "stop": starts + pc.binary_length(duplicates["bytes"]).to_numpy(),
        "fingerprint": pa.nulls(len(duplicates), pa.binary()),
    }
    distinct_results = _search_distinct(segments.filter(is_first), min_bytes)
    return pa.concat_tables(
        [distinct_results, pa.table(duplicate_spans)]
    ).combine_chunks()


def _search_distinct(segments: pa.Table, min_bytes: int) -> pa.Table:
    data = b"".join(segments["bytes"].to_numpy())
    sizes = pc.binary_length(segments["bytes"]).to_numpy()
    ends = np.cumsum(sizes)
    suffix_lengths = np.repeat(ends, sizes) - np.arange(len(data))

    window_starts = np.flatnonzero(suffix_lengths >= min_bytes)
    buckets = compute_bucket_pointers(data, suffix_lengths, min_bytes)[
        window_starts
    ].view(np.int64)
    first_occurrences = np.full(len(data), len(data))
    np.minimum.at(first_occurrences, buckets, window_starts)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[window_starts] = first_occurrences[buckets] < window_starts

    is_salted = np.repeat(segments["crowded"].to_numpy(), sizes)
    candidates = window_starts[(is_salted & ~is_duplicate)[window_starts]]
    fingerprints = [
        xxh3_128_digest(data[start : start + min_bytes])
        for start in candidates.tolist()
    ]
    spans = mask_to_intervals(is_duplicate)
    first_windows = np.concatenate((spans[:, 0], candidates))
    last_windows = np.concatenate((spans[:, 1] - 1, candidates))
    segment_indices = np.searchsorted(ends, first_windows, "right")
    offset_shifts = (segments["start"].to_numpy() - (ends - sizes))[segment_indices]
    return pa.table(
        {
            "doc_id": segments["doc_id"].to_numpy()[segment_indices],
            "start": first_windows + offset_shifts,
            "stop": last_windows + offset_shifts + min_bytes,
            "fingerprint": pa.array([None] * len(spans) + fingerprints, pa.binary()),
        }
    )


def _find_cross_block_duplicates(block_results: DataFrame) -> DataFrame:
    candidates = block_results.filter("fingerprint IS NOT NULL")
    first_occurrences = candidates.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "start")).alias("at")
    )
    return candidates.join(
        first_occurrences.select("at.*"), ["doc_id", "start"], "left_anti"
    )


def _remove_spans(
    doc_id: int, text: bytes, starts: list | None, stops: list | None
) -> Iterator[tuple]:
    if not starts:
        yield doc_id, len(text), [], text
        return
    removal_mask = intervals_to_mask(len(text), np.array(starts), np.array(stops))
    kept_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
    yield doc_id, len(text), list(
        map(tuple, mask_to_intervals(removal_mask).tolist())
    ), kept_bytes
