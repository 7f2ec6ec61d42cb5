"""Word-level substring deduplication using difference-cover anchors.

A difference cover D modulo a period has, for any two positions, a shift below the period that moves
both into D. It is therefore enough to hash short *anchors* at the positions in D: two identical
windows always contain an anchor at the same offset, regardless of alignment.

Only repeated anchors are extended, left and right, into the windows that contain them. The windows
are aggregated by 128-bit fingerprint, so the occurrences of a frequent passage are never compared
pairwise or collected into a list.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, compress, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from pitwall.llm.anchors import (
    intervals_to_mask,
    find_repeated_anchors,
    mask_to_intervals,
)
from pitwall.llm.corpus import encode_utf8, deduplicate_by_doc_id, map_rows, materialise

# Periods with a perfect difference set: each difference occurs once, giving the sparsest cover.
_PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo ``period``."""
    return next(
        cover
        for size in count()
        for cover in (
            (0, *residues) for residues in combinations(range(1, period), size)
        )
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Windows may overlap, never cross
    documents, and are matched against the original input. Words are compared without normalisation,
    and the whitespace between them is ignored.

    Returns ``doc_id``, ``n_words``, ``spans`` (the maximal removed spans, as word offsets ``start``
    and ``stop``) and ``kept``, the remaining words joined by single spaces.

    Null text is treated as empty, and a text shorter than a window keeps all its words. Among
    identical texts, only the first keeps its words. Null and duplicate ids are handled as in
    ``deduplicate_by_doc_id``. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    # A longer period gives fewer but shorter anchors, which produce more false-positive matches.
    period = max(
        period for period in _PERFECT_PERIODS if period <= max(1, 2 * window // 3)
    )
    matcher = _SubstringMatcher(window, period, difference_cover(period))
    texts = encode_utf8(deduplicate_by_doc_id(docs))

    anchors = find_repeated_anchors(texts, matcher.anchors)
    seeds = materialise(
        anchors.groupBy("doc_id").agg(F.collect_list("start").alias("seeds"))
    )
    windows = map_rows(
        texts.join(seeds, "doc_id"),
        matcher.extend,
        "doc_id bigint, high array<bigint>, low array<bigint>, start array<int>",
    ).select("doc_id", F.inline(F.arrays_zip("high", "low", "start")))
    first_occurrences = materialise(
        windows.groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start")
        )
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("originals"))
    )
    return map_rows(
        texts.join(seeds, "doc_id", "left").join(first_occurrences, "doc_id", "left"),
        matcher.cut_out,
        "doc_id bigint, n_words bigint, spans array<struct<start long, stop long>>, kept string",
    )


@dataclass(frozen=True)
class _SubstringMatcher:
    """Per-document seed-and-extend matching. ``seeds`` are the offsets of repeated anchors."""

    window: int
    period: int
    cover: tuple[int, ...]

    def anchors(self, text: bytes) -> Iterator[tuple]:
        """Yield anchor hashes and start offsets.

        Anchors are the longest n-grams that fit in a window at any shift.
        """
        words = text.split()
        if len(words) >= self.window:
            length = self.window - self.period + 1
            starts = (
                np.arange(0, len(words), self.period)[:, None] + self.cover
            ).ravel()
            starts = starts[starts + length <= len(words)].astype(np.int32)
            hashes = b"".join(
                map(xxh3_64_digest, _extract_ngrams(words, starts, length))
            )
            yield np.frombuffer(hashes, np.int64), starts

    def extend(self, doc_id: int, text: bytes, seeds: list[int]) -> Iterator[tuple]:
        """Yield the distinct fingerprints of windows containing a seed, with their first offsets."""
        words = text.split()
        reversed_starts = np.flatnonzero(self._around(seeds, len(words)))[::-1]
        fingerprints = map(
            xxh3_128_digest, _extract_ngrams(words, reversed_starts, self.window)
        )
        first_starts = dict(zip(fingerprints, reversed_starts.tolist()))
        high, low = (
            np.frombuffer(b"".join(first_starts), np.int64).reshape(-1, 2).T.copy()
        )
        yield doc_id, high, low, np.fromiter(first_starts.values(), np.int32)

    def cut_out(
        self,
        doc_id: int,
        text: bytes,
        seeds: list[int] | None,
        first_occurrences: list[int] | None,
    ) -> Iterator[tuple]:
        """Remove the windows that contain a seed, except for first occurrences."""
        words = kept_words = text.split()
        spans = []
        if seeds:
            is_duplicate = self._around(seeds, len(words))
            is_duplicate[first_occurrences or []] = False
            starts = np.flatnonzero(is_duplicate)
            removal_mask = intervals_to_mask(len(words), starts, starts + self.window)
            spans = list(map(tuple, mask_to_intervals(removal_mask).tolist()))
            kept_words = compress(words, (~removal_mask).tolist())
        yield doc_id, len(words), spans, b" ".join(kept_words)

    def _around(self, seeds: list[int], num_words: int) -> np.ndarray:
        """Return a boolean mask of the windows that contain a seed anchor."""
        starts = np.array(seeds)
        num_windows = num_words - self.window + 1
        return intervals_to_mask(
            num_windows, np.maximum(starts - self.period + 1, 0), starts + 1
        )


def _extract_ngrams(
    words: list[bytes], starts: np.ndarray, length: int
) -> Iterator[bytes]:
    padded = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(padded, np.uint8) == ord(" "))
    return (
        padded[a:b]
        for a, b in zip(spaces[starts].tolist(), spaces[starts + length].tolist())
    )
