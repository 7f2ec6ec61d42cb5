"""Test byte- and word-level substring deduplication against a brute-force reference."""

from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.substring_dedup import difference_cover, remove_repeated_words
from pitwall.llm.suffix_dedup import compute_bucket_pointers, remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edited,
    assign_ids,
    random_text,
)

PASSAGE = random_text("passage", 60)
TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1][130_000:],
        *[random_text("copied", 80)] * 4,
        *(edited(random_text("edited", 200), seed, 3) for seed in range(5)),
        *(
            f"{random_text(seed, seed)} {PASSAGE} {random_text(-seed - 0.5, 30)}"
            for seed in range(40)
        ),
        *(" ".join(PASSAGE.split()[7 : 7 + word_count]) for word_count in (19, 20, 21)),
        *(
            PASSAGE.encode()[4 : 4 + size].decode(errors="ignore")
            for size in (99, 100, 101)
        ),
        PASSAGE.replace(" ", "\n\t"),
        *(letter * size for letter, size in (("x", 100), ("y", 101), ("z", 102))),
        *(
            (random_text(f"loop{size}", 40)[:size] * 9)[: size + 103]
            for size in range(20, 110, 3)
        ),
        *(
            "".join(np.random.default_rng(seed).choice(["a", "b", " "], 400))
            for seed in range(6)
        ),
    ]
)


def remove_repeats_brute_force(sequences, width):
    """Return the original length, removed spans and retained items for each document ID."""
    seen, results = set(), {}
    for doc_id, items in sorted(sequences.items()):
        removal_mask = [False] * len(items)
        for start in range(len(items) - width + 1):
            if items[start : start + width] in seen:
                removal_mask[start : start + width] = [True] * width
            seen.add(items[start : start + width])
        runs = groupby(range(len(items)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        retained = [
            item for item, is_removed in zip(items, removal_mask) if not is_removed
        ]
        results[doc_id] = (
            len(items),
            [(run[0], run[-1] + 1) for run in removed_runs],
            retained,
        )
    return results


@pytest.mark.parametrize(
    ("min_bytes", "layout"),
    [(100, {}), (100, {"block_segments": 50, "crowd": 3}), (9, {"crowd": 4}), (37, {})],
)
def test_removes_repeated_bytes_regardless_of_suffix_partitioning(
    spark, min_bytes, layout
):
    actual = remove_repeated_bytes(
        make_corpus(spark, TEXTS), min_bytes, **layout
    ).collect()
    assert {
        row.doc_id: (row.n_bytes, row.spans, list(row.kept)) for row in actual
    } == remove_repeats_brute_force(
        {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}, min_bytes
    )


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_removes_repeated_words_at_any_alignment(spark, window):
    actual = remove_repeated_words(make_corpus(spark, TEXTS), window).collect()
    words_by_doc = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in TEXTS.items()
    }
    assert {row.doc_id: (row.n_words, row.spans, row.kept) for row in actual} == {
        doc_id: (size, spans, b" ".join(retained).decode())
        for doc_id, (size, spans, retained) in remove_repeats_brute_force(
            words_by_doc, window
        ).items()
    }


@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"abababab" * 3]), max_size=80),
    st.integers(8, 120),
)
@settings(deadline=None)
def test_bucket_pointers_match_sorted_suffix_order(parts, depth):
    data = b"".join(parts)
    pointers = compute_bucket_pointers(data, len(data) - np.arange(len(data)), depth)
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = {window: rank for rank, window in enumerate(sorted(set(windows)))}
    dense_ranks = np.unique(pointers[: len(windows)], return_inverse=True)[1]
    assert dense_ranks.tolist() == [ranks[window] for window in windows]


def test_difference_covers_have_minimum_size():
    assert difference_cover(13) == (0, 1, 3, 9)
    assert [len(difference_cover(period)) for period in (1, 3, 7, 21, 31)] == [
        1,
        2,
        3,
        5,
        6,
    ]
