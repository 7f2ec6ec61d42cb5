"""Test exact and near-duplicate detection against brute-force reference implementations."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.llm import exact_dedup
from pitwall.llm import jaccard_join as join_module
from pitwall.llm.exact_dedup import build_index, find_copies, find_duplicates_in_history
from pitwall.llm.jaccard_join import (
    JoinOptions,
    choose_bands,
    jaccard_join,
    cluster_near_duplicates,
)
from pitwall.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edited,
    assign_ids,
    random_text,
)
from tests.support import rows

DUPLICATE_TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS * 2,
        "One",
        "one ",
        *["hot"] * 60,
        *(str(n % 70) for n in range(100)),
    ]
)
SMALL_BLOCK_OPTIONS = JoinOptions(block_docs=4, block_bytes=2000)
CHAIN_WORDS = random_text("chain", 400).split()
NEAR_DUPLICATE_TEXTS = assign_ids(
    [
        *EDGE_CASE_TEXTS * 2,
        edited(EDGE_CASE_TEXTS[-1], 0, 300),
        *(
            edited(random_text("family", 150), seed % 50, seed % 5)
            for seed in range(70)
        ),
        *(" ".join(CHAIN_WORDS[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{random_text('footer', 70)} {random_text(seed, 20)}" for seed in range(30)),
        # Pairs with Jaccard similarity of exactly 0.8 and just below it.
        *(
            random_text("limit", 104),
            random_text("limit", 84),
            random_text("under", 104),
            random_text("under", 83),
        ),
        *(random_text(seed, 60) for seed in range(100, 130)),
    ]
)


def expected_exact_duplicate_groups(texts):
    expected = []
    for doc_id, text in sorted(texts.items()):
        matching_ids = [
            other_id for other_id in texts if (texts[other_id] or "") == (text or "")
        ]
        expected.append(
            (doc_id, max(matching_ids), len(matching_ids), doc_id == max(matching_ids))
        )
    return expected


@given(st.sets(st.binary(max_size=32), max_size=300))
@settings(deadline=None)
def test_perfect_hash_uses_every_slot_once(keys):
    assert sorted(PerfectHash.build(list(keys)).slots(list(keys))) == list(
        range(len(keys))
    )


def test_perfect_hash_uses_few_bits_per_key():
    perfect_hash = PerfectHash.build([n.to_bytes(4) for n in range(20_000)])
    assert 8 * sum(map(len, perfect_hash.levels)) < 3.5 * 20_000


def test_exact_dedup_keeps_largest_id(spark):
    actual = rows(find_copies(make_corpus(spark, DUPLICATE_TEXTS), shard_keys=5))
    assert [row[:4] for row in actual] == expected_exact_duplicate_groups(
        DUPLICATE_TEXTS
    )
    assert all(
        row[4] == sha256((DUPLICATE_TEXTS[row[0]] or "").encode()).hexdigest()
        for row in actual
    )


def test_hash_collisions_do_not_drop_documents(spark, monkeypatch):
    def compute_weak_digests(texts):
        return texts.select(
            "doc_id", F.unhex(F.substring(F.md5("text"), 1, 1)).alias("digest")
        )

    monkeypatch.setattr(exact_dedup, "_digests", compute_weak_digests)
    assert [
        row[:4] for row in rows(find_copies(make_corpus(spark, DUPLICATE_TEXTS)))
    ] == expected_exact_duplicate_groups(DUPLICATE_TEXTS)


def test_deduplicates_new_documents_against_saved_index(spark, tmp_path):
    history = {1: "old", 2: "old", 3: "changed later", 4: "removed later", 5: None}
    build_index(make_corpus(spark, history)).write.parquet(str(tmp_path / "index"))
    history = {1: "old", 2: "old", 3: "something else", 5: None}
    docs = {
        10: "old",
        11: "new",
        12: "new",
        13: "changed later",
        14: "removed later",
        15: "",
    }
    actual = find_duplicates_in_history(
        make_corpus(spark, docs),
        spark.read.parquet(str(tmp_path / "index")),
        make_corpus(spark, history),
    )
    assert rows(actual, "doc_id", "keep_id", "kept") == [
        (10, 2, False),
        (11, 12, False),
        (12, 12, True),
        (13, 13, True),
        (14, 14, True),
        (15, 5, False),
    ]


def expected_near_duplicate_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = tuple((text or "").encode().split())
        shingles[doc_id] = {
            words[start : start + 5] for start in range(max(1, len(words) - 4))
        }

    def is_similar(left_id, right_id):
        overlap = len(shingles[left_id] & shingles[right_id])
        return 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        )

    neighbors = {
        doc_id: [other_id for other_id in texts if is_similar(doc_id, other_id)]
        for doc_id in texts
    }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for _ in texts:
        cluster_ids = {
            doc_id: min(cluster_ids[other_id] for other_id in neighbors[doc_id])
            for doc_id in texts
        }
    return [
        (
            doc_id,
            cluster_ids[doc_id],
            len(neighbors[doc_id]) - 1,
            doc_id == cluster_ids[doc_id],
        )
        for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize("options", [JoinOptions(), SMALL_BLOCK_OPTIONS])
def test_jaccard_join_finds_and_counts_all_similar_pairs(spark, options):
    assert rows(
        jaccard_join(make_corpus(spark, NEAR_DUPLICATE_TEXTS), options)
    ) == expected_near_duplicate_groups(NEAR_DUPLICATE_TEXTS)


def test_near_duplicate_clusters_match_brute_force(spark):
    expected = [
        (doc_id, cluster_id, is_kept)
        for doc_id, cluster_id, _, is_kept in expected_near_duplicate_groups(
            NEAR_DUPLICATE_TEXTS
        )
    ]
    assert (
        rows(
            cluster_near_duplicates(
                make_corpus(spark, NEAR_DUPLICATE_TEXTS), SMALL_BLOCK_OPTIONS
            )
        )
        == expected
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    find_block_pairs = join_module._meetings
    pair_dfs = []

    def spy(*dfs):
        pair_dfs.append(find_block_pairs(*dfs))
        return pair_dfs[-1]

    monkeypatch.setattr(join_module, "_meetings", spy)
    near_duplicates = {n: f"{random_text('family', 60)} number{n}" for n in range(800)}
    actual = cluster_near_duplicates(
        make_corpus(spark, near_duplicates), SMALL_BLOCK_OPTIONS
    )
    assert rows(actual.groupBy("class_id").count()) == [(0, 800)]
    # An all-pairs comparison of the 200 blocks would produce nearly 20,000 pairs.
    assert sum(df.count() for df in pair_dfs) < 1000


def test_block_pairs_are_unique_with_hub_first(spark):
    bucket_blocks = [(10, 1), (10, 5), (10, 9), (20, 5), (20, 9), (30, 7)]
    bucket_blocks = spark.createDataFrame(bucket_blocks, "bucket bigint, block bigint")
    assert rows(
        join_module._meetings(bucket_blocks.filter("block = 5"), bucket_blocks)
    ) == [(5, 1), (5, 9)]
    assert rows(join_module._meetings(bucket_blocks, bucket_blocks)) == [
        (1, 5),
        (1, 9),
        (5, 9),
    ]


def test_bands_reach_target_recall_within_hash_budget():
    assert choose_bands(0.8, 0.999999, 192) == (35, 5)
    assert choose_bands(0.8, 0.9, 128) == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        choose_bands(0.1, 0.999, 8)
