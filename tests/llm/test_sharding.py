"""Test shard balancing and ordering."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm import sharding
from pitwall.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text
from tests.support import rows

TEXTS = assign_ids(
    [
        None,
        "",
        *["hot " * 30] * 1000,
        *(random_text(n % 1500, n % 30) for n in range(2000)),
    ]
)


def group_by_shard(assignments):
    shards = defaultdict(list)
    for row in sorted(assignments, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("samples", [16, 0.5])
def test_shards_are_balanced_despite_skew_or_small_sample(spark, monkeypatch, samples):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_FULL_RANGE", samples)
    assignments = assign_shards(make_corpus(spark, TEXTS), 8).collect()
    doc_sizes = {
        doc_id: len((text or "").encode()) + 16 for doc_id, text in TEXTS.items()
    }
    assert sorted((row.doc_id, row.size) for row in assignments) == sorted(
        doc_sizes.items()
    )
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(assignments).values()
    ]
    assert shard_sizes == pytest.approx([sum(doc_sizes.values()) / 8] * 8, rel=0.03)

    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[TEXTS[row.doc_id]].add(row.shard)
    assert {text for text, shards in shards_by_text.items() if len(shards) > 1} - {
        ""
    } == {"hot " * 30}


def test_oversized_document_does_not_cause_empty_shards(spark):
    docs = make_corpus(
        spark, assign_ids([*EDGE_CASE_TEXTS, *(random_text(n, 5) for n in range(20))])
    )
    assert list(group_by_shard(assign_shards(docs, 12).collect())) == list(range(12))


def test_written_shards_are_sorted_by_key(spark, tmp_path):
    docs = make_corpus(spark, TEXTS)
    write_shards(docs, str(tmp_path / "shards"), 5, key=-F.col("doc_id"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    ordered_docs = [
        row[2:] for row in rows(written_df, "shard", "slot", "doc_id", "text")
    ]
    assert ordered_docs == sorted(TEXTS.items(), reverse=True)
    assert written_df.select("shard").distinct().count() == 5
