"""Test the queries and the end-to-end pipeline on the sample corpus."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.crosscheck import statement
from pitwall.llm import queries
from tests.llm.test_copies import expected_near_duplicate_groups
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.support import assert_matches_sql, rows


@pytest.mark.parametrize("query", [queries.exact_copies, queries.repeated_words])
def test_query_matches_reference_sql(spark, archive, query):
    assert_matches_sql(query(spark, archive), statement(query.__name__), archive)


@pytest.fixture(scope="module")
def texts(spark, archive):
    return dict(queries.read_table(spark, archive).select("doc_id", "text").collect())


def test_repeated_bytes_match_brute_force(spark, archive, texts):
    expected = remove_repeats_brute_force(
        {doc_id: text.encode() for doc_id, text in texts.items()}, 100
    )
    assert rows(queries.repeated_bytes(spark, archive)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, (size, spans, retained) in expected.items()
    ]


def test_near_duplicate_groups_match_brute_force(spark, archive, texts):
    assert rows(
        queries.near_copy_classes(spark, archive)
    ) == expected_near_duplicate_groups(texts)


@pytest.mark.parametrize("query", [queries.source_mix, queries.balanced_shards])
def test_query_returns_one_row_per_document(spark, archive, texts, query):
    assert sorted(row.doc_id for row in query(spark, archive).collect()) == sorted(
        texts
    )


def test_quality_verdicts_match_labels(spark, archive):
    labels_df = queries.read_table(spark, archive, "labels")
    labelled_rows = (
        queries.quality_verdicts(spark, archive).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.kept == (row.quality == 1 and not row.base_failed) for row in labelled_rows
    )


def test_detects_toxicity_in_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    labelled_df = scored_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.02


def test_classifier_blocks_only_spam_hosts(spark, archive):
    classified_rows = (
        queries.url_verdicts(spark, archive).filter("rule IS NULL").collect()
    )
    assert {("-" in row.host, row.verdict) for row in classified_rows} == {
        (True, "block"),
        (False, "allow"),
    }


def test_pipeline_packs_deduplicated_high_quality_documents(spark, archive):
    chunks = corpus_pipeline.run(spark, archive).collect()
    copy_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    high_quality_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, archive).filter("kept").collect()
    }
    doc_to_group = dict(
        row[:2] for row in queries.near_copy_classes(spark, archive).collect()
    )
    assert copy_counts.keys() <= high_quality_ids
    assert (
        len({doc_to_group[doc_id] for doc_id in copy_counts})
        == len(copy_counts)
        > len(high_quality_ids) / 2
    )
    assert 1 < max(copy_counts.values()) <= 3
    sequence_count = len({chunk.sequence_id for chunk in chunks})
    assert sum(chunk.length for chunk in chunks) > 0.99 * 1024 * sequence_count
