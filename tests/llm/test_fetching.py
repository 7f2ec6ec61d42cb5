"""Test Bloom prefiltering, text lookup and exclusion by document ID."""

import pytest

from pitwall.llm import corpus
from pitwall.llm.corpus import join_texts, bloom_prefilter, exclude_ids
from tests.support import rows


@pytest.fixture(scope="module")
def texts(spark):
    return spark.range(-3000, 3000).selectExpr(
        "id * 4294967296 AS doc_id", "string(id) AS text"
    )


@pytest.fixture(scope="module")
def wanted(texts):
    return texts.filter("text LIKE '%07'").select("doc_id")


@pytest.mark.parametrize("words", [1, 16, 2**20])
def test_bloom_filter_has_no_false_negatives(texts, wanted, words):
    assert set(rows(wanted)) <= set(
        rows(bloom_prefilter(texts, wanted, "doc_id", words), "doc_id")
    )


def test_large_bloom_filter_has_few_false_positives(texts, wanted):
    assert bloom_prefilter(texts, wanted, "doc_id", 1024).count() < 1.5 * wanted.count()


def test_join_texts_matches_inner_join(texts, wanted):
    assert rows(join_texts(texts, wanted)) == rows(texts.join(wanted, "doc_id"))
    assert join_texts(texts, wanted.limit(0)).isEmpty()


@pytest.mark.parametrize("words", [1, 2**20])
def test_exclude_ids_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(corpus, "_SIEVE_WORDS", words)
    conflicting_columns = (
        f"'extra' AS {name}" for name in ("word", "bits", "bitmap", "docs", "unwanted")
    )
    docs = spark.range(-200, 200).selectExpr(
        *conflicting_columns, "int(id) AS doc_id", "string(id) AS text"
    )
    remaining = exclude_ids(docs, spark.range(-210, 210, 7).toDF("doc_id"))
    assert remaining.dtypes == docs.dtypes
    assert rows(remaining) == rows(docs.filter("doc_id % 7 != 0"))
