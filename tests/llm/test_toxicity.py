"""Test positive-unlabelled (PU) learning for toxicity classification. All insults are synthetic."""

import random

import pytest

from pitwall.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, documents, random_text

INSULTS = ["blorp", "Snarfwit", "grunkle", "zib"]
COMMON_WORDS = random_text("vocabulary", 300).split()


def text(doc_id):
    """Generate deterministic text, appending an insult for every fifth document ID."""
    words = random.Random(doc_id).choices(COMMON_WORDS, k=20 + doc_id % 47)
    return " ".join(words + [INSULTS[doc_id % 4] + "!"] * (doc_id % 5 == 0))


@pytest.mark.parametrize("bounds", [{}, {"max_examples": 80, "max_unlabelled": 900}])
def test_detects_unseen_toxic_texts_when_most_positives_are_unlabelled(spark, bounds):
    docs = make_corpus(spark, {doc_id: text(doc_id) for doc_id in range(2000)})
    positives_df = docs.filter("doc_id % 15 = 0")
    model = fit_toxicity(docs, positives_df, 0.2, **bounds)

    held_out_rows = [(doc_id, text(doc_id), None) for doc_id in range(2000, 2500)]
    held_out_rows += [(None, edge_case, None) for edge_case in EDGE_CASE_TEXTS]
    held_out_rows.append((0, f"{EDGE_CASE_TEXTS[-1]} BLORP", None))
    scored_rows = score_toxicity(documents(spark, held_out_rows), model).collect()
    assert len(scored_rows) == len(held_out_rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1
        is_toxic = row.doc_id is not None and row.doc_id % 5 == 0
        assert row.predicted == (row.score >= 0.5) == is_toxic


@pytest.mark.parametrize("size", [0, 10])
def test_scores_default_to_prior_without_positive_examples(spark, size):
    docs = make_corpus(spark, {doc_id: text(doc_id) for doc_id in range(size)})
    scored_df = score_toxicity(docs, fit_toxicity(docs, docs.limit(0), 0.1))
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.1] * size)
