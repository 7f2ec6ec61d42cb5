"""Test every operator and stage with empty input, null IDs and duplicate IDs."""

from functools import partial

import pytest

from corpus_pipeline import STAGES
from pitwall.llm.corpus import deduplicate_by_doc_id
from pitwall.llm.exact_dedup import find_copies
from pitwall.llm.jaccard_join import jaccard_join
from pitwall.llm.mixing import mix_sources
from pitwall.llm.quality import judge_quality
from pitwall.llm.queries import packing_manifest
from pitwall.llm.sharding import assign_shards
from pitwall.llm.substring_dedup import remove_repeated_words
from pitwall.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import documents, random_text
from tests.support import rows

ROWS = [
    (1, random_text(1, 60), "web"),
    (1, random_text(1, 60), "web"),
    (2, None, None),
    (2, random_text(2, 60), "web"),
    (3, None, None),
    (None, random_text(4, 60), "web"),
    (None, None, None),
]
EACH_ID = [1, 2, 3]
EACH_ROW = [row[0] for row in ROWS]
OPERATORS = {
    "mixing": (partial(mix_sources, weights=[1]), EACH_ID),
    "exact": (find_copies, EACH_ID),
    "bytes": (remove_repeated_bytes, EACH_ID),
    "jaccard": (jaccard_join, EACH_ID),
    "sharding": (partial(assign_shards, shards=40), EACH_ID),
    "words": (remove_repeated_words, EACH_ID),
    "quality": (judge_quality, EACH_ROW),
    "packing": (packing_manifest, EACH_ROW),
}
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, 2, None],
    "exact_dedup": EACH_ID,
    "near_dedup": EACH_ID,
    "source_mixing": [1, 2],
    "packing": EACH_ROW,
}


def test_deduplicate_by_doc_id_keeps_max_text(spark):
    docs = documents(spark, ROWS)
    assert deduplicate_by_doc_id(docs).columns == docs.columns
    assert rows(deduplicate_by_doc_id(docs), "doc_id", "text", "source") == [
        ROWS[0],
        ROWS[3],
        ROWS[4],
    ]


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_expected_ids_and_handles_empty_input(spark, name):
    operator, expected_ids = OPERATORS[name]
    result = operator(documents(spark, ROWS))
    empty_result = operator(documents(spark, []))
    assert rows(result, "doc_id") == [(doc_id,) for doc_id in expected_ids]
    assert (empty_result.dtypes, empty_result.collect()) == (result.dtypes, [])


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_keeps_expected_rows_and_columns(spark, name, stage):
    docs = documents(spark, ROWS)
    result = stage(spark, docs, "")
    assert rows(result, "doc_id") == [
        (doc_id,) for doc_id in EXPECTED_IDS_BY_STAGE[name]
    ]
    assert name == "packing" or set(result.collect()) <= set(docs.collect())
    assert stage(spark, documents(spark, []), "").collect() == []
