"""Test source mixing targets, budgets and weighted sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm.mixing import apply_mix, mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import rows


def expected_mixing_targets(sizes, weights, budget):
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        scale = (budget - sum(targets.values())) / sum(
            weights[name] for name in remaining_sources
        )
        capped_sources = {
            name
            for name in remaining_sources
            if scale * weights[name] > 3 * sizes[name]
        }
        for name in capped_sources or remaining_sources:
            targets[name] = min(scale * weights[name], 3 * sizes[name])
        remaining_sources -= targets.keys()
    return targets


@pytest.mark.usefixtures("many_tasks")
def test_sampled_sizes_approximate_redistributed_targets(spark):
    doc_counts = {"": 3, "Z": 30, "a": 900, "blank": 2, "web": 90, "é": 10, None: 400}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    input_rows = [
        (n, None if source == "blank" else random_text(n, n % 40), source)
        for n, source in enumerate(sources)
    ]
    input_rows += [(-1 - n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, input_rows)
    mix = mix_sources(docs, (5, 2, 1))
    actual = mix.collect()

    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in input_rows
    }
    sizes = {
        name: sum(word_counts[row[0]] for row in input_rows if row[2] == name)
        for name in doc_counts
    }
    targets = expected_mixing_targets(
        sizes, dict(zip(doc_counts, (5, 2, 1) * 3)), sum(sizes.values())
    )
    assert {row.doc_id: row.size for row in actual} == word_counts
    for name in doc_counts:
        source_rows = [row for row in actual if row.source == name]
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert source_rows[0].target == pytest.approx(targets[name])
        assert (
            abs(sum(row.taken for row in source_rows) - targets[name])
            <= max(r.size for r in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )
    assert rows(mix_sources(docs.repartition(5), (5, 2, 1))) == rows(mix)
    assert Counter(row.doc_id for row in apply_mix(docs, mix).collect()) == Counter(
        {row.doc_id: row.copies for row in actual}
    )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uffff", "\U0001f600", None]
    docs = documents(
        spark, [(n, "one two three", source) for n, source in enumerate(sources)]
    )
    targets = [
        target for _, target in rows(mix_sources(docs, (5, 2, 1)), "doc_id", "target")
    ]
    assert targets == pytest.approx([5, 2, 1, 5, 2])


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = documents(
        spark, [(n, "word", "web" if n < 6000 else "unwanted") for n in range(6100)]
    )
    weights = spark.createDataFrame([("web", 1.0)], "source string, weight double")
    quality = F.expr("array(4, 1, NULL)[doc_id % 3]")
    mix = (
        mix_sources(docs, weights, 500 / 6100, quality=quality)
        .filter("copies > 0")
        .collect()
    )
    sample_counts = Counter(row.doc_id % 3 for row in mix)
    assert {row.source for row in mix} == {"web"}
    assert (sample_counts.total(), sample_counts[2]) == (500, 0)
    assert 2.8 < sample_counts[0] / sample_counts[1] < 4.8
