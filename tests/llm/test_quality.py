"""Test quality metrics against a brute-force reference, and the ordering of filter rules."""

from collections import Counter

from pyspark.sql import functions as F

from pitwall.llm.quality import (
    REPORTED_MEASURES,
    Rule,
    judge_quality,
    filter_by_quality,
    order_rules,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus, assign_ids, random_text
from tests.support import get_executed_plan, rows

HIGH_QUALITY_TEXTS = [
    random_text(1, 50),
    random_text(2, 300).replace(" ", "\n", 9),
    f"{random_text(3, 75)} {random_text(3, 25)}",
]
# Synthetic texts designed to fail the quality rules.
LOW_QUALITY_TEXTS = [
    random_text(1, 49),
    f"{random_text(3, 74)} {random_text(3, 26)}",
    random_text(4, 80).replace(" ", "# "),
    random_text(5, 80).upper(),
    random_text(6, 80).replace(" ", "andthensome "),
    random_text(7, 200) + "\nmenu" * 9,
]
REPETITION_TEXTS = [
    "a b a",
    "a a a a",
    "x\n x\nx\r\nx\n\n \n \nx",
    "a b c d a b c <&> b c d",
]
TEXTS = assign_ids(
    [*EDGE_CASE_TEXTS, *HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, *REPETITION_TEXTS]
)


def expected_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_and_filter_results(spark):
    docs = make_corpus(spark, TEXTS)
    quality_df = judge_quality(docs)
    assert rows(quality_df, "doc_id", *REPORTED_MEASURES) == [
        (doc_id, *expected_quality_metrics(text or ""))
        for doc_id, text in sorted(TEXTS.items())
    ]
    assert {row.text for row in quality_df.filter("kept").collect()} == {
        *HIGH_QUALITY_TEXTS,
        EDGE_CASE_TEXTS[-1],
    }
    assert rows(filter_by_quality(docs)) == rows(
        docs.filter(F.col("text").isin(*HIGH_QUALITY_TEXTS, EDGE_CASE_TEXTS[-1]))
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def min_words_rule(name, min_words, cost):
        return Rule(name, lambda m: m["n_words"] < min_words, lambda m: F.lit(cost))

    rules = [
        min_words_rule("dear", 90, 1000),
        min_words_rule("redundant", 40, 1),
        Rule("long", lambda m: m["n_words"] >= 90, lambda m: F.lit(2)),
        min_words_rule("cheap", 50, 1),
    ]
    docs = make_corpus(spark, {n: random_text(n, n) for n in range(100)})
    ordered_rules = order_rules(docs, rules)
    assert [rule.name for rule in ordered_rules] == [
        "cheap",
        "long",
        "dear",
        "redundant",
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule(
            "trap", lambda m: F.raise_error(F.col("text")).isNull(), lambda m: F.lit(1)
        ),
        Rule("all", lambda m: m["n_words"] >= 0, lambda m: F.lit(1)),
    ]
    assert filter_by_quality(
        make_corpus(spark, TEXTS), rules[::-1], sample_size=0
    ).isEmpty()


def test_quality_plan_has_no_shuffle_or_python_udf(spark, archive):
    quality_df = judge_quality(spark.read.parquet(f"{archive}/documents.parquet"))
    plan = get_executed_plan(quality_df)
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count("sort_array") == 1
