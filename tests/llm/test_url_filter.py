"""Test URL parsing, rule matching, segmentation and classification. All hosts are synthetic."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.queries import URL_RULES
from pitwall.llm.url_filter import count_words, filter_urls, segment
from tests.support import in_order, rows

VOCABULARY = "Lucky lucky bonus night city library garden news downloads roads www net best royal"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return count_words(spark.createDataFrame([(VOCABULARY,), (None,)], "text string"))


def pages(spark, urls):
    df = spark.createDataFrame([(url,) for url in urls], "url string")
    conflicting_columns = (
        "host",
        "rule",
        "verdict",
        "block_score",
        "address",
        "word",
        "blocked",
    )
    return df.selectExpr("url", *(f"1 AS {name}" for name in conflicting_columns))


@given(
    st.text("ab", max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 99)),
)
@settings(deadline=None)
def test_segmentation_maximises_likelihood(name, counts):
    def log_likelihood(words):
        return sum(
            math.log(counts.get(word, 0.1 ** len(word)) / 100) for word in words if word
        )

    all_segmentations = (
        [name[start:stop] for start, stop in pairwise((0, *split_points, len(name)))]
        for split_count in range(len(name) + 1)
        for split_points in combinations(range(1, len(name)), split_count)
    )
    actual = segment(name, counts, 100)
    assert "".join(actual) == name
    assert log_likelihood(actual) == pytest.approx(
        max(map(log_likelihood, all_segmentations))
    )


def test_longest_matching_rule_takes_precedence(spark, vocabulary):
    expected = [
        (
            "https://M.Example.ORG/es/1?x=/#y",
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.com/de/\n://b.org/", "a.com", "/de/\n://b.org/", "com/de/", "block"),
        ("x://com/fr/#/de/", "com", "/fr/", "com/fr/", "allow"),
        ("http://É.org?to=/es/", "É.org", "", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "http://a.net/" + "citynews" * 2000,
            "a.net",
            "/" + "citynews" * 2000,
            None,
            "allow",
        ),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.org/es/", "://")
        ),
    ]
    verdicts_df = filter_urls(
        pages(spark, [row[0] for row in expected]), vocabulary, URL_RULES
    )
    assert rows(verdicts_df, "url", "host", "path", "rule", "verdict") == in_order(
        expected
    )


def test_seed_words_match_only_whole_words_in_hostnames(spark, vocabulary):
    spam_names = ["luckycasinobonus", "royalpokernight", "best-pills"]
    benign_names = ["citylibrary", "gardennews", "downloads", "cityroads", "bestgarden"]
    urls = [
        f"http://www.{name}.net/{page}"
        for name in spam_names + benign_names
        for page in range(5)
    ]
    blocked_df = filter_urls(pages(spark, urls), vocabulary).filter("verdict = 'block'")
    assert rows(blocked_df, "url") == sorted((url,) for url in urls[:15])


def test_classifier_generalises_from_labelled_examples_to_unseen_urls(
    spark, vocabulary
):
    labels = {
        "luckybonus": True,
        "royalnight": True,
        "citylibrary": False,
        "gardennews": False,
    }
    examples_df = spark.createDataFrame(
        [(f"http://{name}.net/", blocked) for name, blocked in labels.items()],
        "url string, blocked boolean",
    )
    expected = {
        "http://citynews.net/": "allow",
        "http://luckynight.net/": "block",
        "http://x.net/RoyalBonus": "block",
    }
    verdicts_df = filter_urls(
        pages(spark, expected), vocabulary, seeds=(), examples=examples_df
    )
    assert dict(rows(verdicts_df, "url", "verdict")) == expected


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert filter_urls(pages(spark, []), vocabulary.limit(0), URL_RULES).collect() == []
