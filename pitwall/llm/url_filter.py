"""URL filtering: explicit rules first, then naive Bayes over the words in host and path.

Names such as ``bestcasinobonus`` have no delimiters, so every run of letters is segmented by the
Viterbi algorithm under a unigram model. The vocabulary stays distributed: each distinct name is
joined with the counts of its own substrings, and neither model is collected or broadcast.
"""

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import map_rows, materialise
from pitwall.operators.joins import join_group_summary

# Words that mark a host as gambling, adult content, drug sales, or advertising and spam.
SEED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "malware", "phishing", "spam", "warez"),
)
MAX_WORD_LENGTH = 24

_LETTERS_PATTERN = r"\p{L}+"
_URL_COLUMNS = ["host", "path"]


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is usually written, such as ``example.org/es/``."""
        return self.host + self.path


def count_words(texts: DataFrame) -> DataFrame:
    """Build a unigram model (``word``, ``count``) from lower-cased runs of letters in ``text``."""
    word = F.explode(F.regexp_extract_all("text", F.lit(_LETTERS_PATTERN), 0))
    tokens = texts.select(word.alias("word")).filter(
        F.length("word") <= MAX_WORD_LENGTH
    )
    return tokens.groupBy(F.lower("word").alias("word")).count()


def segment(name: str, counts: Mapping[str, float], total: float) -> list[str]:
    """Return the most likely word segmentation of a name, penalising unknown words by length."""
    best_scores, backpointers = [0.0], [0]
    for stop in range(1, len(name) + 1):
        candidates = []
        for start in range(max(0, stop - MAX_WORD_LENGTH), stop):
            count = counts.get(name[start:stop]) or 10.0 ** (start - stop)
            candidates.append((best_scores[start] + math.log(count / total), start))
        log_likelihood, start = max(candidates)
        best_scores.append(log_likelihood)
        backpointers.append(start)
    words, stop = [], len(name)
    while stop:
        words.append(name[backpointers[stop] : stop])
        stop = backpointers[stop]
    return words[::-1]


def filter_urls(
    pages: DataFrame,
    vocabulary: DataFrame,
    rules: Sequence[Rule] = (),
    seeds: Sequence[str] = SEED_WORDS,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score``.

    The longest matching rule takes precedence, with ties going to the first. If none matches, a URL
    is blocked when its score, the classifier's probability, exceeds 0.5. ``vocabulary`` has the
    schema returned by ``count_words``. The classifier is trained on ``examples``, a table of
    ``url`` and ``blocked``. Without it, pages whose host contains one of the ``seeds`` are labelled
    blocked and the rest allowed, so the classifier learns the words that co-occur with the seeds.

    A null URL, or one without ``://``, has an empty host and path. A URL without known words gets
    the prior. URLs are never truncated, and duplicate rows each get a verdict. Other columns are
    preserved unless a new one overwrites them. Empty input gives empty output.
    """
    parsed_pages = pages.withColumns(_parse_url())
    if examples is None:
        labelled = parsed_pages.select(
            *_URL_COLUMNS, F.lit(None).cast("boolean").alias("blocked")
        )
    else:
        labelled = examples.withColumns(_parse_url()).select(*_URL_COLUMNS, "blocked")
        labelled = labelled.unionByName(
            parsed_pages.select(*_URL_COLUMNS), allowMissingColumns=True
        )
    distinct_urls = materialise(
        labelled.groupBy(*_URL_COLUMNS)
        .agg(F.bool_or("blocked").alias("blocked"))
        .withColumn("address", F.unhex(F.md5(F.concat_ws("/", *_URL_COLUMNS))))
    )
    tokens = materialise(_tokenise_urls(distinct_urls, vocabulary, seeds))
    if examples is None:
        host_has_seed = F.bool_or(F.col("in_host") & F.col("word").isin(*seeds))
        labels = materialise(
            tokens.groupBy("address").agg(host_has_seed.alias("blocked"))
        )
    else:
        labels = distinct_urls.filter("blocked IS NOT NULL").select(
            "address", "blocked"
        )

    prior_log_odds, weights = _fit_naive_bayes(tokens, labels)
    weight_sums = (
        tokens.join(weights, "word")
        .groupBy("address")
        .agg(F.sum("weight").alias("sum"))
    )
    score = 1 / (1 + F.exp(-prior_log_odds - F.coalesce("sum", F.lit(0.0))))
    scores = distinct_urls.join(weight_sums, "address", "left").select(
        *_URL_COLUMNS, score.alias("block_score")
    )
    matched_rule = _first_matching_rule(sorted(rules, key=lambda rule: -len(rule.name)))
    model_verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return join_group_summary(
        parsed_pages.drop("block_score"), scores, _URL_COLUMNS
    ).withColumns(
        {
            "rule": matched_rule["name"],
            "verdict": F.coalesce(matched_rule["verdict"], model_verdict),
        }
    )


def _parse_url() -> dict[str, Column]:
    url, pattern = F.coalesce(F.col("url"), F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, pattern, 1)
    return {
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(url, pattern, 2),
    }


def _first_matching_rule(rules: Sequence[Rule]) -> Column:
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<name string, verdict string>")
    )
    for rule in rules:
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}")
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(
            host_matches & F.col("path").startswith(rule.path), rule_struct
        )
    return case_expr


def _tokenise_urls(
    urls: DataFrame, vocabulary: DataFrame, seeds: Sequence[str]
) -> DataFrame:
    """Return one row for each word of each ``address``."""
    parts = urls.selectExpr(
        "address", "stack(2, true, host, false, path) AS (in_host, part)"
    )
    name = F.explode(F.regexp_extract_all(F.lower("part"), F.lit(_LETTERS_PATTERN), 0))
    names = parts.select("address", "in_host", name.alias("name"))
    segmented = materialise(
        _segment_names(materialise(names.select("name").distinct()), vocabulary, seeds)
    )
    return names.join(segmented, "name").select(
        "address", "in_host", F.explode("words").alias("word")
    )


def _segment_names(
    names: DataFrame, vocabulary: DataFrame, seeds: Sequence[str]
) -> DataFrame:
    """Segment each distinct ``name`` into ``words``. Seed frequency is floored at 1 in 100,000."""
    vocabulary = materialise(
        vocabulary.select("word", F.col("count").cast("double").alias("count"))
    )
    total = max(vocabulary.agg(F.sum("count")).first()[0] or 0.0, 1e5)
    substrings = F.expr(
        f"""explode(array_distinct(flatten(transform(
            regexp_extract_all(name, '(?=(.{{1,{MAX_WORD_LENGTH}}}))', 1),
            ahead -> transform(sequence(1, length(ahead)), size -> left(ahead, size))))))"""
    )
    count = F.greatest("count", F.when(F.col("word").isin(*seeds), total / 1e5))
    keyed_names = names.withColumn("key", F.unhex(F.md5("name")))
    lattices = (
        keyed_names.select("key", substrings.alias("word"))
        .join(vocabulary, "word", "left")
        .withColumn("count", count)
        .filter("count > 0")
        .groupBy("key")
        .agg(F.collect_list(F.struct("word", "count")).alias("known"))
    )

    def segment_row(
        name: str, words: list | None, counts: list | None
    ) -> Iterator[tuple]:
        yield name, segment(name, dict(zip(words or [], counts or [])), total)

    joined = keyed_names.join(lattices, "key", "left").select(
        "name", "known.word", "known.count"
    )
    return map_rows(joined, segment_row, "name string, words array<string>")


def _fit_naive_bayes(tokens: DataFrame, labels: DataFrame) -> tuple[float, DataFrame]:
    """Return the prior log-odds of blocking and the smoothed ``weight`` that each ``word`` adds."""
    class_counts = [
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    ]
    n_blocked_urls, n_allowed_urls = labels.agg(*class_counts).first()
    word_counts = materialise(
        tokens.join(labels, "address").groupBy("word").agg(*class_counts)
    )
    vocab_size, n_blocked_tokens, n_allowed_tokens = word_counts.agg(
        F.count("*"), F.sum("bad"), F.sum("good")
    ).first()
    if n_blocked_tokens and n_allowed_tokens:
        weight = (
            F.log1p("bad")
            - F.log1p("good")
            + math.log(
                (n_allowed_tokens + vocab_size) / (n_blocked_tokens + vocab_size)
            )
        )
    else:
        weight = F.lit(0.0)
    return math.log((n_blocked_urls + 1) / (n_allowed_urls + 1)), word_counts.select(
        "word", weight.alias("weight")
    )
