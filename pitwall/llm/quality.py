"""Quality rules as a short-circuit cascade, with built-in functions only.

A sample shows what each rule costs and whom it rejects. The rules then run in one CASE expression,
the best rejection per cost first, so a document never pays for the rules after the one it fails.
The order decides only how much work is done, never whether a document is kept.

Each row is judged on its own text, without a shuffle, in time n log n for n words.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import WORD_PATTERN, text_or_empty

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """When a document fails, and the work it takes to find out, in scans of one character."""

    name: str
    fails: Callable[[Measures], Column]
    work: Callable[[Measures], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 50, lambda m: F.lit(1)),
    Rule(
        "repeated_phrases",
        lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
        lambda m: m["n_words"] * (40 + 8 * F.log2(m["n_words"] + 1)),
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(3, 10),
        lambda m: 4 * m["n_words"],
    ),
    Rule(
        "symbols", lambda m: 10 * m["n_symbols"] > m["n_words"], lambda m: m["n_bytes"]
    ),
    Rule(
        "repeated_lines",
        lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
        lambda m: m["n_bytes"],
    ),
    Rule(
        "capitals",
        lambda m: 2 * m["n_capitals"] > m["word_chars"],
        lambda m: 2 * m["n_bytes"],
    ),
)
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[Rule]:
    """The rules in their cheapest order, judged on a sample of about ``sample_size`` documents.

    The next rule is always the one with the most rejections per work among the documents that
    passed the earlier ones, so a rule gains nothing from repeating another. Ties go to the cheaper
    rule.
    """
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed
    )

    def trial(measures: Measures) -> Column:
        return F.struct(
            F.array(*(rule.fails(measures) for rule in rules)).alias("fails"),
            F.array(*(rule.work(measures).cast("double") for rule in rules)).alias(
                "work"
            ),
        )

    work = F.array(*(F.sum(F.col("trial.work")[index]) for index in range(len(rules))))
    # One row per combination of failed rules.
    outcomes = (
        sample.select(_build_measures_expression(trial).alias("trial"))
        .groupBy("trial.fails")
        .agg(F.count("*").alias("docs"), work.alias("work"))
        .collect()
    )

    def merit(index: int) -> tuple[float, float]:
        cost = 1 + sum(outcome.work[index] or 0 for outcome in outcomes)
        return (
            sum(outcome.docs for outcome in outcomes if outcome.fails[index]) / cost,
            -cost,
        )

    waiting, ordered = list(range(len(rules))), []
    while waiting:
        best = max(waiting, key=merit)
        waiting.remove(best)
        ordered.append(rules[best])
        outcomes = [outcome for outcome in outcomes if not outcome.fails[best]]
    return ordered


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **sampling
) -> DataFrame:
    """The rows that fail no rule, unchanged. A measure is taken only when its rule's turn comes.

    A null text is empty, and so too short. Repeated rows are all kept or all dropped. No column but
    ``text`` is read, and no rows give no rows.
    """
    ordered = order_rules(docs, rules, **sampling)
    return docs.filter(
        _build_measures_expression(
            lambda measures: _first_failed_rule(ordered, measures)
        ).isNull()
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = REPORTED_MEASURES,
    **sampling
) -> DataFrame:
    """Add the measures named in ``report``, ``rejected_by`` (the first rule to fail) and ``kept``.

    The reported measures are taken for every row, and the cascade reuses them. The new columns
    replace those of the same names. Odd rows are treated as in ``keep_good``.
    """
    ordered = order_rules(docs, rules, **sampling)

    def judged(measures: Measures) -> Column:
        def with_verdict(taken: Column) -> Column:
            known = {**measures, **{name: taken[name] for name in report}}
            return taken.withField("rejected_by", _first_failed_rule(ordered, known))

        return _let(
            F.struct(*(measures[name].alias(name) for name in report)), with_verdict
        )

    # A generator keeps the optimiser from repeating the whole expression for each of its fields.
    outcome = F.col("kept")
    return docs.withColumn(
        "kept", F.explode_outer(F.array(_build_measures_expression(judged)))
    ).withColumns(
        {
            **{name: outcome[name] for name in (*report, "rejected_by")},
            "kept": outcome["rejected_by"].isNull(),
        }
    )


def _first_failed_rule(rules: Sequence[Rule], measures: Measures) -> Column:
    verdict = F.when(F.lit(False), "")
    for rule in rules:
        verdict = verdict.when(rule.fails(measures), rule.name)
    return verdict


def _build_measures_expression(use: Callable[[Measures], Column]) -> Column:
    """An expression over the measures of the text, which is split into words only once."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def with_words(words: Column) -> Column:
        measures = {
            "n_bytes": F.octet_length(text),
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": _let(
                lines, lambda own: F.size(own) - F.size(F.array_distinct(own))
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_words_in_repeated_trigrams(words)
            ).otherwise(0),
        }
        return use({name: value.cast("bigint") for name, value in measures.items()})

    return _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), with_words)


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more."""

    def window(at: Column) -> Column:
        phrase = F.concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return F.struct(phrase.alias("phrase"), at.alias("at"))

    def count_covered(windows: Column) -> Column:
        def places(rank: Column) -> Column:
            one = windows[rank - 1]["at"]
            other = windows[rank]["at"]
            return F.array(one, one + 1, one + 2, other, other + 1, other + 2)

        twins = F.filter(
            F.sequence(F.lit(1), F.size(windows) - 1),
            lambda rank: windows[rank]["phrase"] == windows[rank - 1]["phrase"],
        )
        return F.size(F.array_distinct(F.flatten(F.transform(twins, places))))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
    return _let(F.sort_array(windows), count_covered)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` refers to it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]
