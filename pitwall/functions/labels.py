"""Classify eras, stop strategies and statuses using ordered rules."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.vocabulary import (
    ERA_LAST_YEARS,
    ERAS,
    NO_STRATEGY,
    OTHER,
    STATUS_RULES,
    STOP_STRATEGIES,
    TextRule,
)


def bucket_ranges(
    value: Column,
    upper_bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str | None,
) -> Column:
    """Label a value by the first matching inclusive upper bound. The last bucket is unbounded."""
    label = F.when(value.isNull(), F.lit(null_label))
    for bound, name in zip(upper_bounds, labels[:-1], strict=True):
        label = label.when(value <= bound, name)
    return label.otherwise(labels[-1])


def classify_keywords(text: Column, rules: Sequence[TextRule], default: str) -> Column:
    """Return the first matching rule's label, or ``default``. Keywords match as substrings."""
    lowercase_text = F.lower(text)
    labels = []
    for rule in rules:
        if rule.equals:
            labels.append(F.when(text.isin(*rule.equals), rule.label))
        if rule.contains:
            labels.append(
                F.when(text.rlike(_build_alternation_regex(rule.contains)), rule.label)
            )
        if rule.keywords:
            labels.append(
                F.when(
                    lowercase_text.rlike(
                        _build_alternation_regex(map(str.lower, rule.keywords))
                    ),
                    rule.label,
                )
            )
    return F.coalesce(*labels, F.lit(default))


def era_of(year_col: str = "season", null_label: str | None = ERAS[0]) -> Column:
    """Map a year column to its technical era. Null years default to the first era."""
    return bucket_ranges(F.col(year_col), ERA_LAST_YEARS, ERAS, null_label)


def stop_strategy(stop_count: Column) -> Column:
    """Map a stop count to its strategy label. Four or more stops share one label."""
    return bucket_ranges(
        stop_count, (0, 1, 2, 3), (NO_STRATEGY, *STOP_STRATEGIES), NO_STRATEGY
    )


def status_category(text: Column, rules: Sequence[TextRule] = STATUS_RULES) -> Column:
    """Map a status string to its category. Never returns null."""
    return classify_keywords(text, rules, OTHER)


def _build_alternation_regex(literals: Iterable[str]) -> str:
    return "|".join(map(re.escape, literals))
