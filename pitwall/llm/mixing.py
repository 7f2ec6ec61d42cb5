"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in functions.

A source whose target exceeds its size is first repeated for full epochs. Its remaining budget is
filled by weighted sampling without replacement: each document gets an exponential random key
divided by its quality, and documents are selected in key order until their sizes reach the budget.

Prefix sums are computed in slices, so neither a large source nor a large number of sources ends up
in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_doc_id,
    select_by_ids,
    materialise,
    text_or_empty,
    uniform,
)
from pitwall.operators.joins import join_group_summary
from pitwall.operators.running import RunningTotal, surrogate_key, with_running


def prose_share() -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    text = text_or_empty()
    return 1 - F.regexp_count(text, F.lit(r"[^\p{L}\s]")) / (F.length(text) + 1)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    share: float = 1.0,
    max_epochs: float = 3.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` is a table of ``source`` and ``weight``, or a sequence assigned round-robin to the
    sources in code-point order, nulls last. The budget, ``share`` times the total word count, is
    split by weight. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the others by weight. Documents with higher ``quality`` are more likely to be
    sampled in the final, partial epoch.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken``, ``source`` and
    ``copies``. Each source is within half a document of its target, and results are deterministic.

    Null is treated as a separate source, and sources without a positive weight contribute nothing.
    Null text has size 0. Documents with null or non-positive quality are sampled last, and ties are
    broken by ``doc_id``. Null and duplicate ids are handled as in ``deduplicate_by_doc_id``. Other
    columns are ignored, and empty input produces empty output.
    """
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    quality_score = F.nanvl(
        (prose_share() if quality is None else quality).cast("double"), F.lit(0.0)
    )
    sampling_key = F.try_divide(
        -F.log(uniform(seed, "doc_id")), F.greatest(quality_score, F.lit(0.0))
    )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    keyed_docs = materialise(
        deduplicate_by_doc_id(docs).select(
            "doc_id", "source", word_count, sampling_key.alias("key")
        )
    )

    sources = materialise(
        keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialise(
        _compute_targets(_with_weights(sources, weights), share, max_epochs)
    )
    order_by = [F.col("key").asc_nulls_last(), "doc_id"]
    running_totals = with_running(
        keyed_docs, ["source"], order_by, reached=RunningTotal("size")
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (
        F.col("reached") - F.col("size") / 2 < remaining_budget
    ).cast("int")
    return join_group_summary(running_totals, targets, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.cast("int").alias("copies"),
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``copies`` count from ``mix_sources``."""
    repeated_ids = mix.select(
        F.explode(F.array_repeat("doc_id", F.col("copies"))).alias("doc_id")
    )
    return select_by_ids(docs, repeated_ids)


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return join_group_summary(sources, source_weights, ["source"])
    if not weights:
        raise ValueError("At least one weight is needed")
    weight_index = (F.col("place") - 1) % len(weights)
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    flagged = sources.withColumn("unnamed", F.isnull("source"))
    ranked = surrogate_key(flagged, ["unnamed", "source"], "place")
    return ranked.select(*sources.columns, weight.alias("weight"))


def _compute_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(limit, weight * scale)``.

    Sources saturate in order of limit / weight. Each source gives a candidate scale by assuming
    that only the preceding sources are saturated. No candidate exceeds the true scale and one
    equals it, so the maximum is used.
    """
    limit = F.col("source_size") * float(max_epochs)
    sources = sources.withColumns(
        {"limit": limit, "weight": F.greatest("weight", F.lit(0.0))}
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running(
        sources.filter("weight > 0").withColumn(
            "full_at", F.try_divide("limit", "weight")
        ),
        [],
        ["full_at", "source"],
        limits=RunningTotal("limit"),
        weights=RunningTotal("weight"),
    )
    remaining_words = share * (total_words or 0) - (F.col("limits") - F.col("limit"))
    remaining_weight = (total_weight or 0.0) - (F.col("weights") - F.col("weight"))
    scale = (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = F.least("limit", F.col("weight") * scale)
    return sources.select("source", "source_size", target.alias("target"))
