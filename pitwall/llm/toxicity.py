"""A toxicity classifier trained by non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation yields toxic examples, but rarely confirmed clean ones. Given the class prior, the risk
on clean text can be estimated instead, as the loss on unlabelled text minus the prior-weighted loss
on the positive examples. Overfitting drives this estimate below zero, so training reverses its
gradient whenever it is negative.

The model is a logistic regression over the words and word stems of a whole text. Spark counts them
across all documents for feature selection, and the weights are fitted on a sample of bounded size.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import rebatch_by_size, map_rows, materialise, text_or_empty

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 6
# A task flushes its partial counts once it exceeds this many distinct features.
_COUNT_BATCH_SIZE = 500_000
_TRAINING_STEPS = 400


def features(text: str) -> set[str]:
    """Return a text's distinct lower-cased words and their stems, which end in a hyphen."""
    words = set(_WORD_PATTERN.findall(text.lower()))
    return words | {
        word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model: a text's log-odds are the ``bias`` plus the ``weights`` of its features."""

    bias: float
    weights: Mapping[str, float]

    def score(self, text: str | None) -> float:
        """Return the probability that a text is toxic."""
        matched = features(text or "") & self.weights.keys()
        return float(
            _sigmoid(self.bias + math.fsum(self.weights[name] for name in matched))
        )


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_examples: int = 20_000,
    max_unlabelled: int = 100_000,
    max_features: int = 5_000,
    min_g_statistic: float = 12.0,
    l1_penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a model, treating each ``doc_id`` in ``toxic_ids`` as positive and all as unlabelled.

    ``prior`` is the fraction of toxic text in ``docs``. The fit uses at most ``max_examples`` toxic
    and ``max_unlabelled`` unlabelled documents, sampled by a hash of their ids. It selects up to
    ``max_features`` features that are at least twice as common in the positives and have a G
    statistic of at least ``min_g_statistic``, breaking ties by name. Weights are non-negative, and
    ``l1_penalty`` is the cost per unit of weight, on the scale of a single example's loss.

    Null texts are treated as empty, null ids never match, and rows are not deduplicated. Without
    positives or selected features, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    id_hash = F.xxhash64("doc_id")
    positive_ids = (
        toxic_ids.select("doc_id").distinct().orderBy(id_hash).limit(max_examples)
    )
    labelled_docs = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(
            F.broadcast(positive_ids.withColumn("toxic", F.lit(True))), "doc_id", "left"
        )
        .select(
            id_hash.alias("draw"), "text", F.col("toxic").isNotNull().alias("toxic")
        )
    )
    feature_names = _select_features(labelled_docs, max_features, min_g_statistic)
    if not feature_names:
        return ToxicityModel(math.log(prior / (1 - prior)), {})
    feature_index = {name: index for index, name in enumerate(feature_names)}

    def vectorise(doc_hash: int, text: str, toxic: bool) -> Iterator[tuple]:
        yield doc_hash, toxic, sorted(
            feature_index[name] for name in features(text) & feature_index.keys()
        )

    sample_fraction = min(1.0, max_unlabelled / docs.count())
    is_sampled = F.pmod("draw", F.lit(2**32)) < sample_fraction * 2**32
    vectors = materialise(
        map_rows(
            labelled_docs.filter(F.col("toxic") | is_sampled),
            vectorise,
            "draw bigint, toxic boolean, columns array<int>",
        )
    )
    positive, unlabelled = (
        _SparseFeatureMatrix(
            vectors.filter(condition)
            .orderBy("draw")
            .limit(max_rows)
            .toArrow()["columns"],
            len(feature_names),
        )
        for condition, max_rows in (
            (F.col("toxic"), max_examples),
            (is_sampled, max_unlabelled),
        )
    )
    *weights, bias = _minimise_risk(positive, unlabelled, prior, l1_penalty).tolist()
    return ToxicityModel(
        bias, {name: weight for name, weight in zip(feature_names, weights) if weight}
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each whole text's ``score`` from 0 to 1, and ``predicted``: 1 if score >= 0.5, else 0.

    Null or empty texts are scored on the bias alone. Rows are scored independently, so duplicates
    get the same score. Columns with the same names are overwritten. Empty input gives empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(text.as_py()) for text in texts), pa.float64())

    scored = docs.withColumn("score", score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _select_features(
    labelled_docs: DataFrame, max_features: int, min_g_statistic: float
) -> list[str]:
    n_docs, n_positives = labelled_docs.agg(F.count("*"), F.count_if("toxic")).first()
    if not n_positives:
        return []
    counts = (
        labelled_docs.mapInArrow(
            _count_features, "feature string, docs bigint, examples bigint"
        )
        .groupBy("feature")
        .agg(F.sum("docs").alias("docs"), F.sum("examples").alias("seen"))
    )
    observed = F.col("seen")
    expected = F.col("docs") * (n_positives / n_docs)
    g_statistic = 2 * (observed * F.log(observed / expected) - observed + expected)
    # Also require a 2x lift: in a large corpus even a weak association is significant, such as
    # that between common words and long texts.
    candidates = counts.filter(
        (observed > 1) & (observed >= 2 * expected) & (g_statistic >= min_g_statistic)
    )
    top_features = candidates.orderBy(g_statistic.desc(), "feature").limit(max_features)
    return [row.feature for row in top_features.collect()]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    doc_counts, positive_counts = Counter(), Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = [
            list(doc_counts),
            list(doc_counts.values()),
            [positive_counts.get(f, 0) for f in doc_counts],
        ]
        doc_counts.clear()
        positive_counts.clear()
        return pa.record_batch(columns, names=["feature", "docs", "examples"])

    for batch in rebatch_by_size(batches):
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            doc_counts.update(doc_features := features(text))
            if toxic:
                positive_counts.update(doc_features)
        if len(doc_counts) > _COUNT_BATCH_SIZE:
            yield flush_counts()
    if doc_counts:
        yield flush_counts()


class _SparseFeatureMatrix:
    """A sparse binary document-feature matrix, with an implicit final bias column of ones."""

    def __init__(self, documents: pa.ChunkedArray, n_features: int):
        self.size, self.width = len(documents), n_features
        self._rows = np.repeat(
            np.arange(self.size), pc.list_value_length(documents).to_numpy()
        )
        self._columns = pc.list_flatten(documents).to_numpy().astype(np.int64)

    def loss(self, weights: np.ndarray, label: int) -> tuple[float, np.ndarray]:
        """Return the mean logistic loss and gradient, giving all documents ``label`` (1 or -1)."""
        logits = (
            np.bincount(self._rows, weights[self._columns], self.size) + weights[-1]
        )
        sample_weight = 1 / max(self.size, 1)
        logit_gradients = -label * _sigmoid(-label * logits) * sample_weight
        gradient = np.bincount(self._columns, logit_gradients[self._rows], self.width)
        return np.logaddexp(0, -label * logits).sum() * sample_weight, np.append(
            gradient, logit_gradients.sum()
        )


def _minimise_risk(
    positive: _SparseFeatureMatrix,
    unlabelled: _SparseFeatureMatrix,
    prior: float,
    l1_penalty: float,
) -> np.ndarray:
    """Minimise the non-negative risk with Adam and learning rate decay. Return [*weights, bias]."""
    weights = np.append(np.zeros(positive.width), math.log(prior / (1 - prior)))
    l1_gradient = np.append(
        np.full(positive.width, l1_penalty * prior / positive.size), 0
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step, learning_rate in enumerate(np.linspace(0.1, 0.005, _TRAINING_STEPS), 1):
        unlabelled_loss, unlabelled_gradient = unlabelled.loss(weights, -1)
        toxic_as_clean_loss, toxic_as_clean_gradient = positive.loss(weights, -1)
        clean_gradient = unlabelled_gradient - prior * toxic_as_clean_gradient
        if unlabelled_loss - prior * toxic_as_clean_loss >= 0:
            gradient = (
                prior * positive.loss(weights, 1)[1] + clean_gradient + l1_gradient
            )
        else:
            gradient = l1_gradient - clean_gradient
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        weights -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
