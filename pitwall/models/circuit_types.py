"""K-means clustering of circuits by position changes and accident rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import with_columns, summarise
from pitwall.scratch import materialize
from pitwall.session import run_in_parallel
from pitwall.sources.store import Store
from pitwall.vocabulary import ACCIDENT
from pitwall.warehouse.star import Star

CENTRES_TABLE = "circuit_type_centres"
FEATURES = ("mean_shift", "accident_share")
# k-means only finds a local optimum, so keep the best of several restarts.
KMEANS_RESTARTS = 4

_Z_SCORE_COLUMNS = [f"{feature}_score" for feature in FEATURES]


def compute_circuit_features(star: Star, min_finishers: int = 20) -> DataFrame:
    """Compute each circuit's mean absolute grid-to-finish position change and accident rate."""
    position_change = "if(NOT retired AND grid > 0, abs(places_gained), NULL)"
    circuits = summarise(
        star.join(star.facts, "category"),
        ["circuit_id"],
        finishers=f"count({position_change})",
        mean_shift=f"avg({position_change})",
        accident_share=f"count_if(category = '{ACCIDENT}') / count(*)",
    )
    return circuits.filter(F.col("finishers") >= min_finishers).drop("finishers")


def cluster_circuits(
    features: DataFrame, store: Store, n_clusters: int = 3
) -> DataFrame:
    """Add ``circuit_type`` to the output of ``compute_circuit_features``, by k-means on z-scores.

    Types are numbered from 1 by increasing position change. Centres are saved to ``CENTRES_TABLE``.
    """
    standardised = materialize(_standardise_features(materialize(features)))
    distances = F.array(
        *map(_distance_to, _fit_cluster_centres(standardised, n_clusters))
    ).cast("array<double>")
    clustered = standardised.withColumn(
        "cluster", F.array_position(distances, F.array_min(distances))
    )
    means = summarise(
        clustered,
        ["cluster"],
        **{column: f"avg({column})" for column in _Z_SCORE_COLUMNS},
    )
    # The unpartitioned window is safe: there is only one row per cluster.
    centres = with_columns(
        means,
        circuit_type=f"row_number() OVER (ORDER BY {', '.join(_Z_SCORE_COLUMNS)})",
    )
    transaction = store.begin()
    transaction.replace(
        CENTRES_TABLE, centres.select("circuit_type", *_Z_SCORE_COLUMNS, "cluster")
    )
    type_lookup = F.broadcast(transaction.commit().table(CENTRES_TABLE))
    return clustered.join(type_lookup, "cluster").select(
        *features.columns, "circuit_type"
    )


def _distance_to(centre: list[float]) -> Column:
    return F.hypot(
        *(
            F.col(column) - coord
            for column, coord in zip(_Z_SCORE_COLUMNS, centre, strict=True)
        )
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    moments, z_scores = {}, {}
    for feature, column in zip(FEATURES, _Z_SCORE_COLUMNS, strict=True):
        moments[f"{feature}_mean"] = f"avg({feature})"
        moments[f"{feature}_spread"] = (
            f"if(min({feature}) = max({feature}), 0, stddev_pop({feature}))"
        )
        z_scores[column] = (
            f"coalesce(try_divide({feature} - {feature}_mean, {feature}_spread), 0)"
        )
    return with_columns(
        join_group_summary(features, summarise(features, **moments), ()), **z_scores
    ).drop(*moments)


def _fit_cluster_centres(points: DataFrame, n_clusters: int) -> list[list[float]]:
    if points.isEmpty():
        return []
    vectors = points.select(
        array_to_vector(F.array(*_Z_SCORE_COLUMNS)).alias("features")
    )
    models = run_in_parallel(
        points.sparkSession,
        lambda seed: KMeans(k=n_clusters, seed=seed, maxIter=50, tol=1e-3).fit(vectors),
        range(KMEANS_RESTARTS),
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return [centre.tolist() for centre in best_model.clusterCenters()]
