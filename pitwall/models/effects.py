"""Driver and team effects on finishing position, each controlling for the other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of
from pitwall.operators.linear import Solution, solve_fixed_point
from pitwall.operators.shaping import with_columns, summarise
from pitwall.scratch import materialize
from pitwall.warehouse.star import Star

_ENTITY_KEY = ["era", "kind", "entity_id"]


def estimate_driver_team_effects(star: Star, penalty: float = 10) -> Solution:
    """Fit a ridge regression per era: finish = mean finish + driver effect + team effect.

    ``adjusted_finish`` is the mean plus an entity's effect, so lower is better.
    """
    driver_team_stats = summarise(
        star.facts.filter("NOT retired AND finish IS NOT NULL"),
        [era_of().alias("era"), "driver_id", "team_id"],
        shared="count(*)",
        total="sum(finish)",
    )
    return fit_effects(materialize(driver_team_stats), penalty)


def fit_effects(driver_team_stats: DataFrame, penalty: float = 10) -> Solution:
    """Fit the effects from the ``shared`` entries and ``total`` finish per era, driver and team.

    At the optimum, each effect is the sum of the entity's partial residuals, divided by its entry
    count plus ``penalty``. Scaling effects by that divisor's square root makes the system symmetric.
    """
    directed_pairs = driver_team_stats.selectExpr(
        "era",
        "stack(2, 'driver', driver_id, team_id, 'team', team_id, driver_id) "
        "AS (kind, entity_id, partner_id)",
        "shared",
        "total",
    )
    era_means = summarise(driver_team_stats, ["era"], mean="sum(total) / sum(shared)")
    entities = materialize(
        summarise(
            directed_pairs, _ENTITY_KEY, entries="sum(shared)", total="sum(total)"
        )
        .join(F.broadcast(era_means), "era")
        .withColumn("scale", F.sqrt(F.col("entries") + penalty))
    )
    edges = directed_pairs.join(entities, _ENTITY_KEY).selectExpr(
        *(f"{name} AS to_{name}" for name in _ENTITY_KEY),
        "era",
        "if(kind = 'team', 'driver', 'team') AS kind",
        "partner_id AS entity_id",
        "-shared / scale AS weight",
    )
    # Each effect's error is bounded by the largest error in an entity's sum divided by the penalty.
    # An unscaled residual badly understates it when a driver and a team share most of their races.
    constants = with_columns(
        entities,
        b="(total - entries * mean) / scale",
        leverage=F.col("scale") / penalty,
    )
    weights = with_columns(edges.join(entities, _ENTITY_KEY), weight="weight / scale")
    solution = solve_fixed_point(constants, weights, _ENTITY_KEY)
    effects = entities.join(solution.values, _ENTITY_KEY)
    return solution._replace(
        values=effects.selectExpr(
            *_ENTITY_KEY, "entries", "mean + x / scale AS adjusted_finish"
        )
    )
