"""Control totals for reconciling the fact table with another warehouse or source."""

from pyspark.sql import DataFrame

from pitwall.operators.shaping import summarise
from pitwall.operators.versions import deduplicate
from pitwall.warehouse.schema import (
    DIM_CIRCUIT,
    DIM_DRIVER,
    DIM_RACE,
    FACT,
    DimensionSpec,
)
from pitwall.warehouse.star import Star


def compute_race_control_totals(stored_star: Star) -> DataFrame:
    """Compute each race's fact count, team count, points and winner, for comparing warehouses.

    All natural keys are looked up through surrogate keys, which exposes facts with stale keys.
    """

    def get_key_mapping(dimension: DimensionSpec) -> DataFrame:
        return stored_star.table(dimension.name).select(
            dimension.surrogate_key, dimension.natural_key
        )

    race_totals = summarise(
        stored_star.facts.select(*FACT.column_names).join(
            get_key_mapping(DIM_DRIVER), "driver_sk"
        ),
        ["race_sk", "circuit_sk", "season"],
        facts="count(*)",
        teams="count(DISTINCT team_sk)",
        points="double(sum(points))",
        winner_id="min(driver_id) FILTER (WHERE finish = 1)",
    )
    totals_with_ids = race_totals.join(get_key_mapping(DIM_RACE), "race_sk").join(
        get_key_mapping(DIM_CIRCUIT), "circuit_sk"
    )
    return totals_with_ids.select(
        "race_id",
        "race_sk",
        "season",
        "circuit_id",
        "facts",
        "teams",
        "points",
        "winner_id",
    )


def reconcile_team_points(star: Star, constructor_results: DataFrame) -> DataFrame:
    """Reconcile awarded points with the fact table by race and team, and summarise per season.

    ``agrees`` and ``differs`` count the race-team pairs present on both sides, and ``points_gap``
    sums their awarded minus scored points. Unmatched pairs are counted separately. Constructor
    results are deduplicated by keeping the lowest ID, and null awarded points are treated as 0.
    """
    join_keys = ["race_id", "team_id"]
    awarded_points = constructor_results.selectExpr(
        "constructor_result_id AS id",
        "race_id",
        "constructor_id AS team_id",
        "coalesce(points, 0) AS awarded",
    ).dropna()
    scored_points = summarise(star.facts, join_keys, scored="sum(points)")
    joined_points = scored_points.join(
        deduplicate(awarded_points, join_keys, "id"), join_keys, "full"
    )
    return summarise(
        joined_points.join(star.table(DIM_RACE.name), "race_id", "left"),
        ["season"],
        agrees="count_if(awarded = scored)",
        differs="count_if(awarded != scored)",
        without_award="count_if(awarded IS NULL)",
        without_facts="count_if(scored IS NULL)",
        points_gap="double(coalesce(sum(awarded - scored), 0))",
    )
