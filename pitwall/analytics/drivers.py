"""Driver career statistics and teammate comparisons."""

from pyspark.sql import DataFrame

from pitwall.analytics.measures import RESULT_AGGREGATES, build_sum_aggregates
from pitwall.operators.joins import join_in_tiles
from pitwall.operators.ranking import rank_within
from pitwall.operators.shaping import conform_columns, summarise
from pitwall.scratch import materialize
from pitwall.warehouse.star import Star

# Identifies a line-up: the cars that one team enters in one race.
LINEUP_KEY = ["race_id", "team_id"]


def summarise_driver_careers(star: Star) -> DataFrame:
    """Return each driver's career totals and main team, ranked by wins, podiums, then points."""
    driver_team_totals = summarise(
        star.facts,
        ["driver_id", "team_id"],
        **RESULT_AGGREGATES,
        poles="count_if(grid = 1)",
        first_season="min(season)",
        last_season="max(season)",
    )
    careers = summarise(
        driver_team_totals,
        ["driver_id"],
        **build_sum_aggregates([*RESULT_AGGREGATES, "poles"]),
        teams="count(*)",
        first_season="min(first_season)",
        last_season="max(last_season)",
        main_team_id="min_by(team_id, struct(-entries, team_id))",
    )
    rank_order = ["wins desc", "podiums desc", "points desc"]
    return conform_columns(
        rank_within(careers, (), rank_order, ["driver_id"], "career_rank"),
        "driver_id bigint, entries bigint, teams bigint, wins bigint, podiums bigint, "
        "poles bigint, points double, first_season int, last_season int, main_team_id bigint, "
        "career_rank bigint",
    )


def get_lineup_entries(star: Star, *columns: str) -> DataFrame:
    """Select the line-up key, driver id and given SQL expressions for each fact row.

    Adds ``crowd`` (the line-up size) and ``anchor`` (the smallest driver id in the line-up).
    """
    entries = materialize(star.facts.selectExpr(*LINEUP_KEY, "driver_id", *columns))
    lineups = summarise(entries, LINEUP_KEY, crowd="count(*)", anchor="min(driver_id)")
    return entries.join(materialize(lineups), LINEUP_KEY)


def teammate_duels(star: Star) -> DataFrame:
    """Compute the head-to-head record of every pair of drivers who were teammates in a race.

    Finishing positions are compared only if both drivers finished, and grid positions only if both
    had one. The output needs every pair, so very large line-ups are tiled rather than truncated.
    """
    entries = get_lineup_entries(
        star,
        "points",
        "if(retired, NULL, finish) AS place",
        "if(grid > 0, grid, NULL) AS start",
    )

    def build_join_side(alias: str) -> DataFrame:
        columns = (
            f"{column} AS {alias}_{column}" for column in ("points", "place", "start")
        )
        return entries.selectExpr(
            *LINEUP_KEY, "crowd", f"driver_id AS driver_{alias}", *columns
        )

    return summarise(
        join_in_tiles(
            build_join_side("a"), build_join_side("b"), LINEUP_KEY, "crowd"
        ).filter("driver_a < driver_b"),
        ["driver_a", "driver_b"],
        races="count(*)",
        a_ahead="count_if(a_place < b_place)",
        b_ahead="count_if(b_place < a_place)",
        a_started_ahead="count_if(a_start < b_start)",
        b_started_ahead="count_if(b_start < a_start)",
        a_points="double(sum(a_points))",
        b_points="double(sum(b_points))",
    )
