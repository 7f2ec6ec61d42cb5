"""Driver championship standings after each race of a season."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.measures import RESULT_AGGREGATES
from pitwall.operators.joins import join_group_summary, semi_join
from pitwall.operators.ranking import (
    rank_within,
    top_rows_in_latest_period,
    top_ranks,
    top_rows,
)
from pitwall.operators.running import (
    Lag,
    RunningTotal,
    Streak,
    TrailingMean,
    with_running,
)
from pitwall.operators.shaping import conform_columns, with_columns, summarise
from pitwall.scratch import materialize
from pitwall.vocabulary import POINTS_SYSTEMS
from pitwall.warehouse.star import Star

# Per-round rank cutoff for the standings that feed the dashboard's championship views.
DASHBOARD_MAX_STANDING = 10

_ROUND_KEY = ["season", "round"]
_RANKING_ORDER = ["total_points desc", "wins desc"]
_STANDINGS_SORT_ORDER = ["standing", "driver", "driver_id", "race_id"]


def standings_progression(
    star: Star, season: int | None = None, max_standing: int = 5
) -> DataFrame:
    """Return each round's leaders with cumulative points, change from the previous race and rank.

    Only drivers who entered a round are ranked in it. Null rounds sort last.
    """
    # Integer hundredths of a point are as exact as high-precision decimals, and much faster.
    facts = star.facts_of(season).selectExpr(
        *_ROUND_KEY, "race_id", "driver_id", "team_id", "int(100 * points) AS scored"
    )
    running_totals = with_running(
        star.join(facts, "driver"),
        ["season", "driver"],
        [F.asc_nulls_last("round"), "driver_id", "race_id"],
        reread=True,
        total=RunningTotal("scored"),
        scored_before=Lag("scored"),
    )
    top_standings = with_columns(
        top_ranks(running_totals, _ROUND_KEY, ["total desc"], max_standing, "standing"),
        round_points="scored / 100",
        total_points="total / 100",
        points_change="(scored - coalesce(scored_before, 0)) / 100",
    )
    return conform_columns(
        star.join(top_standings, "team", "race_name"),
        "season int, round int, race_id bigint, driver_id bigint, race_name string, "
        "driver string, team string, round_points double, total_points double, standing int, "
        "points_change double",
    )


def final_standings(progression: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``standings_progression`` rows for each season's last non-null round."""
    last_round = top_rows_in_latest_period(
        progression, ["season"], "round", _STANDINGS_SORT_ORDER, top_n
    )
    return last_round.select(
        "season", "place", "round", "standing", "driver", "team", "total_points"
    )


def leader_trajectories(progression: DataFrame, leaders: int = 5) -> DataFrame:
    """Filter a materialized ``standings_progression`` to the top drivers at each season's end."""
    if not 3 <= leaders <= DASHBOARD_MAX_STANDING:
        raise ValueError(
            f"leaders must be between 3 and {DASHBOARD_MAX_STANDING}, not {leaders}"
        )
    return semi_join(
        progression, final_standings(progression, leaders), ["season", "driver"]
    )


def complete_standings(star: Star, season: int | None = None) -> DataFrame:
    """Return full standings after every round, carrying totals forward for absent drivers."""
    ranked = rank_within(
        _cumulative_totals_by_round(star, season),
        _ROUND_KEY,
        _RANKING_ORDER,
        ["driver_id"],
        "standing",
    )
    return conform_columns(
        ranked,
        "season int, round int, driver_id bigint, entered boolean, total_points double, "
        "wins bigint, standing int",
    )


def compute_division_standings(
    star: Star, race_divisions: DataFrame, season: int | None = None
) -> DataFrame:
    """Compute final standings per season and division, ranked by points and then wins.

    Races without a known division are ranked as a separate group.
    """
    facts = join_group_summary(star.facts_of(season), race_divisions, ["race_id"])
    division_key = ["season", "division_id"]
    totals = summarise(facts, [*division_key, "driver_id"], **RESULT_AGGREGATES)
    rank_order = ["points desc", "wins desc"]
    return conform_columns(
        star.join(
            rank_within(totals, division_key, rank_order, ["driver_id"], "standing"),
            "driver",
        ),
        "season int, division_id bigint, standing int, driver_id bigint, driver string, "
        "entries bigint, points double, wins bigint, podiums bigint",
    )


def summarise_title_races(star: Star) -> DataFrame:
    """Return each season's champion, margin, lead change count and round of the last change.

    Drivers are ranked as in ``complete_standings``, with ties broken by the smaller driver id.
    """
    top_two = top_rows(
        _cumulative_totals_by_round(star, None),
        _ROUND_KEY,
        [*_RANKING_ORDER, "driver_id"],
        2,
    )
    round_leaders = summarise(
        top_two,
        _ROUND_KEY,
        leader="min_by(driver_id, place)",
        points="max(total_points)",
        margin="max(total_points) - max(total_points) FILTER (WHERE place = 2)",
    )
    previous_leader = "lag(leader) OVER (PARTITION BY season ORDER BY round)"
    return summarise(
        with_columns(round_leaders, is_new=f"NOT leader <=> {previous_leader}"),
        ["season"],
        rounds="count(*)",
        champion_id="max_by(leader, round)",
        points="double(max_by(points, round))",
        margin="double(max_by(margin, round))",
        lead_changes="count_if(is_new) - 1",
        led_from_round="max(round) FILTER (WHERE is_new)",
    )


def driver_momentum(
    star: Star, season: int | None = None, window_size: int = 5
) -> DataFrame:
    """Compute each driver's rolling mean points and scoring streak at every race of a season."""
    facts = star.facts_of(season).filter("round IS NOT NULL")
    return with_running(
        facts.selectExpr(
            "race_id", "driver_id", "season", "round", "double(points) AS points"
        ),
        ["season", "driver_id"],
        ["round", "race_id"],
        form=TrailingMean("points", window_size),
        scoring_streak=Streak("points > 0"),
    ).withColumn("scoring_streak", F.expr("int(scoring_streak)"))


def rescore_seasons(
    star: Star, points_systems: Mapping[int, Sequence[int]] = POINTS_SYSTEMS
) -> DataFrame:
    """Recalculate each driver's season total under each points system."""
    points_aggregates = {
        f"points_{year}": "coalesce(sum(if(NOT retired AND finish > 0, "
        f"try_element_at(array({', '.join(map(str, points))}), finish), 0)), 0)"
        for year, points in points_systems.items()
    }
    return summarise(
        star.facts_of(None),
        ["season", "driver_id"],
        entries="count(*)",
        actual_points="double(sum(points))",
        **points_aggregates,
    )


def _cumulative_totals_by_round(star: Star, season: int | None) -> DataFrame:
    key = ["season", "driver_id"]
    facts = star.facts_of(season).filter("round IS NOT NULL")
    round_totals = materialize(
        summarise(facts, [*key, F.col("round").alias("raced")], **RESULT_AGGREGATES)
    )
    # After aggregation, each window partition has one row per round, regardless of race count.
    running_window = Window.partitionBy(*key).orderBy("raced")
    running_totals = with_columns(
        round_totals,
        total_points=F.sum("points").over(running_window),
        wins=F.sum("wins").over(running_window),
        raced_next=F.lead("raced").over(running_window),
    )
    rounds = round_totals.selectExpr("season", "raced AS round").distinct()
    return (
        join_group_summary(running_totals, rounds, ["season"], "inner")
        .filter("round >= raced AND (raced_next IS NULL OR round < raced_next)")
        .selectExpr(*key, "round", "round = raced AS entered", "total_points", "wins")
    )
