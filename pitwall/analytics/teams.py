"""Team season summaries, efficiency and dominance. In this module, ``era`` is the team's era."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.measures import RESULT_AGGREGATES, build_sum_aggregates
from pitwall.functions.numbers import safe_ratio
from pitwall.operators.joins import join_group_summary
from pitwall.operators.ranking import rank_within, top_ranks, top_rows
from pitwall.operators.shaping import conform_columns, with_columns, summarise
from pitwall.scratch import materialize
from pitwall.vocabulary import MECHANICAL
from pitwall.warehouse.schema import DIM_STATUS
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)

_TEAM_SEASON_SCHEMA = (
    "team string, era string, entries bigint, points double, wins bigint, podiums bigint, "
    "avg_finish double, retirements bigint"
)
# Season tables aggregate all facts; the efficiency table aggregates grid starts only.
_SEASON_AGGREGATES = {
    **RESULT_AGGREGATES,
    "retirements": "count_if(retired)",
    "finish_sum": "sum(finish)",
    "finish_count": "count(finish)",
}
_START_AGGREGATES = {
    "entries": "count(*)",
    "wins": "count_if(finish = 1)",
    "finished": "count_if(NOT retired)",
    "failures": f"count_if(category = '{MECHANICAL}')",
    "gain_sum": "sum(places_gained)",
    "gain_count": "count(places_gained)",
}


class EmptySeasonError(ValueError):
    """Raised when a season has no fact rows."""


def season_summary(star: Star, season: int | None = None) -> DataFrame:
    """Return team standings with points, wins, podiums and retirements. Ties share a rank."""
    ranked = rank_within(
        summarise_team_seasons(star, season),
        ["season"],
        ["points desc"],
        ["team", "era"],
        "standing",
    )
    return conform_columns(
        ranked, f"season int, {_TEAM_SEASON_SCHEMA}, pct_retired double, standing int"
    )


def publish_season_summary(
    star: Star, season: int, view: str = "season_snapshot"
) -> DataFrame:
    """Create or replace a temp view with a snapshot of one season's team results, and return it.

    Later changes to the warehouse do not affect the snapshot. A season without facts raises
    ``EmptySeasonError`` and leaves the view unchanged.
    """
    snapshot = materialize(
        conform_columns(summarise_team_seasons(star, season), _TEAM_SEASON_SCHEMA)
    )
    team_count = snapshot.count()
    if not team_count:
        raise EmptySeasonError(f"There are no results for season {season}")
    snapshot.createOrReplaceTempView(view)
    log.info("View %s now holds %d teams of season %s", view, team_count, season)
    return snapshot


def team_leaderboard(teams: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top teams per season, with rounded points for the top ten and a top-eight flag.

    Accepts the output of ``summarise_team_seasons`` or a stored ``season_summary`` table.
    """
    top_teams = top_rows(teams, ["season"], ["points desc", "team", "era"], top_n)
    # The top N includes every higher-scoring team, so ranking it gives the overall standing.
    ranked = with_columns(
        top_teams,
        standing="rank() OVER (PARTITION BY season ORDER BY points DESC)",
        rounded_points="if(place <= 10, bround(points), NULL)",
        top_eight="place <= 8",
    )
    return conform_columns(
        ranked,
        "season int, place int, standing int, team string, era string, points double, "
        "wins bigint, podiums bigint, retirements bigint, avg_finish double, "
        "rounded_points bigint, top_eight boolean",
    )


def team_efficiency(
    star: Star, max_rank: int | None = 3, min_entries: int = 20
) -> DataFrame:
    """Rank teams within each era by finish rate, then places gained, using the rounded values.

    Pit-lane starts are excluded. Pass ``max_rank=None`` to disable the rank limit.
    """
    if _is_preaggregated(star):
        starts = star.facts.filter("start_entries > 0")
        aggregates = {name: f"sum(start_{name})" for name in _START_AGGREGATES}
    else:
        starts = star.join(star.facts.filter("grid > 0"), "category")
        aggregates = _START_AGGREGATES
    team_totals = _aggregate_by_team_name(star, starts, **aggregates)
    team_metrics = with_columns(
        team_totals.filter(F.col("entries") >= min_entries),
        avg_gain=_rounded_ratio("gain_sum", "gain_count", 2),
        pct_finished=_rounded_ratio("100 * finished", "entries", 1),
        pct_mechanical=_rounded_ratio("100 * failures", "entries", 1),
    )
    order_by = ["pct_finished desc", "avg_gain desc"]
    if max_rank is None:
        ranked = rank_within(team_metrics, ["era"], order_by, ["team"], "era_rank")
    else:
        ranked = top_ranks(
            materialize(team_metrics), ["era"], order_by, max_rank, "era_rank"
        )
    return conform_columns(
        ranked,
        "era string, era_rank int, team string, entries bigint, avg_gain double, "
        "pct_finished double, pct_mechanical double, wins bigint",
    )


def compute_team_dominance(star: Star, max_standing: int = 3) -> DataFrame:
    """Return each season's top teams with their points share and streak of top-ranked seasons.

    ``concentration`` is the Herfindahl index: the sum of all teams' squared shares (monopoly = 1).
    """
    team_points = summarise(
        star.facts_of(None), ["season", "team_id"], points="sum(points)"
    )
    scoring_teams = materialize(team_points.filter("points > 0"))
    season_totals = summarise(
        scoring_teams,
        ["season"],
        awarded="double(sum(points))",
        squares="sum(pow(points, 2))",
    )
    top_teams = top_ranks(
        scoring_teams, ["season"], ["points desc"], max_standing, "standing"
    )
    # Gaps and islands: season minus row number is constant across consecutive seasons.
    row_num = F.row_number().over(Window.partitionBy("team_id").orderBy("season"))
    streaks = with_columns(
        join_group_summary(top_teams, season_totals, ["season"]),
        run=F.expr("bigint(season)") - row_num,
    )
    return conform_columns(
        with_columns(
            streaks,
            points_share="double(points) / awarded",
            concentration="squares / pow(awarded, 2)",
            years_running="row_number() OVER (PARTITION BY team_id, run ORDER BY season)",
        ),
        "season int, team_id bigint, standing int, points double, points_share double, "
        "concentration double, years_running int",
    )


def summarise_team_seasons(star: Star, season: int | None = None) -> DataFrame:
    """Compute the unranked ``season_summary`` metrics, keeping exact decimal types."""
    aggregates = (
        build_sum_aggregates(_SEASON_AGGREGATES)
        if _is_preaggregated(star)
        else _SEASON_AGGREGATES
    )
    team_totals = _aggregate_by_team_name(
        star, star.facts_of(season), "season", **aggregates
    )
    return with_columns(
        team_totals,
        avg_finish=_rounded_ratio("finish_sum", "finish_count", 1),
        pct_retired=_rounded_ratio("100 * retirements", "entries", 1),
    ).drop("finish_sum", "finish_count")


def preaggregate_team_facts(star: Star, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate additive measures by season, team id and ``group_cols``.

    ``summarise_team_seasons`` and ``team_efficiency`` both accept a star with these rows in place
    of its facts, so they can share one scan of the fact table.
    """
    row_num_expr = (
        "row_number() OVER (PARTITION BY status_id ORDER BY category) AS copy"
    )
    statuses = star.table(DIM_STATUS.name).selectExpr(
        "status_id", "category", row_num_expr
    )
    # Season aggregates count each fact once, even if its status is missing or duplicated.
    season_filter = "copy IS NULL OR copy = 1"
    start_filter = "copy IS NOT NULL AND grid > 0"
    return summarise(
        star.facts.join(statuses, "status_id", "left"),
        ["season", "team_id", *group_cols],
        **{
            name: f"{sql} FILTER (WHERE {season_filter})"
            for name, sql in _SEASON_AGGREGATES.items()
        },
        **{
            f"start_{name}": f"{sql} FILTER (WHERE {start_filter})"
            for name, sql in _START_AGGREGATES.items()
        },
    )


def _is_preaggregated(star: Star) -> bool:
    """Return whether the star's facts are the output of ``preaggregate_team_facts``."""
    return "start_entries" in star.facts.columns


def _aggregate_by_team_name(
    star: Star, facts: DataFrame, *group_cols: str, **aggregates: str
) -> DataFrame:
    """Sum additive measures by team name and era, aggregating by id before joining the names."""
    totals_by_id = star.join(
        summarise(facts, [*group_cols, "team_id"], **aggregates), "team", "team_era"
    )
    return summarise(
        totals_by_id,
        [*group_cols, "team", F.col("team_era").alias("era")],
        **build_sum_aggregates(aggregates),
    )


def _rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    return F.round(safe_ratio(F.expr(numerator), F.expr(denominator)), scale)
