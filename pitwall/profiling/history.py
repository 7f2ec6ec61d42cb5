"""Exploratory historical statistics computed directly from the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of
from pitwall.operators.joins import flag_non_members
from pitwall.operators.ranking import top_rows
from pitwall.operators.shaping import summarise, value_counts
from pitwall.vocabulary import ERAS


def races_per_year(races: DataFrame) -> DataFrame:
    """Return the race count and era for each year."""
    return (
        value_counts(races, "race_year")
        .toDF("year", "races")
        .withColumn("era", era_of("year"))
    )


def points_distribution(results: DataFrame) -> DataFrame:
    """Return the frequency of each positive points value, ranked by ascending points."""
    # Points have five-digit precision, so the unpartitioned window has fewer than 100,000 rows.
    return value_counts(results.filter("points > 0"), "points").selectExpr(
        "row_number() OVER (ORDER BY value) AS place", "double(value) AS points", "n"
    )


def retirement_by_era(
    results: DataFrame, races: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return the percentage of results per era whose status is not exactly ``Finished``.

    Unlike in the warehouse, lapped cars count as retired and unknown years map to the latest era.
    """
    finished_statuses = statuses.filter("status_text = 'Finished'")
    flagged = flag_non_members(results, finished_statuses, "status_id", "retired")
    counts_by_race = summarise(
        flagged, ["race_id"], entries="count(*)", retirements="count_if(retired)"
    )
    return summarise(
        counts_by_race.join(races, "race_id", "left"),
        [era_of("race_year", null_label=ERAS[-1]).alias("era")],
        entries="sum(entries)",
        retirements="sum(retirements)",
        pct_retired="100 * sum(retirements) / sum(entries)",
    )


def top_winning_teams(
    results: DataFrame, constructors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` teams by wins, grouped by team name."""
    wins_by_id = summarise(
        results.filter("position_order = 1"), ["constructor_id"], wins="count(*)"
    )
    team_names = constructors.selectExpr(
        "constructor_id", "constructor_name AS team"
    ).dropna()
    wins_by_name = summarise(
        wins_by_id.join(team_names, "constructor_id"), ["team"], wins="sum(wins)"
    )
    return top_rows(wins_by_name, (), ["wins desc", "team"], top_n).select(
        "place", "team", "wins"
    )


def grid_conversion(results: DataFrame, max_grid: int = 10) -> DataFrame:
    """Return win rates for grid positions 1 to ``max_grid``, excluding null finishing positions."""
    return summarise(
        results.filter(F.col("grid").between(1, max_grid)).dropna(
            subset="position_order"
        ),
        ["grid"],
        n="count(*)",
        wins="count_if(position_order = 1)",
    ).selectExpr("*", "100 * wins / n AS pct_win")
