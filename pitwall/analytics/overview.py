"""Warehouse-wide reports: headline KPIs, retirement causes and factors affecting race results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of
from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import summarise
from pitwall.warehouse.schema import DIM_RACE
from pitwall.warehouse.star import Star

# Maps each factor to the fact column that holds its levels.
FACTORS = {
    "grid": "grid",
    "pit_stops": "pit_stops",
    "team": "team_id",
    "driver": "driver_id",
    "circuit": "circuit_id",
}


def headline_kpis(star: Star) -> DataFrame:
    """Return one row with distinct driver, team, race and circuit counts and the year range.

    Counts come from the fact table, and the year range from the race dimension.
    """
    counts = summarise(
        star.facts,
        drivers="count(DISTINCT driver_id)",
        teams="count(DISTINCT team_id)",
        races="count(DISTINCT race_id)",
        circuits="count(DISTINCT circuit_id)",
    )
    year_range = summarise(
        star.table(DIM_RACE.name), first_year="min(year)", last_year="max(year)"
    )
    return join_group_summary(counts, year_range, ())


def summarise_retirement_causes(star: Star) -> DataFrame:
    """Compute each status category's share of entries per season, per era and overall."""
    status_counts = summarise(star.facts, ["season", "status_id"], entries="count(*)")
    category_totals = (
        star.join(status_counts, "category")
        .withColumn("era", era_of())
        .groupingSets(
            [["era", "season", "category"], ["era", "category"], ["category"]],
            "era",
            "season",
            "category",
        )
        .agg(
            F.expr(
                "elt(1 + grouping(era) + grouping(season), 'season', 'era', 'total') AS level"
            ),
            F.expr("sum(entries) AS entries"),
        )
    )
    return category_totals.selectExpr(
        "level",
        "era",
        "season",
        "category",
        "entries",
        "100 * entries / sum(entries) OVER (PARTITION BY level, era, season) AS pct",
    )


def compute_factor_impact(star: Star) -> DataFrame:
    """Compute the share of finishing position variance explained by each factor alone, per era."""
    starters = star.facts.filter("grid > 0 AND finish IS NOT NULL").withColumn(
        "era", era_of()
    )
    factor_cols = [F.col(column).alias(name) for name, column in FACTORS.items()]
    level_stats = summarise(
        starters.unpivot(["era", "finish"], factor_cols, "factor", "level"),
        ["era", "factor", "level"],
        n="count(*)",
        total="sum(finish)",
        squares="sum(pow(finish, 2))",
        best="min(finish)",
        worst="max(finish)",
    )
    mean_correction = "- pow(sum(total), 2) / sum(n)"
    sums_of_squares = summarise(
        level_stats,
        ["era", "factor"],
        n="sum(n)",
        levels="count(*)",
        between_levels=f"if(count(*) = 1, 0, sum(pow(total, 2) / n) {mean_correction})",
        overall=f"if(min(best) = max(worst), 0, sum(squares) {mean_correction})",
    )
    eta_squared = "try_divide(least(greatest(between_levels, 0), overall), overall)"
    return sums_of_squares.selectExpr(
        "era", "factor", "n", "levels", f"{eta_squared} AS explained"
    )
