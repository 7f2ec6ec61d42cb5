"""Sort orders for small reports. Results as large as the fact table are left unsorted."""

from pyspark.sql import DataFrame

from pitwall.operators.ranking import sort_rows

_CHAMPIONSHIP_SORT_ORDER = (
    "season",
    "round",
    "standing",
    "driver",
    "driver_id",
    "race_id",
)

# Each sort key defines a total order within its report, so the output is deterministic.
REPORT_SORT_ORDERS = {
    "standings_progression": _CHAMPIONSHIP_SORT_ORDER,
    "leader_trajectories": _CHAMPIONSHIP_SORT_ORDER,
    "final_standings": ("season", "place"),
    "season_summary": ("season", "standing", "team", "era"),
    "team_leaderboard": ("season", "place"),
    "team_efficiency": ("era", "era_rank", "team"),
    "winning_grid_by_circuit": ("median_grid", "circuit", "country"),
    "circuit_extremes": ("mode desc", "place"),
    "winner_age_trend": ("season",),
    "strategy_by_era": ("era", "strategy"),
    "gain_by_stop_count": ("pit_stops",),
    "win_rate_by_grid": ("grid",),
}


def sort_report(report_name: str, df: DataFrame) -> DataFrame:
    """Sort a report by ``selection``, if present, and then by its configured sort order."""
    selection_cols = ["selection"] if "selection" in df.columns else []
    return sort_rows(df, [*selection_cols, *REPORT_SORT_ORDERS[report_name]])
