"""Dashboard views that read only from the stored marts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics import ages, championship, circuits, strategy, teams
from pitwall.analytics.ordering import sort_report
from pitwall.operators.shaping import explode_selections
from pitwall.sources.store import Snapshot
from pitwall.vocabulary import ERA_SELECTIONS


class Dashboard:
    """Filtered dashboard views over one snapshot of the marts.

    ``season`` filters the championship and team views; None includes every season. ``selections``
    maps names to lists of eras, and the era-based views return results for each selection. An
    empty list selects all eras.
    """

    def __init__(
        self,
        marts: Snapshot,
        season: int | None = None,
        selections: Mapping[str, Sequence[str]] = ERA_SELECTIONS,
    ):
        self._marts = marts
        self._season = season
        self._selections = selections

    def headline(self) -> DataFrame:
        """Return the headline KPIs."""
        return self._marts.table("headline_kpis")

    def leader_trajectories(self, leaders: int = 5) -> DataFrame:
        """Return points by round for the top drivers in the season's final standings."""
        view = championship.leader_trajectories(
            self._seasonal("standings_progression"), leaders
        )
        return sort_report("leader_trajectories", view)

    def final_standings(self) -> DataFrame:
        """Return the top ten drivers after the season's last round."""
        view = championship.final_standings(self._seasonal("standings_progression"))
        return sort_report("final_standings", view)

    def gain_by_stop_count(self) -> DataFrame:
        """Return positions gained by number of pit stops."""
        view = strategy.gain_by_stop_count(
            self._marts.table("pit_stop_detail"), self._selections
        )
        return sort_report("gain_by_stop_count", view)

    def win_rate_by_grid(self) -> DataFrame:
        """Return the win rate by grid position."""
        view = strategy.win_rate_by_grid(
            self._marts.table("pit_stop_detail"), self._selections
        )
        return sort_report("win_rate_by_grid", view)

    def strategies(self) -> DataFrame:
        """Return results by pit stop strategy."""
        view = explode_selections(
            self._marts.table("strategy_by_era"), "era", self._selections
        )
        return sort_report("strategy_by_era", view)

    def efficient_teams(self, max_rank: int = 3) -> DataFrame:
        """Return each era's most efficient teams. Null eras appear only without an era filter."""
        top_teams = self._marts.table("team_efficiency").filter(
            F.col("era_rank") <= max_rank
        )
        view = explode_selections(top_teams, "era", self._selections)
        return sort_report("team_efficiency", view)

    def circuit_extremes(self, top_n: int = 15) -> DataFrame:
        """Return the circuits where pole position matters most and least."""
        view = circuits.circuit_extremes(
            self._marts.table("winning_grid_by_circuit"), top_n
        )
        return sort_report("circuit_extremes", view)

    def winner_ages(self) -> DataFrame:
        """Compare winners' ages with the mean for each selection."""
        view = ages.age_baseline(
            self._marts.table("winner_age_trend"), self._selections
        )
        return sort_report("winner_age_trend", view)

    def team_leaderboard(self) -> DataFrame:
        """Return the season's top 15, top 10 and top 8 teams."""
        view = teams.team_leaderboard(self._seasonal("season_summary"))
        return sort_report("team_leaderboard", view)

    def _seasonal(self, mart_name: str) -> DataFrame:
        df = self._marts.table(mart_name)
        return (
            df if self._season is None else df.filter(F.col("season") == self._season)
        )
