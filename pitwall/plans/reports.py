"""Sets of reports computed from one warehouse snapshot and committed together."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics import ages, championship, circuits, overview, strategy, teams
from pitwall.analytics.ordering import REPORT_SORT_ORDERS
from pitwall.operators.joins import semi_join
from pitwall.operators.ranking import rank_within, sort_rows
from pitwall.operators.shaping import stack_reports, summarise
from pitwall.plans.corrections import merge_corrections
from pitwall.scratch import materialize
from pitwall.session import run_in_parallel
from pitwall.sources.store import Snapshot, Store
from pitwall.warehouse.catalog import read_catalog_star
from pitwall.warehouse.schema import DIM_RACE
from pitwall.warehouse.star import Star

log = logging.getLogger(__name__)

TEAM_CHANGES_TABLE = "team_championship_changes"

_WIN_COLUMNS = ("race_id", "driver_id", "circuit_id", "grid", "finish")


class ReportSpec(NamedTuple):
    """A report's build function, control total column and partition columns.

    In a report partitioned by season, each partition depends only on that season's facts.
    Reports with ``from_sums`` set share one scan of the facts and receive only the output of
    ``preaggregate_team_facts``. In that output, each win remains a separate row with
    ``_WIN_COLUMNS`` populated; those columns are null in all other rows.
    """

    build: Callable[[Star], DataFrame]
    control: str
    partition_by: tuple[str, ...] = ()
    from_sums: bool = False


# The eight marts that supply all data for the dashboard's filters and top-N views.
DASHBOARD_MARTS = {
    "headline_kpis": ReportSpec(overview.headline_kpis, "races"),
    "standings_progression": ReportSpec(
        partial(
            championship.standings_progression,
            max_standing=championship.DASHBOARD_MAX_STANDING,
        ),
        "total_points",
        partition_by=("season",),
    ),
    "pit_stop_detail": ReportSpec(
        strategy.pit_stop_detail, "pit_stops", partition_by=("season",)
    ),
    "strategy_by_era": ReportSpec(strategy.strategy_by_era, "entries"),
    "team_efficiency": ReportSpec(
        partial(teams.team_efficiency, max_rank=None), "entries", from_sums=True
    ),
    "winning_grid_by_circuit": ReportSpec(
        partial(circuits.winning_grid_by_circuit, with_coordinates=True),
        "wins",
        from_sums=True,
    ),
    "winner_age_trend": ReportSpec(ages.winner_age_trend, "wins", from_sums=True),
    "season_summary": ReportSpec(
        teams.season_summary, "points", partition_by=("season",), from_sums=True
    ),
}
# Per-report expressions for the label, detail and value columns of the report bundle index.
_REPORT_INDEX_COLUMNS = {
    "standings_progression": ("driver", "race_name", "total_points"),
    "team_efficiency": ("team", "era", "pct_finished"),
    "winning_grid_by_circuit": ("circuit", "country", "median_grid"),
    "winner_age_trend": ("string(season)", "era", "avg_age"),
    "season_summary": ("team", "era", "points"),
}


def get_standard_reports(season: int) -> dict[str, ReportSpec]:
    """Return the five standard report specs, two of which are filtered to ``season``."""
    return {
        "standings_progression": ReportSpec(
            partial(championship.standings_progression, season=season), "total_points"
        ),
        "team_efficiency": ReportSpec(teams.team_efficiency, "entries"),
        "winning_grid_by_circuit": ReportSpec(
            circuits.winning_grid_by_circuit, "median_grid"
        ),
        "winner_age_trend": ReportSpec(ages.winner_age_trend, "avg_age"),
        "season_summary": ReportSpec(
            partial(teams.season_summary, season=season), "points"
        ),
    }


def run_analysis(warehouse: Store, output: Store, season: int) -> DataFrame:
    """Write the standard reports to ``output`` and return their row counts and control totals."""
    _check_fact_table_readable(warehouse)
    specs = get_standard_reports(season)
    return _compute_control_totals(
        write_reports(warehouse, output, specs), specs, "report"
    )


def refresh_marts(warehouse: Store, marts: Store) -> DataFrame:
    """Atomically replace all ``DASHBOARD_MARTS`` and return their row counts and control totals."""
    _check_fact_table_readable(warehouse)
    snapshot = write_reports(warehouse, marts, DASHBOARD_MARTS)
    return _compute_control_totals(snapshot, DASHBOARD_MARTS, "mart")


def write_report_bundle(namespace: str, season: int, output: Store) -> DataFrame:
    """Write the standard reports for a published namespace, numbering rows in ``position``.

    Reads only the six catalog tables. Returns the bundle index, with one entry per report row.
    """
    star = read_catalog_star(output.spark, namespace).with_natural_ids()
    specs = get_standard_reports(season)
    txn = output.begin()

    def stage_report(name: str) -> None:
        ranked = rank_within(
            specs[name].build(star), [], REPORT_SORT_ORDERS[name], [], "position"
        )
        txn.replace(name, ranked, sort_by=["position"])

    run_in_parallel(output.spark, stage_report, specs)
    snapshot = txn.commit()
    index_entries = {
        name: snapshot.table(name)
        .selectExpr(
            str(report_number), "bigint(position)", *_REPORT_INDEX_COLUMNS[name]
        )
        .toDF("chapter", "position", "label", "detail", "value")
        for report_number, name in enumerate(specs)
    }
    return sort_rows(
        stack_reports(index_entries, "report"), ["chapter", "position"]
    ).drop("chapter")


def apply_corrections_to_marts(
    warehouse: Store,
    marts: Store,
    updates: DataFrame,
    pit_stops: DataFrame | None = None,
) -> DataFrame:
    """Merge corrections into the warehouse and incrementally refresh the marts.

    The marts must be up to date beforehand, because those partitioned by season are rebuilt only
    for the affected seasons. ``TEAM_CHANGES_TABLE`` is committed with the marts and returned. If
    the job is interrupted, rerun it with the same updates.
    """
    star = merge_corrections(warehouse, updates, pit_stops)
    affected_races = semi_join(star.table(DIM_RACE.name), updates, ["race_id"])
    seasons = [
        row.season
        for row in affected_races.select("season").dropna().distinct().collect()
    ]
    inputs = _prepare_report_inputs(star, DASHBOARD_MARTS)
    previous, txn = marts.snapshot(), marts.begin()

    def refresh_mart(name: str) -> None:
        spec = DASHBOARD_MARTS[name]
        full_star = inputs[name]
        if spec.partition_by:
            filtered_star = full_star.with_facts(
                full_star.facts.filter(F.col("season").isin(seasons))
            )
            txn.replace_partitions(name, spec.build(filtered_star), seasons)
        else:
            txn.replace(name, spec.build(full_star))

    run_in_parallel(marts.spark, refresh_mart, DASHBOARD_MARTS)
    summaries = {
        "before": previous.table("season_summary"),
        "after": txn.table("season_summary"),
    }
    combined_summaries = stack_reports(summaries, "side").filter(
        F.col("season").isin(seasons)
    )
    txn.replace(TEAM_CHANGES_TABLE, _compute_team_changes(combined_summaries))
    return txn.commit().table(TEAM_CHANGES_TABLE)


def write_reports(
    warehouse: Store, output: Store, specs: Mapping[str, ReportSpec]
) -> Snapshot:
    """Compute reports in parallel and publish them in one commit. The warehouse is not modified."""
    inputs = _prepare_report_inputs(Star(warehouse.snapshot().table), specs)
    txn = output.begin()

    def stage_report(name: str) -> None:
        txn.replace(name, specs[name].build(inputs[name]), specs[name].partition_by)

    run_in_parallel(output.spark, stage_report, specs)
    return txn.commit()


def _check_fact_table_readable(warehouse: Store) -> None:
    """Fail fast with a clear error if the fact table is missing or unreadable."""
    snapshot = warehouse.snapshot()
    facts = Star(snapshot.table).facts
    log.info(
        "Reporting on %d facts of warehouse version %d", facts.count(), snapshot.version
    )


def _prepare_report_inputs(
    star: Star, specs: Mapping[str, ReportSpec]
) -> dict[str, Star]:
    """Map each report to its input ``Star``. ``from_sums`` reports share pre-aggregated facts."""
    inputs = dict.fromkeys(specs, star)
    if preaggregated_reports := [
        name for name, spec in specs.items() if spec.from_sums
    ]:
        win_columns = (
            F.expr(f"if(finish = 1, {name}, NULL) AS {name}") for name in _WIN_COLUMNS
        )
        preaggregated_facts = materialize(
            teams.preaggregate_team_facts(star, *win_columns)
        )
        inputs |= dict.fromkeys(
            preaggregated_reports, star.with_facts(preaggregated_facts)
        )
    return inputs


def _compute_team_changes(summaries: DataFrame) -> DataFrame:
    keys = ["season", "team", "era"]
    metrics = ("entries", "points", "wins", "standing")
    aggs = {
        f"{metric}_{side}": f"max({metric}) FILTER (WHERE side = '{side}')"
        for metric in metrics
        for side in ("before", "after")
    }
    has_changed = " OR ".join(
        f"NOT {metric}_before <=> {metric}_after" for metric in metrics
    )
    change_expr = """CASE WHEN entries_before IS NULL THEN 'added'
        WHEN entries_after IS NULL THEN 'removed' ELSE 'changed' END AS change"""
    return (
        summarise(summaries, keys, **aggs)
        .filter(has_changed)
        .selectExpr(*keys, change_expr, *aggs)
    )


def _compute_control_totals(
    snapshot: Snapshot, specs: Mapping[str, ReportSpec], label_column: str
) -> DataFrame:
    totals = {
        name: summarise(
            snapshot.table(name),
            row_count="count(*)",
            control_total=f"double(coalesce(sum(cast({spec.control} AS decimal(28,4))), 0))",
        )
        for name, spec in specs.items()
    }
    return stack_reports(totals, label_column)
