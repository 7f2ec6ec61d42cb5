"""Run all data profiles on the raw tables before a load."""

from pyspark.sql import DataFrame

from pitwall.operators.shaping import summarise, union_all
from pitwall.profiling import completeness, history, outliers
from pitwall.quality.raw_checks import orphan_report
from pitwall.session import run_in_parallel
from pitwall.sources.raw import Sources
from pitwall.sources.store import Snapshot, Store
from pitwall.warehouse.schema import REQUIRED_SOURCES

# Aggregate expressions for the key findings, grouped by the stored profile they read.
FINDING_EXPRESSIONS = {
    "table_coverage": {
        "result_rows": "coalesce(max(row_count) FILTER (WHERE table_name = 'results'), 0)"
    },
    "sentinel_profile": {
        "grid_zero": "max(n) FILTER (WHERE check_name = 'grid_zero')",
        "finish_missing": "max(n) FILTER (WHERE check_name = 'finish_missing')",
    },
    "grid_box_summary": {"grid_max": "max(max_grid)", "grid_over_26": "max(over_26)"},
    "gain_distribution": {
        "gain_min": "max(min_gain)",
        "gain_median": "max(median_gain)",
        "gain_max": "max(max_gain)",
    },
    "grid_conversion": {"pole_win_pct": "max(pct_win) FILTER (WHERE grid = 1)"},
    "lap_time_outliers": {
        "lap_p01": "max(p01)",
        "lap_p99": "max(p99)",
        "laps_low": "max(n_low)",
        "laps_high": "max(n_high)",
    },
    "pit_stop_coverage": {"years_before_coverage": "max(years_before_coverage)"},
    "orphan_report": {"orphans": "sum(orphans)"},
}


def write_profiles(sources: Sources, store: Store) -> Snapshot:
    """Write all profiles in one commit, treating missing optional tables as empty."""
    sources.require(REQUIRED_SOURCES)
    tables = {name: sources.or_empty(name) for name in completeness.PROFILED_TABLES}
    results = tables["results"]
    races = tables["races"]
    lap_profile = outliers.LapTimeProfile(tables["lap_times"])
    builders = {
        "table_coverage": lambda: completeness.table_coverage(tables),
        "null_profile": lambda: completeness.null_profile(results),
        "sentinel_profile": lambda: completeness.sentinel_profile(results),
        "pit_stop_coverage": lambda: completeness.compute_coverage_by_year(
            tables["pit_stops"], races
        ),
        "grid_histogram": lambda: outliers.grid_histogram(results),
        "grid_box_summary": lambda: outliers.grid_box_summary(results),
        "gain_distribution": lambda: outliers.gain_distribution(results),
        "lap_time_outliers": lap_profile.outliers,
        "lap_time_histograms": lap_profile.histograms,
        "orphan_report": lambda: orphan_report(sources),
        "races_per_year": lambda: history.races_per_year(races),
        "points_distribution": lambda: history.points_distribution(results),
        "retirement_by_era": lambda: history.retirement_by_era(
            results, races, tables["statuses"]
        ),
        "top_winning_teams": lambda: history.top_winning_teams(
            results, tables["constructors"]
        ),
        "grid_conversion": lambda: history.grid_conversion(results),
    }
    txn = store.begin()
    run_in_parallel(
        store.spark, lambda name: txn.replace(name, builders[name]()), builders
    )
    return txn.commit()


def get_key_findings(profiles: Snapshot) -> DataFrame:
    """Evaluate ``FINDING_EXPRESSIONS`` on the stored profiles as ``metric``/``value`` rows."""
    return union_all(
        summarise(
            profiles.table(name),
            **{metric: f"double({sql})" for metric, sql in metrics.items()},
        ).unpivot([], None, "metric", "value")
        for name, metrics in FINDING_EXPRESSIONS.items()
    )
