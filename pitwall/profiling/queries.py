"""Profiling queries that run on a folder of raw data."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.profiling import completeness, history, outliers, sketches
from pitwall.sources.extract import open_sources
from pitwall.sources.store import Store
from pitwall.warehouse.build import open_star

# ID columns where a single value is likely to account for a large share of the rows.
SKEW_PRONE_COLUMNS = {
    "lap_times": "driver_id",
    "results": "constructor_id",
    "races": "circuit_id",
}


def table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and completeness of every raw table."""
    sources = open_sources(spark, folder, all_columns=True)
    return completeness.table_coverage(
        {name: sources.or_empty(name) for name in completeness.PROFILED_TABLES}
    )


def null_profile(spark: SparkSession, folder: str, table: str = "results") -> DataFrame:
    """List the columns of a raw table that contain nulls, least complete first."""
    return completeness.null_profile(
        open_sources(spark, folder, all_columns=True)[table]
    )


def sentinel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw results with a pit-lane start or a missing finishing position."""
    return completeness.sentinel_profile(open_sources(spark, folder)["results"])


def pit_stop_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count pit-stop records per year, and the seasons before coverage begins."""
    sources = open_sources(spark, folder)
    return completeness.compute_coverage_by_year(
        sources.or_empty("pit_stops"), sources["races"]
    )


def lap_time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count timed laps per year, and the seasons before coverage begins."""
    sources = open_sources(spark, folder)
    return completeness.compute_coverage_by_year(
        sources.or_empty("lap_times"), sources["races"]
    )


def grid_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of grid positions."""
    return outliers.grid_histogram(open_sources(spark, folder)["results"])


def grid_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for grid positions: quartiles, whiskers and outliers."""
    return outliers.grid_box_summary(open_sources(spark, folder)["results"])


def gain_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of positions gained or lost, with the min, max and median."""
    return outliers.gain_distribution(open_sources(spark, folder)["results"])


def lap_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report the exact 1st and 99th lap-time percentiles, and the laps outside that range."""
    return outliers.LapTimeProfile(
        open_sources(spark, folder).or_empty("lap_times")
    ).outliers()


def lap_time_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 100-bin histograms of lap times, before and after trimming outliers."""
    return outliers.LapTimeProfile(
        open_sources(spark, folder).or_empty("lap_times")
    ).histograms()


def races_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the race count and era for each year."""
    return history.races_per_year(open_sources(spark, folder)["races"])


def points_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each points value was awarded, to show the different points systems."""
    return history.points_distribution(open_sources(spark, folder)["results"])


def retirement_by_era(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of raw results per era with any status other than a normal finish."""
    sources = open_sources(spark, folder)
    return history.retirement_by_era(
        sources["results"], sources["races"], sources["statuses"]
    )


def top_winning_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten teams with the most race wins of all time."""
    sources = open_sources(spark, folder)
    return history.top_winning_teams(sources["results"], sources["constructors"])


def grid_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the all-time win rate for each of the top ten grid positions."""
    return history.grid_conversion(open_sources(spark, folder)["results"])


def approx_lap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lap-time percentiles per season and overall."""
    sources = open_sources(spark, folder)
    return sketches.estimate_lap_quantiles(sources["lap_times"], sources["races"])


def approx_headline_counts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Store per-season sketches and use them to estimate distinct drivers, teams and circuits."""
    transaction = Store(spark, location).begin()
    transaction.replace(
        "season_sketches", sketches.season_sketches(open_star(spark, folder).facts)
    )
    return sketches.estimate_distinct_counts(
        transaction.commit().table("season_sketches")
    )


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hot keys that account for about 1% or more of a large raw table."""
    sources = open_sources(spark, folder)
    return sketches.find_frequent_keys(
        {
            f"{table}.{column}": sources.or_empty(table).select(column)
            for table, column in SKEW_PRONE_COLUMNS.items()
        }
    )
