"""Optional fact table cleaning. Loads do not apply it, so stored values match the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of
from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import with_columns, summarise


def replace_sentinels_with_null(
    facts_df: DataFrame, keep_retired_positions: bool = False
) -> DataFrame:
    """Null out pit-lane grid positions and retired cars' finishes, and recompute ``places_gained``.

    The ``pit_lane_start`` flag records whether ``grid`` was 0. This function is idempotent.
    """
    has_pit_lane_flag = "pit_lane_start" in facts_df.columns
    cleaned_df = with_columns(
        facts_df,
        pit_lane_start="pit_lane_start" if has_pit_lane_flag else "grid <=> 0",
        grid="nullif(grid, 0)",
        finish="finish" if keep_retired_positions else "if(retired, NULL, finish)",
    )
    return with_columns(cleaned_df, places_gained="try_subtract(grid, finish)")


def add_pit_stop_coverage(
    facts_df: DataFrame, pit_stops_df: DataFrame, races_df: DataFrame
) -> DataFrame:
    """Add ``has_stop_data`` and ``known_pit_stops`` to distinguish missing data from zero stops.

    Coverage starts with the first season in which any race in the raw ``races_df`` has a pit stop.
    """
    races_with_stops_df = races_df.join(
        pit_stops_df.select("race_id").distinct(), "race_id", "left_semi"
    )
    coverage_start_df = summarise(races_with_stops_df, first_covered="min(race_year)")
    flagged_df = with_columns(
        join_group_summary(facts_df, coverage_start_df, ()),
        has_stop_data="coalesce(season >= first_covered, false)",
    ).drop("first_covered")
    return with_columns(
        flagged_df, known_pit_stops="if(has_stop_data, pit_stops, NULL)"
    )


def normalize_points(facts_df: DataFrame) -> DataFrame:
    """Add ``normalized_points``: points divided by ``era_max``, the maximum in the race's ``era``."""
    facts_with_era_df = facts_df.withColumn("era", era_of())
    era_max_df = summarise(facts_with_era_df, ["era"], era_max="max(points)")
    joined_df = join_group_summary(facts_with_era_df, F.broadcast(era_max_df), ["era"])
    return with_columns(
        joined_df, normalized_points="try_divide(double(points), double(era_max))"
    )
