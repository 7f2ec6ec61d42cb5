"""Build the fact table from race results and their corrections.

``star`` supplies the dimensions. Facts include surrogate keys if the dimensions have them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import (
    join_group_summary,
    attach_child_count,
    flag_non_members,
    lookup_join,
)
from pitwall.operators.partitions import Layout, range_partition
from pitwall.operators.shaping import with_columns, summarise
from pitwall.operators.versions import Keep, deduplicate
from pitwall.scratch import materialize
from pitwall.vocabulary import FINISHED
from pitwall.warehouse.schema import (
    DIM_CIRCUIT,
    DIM_DRIVER,
    DIM_RACE,
    DIM_STATUS,
    DIM_TEAM,
    DIMENSIONS,
    FACT_KEY,
    DimensionSpec,
)
from pitwall.warehouse.star import Star

# Rejection reasons for failed dimension lookups, in order of precedence.
UNRESOLVED_REASONS = (
    "unknown_driver",
    "unknown_team",
    "unknown_race",
    "unknown_circuit",
    "unknown_status",
)
# Dimension columns that ``resolve_keys`` reads in addition to the keys.
LOOKUP_COLUMNS = {
    DIM_RACE.name: ("circuit_id", "season", "round"),
    DIM_STATUS.name: ("category",),
}
# Columns that ``resolve_keys`` adds. Surrogate keys come only from dimensions that have them.
RESOLVED_COLUMNS = (
    *(dimension.surrogate_key for dimension in DIMENSIONS),
    *LOOKUP_COLUMNS[DIM_RACE.name],
    "retired",
)

_RETIRED_EXPR = f"category != '{FINISHED}' AS retired"


def build_facts(
    results: DataFrame,
    star: Star,
    pit_stops: DataFrame | None,
    order: str = "result_id",
    keep: Keep = "first",
    layout: Layout = "scattered",
    with_keys: bool = False,
) -> DataFrame:
    """Build one fact per race and driver from the first or last valid result by column ``order``.

    Keys are resolved before deduplication, so an invalid row never displaces a valid one.
    Without ``pit_stops``, every stop count is 0. The ``ranged`` layout range-partitions facts by
    season, race and driver to match storage. Set ``with_keys`` to skip the dimension lookups when
    ``results`` holds valid rows already keyed by ``with_unresolved_reason``.
    """
    entries = results.selectExpr(
        order,
        "race_id",
        "driver_id",
        "constructor_id AS team_id",
        "status_id",
        "grid",
        "position_order AS finish",
        "coalesce(points, 0BD) AS points",
        "coalesce(laps, 0) AS laps",
        "elapsed_ms AS time_ms",
        *(_get_resolved_columns(results) if with_keys else ()),
    )
    resolved = entries if with_keys else resolve_keys(entries, star)
    if layout == "ranged":
        facts = _build_range_partitioned_facts(
            resolved, star, pit_stops, order, keep, results.count()
        )
    else:
        # Race determines season. Including season in the key enables predicate pushdown on it.
        facts = deduplicate(resolved, [*FACT_KEY, "season"], order, keep)
        if pit_stops is None:
            facts = facts.withColumn("pit_stops", F.lit(0))
        else:
            facts = attach_child_count(facts, pit_stops, FACT_KEY, "pit_stops")
    return with_columns(
        facts,
        pit_stops="try_cast(pit_stops AS int)",
        places_gained="try_subtract(grid, finish)",
    )


def resolve_keys(entries: DataFrame, star: Star) -> DataFrame:
    """Add ``RESOLVED_COLUMNS``, keeping only entries that match all five dimensions."""

    def build_lookup(dimension: DimensionSpec, *columns: str) -> DataFrame:
        dimension_df = star.key_table(dimension.name)
        keys = {dimension.natural_key, dimension.surrogate_key}.intersection(
            dimension_df.columns
        )
        return dimension_df.selectExpr(*sorted(keys), *columns)

    calendar = build_lookup(DIM_RACE, *LOOKUP_COLUMNS[DIM_RACE.name])
    races = lookup_join(calendar, build_lookup(DIM_CIRCUIT), "circuit_id")
    if DIM_CIRCUIT.surrogate_key in races.columns:
        # Spark overestimates an unmaterialized inner join's size and would shuffle the entries.
        races = materialize(races)
    lookups = {
        "status_id": build_lookup(DIM_STATUS, _RETIRED_EXPR),
        "team_id": build_lookup(DIM_TEAM),
        "driver_id": build_lookup(DIM_DRIVER),
        "race_id": races,
    }
    for join_key, lookup_df in lookups.items():
        entries = lookup_join(entries, lookup_df, join_key)
    return entries


def rekey_facts(facts: DataFrame, star: Star) -> DataFrame:
    """Remap the surrogate keys of stored facts by joining new dimensions on their natural keys.

    Season and round are refreshed from the race dimension. ``reason`` identifies the first
    dimension with no match, or is null if all match.
    """
    rekeyed = facts
    for dimension in DIMENSIONS:
        columns = [
            dimension.surrogate_key,
            *(["season", "round"] if dimension is DIM_RACE else []),
        ]
        lookup_df = star.table(dimension.name).select(dimension.natural_key, *columns)
        rekeyed = join_group_summary(
            rekeyed.drop(*columns), lookup_df, [dimension.natural_key]
        )
    reasons = (
        F.when(F.isnull(f"{reason.removeprefix('unknown_')}_sk"), reason)
        for reason in UNRESOLVED_REASONS
    )
    return rekeyed.select(*facts.columns, F.coalesce(*reasons).alias("reason"))


def with_unresolved_reason(
    results: DataFrame, star: Star, with_keys: bool = False
) -> DataFrame:
    """Add ``reason``: the first of ``UNRESOLVED_REASONS`` that applies, or null.

    If ``with_keys`` is set, the same joins also add ``RESOLVED_COLUMNS`` for ``build_facts``.
    """

    def get_extra_columns(df: DataFrame) -> list[str]:
        return _get_resolved_columns(df) if with_keys else []

    load_key_table = star.key_table
    calendar = load_key_table(DIM_RACE.name)
    circuits = load_key_table(DIM_CIRCUIT.name)
    races = calendar.selectExpr(
        "race_id", *_get_resolved_columns(calendar), "false AS unknown_race"
    )
    races = flag_non_members(
        races,
        circuits,
        "circuit_id",
        "unknown_circuit",
        get_extra_columns(circuits.drop("circuit_id")),
    )
    flagged = with_columns(
        results.join(races, "race_id", "left"),
        unknown_race="unknown_race IS NULL",
        team_id="constructor_id",
    )
    for lookup_df, join_key, flag in (
        (
            load_key_table(DIM_STATUS.name).selectExpr("*", _RETIRED_EXPR),
            "status_id",
            "unknown_status",
        ),
        (load_key_table(DIM_DRIVER.name), "driver_id", "unknown_driver"),
        (load_key_table(DIM_TEAM.name), "team_id", "unknown_team"),
    ):
        flagged = flag_non_members(
            flagged, lookup_df, join_key, flag, get_extra_columns(lookup_df)
        )
    reason = F.coalesce(*(F.when(F.col(flag), flag) for flag in UNRESOLVED_REASONS))
    return flagged.select(
        *results.columns, *get_extra_columns(flagged), reason.alias("reason")
    )


def rejected_results(results: DataFrame, star: Star) -> DataFrame:
    """Return the full rows that ``build_facts`` drops, with ``reason`` and ``kept_result_id``."""
    flagged = materialize(with_unresolved_reason(results, star))
    valid_df = flagged.filter("reason IS NULL")
    key_counts = summarise(
        valid_df, FACT_KEY, kept_result_id="min(result_id)", copies="count(*)"
    )
    duplicates = (
        join_group_summary(
            valid_df, key_counts.filter("copies > 1").drop("copies"), FACT_KEY, "inner"
        )
        .filter("result_id > kept_result_id")
        .withColumn("reason", F.lit("duplicate"))
    )
    return duplicates.unionByName(
        flagged.filter("reason IS NOT NULL"), allowMissingColumns=True
    )


def _get_resolved_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in RESOLVED_COLUMNS]


def _build_range_partitioned_facts(
    resolved: DataFrame,
    star: Star,
    pit_stops: DataFrame | None,
    order: str,
    keep: Keep,
    row_count: int,
) -> DataFrame:
    """Deduplicate, add pit-stop counts and range-partition the facts for storage in one shuffle.

    Counts are unioned in as rows with a null ``order``, which are never selected as a key's fact.
    """
    df = resolved.withColumn("pit_stops", F.lit(0))
    if pit_stops is not None:
        seasons = star.key_table(DIM_RACE.name).select("race_id", "season")
        stop_counts = summarise(pit_stops, FACT_KEY, pit_stops="count(*)")
        df = df.unionByName(
            lookup_join(stop_counts, seasons, "race_id"), allowMissingColumns=True
        )
    partitioned = range_partition(df, ["season", *FACT_KEY], row_count)
    facts = deduplicate(
        partitioned, [*FACT_KEY, "season"], order, keep, pit_stops="sum(pit_stops)"
    )
    return facts.dropna(subset=order)
