"""Approximate profiling with fixed-size sketches, for when exact profiling is too expensive.

Each task builds one sketch per group. Sketches are merged in two stages, first per shard of tasks
and then across shards, so that no single task has to merge a sketch from every input split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.labels import era_of
from pitwall.operators.shaping import with_columns, stack_reports, summarise

NUM_SHARDS = 64
# Normalized rank error is below 0.02%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384
# 2**14 registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Count error is below 0.1% of the total number of values.
MAX_TRACKED_KEYS = 3_000

DISTINCT_COUNT_COLUMNS = {
    "drivers": "driver_id",
    "teams": "team_id",
    "circuits": "circuit_id",
}


def estimate_lap_quantiles(
    lap_times: DataFrame,
    races: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate lap-time percentiles per season and for scope ``all``. The count ``n`` is exact."""
    laps = lap_times.dropna(subset="elapsed_ms").join(races, "race_id", "left")
    shard_sketches = summarise(
        _add_shard_column(laps.select("race_year", "elapsed_ms")),
        ["race_year", "shard"],
        n="count(*)",
        sketch=f"kll_sketch_agg_bigint(elapsed_ms, {QUANTILE_SKETCH_SIZE})",
    )
    merge_exprs = {
        "n": "sum(n)",
        "sketch": f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE})",
    }
    yearly_sketches = summarise(shard_sketches, ["race_year"], **merge_exprs)
    scoped_sketches = with_columns(
        yearly_sketches, scope="explode(array_compact(array('all', string(race_year))))"
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    )
    return (
        summarise(scoped_sketches, ["scope"], **merge_exprs)
        .select("scope", "n", exploded_quantiles.alias("percentile", "value_ms"))
        .select("scope", "percentile", "n", "value_ms")
    )


def season_sketches(facts: DataFrame) -> DataFrame:
    """Count facts and build HLL sketches of ``DISTINCT_COUNT_COLUMNS`` per non-null season."""
    sketch_exprs = {
        name: f"hll_sketch_agg({column}, {DISTINCT_SKETCH_BITS})"
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    }
    facts_with_season = facts.dropna(subset="season").select(
        "season", *DISTINCT_COUNT_COLUMNS.values()
    )
    shard_sketches = summarise(
        _add_shard_column(facts_with_season),
        ["season", "shard"],
        entries="count(*)",
        **sketch_exprs,
    )
    merge_exprs = {name: f"hll_union_agg({name})" for name in DISTINCT_COUNT_COLUMNS}
    return summarise(shard_sketches, ["season"], entries="sum(entries)", **merge_exprs)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per season, era and ``all``, using only ``season_sketches``."""
    scopes = F.explode(F.array(F.expr("string(season)"), era_of(), F.lit("all")))
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in DISTINCT_COUNT_COLUMNS
    }
    return summarise(
        with_columns(sketches, scope=scopes),
        ["scope"],
        entries="sum(entries)",
        **estimate_exprs,
    )


def find_frequent_keys(
    column_dfs: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find the frequent keys in each named single-column DataFrame, with estimated row counts.

    Every key with at least ``min_share`` of a column's non-null values is returned, and none with
    less than half that share. The sketch is sized for shares of 0.5% or more.
    """
    threshold = 0.75 * min_share
    key_dfs = {name: df.toDF("key_id").dropna() for name, df in column_dfs.items()}
    shard_sketches = summarise(
        _add_shard_column(stack_reports(key_dfs, "column_name")),
        ["column_name", "shard"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(key_id, {MAX_TRACKED_KEYS})",
    )
    merge_expr = f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS})"
    top_k_expr = f"approx_top_k_estimate(sketch, {int(2 / min_share)})"
    return (
        summarise(shard_sketches, ["column_name"], total="sum(n)", sketch=merge_expr)
        .selectExpr(
            "column_name", f"inline({top_k_expr}) AS (key_id, estimate)", "total"
        )
        .filter(F.col("estimate") >= F.col("total") * threshold)
    )


def _add_shard_column(df: DataFrame) -> DataFrame:
    return with_columns(df, shard=f"pmod(spark_partition_id(), {NUM_SHARDS})")
