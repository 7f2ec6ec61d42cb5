"""Live team championship standings."""

from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.analytics.measures import RESULT_AGGREGATES, build_sum_aggregates
from pitwall.operators.ranking import rank_within
from pitwall.operators.shaping import summarise
from pitwall.scratch import materialize
from pitwall.session import run_in_parallel
from pitwall.sources.store import Transaction, Store
from pitwall.streaming.runner import start_job
from pitwall.warehouse.facts import build_facts
from pitwall.warehouse.schema import FACT_KEY
from pitwall.warehouse.star import Star

TEAM_STANDINGS_TABLE = "team_standings"
COUNTED_RESULTS_TABLE = "counted_results"

_TEAM_SEASON_KEY = ["season", "team_id"]


def start_team_standings(
    results_df: DataFrame, dimensions: Star, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``TEAM_STANDINGS_TABLE`` from a stream of results.

    Only the lowest ``result_id`` per race and driver counts. If it arrives late, the previous row
    must be retracted, possibly from another team, which a streaming aggregation cannot do.
    Counted rows are therefore persisted, and each batch applies its delta against them.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upserts_df = materialize(
            _find_results_to_upsert(txn, materialize(batch_df, store.spark), dimensions)
        )
        write_tasks = [
            lambda: txn.upsert(
                COUNTED_RESULTS_TABLE,
                upserts_df.drop("displaced"),
                FACT_KEY,
                ["season"],
            ),
            lambda: _update_standings(txn, upserts_df),
        ]
        run_in_parallel(store.spark, call, write_tasks)

    return start_job(TEAM_STANDINGS_TABLE, results_df, store, process_batch, interval)


def _find_results_to_upsert(
    txn: Transaction, results_df: DataFrame, dimensions: Star
) -> DataFrame:
    """Return new and superseding results, with the superseded row, if any, in ``displaced``."""
    facts_df = build_facts(results_df, dimensions, pit_stops=None).dropna(
        subset="season"
    )
    incoming_df = materialize(
        facts_df.select(*FACT_KEY, "result_id", *_TEAM_SEASON_KEY, "points", "finish")
    )
    table_exists = COUNTED_RESULTS_TABLE in txn
    existing_df = (
        txn.rows_near(COUNTED_RESULTS_TABLE, incoming_df)
        if table_exists
        else incoming_df.limit(0)
    )
    lookup_df = existing_df.select(
        *FACT_KEY, F.struct(*existing_df.columns).alias("displaced")
    )
    joined_df = incoming_df.join(lookup_df, FACT_KEY, "left")
    return joined_df.filter("displaced IS NULL OR result_id < displaced.result_id")


def _update_standings(txn: Transaction, upserts_df: DataFrame) -> None:
    superseded_df = upserts_df.dropna(subset="displaced").select("displaced.*")
    deltas_df = summarise(
        upserts_df, _TEAM_SEASON_KEY, **RESULT_AGGREGATES
    ).unionByName(
        summarise(
            superseded_df,
            _TEAM_SEASON_KEY,
            **{name: f"-{sql}" for name, sql in RESULT_AGGREGATES.items()},
        )
    )
    if TEAM_STANDINGS_TABLE not in txn:
        txn.replace(
            TEAM_STANDINGS_TABLE, _rank_standings(deltas_df), partition_by=["season"]
        )
        return
    # One result can shift ranks across a season, so re-rank each affected season in full.
    seasons = [row.season for row in upserts_df.select("season").distinct().collect()]
    existing_totals_df = txn.rows_near(TEAM_STANDINGS_TABLE, upserts_df).drop(
        "standing"
    )
    txn.replace_partitions(
        TEAM_STANDINGS_TABLE,
        _rank_standings(existing_totals_df.unionByName(deltas_df)),
        seasons,
    )


def _rank_standings(partial_totals_df: DataFrame) -> DataFrame:
    totals_df = summarise(
        partial_totals_df, _TEAM_SEASON_KEY, **build_sum_aggregates(RESULT_AGGREGATES)
    ).filter("entries > 0")
    decimal_totals_df = totals_df.withColumn(
        "points", F.expr("cast(points AS decimal(18,2))")
    )
    return rank_within(
        decimal_totals_df, ["season"], ["points desc"], ["team_id"], "standing"
    )
