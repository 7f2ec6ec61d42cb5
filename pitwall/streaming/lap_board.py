"""A live timing board: progress, position and best lap of every driver in every race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.shaping import summarise
from pitwall.scratch import materialize
from pitwall.sources.store import Transaction, Snapshot, Store
from pitwall.streaming.runner import start_job
from pitwall.warehouse.schema import FACT_KEY

LAP_BOARD_TABLE = "lap_board"


def start_lap_board(
    laps_df: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``LAP_BOARD_TABLE`` from lap times that may be out of order or duplicated.

    To count distinct laps, each row tracks processed laps in ``blocks``, one bitmask per 64 laps.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = batch_df.selectExpr(
            *FACT_KEY,
            "lap AS last_lap",
            "track_position",
            "if(elapsed_ms > 0, elapsed_ms, NULL) AS best_ms",
            "lap AS best_lap",
            "array(struct(shiftright(lap, 6) AS block, shiftleft(1L, lap & 63) AS seen)) AS blocks",
        )
        txn.merge(
            LAP_BOARD_TABLE,
            materialize(_merge_board_rows(updates_df), store.spark),
            FACT_KEY,
            lambda target_df, source_df: _merge_board_rows(
                target_df.unionByName(source_df)
            ),
        )

    return start_job(LAP_BOARD_TABLE, laps_df, store, process_batch, interval)


def lap_board(snapshot: Snapshot) -> DataFrame:
    """Return the lap board without its internal bitmask column."""
    return snapshot.table(LAP_BOARD_TABLE).drop("blocks")


def _merge_board_rows(df: DataFrame) -> DataFrame:
    """One board row per driver and race from any number of them, which may overlap."""
    blocks_df = summarise(
        df.select("*", F.inline("blocks")),
        [*FACT_KEY, "block"],
        seen="bit_or(seen)",
        latest="min(struct(~last_lap AS reversed, track_position IS NULL, track_position))",
        best="min(if(best_ms IS NULL, NULL, struct(best_ms, best_lap)))",
    )
    return summarise(
        blocks_df,
        FACT_KEY,
        laps="sum(bit_count(seen))",
        latest="min(latest)",
        best="min(best)",
        blocks="collect_list(struct(block, seen))",
    ).selectExpr(
        *FACT_KEY,
        "laps",
        "~latest.reversed AS last_lap",
        "latest.track_position",
        "best.*",
        "blocks",
    )
