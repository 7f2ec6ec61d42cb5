"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitwall.files import Folder
from pitwall.operators.shaping import with_columns, literal_table, summarise
from pitwall.plans.ingest import QUARANTINE_TABLE
from pitwall.sources.deliveries import FILE_KEY, Deliveries
from pitwall.sources.layouts import LAYOUTS
from pitwall.sources.lines import number_lines, with_file_metadata
from pitwall.sources.store import Transaction, Snapshot, Store
from pitwall.streaming.runner import create_file_stream_reader, start_job

INGESTED_FILES_TABLE = "ingested_files"


def start_delivery_ingest(
    folder: str,
    store: Store,
    source: str = "results",
    max_files_per_trigger: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Monitor a delivery directory and append a source's new files to its table.

    Files must appear atomically, e.g. by rename. Each is parsed with its own header, and rejected
    lines go to ``QUARANTINE_TABLE``. Line IDs increase across batches, and ``INGESTED_FILES_TABLE``
    prevents a file from being ingested twice.
    """
    root = Folder(store.spark, folder)
    reader = create_file_stream_reader(store.spark, max_files_per_trigger)
    text_df = reader.text(root.location, pathGlobFilter=LAYOUTS[source].file_name)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines_df = number_lines(batch_df, root)
        if INGESTED_FILES_TABLE in txn:
            ingested_files_df = txn.table(INGESTED_FILES_TABLE)
            line_id_offset = (
                summarise(ingested_files_df, last="coalesce(max(last_line), 0)")
                .first()
                .last
            )
            lines_df = with_columns(
                lines_df.join(ingested_files_df, FILE_KEY, "left_anti"),
                line_id=f"line_id + {line_id_offset}",
            )
        parsed = Deliveries(lines_df, [source]).parse()
        txn.append(
            INGESTED_FILES_TABLE,
            summarise(lines_df, FILE_KEY, last_line="max(line_id)"),
        )
        txn.append(source, parsed.records(source))
        txn.append(QUARANTINE_TABLE, parsed.quarantine())

    return start_job(
        f"ingest_{source}", with_file_metadata(text_df), store, process_batch, interval
    )


def compute_delivery_totals(snapshot: Snapshot) -> DataFrame:
    """Return accepted and quarantined result counts, distinct races and points per delivery."""
    if "results" not in snapshot:
        schema = "folder string, records bigint, quarantined bigint, races bigint, points double"
        return literal_table(snapshot.spark, [], schema)
    quarantined_df = snapshot.table(QUARANTINE_TABLE).filter(
        f"file_name = '{LAYOUTS['results'].file_name}'"
    )
    return summarise(
        snapshot.table("results").unionByName(quarantined_df, allowMissingColumns=True),
        ["folder"],
        records="count_if(reason IS NULL)",
        quarantined="count(reason)",
        races="count(DISTINCT race_id)",
        points="double(coalesce(sum(points), 0))",
    )
