"""Ingest CSV deliveries into typed tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import join_group_summary
from pitwall.operators.shaping import literal_table
from pitwall.operators.versions import deduplicate
from pitwall.scratch import materialize
from pitwall.session import run_in_parallel
from pitwall.sources.deliveries import Deliveries, ParsedLines
from pitwall.sources.layouts import LAYOUTS
from pitwall.sources.store import Snapshot, Store
from pitwall.warehouse.dimensions import dim_driver

QUARANTINE_TABLE = "quarantine"
EXTRACT_REPORT_TABLE = "extract_report"
CURRENT_DRIVERS_TABLE = "current_drivers"
MERGED_DELIVERIES_TABLE = "merged_driver_deliveries"

# Aggregates that combine the history columns when a driver's records are merged.
_HISTORY_AGGREGATES = {
    "versions": "sum(versions)",
    "first_line": "min(first_line)",
    "first_folder": "min_by(first_folder, first_line)",
}


def ingest(
    lines: DataFrame, store: Store, sources: Iterable[str] = tuple(LAYOUTS)
) -> Snapshot:
    """Write one typed table per source, the quarantined lines, and an extract report.

    A missing file only triggers a warning. A source with no files is written as an empty table.
    """
    deliveries = Deliveries(lines, sources)
    parsed = deliveries.parse()
    tables = {
        **{source: parsed.records(source) for source in deliveries.sources},
        QUARANTINE_TABLE: parsed.quarantine(),
        EXTRACT_REPORT_TABLE: _build_extract_report(deliveries, parsed),
    }
    txn = store.begin()
    run_in_parallel(store.spark, lambda name: txn.replace(name, tables[name]), tables)
    return txn.commit()


def merge_drivers(lines: DataFrame, store: Store, archived: bool = False) -> DataFrame:
    """Merge driver files from new deliveries, storing the latest record for each driver.

    The latest record overwrites all attributes, even with nulls. Records are ordered by delivery
    name and then line ID, regardless of arrival time or location. If ``archived`` is set, they are
    ordered by their stable line IDs only. Previously merged deliveries are skipped.
    """
    txn = store.begin()
    if MERGED_DELIVERIES_TABLE in txn:
        lines = join_group_summary(
            lines, txn.table(MERGED_DELIVERIES_TABLE), ["folder"], "left_anti"
        )
    deliveries = Deliveries(lines, ["drivers"])
    sort_key = F.struct(
        (F.lit("") if archived else F.col("folder")).alias("delivery"), "line_id"
    )
    records = dim_driver(
        deliveries.parse().records("drivers"),
        F.lit(1).alias("versions"),
        *(sort_key.alias(name) for name in ("first_line", "last_line")),
        *(F.col("folder").alias(name) for name in ("first_folder", "last_folder")),
    )
    incoming = materialize(
        _get_latest_driver_records(records.dropna(subset="driver_id"))
    )
    txn.merge(
        CURRENT_DRIVERS_TABLE,
        incoming,
        ["driver_id"],
        lambda existing, new: _get_latest_driver_records(existing.unionByName(new)),
    )
    txn.append(MERGED_DELIVERIES_TABLE, deliveries.files.select("folder"))
    return txn.commit().table(CURRENT_DRIVERS_TABLE).drop("first_line", "last_line")


def _build_extract_report(deliveries: Deliveries, parsed: ParsedLines) -> DataFrame:
    """Return file, record and null counts per source, labelled by file name without ``.csv``."""
    file_counts = literal_table(
        deliveries.files.sparkSession,
        [
            (LAYOUTS[source].file_name, *counts)
            for source, counts in deliveries.presence().items()
        ],
        "file_name string, files bigint, folders_missing bigint",
    )
    report = file_counts.join(parsed.counts(), "file_name", "left").fillna(0)
    return report.selectExpr(
        "replace(file_name, '.csv') AS source", "* EXCEPT (file_name)"
    )


def _get_latest_driver_records(records: DataFrame) -> DataFrame:
    return deduplicate(
        records, ["driver_id"], "last_line", keep="last", **_HISTORY_AGGREGATES
    )
