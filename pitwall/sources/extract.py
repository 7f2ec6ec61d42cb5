"""Extract raw tables from a folder of Parquet tables or CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.versions import deduplicate
from pitwall.sources.deliveries import Deliveries, ParsedLines
from pitwall.sources.layouts import LAYOUTS
from pitwall.sources.lines import read_lines
from pitwall.sources.raw import Sources, has_parquet_tables, read_tables

# Master data has one record per ID, which later deliveries may duplicate or update.
MASTER_SOURCES = ("drivers", "constructors", "circuits", "races", "statuses")


def open_sources(
    spark: SparkSession, folder: str, all_columns: bool = False
) -> Sources:
    """Open a folder's raw Parquet tables, falling back to its CSV deliveries if there are none.

    CSV sources are parsed lazily, on first use.
    """
    if has_parquet_tables(spark, folder):
        return read_tables(spark, folder, all_columns)
    return build_sources_from_deliveries(Deliveries(read_lines(spark, folder)))


def build_sources_from_deliveries(
    deliveries: Deliveries, parsed_lines: ParsedLines | None = None
) -> Sources:
    """Build raw tables from all deliveries. A source with no files is treated as missing."""
    available_sources = {
        source for source, counts in deliveries.presence().items() if counts.files
    }

    def load_table(source: str) -> DataFrame | None:
        if source not in available_sources:
            return None
        return _to_raw_table(
            source, (parsed_lines or deliveries.parse([source])).records(source)
        )

    return Sources(deliveries.files.sparkSession, load_table)


def _to_raw_table(source: str, records: DataFrame) -> DataFrame:
    columns = LAYOUTS[source].columns
    if source in MASTER_SOURCES:
        records_with_id = records.filter(F.isnotnull(columns[0])).select(
            "line_id", *columns
        )
        records = deduplicate(records_with_id, columns[:1], "line_id", keep="last")
    elif source == "results":
        # Source result IDs may be null or duplicated, so use the arrival order as the ID.
        records = records.withColumn("result_id", F.col("line_id"))
    return records.select(*columns)
