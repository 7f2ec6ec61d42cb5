"""Command-line interface: ``python -m pitwall <command> ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.ranking import sort_rows
from pitwall.plans import exploration, reports
from pitwall.plans.corrections import merge_corrections
from pitwall.plans.dashboard import Dashboard
from pitwall.plans.ingest import merge_drivers
from pitwall.plans.load import LoadOptions, load_deliveries, load_warehouse
from pitwall.plans.publish import deploy_star, publish_star, upsert_corrections
from pitwall.quality.validation import validate
from pitwall.session import build_session
from pitwall.sources.extract import open_sources
from pitwall.sources.jdbc import Database
from pitwall.sources.lines import is_archived, read_lines
from pitwall.sources.raw import has_parquet_tables, read_tables
from pitwall.sources.store import Store
from pitwall.streaming.corrections import start_correction_activity, start_fact_upsert
from pitwall.streaming.deliveries import start_delivery_ingest
from pitwall.streaming.lap_board import start_lap_board
from pitwall.streaming.runner import read_table_stream
from pitwall.streaming.standings import start_team_standings
from pitwall.vocabulary import ERAS, EXTENDED_STATUS_RULES, STATUS_RULES
from pitwall.warehouse import catalog
from pitwall.warehouse.build import open_star, read_stored_star
from pitwall.warehouse.relational import describe_schema

log = logging.getLogger(__name__)

QUERY_PACKAGES = ("analytics", "models", "profiling", "quality", "warehouse", "plans")

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or 1 after logging a fatal error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitwall").setLevel(arguments.log_level)
    try:
        spark = SparkSession.getActiveSession() or build_session(arguments.master)
        result = arguments.run(spark, arguments)
        if result is not None:
            _output_result(result, arguments)
    except Exception as error:
        include_traceback = arguments.log_level == "DEBUG"
        log.error("%s failed: %s", arguments.command, error, exc_info=include_traceback)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    modules = [
        import_module(f"pitwall.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _profile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write all profiles of the raw data and show the key findings."""
    sources = open_sources(spark, arguments.input, all_columns=True)
    profiles = exploration.write_profiles(sources, Store(spark, arguments.reports))
    return exploration.get_key_findings(profiles)


def _load(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the warehouse from Parquet tables or CSV deliveries and show the validation results."""
    store = Store(spark, arguments.warehouse)
    options = LoadOptions(
        upsert=arguments.upsert,
        rules=EXTENDED_STATUS_RULES if arguments.extended_rules else STATUS_RULES,
        refuse_orphans=arguments.refuse_orphans,
        strict=arguments.strict,
    )
    if has_parquet_tables(spark, arguments.input):
        result = load_warehouse(read_tables(spark, arguments.input), store, options)
    else:
        result = load_deliveries(arguments.input, store, options)
    return result.validation.to_frame(spark)


def _validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Validate a stored warehouse against the raw data."""
    star = read_stored_star(spark, arguments.warehouse)
    validation = validate(open_sources(spark, arguments.input), star)
    if arguments.strict:
        validation.require_passed()
    return validation.to_frame(spark)


def _audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Validate the tables of a published namespace against the raw data."""
    star = catalog.read_catalog_star(spark, arguments.namespace)
    return validate(open_sources(spark, arguments.input), star).to_frame(spark)


def _correct(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    """Merge the raw result_updates table into the stored facts and, optionally, the marts."""
    sources = open_sources(spark, arguments.input)
    store = Store(spark, arguments.warehouse)
    corrections = sources["result_updates"], sources.optional("pit_stops")
    if arguments.marts:
        return reports.apply_corrections_to_marts(
            store, Store(spark, arguments.marts), *corrections
        )
    merge_corrections(store, *corrections)
    return None


def _drivers(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge driver files from new deliveries into a stored driver table."""
    lines = read_lines(spark, arguments.input)
    store = Store(spark, arguments.store)
    return merge_drivers(lines, store, is_archived(spark, arguments.input))


def _book(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the five standard reports for a published namespace, sorted for display."""
    output = Store(spark, arguments.reports)
    return reports.write_report_bundle(arguments.namespace, arguments.season, output)


def _analyse(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the five standard reports."""
    warehouse = Store(spark, arguments.warehouse)
    output = Store(spark, arguments.reports)
    return reports.run_analysis(warehouse, output, arguments.season)


def _marts(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Refresh the eight data marts used by the dashboard."""
    return reports.refresh_marts(
        Store(spark, arguments.warehouse), Store(spark, arguments.marts)
    )


def _dashboard(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show one view of the dashboard from the stored marts."""
    marts = Store(spark, arguments.marts).snapshot()
    selections = {"chosen" if arguments.era else "all": arguments.era}
    return getattr(Dashboard(marts, arguments.season, selections), arguments.view)()


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the warehouse to the database at PITWALL_JDBC_URL."""
    publish_star(
        read_stored_star(spark, arguments.warehouse), Database.from_environment(spark)
    )


def _upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert the raw result_updates table into the published facts at PITWALL_JDBC_URL."""
    sources = open_sources(spark, arguments.input)
    database = Database.from_environment(spark)
    updates = sources["result_updates"]
    pit_stops = sources.optional("pit_stops")
    upsert_corrections(database, updates, sources["races"], pit_stops)


def _deploy(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create and load tables with declared types, keys and indexes at PITWALL_JDBC_URL."""
    star = read_stored_star(spark, arguments.warehouse)
    database = Database.from_environment(spark)
    deploy_star(star, database, arguments.schema, Store(spark, arguments.rejects))
    return describe_schema(database, arguments.schema)


def _catalog(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy the warehouse to catalog tables, creating them if needed, and list their columns."""
    catalog.create_warehouse(spark, arguments.namespace, arguments.location)
    catalog.load_catalog(
        spark, arguments.namespace, read_stored_star(spark, arguments.warehouse)
    )
    return catalog.list_catalog_columns(spark, arguments.namespace)


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run SQL with :name parameters over a stored warehouse."""
    star = read_stored_star(spark, arguments.warehouse)
    return catalog.run_sql(star, arguments.statement, dict(arguments.set))


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named report, profile, check or model on a folder."""
    return discover_queries()[arguments.name](
        spark, arguments.folder, **dict(arguments.set)
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job that updates a store from files in a landing folder."""
    _start_stream(spark, arguments).awaitTermination()


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files left in a stored table by repeated batch writes."""
    transaction = Store(spark, arguments.store).begin()
    transaction.compact(arguments.table)
    transaction.commit()


def _start_stream(spark: SparkSession, arguments: Arguments) -> StreamingQuery:
    store = Store(spark, arguments.store)
    landing = arguments.landing
    interval = arguments.interval
    if arguments.job == "deliveries":
        return start_delivery_ingest(landing, store, interval=interval)
    if arguments.job == "laps":
        return start_lap_board(
            read_table_stream(spark, landing, "lap_times"), store, interval
        )
    if arguments.job == "activity":
        updates = read_table_stream(spark, landing, "result_updates")
        return start_correction_activity(updates, store, interval=interval)
    if not arguments.input:
        raise ValueError(f"The job {arguments.job} needs --input")
    if arguments.job == "standings":
        results = read_table_stream(spark, landing, "results")
        return start_team_standings(
            results, open_star(spark, arguments.input), store, interval
        )
    updates = read_table_stream(spark, landing, "result_updates")
    pit_stops = open_sources(spark, arguments.input).optional("pit_stops")
    return start_fact_upsert(updates, store, pit_stops, interval)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.order_by:
        result = sort_rows(
            result, [term.strip() for term in arguments.order_by.split(",")]
        )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.show, truncate=False)


def _setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    common.add_argument("--log-level", type=str.upper, choices=levels, default="INFO")
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--order-by", help="sort the result, as in 'season, points desc'"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--show", type=int, default=30, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="pitwall", description="Motor-racing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("profile", _profile, "input", "reports")
    load_parser = add_command("load", _load, "input", "warehouse")
    load_parser.add_argument(
        "--upsert", action="store_true", help="keep stored facts; last record wins"
    )
    load_parser.add_argument(
        "--extended-rules", action="store_true", help="use more status keywords"
    )
    load_parser.add_argument(
        "--refuse-orphans", action="store_true", help="stop at a broken reference"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="stop at a broken constraint"
    )
    validate_parser = add_command("validate", _validate, "input", "warehouse")
    validate_parser.add_argument(
        "--strict", action="store_true", help="exit with 1 if a check fails"
    )
    add_command("audit", _audit, "input", "namespace")
    correct_parser = add_command("correct", _correct, "input", "warehouse")
    correct_parser.add_argument(
        "--marts", help="also update these marts, and show the teams that moved"
    )
    add_command("drivers", _drivers, "input", "store")
    analyse_parser = add_command("analyse", _analyse, "warehouse", "reports")
    book_parser = add_command("book", _book, "namespace", "reports")
    for command_parser in (analyse_parser, book_parser):
        command_parser.add_argument("--season", type=int, required=True)
    add_command("marts", _marts, "warehouse", "marts")
    dashboard_parser = add_command("dashboard", _dashboard, "marts")
    dashboard_parser.add_argument(
        "view", choices=[name for name in vars(Dashboard) if name[0] != "_"]
    )
    dashboard_parser.add_argument("--season", type=int)
    dashboard_parser.add_argument("--era", choices=ERAS, action="append", default=[])
    add_command("publish", _publish, "warehouse")
    add_command("compact", _compact, "store", "table")
    add_command("upsert", _upsert, "input")
    add_command("deploy", _deploy, "warehouse", "schema", "rejects")
    add_command("catalog", _catalog, "warehouse", "namespace", "location")

    sql_parser = add_command("sql", _sql, "warehouse", "statement")
    query_parser = add_command("query", _query)
    query_names = sorted(discover_queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument("folder")
    for command_parser in (sql_parser, query_parser):
        command_parser.add_argument(
            "--set", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "job", choices=["facts", "standings", "deliveries", "activity", "laps"]
    )
    stream_parser.add_argument("landing")
    stream_parser.add_argument("store")
    stream_parser.add_argument(
        "--input", help="raw data that the jobs facts and standings look up"
    )
    stream_parser.add_argument(
        "--interval", help="as in '1 minute'; without it, stop when drained"
    )
    return parser
