"""Run warehouse jobs from a shell or a scheduler. Exits with a non-zero status if a step fails."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stackroom.analytics.statements import Statement, run_statements
from stackroom.analytics.tables import AnalyticsStore
from stackroom.entities import AUTHORS, BOOKS, ENTITIES
from stackroom.functions.dates import ReportWindow
from stackroom.plans.daily import refresh_analytics, run_daily
from stackroom.plans.load import LoadOptions, load_warehouse
from stackroom.plans.retention import retired_paths
from stackroom.quality.gate import require_rows
from stackroom.queries import all_queries
from stackroom.recommend.high_rated import high_rated_pairs, high_rated_pairs_in
from stackroom.session import build_session
from stackroom.sources.archive import Archive
from stackroom.sources.csv_files import export_gzip
from stackroom.sources.jdbc import Database
from stackroom.sources.landing import FileZone
from stackroom.storage.table import MIN_BUCKETS
from stackroom.streaming.landing import LandingIngest
from stackroom.transform.feed import FeedFiles
from stackroom.transform.processed import ProcessedZone
from stackroom.warehouse.batches import catch_up
from stackroom.warehouse.staging import Staging
from stackroom.warehouse.tables import Warehouse
from stackroom.zones import Zones

_ENTITIES = {entity.name: entity for entity in ENTITIES}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stackroom").setLevel(logging.INFO)
    arguments.run(arguments)


def _cmd_daily(arguments: argparse.Namespace) -> None:
    """Load the landed files, validate the warehouse, then refresh and validate the analytics tables."""
    window = ReportWindow(*arguments.window)
    run_daily(
        _get_spark(arguments),
        _build_zones(arguments),
        window,
        _build_load_options(arguments),
    )


def _load(arguments: argparse.Namespace) -> None:
    """Load the landed files into the warehouse."""
    load_warehouse(
        _get_spark(arguments), _build_zones(arguments), _build_load_options(arguments)
    )


def _cmd_refresh(arguments: argparse.Namespace) -> None:
    """Refresh one window of the analytics tables from the warehouse."""
    window = ReportWindow(*arguments.window)
    spark = _get_spark(arguments)
    zones = _build_zones(arguments)
    refresh_analytics(
        Warehouse(spark, zones.warehouse),
        AnalyticsStore(spark, zones.analytics),
        window,
    )


def _cmd_check(arguments: argparse.Namespace) -> None:
    """Check warehouse row counts, and fail if any table is empty."""
    spark = _get_spark(arguments)
    warehouse = Warehouse(spark, _build_zones(arguments).warehouse)
    warehouse.publish()
    require_rows(spark, warehouse.table_names)


def _cmd_catch_up(arguments: argparse.Namespace) -> None:
    """Backfill the archived daily batches that are missing from the warehouse."""
    spark = _get_spark(arguments)
    zones = _build_zones(arguments)
    warehouse = Warehouse(spark, zones.warehouse, arguments.buckets)
    applied_batches = catch_up(
        Staging(spark, zones.staging),
        warehouse,
        Archive(spark, arguments.archive).all_raw(),
    )
    for entity, batches in applied_batches.items():
        print(f"{entity.name}: {len(batches)} batches applied")


def _cmd_rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild the warehouse from the full archive."""
    spark = _get_spark(arguments)
    warehouse = Warehouse(spark, _build_zones(arguments).warehouse, arguments.buckets)
    warehouse.rebuild(Archive(spark, arguments.archive).all_raw())


def _cmd_compact(arguments: argparse.Namespace) -> None:
    """Compact the warehouse tables into evenly sized files."""
    Warehouse(_get_spark(arguments), _build_zones(arguments).warehouse).compact(
        arguments.file_bytes
    )


def _cmd_ingest(arguments: argparse.Namespace) -> None:
    """Append newly landed files to typed tables, once or continuously."""
    spark = _get_spark(arguments)
    landing = FileZone(spark, _build_zones(arguments).landing)
    job = LandingIngest(
        spark,
        f"{arguments.root}/ingested",
        landing,
        arguments.day,
        arguments.allow_non_finite,
    )
    if arguments.every:
        job.start(landing.arrivals(), every=arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.run_available(landing.arrivals())


def _cmd_split_feed(arguments: argparse.Namespace) -> None:
    """Split a batch of denormalized source records, and append it to the four entity outputs of a landing zone."""
    spark = _get_spark(arguments)
    FeedFiles(spark, arguments.output, arguments.day).append(
        spark.read.parquet(arguments.feed), arguments.number
    )


def _cmd_high_rated(arguments: argparse.Namespace) -> None:
    """List high-rated books by high-rated authors, from the warehouse or an external database."""
    spark = _get_spark(arguments)
    if arguments.database:
        pairs_df = high_rated_pairs_in(spark, arguments.database)
    else:
        warehouse = Warehouse(
            spark, Zones.under(arguments.root, prefix=arguments.prefix).warehouse
        )
        pairs_df = high_rated_pairs(warehouse.read(BOOKS), warehouse.read(AUTHORS))
    _show_or_save(pairs_df, arguments.output)


def _cmd_sql(arguments: argparse.Namespace) -> None:
    """Run single-statement SQL files against the stored tables, and show or save the final result."""
    spark = _get_spark(arguments)
    zones = _build_zones(arguments)
    Warehouse(spark, zones.warehouse).publish()
    AnalyticsStore(spark, zones.analytics).publish()
    statements = [
        Statement(file.stem, file.read_text("utf-8")) for file in arguments.files
    ]
    results = run_statements(spark, statements, dict(arguments.set))
    _show_or_save(results[statements[-1].name], arguments.output)


def _cmd_export(arguments: argparse.Namespace) -> None:
    """Export a warehouse table as gzip CSV files, and print the output directory."""
    df = Warehouse(_get_spark(arguments), _build_zones(arguments).warehouse).read(
        _ENTITIES[arguments.table]
    )
    print(*export_gzip(df, arguments.output, arguments.files).paths())


def _cmd_publish(arguments: argparse.Namespace) -> None:
    """Upsert the records from the latest load into the four tables of an external database."""
    processed = ProcessedZone(_get_spark(arguments), _build_zones(arguments).processed)
    for entity in ENTITIES:
        arguments.database.upsert(processed.read(entity), entity.name, entity.key)


def _cmd_retired(arguments: argparse.Namespace) -> None:
    """Print the directories referenced only by old versions, for the storage retention job to delete."""
    for path in retired_paths(
        _get_spark(arguments), _build_zones(arguments), arguments.keep
    ):
        print(path)


def _cmd_query(arguments: argparse.Namespace) -> None:
    """Run a named query against an archive, and show or save its result."""
    _show_or_save(
        all_queries()[arguments.name](_get_spark(arguments), arguments.archive),
        arguments.output,
    )


def _list(_arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _get_spark(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master)


def _build_zones(arguments: argparse.Namespace) -> Zones:
    return Zones.under(arguments.root, arguments.landing, arguments.prefix)


def _build_load_options(arguments: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        arguments.since,
        arguments.allow_non_finite,
        arguments.max_rejected_share,
        arguments.buckets,
    )


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _load_database_config(file: str) -> Database:
    """Load connection settings from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(file).read_text("utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    catalog_args, bucket_args, load_args, window_args, archive_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    catalog_args.add_argument(
        "--prefix", default="stackroom", help="start of the catalog's namespace names"
    )
    zone_args = argparse.ArgumentParser(add_help=False, parents=[catalog_args])
    root_kwargs = {"help": "folder of all zones and tables"}
    zone_args.add_argument("--root", required=True, **root_kwargs)
    zone_args.add_argument(
        "--landing", help="landing zone, if it is not <root>/landing"
    )
    bucket_args.add_argument(
        "--buckets",
        type=int,
        default=MIN_BUCKETS,
        help="author buckets of new or rebuilt tables",
    )
    load_args.add_argument(
        "--since",
        type=date.fromisoformat,
        help="skip files that landed before this day",
    )
    non_finite_kwargs = {
        "action": "store_true",
        "help": "accept NaN and Infinity as ratings",
    }
    load_args.add_argument("--allow-non-finite", **non_finite_kwargs)
    load_args.add_argument(
        "--max-rejected-share",
        type=float,
        default=1.0,
        help="fail above this share of bad records",
    )
    window_args.add_argument(
        "--window",
        nargs=2,
        required=True,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="both excluded",
    )
    archive_args.add_argument(
        "--archive", required=True, help="folder of the raw Parquet tables"
    )
    output_args.add_argument("--output", help="new folder for the result as Parquet")
    database_kwargs = {
        "type": _load_database_config,
        "metavar": "FILE",
        "help": "JSON with the JDBC url, options and connections",
    }

    parser = argparse.ArgumentParser(prog="stackroom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("daily", _cmd_daily, zone_args, bucket_args, load_args, window_args)
    add_command("load", _load, zone_args, bucket_args, load_args)
    add_command("refresh", _cmd_refresh, zone_args, window_args)
    add_command("check", _cmd_check, zone_args)
    add_command("catch-up", _cmd_catch_up, zone_args, bucket_args, archive_args)
    add_command("rebuild", _cmd_rebuild, zone_args, bucket_args, archive_args)
    add_command("compact", _cmd_compact, zone_args).add_argument(
        "--file-bytes", type=int
    )
    add_command("publish", _cmd_publish, zone_args).add_argument(
        "--database", required=True, **database_kwargs
    )
    add_command("retired", _cmd_retired, zone_args).add_argument(
        "--keep", type=int, default=2, help="versions to keep per table"
    )

    ingest_parser = add_command("ingest", _cmd_ingest, zone_args)
    ingest_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    ingest_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        help="take the plain files as this day's delivery",
    )
    ingest_parser.add_argument("--allow-non-finite", **non_finite_kwargs)

    feed_parser = add_command("split-feed", _cmd_split_feed)
    feed_parser.add_argument(
        "--day", type=date.fromisoformat, help="the batch to add to, if not today's"
    )
    feed_parser.add_argument("--feed", required=True, help="the delivery, as Parquet")
    feed_parser.add_argument(
        "--number",
        required=True,
        type=int,
        help="the delivery's number, which is taken only once",
    )
    feed_parser.add_argument("--output", required=True, help="the landing zone")

    source_group = add_command(
        "high-rated", _cmd_high_rated, catalog_args, output_args
    ).add_mutually_exclusive_group(required=True)
    source_group.add_argument("--root", **root_kwargs)
    source_group.add_argument("--database", **database_kwargs)

    sql_parser = add_command("sql", _cmd_sql, zone_args, output_args)
    sql_parser.add_argument(
        "files",
        nargs="+",
        type=Path,
        help="a later file reads the result of <name>.sql as {<name>}",
    )
    sql_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="value of :NAME",
    )

    export_parser = add_command("export", _cmd_export, zone_args)
    export_parser.add_argument("table", choices=_ENTITIES)
    export_parser.add_argument(
        "--files", required=True, type=int, help="number of files"
    )
    export_parser.add_argument("--output", required=True, help="folder of the export")

    query_parser = add_command("query", _cmd_query, archive_args, output_args)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    add_command("list", _list)
    return parser
