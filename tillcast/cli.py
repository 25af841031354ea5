"""Command-line interface with one subcommand per job, intended to be called by a scheduler."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillcast.plans import (
    compaction,
    crawl,
    export,
    gold,
    late_arrivals,
    masters,
    notices,
)
from tillcast.plans.daily_run import run_daily
from tillcast.plans.landing import land_days, land_files, usual_files
from tillcast.plans.restatement import restate_gold
from tillcast.plans.sales_files import ingest_changed, ingest_sales
from tillcast.plans.silver import run_silver
from tillcast.plans.weather_collection import (
    collect_into,
    pack_documents,
    retry_weather,
)
from tillcast.query_list import discover_queries
from tillcast.session import build_session
from tillcast.sources.database import Database
from tillcast.sources.lake import Lake
from tillcast.sources.partitioned import day_range
from tillcast.sources.serving import DEFAULT_TABLE, ServingTable
from tillcast.sources.tables import Tables
from tillcast.sources.weather_service import live_service
from tillcast.streaming import first_notices, layers, running_tables
from tillcast.streaming.export_worker import ExportWorker

EXIT_INCOMPLETE = 3

# Read credentials from the environment, since command-line arguments are visible to other users on the host.
_JDBC_ENV_VARS = {"user": "TILLCAST_DB_USER", "password": "TILLCAST_DB_PASSWORD"}

_STREAMING_JOBS = {
    "sales-files": (layers.ingest_files, ["lake_files"]),
    "silver": (layers.upsert_silver, ["weather_replies"]),
    "gold": (layers.join_into_gold, ["raw_sales", "raw_weather"]),
    "store-day-totals": (running_tables.keep_store_day_totals, ["raw_sales"]),
    "latest-weather": (running_tables.keep_latest_weather, ["raw_weather"]),
    "failure-rates": (running_tables.keep_failure_rates, ["weather_replies"]),
    "first-notices": (first_notices.keep_first_notices, ["ready_messages"]),
}

_OPTIONS = {
    "job": {
        "choices": list(_STREAMING_JOBS),
        "metavar": "JOB",
        "help": "one of: %(choices)s",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--lake": {"required": True, "help": "the lake's root"},
    "--packed-weather": {
        "action": "store_true",
        "help": "the lake keeps its weather documents packed by day",
    },
    "--source": {
        "required": True,
        "help": "the folder that the source files are delivered to",
    },
    "--tables": {"required": True, "help": "a folder of tables"},
    "--day": {
        "type": date.fromisoformat,
        "help": "the day, or the first day of a range, as yyyy-mm-dd",
    },
    "--through": {"type": date.fromisoformat, "help": "the last day of the range"},
    "--zone": {
        "default": "UTC",
        "help": "the zone in which observations are dated (default: %(default)s)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of setting it aside",
    },
    "--lenient": {
        "action": "store_true",
        "help": "set bad input aside instead of failing",
    },
    "--append": {
        "action": "store_true",
        "help": "add to the days instead of replacing them",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the days in the table instead of adding to them",
    },
    "--redo": {"action": "store_true", "help": "run finished days again"},
    "--prefix": {
        "default": "raw_",
        "help": "the start of the catalog tables' names (default: %(default)s)",
    },
    "--run-id": {
        "help": "give a retry the id of its first try, so that its notices count as resends"
    },
    "--jdbc-url": {"required": True, "help": "the serving database"},
    "--jdbc-class": {
        "help": "the JDBC implementation's class, if it comes with --jars"
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "the most that load at once (default: %(default)s)",
    },
    "--table": {
        "default": DEFAULT_TABLE,
        "help": "the serving table (default: %(default)s)",
    },
    "--every": {
        "help": "keep running and look for work at this interval, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time",
    },
    "--rows-per-file": {
        "type": int,
        "default": compaction.ROWS_PER_FILE,
        "help": "at most (default: %(default)s)",
    },
    "--store": {
        "action": "append",
        "help": "ask for this store, whatever its status; may be repeated",
    },
    "--verify": {
        "action": "store_true",
        "help": "read every file, even if its size and time are unchanged",
    },
    "--output": {
        "help": "a new folder to write the result to as Parquet, instead of showing its first rows"
    },
}
_LAKE_OPTIONS = ("--lake", "--packed-weather")
_DATE_RANGE_OPTIONS = ("--day", "--through")
_JDBC_OPTIONS = ("--jdbc-url", "--jdbc-class", "--connections", "--table")


class Arguments(argparse.Namespace):
    """Parsed CLI options, with helpers that build the lake, date range and serving table from them."""

    spark: SparkSession

    def open_lake(self) -> Lake:
        return Lake(self.spark, self.lake, self.packed_weather)

    def days(self) -> list[date] | None:
        if self.day is None and self.through is not None:
            raise SystemExit("--through needs --day.")
        return (
            None if self.day is None else day_range(self.day, self.through or self.day)
        )

    def target(self) -> ServingTable:
        properties = {
            key: os.environ[env_var]
            for key, env_var in _JDBC_ENV_VARS.items()
            if env_var in os.environ
        }
        if self.jdbc_class:
            properties["driver"] = self.jdbc_class
        return ServingTable(
            Database(self.spark, self.jdbc_url, properties, self.connections),
            self.table,
        )


Command = Callable[[Arguments], int | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


@_register_command(
    "daily", *_LAKE_OPTIONS, "--source", "--day", "--zone", *_JDBC_OPTIONS
)
def _cmd_daily(args: Arguments) -> int:
    """Run every stage incrementally, fetching weather for the given day (default: today)."""
    day = args.day or date.today()
    options = {
        "weather_days": [day],
        "expected_files": usual_files(args.spark, day),
        "zone": args.zone,
    }
    report = run_daily(
        args.open_lake(), args.source, live_service(), args.target(), **options
    )
    return (
        EXIT_INCOMPLETE
        if report.counts["missing_files"] or report.counts["failed_requests"]
        else 0
    )


@_register_command("land", *_LAKE_OPTIONS, "--source", *_DATE_RANGE_OPTIONS, "--verify")
def _cmd_land(args: Arguments) -> int:
    """Copy new and changed source files into the raw zone: all at once, or day by day."""
    lake = args.open_lake()
    if days := args.days():
        results = land_days(lake, args.source, days, verify=args.verify).values()
    else:
        results = [land_files(lake, args.source, verify=args.verify)]
    return 0 if all(result.is_complete for result in results) else EXIT_INCOMPLETE


@_register_command("stores", *_LAKE_OPTIONS)
def _cmd_stores(args: Arguments) -> None:
    """Refresh the store dimension from the landed master files."""
    lake = args.open_lake()
    masters.refresh_stores(
        lake, masters.landed_masters(lake), lake.stores.read()
    ).rows.groupBy("change").count().show()


@_register_command("collect", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--strict")
def _cmd_collect(args: Arguments) -> int:
    """Fetch weather for every store from the live service, which only provides data for today."""
    lake = args.open_lake()
    result = collect_into(
        lake, lake.stores.read(), live_service(), args.days(), args.strict
    )
    return EXIT_INCOMPLETE if result.n_failed else 0


@_register_command("retry", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--store")
def _cmd_retry(args: Arguments) -> int:
    """Retry failed weather requests, or refetch selected stores, for the given days (default: today)."""
    lake = args.open_lake()
    stores = (
        lake.stores.read().filter(F.col("store_id").isin(args.store))
        if args.store
        else None
    )
    result = retry_weather(lake, live_service(), args.days() or [date.today()], stores)
    return (
        EXIT_INCOMPLETE
        if result.n_failed or result.n_stored < len(set(args.store or ()))
        else 0
    )


@_register_command("pack", "--lake", *_DATE_RANGE_OPTIONS)
def _cmd_pack(args: Arguments) -> None:
    """Copy individual weather documents into the packed layout."""
    pack_documents(Lake(args.spark, args.lake), args.days())


@_register_command("crawl", *_LAKE_OPTIONS, "--prefix")
def _cmd_crawl(args: Arguments) -> None:
    """Register the raw sales and weather in the catalog, and show what has changed."""
    for crawler in (crawl.crawl_sales, crawl.crawl_weather):
        crawler(args.open_lake(), args.prefix).changes.filter(
            "change <> 'UNCHANGED'"
        ).show(100, truncate=False)


@_register_command("ingest", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--strict")
def _cmd_ingest(args: Arguments) -> None:
    """Ingest the landed sales files into the sales table."""
    ingest_sales(args.open_lake(), args.days(), args.strict)


@_register_command("silver", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS)
def _cmd_silver(args: Arguments) -> None:
    """Flatten the weather documents into silver."""
    run_silver(args.open_lake(), args.days())


@_register_command(
    "gold", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--zone", "--append", "--lenient"
)
def _cmd_gold(args: Arguments) -> None:
    """Ingest new and changed sales, then build gold partitions from all sales and silver weather partitions."""
    lake = args.open_lake()
    ingest_changed(lake, strict=not args.lenient)
    gold.run_gold(lake, args.days(), args.zone, args.append)


@_register_command(
    "gold-daily", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--redo", "--lenient"
)
def _cmd_gold_daily(args: Arguments) -> None:
    """Join each day's sales files to that day's silver weather and append to gold (default: today)."""
    gold.run_gold_daily(
        args.open_lake(), args.days(), args.redo, strict=not args.lenient
    )


@_register_command("gold-merge", *_LAKE_OPTIONS, "--through")
def _cmd_gold_merge(args: Arguments) -> None:
    """Merge partitions added since the last merge into gold, up to today by default."""
    late_arrivals.run_merge(args.open_lake(), args.through or date.today())


@_register_command("restate", *_LAKE_OPTIONS, "--zone")
def _cmd_restate(args: Arguments) -> None:
    """Rewrite gold partitions affected by corrected files or refetched weather, and show rows removed and added."""
    differences = restate_gold(args.open_lake(), args.zone)
    differences.groupBy("date_key").sum("rows_removed", "rows_added").sort(
        "date_key"
    ).show(100)


@_register_command("compact", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--rows-per-file")
def _cmd_compact(args: Arguments) -> None:
    """Compact small files in gold partitions."""
    compaction.compact_gold(
        args.open_lake().gold, args.rows_per_file, args.days()
    ).sort("date_key").show(100)


@_register_command("announce", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, "--run-id")
def _cmd_announce(args: Arguments) -> None:
    """Publish a READY message for each completed gold partition."""
    notices.publish_ready(args.open_lake(), args.days(), args.run_id)


@_register_command("create-table", *_JDBC_OPTIONS)
def _cmd_create_table(args: Arguments) -> None:
    """Create the serving table if it does not exist."""
    args.target().create()


@_register_command(
    "export", *_LAKE_OPTIONS, *_DATE_RANGE_OPTIONS, *_JDBC_OPTIONS, "--replace"
)
def _cmd_export(args: Arguments) -> None:
    """Export gold partitions to the serving table."""
    gold_layer = args.open_lake().gold
    if args.replace:
        export.replace_days(gold_layer, args.target(), args.days() or gold_layer.days())
    else:
        export.export_gold(gold_layer, args.target(), args.days())


@_register_command("drain", *_LAKE_OPTIONS, *_JDBC_OPTIONS, "--every")
def _cmd_drain(args: Arguments) -> None:
    """Export the gold partitions referenced by unprocessed READY messages."""
    lake = args.open_lake()
    ExportWorker(lake, args.target()).drain(lake.ready_log.stream(), args.every)


@_register_command("repair", *_JDBC_OPTIONS)
def _cmd_repair(args: Arguments) -> None:
    """Delete all but the latest load of each day from the serving table."""
    export.delete_earlier_loads(args.target())


@_register_command(
    "stream", "job", *_LAKE_OPTIONS, "--tables", "--files-per-batch", "--every"
)
def _cmd_stream(args: Arguments) -> None:
    """Stream the files added to a directory of tables since this job last ran into the lake."""
    job, table_names = _STREAMING_JOBS[args.job]
    tables = Tables(args.spark, args.tables)
    job(
        args.open_lake(),
        *(tables.stream(name, args.files_per_batch) for name in table_names),
        every=args.every,
    )


@_register_command("stream-landed", *_LAKE_OPTIONS, "--files-per-batch")
def _cmd_stream_landed(args: Arguments) -> None:
    """Ingest the sales files landed since this job last ran, processing each exactly once."""
    lake = args.open_lake()
    layers.ingest_files(
        lake,
        layers.landed_sales_stream(
            lake, args.files_per_batch or layers.FILES_PER_BATCH
        ),
    )


@_register_command("query", "name", "--tables", "--output")
def _cmd_query(args: Arguments) -> None:
    """Run an audit, report, model or job against a directory of tables."""
    result = discover_queries()[args.name](args.spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return 0, or ``EXIT_INCOMPLETE`` if it finished with files or weather data missing."""
    parser = argparse.ArgumentParser(
        prog="tillcast",
        description="Retail sales joined to the weather they happened in.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv, Arguments())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    args.spark = spark or build_session()
    return args.run(args) or 0
