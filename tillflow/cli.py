"""Command-line interface. Run with ``python -m tillflow COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillflow.catalog import TABLES, mapped_tables, table_named
from tillflow.functions.clock import as_utc
from tillflow.plans import books, daily, exports, ingest, loyalty, models, replication
from tillflow.queries import all_queries
from tillflow.session import build_session
from tillflow.sources.drops import read_drop_folder, read_json_folder
from tillflow.sources.lake import Lake
from tillflow.sources.shop import Shop
from tillflow.streaming import live_marts
from tillflow.streaming import replication as change_stream
from tillflow.streaming.records import start_ingest
from tillflow.streaming.replication import EVERY_MINUTE
from tillflow.streaming.runner import DRAIN, StreamConfig

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def moment(text: str) -> datetime:
    """Parse a command-line timestamp, either ``now`` or ISO format, as a UTC datetime."""
    return datetime.now(UTC) if text == "now" else as_utc(datetime.fromisoformat(text))


def topic_entry(text: str) -> tuple[str, str]:
    topic, table = text.rsplit("=", 1)
    return topic, table


_ARGUMENTS = {
    "query": {
        "help": "a name from the command 'list'",
        "metavar": "QUERY",
        "choices": sorted(all_queries()),
    },
    "data": {"help": "the folder with the shop's tables and feeds, as <name>.parquet"},
    "drops": {"help": "the folder tree of dropped files"},
    "lake": {"help": "the folder of the tables that the job keeps"},
    "stream": {"help": "the folder that the records are added to"},
    "table": {"help": "a table of the lake"},
    "--clock": {
        "help": "the time of the run, ISO format, UTC unless stated",
        "type": moment,
        "default": "now",
    },
    "--tables": {
        "help": "only these tables",
        "nargs": "+",
        "type": table_named,
        "default": TABLES,
    },
    "--as-table": {
        "help": "the models to store; the others are views",
        "nargs": "+",
        "default": (),
    },
    "--typed": {
        "help": "also keep typed tables that widen as new fields appear",
        "action": "store_true",
    },
    "--task": {"help": "only the runs of this task"},
    "--drain": {"help": "take what is there and stop", "action": "store_true"},
    "--interval": {"help": "seconds between looks for new data", "type": float},
    "--batch-files": {"help": "the most files in one micro-batch", "type": int},
    "--batch-records": {
        "help": "the most records in one batch: 500, or ten million with --drain",
        "type": int,
    },
    "--award-from": {
        "help": "also run the daily award within the stream, from this noon on",
        "type": moment,
    },
    "--topics": {
        "help": "the topic map, if it is not that of the shop's eight tables",
        "nargs": "+",
        "type": topic_entry,
        "metavar": "TOPIC=TABLE",
        "default": [(table.topic, table.name) for table in TABLES],
    },
    "--replicate": {
        "help": "also keep a replica of each mapped topic",
        "action": "store_true",
    },
    "--version": {"help": "an earlier version of the lake", "type": int},
    "--out": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
_PACE_OPTIONS = ("--drain", "--interval")
_STREAM_OPTIONS = (*_PACE_OPTIONS, "--batch-files")


def _resolve_pace(options: Namespace, default_config: StreamConfig) -> StreamConfig:
    overrides = {
        "interval_seconds": options.interval,
        "batch_records": getattr(options, "batch_records", None),
    }
    return replace(
        DRAIN if options.drain else default_config,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run one of the named queries."""
    return all_queries()[options.query](spark, options.data)


def convert(spark: SparkSession, options: Namespace) -> None:
    """Convert CSV files in the drop folder to JSON records and print the output path."""
    lake = Lake(spark, options.lake)
    exports.convert_to_json(lake, read_drop_folder(spark, options.drops))
    print(exports.json_root(lake))


def load_drops(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load export files from the drop folder into the typed tables and count lines by table and outcome."""
    lake = Lake(spark, options.lake)
    exports.load_exports(lake, read_drop_folder(spark, options.drops), options.clock)
    return (
        lake.read(exports.LINE_TRACE)
        .groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the shop's tables to a record stream."""
    shop = Shop(spark, options.data)
    ingest.publish(
        {table: shop.table(table) for table in options.tables},
        options.stream,
        options.clock,
    )


def publish_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish JSON file drops or converted datasets to a record stream and list unreadable files."""
    lake = Lake(spark, options.lake)
    elements = exports.read_json_elements(
        lake, read_json_folder(spark, options.drops), options.tables
    )
    exports.publish_elements(elements, options.stream, options.clock)
    return lake.read(exports.UNREADABLE_FILES)


def ingest_stream(spark: SparkSession, options: Namespace) -> None:
    """Ingest the record stream into the typed tables."""
    stream = Shop(spark, options.data).record_stream()
    lake = Lake(spark, options.lake)
    start_ingest(
        stream,
        lake,
        _resolve_pace(options, StreamConfig()),
        options.tables,
        options.award_from,
    ).awaitTermination()


def seed(spark: SparkSession, options: Namespace) -> None:
    """Seed the lake from the shop's tables, sorted by key so that later batches scan less data."""
    with Lake(spark, options.lake).transaction() as transaction:
        ingest.seed_tables(transaction, Shop(spark, options.data), options.tables)
        ingest.sort_tables_by_key(transaction, options.tables)


def replay(spark: SparkSession, options: Namespace) -> DataFrame:
    """Repair and replay recoverable dead-letter records."""
    lake = Lake(spark, options.lake)
    ingest.replay_dead_letters(lake)
    return lake.read(ingest.REPLAY_LOG).groupBy("outcome").count()


def route(spark: SparkSession, options: Namespace) -> None:
    """Route the CDC feed to one raw log table per source table."""
    stream = Shop(spark, options.data).change_stream(options.batch_files)
    lake = Lake(spark, options.lake)
    start_query = (
        change_stream.start_mapped_replication
        if options.replicate
        else change_stream.start_routing
    )
    start_query(
        stream,
        lake,
        _resolve_pace(options, StreamConfig()),
        mapped_tables(dict(options.topics)),
    ).awaitTermination()


def replicate(spark: SparkSession, options: Namespace) -> None:
    """Apply the CDC feed to the replica tables."""
    stream = Shop(spark, options.data).change_stream(options.batch_files)
    lake = Lake(spark, options.lake)
    start_query = (
        change_stream.start_typed_replication
        if options.typed
        else change_stream.start_replication
    )
    start_query(
        stream, lake, _resolve_pace(options, EVERY_MINUTE), options.tables
    ).awaitTermination()


def keep_marts_live(spark: SparkSession, options: Namespace) -> None:
    """Keep all replicas and the three marts in sync with the CDC feed."""
    stream = Shop(spark, options.data).change_stream(options.batch_files)
    lake = Lake(spark, options.lake)
    stream_config = _resolve_pace(options, EVERY_MINUTE)
    live_marts.start_marts(
        stream, lake, live_marts.sales_marts(), stream_config, TABLES
    ).awaitTermination()


def runs(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the merge run history, newest first."""
    return replication.recorded_runs(Lake(spark, options.lake).snapshot(), options.task)


def award(spark: SparkSession, options: Namespace) -> DataFrame:
    """Award the loyalty points that are due, and list the orders credited."""
    lake = Lake(spark, options.lake)
    loyalty.run_award(lake, Shop(spark, options.data), options.clock)
    return loyalty.read_awarded_orders(lake.snapshot(), options.clock)


def build_marts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the marts and run their column tests."""
    model_definitions = models.mart_models(options.clock.date(), options.as_table)
    with Lake(spark, options.lake).transaction() as transaction:
        built_models = models.build(
            model_definitions, Shop(spark, options.data).named, transaction
        )
    return models.run_tests(model_definitions, built_models)


def run_day(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest, award points, refresh the marts, and report per city."""
    return daily.run_daily_pipeline(
        Lake(spark, options.lake), Shop(spark, options.data), options.clock
    )


def close(spark: SparkSession, options: Namespace) -> None:
    """Append completed days to the revenue journal."""
    yesterday = options.clock.date() - timedelta(days=1)
    books.close_books(
        Lake(spark, options.lake), Shop(spark, options.data).change_log, yesterday
    )


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read a table from the lake."""
    return Lake(spark, options.lake).snapshot(options.version).read(options.table)


COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "query": (run_query, ["query", "data", "--out"]),
    "convert": (convert, ["drops", "lake"]),
    "load": (load_drops, ["drops", "lake", "--clock", "--out"]),
    "publish": (publish, ["data", "stream", "--tables", "--clock"]),
    "publish-files": (
        publish_files,
        ["drops", "lake", "stream", "--tables", "--clock", "--out"],
    ),
    "seed": (seed, ["data", "lake", "--tables"]),
    "ingest": (
        ingest_stream,
        ["data", "lake", "--tables", *_PACE_OPTIONS, "--batch-records", "--award-from"],
    ),
    "replay": (replay, ["lake", "--out"]),
    "route": (route, ["data", "lake", "--topics", "--replicate", *_STREAM_OPTIONS]),
    "replicate": (replicate, ["data", "lake", "--tables", "--typed", *_STREAM_OPTIONS]),
    "live": (keep_marts_live, ["data", "lake", *_STREAM_OPTIONS]),
    "runs": (runs, ["lake", "--task", "--out"]),
    "award": (award, ["data", "lake", "--clock", "--out"]),
    "marts": (build_marts, ["data", "lake", "--clock", "--as-table", "--out"]),
    "daily": (run_day, ["data", "lake", "--clock", "--out"]),
    "close": (close, ["data", "lake", "--clock"]),
    "show": (show, ["lake", "table", "--version", "--out"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillflow", description="The data platform of an online shop, on Spark."
    )
    parser.set_defaults(out=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    command, _ = COMMANDS[options.command]
    result_df = command(build_session(), options)
    if options.out:
        result_df.write.parquet(options.out)
    elif result_df is not None:
        result_df.show(50, truncate=60)
