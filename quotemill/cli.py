"""The command line: one command per job, for a scheduler or a shell to call.

A command exits with status 1 when its job fails or a data test does not pass.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotemill.catalog import QUERIES
from quotemill.errors import QuotemillError
from quotemill.plans import catch_up, models, warehouse
from quotemill.plans.daily_run import DailyRun, Lake
from quotemill.plans.gold import GOLD_TABLE, restate_gold
from quotemill.schemas import GOLD_SCHEMA, INPUT_SCHEMAS
from quotemill.session import build_session
from quotemill.sources.datasets import (
    read_dataset,
    stream_dataset,
    list_superseded_snapshots,
)
from quotemill.sources.folder_table import FolderTable, is_table
from quotemill.sources.jdbc import Database, JdbcTable
from quotemill.sources.landing import read_landing_folder
from quotemill.sources.tables import Table, TableSpec
from quotemill.sources.topics import FolderTopic, KafkaTopic, Topic
from quotemill.streaming import (
    archive,
    boards,
    busiest,
    late,
    matching,
    per_tick,
    quotes,
    sessions,
    sliding,
    ticker,
)
from quotemill.streaming.intraday_mart import INTRADAY_MART, start_intraday_mart
from quotemill.streaming.runtime import (
    DEAD_LETTERS,
    StreamRun,
    start_dead_letters,
    await_queries,
)
from quotemill.streaming.upkeep import compact_table
from quotemill.ticks import backfill, feed
from quotemill.ticks.selection import is_complete
from quotemill.workspace import temporary_folders

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "QUOTEMILL_DB_PASSWORD"

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

# Tick streams that need nothing but an output table, which may be a folder or lie in a database.
TABLE_STREAMS = {
    "recent-means": (per_tick.start_recent_means, per_tick.RECENT_MEANS),
    "late-ticks": (late.start_late_ticks, late.LATE_TICKS),
    "sliding-log": (sliding.start_sliding_log, sliding.LIVE_LOG),
    "minute-bars": (boards.start_minute_bars, boards.BARS),
    "quote-board": (boards.start_quote_board, boards.QUOTE_BOARD),
    "feed-health": (boards.start_feed_health, boards.FEED_HEALTH),
    "tick-vs-mean": (matching.start_matching, matching.MATCHES),
}
OTHER_STREAMS = (
    "sliding-means",
    "ticker",
    "alerts",
    "intraday-mart",
    "archive",
    "sessions",
    "busiest",
)
QUOTE_STREAMS = {
    "quote_responses": (
        quotes.start_quote_ingest,
        quotes.INGESTED_QUOTES,
        quotes.RESPONSE_QUARANTINE,
    ),
    "price_corrections": (
        quotes.start_corrections,
        quotes.CORRECTED_QUOTES,
        quotes.CORRECTION_QUARANTINE,
    ),
}

REQUIRED_OPTIONS = {
    "input": "Parquet file or folder to read",
    "landing": "folder of raw JSON files",
    "lake": "folder of the bronze, silver and gold datasets, their quarantines and the run notes",
    "warehouse": "warehouse table: a folder, or with --jdbc-url a table name",
    "output": "output table: a folder, or with --jdbc-url a table name",
    "topic": "tick topic: a folder, or with --kafka-servers a topic name",
    "checkpoint": "folder from which the stream resumes",
    "rejects": "folder of the table that keeps unusable input",
    "data": "folder of the input tables",
}


def land(spark: SparkSession, args: Arguments) -> None:
    """Land the newest good response per symbol as a raw JSON file."""
    Lake(spark, args.lake).land(
        _read_input(spark, args, "quote_responses"), args.landing, args.strict
    )


def bronze(spark: SparkSession, args: Arguments) -> None:
    """Replace the bronze dataset from the landed files."""
    Lake(spark, args.lake).build_bronze(_read_landing(spark, args), args.strict)


def silver(spark: SparkSession, args: Arguments) -> None:
    """Replace the silver dataset from bronze."""
    Lake(spark, args.lake).build_silver()


def gold(spark: SparkSession, args: Arguments) -> None:
    """Replace the gold dataset from silver."""
    Lake(spark, args.lake).build_gold()


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the gold dataset into the warehouse."""
    rows = (
        read_dataset(spark, args.gold, GOLD_SCHEMA)
        if args.gold
        else Lake(spark, args.lake).read_gold()
    )
    policies = {
        "newer": warehouse.load_newer,
        "changed": warehouse.load_changed,
        "all": warehouse.merge_all,
    }
    policies[args.policy](_open_warehouse_table(spark, args), rows)


def check(spark: SparkSession, args: Arguments) -> None:
    """Publish the models over the warehouse and run their tests."""
    models.publish_models(spark, _open_warehouse_table(spark, args))
    _raise_on_failed_tests(models.failed_tests(spark))


def daily(spark: SparkSession, args: Arguments) -> None:
    """Run the whole daily job: landing if there are responses, bronze, silver, gold, the load, models and tests."""
    run = DailyRun(
        Lake(spark, args.lake),
        _open_warehouse_table(spark, args),
        args.run_id,
        args.strict,
        args.retry_delay,
    )
    if args.input:
        result = run.execute_from_responses(
            _read_input(spark, args, "quote_responses"), args.landing
        )
    else:
        result = run.execute(_read_landing(spark, args))
    _raise_on_failed_tests(result.failed_tests)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Catch up on missed daily runs from saved responses."""
    catch_up.catch_up(
        _read_input(spark, args, "quote_responses"),
        _open_warehouse_table(spark, args),
        f"{args.lake}/catch-up",
    )


def restate(spark: SparkSession, args: Arguments) -> None:
    """Apply corrections to the warehouse and recompute the indicators that they reach."""
    corrections = _read_input(spark, args, "price_corrections")
    restate_gold(
        _open_warehouse_table(spark, args),
        corrections,
        f"{args.lake}/quarantine/corrections",
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish typed ticks to the tick topic."""
    feed.publish(_read_input(spark, args, "price_ticks"), _open_topic(args))


def refill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the live table's sliding means from stored ticks."""
    backfill.backfill_live_table(
        _read_input(spark, args, "price_ticks"),
        _open_output_table(spark, args, sliding.LIVE_MEANS),
    )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Recompute, from stored ticks, only the live table's windows from which the watermark dropped some."""
    ticks = _read_input(spark, args, "price_ticks").filter(is_complete())
    dropped = FolderTable(spark, args.late_ticks, late.LATE_TICKS).read()
    late.repair_windows(
        _open_output_table(spark, args, sliding.LIVE_MEANS), dropped, ticks
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run one of the streams on the tick topic."""
    run = StreamRun(args.checkpoint, live=not args.once)
    messages = _open_topic(args).subscribe(spark, args.checkpoint, args.start)
    job = _start_tick_stream(messages, run, args)
    await_queries(
        job,
        start_dead_letters(
            messages, FolderTable(spark, args.rejects, DEAD_LETTERS), run
        ),
    )


def follow(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of daily quotes from the responses or corrections that appear in a folder."""
    start, spec, quarantine = QUOTE_STREAMS[args.kind]
    rows = stream_dataset(spark, args.input, INPUT_SCHEMAS[args.kind])
    run = StreamRun(args.checkpoint, not args.once)
    await_queries(
        start(
            rows,
            _open_output_table(spark, args, spec),
            FolderTable(spark, args.rejects, quarantine),
            run,
        )
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables and show or save its result."""
    result = QUERIES[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Fold the upserts of any folder table into its partitions and merge its small files."""
    compact_table(spark, args.path)


def unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders of a table or dataset that its current version no longer needs."""
    of_table = (
        FolderTable.open(spark, args.path).unused_folders()
        if is_table(spark, args.path)
        else []
    )
    for folder in of_table + list_superseded_snapshots(spark, args.path):
        print(folder)


def _start_tick_stream(
    messages: DataFrame, run: StreamRun, args: Arguments
) -> StreamingQuery:
    spark = messages.sparkSession
    match args.job:
        case "sliding-means":
            dropped = (
                FolderTable(spark, args.late_ticks, late.LATE_TICKS)
                if args.late_ticks
                else None
            )
            return sliding.start_sliding_means(
                messages,
                _open_output_table(spark, args, sliding.LIVE_MEANS),
                run,
                dropped,
            )
        case "ticker":
            text_log = (
                ticker.make_text_log_printer(args.text_log) if args.text_log else None
            )
            printer = ticker.to_console if args.console else text_log
            return ticker.start_ticker(
                messages,
                _open_output_table(spark, args, ticker.TICKER_LINES),
                run,
                printer,
            )
        case "alerts" | "intraday-mart" if not args.warehouse:
            raise QuotemillError(
                f"The stream {args.job} needs --warehouse for the stored closes."
            )
        case "intraday-mart":
            stored = _open_warehouse_table(spark, args).read()
            output = _open_output_table(spark, args, INTRADAY_MART)
            return start_intraday_mart(messages, stored, output, run)
        case "alerts":
            stored = _open_warehouse_table(spark, args).read()
            output = _open_output_table(spark, args, per_tick.ALERTS)
            return per_tick.start_price_alerts(messages, stored, output, run)
        case "archive":
            return archive.start_archive(messages, args.output, run)
        case "sessions":
            return sessions.start_sessions(
                messages, FolderTable(spark, args.output, sessions.SESSIONS), run
            )
        case "busiest":
            return busiest.start_heavy_hitters(
                messages,
                FolderTable(spark, args.output, busiest.HEAVY_HITTER_SUMMARY),
                run,
            )
    start, spec = TABLE_STREAMS[args.job]
    return start(messages, _open_output_table(spark, args, spec), run)


def _read_input(spark: SparkSession, args: Arguments, kind: str) -> DataFrame:
    return read_dataset(spark, args.input, INPUT_SCHEMAS[kind])


def _read_landing(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.landing.endswith(".parquet"):
        return read_dataset(spark, args.landing, INPUT_SCHEMAS["landed_files"])
    return read_landing_folder(spark, args.landing)


def _open_table(
    spark: SparkSession, args: Arguments, target: str, spec: TableSpec
) -> Table:
    if not args.jdbc_url:
        return FolderTable(spark, target, spec)
    given = {"user": args.jdbc_user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in given.items() if value}
    return JdbcTable(
        spark, Database(args.jdbc_url, properties, args.jdbc_connections), target, spec
    )


def _open_warehouse_table(spark: SparkSession, args: Arguments) -> Table:
    return _open_table(spark, args, args.warehouse, GOLD_TABLE)


def _open_output_table(spark: SparkSession, args: Arguments, spec: TableSpec) -> Table:
    return _open_table(spark, args, args.output, spec)


def _open_topic(args: Arguments) -> Topic:
    if not args.kafka_servers:
        return FolderTopic(args.topic)
    return KafkaTopic(args.kafka_servers, args.topic, dict(args.kafka_option))


def _raise_on_failed_tests(failed_tests: list[str]) -> None:
    if failed_tests:
        raise QuotemillError(f"Data tests failed: {'; '.join(failed_tests)}")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    parser = argparse.ArgumentParser(
        prog="quotemill",
        description="Daily stock quotes and live price ticks on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *required: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for name in required:
            options.add_argument(
                f"--{name}", required=True, help=REQUIRED_OPTIONS[name]
            )
        if "landing" in required:
            options.add_argument(
                "--strict",
                action="store_true",
                help="fail on bad input, not just quarantine it",
            )
        if "topic" in required:
            options.add_argument(
                "--kafka-servers", help="bootstrap servers, if the topic is on Kafka"
            )
            options.add_argument(
                "--kafka-option",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "VALUE"),
            )
        if "checkpoint" in required:
            options.add_argument(
                "--once",
                action="store_true",
                help="work off what is waiting, then stop",
            )
        if "warehouse" in required or "output" in required:
            options.add_argument("--jdbc-url", help="database in which the tables lie")
            options.add_argument(
                "--jdbc-user",
                help=f"database user; the password is read from {PASSWORD_ENV_VAR}",
            )
            options.add_argument(
                "--jdbc-connections",
                type=int,
                default=8,
                help="most connections at a time",
            )
        return options

    add(land, "input", "landing", "lake")
    add(bronze, "landing", "lake")
    add(silver, "lake")
    add(gold, "lake")

    options = add(load, "warehouse")
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--lake", help="lake whose gold dataset is loaded")
    source.add_argument("--gold", help="gold dataset or Parquet file to load instead")
    options.add_argument(
        "--policy",
        choices=("newer", "changed", "all"),
        default="newer",
        help="which rows to write",
    )

    add(check, "warehouse")

    options = add(daily, "landing", "lake", "warehouse")
    options.add_argument(
        "--input",
        help="responses to land first; without them the landed files are taken as they are",
    )
    today = datetime.now(timezone.utc).date().isoformat()
    options.add_argument(
        "--run-id",
        default=today,
        help="the same id resumes a run (default: today's UTC date)",
    )
    options.add_argument(
        "--retry-delay",
        type=float,
        default=120,
        help="seconds before a failed stage is tried again",
    )

    add(replay, "input", "lake", "warehouse")
    add(restate, "input", "lake", "warehouse")
    add(publish, "input", "topic")
    add(refill, "input", "output")
    add(repair, "input", "output").add_argument(
        "--late-ticks", required=True, help="folder of the late-tick table"
    )

    options = add(stream, "topic", "output", "checkpoint", "rejects")
    options.add_argument("job", choices=(*TABLE_STREAMS, *OTHER_STREAMS))
    options.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="where a new stream begins",
    )
    options.add_argument(
        "--warehouse",
        help="for alerts and intraday-mart: the table with the stored closes",
    )
    options.add_argument(
        "--late-ticks",
        help="for sliding-means: folder of a table that keeps the dropped ticks",
    )
    lines = options.add_mutually_exclusive_group()
    lines.add_argument(
        "--text-log",
        help="for ticker: folder that takes the lines (default: CHECKPOINT/ticker-log)",
    )
    lines.add_argument(
        "--console",
        action="store_true",
        help="for ticker: print the lines, all through this process",
    )

    add(follow, "input", "output", "checkpoint", "rejects").add_argument(
        "kind", choices=QUOTE_STREAMS
    )

    options = add(query, "data")
    options.formatter_class = argparse.RawDescriptionHelpFormatter
    options.epilog = "\n".join(
        f"{name:31}{function.__doc__.splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    options.add_argument(
        "--save", help="new folder to which the result is written as Parquet"
    )

    add(compact).add_argument("path", help="folder of the table")
    add(unused).add_argument("path", help="folder of the table or dataset")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_folders(spark):
            args.command(spark, args)
    except QuotemillError as error:
        log.error("%s", error)
        return 1
    return 0
