"""Write a ticker line for every live tick, in arrival order, to a text log or the console."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.messages import format_ticker_line
from quotemill.operators.ordered import with_row_number
from quotemill.operators.parsing import parse_messages
from quotemill.operators.tick_means import RECENT_TICKS, recent_mean_columns
from quotemill.schemas import DOUBLE, INT, LONG, STRING, build_schema
from quotemill.sources import files
from quotemill.sources.tables import Batch, Table, TableSpec
from quotemill.streaming.per_tick import LAST_PRICES, make_stateful_window_writer
from quotemill.streaming.runtime import (
    ReplayRun,
    StreamRun,
    await_queries,
    with_cached_batch,
)
from quotemill.workspace import cached

TICKER_LINES = TableSpec(
    build_schema(
        line_number=LONG,
        message_id=LONG,
        symbol=STRING,
        timestamp_text=STRING,
        price=DOUBLE,
        n_ticks=INT,
        rolling_avg=DOUBLE,
        line=STRING,
    ),
    ["message_id"],
)
LINE_COUNT = TableSpec(build_schema(n_lines=LONG))

# Callback that receives the sorted `line` column of each micro-batch.
Printer = Callable[[DataFrame, Batch], None]


def to_console(lines: DataFrame, _: Batch) -> None:
    """Print every line, fetching one partition at a time. A batch interrupted by a crash is printed again."""
    for (line,) in lines.toLocalIterator():
        print(line)


def make_text_log_printer(log_dir: str) -> Printer:
    """Return an idempotent printer that has the executors write one directory per batch. Paths sort in ticker order."""

    def write_text(lines: DataFrame, batch: Batch) -> None:
        target_path = f"{log_dir}/{batch.stream}/{batch.number:012d}"
        if not files.exists(lines.sparkSession, target_path):
            staging_path = files.make_staging_path(target_path)
            lines.write.text(staging_path)
            files.move(lines.sparkSession, staging_path, target_path)

    return write_text


def start_ticker(
    messages: DataFrame, printed: Table, run: StreamRun, printer: Printer | None = None
) -> StreamingQuery:
    """Print each tick with the mean of its symbol's last ten prices, and append the numbered lines to `printed`.

    Without a `printer`, the executors write the lines to the text log `ticker-log` in the run's checkpoint directory.
    """
    spark = messages.sparkSession
    printer = printer or make_text_log_printer(f"{run.checkpoint}/ticker-log")
    line_count_table = run.state_table(spark, "line-count", LINE_COUNT)

    @with_cached_batch
    def print_lines(means: DataFrame, batch: Batch) -> int:
        if line_count_table.has_taken(batch):
            return 0
        (line_offset,) = line_count_table.read().first() or (0,)
        line = format_ticker_line(
            F.col("timestamp_text"), "symbol", "price", "n_ticks", "rolling_avg"
        )
        numbered = with_row_number(means, [], ["message_id"])
        with cached(
            numbered.withColumns(
                {"line_number": F.col("position") + line_offset, "line": line}
            )
        ) as lines:
            printer(lines.orderBy("line_number").select("line"), batch)
            n_rows = printed.append(lines, batch)
        line_count_table.replace(
            means.agg((F.count("*") + line_offset).alias("n_lines")), batch
        )
        return n_rows

    last_prices = run.state_table(spark, "last-ticker-prices", LAST_PRICES)
    write_batch = make_stateful_window_writer(
        last_prices, RECENT_TICKS - 1, recent_mean_columns, print_lines
    )
    ticks = parse_messages(messages, time_text="timestamp_text").filter("ok")
    return run.start(
        "ticker",
        ticks.select("message_id", "symbol", "timestamp_text", "price"),
        write_batch,
    )


def stream_console_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ticker line for every recorded tick to a text log, in arrival order, and return the lines."""
    replay = ReplayRun(spark, data_dir)
    printed = replay.table("printed", TICKER_LINES)
    printer = make_text_log_printer(f"{replay.folder}/ticker")
    await_queries(start_ticker(replay.messages(), printed, replay.run, printer))
    return printed.read()
