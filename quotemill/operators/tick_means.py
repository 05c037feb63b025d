"""Time-based and count-based rolling means of tick prices, shared by the streaming and backfill jobs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Sliding window duration and slide interval, and the number of ticks in the count-based window.
WINDOW_SECONDS = 30
SLIDE_SECONDS = 10
RECENT_TICKS = 10


def compute_sliding_means(ticks: DataFrame) -> DataFrame:
    """Compute the tick count and mean price per symbol and sliding window. `tick_timestamp` is the window end."""
    window = F.window(
        "tick_timestamp", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )
    means = ticks.groupBy("symbol", window).agg(
        F.count("*").alias("n_ticks"), F.avg("price").alias("rolling_avg")
    )
    return means.select(
        "symbol", F.col("window.end").alias("tick_timestamp"), "n_ticks", "rolling_avg"
    )


def recent_mean_columns(in_arrival_order: WindowSpec) -> dict[str, Column]:
    """Return count and mean price columns over a symbol's last RECENT_TICKS ticks, including the current tick."""
    frame = in_arrival_order.rowsBetween(1 - RECENT_TICKS, Window.currentRow)
    return {
        "n_ticks": F.count("*").over(frame).cast("int"),
        "rolling_avg": F.avg("price").over(frame),
    }
