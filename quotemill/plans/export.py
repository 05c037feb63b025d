"""Globally sorted quote export for consumers that read files sequentially."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.ordered import with_row_number
from quotemill.plans.silver import read_silver_quotes
from quotemill.schemas import QUOTE_KEY
from quotemill.session import get_shuffle_partitions
from quotemill.sources.datasets import PREVIEW_ROWS, log_preview, write_and_reload
from quotemill.workspace import cached, allocate_scratch_dir

# Part file numbers are padded to five digits; beyond that, file names no longer sort in partition order.
MAX_FILES = 100_000


def export_sorted(quotes: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with quotes sorted and numbered by symbol and date. File names sort in the same order."""
    n_files = min(get_shuffle_partitions(quotes.sparkSession), MAX_FILES)
    with cached(quotes):
        numbered = with_row_number(quotes, [], QUOTE_KEY).select(
            "position", *quotes.columns
        )
        exported = write_and_reload(
            numbered.repartitionByRange(n_files, "position").sortWithinPartitions(
                "position"
            ),
            output_dir,
        )
    log_preview(
        "Export", exported.filter(F.col("position") <= PREVIEW_ROWS).orderBy("position")
    )
    return exported


def sorted_price_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver quotes, sorted and numbered by symbol and date, for consumers that read files sequentially."""
    return export_sorted(
        read_silver_quotes(spark, data_dir), allocate_scratch_dir(spark, "export")
    )
