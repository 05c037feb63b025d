"""Bronze layer: all valid quotes from the landed files, typed but not yet deduplicated."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import BadInputError
from quotemill.functions.payloads import (
    FILE_SUFFIX,
    file_name_to_symbol,
    stringify_numbers,
)
from quotemill.operators.parsing import flatten_payloads
from quotemill.schemas import QUOTE_SCHEMA
from quotemill.sources.datasets import (
    LayerReport,
    log_preview,
    read_dataset,
    read_table,
    replace_dataset,
    write_and_reload,
)
from quotemill.workspace import materialize, allocate_scratch_dir, temporary_folders

log = logging.getLogger(__name__)

# The sorted symbol list is too large to log, so it is written as a dataset with this name alongside the snapshots.
SYMBOL_LIST = "symbols"


def flatten_files(landed_files: DataFrame) -> DataFrame:
    """Filter (`file_name`, `body`) rows to daily files, add each file's `symbol` and apply `flatten_payloads`."""
    daily_files = landed_files.filter(F.col("file_name").endswith(FILE_SUFFIX))
    return flatten_payloads(
        daily_files.withColumn("symbol", file_name_to_symbol(F.col("file_name")))
    )


def good_quotes(flattened: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the successfully parsed quotes, with the seven quote columns and `passthrough_cols`."""
    return flattened.filter("is_good").select(*QUOTE_SCHEMA.names, *passthrough_cols)


def get_parse_errors(flattened: DataFrame, source_col: str) -> DataFrame:
    """Return one row per invalid payload or quote, with the failure reason and its source in `source_col`."""
    is_invalid_payload = F.col("status") != "ok"
    reason = F.when(is_invalid_payload, F.col("status")).otherwise(
        F.concat(F.lit("bad_"), "bad_field")
    )
    errors = flattened.filter(is_invalid_payload | F.isnotnull("bad_field"))
    return errors.select(
        source_col, "symbol", "date_key", reason.alias("reason"), "raw_text"
    )


def distinct_symbols(quotes: DataFrame) -> DataFrame:
    """Return the distinct symbols in sorted order."""
    return quotes.select("symbol").distinct().orderBy("symbol")


def build_bronze(
    landed_files: DataFrame,
    bronze_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> LayerReport:
    """Overwrite the bronze dataset, sorted by symbol and date, and quarantine records that fail to parse.

    In strict mode, any invalid file or quote fails the job and leaves the existing bronze dataset unchanged.
    """
    with temporary_folders(landed_files.sparkSession):
        flattened = materialize(flatten_files(landed_files), "flattened-files")
        n_errors = replace_dataset(
            get_parse_errors(flattened, "file_name"), quarantine_path
        )
        if strict and n_errors:
            raise BadInputError(
                f"{n_errors} files or quotes are bad; see {quarantine_path}."
            )
        n_rows = replace_dataset(
            good_quotes(flattened).orderBy("symbol", "date"), bronze_path
        )
    log.info(
        "Bronze has %d rows; %d files or quotes were quarantined", n_rows, n_errors
    )
    bronze = read_dataset(landed_files.sparkSession, bronze_path, QUOTE_SCHEMA)
    log_preview(
        "Bronze symbols",
        write_and_reload(
            distinct_symbols(bronze), f"{bronze_path}/{SYMBOL_LIST}"
        ).orderBy("symbol"),
    )
    return LayerReport(n_rows + n_errors, n_rows, n_errors)


def audit_files(landed_files: DataFrame) -> DataFrame:
    """Return one row per file with its status, valid and invalid quote counts, and the date range of valid quotes."""
    symbol = F.col("symbol")
    valid_date = F.when(F.col("is_good"), F.col("date"))
    files_with_symbol = landed_files.withColumn(
        "symbol", file_name_to_symbol(F.col("file_name"))
    )
    flattened = flatten_payloads(
        files_with_symbol.withColumn("body", F.when(symbol.isNotNull(), F.col("body")))
    )
    status = F.when(symbol.isNull(), "ignored").otherwise(F.col("status"))
    return flattened.groupBy("file_name", "symbol", status.alias("status")).agg(
        F.count_if("is_good").alias("good_quotes"),
        F.count("bad_field").alias("bad_quotes"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )


def bad_quotes(landed_files: DataFrame) -> DataFrame:
    """Return the quotes that fail to parse, with the first invalid field and its raw text."""
    stringified = landed_files.withColumn("body", stringify_numbers(F.col("body")))
    rejected = flatten_files(stringified).filter(F.isnotnull("bad_field"))
    return rejected.select("file_name", "date_key", "bad_field", "raw_text")


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed JSON files into the bronze dataset of typed quotes and quarantine invalid records."""
    output_dir = allocate_scratch_dir(spark, "bronze")
    build_bronze(
        read_table(spark, data_dir, "landed_files"),
        f"{output_dir}/bronze",
        f"{output_dir}/quarantine",
    )
    return read_dataset(spark, f"{output_dir}/bronze", QUOTE_SCHEMA)


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with its parse status, quote counts and date range."""
    return audit_files(read_table(spark, data_dir, "landed_files"))


def rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed quotes that need repair or refetching, and return them."""
    return write_and_reload(
        bad_quotes(read_table(spark, data_dir, "landed_files")),
        allocate_scratch_dir(spark, "quarantine"),
    )


def landed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols with at least one valid quote in the landed files, in sorted order."""
    return distinct_symbols(
        good_quotes(flatten_files(read_table(spark, data_dir, "landed_files")))
    )
