"""Revision history (SCD Type 2) of the daily quotes returned by the quote service."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators import ordered
from quotemill.plans.bronze import good_quotes
from quotemill.plans.ingest import flatten_responses
from quotemill.schemas import QUOTE_KEY, QUOTE_VALUE_COLUMNS, QUOTE_SCHEMA
from quotemill.sources.datasets import read_table, write_and_reload
from quotemill.workspace import materialize, allocate_scratch_dir


def build_quote_versions(responses: DataFrame) -> DataFrame:
    """Return one row per version of each symbol and date, with its validity interval.

    A new version starts when any value differs from the previous response. The response count per symbol is an upper
    bound on the rows per quote, so it is used to detect hot keys without parsing the payloads.
    """
    quotes = good_quotes(flatten_responses(responses), "response_id", "fetched_at")
    _, max_responses = ordered.measure_key_skew(responses, [F.upper("symbol")])
    versions = (
        _build_versions_segmented(quotes)
        if max_responses > ordered.MIN_HOT_ROWS
        else _build_versions(quotes)
    )
    return versions.select(
        *QUOTE_SCHEMA.names,
        F.col("version").cast("int"),
        F.col("fetched_at").alias("valid_from"),
        "valid_to"
    )


def _is_change(in_order: WindowSpec) -> dict[str, Column]:
    values = F.struct(*QUOTE_VALUE_COLUMNS)
    return {"is_change": ~F.lag(values).over(in_order).eqNullSafe(values)}


def _build_versions(quotes: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*QUOTE_KEY).orderBy("response_id")
    version_columns = {
        "version": F.row_number().over(window_spec),
        "valid_to": F.lead("fetched_at").over(window_spec),
    }
    return (
        quotes.withColumns(_is_change(window_spec))
        .filter("is_change")
        .withColumns(version_columns)
    )


def _build_versions_segmented(quotes: DataFrame) -> DataFrame:
    flagged = ordered.with_trailing_window_columns(
        materialize(quotes, "answers"), QUOTE_KEY, ["response_id"], 1, _is_change
    )
    changes = materialize(flagged.filter("is_change"), "changes")
    versions = ordered.with_row_number(changes, QUOTE_KEY, ["response_id"], "version")
    end_times = versions.select(
        *QUOTE_KEY,
        (F.col("version") - 1).alias("version"),
        F.col("fetched_at").alias("valid_to")
    )
    return versions.join(
        end_times.filter(F.col("version") > 0), [*QUOTE_KEY, "version"], "left"
    )


def quote_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each quote with its validity interval, for point-in-time queries."""
    return write_and_reload(
        build_quote_versions(read_table(spark, data_dir, "quote_responses")),
        allocate_scratch_dir(spark, "revisions"),
    )
