"""Load strategies for the warehouse table, which is keyed by symbol and date.

There are three strategies: `load_newer` loads only rows after each symbol's high-water mark, `load_changed` also
loads corrections and backfills, and `merge_all` upserts every incoming row.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import BadInputError
from quotemill.functions.numbers import nan_to_null
from quotemill.operators.indicators import with_indicators
from quotemill.plans.gold import create_gold_table, compute_restated_rows
from quotemill.plans.silver import (
    conform,
    has_key,
    read_silver_quotes,
    read_stored_quotes,
)
from quotemill.schemas import GOLD_SCHEMA, QUOTE_KEY, QUOTE_VALUE_COLUMNS, QUOTE_SCHEMA
from quotemill.sources.datasets import read_table, read_tables, write_and_reload
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Table, TableSpec, partition_by_year
from quotemill.workspace import cached, materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

QUOTE_TABLE = TableSpec(QUOTE_SCHEMA, QUOTE_KEY, partition_by_year("date"))


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and skipped rows, and the table's row count after the load."""

    loaded: int
    skipped: int
    table_rows: int


def get_high_water_marks(stored_df: DataFrame) -> DataFrame:
    """Return each symbol's latest stored date as `max_date`."""
    return stored_df.groupBy("symbol").agg(F.max("date").alias("max_date"))


def is_after_high_water_mark() -> Column:
    """Return a predicate that matches new rows after a left join to each symbol's `max_date`."""
    return F.isnull("max_date") | (F.col("date") > F.col("max_date"))


def filter_new_rows(incoming: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Return incoming rows strictly after their symbol's high-water mark, or all rows for symbols without one.

    There is no broadcast hint because `high_water_marks` grows with the symbol count; Spark broadcasts it if small.
    """
    return (
        incoming.join(high_water_marks, "symbol", "left")
        .filter(is_after_high_water_mark())
        .drop("max_date")
    )


def require_unique_keys(delta: DataFrame) -> int:
    """Validate the keys and return the row count. Raises BadInputError if a key is null or duplicated."""
    is_invalid = (F.col("count") > 1) | ~has_key()
    n_keys, n_invalid = (
        delta.groupBy(*QUOTE_KEY)
        .count()
        .agg(F.count("*"), F.count_if(is_invalid))
        .first()
    )
    if n_invalid:
        raise BadInputError(
            f"{n_invalid} keys are null or repeated; nothing was written."
        )
    return n_keys


def write_checked(table: Table, delta: DataFrame, all_new: bool = False) -> int:
    """Check `delta` for null or duplicate keys, upsert it with NaN converted to null, and return its row count.

    `delta` is read twice, so it should be materialized or cached. The write is skipped if it is empty.
    """
    n_keys = require_unique_keys(delta)
    double_columns = {
        name: nan_to_null(name) for name, dtype in delta.dtypes if dtype == "double"
    }
    return (
        table.upsert(delta.withColumns(double_columns), all_new=all_new)
        if n_keys
        else 0
    )


def load_newer(table: Table, gold: DataFrame) -> LoadReport:
    """Load gold rows after each symbol's high-water mark. Existing rows are never updated."""
    with cached(
        table.maximum("date", per="symbol").withColumnRenamed("date", "max_date")
    ) as high_water_marks:
        n_stored = high_water_marks.agg(F.sum("n_rows")).first()[0] or 0
        with cached(filter_new_rows(gold, high_water_marks.drop("n_rows"))) as new_df:
            n_loaded = write_checked(table, new_df, all_new=True)
    return _build_load_report(n_loaded, gold.count() - n_loaded, n_stored + n_loaded)


def merge_all(table: Table, gold: DataFrame) -> LoadReport:
    """Upsert every gold row by symbol and date."""
    return _build_load_report(write_checked(table, gold), 0, table.count())


def with_action(quotes_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add the stored `old_close` and an `action`: "insert" for new keys, "update" for changed values, else "none"."""
    old_values = F.col("old")
    values = F.struct(*QUOTE_VALUE_COLUMNS)
    action = (
        F.when(old_values.isNull(), "insert")
        .when(old_values != values, "update")
        .otherwise("none")
    )
    joined_df = quotes_df.join(
        conform(stored_df).select(*QUOTE_KEY, values.alias("old")), QUOTE_KEY, "left"
    )
    return joined_df.withColumns(
        {"action": action, "old_close": old_values["close"]}
    ).drop("old")


def load_changed(table: Table, incoming: DataFrame) -> DataFrame:
    """Upsert new and changed quotes regardless of their date, and return the change set.

    Incoming indicators are ignored because they cover only the fetched date range. In a gold table, every row
    affected by a change is recomputed over the stored history.
    """
    action = F.col("action")
    observation = Observation()
    metrics = [
        F.count_if(action == name).alias(name) for name in ("insert", "update", "none")
    ]
    diff_df = with_action(
        conform(incoming.select(*QUOTE_SCHEMA.names)), table.read()
    ).observe(observation, *metrics)
    changes_df = materialize(diff_df.filter(action != "none"), "changes")
    if require_unique_keys(changes_df):
        table.upsert(
            compute_restated_rows(table.read(), changes_df)
            if table.spec.schema == GOLD_SCHEMA
            else changes_df
        )
    log.info(
        "Inserted %(insert)d rows, updated %(update)d, left %(none)d unchanged",
        observation.get,
    )
    return changes_df


def plan_load(bronze_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return a per-symbol dry-run summary of `load_newer`."""
    incoming = conform(bronze_df).filter(has_key()).select(*QUOTE_KEY).distinct()
    is_incoming = F.isnotnull("date")
    return (
        incoming.join(get_high_water_marks(stored_df), "symbol", "full")
        .groupBy("symbol", "max_date")
        .agg(
            F.count_if(is_incoming & is_after_high_water_mark()).alias("new_rows"),
            F.count_if(is_incoming & ~is_after_high_water_mark()).alias("skipped_rows"),
            F.greatest(F.max("date"), "max_date").alias("next_max_date"),
        )
    )


def _build_load_report(loaded: int, skipped: int, table_rows: int) -> LoadReport:
    report = LoadReport(loaded, skipped, table_rows)
    log.info(
        "Loaded %d rows and skipped %d; the table has %d",
        report.loaded,
        report.skipped,
        report.table_rows,
    )
    return report


def create_warehouse(spark: SparkSession, data_dir: str) -> FolderTable:
    """Create a warehouse table seeded with the stored history and its indicators."""
    return create_gold_table(
        read_stored_quotes(spark, data_dir), allocate_scratch_dir(spark, "warehouse")
    )


def build_incoming_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold dataset for the next load from the bronze input table."""
    return write_and_reload(
        with_indicators(read_silver_quotes(spark, data_dir)),
        allocate_scratch_dir(spark, "gold"),
    )


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append gold rows after each symbol's high-water mark, leaving history unchanged, and return the warehouse."""
    warehouse = create_warehouse(spark, data_dir)
    load_newer(warehouse, build_incoming_gold(spark, data_dir))
    return warehouse.read()


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all gold rows built from bronze and return the warehouse with each row's merge action."""
    warehouse = create_warehouse(spark, data_dir)
    gold = build_incoming_gold(spark, data_dir)
    before_df = warehouse.read()
    version = warehouse.version()
    write_checked(warehouse, gold)
    merged_df = warehouse.written_since(version)
    unchanged_df = before_df.join(merged_df, QUOTE_KEY, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    labelled_df = merged_df.join(
        before_df.select(*QUOTE_KEY, F.lit("updated").alias("action")),
        QUOTE_KEY,
        "left",
    )
    return unchanged_df.unionByName(labelled_df.fillna({"action": "inserted"}))


def warehouse_load_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, corrected and backfilled bronze quotes into the stored quotes and return the change set."""
    table = FolderTable(spark, allocate_scratch_dir(spark, "quotes"), QUOTE_TABLE)
    table.append(read_table(spark, data_dir, "stored_prices"))
    return load_changed(table, read_silver_quotes(spark, data_dir))


def incremental_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next load: each symbol's high-water mark and how many rows would be loaded or skipped."""
    return plan_load(*read_tables(spark, data_dir, "bronze_prices", "stored_prices"))


def warehouse_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored symbol's latest date, after which the next load starts."""
    return get_high_water_marks(read_table(spark, data_dir, "stored_prices"))
