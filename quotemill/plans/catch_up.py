"""Backfill missed daily runs from saved responses.

All pending runs are computed in a single pass rather than sequentially. This works because a run's high-water mark
depends only on the latest date that earlier runs saw, not on which rows they loaded.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.functions.times import to_utc_date
from quotemill.operators.indicators import with_indicators
from quotemill.plans.bronze import flatten_files, good_quotes
from quotemill.plans.ingest import get_latest_payloads, with_verdict
from quotemill.plans.silver import to_silver
from quotemill.plans.warehouse import (
    is_after_high_water_mark,
    create_warehouse,
    write_checked,
)
from quotemill.schemas import DATE, GOLD_SCHEMA, QUOTE_KEY, build_schema
from quotemill.sources.datasets import read_table
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.tables import Table, TableSpec, partition_by_year
from quotemill.workspace import cached, materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

LOADED_ROWS = TableSpec(
    build_schema(GOLD_SCHEMA, run_date=DATE), QUOTE_KEY, partition_by_year("date")
)
FINISHED_RUNS = TableSpec(build_schema(run_date=DATE), ["run_date"])


def build_silver_per_run(responses: DataFrame) -> DataFrame:
    """Build the silver rows for each `run_date`, using only the files that run would have landed."""
    landed_files = get_latest_payloads(
        responses, with_verdict(responses), "run_date"
    ).select("run_date", "file_name", "body")
    return to_silver(good_quotes(flatten_files(landed_files), "run_date"), "run_date")


def get_rows_to_load(silver: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Return the gold rows each run would load if run sequentially. `high_water_marks` has `symbol` and `date`."""
    prior_runs_window = (
        Window.partitionBy("symbol")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_high_water_marks = (
        silver.groupBy("symbol", "run_date")
        .agg(F.max("date").alias("latest_seen"))
        .join(high_water_marks, "symbol", "left")
        .select(
            "symbol",
            "run_date",
            F.greatest("date", F.max("latest_seen").over(prior_runs_window)).alias(
                "max_date"
            ),
        )
    )
    gold = with_indicators(silver, "run_date")
    return (
        gold.join(run_high_water_marks, ["symbol", "run_date"])
        .filter(is_after_high_water_mark())
        .select(*LOADED_ROWS.schema.names)
    )


def catch_up(responses: DataFrame, warehouse: Table, journal_dir: str) -> DataFrame:
    """Backfill one run per unprocessed UTC date of `fetched_at`, and return all rows backfilled to date.

    Rows are written to the journal, then to the warehouse, and only then are their runs marked as finished. Retries
    are idempotent: after a failure between any two steps, the next attempt selects either the same rows or none.
    """
    spark = responses.sparkSession
    journal = FolderTable(spark, f"{journal_dir}/loaded_rows", LOADED_ROWS)
    finished_runs = FolderTable(spark, f"{journal_dir}/finished_runs", FINISHED_RUNS)
    # At most one row per calendar day, so it is safe to broadcast.
    finished_dates = F.broadcast(finished_runs.read())
    pending = responses.withColumn("run_date", to_utc_date("fetched_at")).join(
        finished_dates, "run_date", "left_anti"
    )

    with cached(build_silver_per_run(pending)) as silver:
        new_rows = materialize(
            get_rows_to_load(silver, warehouse.maximum("date", per="symbol")),
            "catch-up",
        )
    journal.upsert(new_rows)
    n_rows = write_checked(warehouse, new_rows, all_new=True)
    n_runs = finished_runs.append(pending.select("run_date").distinct())
    log.info("Caught up on %d runs and loaded %d rows", n_runs, n_rows)
    return journal.read()


def daily_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the saved responses against the stored history and return the rows loaded by each daily run."""
    responses = read_table(spark, data_dir, "quote_responses")
    return catch_up(
        responses,
        create_warehouse(spark, data_dir),
        allocate_scratch_dir(spark, "journal"),
    )
