"""End-to-end daily pipeline: landed files to bronze, silver, gold, the warehouse, its models and their tests."""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotemill.errors import BadInputError
from quotemill.plans.bronze import build_bronze
from quotemill.plans.gold import build_gold
from quotemill.plans.ingest import IngestReport, land_responses
from quotemill.plans.models import MART, failed_tests, publish_models
from quotemill.plans.silver import build_silver
from quotemill.plans.warehouse import load_newer, create_warehouse
from quotemill.schemas import GOLD_SCHEMA, QUOTE_SCHEMA
from quotemill.sources import files
from quotemill.sources.datasets import LayerReport, read_dataset, read_table
from quotemill.sources.landing import read_landing_folder
from quotemill.sources.tables import Table
from quotemill.workspace import create_scratch_database, allocate_scratch_dir

log = logging.getLogger(__name__)

MAX_RETRIES = 2


@dataclass(frozen=True)
class Lake:
    """A data lake directory with methods to build its bronze, silver, gold and quarantine datasets."""

    spark: SparkSession
    root: str

    def land(
        self, responses: DataFrame, landing_dir: str, strict: bool = False
    ) -> IngestReport:
        """Land the latest accepted response per symbol, storing receipts and rejected responses in the lake."""
        return land_responses(responses, landing_dir, f"{self.root}/ingest", strict)

    def build_bronze(
        self, landed_files: DataFrame, strict: bool = False
    ) -> LayerReport:
        """Rebuild the bronze dataset from rows of `file_name` and `body`."""
        return build_bronze(
            landed_files,
            f"{self.root}/bronze",
            f"{self.root}/quarantine/bronze",
            strict,
        )

    def build_silver(self) -> LayerReport:
        """Rebuild the silver dataset from bronze."""
        bronze = read_dataset(self.spark, f"{self.root}/bronze", QUOTE_SCHEMA)
        return build_silver(
            bronze, f"{self.root}/silver", f"{self.root}/quarantine/silver"
        )

    def build_gold(self) -> LayerReport:
        """Rebuild the gold dataset from silver."""
        return build_gold(self.spark, f"{self.root}/silver", f"{self.root}/gold")

    def read_gold(self) -> DataFrame:
        """Read the full gold dataset."""
        return read_dataset(self.spark, f"{self.root}/gold", GOLD_SCHEMA)


@dataclass(frozen=True)
class RunResult:
    """Result of a pipeline run: row counts per stage, failed tests, and the mart after the load."""

    stages: dict[str, dict[str, int]]
    failed_tests: list[str]
    mart: DataFrame

    @property
    def passed(self) -> bool:
        """Whether all tests passed. A failed test does not roll back the load."""
        return not self.failed_tests


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run that executes stages in order and stops at the first one that fails after any retries.

    Completed stages are checkpointed under `run_id`, so a rerun resumes after the last completed stage.
    Models over a folder-backed warehouse are published to the catalog's `database` (default: the current one).
    """

    lake: Lake
    warehouse: Table
    run_id: str
    strict: bool = False
    retry_delay_seconds: float = 0.0
    database: str | None = None

    def execute(self, landed_files: DataFrame) -> RunResult:
        """Run all stages on rows of `file_name` and `body`, re-raising a stage's error once it cannot be retried."""
        spark = self.lake.spark
        write_stages = {
            "bronze": lambda: self.lake.build_bronze(landed_files, self.strict),
            "silver": self.lake.build_silver,
            "gold": self.lake.build_gold,
            "load": lambda: load_newer(self.warehouse, self.lake.read_gold()),
        }
        counts = {
            name: self._run_once(name, stage) for name, stage in write_stages.items()
        }

        # These two stages rerun on resume: the catalog may be new, and tests must check the table's current state.
        self._with_retries(
            "models", lambda: publish_models(spark, self.warehouse, self.database)
        )
        log.info(
            "Stage models finished: each shows %d rows", counts["load"]["table_rows"]
        )
        failed = self._with_retries("tests", lambda: failed_tests(spark, self.database))
        log.info("Stage tests finished: %d failed", len(failed))
        log.info("Run %s %s", self.run_id, "failed" if failed else "passed")
        return RunResult(counts, failed, spark.table(MART.view_in(self.database)))

    def execute_from_responses(
        self, responses: DataFrame, landing_dir: str
    ) -> RunResult:
        """Ingest the quote service's responses, then run the remaining stages on the entire landing directory."""
        counts = self._run_once(
            "ingest", lambda: self.lake.land(responses, landing_dir, self.strict)
        )
        result = self.execute(read_landing_folder(self.lake.spark, landing_dir))
        return replace(result, stages={"ingest": counts, **result.stages})

    def _run_once(self, name: str, stage: Callable[[], Any]) -> dict[str, int]:
        spark = self.lake.spark
        checkpoint_path = f"{self.lake.root}/runs/{self.run_id}/{name}.json"
        if files.exists(spark, checkpoint_path):
            counts = files.read_json(spark, checkpoint_path)
            log.info("Stage %s had finished before: %s", name, counts)
            return counts
        counts = asdict(self._with_retries(name, stage))
        files.create_json(spark, checkpoint_path, counts)
        log.info("Stage %s finished: %s", name, counts)
        return counts

    def _with_retries(
        self, name: str, stage: Callable[[], Any], retries: int = MAX_RETRIES
    ) -> Any:
        log.info("Stage %s started", name)
        try:
            return stage()
        except Exception as error:
            if retries == 0 or isinstance(error, BadInputError):
                log.error("Stage %s failed; run %s stops", name, self.run_id)
                raise
            log.warning("Stage %s failed and will be tried again: %s", name, error)
        time.sleep(self.retry_delay_seconds)
        return self._with_retries(name, stage, retries - 1)


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the landed files against the stored history and return the mart."""
    lake = Lake(spark, allocate_scratch_dir(spark, "lake"))
    warehouse = create_warehouse(spark, data_dir)
    run = DailyRun(
        lake,
        warehouse,
        run_id="daily",
        database=create_scratch_database(spark, "models"),
    )
    return run.execute(read_table(spark, data_dir, "landed_files")).mart
