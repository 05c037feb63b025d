"""Staging, fact and mart views over the warehouse, and their data quality tests."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.indicators import with_indicators
from quotemill.plans.silver import read_stored_quotes
from quotemill.plans.warehouse import build_incoming_gold, load_newer, create_warehouse
from quotemill.schemas import GOLD_SCHEMA, QUOTE_KEY
from quotemill.session import clone_session
from quotemill.sources.folder_table import FolderTable
from quotemill.sources.jdbc import JdbcTable
from quotemill.sources.tables import Table
from quotemill.workspace import materialize, create_scratch_database

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A view that selects columns from its upstream model, with not-null and unique-key constraints to test."""

    name: str
    columns: Sequence[str]
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()

    @property
    def view(self) -> str:
        """The model's unqualified view name."""
        return f"{self.name}_daily_prices"

    def view_in(self, database: str | None) -> str:
        """Return the view name, qualified with `database` if one is given."""
        return f"{database}.{self.view}" if database else self.view


# Mart columns, in the order dashboards expect.
MART_COLUMNS = [
    "symbol",
    "date",
    "close",
    "daily_return_pct",
    "moving_avg_7",
    "moving_avg_20",
    "rolling_volatility_20",
    "volume",
    "volume_avg_20",
    "price_change",
]

STAGING = Model(
    "staging",
    GOLD_SCHEMA.names,
    not_null=["symbol", "date", "close", "volume"],
    unique=QUOTE_KEY,
)
FACT = Model(
    "fact", GOLD_SCHEMA.names, not_null=["symbol", "date", "close"], unique=QUOTE_KEY
)
MART = Model("mart", MART_COLUMNS)
MODELS = (STAGING, FACT, MART)


def publish_models(
    spark: SparkSession,
    warehouse: Table,
    database: str | None = None,
    models: Sequence[Model] = MODELS,
) -> None:
    """Create or replace the models as persistent views that reflect subsequent loads.

    For a folder table, the views are created in the Spark catalog, in `database` or the current database. For a JDBC
    table, they are created in that table's database, with temporary views of the same names in this session.
    """
    if isinstance(warehouse, JdbcTable):
        warehouse.replace_views({model.view: model.columns for model in models})
        _create_views(spark, "TEMPORARY VIEW", warehouse.view_name(), models)
        return
    for model in models:
        # A temporary view with the same name would shadow the catalog view.
        spark.catalog.dropTempView(model.view)
    _create_views(spark, "VIEW", warehouse.view_name(), models, database)


def _create_views(
    spark: SparkSession,
    view_type: str,
    source: str,
    models: Sequence[Model],
    database: str | None = None,
) -> None:
    """Create a chain of views, each selecting from the previous one. Views are stored as SQL and resolved on read."""
    for model in models:
        view = model.view_in(database)
        spark.sql(
            f"CREATE OR REPLACE {view_type} {view} AS SELECT {', '.join(model.columns)} FROM {source}"
        )
        source = view


def run_model_tests(
    spark: SparkSession, database: str | None = None, models: Sequence[Model] = MODELS
) -> DataFrame:
    """Run the declared tests on the published views and return one row per test. Failures are reported, not raised.

    Models are simple projections, so those sharing a unique key are tested in a single scan of the first one's view.
    """
    models_by_key = defaultdict(list)
    for model in models:
        if model.not_null or model.unique:
            models_by_key[tuple(model.unique)].append(model)
    reports = [
        _run_tests_for_key(spark.table(group[0].view_in(database)), key, group)
        for key, group in models_by_key.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def _run_tests_for_key(
    df: DataFrame, key: Sequence[str], models: Sequence[Model]
) -> DataFrame:
    not_null_columns = sorted({name for model in models for name in model.not_null})
    null_counts = [
        F.count_if(F.isnull(name)).alias(f"null_{name}") for name in not_null_columns
    ]
    counts_by_key = df.groupBy(*key).agg(F.count("*").alias("n_rows"), *null_counts)
    results = []
    for model in models:
        tests = [
            ("not_null", name, F.coalesce(F.sum(f"null_{name}"), F.lit(0)))
            for name in model.not_null
        ]
        if key:
            tests.append(("unique", ",".join(key), F.count_if(F.col("n_rows") > 1)))
        results += [
            F.struct(F.lit(model.name), F.lit(test), F.lit(column), count)
            for test, column, count in tests
        ]
    totals = counts_by_key.agg(F.array(*results).alias("results"))
    report = totals.select(
        F.inline("results").alias("model", "test", "column_name", "failures")
    )
    return report.withColumn("passed", F.col("failures") == 0)


def failed_tests(spark: SparkSession, database: str | None = None) -> list[str]:
    """Run the tests, log each result and return the names of failed tests. Collects only one row per declared test."""
    failed = []
    for model, test, column, failures, passed in run_model_tests(
        spark, database
    ).collect():
        name = f"{test}({column}) on {model}"
        log.log(
            logging.INFO if passed else logging.WARNING,
            "Test %s: %d failures",
            name,
            failures,
        )
        if not passed:
            failed.append(name)
    return failed


def _publish_history_models(spark: SparkSession, data_dir: str) -> None:
    """Publish the models as temporary views directly over the stored history. Unused indicator columns are pruned."""
    with_indicators(read_stored_quotes(spark, data_dir)).createOrReplaceTempView(
        "stored_daily_prices"
    )
    _create_views(spark, "TEMPORARY VIEW", "stored_daily_prices", MODELS)


def warehouse_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging, fact and mart views over the warehouse and return the mart, which dashboards read."""
    database = create_scratch_database(spark, "models")
    publish_models(spark, create_warehouse(spark, data_dir), database)
    return spark.table(MART.view_in(database))


def mart_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mart row per symbol, as read by a dashboard after another session runs an incremental load."""
    publish_session = clone_session(spark)
    load_session = clone_session(spark)
    database = create_scratch_database(spark, "models")
    warehouse = create_warehouse(publish_session, data_dir)
    publish_models(publish_session, warehouse, database)

    mart_view = MART.view_in(database)
    before_load = materialize(
        spark.table(mart_view).groupBy("symbol").agg(F.count("*").alias("rows_before")),
        "mart-sizes",
    )
    load_newer(
        FolderTable(load_session, warehouse.path, warehouse.spec),
        build_incoming_gold(load_session, data_dir),
    )
    latest = F.max_by(F.struct(*MART_COLUMNS[1:]), "date").alias("latest")
    after_load = (
        spark.table(mart_view)
        .groupBy("symbol")
        .agg(F.count("*").alias("rows_after"), latest)
    )
    joined = after_load.join(before_load, "symbol", "left").fillna({"rows_before": 0})
    return joined.select("symbol", "rows_before", "rows_after", "latest.*")


def warehouse_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 14 columns of the stored history through the staging and fact views."""
    _publish_history_models(spark, data_dir)
    return spark.table(FACT.view)


def warehouse_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null and unique-key tests on the models built over the stored history."""
    _publish_history_models(spark, data_dir)
    return run_model_tests(spark)
