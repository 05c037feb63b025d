"""Plain Parquet datasets: the input tables and the layers that are fully refreshed on each run.

Replacing a dataset writes a new `snapshot-N` folder under its path, and readers use the latest one that has
Spark's `_SUCCESS` marker. Unlike an in-place overwrite, this never exposes a partial write to readers, and a
mistyped path cannot cause data loss.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.errors import MissingDataError
from quotemill.functions.times import to_utc_date
from quotemill.schemas import DATE, INPUT_SCHEMAS, TIMESTAMP, build_schema
from quotemill.sources import files

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
SNAPSHOT_PREFIX = "snapshot-"
GROUPS_PER_PARTITION = 16


@dataclass(frozen=True)
class LayerReport:
    """Row counts for a job that builds one layer from another."""

    rows_read: int
    rows_written: int
    rows_quarantined: int = 0


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def get_current_snapshot(spark: SparkSession, path: str) -> str | None:
    """Return the path of a dataset's latest committed snapshot, or None if there is none."""
    committed = (
        folder
        for folder in reversed(_list_snapshots(spark, path))
        if files.exists(spark, f"{folder}/_SUCCESS")
    )
    return next(committed, None)


def list_superseded_snapshots(spark: SparkSession, path: str) -> list[str]:
    """List the snapshots older than the current one. They can be expired once no job is reading them."""
    snapshots = _list_snapshots(spark, path)
    current = get_current_snapshot(spark, path)
    return snapshots[: snapshots.index(current)] if current in snapshots else []


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset's current snapshot, falling back to the Parquet file or folder at `path`.

    Raises MissingDataError if neither exists.
    """
    snapshot = get_current_snapshot(spark, path)
    return (
        spark.read.schema(schema).parquet(snapshot)
        if snapshot
        else _read_external_parquet(spark, path, schema)
    )


def stream_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return a streaming DataFrame over a single Parquet file, or recursively over all files arriving in a folder."""
    if files.is_file(spark, path):
        # The streaming file source requires a folder or a glob pattern.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Count rows during an action, without an extra pass. Read the result from `observation.get["rows"]`."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def regrouped(
    df: DataFrame, partition_column: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Rebalance rows before a partitioned write so that tasks write a small number of well-sized files.

    Each partition's rows are hashed into a few groups. Spark coalesces the small groups and splits the large ones.
    """
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(GROUPS_PER_PARTITION))
    return (
        df.withColumn("_group", salt)
        .hint("rebalance", partition_column, "_group")
        .drop("_group")
    )


def replace_dataset(df: DataFrame, path: str) -> int:
    """Write `df` as the current snapshot of the dataset at `path` and return the row count."""
    version = (
        max(files.list_entry_numbers(df.sparkSession, path, SNAPSHOT_PREFIX), default=0)
        + 1
    )
    df, observation = observe_row_count(df)
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{path}/{SNAPSHOT_PREFIX}{version}")
    return observation.get["rows"]


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Replace the dataset at `path` with `df` and read it back."""
    n_rows = replace_dataset(df, path)
    log.info("Wrote %d rows to %s", n_rows, path)
    return read_dataset(df.sparkSession, path, df.schema)


def log_preview(name: str, df: DataFrame) -> list[Row]:
    """Log the schema and the first ten rows, and return those rows."""
    preview = df.take(PREVIEW_ROWS)
    log.info(
        "%s: %s\n%s",
        name,
        df.schema.simpleString(),
        "\n".join(" | ".join(map(str, row)) for row in preview),
    )
    return preview


def _list_snapshots(spark: SparkSession, path: str) -> list[str]:
    return [
        f"{path}/{SNAPSHOT_PREFIX}{version}"
        for version in files.list_entry_numbers(spark, path, SNAPSHOT_PREFIX)
    ]


def _read_external_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read Parquet written by other tools. pandas stores dates as timestamps, so these are truncated to dates."""
    try:
        file_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise MissingDataError(f"There is no dataset at {path}.") from None
    declared_types = {field.name: field.dataType for field in schema}
    timestamp_columns = [
        name
        for name, dtype in declared_types.items()
        if dtype == DATE and file_types.get(name, "").startswith("timestamp")
    ]
    df = spark.read.schema(
        build_schema(**declared_types | dict.fromkeys(timestamp_columns, TIMESTAMP))
    ).parquet(path)
    return df.withColumns({name: to_utc_date(name) for name in timestamp_columns})
