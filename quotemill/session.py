"""Spark session creation and configuration helpers.

No job depends on the session's time zone or ANSI mode, so any session works; `build_session` only adds
performance tuning defaults.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window functions and parsing are CPU-intensive per byte, so small shuffles should still use several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Landed files are small. At the default open cost of 4 MB per file, a task would read only 32 of them.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming queries run the same plans in every micro-batch; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "quotemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `DEFAULT_SPARK_CONF`, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings that shares only storage and the catalog with `spark`."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
