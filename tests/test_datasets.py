"""Tests for atomic dataset replacement and temporary directories for intermediate results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotemill.errors import MissingDataError
from quotemill.schemas import QUOTE_SCHEMA
from quotemill.sources.datasets import (
    read_dataset,
    replace_dataset,
    list_superseded_snapshots,
)
from quotemill.workspace import materialize, get_checkpoint_dir, temporary_folders
from tests.builders import (
    at,
    make_bar,
    make_df,
    inject_first_attempt_failures,
    write_tables,
)
from tests.comparing import collect_sorted_rows


def test_reading_missing_or_empty_dataset_raises(spark, tmp_path):
    for path in (tmp_path / "absent", tmp_path):
        with pytest.raises(MissingDataError):
            read_dataset(spark, str(path), QUOTE_SCHEMA)


def test_replace_dataset_is_atomic(spark, tmp_path):
    path = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not part of the dataset")
    old_df = make_df(spark, QUOTE_SCHEMA, [make_bar("A", 0, 1.0)])
    new_df = make_df(spark, QUOTE_SCHEMA, [make_bar("B", 0, 2.0)])
    assert replace_dataset(old_df, path) == 1

    with pytest.raises(Exception, match="lost"):
        replace_dataset(
            new_df.repartition(2).withColumn(
                "close", F.raise_error("lost").cast("double")
            ),
            path,
        )
    assert collect_sorted_rows(
        read_dataset(spark, path, QUOTE_SCHEMA)
    ) == collect_sorted_rows(old_df)
    assert list_superseded_snapshots(spark, path) == []

    replace_dataset(new_df, path)
    assert collect_sorted_rows(
        read_dataset(spark, path, QUOTE_SCHEMA)
    ) == collect_sorted_rows(new_df)
    assert f"{path}/snapshot-1" in list_superseded_snapshots(spark, path)
    assert unrelated_file.exists()


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    quotes = make_df(
        spark, QUOTE_SCHEMA, [make_bar("A", offset, 1.0) for offset in range(12)]
    ).repartition(2)
    assert replace_dataset(inject_first_attempt_failures(quotes), str(tmp_path)) == 12
    assert collect_sorted_rows(
        read_dataset(spark, str(tmp_path), QUOTE_SCHEMA)
    ) == collect_sorted_rows(quotes)


def test_reading_parquet_file_converts_timestamps_to_dates(spark, tmp_path):
    write_tables(
        tmp_path, {"bronze_prices": [("A", at(-13 * 3_600), 1.0, 1.0, 1.0, 1.0, 5)]}
    )
    quotes = read_dataset(spark, str(tmp_path / "bronze_prices.parquet"), QUOTE_SCHEMA)
    assert quotes.schema == QUOTE_SCHEMA
    assert collect_sorted_rows(quotes, "date") == [(at(0).date(),)]


def test_temporary_folders_removes_only_directories_created_in_context(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_df = materialize(spark.range(3), "earlier")
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_folders(spark):
        materialize(spark.range(3), "inside")
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert existing_df.count() == 3
