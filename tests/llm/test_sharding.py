"""Tests for the two-pass shuffle: permutation distribution, randomness and output files."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quotemill.llm.sharding import (
    fisher_yates_position,
    shuffle_into_shards,
    write_shards,
)
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)


def make_doc_ids_df(spark, n_rows):
    return spark.range(n_rows).select(F.col("id").alias("doc_id"))


def assert_shards_contiguous_and_balanced(sharded_df, n_rows, n_shards):
    shard_sizes = [len(part) for part in np.array_split(range(n_rows), n_shards)]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard, n in enumerate(shard_sizes) for slot in range(n)
    ]


def test_fisher_yates_position_matches_in_place_shuffle(spark):
    position = fisher_yates_position(F.col("id"), F.lit(200), F.lit(1))
    rows = collect_sorted_rows(
        spark.range(200).select(
            "id", F.pmod(F.xxhash64(F.lit(1), "id"), F.col("id") + 1), position
        )
    )
    items = list(range(200))
    for step, swap_index, _ in rows:
        items[step], items[swap_index] = items[swap_index], items[step]
    assert [row[2] for row in rows] == [items.index(item) for item in range(200)]


def test_bucket_permutations_are_uniformly_distributed(spark):
    positions = [
        fisher_yates_position(F.lit(start), F.lit(4), F.col("id")) for start in range(4)
    ]
    counts = Counter(map(tuple, spark.range(12_000).select(*positions).collect()))
    assert len(counts) == 24 and all(400 < count < 600 for count in counts.values())


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_doc_ids_df(spark, 3_001)
    sharded_df = shuffle_into_shards(docs_df, 7, bucket_rows=50)
    assert_shards_contiguous_and_balanced(sharded_df, 3_001, 7)
    assert "Python" not in get_physical_plan(sharded_df)
    baseline_rows = collect_sorted_rows(sharded_df)
    assert baseline_rows == collect_sorted_rows(
        shuffle_into_shards(docs_df.repartition(3), 7, bucket_rows=50)
    )
    reseeded_rows = collect_sorted_rows(
        shuffle_into_shards(docs_df, 7, seed=1, bucket_rows=50)
    )
    correlations = np.corrcoef(
        np.hstack([baseline_rows, np.array(reseeded_rows)[:, 1:]]).T
    )
    assert np.abs(correlations - np.eye(5)).max() < 0.08


@pytest.mark.parametrize("n_rows", [0, 1, 23, 24, 25])
def test_small_inputs_fill_lowest_numbered_shards_first(spark, tmp_path, n_rows):
    assert_shards_contiguous_and_balanced(
        write_shards(make_doc_ids_df(spark, n_rows), str(tmp_path / "shards"), 24),
        n_rows,
        24,
    )


def test_preserves_all_rows_and_spreads_duplicates_across_shards(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
        *[(None, "copy")] * 300,
        *[(100 + n, "x") for n in range(600)],
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    sharded_df = shuffle_into_shards(docs_df, 5, bucket_rows=20)
    assert sharded_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(sharded_df, "doc_id", "text")) == Counter(rows)
    assert_shards_contiguous_and_balanced(sharded_df, len(rows), 5)
    assert (
        max(
            Counter(
                collect_sorted_rows(sharded_df.filter("text = 'copy'"), "shard")
            ).values()
        )
        < 100
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(make_doc_ids_df(spark, 6_000), str(tmp_path / "shards"), 3)
    for shard in range(3):
        paths = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(2_000))
