"""Tests for k-means tree nearest neighbour search, using brute-force search as the reference."""

from math import inf, nan

import numpy as np
import pytest

from quotemill.llm import neighbours
from quotemill.llm.kmeans_tree import KMeansTree
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def search_neighbours(spark, rows, **options):
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    return collect_sorted_rows(
        neighbours.find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), **options
        )
    )


def compute_recall(spark, embeddings, **options):
    embeddings = embeddings.astype(np.float32).astype(float)
    results = search_neighbours(spark, enumerate(embeddings.tolist()), **options)
    hit_counts = []
    for query_id in range(0, len(embeddings), 20):
        scores = (embeddings * embeddings[query_id]).sum(axis=1)
        scores[query_id] = -inf
        query_results = [row for row in results if row[0] == query_id]
        assert [row[1] for row in query_results] == list(range(1, 21))
        assert query_results == sorted(query_results, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_results] == pytest.approx(
            [scores[row[2]] for row in query_results], abs=1e-9
        )
        hit_counts.append(
            len(
                {row[2] for row in query_results}
                & set(np.argsort(-scores, kind="stable")[:20])
            )
        )
    return np.mean(hit_counts) / 20


def test_meets_recall_target_beyond_pilot_queries_for_random_unnormalized_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 64)
    rng = np.random.default_rng(0)
    assert (
        compute_recall(
            spark,
            rng.standard_normal((4_000, 32)) * rng.uniform(0.2, 3, (4_000, 1)),
            pilots=50,
        )
        >= 0.9
    )


def test_probes_few_leaves_for_clustered_data_and_ranks_duplicates_by_id(spark, caplog):
    rng = np.random.default_rng(1)
    embeddings = rng.standard_normal((60, 32))[
        rng.integers(60, size=6_000)
    ] + 0.2 * rng.standard_normal((6_000, 32))
    embeddings[::3] = embeddings[0]
    with caplog.at_level("INFO", neighbours.log.name):
        assert compute_recall(spark, embeddings, sample_rows=3_000) >= 0.9
    n_probes, n_leaves, _ = caplog.records[-1].args
    assert n_probes <= n_leaves / 10


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [nan, 1],
        [inf, 1],
        [-inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 7]),
        (2, [2, 7]),
        (1, [-1, 0]),
        (None, [9, 9]),
    ]
    rows += [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    assert search_neighbours(spark, rows) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "alone", "no-queries"],
)
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    assert search_neighbours(spark, rows) == []


def test_traversal_yields_every_leaf_once():
    sample = np.random.default_rng(2).standard_normal((500, 4))
    tree = KMeansTree.fit(sample, leaf_size=10, branching=3)
    assert sorted(tree.best_bins(sample[0])) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert set(tree.leaves_of(sample)) <= set(tree.best_bins(sample[0]))
