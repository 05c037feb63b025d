"""Approximate nearest neighbour search by inner product, using a k-means tree with a calibrated probe count.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Pilot queries are answered by brute
force, and the number of leaves to probe is increased until they reach the target recall. Each query then traverses
the tree in best-bin-first order and is routed to the blocks of rows that contain its leaves. Blocks have a fixed
size, so a large leaf spans many of them. A hot block is replicated once per `lane`, a salt bucket of its queries.

Pruning depends on the data: clustered vectors need only a few leaves, while pure noise needs most of them.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.batches import sizes_to_offsets, get_parent_indices
from quotemill.llm.kmeans_tree import KMeansTree
from quotemill.operators.skew import Lookup
from quotemill.session import get_shuffle_partitions
from quotemill.workspace import materialize

log = logging.getLogger(__name__)

BLOCK_ROWS, MIN_BLOCKS = 8192, 8
LANE_QUERIES, QUERIES_AT_ONCE = 4096, 256
MIN_SAMPLES_PER_LEAF = 16
EXPANSION_FACTOR = 1.1
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, leaf int"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree, the indexed rows (`vec_id`, `embedding`, `leaf`), and the row count per node."""

    tree: KMeansTree
    rows: DataFrame
    sizes: np.ndarray


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    *,
    leaf_rows: int = 64,
    branching: int = 16,
    sample_rows: int = 50_000,
    pilots: int = 256,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs need a long `vec_id` and an `embedding`; other columns are ignored. A query never matches its own id
    and gets all candidates if there are fewer than `k`. Ties are broken by id. Rows with a null id are dropped, as are
    vectors that are null, all zero, contain a null or non-finite value, or differ from the most common dimension.
    Rows are deduplicated by id, keeping the greatest vector. The tree is fitted on about `sample_rows` vectors, and
    `recall` is measured on at most `pilots` queries sampled by hash.
    """
    vectors = materialize(_clean_vectors(vectors), "vectors")
    modal_dim = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if modal_dim is None:
        return vectors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    has_valid_dim = F.size("embedding") == modal_dim["length"]
    queries = materialize(
        _clean_vectors(queries)
        .filter(has_valid_dim)
        .withColumnRenamed("vec_id", "query_id"),
        "queries",
    )
    index = build_index(
        vectors.filter(has_valid_dim),
        modal_dim["count"],
        k,
        leaf_rows,
        branching,
        sample_rows,
    )
    return search(
        index, queries, k, calibrate_probe_count(index, queries, k, recall, pilots)
    )


def build_index(
    vectors: DataFrame,
    n_rows: int,
    k: int,
    leaf_rows: int,
    branching: int,
    sample_rows: int,
) -> TreeIndex:
    """Fit the tree and assign rows to leaves. Among identical vectors, only the `k` + 1 lowest ids can be returned."""
    sampled_rows = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)) < sample_rows
    ).unionByName(vectors.limit(1))
    sample = _to_matrix(sampled_rows.toArrow().sort_by("vec_id")["embedding"])
    tree = KMeansTree.fit(
        sample, max(leaf_rows * len(sample) / n_rows, MIN_SAMPLES_PER_LEAF), branching
    )

    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(_to_matrix(embeddings)))

    # Spark also applies this limit in each task before the shuffle, so a heavily duplicated vector does not cause skew.
    ranked = vectors.withColumn(
        "copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    )
    assigned = ranked.filter(F.col("copy") <= k + 1).select(
        "vec_id", "embedding", assign_leaf("embedding").alias("leaf")
    )
    rows = materialize(assigned, "vector-index")
    counts = rows.groupBy("leaf").count().toArrow()
    sizes = np.zeros(len(tree.children), np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return TreeIndex(tree, rows, sizes)


def calibrate_probe_count(
    index: TreeIndex, queries: DataFrame, k: int, recall: float, pilots: int
) -> int:
    """Return the number of leaves to probe for the pilot queries to reach the target `recall`."""
    pilot_queries = (
        queries.orderBy(F.xxhash64("query_id"), "query_id").limit(pilots).toArrow()
    )
    if not len(pilot_queries):
        return 1

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(pilot_queries, pa.table(batch), k).to_batches()

    ground_truth = (
        _rank_top_k(index.rows.mapInArrow(brute_force_search, CANDIDATE_SCHEMA), k)
        .select("query_id", "leaf")
        .toArrow()
    )
    query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    probes_needed = np.zeros(len(ground_truth), int)
    for query_id, query in zip(
        pilot_queries["query_id"].to_pylist(), _to_matrix(pilot_queries["embedding"])
    ):
        leaf_ranks = {
            leaf: rank for rank, leaf in enumerate(index.tree.best_bins(query), 1)
        }
        probes_needed[query_ids == query_id] = [
            leaf_ranks[leaf] for leaf in leaves[query_ids == query_id]
        ]
    n_probes = 1
    while (probes_needed <= n_probes).sum() < min(recall, 1) * len(probes_needed):
        n_probes = math.ceil(n_probes * EXPANSION_FACTOR)
    log.info(
        "Visiting %d of %d leaves reaches a recall of %.2f",
        n_probes,
        np.count_nonzero(index.sizes),
        recall,
    )
    return n_probes


def search(index: TreeIndex, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    """Return the top `k` rows from each query's first `n_probes` leaves, probing more if candidates are too few."""
    tree = index.tree
    leaf_offsets = sizes_to_offsets(index.sizes)
    block_rows = min(BLOCK_ROWS, math.ceil(leaf_offsets[-1] / MIN_BLOCKS))

    # Leaves are laid out contiguously and split into blocks. The layout has one row per tree node, so its size is bounded.
    layout = pa.table(
        {
            "leaf": np.arange(len(index.sizes)),
            "start": leaf_offsets[:-1],
            "size": index.sizes,
        }
    )
    position = F.col("start") + F.pmod(F.xxhash64("vec_id", "leaf"), F.col("size"))
    rows = index.rows.join(
        F.broadcast(queries.sparkSession.createDataFrame(layout)), "leaf"
    )
    rows = rows.select(
        "vec_id", "embedding", "leaf", F.floor(position / block_rows).alias("block")
    )

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), QUERIES_AT_ONCE):
                yield _route_queries(
                    batch.slice(start, QUERIES_AT_ONCE),
                    tree,
                    leaf_offsets.tolist(),
                    block_rows,
                    n_probes,
                    k,
                )

    stops_ddl = "stops array<struct<block: long, leaves: array<int>>>"
    # Tree traversal is expensive relative to a query's size in bytes, so repartition even a small input for parallelism.
    repartitioned = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "query_id"
    )
    routed = materialize(
        repartitioned.mapInArrow(
            route_batches, f"{queries.schema.toDDL()}, {stops_ddl}"
        ),
        "routes",
    )
    routes = routed.select("query_id", "embedding", F.inline("stops"))
    salt_counts = Lookup(
        routes.groupBy("block").agg(F.ceil(F.count("*") / LANE_QUERIES).alias("lanes")),
        ["block"],
    )
    routes = salt_counts.joined_to(routes, "query_id", "inner").withColumn(
        "lane", F.pmod(F.xxhash64("query_id"), "lanes")
    )
    rows = salt_counts.joined_to(rows, "vec_id", "inner").withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    cogrouped = (
        routes.drop("lanes")
        .groupBy("block", "lane")
        .cogroup(rows.drop("lanes").groupBy("block", "lane"))
    )
    candidates = cogrouped.applyInArrow(
        lambda block_queries, block: _search_block(block_queries, block, k),
        CANDIDATE_SCHEMA,
    )
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    rows = rows.filter(
        F.col("vec_id").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _route_queries(
    queries: pa.RecordBatch,
    tree: KMeansTree,
    leaf_offsets: list[int],
    block_rows: int,
    n_probes: int,
    k: int,
) -> pa.RecordBatch:
    """Append a `stops` column listing each query's target blocks and the leaves to probe in each block."""
    routes = []
    for query in _to_matrix(queries["embedding"]):
        leaves_by_block = defaultdict(list)
        n_candidates = 0
        for rank, leaf in enumerate(tree.best_bins(query), 1):
            start = leaf_offsets[leaf]
            end = leaf_offsets[leaf + 1]
            n_candidates += end - start
            for block in range(start // block_rows, (end - 1) // block_rows + 1):
                leaves_by_block[block].append(leaf)
            if rank >= n_probes and n_candidates > k:
                break
        routes.append(list(leaves_by_block.items()))
    target_type = pa.struct([("block", pa.int64()), ("leaves", pa.list_(pa.int32()))])
    return queries.append_column("stops", pa.array(routes, pa.list_(target_type)))


def _search_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` rows within its `leaves`, or across all rows if that column is absent."""
    column_names = ["query_id", "vec_id", "score", "leaf"]
    results = [
        pa.table(
            [np.zeros(0, dtype) for dtype in ("i8", "i8", "f8", "i4")], column_names
        )
    ]
    if not len(rows):
        return results[0]
    rows = rows.sort_by("leaf")
    ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_matrix(rows["embedding"])
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        batch = queries.slice(start, QUERIES_AT_ONCE)
        query_ids = batch["query_id"].to_numpy()
        query_vectors = _to_matrix(batch["embedding"])
        if "leaves" in batch.column_names:
            scores = _score_in_leaves(
                query_vectors, batch["leaves"].combine_chunks(), vectors, leaves
            )
        else:
            scores = query_vectors @ vectors.T
        scores[query_ids[:, None] == ids] = -np.inf
        query_idx, row_idx, exact_scores = _select_top_k(
            scores, query_vectors, vectors, ids, k
        )
        results.append(
            pa.table(
                [query_ids[query_idx], ids[row_idx], exact_scores, leaves[row_idx]],
                column_names,
            )
        )
    return pa.concat_tables(results)


def _score_in_leaves(
    query_vectors: np.ndarray,
    query_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    parent_idx = get_parent_indices(query_leaves)
    probed_leaves = query_leaves.flatten().to_numpy()
    for leaf, start, size in zip(
        *np.unique(leaves, return_index=True, return_counts=True)
    ):
        query_idx = parent_idx[probed_leaves == leaf]
        scores[query_idx, start : start + size] = (
            query_vectors[query_idx] @ vectors[start : start + size].T
        )
    return scores


def _select_top_k(
    scores: np.ndarray,
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple:
    """Return the query indices, row indices and scores of each query's top `k` matches.

    Matrix multiplication may round identical pairs differently, so scores near or above the cutoff are recomputed in a fixed order.
    """
    kth = max(len(vectors) - k, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    cutoffs = np.partition(scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero((scores >= cutoffs[:, None]) & (scores > -np.inf))
    exact_scores = sum(
        query_vectors[query_idx, dim] * vectors[row_idx, dim]
        for dim in range(vectors.shape[1])
    )
    order = np.lexsort((ids[row_idx], -exact_scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], exact_scores[top_k]
