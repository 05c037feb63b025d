"""Approximate nearest-neighbour search for each symbol's peers, by cosine similarity of return histories.

Symbols are clustered at two levels: into regions with distributed k-means, and into cells locally within each task.
There are about as many regions as cells per region, so both grow with the square root of the number of symbols.
A symbol searches its own region first and then the others. Pruning is per query: a region or cell is skipped only if
its centroid and radius prove that no member beats the current fifth-best peer by more than SIMILARITY_MARGIN. The
similarity at every rank is therefore within that margin of an exact search, and nearly all pairs are compared if the
histories form no clusters. Reported similarities are exact.

Query vectors are not replicated to the regions they search. Regions and queries are each stored once, as blocks, and
a task keeps only the top five peers per query while scanning regions.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.operators.blocks import (
    join_blocks,
    deserialize_blocks,
    materialize_blocks,
    serialize_block,
)
from quotemill.operators.history import compute_returns
from quotemill.operators.parsing import with_pushdown_barrier
from quotemill.operators.vectors import (
    BLOCK_CELLS,
    build_day_axis,
    iter_dense_blocks,
    pack_vectors,
    sum_over_blocks,
    to_dense,
)
from quotemill.sources.datasets import read_table
from quotemill.workspace import materialize

log = logging.getLogger(__name__)

N_PEERS = 5
MIN_RETURNS = 40
SIMILARITY_MARGIN = 0.05

SYMBOLS_PER_CELL = 100
MIN_REGIONS = 4
KMEANS_ITERATIONS = 3
# Large regions are hash-partitioned. Index partitions and query blocks hold fewer symbols when histories are long.
SYMBOLS_PER_PARTITION = 10_000
QUERIES_PER_TILE = 4_000
# For each query, the index partitions are spread over this many tasks, each of which returns at most five peers.
TASKS_PER_QUERY = 4

CANDIDATE_SCHEMA = "symbol string, peer string, similarity double"


@dataclass(frozen=True)
class Groups:
    """K-means clusters (regions or cells). Each row of `totals` holds a cluster's per-day sums, then its size."""

    totals: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, labels: np.ndarray, n_clusters: int) -> "Groups":
        """Aggregate the rows of a matrix into clusters by label."""
        membership = (labels == np.arange(n_clusters)[:, None]).astype(float)
        return cls(np.column_stack([membership @ matrix, membership.sum(axis=1)]))

    def lengths(self) -> np.ndarray:
        """Return the L2 norm of each cluster's sum vector, clamped to stay above zero."""
        return np.maximum(
            np.linalg.norm(self.totals[:, :-1], axis=1), np.finfo(float).tiny
        )

    def closeness(self, matrix: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each centroid (the cluster's L2-normalized mean)."""
        return matrix @ self.totals[:, :-1].T / self.lengths()

    def nearest(self, matrix: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid by cosine similarity."""
        return self.closeness(matrix).argmax(axis=1)

    def regrouped(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cluster totals after one iteration of spherical k-means."""
        return Groups.of(matrix, self.nearest(matrix), len(self.totals)).totals

    def angles(self, matrix: np.ndarray) -> np.ndarray:
        """Return the angle between each unit vector and each centroid. Days absent from all members may be omitted."""
        return np.arccos(np.clip(self.closeness(matrix), -1, 1))


def find_nearest_peers(
    quotes: DataFrame, cell_size: int = SYMBOLS_PER_CELL
) -> DataFrame:
    """Return five peers, ranked by similarity, for every symbol with at least 40 returns that are not all zero."""
    norm = F.sqrt(
        F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    vectors = materialize(
        with_pushdown_barrier(pack_vectors(compute_returns(quotes)), length=norm)
        .filter((F.size("days") >= MIN_RETURNS) & (F.col("length") > 0))
        .withColumn(
            "weights", F.transform("weights", lambda weight: weight / F.col("length"))
        )
        .select("symbol", "days", "weights", F.xxhash64("symbol").alias("ticket")),
        "unit-vectors",
    )
    n_symbols, n_entries = vectors.agg(F.count("*"), F.sum(F.size("days"))).first()
    if not n_symbols:
        return _rank_top_peers(
            quotes.sparkSession.createDataFrame([], CANDIDATE_SCHEMA)
        )
    days = build_day_axis(vectors)
    quantizer, regions = _cluster_vectors(
        vectors, days, max(math.isqrt(n_symbols // cell_size), MIN_REGIONS)
    )
    partition_size = min(
        SYMBOLS_PER_PARTITION, math.ceil(BLOCK_CELLS * n_symbols / n_entries)
    )
    partitions_per_region = np.maximum(
        np.ceil(regions.totals[:, -1] / partition_size), 1
    ).astype(np.int64)
    region_offsets = np.cumsum(partitions_per_region) - partitions_per_region
    partition_to_region = np.repeat(
        np.arange(len(partitions_per_region)), partitions_per_region
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, matrix in iter_dense_blocks(batches, days):
            region = quantizer.nearest(matrix)
            partition_ids = (
                region_offsets[region]
                + block["ticket"].to_numpy() % partitions_per_region[region]
            )
            angles = regions.angles(matrix)[np.arange(len(region)), region]
            yield block.append_column("home", pa.array(partition_ids)).append_column(
                "angle", pa.array(angles)
            )

    members = vectors.mapInArrow(
        assign_partitions, f"{vectors.schema.toDDL()}, home long, angle double"
    )
    members = materialize(members, "housed-vectors")
    max_angles = members.groupBy("home").agg(F.max("angle").alias("angle")).toArrow()
    nonempty_partitions = max_angles["home"].to_numpy()
    radii = _compute_radii(
        max_angles["angle"].to_numpy(),
        partition_to_region[nonempty_partitions],
        len(partitions_per_region),
    )
    centroids = regions.totals[:, :-1] / regions.lengths()[:, None]
    n_compared = quotes.sparkSession.sparkContext.accumulator(0)

    def search_own_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (part,) in deserialize_blocks(batches):
            local_queries = part.append_column(
                "fifth_best", pa.repeat(-math.inf, part.num_rows)
            ).sort_by("first_day")
            for queries in _split_query_blocks(local_queries.to_batches()):
                query_days = _get_distinct_days(queries)
                candidates, n_pairs = _search_partition(
                    queries, to_dense(queries, query_days), part, query_days
                )
                n_compared.add(n_pairs)
                yield from candidates.to_batches()

    def filter_cross_partition_queries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, matrix in iter_dense_blocks(batches, days):
            can_improve = (
                _similarity_upper_bound(matrix @ centroids.T, radii)
                > block["fifth_best"].to_numpy()[:, None] + SIMILARITY_MARGIN
            )
            is_other_partition = (
                block["home"].to_numpy()[:, None] != nonempty_partitions
            )
            yield block.filter(
                (
                    can_improve[:, partition_to_region[nonempty_partitions]]
                    & is_other_partition
                ).any(axis=1)
            )

    def search_other_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_peers_by_block = {}
        for part, queries in deserialize_blocks(batches):
            block_key = queries["symbol"][0].as_py()
            partition_id = part["home"][0].as_py()
            query_days = _get_distinct_days(queries)
            query_matrix = to_dense(queries, query_days)
            region = partition_to_region[partition_id]
            upper_bounds = _similarity_upper_bound(
                query_matrix @ centroids[region, np.searchsorted(days, query_days)],
                radii[region],
            )
            should_probe = (
                upper_bounds > queries["fifth_best"].to_numpy() + SIMILARITY_MARGIN
            ) & (queries["home"].to_numpy() != partition_id)
            if should_probe.any():
                candidates, n_pairs = _search_partition(
                    queries.filter(should_probe),
                    query_matrix[should_probe],
                    part,
                    query_days,
                )
                n_compared.add(n_pairs)
                top_peers_by_block[block_key] = _select_top_peers(
                    pa.concat_tables(
                        [top_peers_by_block.get(block_key, candidates[:0]), candidates]
                    )
                )
        for candidates in top_peers_by_block.values():
            yield from candidates.to_batches()

    members = members.select(
        "symbol", "days", "weights", "home", F.array_min("days").alias("first_day")
    )
    # Index partitions are compute-heavy for their size in bytes, so AQE must not coalesce them.
    by_partition = members.repartition(len(nonempty_partitions), "home").groupBy("home")
    index_partitions = materialize_blocks(
        by_partition.applyInArrow(
            lambda rows: _build_index_partition(rows, cell_size), "part binary"
        ),
        "parts",
    )
    local_peers = materialize(
        index_partitions.mapInArrow(search_own_partition, CANDIDATE_SCHEMA), "peers"
    )
    fifth_best = F.when(F.count("*") == N_PEERS, F.min("similarity")).alias(
        "fifth_best"
    )
    all_queries = members.join(
        local_peers.groupBy("symbol").agg(fifth_best), "symbol", "left"
    ).fillna({"fifth_best": -math.inf})
    remote_queries = materialize(
        all_queries.mapInArrow(filter_cross_partition_queries, all_queries.schema),
        "queries",
    )
    # Histories with similar start dates span few distinct days, which keeps each block's matrices narrow.
    remote_queries = remote_queries.repartitionByRange(
        math.ceil(n_symbols / QUERIES_PER_TILE), "first_day", "symbol"
    )
    query_blocks = materialize_blocks(
        remote_queries.mapInArrow(_serialize_query_blocks, "queries binary"),
        "query-blocks",
    )
    remote_peers = materialize(
        join_blocks(
            index_partitions.coalesce(TASKS_PER_QUERY), query_blocks
        ).mapInArrow(search_other_partitions, CANDIDATE_SCHEMA),
        "peers",
    )
    avg_comparisons = n_compared.value / n_symbols
    log.info(
        "Each of %d symbols met about %d others in %d regions",
        n_symbols,
        avg_comparisons,
        len(partitions_per_region),
    )
    return _rank_top_peers(local_peers.unionByName(remote_peers))


def _rank_top_peers(candidates: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer")
    ranked = candidates.select(
        "symbol",
        F.row_number().over(rank_window).alias("position"),
        "peer",
        "similarity",
    )
    return ranked.filter(F.col("position") <= N_PEERS)


def _cluster_vectors(
    vectors: DataFrame, days: np.ndarray, n_regions: int
) -> tuple[Groups, Groups]:
    """Run k-means from random seed vectors. Return the centroids used for assignment and the resulting regions."""
    seeds = to_dense(vectors.orderBy("ticket").limit(n_regions).toArrow(), days)
    regions = Groups.of(seeds, np.arange(len(seeds)), len(seeds))
    for _ in range(KMEANS_ITERATIONS):
        quantizer = regions
        regions = Groups(sum_over_blocks(vectors, days, regions.regrouped))
    return quantizer, regions


def _compute_radii(
    angles: np.ndarray, labels: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the maximum angle between each cluster's centroid and its members."""
    radii = np.zeros(n_clusters)
    np.maximum.at(radii, labels, angles)
    return radii


def _similarity_upper_bound(
    centroid_similarity: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each unit vector's similarity to any member within the angle `radii` of a centroid."""
    return np.cos(np.maximum(np.arccos(np.clip(centroid_similarity, -1, 1)) - radii, 0))


def _get_distinct_days(vectors: pa.Table) -> np.ndarray:
    return np.sort(pc.unique(pc.list_flatten(vectors["days"])).to_numpy())


def _build_index_partition(members: pa.Table, cell_size: int) -> pa.Table:
    """Serialize members as one block sorted by symbol, adding `cell`, `angle` to the cell's sum, and that sum's norm."""
    members = members.sort_by("symbol")
    matrix = to_dense(members, _get_distinct_days(members))
    labels = _assign_cells(matrix, cell_size)
    cells = Groups.of(matrix, labels, labels.max() + 1)
    angles = cells.angles(matrix)[np.arange(len(labels)), labels]
    for name, values in {
        "cell": labels,
        "angle": angles,
        "cell_length": cells.lengths()[labels],
    }.items():
        members = members.append_column(name, pa.array(values))
    return pa.table({"part": [serialize_block(members)]})


def _split_query_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split batches into even blocks of about QUERIES_PER_TILE rows, or fewer if that exceeds BLOCK_CELLS entries."""
    for batch in filter(len, batches):
        n_entries = len(batch["days"].flatten())
        n_blocks = max(
            round(batch.num_rows / QUERIES_PER_TILE), math.ceil(n_entries / BLOCK_CELLS)
        )
        rows_per_block = math.ceil(batch.num_rows / n_blocks)
        for start in range(0, batch.num_rows, rows_per_block):
            yield pa.table(batch.slice(start, rows_per_block))


def _serialize_query_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"queries": [serialize_block(queries)]})
        for queries in _split_query_blocks(batches)
    )


def _assign_cells(matrix: np.ndarray, cell_size: int) -> np.ndarray:
    """Assign each row to a cell with k-means, splitting large clusters so that no cell exceeds twice `cell_size`."""
    seeds = np.random.default_rng(0).choice(
        matrix, math.ceil(len(matrix) / cell_size), replace=False
    )
    clusters = Groups.of(seeds, np.arange(len(seeds)), len(seeds))
    for _ in range(KMEANS_ITERATIONS):
        clusters = Groups(clusters.regrouped(matrix))
    labels = clusters.nearest(matrix)
    index_in_cluster = (
        np.cumsum(labels == np.arange(len(seeds))[:, None], axis=1)[
            labels, np.arange(len(labels))
        ]
        - 1
    )
    return np.unique(
        labels + len(seeds) * (index_in_cluster // (2 * cell_size)), return_inverse=True
    )[1]


def _search_partition(
    queries: pa.Table, query_matrix: np.ndarray, part: pa.Table, days: np.ndarray
) -> tuple[pa.Table, int]:
    """Return each query's top peers in a partition that score at least its `fifth_best`, and the comparison count.

    `query_matrix` holds the dense query vectors over `days`, which must include every day present in any query.
    """
    index_matrix = to_dense(part, days)
    labels = part["cell"].to_numpy()
    fifth_best = queries["fifth_best"].to_numpy()
    own_rows = (
        pc.index_in(queries["symbol"], value_set=part["symbol"])
        .fill_null(-1)
        .to_numpy()
    )
    own_cells = np.where(own_rows < 0, -1, labels[own_rows])
    cell_norms = part["cell_length"].to_numpy()[np.unique(labels, return_index=True)[1]]
    centroid_similarity = (
        query_matrix
        @ Groups.of(index_matrix, labels, len(cell_norms)).totals[:, :-1].T
        / cell_norms
    )
    upper_bounds = _similarity_upper_bound(
        centroid_similarity,
        _compute_radii(part["angle"].to_numpy(), labels, len(cell_norms)),
    )
    nearest_cells = centroid_similarity.argmax(axis=1)
    n_compared = 0

    top_scores = np.full((len(query_matrix), N_PEERS), -np.inf)
    top_peers = np.zeros((len(query_matrix), N_PEERS), np.int64)
    # Probe the nearest cell first, since it raises the pruning threshold for all other cells.
    for is_first_pass in (True, False):
        for cell in range(len(cell_norms)):
            threshold = np.maximum(top_scores[:, -1], fifth_best)
            query_rows = np.flatnonzero(
                ((nearest_cells == cell) == is_first_pass)
                & (upper_bounds[:, cell] > threshold + SIMILARITY_MARGIN)
            )
            cell_rows = np.flatnonzero(labels == cell)
            n_compared += len(query_rows) * len(cell_rows)
            # When most queries are selected, multiplying the full matrix is faster than copying the subset.
            scores = (
                (query_matrix @ index_matrix[cell_rows].T)[query_rows]
                if 2 * len(query_rows) > len(query_matrix)
                else query_matrix[query_rows] @ index_matrix[cell_rows].T
            )
            self_matches = np.flatnonzero(own_cells[query_rows] == cell)
            scores[
                self_matches,
                np.searchsorted(cell_rows, own_rows[query_rows[self_matches]]),
            ] = -np.inf
            # Round so that identical histories tie exactly.
            meets_threshold = np.round(scores.max(axis=1), 12) >= threshold[query_rows]
            query_rows = query_rows[meets_threshold]
            scores = np.round(scores[meets_threshold], 12)
            merged_scores = np.hstack([top_scores[query_rows], scores])
            peer_ids = np.hstack(
                [top_peers[query_rows], np.broadcast_to(cell_rows, scores.shape)]
            )
            top_indices = np.lexsort((peer_ids, -merged_scores))[:, :N_PEERS]
            top_scores[query_rows], top_peers[query_rows] = np.take_along_axis(
                merged_scores, top_indices, 1
            ), np.take_along_axis(peer_ids, top_indices, 1)
    is_candidate = np.isfinite(top_scores) & (top_scores >= fifth_best[:, None])
    symbols = queries["symbol"].take(is_candidate.nonzero()[0])
    peer_ids = part["symbol"].take(top_peers[is_candidate])
    return (
        pa.table(
            {
                "symbol": symbols,
                "peer": peer_ids,
                "similarity": top_scores[is_candidate],
            }
        ),
        n_compared,
    )


def _select_top_peers(candidates: pa.Table) -> pa.Table:
    """Select the top peers per symbol from an Arrow table, keeping the same rows as `_rank_top_peers`."""
    candidates = candidates.sort_by(
        [("symbol", "ascending"), ("similarity", "descending"), ("peer", "ascending")]
    )
    symbol_codes = (
        candidates["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return candidates.filter(
        np.arange(len(symbol_codes)) - np.searchsorted(symbol_codes, symbol_codes)
        < N_PEERS
    )


def similar_symbols_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stored symbol's five closest peers by return history."""
    return find_nearest_peers(read_table(spark, data_dir, "stored_prices"))
