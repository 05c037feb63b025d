"""Find pairs and clusters of symbols with highly correlated returns within a quarter.

The search must find every qualifying pair, with correlation computed over the pair's overlapping days.
Locality-sensitive hashing would miss pairs, and exact indexes cannot prune in roughly 60 dimensions, so the cost
is quadratic in the number of symbols per quarter. Work is distributed as tiles, each a pair of materialized blocks
of bounded size, so a symbol is shuffled once into its block rather than once per tile. Within a tile, a matrix
product filters out nearly all pairs, the rest are verified exactly, and only qualifying pairs are emitted as rows.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.blocks import (
    join_blocks,
    deserialize_blocks,
    materialize_blocks,
    serialize_block,
)
from quotemill.operators.components import component_roots
from quotemill.operators.history import compute_returns
from quotemill.operators.skew import Lookup, salted_join
from quotemill.operators.vectors import pack_vectors, to_dense
from quotemill.sources.datasets import read_table
from quotemill.workspace import materialize

MIN_CORRELATION = 0.9
MIN_SHARED_DAYS = 40

MIN_BLOCK_SYMBOLS = 1_000
MAX_BLOCK_SYMBOLS = 50_000
TILES_PER_CORE = 4

# Each task prefilters its blocks in chunks of rows and verifies the candidate pairs in batches.
CHUNKS_PER_BLOCK = 8
MAX_CHUNK_ROWS = 1_024
PAIRS_PER_BATCH = 4_096
# Well above the rounding error of the prefilter's float32 sums.
PREFILTER_TOLERANCE = 1e-3


class CorrelatedPairs(NamedTuple):
    """Qualifying pairs: lower and higher row index within the tile, overlapping day count and correlation."""

    first: np.ndarray
    second: np.ndarray
    n_days: np.ndarray
    correlation: np.ndarray


def find_correlated_pairs(
    quotes: DataFrame, block_size: int = MIN_BLOCK_SYMBOLS
) -> DataFrame:
    """Return each quarter's symbol pairs with a correlation of at least 0.9 over at least 40 overlapping returns."""
    schema = "quarter date, symbol_a string, symbol_b string, n_days long, correlation double"
    return _build_tiles(quotes, block_size).mapInArrow(_find_pairs_in_tiles, schema)


def find_correlation_clusters(
    quotes: DataFrame, block_size: int = MIN_BLOCK_SYMBOLS
) -> DataFrame:
    """Return each correlated symbol with its cluster ID (the cluster's first symbol), cluster size and degree.

    Tiles emit one row per connected symbol rather than per edge, so connected components stay cheap on large cliques.
    """
    schema = "quarter date, symbol string, parent string, n_links long"
    nodes = _build_tiles(quotes, block_size).mapInArrow(_find_clusters_in_tiles, schema)
    # A symbol only joins the per-tile components it belongs to, so it is enough to connect their roots.
    parents = F.sort_array(F.collect_set("parent")).alias("parents")
    linked = materialize(
        nodes.groupBy("quarter", "symbol").agg(
            F.sum("n_links").alias("n_links"), parents
        ),
        "links",
    )
    min_root = F.col("parents")[0]
    other_roots = F.slice("parents", 2, F.size("parents"))
    root_edges = linked.select(
        "quarter", F.explode(other_roots).alias("node"), min_root.alias("parent")
    )
    roots = Lookup(component_roots(root_edges, ["quarter"]), ["quarter", "node"])
    members = roots.joined_to(
        linked.select("quarter", "symbol", min_root.alias("node"), "n_links"), "symbol"
    )
    cluster = F.coalesce("parent", "node").alias("cluster")
    members = materialize(
        members.select("quarter", "symbol", cluster, "n_links"), "members"
    )
    cluster_sizes = members.groupBy("quarter", "cluster").agg(
        F.count("*").alias("cluster_size")
    )
    members_with_size = salted_join(
        members, cluster_sizes, ["quarter", "cluster"], spread_by="symbol"
    )
    return members_with_size.select(
        "quarter", "symbol", "cluster", "cluster_size", "n_links"
    )


def _build_tiles(quotes: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each quarter's symbols into blocks and return one row per block pair, including self-pairs.

    A block is read once per tile, so blocks grow beyond `block_size` once there are enough tiles for all cores.
    """
    packed = pack_vectors(
        compute_returns(quotes).withColumn("quarter", F.trunc("date", "quarter")),
        "quarter",
    )
    is_eligible = (F.size("days") >= MIN_SHARED_DAYS) & (
        F.array_min("weights") < F.array_max("weights")
    )
    vectors = materialize(packed.filter(is_eligible), "quarter-vectors")
    n_cores = quotes.sparkSession.sparkContext.defaultParallelism
    n_symbols = F.count("*")
    target_blocks = F.lit(math.isqrt(2 * TILES_PER_CORE * n_cores))
    n_blocks = F.greatest(
        F.least(F.ceil(n_symbols / block_size), target_blocks),
        F.ceil(n_symbols / MAX_BLOCK_SYMBOLS),
    )
    # One row per calendar quarter, so it is safe to broadcast.
    blocks_per_quarter = vectors.groupBy("quarter").agg(n_blocks.alias("n_blocks"))
    blocks = materialize_blocks(
        vectors.join(F.broadcast(blocks_per_quarter), "quarter")
        .select(
            "quarter",
            F.pmod(F.xxhash64("symbol"), "n_blocks").alias("block"),
            "symbol",
            "days",
            "weights",
        )
        .groupBy("quarter", "block")
        .applyInArrow(_serialize_block, "quarter date, block long, rows binary")
        .withColumn("quarter", F.unix_date("quarter")),
        "quarter-blocks",
        "quarter",
    )
    tiles = blocks.select(F.col("rows").alias("low"), F.col("rows").alias("high"))
    # Join each quarter separately so no task reads blocks from multiple quarters and a large quarter uses all cores.
    for (quarter,) in blocks.filter("block > 0").select("quarter").distinct().collect():
        quarter_blocks = blocks.filter(F.col("quarter") == quarter).select(
            "block", "rows"
        )
        low = quarter_blocks.toDF("low_block", "low")
        high = quarter_blocks.toDF("high_block", "high")
        tiles = tiles.union(
            join_blocks(low, high, F.col("low_block") < F.col("high_block")).select(
                "low", "high"
            )
        )
    return tiles


def _serialize_block(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "quarter": rows["quarter"][:1],
            "block": rows["block"][:1],
            "rows": [serialize_block(rows)],
        }
    )


def _deserialize_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per tile with the rows of its one or two blocks, sorted by symbol."""
    for low, high in deserialize_blocks(batches):
        yield (
            low
            if low["block"][0] == high["block"][0]
            else pa.concat_tables([low, high])
        ).sort_by("symbol")


def _find_pairs_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tile in _deserialize_tiles(batches):
        for first, second, n_days, correlation in _iter_correlated_pairs(tile):
            columns = {
                "quarter": tile["quarter"].take(first),
                "symbol_a": tile["symbol"].take(first),
                "symbol_b": tile["symbol"].take(second),
                "n_days": n_days,
                "correlation": correlation,
            }
            yield from pa.table(columns).to_batches()


def _find_clusters_in_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for tile in _deserialize_tiles(batches):
        roots = np.arange(tile.num_rows)
        degrees = np.zeros(tile.num_rows, np.int64)
        for first, second, _, _ in _iter_correlated_pairs(tile):
            degrees += np.bincount(
                np.concatenate([first, second]), minlength=tile.num_rows
            )
            roots = _merge_components(roots, first, second)
        columns = {
            "quarter": tile["quarter"],
            "symbol": tile["symbol"],
            "parent": tile["symbol"].take(roots),
        }
        yield from pa.table({**columns, "n_links": degrees}).filter(
            degrees > 0
        ).to_batches()


def _merge_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges (`first`, `second`) and return the lowest row index in each row's component."""
    while (roots[first] != roots[second]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[first], roots[second]),
            np.minimum(roots[first], roots[second]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _iter_correlated_pairs(tile: pa.Table) -> Iterator[CorrelatedPairs]:
    """Yield a tile's qualifying pairs in small batches so a clique of identical series cannot exhaust task memory."""
    returns = to_dense(
        tile,
        np.sort(pc.unique(pc.list_flatten(tile["days"])).to_numpy()),
        missing=np.nan,
    )
    block_ids = tile["block"].to_numpy()
    low, high = block_ids.min(), block_ids.max()
    low_chunks, high_chunks = (
        _chunk_by_date_range(returns, np.flatnonzero(block_ids == k))
        for k in (low, high)
    )
    chunk_pairs = (
        combinations_with_replacement(low_chunks, 2)
        if low == high
        else product(low_chunks, high_chunks)
    )
    for a, b in chunk_pairs:
        candidates = _prefilter_pairs(returns[a], returns[b])
        i, j = np.divmod(
            np.flatnonzero(np.triu(candidates, 1) if a is b else candidates), len(b)
        )
        for start in range(0, len(i), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            pairs = _verify_candidates(
                returns, *np.sort([a[i[batch]], b[j[batch]]], axis=0)
            )
            if len(pairs.first):
                yield pairs


def _chunk_by_date_range(returns: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split row indices into chunks of symbols with similar date ranges to keep the prefilter bound tight."""
    present = ~np.isnan(returns[rows])
    sort_order = np.lexsort(
        [present.sum(axis=1), present[:, ::-1].argmax(axis=1), present.argmax(axis=1)]
    )
    chunks = np.array_split(
        rows[sort_order], max(CHUNKS_PER_BLOCK, math.ceil(len(rows) / MAX_CHUNK_ROWS))
    )
    return [chunk for chunk in chunks if len(chunk)]


def _standardize_returns(returns: np.ndarray) -> np.ndarray:
    """Center each row and scale it to unit norm, filling missing days with 0. Constant rows become all zeros."""
    present = ~np.isnan(returns)
    mean = np.sum(returns, axis=1, where=present) / np.maximum(present.sum(axis=1), 1)
    centered = np.where(present, returns - mean[:, None], 0)
    has_variance = np.fmin.reduce(returns, axis=1) < np.fmax.reduce(returns, axis=1)
    return (
        centered
        / np.where(has_variance, np.linalg.norm(centered, axis=1), np.inf)[:, None]
    )


def _prefilter_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return a candidate mask over all row pairs of `a` and `b`, with no false negatives.

    With no missing days, correlation is the dot product of the standardized rows. If one row is missing m days that
    account for a fraction E of the other's sum of squares, dropping them reduces that row's variance by E, and
    re-centering on the 40 or more overlapping days reduces it by at most another E * m / 40. For a pair that meets
    the threshold t, the dot product is therefore below t by at most E * (t + (t + 1/2) * m / 40) per side. This
    correction is also a sum over days, so it is computed in the same matrix product.
    """
    days = ~np.isnan(a).all(axis=0) & ~np.isnan(b).all(axis=0)
    if days.sum() < MIN_SHARED_DAYS:
        return np.zeros((len(a), len(b)), bool)
    u = _standardize_returns(a[:, days])
    v = _standardize_returns(b[:, days])
    (gaps_a, correction_a), (gaps_b, correction_b) = _compute_missing_day_correction(
        a[:, days]
    ), _compute_missing_day_correction(b[:, days])
    left = np.hstack([u, u[:, gaps_b] ** 2, correction_a], dtype=np.float32)
    right = np.hstack([v, correction_b, v[:, gaps_a] ** 2], dtype=np.float32)
    return left @ right.T >= MIN_CORRELATION - PREFILTER_TOLERANCE


def _compute_missing_day_correction(
    returns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of days with gaps and, on those days, each row's coefficients for the paired row's squares."""
    missing = np.isnan(returns)
    factor = (
        MIN_CORRELATION
        + (MIN_CORRELATION + 0.5) * missing.sum(axis=1, keepdims=True) / MIN_SHARED_DAYS
    )
    gaps = missing.any(axis=0)
    return gaps, missing[:, gaps] * factor


def _verify_candidates(
    returns: np.ndarray, first: np.ndarray, second: np.ndarray
) -> CorrelatedPairs:
    """Compute exact correlations from the raw returns on overlapping days and return the qualifying pairs."""
    overlap = ~np.isnan(returns[first] + returns[second])
    u, v = (
        _standardize_returns(np.where(overlap, returns[rows], np.nan))
        for rows in (first, second)
    )
    n_days = overlap.sum(axis=1)
    correlation = np.minimum((u * v).sum(axis=1), 1)
    qualifies = (n_days >= MIN_SHARED_DAYS) & (correlation >= MIN_CORRELATION)
    return CorrelatedPairs(
        first[qualifies], second[qualifies], n_days[qualifies], correlation[qualifies]
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs for each quarter in `stored_prices`."""
    return find_correlated_pairs(read_table(spark, data_dir, "stored_prices"))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbols in `stored_prices` into connected components of each quarter's correlation graph."""
    return find_correlation_clusters(read_table(spark, data_dir, "stored_prices"))
