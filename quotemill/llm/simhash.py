"""Near-duplicate detection using SimHash (Charikar, 2002) and a grid join on segment bit counts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segments' set-bit counts.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. The range join finds candidate points within the distance threshold, then
compares their fingerprints exactly.

A grid over all coordinates would have too many neighbouring cells to search. Instead, the coordinates are grouped into
bands, with one grid for each way of omitting `max_distance` bands. Points in range differ in at most that many bands,
so they share a cell in at least one grid and no match is missed. Fingerprints are deduplicated before the join, skewed
cells are split into tiles of bounded size, and each task emits a spanning forest instead of all matching pairs.
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    get_list_offsets,
    get_parent_indices,
    release_memory,
    slice_by_size,
)
from quotemill.llm.expressions import ascii_lower, null_to_empty, shingle_hashes
from quotemill.operators.components import component_roots
from quotemill.operators.skew import Lookup
from quotemill.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# Wider segments give fewer, less selective coordinates and therefore more points per cell.
SEGMENT_BITS = 2
N_SEGMENTS = FINGERPRINT_BITS // SEGMENT_BITS
# Refine the grids until a point has at most this many expected random collisions, without exceeding MAX_GRIDS.
CHANCE_CELL_MATES, MAX_GRIDS = 32, 128
TILE_SIDE = 512
HASH_BATCH_SIZE = 1 << 18


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each `doc_id` with the SimHash `fingerprint` of its full `text`.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased first. Text that
    is null or has no words gets fingerprint zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                np.diff(get_list_offsets(batch["hashes"])), HASH_BATCH_SIZE
            ):
                fingerprints = _majority_bits(batch["hashes"][rows])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "fingerprint": fingerprints}
                )
            release_memory()

    hashes = shingle_hashes(ascii_lower(null_to_empty("text")), shingle_words)
    hashed = docs.select(F.col("doc_id").cast("long"), hashes.alias("hashes"))
    return hashed.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Fingerprint documents and group them with `components`. Columns other than `doc_id` and `text` are ignored."""
    return components(compute_fingerprints(docs, shingle_words), max_distance)


def components(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint` with `component_id`, the minimum ID in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected. Duplicate rows are preserved. A row with a null
    ID or fingerprint has no edges and uses its own ID as its component ID.
    """
    if not 0 <= max_distance < N_SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {N_SEGMENTS - 1}.")
    fingerprints = materialize(
        fingerprints.select("doc_id", "fingerprint"), "simhashes"
    )
    nodes = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    nodes = materialize(nodes, "simhash-classes")
    roots = component_roots(_build_edges(nodes.drop("copies"), max_distance))
    duplicates = nodes.join(roots, "node", "left").filter(
        (F.col("copies") > 1) | F.col("parent").isNotNull()
    )
    root_lookup = Lookup(
        duplicates.select("fingerprint", F.coalesce("parent", "node").alias("root")),
        ["fingerprint"],
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return root_lookup.joined_to(fingerprints, "doc_id").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each connected component, preserving all columns.

    Rows that share an ID are treated as one document, and the row whose text sorts first is kept. Rows with a null ID
    are all kept.
    """
    by_id = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .dropna()
        .groupBy("doc_id")
    )
    keep_flags = by_id.agg(
        (F.min("component_id") == F.col("doc_id")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicate_lookup = Lookup(
        keep_flags.filter("not stays or n_rows > 1").drop("n_rows"), ["doc_id"]
    )
    rows = duplicate_lookup.joined_to(
        docs.select("doc_id", "text", F.struct("*").alias("row")), "text"
    )
    deduplicated = rows.filter(F.col("stays").isNull()).select("row")
    if not duplicate_lookup.rows.filter("stays").isEmpty():
        first_per_id = (
            rows.filter("stays")
            .groupBy("doc_id")
            .agg(F.min_by("row", null_to_empty("text")).alias("row"))
        )
        deduplicated = deduplicated.union(first_per_id.select("row"))
    return deduplicated.select("row.*")


def embed_fingerprint(fingerprint: Column) -> Column:
    """Embed a fingerprint as a point by replacing each segment with the unary encoding of its bit count.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """

    def encode_segment(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << SEGMENT_BITS) - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, shift
        )

    return reduce(
        lambda left, right: left.bitwiseOR(right),
        map(encode_segment, range(0, FINGERPRINT_BITS, SEGMENT_BITS)),
    )


def build_grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one bitmask per grid, as a signed long, selecting the bits that identify a point's cell."""
    collision_prob = math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
    n_bands = max_distance + 1
    while n_bands < N_SEGMENTS and math.comb(n_bands + 1, max_distance) <= MAX_GRIDS:
        expected_collisions = n_points * collision_prob ** (
            N_SEGMENTS * (1 - max_distance / n_bands)
        )
        if n_bands >= 2 * max_distance and expected_collisions <= CHANCE_CELL_MATES:
            break
        n_bands += 1
    segments = [
        ((1 << SEGMENT_BITS) - 1) << shift
        for shift in range(0, FINGERPRINT_BITS, SEGMENT_BITS)
    ]
    bands = [sum(segments[band::n_bands]) for band in range(n_bands)]
    masks = [
        sum(selected_bands)
        for selected_bands in itertools.combinations(bands, n_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Compute each hash list's bitwise majority by multiplying per-byte histograms by a byte-to-bits table."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    byte_cols = (
        hashes.flatten().to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8).T
    )
    bins = get_parent_indices(hashes) * 256
    bit_counts = [
        np.bincount(bins + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        @ byte_to_bits
        for byte in byte_cols
    ]
    is_majority = 2 * np.hstack(bit_counts) > np.diff(get_list_offsets(hashes))[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()


def _build_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Build edges from `node` to a smaller `parent`, with the same connected components as the full match graph."""
    masks = build_grid_masks(nodes.count(), max_distance)
    cells = [
        F.xxhash64(F.lit(grid), F.col("point").bitwiseAND(mask))
        for grid, mask in enumerate(masks)
    ]
    points = nodes.withColumn(
        "point", embed_fingerprint(F.col("fingerprint"))
    ).withColumn("cell", F.explode(F.array(*cells)))
    part_counts = points.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_SIDE).alias("parts")
    )
    points = (
        Lookup(part_counts.filter(F.col("parts") > 1), ["cell"])
        .joined_to(points, "fingerprint")
        .fillna({"parts": 1})
    )

    # A tile pairs two parts of a cell (`side` is -1 or 1), or one part with itself (`side` is 0).
    part_id = F.pmod(F.xxhash64("fingerprint"), "parts")
    tiled = points.withColumn(
        "other", F.expr("explode(sequence(0L, parts - 1))")
    ).select(
        F.xxhash64(
            "cell", F.least(part_id, "other"), F.greatest(part_id, "other")
        ).alias("tile"),
        F.signum(part_id - F.col("other")).cast("byte").alias("side"),
        "fingerprint",
        "node",
    )
    by_tile = (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .withColumn("point", embed_fingerprint(F.col("fingerprint")))
    )
    return by_tile.mapInArrow(
        lambda batches: _find_edges_in_tiles(batches, max_distance),
        "node long, parent long",
    )


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield _build_spanning_forest(rows[:last_tile_start], max_distance)
        pending_rows = rows[last_tile_start:]
    if pending_rows is not None:
        yield _build_spanning_forest(pending_rows, max_distance)


def _build_spanning_forest(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build a spanning forest from rows sorted by tile, comparing rows at increasing offsets in all tiles at once."""
    tiles = rows["tile"].to_numpy()
    sides = rows["side"].to_numpy()
    points, fingerprints = (
        rows[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    nodes, node_indices = np.unique(
        rows["node"].to_numpy().astype(np.int64), return_inverse=True
    )
    roots = np.arange(len(nodes))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    left = np.arange(len(rows))
    for offset in itertools.count(1):
        left = left[left + offset < tile_ends[left]]
        if not len(left):
            break
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        candidates = candidates[sides[candidates] * sides[candidates + offset] <= 0]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _merge_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add the edges from `left` to `right` and return the minimum node in each node's connected component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
