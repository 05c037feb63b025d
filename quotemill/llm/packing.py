"""Pack tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents are split at the sequence length, and the pieces are hash-partitioned into groups of a fixed target size,
each packed by one task. Packing starts with the minimum number of bins that could hold the group's tokens.
Differencing balances the bins, and one more is added whenever the fullest still exceeds the capacity. The longest
pieces are halved only if that would exceed the padding limit, so most documents are not split.
"""

import bisect
import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import sizes_to_offsets
from quotemill.llm.vocabulary import ID_BYTES, Vocabulary
from quotemill.workspace import materialize

SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 2
MAX_PADDING_FRACTION = 0.01
GROUP_PIECES = 2048
# Duplicate rows hash to the same group. If more rows than this share an id, every row gets a surrogate key instead.
MAX_REPEATS = 256
# A sequence id stores the group id in its high bits and the index within the group in this many low bits.
WINDOW_BITS = 32
# One piece in this many is halved when whole pieces would need too much padding.
HALVE_ONE_IN = 8


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    max_padding: float = MAX_PADDING_FRACTION,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_id` and `pack` the result. A null or empty text yields only `eos_id`."""
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ids = F.concat(vocabulary.ids("text"), F.lit(eos_id.to_bytes(ID_BYTES, "little")))
    # There is at most about one token per byte, which bounds the piece count without tokenizing twice.
    return pack(
        docs.select("doc_id", ids.alias("ids")),
        capacity,
        max_padding,
        n_docs + (n_bytes or 0) // capacity,
    )


def pack(
    encoded: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING_FRACTION,
    n_pieces: int | None = None,
) -> DataFrame:
    """Pack rows of `doc_id` and binary `ids` into sequences of at most `capacity` tokens; other columns are ignored.

    Returns one row per piece: `doc_id`, `start` in its document, `length`, `doc_tokens`, `sequence_id`, `offset` in
    that sequence, and `ids`. Every token is in exactly one piece, and sequences have no gaps. Sequence ids are unique
    but not consecutive. Rows with null or empty `ids` produce no pieces; duplicates and rows with a null `doc_id` are
    packed normally. The result is independent of input order unless more than MAX_REPEATS rows share a `doc_id`.
    Pass an estimated piece count as `n_pieces` to save one pass over the data.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive and max_padding must not be negative."
        )
    docs = encoded.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("doc_tokens"),
    )
    hash_columns = ["doc_id", "start", "ids"]
    if (
        not docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") > MAX_REPEATS)
        .isEmpty()
    ):
        docs = materialize(
            docs.withColumn("number", F.monotonically_increasing_id()),
            "numbered-documents",
        )
        hash_columns = ["number", "start"]
    if n_pieces is None:
        n_pieces = (
            docs.agg(F.sum(F.ceil(F.col("doc_tokens") / capacity))).first()[0] or 0
        )
    starts = F.when(
        F.col("doc_tokens") > 0,
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity)),
    )
    ids = F.substring(
        "ids", (F.col("start") * ID_BYTES + 1).cast("int"), F.lit(capacity * ID_BYTES)
    )
    pieces = docs.withColumn("start", F.explode(starts)).withColumn("ids", ids)
    group_id = F.pmod(F.xxhash64(*hash_columns), F.lit(n_pieces // GROUP_PIECES + 1))
    columns_ddl = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns_ddl}"
    groups = pieces.withColumn("group", group_id).groupBy("group")
    return groups.applyInArrow(
        lambda table: _pack_group(table, capacity, max_padding), schema
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, `n_tokens`, `boundaries` (piece start offsets) and padded `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
    padded = F.rpad(
        ids, (length * ID_BYTES).cast("int"), F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("boundaries"),
        padded.alias("ids"),
    )


def partition_by_differencing(
    lengths: list[int], n_bins: int, capacity: float = math.inf
) -> list[list[int]] | None:
    """Partition the indices of `lengths` into at most `n_bins` bins with nearly equal total length.

    Each length starts as its own partial partition. The two most imbalanced partitions are merged, pairing the
    fullest bin of one with the emptiest of the other, until only one remains. Empty bins are not stored.
    Bin loads never decrease, so this returns None as soon as one exceeds `capacity`.
    """
    if max(lengths, default=0) > capacity:
        return None
    bin_items = [[idx] for idx in range(len(lengths))]
    heap = [(-length, idx, [(length, idx)]) for idx, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        overlap = max(len(first) + len(second) - n_bins, 0)
        bins, other_bins = (
            (first, second) if len(first) >= len(second) else (second, first)
        )
        new_bins = other_bins[overlap:]
        for i in range(overlap):
            (load, bin_id), (other_load, other_bin_id) = (
                first[i],
                second[overlap - 1 - i],
            )
            bin_items[bin_id] += bin_items[other_bin_id]
            new_bins.append((load + other_load, bin_id))
        del bins[:overlap]
        # Most merges add a single length, so avoid re-sorting all bins in that case.
        if len(new_bins) == 1:
            bisect.insort(bins, new_bins[0])
        else:
            bins += new_bins
            bins.sort()
        if bins[-1][0] > capacity:
            return None
        min_load = bins[0][0] if len(bins) == n_bins else 0
        heapq.heappush(heap, (min_load - bins[-1][0], partition_id, bins))
    return [bin_items[bin_id] for _, _, bins in heap for _, bin_id in bins]


def _find_min_bin_packing(
    lengths: list[int], capacity: int, max_padding: float
) -> list[list[int]] | None:
    """Return the packing with the fewest bins that differencing can find, or None if it needs too much padding."""
    min_bins = sum(lengths) / capacity
    for n_bins in range(
        math.ceil(min_bins), math.ceil(min_bins * (1 + max_padding)) + 1
    ):
        if (bins := partition_by_differencing(lengths, n_bins, capacity)) is not None:
            return bins
    return None


def _pack_group(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    order = pc.sort_indices(
        pieces,
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")],
    )
    ids = pieces["ids"].to_pylist()
    # Each segment is (length, row index of its piece, token offset within that piece).
    segments = [(len(ids[row]) // ID_BYTES, row, 0) for row in order.to_pylist()]
    while (
        bins := _find_min_bin_packing(
            [length for length, _, _ in segments], capacity, max_padding
        )
    ) is None:
        segments.sort(key=lambda segment: -segment[0])
        for i in range(math.ceil(len(segments) / HALVE_ONE_IN)):
            length, row, piece_offset = segments[i]
            if half := length // 2:
                segments[i] = (half, row, piece_offset)
                segments.append((length - half, row, piece_offset + half))

    packed_segments = [segments[i] for bin_items in bins for i in bin_items]
    lengths, rows, piece_offset = np.array(packed_segments, np.int64).T
    bin_ids = np.repeat(np.arange(len(bins)), [len(bin_items) for bin_items in bins])
    group_offsets = sizes_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "start": pieces["start"].to_numpy()[rows] + piece_offset,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(rows),
            "sequence_id": (pieces["group"][0].as_py() << WINDOW_BITS) + bin_ids,
            "offset": group_offsets - group_offsets[np.searchsorted(bin_ids, bin_ids)],
            "ids": [
                ids[row][start * ID_BYTES : (start + length) * ID_BYTES]
                for length, row, start in packed_segments
            ],
        }
    )
