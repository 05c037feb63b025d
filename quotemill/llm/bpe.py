"""BPE encoding via a table of the corpus's distinct words, and decoding via the piece table.

Merging is the expensive part of BPE, so it runs once per distinct word in the corpus. The ids are then joined back to
each word's position. Word frequencies are heavily skewed, so the join is split in two: the most frequent words, up to
a byte budget, are broadcast and joined map-side, while occurrences of the remaining words, none of which can be a hot
key, go through a shuffle join. The join strategy never affects a word's ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    SLICE_BYTES,
    build_list_array,
    join_by_indices,
    sizes_to_offsets,
    get_list_offsets,
    split_batches,
    unpack_binary,
)
from quotemill.llm.vocabulary import ID_TYPE, Vocabulary, split_words
from quotemill.workspace import materialize

BROADCAST_BYTES = 32 << 20
# Broadcast overhead per word beyond its text and ids, and the number of buckets per doubling of occurrences per byte.
BYTES_PER_WORD, GRADES_PER_DOUBLING = 12, 16
# Until rare words are joined back, each word is stored as a base-128 varint: its rank among common words, or 0 if rare.
RANK_DIGITS, DIGIT_BITS = 4, 7


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct `word` in the `text` column with its `occurrences` and packed `ids`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="text"):
            words, word_indices = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "word": words,
                    "n": np.bincount(word_indices.flatten(), minlength=len(words)),
                }
            )

    @F.arrow_udf("binary")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.word_encoder(), batches)

    counts = docs.select("text").mapInArrow(count_words, "word string, n long")
    words = counts.groupBy("word").agg(F.sum("n").alias("occurrences"))
    return materialize(words.withColumn("ids", encode_words("word")), "words")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    broadcast_bytes: int = BROADCAST_BYTES,
    *,
    decoded: bool = False,
) -> DataFrame:
    """Return one row of `doc_id` and packed `ids` per input row of `doc_id` and `text`; other columns are ignored.

    The ids match the tokenizer's output for the whole text, without added special tokens. A null or blank text has
    no ids. Rows with a null or duplicate `doc_id` are encoded like any other. If `decoded` is set, a `decoded` column
    holds the same result as `decode`, without needing a second Python worker per task.
    """
    words = build_word_table(docs, vocabulary)
    is_common = _should_broadcast(words, broadcast_bytes)
    ranked = (
        words.filter(is_common)
        .toArrow()
        .sort_by([("occurrences", "descending"), ("word", "ascending")])
    )
    common_words = docs.sparkSession.sparkContext.broadcast(
        ranked.select(["word", "ids"]).combine_chunks()
    )
    texts = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text"
    )
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"

    # Splitting the texts once for each side of the join is cheaper than materializing the split texts.
    doc_ranks = texts.mapInArrow(
        lambda batches: _encode_word_ranks(batches, common_words),
        f"{key_ddl}, ranks binary",
    )
    rare_words = texts.mapInArrow(
        lambda batches: _extract_rare_words(batches, common_words),
        f"{key_ddl}, words array<string>",
    )
    occurrences = rare_words.select(
        "key", F.posexplode("words").alias("position", "word")
    )
    occurrences = occurrences.join(words.filter(~is_common), "word")
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    joined = doc_ranks.join(
        occurrences.groupBy("key").agg(ordered_ids.alias("rare_ids")), "key", "left"
    )
    pieces = vocabulary.pieces() if decoded else None
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary{', decoded string' * decoded}"
    return joined.mapInArrow(
        lambda batches: _resolve_word_ranks(batches, common_words, pieces), schema
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed ids into space-separated pieces, including special tokens, as the tokenizer itself does.

    The piece table is bounded by the vocabulary size, so each task looks up ids in its own copy without a shuffle.
    Unknown ids are dropped, as in an inner join. Null or empty input decodes to an empty string.
    """
    pieces = vocabulary.pieces()

    @F.arrow_udf("string")
    def join_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_join_pieces(values, pieces) for values in split_batches(batches))

    return join_pieces(ids)


def _join_pieces(ids: pa.Array, pieces: pa.Table) -> pa.Array:
    offsets, token_ids = unpack_binary(ids, ID_TYPE)
    matches = pc.index_in(token_ids, pieces["id"])
    match_offsets = sizes_to_offsets(matches.is_valid().to_numpy(zero_copy_only=False))
    return join_by_indices(
        pieces["piece"].combine_chunks(),
        build_list_array(match_offsets[offsets], matches.drop_null()),
        " ",
    )


def _should_broadcast(words: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the words with the most occurrences per byte that fit within `max_bytes`.

    Words are grouped into a few hundred buckets. A word that occurs once is cheaper to shuffle than to broadcast.
    """
    size = F.octet_length("word").cast("long") + F.octet_length("ids") + BYTES_PER_WORD
    is_repeated = F.col("occurrences") > 1
    bucket = F.floor(F.log2(F.col("occurrences") / size) * GRADES_PER_DOUBLING)
    bucket_sizes = (
        words.filter(is_repeated)
        .groupBy(bucket.alias("grade"))
        .agg(F.sum(size).alias("size"))
        .toArrow()
    )
    bucket_sizes = bucket_sizes.sort_by([("grade", "descending")])
    excluded_buckets = bucket_sizes["grade"].to_numpy()[
        np.cumsum(bucket_sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        is_repeated & (bucket > int(excluded_buckets[0]))
        if len(excluded_buckets)
        else is_repeated
    )


def _lookup_word_ranks(
    batches: Iterator[pa.RecordBatch], common_words: Broadcast
) -> Iterator[tuple]:
    """For each slice, yield the keys, the distinct words, each text's word indices, and each word's rank (0 if rare)."""
    for batch in split_batches(batches, column="text"):
        words, word_indices = split_words(batch["text"])
        matches = pc.index_in(common_words.value["word"], words).combine_chunks()
        ranks = np.zeros(len(words), np.int32)
        ranks[matches.drop_null()] = (
            pc.indices_nonzero(matches.is_valid()).to_numpy() + 1
        )
        yield batch["key"], words, word_indices, ranks


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], common_words: Broadcast
) -> Iterator[pa.RecordBatch]:
    for keys, words, word_indices, ranks in _lookup_word_ranks(batches, common_words):
        flat_indices = word_indices.flatten().to_numpy()
        rare_positions = np.flatnonzero(ranks[flat_indices] == 0)
        rare_words = build_list_array(
            np.searchsorted(rare_positions, get_list_offsets(word_indices)),
            words.take(flat_indices[rare_positions]),
        )
        yield pa.record_batch({"key": keys, "words": rare_words})


def _encode_word_ranks(
    batches: Iterator[pa.RecordBatch], common_words: Broadcast
) -> Iterator[pa.RecordBatch]:
    for keys, _, word_indices, ranks in _lookup_word_ranks(batches, common_words):
        yield pa.record_batch(
            {
                "key": keys,
                "ranks": join_by_indices(_encode_varints(ranks), word_indices, b""),
            }
        )


def _resolve_word_ranks(
    batches: Iterator[pa.RecordBatch], common_words: Broadcast, pieces: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    common_ids = common_words.value["ids"].combine_chunks().cast(pa.binary())
    for batch in split_batches(batches, SLICE_BYTES // 8, "ranks"):
        offsets, ranks = _decode_varints(batch["ranks"])
        rare_ids = batch["rare_ids"].flatten().cast(pa.binary())
        indices = ranks - 1
        indices[ranks == 0] = len(common_ids) + np.arange(len(rare_ids))
        ids = join_by_indices(
            pa.concat_arrays([common_ids, rare_ids]),
            build_list_array(offsets, indices),
            b"",
        )
        encoded = pa.record_batch({"doc_id": batch["key"].field("doc_id"), "ids": ids})
        yield (
            encoded
            if pieces is None
            else encoded.append_column("decoded", _join_pieces(ids, pieces))
        )


def _encode_varints(ranks: np.ndarray) -> pa.Array:
    """Encode each rank as a little-endian base-128 varint. The high bit of each byte is the continuation bit."""
    shifted = ranks[:, None] >> (DIGIT_BITS * np.arange(RANK_DIGITS))
    digit_mask = (shifted > 0) | (np.arange(RANK_DIGITS) == 0)
    digits = np.where(shifted > 127, shifted | 128, shifted).astype(np.uint8)[
        digit_mask
    ]
    offsets = sizes_to_offsets(digit_mask.sum(axis=1)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(ranks), [None, pa.py_buffer(offsets), pa.py_buffer(digits)]
    )


def _decode_varints(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values of concatenated varints. Return the per-value offsets and the flattened integers."""
    offsets, digits = unpack_binary(values, "u1")
    ends = np.flatnonzero(digits < 128)
    lengths = np.diff(ends, prepend=-1)
    numbers = digits[ends].astype(np.int64)
    for lookback in range(1, RANK_DIGITS):
        incomplete = np.flatnonzero(lengths > lookback)
        numbers[incomplete] = (numbers[incomplete] << DIGIT_BITS) | (
            digits[ends[incomplete] - lookback] & 127
        )
    return np.searchsorted(ends, offsets), numbers
