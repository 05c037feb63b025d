"""Tests for sequence packing: lossless round trips, padding overhead and Karmarkar-Karp differencing."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from quotemill.llm import packing
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

ENCODED_SCHEMA = "doc_id long, ids binary"


def serialize_token_ids(*token_ids):
    return np.array(token_ids, "<u4").tobytes()


def concat_contiguous_pieces(pieces_df, key_col, position_col):
    """Concatenate the token IDs for each value of `key_col`, asserting that the pieces are contiguous."""
    ids_by_key = {}
    for key, group in groupby(
        collect_sorted_rows(pieces_df, key_col, position_col, "length", "ids"),
        key=lambda row: row[0],
    ):
        _, positions, lengths, ids = zip(*group)
        assert list(positions) == [0, *accumulate(lengths)][:-1]
        assert [4 * length for length in lengths] == [
            len(part) for part in ids
        ] and min(lengths) > 0
        ids_by_key[key] = b"".join(ids)
    return ids_by_key


def test_every_token_is_packed_once(spark, vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 500)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *[generate_text(seed, seed * 7 % 900) for seed in range(400)],
    ]
    pieces_df = packing.pack_documents(
        with_conflicting_columns(make_docs_df(spark, texts)), vocabulary
    ).cache()
    expected = [
        serialize_token_ids(
            *tokenizer.encode(text or "", add_special_tokens=False).ids, 2
        )
        for text in texts
    ]
    assert concat_contiguous_pieces(pieces_df, "doc_id", "start") == dict(
        enumerate(expected)
    )
    assert set(collect_sorted_rows(pieces_df, "doc_id", "doc_tokens")) == {
        (n, len(ids) // 4) for n, ids in enumerate(expected)
    }
    lengths = [
        len(ids) // 4
        for ids in concat_contiguous_pieces(pieces_df, "sequence_id", "offset").values()
    ]
    assert max(lengths) <= 4096 and np.mean(lengths) >= 0.97 * 4096
    pieces_df.unpersist()


@pytest.mark.parametrize(("max_padding", "n_sequences"), [(0.01, 104), (1.0, 200)])
def test_splits_documents_only_when_padding_would_exceed_limit(
    spark, max_padding, n_sequences
):
    encoded_df = make_df(
        spark,
        ENCODED_SCHEMA,
        [(doc_id, serialize_token_ids(*range(51))) for doc_id in range(200)],
    )
    pieces_df = packing.pack(encoded_df, capacity=100, max_padding=max_padding)
    assert (
        n_sequences - 2
        <= len(concat_contiguous_pieces(pieces_df, "sequence_id", "offset"))
        <= n_sequences
    )
    assert set(concat_contiguous_pieces(pieces_df, "doc_id", "start").values()) == {
        serialize_token_ids(*range(51))
    }
    assert collect_sorted_rows(pieces_df) == collect_sorted_rows(
        packing.pack(encoded_df.repartition(3), 100, max_padding)
    )


def test_preserves_duplicate_rows_and_skips_rows_without_tokens(spark):
    rows = [
        (1, serialize_token_ids(7)),
        (1, serialize_token_ids(7)),
        (None, serialize_token_ids(8)),
        (2, None),
        (3, b""),
    ]
    assert collect_sorted_rows(
        packing.pack(make_df(spark, ENCODED_SCHEMA, rows)), "ids"
    ) == [
        (serialize_token_ids(7),),
        (serialize_token_ids(7),),
        (serialize_token_ids(8),),
    ]
    assert (
        packing.assemble_sequences(
            packing.pack(make_df(spark, ENCODED_SCHEMA, []))
        ).collect()
        == []
    )


def test_heavily_duplicated_row_does_not_skew_group_sizes(spark):
    pieces_df = packing.pack(
        make_df(spark, ENCODED_SCHEMA, [(None, serialize_token_ids(7))] * 10_000)
    )
    group_sizes = Counter(
        sequence_id >> packing.WINDOW_BITS
        for (sequence_id,) in collect_sorted_rows(pieces_df, "sequence_id")
    )
    assert (
        group_sizes.total() == 10_000
        and max(group_sizes.values()) < 1.2 * packing.GROUP_PIECES
    )


@pytest.mark.parametrize(("n_tokens", "n_padding"), [(3, 5), (4, 0), (8, 0)])
def test_pads_sequence_unless_length_is_power_of_two(spark, n_tokens, n_padding):
    pieces_df = packing.pack(
        make_df(
            spark,
            ENCODED_SCHEMA,
            [(doc_id, serialize_token_ids(5)) for doc_id in range(n_tokens)],
        ),
        capacity=8,
    )
    [sequence] = packing.assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    assert (sequence.boundaries, sequence.ids) == (
        list(range(n_tokens)),
        serialize_token_ids(*[5] * n_tokens, *[9] * n_padding),
    )


def test_differencing_matches_dense_reference_implementation():
    rng = random.Random(5)
    for n_windows in (1, 2, 3, 10, 70):
        lengths = [rng.randrange(1, 10**9) for _ in range(60)]
        partials = [[0] * (n_windows - 1) + [length] for length in lengths]
        while len(partials) > 1:
            partials.sort(key=lambda loads: loads[-1] - loads[0])
            partials.append(
                sorted(map(sum, zip(partials.pop(), reversed(partials.pop()))))
            )
        windows = packing.partition_by_differencing(lengths, n_windows)
        assert sorted(
            sum(lengths[piece] for piece in window) for window in windows
        ) == list(filter(None, partials[0]))


def test_differencing_avoids_quadratic_comparisons():
    call_counts = Counter()

    class ComparisonCountingInt(int):
        def __lt__(self, other):
            call_counts["less"] += 1
            return super().__lt__(other)

    assert (
        len(
            packing.partition_by_differencing(
                [ComparisonCountingInt(length) for length in range(1, 1_001)], 1_000
            )
        )
        == 1_000
    )
    assert call_counts["less"] < 20_000


def test_differencing_returns_none_only_when_capacity_is_exceeded():
    lengths = [8, 7, 6, 5, 4]
    assert packing.partition_by_differencing(
        lengths, 2, capacity=16
    ) == packing.partition_by_differencing(lengths, 2)
    assert packing.partition_by_differencing(lengths, 2, capacity=15) is None
