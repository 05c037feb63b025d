"""Tests for SimHash fingerprints and connected components against brute-force reference implementations."""

import random
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quotemill.llm import simhash
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
        )
    )


def brute_force_components(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        (min_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def test_fingerprint_bits_are_set_by_strict_majority(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "four words tie often",
        *[generate_text(seed, seed) for seed in range(30)],
    ]
    assert collect_sorted_rows(
        simhash.compute_fingerprints(make_docs_df(spark, texts))
    ) == list(enumerate(map(brute_fingerprint, texts)))


@pytest.mark.parametrize(
    ("max_distance", "tile_side"), [(3, simhash.TILE_SIDE), (3, 16), (0, 16), (5, 64)]
)
def test_components_match_brute_force_on_chains_clusters_and_duplicates(
    spark, monkeypatch, max_distance, tile_side
):
    monkeypatch.setattr(simhash, "TILE_SIDE", tile_side)
    rng = random.Random(7)

    def flip_random_bits(bits, n_flips):
        return reduce(xor, [1 << bit for bit in rng.sample(range(64), n_flips)], bits)

    fingerprints = [
        0,
        2**64 - 1,
        0x5555555555555555,
        0xAAAAAAAAAAAAAAAA,
        *[rng.getrandbits(64) for _ in range(300)],
    ]
    fingerprints += [flip_random_bits(bits, rng.randint(1, 6)) for bits in fingerprints]
    fingerprints += [
        flip_random_bits(fingerprints[9], rng.randint(2, 5)) for _ in range(400)
    ] + [fingerprints[10]] * 300
    for _ in range(40):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    rng.shuffle(fingerprints)
    components_df = simhash.components(
        make_df(spark, FINGERPRINTS_SCHEMA, enumerate(map(signed, fingerprints))),
        max_distance,
    )
    assert [
        row[1] for row in collect_sorted_rows(components_df, "doc_id", "component_id")
    ] == brute_force_components(fingerprints, max_distance)


def test_embedded_hamming_distance_equals_manhattan_distance_of_bit_counts(spark):
    fingerprints = [random.Random(seed).getrandbits(64) for seed in range(20)]
    fingerprints_df = make_df(
        spark, FINGERPRINTS_SCHEMA, enumerate(map(signed, fingerprints))
    )
    embedded_df = fingerprints_df.select(
        "doc_id", simhash.embed_fingerprint(F.col("fingerprint"))
    )
    points = [point % 2**64 for _, point in collect_sorted_rows(embedded_df)]
    bit_counts = np.array(
        [
            [(bits >> shift & 3).bit_count() for shift in range(0, 64, 2)]
            for bits in fingerprints
        ]
    )
    for a, b in combinations(range(20), 2):
        manhattan = abs(bit_counts[a] - bit_counts[b]).sum()
        assert (
            (points[a] ^ points[b]).bit_count()
            == manhattan
            <= (fingerprints[a] ^ fingerprints[b]).bit_count()
        )


@pytest.mark.parametrize("n_points", [0, 10**6, 10**9, 10**11])
def test_any_three_segments_are_excluded_by_at_least_one_grid_mask(n_points):
    masks = simhash.build_grid_masks(n_points, 3)
    for shifts in combinations(range(0, 64, 2), 3):
        assert any(mask & sum(3 << shift for shift in shifts) == 0 for mask in masks)


def test_deduplication_keeps_one_document_per_component_and_preserves_columns(spark):
    text = generate_text(1, 5_000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (4, text.upper()),
        (6, other_text),
        (6, other_text),
        (None, other_text),
    ]
    rows += [(8, None), (7, "")]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        6,
        7,
        None,
    ]
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []
