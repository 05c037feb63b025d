"""Tests for scaled MinHash sketches, using brute-force shingle hash sets as the reference."""

import pytest
import xxhash
from pyspark.sql import functions as F

from quotemill.llm.fingerprints import (
    sketch_to_hex,
    containment,
    compute_corpus_containment,
    merged,
    resemblance,
    compute_sketch,
)
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_fingerprints(*texts, fraction=1 / 8):
    hashes = set()
    for words in filter(
        None, [(text or "").lower().encode().split() for text in texts]
    ):
        shingles = [
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        ]
        hashes |= {xxhash.xxh64_intdigest(shingle, 42) >> 1 for shingle in shingles}
    return (
        sorted(value for value in hashes if value < fraction * 2**63)
        or sorted(hashes)[:1]
    )


def compare_sketches(spark, left, right, *operations):
    texts_df = make_df(spark, "a string, b string", [(left, right)])
    sketches_df = texts_df.select(
        compute_sketch("a").alias("a"), compute_sketch("b").alias("b")
    )
    return tuple(
        sketches_df.select(*[operation("a", "b") for operation in operations]).first()
    )


def test_sketch_contains_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, generate_text(1, 200), generate_text(1, 200)]
    sketches_df = with_conflicting_columns(make_docs_df(spark, texts)).select(
        "doc_id", sketch_to_hex(compute_sketch("text")).alias("hex")
    )
    assert [row[1] for row in collect_sorted_rows(sketches_df)] == [
        "".join(f"{h:016x}" for h in brute_force_fingerprints(t)) for t in texts
    ]
    assert "Python" not in get_physical_plan(sketches_df)
    assert make_docs_df(spark, []).select(compute_sketch("text")).collect() == []


def test_containment_detects_passage_in_long_document(spark):
    passage = generate_text(1, 2_000)
    unrelated_text = generate_text(2, 2_000)
    long_doc = f"{generate_text(3, 50_000)} {passage} {generate_text(4, 50_000)}"
    assert compare_sketches(spark, passage, long_doc, containment, resemblance) == (
        1.0,
        pytest.approx(0.02, abs=0.01),
    )
    assert compare_sketches(
        spark, f"{passage} {unrelated_text}", long_doc, containment
    ) == (
        pytest.approx(0.5, abs=0.07),
    )
    assert compare_sketches(spark, unrelated_text, long_doc, containment) == (0.0,)


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [(None, "", 1.0), ("", "a b", 0.0), ("a b", "A\nB", 1.0), ("a b", "a c", 0.0)],
)
def test_texts_too_short_to_sample_match_only_if_equal_after_normalization(
    spark, left, right, expected
):
    assert compare_sketches(spark, left, right, resemblance, containment) == (
        expected,
        None,
    )


@pytest.mark.parametrize(
    "texts",
    [
        (generate_text(1, 500), generate_text(2, 900)),
        ("a b", "c d"),
        ("a b", generate_text(1, 500)),
        (None, ""),
    ],
)
def test_merged_sketches_equal_sketch_of_shingle_union(spark, texts):
    def merge_and_downsample(left, right):
        return merged(left, right, F.lit(None), fraction=1 / 32)

    assert compare_sketches(spark, *texts, merged, merge_and_downsample) == (
        brute_force_fingerprints(*texts),
        brute_force_fingerprints(*texts, fraction=1 / 32),
    )


def test_corpus_containment_counts_overlap_across_documents(spark):
    def make_sketches_df(texts):
        return with_conflicting_columns(make_docs_df(spark, texts)).withColumn(
            "sketch", compute_sketch("text")
        )

    docs_df = make_sketches_df(
        [
            f"{generate_text(1, 999)} {generate_text(2, 999)}",
            f"{generate_text(1, 999)} {generate_text(3, 999)}",
            generate_text(3, 999),
            None,
        ]
    )
    corpus_df = make_sketches_df(
        [generate_text(1, 999), generate_text(1, 999), generate_text(2, 5_000), None]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            compute_corpus_containment(docs_df, corpus_df)
        )
    ]
    assert scores == [pytest.approx(1, abs=0.02), pytest.approx(0.5, abs=0.1), 0, None]
    assert collect_sorted_rows(
        compute_corpus_containment(docs_df, make_sketches_df([]))
    ) == [(0, 0), (1, 0), (2, 0), (3, None)]
