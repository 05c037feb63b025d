"""Threshold-scaled document sketches (FracMinHash; Irber et al., 2022).

A sketch is the sorted array of all distinct shingle hashes in the lowest `fraction` of the hash range. Every text
is sampled with the same threshold, so a sketch grows with its text and sketches merge by union. Unlike fixed-size
sketches, they can estimate the containment of a short text in a much longer one.

Everything here is plain Spark SQL and is unaffected by other columns or duplicate rows. Sketches are comparable
only if they were computed with the same `fraction` and `shingle_words`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.expressions import bind_once, shingle_hashes
from quotemill.operators.skew import Lookup
from quotemill.workspace import materialize

SKETCH_FRACTION = 1 / 8
SHINGLE_WORDS = 5
HASH_RANGE = 1 << 63


def compute_sketch(
    text: Column | str,
    fraction: float = SKETCH_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> Column:
    """Compute the sketch of a whole text of any length, ignoring differences in case and whitespace.

    If no hash is below the threshold, the minimum hash is kept so that short texts remain distinguishable.
    A null text or one without words has an empty sketch.
    """
    hashes = F.transform(
        shingle_hashes(F.lower(text), shingle_words),
        lambda value: F.shiftrightunsigned(value, 1),
    )
    return _select_sketch_hashes(hashes, fraction)


def merged(*sketches: Column | str, fraction: float = SKETCH_FRACTION) -> Column:
    """Merge sketches by union. A smaller `fraction` than they were computed with downsamples the result."""
    return _select_sketch_hashes(
        F.flatten(F.array_compact(F.array(*sketches))), fraction
    )


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their sketches. Two empty sketches score 1."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)


def containment(
    part: Column | str, whole: Column | str, fraction: float = SKETCH_FRACTION
) -> Column:
    """Estimate the fraction of shingles in `part` that also occur in `whole`. Null if `part` has no hash below the threshold."""
    sampled_hashes = _filter_below_threshold(part, fraction)
    return F.try_divide(
        F.size(F.array_intersect(sampled_hashes, whole)), F.size(sampled_hashes)
    )


def compute_corpus_containment(
    docs: DataFrame, corpus: DataFrame, fraction: float = SKETCH_FRACTION
) -> DataFrame:
    """Return each `doc_id` in `docs` with its `containment` in the entire `corpus`. Both need a `sketch` column.

    The corpus sketches are exploded and merged as rows, since their union would not fit in one array. Rows with the
    same id, including null, are treated as one document.
    """

    def explode_hashes(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(
            *keys,
            F.explode_outer(_filter_below_threshold("sketch", fraction)).alias("hash")
        ).distinct()

    corpus_hashes = Lookup(
        explode_hashes(corpus).withColumn("is_known", F.lit(True)), ["hash"]
    )
    by_doc = corpus_hashes.joined_to(
        materialize(explode_hashes(docs, "doc_id"), "sampled-hashes"), "doc_id"
    ).groupBy("doc_id")
    return by_doc.agg(
        F.try_divide(F.count("is_known"), F.count("hash")).alias("containment")
    )


def sketch_to_hex(hashes: Column | str) -> Column:
    """Format a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _filter_below_threshold(hashes: Column | str, fraction: float) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1.")
    max_hash = int(fraction * HASH_RANGE) - 1
    return F.filter(hashes, lambda value: value <= max_hash)


def _select_sketch_hashes(hashes: Column, fraction: float) -> Column:
    def select_hashes(values: Column) -> Column:
        min_hash = F.array_compact(F.array(F.array_min(values)))
        return F.sort_array(
            F.array_union(_filter_below_threshold(values, fraction), min_hash)
        )

    return bind_once(hashes, select_hashes)
