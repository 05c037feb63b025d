"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic text and one for ordinary text.

A text's evidence is its toxic log-likelihood minus its ordinary log-likelihood, averaged per word. A bigram that is
rare or unseen in a class backs off to that class's continuation counts, then to continuation counts shared by both.

The models predict the words that are much more frequent in toxic text, plus a single symbol for all other words.
Those other words are treated as equally likely under both models, so they cancel out; otherwise, noise from a text's
many harmless words would outweigh its few discriminative ones. Common words still serve as contexts, and a word too
rare to be discriminative falls back to its stem if the stem is discriminative. Words that are discriminative only as
a bigram are also kept, the first as a context and the second as a predicted word. The vocabulary and bigrams are Spark
tables that grow with the labelled corpus; neither has a size limit.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import get_parent_indices, split_batches
from quotemill.llm.bigrams import (
    OTHER,
    STEM_MARK,
    count_bigrams,
    get_backoff_forms,
    build_symbol_lookup,
    with_mean_bigram_score,
    tokenize_words,
)
from quotemill.llm.expressions import null_to_empty, shingle_hashes
from quotemill.llm.kneser_ney import DISCOUNT, fit_kneser_ney
from quotemill.operators.skew import Lookup
from quotemill.workspace import materialize

CLASSES = ("toxic", "ordinary")
BIGRAM_COLUMNS = ("first", "second")
BIGRAM_VOTES_SCHEMA = "first string, second string, vote double"
# Minimum toxicity odds ratio for a discriminative word. In a large corpus, even negligible effects are significant.
MIN_ODDS_RATIO = 3
FAMILY_SHINGLE_WORDS = 5
# Round evidence to this many decimal places during calibration to bound the histogram size.
EVIDENCE_DIGITS = 3
# Distance between the two classes' mean evidence after calibration, in log odds.
LOG_ODDS_SEPARATION = 8


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted `vocabulary` and the additive terms of each bigram's log-likelihood ratio; see `bigrams`.

    Evidence equal to `threshold` scores 0.5, and each increase of `scale` multiplies the odds by e.
    """

    vocabulary: Lookup
    log_ratios: Lookup
    threshold: float = math.inf
    scale: float = 1.0

    def with_evidence(self, docs: DataFrame, name: str = "evidence") -> DataFrame:
        """Add the mean per-word log-likelihood ratio of the full `text`, or null if it is null or has no words."""
        return with_mean_bigram_score(docs, name, self.vocabulary, self.log_ratios)

    def scored(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add a toxicity score from 0 to 1, where 0.5 or higher means toxic.

        The score is 0 if the text has no words or the model was trained on only one class. Duplicate rows and other
        columns are preserved, and any existing column `name` is replaced.
        """
        score = 1 / (1 + F.exp((self.threshold - F.col(name)) / self.scale))
        return self.with_evidence(docs, name).withColumn(
            name, F.coalesce(score, F.lit(0.0))
        )

    def without_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, preserving the input schema."""
        name = f"score_{uuid.uuid4().hex}"
        return self.scored(docs, name).filter(F.col(name) < 0.5).drop(name)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `text` and `toxic` label of each labelled document. An ID is toxic if any of its labels is 1."""
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        Lookup(doc_labels, ["doc_id"])
        .joined_to(docs.select("doc_id", "text"), "text", "inner")
        .select("text", "toxic")
    )


def fit_toxicity_model(
    labelled: DataFrame, discount: float = DISCOUNT
) -> ToxicityModel:
    """Fit a model on each full `text` and its `toxic` label (0 or 1), ignoring other columns and rows with nulls.

    Duplicates and near-duplicates all contribute to bigram counts, but share a single vote in vocabulary selection.
    """
    minhash = F.array_min(shingle_hashes(F.lower("text"), FAMILY_SHINGLE_WORDS)).alias(
        "family"
    )
    examples = (
        labelled.select("text", F.col("toxic").cast("boolean"))
        .dropna()
        .select("*", minhash)
    )
    examples = materialize(examples, "toxicity-examples")
    vocabulary = Lookup(_select_vocabulary(examples), ["symbol"])
    bigrams = count_bigrams(
        examples.select(F.col("toxic").alias("key"), "text"), vocabulary
    )
    toxic_count = F.sum(F.col("n") * F.col("key").cast("int"))
    class_counts = [
        toxic_count.alias("toxic"),
        (F.sum("n") - toxic_count).alias("ordinary"),
    ]
    counts = materialize(
        bigrams.groupBy("context", "predicted").agg(*class_counts), "toxicity-bigrams"
    )
    other_symbol = labelled.sparkSession.range(1, numPartitions=1).select(
        F.lit(OTHER).alias("predicted")
    )
    factors = fit_kneser_ney(
        counts,
        other_symbol.union(vocabulary.rows.filter("is_predicted").select("symbol")),
        CLASSES,
        discount,
    )
    log_ratios = factors.select(
        "context", "predicted", F.log(F.col("toxic") / F.col("ordinary")).alias("value")
    )
    return _calibrate_threshold(
        ToxicityModel(vocabulary, Lookup(log_ratios, ["context", "predicted"])),
        examples,
    )


def _select_vocabulary(examples: DataFrame) -> DataFrame:
    """Select all discriminative words, both words of each discriminative bigram, and all common words."""

    def sum_votes_by_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="text"):
            words, token_ids = tokenize_words(batch["text"])
            row_indices, word_ids = _deduplicate_pairs(
                get_parent_indices(token_ids), token_ids.flatten().to_numpy()
            )
            for form in get_backoff_forms(words):
                encoded = form.dictionary_encode(null_encoding="encode")
                rows, form_ids = _deduplicate_pairs(
                    row_indices, encoded.indices.to_numpy()[word_ids]
                )
                votes = [
                    np.bincount(form_ids, batch[name].to_numpy()[rows])
                    for name in CLASSES
                ]
                word_votes = pa.record_batch(
                    [encoded.dictionary, *np.array(votes, float)],
                    ["word", "toxic", "ordinary"],
                )
                yield word_votes.drop_null()

    duplicate_counts = Lookup(
        examples.groupBy("family").count().filter(F.col("count") > 1), ["family"]
    )
    weight = 1 / F.coalesce("count", F.lit(1))
    is_toxic = F.col("toxic").cast("int")
    weighted_docs = duplicate_counts.joined_to(examples, "text")
    weighted_docs = weighted_docs.select(
        "text",
        (weight * is_toxic).alias("toxic"),
        (weight * (1 - is_toxic)).alias("ordinary"),
    )
    totals = [F.round(F.sum(name), 6).alias(name) for name in CLASSES]
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    size = F.octet_length("text")
    byte_share_expr = F.round(
        F.try_divide(F.sum(toxic * size), F.sum((toxic + ordinary) * size)), 6
    )
    n_toxic, n_ordinary, toxic_byte_share = weighted_docs.agg(
        *totals, byte_share_expr
    ).first()
    if not n_toxic or not n_ordinary:
        return examples.sparkSession.createDataFrame(
            [], "symbol string, is_predicted boolean"
        )

    # Under the null hypothesis, common words follow each class's share of documents, and rare words its share of bytes.
    expected_share = max(n_toxic / (n_toxic + n_ordinary), toxic_byte_share or 0)
    words = (
        weighted_docs.mapInArrow(
            sum_votes_by_word, "word string, toxic double, ordinary double"
        )
        .groupBy("word")
        .agg(*totals)
    )
    # Raise the significance threshold with corpus size, since more words could pass it by chance.
    min_gain = math.log(n_toxic + n_ordinary)
    is_discriminative = _is_discriminative(F.lit(expected_share), min_gain)
    # With a square-root threshold, a larger corpus gives both more contexts and more examples of each.
    is_common = ~F.col("word").endswith(STEM_MARK) & (
        toxic + ordinary >= math.sqrt(n_toxic + n_ordinary)
    )
    toxic_share = F.when(is_discriminative, toxic / (toxic + ordinary)).alias("share")
    unigrams = words.filter(is_discriminative | is_common).withColumnRenamed(
        "word", "symbol"
    )
    unigrams = Lookup(
        unigrams.select("symbol", is_discriminative.alias("is_predicted"), toxic_share),
        ["symbol"],
    )
    bigram_symbols = _build_bigram_vocabulary(
        _find_discriminative_bigrams(weighted_docs, expected_share, min_gain),
        unigrams,
        expected_share,
        min_gain,
    )
    symbols = unigrams.rows.drop("share").unionByName(bigram_symbols)
    return symbols.groupBy("symbol").agg(F.max("is_predicted").alias("is_predicted"))


def _is_discriminative(expected_share: Column, min_gain: float) -> Column:
    """Use a G-test on the `toxic` and `ordinary` votes to check that the toxic share is well above `expected_share`."""
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    gain = _g_test_term(toxic, (toxic + ordinary) * expected_share) + _g_test_term(
        ordinary, (toxic + ordinary) * (1 - expected_share)
    )
    gain = F.when(
        toxic * (1 - expected_share) > MIN_ODDS_RATIO * ordinary * expected_share, gain
    )
    return F.coalesce(gain > min_gain, F.lit(False))


def _find_discriminative_bigrams(
    weighted_docs: DataFrame, expected_share: float, min_gain: float
) -> DataFrame:
    """Return the discriminative (`first`, `second`) bigrams with their vote totals."""

    def select_class_texts(name: str) -> DataFrame:
        return weighted_docs.filter(F.col(name) > 0).select(
            "text", F.col(name).alias("vote")
        )

    # Ordinary votes only count against a bigram, so they can be skipped for bigrams that already fail without them.
    total = F.round(F.sum("vote"), 6)
    is_discriminative = _is_discriminative(F.lit(expected_share), min_gain)
    toxic_votes = (
        _sum_votes_by_bigram(select_class_texts("toxic"))
        .groupBy(*BIGRAM_COLUMNS)
        .agg(total.alias("toxic"))
    )
    candidates = Lookup(
        toxic_votes.withColumn("ordinary", F.lit(0.0))
        .filter(is_discriminative)
        .drop("ordinary"),
        BIGRAM_COLUMNS,
    )
    ordinary_texts = select_class_texts("ordinary")
    ordinary_votes = (
        _votes_for(candidates, ordinary_texts)
        if candidates.is_small
        else _sum_votes_by_bigram(ordinary_texts)
    )
    votes = candidates.rows.withColumn("vote", F.lit(0.0)).unionByName(
        ordinary_votes, allowMissingColumns=True
    )
    bigrams = votes.groupBy(*BIGRAM_COLUMNS).agg(
        F.max("toxic").alias("toxic"), total.alias("ordinary")
    )
    return materialize(bigrams.filter(is_discriminative), "telling-pairs")


def _sum_votes_by_bigram(texts: DataFrame) -> DataFrame:
    """Compute partial sums of `vote` per bigram. Each text contributes once per distinct bigram."""

    def sum_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="text"):
            words, token_ids = tokenize_words(batch["text"])
            row_indices, codes = _encode_bigrams(
                get_parent_indices(token_ids), token_ids.flatten().to_numpy()
            )
            codes, votes = _sum_votes_by_code(
                row_indices, codes, batch["vote"].to_numpy()
            )
            yield pa.record_batch(
                [*map(words.take, np.divmod(codes, 1 << 32)), votes],
                [*BIGRAM_COLUMNS, "vote"],
            )

    return texts.mapInArrow(sum_per_batch, BIGRAM_VOTES_SCHEMA)


def _votes_for(small: Lookup, texts: DataFrame) -> DataFrame:
    """Compute partial sums like `_sum_votes_by_bigram`, but only for the bigrams in `small`.

    Each task keeps one sum per bigram regardless of input size, and there is one task per core. Nearly every task sees
    nearly every bigram, and the bigram count grows with the corpus, so one task per file would make the number of
    partial sums quadratic in corpus size.
    """
    sc = texts.sparkSession.sparkContext
    broadcast_bigrams = sc.broadcast(small.rows.select(*BIGRAM_COLUMNS).toArrow())

    def sum_per_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_arrays = [
            broadcast_bigrams.value[col].combine_chunks().cast(pa.string())
            for col in BIGRAM_COLUMNS
        ]
        vocabulary = pa.concat_arrays(word_arrays).unique()
        first, second = (
            pc.index_in(col, vocabulary).to_numpy().astype(np.int64)
            for col in word_arrays
        )
        order = np.lexsort((second, first))
        candidate_codes = ((first << 32) | second)[order]
        totals = np.zeros(len(order))
        for batch in split_batches(batches, column="text"):
            words, token_ids = tokenize_words(batch["text"])
            word_ids = (
                pc.index_in(words, vocabulary)
                .fill_null(-1)
                .to_numpy()[token_ids.flatten().to_numpy()]
            )
            codes, votes = _sum_votes_by_code(
                *_encode_bigrams(get_parent_indices(token_ids), word_ids),
                batch["vote"].to_numpy(),
            )
            indices = np.searchsorted(candidate_codes, codes)
            is_candidate = np.append(candidate_codes, -1)[indices] == codes
            totals[order[indices[is_candidate]]] += votes[is_candidate]
        yield pa.record_batch([*word_arrays, totals], [*BIGRAM_COLUMNS, "vote"]).filter(
            totals > 0
        )

    # Without an intervening projection, Spark would replace an earlier, narrower `coalesce` with this one.
    texts = texts.select(null_to_empty("text").alias("text"), "vote")
    return texts.coalesce(sc.defaultParallelism).mapInArrow(
        sum_per_partition, BIGRAM_VOTES_SCHEMA
    )


def _encode_bigrams(
    row_indices: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and packed 64-bit code of each bigram, skipping bigrams with a negative word ID."""
    is_bigram = (
        (row_indices[1:] == row_indices[:-1])
        & (word_ids[:-1] >= 0)
        & (word_ids[1:] >= 0)
    )
    return (
        row_indices[1:][is_bigram],
        (word_ids[:-1][is_bigram].astype(np.int64) << 32) | word_ids[1:][is_bigram],
    )


def _sum_votes_by_code(
    row_indices: np.ndarray, codes: np.ndarray, votes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes and, for each, the total votes of the rows that contain it."""
    encoded = pa.array(codes).dictionary_encode()
    rows, bigram_ids = _deduplicate_pairs(row_indices, encoded.indices.to_numpy())
    return encoded.dictionary.to_numpy(), np.bincount(bigram_ids, votes[rows]).astype(
        float
    )


def _build_bigram_vocabulary(
    bigrams: DataFrame, unigrams: Lookup, expected_share: float, min_gain: float
) -> DataFrame:
    """Build vocabulary rows for bigrams that are more discriminative than their individual words.

    Without this filter, any word adjacent to an insult would qualify.
    """
    symbol_lookup = build_symbol_lookup(
        bigrams.select(F.explode(F.array(*BIGRAM_COLUMNS)).alias("word")).distinct(),
        unigrams,
    )
    share_lookup = Lookup(
        unigrams.joined_to(symbol_lookup.rows.select("word", "symbol"), "word").select(
            "word", "share"
        ),
        ["word"],
    )
    for word_col, other_col in (BIGRAM_COLUMNS, BIGRAM_COLUMNS[::-1]):
        bigrams = share_lookup.joined_to(
            bigrams.withColumn("word", F.col(word_col)), other_col
        )
        bigrams = bigrams.withColumnRenamed("share", f"{word_col}_share")
    bigrams = bigrams.filter(
        _is_discriminative(
            F.greatest(F.lit(expected_share), "first_share", "second_share"), min_gain
        )
    )
    first_words = bigrams.select(
        F.col("first").alias("symbol"), F.isnotnull("first_share").alias("is_predicted")
    )
    return first_words.union(bigrams.select("second", F.lit(True)))


def _deduplicate_pairs(
    rows: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((rows << 32) | items)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.coalesce(observed * F.log(F.try_divide(observed, expected)), F.lit(0.0))


def _calibrate_threshold(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Choose the non-negative threshold with the fewest errors. Borderline cases count partially to leave a margin."""
    rounded = model.with_evidence(examples).select(
        F.round("evidence", EVIDENCE_DIGITS).alias("evidence"), "toxic"
    )
    counts = [
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("ordinary"),
    ]
    histogram = (
        rounded.groupBy("evidence")
        .agg(*counts)
        .toArrow()
        .drop_null()
        .sort_by("evidence")
    )
    evidence, toxic, ordinary = (column.to_numpy() for column in histogram.columns)
    if len(evidence) < 2 or not toxic.any() or not ordinary.any():
        return model
    toxic_mean, ordinary_mean = (
        np.average(evidence, weights=doc_counts) for doc_counts in (toxic, ordinary)
    )
    scale = max(
        (toxic_mean - ordinary_mean) / LOG_ODDS_SEPARATION, 10.0**-EVIDENCE_DIGITS
    )
    thresholds = np.linspace(0, max(toxic_mean, 0), 100)
    soft_predictions = (1 + np.tanh(4 * (evidence - thresholds[:, None]) / scale)) / 2
    return replace(
        model,
        threshold=float(thresholds[np.argmin(soft_predictions @ (ordinary - toxic))]),
        scale=float(scale),
    )
