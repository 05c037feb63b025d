"""Extract symbol bigrams from texts, count them, and compute mean bigram scores from a table of terms.

A vocabulary has the columns `symbol` (a word or a stem) and `is_predicted`. A word maps to itself if it is in the
vocabulary, otherwise to its longest known stem, otherwise to OTHER. Any symbol can be a context; in the predicted
position, a symbol without `is_predicted` is replaced by OTHER.

Vocabularies and term tables grow with the corpus. When they are small, each task holds a copy and no words are
shuffled. Otherwise, each text's distinct bigrams are matched to them with salted joins, giving the same results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import (
    dictionary_encode_words,
    get_parent_indices,
    split_batches,
)
from quotemill.llm.expressions import null_to_empty
from quotemill.operators.skew import Lookup
from quotemill.workspace import materialize

STEM_LETTERS, STEM_MARK = (6, 4), "-"
# Special symbols: out-of-vocabulary word, start of text, and wildcard for either side of a term.
OTHER, START, ANY = SPECIAL = ("?", "^", "*")


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Tokenize texts into lowercase runs of letters, marks and digits using `dictionary_encode_words`."""
    return dictionary_encode_words(
        texts,
        lambda chunks: pc.split_pattern_regex(pc.utf8_lower(chunks), r"[^\pL\pM\pN]+"),
    )


def get_backoff_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words followed by their stems, longest first. A stem is null unless the word exceeds the stem length."""

    def get_stems(length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), STEM_MARK, ""
        )
        return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)

    return [words, *map(get_stems, STEM_LETTERS)]


def count_bigrams(texts: DataFrame, vocabulary: Lookup) -> DataFrame:
    """Count bigrams as `n` per `key`, `context` and `predicted`. Input rows have a non-null `key` and a `text`."""
    if vocabulary.is_small:
        return _count_bigrams_in_partitions(texts, _collect_as_arrays(vocabulary))
    pairs = _count_bigrams_in_partitions(texts, None).withColumn(
        "spread", F.xxhash64("key", "context", "predicted")
    )
    pairs = materialize(pairs, "word-pairs")
    symbol_lookup = build_symbol_lookup(
        pairs.select(F.col("predicted").alias("word")).distinct(), vocabulary
    )
    context = F.when(F.col("word") == START, START).otherwise(
        F.coalesce("symbol", F.lit(OTHER))
    )
    predicted = F.when(F.col("is_predicted"), F.col("symbol")).otherwise(OTHER)
    for side, symbol in {"context": context, "predicted": predicted}.items():
        joined = symbol_lookup.joined_to(
            pairs.withColumnRenamed(side, "word"), "spread"
        )
        pairs = joined.withColumn(side, symbol).select(*pairs.columns)
    return _sum_counts(pairs)


def with_mean_bigram_score(
    docs: DataFrame, output_col: str, vocabulary: Lookup, terms: Lookup
) -> DataFrame:
    """Add `output_col` with the mean bigram score of each row's `text`, or null if the text has no words.

    `terms` has the columns `context`, `predicted` and `value`. A bigram's score is the sum of its matching terms: the
    exact match and the two with the ANY wildcard on one side. Missing terms default to 0.
    """
    if vocabulary.is_small and terms.is_small:
        return docs.withColumn(
            output_col,
            _map_side_mean_score(
                _collect_as_arrays(vocabulary), _collect_as_arrays(terms)
            ),
        )
    key = F.unhex(F.sha2(null_to_empty("text"), 256)).alias("key")
    context = F.col("context")
    predicted = F.col("predicted")
    patterns = [(context, predicted), (context, F.lit(ANY)), (F.lit(ANY), predicted)]
    term_keys = F.array(
        *[
            F.struct(left.alias("context"), right.alias("predicted"))
            for left, right in patterns
        ]
    )
    bigrams = materialize(
        count_bigrams(docs.select(key, "text"), vocabulary), "bigrams"
    )
    scored = terms.joined_to(
        bigrams.select("key", "n", F.inline(term_keys)), "key"
    ).fillna({"value": 0.0})
    mean_scores = scored.groupBy("key").agg(
        (len(patterns) * F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean")
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), key).withColumn(
        "spread", F.xxhash64(F.to_json("row"))
    )
    joined = Lookup(mean_scores, ["key"]).joined_to(keyed_docs, "spread")
    return joined.select(
        F.col("row").withField(output_col, F.col("mean")).alias("row")
    ).select("row.*")


def _collect_as_arrays(lookup: Lookup) -> dict[str, pa.Array]:
    table = lookup.rows.toArrow()
    return {name: table[name].combine_chunks() for name in table.column_names}


def _prepend_special_symbols(symbols: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array(SPECIAL), symbols.cast(pa.string())])


def _extract_bigrams(texts: pa.Array, vocabulary: dict[str, pa.Array] | None) -> tuple:
    """Return all symbols and, for each word occurrence, its row index and its context and predicted symbol ids.

    Without a vocabulary, each distinct word is its own symbol.
    """
    words, word_indices = tokenize_words(texts)
    if vocabulary is None:
        symbols = _prepend_special_symbols(words)
        context_ids = predicted_ids = np.arange(len(SPECIAL), len(symbols))
    else:
        symbols = _prepend_special_symbols(vocabulary["symbol"])
        other_id = SPECIAL.index(OTHER)
        vocab_indices = pc.coalesce(
            *[
                pc.index_in(form, vocabulary["symbol"])
                for form in get_backoff_forms(words)
            ]
        )
        context_ids = (
            pc.add(vocab_indices, len(SPECIAL))
            .fill_null(other_id)
            .to_numpy()
            .astype(np.int64)
        )
        is_predicted = (
            vocabulary["is_predicted"]
            .take(vocab_indices)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted_ids = np.where(is_predicted, context_ids, other_id)
    row_indices = get_parent_indices(word_indices)
    flat_indices = word_indices.flatten().to_numpy()
    contexts = np.where(
        np.diff(row_indices, prepend=-1) > 0,
        SPECIAL.index(START),
        np.roll(context_ids[flat_indices], 1),
    )
    return symbols, row_indices, contexts, predicted_ids[flat_indices]


def _count_bigrams_in_partitions(
    texts: DataFrame, vocabulary: dict[str, pa.Array] | None
) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="text"):
            symbols, row_indices, contexts, predicted = _extract_bigrams(
                batch["text"], vocabulary
            )
            keys = batch["key"].dictionary_encode()
            shape = (len(keys.dictionary), len(symbols), len(symbols))
            flat_indices = np.ravel_multi_index(
                (keys.indices.to_numpy()[row_indices], contexts, predicted), shape
            )
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            columns = map(
                pc.take,
                (keys.dictionary, symbols, symbols),
                np.unravel_index(flat_indices, shape),
            )
            yield pa.record_batch(
                [*columns, counts], ["key", "context", "predicted", "n"]
            )

    schema = f"key {texts.schema['key'].dataType.simpleString()}, context string, predicted string, n long"
    return _sum_counts(texts.mapInArrow(compute_partial_counts, schema))


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key", "context", "predicted").agg(F.sum("n").alias("n"))


def build_symbol_lookup(words: DataFrame, vocabulary: Lookup) -> Lookup:
    """Build a lookup from `word` to its `symbol` and `is_predicted` flag. Words that map to OTHER are omitted."""
    stems = [
        F.when(
            F.length("word") > n, F.concat(F.left("word", F.lit(n)), F.lit(STEM_MARK))
        )
        for n in STEM_LETTERS
    ]
    forms = words.select(
        "word",
        F.posexplode(F.array_compact(F.array("word", *stems))).alias("turn", "symbol"),
    )
    first_match = F.min(F.struct("turn", "symbol", "is_predicted")).alias("first")
    matched = (
        vocabulary.joined_to(forms, "word", "inner").groupBy("word").agg(first_match)
    )
    return Lookup(
        matched.select("word", "first.symbol", "first.is_predicted"), ["word"]
    )


def _map_side_mean_score(
    vocabulary: dict[str, pa.Array], terms: dict[str, pa.Array]
) -> Column:
    symbols = _prepend_special_symbols(vocabulary["symbol"])
    values = terms["value"]
    shape = (len(symbols), len(symbols))
    wildcard_id = SPECIAL.index(ANY)
    symbol_ids = [
        pc.index_in(terms[side], symbols).to_numpy()
        for side in ("context", "predicted")
    ]
    term_keys = pa.array(np.ravel_multi_index(symbol_ids, shape))

    def lookup_terms(
        contexts: np.ndarray | int, predicted: np.ndarray | int
    ) -> np.ndarray:
        term_indices = pc.index_in(
            np.ravel_multi_index((contexts, predicted), shape), term_keys
        )
        return values.take(term_indices).fill_null(0.0).to_numpy()

    @F.arrow_udf("double")
    def mean_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_context = lookup_terms(np.arange(shape[0]), wildcard_id)
        by_predicted = lookup_terms(wildcard_id, np.arange(shape[1]))
        for texts in split_batches(batches):
            _, row_indices, contexts, predicted = _extract_bigrams(texts, vocabulary)
            scores = (
                by_context[contexts]
                + by_predicted[predicted]
                + lookup_terms(contexts, predicted)
            )
            word_counts = np.bincount(row_indices, minlength=len(texts))
            yield pa.array(
                np.bincount(row_indices, scores, len(texts))
                / np.maximum(word_counts, 1),
                mask=word_counts == 0,
            )

    return mean_score("text")
