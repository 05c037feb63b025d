"""Tests for hyperdimensional language identification: profile correctness and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.expressions import is_held_out
from quotemill.llm.language import NgramVectorizer, fit_language_model
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_text(seed, 100, lang))
        for lang in SYLLABLES
        for seed in range(5)
    ]
    rows += [rows[0], (None, "no language"), ("xx", None), ("yy", "123")]
    return fit_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows))
    )


def predict_languages(spark, model, texts):
    predictions_df = make_docs_df(spark, texts).withColumn(
        "found", model.identify("text")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "found.lang", "found.score"
        )
    ]


def test_profile_equals_weighted_sum_of_trigram_vectors():
    vectorizer = NgramVectorizer(dimensions=256)
    texts = ["Abab abab, é!", generate_text(1, 50, "ru")]

    def rotate_letter_vector(letter, shift):
        return np.roll(
            1 - 2 * np.unpackbits(vectorizer.letter_bits(ord(letter))).astype(int),
            8 * shift,
        )

    for text, profile in zip(texts, vectorizer.bundle(texts, [0, 1], 2)):
        letters = "".join(
            char if char.isalpha() else " " for char in f"  {text.lower()}  "
        )
        trigram_counts = Counter(
            letters[start : start + 3] for start in range(len(letters) - 2)
        )
        del trigram_counts["   "]
        trigram_vectors = [
            round(n**0.5)
            * rotate_letter_vector(a, 2)
            * rotate_letter_vector(b, 1)
            * rotate_letter_vector(c, 0)
            for (a, b, c), n in trigram_counts.items()
        ]
        assert profile.tolist() == sum(trigram_vectors).tolist()


def test_identifies_language_from_full_text(spark, model):
    texts = [
        *[generate_text(99, 8, lang).upper() for lang in SYLLABLES],
        f"{generate_text(1, 30_000, 'de')} {LONG_TEXT}",
    ]
    assert model.languages == ("de", "en", "ru")
    assert [lang for lang, _ in predict_languages(spark, model, texts)] == [
        *SYLLABLES,
        "en",
    ]


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, (lang, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and 0 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        make_df(spark, LABELLED_SCHEMA, [("b", "same text"), ("a", "same text")])
    )
    assert predict_languages(spark, tied_model, ["same text"]) == [
        ("a", pytest.approx(1))
    ]
    assert predict_languages(
        spark, fit_language_model(make_df(spark, LABELLED_SCHEMA, [])), ["text"]
    ) == [("und", 0)]
    assert predict_languages(spark, tied_model, []) == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    docs_df = queries.read(spark, sample_dir, "documents")
    masked_df = docs_df.withColumn(
        "lang", F.when(is_held_out(), "hidden").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in collect_sorted_rows(
                    predictions_df, "lang_pred", "lang"
                )
            ]
        )
        >= 0.99
    )
