"""Tests for Kneser-Ney probabilities and held-out accuracy of the toxicity model. The insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries, toxicity
from quotemill.llm.bigrams import ANY
from quotemill.llm.expressions import is_held_out
from quotemill.llm.kneser_ney import fit_kneser_ney
from quotemill.llm.toxicity import fit_toxicity_model, with_labels
from quotemill.operators import skew
from quotemill.session import using_settings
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

LABELLED_SCHEMA = "text string, toxic int"


def generate_text_with_phrases(seed, *phrases):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in collect_sorted_rows(
            model.scored(make_docs_df(spark, texts)), "doc_id", "score"
        )
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text_with_phrases(seed, "you grub", "you grub", f"zonkface{seed}"), 1)
        for seed in range(60)
    ]
    rows += [
        (
            generate_text_with_phrases(
                seed, *["garden grub"] * 4 * (seed % 5 == 0), "you"
            ),
            0,
        )
        for seed in range(100, 500)
    ]
    rows += [
        (generate_text_with_phrases(1, "you grub", "bystander", "bystander"), 1)
    ] * 30 + [(None, 1), ("", 1), ("zonkface", None)]
    return with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity_model(labelled)


def test_probabilities_match_interpolated_kneser_ney_formula(spark):
    rows = [
        ("a", "a", 4, 2),
        ("a", "c", 0, 3),
        ("b", "a", 1, 0),
        ("b", "b", 1, 0),
        ("c", "c", 0, 1),
    ]
    counts_df = make_df(
        spark, "context string, predicted string, one long, two long", rows
    )
    factors_df = fit_kneser_ney(
        counts_df,
        counts_df.select("predicted").distinct(),
        ["one", "two"],
        discount=0.5,
    )
    factors = {
        (row.context, row.predicted): np.array(row[2:]) for row in factors_df.collect()
    }
    products = [
        [
            factors[context, ANY] * factors[ANY, word] * factors.get((context, word), 1)
            for word in "abc"
        ]
        for context in "abc"
    ]
    probabilities = np.moveaxis(np.array(products), 2, 0)
    shared_prob = (2 - 0.5) / 5 + (0.5 * 3 / 5) / 3
    continuation_prob = (0.5 * 2 / 3) * shared_prob
    assert probabilities[0, :, 2] == pytest.approx(
        [0.5 / 4 * continuation_prob, 0.5 * continuation_prob, continuation_prob]
    )
    assert (
        probabilities.sum(axis=2) == pytest.approx(np.ones((2, 3)))
        and probabilities.min() > 0
    )


def test_model_uses_context_and_stems_and_is_robust_to_duplicates(spark, model):
    cases = {
        "YOU GRUB!": True,
        "zonkfaced": True,
        "garden grub": False,
        "bystander": False,
        "you": False,
    }
    scores = score_texts(
        spark,
        model,
        [generate_text_with_phrases(999, phrase, phrase, phrase) for phrase in cases],
    )
    assert [score >= 0.5 for score in scores] == list(cases.values())


def test_detects_toxic_bigram_of_non_toxic_words(spark):
    rows = [
        (generate_text_with_phrases(seed, *["go die", "at home"] * 3), 1)
        for seed in range(60)
    ]
    rows += [
        (generate_text_with_phrases(seed, *["go home", "plants die", "at noon"] * 3), 0)
        for seed in range(100, 500)
    ]
    rows = [
        (f"{text} at home plants die at noon go home", toxic) for text, toxic in rows
    ]
    cases = {"go die": True, "go home": False, "plants die": False}
    scores = score_texts(
        spark,
        fit_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows)),
        [generate_text_with_phrases(999, *[phrase] * 4) for phrase in cases],
    )
    assert [score >= 0.5 for score in scores] == list(cases.values())


def test_task_emits_each_candidate_bigram_once_across_arrow_batches(spark):
    bigrams_df = make_df(
        spark,
        "first string, second string",
        [("go", "die"), ("die", "go"), ("you", "go")],
    )
    texts_df = make_df(
        spark,
        "text string, vote double",
        [("Go die, you fool, go die", 0.5), ("go you go", 1.0)] * 10,
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        votes = collect_sorted_rows(
            toxicity._votes_for(
                skew.Lookup(bigrams_df, toxicity.BIGRAM_COLUMNS), texts_df.coalesce(1)
            )
        )
    assert votes == [("go", "die", 5.0), ("you", "go", 10.0)]


def test_partial_aggregate_count_is_bounded_by_default_parallelism(spark):
    n_cores = spark.sparkContext.defaultParallelism
    bigram_lookup = skew.Lookup(
        make_df(spark, "first string, second string", [("go", "home")]),
        toxicity.BIGRAM_COLUMNS,
    )
    texts_df = spark.range(10 * n_cores, numPartitions=5 * n_cores).selectExpr(
        "'now go home' AS text", "0.5D AS vote"
    )
    votes = [row.vote for row in toxicity._votes_for(bigram_lookup, texts_df).collect()]
    assert len(votes) <= n_cores and sum(votes) == 5 * n_cores


@pytest.mark.parametrize(
    "limit", [0, skew.MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_bigram_selection_counts_all_non_toxic_documents(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    rows = (
        [("now go die fool", 1.0, 0.0)] * 20
        + [("now go home", 0.0, 1.0)] * 200
        + [("go die go die", 0.0, 0.5)] * 3
    )
    weighted_docs_df = make_df(
        spark, "text string, toxic double, ordinary double", rows
    )
    assert collect_sorted_rows(
        toxicity._find_discriminative_bigrams(weighted_docs_df, 0.1, 5)
    ) == [("die", "fool", 20, 0), ("go", "die", 20, 1.5)]


def test_edge_case_texts_are_non_toxic_and_long_texts_are_not_truncated(spark, model):
    scores = score_texts(
        spark, model, [*EDGE_CASE_TEXTS, LONG_TEXT, LONG_TEXT + " you grub" * 20_000]
    )
    assert (
        scores[:3] == [0, 0, 0]
        and all(0 <= score < 0.5 for score in scores[:-1])
        and 0.5 <= scores[-1] <= 1
    )
    assert score_texts(spark, model, []) == []


def test_shuffle_join_scores_match_broadcast_scores(
    spark, labelled, model, monkeypatch
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text_with_phrases(7, phrase, phrase)
            for phrase in ("you grub", "zonkfaced", "garden grub")
        ]
        * 2,
    ]
    expected = score_texts(spark, model, texts)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    docs_df = with_conflicting_columns(make_docs_df(spark, texts))
    scored_df = fit_toxicity_model(labelled).scored(docs_df)
    assert scored_df.columns == docs_df.columns
    assert [
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_learns_all_discriminative_words_in_large_vocabulary(spark):
    insults = [f"z{i:03x}" for i in range(3_000)]
    rng = random.Random(0)
    rows = [(" ".join(rng.sample(insults, 1_500)), 1) for _ in range(80)] + [
        (generate_text(n, 300), 0) for n in range(400)
    ]
    model = fit_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert (
        min(score_texts(spark, model, [f"{insult} " * 20 for insult in insults])) >= 0.5
    )


@pytest.mark.parametrize(
    "rows",
    [[], [("only one class", 1)], [("same", 0), ("same", 1)], [("", 0), ("!", 1)]],
)
def test_uninformative_training_data_gives_zero_scores(spark, rows):
    assert score_texts(
        spark,
        fit_toxicity_model(make_df(spark, LABELLED_SCHEMA, rows)),
        ["only one class", "same", None],
    ) == [0, 0, 0]


def test_duplicate_labels_do_not_cause_join_fanout(spark):
    docs_df = make_df(spark, DOCS_SCHEMA, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(1, 0), (1, 1), (2, None), (None, 1), (4, 1)]
    )
    assert collect_sorted_rows(
        with_labels(docs_df.withColumn("toxic", F.lit(0)), labels_df)
    ) == [("a", 1)]


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    labels_df = queries.read(spark, str(data_root / "sf0.1"), "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    predictions_df = (
        queries.document_toxicity(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
