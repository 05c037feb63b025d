"""Tests for the corpus pipeline on documents with injected defects. The insults and password are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from quotemill.llm import toxicity
from quotemill.session import using_settings
from quotemill.workspace import materialize
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 300, ("en", "de")[doc_id % 2])
    for doc_id in range(100)
} | {100: generate_text(100, 30_000)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(doc_id, 40)} zonkface {generate_text(-doc_id, 40)} zonkface"
    for doc_id in range(200, 240, 2)
}
NON_ALPHABETIC_DOCS = {300: None, 301: "", 302: "1234 !!"}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[0],
    402: CLEAN_DOCS[2].upper(),
    404: f"{CLEAN_DOCS[100]} ing",
}
DOCS_WITH_SECRETS = {
    500: f"{generate_text(500, 100)} password = 'not-a-real-password' ing"
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in [*CLEAN_DOCS, *TOXIC_DOCS][:-5]
    ]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_defects(spark, corpus_dir, tokenizer):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | NON_ALPHABETIC_DOCS
        | DUPLICATE_DOCS
        | DOCS_WITH_SECRETS
    )
    rows = [
        (n, text, ("en", "de")[n % 2] if n % 7 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[1]])
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(texts)
    for (name, stage), removed_docs in zip(
        corpus_pipeline.PIPELINE_STAGES,
        [TOXIC_DOCS, NON_ALPHABETIC_DOCS, DUPLICATE_DOCS, {}],
    ):
        docs_df, remaining_ids = materialize(
            stage(spark, docs_df, corpus_dir), name
        ), remaining_ids - set(removed_docs)
        assert docs_df.dtypes == expected_dtypes
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        } == remaining_ids, name

    expected_docs = CLEAN_DOCS | {
        500: DOCS_WITH_SECRETS[500].replace("not-a-real-password", "[REDACTED]")
    }
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_docs.items()
    ]
    pieces = collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir),
        "doc_id",
        "start",
        "ids",
    )
    expected_tokens = [
        token
        for text in expected_docs.values()
        for token in [*tokenizer.encode(text).ids, 2]
    ]
    assert (
        np.frombuffer(b"".join(row[2] for row in pieces), "<u4").tolist()
        == expected_tokens
    )


def test_common_bigram_has_at_most_one_partial_aggregate_per_core(
    spark, corpus_dir, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    original_votes_for = toxicity._votes_for
    partial_aggregate_counts = []

    def spy_votes_for(pairs, texts):
        votes_df = original_votes_for(pairs, texts)
        partial_aggregate_counts.append(
            collect_sorted_rows(votes_df, *toxicity.BIGRAM_COLUMNS).count(
                ("good", "morning")
            )
        )
        return votes_df

    monkeypatch.setattr(toxicity, "_votes_for", spy_votes_for)
    rows = [
        (doc_id, f"good morning {text}")
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS).items()
    ]
    docs_df = make_df(spark, "doc_id long, text string", rows).repartition(3 * n_cores)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        non_toxic_rows = collect_sorted_rows(
            corpus_pipeline.drop_toxic(spark, docs_df, corpus_dir), "doc_id"
        )
    assert non_toxic_rows == [(doc_id,) for doc_id in CLEAN_DOCS]
    assert 0 < sum(partial_aggregate_counts) <= n_cores


def test_empty_input_produces_empty_output(spark, corpus_dir):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
