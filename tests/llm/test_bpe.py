"""Tests for BPE encoding and decoding, using the tokenizers library on unsplit texts as the reference."""

import os
import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from quotemill.errors import BadInputError
from quotemill.llm import bpe
from quotemill.llm.vocabulary import Vocabulary, unpack_token_ids
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    fragments = [
        *"aAsStJéÉßÿ×яЯЁİΣ.,!?'<|>-1٣ \n\t\u00a0\u0301\u030c\u0338😀",
        "'ll",
        "<|endoftext|>",
        "The ",
        "ing",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1_000)
    ]
    code_point_text = " ".join(
        f"{chr(code_point)}{suffix}"
        for code_point in range(1, 0x500)
        for suffix in ("", "x.", "!'s")
    )
    return [*EDGE_CASE_TEXTS, LONG_TEXT, code_point_text, *random_texts]


@pytest.fixture(scope="module")
def expected(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("budget", [0, 20_000, bpe.BROADCAST_BYTES])
def test_encode_and_decode_match_reference_for_any_broadcast_budget(
    spark, vocabulary, tokenizer, texts, expected, budget
):
    encoded_df = bpe.encode(
        with_conflicting_columns(make_docs_df(spark, texts)).coalesce(2),
        vocabulary,
        budget,
        decoded=True,
    )
    rows = sorted(
        encoded_df.select(
            "doc_id", unpack_token_ids("ids"), bpe.decode("ids", vocabulary), "decoded"
        ).collect()
    )
    assert all(row[2] == row[3] for row in rows)
    assert [row[1] for row in rows] == expected
    assert [row[2] for row in rows] == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_in_task_encoding_matches_reference(spark, vocabulary, texts, expected):
    rows = collect_sorted_rows(
        make_docs_df(spark, texts).coalesce(2).select("doc_id", vocabulary.ids("text"))
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in rows] == expected


def test_lowercase_accented_and_cyrillic_words_bypass_full_tokenizer(
    vocabulary, tokenizer, monkeypatch
):
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(
        "quotemill.llm.vocabulary.Tokenizer",
        Mock(from_str=lambda definition: tokenizer_spy),
    )
    encode = vocabulary.word_encoder()
    words = ["plain", "éclair", "straße", "año", "да", "Éclair", "x1"]
    tokenizer_spy.encode.reset_mock()
    actual_ids = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encode(pa.array(words)).to_pylist()
    ]
    assert actual_ids == [
        tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]
    assert [call.args[0] for call in tokenizer_spy.encode.call_args_list] == [
        "Éclair",
        "x1",
    ]


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = bpe.build_word_table(
        make_docs_df(spark, ["The cat, the dog.", "THE cat."]), vocabulary
    )
    assert collect_sorted_rows(words_df, "word", "occurrences") == [
        (",", 1),
        (".", 2),
        ("cat", 2),
        ("dog", 1),
        ("the", 3),
    ]


def test_rows_with_null_or_duplicate_ids_are_encoded_independently(spark, vocabulary):
    rows = [
        (1, "cat dog"),
        (1, "cat dog"),
        (1, "bird"),
        (None, "fish"),
        (None, "cow"),
        (None, None),
    ]
    encoded_df = bpe.encode(
        make_df(spark, DOCS_SCHEMA, rows), vocabulary, broadcast_bytes=0
    )
    decoded_rows = encoded_df.select("doc_id", bpe.decode("ids", vocabulary)).collect()
    actual = [(doc_id, text.replace("</w>", "")) for doc_id, text in decoded_rows]
    assert sorted(actual, key=str) == sorted(
        [(doc_id, text or "") for doc_id, text in rows], key=str
    )
    assert bpe.encode(make_docs_df(spark, []), vocabulary).collect() == []


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    df = make_df(
        spark,
        "ids binary",
        [(np.array([0, 99_999, 49_407], "<u4").tobytes(),), (None,)],
    )
    assert collect_sorted_rows(df.select(bpe.decode("ids", vocabulary))) == [
        ("",),
        ("! <|endoftext|>",),
    ]


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(BadInputError):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
