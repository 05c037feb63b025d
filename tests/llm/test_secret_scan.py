"""Tests for secret scanning and the scan ledger. All credentials are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from quotemill.llm import queries
from quotemill.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    find_secrets,
    read_ledger,
    redacted,
)
from quotemill.operators import skew
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
)

HEX = "0123456789abcdef"
SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_secret_spans(text):
    spans = [
        (*m.span(), "assign")
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return ",".join(
        f"{kind}:{start}:{end}"
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    )


def collect_secret_kinds_by_path(scanned_df, *path_columns):
    return collect_sorted_rows(
        scanned_df.select(*path_columns, F.array_join("secrets.kind", " "))
    )


def test_base_rule_spans_match_brute_force_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "X7" * 7,
        HEX,
        "abc",
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{LONG_TEXT} token={HEX}",
        *["".join(rng.choices(fragments, k=30)) for _ in range(300)],
    ]
    make_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, spans in enumerate(
        brute_force_secret_spans(text or "") for text in texts
    ):
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert (
        collect_sorted_rows(queries.document_secrets(spark, str(tmp_path))) == expected
    )


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    texts = [
        f'😀 Token = "{HEX}"',
        "password = elevenchars",
        "passwd:twelve_chars",
        "token=token: twelve_chars",
    ]
    make_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(
        queries.document_secrets(spark, str(tmp_path)), "doc_id", "spans"
    )
    assert actual == list(enumerate(["assign:2:27,hex:11:27", "", "assign:0:19", ""]))


@pytest.mark.parametrize(
    "limit", [0, skew.MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_scans_only_new_blob_and_rule_version_pairs(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    ledger_path = str(tmp_path / "ledger")
    path_columns = ["file", "revision"]

    def run_scan(rows, rules):
        scanned_df = find_secrets(
            make_df(spark, "file string, revision int, text string", rows),
            ledger_path,
            path_columns,
            rules,
        )
        n_pairs = (
            read_ledger(spark, ledger_path)
            .agg(F.sum(F.size("rule_versions")))
            .first()[0]
        )
        return [
            row[-1] for row in collect_secret_kinds_by_path(scanned_df, *path_columns)
        ], n_pairs

    history = [
        ("a", 1, f"pin 1234 {HEX}"),
        ("a", 2, "clean"),
        ("b", 1, f"pin 1234 {HEX}"),
    ]
    assert run_scan(history, BASE_RULES) == (["hex", "", "hex"], 2 * 3)
    history += [("b", 2, "clean"), ("c", 1, "pin 12")]
    assert run_scan(history, BASE_RULES) == (["hex", "", "hex", "", ""], 3 * 3)
    assert run_scan(history, [*BASE_RULES, SecretRule("pin", r"pin \d+")]) == (
        ["pin hex", "", "pin hex", "", "pin"],
        3 * 4,
    )
    for _ in range(2):
        assert run_scan(history, [SecretRule("pin", r"pin \d{4}")]) == (
            ["pin", "", "pin", "", ""],
            3 * 5,
        )


def test_redacts_known_formats_and_merges_overlapping_spans(spark):
    cases = {
        f'é token = "{HEX}{HEX}", {HEX}.': 'é token = "*", *.',
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY----- end": "* end",
        "see db://admin:made-up@host/x": "see db://admin:*@host/x",
        f"Bearer {'x' * 20} ghp_{'x' * 36} eyJ{'x' * 8}.eyJ{'x' * 8}.{'x' * 8}": "Bearer * * *",
        "a token: short, at https://example.com:8080/a@b": "a token: short, at https://example.com:8080/a@b",
        "": "",
        None: None,
    }
    scanned_df = find_secrets(make_docs_df(spark, cases))
    assert collect_sorted_rows(
        scanned_df.select("doc_id", redacted("text", "secrets", "*"))
    ) == list(enumerate(cases.values()))


def test_preserves_duplicate_rows_null_paths_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(1, HEX), (1, HEX), (1, "clean"), (None, HEX)])
    )
    scanned_df = find_secrets(docs_df)
    assert scanned_df.columns == docs_df.columns
    assert sorted(collect_secret_kinds_by_path(scanned_df, "doc_id"), key=str) == [
        (1, ""),
        (1, "hex"),
        (1, "hex"),
        (None, "hex"),
    ]
    assert find_secrets(docs_df.limit(0)).collect() == []
