"""End-to-end tests for the corpus CLI commands, with Parquet input and output."""

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from quotemill.llm.__main__ import main
from quotemill.llm.secret_scan import read_ledger
from quotemill.llm.vocabulary import ID_BYTES, Vocabulary
from tests.builders import make_df
from tests.comparing import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the weather over there is rather thick"
GERMAN = "zwischen zwei zweigen zwitschern zwei schwalben"
# The password is made up for the test.
TEXT_WITH_SECRET = "password=notarealsecret"
ROWS = [
    (1, ENGLISH, "en"),
    (2, ENGLISH, None),
    (3, GERMAN, "de"),
    (4, TEXT_WITH_SECRET, None),
    (5, None, None),
]


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, rows):
        make_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def docs(table):
    return table("documents", DOCUMENTS_SCHEMA, ROWS)


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(command, input_path, *options):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([command, input_path, output_path, *options], spark)
        return spark.read.parquet(output_path)

    return run_command


def test_fingerprint_with_fraction_one_keeps_all_shingles(run, docs):
    sketches = collect_sorted_rows(run("fingerprint", docs, "--fraction", "1"))
    assert [len(sketch) for _, sketch in sketches] == [3, 3, 2, 1, 0]


def test_find_secrets_updates_ledger_idempotently(spark, run, docs, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    for _ in range(2):
        secrets_df = run("find-secrets", docs, "--ledger", ledger_path).selectExpr(
            "doc_id", "inline(secrets)"
        )
        assert collect_sorted_rows(secrets_df) == [(4, "assign", 9, 23)]
        assert read_ledger(spark, ledger_path).count() == 4


def test_judge_urls_generalizes_from_labelled_examples(run, table):
    examples = [
        (f"x://{host}.test/{i}", host == "casino")
        for host in ("casino", "wiki")
        for i in range(9)
    ]
    labels_path = table("labels", "url string, blocked boolean", examples)
    pages_path = table(
        "pages",
        "page_id long, url string",
        [(1, "x://casino.new/"), (2, "x://wiki.new/")],
    )
    assert collect_sorted_rows(
        run("judge-urls", pages_path, "--labels", labels_path), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]


def test_pack_includes_all_encoded_tokens_and_one_eos_per_document(run, docs):
    tokenizer = Tokenizer.from_str(Vocabulary.load().definition)
    doc_lengths = [
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for _, text, _ in ROWS
    ]
    assert [
        len(row.ids) // ID_BYTES
        for row in run("encode", docs).orderBy("doc_id").collect()
    ] == doc_lengths
    sequence_lengths = [
        row.n_tokens for row in run("pack", docs, "--capacity", "8").collect()
    ]
    assert max(sequence_lengths) <= 8 and sum(sequence_lengths) == sum(
        doc_lengths
    ) + len(ROWS)


def test_identify_languages_classifies_unlabelled_text(run, docs):
    predictions = dict(
        collect_sorted_rows(run("identify-languages", docs), "doc_id", "lang")
    )
    assert (predictions[2], predictions[3], predictions[5]) == ("en", "de", "und")


def test_search_accepts_separate_query_table(run, table):
    schema = "vec_id long, embedding array<float>"
    vectors_path = table(
        "vectors", schema, [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]
    )
    neighbours_df = run(
        "search",
        vectors_path,
        "--queries",
        table("queries", schema, [(9, [2.0, 1.0])]),
        "-k",
        "2",
    )
    assert collect_sorted_rows(neighbours_df) == [(9, 1, 3, 3.0), (9, 2, 1, 2.0)]


def test_deduplicate_removes_duplicate_document(run, docs):
    assert collect_sorted_rows(run("deduplicate", docs)) == [
        row for row in ROWS if row[0] != 2
    ]


def test_shard_preserves_all_rows(run, docs):
    sharded_df = run("shard", docs, "--shards", "2")
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "lang") == ROWS
    assert collect_sorted_rows(sharded_df.groupBy("shard").count()) == [(0, 3), (1, 2)]


def test_score_toxicity_trains_on_provided_labels(run, table):
    # The insult is made up for the test.
    texts = [
        (n, f"note {n} is {'a grubnak' if n % 2 else 'a letter'}", None)
        for n in range(62)
    ]
    labels_path = table(
        "labels", "doc_id long, toxic int", [(n, n % 2) for n in range(60)]
    )
    scores = dict(
        collect_sorted_rows(
            run(
                "score-toxicity",
                table("texts", DOCUMENTS_SCHEMA, texts),
                "--labels",
                labels_path,
            )
        )
    )
    assert scores[60] < 0.5 <= scores[61]


def test_does_not_overwrite_existing_output_path(spark, docs):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["fingerprint", docs, docs], spark)
    assert collect_sorted_rows(spark.read.parquet(docs)) == ROWS
