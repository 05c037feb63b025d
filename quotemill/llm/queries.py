"""Predefined queries. Each applies one operator to a full table in `data_dir` and returns row-level results.

Long outputs are reported as digests, so that two runs can be compared cheaply.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    bpe,
    language,
    neighbours,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from quotemill.llm.expressions import is_held_out, null_to_empty
from quotemill.llm.url_filter import ALLOW, BLOCK, StaticRule
from quotemill.llm.vocabulary import ID_BYTES, Vocabulary
from quotemill.sources.datasets import table_path
from quotemill.workspace import allocate_scratch_dir

# Manually maintained allowlist and blocklist for the crawl.
STATIC_URL_RULES = (
    StaticRule(ALLOW, "org", "/"),
    StaticRule(BLOCK, "example.org", "/es/"),
    StaticRule(BLOCK, "example.org", "/en/1"),
    StaticRule(ALLOW, "com", "/fr/"),
    StaticRule(BLOCK, "com", "/de/"),
)
QUERY_EVERY, NEIGHBOURS = 20, 20
SHARDS, RECORD_HEADER_BYTES = 24, 8


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    return secret_scan.find_secrets(
        read(spark, data_dir, "documents").select("doc_id", "text"), rules=rules
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using the static rules and rules mined from the pages they label."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_rules(
        url_filter.label_with_static_rules(pages, STATIC_URL_RULES)
    )
    return url_filter.classify_urls(pages, STATIC_URL_RULES, mined_rules).drop("url")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    return bpe.encode(
        read(spark, data_dir, "documents"), Vocabulary.load(), decoded=True
    ).select(
        "doc_id",
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and return each piece's sequence and offset."""
    pieces = packing.pack_documents(
        read(spark, data_dir, "documents"), Vocabulary.load()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def write_and_list_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards of equal row counts in a scratch directory and return the manifest."""
    manifest = sharding.write_shards(
        read(spark, data_dir, "documents"),
        allocate_scratch_dir(spark, "shards"),
        SHARDS,
    )
    return manifest.select(
        "doc_id",
        (
            F.octet_length(null_to_empty("text")).cast("long") + RECORD_HEADER_BYTES
        ).alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on the labels that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read(spark, data_dir, "labels"))
    scored = model.scored(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents that are not held out."""
    return toxicity.fit_toxicity_model(
        toxicity.with_labels(docs, labels.filter(~is_held_out()))
    )
