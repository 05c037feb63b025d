"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
Stage outputs are materialized as Parquet in the shared directory to limit recomputation after executor loss.
All stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import language, packing, queries, secret_scan, simhash
from quotemill.llm.expressions import is_held_out
from quotemill.llm.vocabulary import Vocabulary
from quotemill.workspace import materialize

# Cosine similarity of unrelated profiles varies by about 0.02, so scores below this match no trained language.
MIN_LANGUAGE_SCORE = 0.1


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Keep those with no words, and keep all if the labels are missing a class."""
    return queries.train_toxicity_model(
        docs, queries.read(spark, sf_dir, "labels")
    ).without_toxic(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the corpus languages.

    If no document has a language label, keep every document that contains a letter.
    """
    model = language.fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, and deduplicate identical rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. Documents without secrets are unchanged."""
    scanned = secret_scan.find_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    scanned = scanned.withColumn("text", secret_scan.redacted("text", "secrets"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(F.size("secrets") > 0, F.length("text")).otherwise(
                F.col("row.n_chars")
            ),
        )
    return scanned.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return one row per segment with its token IDs and their checksum."""
    return packing.pack_documents(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
