"""Ingestion: validate the quote service's responses and land the latest accepted one per symbol."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import BadInputError
from quotemill.functions.payloads import symbol_to_file_name, has_series_key
from quotemill.functions.times import to_utc_date
from quotemill.operators.parsing import flatten_payloads, with_pushdown_barrier
from quotemill.operators.skew import Lookup
from quotemill.schemas import LONG, STRING, TIMESTAMP, build_schema
from quotemill.sources.datasets import read_dataset, read_table, replace_dataset
from quotemill.sources.landing import write_landing_folder
from quotemill.workspace import materialize, allocate_scratch_dir, temporary_folders

log = logging.getLogger(__name__)

MIN_HTTP_ERROR_STATUS = 400

RECEIPT_SCHEMA = build_schema(
    file_name=STRING, response_id=LONG, fetched_at=TIMESTAMP, size_bytes=LONG
)


@dataclass(frozen=True)
class IngestReport:
    """Counts of landed files and rejected responses for an ingestion run."""

    files_landed: int
    responses_rejected: int


def _is_http_success() -> Column:
    return F.coalesce(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.lit(False))


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add a `verdict` column that classifies each response as "http_error", "bad_payload" or "accepted".

    The service returns rate-limit messages with HTTP 200, so a success status is not enough: the body must be a
    complete JSON object that contains the series key.
    """
    verdict = F.when(~_is_http_success(), "http_error").when(
        has_series_key(F.col("body")), "accepted"
    )
    return with_pushdown_barrier(responses, verdict=verdict.otherwise("bad_payload"))


def get_latest_payloads(
    responses: DataFrame, verdicts: DataFrame, *keys: str
) -> DataFrame:
    """Return the response with the highest ID per `file_name` and `keys`, among those accepted in `verdicts`.

    Selection uses only the IDs. As long as they fit in a broadcast join, response bodies are not shuffled or sorted.
    """
    accepted = verdicts.filter(F.col("verdict") == "accepted").withColumn(
        "file_name", symbol_to_file_name(F.col("symbol"))
    )
    latest_ids = accepted.groupBy(*keys, "file_name").agg(
        F.max("response_id").alias("response_id")
    )
    payloads = responses.select("response_id", "fetched_at", "body")
    latest_payloads = Lookup(latest_ids, ["response_id"]).joined_to(
        payloads, "fetched_at", "inner"
    )
    return latest_payloads.select(
        *keys, "file_name", "response_id", "fetched_at", "body"
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Apply `flatten_payloads` to responses, uppercasing symbols and giving failed requests the status "http_error".

    Only accepted responses yield quotes, since parsing requires a complete payload with the series key.
    """
    flattened = flatten_payloads(
        responses.withColumns(
            {
                "symbol": F.upper("symbol"),
                "body": F.when(_is_http_success(), F.col("body")),
            }
        )
    )
    return flattened.withColumn(
        "status", F.when(_is_http_success(), F.col("status")).otherwise("http_error")
    )


def land_responses(
    responses: DataFrame, landing_dir: str, audit_dir: str, strict: bool = False
) -> IngestReport:
    """Write one file per symbol to the landing directory.

    The `rejected_responses` and `receipts` (one row per file) datasets are written under `audit_dir`. A rejected
    response never overwrites a file. In strict mode it fails the job before anything is landed.
    """
    is_rejected = F.col("verdict") != "accepted"
    rejected_path = f"{audit_dir}/rejected_responses"
    with temporary_folders(responses.sparkSession):
        # Parse bodies only once. Accepted bodies are re-read from the input, which is cheaper than materializing them.
        classified = with_verdict(responses).withColumn(
            "body", F.when(is_rejected, F.col("body"))
        )
        verdicts = materialize(classified, "verdicts")
        n_rejected = replace_dataset(verdicts.filter(is_rejected), rejected_path)
        if strict and n_rejected:
            raise BadInputError(
                f"{n_rejected} responses were rejected; see {rejected_path}."
            )
        n_files = write_landing_folder(
            get_latest_payloads(responses, verdicts),
            landing_dir,
            f"{audit_dir}/receipts",
        )
    log.info("Landed %d files and rejected %d responses", n_files, n_rejected)
    return IngestReport(n_files, n_rejected)


def summarize_fetches(responses: DataFrame) -> DataFrame:
    """Count fetch attempts by verdict for each day and symbol.

    The outcome is "ok" if the first attempt was accepted, "recovered" if a later one was, and "failed" otherwise.
    """
    verdict = F.col("verdict")
    first_accepted_id = F.min(F.when(verdict == "accepted", F.col("response_id")))
    outcome = F.when(first_accepted_id.isNull(), "failed").when(
        first_accepted_id == F.min("response_id"), "ok"
    )
    return (
        with_verdict(responses)
        .groupBy(
            to_utc_date("fetched_at").alias("run_date"),
            F.upper("symbol").alias("symbol"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(verdict == "accepted").alias("accepted"),
            F.count_if(verdict == "http_error").alias("http_errors"),
            F.count_if(verdict == "bad_payload").alias("bad_payloads"),
            outcome.otherwise("recovered").alias("outcome"),
        )
    )


def land_quote_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each symbol's latest accepted response as a raw file and return the receipts. Errors never overwrite data."""
    scratch_dir = allocate_scratch_dir(spark, "ingest")
    land_responses(
        read_table(spark, data_dir, "quote_responses"),
        f"{scratch_dir}/landing",
        f"{scratch_dir}/audit",
    )
    return read_dataset(spark, f"{scratch_dir}/audit/receipts", RECEIPT_SCHEMA)


def fetch_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all recorded fetch attempts by day and symbol."""
    return summarize_fetches(read_table(spark, data_dir, "quote_responses"))
