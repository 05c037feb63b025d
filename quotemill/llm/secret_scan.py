"""Incrementally scan every version of every document for credentials, deduplicating by content.

Each text is a blob addressed by its SHA-256, and each rule has a version derived from its definition. A ledger on
shared storage records which rule versions each blob has been scanned with and the match offsets; it never stores the
secrets themselves. A run scans only the (blob, rule) pairs missing from the ledger, so a new or edited text is scanned
once, and adding or editing a rule runs only that rule. Findings are then joined back to every path containing the blob.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.batches import split_batches
from quotemill.llm.expressions import null_to_empty
from quotemill.operators.skew import Lookup
from quotemill.sources import files
from quotemill.workspace import allocate_scratch_dir

FINDING_TYPE = pa.struct(
    [("rule_version", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
LEDGER_SCHEMA = pa.schema(
    [
        ("blob", pa.binary()),
        ("rule_versions", pa.list_(pa.string())),
        ("findings", pa.list_(FINDING_TYPE)),
    ]
)
REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports capture `group` of each leftmost, non-overlapping match, if at least `min_length` characters long.

    With `whole_match`, the span covers the whole match instead of the group, such as an assignment including its name.
    The pattern must be valid in both Python and RE2, so lookarounds and backreferences are not supported.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A digest of the rule definition. `whole_match` is omitted when unset, so existing ledgers stay valid."""
        definition = (
            astuple(self)
            if self.whole_match
            else (self.kind, self.pattern, self.group, self.min_length)
        )
        return hashlib.sha256(repr(definition).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Password and token assignments, cloud access keys, and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT_PATTERN, group=2, min_length=12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule("bearer", r"\bBearer\x20+([A-Za-z0-9+/_.=~-]{20,})", 1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1),
    SecretRule(
        "service_token", r"\b(?:gh[oprsu]_|xox[abprs]-|[rs]k_live_)[A-Za-z0-9-]{20,}"
    ),
)
RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger, which has one row per blob and scan with the rule versions applied and their findings."""
    files.make_folder(spark, ledger_dir)
    return spark.read.schema(from_arrow_schema(LEDGER_SCHEMA)).parquet(ledger_dir)


def update_ledger(
    docs: DataFrame,
    ledger_dir: str,
    key_columns: Sequence[str],
    rules: Sequence[SecretRule] = RULES,
) -> None:
    """Scan the (`text`, rule) pairs missing from the ledger and append the results.

    `key_columns` distinguish the copies of a blob, only one of which is scanned. Selecting it shuffles only
    hashes. Ledger rows are independent and duplicates are harmless, so a failed run is safe to retry.
    """
    current_versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    hashed_docs = docs.select(
        _content_hash().alias("blob"),
        F.xxhash64(_content_hash(), *key_columns).alias("copy"),
        "text",
    )
    scan_history = read_ledger(docs.sparkSession, ledger_dir).groupBy("blob")
    scan_history = scan_history.agg(
        F.array_intersect(
            current_versions, F.flatten(F.collect_set("rule_versions"))
        ).alias("seen")
    )
    unique_blobs = (
        hashed_docs.groupBy("blob")
        .agg(F.min("copy").alias("copy"))
        .join(scan_history, "blob", "left")
    )
    pending = unique_blobs.where(
        F.col("seen").isNull()
        | (F.size("seen") < F.size(F.array_distinct(current_versions)))
    )
    texts = Lookup(pending.select("copy", "seen"), ["copy"]).joined_to(
        hashed_docs, "blob", "inner"
    )
    scan_results = texts.mapInArrow(
        lambda batches: _scan(batches, rules), from_arrow_schema(LEDGER_SCHEMA)
    )
    scan_results.write.mode("append").parquet(ledger_dir)


def find_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    key_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Return `docs` with a `secrets` column holding the (kind, start, end) spans found in each full `text`.

    Spans are sorted by start, then by rule order; spans of different kinds may overlap. A null or empty text has no
    spans. Duplicate rows and rows with null keys are preserved, and an existing `secrets` column is replaced.
    Pass the same `ledger_dir` to every run to scan incrementally; if omitted, a new scratch directory is used.
    """
    spark = docs.sparkSession
    ledger_dir = ledger_dir or allocate_scratch_dir(spark, "secret-ledger")
    update_ledger(docs, ledger_dir, key_columns, rules)
    rows = docs.select(
        F.struct("*").alias("row"),
        _content_hash().alias("blob"),
        F.xxhash64(*key_columns).alias("copy"),
    )
    joined = Lookup(
        _get_findings_by_blob(read_ledger(spark, ledger_dir), rules), ["blob"]
    ).joined_to(rows, "copy")
    row = F.col("row").withField("secrets", F.coalesce("secrets", F.array()))
    return joined.select(row.alias("row")).select("row.*")


def redacted(
    text: Column | str, secrets: Column | str, placeholder: str = REDACTION_PLACEHOLDER
) -> Column:
    """Replace each run of overlapping spans with a single placeholder. Texts without spans stay in the JVM."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                text and _replace_spans(text, text_spans, placeholder)
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(redact_batch(F.when(F.size(secrets) > 0, text), secrets), text)


def _content_hash() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _scan(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in split_batches(batches, column="text"):
        texts = batch["text"].fill_null("")
        pending = [
            sorted(rules_by_version.keys() - set(seen or ()))
            for seen in batch["seen"].to_pylist()
        ]
        findings = [[] for _ in pending]
        for version, rule in rules_by_version.items():
            rows = np.flatnonzero(
                [version in pending_versions for pending_versions in pending]
            )
            # Prefilter with RE2, which is much faster than Python's re but does not report match positions.
            has_match = pc.match_substring_regex(
                texts.take(rows), rule.pattern
            ).to_numpy(zero_copy_only=False)
            for row in rows[has_match]:
                findings[row] += [
                    (version, *span) for span in rule.spans(texts[row].as_py())
                ]
        yield pa.RecordBatch.from_pydict(
            {"blob": batch["blob"], "rule_versions": pending, "findings": findings},
            LEDGER_SCHEMA,
        )


def _get_findings_by_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the sorted findings of the current rule versions for each blob with any finding in the ledger."""
    versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def resolve_rule_index(finding: Column) -> Column:
        rule_index = F.array_position(versions, finding["rule_version"]).cast("int")
        return F.struct(
            finding["start"].alias("start"),
            rule_index.alias("rule"),
            finding["end"].alias("end"),
        )

    def resolve_kind(span: Column) -> Column:
        kind = F.element_at(kinds, span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    findings = F.transform(
        F.array_distinct(F.flatten(F.collect_set("findings"))), resolve_rule_index
    )
    spans = F.transform(
        F.sort_array(F.filter(findings, lambda span: span["rule"] > 0)), resolve_kind
    )
    return (
        ledger.where(F.size("findings") > 0).groupBy("blob").agg(spans.alias("secrets"))
    )


def _replace_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], placeholder]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
