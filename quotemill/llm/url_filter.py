"""Allow or block URLs using manually maintained static rules, falling back to mined association rules.

FP-growth finds frequent itemsets of tokens among URLs labelled as blocked; URLs with too many frequent tokens for
FP-growth are mined with Apriori instead. Itemsets with enough support and confidence over all labelled URLs become
rules. An inverted index keys each rule by its rarest token, so each URL is tested only against the few rules indexed
under its own tokens.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.expressions import ascii_lower, null_to_empty
from quotemill.operators.skew import Lookup
from quotemill.workspace import materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
RULE_SCHEMA = "antecedent array<string>, support double, confidence double"


@dataclass(frozen=True)
class StaticRule:
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, 2)


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric tokens, prefixed with their URL component, such as `host:casino`."""

    def extract_tokens(prefix: str, group: int) -> Column:
        part = F.lower(F.regexp_extract(null_to_empty(url), URL_PARTS_PATTERN, group))
        tokens = F.regexp_extract_all(part, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_distinct(
        F.concat(
            extract_tokens("host:", 1),
            extract_tokens("path:", 2),
            extract_tokens("query:", 3),
        )
    )


def match_static_rule(
    host: Column, path: Column, static_rules: Sequence[StaticRule]
) -> Column:
    """Return the longest matching static rule as a struct of `rule` and `verdict`, or null. Block rules win ties."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        static_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = F.lit(rule.host + rule.path).alias("rule")
        best_match = best_match.when(
            is_match, F.struct(rule_name, F.lit(rule.verdict).alias("verdict"))
        )
    return best_match


def label_with_static_rules(
    pages: DataFrame, static_rules: Sequence[StaticRule]
) -> DataFrame:
    """Derive each `url`'s `blocked` label from the static rules, for use in `mine_rules` when no other labels exist."""
    url_parts = pages.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    verdict = match_static_rule(F.col("host"), F.col("path"), static_rules)["verdict"]
    return url_parts.select("url", (verdict == BLOCK).alias("blocked"))


def mine_rules(
    labelled: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    min_urls: int = 5,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine blocking rules (antecedent, support, confidence) from rows of `url` and boolean `blocked`.

    A rule must match at least `min_urls` blocked URLs, reach `min_support` as a fraction of all labelled URLs, and not
    be implied by a shorter rule. All such rules are found, regardless of length. `basket_tokens` only selects the
    algorithm: FP-growth is exponential in a URL's frequent token count, so URLs above this limit use Apriori instead.
    Duplicate URLs count once and are treated as blocked if any of their rows is. Rows with nulls are ignored.
    """
    urls = (
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    urls = materialize(urls.withColumn("tokens", tokenize_url("url")), "labelled-urls")
    n_urls, n_blocked = urls.agg(F.count("*"), F.count_if("blocked")).first()
    min_count = max(math.ceil(min_support * n_urls), min_urls, 1)
    if n_blocked < min_count:
        return labelled.sparkSession.createDataFrame([], RULE_SCHEMA)

    baskets = _build_baskets(urls, min_count)
    count_exprs = [
        F.count_if("blocked").alias("n_blocked"),
        F.count_if(~F.col("blocked")).alias("n_allowed"),
    ]
    basket_counts = materialize(
        baskets.groupBy("tokens").agg(*count_exprs), "distinct-baskets"
    )
    is_short = F.size("tokens") <= basket_tokens
    short_baskets = baskets.filter(F.col("blocked") & is_short)
    long_baskets = basket_counts.filter((F.col("n_blocked") > 0) & ~is_short)
    frequent_itemsets = [
        *_mine_with_fp_growth(short_baskets, basket_counts, min_count),
        *_mine_with_apriori(
            long_baskets.select("tokens"),
            basket_counts,
            n_urls - n_blocked,
            min_count,
            min_confidence,
        ),
    ]
    if not frequent_itemsets:
        return labelled.sparkSession.createDataFrame([], RULE_SCHEMA)
    strong_rules = reduce(DataFrame.unionByName, frequent_itemsets).filter(
        F.col("confidence") >= min_confidence
    )
    support = (F.col("n_blocked") / n_urls).alias("support")
    rules = materialize(
        strong_rules.select("antecedent", support, "confidence").distinct(), "url-rules"
    )
    return materialize(_drop_redundant_rules(rules), "url-rules")


def classify_urls(
    pages: DataFrame, static_rules: Sequence[StaticRule], mined_rules: DataFrame
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, the matching static `rule`, `verdict` and `mined_rule`.

    Static rules take precedence. Otherwise, a URL is blocked if a mined rule matches; the rule with the highest
    confidence is reported, with ties broken by support. A null or malformed URL has an empty host and path and is
    allowed. Duplicate rows are preserved, and existing columns with the same names are replaced.
    """
    urls = pages.select("url").distinct().withColumn("tokens", tokenize_url("url"))
    best_antecedent = F.max(F.struct("confidence", "support", "antecedent"))[
        "antecedent"
    ]
    matches = (
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(F.array_join(best_antecedent, " & ").alias("mined_rule"))
    )
    rows = pages.select(
        F.struct("*").alias("row"),
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    rows = Lookup(matches, ["url"]).joined_to(
        rows.withColumn("spread", F.xxhash64(F.to_json("row"))), "spread"
    )
    rows = rows.withColumn(
        "listed", match_static_rule(F.col("host"), F.col("path"), static_rules)
    )
    classified_row = (
        F.col("row")
        .withField("host", F.col("host"))
        .withField("path", F.col("path"))
        .withField("rule", F.col("listed.rule"))
        .withField(
            "verdict",
            F.coalesce(
                "listed.verdict", F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK)
            ),
        )
        .withField("mined_rule", F.col("mined_rule"))
    )
    return rows.select(classified_row.alias("row")).select("row.*")


def _build_baskets(urls: DataFrame, min_count: int) -> DataFrame:
    """Return each URL's `blocked` label and sorted `tokens`, keeping only tokens frequent among blocked URLs."""
    postings = urls.select("url", "blocked", F.explode("tokens").alias("token"))
    frequent_tokens = (
        postings.filter("blocked")
        .groupBy("token")
        .count()
        .filter(F.col("count") >= min_count)
        .select("token")
    )
    by_url = (
        Lookup(frequent_tokens, ["token"])
        .joined_to(postings, "url", "inner")
        .groupBy("url", "blocked")
    )
    return materialize(
        by_url.agg(F.sort_array(F.collect_list("token")).alias("tokens")).drop("url"),
        "baskets",
    )


def _filter_frequent_itemsets(
    candidates: DataFrame, basket_counts: DataFrame, min_count: int
) -> DataFrame:
    """Keep candidates frequent among blocked URLs, adding `n_blocked`, `n_allowed` and `confidence` over all URLs."""
    by_candidate = _match_rules(basket_counts, candidates).groupBy(*candidates.columns)
    counts = by_candidate.agg(
        *[F.sum(name).alias(name) for name in ("n_blocked", "n_allowed")]
    )
    confidence = F.col("n_blocked") / (F.col("n_blocked") + F.col("n_allowed"))
    return counts.filter(F.col("n_blocked") >= min_count).withColumn(
        "confidence", confidence
    )


def _mine_with_fp_growth(
    baskets: DataFrame, basket_counts: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield the itemsets that are frequent within `baskets` alone, with counts from `_filter_frequent_itemsets`."""
    if (n_baskets := baskets.count()) >= min_count:
        # Subtract 0.5 so that rounding inside FP-growth cannot raise the minimum count.
        itemsets = (
            FPGrowth(itemsCol="tokens", minSupport=(min_count - 0.5) / n_baskets)
            .fit(baskets)
            .freqItemsets
        )
        candidates = materialize(
            itemsets.select(F.sort_array("items").alias("antecedent")), "url-candidates"
        )
        yield _filter_frequent_itemsets(candidates, basket_counts, min_count)


def _mine_with_apriori(
    baskets: DataFrame,
    basket_counts: DataFrame,
    n_allowed: int,
    min_count: int,
    min_confidence: float,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets in order of increasing size, including every minimal rule contained in a basket.

    An itemset is not extended once it qualifies as a rule, or if removing one of its tokens leaves its allowed URL
    count unchanged. Any longer rule would then be at least as strong without that token, and therefore redundant.
    """
    distinct_tokens = baskets.select(F.explode("tokens").alias("token")).distinct()
    candidates = distinct_tokens.select(
        F.array("token").alias("antecedent"), F.lit(n_allowed).alias("n_allowed_before")
    )
    while not (candidates := materialize(candidates, "url-candidates")).isEmpty():
        itemsets = materialize(
            _filter_frequent_itemsets(candidates, basket_counts, min_count),
            "url-combinations",
        )
        yield itemsets.drop("n_allowed_before")
        extendable = itemsets.filter(
            (F.col("confidence") < min_confidence)
            & (F.col("n_allowed") < F.col("n_allowed_before"))
        )
        candidates = _generate_candidates(
            extendable.select("antecedent", "n_allowed"), baskets
        )


def _generate_candidates(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Generate the (k+1)-itemsets in `baskets` whose k-subsets are all in `itemsets`.

    Each candidate's `n_allowed_before` is the minimum `n_allowed` of those subsets.
    """
    matches = _match_rules(baskets, itemsets.select("antecedent")).select(
        "antecedent", F.explode("tokens").alias("token")
    )
    extensions = matches.filter(F.col("token") > F.element_at("antecedent", -1))
    candidates = extensions.select(
        F.array_append("antecedent", F.col("token")).alias("longer")
    ).distinct()
    subsets = candidates.withColumn("token", F.explode("longer"))
    subsets = subsets.select(
        "longer", F.array_remove("longer", F.col("token")).alias("antecedent")
    )
    subset_stats = (
        Lookup(itemsets, ["antecedent"])
        .joined_to(subsets, "longer", "inner")
        .groupBy("longer")
    )
    subset_stats = subset_stats.agg(
        F.count("*").alias("n_parts"), F.min("n_allowed").alias("n_allowed_before")
    )
    valid_candidates = subset_stats.filter(F.col("n_parts") == F.size("longer"))
    return valid_candidates.select(
        F.col("longer").alias("antecedent"), "n_allowed_before"
    )


def _build_inverted_index(rules: DataFrame) -> Lookup:
    """Index each rule by the antecedent token that appears in the fewest rules."""
    postings = rules.withColumn("token", F.explode("antecedent"))
    by_rule = postings.join(postings.groupBy("token").count(), "token").groupBy(
        *rules.columns
    )
    return Lookup(
        by_rule.agg(F.min(F.struct("count", "token"))["token"].alias("token")),
        ["token"],
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per (URL, rule) pair where the rule's antecedent is a subset of the URL's `tokens`."""
    candidates = _build_inverted_index(rules).joined_to(
        urls.withColumn("token", F.explode("tokens")), "tokens", "inner"
    )
    return candidates.filter(
        F.forall("antecedent", lambda token: F.array_contains("tokens", token))
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_matches = _match_rules(
        rules.select(F.col("antecedent").alias("tokens")), rules
    )
    redundant = subset_matches.filter(F.size("antecedent") < F.size("tokens")).select(
        F.col("tokens").alias("antecedent")
    )
    return rules.join(redundant, "antecedent", "left_anti")
