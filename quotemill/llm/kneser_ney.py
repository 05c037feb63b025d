"""Interpolated Kneser-Ney bigram models (Chen and Goodman, 1998), one per class, with a shared backoff distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bigrams import ANY
from quotemill.operators.skew import Lookup

DISCOUNT = 0.75


def fit_kneser_ney(
    counts: DataFrame,
    symbols: DataFrame,
    classes: Sequence[str],
    discount: float = DISCOUNT,
) -> DataFrame:
    """Convert rows of `context`, `predicted` and per-class counts into probability factors with the same columns.

    `symbols` lists every possible `predicted` symbol, observed or not. A bigram's probability is the product of three
    factors, each defaulting to 1: the symbol's continuation probability (stored with context ANY), the context's
    backoff weight (stored with symbol ANY), and a bigram factor that adds the discounted count. Unseen bigrams
    therefore need no rows.
    """
    if not 0 < discount <= 1:
        raise ValueError("discount must be above 0 and at most 1.")

    def summarize_counts(name: str) -> Column:
        """Aggregate a count column into its total and its backoff weight, the mass reserved for the next lower order."""
        backoff_weight = F.coalesce(
            F.try_divide(discount * F.count_if(F.col(name) > 0), F.sum(name)),
            F.lit(1.0),
        )
        return F.struct(
            F.greatest(F.sum(name), F.lit(1)).alias("total"),
            backoff_weight.alias("weight"),
        ).alias(name)

    def apply_discount(name: str) -> Column:
        return F.greatest(F.col(name) - discount, F.lit(0.0))

    n_contexts = [F.count_if(F.col(name) > 0).alias(name) for name in classes]
    continuation_counts = counts.groupBy("predicted").agg(
        F.count("*").alias("shared"), *n_contexts
    )
    continuation_counts = symbols.join(continuation_counts, "predicted", "left").fillna(
        0
    )
    global_stats = continuation_counts.agg(
        F.count("*").alias("n_symbols"), *map(summarize_counts, ["shared", *classes])
    ).first()

    def interpolate(name: str, lower_order_prob: Column | float) -> Column:
        return (
            apply_discount(name) / global_stats[name].total
            + global_stats[name].weight * lower_order_prob
        )

    def compute_bigram_factor(name: str) -> Column:
        context_stats = F.col("tallies")[name]
        return (
            1
            + apply_discount(name)
            / (context_stats["total"] * context_stats["weight"] * F.col("lower")[name])
        ).alias(name)

    shared_prob = interpolate("shared", 1 / max(global_stats.n_symbols, 1))
    lower_order_probs = F.struct(
        *[interpolate(name, shared_prob).alias(name) for name in classes]
    ).alias("lower")
    by_symbol = Lookup(
        continuation_counts.select("predicted", lower_order_probs), ["predicted"]
    )
    by_context = Lookup(
        counts.groupBy("context").agg(
            F.struct(*map(summarize_counts, classes)).alias("tallies")
        ),
        ["context"],
    )
    observed_bigrams = by_symbol.joined_to(
        by_context.joined_to(counts, "predicted"), "context"
    )
    backoff_weights = [F.col("tallies")[name]["weight"] for name in classes]
    return (
        observed_bigrams.select(
            "context", "predicted", *map(compute_bigram_factor, classes)
        )
        .union(by_context.rows.select("context", F.lit(ANY), *backoff_weights))
        .union(by_symbol.rows.select(F.lit(ANY), "predicted", "lower.*"))
    )
