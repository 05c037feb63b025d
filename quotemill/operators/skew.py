"""Joins and aggregations that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotemill.workspace import materialize

ROWS_PER_SALT = 100_000
MAX_SALTS = 10_000
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_BYTES = 128 << 20
# Conservative estimate of per-field overhead in a broadcast hash table, excluding variable-length data.
BYTES_PER_FIELD = 24


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task reduces a hot key to one row before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in {*keys, *order_by}]
    max_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_greatest")
    )
    return max_rows.select(*keys, "_greatest.*").select(*rows.columns)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Perform a left or inner equi-join, salting hot keys to distribute their fact rows across tasks.

    A hot key's fact rows are hashed on `spread_by` into buckets of about ROWS_PER_SALT rows, and its lookup
    rows are replicated once per bucket. Other keys are joined normally. Only the list of the MAX_HOT_KEYS
    hottest keys is broadcast; any other key has too small a share of the rows to need salting.
    """
    hot_keys = F.broadcast(
        facts.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *join_keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    left = facts.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), n_salts)
    )
    right = lookup.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        left.drop("_salts")
        .join(right.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """A lookup table that is materialized and sized once, for joining to much larger fact tables.

    A small lookup is broadcast to avoid shuffling the fact table. Otherwise the join is salted.
    """

    def __init__(self, rows: DataFrame, join_keys: Sequence[str]):
        row_bytes = sum(
            _estimate_field_bytes(name, dtype) for name, dtype in rows.dtypes
        )
        observation = Observation()
        self.rows = materialize(
            rows.observe(observation, F.sum(row_bytes).alias("bytes")), "lookup"
        )
        self.keys = list(join_keys)
        self.is_small = (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES

    def joined_to(
        self, facts: DataFrame, spread_by: str, how: str = "left"
    ) -> DataFrame:
        """Join `facts` to this lookup, using a broadcast join if it is small and `salted_join` otherwise."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        return salted_join(facts, self.rows, self.keys, spread_by, how)


def _estimate_field_bytes(name: str, kind: str) -> Column:
    content_bytes = F.lit(0)
    if kind in ("string", "binary"):
        content_bytes = F.octet_length(name)
    elif kind.startswith(("array", "map", "struct")):
        # A nested number takes eight bytes in a row and at least two characters in JSON, hence the factor of four.
        content_bytes = F.octet_length(F.to_json(name)).cast("long") * 4
    return F.coalesce(content_bytes, F.lit(0)).cast("long") + BYTES_PER_FIELD
