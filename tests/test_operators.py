"""Tests that skew-aware operators match their naive equivalents, which process each key in a single task."""

import random
from collections import Counter
from math import inf, nan

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import round_half_up
from quotemill.operators import skew
from quotemill.operators.components import component_roots
from quotemill.operators.history import map_histories
from quotemill.operators.indicators import to_gold, with_indicators
from quotemill.operators.ordered import (
    SEGMENT_COLUMN,
    with_row_number,
    with_preceding_aggregate,
    with_segment,
    with_trailing_window_columns,
)
from quotemill.operators.skew import get_max_row_per_key, salted_join
from quotemill.schemas import GOLD_SCHEMA
from quotemill.session import using_settings
from tests.builders import at, make_bar, make_df
from tests.comparing import assert_rows, get_physical_plan, collect_sorted_rows

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share one key and two thirds of those share one timestamp."""
    rng = random.Random(3)
    keys = ["HOT"] * 6 + ["", "Ö", "cold", " ", None, "\U0001d400"]
    rows = [
        (
            rng.choice(keys),
            at(rng.choice([0, 0, rng.uniform(-9, 9)])),
            row_id,
            rng.choice([None, rng.randrange(999)]),
        )
        for row_id in rng.sample(range(-(10**15), 10**15), 40_000)
    ]
    return (
        make_df(spark, "key string, time timestamp, id long, value long", rows)
        .repartition(5)
        .checkpoint()
    )


def test_segments_split_hot_key_with_tied_timestamps(skewed):
    sizes = Counter(
        collect_sorted_rows(
            with_segment(skewed, ["key"], ORDER_COLUMNS), SEGMENT_COLUMN
        )
    )
    assert max(sizes.values()) < 0.02 * skewed.count()


@pytest.mark.parametrize("lookback", [1, 9])
def test_trailing_windows_span_segment_boundaries(skewed, lookback):
    def build_columns(window):
        total = F.sum("value").over(window.rowsBetween(-lookback, 0))
        return {"total": total, "far": F.lag("id", lookback).over(window)}

    expected_df = skewed.withColumns(
        build_columns(Window.partitionBy("key").orderBy(*ORDER_COLUMNS))
    )
    assert collect_sorted_rows(
        with_trailing_window_columns(
            skewed, ["key"], ORDER_COLUMNS, lookback, build_columns
        )
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_and_row_numbers_span_segment_boundaries(skewed, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    preceding_max = F.max("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    actual_df = with_preceding_aggregate(
        skewed, keys, ORDER_COLUMNS, "record", F.max, F.col("value")
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumn("record", preceding_max)
    )
    assert collect_sorted_rows(
        with_row_number(skewed, keys, ORDER_COLUMNS)
    ) == collect_sorted_rows(skewed.withColumn("n", F.row_number().over(window)))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, skewed, how, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 500)
    lookup = make_df(
        spark,
        "key string, label int",
        [("HOT", 1), ("cold", 2), ("cold", 3), ("absent", 4), (None, 5)],
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, shuffle_join_conf):
        joined = salted_join(skewed, lookup, ["key"], "id", how)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            skewed.join(lookup, "key", how)
        )
        hot_key_counts = Counter(
            partition_id
            for key, partition_id in collect_sorted_rows(
                joined.select("key", F.spark_partition_id())
            )
            if key == "HOT"
        )
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 3


def test_max_row_per_key_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        "k int, a int, b string",
        [(1, None, "x"), (1, -5, "y"), (2, None, "z"), (2, None, "z")],
    )
    assert collect_sorted_rows(get_max_row_per_key(df, ["k"], ["a"])) == [
        (1, -5, "y"),
        (2, None, "z"),
    ]


def test_connected_components_resolve_long_shuffled_chain_per_key(spark):
    nodes = random.Random(5).sample(range(200), 200)
    chain = [(1, max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)]
    edges = make_df(
        spark,
        "graph int, node int, parent int",
        [*chain, (2, 5, 3), (2, 5, 4), (2, 9, 8), (2, 9, 8)],
    )
    expected = [(1, node, 0) for node in range(1, 200)] + [
        (2, 4, 3),
        (2, 5, 3),
        (2, 9, 8),
    ]
    assert collect_sorted_rows(component_roots(edges, ["graph"])) == expected


def test_map_histories_preserves_groups_across_arrow_batches(spark):
    lengths = {f"S{index}": 1 + index * 3 for index in range(20)}
    quotes = make_df(
        spark,
        "stored_prices",
        [make_bar(s, n, 1.0) for s, length in lengths.items() for n in range(length)],
    )

    def count_rows_per_symbol(histories: pd.DataFrame) -> pd.DataFrame:
        return histories.groupby("symbol", as_index=False).size()

    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(
            map_histories(quotes, count_rows_per_symbol, "symbol string, size long"),
            lengths.items(),
        )


@pytest.mark.parametrize("decimals", [2, 4, 6])
def test_round_half_up_matches_spark_round(spark, decimals):
    rng = random.Random(decimals)
    ties = [
        (rng.randrange(-(10**exponent), 10**exponent) + 0.5) / 10**decimals
        for exponent in range(1, 17)
        for _ in range(300)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10**exponent
        for exponent in range(-8, 18)
        for _ in range(300)
    ]
    df = make_df(
        spark,
        "x double",
        [(x,) for x in [*ties, *random_values, None, nan, inf, -inf, -0.0, 1.7e308]],
    )
    actual = round_half_up("x", decimals).cast("string")
    expected = F.round("x", decimals).cast("string")
    assert collect_sorted_rows(df.where(~actual.eqNullSafe(expected))) == []


def test_skewed_history_is_segmented_without_changing_indicators(spark):
    rng = random.Random(8)
    lengths = {"LONG": 9_000, **{f"S{index}": 100 for index in range(180)}}
    closes = [None, 0.0, *[rng.uniform(5, 50) for _ in range(40)]]
    bars = [
        make_bar(symbol, offset, rng.choice(closes))
        for symbol, length in lengths.items()
        for offset in range(length)
    ]
    quotes = make_df(spark, "stored_prices", bars).checkpoint()
    assert SEGMENT_COLUMN in get_physical_plan(to_gold(quotes))
    assert SEGMENT_COLUMN not in get_physical_plan(
        to_gold(quotes.where("symbol != 'LONG'"))
    )
    assert collect_sorted_rows(to_gold(quotes)) == collect_sorted_rows(
        with_indicators(quotes)
    )


def test_indicators_match_hand_calculated_values(spark):
    symbol_a_bars = [
        make_bar("A", 1, 10.0, 100),
        make_bar("A", 2, 11.0, 120),
        make_bar("A", 5, 9.9, 140),
    ]
    gold = with_indicators(
        make_df(
            spark,
            "stored_prices",
            [*symbol_a_bars, make_bar("B", 1, 0.0), make_bar("B", 3, 5.0)],
        )
    )
    assert gold.columns == GOLD_SCHEMA.names
    assert [
        row[2:]
        for row in collect_sorted_rows(gold, "symbol", "date", *GOLD_SCHEMA.names[7:])
    ] == [
        (None, None, None, 10.0, 10.0, None, 100.0),
        (10.0, 1.0, 10.0, 10.5, 10.5, None, 110.0),
        (11.0, -1.1, -10.0, 10.3, 10.3, 14.1421, 120.0),
        (None, None, None, 0.0, 0.0, None, 100.0),
        (0.0, 5.0, None, 2.5, 2.5, None, 100.0),
    ]
