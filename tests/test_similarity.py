"""Compare the symbol similarity reports against brute-force results."""

from itertools import product
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from quotemill.analytics import correlation, factors, peers
from quotemill.analytics.crosscheck_sql import (
    CORRELATED_PAIRS_SQL,
    CORRELATION_CLUSTERS_SQL,
    RETURNS_SUBQUERY,
)
from quotemill.sources.datasets import read_table
from quotemill.workspace import materialize
from tests.builders import day, make_df, make_price_history, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql


def load_return_matrix(data_dir) -> pd.DataFrame:
    returns = run_sql(
        f"SELECT symbol, date, return_pct FROM {RETURNS_SUBQUERY}", data_dir
    ).to_pandas()
    return returns.pivot(index="symbol", columns="date", values="return_pct")


@pytest.fixture(scope="module")
def linked_dir(tmp_path_factory):
    """Write a correlation chain, a clique of duplicates, ragged histories and a pair correlated only on shared dates."""
    rng = np.random.default_rng(2)
    u, v, w, x = rng.standard_normal((4, 80))
    quotes = []
    for step, symbol_id in enumerate(rng.permutation(9)):
        quotes += make_price_history(
            f"CHAIN{symbol_id}", np.cos(0.3 * step) * u + np.sin(0.3 * step) * v
        )
    for i in range(15):
        quotes += make_price_history(f"COPY{i}", w)
        quotes += make_price_history(
            f"RAGGED{i}", (w + 0.4 * rng.standard_normal(80))[3 * i :], start=3 * i
        )
    quotes += make_price_history("SPLIT", [1e6, *x[1:]]) + make_price_history(
        "LATE", x[30:], start=30
    )
    quotes += make_price_history("HALTED", [*x[:30], *[0] * 50]) + make_price_history(
        "FLAT", [0] * 80
    )
    return write_tables(tmp_path_factory.mktemp("linked"), {"stored_prices": quotes})


@pytest.mark.parametrize("block_size", [correlation.MIN_BLOCK_SYMBOLS, 7])
def test_tiled_pairs_and_clusters_match_brute_force(spark, linked_dir, block_size):
    quotes_df = read_table(spark, linked_dir, "stored_prices")
    pairs_df = correlation.find_correlated_pairs(quotes_df, block_size)
    assert_matches_sql(pairs_df, CORRELATED_PAIRS_SQL, linked_dir)
    assert ("LATE", "SPLIT") in collect_sorted_rows(pairs_df, "symbol_a", "symbol_b")
    assert_matches_sql(
        correlation.find_correlation_clusters(quotes_df, block_size),
        CORRELATION_CLUSTERS_SQL,
        linked_dir,
    )


def test_pruning_keeps_correlated_pairs_despite_outliers_on_non_overlapping_dates(
    spark, tmp_path
):
    rng = np.random.default_rng(9)
    common_returns = rng.standard_normal(60)
    quotes = []
    for i in range(200):
        days = np.sort(rng.choice(60, 60 - rng.integers(12), replace=False))
        returns = common_returns[days] + 0.3 * rng.standard_normal(len(days))
        returns[: rng.integers(3)] += rng.choice([-30, 5, 300])
        bars = make_price_history(f"S{i}", returns)
        quotes += [
            (row[0], day(int(offset)), *row[2:])
            for row, offset in zip(bars, [0, *days + 1], strict=True)
        ]
    data_dir = write_tables(tmp_path, {"stored_prices": quotes})
    assert (
        assert_matches_sql(
            correlation.correlated_pairs(spark, data_dir),
            CORRELATED_PAIRS_SQL,
            data_dir,
        )
        > 1_000
    )


def test_tiling_avoids_shuffle(spark, linked_dir, capsys):
    correlation.find_correlated_pairs(
        read_table(spark, linked_dir, "stored_prices"), block_size=7
    ).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan and "Generate" not in plan


def test_clique_passes_few_edges_to_connected_components(spark, monkeypatch):
    returns = np.random.default_rng(3).standard_normal(50)
    quotes_df = make_df(
        spark,
        "stored_prices",
        [row for n in range(200) for row in make_price_history(f"S{n:03}", returns)],
    )
    component_roots_spy = Mock(wraps=correlation.component_roots)
    monkeypatch.setattr(correlation, "component_roots", component_roots_spy)
    actual = collect_sorted_rows(
        correlation.find_correlation_clusters(quotes_df, block_size=50),
        "symbol",
        "cluster",
        "cluster_size",
        "n_links",
    )
    assert actual == [(f"S{n:03}", "S000", 200, 199) for n in range(200)]
    assert component_roots_spy.call_args.args[0].distinct().count() < 10


def assert_close_peers(peers_df, data_dir):
    matrix = load_return_matrix(data_dir)
    matrix = matrix[
        (matrix.count(axis=1) >= 40) & (matrix.abs().sum(axis=1) > 0)
    ].fillna(0)
    unit_vectors = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    cosines = unit_vectors @ unit_vectors.T
    rows = collect_sorted_rows(peers_df)
    n_peers = min(5, len(unit_vectors) - 1)
    assert [row[:2] for row in rows] == list(
        product(sorted(unit_vectors.index), range(1, n_peers + 1))
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        {(symbol, peer) for symbol, _, peer, _ in rows if peer != symbol}
    ) == len(rows)

    exact_scores = {
        symbol: np.sort(cosines[symbol].drop(symbol).to_numpy())
        for symbol in unit_vectors.index
    }
    assert [row[3] for row in rows] == pytest.approx(
        [cosines.at[row[0], row[2]] for row in rows], abs=1e-9
    )
    assert (
        np.mean(
            [
                similarity >= exact_scores[symbol][-rank] - 0.05
                for symbol, rank, _, similarity in rows
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("cell_size", [peers.SYMBOLS_PER_CELL, 10])
def test_nearest_peers_approximate_exact_search(spark, data_dir, cell_size):
    assert_close_peers(
        peers.find_nearest_peers(
            read_table(spark, data_dir, "stored_prices"), cell_size
        ),
        data_dir,
    )


def test_finds_sector_peers_without_exhaustive_search(
    spark, tmp_path, caplog, monkeypatch
):
    rng = np.random.default_rng(4)
    sector_returns = rng.standard_normal((20, 50))
    quotes = [
        row
        for n in range(600)
        for row in make_price_history(
            f"S{n}", sector_returns[n % 20] + 0.5 * rng.standard_normal(50)
        )
    ]
    quotes += [
        row
        for n in range(300)
        for row in make_price_history(f"COPY{n}", sector_returns[0])
    ]
    data_dir = write_tables(tmp_path, {"stored_prices": quotes})
    monkeypatch.setattr(peers, "QUERIES_PER_TILE", 100)
    with caplog.at_level("INFO", peers.log.name):
        assert_close_peers(
            peers.find_nearest_peers(
                read_table(spark, data_dir, "stored_prices"), cell_size=20
            ),
            data_dir,
        )
    n_symbols, search_depth, _ = caplog.records[-1].args
    assert search_depth < n_symbols / 5


def test_finds_nearest_neighbor_across_sectors(spark):
    rng = np.random.default_rng(5)
    # The two symbols in each pair share the same base returns but load on different sector factors.
    sector_returns = rng.standard_normal((4, 120))
    returns = (
        np.repeat(rng.standard_normal((150, 120)), 2, axis=0)
        + 0.6 * sector_returns[np.arange(300) % 4]
    )
    quotes = [
        row for n in range(300) for row in make_price_history(f"S{n}", returns[n])
    ]
    nearest_df = peers.find_nearest_peers(
        make_df(spark, "stored_prices", quotes)
    ).where("position = 1")
    peer_by_symbol = dict(collect_sorted_rows(nearest_df, "symbol", "peer"))
    assert sum(peer_by_symbol[f"S{n}"] == f"S{n ^ 1}" for n in range(300)) == 300


def test_materialized_rows_per_symbol_do_not_grow_with_region_count(
    spark, tmp_path, monkeypatch
):
    noise = np.random.default_rng(6).standard_normal((300, 60))
    quotes = [
        row
        for n in range(300)
        for row in make_price_history(f"S{n}", noise[n], start=n % 30)
    ]
    data_dir = write_tables(tmp_path, {"stored_prices": quotes})
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(peers, "materialize", materialize_spy)
    monkeypatch.setattr(peers, "MIN_REGIONS", 20)
    assert_close_peers(
        peers.find_nearest_peers(read_table(spark, data_dir, "stored_prices")), data_dir
    )
    assert max(df.count() for df in materialized_dfs) <= 20 * 300


def test_factors_match_leading_singular_vectors(spark, data_dir):
    matrix = load_return_matrix(data_dir).fillna(0)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    rows = collect_sorted_rows(factors.return_factors(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (factor, date) for factor in (1, 2, 3) for date in matrix.columns
    ]
    for index, actual in enumerate(
        np.array([row[2:] for row in rows]).reshape(3, -1, 2)
    ):
        vector = vectors[index] * np.sign(
            vectors[index][np.abs(vectors[index]).argmax()]
        )
        assert actual[:, 0] == pytest.approx(vector, abs=1e-4)
        assert actual[:, 1] == pytest.approx(
            singular_values[index] ** 2 / (singular_values**2).sum()
        )


def test_factor_count_does_not_exceed_matrix_rank(spark):
    returns = np.random.default_rng(0).standard_normal(200)
    rank_one_df = make_df(
        spark,
        "stored_prices",
        make_price_history("A", returns) + make_price_history("B", -2 * returns),
    )
    assert collect_sorted_rows(
        factors.extract_factors(rank_one_df).select("factor").distinct()
    ) == [(1,)]
    assert factors.extract_factors(
        make_df(spark, "stored_prices", make_price_history("A", [0, 0]))
    ).isEmpty()
