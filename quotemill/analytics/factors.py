"""Extract the leading common factors from daily returns across all symbols, for use in a risk model."""

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import QuotemillError
from quotemill.operators.history import compute_returns
from quotemill.operators.vectors import build_day_axis, pack_vectors, sum_over_blocks
from quotemill.sources.datasets import read_table
from quotemill.workspace import cached

log = logging.getLogger(__name__)

N_FACTORS = 3
KRYLOV_BLOCK_SIZE = 64
MAX_BASIS_SIZE = 8 * KRYLOV_BLOCK_SIZE
MAX_PASSES = 200
RESIDUAL_TOLERANCE = 1e-5
# Squared singular values below this fraction of the largest are treated as rounding noise.
EPSILON = 1e-12


def extract_factors(quotes: DataFrame, n_factors: int = N_FACTORS) -> DataFrame:
    """Return the leading right singular vectors of the symbol-by-day return matrix, with missing days set to 0.

    Each vector has unit norm and its largest-magnitude entry is positive. `explained_share` is its fraction of the
    total sum of squared returns. Fewer than `n_factors` factors are returned if the matrix has a lower rank.
    """
    spark = quotes.sparkSession
    schema = "factor int, date date, weight double, explained_share double"
    with cached(pack_vectors(compute_returns(quotes))) as vectors:
        days = build_day_axis(vectors)
        sum_squares = (
            vectors.select(F.explode("weights").alias("w"))
            .agg(F.sum(F.col("w") * F.col("w")))
            .first()[0]
        )
        if not sum_squares:
            return spark.createDataFrame([], schema)

        def multiply_by_gram(directions: np.ndarray) -> np.ndarray:
            return sum_over_blocks(
                vectors, days, lambda block: (block @ directions).T @ block
            ).T

        eigenvalues, factors = _compute_top_eigenpairs(
            multiply_by_gram, len(days), n_factors
        )

    factors *= np.sign(
        factors[np.abs(factors).argmax(axis=0), np.arange(len(eigenvalues))]
    )
    columns = {
        "factor": np.repeat(
            np.arange(1, len(eigenvalues) + 1, dtype=np.int32), len(days)
        ),
        "date": pa.array(np.tile(days, len(eigenvalues))).cast(pa.date32()),
        "weight": factors.T.ravel(),
        "explained_share": np.repeat(eigenvalues / sum_squares, len(days)),
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _compute_top_eigenpairs(
    multiply_by_gram: Callable[[np.ndarray], np.ndarray], dim: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the top `k` eigenpairs by block Krylov iteration. Each product scans the data, so vectors are batched."""
    basis = np.empty((dim, 0))
    gram_basis = np.empty((dim, 0))
    directions = np.random.default_rng(0).standard_normal((dim, KRYLOV_BLOCK_SIZE))
    for n_passes in range(1, MAX_PASSES + 1):
        new_vectors = np.linalg.qr(np.hstack([basis, directions])).Q[
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        gram_basis = np.hstack([gram_basis, multiply_by_gram(new_vectors)])

        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_basis)
        eigenvalues = eigenvalues[::-1][:MAX_BASIS_SIZE]
        rotation = rotation[:, ::-1][:, :MAX_BASIS_SIZE]
        basis = basis @ rotation
        gram_basis = gram_basis @ rotation
        residuals = gram_basis - basis * eigenvalues

        rank = min(k, np.count_nonzero(eigenvalues > EPSILON * eigenvalues[0]))
        tol = (
            RESIDUAL_TOLERANCE * eigenvalues[:rank]
            + 16 * np.finfo(float).eps * eigenvalues[0]
        )
        if basis.shape[1] == dim or (
            n_passes > 1 and (np.linalg.norm(residuals[:, :rank], axis=0) <= tol).all()
        ):
            log.info("The factors converged after %d passes", n_passes)
            return eigenvalues[:rank], basis[:, :rank]
        directions = residuals[:, :KRYLOV_BLOCK_SIZE]
    raise QuotemillError(f"The factors did not converge in {MAX_PASSES} passes.")


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common return factors from `stored_prices`."""
    return extract_factors(read_table(spark, data_dir, "stored_prices"))
