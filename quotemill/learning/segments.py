"""Risk segmentation: k-means clustering on each symbol's volatility and trading volume.

K-means needs many restarts to avoid a poor local optimum, and on a cluster every iteration of every restart is a
Spark job. The symbols are therefore first aggregated into a grid of bounded size, the restarts run on that grid on
the driver, and only the best result is refined on the full dataset.
"""

import logging
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.history import with_returns
from quotemill.sources import files
from quotemill.sources.datasets import read_table
from quotemill.workspace import materialize, allocate_scratch_dir

log = logging.getLogger(__name__)

N_SEGMENTS = 4
MIN_RETURNS = 20
FEATURES = ["log_volatility", "log_volume"]

# The grid has 10 cells per standard deviation and spans 16 deviations in each direction: at most 321 by 321 cells.
CELLS_PER_STDDEV = 10
GRID_EXTENT = 16
N_RESTARTS = 40
MAX_ITERATIONS = 100
# Refinement has converged when at most this fraction of the symbols would be reassigned to another segment.
CONVERGENCE_TOLERANCE = 0.002


def build_risk_features(quotes: DataFrame) -> DataFrame:
    """Return log volatility and log mean volume for symbols with at least 20 returns and positive volatility and volume."""
    return (
        with_returns(quotes)
        .groupBy("symbol")
        .agg(
            F.count("return_pct").alias("n"),
            F.stddev_samp("return_pct").alias("risk"),
            F.avg("volume").alias("volume"),
        )
        .filter(
            (F.col("n") >= MIN_RETURNS) & (F.col("risk") > 0) & (F.col("volume") > 0)
        )
        .select(
            "symbol",
            F.log("risk").alias("log_volatility"),
            F.log("volume").alias("log_volume"),
        )
    )


def segment_symbols(features: DataFrame, model_path: str) -> DataFrame:
    """Add `segment`, numbered from 1 by ascending volatility, and save the scaling and centroids to a new JSON file."""
    features = materialize(features, "risk-features")
    stats = features.agg(
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
        F.count("*"),
    ).first()
    if not stats[2]:
        return features.withColumn("segment", F.lit(None).cast("int"))
    centre = stats[0]
    scale = [stddev or 1.0 for stddev in stats[1]]
    points = features.withColumns(
        {
            axis: (F.col(FEATURES[i]) - centre[i]) / scale[i]
            for i, axis in enumerate("xy")
        }
    )

    assignment_centroids, centroids = _refine_centroids(points, _init_centroids(points))
    order = np.argsort(centroids[:, 0], kind="stable")
    model = {
        "features": FEATURES,
        "centre": centre,
        "scale": scale,
        "segment_means": centroids[order].tolist(),
    }
    files.create_json(features.sparkSession, model_path, model)
    segment_ids = F.lit((np.argsort(order) + 1).tolist())
    return points.select(
        *features.columns,
        F.get(segment_ids, _nearest(assignment_centroids)["index"]).alias("segment"),
    )


def _nearest(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's `index`."""
    candidates = [
        f"named_struct('distance', pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2), 'index', {index})"
        for index, (x, y) in enumerate(centroids.tolist())
    ]
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _init_centroids(points: DataFrame) -> np.ndarray:
    """Return the centroids of the best k-means++ restart on the grid, weighting each cell by its symbol count."""
    clipped = [
        F.least(F.greatest(axis, F.lit(-GRID_EXTENT)), F.lit(GRID_EXTENT))
        for axis in "xy"
    ]
    cell_keys = [F.floor(coordinate * CELLS_PER_STDDEV) for coordinate in clipped]
    cell_stats = points.groupBy(*cell_keys).agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")
    )
    grid = np.array(sorted(cell_stats.select("x", "y", "n").collect()))
    rng = np.random.default_rng(0)
    return min(
        (_fit_weighted_kmeans(grid[:, :2], grid[:, 2], rng) for _ in range(N_RESTARTS)),
        key=lambda run: run[0],
    )[1]


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, :1] - centroids[:, 0]) ** 2 + (
            cells[:, 1:] - centroids[:, 1]
        ) ** 2

    centroids = cells[rng.choice(len(cells), 1, p=weights / weights.sum())]
    while len(centroids) < min(N_SEGMENTS, len(cells)):
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                cells[
                    rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        previous_centroids, centroids = (
            centroids,
            member_weights @ cells / member_weights.sum(axis=1, keepdims=True),
        )
        if np.array_equal(previous_centroids, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all symbols. Return the centroids used for assignment and the resulting segment means."""
    # The grid can yield too few centroids when the only remaining distinct points share a cell.
    while len(centroids) < N_SEGMENTS:
        distance, x, y = points.agg(
            F.max(F.struct(_nearest(centroids)["distance"], "x", "y"))
        ).first()[0]
        if distance < np.finfo(float).eps ** 1.5:
            break
        centroids = np.vstack([centroids, [x, y]])

    assignment_centroids = None
    for iteration in count(1):
        cluster_index = _nearest(centroids)["index"]
        is_reassigned = (
            F.lit(True)
            if assignment_centroids is None
            else cluster_index != _nearest(assignment_centroids)["index"]
        )
        cluster_stats = points.groupBy(cluster_index).agg(
            F.avg("x"), F.avg("y"), F.count("*"), F.count_if(is_reassigned)
        )
        nonempty_clusters, x, y, sizes, reassigned_counts = np.array(
            sorted(cluster_stats.collect())
        ).T
        if reassigned_counts.sum() <= CONVERGENCE_TOLERANCE * sizes.sum():
            log.info("The segments settled after %d steps on all symbols", iteration)
            return assignment_centroids, centroids
        assignment_centroids = centroids[nonempty_clusters.astype(int)]
        centroids = np.column_stack([x, y])


def symbol_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored symbols into four segments by volatility and volume."""
    features = build_risk_features(read_table(spark, data_dir, "stored_prices"))
    return segment_symbols(
        features, f"{allocate_scratch_dir(spark, 'segments')}/model.json"
    )
