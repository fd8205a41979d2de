"""k-means clustering over the full dataset, using the best of several initializations.

A single initialization often converges to a local optimum that merges two true clusters and splits another.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    expr,
    get,
    lit,
    max_by,
    sqrt,
)

from feedmill.session import run_concurrently

_NUM_INITS = 6
_ITERATIONS_PER_INIT = 8
_MAX_ITERATIONS = 200
_CONVERGENCE_THRESHOLD = 0.999


def k_means(df: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add each row's zero-based ``cluster`` and its ``distance`` to that cluster's mean.

    Produces ``k`` non-empty clusters unless there are fewer distinct points. Iterates until 99.9% of
    rows are nearest to their own cluster's mean, and raises ``RuntimeError`` if it does not converge.
    ``df`` should be a materialized table.
    """
    distinct_points = np.array(df.select(*feature_cols).distinct().take(k + 1))
    if not len(distinct_points):
        return df.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    centroids = (
        distinct_points
        if len(distinct_points) <= k
        else _init_centroids(df, feature_cols, k)
    )
    means, _ = _update_centroids(df, feature_cols, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        next_means, converged = _update_centroids(df, feature_cols, centroids, means)
        if converged:
            break
        centroids, means = means, next_means
    else:
        raise RuntimeError(
            f"the clusters were still moving after {_MAX_ITERATIONS} passes"
        )

    clustered_df = df.withColumn("cluster", _nearest_centroid(feature_cols, centroids))
    return clustered_df.withColumn(
        "distance", sqrt(get(_squared_distances(feature_cols, means), "cluster"))
    )


def _update_centroids(
    df: DataFrame,
    feature_cols: Sequence[str],
    old_centroids: np.ndarray,
    new_centroids: np.ndarray,
) -> tuple[np.ndarray, bool]:
    """Return the cluster means under ``new_centroids`` and whether the previous assignment had converged."""
    transitions = (
        df.groupBy(
            _nearest_centroid(feature_cols, old_centroids).alias("origin"),
            _nearest_centroid(feature_cols, new_centroids).alias("target"),
        )
        .agg(count("*").alias("size"), array(*map(F.sum, feature_cols)).alias("total"))
        .collect()
    )
    transition_counts = np.zeros((len(old_centroids), len(new_centroids)))
    feature_sums = np.zeros(new_centroids.shape)
    for row in transitions:
        transition_counts[row.origin, row.target] = row.size
        feature_sums[row.target] += row.total
    converged = (
        transition_counts.trace() >= _CONVERGENCE_THRESHOLD * transition_counts.sum()
        and transition_counts.sum(axis=1).all()
    )

    cluster_sizes = transition_counts.sum(axis=0)
    means = feature_sums / np.maximum(cluster_sizes, 1)[:, None]
    for empty_cluster in np.flatnonzero(cluster_sizes == 0):
        min_squared_distance = array_min(_squared_distances(feature_cols, means))
        means[empty_cluster] = df.select(
            max_by(array(*feature_cols), min_squared_distance)
        ).first()[0]
    return means, converged


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distance_exprs = (
        " + ".join(
            f"pow(`{name}` - {value!r}D, 2)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _init_centroids(df: DataFrame, feature_cols: Sequence[str], k: int) -> np.ndarray:
    """Return the centroids of the lowest-cost initialization, repeating them if there are fewer than ``k``."""
    vectors_df = df.select(array_to_vector(array(*feature_cols)).alias("features"))
    fit_jobs = (
        partial(KMeans(k=k, seed=seed, maxIter=_ITERATIONS_PER_INIT).fit, vectors_df)
        for seed in range(_NUM_INITS)
    )
    best_model = min(
        run_concurrently(df.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return np.resize(best_model.clusterCenters(), (k, len(feature_cols)))
