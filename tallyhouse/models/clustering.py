"""Deterministic k-means clustering, independent of input partitioning and row order."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from tallyhouse.storage.scratch import materialize, working_tables

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 300

_INIT_STEPS = 5
_OVERSAMPLING_FACTOR = 2
_NUM_TRIALS = 20
_CONVERGENCE_TOLERANCE = 1e-5


@working_tables()
def cluster_numbers(
    points: DataFrame,
    features: Sequence[str],
    clusters: int,
    max_passes: int = MAX_ITERATIONS,
) -> Column:
    """Fit k-means to all ``points`` and return an expression for each point's cluster index.

    Features must be in [0, 1]. Each iteration runs one aggregation over the points. If the centres
    have not converged after ``max_passes`` iterations, a warning is logged and the latest ones are used.
    """
    points = materialize(points.groupBy(*features).count())
    centres = _initialize_centres(points, features, clusters)
    if len(centres) < 2:
        return lit(0)
    for _ in range(max_passes):
        new_centres, _ = _compute_cluster_means(points, features, centres)
        if np.abs(new_centres - centres).max() < _CONVERGENCE_TOLERANCE:
            break
        centres = new_centres
    else:
        logger.warning(
            "The %d clusters have not settled after %d passes", clusters, max_passes
        )
    return _nearest_centre_index(features, centres[np.argsort(centres.sum(axis=1))])


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column with the squared Euclidean distance to each centre."""
    distance_exprs = (
        " + ".join(f"pow({name} - {x:.17e}, 2)" for name, x in zip(features, centre))
        for centre in centres
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre_index(features: Sequence[str], centres: np.ndarray) -> Column:
    distances = _squared_distances(features, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _weighted_sum(value: Column) -> Column:
    """Sum ``value`` weighted by ``count``, using decimals because floating-point sums depend on row order."""
    return F.sum(value.cast("decimal(15,10)") * col("count")).cast("double")


def _compute_cluster_means(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign points to their nearest centre and return each cluster's mean and size."""
    means = centres.copy()
    sizes = np.zeros(len(centres))
    sum_exprs = [_weighted_sum(col(name)) for name in features]
    for cluster, size, *feature_sums in (
        points.groupBy(_nearest_centre_index(features, centres))
        .agg(F.sum("count"), *sum_exprs)
        .collect()
    ):
        means[cluster], sizes[cluster] = np.array(feature_sums) / size, size
    return means, sizes


def _initialize_centres(
    points: DataFrame, features: Sequence[str], clusters: int
) -> np.ndarray:
    """Run several k-means trials on the seeds, weighted by cluster size, and return the centres with the lowest cost on all points."""
    seeds = _sample_seeds(points, features, clusters)
    if len(seeds) <= clusters:
        return seeds
    means, sizes = _compute_cluster_means(points, features, seeds)
    rng = np.random.default_rng(0)
    trials = [
        np.unique(_run_kmeans_trial(means, sizes, clusters, rng), axis=0)
        for _ in range(_NUM_TRIALS)
    ]
    trials = list({centres.tobytes(): centres for centres in trials}.values())
    costs = points.agg(
        *(
            _weighted_sum(array_min(_squared_distances(features, centres)))
            for centres in trials
        )
    ).first()
    return trials[np.argmin(tuple(costs))]


def _sample_seeds(
    points: DataFrame, features: Sequence[str], clusters: int
) -> np.ndarray:
    """Sample candidate centres with scalable k-means++ (Bahmani et al., 2012).

    Each step samples points weighted by squared distance to the nearest seed, so distant points are favoured
    even when rare. The exponential sampling keys are derived from a hash to keep the sample deterministic.
    """
    seeds = np.empty((0, len(features)))
    for step in range(_INIT_STEPS):
        weight = col("count") * (
            array_min(_squared_distances(features, seeds)) if len(seeds) else 1
        )
        uniform = (shiftrightunsigned(xxhash64(lit(step), *features), 11) + 1) / 2**53
        candidates = points.where(weight > 0).select(
            (-log(uniform) / weight).alias("time"), *features
        )
        sampled_rows = (
            candidates.orderBy(*candidates.columns)
            .limit(_OVERSAMPLING_FACTOR * clusters)
            .collect()
        )
        seeds = np.vstack([seeds, *(row[1:] for row in sampled_rows)])
    return seeds


def _run_kmeans_trial(
    seeds: np.ndarray, sizes: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres, weights = seeds[:0], sizes
    while len(centres) < clusters and weights.any():
        centres = np.vstack([centres, rng.choice(seeds, p=weights / weights.sum())])
        weights = sizes * _pairwise_squared_distances(seeds, centres).min(axis=1)
    cost = np.inf
    while (
        new_cost := sizes @ _pairwise_squared_distances(seeds, centres).min(axis=1)
    ) < cost:
        cost = new_cost
        assignments = _pairwise_squared_distances(seeds, centres).argmin(axis=1)
        for cluster in np.unique(assignments[sizes > 0]):
            centres[cluster] = np.average(
                seeds, axis=0, weights=sizes * (assignments == cluster)
            )
    return centres


def _pairwise_squared_distances(seeds: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.square(seeds[:, None] - centres[None]).sum(axis=2)
