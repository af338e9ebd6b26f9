"""Deterministic k-means for points in the unit cube.

A single random initialisation can converge to a poor local optimum and depends on partitioning.
This module runs many initialisations on a weighted sample, then refines the best result on the full
dataset with Spark aggregations until convergence. The sample is a lightweight coreset; see Bachem
et al., "Scalable k-Means Clustering via Lightweight Coresets", KDD 2018.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64

SUMMARY_POINTS = 5_000
MAX_PASSES = 1_000

_STARTS = 40
_SETTLED = 1e-4


def fit_centres(
    points: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> np.ndarray:
    """Return up to `k` centres in ascending order, one per row. Raise if they do not converge."""
    if points.isEmpty():
        return np.zeros((0, len(columns)))
    coreset, weights = _sample_coreset(points, columns, seed)
    rng = np.random.default_rng(seed)
    trials = (_cluster_coreset(coreset, weights, k, rng) for _ in range(_STARTS))

    def update_centres(centres: np.ndarray) -> list[tuple]:
        means = points.groupBy(nearest_centre(centres, columns)).agg(
            *map(_deterministic_mean, columns)
        )
        return [row[1:] for row in means.collect()]

    return _iterate_until_converged(
        min(trials, key=lambda trial: trial[0])[1], update_centres
    )


def nearest_centre(centres: np.ndarray, columns: Sequence[str]) -> Column:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    candidates = [
        f"struct({_distance_sql(centre, columns)} AS distance, {index} AS number)"
        for index, centre in enumerate(centres.tolist())
    ]
    return expr(
        f"array_min(array({', '.join(candidates)})).number" if candidates else "0"
    )


def _iterate_until_converged(
    centres: np.ndarray, update_centres: Callable[[np.ndarray], Sequence]
) -> np.ndarray:
    for _ in range(MAX_PASSES):
        previous = centres
        centres = np.unique(update_centres(centres), axis=0)
        if (
            centres.shape == previous.shape
            and np.abs(centres - previous).max() < _SETTLED
        ):
            return centres
    raise RuntimeError(f"the centres still move after {MAX_PASSES} passes")


def _sample_coreset(
    points: DataFrame, columns: Sequence[str], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct points and weights by priority sampling, favouring frequent and outlying points."""
    distance = _distance_sql(
        points.agg(*map(_deterministic_mean, columns)).first(), columns
    )
    variance = points.agg(_deterministic_mean(distance)).first()[0]
    importance = col("count") * (1 + expr(distance) / (variance or 1))
    uniform_hash = (pmod(xxhash64(lit(seed), *columns), lit(2**53)) + 1) / 2**53
    point_counts = points.groupBy(*columns).count()
    ranked = point_counts.select(
        "*", importance, (importance / uniform_hash).alias("priority")
    )
    sample = np.array(
        ranked.orderBy(desc("priority"), *columns).take(SUMMARY_POINTS + 1)
    )
    # The highest excluded priority is the threshold that determines each sampled point's weight.
    threshold = sample[SUMMARY_POINTS:, -1].sum()
    sample = sample[:SUMMARY_POINTS]
    return sample[:, :-3], sample[:, -3] * np.maximum(1, threshold / sample[:, -2])


def _distance_sql(centre: Sequence[float], columns: Sequence[str]) -> str:
    return " + ".join(f"pow({name} - {x!r}D, 2)" for name, x in zip(columns, centre))


def _deterministic_mean(value: str) -> Column:
    """Compute the mean in decimal arithmetic so that it does not depend on row order."""
    return expr(f"double(avg(cast({value} AS decimal(20, 15))))")


def _cluster_coreset(
    coreset: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialisation and return the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((coreset[:, None] - centres) ** 2).sum(axis=2)

    def update_centres(centres: np.ndarray) -> np.ndarray:
        assignments = squared_distances(centres).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        return member_weights @ coreset / member_weights.sum(axis=1, keepdims=True)

    centres, sampling_weights = coreset[:0], weights
    while len(centres) < k and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(coreset, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    centres = _iterate_until_converged(centres, update_centres)
    return float(weights @ squared_distances(centres).min(axis=1)), centres
