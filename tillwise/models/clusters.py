"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features.

MLlib's k-means uses a single initialization that depends on partitioning, so reruns differ and some converge
to a poor local optimum. This module initializes multiple runs with k-means++ and trains them together, sharing
one pass over the customers per iteration. Every few iterations, the worse half of the runs is pruned.
"""

import logging
from datetime import date
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    greatest,
    lit,
    log,
    log1p,
    min_by,
    posexplode,
    rint,
    shiftrightunsigned,
    size,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from tillwise.functions.money import amount
from tillwise.functions.times import days_between
from tillwise.models.notes import get_model_metadata, with_model_metadata
from tillwise.operators.filters import filter_not_null
from tillwise.operators.totals import row_count, totals_by
from tillwise.sources.workspace import cached, materialize

_RFM_FEATURES = ("recency_days", "frequency", "monetary")
_SCALED_FEATURES = ("x", "y", "z")

# Coordinates are integers in ten-thousandths of a standard deviation, so their sums are order-independent.
_FIXED_POINT_SCALE = 10_000
# A run has converged when none of its centroids moves further than this.
_TOLERANCE = 0.02 * _FIXED_POINT_SCALE
_ITERATIONS_PER_HALVING = 3

_log = logging.getLogger(__name__)


def cluster_customers(
    sales: DataFrame,
    as_of: date,
    k: int = 5,
    num_runs: int = 16,
    max_rounds: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Assign each identified customer a ``cluster`` from 0 to ``k - 1``, numbered by descending spend.

    Distances use standardized recency, log frequency and log spend. :func:`describe_clusters` reports
    whether the centroids converged within ``max_rounds``.
    """
    customers = materialize(
        totals_by(
            filter_not_null(sales, "customer_id", "sale_date"), "customer_id"
        ).select(
            "customer_id",
            days_between("last_date", lit(as_of)).alias("recency_days"),
            row_count().alias("frequency"),
            amount(zeroifnull("revenue_cents")).alias("monetary"),
        )
    )
    scaled = _standardise_features(customers)
    with cached(
        scaled.groupBy(*_SCALED_FEATURES).agg(F.count("*").alias("weight"))
    ) as points:
        centroids, iterations, converged = _fit_kmeans(
            points, _init_centroids(points, k, num_runs, seed), max_rounds
        )
    if not converged:
        _log.warning("the clusters were still moving after %d rounds", iterations)
    centroids_by_spend = centroids[np.argsort(-centroids[:, 2], kind="stable")]
    clustered = _assign_clusters(scaled, centroids_by_spend[None]).select(
        *customers.columns, "cluster"
    )
    return with_model_metadata(clustered, rounds=iterations, settled=converged)


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean RFM values, and whether the fit converged (``settled``)."""
    means = (avg(name).alias(f"avg_{name}") for name in _RFM_FEATURES)
    summary = clustered.groupBy("cluster").agg(F.count("*").alias("customers"), *means)
    return summary.withColumns(get_model_metadata(clustered)).orderBy("cluster")


def _standardise_features(customers: DataFrame) -> DataFrame:
    features = [
        col("recency_days"),
        log("frequency"),
        log1p(greatest("monetary", lit(0.0))),
    ]
    # Round away floating-point noise that depends on summation order.
    moments = customers.agg(
        *(array(F.round(avg(x), 9), F.round(stddev_pop(x), 9)) for x in features)
    ).first()
    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(features, moments)
    ]
    return customers.withColumns(
        {
            axis: rint(value * _FIXED_POINT_SCALE).cast("long")
            for axis, value in zip(_SCALED_FEATURES, scaled)
        }
    )


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per point and run (``start``), with the nearest ``cluster`` and its squared distance (``gap``).

    ``centroids`` has shape (runs, clusters, features). It is passed as one literal so iterations reuse generated code.
    """
    k = centroids.shape[1]
    run_arrays = (
        f"array({', '.join(map(str, run_centroids.ravel()))})"
        for run_centroids in centroids
    )
    centroid_array = expr(f"array({', '.join(run_arrays)})")
    deltas = [
        f"({axis} - centres[{index}])"
        for index, axis in enumerate(_SCALED_FEATURES * k)
    ]
    distances = [
        " + ".join(f"{delta} * {delta}" for delta in row)
        for row in np.reshape(deltas, (k, len(_SCALED_FEATURES)))
    ]
    return (
        points.select("*", posexplode(centroid_array).alias("start", "centres"))
        .withColumn("gaps", expr(f"array({', '.join(distances) or '1L'})"))
        .withColumn("gap", array_min("gaps"))
        .withColumn("cluster", array_position("gaps", col("gap")) - 1)
    )


def _init_centroids(points: DataFrame, k: int, num_runs: int, seed: int) -> np.ndarray:
    """Sample up to ``k`` distinct centroids per run with k-means++, in proportion to weight times squared distance."""
    uniform = (
        shiftrightunsigned(
            xxhash64(lit(seed), "start", size("centres"), *_SCALED_FEATURES), 12
        )
        + 0.5
    ) / float(2**52)
    sampling_key = -log(uniform) / col("weight") / col("gap")
    centroids = np.empty((num_runs, 0, len(_SCALED_FEATURES)), np.int64)
    for _ in range(k):
        candidates = _assign_clusters(points, centroids).filter(col("gap") > 0)
        sampled = sorted(
            candidates.groupBy("start")
            .agg(min_by(array(*_SCALED_FEATURES), sampling_key))
            .collect()
        )
        if not sampled:
            break
        centroids = np.concatenate(
            [centroids, [[point] for _, point in sampled]], axis=1
        )
    return centroids


def _fit_kmeans(
    points: DataFrame, centroids: np.ndarray, max_rounds: int
) -> tuple[np.ndarray, int, bool]:
    """Fit all runs with Lloyd's algorithm; return the best run's centroids, iteration count and convergence flag.

    Updates that would leave a cluster empty are rejected.
    """
    if not centroids.size:
        return centroids[0], 0, True
    aggregates = [
        F.sum(col("weight") * expr(value))
        for value in ("1", f"gap DIV {_FIXED_POINT_SCALE}", *_SCALED_FEATURES)
    ]
    proposed = centroids
    inertia = np.zeros(len(centroids), np.int64)
    for iteration in count(1):
        sums = np.zeros((*proposed.shape[:2], len(aggregates)), np.int64)
        by_cluster = _assign_clusters(points, proposed).groupBy("start", "cluster")
        for run, cluster, *cluster_sums in by_cluster.agg(*aggregates).collect():
            sums[run, cluster] = cluster_sums
        is_accepted = sums[:, :, 0].all(axis=1)
        centroids = np.where(is_accepted[:, None, None], proposed, centroids)
        inertia = np.where(is_accepted, sums[:, :, 1].sum(axis=1), inertia)
        proposed = np.where(
            is_accepted[:, None, None],
            sums[:, :, 2:] // sums[:, :, :1].clip(min=1),
            centroids,
        )
        has_converged = (
            np.linalg.norm(proposed - centroids, axis=2).max(axis=1) <= _TOLERANCE
        )
        ranking = np.argsort(inertia, kind="stable")
        if has_converged.all() or iteration >= max_rounds:
            return centroids[ranking[0]], iteration, bool(has_converged[ranking[0]])
        if iteration % _ITERATIONS_PER_HALVING == 0:
            best_runs = ranking[: (len(ranking) + 1) // 2]
            centroids = centroids[best_runs]
            proposed = proposed[best_runs]
            inertia = inertia[best_runs]
