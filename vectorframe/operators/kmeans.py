"""Lloyd's k-means with a reproducible start, as Spark jobs.

Each step is one pass over the persisted points: an Arrow-batched UDF finds
every point's nearest centroid (lowest index on ties) and per-task NumPy
partials add up coordinates, counts and squared distances per cluster; a
small ``groupBy`` merges them.  Only the k x d centroids travel to the
driver between steps, so the plan never grows with the number of steps.
Several models (for example k = 1..8) can share each pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorframe.operators.vectors import list_matrix, merge_vectors, pieces


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid (first on ties) and the squared distance to it, for each row of x."""
    best = np.full(len(x), np.inf)
    index = np.zeros(len(x), dtype=np.int32)
    for c in range(len(centroids)):
        diff = x - centroids[c]
        d2 = np.einsum("ij,ij->i", diff, diff)
        better = d2 < best
        best = np.where(better, d2, best)
        index = np.where(better, c, index)
    return index, best


ASSIGNMENT = T.ArrayType(T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("d2", T.DoubleType())]))


def assign_udf(models: Sequence[np.ndarray], dim: int):
    """Arrow UDF: array<double> features -> one (cluster, squared distance) per model; null for bad rows."""
    models = [np.asarray(m, dtype=np.float64) for m in models]

    def assign(features: pa.Array) -> pa.Array:
        parts = [assign_piece(piece) for piece in pieces([features], dim)]
        return pa.concat_arrays(parts) if parts else assign_piece(features)

    def assign_piece(features: pa.Array) -> pa.Array:
        ok, x = list_matrix(features, dim)
        n = len(ok)
        clusters, dists = [], []
        for m in models:
            idx, d2 = nearest(x, m)
            clusters.append(idx)
            dists.append(d2)
        per_row = len(models)
        cl = np.stack(clusters, axis=1).ravel() if len(x) else np.zeros(0, np.int32)
        dd = np.stack(dists, axis=1).ravel() if len(x) else np.zeros(0)
        child = pa.StructArray.from_arrays([pa.array(cl, pa.int32()), pa.array(dd, pa.float64())], names=["cluster", "d2"])
        lengths = np.where(ok, per_row, 0).astype(np.int32)
        offsets = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(lengths, out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), child, mask=pa.array(~ok))

    return F.arrow_udf(assign, ASSIGNMENT)


def seeded_start(points: DataFrame, k: int, order: Sequence[Column], features: str = "features", dim: int | None = None) -> np.ndarray:
    """The first k points in ``order`` as a k x d centroid matrix (fewer rows when there are fewer points)."""
    rows = points.orderBy(*order).limit(k).select(features).collect()
    if not rows:
        return np.zeros((0, dim or 0))
    return np.array([r[0] for r in rows], dtype=np.float64)


def spread_draws(points: DataFrame, k: int, dim: int, key: str, seed: int = 0, rounds: int = 4, features: str = "features") -> tuple[np.ndarray, np.ndarray]:
    """Some points that lie apart, and how many of all points are nearest to each.

    Each round draws points with a chance in proportion to their squared distance
    from what was drawn before, about 2 k of them.  Draws depend on ``key`` and
    ``seed`` only.
    """
    uniform = lambda n: F.pmod(F.xxhash64(F.lit(seed), F.lit(n), key), F.lit(1 << 52)) / float(1 << 52)
    first = points.orderBy(uniform(0), key).limit(1).select(features).collect()
    drawn = np.array([r[0] for r in first], dtype=np.float64).reshape(-1, dim)
    for n in range(1, rounds + 1 if len(drawn) else 1):
        away = points.withColumn("_d2", assign_udf([drawn], dim)(F.col(features))[0]["d2"])
        cost = away.agg(F.sum("_d2")).first()[0]
        if not cost:
            break
        more = away.where(uniform(n) < 2 * k * F.col("_d2") / cost).select(features).collect()
        drawn = np.unique(np.concatenate([drawn, np.array([r[0] for r in more], dtype=np.float64).reshape(-1, dim)]), axis=0)
    votes = points.groupBy(assign_udf([drawn], dim)(F.col(features))[0]["cluster"].alias("c")).count().where("c IS NOT NULL").collect()
    weights = np.zeros(len(drawn))
    for row in votes:
        weights[row["c"]] = row["count"]
    return drawn, weights


def oversampled_start(points: DataFrame, k: int, dim: int, key: str, seed: int = 0, features: str = "features") -> np.ndarray:
    """k starting centroids that lie apart, found in a few passes (fewer if there are fewer different points)."""
    drawn, weights = spread_draws(points, k, dim, key, seed, features=features)
    return drawn if len(drawn) <= k else reduce_weighted(drawn, weights, k, np.random.default_rng(seed))


def reduce_weighted(x: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator, tries: int = 10) -> np.ndarray:
    """k centroids of a few weighted points: the best of several seeded starts, each moved until it rests."""
    best, least = x[:k], np.inf
    for _ in range(tries):
        centroids = x[[random.choice(len(x), p=weights / weights.sum())]]
        while len(centroids) < k:
            chance = weights * nearest(x, centroids)[1]
            if not chance.sum():
                break
            centroids = np.vstack([centroids, x[random.choice(len(x), p=chance / chance.sum())]])
        for _ in range(50):
            of, _ = nearest(x, centroids)
            mass = np.bincount(of, weights, len(centroids))
            moved = np.stack([np.bincount(of, weights * column, len(centroids)) for column in x.T], 1) / np.maximum(mass, 1e-300)[:, None]
            moved[mass == 0] = centroids[mass == 0]
            if np.allclose(moved, centroids, rtol=1e-12, atol=0):
                break
            centroids = moved
        error = (weights * nearest(x, centroids)[1]).sum()
        if error < least:
            best, least = centroids, error
    return best


@dataclass
class StepResult:
    """One Lloyd step of one model: sizes, error before the move and centroids after it."""

    n_points: np.ndarray
    sse: float
    centroids: np.ndarray


@dataclass
class KMeansRun:
    steps: list[list[StepResult]] = field(default_factory=list)


def lloyd_step(points: DataFrame, models: Sequence[np.ndarray], dim: int, features: str = "features") -> list[StepResult]:
    """Assign every point for every model, then move each centroid to its points' mean (an empty one stays).

    One Arrow pass per step: each task assigns its batches to the nearest
    centroid of every model and folds them into per-(model, cluster) sums of
    coordinates, counts and squared distances; only those partials are
    shuffled and merged, and the merged k x (d + 2) table comes to the driver.
    """
    models = [np.asarray(m, dtype=np.float64) for m in models]
    width = dim + 2
    schema = T.StructType([T.StructField("model", T.IntegerType()), T.StructField("cluster", T.IntegerType()), T.StructField("_vec", T.ArrayType(T.DoubleType()))])

    def fold(batches):
        acc = [np.zeros((len(m), width)) for m in models]
        for batch in pieces(batches, dim):
            ok, x = list_matrix(batch.column(features), dim)
            if not len(x):
                continue
            for m_index, centroids in enumerate(models):
                idx, d2 = nearest(x, centroids)
                block = np.concatenate([x, np.ones((len(x), 1)), d2[:, None]], axis=1)
                order = np.argsort(idx, kind="stable")
                sorted_idx = idx[order]
                starts = np.flatnonzero(np.r_[True, sorted_idx[1:] != sorted_idx[:-1]])
                acc[m_index][sorted_idx[starts]] += np.add.reduceat(block[order], starts, axis=0)
        model_ids, clusters, flat = [], [], []
        for m_index, a in enumerate(acc):
            used = np.flatnonzero(a[:, dim] > 0)
            model_ids.extend([m_index] * len(used))
            clusters.extend(used.tolist())
            flat.append(a[used].ravel())
        if model_ids:
            values = np.concatenate(flat)
            offsets = np.arange(0, (len(model_ids) + 1) * width, width, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(model_ids, pa.int32()), pa.array(clusters, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["model", "cluster", "_vec"],
            )

    partial = points.select(features).mapInArrow(fold, schema)
    sums = merge_vectors(partial, ["model", "cluster"]).collect()
    results = []
    for m_index, centroids in enumerate(models):
        k = len(centroids)
        totals = np.zeros((k, width))
        for r in sums:
            if r["model"] == m_index:
                totals[r["cluster"]] = np.asarray(r["_sum"], dtype=np.float64)
        counts = np.rint(totals[:, dim]).astype(np.int64)
        moved = np.array(centroids, dtype=np.float64, copy=True)
        filled = counts > 0
        moved[filled] = totals[filled, :dim] / counts[filled, None]
        results.append(StepResult(n_points=counts, sse=float(totals[:, dim + 1].sum()), centroids=moved))
    return results


def lloyd(points: DataFrame, starts: Sequence[np.ndarray], dim: int, steps: int, features: str = "features", persist: bool = True) -> KMeansRun:
    """Run ``steps`` Lloyd steps for each starting model, sharing each pass over the points.

    The points are persisted (memory, then disk) for the run and released at
    the end; a lost executor recomputes its share from the source.
    """
    run = KMeansRun()
    source = points.select(features)
    if persist:
        source = source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = [np.asarray(s, dtype=np.float64) for s in starts]
        for _ in range(steps):
            step = lloyd_step(source, models, dim, features)
            run.steps.append(step)
            models = [s.centroids for s in step]
    finally:
        if persist:
            source.unpersist()
    return run


def assign_points(points: DataFrame, centroids: np.ndarray, dim: int, features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest centroid, lowest index on ties) and ``distance`` (Euclidean) columns."""
    udf = assign_udf([centroids], dim)
    a = udf(F.col(features))[0]
    return points.withColumn("cluster", a["cluster"]).withColumn("distance", F.sqrt(a["d2"]))


def rms_error(sse: float, n: int, dim: int) -> float | None:
    """Root mean squared residual per coordinate: sqrt(sse / (d n))."""
    return float(np.sqrt(sse / (dim * n))) if n else None
