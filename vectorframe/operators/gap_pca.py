"""Principal components of vectors with missing elements, by maximum likelihood.

A vector is its group's mean plus a few components, each times a standard normal
score of its own, plus independent noise of one variance.  The model is fitted to
the defined elements alone, so its covariance has no negative variance, unlike one
made of sums over pairs of elements.

Expectation maximisation needs one pass over the vectors a step.  A task adds up, by
matrix products over whole batches, what each element says about its loadings; these
sums, some 40 numbers an element and group, are merged by Spark and solved on the
driver.  After each step the scores are rescaled to mean 0 and variance 1, which
saves most of the steps that plain expectation maximisation takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorframe.operators.vectors import list_matrix, merge_vectors

#: Fitting ends when a step raises the log-likelihood of an element by less than this, or after MOST_STEPS.
GAIN = 5e-5
MOST_STEPS = 300


@dataclass
class GapModel:
    """mean[d], loadings[d][k] (not yet at right angles) and the noise variance of one group."""

    mean: np.ndarray
    loadings: np.ndarray
    noise: float

    def components(self) -> tuple[np.ndarray, np.ndarray]:
        """Variances in descending order, and unit directions as rows whose largest entry is positive."""
        directions, sizes, _ = np.linalg.svd(self.loadings, full_matrices=False)
        directions = directions.T
        lead = directions[np.arange(len(sizes)), np.abs(directions).argmax(1)]
        return sizes**2, directions * np.where(lead < 0, -1.0, 1.0)[:, None]


def step_sums(x: np.ndarray, model: GapModel) -> np.ndarray:
    """What one step needs from the rows of x (NaN where missing), as one flat array.

    In order: per element the products of extended scores (scores and a 1) and
    their products with x; the extended scores' products over rows; the sum of
    squares, the number of defined elements and their log-likelihood.
    """
    k = model.loadings.shape[1]
    known = np.isfinite(x)
    filled, away = np.where(known, x, 0.0), np.where(known, x - model.mean, 0.0)
    known = known.astype(float)
    inner = (known @ np.einsum("da,db->dab", model.loadings, model.loadings).reshape(len(model.mean), -1)).reshape(-1, k, k)
    inner += model.noise * np.eye(k)
    inverse = np.linalg.inv(inner)
    pulled = away @ model.loadings
    scores = np.einsum("nab,nb->na", inverse, pulled)
    count = known.sum(1)
    fit = (away * away).sum(1) - (pulled * scores).sum(1)
    likely = -0.5 * (count * np.log(2 * np.pi) + (count - k) * np.log(model.noise) + np.linalg.slogdet(inner)[1] + fit / model.noise)
    extended = np.column_stack([scores, np.ones(len(x))])
    products = extended[:, :, None] * extended[:, None, :]
    products[:, :k, :k] += model.noise * inverse
    products = products.reshape(len(x), -1)
    some = count > 0
    return np.concatenate([(known.T @ products).ravel(), (filled.T @ extended).ravel(), products[some].sum(0), [(filled * filled).sum(), count.sum(), likely[some].sum()]])


def next_model(sums: np.ndarray, dim: int, k: int, least_noise: float) -> GapModel:
    """The model that is most likely given the expected scores."""
    e = k + 1
    products, with_x, over_rows, (squares, count, _) = np.split(sums, np.cumsum([dim * e * e, dim * e, e * e]))
    products, with_x, over_rows = products.reshape(dim, e, e), with_x.reshape(dim, e), over_rows.reshape(e, e)
    seen = products[:, k, k] > 0.5
    solved = np.zeros((dim, e))
    solved[seen] = np.linalg.solve(products[seen], with_x[seen][:, :, None])[:, :, 0]
    noise = max(least_noise, (squares - (with_x * solved).sum()) / count)
    # Rescale the scores to mean 0 and variance 1 over the rows.
    centre = over_rows[:k, k] / over_rows[k, k]
    spread = np.linalg.cholesky(over_rows[:k, :k] / over_rows[k, k] - np.outer(centre, centre) + 1e-12 * np.eye(k))
    return GapModel(solved[:, k] + solved[:, :k] @ centre, solved[:, :k] @ spread, float(noise))


def start_model(mean: np.ndarray, variances: np.ndarray, directions: np.ndarray, trace: float, least_noise: float) -> GapModel:
    """A first model from the leading eigenvalues and eigenvectors (rows) of any estimate of the covariance."""
    noise = max(least_noise, (trace - variances.sum()) / max(1, len(mean) - len(variances)))
    return GapModel(mean, directions.T * np.sqrt(np.maximum(variances - noise, 1e-3 * noise)), float(noise))


def fit_with_gaps(df: DataFrame, key: str, vector: str, start: dict[str, GapModel], least_noise: float = 0.01) -> dict[str, tuple[GapModel, float]]:
    """The most likely model of each group, with the log-likelihood per defined element.

    df: ``key`` and ``vector``, an array or packed float16 values; nulls, NaN and
    infinite elements are missing.  Only groups with a start take part, and only
    those with a defined element are returned.
    """
    models = dict(start)
    found: dict[str, tuple[GapModel, float]] = {}
    rows = df.select(key, vector).persist(StorageLevel.MEMORY_AND_DISK)
    before = dict.fromkeys(models, -np.inf)
    try:
        for _ in range(MOST_STEPS):
            sums = {r[key]: np.asarray(r["_sum"]) for r in merge_vectors(_partial_steps(rows, key, vector, models), [key]).collect()}
            for name, added in sums.items():
                if not added[-2]:
                    del models[name]
                    continue
                likely = float(added[-1] / added[-2])
                found[name] = models[name], likely
                gain, before[name] = likely - before[name], likely
                if gain < GAIN:
                    del models[name]
                else:
                    dim, k = models[name].loadings.shape
                    models[name] = next_model(added, dim, k, least_noise)
            models = {name: model for name, model in models.items() if name in sums}
            if not models:
                break
    finally:
        rows.unpersist()
    return found


def _partial_steps(rows: DataFrame, key: str, vector: str, models: dict[str, GapModel]) -> DataFrame:
    schema = T.StructType([rows.schema[key], T.StructField("_vec", T.ArrayType(T.DoubleType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(key).to_pylist(), object)
            for name in set(names.tolist()) & models.keys():
                _, x = list_matrix(batch.column(vector).filter(pa.array(names == name)), len(models[name].mean))
                if len(x):
                    sums[name] = sums.get(name, 0) + step_sums(x, models[name])
        if sums:
            yield pa.RecordBatch.from_pydict({key: list(sums), "_vec": [x.tolist() for x in sums.values()]}, pa.schema([(key, pa.string()), ("_vec", pa.list_(pa.float64()))]))

    return rows.where(F.col(key).isin(list(models))).mapInArrow(add, schema)
