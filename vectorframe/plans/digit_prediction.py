"""How many principal components it takes to tell digits apart, measured on images that the model has not seen.

Images are split into folds by id.  Each fold is predicted by a model of the
others: pixel means, spreads and principal components, and per label a normal
distribution of the component scores.  Pixel products are added up once per fold;
those of a training set are the sums of its folds, so the images are read twice to
train all models, and once to predict.  A model has a fixed size, whatever the
number of images.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.operators import pca, vectors
from vectorframe.plans.digits import PIXELS, SWEEP_COMPONENTS, usable
from vectorframe.session import job_path
from vectorframe.sources import tables

FOLDS = 5


@dataclass
class ScoreModel:
    """Turns images into component scores, and scores into labels."""

    means: np.ndarray
    #: Components as columns, each pixel divided by its spread.
    basis: np.ndarray
    labels: np.ndarray | None = None
    centres: np.ndarray | None = None
    #: Lower Cholesky factors of the labels' score covariances.
    factors: np.ndarray | None = None
    log_priors: np.ndarray | None = None

    def scores(self, images: np.ndarray) -> np.ndarray:
        """Missing pixels count as the mean."""
        return np.nan_to_num(images - self.means) @ self.basis

    def predict(self, scores: np.ndarray, components: tuple[int, ...]) -> np.ndarray:
        """The likeliest label from the first scores, one column per number of components; the smallest label on ties.

        The factor of the first k scores is the leading part of the whole factor,
        so running sums give the likelihoods of every k at once.
        """
        at = np.minimum(components, scores.shape[1])
        fits = []
        for centre, factor, prior in zip(self.centres, self.factors, self.log_priors):
            away = np.linalg.solve(factor, (scores - centre).T)
            unlikely = np.cumsum(away**2 / 2 + np.log(np.diag(factor))[:, None], axis=0)
            fits.append(prior - np.vstack([np.zeros(len(scores)), unlikely])[at].T)
        return self.labels[np.argmax(fits, axis=0)]


def others(rows: DataFrame, folds: int) -> DataFrame:
    """Each row once for every fold that it helps to predict, named by ``model``."""
    return rows.withColumn("model", F.explode(F.array(*(F.lit(k) for k in range(folds))))).where("model != fold")


def fit_components(images: DataFrame, folds: int, top: int) -> dict[int, ScoreModel]:
    """Means, spreads and the first ``top`` components of the standardised images outside each fold."""
    sums = vectors.cross_product_sums(images.select("fold", "features"), ["fold"], "features", PIXELS, centred=True)
    merged = vectors.merge_vectors(others(sums, folds).drop("fold"), ["model", "chunk"], column="_sum")
    rows = vectors.cross_product_rows(merged, ["model"], PIXELS, centred=True)

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("i")
        matrix = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(PIXELS, PIXELS)
        products, defined = matrix("products"), np.diag(matrix("pairs"))
        means = np.divide(table.column("total").to_numpy(), defined, out=np.zeros(PIXELS), where=defined > 0)
        # A scale common to all pixels changes no prediction, so sums of squares serve as variances.
        spread = np.sqrt(np.maximum(np.diag(products), 0))
        weight = np.divide(1, spread, out=np.zeros(PIXELS), where=spread > 1e-9 * max(spread.max(), 1e-300))
        values, components = pca.symmetric_eigen(products * np.outer(weight, weight))
        components = components[:top][values[:top] > 1e-9 * max(values[0], 1e-300)]
        basis = components * weight * np.sqrt(defined.max())
        return pa.table({"model": table.column("model")[:1], "means": [means], "basis": [basis.ravel()]})

    fitted = rows.groupBy("model").applyInArrow(fit, "model int, means array<double>, basis array<double>").toArrow().to_pylist()
    return {r["model"]: ScoreModel(np.array(r["means"]), np.array(r["basis"]).reshape(-1, PIXELS).T) for r in fitted}


def fit_labels(images: DataFrame, models: dict[int, ScoreModel]) -> dict[int, ScoreModel]:
    """Add to each model the distribution of its scores per label, over the images outside its fold.

    A label's covariance is drawn towards that of all labels by as many
    images as there are components, so rare labels have a usable one too.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            _, x = vectors.list_matrix(batch.column("features"), PIXELS)
            fold, label = batch.column("fold").to_numpy(), batch.column("label").to_numpy()
            for k, model in models.items():
                scores = np.column_stack([np.ones(len(x)), model.scores(x)])
                for of in np.unique(label[fold != k]):
                    part = scores[(fold != k) & (label == of)]
                    sums[k, of] = sums.get((k, of), 0) + part.T @ part
        if sums:
            names = np.array(list(sums), np.int32)
            yield pa.record_batch({"model": names[:, 0], "label": names[:, 1], "_vec": pa.array([s.ravel() for s in sums.values()])})

    partial = images.select("fold", "label", "features").mapInArrow(add, "model int, label int, _vec array<double>")
    found: dict[int, list] = {k: [] for k in models}
    for r in vectors.merge_vectors(partial, ["model", "label"]).toArrow().to_pylist():
        found[r["model"]].append((r["label"], np.array(r["_sum"])))
    for k, labels in found.items():
        size = models[k].basis.shape[1]
        labels.sort(key=lambda pair: pair[0])
        sums = np.stack([s.reshape(size + 1, size + 1) for _, s in labels])
        count = sums[:, 0, 0]
        centres = sums[:, 0, 1:] / count[:, None]
        within = sums[:, 1:, 1:] - count[:, None, None] * centres[:, :, None] * centres[:, None, :]
        pooled = within.sum(0) / count.sum() + 1e-3 * np.eye(size)
        models[k].factors = np.linalg.cholesky((within + size * pooled) / (count + size)[:, None, None])
        models[k].labels, models[k].centres, models[k].log_priors = np.array([n for n, _ in labels]), centres, np.log(count / count.sum())
    return models


def predict_unseen(images: DataFrame, components: tuple[int, ...] = SWEEP_COMPONENTS, folds: int = FOLDS) -> DataFrame:
    """(id, components, label, predicted) of every labelled image of full length, each predicted without its own fold.

    images: ``id``, ``features`` and ``label``.  Null and NaN pixels count as missing.
    ``predicted`` is null if no other fold has images.  Repeated rows are predicted each.
    """
    rows = usable(images).where("label IS NOT NULL").select("id", "features", "label", F.pmod("id", F.lit(folds)).cast("int").alias("fold"))
    models = fit_components(rows, folds, max(components))
    models = fit_labels(rows, models) if models else models

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = vectors.list_matrix(batch.column("features"), PIXELS)
            fold, found = batch.column("fold").to_numpy(), np.zeros((batch.num_rows, len(components)), np.int32)
            for k, model in models.items():
                if (fold == k).any():
                    found[fold == k] = model.predict(model.scores(x[fold == k]), components)
            repeat = lambda name: batch.column(name).take(pa.array(np.repeat(np.arange(batch.num_rows), len(components))))
            unknown = np.repeat(~np.isin(fold, list(models)), len(components))
            counts = pa.array(np.tile(components, batch.num_rows), pa.int32())
            yield pa.record_batch({"id": repeat("id"), "components": counts, "label": repeat("label"), "predicted": pa.array(found.ravel(), mask=unknown)})

    return rows.mapInArrow(predict, "id long, components int, label int, predicted int")


def digit_accuracy_by_components(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Predictions of every labelled image by models of other images, for 40 to 120 components.

    Writes the tables ``predictions``, which is returned, and ``accuracy``: the share
    of right predictions per number of components.
    """
    target = target or job_path(spark, "digit_accuracy", sf_dir)
    predict_unseen(tables.digit_images(spark, sf_dir)).write.mode("overwrite").parquet(f"{target}/predictions")
    predictions = spark.read.parquet(f"{target}/predictions")
    right = F.avg(F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).cast("double")).alias("accuracy")
    predictions.groupBy("components").agg(F.count(F.lit(1)).alias("images"), right).write.mode("overwrite").parquet(f"{target}/accuracy")
    return predictions
