"""Predictions of unseen images against the same models fitted by NumPy on whole arrays."""

from __future__ import annotations

import numpy as np
import pytest

from vectorframe.plans import digit_prediction
from vectorframe.sources import tables

SCHEMA = "id long, features array<double>, label int"


def _predicted(x, label, fold, k, components):
    """Labels of fold k from the other folds: imputed, standardised, projected, and the likeliest normal distribution."""
    seen = fold != k
    means = np.nan_to_num(np.nanmean(x[seen], axis=0))
    x = np.where(np.isnan(x), means, x) - means
    spread = x[seen].std(axis=0)
    x = np.divide(x, spread, out=np.zeros_like(x), where=spread > 0)
    values, vectors = np.linalg.eigh(x[seen].T @ x[seen])
    top = vectors[:, ::-1][:, : min(max(digit_prediction.SWEEP_COMPONENTS), (values > 1e-9 * values[-1]).sum())]
    z, labels = x @ top, np.unique(label[seen])
    size = z.shape[1]
    parts = [z[seen & (label == n)] for n in labels]
    pooled = sum(np.cov(p.T, bias=True) * len(p) for p in parts) / seen.sum() + 1e-3 * np.eye(size)
    fits = []
    for p in parts:
        covariance = (np.cov(p.T, bias=True) * len(p) + size * pooled)[:components, :components] / (len(p) + size)
        away = (z[~seen] - p.mean(0))[:, :components]
        fits.append(np.log(len(p) / seen.sum()) - np.linalg.slogdet(covariance)[1] / 2 - (away @ np.linalg.inv(covariance) * away).sum(1) / 2)
    return labels[np.argmax(fits, axis=0)]


def test_predictions_equal_models_fitted_on_whole_arrays(spark, sf001, tmp_path):
    got = digit_prediction.digit_accuracy_by_components(spark, sf001, str(tmp_path)).toPandas()
    rows = tables.digit_images(spark, sf001).where("size(features) = 784 AND label IS NOT NULL").toPandas()
    x, label, fold = np.stack(rows["features"]).astype(float), rows["label"].to_numpy(int), rows["id"].to_numpy() % 5
    assert len(got) == 5 * len(rows)
    wide = got.pivot(index="id", columns="components", values="predicted")
    for k in range(5):
        for components in (40, 120):
            expected = _predicted(x, label, fold, k, components)
            # A rare image lies on the border of two labels up to rounding.
            assert (wide.loc[rows["id"][fold == k], components].to_numpy() == expected).mean() > 0.98
    accuracy = {r.components: r.accuracy for r in spark.read.parquet(f"{tmp_path}/accuracy").collect()}
    assert set(accuracy) == {40, 60, 80, 100, 120}
    for components, share in accuracy.items():
        part = got[got["components"] == components]
        assert share == pytest.approx((part["predicted"] == part["label"]).mean()) and share > 0.85


def test_odd_images(spark):
    image = lambda value: [float(value)] * 784
    predict = lambda rows: {(r.id, r.components): r.predicted for r in digit_prediction.predict_unseen(spark.createDataFrame(rows, SCHEMA), (1, 3)).collect()}
    assert predict([]) == {}
    # Nothing to learn from outside the only fold.
    assert predict([(5, image(1), 3), (10, image(2), 4)]) == {(5, 1): None, (5, 3): None, (10, 1): None, (10, 3): None}
    # Equal images leave the commonest label; unlabelled, short and null images are left out, and ids may be negative.
    rows = [(k, image(7), 3 if k % 3 else 8) for k in range(-9, 9)] + [(50, image(7), None), (51, [1.0], 2), (52, None, 2)]
    assert set(predict(rows).values()) == {3} and len(predict(rows)) == 36
    # Missing pixels count as the mean, also where no image has a value.
    rows = [(k, [float("nan"), None, *([100.0 * (k % 2)] * 782)], k % 2) for k in range(20)]
    assert all(label == k % 2 for (k, _), label in predict(rows).items())
