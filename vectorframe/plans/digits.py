"""Labelled digit images: validation, imputation, standardisation and principal components.

Usable images have exactly 784 pixels; a pixel is missing when null or NaN.
The preparation is fitted once per job from whole-table per-position sums:
means of the defined pixels, then the population spread of the imputed
pixels.  The 784 x 784 covariance of the standardised images is accumulated
per task as X^T X with BLAS (a few MB per task, independent of the row
count), merged map-side, and decomposed on one executor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.operators import features, kmeans, pca, vectors
from vectorframe.session import job_path
from vectorframe.sources import tables

PIXELS = 784
# Component counts reported by the variance sweep.
SWEEP_COMPONENTS = (40, 60, 80, 100, 120)
TOP_COMPONENTS = 50


def usable(images: DataFrame) -> DataFrame:
    """Images with exactly 784 pixel values."""
    return images.where(F.size("features") == PIXELS)


def validate_images(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows with n_missing and labelled, quarantined rows with length and reason)."""
    good = usable(images).select(
        "id", "features", "label",
        features.count_missing_elements("features").alias("n_missing"),
        F.col("label").isNotNull().alias("labelled"),
    )
    length = F.size("features")
    bad = images.where(F.coalesce(length != PIXELS, F.lit(True))).select(
        "id", F.when(F.col("features").isNotNull(), length).alias("length"), F.lit("bad_length").alias("reason")
    )
    return good, bad


def validate_digit_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write usable images (with missing-pixel counts) and quarantined images as two tables; return the usable table."""
    good, bad = validate_images(tables.digit_images(spark, sf_dir))
    good_path = job_path(spark, "digit_images_usable", sf_dir)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(job_path(spark, "digit_images_quarantine", sf_dir))
    return spark.read.parquet(good_path)


VALIDATE_DIGIT_IMAGES_SQL = f"""SELECT id, features, label,
       len(list_filter(features, lambda x: x IS NULL OR isnan(x)))::INTEGER AS n_missing,
       label IS NOT NULL AS labelled
FROM digit_images WHERE len(features) = {PIXELS}"""


@dataclass
class DigitPreparation:
    """Fitted preparation: usable row count, per-pixel means of defined values and population spread after imputation."""

    rows: int
    means: np.ndarray
    stds: np.ndarray


def fit_preparation(images: DataFrame) -> DigitPreparation:
    rows = usable(images)
    stats = features.position_means(rows, "features", PIXELS)
    imputed = rows.select(features.impute("features", stats.mean).alias("features"))
    stds = features.population_std(imputed, "features", stats.mean)
    return DigitPreparation(stats.rows, stats.mean, stds)


def imputed_images(images: DataFrame, prep: DigitPreparation) -> DataFrame:
    return usable(images).select("id", "label", features.impute("features", prep.means).alias("features"))


def standardized_images(images: DataFrame, prep: DigitPreparation) -> DataFrame:
    imputed = imputed_images(images, prep)
    return imputed.select("id", "label", features.standardize("features", prep.means, prep.stds).alias("features"))


def impute_pixel_means(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable images with every missing pixel replaced by its position's mean (0 where no image defines it)."""
    images = tables.digit_images(spark, sf_dir)
    stats = features.position_means(usable(images), "features", PIXELS)
    return usable(images).select("id", "label", features.impute("features", stats.mean).alias("features"))


_PIXELS_LONG = f"""px AS (
  SELECT id, label, p.i - 1 AS position, features[p.i] AS v
  FROM (SELECT * FROM digit_images WHERE len(features) = {PIXELS}) d,
       LATERAL (SELECT unnest(range(1, {PIXELS} + 1)) AS i) p),
means AS (
  SELECT position, coalesce(avg(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)), 0) AS m FROM px GROUP BY 1),
imp AS (
  SELECT px.id, px.label, px.position,
         CASE WHEN px.v IS NULL OR isnan(px.v) THEN means.m ELSE px.v END AS x
  FROM px JOIN means USING (position))"""

IMPUTE_PIXEL_MEANS_SQL = f"""WITH {_PIXELS_LONG}
SELECT id, label, list(x ORDER BY position) AS features FROM imp GROUP BY id, label"""

STANDARDIZE_PIXELS_SQL = f"""WITH {_PIXELS_LONG},
spread AS (SELECT position, avg(x) AS mu, stddev_pop(x) AS sd FROM imp GROUP BY 1)
SELECT id, label, list((x - means.m) / (spread.sd + 1e-10) ORDER BY imp.position) AS features
FROM imp JOIN means USING (position) JOIN spread USING (position) GROUP BY id, label"""


def standardize_pixels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Imputed usable images centred and scaled per position: (x - mean) / (population std + 1e-10)."""
    images = tables.digit_images(spark, sf_dir)
    return standardized_images(images, fit_preparation(images))


def digit_eigen(images: DataFrame, prep: DigitPreparation, top: int | None = None, with_loadings: bool = True) -> DataFrame:
    """Eigen-decomposition of the covariance (divisor n - 1) of the standardised images.

    Standardised positions have mean 0, so the covariance is X^T X / (n - 1).
    """
    std = standardized_images(images, prep).select(F.lit(0).alias("_g"), "features")
    rows = vectors.vector_cross_products(std, ["_g"], "features", PIXELS)
    scale = 1.0 / (prep.rows - 1) if prep.rows > 1 else 0.0
    return pca.grouped_eigen(rows, ["_g"], PIXELS, row="products", top=top, with_loadings=with_loadings, scale=scale).drop("_g")


def digit_pca_components(spark: SparkSession, sf_dir: str, k: int = TOP_COMPONENTS) -> DataFrame:
    """The top k principal components of the standardised images: eigenvalue and unit loadings."""
    images = tables.digit_images(spark, sf_dir)
    eig = digit_eigen(images, fit_preparation(images), top=k)
    return eig.select("component", "eigenvalue", "loadings")


def digit_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every component's share of the total variance (the trace) and the running share."""
    images = tables.digit_images(spark, sf_dir)
    eig = digit_eigen(images, fit_preparation(images), with_loadings=False)
    return pca.explained_variance(eig.withColumn("_g", F.lit(0)), ["_g"]).select("component", "ratio", "cumulative")


def digit_variance_sweep(spark: SparkSession, sf_dir: str, ks: tuple[int, ...] = SWEEP_COMPONENTS) -> DataFrame:
    """Share of variance kept by the first k components for each k, from one fit."""
    shares = digit_explained_variance(spark, sf_dir)
    return shares.where(F.col("component").isin(list(ks))).select(F.col("component").alias("k"), F.col("cumulative").alias("explained"))


def digit_pca_scatter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every usable image on the first two components, with its label (a labelled scatter plot's data)."""
    images = tables.digit_images(spark, sf_dir)
    prep = fit_preparation(images)
    top = digit_eigen(images, prep, top=2).orderBy("component").select("loadings").collect()
    basis = np.array([r[0] for r in top], dtype=np.float64).reshape(-1, PIXELS)
    if len(basis) < 2:
        basis = np.vstack([basis, np.zeros((2 - len(basis), PIXELS))])
    scores = standardized_images(images, prep).select("id", "label", features.project("features", basis).alias("_s"))
    return scores.select("id", "label", F.col("_s")[0].alias("pc1"), F.col("_s")[1].alias("pc2"))


def digit_label_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every usable image with the label whose mean image is nearest (the smallest on ties), and the distance.

    Missing pixels take their position's mean.  Without any labelled image, both are null.
    """
    images = tables.digit_images(spark, sf_dir)
    imputed = imputed_images(images, DigitPreparation(0, features.position_means(usable(images), "features", PIXELS).mean, np.zeros(PIXELS)))
    sums = vectors.vector_sums_wide(imputed.where(F.col("label").isNotNull()), ["label"], "features", PIXELS).orderBy("label").collect()
    if not sums:
        return imputed.select("id", "label", F.lit(None).cast("int").alias("predicted"), F.lit(None).cast("double").alias("distance"))
    means = np.array([r["total"] for r in sums]) / np.array([r["defined"] for r in sums])
    labels = F.array(*(F.lit(r["label"]) for r in sums))
    near = kmeans.assign_points(imputed, means, PIXELS)
    return near.select("id", "label", F.get(labels, F.col("cluster")).alias("predicted"), "distance")


def pixel_sums_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per label and pixel position: sum and number of the defined raw pixel values of usable labelled images."""
    rows = usable(tables.digit_images(spark, sf_dir)).where(F.col("label").isNotNull())
    sums = vectors.vector_sums(rows, ["label"], "features", PIXELS)
    return sums.select("label", F.col("pos").alias("position"), "total", "defined")


PIXEL_SUMS_BY_LABEL_SQL = f"""WITH {_PIXELS_LONG}
SELECT label, position::INTEGER AS position,
       coalesce(sum(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)), 0)::DOUBLE AS total,
       count(v) FILTER (WHERE v IS NOT NULL AND NOT isnan(v))::BIGINT AS defined
FROM px WHERE label IS NOT NULL GROUP BY 1, 2"""
