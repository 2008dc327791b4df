"""Models of the core weather series: a mean year and a few components for each element code.

A model has a few thousand numbers per code.  It is fitted by sums over all series,
goes to the driver, and from there to every task, so that scoring reads each series
once and shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vectorframe.functions.series import DAYS_PER_YEAR, decode_float16_matrix
from vectorframe.operators import gap_pca, pca, vectors
from vectorframe.plans.series_stats import core_series, with_covariance
from vectorframe.sources import tables

COMPONENTS = 5
LEAST_NOISE = 0.01


def day_models(weather: DataFrame, components: int = COMPONENTS) -> dict[str, dict[str, np.ndarray]]:
    """Per core code: ``mean`` of each day (NaN where never defined), and the leading ``values``, ``vectors`` and the ``trace`` of the day covariance."""
    key = ["Measurement"]
    rows = vectors.vector_cross_products(core_series(weather), key, "Values", DAYS_PER_YEAR, centred=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        means = rows.select("Measurement", "i", F.try_divide("total", F.get("pairs", F.col("i"))).alias("mean")).toPandas()
        eigen = pca.grouped_eigen(with_covariance(rows, key), key, DAYS_PER_YEAR, row="cov", top=components).toPandas()
    finally:
        rows.unpersist()
    models = {}
    for code, part in eigen.sort_values("component").groupby("Measurement"):
        mean = means[means["Measurement"] == code].sort_values("i")["mean"].to_numpy(float)
        models[code] = {"mean": mean, "values": part["eigenvalue"].to_numpy(), "vectors": np.stack(part["loadings"]), "trace": part["trace"].iloc[0]}
    return models


def component_scores(rows: DataFrame, models: dict[str, dict[str, np.ndarray]]) -> DataFrame:
    """Replace ``Values`` by ``scores`` on the components of the row's Measurement and the ``unexplained`` share.

    Missing days count as equal to the mean.  The share is 1 minus the squared
    scores over the squared deviations from the mean, null where a series does
    not deviate.  Every row needs valid packed values and a code with a model.
    """
    kept = [f for f in rows.schema.fields if f.name != "Values"]
    schema = T.StructType([*kept, T.StructField("scores", T.ArrayType(T.DoubleType())), T.StructField("unexplained", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, away = decode_float16_matrix(batch.column("Values"))
            codes = np.array(batch.column("Measurement").to_pylist(), object)
            scores = np.zeros((len(away), len(next(iter(models.values()))["vectors"]) if models else 0))
            for code in set(codes.tolist()):
                at = codes == code
                away[at] -= models[code]["mean"]
                away[at] = np.where(np.isnan(away[at]), 0.0, away[at])
                scores[at] = away[at] @ models[code]["vectors"].T
            squares = (away * away).sum(1)
            left = 1 - np.divide((scores * scores).sum(1), squares, out=np.zeros(len(away)), where=squares > 0)
            columns = [batch.column(f.name) for f in kept] + [pa.array(list(scores), pa.list_(pa.float64())), pa.array(left, mask=squares == 0)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(score, schema)


def series_component_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every core series by its scores on its code's first five components, and the share that they leave unexplained."""
    weather = tables.weather(spark, sf_dir)
    return component_scores(core_series(weather, ["Station", "Year", "loaded_at"]), day_models(weather)).select(
        "Station", "Measurement", "Year", "loaded_at", "scores", "unexplained"
    )


def score_variation_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code and component: how far scores lie from their overall mean, their station's and their year's.

    Returns (Measurement, component, series, total_rms, station_rms, year_rms),
    root mean squares over all series with a Year.
    """
    weather = tables.weather(spark, sf_dir).where(F.col("Year").isNotNull())
    models = day_models(tables.weather(spark, sf_dir))
    scored = component_scores(core_series(weather, ["Station", "Year"]), models)
    rows = scored.select("Measurement", "Station", "Year", F.posexplode("scores").alias("k", "score"))
    key = ["Measurement", "k"]
    columns = [F.col(c) for c in (*key, "Station", "Year")]
    groups = rows.groupingSets([columns[:2], columns[:3], [*columns[:2], columns[3]]], *columns).agg(
        F.grouping_id().alias("_of"), F.count(F.lit(1)).alias("n"), F.var_pop("score").alias("var")
    )
    # The bits of grouping_id say which of Station and Year a group does not have.
    squares = lambda of: F.sum(F.when(F.col("_of") == of, F.col("n") * F.col("var")))
    sums = groups.groupBy(*key).agg(F.sum(F.when(F.col("_of") == 3, F.col("n"))).alias("series"), squares(3).alias("total"), squares(1).alias("station"), squares(2).alias("year"))
    rms = [F.sqrt(F.col(c) / F.col("series")).alias(f"{c}_rms") for c in ("total", "station", "year")]
    return sums.select("Measurement", (F.col("k") + 1).alias("component"), "series", *rms)


def gap_tolerant_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code: the five most likely components of its series, fitted to the defined days alone.

    Returns (Measurement, component, variance, loadings, mean, noise,
    log_likelihood).  The eigenvectors of the pairwise covariance are the start;
    its negative eigenvalues do not return.
    """
    weather = tables.weather(spark, sf_dir)
    start = {
        code: gap_pca.start_model(np.nan_to_num(m["mean"]), m["values"], m["vectors"], m["trace"], LEAST_NOISE)
        for code, m in day_models(weather).items()
    }
    found = []
    for code, (model, likely) in gap_pca.fit_with_gaps(core_series(weather), "Measurement", "Values", start, LEAST_NOISE).items():
        for k, (variance, loadings) in enumerate(zip(*model.components()), 1):
            found.append((code, k, float(variance), loadings.tolist(), model.mean.tolist(), model.noise, likely))
    schema = "Measurement string, component int, variance double, loadings array<double>, mean array<double>, noise double, log_likelihood double"
    return spark.createDataFrame(found, schema)
