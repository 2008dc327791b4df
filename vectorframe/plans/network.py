"""Patterns in which months run high or low together across a network of stations.

A network may have far more stations than months, so no station-by-station matrix
is built.  Each station gives a vector with one anomaly per month of the valid
years; the products of months, added up over stations, have the same principal
components, and a station's loading is its vector's product with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.codes import CORE_CODES, FIRST_YEAR, LAST_YEAR
from vectorframe.operators import pca, quality, vectors
from vectorframe.plans.climate import monthly_values
from vectorframe.plans.delivery import valid_weather
from vectorframe.session import job_path

YEARS = LAST_YEAR - FIRST_YEAR + 1
MONTHS = 12 * YEARS
PATTERNS = 5
#: Patterns with a smaller share of the sum of squares are rounding errors.
LEAST_SHARE = 1e-9


def monthly_anomalies(series: DataFrame) -> DataFrame:
    """(Measurement, Station, anomalies): each month's mean less the station's average for that month of the year, 0 where unknown.

    series: one current row per station, code and year.  Stations without a defined value have no row.
    """

    def anomalies(table: pa.Table) -> pa.Table:
        means = np.full((YEARS, 12), np.nan)
        means[table.column("Year").to_numpy() - FIRST_YEAR, table.column("month").to_numpy() - 1] = table.column("mean").to_numpy()
        known = ~np.isnan(means)
        usual = np.where(known, means, 0).sum(0) / np.maximum(known.sum(0), 1)
        away = np.where(known, means - usual, 0).ravel()
        return pa.table({"Measurement": table.column("Measurement")[:1], "Station": table.column("Station")[:1], "anomalies": [away]})

    rows = monthly_values(series).where("defined > 0").select("Measurement", "Station", "Year", "month", "mean")
    return rows.groupBy("Measurement", "Station").applyInArrow(anomalies, "Measurement string, Station string, anomalies array<double>")


def network_patterns(anomalies: DataFrame, top: int = PATTERNS) -> DataFrame:
    """(Measurement, component, Station, share, loading) from the rows of `monthly_anomalies`, which are read twice.

    Loadings have length 1 over a pattern's stations, and the largest in magnitude is positive.
    """
    products = vectors.vector_cross_products(anomalies, ["Measurement"], "anomalies", MONTHS)
    found = pca.grouped_eigen(products, ["Measurement"], MONTHS, row="products", top=top)
    patterns: dict[str, list] = {}
    # At most `top` vectors of MONTHS numbers for each code.
    for r in found.where(F.col("eigenvalue") > LEAST_SHARE * F.col("trace")).toArrow().to_pylist():
        share = r["eigenvalue"] / r["trace"]
        patterns.setdefault(r["Measurement"], []).append((r["component"], share, np.array(r["loadings"]) / np.sqrt(r["eigenvalue"])))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, x = vectors.list_matrix(batch.column("anomalies"), MONTHS)
            codes = np.array(batch.column("Measurement").to_pylist(), object)
            for code in set(codes) & set(patterns):
                at = np.flatnonzero(codes == code)
                rows = batch.select(["Measurement", "Station"]).take(pa.array(at))
                for component, share, months in patterns[code]:
                    same = [pa.array(np.full(len(at), component, np.int32)), pa.array(np.full(len(at), share))]
                    yield pa.record_batch([rows.column(0), same[0], rows.column(1), same[1], pa.array(x[at] @ months)], ["Measurement", "component", "Station", "share", "loading"])

    loaded = anomalies.mapInArrow(load, "Measurement string, component int, Station string, share double, loading double")
    largest = loaded.groupBy("Measurement", "component").agg(F.max(F.struct(F.abs("loading"), "loading"))["loading"].alias("largest"))
    return loaded.join(F.broadcast(largest), ["Measurement", "component"]).select(
        "Measurement", "component", "Station", "share", (F.col("loading") * F.signum("largest")).alias("loading")
    )


def station_network_patterns(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """The five strongest patterns of monthly anomalies per core code, as each station's loading; writes the anomalies as a table."""
    target = target or job_path(spark, "monthly_anomalies", sf_dir)
    current = quality.latest_versions(valid_weather(spark, sf_dir).where(F.col("Measurement").isin(list(CORE_CODES))))
    monthly_anomalies(current).write.mode("overwrite").parquet(target)
    return network_patterns(spark.read.parquet(target))
