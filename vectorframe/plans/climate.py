"""Climate tables made from the current series: months, anomalies and missing spells.

The current series are the latest valid deliveries, one per station, element
code and year.  Anomalies and spells need all years of a station's element
together; as a year has one current series, such a group has at most as many
rows as there are valid years, whatever the size of the table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.functions.codes import CORE_CODES, FIRST_YEAR, LAST_YEAR, normalise_code
from vectorframe.functions.series import DAYS_PER_YEAR, decode_float16_matrix, decode_series, is_valid_series
from vectorframe.operators import quality
from vectorframe.plans.delivery import valid_weather
from vectorframe.session import job_path
from vectorframe.sources import tables

MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def current_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest valid series per station, code and year; codes match the catalog in any case and are spelt as there."""
    codes = tables.element_codes(spark, sf_dir).select(F.upper("code").alias("_key"), "code").dropDuplicates(["_key"])
    rows = tables.weather(spark, sf_dir).where(is_valid_series("Values") & F.col("Year").between(FIRST_YEAR, LAST_YEAR))
    named = rows.withColumn("_key", normalise_code("Measurement")).join(codes, "_key").withColumn("Measurement", F.col("code"))
    return quality.latest_versions(named)


def monthly_station_values(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write monthly counts, totals, means and extremes of every current series as a table and return it.

    Months are those of a year without leap day.  A month without defined values
    has total 0 and null mean, min and max.
    """
    target = target or job_path(spark, "monthly_values", sf_dir)
    monthly_values(current_series(spark, sf_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def monthly_values(series: DataFrame) -> DataFrame:
    """(Station, Measurement, Year, month, defined, total, mean, min, max) of each series."""
    days = series.select("Station", "Measurement", "Year", decode_series("Values").alias("v"))
    starts = np.cumsum((1, *MONTH_DAYS)).tolist()
    months = F.array(*(F.struct(F.lit(m + 1).alias("month"), F.slice("v", starts[m], n).alias("v")) for m, n in enumerate(MONTH_DAYS)))
    known = F.filter("_m.v", lambda x: x.isNotNull()).alias("known")
    rows = days.select("Station", "Measurement", "Year", F.explode(months).alias("_m")).select("Station", "Measurement", "Year", "_m.month", known)
    total, defined = F.aggregate("known", F.lit(0.0), lambda acc, x: acc + x), F.size("known")
    return rows.select(
        "Station", "Measurement", "Year", "month", defined.alias("defined"), total.alias("total"), F.try_divide(total, defined).alias("mean"),
        F.array_min("known").alias("min"), F.array_max("known").alias("max"),
    )


def station_normals(series: DataFrame) -> DataFrame:
    """(Station, Measurement, month, years, n_values, normal): the mean of all defined values of a month, over all years.

    series: one current row per station, code and year.  Months without a defined value have no row.
    """
    defined = monthly_values(series).where("defined > 0")
    sums = defined.groupBy("Station", "Measurement", "month").agg(
        F.count(F.lit(1)).alias("years"), F.sum("defined").cast("long").alias("n_values"), F.sum("total").alias("total")
    )
    return sums.select("Station", "Measurement", "month", "years", "n_values", (F.col("total") / F.col("n_values")).alias("normal"))


def by_year(table: pa.Table, element: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Years in order and their daily values, one row per year, of one station's element.

    If the table has several elements, ``element`` numbers that of each row; rows are then in order of element and year.
    """
    years = table.column("Year").to_numpy()
    order = np.argsort(years) if element is None else np.lexsort((years, element))
    _, values = decode_float16_matrix(table.column("Values").take(pa.array(order)))
    return years[order], values


def yearly_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per core code and year: stations, defined values and their mean distance from the station's normal for the day.

    A day's normal is the mean over all years of the station that define it.
    """

    def anomalies(table: pa.Table) -> pa.Table:
        years, values = by_year(table)
        known = ~np.isnan(values)
        normal = np.where(known, values, 0).sum(0) / np.maximum(known.sum(0), 1)
        away, count = np.where(known, values - normal, 0).sum(1), known.sum(1)
        some = count > 0
        names = pa.array([table.column("Measurement")[0].as_py()] * int(some.sum()), pa.string())
        return pa.table({"Measurement": names, "Year": years[some], "n_values": count[some], "away": away[some]})

    current = quality.latest_versions(valid_weather(spark, sf_dir).where(F.col("Measurement").isin(list(CORE_CODES))))
    rows = current.select("Station", "Measurement", "Year", "Values").groupBy("Station", "Measurement")
    found = rows.applyInArrow(anomalies, "Measurement string, Year long, n_values long, away double")
    return found.groupBy("Measurement", "Year").agg(
        F.count(F.lit(1)).alias("stations"), F.sum("n_values").alias("n_values"), (F.sum("away") / F.sum("n_values")).alias("mean_anomaly")
    )


def missing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every unbroken run of missing days of a station's element, across year ends if the next year has a series."""

    def spells(table: pa.Table) -> pa.Table:
        names = table.column("Measurement").combine_chunks().dictionary_encode()
        element = names.indices.to_numpy()
        years, values = by_year(table, element)
        element = np.sort(element)
        missing = np.isnan(values).ravel()
        # No run goes on into the first day of a series unless the one before it is the same element's year before.
        gap = np.zeros(len(missing) + 1, dtype=bool)
        gap[::DAYS_PER_YEAR] = np.concatenate([[True], (np.diff(years) != 1) | (np.diff(element) != 0), [True]])
        begin = np.flatnonzero(missing & (gap[:-1] | ~np.append(False, missing[:-1])))
        end = np.flatnonzero(missing & (gap[1:] | ~np.append(missing[1:], False)))
        row = begin // DAYS_PER_YEAR
        return pa.table({
            "Station": pa.repeat(table.column("Station")[0], len(begin)), "Measurement": names.dictionary.take(pa.array(element[row])),
            "start_year": years[row], "start_day": (begin % DAYS_PER_YEAR).astype(np.int32), "days": end - begin + 1,
        })

    # A station's elements share one call, as starting a call takes longer than finding the runs of one element.
    rows = current_series(spark, sf_dir).select("Station", "Measurement", "Year", "Values").groupBy("Station")
    return rows.applyInArrow(spells, "Station string, Measurement string, start_year long, start_day int, days long")
