"""Every job that has an SQL statement of its result returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duckdb_connection
from vectorframe.plans import clustering, delivery, digits, series_stats, timings, weather
from vectorframe.streaming import jobs as streaming

CASES = {
    "weather_row_count": (weather.weather_row_count, weather.WEATHER_ROW_COUNT_SQL),
    "station_year_projection": (weather.station_year_projection, weather.STATION_YEAR_PROJECTION_SQL),
    "station_coordinates": (weather.station_coordinates, weather.STATION_COORDINATES_SQL),
    "rows_of_measurements": (weather.rows_of_measurements, weather.ROWS_OF_MEASUREMENTS_SQL),
    "snow_depth_rows_sql": (weather.snow_depth_rows_sql, weather.SNOW_DEPTH_ROWS_SQL),
    "measurement_row_counts": (weather.measurement_row_counts, weather.MEASUREMENT_ROW_COUNTS_SQL),
    "top_measurements": (weather.top_measurements, weather.TOP_MEASUREMENTS_SQL),
    "rarest_measurements": (weather.rarest_measurements, weather.RAREST_MEASUREMENTS_SQL),
    "top_measurement_rows": (weather.top_measurement_rows, weather.TOP_MEASUREMENT_ROWS_SQL),
    "counts_by_year": (weather.counts_by_year, weather.COUNTS_BY_YEAR_SQL),
    "measurement_summary_sql": (weather.measurement_summary_sql, weather.MEASUREMENT_SUMMARY_SQL),
    "distinct_measurements": (weather.distinct_measurements, weather.DISTINCT_MEASUREMENTS_SQL),
    "elevation_global_summary": (weather.elevation_global_summary, weather.ELEVATION_GLOBAL_SUMMARY_SQL),
    "describe_weather_columns": (weather.describe_weather_columns, weather.DESCRIBE_WEATHER_COLUMNS_SQL),
    "year_equal_depth_ranges": (weather.year_equal_depth_ranges, weather.YEAR_EQUAL_DEPTH_RANGES_SQL),
    "missing_days_per_record": (weather.missing_days_per_record, weather.MISSING_DAYS_PER_RECORD_SQL),
    "missing_count_one_hot": (weather.missing_count_one_hot, weather.MISSING_COUNT_ONE_HOT_SQL),
    "missing_day_histograms": (weather.missing_day_histograms, weather.MISSING_DAY_HISTOGRAMS_SQL),
    "measurement_density": (weather.measurement_density, weather.MEASUREMENT_DENSITY_SQL),
    "daily_values_long": (weather.daily_values_long, weather.DAILY_VALUES_LONG_SQL),
    "position_means": (series_stats.position_means, series_stats.POSITION_MEANS_SQL),
    "position_variance": (series_stats.position_variance, series_stats.POSITION_VARIANCE_SQL),
    "value_moments": (series_stats.value_moments, series_stats.VALUE_MOMENTS_SQL),
    "tail_quantiles": (series_stats.tail_quantiles, series_stats.TAIL_QUANTILES_SQL),
    "sorted_value_sample": (series_stats.sorted_value_sample, series_stats.SORTED_VALUE_SAMPLE_SQL),
    "missing_count_sample": (series_stats.missing_count_sample, series_stats.MISSING_COUNT_SAMPLE_SQL),
    "group_aggregate": (weather.group_aggregate, weather.GROUP_AGGREGATE_SQL),
    "weather_series_sample_rows": (series_stats.weather_series_sample_rows, series_stats.WEATHER_SERIES_SAMPLE_ROWS_SQL),
    "daily_temperature_range": (delivery.daily_temperature_range, delivery.DAILY_TEMPERATURE_RANGE_SQL),
    "outer_product_sums": (series_stats.outer_product_sums, series_stats.OUTER_PRODUCT_SUMS_SQL),
    "pairwise_covariance": (series_stats.pairwise_covariance, series_stats.PAIRWISE_COVARIANCE_SQL),
    "state_measurement_density": (series_stats.state_measurement_density, series_stats.STATE_MEASUREMENT_DENSITY_SQL),
    "latency_report": (timings.latency_report, timings.LATENCY_REPORT_SQL),
    "latency_by_run": (timings.latency_by_run, timings.LATENCY_BY_RUN_SQL),
    "latency_slowest_trials": (timings.latency_slowest_trials, timings.LATENCY_SLOWEST_TRIALS_SQL),
    "total_trial_seconds": (timings.total_trial_seconds, timings.TOTAL_TRIAL_SECONDS_SQL),
    "traversal_ratios": (timings.traversal_ratios, timings.TRAVERSAL_RATIOS_SQL),
    "fast_traversal_pairs": (timings.fast_traversal_pairs, timings.FAST_TRAVERSAL_PAIRS_SQL),
    "traversal_ratio_report": (timings.traversal_ratio_report, timings.TRAVERSAL_RATIO_REPORT_SQL),
    "validate_digit_images": (digits.validate_digit_images, digits.VALIDATE_DIGIT_IMAGES_SQL),
    "impute_pixel_means": (digits.impute_pixel_means, digits.IMPUTE_PIXEL_MEANS_SQL),
    "standardize_pixels": (digits.standardize_pixels, digits.STANDARDIZE_PIXELS_SQL),
    "pixel_sums_by_label": (digits.pixel_sums_by_label, digits.PIXEL_SUMS_BY_LABEL_SQL),
    "kmeans_init": (clustering.kmeans_init, clustering.KMEANS_INIT_SQL),
    "kmeans_assign": (clustering.kmeans_assign, clustering.KMEANS_ASSIGN_SQL),
    "kmeans_update": (clustering.kmeans_update, clustering.KMEANS_UPDATE_SQL),
    "kmeans_error": (clustering.kmeans_error, clustering.KMEANS_ERROR_SQL),
    "validate_weather_rows": (delivery.validate_weather_rows, delivery.VALIDATE_WEATHER_ROWS_SQL),
    "latest_series_upsert": (delivery.latest_series_upsert, delivery.LATEST_SERIES_UPSERT_SQL),
    "weather_exact_dedup": (delivery.weather_exact_dedup, delivery.WEATHER_EXACT_DEDUP_SQL),
    "series_revision_report": (delivery.series_revision_report, delivery.SERIES_REVISION_REPORT_SQL),
    "station_coverage": (delivery.station_coverage, delivery.STATION_COVERAGE_SQL),
    "measurement_catalog_summary": (delivery.measurement_catalog_summary, delivery.MEASUREMENT_CATALOG_SUMMARY_SQL),
    "unknown_code_report": (delivery.unknown_code_report, delivery.UNKNOWN_CODE_REPORT_SQL),
    "station_attribute_conflicts": (delivery.station_attribute_conflicts, delivery.STATION_ATTRIBUTE_CONFLICTS_SQL),
    "stack_core_and_smoothed": (delivery.stack_core_and_smoothed, delivery.STACK_CORE_AND_SMOOTHED_SQL),
    "state_partitioned_copy": (delivery.state_partitioned_copy, delivery.STATE_PARTITIONED_COPY_SQL),
    "streaming_measurement_counts": (streaming.streaming_measurement_counts, streaming.STREAMING_MEASUREMENT_COUNTS_SQL),
    "streaming_missing_histograms": (streaming.streaming_missing_histograms, streaming.STREAMING_MISSING_HISTOGRAMS_SQL),
    "streaming_latest_series": (streaming.streaming_latest_series, streaming.STREAMING_LATEST_SERIES_SQL),
    "streaming_load_volume_by_day": (streaming.streaming_load_volume_by_day, streaming.STREAMING_LOAD_VOLUME_BY_DAY_SQL),
    "streaming_latency_stats": (streaming.streaming_latency_stats, streaming.STREAMING_LATENCY_STATS_SQL),
    "streaming_position_means": (streaming.streaming_position_means, streaming.STREAMING_POSITION_MEANS_SQL),
}

ORDERED = {"counts_by_year", "measurement_summary_sql", "top_measurements", "rarest_measurements", "first_rows_ordered"}


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_agrees_with_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    ours = job(spark, sf001).toPandas()
    ref = duck.sql(sql).df()
    assert compare(ours, ref, rel=1e-6, ordered=name in ORDERED) == []


def test_first_rows_in_order(spark, sf001, duck):
    ours = weather.first_rows_ordered(spark, sf001).toPandas()
    assert compare(ours, duck.sql(weather.FIRST_ROWS_ORDERED_SQL).df(), ordered=True) == []


def test_odd_rows(spark, data_root):
    """Nulls, repeats and repeated keys: the jobs that reduce by key still agree with SQL."""
    folder = os.path.join(data_root, "odd")
    con = duckdb_connection(folder)
    for name in ("latest_series_upsert", "station_coverage", "missing_day_histograms", "latency_by_run", "kmeans_update", "pixel_sums_by_label"):
        job, sql = CASES[name]
        assert compare(job(spark, folder).toPandas(), con.sql(sql).df(), rel=1e-6) == [], name
