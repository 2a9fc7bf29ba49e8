"""Reports on the series in the point store."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import rainfall, store, temperature, wind
from skyledger.operators.points import pack_fields
from skyledger.operators.series import find_gaps
from skyledger.sources.tables import Inputs, resolve_tables


def _points(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    return resolve_tables(spark, data_dir).read("stored_points")


def _stations(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    return resolve_tables(spark, data_dir).read("weather_stations")


def pivot_station_fields(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Pivot points to wide format: one record per element and timestamp, with every station's value."""
    return pack_fields(_points(spark, data_dir))


def station_wide_readings(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return one row per station and timestamp, with the main elements as columns."""
    return store.wide_readings(_points(spark, data_dir), _stations(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Measure how many of its 144 daily slots each ten-minute series filled, including days with no data."""
    return store.completeness(_points(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find the gaps in each series that a backfill needs to cover."""
    return find_gaps(_points(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Resample temperature, humidity and pressure to ten-minute intervals, filling gaps of up to an hour."""
    return store.resample_readings(_points(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find sensors that reported the same value for two hours or more."""
    return store.stuck_readings(_points(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Rank each day's ten warmest, coldest and wettest stations."""
    return store.extremes(_points(spark, data_dir), _stations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate each element's monthly quantiles, for use as plausibility limits on provisional readings."""
    return store.value_quantiles(_points(spark, data_dir))


def approx_series_cardinality(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Estimate the number of distinct stations and series per day, per month and overall."""
    return store.series_cardinality(_points(spark, data_dir))


def temperature_spikes(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Flag temperatures that deviate sharply from the same sensor's surrounding readings."""
    return temperature.spikes(_points(spark, data_dir))


def neighbour_check(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Flag hourly temperatures that are outliers relative to stations within 30 km."""
    return temperature.neighbour_outliers(
        _points(spark, data_dir), _stations(spark, data_dir)
    )


def temperature_lapse_rate(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Fit temperature against elevation for each hour and grid cell, to detect inversions."""
    return temperature.lapse_rates(_points(spark, data_dir), _stations(spark, data_dir))


def monthly_rainfall(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Summarise rainfall per station and month: total, wet days, wettest day and longest dry spell."""
    return rainfall.monthly_summary(_points(spark, data_dir))


def peak_rainfall(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find each station's peak rainfall over sliding windows of 1, 3, 6 and 24 hours."""
    return rainfall.peaks(_points(spark, data_dir))


def rainfall_grid(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Interpolate daily station rainfall onto a 0.1-degree grid."""
    return rainfall.interpolate_grid(
        _points(spark, data_dir), _stations(spark, data_dir)
    )


def rain_areas(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Find each day's connected areas of heavy rain."""
    return rainfall.wet_areas(_points(spark, data_dir), _stations(spark, data_dir))


def rainfall_correlation(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Correlate daily rainfall between nearby gauges to identify redundant or anomalous ones."""
    return rainfall.gauge_correlations(
        _points(spark, data_dir), _stations(spark, data_dir)
    )


def wind_rose(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Summarise wind frequency and speed by direction, per station and month."""
    return wind.wind_rose(_points(spark, data_dir))
