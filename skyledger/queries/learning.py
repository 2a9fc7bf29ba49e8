"""Models trained on the readings. Those with a cutoff train on earlier data and predict from the cutoff onwards."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.models import forecast, neighbours, quality, regimes, shifts
from skyledger.operators.snapshots import StationLists
from skyledger.schemas import TEMPERATURE
from skyledger.scratch import materialize
from skyledger.sinks.warehouse import Warehouse
from skyledger.sources.tables import Inputs, resolve_tables

LAST_DAY_OF_YEAR = datetime(2024, 12, 31, tzinfo=UTC)
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)


def quality_failure_model(
    spark: SparkSession, data_dir: Inputs, cutoff: datetime = LAST_DAY_OF_YEAR
) -> DataFrame:
    """Train and save a model of which temperatures fail the monthly quality check, then score from `cutoff` onwards."""
    labelled = quality.labelled_readings(
        resolve_tables(spark, data_dir).read("archive_files")
    )
    features = materialize(quality.with_features(labelled), "quality-features")
    model_path = Warehouse.scratch(spark).path("models/quality")
    quality.train(features.filter(col("ts") < lit(cutoff))).save(model_path)
    return quality.score(features.filter(col("ts") >= lit(cutoff)), model_path)


def temperature_forecast(
    spark: SparkSession, data_dir: Inputs, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Forecast each station's temperature one hour ahead and return the forecasts with the actual values."""
    forecasts = forecast.forecast_next_hour(
        resolve_tables(spark, data_dir).read("stored_points"), cutoff
    )
    return forecasts.filter(col("actual").isNotNull())


def neighbour_imputation(
    spark: SparkSession, data_dir: Inputs, cutoff: datetime = NEW_YEAR
) -> DataFrame:
    """Impute each station's temperature from other stations, simulating a long outage."""
    tables = resolve_tables(spark, data_dir)
    return neighbours.impute(
        tables.read("stored_points"), tables.read("weather_stations"), cutoff
    )


def station_regime_clusters(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Cluster stations by the shape of their daily temperature cycle to find comparable sites."""
    return regimes.cluster_profiles(
        regimes.daily_profiles(resolve_tables(spark, data_dir).read("stored_points"))
    )


def sensor_shift_correction(
    spark: SparkSession,
    data_dir: Inputs,
    least_shifts: Mapping[str, float] = shifts.MIN_SHIFTS,
) -> DataFrame:
    """Detect persistent level shifts in temperature, humidity and pressure sensors, and compute correction offsets."""
    tables = resolve_tables(spark, data_dir)
    snapshots = StationLists.read(tables.read("metadata_files"))
    return shifts.find_shifts(
        tables.read("stored_points"),
        tables.read("weather_stations"),
        snapshots,
        least_shifts,
    )


def shift_corrected_temperatures(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return all temperatures corrected for detected sensor shifts, for use in long-term series."""
    points = (
        resolve_tables(spark, data_dir)
        .read("stored_points")
        .filter(col("measurement") == TEMPERATURE)
    )
    detected_shifts = sensor_shift_correction(
        spark, data_dir, {TEMPERATURE: shifts.MIN_SHIFTS[TEMPERATURE]}
    )
    return shifts.apply_corrections(points, detected_shifts)
