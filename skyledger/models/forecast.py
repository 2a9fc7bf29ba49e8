"""Predict each station's temperature one hour ahead from the past hour of readings and the time of day."""

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    explode,
    lit,
    sin,
    timestamp_micros,
    unix_micros,
    when,
)

from skyledger.analytics.temperature import temperatures
from skyledger.functions import clock
from skyledger.scratch import materialize

# Larger changes within an hour are treated as sensor spikes rather than real weather.
MAX_PLAUSIBLE_CHANGE = 4.0


def _build_hourly_examples(points: DataFrame) -> DataFrame:
    """Return each on-the-hour temperature with aggregates of the previous hour and the value one hour later."""
    hour = clock.slot_index("ts", clock.HOUR)
    on_the_hour = clock.on_the_hour("ts")
    example_hours = when(on_the_hour, array(hour - 1, hour, hour + 1)).otherwise(
        array(hour + 1)
    )
    age = col("hour") * clock.HOUR - unix_micros("ts")

    def value_when(condition: Column) -> Column:
        return when(condition, col("value"))

    past = value_when(age >= 0)
    trimmed_mean = (F.sum(past) - F.min(past) - F.max(past)) / (count(past) - 2)
    return (
        temperatures(points)
        .withColumn("hour", explode(example_hours))
        .groupBy("field", "hour")
        .agg(
            F.max(value_when(age == 0)).alias("value"),
            F.max(value_when(age < 0)).alias("actual"),
            avg(value_when(age.between(0, 20 * clock.MINUTE))).alias("recent"),
            avg(value_when(age >= 40 * clock.MINUTE)).alias("earlier"),
            when(count(past) > 2, trimmed_mean).alias("level"),
        )
        .filter(col("value").isNotNull())
        .withColumn("ts", timestamp_micros(col("hour") * clock.HOUR))
    )


def _zero_if_implausible(change: Column) -> Column:
    return when(F.abs(change) <= MAX_PLAUSIBLE_CHANGE, change).otherwise(0.0)


def _features() -> dict[str, Column]:
    phase = clock.hour_of_day("ts") * (2 * math.pi / 24)
    trend = _zero_if_implausible(col("recent") - col("earlier"))
    return {
        "trend": trend,
        "noise": _zero_if_implausible(col("value") - col("recent")),
        "day_sin": sin(phase),
        "day_cos": cos(phase),
        "trend_sin": trend * sin(2 * phase),
        "trend_cos": trend * cos(2 * phase),
    }


def forecast_next_hour(points: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on data before `cutoff` and forecast from each on-the-hour temperature at or after it.

    A single linear model predicts the hourly change for all stations, including new ones. `actual` is the
    value one hour later, if available. Without training data, the predicted change is zero.
    """
    features = _features()
    is_spike = F.abs(col("value") - col("level")).between(MAX_PLAUSIBLE_CHANGE, 1e6)
    base = when(is_spike, col("level")).otherwise(col("value"))
    examples = materialize(
        _build_hourly_examples(points).withColumns({**features, "base": base}),
        "forecast-cases",
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    train_df = (
        examples.filter(clock.add_duration("ts", clock.HOUR) < lit(cutoff))
        .withColumn("label", col("actual") - col("base"))
        .filter(F.abs("label") <= MAX_PLAUSIBLE_CHANGE)
    )
    inference_df = examples.filter(col("ts") >= lit(cutoff))
    if train_df.isEmpty():
        predicted = inference_df.withColumn("prediction", lit(0.0))
    else:
        predicted = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(train_df)
            .transform(inference_df)
        )
    return predicted.select(
        "field",
        "ts",
        "value",
        "actual",
        (col("base") + col("prediction")).alias("forecast"),
    )
