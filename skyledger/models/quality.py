"""Predict which temperature readings will fail the monthly quality check, from their values alone."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    least,
    lit,
    rint,
)

from skyledger.functions import clock
from skyledger.functions.numbers import sorted_median
from skyledger.operators.readings import is_good, read_float_readings
from skyledger.operators.rows import last_per_key
from skyledger.operators.series import with_surrounding_values
from skyledger.schemas import ARCHIVE, FAILED_SENSOR_VALUE, FILE_ORDER, TEMPERATURE

FEATURES = ["jump", "n_repeats", "repeat_share", "sensor_failed"]
MAX_JUMP = 10.0


def labelled_readings(archive: DataFrame) -> DataFrame:
    """Return the latest version of each ten-minute temperature, labelled with whether it `failed` the quality check."""
    readings = (
        read_float_readings(archive, ARCHIVE, "10m")
        .filter(col("element") == TEMPERATURE)
        .select("wsi", "ts", "value", (~is_good()).alias("failed"), *FILE_ORDER)
    )
    return last_per_key(readings, ["ts", "wsi"], FILE_ORDER).select(
        "wsi", "ts", "value", "failed"
    )


def with_features(readings: DataFrame) -> DataFrame:
    """Add features for detecting spikes, stuck sensors and failed sensors to rows of `wsi`, `ts` and `value`."""
    window_values = col("around")
    value = col("value")
    n_repeats = array_size(window_values) - array_size(
        array_remove(window_values, value)
    )
    # Round to whole degrees so that rare large jumps keep their own split points when the tree bins the feature.
    jump = least(
        rint(F.abs(value - coalesce(sorted_median(window_values), value))),
        lit(MAX_JUMP),
    )
    features = {
        "jump": jump,
        "n_repeats": n_repeats,
        "repeat_share": n_repeats / (array_size(window_values) + 1),
        "sensor_failed": value == FAILED_SENSOR_VALUE,
    }
    return (
        with_surrounding_values(readings, ["wsi"], count=6, reach=clock.HOUR)
        .withColumns(features)
        .drop("around")
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a regression tree that predicts failure probability as `risk`. Without examples, `risk` is always 0.5."""
    if examples.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS risk FROM __THIS__")]
        )
    tree = DecisionTreeRegressor(
        predictionCol="risk", maxDepth=4, minInstancesPerNode=10, seed=1
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), tree]
    )
    return pipeline.fit(examples.withColumn("label", col("failed").cast("double")))


def score(features_df: DataFrame, model_path: str) -> DataFrame:
    """Score readings with a saved model, adding `risk` and dropping the feature columns."""
    return (
        PipelineModel.load(model_path)
        .transform(features_df)
        .drop("features", *FEATURES)
    )
