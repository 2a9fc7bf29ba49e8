"""Wind statistics by direction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when

from skyledger.functions import clock
from skyledger.schemas import WIND_DIRECTION, WIND_SPEED

CALM_SECTOR = -1


def wind_rose(
    points: DataFrame, n_sectors: int = 16, calm_threshold: float = 0.5
) -> DataFrame:
    """Aggregate wind frequency and speed by field, month and direction sector.

    Speed and direction readings are paired on exact timestamp. Sectors are numbered clockwise from 0,
    which is centred on north, and include their lower bound. Calm pairs are assigned to `CALM_SECTOR`.
    """
    speed = col(WIND_SPEED)
    direction = col(WIND_DIRECTION)
    sector_width = 360 / n_sectors
    # Floating-point error can round a direction just below a boundary up to it; the comparison corrects this.
    rounded = floor(direction / sector_width + 0.5)
    sector = (
        rounded - (direction < (rounded - 0.5) * sector_width).cast("int")
    ) % n_sectors
    elements = [WIND_SPEED, WIND_DIRECTION]
    total_pairs = F.sum("n_pairs").over(Window.partitionBy("field", "period"))
    return (
        points.filter(col("measurement").isin(elements) & (col("value") >= 0))
        .groupBy("field", "ts")
        .agg(
            *(
                F.max(when(col("measurement") == name, col("value"))).alias(name)
                for name in elements
            )
        )
        .filter(speed.isNotNull() & (direction <= 360))
        .groupBy(
            "field",
            clock.period_of(clock.utc_day("ts")).alias("period"),
            when(speed < calm_threshold, CALM_SECTOR)
            .otherwise(sector)
            .cast("int")
            .alias("sector"),
        )
        .agg(
            count("*").alias("n_pairs"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
        .withColumn("share", col("n_pairs") / total_pairs)
        .select(
            "field", "period", "sector", "n_pairs", "share", "mean_speed", "max_speed"
        )
    )
