"""Weather-station time series and their station catalog, on Spark."""

__version__ = "0.1.0"
