"""Air-quality features, models, forecasts and alerts for many cities, on Apache Spark."""

__version__ = "0.1.0"
