"""Air quality ingestion, AQI calculation and forecasting for many locations on Apache Spark."""

__version__ = "0.1.0"
