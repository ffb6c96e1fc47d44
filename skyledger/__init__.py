"""A weather data warehouse on Spark: JSON API polling, raw storage, modelling, quality checks and reporting."""

__version__ = "0.1.0"
