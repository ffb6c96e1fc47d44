"""Data quality checks on the models and anomaly detection for readings."""
