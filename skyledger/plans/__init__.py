"""Warehouse-wide jobs: the hourly run and its validation."""
