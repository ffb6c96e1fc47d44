"""Analytical reports on the weather data."""
