"""Data sources: Parquet snapshots, the weather API and the city list CSV files."""
