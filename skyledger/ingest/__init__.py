"""Ingestion of landed API responses and queued documents into the raw table."""
