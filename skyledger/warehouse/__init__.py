"""Warehouse tables: setup, raw table ingestion, and three strategies for publishing the marts."""
