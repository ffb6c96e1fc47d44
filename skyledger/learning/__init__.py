"""Distributed model training on weather readings, using MLlib or aggregate statistics."""
