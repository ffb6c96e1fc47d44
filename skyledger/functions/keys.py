"""Surrogate keys for the star schema. They are hashes, so any task can derive one without a lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, md5

from skyledger.functions.times import short_text


def time_key(timestamp: Column) -> Column:
    """Compute ``time_id`` as the MD5 of the formatted timestamp."""
    return md5(short_text(timestamp))


def fact_key(raw_id: Column, timestamp: Column) -> Column:
    """Compute ``weather_id`` as the MD5 of the concatenated raw id and formatted timestamp; null if either is null."""
    return md5(concat(raw_id.cast("string"), short_text(timestamp)))
