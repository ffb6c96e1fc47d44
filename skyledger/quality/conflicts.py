"""Detection of duplicate readings with conflicting values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by

from skyledger.models.staging import NUMBER_FIELDS, build_staging
from skyledger.operators.grouping import find_duplicate_keys
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.session import materialize
from skyledger.warehouse.raw import NATURAL_KEY


def conflicting_measures(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicated natural key and numeric column with conflicting values.

    ``first_value`` comes from the row with the lowest id, which first-write-wins deduplication keeps. A null
    conflicts with a non-null value. Only the payloads of duplicate readings are parsed.
    """
    duplicates_df = broadcast_or_salted_join(
        raw_df,
        materialize(find_duplicate_keys(raw_df, NATURAL_KEY)),
        NATURAL_KEY,
        "left_semi",
    )
    measures_df = build_staging(duplicates_df, NUMBER_FIELDS).unpivot(
        [*NATURAL_KEY, "id"], list(NUMBER_FIELDS), "column_name", "value"
    )
    return (
        measures_df.groupBy(*NATURAL_KEY, "column_name")
        .agg(
            count("*").alias("copies"),
            count_if(col("value").isNull()).alias("null_copies"),
            min_by("value", "id").alias("first_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter("min_value < max_value OR null_copies BETWEEN 1 AND copies - 1")
    )
