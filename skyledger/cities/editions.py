"""Change tracking across editions of the city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, row_number

from skyledger.models.staging import HAS_CITY_AND_TIMESTAMP
from skyledger.models.star import CITY_COLUMNS
from skyledger.operators.ordered import number_rows


def city_change_impact(
    old_cities: DataFrame, new_cities: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the change type and the before/after row and fact counts for each city name whose rows differ."""
    combined = old_cities.withColumn("is_new", lit(False)).unionByName(
        new_cities.withColumn("is_new", lit(True))
    )
    grouped = combined.filter("city_name IS NOT NULL").groupBy(*CITY_COLUMNS)
    changed = (
        grouped.agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy("city_name")
        .agg(
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            bool_or(col("before") != col("after")).alias("differs"),
        )
        .filter("differs")
    )
    reading_counts = (
        raw.filter(HAS_CITY_AND_TIMESTAMP)
        .groupBy("city_name")
        .agg(count("*").alias("readings"))
    )
    return changed.join(reading_counts, "city_name", "left").selectExpr(
        "city_name",
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change_kind",
        "rows_before",
        "rows_after",
        "rows_before * coalesce(readings, 0) AS facts_before",
        "rows_after * coalesce(readings, 0) AS facts_after",
    )


def build_city_scd2(records: DataFrame, editions: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with the edition range in which each distinct city row was valid.

    ``records`` holds the city columns plus ``edition``; editions not in ``editions`` are ignored. A row that is
    removed and later re-added has two validity periods. ``replaced_in`` is the first edition without the row, or
    null if the row is current.
    """
    numbered_editions = number_rows(editions, ["edition"], "step").rows
    # Each window partition holds at most one row per edition.
    period_id = col("step") - row_number().over(
        Window.partitionBy(*CITY_COLUMNS).orderBy("step")
    )
    return (
        records.select("edition", *CITY_COLUMNS)
        .distinct()
        .join(numbered_editions, "edition")
        .withColumn("period", period_id)
        .groupBy(*CITY_COLUMNS, "period")
        .agg(F.min("edition").alias("listed_in"), (F.max("step") + 1).alias("step"))
        .join(numbered_editions, "step", "left")
        .select(*CITY_COLUMNS, "listed_in", col("edition").alias("replaced_in"))
    )
