"""Row count reconciliation between the raw table and the fact table.

The declarative checks only validate rows that are present. They pass even if the fact table is missing a day, and
do not account for readings that are dropped or duplicated by the join with the cities table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from skyledger.models.staging import call_date


def reconcile_facts(
    raw_df: DataFrame, cities_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Derive ``expected_facts`` from ``readings`` for each call date and compare it with ``stored_facts``.

    ``dropped`` counts readings with no call time or no matching city name. ``doubled`` counts the extra fact rows
    from join fan-out on duplicate city names. ``fact_df`` must have a ``call_date`` column. Readings with no call
    time are grouped under a null date.
    """
    reading_counts_df = raw_df.groupBy(call_date(), "city_name").agg(
        count("*").alias("readings")
    )
    city_counts_df = cities_df.groupBy("city_name").agg(count("*").alias("listings"))
    expected_df = (
        reading_counts_df.join(city_counts_df, "city_name", "left")
        .withColumn("copies", expr("IF(call_date IS NULL, 0, coalesce(listings, 0))"))
        .selectExpr(
            "call_date",
            "readings",
            "IF(copies = 0, readings, 0) AS dropped",
            "greatest(copies - 1, 0) * readings AS doubled",
            "copies * readings AS expected_facts",
        )
    )
    combined_df = expected_df.unionByName(
        fact_df.selectExpr("call_date", "1 AS stored_facts"), allowMissingColumns=True
    )
    sum_aggs = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in combined_df.columns
        if name != "call_date"
    ]
    return (
        combined_df.groupBy("call_date")
        .agg(*sum_aggs)
        .withColumn("balanced", expr("expected_facts = stored_facts"))
    )
