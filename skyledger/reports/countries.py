"""Per-country summaries. The country comes from the API response, so the cities table is not needed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lower, percentile_approx, trim

from skyledger.models.staging import build_staging
from skyledger.operators.grouping import with_group_aggregates
from skyledger.session import checkpoint

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def description_shares(raw_df: DataFrame) -> DataFrame:
    """Count readings per country and trimmed, lowercased description, with their share of the country total."""
    descriptions_df = build_staging(raw_df, ["country", "weather_description"]).select(
        "country", lower(trim("weather_description")).alias("description")
    )
    counts_df = (
        descriptions_df.filter("description <> ''")
        .groupBy("country", "description")
        .agg(count("*").alias("readings"))
    )
    with_totals_df = with_group_aggregates(
        checkpoint(counts_df), ["country"], total=F.sum("readings")
    )
    return with_totals_df.selectExpr(
        "country", "description", "readings", "readings / total AS share"
    )


def temperature_percentiles(raw_df: DataFrame) -> DataFrame:
    """Estimate each country's 5th, 50th and 95th temperature percentiles in one pass, using mergeable sketches."""
    readings_df = build_staging(raw_df, ["country", "temperature"]).filter(
        "temperature IS NOT NULL"
    )
    percentiles = percentile_approx(
        "temperature", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return readings_df.groupBy("country").agg(
        count("*").alias("readings"),
        *[percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )
