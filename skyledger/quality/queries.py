"""Data quality queries on the input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import star
from skyledger.models.staging import (
    NUMBER_FIELDS,
    call_date,
    ingested_before,
    build_staging,
)
from skyledger.quality import outliers, suite
from skyledger.quality.checks import Check
from skyledger.quality.conflicts import conflicting_measures
from skyledger.quality.profile import profile_columns
from skyledger.quality.reconciliation import reconcile_facts
from skyledger.session import materialize
from skyledger.sources.tables import Inputs, read_for_parsing, read_table


def _build_models_for_checks(spark: SparkSession, inputs: Inputs) -> star.Models:
    """Build the models from materialized staging data, so the checked measures are parsed only once."""
    staging_df = materialize(
        build_staging(
            read_for_parsing(spark, inputs, "raw_weather"), suite.CHECKED_MEASURES
        )
    )
    return star.build_models(staging_df, read_table(spark, inputs, "cities"))


def quality_suite(
    spark: SparkSession, inputs: Inputs, checks: Sequence[Check] = suite.MODEL_CHECKS
) -> DataFrame:
    """Return the failure count for each check on the four models, and log the overall result."""
    return suite.check_models(_build_models_for_checks(spark, inputs), checks).results


def check_not_null(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the rows that fail the not-null checks."""
    return suite.null_failures(_build_models_for_checks(spark, inputs))


def check_unique(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate keys in the models and duplicate natural keys in the readings."""
    metadata_df = build_staging(read_table(spark, inputs, "raw_weather"), columns=[])
    return suite.repeated_keys(
        star.build_models(metadata_df, read_table(spark, inputs, "cities"))
    )


def check_relationships(
    spark: SparkSession,
    inputs: Inputs,
    dimensions_built_at: datetime = datetime(2024, 3, 11),
) -> DataFrame:
    """Find current fact rows with no matching row in the dimensions as of ``dimensions_built_at``."""
    metadata_df = build_staging(read_table(spark, inputs, "raw_weather"), columns=[])
    cities_df = read_table(spark, inputs, "cities")
    stale_models = star.build_models(
        metadata_df.filter(ingested_before(dimensions_built_at)), cities_df
    )
    return suite.orphaned_facts(
        stale_models._replace(
            fact_weather=star.facts(metadata_df, cities_df, measures=[])
        )
    )


def fact_reconciliation(
    spark: SparkSession,
    inputs: Inputs,
    facts_built_at: datetime = datetime(2024, 3, 11),
) -> DataFrame:
    """Reconcile daily reading counts with the facts as of ``facts_built_at``, counting dropped and duplicated rows."""
    metadata_df = build_staging(read_table(spark, inputs, "raw_weather"), columns=[])
    cities_df = read_table(spark, inputs, "cities")
    fact_df = star.build_facts_with_timestamp(
        metadata_df.filter(ingested_before(facts_built_at)), cities_df, measures=[]
    )
    return reconcile_facts(metadata_df, cities_df, fact_df.select(call_date()))


def conflicting_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List conflicting measures in duplicate readings, for review before compaction keeps only the first write."""
    return conflicting_measures(read_table(spark, inputs, "raw_weather"))


def staging_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile every numeric staging column."""
    return profile_columns(
        build_staging(read_for_parsing(spark, inputs, "raw_weather"), NUMBER_FIELDS),
        list(NUMBER_FIELDS),
    )


def neighbour_temperature_check(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each city's hourly temperature with the median of the cities within 50 km."""
    raw_df = read_for_parsing(spark, inputs, "raw_weather")
    return outliers.compare_with_neighbours(raw_df, read_table(spark, inputs, "cities"))


def clipped_temperature_baseline(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each city's baseline temperature range, excluding outliers."""
    return outliers.clipped_baselines(read_for_parsing(spark, inputs, "raw_weather"))
