"""Detect requested names that are missing from the city list, and aliases for the same place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lower, struct, trim, when

from skyledger.models.staging import FIELDS, PAYLOAD_COLUMN, call_time
from skyledger.operators.components import connected_components
from skyledger.operators.edit_distance import edit_distance_join
from skyledger.operators.grouping import join_aggregates, with_group_aggregates
from skyledger.operators.json_fields import TEXT, Field, extract_fields
from skyledger.session import materialize

_PLACE_FIELDS = {
    "name": Field("location.name", TEXT),
    "region": FIELDS["region"],
    "country": FIELDS["country"],
}


def count_unmatched_readings(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the readings silently dropped from the fact table for each unmatched city name, including null."""
    name_stats = raw.groupBy("city_name").agg(
        count("*").alias("readings"),
        F.min(call_time()).alias("first_call"),
        F.max(call_time()).alias("last_call"),
    )
    share = col("readings") / raw.agg(count("*")).scalar()
    return name_stats.join(
        cities.select("city_name").distinct(), "city_name", "left_anti"
    ).select("city_name", "readings", share.alias("share"), "first_call", "last_call")


def normalize_name(name: Column) -> Column:
    """Lowercase and trim a name. Accents and Unicode normalization forms are left unchanged."""
    return lower(trim(name))


def suggest_known_names(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """For each unmatched name, count known names within edit distance 2 and return the closest with its distance.

    Ties are broken by code point order. Spellings with the same normalized form are matched only once.
    """
    known_names = cities.filter("city_name IS NOT NULL").select("city_name").distinct()
    requested_names = raw.filter("city_name IS NOT NULL").select("city_name").distinct()
    normalized = normalize_name(col("city_name"))
    unmatched = materialize(
        requested_names.join(known_names, "city_name", "left_anti").withColumn(
            "probe", normalized
        )
    )
    targets = known_names.groupBy(normalized.alias("target")).agg(
        count("*").alias("spellings"), F.min("city_name").alias("name")
    )

    best_matches = (
        edit_distance_join(
            unmatched.select("probe").distinct(), targets.select("target")
        )
        .join(targets, "target")
        .groupBy("probe")
        .agg(
            F.sum("spellings").alias("candidates"),
            F.min(struct("distance", "name")).alias("best"),
        )
    )
    return join_aggregates(unmatched, best_matches, ["probe"], "left").selectExpr(
        "city_name",
        "coalesce(candidates, 0) AS candidates",
        "best.name AS suggestion",
        "best.distance AS distance",
    )


def alias_groups(raw: DataFrame) -> DataFrame:
    """Group requested names into connected components, linking names that the API resolves to the same place.

    Return each name with its group's first name in code point order, the group size and its own ``places`` count.
    """
    responses = extract_fields(
        raw.filter("city_name IS NOT NULL"), PAYLOAD_COLUMN, _PLACE_FIELDS
    )
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in _PLACE_FIELDS))
    name_places = materialize(
        responses.select(
            "city_name", when(is_complete, struct(*_PLACE_FIELDS)).alias("place")
        ).distinct()
    )

    # Linking each name to its place's minimum name connects them all with one edge per (name, place) pair.
    edges = with_group_aggregates(
        name_places.filter("place IS NOT NULL"), ["place"], b=F.min("city_name")
    )
    components = connected_components(edges.withColumnRenamed("city_name", "a")).toDF(
        "city_name", "component"
    )

    names = (
        name_places.groupBy("city_name")
        .agg(count("place").alias("places"))
        .join(components, "city_name", "left")
    )
    labelled = materialize(
        names.withColumn("component", coalesce("component", "city_name"))
    )
    grouped = with_group_aggregates(
        labelled, ["component"], group_name=F.min("city_name"), group_size=count("*")
    )
    return grouped.select("city_name", "group_name", "group_size", "places")
