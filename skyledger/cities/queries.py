"""City list maintenance queries over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.cities import editions, names, positions
from skyledger.sources.city_csv import (
    get_latest_valid_edition,
    parse_lines,
    get_valid_editions,
)
from skyledger.sources.tables import Inputs, read_for_parsing, read_table


def unknown_city_readings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the readings dropped from the fact table because their city is not in the city list."""
    return names.count_unmatched_readings(
        read_table(spark, inputs, "raw_weather"), read_table(spark, inputs, "cities")
    )


def unknown_name_suggestions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest the closest known city for each unmatched name."""
    return names.suggest_known_names(
        read_table(spark, inputs, "raw_weather"), read_table(spark, inputs, "cities")
    )


def city_alias_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group requested names that the API resolves to the same places, to help eliminate duplicate polling."""
    return names.alias_groups(read_for_parsing(spark, inputs, "raw_weather"))


def location_mismatch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find cities for which the API reported a location far from the listed coordinates."""
    raw = read_for_parsing(spark, inputs, "raw_weather")
    return positions.far_answers(raw, read_table(spark, inputs, "cities"))


def city_list_change_impact(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the changes in the latest valid city list edition and how many facts a rebuild would add or remove."""
    old_cities = read_table(spark, inputs, "cities")
    new_cities = get_latest_valid_edition(
        parse_lines(read_table(spark, inputs, "city_csv_lines"))
    )
    return editions.city_change_impact(
        old_cities,
        old_cities if new_cities is None else new_cities,
        read_table(spark, inputs, "raw_weather"),
    )


def city_list_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every historical city list row with the valid editions in which it was added and replaced."""
    parsed = parse_lines(read_table(spark, inputs, "city_csv_lines"))
    return editions.build_city_scd2(
        parsed.filter("is_record"), get_valid_editions(parsed)
    )
