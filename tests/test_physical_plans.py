"""Check physical plans for optimizations needed at scale: scan pruning, one parse per row and skew join handling."""

import re

import pytest
from pyspark.sql.functions import count

from skyledger.cities import queries as cities
from skyledger.models import queries as models
from skyledger.models.staging import is_plausible, build_staging
from skyledger.monitoring import queries as monitoring
from skyledger.operators.grouping import with_group_aggregates
from skyledger.quality import queries as quality
from skyledger.reports import queries as reports
from skyledger.reports.summaries import wind_roses
from skyledger.session import materialize
from skyledger.sources.tables import read_for_parsing, read_table
from skyledger.warehouse.marts import publish_staging_view
from skyledger.warehouse.queries import city_time_range_read
from tests.comparison import assert_same_rows, get_physical_plan
from tests.rows import session_settings


@pytest.mark.parametrize(
    "query",
    [
        models.dim_cities,
        models.dim_time,
        quality.check_unique,
        quality.check_relationships,
        monitoring.check_freshness,
        monitoring.missed_polls,
        monitoring.approx_heavy_cities,
        cities.unknown_city_readings,
        cities.city_list_change_impact,
    ],
)
def test_envelope_queries_prune_payload_column(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "ReadSchema" in plan and "api_response" not in plan


def test_staging_view_skips_parsing_for_envelope_columns(warehouse):
    publish_staging_view(warehouse)
    assert "from_json" not in get_physical_plan(
        warehouse.read("staging", "stg_weather").select("city_name")
    )


def test_filters_are_pushed_down_without_duplicate_parsing(spark, sample_dir):
    staging_df = build_staging(read_table(spark, sample_dir, "raw_weather"))
    plan = get_physical_plan(
        staging_df.filter(is_plausible("temperature", "humidity")).filter(
            "city_name = 'Ash'"
        )
    )
    assert (
        plan.count("from_json(StructField(current,StructType(StructField(temperature")
        == 1
    )
    assert plan.count("StructField(humidity") == 1
    assert "EqualTo(city_name,Ash)" in plan


def test_reports_use_materialized_staging_without_parsing(spark, sample_dir):
    staging_df = materialize(models.stg_weather(spark, sample_dir))
    report_df = wind_roses(staging_df, read_table(spark, sample_dir, "cities"))
    assert "from_json" not in get_physical_plan(report_df)
    assert_same_rows(report_df, reports.wind_rose(spark, sample_dir))


def test_table_with_enough_splits_is_not_shuffled_before_parsing(spark, sample_dir):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert "Exchange" not in get_physical_plan(
            read_for_parsing(spark, sample_dir, "raw_weather")
        )


def test_city_range_read_prunes_partitions_and_pushes_down_city_filter(
    spark, sample_dir
):
    plan = get_physical_plan(city_time_range_read(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-03-04[^]]*<= 2024-03-08", plan)
    assert "EqualTo(city_name,Port Quelvarra)" in plan


def test_daily_ranking_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        get_physical_plan(reports.daily_extreme_cities(spark, sample_dir)),
    )


@pytest.mark.parametrize("partitions", ["8", "2001"])
def test_group_aggregates_use_skew_join_when_too_large_to_broadcast(spark, partitions):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, -1, id) AS key", "md5(string(id)) AS text"
    )
    settings = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, settings):
        joined_df = with_group_aggregates(df, ["key"], size=count("*"))
        assert max(row.size for row in joined_df.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined_df)
