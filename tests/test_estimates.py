"""Tests that sketches stay within their error bounds and trained models beat their baselines on held-out days."""

import json
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, replace, when

from skyledger.functions.times import timestamp_literal
from skyledger.learning import queries as learning
from skyledger.learning.climate import cluster_cities_by_climate
from skyledger.learning.forecasts import forecast_rain, forecast_temperature
from skyledger.learning.imputation import estimate_feels_like
from skyledger.monitoring.queries import approx_dimension_growth, approx_heavy_cities
from skyledger.monitoring.volume import find_heavy_hitter_cities
from skyledger.reports.queries import approx_temperature_percentiles
from skyledger.sources.tables import read_table
from skyledger.statements import statement
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.rows import START_TIME, reading, table


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"SELECT country, list(temperature) FROM ({statement('stg_weather')}) WHERE temperature NOTNULL GROUP BY 1"
    temperatures = {
        country: np.array(values)
        for country, values in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    estimates = collect_rows(approx_temperature_percentiles(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (country, len(values)) for country, values in temperatures.items()
    }
    for country, _, *percentiles in estimates:
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            values = temperatures[country]
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01 and (
                values <= estimate
            ).mean() >= quantile - 0.01


def test_growth_estimates_are_within_five_percent(spark, data_dir):
    exact = sorted(
        connect_duckdb(data_dir).sql(statement("dimension_growth")).fetchall()
    )
    estimated = sorted(collect_rows(approx_dimension_growth(spark, data_dir)))
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count > 0.01 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert (
            exact_counts[name] >= 0.005 * total
            and abs(estimate - exact_counts[name]) <= 0.005 * total
        )


def test_snapshot_heavy_hitters_are_within_error_bounds(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql(
        "SELECT city_name, count(*) FROM raw_weather WHERE city_name NOTNULL GROUP BY 1"
    )
    assert_heavy_hitters(
        dict(collect_rows(approx_heavy_cities(spark, data_dir))),
        dict(exact_counts.fetchall()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 64 = 1 THEN 'barely heavy' ELSE string(id % 70000) END"
    raw_df = spark.range(200_000, numPartitions=4).selectExpr(
        f"{name_expr} AS city_name"
    )
    estimates = dict(collect_rows(find_heavy_hitter_cities(raw_df)))
    assert set(estimates) == {"busy", "barely heavy"}
    assert_heavy_hitters(
        estimates, dict(collect_rows(raw_df.groupBy("city_name").count()))
    )


@pytest.mark.parametrize(
    ("query", "cases", "estimate", "bounds"),
    [
        (
            learning.temperature_forecast,
            "temperature_cases",
            "predicted",
            (-1000, 1000),
        ),
        (learning.rain_forecast, "rain_cases", "probability", (0, 1)),
        (
            learning.feels_like_imputation,
            "feels_like_cases",
            "predicted",
            (-1000, 1000),
        ),
    ],
)
def test_every_example_has_finite_prediction(
    spark, data_dir, query, cases, estimate, bounds
):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, statement(cases), data_dir, open_columns=[estimate])
    assert result_df.toPandas()[estimate].between(*bounds).all()


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir):
    pdf = learning.temperature_forecast(spark, sample_dir).toPandas()
    assert (pdf.predicted - pdf.actual).abs().mean() <= 0.5 * (
        pdf.earlier_value - pdf.actual
    ).abs().mean()


def test_rain_forecast_beats_persistence_baseline(spark, sample_dir):
    pdf = learning.rain_forecast(spark, sample_dir).toPandas()
    assert ((pdf.probability - pdf.wet) ** 2).mean() <= 0.7 * (
        pdf.wet_before != pdf.wet
    ).mean()


def test_feels_like_imputation_beats_air_temperature_baseline(spark, sample_dir):
    pdf = (
        learning.feels_like_imputation(spark, sample_dir)
        .where("is_test AND observed IS NOT NULL")
        .toPandas()
    )
    pdf = pdf.merge(
        connect_duckdb(sample_dir).sql(statement("stg_weather")).df(), on="id"
    )
    assert (pdf.predicted - pdf.observed).abs().mean() <= 0.2 * (
        pdf.temperature - pdf.observed
    ).abs().mean()


def replace_payloads_since(raw_df, cutoff, payload):
    response_col = when(
        col("api_call_timestamp") >= timestamp_literal(cutoff), payload
    ).otherwise(col("api_response"))
    return raw_df.withColumn("api_response", response_col)


@pytest.mark.parametrize("forecast", [forecast_temperature, forecast_rain])
def test_forecast_does_not_leak_data_from_two_hours_before_target_onward(
    spark, sample_dir, forecast
):
    raw_df = read_table(spark, sample_dir, "raw_weather")
    target_hour = learning.TEST_START_TIME + timedelta(hours=2)

    def predict_with_future_value(value):
        current = dict.fromkeys(
            ("temperature", "humidity", "cloudcover", "precip"), value
        ) | {"pressure": 990 + value}
        future_payload = lit(
            json.dumps({"current": current, "location": {"lon": value}})
        )
        forecast_df = forecast(
            replace_payloads_since(raw_df, learning.TEST_START_TIME, future_payload),
            learning.TEST_START_TIME,
        )
        return collect_rows(
            forecast_df.where(
                col("target_hour") == timestamp_literal(target_hour)
            ).select("city_name", forecast_df.columns[-1])
        )

    baseline = predict_with_future_value(0)
    assert baseline
    assert_same_rows(predict_with_future_value(40), baseline)


def test_feels_like_imputation_does_not_train_on_test_rows(spark, sample_dir):
    raw_df = read_table(spark, sample_dir, "raw_weather")
    masked_df = replace_payloads_since(
        raw_df,
        learning.TEST_START_TIME,
        replace("api_response", lit("feelslike"), lit("hidden")),
    )
    predictions = [
        estimate_feels_like(df, learning.TEST_START_TIME).select("id", "predicted")
        for df in (raw_df, masked_df)
    ]
    assert_same_rows(*predictions)


def test_climate_clusters_are_compact(spark, data_dir):
    result_df = learning.climate_clusters(spark, data_dir)
    assert_matches_sql(
        result_df, statement("climate_traits"), data_dir, open_columns=["cluster_no"]
    )
    cities_pdf = result_df.toPandas()
    if cities_pdf.empty:
        return
    features = cities_pdf[["avg_temp", "stddev_temp", "avg_humidity"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cities_pdf.cluster_no).mean()
    assigned_sq_dist = (
        (scaled.values - centroids.loc[cities_pdf.cluster_no].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((scaled.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(centroids.index) <= {0, 1, 2, 3}
    assert (
        assigned_sq_dist <= nearest_sq_dist + 1e-12
    ).mean() >= 0.98 and assigned_sq_dist.sum() <= 0.65 * (scaled.values**2).sum()


@pytest.mark.parametrize(
    ("temperatures", "types"), [([0.1, 0.1, 0.1], 1), ([5, 5, 20], 2)]
)
def test_climate_clustering_handles_fewer_distinct_points_than_clusters(
    spark, temperatures, types
):
    rows = [
        reading(1, f"City {index}", START_TIME, temperature=temperature, humidity=50)
        for index, temperature in enumerate(temperatures)
        for _ in range(24 + index)
    ]
    assert (
        cluster_cities_by_climate(table(spark, "raw_weather", rows))
        .select("cluster_no")
        .distinct()
        .count()
        == types
    )
