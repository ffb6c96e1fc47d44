"""Climate clustering and daily temperature cycle models for each city."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    expr,
    hour,
    lit,
    radians,
    sin,
    stddev_pop,
    struct,
    var_pop,
)

from skyledger.models.staging import (
    HAS_CITY_AND_TIMESTAMP,
    call_time,
    is_plausible,
    build_staging,
)
from skyledger.session import checkpoint

_CLIMATE_FEATURES = {
    "avg_temp": "avg(temperature)",
    "stddev_temp": "stddev_pop(temperature)",
    "avg_humidity": "avg(humidity)",
}
# A standard deviation across cities below this is floating-point noise, so the feature is treated as constant.
_CONSTANT_FEATURE_THRESHOLD = 1e-9


def cluster_cities_by_climate(
    raw: DataFrame, num_clusters: int = 4, min_readings: int = 24, seed: int = 1
) -> DataFrame:
    """Cluster cities with k-means on standardised mean temperature, temperature variability and mean humidity."""
    measures = ["temperature", "humidity"]
    readings = build_staging(raw.filter("city_name IS NOT NULL"), measures).filter(
        is_plausible(*measures)
    )
    city_features = readings.groupBy("city_name").agg(
        count("*").alias("readings"),
        *[
            expr(feature_sql).alias(name)
            for name, feature_sql in _CLIMATE_FEATURES.items()
        ],
    )
    cities = checkpoint(
        city_features.filter(col("readings") >= min_readings).drop("readings")
    )

    feature_stats = cities.agg(
        *[struct(avg(name), stddev_pop(name)) for name in _CLIMATE_FEATURES]
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_CLIMATE_FEATURES, feature_stats, strict=True)
        if (stddev or 0) > _CONSTANT_FEATURE_THRESHOLD
    ]
    if not standardised:
        return cities.withColumn("cluster_no", lit(0))
    city_vectors = cities.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster_no"
    ).fit(city_vectors)
    return model.transform(city_vectors).drop("features")


def daily_cycles(raw: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit each city's temperature by least squares as an intercept plus a sinusoid over the hour of day.

    Hourly count, mean and variance are sufficient statistics, so each city's fit needs at most 24 rows.
    """
    readings = build_staging(
        raw.filter(HAS_CITY_AND_TIMESTAMP), ["temperature"]
    ).filter(is_plausible("temperature"))
    angle = radians(col("hour") * 15)
    city_window = Window.partitionBy("city_name")
    hourly_stats = (
        readings.groupBy("city_name", hour(call_time()).alias("hour"))
        .agg(
            count("*").alias("n"),
            avg("temperature").alias("t"),
            var_pop("temperature").alias("scatter"),
        )
        .withColumns(
            {"s": sin(angle), "c": cos(angle), "hours": count("*").over(city_window)}
        )
        .filter(col("hours") >= min_hours)
    )

    def with_weighted_means(df: DataFrame, **terms: str) -> DataFrame:
        total_weight = F.sum("n").over(city_window)
        return df.withColumns(
            {
                name: expr(f"sum(n * {term})").over(city_window) / total_weight
                for name, term in terms.items()
            }
        )

    # Centring sine (s), cosine (c) and temperature (t) reduces the normal equations to two unknowns.
    centred = with_weighted_means(
        hourly_stats, mean_s="s", mean_c="c", mean_t="t"
    ).withColumns({name: expr(f"{name} - mean_{name}") for name in "sct"})
    fitted = with_weighted_means(
        centred, ss="s * s", cc="c * c", sc="s * c", st="s * t", ct="c * t"
    ).selectExpr(
        "*",
        "(st * cc - ct * sc) / (ss * cc - sc * sc) AS sine",
        "(ct * ss - st * sc) / (ss * cc - sc * sc) AS cosine",
    )
    return fitted.groupBy("city_name").agg(
        F.sum("n").alias("readings"),
        expr("any_value(mean_t - sine * mean_s - cosine * mean_c) AS base_temp"),
        expr("any_value(hypot(sine, cosine)) AS amplitude"),
        expr(
            "sqrt(sum(n * (scatter + pow(t - sine * s - cosine * c, 2))) / sum(n)) AS rmse"
        ),
    )
