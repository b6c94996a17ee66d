"""Spatial climate models: regression on elevation and latitude, and climate zone clustering."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.operators.regression import fit_least_squares
from skyledger.plans.series import (
    VALID_ELEVATION_RANGE,
    compute_daily_means,
    read_observations,
)
from skyledger.plans.warehouse.model import TableSpec, Warehouse
from skyledger.schemas import DOUBLE, INT, record
from skyledger.scratch import materialize
from skyledger.sources.inputs import create_literal_df, read_table

MIN_STATIONS_PER_FIT = 5
NUM_ZONES = 8
KMEANS_SEED, KMEANS_ITERATIONS = 1750, 300
MONTHS = range(1, 13)

ZONE_CENTRES = TableSpec(
    "mart", "climate_zone_centres", record(zone=INT, profile=ArrayType(DOUBLE))
)


def lapse_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress station means on elevation, latitude and latitude squared, per calendar month.

    Within one region, latitude and its square are nearly collinear. Latitude is therefore centred
    on the month's average before fitting, and the coefficients are converted back afterwards.
    """
    is_valid_site = F.col("latitude").between(-90, 90) & F.col("elevation").between(
        *VALID_ELEVATION_RANGE
    )
    sites_df = (
        read_table(spark, folder, "stations")
        .filter(is_valid_site)
        .groupBy("id")
        .agg(F.min(F.struct("latitude", "elevation")).alias("site"))
    )
    samples_df = materialize(
        compute_daily_means(read_observations(spark, folder), plausible_only=True)
        .groupBy("id", F.month("date").alias("month_actual"))
        .agg(F.avg("tavg").alias("mean"))
        .join(sites_df, "id")
        .withColumn("km", F.col("site.elevation") / 1000)
        .select("month_actual", "mean", "site.latitude", "km")
    )
    # Both broadcast DataFrames are small: one row per calendar month.
    feature_means_df = samples_df.groupBy("month_actual").agg(
        F.avg("km").alias("origin_km"), F.avg("latitude").alias("origin")
    )
    mean_lat = F.col("origin")
    centred_lat = F.col("latitude") - F.col("origin")
    features = {
        "up": F.col("km") - F.col("origin_km"),
        "north": centred_lat,
        "bend": centred_lat * centred_lat,
    }
    centred_df = samples_df.join(
        F.broadcast(feature_means_df), "month_actual"
    ).withColumns(features)
    fits_df = fit_least_squares(centred_df, ["month_actual"], list(features), "mean")
    fits_df = fits_df.filter(F.col("points") >= MIN_STATIONS_PER_FIT)

    solution = F.when(F.col("unique"), F.col("coefficients"))
    intercept, elevation_coef, lat_coef, lat_sq_coef = (solution[i] for i in range(4))
    prediction = (
        intercept
        + elevation_coef * F.col("up")
        + lat_coef * F.col("north")
        + lat_sq_coef * F.col("bend")
    )
    coefficients = {
        "intercept": intercept
        - elevation_coef * F.col("origin_km")
        - lat_coef * mean_lat
        + lat_sq_coef * mean_lat * mean_lat,
        "per_km": elevation_coef,
        "per_latitude": lat_coef - 2 * lat_sq_coef * mean_lat,
        "per_latitude_squared": lat_sq_coef,
    }
    return (
        centred_df.join(F.broadcast(fits_df), "month_actual")
        .groupBy("month_actual")
        .agg(
            F.count("*").alias("stations"),
            *(F.max(value).alias(name) for name, value in coefficients.items()),
            F.sqrt(F.avg(F.pow(F.col("mean") - prediction, 2))).alias("rmse"),
        )
    )


def build_station_profiles(observations_df: DataFrame) -> DataFrame:
    """Return each station's `profile` of twelve monthly averages, dropping incomplete profiles."""
    daily_df = compute_daily_means(observations_df, plausible_only=True).withColumn(
        "month", F.month("date")
    )
    mean_exprs = (
        F.avg(F.when(F.col("month") == month, F.col("tavg"))) for month in MONTHS
    )
    profiles_df = daily_df.groupBy("id").agg(
        F.array_compact(F.array(*mean_exprs)).alias("profile")
    )
    return profiles_df.filter(F.size("profile") == len(MONTHS))


def cluster_profiles(
    warehouse: Warehouse, profiles_df: DataFrame, zones: int = NUM_ZONES
) -> DataFrame:
    """Run k-means, store the cluster centres, and return each station's zone and distance."""
    profiles_df = materialize(profiles_df)
    centres = _fit_centres(profiles_df, zones)
    centres_df = create_literal_df(
        warehouse.spark, enumerate(centres), ZONE_CENTRES.schema
    )
    warehouse.table(ZONE_CENTRES).replace(centres_df)
    annual_mean = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x) / len(
        MONTHS
    )
    assignments_df = _assign_zones(profiles_df, centres)
    return assignments_df.select(
        "id", annual_mean.alias("annual_mean"), "zone", "distance"
    )


def climate_zones(
    spark: SparkSession, folder: str, zones: int = NUM_ZONES
) -> DataFrame:
    """Cluster stations by their twelve-month temperature profiles; zone 0 is the coldest."""
    profiles_df = build_station_profiles(read_observations(spark, folder))
    return cluster_profiles(Warehouse.temporary(spark), profiles_df, zones)


def _fit_centres(profiles_df: DataFrame, zones: int) -> list[list[float]]:
    profile_counts_df = profiles_df.groupBy("profile").count()
    zones = min(zones, profile_counts_df.count())
    if zones < 2:
        return [
            row.profile
            for row in _compute_zone_means(
                profiles_df.withColumn("zone", F.lit(0))
            ).collect()
        ]
    kmeans = KMeans(
        k=zones, weightCol="count", seed=KMEANS_SEED, maxIter=KMEANS_ITERATIONS, tol=0.0
    )
    model = kmeans.fit(
        profile_counts_df.withColumn("features", array_to_vector("profile"))
    )
    return refine_centres(
        profiles_df, [centre.tolist() for centre in model.clusterCenters()], zones
    )


def refine_centres(
    profiles_df: DataFrame, centres: list[list[float]], zones: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until every centre is the mean of a non-empty cluster.

    The input has usually converged already, but MLlib can leave a cluster empty. In that case the
    profile farthest from its nearest centre seeds a new cluster.
    """
    while True:
        new_centres = [
            row.profile
            for row in sorted(
                _compute_zone_means(_assign_zones(profiles_df, centres)).collect()
            )
        ]
        if len(new_centres) < zones:
            farthest_row = (
                _assign_zones(profiles_df, new_centres)
                .orderBy(F.desc("distance"), "profile")
                .first()
            )
            new_centres.append(farthest_row.profile)
        elif np.allclose(new_centres, centres, rtol=0, atol=1e-9):
            return sorted(new_centres, key=sum)
        centres = new_centres


def _compute_zone_means(assignments_df: DataFrame) -> DataFrame:
    mean_exprs = (F.avg(F.element_at("profile", month)) for month in MONTHS)
    return assignments_df.groupBy("zone").agg(F.array(*mean_exprs).alias("profile"))


def _assign_zones(profiles_df: DataFrame, centres: list[list[float]]) -> DataFrame:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    distances = F.transform(
        F.lit(centres).cast("array<array<double>>"), euclidean_distance
    )
    min_distance = F.array_min("distances")
    return profiles_df.withColumn("distances", distances).withColumns(
        {
            "distance": min_distance,
            "zone": (F.array_position("distances", min_distance) - 1).cast("int"),
        }
    )
