"""Observations seen by where they were made: nearest conditions, neighbours, and a map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strato.functions.columns import utc_day, utc_hour_start
from strato.operators import sphere
from strato.plans.workspace import shared_folder

CONDITIONS = ("city", "event_time", "temperature_c", "wind_speed_ms", "precip_mm")


def latest_per_position(feed: DataFrame) -> DataFrame:
    """For each valid position of clean rows with message coordinates, the conditions observed there last."""
    order = F.struct("event_time", "msg_time", "msg_partition", "msg_offset")
    latest = F.max_by(F.struct(*CONDITIONS), order).alias("latest")
    return feed.filter(sphere.valid_position("latitude", "longitude")).groupBy("latitude", "longitude").agg(latest).select("latitude", "longitude", "latest.*")


def nearest_conditions_per_place(places: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per place with the latest conditions observed nearest to it, however far away, and ``distance_km``.

    Places without a valid position keep their row with nulls, as all do where nothing was observed.
    """
    shared_folder(places.sparkSession)
    observed = latest_per_position(feed).checkpoint()
    points = places.filter(sphere.valid_position("lat", "lon")).select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude")).distinct()
    near = sphere.nearest(points, observed).select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "distance_km", "found.*")
    near = near.drop("latitude", "longitude")
    return places.select("place_id", "lat", "lon").join(near, ["lat", "lon"], "left").select("place_id", "city", "distance_km", *CONDITIONS[1:])


def _position_means(observations: DataFrame, when: str) -> DataFrame:
    """The mean temperature of each valid position in each hour or day ``when``."""
    finite = F.abs(F.col("temperature_c")) < float("inf")
    good = observations.filter(finite & sphere.valid_position("latitude", "longitude"))
    return good.groupBy("latitude", "longitude", when).agg(F.avg("temperature_c").alias("temperature_c"))


def neighbour_temperature_check(observations: DataFrame, radius_km: float = 300) -> DataFrame:
    """Each position's temperature in an hour beside the mean of its neighbours within ``radius_km``."""
    hourly = _position_means(observations.withColumn("hour_start", utc_hour_start("event_time")), "hour_start")
    shared_folder(observations.sparkSession)
    found = sphere.neighbour_means(hourly.checkpoint(), "hour_start", "temperature_c", radius_km)
    return found.withColumnRenamed("neighbour_mean", "neighbour_mean_c")


def daily_temperature_map(observations: DataFrame, radius_km: float = 1000, step: int = 5) -> DataFrame:
    """One temperature per day and point of a grid of ``step`` degrees, from positions within ``radius_km``."""
    daily = _position_means(observations.withColumn("day", utc_day("event_time")), "day")
    return sphere.weighted_grid(daily, "day", "temperature_c", radius_km, step)
