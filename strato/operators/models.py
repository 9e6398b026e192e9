"""Models over the observation record: sweep regions, next-hour temperature, rain nowcast.

* Regions: k-means (Spark ML) on places as unit vectors on the sphere, so
  clusters do not break at the antimeridian.
* Temperature: one ridge regression per city, ``temp ~ 1 + hours + sin/cos
  of the UTC hour``.  The fit needs only sums of products, which a grouped
  aggregate computes with map-side combine; only the 4x4 systems, one row
  per city, reach Python, where numpy solves them partition by partition.
* Rain nowcast: logistic regression (Spark ML) on current conditions,
  labelled by whether the city's next observation reports rain.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR
from strato.operators.timeseries import time_bucket, with_previous
from strato.plans.joins import sized_join


def place_region_clusters(places: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Valid places (known, in-range coordinates) with a ``region`` in 0..k-1 and its centre."""
    valid = places.filter(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    xyz = valid.select(
        "place_id", "name", "lat", "lon",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(xyz)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region", maxIter=50).fit(feats)
    centres = model.clusterCenters()
    rows = []
    for i, (x, y, z) in enumerate(centres):
        n = math.sqrt(x * x + y * y + z * z) or 1.0
        rows.append((i, math.degrees(math.asin(max(-1.0, min(1.0, z / n)))), math.degrees(math.atan2(y, x))))
    spark = places.sparkSession
    centre_df = spark.createDataFrame(rows, "region int, region_lat double, region_lon double")
    out = model.transform(feats).select("place_id", "name", "lat", "lon", F.col("region").cast("int"))
    return out.join(F.broadcast(centre_df), "region").select("place_id", "name", "lat", "lon", "region", "region_lat", "region_lon")


_TERMS = ("one", "hours", "sin_h", "cos_h")


#: The fit is drawn towards the city's mean as if by one observation without any effect, the trend by one a month away.
_SHRINKAGE = np.diag([1.0, (30 * 24.0) ** 2, 1.0, 1.0])


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        xtx = np.zeros((4, 4))
        for i in range(4):
            for j in range(i, 4):
                xtx[i, j] = xtx[j, i] = getattr(row, f"xx_{i}{j}")
        xty = np.array([getattr(row, f"xy_{i}") for i in range(4)]) - row.mean_t * xtx[0]
        h = (row.last_second + SECONDS_PER_HOUR) % SECONDS_PER_DAY / SECONDS_PER_HOUR
        x = np.array([1.0, 1.0, math.sin(2 * math.pi * h / 24), math.cos(2 * math.pi * h / 24)])
        out.append((row.city, float(row.mean_t + x @ np.linalg.solve(xtx + _SHRINKAGE, xty)), int(row.n)))
    return pd.DataFrame(out, columns=["city", "temperature_forecast_c", "training_rows"])


def next_hour_temperature_forecast(record: DataFrame) -> DataFrame:
    """Per city: temperature forecast one hour after its latest observation.

    Hours are counted from the city's latest observation, so the forecast point
    is hours = 1.  Every city has the same shrunken fit: the fewer its observations, the
    nearer the forecast is to their mean.
    """
    finite = record.filter(~F.isnan("temperature_c") & (F.abs("temperature_c") != float("inf")))
    last = finite.groupBy("city").agg(F.max("event_time").alias("last_event_time"))
    joined = sized_join(finite.select("city", "event_time", "temperature_c"), last, ["city"], "inner")
    s = F.unix_seconds("event_time")
    h = F.pmod(s, F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)
    x = {
        "one": F.lit(1.0),
        "hours": (s - F.unix_seconds("last_event_time")) / F.lit(SECONDS_PER_HOUR),
        "sin_h": F.sin(h * (2 * math.pi / 24)),
        "cos_h": F.cos(h * (2 * math.pi / 24)),
    }
    terms = [x[t] for t in _TERMS]
    aggs = [F.count("*").alias("n"), F.avg("temperature_c").alias("mean_t"),
            F.max(F.unix_seconds("last_event_time")).alias("last_second")]
    for i in range(4):
        for j in range(i, 4):
            aggs.append(F.sum(terms[i] * terms[j]).alias(f"xx_{i}{j}"))
        aggs.append(F.sum(terms[i] * F.col("temperature_c")).alias(f"xy_{i}"))
    stats = joined.groupBy("city").agg(*aggs)
    # One row per city holds its whole normal equations, so each partition of
    # the small stats table is solved in one pandas call.
    fitted = stats.mapInPandas(
        lambda batches: map(_solve, batches),
        "city string, temperature_forecast_c double, training_rows long",
    )
    return (
        sized_join(fitted, last, ["city"], "inner")
        .withColumn("forecast_time", F.col("last_event_time") + F.expr("INTERVAL 1 HOUR"))
        .select("city", "last_event_time", "forecast_time", "temperature_forecast_c", "training_rows")
    )


_NOWCAST_FEATURES = ("temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "cloud_cover_pct", "rain_now", "sin_h", "cos_h")


def _raining(precip: Column) -> Column:
    return (precip > 0) & ~F.isnan(precip)


def _features(df: DataFrame, prefix: str = "") -> DataFrame:
    def c(name: str):
        return F.col(prefix + name)

    h = F.pmod(F.unix_seconds(c("event_time")), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)
    def finite(name: str):
        """A measurement, or null where it is not a number a model can use."""
        return F.when(~F.isnan(c(name)) & (F.abs(c(name)) != float("inf")), c(name))

    return df.select(
        "*",
        F.coalesce(finite("temperature_c"), F.lit(0.0)).alias("f_temperature_c"),
        F.coalesce(c("humidity_pct").cast("double"), F.lit(70.0)).alias("f_humidity_pct"),
        F.coalesce(c("pressure_hpa").cast("double"), F.lit(1013.0)).alias("f_pressure_hpa"),
        F.coalesce(finite("wind_speed_ms"), F.lit(0.0)).alias("f_wind_speed_ms"),
        F.coalesce(c("cloud_cover_pct").cast("double"), F.lit(50.0)).alias("f_cloud_cover_pct"),
        F.when(_raining(c("precip_mm")), 1.0).otherwise(0.0).alias("f_rain_now"),
        F.sin(h * (2 * math.pi / 24)).alias("f_sin_h"),
        F.cos(h * (2 * math.pi / 24)).alias("f_cos_h"),
    )


def rain_nowcast_classifier(record: DataFrame, current: DataFrame) -> DataFrame:
    """Train on (conditions, does the next observation report rain) pairs; score ``current`` rows.

    Pairs come from :func:`with_previous` over (city, day) buckets, so no city
    is gathered into one task.  Returns city, event_time, rain_probability and
    rain_expected for each current row.
    """
    cols = ["city", "event_time", "temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "cloud_cover_pct", "precip_mm"]
    clean = record.filter(~F.isnan("temperature_c") & (F.abs("temperature_c") != float("inf"))).select(*cols)
    seq = with_previous(clean.withColumn("_b", time_bucket("event_time")), ["city"], ["event_time"], "_b", cols[1:])
    pairs = seq.filter(F.col("prev_event_time").isNotNull()).withColumn(
        "label", F.when(_raining(F.col("precip_mm")), 1.0).otherwise(0.0)
    )
    train = _features(pairs, "prev_")
    assembler = VectorAssembler(inputCols=[f"f_{n}" for n in _NOWCAST_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01).fit(
        assembler.transform(train)
    )
    scored = model.transform(assembler.transform(_features(current.select(*cols))))
    return scored.select(
        "city",
        "event_time",
        vector_to_array("probability")[1].alias("rain_probability"),
        (F.col("prediction") == 1.0).alias("rain_expected"),
    )
