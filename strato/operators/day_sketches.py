"""One small summary per day that merges with others, so any range of days is answered without the feed.

A day holds its number of observations, a HyperLogLog sketch of its cities and a KLL sketch of its temperatures.
Merging days gives the same bounds as sketching their rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strato.functions.columns import utc_day
from strato.plans.storage import overwrite_partitions, try_read
from strato.plans.workspace import shared_folder

#: Registers of the city sketch (2 to this power): a standard error of 1.6 %.
CITY_BITS = 12
#: Size of the temperature sketch: ranks are within 0.4 %.
TEMPERATURE_K = 800
RANGES = (1, 7, 28)
PERCENTILES = {"p10_c": 0.1, "p50_c": 0.5, "p90_c": 0.9}


def sketch_days(feed: DataFrame) -> DataFrame:
    """One summary per UTC date of clean rows with a finite temperature."""
    rows = feed.filter(F.abs(F.col("temperature_c")) < float("inf")).withColumn("day", utc_day("event_time"))
    return rows.groupBy("day").agg(
        F.count("*").alias("observations"),
        F.hll_sketch_agg("city", CITY_BITS).alias("cities"),
        F.kll_sketch_agg_double("temperature_c", TEMPERATURE_K).alias("temperatures"),
    )


def _merged(summaries: DataFrame, *by: str) -> DataFrame:
    return summaries.groupBy(*by).agg(
        F.sum("observations").alias("observations"),
        F.hll_union_agg("cities").alias("cities"),
        F.kll_merge_agg_double("temperatures").alias("temperatures"),
    )


def add_to_days(spark: SparkSession, table: str, feed: DataFrame) -> None:
    """Add new clean rows to the summaries stored at ``table``; only the days that they belong to are rewritten.

    Each row must be added once.
    """
    shared_folder(spark)
    new = sketch_days(feed).checkpoint()
    stored = try_read(spark, table)
    if stored is not None:
        touched = [r.day for r in new.select("day").collect()]
        new = _merged(stored.filter(F.col("day").isin(touched)).select(*new.columns).unionByName(new), "day").checkpoint()
    overwrite_partitions(new, table, ["day"])


def summarize_ranges(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per last day and length in days: observations, distinct cities and temperature percentiles, from summaries alone."""
    days = F.explode(F.array(*[F.lit(n) for n in ranges])).alias("days")
    spread = summaries.select("*", days).withColumn("last_day", F.explode(F.expr("sequence(day, date_add(day, days - 1))")))
    ends = summaries.select(F.col("day").alias("last_day"))
    merged = _merged(spread.join(ends, "last_day", "left_semi"), "last_day", "days")
    found = {name: F.kll_sketch_get_quantile_double("temperatures", F.lit(p)).alias(name) for name, p in PERCENTILES.items()}
    return merged.select("last_day", "days", "observations", F.hll_sketch_estimate("cities").alias("cities"), *found.values())
