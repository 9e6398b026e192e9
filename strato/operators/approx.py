"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary of ``percentile_approx``; both are aggregates
whose per-task state has a fixed size, merged after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strato.functions.columns import is_json_object, utc_day, with_evaluated_once
from strato.functions.fields import ENVELOPE_SCHEMA

# Relative standard error asked of HyperLogLog++: half the 2% the reports allow.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cities_per_day(feed: DataFrame) -> DataFrame:
    """Per UTC day of observation: estimated number of distinct cities."""
    return feed.groupBy(utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("city", DISTINCT_RSD).alias("cities")
    )


def approx_distinct_payloads_per_day(raw: DataFrame) -> DataFrame:
    """Per UTC day of broker time: exact rows and estimated distinct non-null payloads."""
    return raw.groupBy(utc_day("msg_time").alias("day")).agg(
        F.count("*").alias("rows"), F.approx_count_distinct("value", DISTINCT_RSD).alias("payloads_est")
    )


def approx_temperature_quantiles(feed: DataFrame) -> DataFrame:
    """Per city: exact count and approximate 10th, 50th and 90th percentile of finite temperatures."""
    finite = feed.filter(~F.isnan("temperature_c") & (F.abs("temperature_c") != float("inf")))
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    g = finite.groupBy("city").agg(F.count("*").alias("observations"), q.alias("_q"))
    return g.select("city", "observations", F.col("_q")[0].alias("p10_c"), F.col("_q")[1].alias("p50_c"), F.col("_q")[2].alias("p90_c"))


def approx_top_cities(raw: DataFrame, k: int = 20) -> DataFrame:
    """Cities carrying more than 1/k of the messages whose location name parses.

    Two passes with bounded memory.  ``freqItems`` (the Karp-Papadimitriou-
    Shenker frequent-element sketch, at most 2k counters per task) yields a
    superset of the cities above a 1/(2k) share; a second pass counts exactly
    those candidates, folding every other city into one bucket for the total.
    Counts are exact, so none is under-counted, and cities at or below a
    1/(2k) share are never reported.
    """
    text = F.col("_t")
    parsed = F.when(is_json_object(text), F.from_json(text, ENVELOPE_SCHEMA))
    texts = raw.select(F.col("value").cast("string").alias("_t"))
    names = with_evaluated_once(texts, parsed["location"]["name"].alias("city"))
    named = names.select("city").filter(F.col("city").isNotNull()).checkpoint()
    support = 1.0 / (2 * k)
    candidates = named.stat.freqItems(["city"], support).first()[0]
    bucket = F.when(F.col("city").isin(candidates), F.col("city"))
    counts = named.groupBy(bucket.alias("city")).agg(F.count("*").alias("messages_est")).collect()
    total = sum(r.messages_est for r in counts)
    found = [(r.city, r.messages_est) for r in counts if r.city is not None and r.messages_est * 2 * k > total]
    found.sort(key=lambda r: (-r[1], r[0]))
    return raw.sparkSession.createDataFrame(found[:k], "city string, messages_est bigint")


def sampled_messages(raw: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each stored message kept independently with probability ``fraction``.

    The choice is a hash of the seed, the file and the row's place in it, so it does not
    depend on how a scan is split; ``raw`` must be read straight from files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return raw.filter(draw < F.lit(round(fraction * (1 << 30))))
