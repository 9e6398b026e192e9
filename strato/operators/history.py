"""Observation history: merge the clean feed in, keep current conditions, deduplicate, compare.

The merge order is explicit data rather than arrival order: every candidate
row carries ``_src`` (0 for stored history, 1 for the feed), ``_t``
(ingestion time for history, broker time for the feed) and the message
coordinates ``_p``/``_o``.  "Later wins" is then a max-by aggregate over that
tuple, which Spark pre-reduces in every task before the shuffle, so the hot
city never collects its rows in one place and a replay of the same feed
produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strato.functions.columns import utc_day
from strato.functions.fields import CLEAN_COLUMNS, MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS
from strato.plans.storage import keep_last

MERGE_KEY = ("city", "event_time")
ORDER_COLUMNS = ("_src", "_t", "_p", "_o")


def history_candidates(history: DataFrame) -> DataFrame:
    """Stored history rows in merge form: ordered by ingestion time, before any feed row."""
    return history.select(
        *CLEAN_COLUMNS,
        F.lit(0).alias("_src"),
        F.col("ingestion_time").alias("_t"),
        F.lit(None).cast("int").alias("_p"),
        F.lit(None).cast("long").alias("_o"),
    )


def feed_candidates(feed: DataFrame) -> DataFrame:
    """Clean feed rows (with message coordinates) in merge form, ordered by broker time then offset."""
    return feed.select(
        *CLEAN_COLUMNS,
        F.lit(1).alias("_src"),
        F.col("msg_time").alias("_t"),
        F.col("msg_partition").alias("_p"),
        F.col("msg_offset").alias("_o"),
    )


def merge_candidates(history: DataFrame, feed: DataFrame) -> DataFrame:
    return history_candidates(history).unionByName(feed_candidates(feed))


def merge_feed_into_history(history: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per (city, event_time) of either source: the one the merge order puts last.

    Keeps the ordering columns so the result can be stored and merged into again.
    """
    return keep_last(merge_candidates(history, feed), MERGE_KEY, ORDER_COLUMNS)


def latest_per_city(candidates: DataFrame) -> DataFrame:
    """Per city, the row with the greatest event_time; ties go to the row merged last."""
    return keep_last(candidates, ("city",), ("event_time", *ORDER_COLUMNS))


CITY_BUCKETS = 64


def with_city_bucket(df: DataFrame, buckets: int = CITY_BUCKETS) -> DataFrame:
    """Add ``_bucket``, a hash of the city, so a city-keyed table rewrites only touched buckets."""
    return df.withColumn("_bucket", F.pmod(F.xxhash64("city"), F.lit(buckets)))


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_day("event_time"))


def dedupe_observations(feed: DataFrame) -> DataFrame:
    """One row per distinct 17-column observation; nulls equal nulls and NaN equals NaN.

    ``dropDuplicates`` is a hash aggregate with map-side combine, so copies of a
    hot city's message collapse before they are shuffled.
    """
    return feed.dropDuplicates(list(OBSERVATION_COLUMNS)).select(*CLEAN_COLUMNS)


def compact_history(history: DataFrame) -> DataFrame:
    """One row per (city, event_time): the one with the greatest ingestion time."""
    return keep_last(history.select(*CLEAN_COLUMNS), MERGE_KEY, ("ingestion_time",))


def history_conflicts(history: DataFrame, feed: DataFrame) -> DataFrame:
    """(city, event_time, field) where a distinct feed row and a distinct history row disagree.

    Both sides are reduced to distinct observations first; the join is on the
    merge key, so each side shuffles once and only colliding keys meet.
    Values are compared null-safely (NaN equals NaN) and reported as JSON text.
    """
    h = history.select(*OBSERVATION_COLUMNS).dropDuplicates()
    f = feed.select(*OBSERVATION_COLUMNS).dropDuplicates()
    hs = h.select(*MERGE_KEY, F.struct(*MEASUREMENT_COLUMNS).alias("h"))
    fs = f.select(*MERGE_KEY, F.struct(*MEASUREMENT_COLUMNS).alias("f"))
    pairs = hs.join(fs, list(MERGE_KEY), "inner").filter(~F.col("h").eqNullSafe(F.col("f")))
    diffs = F.array(
        *[
            F.when(
                ~F.col("h")[c].eqNullSafe(F.col("f")[c]),
                F.struct(
                    F.lit(c).alias("field"),
                    _json_number(F.col("h")[c]).alias("history_value"),
                    _json_number(F.col("f")[c]).alias("feed_value"),
                ),
            )
            for c in MEASUREMENT_COLUMNS
        ]
    )
    return (
        pairs.select(*MERGE_KEY, F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("d"))
        .select(*MERGE_KEY, "d.field", "d.history_value", "d.feed_value")
        .distinct()
    )


def _json_number(c):
    """A value as JSON number text (``4.0``, ``1.0E7``, ``80``); null stays null."""
    return c.cast("string")
