"""Ordered per-city sequences: gaps, rolling means, rain spells, out-of-order arrivals.

A window partitioned by city alone would send every row of a city to one
task, and one city may carry a large share of the feed.  These operators
partition by (city, time bucket) instead and bridge bucket edges with a small
per-bucket summary (one row per city and bucket) that is scanned per city:

* :func:`with_previous` gives each row the previous row's values,
* :func:`fill_forward` carries the last non-null value forward,
* :func:`prior_max` gives the greatest value among all earlier rows.

Each costs one shuffle of the rows by (city, bucket), plus the summary's,
which is orders of magnitude smaller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strato.functions.columns import SECONDS_PER_DAY, SECONDS_PER_HOUR, seconds_between

DAY = SECONDS_PER_DAY


def time_bucket(ts: Column | str, seconds: int = DAY) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-long UTC periods since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(t) / F.lit(seconds))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, carry: Sequence[str]
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the same keys."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.withColumn("_first", F.row_number().over(w) == 1)
    for c in carry:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = df.groupBy(*part).agg(F.max_by(F.struct(*carry), _order_struct(order)).alias("_last"))
    edge = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket))).select(
        *part, "_carry"
    )
    out = local.join(edge, part, "left")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"prev_{c}")))
    return out.drop("_first", "_carry")


def fill_forward(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row, across buckets."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn(out, F.last(value, ignorenulls=True).over(w))
    last = df.groupBy(*part).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _order_struct(order))).alias("_v")
    )
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    edge = last.withColumn("_carry", F.last("_v", ignorenulls=True).over(wb)).select(*part, "_carry")
    return local.join(edge, part, "left").withColumn(out, F.coalesce(F.col(out), F.col("_carry"))).drop("_carry")


def prior_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str, value: str, out: str
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all earlier rows of the same keys (null for the first)."""
    part = [*keys, bucket]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(out, F.max(value).over(w))
    per_bucket = df.groupBy(*part).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    edge = per_bucket.withColumn("_carry", F.max("_bmax").over(wb)).select(*part, "_carry")
    return local.join(edge, part, "left").withColumn(out, F.greatest(F.col(out), F.col("_carry"))).drop("_carry")


def observation_gaps(df: DataFrame, gap_seconds: int = 3 * SECONDS_PER_HOUR) -> DataFrame:
    """Consecutive distinct observation times of a city more than ``gap_seconds`` apart."""
    times = df.select("city", "event_time").distinct().withColumn("_b", time_bucket("event_time"))
    seq = with_previous(times, ["city"], ["event_time"], "_b", ["event_time"])
    gaps = seq.select(
        "city",
        F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"),
        seconds_between("event_time", "prev_event_time").alias("gap_s"),
    )
    return gaps.filter(F.col("gap_s") > gap_seconds)


def rolling_24h_temperature(df: DataFrame, window_seconds: int = DAY) -> DataFrame:
    """Each observation with its city's mean temperature and count over (t - 24 h, t].

    Rows are keyed by (city, event_time).  Time is cut into buckets as long as the window, so each window is the
    beginning of its row's bucket and the end of the bucket before.  The rows of that one are placed in the bucket too, a
    window's length later: those that still count then come after the row.  Both parts are running
    sums, so a busy city costs no more for each row than a quiet one, and is split into one task per bucket.
    """
    if window_seconds > DAY:
        raise ValueError("window_seconds may not exceed one day")
    base = df.select("city", "event_time", "temperature_c", time_bucket("event_time", window_seconds).alias("_b"), F.unix_micros("event_time").alias("_t"), F.lit(True).alias("_own"))
    earlier = base.withColumns({"_b": F.col("_b") + 1, "_t": F.col("_t") + window_seconds * 1_000_000, "_own": F.lit(False)})
    bucket = Window.partitionBy("city", "_b")
    upto = bucket.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    after = bucket.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -1)
    value = lambda own: F.when(F.col("_own") == own, F.col("temperature_c"))
    rows = lambda own: F.count(F.when(F.col("_own") == own, 1))
    out = base.unionByName(earlier)
    for part, own, window in (("upto", True, upto), ("after", False, after)):
        out = out.withColumns(
            {f"_sum_{part}": F.sum(value(own)).over(window), f"_known_{part}": F.count(value(own)).over(window), f"_rows_{part}": rows(own).over(window)}
        )
    known = F.col("_known_upto") + F.col("_known_after")
    total = F.coalesce("_sum_upto", F.lit(0.0)) + F.coalesce("_sum_after", F.lit(0.0))
    return out.filter("_own").select(
        "city",
        "event_time",
        "temperature_c",
        F.when(known > 0, total / known).alias("mean_24h_c"),
        (F.col("_rows_upto") + F.col("_rows_after")).alias("count_24h"),
    )


def rain_spells(df: DataFrame, max_gap_seconds: int = 3 * SECONDS_PER_HOUR) -> DataFrame:
    """Maximal runs of consecutive rainy observations (precip > 0, not NaN) no more than 3 h apart."""
    rainy = (F.col("precip_mm") > 0) & ~F.isnan("precip_mm")
    base = df.select("city", "event_time", "precip_mm", rainy.alias("_rain"), time_bucket("event_time").alias("_b"))
    seq = with_previous(base, ["city"], ["event_time"], "_b", ["event_time", "_rain"])
    starts = F.col("_rain") & (
        F.col("prev_event_time").isNull()
        | ~F.col("prev__rain")
        | (seconds_between("event_time", "prev_event_time") > max_gap_seconds)
    )
    # Read twice by fill_forward (rows and per-bucket summary): materialize once.
    marked = seq.withColumn("_start", F.when(starts, F.col("event_time"))).checkpoint()
    filled = fill_forward(marked, ["city"], ["event_time"], "_b", "_start", "spell_start").filter("_rain")
    return filled.groupBy("city", "spell_start").agg(
        F.max("event_time").alias("spell_end"),
        F.count("*").alias("observations"),
        F.max("precip_mm").alias("rain_max_mm"),
    )


def late_arrivals(kept: DataFrame, lateness_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Kept messages whose broker time is more than ``lateness_seconds`` after the observation, or before it."""
    delay = seconds_between("msg_time", "event_time")
    late = F.unix_micros("msg_time") - F.unix_micros("event_time") > F.lit(lateness_seconds * 1_000_000)
    early = F.unix_micros("msg_time") < F.unix_micros("event_time")
    return kept.filter(late | early).select(
        "msg_partition", "msg_offset", "city", "event_time", "msg_time", delay.alias("delay_s"), early.alias("early")
    )


def out_of_order_arrivals(kept: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Messages whose observation is older than the newest one already delivered for the city.

    Messages are distinct by (partition, offset) and ordered per city by
    (msg_time, partition, offset).  Unlike merged observations, messages are
    not bounded per second, so the buckets are short (ten minutes of broker
    time by default): even a city carrying a third of the feed is split into
    small sorted runs, bridged by the per-bucket running maximum.
    """
    msgs = kept.dropDuplicates(["msg_partition", "msg_offset"]).select(
        "msg_partition", "msg_offset", "msg_time", "city", "event_time", time_bucket("msg_time", bucket_seconds).alias("_b")
    )
    seq = prior_max(msgs, ["city"], ["msg_time", "msg_partition", "msg_offset"], "_b", "event_time", "_newest")
    return seq.filter(F.col("event_time") < F.col("_newest")).select(
        "msg_partition", "msg_offset", "city", "event_time", seconds_between("_newest", "event_time").alias("behind_s")
    )
