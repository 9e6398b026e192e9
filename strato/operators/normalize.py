"""The normalizer: raw envelope messages to flat, typed clean observations.

``normalize_messages`` is the whole chain (decode, parse, flatten, default,
timestamp, drop) and works on batch and streaming DataFrames alike, since it
only needs a ``value`` column.  Parsing is lenient and never fails the job: a
message that cannot be read yields nulls and is dropped by the validity rule.

The typed parse runs once per message.  Selecting ``inline(array(from_json(...)))``
puts it in a generator node, which the optimizer does not copy into the
validity filter the way it copies a plain projected ``from_json``.  A cheap
text-only probe in front of it decides whether the value is one complete JSON
object at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.functions.columns import epoch_to_timestamp, fill_zero, is_json_object
from strato.functions.fields import (
    CLEAN_COLUMNS,
    ENVELOPE_FIELDS,
    ENVELOPE_SCHEMA,
    RAIN_CLEAN_COLUMNS,
)


def decode_value(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keep only the message payload, as text (``json_str``), plus any ``keep`` columns."""
    return df.select(*keep, F.col("value").cast("string").alias("json_str"))


def parse_raw(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``json_str`` against the declared envelope schema into ``location`` and ``data``.

    No schema inference and no options: PERMISSIVE mode, case-sensitive keys,
    a mistyped value nulls only its own field.  A value that is not one complete
    JSON object (cut short, an array, a scalar, not JSON) parses to all nulls,
    even where its first sections survived the cut.
    """
    text = F.col("json_str")
    parsed = F.when(is_json_object(text), F.from_json(text, ENVELOPE_SCHEMA))
    return df.select(*keep, F.inline(F.array(parsed)))


def stamp_ingestion_time(at: Column | None = None) -> Column:
    """Processing time of the batch, or a caller's fixed value."""
    return (at if at is not None else F.current_timestamp()).cast("timestamp").alias("ingestion_time")


def flatten_observations(df: DataFrame, keep: Sequence[str] = (), ingestion_time: Column | None = None) -> DataFrame:
    """Expand ``location``/``data`` into the 18 clean columns.

    Rain columns turn null into 0.0; the observation time becomes ``event_time``.
    """
    by_clean = {}
    for f in ENVELOPE_FIELDS:
        c = F.col(f.section)[f.key]
        if f.clean in RAIN_CLEAN_COLUMNS:
            c = fill_zero(c)
        elif f.clean == "event_time":
            c = epoch_to_timestamp(c)
        by_clean[f.clean] = c.alias(f.clean)
    by_clean["ingestion_time"] = stamp_ingestion_time(ingestion_time)
    return df.select(*keep, *[by_clean[c] for c in CLEAN_COLUMNS])


def is_complete() -> Column:
    """Validity rule: a city, a temperature that is not NaN, and an event time."""
    return (
        F.col("city").isNotNull()
        & F.col("temperature_c").isNotNull()
        & ~F.isnan("temperature_c")
        & F.col("event_time").isNotNull()
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows lacking city, temperature (null or NaN) or event time."""
    return df.filter(is_complete())


def normalize_messages(df: DataFrame, keep: Sequence[str] = (), ingestion_time: Column | None = None) -> DataFrame:
    """Raw messages (``value`` binary or string) to clean rows, carrying ``keep`` columns first."""
    keep = tuple(keep)
    return drop_incomplete(flatten_observations(parse_raw(decode_value(df, keep), keep), keep, ingestion_time))


def normalize_with_metadata(df: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Clean rows followed by the message coordinates ``msg_partition``, ``msg_offset``, ``msg_time``."""
    meta = ("msg_partition", "msg_offset", "msg_time")
    out = normalize_messages(df, meta, ingestion_time)
    return out.select(*CLEAN_COLUMNS, *meta)


def normalize_feed(df: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """The clean feed: one row per raw message that has a city, a temperature and a valid time."""
    return normalize_messages(df, (), ingestion_time)
