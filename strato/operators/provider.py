"""Provider answers: parse, check, and reshape into the raw envelope.

A response row carries the request's location (``name``, ``lat``, ``lon``),
the HTTP ``status`` and the ``body`` text.  The checks and the reshape are
plain column expressions over one parse of the body, so they run inside the
JVM at any scale and on streams as well as batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.functions.codecs import encode_raw, envelope_struct
from strato.functions.columns import is_json_object, rain_fallback, with_evaluated_once
from strato.functions.fields import ENVELOPE_FIELDS, FLAT_ENVELOPE_COLUMNS, PROVIDER_SCHEMA

# Why a response is rejected, in the order the checks apply.
REJECT_REASONS = ("no_response", "http_error", "not_json", "missing_section")


def parse_responses(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``well_formed`` and the typed provider body ``provider`` (null unless well formed).

    ``well_formed`` is true when the body is one complete JSON object (text after
    it is tolerated).  Typed fields follow the declared provider schema: a value
    of the wrong JSON type nulls only that field.
    """
    text = F.col(body)
    # Each parse sits in its own generator node, which the optimizer does not
    # copy into later filters and projections, so a body is parsed once.
    probed = df.select("*", F.inline(F.array(F.struct(is_json_object(text).alias("well_formed")))))
    typed = F.when(F.col("well_formed"), F.from_json(text, PROVIDER_SCHEMA)).alias("provider")
    return probed.select("*", F.inline(F.array(F.struct(typed))))


def reject_reason(status: Column | str = "status") -> Column:
    """First failed check of a parsed response, or null when it is accepted.

    Needs the ``well_formed`` and ``provider`` columns of :func:`parse_responses`.
    An empty ``main`` or ``wind`` object is accepted; absent, null or non-object
    sections are not.  ``rain`` and ``clouds`` may be absent or null.
    """
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull(), F.lit("no_response"))
        .when(s.between(400, 599), F.lit("http_error"))
        .when(~F.col("well_formed"), F.lit("not_json"))
        .when(F.col("provider.main").isNull() | F.col("provider.wind").isNull(), F.lit("missing_section"))
    )


def check_responses(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Parse each body once and add ``reject_reason`` (null for accepted responses)."""
    return parse_responses(df, body).withColumn("reject_reason", reject_reason(status))


def _provider_value(path: tuple[str, ...]) -> Column:
    c = F.col("provider")
    for p in path:
        c = c[p]
    return c


def reshape_columns() -> list[Column]:
    """Flat envelope columns from a checked response: location from the request, data from the body."""
    cols = []
    rain = rain_fallback(F.col("provider.rain")["1h"], F.col("provider.rain")["3h"])
    for f in ENVELOPE_FIELDS:
        if f.section == "location":
            c = F.col(f.flat)
        elif f.provider is None:
            c = rain
        else:
            c = _provider_value(f.provider)
        cols.append(c.cast(f.dtype).alias(f.flat))
    return cols


def reshape_responses(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted responses to flat envelope rows (``keep`` columns first)."""
    return df.filter(F.col("reject_reason").isNull()).select(*keep, *reshape_columns())


def envelope_messages(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat envelope rows to raw-topic messages: ``value`` is UTF-8 JSON with nulls kept, no key."""
    return df.select(*keep, encode_raw(envelope_struct()).alias("value"))


# Provider paths the reshape reads, in body order.
PROVIDER_PATHS: tuple[tuple[str, ...], ...] = (
    ("dt",), ("main", "temp"), ("main", "feels_like"), ("main", "temp_min"), ("main", "temp_max"),
    ("main", "humidity"), ("main", "pressure"), ("wind", "speed"), ("wind", "deg"), ("wind", "gust"),
    ("rain", "1h"), ("rain", "3h"), ("clouds", "all"), ("visibility",),
)
_SECTION_MAPS = "main map<string,string>, wind map<string,string>, rain map<string,string>, clouds map<string,string>"


def provider_field_coverage(checked: DataFrame, body: str = "body") -> DataFrame:
    """Per provider field read by the reshape, over accepted responses: how often it is present and mistyped.

    ``present`` counts answers carrying a non-null JSON value at that path;
    ``mistyped`` those whose value the declared type cannot hold (it then
    reaches the envelope as null).  A field missing from many answers, or
    drifting in type, shows up here before it shows up as nulls downstream.
    """
    accepted = checked.filter(F.col("reject_reason").isNull())
    maps = with_evaluated_once(
        accepted.select(body, "provider"),
        F.from_json(F.col(body), "map<string,string>").alias("_top"),
        F.from_json(F.col(body), _SECTION_MAPS).alias("_sec"),
    )

    def raw(path: tuple[str, ...]) -> Column:
        return F.col("_top")[path[0]] if len(path) == 1 else F.col("_sec")[path[0]][path[1]]

    def typed(path: tuple[str, ...]) -> Column:
        return _provider_value(path)

    stats = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(".".join(p)).alias("field"),
                    raw(p).isNotNull().alias("present"),
                    (raw(p).isNotNull() & typed(p).isNull()).alias("mistyped"),
                )
                for p in PROVIDER_PATHS
            ]
        )
    )
    per_field = maps.select(stats.alias("s")).groupBy(F.col("s.field").alias("field")).agg(
        F.count("*").alias("responses"),
        F.count(F.when(F.col("s.present"), 1)).alias("present"),
        F.count(F.when(F.col("s.mistyped"), 1)).alias("mistyped"),
    )
    return per_field.withColumn("present_share", F.try_divide(F.col("present"), F.col("responses")))
