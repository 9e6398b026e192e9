"""Column expressions: JSON checks, null handling, rain fallback and UTC time arithmetic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never depends on the session time zone: UTC days and
hours are computed from epoch seconds rather than from ``to_date`` or
``date_trunc``, which follow the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.functions.fields import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Parsing every top-level value as text never meets a type mismatch, so the
# corrupt-record column of this parse is set only for syntax errors and for
# JSON that is not an object (arrays, scalars, ``null``).
_SYNTAX_PROBE_SCHEMA = "_probe string, _corrupt_record string"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is one complete JSON object; trailing text is tolerated.

    False (never null) for null, empty, truncated, non-object or non-JSON input.
    Spark's parser decides: single quotes and bare ``NaN``/``Infinity`` are accepted.
    """
    probe = F.from_json(_col(text), _SYNTAX_PROBE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    # One-element array, so the probe is parsed once although it is tested twice.
    ok = F.exists(F.array(probe), lambda p: p.isNotNull() & p["_corrupt_record"].isNull())
    return F.coalesce(ok, F.lit(False))


def with_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add ``columns`` (each aliased) through a generator node, so each is computed once per row.

    Later projections and filters refer to the results as plain columns; the
    optimizer never copies an expensive expression such as a JSON parse into
    each place that uses it.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def rain_fallback(one_hour: Column | str, three_hour: Column | str) -> Column:
    """One-hour rain unless it is missing or zero, else three-hour rain (not divided)."""
    return F.coalesce(F.nullif(_col(one_hour), F.lit(0.0)), _col(three_hour))


def fill_zero(c: Column | str) -> Column:
    """Null becomes 0.0; NaN stays NaN."""
    return F.coalesce(_col(c), F.lit(0.0))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; null outside years 1..9999 instead of failing."""
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(SECONDS_PER_HOUR)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, rounded toward minus infinity."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    whole = diff - F.pmod(diff, F.lit(MICROS_PER_SECOND))
    return (whole / F.lit(MICROS_PER_SECOND)).cast("long")
