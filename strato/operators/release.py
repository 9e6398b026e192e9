"""The place release: one checked observation series per configured place, for users outside the team.

Messages spell a city's name in several ways; the release follows the location table instead.  Every
candidate row of the history and the feed gets its place, by folded name and exact position, and the
reasons for which it may not be published.  What remains is merged like the history itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strato.functions.fields import CLEAN_COLUMNS, MEASUREMENT_COLUMNS
from strato.operators.feed_quality import consistency_rules
from strato.operators.history import ORDER_COLUMNS
from strato.operators.places import normalized_name
from strato.plans.joins import sized_join
from strato.plans.storage import keep_last

#: What a published row says of its place's weather; its position is that of the place.
RELEASED = [c for c in MEASUREMENT_COLUMNS if c not in ("latitude", "longitude")]
_MATCH = ["_name", "latitude", "longitude"]


def check_for_release(candidates: DataFrame, places: DataFrame) -> DataFrame:
    """Merge candidates with ``place_id``, ``name`` and ``reasons``, an array that is empty for rows to publish.

    Reasons are the failed consistency rules, ``incomplete_place`` where the city or a coordinate
    is null, and ``unknown_place`` where no place matches.  Of several matching places the least place_id counts.
    """
    known = (
        places.select(normalized_name(F.col("name")).alias("_name"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "place_id", "name")
        .dropna(subset=_MATCH)
        .groupBy(*_MATCH)
        .agg(F.min(F.struct("place_id", "name")).alias("_place"))
    )
    placed = sized_join(candidates.withColumn("_name", normalized_name(F.col("city"))), known, _MATCH, "left")
    incomplete = F.col("_name").isNull() | F.col("latitude").isNull() | F.col("longitude").isNull()
    unplaced = F.when(incomplete, F.lit("incomplete_place")).when(F.col("_place").isNull(), F.lit("unknown_place"))
    reasons = F.filter(F.concat(consistency_rules(), F.array(unplaced)), lambda r: r.isNotNull())
    return placed.select(*candidates.columns, "_place.place_id", "_place.name", reasons.alias("reasons"))


def place_series(checked: DataFrame) -> DataFrame:
    """One row per place and observation time: of the rows without a reason, the one that the merge order puts last.

    Stored rows of one ingestion time are ordered by their values, so that every run publishes the same row.
    """
    rows = checked.filter(F.size("reasons") == 0)
    last = keep_last(rows, ("place_id", "event_time"), (*ORDER_COLUMNS, *CLEAN_COLUMNS))
    return last.select("place_id", "name", *RELEASED, "event_time")
