"""The location table: requests, validation, duplicates, identity resolution, and matching the feed to it.

Joins of the feed against places go through :func:`strato.plans.joins.sized_join`,
which broadcasts the place side only after counting it, so a location table
that grows past the limit falls back to a shuffle join instead of exhausting
executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strato.operators.components import connected_components
from strato.plans.joins import sized_join

WHITESPACE = r"\s"


def decimal_text(c: Column) -> Column:
    """A double as decimal text: ``40.7128``, ``10.0``, and ``0.00001`` rather than ``1.0E-5``.

    Values beyond the decimal range, NaN and infinities keep Spark's own text.
    """
    text = c.cast("string")
    dec = c.try_cast("decimal(38,18)")
    plain = F.regexp_replace(F.regexp_replace(dec.cast("string"), "0+$", ""), r"\.$", "")
    return F.when(text.contains("E") & dec.isNotNull(), plain).otherwise(text)


def build_requests(places: DataFrame) -> DataFrame:
    """One request per place: the provider's query parameters, never the access key.

    ``params`` holds ``lat`` and ``lon`` as decimal text (null when unknown) and
    ``units=metric``; the key is added by the transport when the call is made.
    """
    params = F.create_map(
        F.lit("lat"), decimal_text(F.col("lat")),
        F.lit("lon"), decimal_text(F.col("lon")),
        F.lit("units"), F.lit("metric"),
    )
    return places.select("place_id", "name", "lat", "lon", params.alias("params"))


def _repeats(places: DataFrame) -> DataFrame:
    """(name, lat, lon) combinations, all non-null, listed by two or more rows."""
    full = places.filter(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return full.groupBy("name", "lat", "lon").agg(
        F.count("*").alias("rows"), F.array_sort(F.collect_list("place_id")).alias("ids")
    ).filter(F.col("rows") >= 2)


def duplicate_places(places: DataFrame) -> DataFrame:
    """Groups of places with equal name, lat and lon (all non-null) and two or more rows."""
    return _repeats(places).select("name", "lat", "lon", "ids", "rows")


def validation_rules(repeated: Column) -> Column:
    """Array of failed rule names for a places row (nulls where a rule passes)."""
    name = F.col("name")
    blank = F.regexp_replace(name, rf"{WHITESPACE}+", "") == F.lit("")
    padded = name.rlike(rf"^{WHITESPACE}|{WHITESPACE}$")

    def rule(cond: Column, label: str) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(label))

    return F.array(
        rule(name.isNull(), "null_name"),
        rule(blank, "blank_name"),
        rule(padded, "padded_name"),
        rule(F.col("lat").isNull() | F.col("lon").isNull(), "null_coordinate"),
        rule(F.abs("lat") > 90, "latitude_range"),
        rule(F.abs("lon") > 180, "longitude_range"),
        rule(repeated, "repeated_location"),
    )


def location_table_validation(places: DataFrame) -> DataFrame:
    """Every places row with its failed rules: ``place_id``, ``name``, ``lat``, ``lon``, ``rules``."""
    counts = places.filter(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy(
        "name", "lat", "lon"
    ).agg(F.count("*").alias("_n"))
    with_n = sized_join(places, counts, ["name", "lat", "lon"], "left")
    rules = F.filter(validation_rules(F.col("_n") >= 2), lambda r: r.isNotNull())
    return with_n.select("place_id", "name", "lat", "lon", rules.alias("rules"))


def folded_name(c: Column) -> Column:
    """White space trimmed from both ends, then lower-cased."""
    return F.lower(F.regexp_replace(c, rf"^{WHITESPACE}+|{WHITESPACE}+$", ""))


def normalized_name(c: Column) -> Column:
    """Trimmed, lower-cased, runs of spaces and underscores folded to one underscore."""
    return F.regexp_replace(folded_name(c), r"[ _]+", "_")


def place_identity_resolution(places: DataFrame) -> DataFrame:
    """Connected components of places linked by equal normalized names or equal rounded coordinates.

    Each place is linked to the least place_id of its name and of its position, however
    long the chain of places that connects a group.
    """
    valid_coord = (
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    )
    rounded = F.concat_ws(
        ",", F.round("lat", 3).cast("decimal(12,3)").cast("string"), F.round("lon", 3).cast("decimal(12,3)").cast("string")
    )
    keys = places.select(
        "place_id",
        F.array(
            F.when(F.col("name").isNotNull(), F.concat(F.lit("n:"), normalized_name(F.col("name")))),
            F.when(valid_coord, F.concat(F.lit("c:"), rounded)),
        ).alias("_k"),
    )
    edges = keys.select("place_id", F.explode(F.filter("_k", lambda k: k.isNotNull())).alias("key")).checkpoint()
    least = edges.groupBy("key").agg(F.min("place_id").alias("first"))
    found = connected_components(edges.join(least, "key").select("place_id", "first"))
    labels = places.join(found.withColumnRenamed("node", "place_id"), "place_id", "left").select(
        "place_id", F.coalesce("component", "place_id").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return sized_join(labels, sizes, ["label"]).select("place_id", F.col("label").alias("group_id"), "group_size")


def enrich_with_place_id(feed: DataFrame, places: DataFrame) -> DataFrame:
    """Each clean row with the least matching place_id (exact name and coordinates) and the match count."""
    idx = places.filter(F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).groupBy(
        F.col("name").alias("city"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude")
    ).agg(F.min("place_id").alias("place_id"), F.count("*").cast("int").alias("matches"))
    out = sized_join(feed, idx, ["city", "latitude", "longitude"], "left")
    return out.select(*feed.columns, "place_id", F.coalesce("matches", F.lit(0)).alias("matches"))


def unknown_city_report(feed: DataFrame, places: DataFrame) -> DataFrame:
    """Cities of the feed matching no place name exactly, with row counts and a near-match flag."""
    counts = feed.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("rows"))
    names = places.filter(F.col("name").isNotNull()).select(F.col("name").alias("city")).distinct()
    unknown = sized_join(counts, names, ["city"], "left_anti")
    folded = names.select(folded_name(F.col("city")).alias("_f")).distinct().withColumn("near_match", F.lit(True))
    out = sized_join(unknown.withColumn("_f", folded_name(F.col("city"))), folded, ["_f"], "left")
    return out.select("city", "rows", F.coalesce("near_match", F.lit(False)).alias("near_match"))


def city_coordinate_conflicts(feed: DataFrame, places: DataFrame) -> DataFrame:
    """Names reported at two or more distinct positions by the feed and the location table together."""
    a = feed.select("city", "latitude", "longitude")
    b = places.select(F.col("name").alias("city"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    pos = (
        a.unionByName(b)
        .filter(F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .distinct()
    )
    g = pos.groupBy("city").agg(
        F.count("*").alias("positions"),
        F.greatest(F.max("latitude") - F.min("latitude"), F.max("longitude") - F.min("longitude")).alias("spread_deg"),
    )
    return g.filter(F.col("positions") >= 2)
