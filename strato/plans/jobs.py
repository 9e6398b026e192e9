"""Batch jobs over a folder of stored tables.

Every job takes the session and the folder holding the tables
(``raw_feed``, ``observation_history``, ``places``, ``provider_responses``),
does its work as Spark DataFrame operations and returns the result.  Jobs
that the product runs for their side effect (publishing, archiving, merging)
write to a fresh run folder under the session's shared checkpoint folder and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strato.functions.codecs import decode_clean, encode_clean
from strato.functions.columns import utc_day
from strato.functions.fields import CLEAN_COLUMNS, ENVELOPE_FIELDS, ENVELOPE_SCHEMA, FLAT_ENVELOPE_COLUMNS
from strato.operators import (
    approx,
    day_sketches,
    feed_quality,
    history,
    models,
    neighbours,
    places,
    recovery,
    release,
    stations,
    summaries,
    sweeps,
    timeseries,
)
from strato.operators.normalize import normalize_feed as _normalize
from strato.operators.normalize import normalize_with_metadata
from strato.operators.provider import check_responses, envelope_messages, parse_responses, reshape_columns
from strato.plans.joins import sized_join
from strato.plans.storage import keep_last, overwrite_partitions, try_read, upsert, write_table
from strato.plans.workspace import run_folder, shared_folder, ship_package
from strato.sources import tables
from strato.sources.endpoints import folder as folder_endpoint
from strato.sources.endpoints import publish_raw

# ---------------------------------------------------------------- inputs


def clean_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """normalize_feed over the stored raw feed."""
    return _normalize(tables.raw_feed(spark, sf_dir))


def clean_feed_with_metadata(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean feed with msg_partition, msg_offset and msg_time of each message."""
    return normalize_with_metadata(tables.raw_feed(spark, sf_dir))


def merged_record(
    spark: SparkSession, sf_dir: str, columns: Sequence[str] = CLEAN_COLUMNS, materialize: bool = False
) -> DataFrame:
    """History and clean feed merged: one row per (city, event_time) with ``columns``.

    Only these columns are read and carried through the merge.

    With ``materialize`` the result is checkpointed to the shared folder once,
    for jobs that read it along several branches; parsing and merging the
    feed again per branch would cost more than one write.
    """
    wanted = [*(k for k in history.MERGE_KEY if k not in columns), *columns]
    candidates = history.merge_candidates(tables.observation_history(spark, sf_dir), clean_feed_with_metadata(spark, sf_dir))
    merged = keep_last(candidates.select(*wanted, *history.ORDER_COLUMNS), history.MERGE_KEY, history.ORDER_COLUMNS).select(*wanted)
    if materialize:
        shared_folder(spark)
        return merged.checkpoint()
    return merged


def observed_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each (city, event_time) that the history or the clean feed has, once; stored for jobs that read it twice."""
    shared_folder(spark)
    both = tables.observation_history(spark, sf_dir).select(*history.MERGE_KEY).unionByName(
        clean_feed(spark, sf_dir).select(*history.MERGE_KEY)
    )
    return both.distinct().checkpoint()


def checked_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Provider responses with ``reject_reason`` (null when accepted)."""
    return check_responses(tables.provider_responses(spark, sf_dir))


def _stored_checked(spark: SparkSession, sf_dir: str, job: str) -> tuple[str, DataFrame]:
    """Check the recorded responses once and store the result before anything splits it."""
    folder = run_folder(spark, job)
    cols = ["response_id", "sweep_id", "place_id", "status", "error", "fetched_at", "name", "lat", "lon", "reject_reason"]
    checked = checked_responses(spark, sf_dir).select(*cols, *reshape_columns()[3:])
    write_table(checked, f"{folder}/checked")
    return folder, spark.read.parquet(f"{folder}/checked")


# ---------------------------------------------------------------- normalize


def normalize_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize every raw message and write the clean rows to a folder; return them read back."""
    out = f"{run_folder(spark, 'normalize_feed')}/clean"
    write_table(clean_feed(spark, sf_dir), out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


def recover_dropped_messages(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Mend dropped messages and append them to a table of clean rows with message coordinates; return them.

    Messages that the table already has are not appended again, so a rerun leaves it as it is.  Those that stay dropped
    go to a quarantine folder with their reason and bytes.
    """
    run = run_folder(spark, "recover_dropped_messages")
    write_table(recovery.recover_dropped_messages(tables.raw_feed(spark, sf_dir)), f"{run}/mended")
    mended = spark.read.parquet(f"{run}/mended")
    write_table(mended.filter("not recovered").select("msg_partition", "msg_offset", "msg_time", "reason", "value"), f"{run}/quarantine")
    rows = mended.filter("recovered").select("msg_partition", "msg_offset", *CLEAN_COLUMNS)
    table = table or f"{run}/clean"
    stored = try_read(spark, table)
    new = rows if stored is None else rows.join(stored.select("msg_partition", "msg_offset").distinct(), ["msg_partition", "msg_offset"], "left_anti")
    write_table(new, table, mode="append")
    return rows


def normalize_drop_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every dropped message with its bytes and first cause to a quarantine folder."""
    out = f"{run_folder(spark, 'normalize_drop_report')}/quarantine"
    write_table(feed_quality.normalize_drop_report(tables.raw_feed(spark, sf_dir)), out)
    return spark.read.parquet(out).select("msg_partition", "msg_offset", "msg_time", "reason")


#: Observation date first, which readers filter by; then broker date, by which messages are re-run.
ARCHIVE_DATES = ["event_date", "msg_date"]


def archive_by_date(clean: DataFrame, archive: str, mode: str = "overwrite_dates") -> None:
    """Write clean rows with their ``msg_time`` under ``archive`` in ``event_date=/msg_date=`` folders.

    ``overwrite_dates`` replaces exactly the pairs of dates present in ``clean`` (a rerun
    leaves the same rows); ``append`` adds the rows to whatever is there.
    """
    rows = history.with_event_date(clean.select(*CLEAN_COLUMNS, utc_day("msg_time").alias("msg_date")))
    if mode == "overwrite_dates":
        overwrite_partitions(rows, archive, ARCHIVE_DATES)
    elif mode == "append":
        write_table(rows, archive, ARCHIVE_DATES, mode="append")
    else:
        raise ValueError(f"unknown archive mode {mode!r}")


def clean_archive_by_date(spark: SparkSession, sf_dir: str, archive: str | None = None, mode: str = "overwrite_dates") -> DataFrame:
    """Write the clean feed as Parquet folders by observation date; return the archive read back."""
    out = archive or f"{run_folder(spark, 'clean_archive_by_date')}/archive"
    archive_by_date(clean_feed_with_metadata(spark, sf_dir), out, mode)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS, "event_date")


def _utc_midnight(day: _dt.date) -> _dt.datetime:
    return _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)


def backfill_normalize_range(
    spark: SparkSession,
    sf_dir: str,
    start: _dt.date | None = None,
    end: _dt.date | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Re-normalize raw messages with broker dates in [start, end] and replace them in the archive.

    The archive is that of ``clean_archive_by_date``.  Partitions of broker dates in range are
    replaced, and emptied where the re-run gives no rows for them; rows of other broker dates are
    untouched.  Without dates, the whole span of the feed is re-run.
    """
    raw = tables.raw_feed(spark, sf_dir)
    # Plain timestamp bounds, so the range reaches the Parquet scan as pushed filters.
    if start is not None:
        raw = raw.filter(F.col("msg_time") >= F.lit(_utc_midnight(start)))
    if end is not None:
        raw = raw.filter(F.col("msg_time") < F.lit(_utc_midnight(end + _dt.timedelta(days=1))))
    shared_folder(spark)
    rows = normalize_with_metadata(raw).select(*CLEAN_COLUMNS, "msg_time").checkpoint()
    target = archive or f"{run_folder(spark, 'backfill_normalize_range')}/archive"

    def in_range(df: DataFrame) -> DataFrame:
        since = F.lit(True) if start is None else F.col("msg_date") >= F.lit(start)
        return df.filter(since & (F.lit(True) if end is None else F.col("msg_date") <= F.lit(end)))

    stored = try_read(spark, target)
    if stored is not None:
        made = rows.select(utc_day("event_time").alias("event_date"), utc_day("msg_time").alias("msg_date"))
        stale = in_range(stored.select(*ARCHIVE_DATES)).distinct().join(made.distinct(), ARCHIVE_DATES, "left_anti").collect()
        for day in stale:
            empty = stored.drop(*ARCHIVE_DATES).limit(0)
            write_table(empty, f"{target}/event_date={day.event_date}/msg_date={day.msg_date}", mode="overwrite")
    archive_by_date(rows, target)
    return in_range(spark.read.parquet(target)).select(*CLEAN_COLUMNS, "event_date")


def sampled_feed_audit(spark: SparkSession, sf_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of the clean feed: the same rows on any cluster."""
    raw = spark.read.parquet(tables.table_path(sf_dir, "raw_feed"))
    return _normalize(approx.sampled_messages(raw, fraction, seed))


# ---------------------------------------------------------------- history


def dedupe_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the clean feed and write the result to a table."""
    out = f"{run_folder(spark, 'dedupe_observations')}/deduped"
    write_table(history.dedupe_observations(clean_feed(spark, sf_dir)), out)
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


def _new_candidates(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """What is to be merged into ``table``: the feed, and the stored history too where there is no table yet."""
    feed = clean_feed_with_metadata(spark, sf_dir)
    if try_read(spark, table) is not None:
        return history.feed_candidates(feed)
    return history.merge_candidates(tables.observation_history(spark, sf_dir), feed)


def merge_feed_into_history(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the clean feed into a history table stored by observation date.

    A new table is written once, from the stored history and the feed together.  In an
    existing one only observation dates the feed touches are rewritten, and merging the
    same feed again leaves it unchanged.
    """
    table = table or f"{run_folder(spark, 'merge_feed_into_history')}/history"
    rows = history.with_event_date(_new_candidates(spark, sf_dir, table))
    upsert(spark, table, rows, history.MERGE_KEY, history.ORDER_COLUMNS, "event_date")
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


def latest_conditions_per_city(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Keep a current-conditions table keyed by city: seeded from history, then the feed upserted.

    A whole feed touches nearly every city, so the batch upsert rewrites the
    (one row per city) table; the streaming variant buckets it instead.
    """
    table = table or f"{run_folder(spark, 'latest_conditions_per_city')}/latest"
    order = ("event_time", *history.ORDER_COLUMNS)
    upsert(spark, table, _new_candidates(spark, sf_dir, table), ("city",), order)
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


def compact_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite the history with one row per (city, event_time), stored by observation date."""
    out = f"{run_folder(spark, 'compact_history')}/history"
    compacted = history.with_event_date(history.compact_history(tables.observation_history(spark, sf_dir)))
    overwrite_partitions(compacted, out, ["event_date"])
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)


def history_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return history.history_conflicts(tables.observation_history(spark, sf_dir), clean_feed(spark, sf_dir))


# ---------------------------------------------------------------- summaries


def hourly_city_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.hourly_city_summary(history.dedupe_observations(clean_feed(spark, sf_dir)))


def daily_city_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.daily_city_summary(
        merged_record(spark, sf_dir, ["temperature_c", "precip_mm", "wind_gust_ms", "humidity_pct"])
    )


def wind_summary_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.wind_summary_daily(
        merged_record(spark, sf_dir, ["wind_speed_ms", "wind_gust_ms", "wind_direction_deg"])
    )


def city_day_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.city_day_completeness(observed_times(spark, sf_dir))


def daily_extremes_top_k(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    return summaries.daily_extremes_top_k(merged_record(spark, sf_dir, ["temperature_c"]), k)


def hourly_resample_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summaries.hourly_resample_latest(merged_record(spark, sf_dir, CLEAN_COLUMNS))


def sigma_clipped_daily_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    shared_folder(spark)
    return summaries.sigma_clipped_daily_temperature(merged_record(spark, sf_dir, ["temperature_c"]))


def observation_gaps(spark: SparkSession, sf_dir: str, gap_seconds: int = 3 * 3600) -> DataFrame:
    return timeseries.observation_gaps(observed_times(spark, sf_dir), gap_seconds)


def rolling_24h_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timeseries.rolling_24h_temperature(merged_record(spark, sf_dir, ["temperature_c"], materialize=True))


def rain_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timeseries.rain_spells(merged_record(spark, sf_dir, ["precip_mm"], materialize=True))


def late_arrival_report(spark: SparkSession, sf_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    return timeseries.late_arrivals(clean_feed_with_metadata(spark, sf_dir), lateness_seconds)


def out_of_order_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return timeseries.out_of_order_arrivals(clean_feed_with_metadata(spark, sf_dir))


# ---------------------------------------------------------------- feed quality


def measurement_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_quality.measurement_consistency_check(clean_feed_with_metadata(spark, sf_dir))


def mistyped_field_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_quality.mistyped_field_report(tables.raw_feed(spark, sf_dir))


def unknown_envelope_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_quality.unknown_envelope_keys(tables.raw_feed(spark, sf_dir))


def duplicate_delivery_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_quality.duplicate_delivery_report(tables.raw_feed(spark, sf_dir))


def partition_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_quality.partition_offset_gaps(tables.raw_feed(spark, sf_dir))


def feed_quality_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    return feed_quality.feed_quality_daily(tables.raw_feed(spark, sf_dir))


# ---------------------------------------------------------------- approximate


def approx_distinct_cities_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_distinct_cities_per_day(clean_feed(spark, sf_dir))


def approx_distinct_payloads_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_distinct_payloads_per_day(tables.raw_feed(spark, sf_dir))


def approx_temperature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx.approx_temperature_quantiles(clean_feed(spark, sf_dir))


def approx_top_cities(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    shared_folder(spark)
    return approx.approx_top_cities(tables.raw_feed(spark, sf_dir), k)


# ---------------------------------------------------------------- clean topic codecs


def encode_clean_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every history row as a compact clean-topic JSON message."""
    return encode_clean(tables.observation_history(spark, sf_dir))


def decode_clean_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round trip of the history through the clean-topic encoding."""
    return decode_clean(encode_clean(tables.observation_history(spark, sf_dir)))


# ---------------------------------------------------------------- places


def location_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return places.build_requests(tables.places(spark, sf_dir))


def location_table_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List (place_id, rule) for every failed rule; write the valid places as the sweep location table."""
    folder = run_folder(spark, "location_table_validation")
    checked = places.location_table_validation(tables.places(spark, sf_dir))
    write_table(checked, f"{folder}/checked")
    stored = spark.read.parquet(f"{folder}/checked")
    write_table(stored.filter(F.size("rules") == 0).select("place_id", "name", "lat", "lon"), f"{folder}/locations")
    return stored.select("place_id", F.explode("rules").alias("rule"))


def duplicate_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    return places.duplicate_places(tables.places(spark, sf_dir))


def place_identity_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    shared_folder(spark)
    return places.place_identity_resolution(tables.places(spark, sf_dir))


def enrich_with_place_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    return places.enrich_with_place_id(clean_feed(spark, sf_dir), tables.places(spark, sf_dir))


def unknown_city_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return places.unknown_city_report(clean_feed(spark, sf_dir), tables.places(spark, sf_dir))


def city_coordinate_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return places.city_coordinate_conflicts(clean_feed(spark, sf_dir), tables.places(spark, sf_dir))


def place_region_clusters(spark: SparkSession, sf_dir: str, k: int = 8) -> DataFrame:
    return models.place_region_clusters(tables.places(spark, sf_dir), k)


def nearest_conditions_per_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    return neighbours.nearest_conditions_per_place(tables.places(spark, sf_dir), clean_feed_with_metadata(spark, sf_dir))


def neighbour_temperature_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return neighbours.neighbour_temperature_check(history.dedupe_observations(clean_feed(spark, sf_dir)))


def daily_temperature_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return neighbours.daily_temperature_map(history.dedupe_observations(clean_feed(spark, sf_dir)))


def place_record_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish one checked series per configured place as a table of its own.

    Rows that fail a consistency rule or belong to no place go to a ``set_aside`` table with their reasons.
    """
    folder = run_folder(spark, "place_record_release")
    candidates = history.merge_candidates(tables.observation_history(spark, sf_dir), clean_feed_with_metadata(spark, sf_dir))
    write_table(release.check_for_release(candidates, tables.places(spark, sf_dir)), f"{folder}/checked")
    checked = spark.read.parquet(f"{folder}/checked")
    write_table(checked.filter(F.size("reasons") > 0).select(*CLEAN_COLUMNS, "reasons"), f"{folder}/set_aside")
    write_table(release.place_series(checked), f"{folder}/release")
    return spark.read.parquet(f"{folder}/release")


# ---------------------------------------------------------------- stations and days


def station_change_points(spark: SparkSession, sf_dir: str, penalty: float = 500) -> DataFrame:
    ship_package(spark)
    return stations.station_change_points(tables.station_record(spark, sf_dir), penalty)


def similar_station_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    return stations.similar_station_days(tables.station_record(spark, sf_dir))


def stored_day_sketches(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Add the feed to a table of one summary per day, then answer every range of days from that table."""
    table = table or f"{run_folder(spark, 'stored_day_sketches')}/days"
    day_sketches.add_to_days(spark, table, clean_feed(spark, sf_dir))
    return day_sketches.summarize_ranges(spark.read.parquet(table))


def temperature_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    record = history.compact_history(tables.observation_history(spark, sf_dir))
    return summaries.temperature_anomalies(clean_feed(spark, sf_dir), record)


# ---------------------------------------------------------------- models


def next_hour_temperature_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    ship_package(spark)
    return models.next_hour_temperature_forecast(merged_record(spark, sf_dir, ["temperature_c"], materialize=True))


def rain_nowcast_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the merged record and score each city's latest observation."""
    from strato.plans.workspace import shared_folder

    shared_folder(spark)
    record = merged_record(spark, sf_dir, CLEAN_COLUMNS, materialize=True)
    current = history.latest_per_city(history.history_candidates(record)).select(*CLEAN_COLUMNS)
    return models.rain_nowcast_classifier(record, current)


# ---------------------------------------------------------------- ingest


def parse_provider_bodies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each response's body decoded into typed fields, with a well-formedness flag."""
    p = parse_responses(tables.provider_responses(spark, sf_dir))
    b = F.col("provider")
    return p.select(
        "response_id",
        "well_formed",
        (F.col("well_formed") & b["main"].isNotNull()).alias("has_main"),
        (F.col("well_formed") & b["wind"].isNotNull()).alias("has_wind"),
        b["dt"].alias("dt"),
        b["main"]["temp"].alias("temp"),
        b["main"]["humidity"].alias("humidity"),
        b["main"]["pressure"].alias("pressure"),
        b["wind"]["speed"].alias("wind_speed"),
        b["wind"]["gust"].alias("wind_gust"),
        b["rain"]["1h"].alias("rain_1h"),
        b["rain"]["3h"].alias("rain_3h"),
        b["clouds"]["all"].alias("clouds_all"),
        b["visibility"].alias("visibility"),
    )


def _publish(accepted: DataFrame, folder: str) -> None:
    """Publish envelopes to the raw folder as messages of ``value`` only: UTF-8 JSON, nulls kept, no key."""
    publish_raw(accepted, folder_endpoint(f"{folder}/raw"))


def ingest_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check stored responses once, quarantine rejects, publish accepted envelopes; return the envelopes."""
    folder, checked = _stored_checked(spark, sf_dir, "ingest_sweep")
    write_table(checked.filter(F.col("reject_reason").isNotNull()), f"{folder}/rejected")
    accepted = checked.filter(F.col("reject_reason").isNull())
    _publish(accepted, folder)
    return accepted.select("response_id", *FLAT_ENVELOPE_COLUMNS)


def quarantine_rejected_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every rejected response with its cause to its own table; return it."""
    folder, checked = _stored_checked(spark, sf_dir, "quarantine_rejected_responses")
    out = f"{folder}/rejected"
    cols = ["response_id", "sweep_id", "place_id", "status", "error", F.col("reject_reason").alias("reason")]
    write_table(checked.filter(F.col("reject_reason").isNotNull()).select(*cols), out)
    return spark.read.parquet(out)


def ingest_sweep_all_or_nothing(spark: SparkSession, sf_dir: str, fail_fast: bool = False) -> DataFrame:
    """Publish a sweep's envelopes only when all of its responses are accepted.

    With ``fail_fast`` the job raises before anything is published; all failing
    sweeps are in the table that the error names.
    """
    folder, checked = _stored_checked(spark, sf_dir, "ingest_sweep_all_or_nothing")
    failing = checked.filter(F.col("reject_reason").isNotNull()).select("sweep_id").distinct()
    if fail_fast:
        write_table(failing, f"{folder}/failing_sweeps")
        found = spark.read.parquet(f"{folder}/failing_sweeps")
        if n := found.count():
            few = [r.sweep_id for r in found.orderBy("sweep_id").limit(20).collect()]
            raise RuntimeError(f"{n} sweeps with rejected responses, all listed in {folder}/failing_sweeps: {few}{' ...' if n > 20 else ''}")
    clean = sized_join(checked, failing, ["sweep_id"], "left_anti")
    _publish(clean, folder)
    return clean.select("response_id", "sweep_id", *FLAT_ENVELOPE_COLUMNS)


def ingest_to_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted responses published as raw messages, then normalized from the published folder."""
    folder, checked = _stored_checked(spark, sf_dir, "ingest_to_clean")
    _publish(checked.filter(F.col("reject_reason").isNull()), folder)
    return _normalize(spark.read.parquet(f"{folder}/raw"))


def envelope_roundtrip_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(response_id, field) where encoding an accepted envelope and parsing it back changes a value."""
    checked = checked_responses(spark, sf_dir).filter(F.col("reject_reason").isNull())
    env = checked.select("response_id", *reshape_columns())
    msgs = envelope_messages(env, keep=("response_id", *FLAT_ENVELOPE_COLUMNS))
    back = F.from_json(F.col("value").cast("string"), ENVELOPE_SCHEMA)
    both = msgs.select("response_id", *FLAT_ENVELOPE_COLUMNS, back.alias("_b"))
    diffs = F.array(
        *[
            F.when(~F.col(f.flat).eqNullSafe(F.col("_b")[f.section][f.key]), F.lit(f.flat))
            for f in ENVELOPE_FIELDS
        ]
    )
    return both.select("response_id", F.explode(F.filter(diffs, lambda d: d.isNotNull())).alias("field"))


def sweep_fetch_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sweeps.sweep_fetch_summary(checked_responses(spark, sf_dir))


def final_fetch_per_place(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sweeps.final_fetch_per_place(checked_responses(spark, sf_dir))


def unfetched_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sweeps.unfetched_places(tables.places(spark, sf_dir), checked_responses(spark, sf_dir))


def next_sweep_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the order in which the next sweep asks its places, and return it."""
    out = f"{run_folder(spark, 'next_sweep_plan')}/plan"
    write_table(sweeps.next_sweep_plan(tables.places(spark, sf_dir), checked_responses(spark, sf_dir)), out)
    return spark.read.parquet(out)


def provider_field_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per provider field, over accepted responses: present and mistyped counts."""
    from strato.operators.provider import provider_field_coverage as coverage

    return coverage(checked_responses(spark, sf_dir))
