"""The ingest job end to end: places are fetched, checked, reshaped and published.

Responses are stored once before anything reads them, rejected ones go to a
quarantine table with their reason, and accepted ones are published as raw
envelope messages (UTF-8 JSON, nulls kept, no key) to the raw endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strato.operators.provider import check_responses, envelope_messages, reshape_responses
from strato.plans.storage import write_table
from strato.sources.endpoints import Endpoint, folder, publish
from strato.sources.fetch import FetchSettings, Transport, http_transport, sweep_locations


def fetch_and_publish_sweep(
    spark: SparkSession,
    places: DataFrame,
    settings: FetchSettings,
    run: str,
    raw_sink: Endpoint | None = None,
    transport: Transport = http_transport,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every place once at the configured rate, then check, reshape and publish.

    A place without a position on the globe cannot be asked for; rows that repeat a name and
    position are one place, asked for under its least place_id.

    Writes ``run/responses`` (the stored sweep), ``run/rejected`` and, unless
    ``raw_sink`` names another endpoint, ``run/raw`` (messages of ``value``
    only).  Returns the published envelopes as flat columns, with ``place_id``,
    computed from the stored sweep.
    """
    known = places.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))
    each = known.groupBy("name", "lat", "lon").agg(F.min("place_id").alias("place_id")).select("place_id", "name", "lat", "lon")
    stored = sweep_locations(spark, each, settings, f"{run}/responses", partitions, transport)
    checked = check_responses(stored)
    write_table(checked.filter(F.col("reject_reason").isNotNull()).drop("provider"), f"{run}/rejected")
    sink = raw_sink or folder(f"{run}/raw")
    envelopes = reshape_responses(checked, keep=("place_id",))
    publish(envelope_messages(envelopes), sink)
    return envelopes
