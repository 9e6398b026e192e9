"""Fetching current conditions: locations to requests to stored provider responses.

The HTTP calls run on executors inside ``mapInPandas``, one partition per
task.  Every call has a time slot of its own: with ``p`` partitions and an overall
budget of ``rate`` calls per second, slots are ``1 / rate`` seconds apart and
each task owns every ``p``-th one, so no two calls are closer however the tasks are
scheduled (leave speculative execution off for fetch jobs).

Fetching is a side effect inside a lazy plan, so :func:`sweep_locations`
writes the responses to storage exactly once; everything downstream reads the
stored sweep, never the fetch plan again.

The access key is read from an environment variable on the executor when a
call is made.  It never enters a column, a plan, a stored row or an error
message: failures are recorded by exception class only.
"""

from __future__ import annotations

import math
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strato.operators.places import build_requests
from strato.plans.workspace import ship_package

DEFAULT_KEY_VARIABLE = "STRATO_PROVIDER_KEY"
DEFAULT_TIMEOUT_SECONDS = 10.0

RESPONSE_COLUMNS = "place_id long, name string, lat double, lon double, status int, body string, error string, fetched_at timestamp"

# (url, params, timeout) -> (status, body); raises on transport failure.
Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params`` as the query string; returns (status, body) for any HTTP status."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as r:
            return r.status, r.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def location_table(df: DataFrame, name: str = "name", lat: str = "lat", lon: str = "lon", place_id: str | None = "place_id") -> DataFrame:
    """Any table of places as ``place_id, name, lat, lon`` with the declared types."""
    pid = F.col(place_id).cast("long") if place_id else F.monotonically_increasing_id()
    return df.select(
        pid.alias("place_id"), F.col(name).cast("string").alias("name"),
        F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"),
    )


@dataclass(frozen=True)
class FetchSettings:
    url: str
    rate_per_second: float = 1 / 3
    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    key_variable: str | None = DEFAULT_KEY_VARIABLE  # None: the provider needs no key
    key_parameter: str = "appid"


def fetch_observations(requests: DataFrame, settings: FetchSettings, transport: Transport = http_transport) -> DataFrame:
    """One provider call per request row, on executors; adds status, body, error and fetched_at.

    ``requests`` holds ``place_id, name, lat, lon, params`` (see
    :func:`strato.operators.places.build_requests`).
    """
    ship_package(requests.sparkSession)
    partitions = requests.rdd.getNumPartitions()
    slot = 1 / settings.rate_per_second if settings.rate_per_second > 0 else 0.0
    began = time.time()

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = os.environ.get(settings.key_variable) if settings.key_variable else None
        task = TaskContext.get().partitionId()
        turn = -1
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                if slot:
                    # The task's next turn that is still to come; turns missed while busy are lost.
                    turn = max(turn + 1, math.ceil(((time.time() - began) / slot - task) / partitions))
                    time.sleep(max(0.0, began + (turn * partitions + task) * slot - time.time()))
                params = {k: v for k, v in dict(row.params).items() if v is not None}
                status, body, error = None, None, None
                if key is None and settings.key_variable:
                    error = "MissingAccessKey"
                else:
                    if key is not None:
                        params[settings.key_parameter] = key
                    try:
                        status, body = transport(settings.url, params, settings.timeout_seconds)
                    except Exception as e:  # the message may hold the URL and key; keep the class only
                        error = type(e).__name__
                out.append((row.place_id, row.name, row.lat, row.lon, status, body, error, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=["place_id", "name", "lat", "lon", "status", "body", "error", "fetched_at"])

    return requests.mapInPandas(call, RESPONSE_COLUMNS)


def sweep_locations(
    spark: SparkSession,
    locations: DataFrame,
    settings: FetchSettings,
    out_path: str,
    partitions: int | None = None,
    transport: Transport = http_transport,
    sweep_id: int | None = None,
) -> DataFrame:
    """Visit every location once and store the answers at ``out_path``; returns the stored sweep.

    The stored rows have the shape of the recorded provider responses
    (``response_id, sweep_id, place_id, name, lat, lon, status, body, error,
    fetched_at``), so every sweep report runs on a fresh sweep as well.
    ``partitions`` sets how many tasks fetch in parallel (default: one per
    core); ``sweep_id`` defaults to the current UTC hour since the epoch.
    """
    p = partitions or spark.sparkContext.defaultParallelism
    sid = sweep_id if sweep_id is not None else int(time.time() // 3600)
    requests = build_requests(locations).repartition(p)
    fetched = fetch_observations(requests, settings, transport)
    stored = fetched.select(
        F.monotonically_increasing_id().alias("response_id"), F.lit(sid).cast("long").alias("sweep_id"),
        "place_id", "name", "lat", "lon", "status", "body", "error", "fetched_at",
    )
    stored.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
