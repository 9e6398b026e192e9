"""Jobs over tables stored in several files, archives that are run again, and interrupted writes."""

from __future__ import annotations

import datetime as dt
import os
import math
import time

import pytest
from pyspark.sql import functions as F

from strato import __main__ as commands
from strato.operators.places import build_requests, place_identity_resolution
from strato.plans import jobs, storage
from strato.sources.fetch import FetchSettings, fetch_observations


@pytest.fixture(scope="module")
def split_tables(spark, sf001, tmp_path_factory):
    """The small tables again, each stored in three files."""
    out = str(tmp_path_factory.mktemp("split"))
    for name in ("raw_feed", "observation_history", "provider_responses", "places"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def _rows(df):
    columns = [c for c in df.columns if c != "ingestion_time"]
    return sorted(map(repr, df.select(*columns).collect()))


def test_sample_does_not_depend_on_the_cluster(spark, sf01):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = _rows(jobs.sampled_feed_audit(spark, sf01, 0.2))
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        assert _rows(jobs.sampled_feed_audit(spark, sf01, 0.2)) == first
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    n = jobs.clean_feed(spark, sf01).count()
    assert abs(len(first) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_long_chain_of_places_is_one_group(spark):
    # Place i shares its name with the one before and its position with the one after.
    rows = [(i, f"name {i // 2}", ((i + 1) // 2) * 0.1, 1.0) for i in range(200)]
    found = place_identity_resolution(spark.createDataFrame(rows, "place_id long, name string, lat double, lon double")).collect()
    assert {(r.group_id, r.group_size) for r in found} == {(0, 200)}


def test_backfill_runs_on_the_archive_and_leaves_no_old_rows(spark, sf01, scratch):
    archive, fewer = f"{scratch}/archive", f"{scratch}/fewer"
    whole = jobs.clean_archive_by_date(spark, sf01, archive).count()
    assert jobs.backfill_normalize_range(spark, sf01, archive=archive).count() == whole
    day = dt.date(2025, 3, 10)
    raw = spark.read.parquet(f"{sf01}/raw_feed.parquet")
    of_day = F.to_date(F.date_trunc("day", "msg_time")) == F.lit(day)
    raw.filter(~of_day).write.parquet(f"{fewer}/raw_feed.parquet")
    assert jobs.backfill_normalize_range(spark, fewer, day, day, archive).count() == 0
    assert spark.read.parquet(archive).count() == jobs.clean_feed(spark, fewer).count() < whole


def test_interrupted_upsert_is_finished_by_the_next(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    rows = lambda xs: spark.createDataFrame(xs, "k int, v int, d int")
    args = (["k"], ["v"], "d")
    storage.upsert(spark, path, rows([(1, 1, 0), (2, 1, 0)]), *args)
    whole = storage.overwrite_partitions

    def dies(df, target, by):
        whole(df.limit(0).unionByName(rows([(9, 9, 0)])), target, by)  # the old rows are gone, the new ones not there
        raise OSError("made up for the test")

    monkeypatch.setattr(storage, "overwrite_partitions", dies)
    with pytest.raises(OSError):
        storage.upsert(spark, path, rows([(2, 5, 0)]), *args)
    monkeypatch.setattr(storage, "overwrite_partitions", whole)
    storage.upsert(spark, path, rows([(2, 5, 0)]), *args)
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [(1, 1), (2, 5)]


def test_interrupted_first_write_loses_no_row(spark, scratch, monkeypatch):
    path, whole = f"{scratch}/t", storage.overwrite_partitions
    rows = lambda xs: spark.createDataFrame(xs, "k int, v int, d int")
    args = (["k"], ["v"], "d")

    def dies(df, target, by):
        whole(df.filter("d = 0"), target, by)  # one partition is placed, the other not
        raise OSError("made up for the test")

    monkeypatch.setattr(storage, "overwrite_partitions", dies)
    with pytest.raises(OSError):
        storage.upsert(spark, path, rows([(1, 1, 0), (2, 1, 1)]), *args)
    monkeypatch.setattr(storage, "overwrite_partitions", whole)
    for v in (5, 6):
        storage.upsert(spark, path, rows([(1, v, 0)]), *args)
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [(1, 6), (2, 1)]
    # Only the journal of the run that died is left, with its mark.
    left = [f for f in os.listdir(f"{path}-journal") if not f.startswith(".")]
    assert len(left) == 2 and sum(f.endswith(".applied") for f in left) == 1


def test_first_calls_keep_the_overall_rate(spark):
    places = spark.range(4).selectExpr("id as place_id", "string(id) as name", "double(id) as lat", "double(id) as lon")
    settings = FetchSettings(url="https://provider.invalid/weather", rate_per_second=2.0, key_variable=None)
    asked = build_requests(places).repartitionByRange(4, "place_id")
    called = fetch_observations(asked, settings, lambda url, params, timeout: (200, str(__import__("time").time()))).collect()
    at = sorted(float(r.body) for r in called)
    assert len(at) == 4 and all(b - a > 0.4 for a, b in zip(at, at[1:]))


def test_normalizer_command_between_folders(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/raw_feed.parquet").write.parquet(f"{scratch}/raw")
    commands.main(["normalize", f"{scratch}/raw", f"{scratch}/clean", "--checkpoint", f"{scratch}/c", "--once"])
    assert spark.read.parquet(f"{scratch}/clean").count() == jobs.clean_feed(spark, sf001).count()


def test_sweep_command_stores_what_it_could_not_fetch(spark, scratch):
    rows = [(1, "A", 1.0, 2.0), (2, "A", 1.0, 2.0), (3, None, 3.0, 4.0), (4, "B", None, 1.0), (5, "C", 91.0, 1.0)]
    spark.createDataFrame(rows, "place_id long, name string, lat double, lon double").write.parquet(f"{scratch}/places")
    began = time.time()
    commands.main(["sweep", f"{scratch}/places", "https://provider.invalid/weather", f"{scratch}/out", "--rate", "50"])
    assert time.time() - began < 60
    # Without a key no call is made; each place is tried once.
    assert sorted(r.place_id for r in spark.read.parquet(f"{scratch}/out/responses").collect()) == [1, 3]
