"""The normalizer service across starts, silence alerts, and recovery of dropped messages."""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strato import __main__ as commands
from strato.functions.codecs import decode_clean
from strato.functions.fields import CLEAN_COLUMNS
from strato.plans import jobs


def _message(city: str, **data) -> dict:
    return {"location": {"name": city, "lat": 1.5, "lon": 2}, "data": {"observationTime": 1740807348, "temperature": 3.5} | data}


def _land(path: str, name: str, values: list, times: list | None = None) -> None:
    times = times or [0] * len(values)
    table = pa.table({
        "msg_offset": pa.array(range(len(values)), pa.int64()), "msg_partition": pa.array([0] * len(values), pa.int32()),
        "msg_time": pa.array(times, pa.timestamp("us", tz="UTC")),
        "value": pa.array([v if isinstance(v, bytes) else json.dumps(v).encode() for v in values], pa.binary()),
    })
    pq.write_table(table, f"{path}/{name}.parquet")


def test_service_command_takes_what_arrives_after_its_first_start(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / n) for n in ("raw", "clean", "checkpoint"))
    (tmp_path / "raw").mkdir()

    def run_until(cities: list[str]) -> None:
        service = threading.Thread(target=commands.main, args=(["normalize", source, sink, "--checkpoint", checkpoint],))
        service.start()
        while not (tmp_path / "checkpoint" / "started").exists() or not spark.streams.active:
            time.sleep(0.1)
        _land(source, f"during-{len(cities)}", [_message(f"during {len(cities)}")])
        deadline = time.time() + 120
        while time.time() < deadline and seen() != sorted(cities):
            time.sleep(0.3)
        for query in spark.streams.active:
            query.stop()
        service.join()
        assert seen() == sorted(cities)

    def seen() -> list[str]:
        return sorted(r.city for r in decode_clean(spark.read.schema("value string").parquet(sink)).collect())

    # Messages made up for the test.
    _land(source, "before", [_message("before")])
    run_until(["during 1"])
    _land(source, "between", [_message("between"), b"not json"])
    run_until(["during 1", "between", "during 3"])


def _alerts(heard: dict, clock, silence) -> set:
    found = set()
    for city, times in heard.items():
        times = sorted(times)
        for a, b in zip(times, [*times[1:], None]):
            if (clock if b is None else b) > a + silence:
                found.add((city, a, a + silence))
    return found


def test_recovery_is_appended_once(spark, data_dir, scratch):
    folder_, table = f"{data_dir}/odd", f"{scratch}/clean"
    dropped = jobs.normalize_drop_report(spark, folder_).count()
    first = jobs.recover_dropped_messages(spark, folder_, table)
    rows = lambda df: Counter(tuple(r) for r in df.select("msg_partition", "msg_offset", *CLEAN_COLUMNS).collect())
    once = rows(spark.read.parquet(table))
    assert 0 < first.count() < dropped and once == rows(first)
    jobs.recover_dropped_messages(spark, folder_, table)
    assert rows(spark.read.parquet(table)) == once
