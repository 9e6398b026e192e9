"""Run one job over a folder of tables: ``python -m strato JOB TABLES [--output PATH] [--show N]``.

JOB is any job of :mod:`strato.plans.jobs` or :mod:`strato.streaming.jobs`
(for example ``normalize_feed``, ``merge_feed_into_history``,
``stream_normalize_feed``).  With ``--output`` the result is written there
as Parquet; otherwise the first rows are printed.

Two commands run the product between live endpoints:

``python -m strato normalize SOURCE SINK --checkpoint PATH [--kafka SERVERS] [--once]``
    the continuous normalizer between two folders, or two topics with ``--kafka``, from the first start on;
``python -m strato sweep PLACES URL OUTPUT [--rate CALLS] [--kafka SERVERS --topic TOPIC]``
    one paced sweep over a Parquet table of places, stored under OUTPUT and published.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from strato.plans import jobs
from strato.plans.sweep import fetch_and_publish_sweep
from strato.sources.endpoints import folder, kafka_topic
from strato.sources.fetch import FetchSettings
from strato.streaming import jobs as stream_jobs
from strato.streaming.runner import await_all


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "sf_dir"]:
                found[name] = fn
    return found


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"strato-{name}").getOrCreate()


def normalize(argv: list[str]) -> None:
    """Run the normalizer between two endpoints until it is stopped.

    The first start takes only messages that arrive after it, later ones go on at the checkpoint.  With ``--once`` it
    works off what a folder holds, or what a topic got since the last run, and ends.
    """
    parser = argparse.ArgumentParser(prog="python -m strato normalize", description=normalize.__doc__)
    parser.add_argument("source")
    parser.add_argument("sink")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--kafka", help="broker addresses; source and sink are then topics")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    source, sink = (kafka_topic(args.kafka, x) if args.kafka else folder(x) for x in (args.source, args.sink))
    start = stream_jobs.normalize_stream_between if args.once else stream_jobs.start_normalizer_service
    await_all(start(_session("normalize"), source, sink, args.checkpoint))


def sweep(argv: list[str]) -> None:
    """Fetch current conditions of every place once, then check and publish them."""
    parser = argparse.ArgumentParser(prog="python -m strato sweep", description=sweep.__doc__)
    parser.add_argument("places", help="Parquet table with place_id, name, lat and lon")
    parser.add_argument("url", help="the provider's address")
    parser.add_argument("output", help="folder for responses, rejects and, without --kafka, raw messages")
    parser.add_argument("--rate", type=float, default=1 / 3, help="calls per second over all tasks")
    parser.add_argument("--kafka", help="broker addresses")
    parser.add_argument("--topic", default="weather_raw")
    args = parser.parse_args(argv)
    spark = _session("sweep")
    sink = kafka_topic(args.kafka, args.topic) if args.kafka else None
    settings = FetchSettings(url=args.url, rate_per_second=args.rate)
    fetch_and_publish_sweep(spark, spark.read.parquet(args.places), settings, args.output, sink)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] in (["normalize"], ["sweep"]):
        return {"normalize": normalize, "sweep": sweep}[argv[0]](argv[1:])
    registry = available()
    parser = argparse.ArgumentParser(prog="python -m strato", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding raw_feed, observation_history, places, provider_responses")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = _session(args.job)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
