"""Endpoints: folder sources and sinks work offline; Kafka options reach the Kafka source."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from strato.sources.endpoints import folder, kafka_topic, publish, read_raw_stream


def test_kafka_endpoint_needs_the_connector(spark):
    source = kafka_topic("broker:9092", "weather_raw", failOnDataLoss="false")
    assert source.options["kafka.bootstrap.servers"] == "broker:9092"
    with pytest.raises(AnalysisException) as e:
        read_raw_stream(spark, source, starting_offsets="latest", max_messages_per_batch=1000, min_partitions=16)
    assert "kafka" in str(e.value).lower()


def test_folder_publish_appends(spark, scratch):
    sink = folder(os.path.join(scratch, "raw"))
    df = spark.createDataFrame([(b'{"a": 1}',)], "value binary")
    publish(df, sink)
    publish(df, sink)
    assert spark.read.parquet(sink.location).count() == 2
