"""Where messages come from and go to: a Kafka topic or a folder of files.

An :class:`Endpoint` is a format plus options, so the same job runs against
a broker in production and against folders in tests.  Kafka endpoints need
the ``spark-sql-kafka-0-10`` package matching the Spark build on the
classpath; folder endpoints need nothing extra.

Raw messages always surface with the columns ``msg_partition``,
``msg_offset``, ``msg_time`` and ``value`` whatever the endpoint, so the
normalizer never sees the difference.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from strato.functions.fields import RAW_MESSAGE_SCHEMA


@dataclass(frozen=True)
class Endpoint:
    kind: str  # "kafka" or "files"
    location: str  # topic name, or folder path
    format: str = "parquet"  # file format of a folder endpoint
    options: dict[str, str] = field(default_factory=dict)


def kafka_topic(bootstrap_servers: str, topic: str, **options: str) -> Endpoint:
    """A Kafka topic; extra options (``kafka.*`` settings, ``failOnDataLoss``...) pass through."""
    return Endpoint("kafka", topic, "kafka", {"kafka.bootstrap.servers": bootstrap_servers, **options})


def folder(path: str, format: str = "parquet", **options: str) -> Endpoint:
    """A folder of files; ``pathGlobFilter`` selects files when the folder holds other tables."""
    return Endpoint("files", path, format, dict(options))


def _kafka_messages(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"),
        F.col("value"),
    )


def read_raw_stream(
    spark: SparkSession,
    source: Endpoint,
    starting_offsets: str = "latest",
    max_messages_per_batch: int | None = None,
    max_files_per_batch: int | None = None,
    min_partitions: int | None = None,
    schema: T.StructType = RAW_MESSAGE_SCHEMA,
) -> DataFrame:
    """Subscribe to raw messages.

    Kafka starts at ``starting_offsets`` on a first run (the checkpoint decides
    afterwards), caps each batch with ``maxOffsetsPerTrigger`` and splits topic
    partitions into at least ``min_partitions`` tasks.  A folder source reads
    its whole backlog on a first run and caps batches by files; with
    ``min_partitions`` its rows are spread round-robin over that many tasks
    (one shuffle per batch, worth it only when files are few and large).
    """
    if source.kind == "kafka":
        r = spark.readStream.format("kafka").options(**source.options).option("subscribe", source.location)
        r = r.option("startingOffsets", starting_offsets)
        if max_messages_per_batch:
            r = r.option("maxOffsetsPerTrigger", str(max_messages_per_batch))
        if min_partitions:
            r = r.option("minPartitions", str(min_partitions))
        return _kafka_messages(r.load())
    r = spark.readStream.schema(schema).format(source.format).options(**source.options)
    if max_files_per_batch:
        r = r.option("maxFilesPerTrigger", str(max_files_per_batch))
    df = r.load(source.location)
    return df.repartition(min_partitions) if min_partitions else df


def read_table_stream(spark: SparkSession, source: Endpoint, schema: T.StructType) -> DataFrame:
    """A folder of records (any schema) as a stream."""
    return spark.readStream.schema(schema).format(source.format).options(**source.options).load(source.location)


def stream_writer(df: DataFrame, sink: Endpoint, checkpoint: str) -> DataStreamWriter:
    """Append-mode writer for ``df`` to ``sink`` with its checkpoint (not yet started)."""
    if sink.kind == "kafka":
        w = df.select(F.col("value").cast("binary").alias("value")).writeStream.format("kafka")
        w = w.options(**sink.options).option("topic", sink.location)
    else:
        w = df.writeStream.format(sink.format).options(**sink.options).option("path", sink.location)
    return w.option("checkpointLocation", checkpoint).outputMode("append")


def publish_raw(envelopes: DataFrame, sink: Endpoint) -> None:
    """Publish flat envelope rows to the raw topic as UTF-8 JSON with nulls kept and no key."""
    from strato.operators.provider import envelope_messages

    publish(envelope_messages(envelopes), sink)


def publish(df: DataFrame, sink: Endpoint) -> None:
    """Batch-publish messages: Kafka gets only ``value`` (no key); a folder gets the rows appended.

    The Kafka writer flushes its producers before the job ends.
    """
    if sink.kind == "kafka":
        df.select("value").write.format("kafka").options(**sink.options).option("topic", sink.location).save()
    else:
        df.write.mode("append").format(sink.format).options(**sink.options).save(sink.location)
