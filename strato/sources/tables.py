"""Reading the stored tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers declare nothing beyond the path: Parquet carries its schema, and
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files rather than one file, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(place).isDirectory()


def spread(df: DataFrame) -> DataFrame:
    """Split a scan that plans fewer partitions than the cluster has cores.

    A large table already scans as many splits and is returned unchanged; a
    small file stored as one row group would otherwise run every following
    narrow step (JSON parsing included) in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` by name, spread over the cluster's cores when it is small."""
    return spread(spark.read.parquet(table_path(folder, name)))


def raw_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw-topic messages: msg_offset, msg_partition, msg_time, value."""
    return read_table(spark, folder, "raw_feed")


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean observations already in the sink."""
    return read_table(spark, folder, "observation_history")


def places(spark: SparkSession, folder: str) -> DataFrame:
    """The configured locations: place_id, name, lat, lon."""
    return read_table(spark, folder, "places")


def provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded fetches: one provider answer per row."""
    return read_table(spark, folder, "provider_responses")


def station_record(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly observations of single stations."""
    return read_table(spark, folder, "station_record")
