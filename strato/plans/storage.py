"""Writing tables: partitioned Parquet folders, date-scoped overwrites and keyed upserts.

Upserts use Spark's dynamic partition overwrite: only the partitions that a
batch touches are read, merged and rewritten.  The merged rows are written to a journal
beside the table first.  A run that dies while it replaces files leaves a complete
journal, which the next upsert applies before it reads the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strato.plans.workspace import shared_folder


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _by_size(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Gather each partition's rows before a write, and split large ones: files follow data size, not task count."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally in ``col=value`` folders."""
    writer = (_by_size(df, partition_by) if partition_by else df).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace exactly the partitions present in ``df``; all others stay untouched."""
    (
        _by_size(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    An aggregate rather than a window, so each task pre-reduces its rows before
    the shuffle and a hot key never gathers all its rows in one place.
    """
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    return picked.select(*keys, "_last.*").select(*df.columns)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: str | None = None,
    one_file_per_partition: bool = False,
) -> None:
    """Merge ``updates`` into the table at ``path``: per key, the greatest ``order`` wins.

    On an exact tie the stored row stays, so replaying a batch changes nothing.
    With ``partition_by``, only partitions present in ``updates`` are read and
    rewritten (the partition column must be a function of the key).
    ``one_file_per_partition`` gathers each partition into one task before the
    write; use it only where a partition is small (hash buckets of a
    city-keyed table), never for date partitions of a large history.
    """
    shared_folder(spark)
    _finish_interrupted(spark, path, partition_by)
    columns = list(updates.columns)
    existing = try_read(spark, path, updates.schema)
    if existing is not None and partition_by:
        # Read twice below (touched partitions, then the merge): materialize once,
        # so an expensive source such as a parsed feed is not computed twice.
        updates = updates.checkpoint()
    def clustered(df: DataFrame) -> DataFrame:
        return df.repartition(partition_by) if (partition_by and one_file_per_partition) else df

    combined = updates.withColumn("_stored", F.lit(0))
    if existing is not None:
        if partition_by:
            touched = [r[0] for r in updates.select(partition_by).distinct().collect()]
            existing = existing.filter(F.col(partition_by).isin(touched))
        combined = existing.select(*columns).withColumn("_stored", F.lit(1)).unionByName(combined)
    journal = f"{_journals(path)}/{uuid.uuid4().hex}"
    clustered(keep_last(combined, keys, [*order, "_stored"]).drop("_stored")).write.parquet(journal)
    _replace(spark, path, journal, partition_by)
    # Both made above, and of no use once the rows are in the table; the mark goes last, so that no journal is applied twice.
    for made in (journal, f"{journal}.applied"):
        _files(spark, journal).delete(spark._jvm.org.apache.hadoop.fs.Path(made), True)


def _files(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _journals(path: str) -> str:
    return f"{path.rstrip('/')}-journal"


def _replace(spark: SparkSession, path: str, journal: str, partition_by: str | None) -> None:
    """Put a journal's rows into the table and mark it as applied."""
    rows = spark.read.parquet(journal)
    if partition_by:
        overwrite_partitions(rows, path, [partition_by])
    else:
        write_table(rows, path, mode="overwrite")
    _files(spark, path).create(spark._jvm.org.apache.hadoop.fs.Path(f"{journal}.applied"), True).close()


def _finish_interrupted(spark: SparkSession, path: str, partition_by: str | None) -> None:
    """Apply again what a run that died had written in full but not yet put into the table."""
    hadoop, files = spark._jvm.org.apache.hadoop.fs.Path, _files(spark, path)
    if not files.exists(hadoop(_journals(path))):
        return
    for found in files.listStatus(hadoop(_journals(path))):
        journal = found.getPath().toString()
        complete = found.isDirectory() and files.exists(hadoop(f"{journal}/_SUCCESS"))
        if complete and not files.exists(hadoop(f"{journal}.applied")):
            _replace(spark, path, journal, partition_by)
