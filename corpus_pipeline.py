"""The training corpus, step by step: good documents, one of each group of near copies, none that gives
benchmark items away, no personal data, and last the token ids of what remains.

Every step takes the session, the documents left so far and the folder of tables.  None needs more than
``doc_id`` and ``text``; all but the last keep every column, whatever its name.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strato.llm import benchmark_overlap, labelled, prefix_bpe, quality_ranking, simhash, surrogates
from strato.llm.jobs import surrogate_key, tokenizer_file
from strato.plans.workspace import run_folder, ship_package
from strato.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored like any other, and repeated rows alike.  Without labels all are accepted.
    """
    ship_package(spark)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).filter(labelled.fold(F.col("doc_id"), 4) != 2)
    model = quality_ranking.train_quality(docs, labels)
    return docs.filter(quality_ranking.quality_score(F.col("text"), model) >= quality_ranking.GOOD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Null and wordless texts are copies of each other; of a repeated row one stays; rows without a doc_id all stay.
    """
    ship_package(spark)
    return simhash.without_near_duplicates(docs)


def decontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.

    Null and empty texts have none and stay; repeated rows are judged alike.
    """
    ship_package(spark)
    return benchmark_overlap.without_benchmark(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def anonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data.

    Every row stays.  A null text stays null, and repeated rows get the same surrogates.
    """
    return surrogates.replace_personal_data(docs, surrogate_key())


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of each document.

    Null and empty texts have no tokens; every row stays.
    """
    ship_package(spark)
    ids = prefix_bpe.encode_text(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", ids.alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark", decontaminated_documents),
    ("personal_data", anonymous_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each is written to the run's folder and read again by the next."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
