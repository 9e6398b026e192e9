"""Jobs over a folder of tables: ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``.

Each takes the session and the folder, and covers every row and every whole text.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR,
the key of surrogates from STRATO_SURROGATE_KEY.
"""

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strato.llm import (
    benchmark_overlap,
    embedding_duplicates,
    labelled,
    main_text,
    piece_offsets,
    prefix_bpe,
    quality_ranking,
    repeated_passages,
    simhash,
    surrogates,
    token_counts,
    toxicity,
)
from strato.plans.workspace import ship_package
from strato.sources.tables import read_table, table_path

TOKEN_LIMIT = 4096
TOXIC = 0.5


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def surrogate_key() -> str:
    """The secret of the surrogates; without one, a new key that nobody knows, so that no run repeats another's."""
    return os.environ.get("STRATO_SURROGATE_KEY") or secrets.token_hex(32)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, folder, name)


def _small(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat 13-word passages of earlier documents, and a digest of the rest."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, how many others are nearly parallel to it and the group they form."""
    return embedding_duplicates.embedding_duplicates(_table(spark, folder, "embeddings"))


def personal_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    # No Python runs on the workers here, so the scan is all that is needed.
    return surrogates.replace_personal_data(_small(spark, folder, "documents").select("doc_id", "text"), surrogate_key())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words and benchmark items in verbatim passages shared with the benchmark."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.benchmark_overlap(docs, _small(spark, folder, "benchmark"))
    items = F.col("overlap")["items"]
    return found.select(
        "doc_id",
        F.col("overlap")["n_words"].alias("n_words"),
        F.col("overlap")["n_hit"].alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("overlap")["n_hit"] > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens and whether it is over the limit of ``TOKEN_LIMIT`` tokens."""
    count = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), count.alias("n_tokens"))
    return docs.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoding_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of byte-level BPE tokens, with digests of the ids and of the text decoded from them."""
    digests = prefix_bpe.roundtrip_digests(F.col("text"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return _table(spark, folder, "documents").select("doc_id", digests.alias("r")).select("doc_id", "r.*")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality score; a quarter of the documents is held out from training."""
    docs, held_out = _table(spark, folder, "documents"), labelled.fold(F.col("doc_id"), 4) == 2
    model = quality_ranking.train_quality(docs, _small(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_ranking.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_ranking.GOOD).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its toxicity score; a fifth of the documents is held out from training."""
    docs, held_out = _table(spark, folder, "documents"), labelled.fold(F.col("doc_id"), 5) == 0
    model = toxicity.train_toxicity(docs, _small(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def piece_encoding_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of SentencePiece tokens, digests of the ids and of the text decoded from them, and the bytes their spans cover."""
    digests = piece_offsets.roundtrip_digests(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    return _table(spark, folder, "documents").select("doc_id", digests.alias("r")).select("doc_id", "r.*")
