"""Every step of the corpus pipeline on null, empty, repeated and clashing input, and on an empty table."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from strato.llm import jobs
from strato.llm.prefix_bpe import SPLIT_PATTERN, PrefixEncoder

ITEM = "which of these ten words stands at the end of this question"
# Texts made up for the test, personal data included.
TEXTS = {1: "A plain text about rivers and their banks.", 2: "A plain text about rivers and their banks.", 3: f"so, {ITEM}?", 4: "Write to ann@example.org today.", 5: None, 6: "", 7: "🙂 fine"}
#: Names that the operators also use for columns of their own.
EXTRA = ["label", "component_id", "_row", "_id", "overlap", "score", "part"]


@pytest.fixture()
def folder(spark, scratch):
    r = random.Random(1)
    poor = [(i, "".join(r.choices("#$%& x", k=80)), 0) for i in range(100, 160)]
    good = [(i, " ".join(r.choices("the river runs past a town and its old mill".split(), k=20)) + ".", 1) for i in range(200, 260)]
    rows = spark.createDataFrame(poor + good, "doc_id long, text string, quality int")
    rows.select("doc_id", "quality").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    return scratch


def odd_documents(spark):
    rows = [*TEXTS.items(), (4, TEXTS[4]), (None, TEXTS[4]), (None, None)]
    return spark.createDataFrame([(*x, *range(len(EXTRA))) for x in rows], ", ".join(["doc_id long", "text string", *(f"{c} int" for c in EXTRA)]))


def kept(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i or 0))


def test_quality(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert set(kept(corpus_pipeline.good_documents(spark, docs, folder))) == set(range(200, 260))
    odd = odd_documents(spark)
    found = corpus_pipeline.good_documents(spark, odd.unionByName(docs, allowMissingColumns=True), folder)
    assert found.columns == odd.columns and kept(found).count(4) in (0, 2)


def test_labels_of_one_class(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for quality in (0, 1):
        spark.read.parquet(f"{folder}/labels.parquet").filter(f"quality = {quality}").write.parquet(f"{scratch}/{quality}/labels.parquet")
        assert corpus_pipeline.good_documents(spark, docs, f"{scratch}/{quality}").count() == quality * docs.count()


def test_near_duplicates(spark, folder):
    found = corpus_pipeline.distinct_documents(spark, odd_documents(spark), folder)
    assert found.columns == ["doc_id", "text", *EXTRA] and kept(found) == [1, 3, 4, 5, 7, None, None]


def test_benchmark(spark, folder):
    found = corpus_pipeline.decontaminated_documents(spark, odd_documents(spark), folder)
    assert found.columns == ["doc_id", "text", *EXTRA] and kept(found) == [1, 2, 4, 4, 5, 6, 7, None, None]


def test_personal_data(spark, folder):
    found = corpus_pipeline.anonymous_documents(spark, odd_documents(spark), folder)
    rows = found.collect()
    assert found.columns == ["doc_id", "text", *EXTRA] and len(rows) == 10
    assert {r.doc_id: r.text for r in rows if r.doc_id not in (4, None)} == {i: t for i, t in TEXTS.items() if i != 4}
    mail = {r.text for r in rows if r.doc_id == 4} | {r.text for r in rows if r.doc_id is None and r.text}
    assert len(mail) == 1 and "ann@example" not in mail.pop()


def test_encoding(spark, folder):
    ranks = PrefixEncoder(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")).ranks
    library = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = corpus_pipeline.encoded_documents(spark, odd_documents(spark), folder).collect()
    assert len(rows) == 10
    for r in rows:
        if r.doc_id is not None:
            ids = np.frombuffer(r.ids, "<u4").tolist()
            assert ids == library.encode_ordinary(TEXTS[r.doc_id] or "") and r.n_tokens == len(ids)


def test_whole_run_and_empty_table(spark, folder, scratch):
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and 0 < out.count() <= 60 and out.filter("doc_id < 200").isEmpty()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd_documents(spark).limit(0), folder).isEmpty(), name
