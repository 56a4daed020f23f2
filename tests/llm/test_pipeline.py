"""Test the corpus pipeline on synthetic cases. The "abusive" word is a made-up placeholder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    make_dirty_docs,
)
from tillwatch.operators.core import joins
from tillwatch.operators.core.frames import create_local_dataframe

FOOTER = "Subscribe to our newsletter, issue 1"
BENCHMARK_QUESTION = generate_text(5000, 25)
CLEAN_DOCS = {n: generate_text(n, 200) for n in range(100)}
TOXIC_DOCS = {
    n: f"{generate_text(n, 100)} grubble {generate_text(-n, 100)}"
    for n in range(100, 130)
}


@pytest.fixture
def data(spark, tmp_path) -> str:
    """A data directory with labels for half of the documents and a single-question benchmark."""
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in range(0, 130, 2)]
    tables = {
        "labels": create_local_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": documents(spark, {1: BENCHMARK_QUESTION}, "item_id"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, configure) -> None:
    """Run a test normally, then with size-based broadcasts disabled to simulate a large corpus."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_each_stage_removes_only_expected_documents(spark, data, encode, either_join):
    injected_docs = {
        200: f"{generate_text(200, 50)}\n{FOOTER}",
        201: f"{generate_text(201, 50)}\n{FOOTER[:-1]}2",
        202: CLEAN_DOCS[7],
        203: replace_random_words(CLEAN_DOCS[8], 1, 2),
        204: f"{generate_text(204, 900)} {BENCHMARK_QUESTION} {generate_text(205, 900)}",
    }
    corpus = {**CLEAN_DOCS, **TOXIC_DOCS, **EDGE_CASE_TEXTS, **injected_docs}
    docs_df = make_dirty_docs(spark, corpus).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    dtypes = docs_df.dtypes
    remaining_ids = set(corpus)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(TOXIC_DOCS), {202}, {203}, {204}]
    ):
        stage(spark, docs_df, data).write.parquet(f"{data}/{name}")
        docs_df = spark.read.parquet(f"{data}/{name}")
        remaining_ids = remaining_ids - dropped_ids
        assert (name, docs_df.dtypes, index_by_id(docs_df).keys()) == (
            name,
            dtypes,
            remaining_ids,
        )

    retained_docs = index_by_id(docs_df)
    corpus[201] = generate_text(201, 50)
    assert all(row.text == corpus[doc_id] for doc_id, row in retained_docs.items())
    assert retained_docs[201].n_chars == len(corpus[201])
    restored = {doc_id: [] for doc_id in retained_docs}
    for piece in (
        corpus_pipeline.pack_sequences(spark, docs_df, data).orderBy("piece").collect()
    ):
        restored[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored == {
        doc_id: [*encode(corpus[doc_id]), 2] for doc_id in retained_docs
    }


def test_pipeline_handles_empty_input(spark, data):
    documents(spark, {}).write.parquet(f"{data}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, data)
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
