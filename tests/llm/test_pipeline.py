"""Tests for the corpus pipeline and behavior shared by all jobs. Texts and insults are synthetic."""

import inspect
from functools import partial

import pyarrow as pa
import pytest

import corpus_pipeline
from casebook.llm import queries
from casebook.sources.workspace import run_concurrently
from tests.llm.support import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    generate_text,
    sha256,
)
from tests.support import assert_same_rows, rows

PIPELINE_JOBS = [
    job
    for job in vars(queries).values()
    if inspect.isfunction(job)
    and job.__module__ == queries.__name__
    and job.__annotations__["return"].__name__ == "DataFrame"
]

CLEAN_DOCS = [(i, generate_text(100 + i, 60)) for i in range(60)]
TOXIC_DOCS = [
    (100 + i, f"grumbo {generate_text(200 + i, 40)} snarfle") for i in range(20)
]
LABELS = [
    (doc_id, 1, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS[:50] + TOXIC_DOCS[:15]
]
BENCHMARK_ITEM = generate_text(300, 25)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    long_text = generate_text(301, 8000)
    dropped_by_stage = [
        TOXIC_DOCS,
        [
            (-20, CLEAN_DOCS[0][1]),
            EDGE_CASE_DOCS[1],
            *EDGE_CASE_DOCS[9:11],
            *EDGE_CASE_DOCS[13:16],
            EDGE_CASE_DOCS[17],
        ],
        [
            (201, long_text.upper().replace("É", "é")),
            (202, f"{long_text} more"),
            EDGE_CASE_DOCS[0],
        ],
        [(203, f"{generate_text(302, 90)} {BENCHMARK_ITEM} {generate_text(303, 90)}")],
    ]
    remaining = (
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + [(200, long_text)]
        + [
            doc
            for docs in dropped_by_stage
            for doc in docs
            if doc not in EDGE_CASE_DOCS
        ]
    )
    data_dir = write_corpus(
        tmp_path, documents=remaining, labels=LABELS, benchmark=[(1, BENCHMARK_ITEM)]
    )
    docs = make_documents_df(spark, remaining)
    for (name, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        for doc in dropped:
            remaining.remove(doc)
        assert docs.dtypes == input_docs.dtypes
        assert_same_rows(docs.select("doc_id", "text"), remaining)

    texts = [text or "" for _, text in remaining]
    encoded = queries.load_tokenizer().encode(pa.array(texts)).to_pylist()
    expected = [
        (i, ids, len(ids), sha256(text))
        for (i, _), ids, text in zip(remaining, encoded, texts)
    ]
    assert_same_rows(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), expected)
    assert_same_rows(corpus_pipeline.run(spark, data_dir), expected)


@pytest.mark.parametrize("own_bound", [None, "4m"])
def test_run_preserves_session_config(spark, tmp_path, monkeypatch, own_bound):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    session = spark.newSession()
    if own_bound:
        session.conf.set(corpus_pipeline.BATCH_SETTING, own_bound)
    tokens_df = corpus_pipeline.run(
        session, write_corpus(tmp_path, documents=CLEAN_DOCS)
    )
    assert tokens_df.count() == len(CLEAN_DOCS)
    assert session.conf.get(corpus_pipeline.BATCH_SETTING, None) == own_bound


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    tasks = [
        partial(job, spark, data_dir) for job in [*PIPELINE_JOBS, corpus_pipeline.run]
    ]
    results = run_concurrently(spark, tasks)
    assert len(results) == 11
    assert all(
        rows(result) == [] and result.columns[0] == "doc_id" for result in results
    )


def test_results_cover_every_row_and_survive_shuffle_and_cache_loss(spark, tmp_path):
    docs = CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS
    data_dir = write_corpus(
        tmp_path, documents=docs, labels=LABELS, benchmark=[(1, CLEAN_DOCS[3][1])]
    )
    results = run_concurrently(
        spark, [partial(job, spark, data_dir) for job in PIPELINE_JOBS]
    )
    baseline = run_concurrently(spark, [result.collect for result in results])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    for original, recomputed in zip(
        baseline, run_concurrently(spark, [result.collect for result in results])
    ):
        assert_same_rows([row[:1] for row in original], [doc[:1] for doc in docs])
        assert sorted(map(repr, recomputed)) == sorted(map(repr, original))
