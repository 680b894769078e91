"""Test exact deduplication against a DuckDB reference query."""

import duckdb
import pyarrow as pa

from casebook.llm import exact_dedup, queries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    read_documents,
)
from tests.support import assert_same_rows, rows

# Texts that share a length, share a length and prefix, or differ only in case or whitespace.
NEAR_DUPLICATE_DOCS = list(
    enumerate(["ab", "ba", "Ab", "ab ", "é", "y" * 999 + "1", *["y" * 999 + "2"] * 20])
)


def run_reference_query(docs) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pa.table(dict(zip(("doc_id", "text"), zip(*docs))))
        )
        return connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()


def test_sample_matches_reference_query(spark, sample):
    assert_same_rows(
        queries.exact_copies(spark, sample), run_reference_query(read_documents(sample))
    )


def test_edge_cases_match_reference_query(spark, tmp_path, either_size):
    corpus_dir = write_corpus(tmp_path, documents=EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    assert_same_rows(
        queries.exact_copies(spark, corpus_dir),
        run_reference_query(EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS),
    )


def test_keeps_one_unmodified_row_per_text(spark, either_size):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and all(
        row in rows(docs_df) for row in rows(deduplicated_df)
    )
    expected = [
        (row[0], row[-1])
        for row in run_reference_query(EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
        if row[3]
    ]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)"), expected
    )
