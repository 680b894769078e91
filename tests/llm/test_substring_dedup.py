"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import math
import random
import re

import pytest

from casebook.llm import queries
from casebook.llm.substring_dedup import remove_duplicate_passages
from tests.llm.support import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    generate_text,
    read_documents,
    sha256,
    words_of,
)
from tests.support import assert_same_rows, rows


def brute_force_dedup(docs, window: int) -> list[tuple]:
    def iter_ngrams(text):
        words = words_of(text)
        return (" ".join(words[i : i + window]) for i in range(len(words) - window + 1))

    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, text or "")
        for doc_id, text in docs
    ]
    min_rank_by_ngram, expected = {}, []
    for rank, _, text in sorted(ranked_docs, key=lambda doc: doc[0], reverse=True):
        min_rank_by_ngram |= dict.fromkeys(iter_ngrams(text), rank)
    for rank, doc_id, text in ranked_docs:
        duplicate_starts = [
            i
            for i, words in enumerate(iter_ngrams(text))
            if min_rank_by_ngram[words] < rank
        ]
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window)
        }
        words = re.findall(r"[^ \t-\r]+[ \t-\r]*", text)
        cleaned_text = "".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                re.match(r"[ \t-\r]*", text)[0] + cleaned_text,
            )
        )
    return expected


def hash_cleaned_text(cleaned_rows: list[tuple]) -> list[tuple]:
    return [(*row[:3], sha256(" ".join(words_of(row[3])))) for row in cleaned_rows]


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_dedup(read_documents(sample), 50)
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
    assert_same_rows(
        queries.repeated_passages(spark, sample), hash_cleaned_text(expected)
    )


def test_edge_cases_and_frequent_passage_match_brute_force(spark, tmp_path):
    overlapping_docs = [
        (i, f"{generate_text(100 + i, i)}\n\n{generate_text(1, 49 + i % 3)}\t{i}")
        for i in range(60)
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *overlapping_docs,
        (None, generate_text(13, 60)),
        (2**63 - 1, generate_text(13, 60)),
    ]
    result_df = queries.repeated_passages(spark, write_corpus(tmp_path, documents=docs))
    assert_same_rows(result_df, hash_cleaned_text(brute_force_dedup(docs, 50)))


@pytest.mark.parametrize(("window", "vocabulary"), [(2, 40), (5, 5), (11, 2)])
def test_handles_branching_and_cyclic_graphs_across_blocks(
    spark, as_if_large, window, vocabulary
):
    rng = random.Random(window)
    docs = [
        (rng.randrange(90), generate_text(i, rng.randrange(40), vocabulary))
        for i in range(120)
    ]
    docs += [
        (5, " la" * 40),
        (3, "la\n" * 12),
        (7, "la " * 30 + "end"),
        (1, "to and fro " * 9),
    ]
    cleaned_df = remove_duplicate_passages(
        make_documents_df(spark, docs), window, block_bytes=600
    )
    assert_same_rows(cleaned_df, brute_force_dedup(docs, window))


def test_paths_sharing_a_node_are_not_merged(spark):
    docs = list(enumerate(["a x y b", "c x y d", "a x y d", "c x y b"]))
    actual = rows(remove_duplicate_passages(make_documents_df(spark, docs), window=3))
    assert [row[2:] for row in sorted(actual)] == [
        (0, "a x y b"),
        (0, "c x y d"),
        (4, ""),
        (4, ""),
    ]
