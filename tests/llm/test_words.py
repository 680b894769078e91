"""Tests for word splitting, hashing and the exchange of packed counts between blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.llm import corpus
from casebook.llm.blocks import REQUEST_SCHEMA, BlockStore
from casebook.llm.words import hash_ngrams, split_terms, split_words
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, generate_text, words_of
from tests.support import assert_same_rows, rows

TEXTS = st.lists(st.text("aab \t\n\r\x00\x1fé🙂", max_size=40), max_size=8)


def decode_words(words) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(TEXTS)
def test_word_splitting_and_hashing_match_python_reference(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert decode_words(words) == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.spaced()[0].decode() == "".join(f"{word} " for word in expected)
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_split_terms_lowercases_and_strips_punctuation():
    terms = split_terms(pa.array(["“Çà-Et” là! 2.0。日本", ""]))
    assert decode_words(terms) == ["çà", "et", "là", "2", "0", "日本"]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 11))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(values, n):
    ngrams = [tuple(values[start : start + n]) for start in range(len(values) - n + 1)]
    hashes = hash_ngrams(np.array(values, np.uint64), n).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@pytest.mark.parametrize("direct", [1000, 2], ids=["directly", "through relays"])
def test_each_block_receives_global_counts_for_its_words(spark, monkeypatch, direct):
    monkeypatch.setattr("casebook.llm.blocks.MAX_DIRECT_BUCKETS", direct)
    docs = EDGE_CASE_DOCS + [
        (doc_id, "hot " * 300 + generate_text(doc_id, 100)) for doc_id in range(60)
    ]
    blocks = BlockStore(
        corpus.select_texts(make_documents_df(spark, docs)), block_bytes=20_000
    )
    word_counter = blocks.tally("words")

    def sum_counts(_, batch, responses):
        words = split_words(batch["text"])
        counts = word_counter.look_up(responses, words.hashes())[0]
        sums = np.bincount(words.text_of, counts, len(batch)).astype(int)
        return pa.table({"doc_id": batch["doc_id"], "total": sums})

    def request_counts(block, batch):
        return word_counter.ask(block, split_words(batch["text"]).hashes())

    requests_df = blocks.map(request_counts, REQUEST_SCHEMA)
    result_df = blocks.join(
        word_counter.totals(requests_df), sum_counts, "doc_id long, total long"
    )
    counts = Counter(word for _, text in docs for word in words_of(text))
    assert_same_rows(
        result_df, [(i, sum(map(counts.get, words_of(text)))) for i, text in docs]
    )
    bucket_sizes = [
        size for _, size in rows(requests_df.groupBy("bucket").agg(F.sum("size")))
    ]
    assert (len(bucket_sizes) > 50) == (direct > 2) and max(bucket_sizes) < 2 * np.mean(
        bucket_sizes
    )
