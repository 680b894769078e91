"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import base64
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm import byte_bpe, queries
from casebook.llm.byte_bpe import SPLIT_PATTERN, Tokenizer
from casebook.sources.local import from_rows
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, read_documents, sha256
from tests.support import assert_same_rows, physical_plan, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return queries.load_tokenizer()


def test_sample_encoding_matches_tiktoken(spark, sample, expected_ids):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in read_documents(sample)
    ]
    assert_same_rows(queries.token_round_trip(spark, sample), expected)


def test_edge_cases_round_trip_without_shuffle(spark, tokenizer, expected_ids):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, EDGE_CASE_DOCS), tokenizer), tokenizer
    )
    assert_same_rows(
        decoded_df,
        [(i, expected_ids(t or ""), (t or "").encode()) for i, t in EDGE_CASE_DOCS],
    )
    assert "hashpartitioning" not in physical_plan(decoded_df)


@settings(deadline=None, database=None, derandomize=True, max_examples=60)
@given(st.lists(st.text() | st.text("a's1 \n\t\x1c\x85  é!"), min_size=1))
def test_arbitrary_text_encoding_matches_tiktoken(tokenizer, expected_ids, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_splitting_matches_tiktoken_for_all_assigned_code_points(
    tokenizer, expected_ids
):
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    texts = [
        f"{c}'s 1{c} {c}a" for c in regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", characters)
    ]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


@pytest.mark.parametrize("seed", range(10))
def test_merges_match_tiktoken_with_ties_and_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)})
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), len(tokens))))
    texts = [
        "a" * 1025,
        *("".join(rng.choices("ab", k=rng.randrange(70))) for _ in range(200)),
    ]
    assert Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_unknown_token_ids_decode_to_null(spark):
    token_id_lists = [[104, 300], [], [0xC3], None, [None], [-1], [299], [301]]
    encoded_df = from_rows(
        spark, enumerate(token_id_lists), "doc_id long, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(encoded_df, Tokenizer(BYTE_RANKS | {b"ey": 300}))
    assert [row[2] for row in sorted(rows(decoded_df))] == [
        b"hey",
        b"",
        b"\xc3",
        *[None] * 5,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
