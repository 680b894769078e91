"""Tests for PII detection and the sequence tagger. All addresses and numbers are synthetic."""

import re
import time
from dataclasses import astuple
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm import personal_data, queries, tagger
from casebook.llm.personal_data import PII_TYPES, find_pattern_spans
from casebook.llm.tagger import OUTSIDE_TAG, OVERLAP, STRIDE, Tagger
from casebook.plans.inputs import read
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    read_documents,
    sha256,
)
from tests.support import assert_same_rows, rows, sample_dir

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
FRAGMENTS = [
    *"a@._+- ()é",
    "1.",
    "025.",
    "256",
    "0000",
    "4111",
    "1111",
    "59",
    "x@y.z",
    "+1 ",
]


def find_matches_with_regex(text: str) -> list[tuple]:
    spans = []
    for tag, (pii_type, pattern) in enumerate(zip(PII_TYPES, PATTERNS), start=1):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 12 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((*match.span(), tag))
    return spans


@pytest.fixture(scope="module")
def model(spark, sample) -> Tagger:
    return personal_data.fit(
        personal_data.label_by_patterns(read(spark, sample, "documents"))
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_matches_with_regex(text)


def test_pattern_matching_takes_linear_time_on_long_inputs():
    start_time = time.process_time()
    assert (
        find_pattern_spans(f"{'a' * 300_000} @ {'7' * 300_000}.1.1.1 +{'1-' * 150_000}")
        == []
    )
    assert time.process_time() - start_time < 5


def test_sample_keeps_pattern_spans_and_adds_only_mistyped_cards(spark, sample):
    results_by_id = {
        row[0]: row[1:] for row in rows(queries.personal_data_spans(spark, sample))
    }
    tagger_matches, mistyped_cards = [], []
    for doc_id, text in read_documents(sample):
        regex_spans = sorted(
            find_matches_with_regex(text), key=lambda span: (span[0], span[2])
        )
        expected_spans = [
            f"{PII_TYPES[tag - 1]}:{start}:{end}" for start, end, tag in regex_spans
        ]
        counts = [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in PII_TYPES
        ]
        *summary, spans = results_by_id.pop(doc_id)
        assert summary == [*counts, sha256(",".join(expected_spans))]
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans
        extra_spans = (
            span.split(":") for span in set(spans.split(",")) - {"", *expected_spans}
        )
        tagger_matches += [
            (pii_type, text[int(start) : int(end)])
            for pii_type, start, end in extra_spans
        ]
        mistyped_cards += [
            ("card", n)
            for n in re.findall(r"\b\d{16}\b", text)
            if not find_matches_with_regex(n)
        ]
    assert not results_by_id and sorted(tagger_matches) == sorted(mistyped_cards) != []


def test_tagger_has_high_recall_on_unseen_documents(model):
    texts = [text for _, text in read_documents(sample_dir("sf0.1"))[-2000:]]
    predicted = {
        (i, *span) for i, spans in enumerate(model.spans(texts)) for span in spans
    }
    expected = {
        (i, *span) for i, text in enumerate(texts) for span in find_pattern_spans(text)
    }
    assert len(predicted & expected) > 0.9 * len(expected) > 100


def test_redacts_pii_missed_by_patterns_and_preserves_non_pii(spark, model):
    redactions = {
        "jo.12 [at] mail3.example dot com": "<email>",
        "(555) 010-4567": "<phone>",
        "192[.]0[.]2[.]144": "<ip>",
        "4111 1111 1111 1112": "<card>",
        "+1 555 010 4567": "<phone>",
    }
    non_pii = [
        "2021-03-04",
        "1,200.50",
        "version 3.12.1",
        "www.example.com",
        "meet at noon",
    ]
    cases = [*redactions.items(), *zip(non_pii, non_pii)]
    docs = [
        (i, f"🙂 {generate_text(i, 9)} {value} {generate_text(i, 4)}")
        for i, (value, _) in enumerate(cases)
    ]
    expected = [(i, text.replace(*case)) for (i, text), case in zip(docs, cases)]
    redacted_df = personal_data.redact(
        make_documents_df(spark, EDGE_CASE_DOCS + docs), model
    )
    assert_same_rows(
        redacted_df,
        expected + [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCS],
    )


def test_spans_are_not_split_at_window_boundaries(model):
    phone = "(555) 010-4567"
    offsets = range(2 * STRIDE)
    texts = [
        f"{generate_text(1, 200)[:offset]} {phone} {generate_text(2, 9)}"
        for offset in offsets
    ]
    expected = [
        [(offset + 1, offset + 1 + len(phone), personal_data.PHONE)]
        for offset in offsets
    ]
    assert model.spans(texts) == expected


def test_falls_back_to_patterns_without_labelled_spans(spark):
    assert (
        personal_data.fit(
            personal_data.label_by_patterns(make_documents_df(spark, EDGE_CASE_DOCS))
        )
        is None
    )
    result_df = personal_data.find_personal_data(
        make_documents_df(spark, [(None, "é +10.20.30.255")]), None
    )
    assert [tuple(span.values()) for span in rows(result_df)[0][1]] == [
        ("phone", 2, 15, True),
        ("ip", 3, 15, True),
    ]


def random_tagger(rng: np.random.Generator) -> Tagger:
    initial_weights = astuple(
        Tagger.untrained(tags=3, hidden=3, embedded=2, random=rng)
    )
    return Tagger(*(rng.normal(size=weights.shape) for weights in initial_weights))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    net = random_tagger(rng)
    batch = (rng.integers(4, size=(6, 2)), rng.integers(3, size=(6, 2)))
    loss, gradients = net.gradients(*batch)
    for weights, gradient in zip(vars(net).values(), gradients, strict=True):
        step = 1e-7 * rng.normal(size=weights.shape)
        weights += step
        assert net.gradients(*batch)[0] - loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step


@pytest.mark.parametrize("seed", range(8))
def test_pruned_decoding_matches_full_viterbi(seed):
    rng = np.random.default_rng(seed)
    net = random_tagger(rng)
    text = "".join(rng.choice(list("abcdefg"), STRIDE - OVERLAP))
    net.readout[:], net.transitions[:], net.bias[:] = (
        9 * net.readout,
        net.transitions / 3,
        0,
    )
    window = tagger.encode_symbols(text.center(STRIDE + OVERLAP, "\n"))[:, None]
    net.bias[:] = -net.emissions(window).mean(axis=0)

    paths = [(0.0, [OUTSIDE_TAG])]
    for scores in net.emissions(window)[OVERLAP:STRIDE, :, 0]:
        paths = [
            max(
                (total + net.transitions[path[-1], tag] + score, [*path, tag])
                for total, path in paths
            )
            for tag, score in enumerate(scores)
        ]
    best_path = max(
        (total + net.transitions[path[-1], OUTSIDE_TAG], path) for total, path in paths
    )[1][1:]
    runs = [
        (tag, list(run))
        for tag, run in groupby(range(len(best_path)), best_path.__getitem__)
        if tag
    ]
    assert runs
    assert net.spans(["", text, "after"])[1] == [
        (run[0], run[-1] + 1, tag) for tag, run in runs
    ]
