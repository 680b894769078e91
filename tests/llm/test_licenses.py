"""Test license scanning with notices embedded in synthetic texts."""

import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm import licenses, queries
from casebook.llm.license_templates import TEMPLATES
from casebook.llm.licenses import LicenseScanner, align, winnow
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows

NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def scan():
    scanner = LicenseScanner(TEMPLATES)
    return lambda text: [
        tuple(m.values()) for m in scanner.scan(pa.array([text]))[0].as_py()
    ]


def strip_template_markers(template: str) -> str:
    return re.sub("[{}]", "", template).strip(" \n.")


def test_finds_expected_notices_in_sample(spark, sample):
    expected = []
    for doc_id, text in read_documents(sample):
        matches = [
            {
                "license": NOTICES[m[0]],
                "coverage": 1.0,
                "start": m.start(),
                "end": m.end(),
            }
            for m in re.finditer("|".join(NOTICES), text)
        ]
        expected.append(
            (doc_id, sorted({match["license"] for match in matches}), matches)
        )
    assert_same_rows(queries.license_matches(spark, sample), expected)


def test_each_template_matches_only_its_license_with_correct_span(scan):
    prefix = "İstanbul 日本語 🙂 — "
    for license_id, template in TEMPLATES:
        text = strip_template_markers(template)
        span = len(prefix), len(prefix) + len(text)
        assert scan(f"{prefix}{text.upper()}. {generate_text(1, 9)}") == [
            (license_id, 1.0, *span)
        ]


def test_coverage_decreases_with_changed_words(scan):
    text = strip_template_markers(TEMPLATES[0][1]).replace("\n", "\n * ")
    n_words = len(re.findall(r"\w+", text))
    edited = text.replace("merge, publish,", "").replace("persons", "any of the people")
    assert scan(edited) == [
        ("MIT", pytest.approx((n_words - 3) / n_words), 0, len(edited))
    ]
    assert scan(text[: len(text) // 2]) == []
    assert [match[0] for match in scan(f"{text}\n{edited}")] == ["MIT", "MIT"]


def read_license_text(license_id: str) -> str:
    return (files("casebook.llm") / "license_texts" / f"{license_id}.txt").read_text(
        "utf-8"
    )


def test_span_and_coverage_include_disclaimer(scan):
    text = f"""{strip_template_markers(TEMPLATES[0][1])}.
    The software is provided "as is", without warranty of any kind, express or implied, including
    but not limited to the warranties of merchantability, fitness for a particular purpose and
    noninfringement. In no event shall the authors or copyright holders be liable for any claim,
    damages or other liability, whether in an action of contract, tort or otherwise, arising from,
    out of or in connection with the software or the use or other dealings in the software"""
    assert scan(text) == [("MIT", 1.0, 0, len(text))]
    n_words = len(re.findall(r"\w+", text))
    edited = text.replace("or copyright holders ", "")
    assert scan(edited) == [
        ("MIT", pytest.approx((n_words - 3) / n_words), 0, len(edited))
    ]


@pytest.mark.parametrize("license_id", ["Apache-2.0", "GPL-2.0"])
def test_detects_long_license_without_appendix(scan, license_id):
    text = "".join(
        read_license_text(license_id).partition("END OF TERMS AND CONDITIONS")[:2]
    ).strip()
    assert scan(text) == [(license_id, 1.0, 0, len(text))]


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Example License",
        "Licensed under CC BY 3.0",
        "licensed under the Apache License, Version 1.1",
        "She studied at MIT and all her rights were reserved",
    ],
)
def test_notice_requires_exact_license_name(scan, text):
    assert scan(text) == []


def test_handles_edge_cases_with_custom_templates(spark):
    docs_with_notice = [(1, f"{generate_text(1, 100_000)} Share it as YOU please")]
    templates = [("Own", "share it as you like")]
    matches_df = licenses.scan_licenses(
        make_documents_df(spark, EDGE_CASE_DOCS + docs_with_notice), templates
    )
    assert_same_rows(
        matches_df.select("doc_id", "licenses", "matches.coverage"),
        [(1, ["Own"], [0.8]), *((doc_id, [], []) for doc_id, _ in EDGE_CASE_DOCS)],
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 6))
def test_winnow_selects_min_hash_in_every_window(hashes, window_size):
    positions = winnow(np.array(hashes), window_size)
    for start in range(max(len(hashes) - window_size, 0) + 1):
        fingerprints = [
            hashes[position]
            for position in positions
            if start <= position < start + window_size
        ]
        assert min(fingerprints) == min(hashes[start : start + window_size])


def test_alignment_stays_within_band():
    template = "abcdefghijklmnop"
    text = "__abcdefghi....jklmnop"
    assert list(align(template, text, 2, band=4).values()) == [
        *range(2, 11),
        *range(15, 22),
    ]
    assert list(align(template, text, 2, band=3).values()) == [*range(2, 11)]
