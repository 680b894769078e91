"""Tests for text cleaning, matching and parsing. All malformed values are synthetic."""

import sys
import unicodedata
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from casebook.functions import kernels
from casebook.functions.parsing import (
    parse_date,
    parse_double,
    parse_integer,
    parse_long,
)
from casebook.functions.text import (
    clean_latin1,
    clean_text,
    contains_any,
    fold_ascii,
    may_contain_once_cleaned,
    null_if_missing,
    strip_punctuation,
)
from casebook.operators.cleaning import clean_columns, drop_matching, filter_matching
from tests.support import assert_same_rows, cleaned, physical_plan, rows

CLEANING_CASES = {
    "São Paulo": "Sao Paulo",
    "São": "Sao",
    "15/03/2021": "15032021",
    "A - B": "A  B",
    " a_b ": " a_b ",
    "1ª dose": "1a dose",
    "½": "12",
    "Straße": "Strae",
    "d´água": "d agua",
    "a b": "a b",
    "a\x0b\x1f\x00b": "a\x0b\x1fb",
    "ﬁm Ⅷ": "fim VIII",
    "日本語": "",
    "?!": "",
    None: None,
}


def make_text_df(spark, values):
    return spark.createDataFrame(
        pa.table({"a.text": pa.array(list(values), pa.string())})
    )


def test_clean_text_matches_fold_ascii_then_strip_punctuation(spark):
    exprs = [clean_text("a.text"), strip_punctuation(fold_ascii("a.text"))]
    assert rows(make_text_df(spark, CLEANING_CASES).select(exprs)) == [
        (text, text) for text in CLEANING_CASES.values()
    ]


def test_clean_latin1_matches_reference_without_python_udf(spark):
    values = [f"<{chr(code)}x" for code in range(256)] + [None]
    result_df = (
        make_text_df(spark, values).repartition(1).select("*", clean_latin1("a.text"))
    )
    assert_same_rows(result_df, zip(values, map(cleaned, values)))
    assert "Python" not in physical_plan(result_df)


def test_cleaning_kernel_matches_reference_for_all_assigned_characters():
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [c for c in characters if unicodedata.category(c) not in ("Cn", "Cs")]
    assert kernels.cleaned(pa.array(assigned)).to_pylist() == list(
        map(cleaned, assigned)
    )


@search_settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(st.characters(exclude_categories=("Cn", "Cs")))))
def test_batch_cleaning_matches_reference_and_is_idempotent(values):
    sliced = pa.array(["skipped", *values], pa.large_string())[1:]
    cleaned_batch = kernels.map_distinct_values(sliced, kernels.cleaned)
    assert cleaned_batch.to_pylist() == list(map(cleaned, values))
    assert kernels.map_distinct_values(cleaned_batch, kernels.cleaned) == cleaned_batch


def test_clean_columns_applies_each_cleaning_mode(spark):
    values = ["NA", "N.A.", "-", "1: á; 2:; 3: 4: b；c ", None]
    df = spark.createDataFrame([(value,) * 5 for value in values], list("tlfvo"))
    result_df = clean_columns(
        df, "t", lists="l", filled="f", verbatim="v", missing_tokens=["NA"]
    )
    assert rows(result_df) == [
        (None, None, None, None, "NA"),
        ("NA", ["NA"], True, "N.A.", "N.A."),
        ("", [None], False, "-", "-"),
        ("1 a 2 3 4 bc ", ["a", None, "4 bc"], True, values[3], values[3]),
        (None,) * 5,
    ]


def test_clean_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="lacks the columns other"):
        clean_columns(make_text_df(spark, []), ["other"])


def test_null_if_missing_requires_exact_token_match(spark):
    df = make_text_df(spark, ["", "NA", " NA", "na", "it's\\"])
    result_df = df.select(
        null_if_missing("a.text"), null_if_missing("a.text", ["it's\\"])
    )
    assert rows(result_df) == [
        (None, ""),
        (None, "NA"),
        (" NA", " NA"),
        ("na", "na"),
        ("it's\\", None),
    ]


@pytest.mark.parametrize(
    ("terms", "matched"),
    [
        ([" BELGIUM "], ["BELGIUM", "x BELGIUM y"]),
        (["^N[0-9]", "gium", ""], ["N1", "N1", "belgium"]),
        (["", " "], []),
        ([], []),
    ],
)
def test_filter_matching_and_drop_matching_are_complementary(spark, terms, matched):
    keys = ["N1", "N1", "BELGIUM", "x BELGIUM y", "belgium", None]
    df = make_text_df(spark, keys)
    assert_same_rows(filter_matching(df, "a.text", terms), zip(matched))
    assert_same_rows(
        drop_matching(df, "a.text", terms), zip(k for k in keys if k not in matched)
    )


def test_contains_any_matches_literally_when_regex_is_disabled(spark):
    result_df = make_text_df(spark, ["a.c", "abc"]).select(
        contains_any("a.text", ["a.c"], regex=False)
    )
    assert rows(result_df) == [(True,), (False,)]


@pytest.mark.parametrize("terms", [["BELGIUM"], ["TEL", "UM"], ["^B.*M$"]])
def test_prefilter_has_no_false_negatives(spark, terms):
    df = make_text_df(
        spark, ["BEL-GIUM", "ＢELGIUM", "℡", "BELGIU㎆", "NT-1", "", None]
    )
    exact_filter = contains_any(clean_text("a.text"), terms)
    prefilter = may_contain_once_cleaned("a.text", terms)
    results = rows(df.select(exact_filter, prefilter))
    assert (True, True) in results and (False, False) in results
    assert all(is_candidate for is_match, is_candidate in results if is_match)


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("parse", "valid", "invalid"),
    [
        (
            parse_date,
            {
                "15032021": date(2021, 3, 15),
                "15030021": date(21, 3, 15),
                "10101582": date(1582, 10, 10),
            },
            [
                "5032021",
                "31022021",
                "20210315",
                "15/03/2021",
                " 15032021",
                "15032021\n",
                "01010000",
            ],
        ),
        (
            parse_integer,
            {"34.0": 34, " +7 ": 7, "-2147483648": -(2**31), "000000000001": 1},
            ["34.5", "34.", "3 dias", "2147483648", "1e2", "\t1", "８"],
        ),
        (
            parse_long,
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1.0"],
        ),
        (
            parse_double,
            {"1e2": 100.0, " -2.50 ": -2.5},
            ["1d", "1,5", ".5", "NaN", "Infinity"],
        ),
    ],
)
def test_parsers_return_null_for_invalid_input(
    spark, settings, ansi, parse, valid, invalid
):
    settings({"spark.sql.ansi.enabled": ansi})
    parsed_rows = rows(
        make_text_df(spark, [*valid, *invalid, "", None]).select(parse("a.text"))
    )
    assert [value for (value,) in parsed_rows] == [
        *valid.values(),
        *[None] * (len(invalid) + 2),
    ]


def test_parse_date_with_custom_formats(spark):
    df = make_text_df(spark, ["2021-03-15", "15.03.2021", "15/03/2021"])
    parsed_df = df.select(
        parse_date("a.text", "yyyy-MM-dd"), parse_date("a.text", "dd.MM.yyyy")
    )
    assert rows(parsed_df) == [
        (date(2021, 3, 15), None),
        (None, date(2021, 3, 15)),
        (None, None),
    ]
    with pytest.raises(ValueError, match="layout"):
        parse_date("a.text", "dd/MM/yy")
