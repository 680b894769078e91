"""Tests for functional dependency profiling against a brute-force reference on synthetic rows."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import pytest

from casebook.operators import dependencies
from casebook.operators.counting import count_by
from casebook.sources.local import from_rows
from tests.support import assert_same_rows, physical_plan, rows


def brute_force_dependencies(df):
    records = rows(df)
    for (i, determinant), (j, dependent) in permutations(enumerate(df.columns), 2):
        pairs = [(row[i], row[j]) for row in records if None not in (row[i], row[j])]
        groups = defaultdict(Counter)
        for a, b in pairs:
            groups[a][b] += 1
        violating_groups = sum(len(group) > 1 for group in groups.values())
        violations = len(pairs) - sum(max(group.values()) for group in groups.values())
        baseline = len(pairs) - max(Counter(b for _, b in pairs).values(), default=0)
        counts = len(pairs), len(groups), violating_groups, violations, baseline
        yield determinant, dependent, *counts, (
            1 - violations / baseline if baseline else None
        )


def test_singleton_values_add_no_pairs_to_the_shuffle(spark, monkeypatch):
    pair_count_dfs = []

    def count_by_spy(*args):
        pair_count_dfs.append(count_by(*args))
        return pair_count_dfs[-1]

    monkeypatch.setattr(dependencies, "count_by", count_by_spy)
    df = spark.range(10_000).selectExpr(
        "greatest(id, 2) AS key", "id % 2 AS a", "id % 3 AS b"
    )
    assert_same_rows(dependencies.column_dependencies(df), brute_force_dependencies(df))
    assert [counts_df.count() for counts_df in pair_count_dfs] == [16]


def test_encoding_distinguishes_hot_empty_long_and_null_values(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(dependencies, "MIN_CODED_VALUES", 10)
    rng = random.Random(5)
    records = [
        (
            rng.choice([None, "hot", "", str(n), str(n // 3)]),
            rng.choice([None, "x" * 40 + str(rng.randrange(150))]) if n else "",
            rng.choice([None, "", "a", "A"]),
            None,
        )
        for n in range(300)
    ]
    schema = "key string, `free.text` string, code string, unused int"
    df = from_rows(spark, records + records[-20:], schema)
    assert_same_rows(dependencies.column_dependencies(df), brute_force_dependencies(df))


def test_pairs_are_integer_encoded_without_a_join(spark, monkeypatch):
    captured_dfs = []

    def count_by_spy(pairs_df, keys):
        captured_dfs.append(pairs_df)
        return count_by(pairs_df, keys)

    monkeypatch.setattr(dependencies, "count_by", count_by_spy)
    records = [
        ("a", date(1, 1, 1), -(2**31), -(2**63)),
        ("a", date(1970, 1, 1), 0, -(2**63)),
        ("A", date(1970, 1, 1), -1, 0),
        ("", None, -1, 0),
        ("é" * 40, date(9999, 12, 31), None, 1),
        (None, None, None, None),
    ]
    df = from_rows(spark, records * 2, "label string, day date, age int, big bigint")
    assert_same_rows(dependencies.column_dependencies(df), brute_force_dependencies(df))
    (pairs_df,) = captured_dfs
    assert {dtype for _, dtype in pairs_df.dtypes} <= {"int", "bigint"}
    assert "Join" not in physical_plan(pairs_df)


@pytest.mark.parametrize("n_rows", [0, 60])
def test_hash_collisions_do_not_merge_distinct_values(spark, monkeypatch, n_rows):
    monkeypatch.setattr(dependencies, "_hash_bits", lambda n_values: 1)
    df = spark.range(n_rows).selectExpr(
        "string(id % 45) a", "string(id % 5) b", "int(id % 2) c"
    )
    assert_same_rows(dependencies.column_dependencies(df), brute_force_dependencies(df))
