"""Test the generic operators against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from casebook.operators import components, counting, joins, ordering, profiling
from casebook.operators.fuzzy import (
    join_fuzzy_candidates,
    find_single_edit_edges,
    text_id,
)
from casebook.operators.sampling import stratified_sample
from casebook.sources.local import from_rows
from tests.support import assert_same_rows, physical_plan, rows


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def test_duplicate_rows_span_slices_and_get_consecutive_surrogate_keys(
    spark, as_if_large
):
    df = spark.range(0, 6000, 1, 16).selectExpr(
        "if(id % 2 = 0, 3001, nullif(id, 7)) AS v"
    )
    slice_sizes = (
        ordering.sort_into_slices(df, ["v"]).groupBy(ordering.SLICE_COLUMN).count()
    )
    assert max(size for _, size in rows(slice_sizes)) < 1500

    values = sorted((v for (v,) in rows(df)), key=lambda v: (v is None, v))
    assert_same_rows(ordering.with_surrogate_key(df, "id"), enumerate(values, start=1))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = [
        "a" * 9 + "bcdde" + "-" * 7,
        "a" * 5 + "b" * 11 + "dx----",
        "abbc" + "d" * 8 + "yyyyy",
    ]
    left_df, *right_dfs = (
        from_rows(
            spark,
            [(k.strip("-") or None, i % 4) for i, k in enumerate(ks)],
            f"k string, v{t} int",
        )
        for t, ks in enumerate(keys)
    )
    sides = [joins.many_per_key(df, "k") for df in (left_df, *right_dfs)]
    assert dict(rows(sides[0].shards)) == {"a": 3, None: 3}
    expected = left_df.join(right_dfs[0], "k", how).join(right_dfs[1], "k", how)
    assert_same_rows(joins.salted_join("k", *sides, how=how), rows(expected))


def test_join_spreads_hot_key_across_partitions(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 200)
    child_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS k", "id AS v")
    joined = joins.join_entities(
        spark.range(30_000).toDF("k"), [child_df], "k", "inner"
    )
    sizes = [size for _, size in rows(joined.groupBy(spark_partition_id()).count())]
    assert sum(sizes) == 30_000 and max(sizes) < 6000


def test_distinct_side_ignores_duplicates_when_detecting_hot_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 1000)
    df = spark.range(30_000).selectExpr("id % 2 AS k", "if(k = 0, id % 20, id) AS v")
    with_duplicates = joins.many_per_key(df, "k")
    deduplicated = joins.distinct_side(df, "k")
    assert dict(rows(with_duplicates.shards)) == pytest.approx({0: 15, 1: 15}, abs=2)
    assert dict(rows(deduplicated.shards)) == pytest.approx({1: 15}, abs=2)


def test_all_hot_keys_are_salted_when_too_large_to_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEY_BYTES", 0)
    child_side = joins.many_per_key(
        spark.range(9000).selectExpr("id % 1500 AS k", "id AS v"), "k"
    )
    assert dict(rows(child_side.shards)) == dict.fromkeys(range(1500), 2)
    joined = joins.salted_join(
        "k", child_side, joins.unskewed_side(spark.range(1500).toDF("k"))
    )
    assert_same_rows(joined, [(v % 1500, v) for v in range(9000)])
    assert "Broadcast" not in physical_plan(joined)


def test_self_join_spreads_hot_key_pairs_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 400)
    members = spark.range(203).selectExpr("int(id >= 200) AS k", "id AS a")
    pairs = rows(
        joins.self_join_pairs(members, "k", "a", "b").select(
            "a", "b", spark_partition_id()
        )
    )
    expected = [*combinations(range(200), 2), *combinations(range(200, 203), 2)]
    assert_same_rows([pair[:2] for pair in pairs], expected)
    assert max(Counter(pair[2] for pair in pairs).values()) < len(pairs) / 4


def test_connected_components_merges_chains_and_hubs_across_chunks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 20)
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(200)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    labels = rows(
        components.connected_components(from_rows(spark, edges, "a bigint, b bigint"))
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert len(labels) == sum(map(len, nodes_by_component.values()))


def test_single_edit_edges_give_same_components_as_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abç🙂", k=rng.randint(1, 6))) for _ in range(150)}
    words |= {"x" * 63, "x" * 64, "x" * 64 + "y", "z" * 200, "z" * 100 + "!" + "z" * 99}
    df = from_rows(spark, zip(words), "word string")
    word_by_id = dict(rows(df.select(text_id("word"), "word")))
    edges = [
        (word_by_id[src], word_by_id[dst])
        for src, dst in rows(find_single_edit_edges(df))
    ]
    pairs = [
        (a, b) for a, b in product(words, words) if a < b and edit_distance(a, b) == 1
    ]
    assert find_connected_components(edges) == find_connected_components(pairs)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_join_finds_all_matches_within_max_edits(spark, max_edits):
    rng = random.Random(3)
    input_names, reference_names = (
        {"".join(rng.choices("abc", k=rng.randint(0, 8))) for _ in range(120)}
        for _ in "12"
    )
    result = join_fuzzy_candidates(
        from_rows(spark, product([1], input_names), "g int, a string"),
        "a",
        from_rows(spark, product([1, 2], reference_names), "g int, b string"),
        "b",
        "g",
        max_edits,
    )
    pairs = (
        (1, a, b, edit_distance(a, b)) for a, b in product(input_names, reference_names)
    )
    assert_same_rows(
        result.dropna().distinct(), (pair for pair in pairs if pair[-1] <= max_edits)
    )


def test_stratified_sample_is_exact_uniform_and_independent_of_row_order(
    spark, as_if_large
):
    df = spark.range(9000).selectExpr(
        "string(id) AS k", "nullif(int(log10(id + 1)), 2) AS s"
    )
    sample = rows(stratified_sample(df, "k", ["s"], one_in=20))
    sizes = Counter(stratum for _, stratum in rows(df))
    assert Counter(row[1:] for row in sample) == {
        s: math.ceil(s[1] / 20) for s in sizes.items()
    }
    assert (
        160 < sum(stratum == 3 and int(key) < 5000 for key, stratum, _ in sample) < 240
    )
    assert_same_rows(
        stratified_sample(df.repartition(3).sort(desc("k")), "k", ["s"], 20), sample
    )


def test_pivot_columns_are_sorted_and_distinct(spark):
    labels = [None, "null", "", "Ab", "ab", "ab_2", "a.`b", "G"]
    records = [(1, label, "key") for label in labels] + [(2, "Ab", None)]
    df = from_rows(spark, records, "g int, label string, key string")
    pivoted = counting.pivot_counts(df, "g", "label", counted="key")
    assert pivoted.columns == [
        "g",
        "null",
        "empty",
        "Ab",
        "G_2",
        "a.`b",
        "ab_2",
        "ab_2_2",
        "null_2",
    ]
    assert_same_rows(pivoted, [(1,) * 9, (2, None, None, 0, *[None] * 5)])
    explicit_pivot = counting.pivot_counts(
        df, "g", "label", values=["ab", "Ab", "absent"], fill=0
    )
    assert_same_rows(explicit_pivot, [(1, 1, 1, 0), (2, 0, 1, 0)])


def test_numeric_profiles_match_pandas(spark, as_if_large):
    rng = random.Random(4)
    pdf = pd.DataFrame(
        {"x": [rng.choice([5.0, rng.gauss(0, 50), math.nan]) for _ in range(3000)]}
    )
    pdf["few"] = pd.Series([1.0, 2.0, 3.0, 10.0])
    pdf["none"] = math.nan
    df = spark.createDataFrame(pdf)
    expected = [
        (name, int(count), *(None if math.isnan(value) else value for value in stats))
        for name, (count, *stats) in pdf.describe().items()
    ]
    assert_same_rows(profiling.describe_numeric(df, df.columns), expected)
    approximate = profiling.describe_numeric(df, df.columns, exact=False)
    assert_same_rows(
        approximate.drop("q1", "median", "q3"), [row[:5] + row[8:] for row in expected]
    )
    assert [median for (median,) in rows(approximate.select("median"))] == [
        5.0,
        2.0,
        None,
    ]


def test_types_are_inferred_from_all_values(spark):
    records = [("007", "1", "1", "1", "NA"), ("008", "NA", "1e2", "1d", None)]
    df = from_rows(
        spark, records, "code string, whole string, real string, text string, no string"
    )
    inferred = profiling.infer_types(df, keep_text=["code"])
    assert rows(inferred) == [
        ("007", 1, 1.0, "1", None),
        ("008", None, 100.0, "1d", None),
    ]
    assert rows(profiling.list_columns(inferred))[:3] == [
        (1, "code", "string"),
        (2, "whole", "bigint"),
        (3, "real", "double"),
    ]


def test_null_report_accepts_any_column_type(spark):
    report = profiling.null_report(
        spark.sql("VALUES (1, '-', 1), (NULL, 'NA', 2) AS t(a, b, c)")
    )
    assert rows(report) == [
        ("a", 1, 2, 1, 0, True),
        ("b", 2, 2, 1, 1, True),
        ("c", 3, 2, 0, 0, False),
    ]
