"""Tests for shard balance, contiguous slots and minimal data movement when the tree changes."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from casebook.llm import queries, sharding
from casebook.llm.sharding import Shard, build_balanced_tree, add_shard, shard_for_key
from tests.llm.support import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, rows

LARGE_CORPUS = EDGE_CASE_DOCS + [
    (doc_id, generate_text(doc_id % 50, 5)) for doc_id in range(600)
]
SHARD_TREE = build_balanced_tree(24)


def get_shard_assignments(spark, *trees) -> list[tuple]:
    keys_df = spark.range(48_000)
    return rows(
        keys_df.select(
            [shard_for_key(keys_df.id, t).alias(f"t{i}") for i, t in enumerate(trees)]
        )
    )


def test_rows_are_sharded_by_id_with_contiguous_slots(spark, tmp_path, as_if_large):
    assignments = rows(
        queries.shard_assignment(spark, write_corpus(tmp_path, documents=LARGE_CORPUS))
    )
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in LARGE_CORPUS]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in encoded_docs
    ]
    assert_same_rows([row[:4] for row in assignments], expected)
    slots_by_shard = defaultdict(list)
    for *_, shard, slot, shard_after_resize in assignments:
        slots_by_shard[shard].append(slot)
        assert shard_after_resize in (shard, 24)
    assert set(slots_by_shard) == set(range(24))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row[0], row[4]) for row in assignments}) == len(dict(LARGE_CORPUS))


def test_assignments_are_independent_of_row_order_and_extra_columns(spark, as_if_large):
    baseline_df = sharding.assign_shards(
        make_documents_df(spark, LARGE_CORPUS), SHARD_TREE
    )
    reordered_df = (
        make_documents_df(spark, LARGE_CORPUS[::-1])
        .select("doc_id", "text")
        .repartition(7)
    )
    assert_same_rows(
        sharding.assign_shards(reordered_df, SHARD_TREE[::-1]), rows(baseline_df)
    )


def test_key_distribution_is_proportional_to_shard_weight(spark):
    tree = [
        replace(shard, weight=1 + shard.number % 3) for shard in build_balanced_tree(21)
    ]
    sizes = Counter(shard for (shard,) in get_shard_assignments(spark, tree))
    assert sizes == pytest.approx(
        {s.number: 48_000 * s.weight / 42 for s in tree}, rel=0.1
    )


@pytest.mark.parametrize("shards", [1, 10, 24])
def test_adding_shard_moves_only_its_share_of_keys(spark, shards):
    assignments = get_shard_assignments(
        spark, build_balanced_tree(shards), add_shard(build_balanced_tree(shards))
    )
    moved_counts = Counter(after for before, after in assignments if before != after)
    assert moved_counts == pytest.approx({shards: 48_000 / (shards + 1)}, rel=0.1)


def test_increasing_shard_weight_moves_keys_only_into_its_branch(spark):
    reweighted_shard = SHARD_TREE[5]
    assignments = get_shard_assignments(
        spark,
        SHARD_TREE,
        [replace(s, weight=3) if s == reweighted_shard else s for s in SHARD_TREE],
    )
    moves = {
        (SHARD_TREE[before].path, SHARD_TREE[after].path)
        for before, after in assignments
        if before != after
    }
    assert moves
    for before, after in moves:
        depth = next(depth for depth in (1, 2, 3) if before[:depth] != after[:depth])
        assert after[:depth] == reweighted_shard.path[:depth]


def test_write_shards_by_text_preserves_rows_and_colocates_duplicates(spark, tmp_path):
    sharding.write_shards(
        make_documents_df(spark, LARGE_CORPUS),
        SHARD_TREE,
        str(tmp_path / "out"),
        key=col("text"),
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        written_df.select("doc_id", "text"),
        [(i, text or "") for i, text in LARGE_CORPUS],
    )
    text_shard_pairs = rows(
        written_df.filter("text != ''").select("text", "shard").distinct()
    )
    assert len(text_shard_pairs) == len(dict(text_shard_pairs))


@pytest.mark.parametrize(
    "tree", [[], [SHARD_TREE[0], SHARD_TREE[0]], [Shard("a", "b", 0, 0.0)]]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), tree)
