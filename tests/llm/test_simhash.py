"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from casebook.llm import queries, simhash
from casebook.sources.local import from_rows
from tests.llm.support import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    generate_text,
    read_documents,
    words_of,
)
from tests.support import assert_same_rows, rows

NEAR_DUPLICATE_DOCS = [
    (doc_id, generate_text(1, 1500) + f" ending {doc_id}" * (doc_id % 7))
    for doc_id in range(40)
]


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hash_bits))
        or "0",
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, radius: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius),
    )


def expected_groups(docs) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in docs]
    components = group_by_hamming_distance(fingerprints, 2)
    expected = []
    for (doc_id, _), fingerprint in zip(docs, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(docs, fingerprints)
            if value in components[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        expected.append((doc_id, f"{fingerprint:016x}", min_id, len(member_ids)))
    return expected


def test_sample_matches_brute_force(spark, sample):
    result_df = queries.near_duplicate_groups(spark, sample)
    assert_same_rows(result_df.drop("kept"), expected_groups(read_documents(sample)))
    assert result_df.filter("kept != (doc_id = component_id)").isEmpty()


def test_edge_cases_match_brute_force(spark, tmp_path, as_if_large):
    expected = expected_groups(EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    assert len({row[1] for row in expected if row[2] == 0}) > 3
    result_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    )
    assert_same_rows(result_df.drop("kept"), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    components = group_by_hamming_distance(
        [reference_simhash(text) for _, text in EDGE_CASE_DOCS + NEAR_DUPLICATE_DOCS], 2
    )
    assert deduplicated_df.dtypes == docs_df.dtypes
    rows_per_component = Counter(
        components[reference_simhash(text)]
        for (text,) in rows(deduplicated_df.select("text"))
    )
    assert rows_per_component == dict.fromkeys(components.values(), 1)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 4)
    rng, fingerprints = random.Random(radius), [0, -1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 2))
        )
        base = rng.choice(
            [fingerprints[0], rng.choice(fingerprints), rng.getrandbits(64)]
        )
        fingerprints.append(((base ^ flip_mask) + 2**63) % 2**64 - 2**63)
    distinct_df = from_rows(spark, zip(set(fingerprints)), "fingerprint long")
    edges = rows(simhash.link_fingerprints(distinct_df, radius))
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, radius
    )
