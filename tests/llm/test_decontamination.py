"""Test benchmark decontamination against a brute-force comparison of all windows and items."""

import math
import random
import re
from collections import Counter

import pytest

from casebook.llm import decontamination, queries
from casebook.sources.local import from_rows
from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    read_documents,
)
from tests.support import assert_same_rows, read_rows, rows


def make_benchmark_df(spark, items):
    return from_rows(spark, items, "item_id long, text string")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def count_ngrams(words: list[str], ngram_size: int) -> Counter:
    return Counter(
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    )


def brute_force(docs, items, ngram_size: int, threshold: float) -> dict[tuple, float]:
    ngrams_per_item = [count_ngrams(terms(text), ngram_size) for _, text in items]
    item_frequency = Counter(
        ngram for item_ngrams in ngrams_per_item for ngram in item_ngrams
    )

    def sum_idf_weights(ngrams: Counter) -> float:
        return sum(
            math.log1p(len(items) / item_frequency[ngram])
            for ngram in ngrams.elements()
        )

    def compute_similarity(window_ngrams: Counter, item_ngrams: Counter) -> float:
        unmatched_weight = (window_ngrams - item_ngrams).total() * math.log1p(
            len(items)
        )
        return sum_idf_weights(window_ngrams & item_ngrams) / (
            sum_idf_weights(item_ngrams) + unmatched_weight
        )

    max_similarities = {}
    for doc_id, text in docs:
        for (item_id, item), item_ngrams in zip(items, ngrams_per_item):
            words, window_size = terms(text), len(terms(item))
            windows = (
                words[i : i + window_size]
                for i in range(max(len(words) - window_size, 0) + 1)
            )
            max_similarities[doc_id, item_id] = max(
                compute_similarity(count_ngrams(window, ngram_size), item_ngrams)
                for window in windows
            )
    return {
        pair: similarity
        for pair, similarity in max_similarities.items()
        if similarity >= threshold
    }


def make_contaminated_docs(seed: int, items: list[tuple], n_docs: int) -> list[tuple]:
    rng, docs = random.Random(seed), []
    for doc_id in range(n_docs):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(3)] = generate_text(
                doc_id, rng.randrange(3), 6
            ).split()
        prefix, suffix = (
            generate_text(rng.random(), rng.choice([0, 1, 20]), 6) for _ in "ab"
        )
        docs.append((doc_id, f"{prefix} {' '.join(words)} {suffix}"))
    return docs


def test_flags_only_contaminated_sample_documents(spark, sample):
    benchmark_rows = read_rows(sample, "benchmark")
    items = [(row["item_id"], " ".join(terms(row["text"]))) for row in benchmark_rows]
    expected = []
    for doc_id, text in read_documents(sample):
        normalized_text = " ".join(terms(text))
        matched_ids = sorted(
            item_id for item_id, item in items if item in normalized_text
        )
        expected.append(
            (doc_id, bool(matched_ids), matched_ids, float(bool(matched_ids)))
        )
    assert sum(row[1] for row in expected) > 10
    assert_same_rows(queries.benchmark_leaks(spark, sample), expected)


def test_leaks_and_similarities_match_brute_force_at_max_radius(spark):
    items = [
        (i, f"which of these is {generate_text(i, 10 + 3 * (i % 4), 6)}")
        for i in range(8)
    ]
    docs = make_contaminated_docs(1, items, 80)
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, docs), make_benchmark_df(spark, items), 3, 0.55, 64
    )
    expected = brute_force(docs, items, 3, 0.55)
    assert 30 < len(expected) < len(docs)
    assert {row[:2]: row[2] for row in rows(leaks_df)} == pytest.approx(
        expected, abs=1e-5
    )


def test_index_finds_all_fingerprints_within_radius(spark):
    items = [(i, generate_text(i, 40)) for i in range(10)]
    docs = [
        (i, f"{generate_text(i % 10, 39 - i // 10)} {generate_text(-i, 1 + i // 10)}")
        for i in range(1, 200)
    ]

    def collect_leaks(radius: int) -> list[tuple]:
        tables = make_documents_df(spark, docs), make_benchmark_df(spark, items)
        return rows(decontamination.find_leaks(*tables, threshold=0.2, radius=radius))

    all_leaks = collect_leaks(64)
    assert len(all_leaks) == len(docs) and {14, 15} <= {row[3] for row in all_leaks}
    assert_same_rows(collect_leaks(14), [row for row in all_leaks if row[3] <= 14])


def test_handles_edge_cases_in_documents_and_benchmark(spark, either_size):
    passage = generate_text(1, 30)
    items = [
        (1, passage),
        (1, passage),
        (2, passage.upper()),
        (None, generate_text(2, 20)),
    ]
    items += [(3, "Rare pair"), (4, None), (5, " ... "), (1, generate_text(3, 20))]
    contaminated_docs = [
        (10, f"{generate_text(4, 30_000)} ({passage.title().replace(' ', ',\n')})"),
        *[(None, f"{generate_text(2, 20)} and so on")] * 2,
        (-9, "a RARE, pair"),
        (11, generate_text(3, 19)),
    ]
    clean_docs = [
        (12, generate_text(1, 15)),
        (13, "rare"),
        (14, " ".join(reversed(passage.split()))),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS + contaminated_docs + clean_docs)
    decontaminated_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, items)
    )
    assert decontaminated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        decontaminated_df.select("doc_id", "text"), EDGE_CASE_DOCS + clean_docs
    )


def test_leak_reports_window_offsets_and_all_item_ids(spark):
    docs_df = make_documents_df(
        spark, [(1, f"three words first {generate_text(1, 30)} last")] * 2
    )
    benchmark_df = make_benchmark_df(
        spark, [(7, generate_text(1, 30)), (None, generate_text(1, 30))]
    )
    expected = [(1, item_id, 1.0, 0, 3, 33) for item_id in (7, None)]
    assert_same_rows(decontamination.find_leaks(docs_df, benchmark_df), expected)


def test_detects_edited_and_templated_items_by_default(spark, either_size):
    # Synthetic leaks: items with one word changed or with their instruction truncated.
    instruction = generate_text(1000, 11)
    items = [(i, f"{instruction} {generate_text(i, 34)}") for i in range(60)]
    docs = [
        (i, f"{generate_text(2000 + i, 7)} {item.split(maxsplit=7)[7]}")
        for i, item in items[:30]
    ]
    items += [(i, generate_text(i, 50)) for i in range(60, 63)]
    for words in (item.split() for _, item in items[60:]):
        for position in range(5, 45):
            docs.append(
                (
                    len(docs),
                    " ".join([*words[:position], "changed", *words[position + 1 :]]),
                )
            )
    clean_docs = [(-1, f"{instruction} {generate_text(3000, 34)}")]

    expected = brute_force(docs + clean_docs, items, 5, 0.8)
    assert len(expected) == len(docs)
    tables = make_documents_df(spark, docs + clean_docs), make_benchmark_df(
        spark, items
    )
    actual = {row[:2]: row[2] for row in rows(decontamination.find_leaks(*tables))}
    assert actual == pytest.approx(expected, abs=1e-5)
    assert_same_rows(
        decontamination.drop_contaminated(*tables).select("doc_id", "text"), clean_docs
    )
