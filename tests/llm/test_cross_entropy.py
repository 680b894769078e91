"""Test cross-entropy difference scoring against a pure-Python n-gram model."""

import math
from collections import Counter

import pytest

from casebook.llm import cross_entropy, queries
from casebook.plans.inputs import read
from casebook.sources.local import from_rows
from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, generate_text, words_of
from tests.support import rows

DOCS = EDGE_CASE_DOCS + [
    (doc_id, generate_text(doc_id, doc_id, 30 if doc_id % 2 else 300))
    for doc_id in range(80)
]


def brute_force(docs, target_ids: set, order: int, prior: float) -> list[tuple]:
    target_word_counts = Counter(
        word for i, text in docs if i in target_ids for word in words_of(text)
    )
    vocabulary = {word for word, count in target_word_counts.items() if count >= 2}
    doc_ngrams = []
    for _, text in docs:
        tokens = [
            "</s>",
            *(word if word in vocabulary else "?" for word in words_of(text)),
            "</s>",
        ]
        longest_ngrams = [
            tuple(tokens[max(i - order, 0) : i]) for i in range(2, len(tokens) + 1)
        ]
        doc_ngrams.append(
            (
                longest_ngrams,
                Counter(
                    ngram[n:] for ngram in longest_ngrams for n in range(len(ngram) + 1)
                ),
            )
        )
    models = Counter(), Counter()
    for (doc_id, _), (_, counts) in zip(docs, doc_ngrams):
        for model in models[doc_id not in target_ids :]:
            model.update(counts)

    def compute_loss(model: Counter, ngrams: list, held_out_counts: Counter) -> float:
        def get_scaled_count(ngram: tuple) -> float:
            return (model[ngram] - held_out_counts[ngram]) * models[0][()] / model[()]

        def get_probability(ngram: tuple) -> float:
            if len(ngram) == 1:
                return (get_scaled_count(ngram) + 1) / (
                    get_scaled_count(()) + len(vocabulary) + 2
                )
            return (get_scaled_count(ngram) + prior * get_probability(ngram[1:])) / (
                get_scaled_count(ngram[:-1]) + prior
            )

        return -sum(
            n * math.log2(get_probability(ngram))
            for ngram, n in Counter(ngrams).items()
        ) / len(ngrams)

    expected = []
    for (doc_id, _), (ngrams, counts) in zip(docs, doc_ngrams):
        target_loss = compute_loss(
            models[0], ngrams, counts if doc_id in target_ids else Counter()
        )
        corpus_loss = compute_loss(models[1], ngrams, counts)
        expected.append(
            (doc_id, len(ngrams), target_loss, corpus_loss, target_loss - corpus_loss)
        )
    return expected


def sort_scores(scores: list[tuple]) -> list[tuple]:
    return sorted(scores, key=lambda row: (str(row[:2]), row[2]))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_brute_force_regardless_of_partitioning(
    spark, as_if_large, monkeypatch, order
):
    monkeypatch.setattr("casebook.llm.blocks.MAX_DIRECT_BUCKETS", 20)
    target_ids = [-9, -9, -2, *range(1, 80, 2), 999]
    target_df = from_rows(spark, zip([*target_ids, None]), "doc_id long")
    scores_df = cross_entropy.score_documents(
        make_documents_df(spark, DOCS),
        target_df,
        order,
        prior=20,
        block_bytes=15_000 * order**2,
    )
    expected = brute_force(DOCS, set(target_ids), order, 20)
    assert sort_scores(rows(scores_df)) == [
        pytest.approx(row, abs=1e-9) for row in sort_scores(expected)
    ]


def test_scores_are_zero_for_empty_target(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    scores_df = cross_entropy.score_documents(docs_df, docs_df.limit(0))
    assert [row[2:] for row in rows(scores_df)] == [(1.0, 1.0, 0.0)] * len(
        EDGE_CASE_DOCS
    )


def test_held_out_high_quality_docs_score_lower_than_low_quality_docs(spark, sample):
    labels_df = read(spark, sample, "labels").filter(queries.is_held_out())
    scored_rows = rows(
        queries.quality_scores(spark, sample).join(labels_df, "doc_id")[
            "quality", "score"
        ]
    )
    good_scores, poor_scores = (
        [score for quality, score in scored_rows if quality == label]
        for label in (1, 0)
    )
    assert (
        sum(good < poor for good in good_scores for poor in poor_scores)
        > 0.85 * len(good_scores) * len(poor_scores)
        > 0
    )
