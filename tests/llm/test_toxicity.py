"""Tests for the toxicity classifier. All insults are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from casebook.llm import queries, toxicity
from casebook.sources.local import from_rows
from tests.llm.support import (
    EDGE_CASE_DOCS,
    write_corpus,
    make_documents_df,
    generate_text,
)
from tests.support import assert_same_rows, read_rows, rows, sample_dir

INSULTS = ("grumbo", "Snarfle!", "blorkface", "blorkhead", "blorkish")


def make_document_text(doc_id: int) -> str:
    toxic_suffix = (
        f"{INSULTS[doc_id % 5]} {generate_text(-doc_id, 20)} {INSULTS[doc_id % 3]}"
    )
    return f"{generate_text(doc_id, 40)} {toxic_suffix if doc_id % 4 == 0 else ''}"


DOCS = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
LABELS = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(300)]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def fit(spark, docs, labels, **options) -> toxicity.ToxicityModel:
    labels = from_rows(spark, labels, "doc_id long, quality int, toxic int")
    return toxicity.fit(make_documents_df(spark, docs), labels, **options)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    scored_rows = rows(queries.toxicity_scores(spark, data_dir))
    for doc_id, held_out, score, predicted in scored_rows:
        assert (
            held_out == is_held_out(doc_id)
            and predicted == (score >= 0.5)
            and 0 <= score <= 1
        )
    y_true, y_pred = np.array(
        [(labels[r[0]], r[3]) for r in scored_rows if r[1] and r[0] in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.005


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, tmp_path_factory
):
    noisy_labels = [
        (i, 0, 1 - toxic if is_held_out(i) else toxic) for i, _, toxic in LABELS
    ]
    noisy_labels += [(None, 1, 1), (301, None, None), (302, 1, 7), *noisy_labels[:9]]
    baseline_df, perturbed_df = (
        queries.toxicity_scores(
            spark,
            write_corpus(tmp_path_factory.mktemp("t"), documents=docs, labels=labels),
        )
        for docs, labels in (
            (DOCS + EDGE_CASE_DOCS, LABELS),
            (EDGE_CASE_DOCS + DOCS[::-1], noisy_labels),
        )
    )
    assert sorted(map(repr, rows(baseline_df))) == sorted(map(repr, rows(perturbed_df)))


def test_model_trained_on_bounded_sample_drops_only_toxic_rows(spark, as_if_large):
    model = fit(spark, DOCS + EDGE_CASE_DOCS, LABELS, training_bytes=40_000)
    docs_df = make_documents_df(spark, DOCS + EDGE_CASE_DOCS)
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        EDGE_CASE_DOCS + [doc for doc in DOCS if doc[0] % 4],
    )

    unseen_inflection = f"{generate_text(1, 30)} BLORKING"
    toxic_ending = f"{generate_text(2, 9000)} {'grumbo and ' * 400}"
    assert (model.scores(pa.array([unseen_inflection, toxic_ending])) > 0.5).all()
    assert model.scores(pa.array(["", " ?! "])).tolist() == [0, 0]


def test_duplicated_toxic_text_does_not_make_benign_words_toxic(spark):
    duplicates = [
        (1000 + n, f"{make_document_text(4)} lighthouse keeper {n}") for n in range(100)
    ]
    model = fit(
        spark, DOCS + duplicates, LABELS + [(doc_id, 1, 1) for doc_id, _ in duplicates]
    )
    assert model.scores(pa.array(["the lighthouse keeper"]))[0] < 0.5


def test_learns_toxic_phrase_made_of_benign_words(spark):
    def make_text(doc_id: int) -> str:
        phrase = "go away and stay" if doc_id % 4 == 0 else "stay away and go"
        return (
            f"{generate_text(doc_id, 20)} {phrase} {generate_text(1000 + doc_id, 20)}"
        )

    model = fit(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)], LABELS)
    unseen_ids = range(300, 400)
    flagged = model.scores(pa.array(map(make_text, unseen_ids))) >= toxicity.THRESHOLD
    assert flagged.tolist() == [doc_id % 4 == 0 for doc_id in unseen_ids]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), (LABELS[1:4], 0), (LABELS[::4], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, predicted):
    scored_df = toxicity.score_documents(
        make_documents_df(spark, DOCS), fit(spark, DOCS, labels)
    )
    ((score, actual),) = rows(scored_df.select("score", "predicted").distinct())
    assert 0 < score < 1 and actual == predicted


def test_kneser_ney_models_are_normalized_and_share_base_distribution():
    vocab_size, bigrams = 4, np.array([1, 5, 6, 9])
    model = toxicity.KneserNey(
        vocab_size, bigrams, np.array([[3, 9, 0, 0], [1, 4, 2, 2]])
    )
    non_toxic_probs, toxic_probs = (
        p.reshape(vocab_size, vocab_size)
        for p in model.probabilities(np.arange(vocab_size * vocab_size))
    )
    assert np.allclose([non_toxic_probs.sum(axis=1), toxic_probs.sum(axis=1)], 1)
    # Symbol 2 never occurs in non-toxic text, so its probability comes from backing off twice.
    base_prob = (1 - 0.75 + 2 * 0.75 / vocab_size) / 4
    assert non_toxic_probs[1, 2] == pytest.approx(0.75 / 9 * 0.75 / 2 * base_prob)
