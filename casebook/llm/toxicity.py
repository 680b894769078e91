"""Score toxicity by comparing Kneser-Ney language models of toxic and non-toxic text.

Each word is encoded as a symbol. A word, its stem (prefix), or the word pair it ends gets its own
symbol if it is far more common in documents labelled toxic than in the others. All remaining words
map to one neutral symbol, so that topic and language are not mistaken for toxicity.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    log,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from casebook.llm import corpus
from casebook.llm.words import (
    Words,
    lengths_to_offsets,
    hash_pairs,
    hash_ngrams,
    split_terms,
)
from casebook.sources.workspace import checkpoint

# Training text budget per class, which bounds the size of the model.
TRAINING_BYTES = 32 << 20

THRESHOLD = 0.5
DISCOUNT = 0.75

# A term enters the vocabulary if its G statistic reaches `_MIN_EVIDENCE` (p < 0.0001) and its
# relative document frequency is at least `_MIN_RATIO` times as high in toxic as in non-toxic text.
_MIN_EVIDENCE = 15.1
_MIN_RATIO = 10

_STEM_BYTES = range(4, 9)
_BOUNDARY, _NEUTRAL, _FIRST_TERM = range(3)
_ROW_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the selected words, stems and word pairs, in ascending order of G statistic."""

    terms: pd.Index

    def __len__(self) -> int:
        return _FIRST_TERM + len(self.terms)

    def bigrams(self, words: Words) -> np.ndarray:
        """Encode the symbol bigram ending at each word as `previous * len(self) + current`."""
        codes, terms = _hash_terms(words)
        term_ids = (
            self.terms.get_indexer(terms.ravel()).reshape(terms.shape).max(axis=0)
        )
        term_ids, (pair_ends, pair_hashes) = term_ids[codes], _pairs(
            words, terms[0][codes]
        )
        term_ids[pair_ends] = np.maximum(
            term_ids[pair_ends], self.terms.get_indexer(pair_hashes)
        )
        symbols = np.where(term_ids < 0, _NEUTRAL, term_ids + _FIRST_TERM)
        previous = np.roll(symbols, 1)
        previous[words.first[:-1][words.counts > 0]] = _BOUNDARY
        return previous * len(self) + symbols


class KneserNey:
    """An interpolated Kneser-Ney bigram model per class, with a shared lowest-order distribution.

    Probability mass discounted from a class's bigram counts goes to its continuation counts, which
    in turn back off to the pooled continuation counts of both classes. A term that is rare or
    unseen in one class therefore still gets a probability from the pooled counts.
    """

    def __init__(self, size: int, bigrams: np.ndarray, counts: np.ndarray) -> None:
        """`counts` has a row for each class and a column for each of the distinct `bigrams`."""
        self._size = size
        self._bigrams = pd.Index(bigrams)
        previous, current = np.divmod(bigrams, size)
        pooled = _apply_discount(
            np.bincount(current, minlength=size), np.full(size, 1 / size)
        )
        self._classes = []
        for class_counts in counts:
            continuation = _apply_discount(
                np.bincount(current[class_counts > 0], minlength=size), pooled
            )
            context_counts = np.bincount(previous, class_counts, size)
            n_successors = np.bincount(previous[class_counts > 0], minlength=size)
            discounted = (
                np.maximum(class_counts - DISCOUNT, 0)
                / np.maximum(context_counts, 1)[previous]
            )
            backoff = np.where(
                context_counts > 0,
                DISCOUNT * n_successors / np.maximum(context_counts, 1),
                1,
            )
            self._classes.append((np.append(discounted, 0), backoff, continuation))

    def probabilities(self, bigrams: np.ndarray) -> list[np.ndarray]:
        """Return P(current symbol | previous symbol) for each bigram, as one array per class."""
        indices, (previous, current) = self._bigrams.get_indexer(bigrams), np.divmod(
            bigrams, self._size
        )
        return [
            discounted[indices] + backoff[previous] * continuation[current]
            for discounted, backoff, continuation in self._classes
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, with a logistic calibration of their log-likelihood ratio."""

    alphabet: Vocabulary
    language: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word toxic/non-toxic log-likelihood ratio; NaN if no words."""
        words = split_terms(texts)
        codes, bigrams = pd.factorize(self.alphabet.bigrams(words))
        p_nontoxic, p_toxic = self.language.probabilities(bigrams)
        sums = np.bincount(
            words.text_of, np.log(p_toxic / p_nontoxic)[codes], len(texts)
        )
        return sums / np.where(words.counts > 0, words.counts, np.nan)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. A text with no words scores 0."""
        return np.nan_to_num(
            _sigmoid(self.slope * self.log_ratios(texts) + self.intercept)
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Fit a model on the texts whose `doc_id` has a 0 or 1 in `label_col` of `labels`.

    Conflicting labels resolve to 1. A class with more than `training_bytes` of text is downsampled
    to that size by text hash. Exact and near duplicates count once, since they are not independent
    evidence. Counts are aggregated in Spark. If no feature separates the classes, all texts get the
    smoothed fraction of toxic labels, which is below the threshold when there are no labels.
    """
    labelled = corpus.build_label_lookup(labels, label_col).onto(
        corpus.select_texts(docs), "inner"
    )
    class_bytes = (
        labelled.groupBy("label")
        .agg(F.sum(octet_length("text") + _ROW_BYTES))
        .collect()
    )
    fractions = {True: 1.0, False: 1.0} | {
        label: min(training_bytes / n, 1.0) for label, n in class_bytes
    }
    examples = _sample_training_examples(labelled, fractions)
    vocab = Vocabulary(pd.Index(_select_discriminative_terms(examples)))

    def extract_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
        return vocab.bigrams(words), words.text_of

    bigrams, *counts = (
        _count_by_class(examples, extract_bigrams).toArrow().sort_by("key").columns
    )
    model = ToxicityModel(
        vocab, KneserNey(len(vocab), np.array(bigrams), np.array(counts))
    )

    def compute_log_ratios(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.log_ratios(texts))]

    scored = (
        corpus.map_texts(examples, compute_log_ratios, "ratio double")
        .dropna()
        .toArrow()
    )
    is_toxic, ratios = map(np.array, scored.sort_by("label").sort_by("ratio").columns)
    slope, intercept = _fit_logistic_regression(ratios, is_toxic)
    # Correct the intercept: sampling the classes at different rates scales the odds by their ratio.
    return replace(
        model,
        slope=slope,
        intercept=intercept - np.log(fractions[True] / fractions[False]),
    )


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` label, based only on its full text.

    Null or empty texts score 0. Rows with null or duplicate ids are scored like any other. Empty
    input returns no rows, and other columns are ignored.
    """
    scored = docs.select(corpus.doc_id(), _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the rows that score below the threshold, with all their columns. Requires no shuffle."""
    return docs.where(_score_column(docs, model) < THRESHOLD)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = corpus.chunk_batches([pa.record_batch({"text": texts})])
        scores = [broadcast_model.value.scores(chunk["text"]) for chunk in chunks]
        return pa.array(np.concatenate([[], *scores]))

    return toxicity(corpus.text())


def _sample_training_examples(
    labelled: DataFrame, fractions: dict[bool, float]
) -> DataFrame:
    """Sample each class by its fraction and deduplicate by MinHash. Return `label` and `text`."""
    fraction = when(col("label"), fractions[True]).otherwise(fractions[False])
    sample = labelled.where(
        shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53) < fraction
    )
    with_signatures = corpus.map_texts(
        sample.selectExpr("label", "text", "text AS example"),
        _min_shingle_hashes,
        "signature long",
    )
    deduplicated = with_signatures.groupBy("label", "signature").agg(
        F.min("example").alias("text")
    )
    return checkpoint(deduplicated.drop("signature"))


def _min_shingle_hashes(texts: pa.Array) -> list[pa.Array]:
    """Return each text's minimum five-word shingle hash, or its sum of word hashes if shorter."""
    words = split_terms(texts)
    hashes = words.hashes()
    starts = words.run_starts(5)
    signatures = np.diff(lengths_to_offsets(hashes.view(np.int64))[words.first])
    signatures[words.counts >= 5] = np.iinfo(np.int64).max
    np.minimum.at(
        signatures, words.text_of[starts], hash_ngrams(hashes, 5)[starts].view(np.int64)
    )
    return [pa.array(signatures)]


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the words, returning their codes and a hash matrix with a column per distinct word.

    The first row holds the word hashes, and each further row holds the hashes for one stem length.
    """
    codes, unique_hashes = pd.factorize(words.hashes())
    word_indices = np.empty(len(unique_hashes), np.int64)
    word_indices[codes] = np.arange(len(codes))
    unique_words = replace(
        words, starts=words.starts[word_indices], ends=words.ends[word_indices]
    )
    stems = np.array([unique_words.hashes(length) for length in _STEM_BYTES])
    return codes, np.vstack([unique_hashes, hash_pairs(stems, stems)]).view(np.int64)


def _pairs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the second word's index and the hash of each adjacent word pair within a text."""
    starts = words.run_starts(2)
    pair_hashes = hash_ngrams(hashes.view(np.uint64), 2)
    # Invert the bits so that a repeated short word does not collide with the hash of its stem.
    return starts + 1, ~pair_hashes[starts].view(np.int64)


def _select_discriminative_terms(examples: DataFrame) -> np.ndarray:
    """Select words, stems and word pairs that are significantly more common in toxic documents."""

    def extract_distinct_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
        codes, terms = _hash_terms(words)
        pair_ends, pair_hashes = _pairs(words, terms[0][codes])
        occurrences = {
            "term": np.append(terms[:, codes], pair_hashes),
            "text": np.append(
                np.tile(words.text_of, len(terms)), words.text_of[pair_ends]
            ),
        }
        return tuple(pd.DataFrame(occurrences).drop_duplicates().to_numpy().T)

    class_sizes = dict(examples.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.int64)
    class_counts = [
        (col("toxic"), class_sizes[True]),
        (col("ordinary"), class_sizes[False]),
    ]
    pooled_rate = (col("toxic") + col("ordinary")) / sum(class_sizes.values())
    g_statistic = sum(
        when(observed > 0, 2 * observed * log(observed / (size * rate))).otherwise(0)
        for doc_freq, size in class_counts
        for observed, rate in (
            (doc_freq, pooled_rate),
            (size - doc_freq, 1 - pooled_rate),
        )
    )
    toxic_rate, nontoxic_rate = (doc_freq / size for doc_freq, size in class_counts)
    is_discriminative = (g_statistic >= _MIN_EVIDENCE) & (
        toxic_rate >= _MIN_RATIO * nontoxic_rate
    )
    terms = _count_by_class(examples, extract_distinct_terms).where(is_discriminative)
    terms = terms.select("key", g_statistic.alias("evidence")).toArrow()
    return terms.sort_by("key").sort_by("evidence")["key"].to_numpy()


def _count_by_class(
    examples: DataFrame, extract_keys: Callable[[Words], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Count the occurrences of each `key` in non-toxic (`ordinary`) and `toxic` examples."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in corpus.chunk_batches(batches):
            keys, text_ids = extract_keys(split_terms(chunk["text"]))
            codes, unique_keys = pd.factorize(keys)
            bins = 2 * codes + chunk["label"].to_numpy(zero_copy_only=False)[text_ids]
            counts = np.bincount(bins, minlength=2 * len(unique_keys)).reshape(-1, 2)
            yield pa.record_batch(
                [unique_keys, *counts.T], ["key", "ordinary", "toxic"]
            )

    grouped = examples.mapInArrow(
        count_partition, "key long, ordinary long, toxic long"
    ).groupBy("key")
    return grouped.agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")
    )


def _apply_discount(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Apply absolute discounting to `counts`, interpolating with the `lower_order` distribution."""
    if not counts.any():
        return lower_order
    backoff_mass = DISCOUNT * np.count_nonzero(counts)
    return (
        np.maximum(counts - DISCOUNT, 0) + backoff_mass * lower_order
    ) / counts.sum()


def _fit_logistic_regression(
    ratios: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept. A small L2 penalty keeps them finite."""
    intercept = np.log((is_toxic.sum() + 0.5) / (len(is_toxic) - is_toxic.sum() + 1))
    if len(set(is_toxic)) < 2 or (scale := ratios.std()) < 1e-9:
        return 0.0, float(intercept)
    features = np.column_stack([ratios / scale, np.ones(len(ratios))])
    weights, penalty = np.array([0.0, intercept]), 1e-2

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_toxic, -1, 1) * (features @ weights)
        return np.logaddexp(0, margins).sum() + penalty / 2 * weights @ weights

    while True:
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probs - is_toxic) + penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights := weights - step) < 1e-9:
            return float(weights[0] / scale), float(weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
