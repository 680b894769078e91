"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Fits two n-gram models with the same order, smoothing and vocabulary: one on the target documents,
one on all documents. Neither is pruned or collected: the counts stay partitioned in buckets, and
each block of the corpus fetches only the counts for its own n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, get, lit

from casebook.llm import corpus
from casebook.llm.blocks import BLOCK_BYTES, REQUEST_SCHEMA, BlockStore, Tally
from casebook.llm.words import (
    lengths_to_offsets,
    hash_pairs,
    segment_positions,
    split_words,
)
from casebook.sources.workspace import checkpoint

# The end-of-text and out-of-vocabulary tokens. The end-of-text token also serves as the context
# for a text's first word.
_END, _UNKNOWN = hash_pairs(np.zeros(2, np.uint64), np.arange(1, 3, dtype=np.uint64))

# Keeps the hash collision rate below one n-gram in 16 million.
_SPARE_BITS = 24

_BACKGROUND, _TARGET = 0, 1
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


def score_documents(
    docs_df: DataFrame,
    target_df: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 1000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each row's mean loss in bits per token under both models, and the difference.

    A lower `score` means a document is more similar to those whose `doc_id` is in `target_df`.

    Tokens are whitespace-separated words plus an end-of-text token, so an empty text has one token.
    The vocabulary is the words that occur at least `min_count` times in the target; both models map
    all others to one unknown token. Each order backs off to the next lower with a Dirichlet prior,
    `P(w | h) = (c(h w) + prior * P(w | shorter h)) / (c(h) + prior)`, and unigrams use add-one
    smoothing. Background counts are scaled down to the target size, so both models are smoothed
    equally. Scoring is leave-one-out: a row's own tokens are excluded from the counts, so target
    rows have no advantage. With an empty target, both models are uniform and all scores are zero.

    Null text is treated as empty. Duplicate rows are each counted and scored, and a null id never
    matches the target. Empty input returns no rows, and other columns are ignored.
    """
    if order < 1 or min_count < 1 or prior <= 0:
        raise ValueError("The order, the minimum count and the prior must be positive")
    target_lookup = corpus.build_label_lookup(
        target_df.withColumn("chosen", lit(1)), "chosen"
    )
    labelled_df = target_lookup.onto(corpus.select_texts(docs_df)).fillna(
        False, "label"
    )
    blocks = BlockStore(labelled_df, block_bytes)
    word_tally, ngram_tally = (
        blocks.tally(name, 2, _SPARE_BITS) for name in ("words", "grams")
    )

    def build_word_requests(block_id: int, rows: pa.RecordBatch) -> pa.Table:
        words = split_words(rows["text"])
        return word_tally.ask(block_id, words.hashes(), _is_target(rows)[words.text_of])

    def summarise_bucket(sums: np.ndarray) -> list[int]:
        in_vocab = sums[:, _TARGET] >= min_count
        return [
            int(in_vocab.sum()),
            *sums.sum(axis=0).tolist(),
            *sums[~in_vocab].sum(axis=0).tolist(),
        ]

    word_counts_df = checkpoint(
        word_tally.totals(
            blocks.map(build_word_requests, REQUEST_SCHEMA), summarise_bucket
        )
    )
    sum_exprs = (coalesce(F.sum(get("summary", i)), lit(0)) for i in range(5))
    n_vocab_words, *totals = word_counts_df.select(*sum_exprs).first()
    n_words, n_unknown = np.array(totals).reshape(2, 2)
    n_ends = np.array(labelled_df.select(count("*"), count_if("label")).first())
    model_stats = _ModelStats(
        word_tally,
        ngram_tally,
        order,
        min_count,
        prior,
        n_vocab_words + 2,
        n_words,
        n_unknown,
        n_ends,
    )

    word_responses_df = word_counts_df.filter("summary IS NULL")
    ngram_counts_df = ngram_tally.totals(
        blocks.join(word_responses_df, model_stats.ask_grams, REQUEST_SCHEMA)
    )
    scores_df = blocks.join(
        word_responses_df.union(ngram_counts_df), model_stats.score, _SCORE_SCHEMA
    )
    return scores_df.withColumn("score", expr("target_loss - background_loss"))


@dataclass(frozen=True)
class _ModelStats:
    """Model parameters and global totals shared by all blocks. Arrays hold one total per model."""

    words: Tally
    grams: Tally
    order: int
    min_count: int
    prior: float
    vocabulary_size: int
    n_words: np.ndarray
    n_unknown: np.ndarray
    n_ends: np.ndarray

    def ask_grams(
        self, block_id: int, rows: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        tokens = self._tokens(rows, responses)[0]
        keys, text_indices = tokens.longer_grams(self.order)
        return self.grams.ask(block_id, keys, _is_target(rows)[text_indices])

    def score(self, _: int, rows: pa.RecordBatch, responses: pa.Table) -> pa.Table:
        tokens, unigram_counts = self._tokens(rows, responses)
        ngram_counts = self.grams.look_up(responses, tokens.longer_grams(self.order)[0])
        ngrams = list(tokens.grams(self.order))
        doc_counts_by_order = [
            tokens.repeats_in_text(*order_ngrams) for order_ngrams in ngrams
        ]
        token_totals = self.n_words + self.n_ends
        losses = {}
        for loss_col, model in (
            ("target_loss", _TARGET),
            ("background_loss", _BACKGROUND),
        ):
            in_model = _is_target(rows) | (model == _BACKGROUND)
            scale = token_totals[_TARGET] / max(token_totals[model], 1)
            scaled_totals = scale * (token_totals[model] - in_model * tokens.lengths)
            in_model = in_model[tokens.text_of]
            remaining_counts = ngram_counts[model]
            scaled_counts = scale * (
                unigram_counts[model] - in_model * doc_counts_by_order[0]
            )
            probs = (scaled_counts + 1) / (scaled_totals + self.vocabulary_size)[
                tokens.text_of
            ]
            for (positions, _), doc_counts in zip(ngrams[1:], doc_counts_by_order[1:]):
                global_counts, remaining_counts = np.split(
                    remaining_counts, [len(positions)]
                )
                context_counts = scaled_counts[tokens.previous[positions]]
                scaled_counts[positions] = scale * (
                    global_counts - in_model[positions] * doc_counts
                )
                probs[positions] = (
                    scaled_counts[positions] + self.prior * probs[positions]
                ) / (context_counts + self.prior)
            losses[loss_col] = (
                np.bincount(tokens.text_of, -np.log2(probs)) / tokens.lengths
            )
        return pa.table(
            {"doc_id": rows["doc_id"], "n_tokens": tokens.lengths, **losses}
        )

    def _tokens(
        self, rows: pa.RecordBatch, responses: pa.Table
    ) -> tuple["_Tokens", np.ndarray]:
        """Return a block's tokens in the shared vocabulary and their unigram counts per model."""
        words = split_words(rows["text"])
        hashes = words.hashes()
        counts = self.words.look_up(responses, hashes)
        is_unknown = counts[_TARGET] < self.min_count
        hashes[is_unknown], counts[:, is_unknown] = _UNKNOWN, self.n_unknown[:, None]
        tokens = _Tokens(np.insert(hashes, words.first[1:], _END), words.counts + 1)
        return tokens, np.insert(counts, words.first[1:], self.n_ends[:, None], axis=1)


@dataclass(frozen=True)
class _Tokens:
    """Flattened token hashes for a batch of texts, with the token count of each text."""

    hashes: np.ndarray
    lengths: np.ndarray

    @cached_property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def previous(self) -> np.ndarray:
        """Index of each token's predecessor; a text's first token wraps around to its end token."""
        prev_indices = np.arange(len(self.hashes)) - 1
        offsets = lengths_to_offsets(self.lengths)
        prev_indices[offsets[:-1]] = offsets[1:] - 1
        return prev_indices

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams for each n up to `order`."""
        hashes = self.hashes
        local_positions = segment_positions(self.lengths)
        yield np.arange(len(hashes)), hashes
        for n in range(2, order + 1):
            hashes = hash_pairs(hashes[self.previous], self.hashes)
            positions = np.flatnonzero(local_positions >= n - 2)
            yield positions, hashes[positions]

    def longer_grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text index of every n-gram with two or more tokens."""
        positions, hashes = (
            np.concatenate(arrays)[len(self.hashes) :]
            for arrays in zip(*self.grams(order))
        )
        return hashes, self.text_of[positions]

    def repeats_in_text(self, positions: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram within its own text."""
        keys = hash_pairs(self.text_of[positions].view(np.uint64), hashes)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[inverse]


def _is_target(rows: pa.RecordBatch) -> np.ndarray:
    return rows["label"].to_numpy(zero_copy_only=False)
