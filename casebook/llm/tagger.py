"""A character-level bidirectional LSTM with a linear-chain CRF on top, in NumPy.

Inference runs on every character of a corpus, so the network is small and uses the softsign
activation `x / (1 + |x|)`, which is much cheaper than tanh. Arrays are laid out as
(time, direction, feature, window), so that each step works on long contiguous rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from casebook.llm.words import lengths_to_offsets

OUTSIDE_TAG = 0

# Texts are processed in sliding windows of `STRIDE + OVERLAP` characters.
STRIDE = 256
OVERLAP = 48

# ASCII letters are lowercased, all digits map to zero, and all non-ASCII characters share one
# symbol. Texts are padded with line feeds on both sides.
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_SYMBOLS = np.frombuffer(bytes(range(129)).lower().translate(_DIGITS_TO_ZERO), np.uint8)
_PADDING = ord("\n")

_WINDOWS_PER_BATCH = 1024
_FLOAT = np.float32


class Span(NamedTuple):
    """A range of code points from `start` to `end` (exclusive) with a single tag."""

    start: int
    end: int
    tag: int


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to its input symbol id."""
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip")


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF model weights. Gates are ordered input, forget, output, candidate."""

    embedding: np.ndarray  # feature, symbol
    recurrence: np.ndarray  # direction, gate, (hidden, embedded, 1)
    readout: np.ndarray  # direction, tag, hidden
    bias: np.ndarray  # tag, 1
    transitions: np.ndarray  # tag, next tag

    @classmethod
    def untrained(
        cls, tags: int, hidden: int, embedded: int, random: np.random.Generator
    ) -> "Tagger":
        """Initialize random weights, with forget gate biases that span a range of time scales."""
        recurrence = random.normal(0, 0.4, (2, 4 * hidden, hidden + embedded + 1))
        recurrence[:, hidden : 2 * hidden, -1] = np.linspace(0, 6, hidden)
        weights = (
            random.normal(0, 0.1, (embedded, len(_SYMBOLS))),
            recurrence,
            random.normal(0, 0.4, (2, tags, hidden)),
            np.zeros((tags, 1)),
            np.zeros((tags, tags)),
        )
        return cls(*(weight.astype(_FLOAT) for weight in weights))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text's highest-scoring tag sequence.

        Scores from overlapping windows are blended, weighting each window most where it has the
        most context. Viterbi decoding of those scores is optimal for the whole text, so spans can
        cross window boundaries. Texts are tagged independently.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        offsets = (
            STRIDE * lengths_to_offsets(-(-(lengths + OVERLAP) // STRIDE)) + OVERLAP
        )
        stream = np.full(offsets[-1], _PADDING, np.uint8)
        is_text = np.zeros(offsets[-1], bool)
        for text, offset in zip(texts, offsets.tolist()):
            stream[offset : offset + len(text)] = encode_symbols(text)
            is_text[offset : offset + len(text)] = True

        positions, scores = map(np.concatenate, zip(*self._open_places(stream)))
        positions, scores = positions[is_text[positions]], scores[is_text[positions]]
        tags = self._best_tags(positions, scores)
        positions = positions[tags != OUTSIDE_TAG]
        tags = tags[tags != OUTSIDE_TAG]
        run_starts = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | (np.diff(tags, prepend=0) != 0)
        )
        text_ids = offsets.searchsorted(positions[run_starts], "right") - 1
        starts = positions[run_starts] - offsets[text_ids]
        sizes = np.diff(run_starts, append=len(positions))
        spans_by_text = [[] for _ in texts]
        span_rows = np.column_stack(
            [text_ids, starts, starts + sizes, tags[run_starts]]
        )
        for text_id, *span in span_rows.tolist():
            spans_by_text[text_id].append(Span(*span))
        return spans_by_text

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute the emission score of each tag at each (time, window) of `symbols`.

        If `cache` is given, each step's activations are appended to it for backpropagation.
        """
        n_steps, n_windows = symbols.shape
        hidden = self.readout.shape[2]
        dtype = self.bias.dtype
        inputs = np.zeros((2, self.recurrence.shape[2], n_windows), dtype)
        inputs[:, -1] = 1
        state = inputs[:, :hidden]
        cell = np.zeros((2, hidden, n_windows), dtype)
        scores = np.tile(self.bias, (n_steps, 1, n_windows))
        for step in range(n_steps):
            for direction, time in enumerate((step, ~step)):
                self.embedding.take(
                    symbols[time], 1, inputs[direction, hidden:-1], "wrap"
                )
            gates = _softsign(self.recurrence @ inputs).reshape(2, 4, hidden, n_windows)
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            if cache is not None:
                step_inputs = inputs.copy(), cell.copy()
            cell *= gates[:, 1]
            cell += gates[:, 0] * gates[:, 3]
            cell_activation = _softsign(cell)
            np.multiply(gates[:, 2], cell_activation, out=state)
            forward, backward = self.readout @ state
            scores[step] += forward
            scores[~step] += backward
            if cache is not None:
                cache.append((*step_inputs, gates, cell_activation))
        return scores

    def gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the loss on tagged (time, window) symbols and its gradient for each weight array.

        The loss is the CRF negative log-likelihood plus a per-character cross-entropy. The second
        term makes scores confident on plain text, which lets `_open_places` prune more positions.
        """
        cache: list = []
        scores = self.emissions(symbols, cache)
        loss, d_scores, d_transitions = _crf_loss(scores, self.transitions, tags)
        per_char = _crf_loss(scores, np.zeros_like(self.transitions), tags)
        loss = loss + per_char[0]
        d_scores = d_scores + per_char[1]

        inputs, prev_cells, gates, cell_activations = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = gates.transpose(2, 0, 1, 3, 4)
        d_output = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_state = self.readout.transpose(0, 2, 1) @ d_output
        # Derivative of the cell state (the hidden state, for the output gate) with respect to each
        # gate's pre-activation.
        d_gates = np.stack(
            [
                candidate * _softsign_derivative(2 * input_gate - 1) / 2,
                prev_cells * _softsign_derivative(2 * forget_gate - 1) / 2,
                cell_activations * _softsign_derivative(2 * output_gate - 1) / 2,
                input_gate * _softsign_derivative(candidate),
            ],
            axis=2,
        )
        d_gates_flat = d_gates.reshape(len(inputs), 2, -1, symbols.shape[1])
        d_state_d_cell = output_gate * _softsign_derivative(cell_activations)
        hidden = prev_cells.shape[2]
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_state_next = 0
        for step in reversed(range(len(inputs))):
            d_state[step] += d_state_next
            d_cell = d_cell + d_state[step] * d_state_d_cell[step]
            d_gates[step] *= np.stack([d_cell, d_cell, d_state[step], d_cell], axis=1)
            d_inputs[step] = self.recurrence.transpose(0, 2, 1) @ d_gates_flat[step]
            d_cell = d_cell * forget_gate[step]
            d_state_next = d_inputs[step, :, :hidden]

        d_embedded = d_inputs[:, 0, hidden:-1] + d_inputs[::-1, 1, hidden:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), d_feature.ravel(), len(_SYMBOLS))
            for d_feature in d_embedded.transpose(1, 0, 2)
        ]
        return loss, [
            np.array(d_embedding),
            (d_gates_flat @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_output @ (output_gate * cell_activations).swapaxes(2, 3)).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _open_places(
        self, stream: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions that need Viterbi decoding, with their blended emission scores.

        A position is pruned if `OUTSIDE_TAG` leads by more than any two transitions can offset,
        because every optimal path must then use that tag there.
        """
        max_gain_in = (self.transitions - self.transitions[:, [OUTSIDE_TAG]]).max(
            axis=0
        )
        max_gain_out = (self.transitions - self.transitions[OUTSIDE_TAG]).max(axis=1)
        max_gain = (max_gain_in + max_gain_out)[1:, None]
        blend_weight = np.linspace(-1, 2, OVERLAP, dtype=_FLOAT).clip(0, 1)[
            :, None, None
        ]
        windows = sliding_window_view(stream, STRIDE + OVERLAP)[::STRIDE]
        last_tail = np.zeros((OVERLAP, len(self.bias), 1), _FLOAT)
        for batch in np.array_split(
            np.arange(len(windows)), len(windows) // _WINDOWS_PER_BATCH + 1
        ):
            symbols = windows[batch].T.astype(np.intp, "C")
            scores, tails = np.split(self.emissions(symbols), [STRIDE])
            prev_tails, last_tail = np.split(
                np.concatenate([last_tail, tails], axis=2), [-1], axis=2
            )
            scores[:OVERLAP] = (
                blend_weight * scores[:OVERLAP] + (1 - blend_weight) * prev_tails
            )
            window, time = np.nonzero(
                ((scores[:, 1:] + max_gain).max(axis=1) >= scores[:, OUTSIDE_TAG]).T
            )
            yield batch[window] * STRIDE + time, scores[time, :, window]

    def _best_tags(self, positions: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Viterbi-decode all runs of adjacent positions at once, each bounded by `OUTSIDE_TAG`."""
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        is_run_end = np.diff(positions, append=-2) != 1
        path_scores = scores.astype(np.float64)
        backpointers = np.zeros(scores.shape, np.int8)
        path_scores[run_starts] += self.transitions[OUTSIDE_TAG]
        idx = run_starts
        while len(idx := idx[~is_run_end[idx]] + 1):
            candidates = path_scores[idx - 1, :, None] + self.transitions
            backpointers[idx] = candidates.argmax(axis=1)
            path_scores[idx] += candidates.max(axis=1)

        tags = np.zeros(len(positions), np.int64)
        idx = np.flatnonzero(is_run_end)
        tags[idx] = (path_scores[idx] + self.transitions[:, OUTSIDE_TAG]).argmax(axis=1)
        while len(idx := idx[~is_run_end[idx - 1]] - 1):
            tags[idx] = backpointers[idx + 1, tags[idx + 1]]
        return tags


def train(
    sample_batch: Callable[[np.random.Generator], tuple[np.ndarray, np.ndarray]],
    tags: int,
    steps: int = 400,
    hidden: int = 12,
    embedded: int = 6,
    learning_rate: float = 0.06,
    seed: int = 0,
) -> Tagger:
    """Fit a tagger with Adam on batches of (time, window) symbols and their tags."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.untrained(tags, hidden, embedded, rng)
    params = list(vars(tagger).values())
    first_moments, second_moments = (
        [np.zeros_like(p) for p in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        gradients = tagger.gradients(*sample_batch(rng))[1]
        norm = np.sqrt(sum((g**2).sum() for g in gradients)) + 1e-12
        decay = min(1, 2 * (1 - step / steps) + 0.02)
        step_size = learning_rate * decay * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return tagger


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activation))


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood and its gradients with the forward-backward algorithm."""
    scores = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_trans = np.exp(transitions)
    alpha = np.empty_like(scores)
    beta = np.ones_like(scores)
    normalizers = np.empty_like(scores[:, :1])
    for time, exp_score in enumerate(exp_scores):
        unnormalized = exp_score * (exp_trans.T @ alpha[time - 1] if time else 1)
        normalizers[time] = unnormalized.sum(axis=0)
        alpha[time] = unnormalized / normalizers[time]
    exp_scores /= normalizers
    for time in reversed(range(1, len(scores))):
        beta[time - 1] = exp_trans @ (exp_scores[time] * beta[time])

    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    observed_counts = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_trans * (
        alpha[:-1] @ (exp_scores * beta)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return float(loss), alpha * beta - one_hot, expected_counts - observed_counts
