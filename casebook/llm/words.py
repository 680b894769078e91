"""Tokenize a batch of texts and hash the words without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Word `i` is the range `starts[i]:ends[i]` of the UTF-8 `data`.

    Text `t` starts at byte `offsets[t]` and contains the words `first[t]:first[t + 1]`.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def first(self) -> np.ndarray:
        return self.starts.searchsorted(self.offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        if len(long_words := np.flatnonzero(lengths > 8)):
            n_chunks = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_chunks)
            chunk_offsets = 8 * (segment_positions(n_chunks) + 1)
            chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
            chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
            chunks = hash_pairs(chunk_offsets.view(np.uint64), chunks)
            hashes[long_words] += np.add.reduceat(chunks, n_chunks.cumsum() - n_chunks)
        return hash_pairs(lengths.view(np.uint64), hashes)

    def run_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - n + 1, 0))

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words, each followed by one space, and their offsets plus the end offset."""
        data = self.data.copy()
        keep_mask = ~_is_space(data)
        keep_mask[self.ends], data[self.ends] = True, ord(" ")
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def texts_without(self, remove_mask: np.ndarray) -> pa.Array:
        """Return the texts without the words in `remove_mask` and their trailing separators."""
        text_ends = self.offsets[1:] - 1
        stops = np.minimum(
            np.append(self.starts[1:], len(self.data)), text_ends[self.text_of]
        )
        toggles = np.zeros(len(self.data), bool)
        toggles[self.starts[remove_mask]] = True
        toggles[stops[remove_mask]] ^= True
        keep_mask = ~np.logical_xor.accumulate(toggles)
        keep_mask[text_ends] = False
        removed_bytes = np.diff(
            lengths_to_offsets(np.where(remove_mask, stops - self.starts, 0))[
                self.first
            ]
        )
        offsets = lengths_to_offsets(np.diff(self.offsets) - 1 - removed_bytes).astype(
            np.int32
        )
        buffers = map(pa.py_buffer, (offsets, self.data[keep_mask]))
        return pa.StringArray.from_buffers(len(self.counts), *buffers)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    data, offsets = _to_byte_buffer(texts)
    return _words_from_mask(data, offsets, ~_is_space(data))


def split_terms(texts: pa.Array) -> Words:
    """Lowercase texts and split on whitespace and ASCII, Latin-1, general or CJK punctuation."""
    data, offsets = _to_byte_buffer(pc.utf8_lower(texts))
    word_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] >> 1 == 0xE2 >> 1) & (data[1:] == 0x80))
    word_mask[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )
    return _words_from_mask(data, offsets, word_mask)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = left * _GOLDEN + right
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of `n` consecutive hashes by repeatedly doubling the window width."""
    width = 1
    while step := min(width, n - width):
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return concat_ranges(0, lengths)


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one byte buffer, each terminated by a line feed, and their offsets."""
    empty, line_feed = pa.array(["", "\n"], pa.large_string())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_string()), empty, line_feed
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    starts, ends = (
        np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, offsets, starts, ends)
