"""Detect license texts and notices: find candidates by winnowing, verify by banded alignment."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from casebook.llm import corpus
from casebook.llm.license_templates import TEMPLATES
from casebook.llm.words import Words, lengths_to_offsets, hash_ngrams, split_terms

# Any `GRAM_WORDS + WINNOW_GRAMS - 1` consecutive template words contain at least one fingerprint.
GRAM_WORDS = 3
WINNOW_GRAMS = 2

# Templates are broadcast to every executor, so their total size is capped.
MAX_TEMPLATE_BYTES = 64 << 20

_MATCH, _MISMATCH, _GAP = 2, -1, -1

_MATCHES_SCHEMA = (
    "matches array<struct<license string, coverage double, start long, end long>>"
)
_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class _Template:
    license: str
    words: np.ndarray
    required: list[range]


class _Match(NamedTuple):
    matched_words: int
    coverage: float
    license: str
    first_word: int
    last_word: int


class LicenseScanner:
    """License matcher using an inverted index from winnowed fingerprints to template positions."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_coverage: float = 0.75,
        band: int = 12,
    ) -> None:
        if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
            raise ValueError("Too many templates for one scan; split them into several")
        self._min_coverage = min_coverage
        self._band = band
        self._templates, postings = [], defaultdict(list)
        for template_idx, (license_id, text) in enumerate(templates):
            segments = split_terms(pa.array(text.replace("}", "{").split("{")))
            word_hashes = segments.hashes()
            segment_starts = segments.first.tolist()
            if len(word_hashes) < GRAM_WORDS:
                raise ValueError(
                    f"A template of {license_id} has under {GRAM_WORDS} words"
                )
            required_ranges = list(
                filter(None, map(range, segment_starts[1::2], segment_starts[2::2]))
            )
            self._templates.append(_Template(license_id, word_hashes, required_ranges))
            ngram_hashes = hash_ngrams(word_hashes, GRAM_WORDS)
            for position in winnow(ngram_hashes, WINNOW_GRAMS):
                postings[ngram_hashes[position]].append((template_idx, position))
        self._fingerprints = pd.Index(postings, np.uint64)
        self._postings = list(postings.values())

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches. Every n-gram is looked up; only the index must be small."""
        words = split_terms(texts)
        word_hashes = words.hashes()
        ngram_starts = words.run_starts(GRAM_WORDS)
        posting_ids = self._fingerprints.get_indexer(
            hash_ngrams(word_hashes, GRAM_WORDS)[ngram_starts]
        )
        seeds_by_text = defaultdict(set)
        for start, posting_id in zip(
            ngram_starts[posting_ids >= 0].tolist(),
            posting_ids[posting_ids >= 0].tolist(),
        ):
            text_idx = words.text_of[start]
            text_pos = start - int(words.first[text_idx])
            seeds_by_text[text_idx].update(
                (template_idx, text_pos - template_pos)
                for template_idx, template_pos in self._postings[posting_id]
            )
        results = [[] for _ in range(len(texts))]
        for text_idx, seeds in seeds_by_text.items():
            text_hashes = word_hashes[words.first[text_idx] : words.first[text_idx + 1]]
            results[text_idx] = _to_char_offsets(
                _drop_overlapping_matches(self._matches(text_hashes, seeds)),
                words,
                text_idx,
            )
        return pa.array(results, pa.list_(_MATCH_TYPE))

    def _matches(
        self, word_hashes: np.ndarray, seeds: set[tuple[int, int]]
    ) -> Iterator[_Match]:
        """Run banded alignment for each (template index, diagonal) seed and yield valid matches."""

        @cache
        def has_enough_overlap(template_idx: int) -> bool:
            template_hashes = self._templates[template_idx].words
            return np.isin(template_hashes, word_hashes).mean() >= self._min_coverage

        for template_idx, diagonal in seeds:
            template = self._templates[template_idx]
            # Most seeds are false positives, with too few template words in the text or the band.
            band_end = min(
                diagonal + len(template.words) + self._band, len(word_hashes)
            )
            max_matched_words = band_end - max(diagonal - self._band, 0)
            if max_matched_words / len(
                template.words
            ) < self._min_coverage or not has_enough_overlap(template_idx):
                continue
            in_band = _band_match_mask(
                template.words, word_hashes, diagonal, self._band
            ).any(axis=0)
            if np.count_nonzero(in_band) / len(template.words) < self._min_coverage:
                continue
            alignment = align(template.words, word_hashes, diagonal, self._band)
            coverage = len(alignment) / len(template.words)
            has_required_words = all(
                _is_contiguous_match(word_range, alignment)
                for word_range in template.required
            )
            if has_required_words and coverage >= self._min_coverage:
                positions = alignment.values()
                yield _Match(
                    len(alignment),
                    coverage,
                    template.license,
                    min(positions),
                    max(positions),
                )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.75,
    band: int = 12,
) -> DataFrame:
    """Return each row's `doc_id`, distinct `licenses`, and `matches` ordered by position.

    A match contains the `license`, the `coverage` (fraction of template words matched), and its
    span in code points from `start` to `end` (exclusive). Matching ignores case, punctuation and
    line breaks, and tolerates insertions or deletions that shift the text by up to `band` words.
    Overlaps are resolved by most matched words, then highest coverage, then last license by name.
    `templates` are (license, text) pairs as in `license_templates`: full texts, opening excerpts
    and notices. Coverage and span refer to the selected template. No shuffle is required.

    Null or empty text produces empty lists. Every row is scanned, including those with null or
    duplicate ids. Empty input returns no rows, and other columns are ignored.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(templates, min_coverage, band)
    )
    matches_df = corpus.map_texts(
        corpus.select_texts(docs),
        lambda texts: [scanner.value.scan(texts)],
        _MATCHES_SCHEMA,
    )
    return matches_df.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


def winnow(hashes: np.ndarray, window: int) -> list[int]:
    """Return the positions of each window's rightmost minimum hash (Schleimer et al., 2003)."""
    window = min(window, len(hashes))
    offsets_from_right = sliding_window_view(hashes, window)[:, ::-1].argmin(axis=1)
    return np.unique(
        np.arange(len(offsets_from_right)) + window - 1 - offsets_from_right
    ).tolist()


def align(
    template: Sequence, text: Sequence, diagonal: int, band: int
) -> dict[int, int]:
    """Compute the best Smith-Waterman local alignment within `band` of a diagonal.

    Returns a mapping from template position to text position for each matched word.
    """
    template, text = (
        np.asarray(list(x) if isinstance(x, str) else x) for x in (template, text)
    )
    match_mask = _band_match_mask(template, text, diagonal, band).T
    match_scores = np.where(match_mask, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(2 * band + 1)
    # Row `i + 1` is the band of template word `i`. The first row and the last column stay zero.
    scores = np.zeros((len(template) + 1, 2 * band + 2), np.int64)
    for prev_row, row, row_match_scores in zip(scores, scores[1:], match_scores):
        best_from_prev = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + _GAP), 0
        )
        row[:-1] = np.maximum.accumulate(best_from_prev - gap_penalties) + gap_penalties

    alignment, (i, k) = {}, divmod(int(scores[1:].argmax()), scores.shape[1])
    while score := scores[i + 1, k]:
        if score == scores[i, k] + match_scores[i, k]:
            if match_mask[i, k]:
                alignment[i] = i + diagonal - band + k
            i -= 1
        elif score == scores[i, k + 1] + _GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return dict(reversed(alignment.items()))


def _band_match_mask(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> np.ndarray:
    """Return a mask of the template words that match the text on each diagonal of the band."""
    positions = np.arange(diagonal - band, diagonal + len(template) + band)
    text_windows = sliding_window_view(text.take(positions, mode="clip"), len(template))
    in_bounds = sliding_window_view(
        (positions >= 0) & (positions < len(text)), len(template)
    )
    return (text_windows == template) & in_bounds


def _is_contiguous_match(word_range: range, alignment: dict[int, int]) -> bool:
    """Return whether a range of template words is fully matched with no insertions."""
    return (
        all(i in alignment for i in word_range)
        and alignment[word_range[-1]] - alignment[word_range[0]] == len(word_range) - 1
    )


def _drop_overlapping_matches(matches: Iterable[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(matches, reverse=True):
        if covered_positions.isdisjoint(
            positions := range(match.first_word, match.last_word + 1)
        ):
            covered_positions.update(positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def _to_char_offsets(matches: list[_Match], words: Words, text_idx: int) -> list[tuple]:
    """Convert word indices to code point offsets, which are unaffected by lowercasing."""
    if not matches:
        return []
    byte_offset = words.offsets[text_idx]
    word_offset = words.first[text_idx]
    char_offsets = lengths_to_offsets(
        words.data[byte_offset : words.offsets[text_idx + 1]] >> 6 != 0b10
    )
    return [
        (
            match.license,
            match.coverage,
            char_offsets[words.starts[word_offset + match.first_word] - byte_offset],
            char_offsets[words.ends[word_offset + match.last_word] - byte_offset],
        )
        for match in matches
    ]
