"""Detect PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns with validation find the standard formats. A character-level tagger, trained on
labelled spans, also runs on every text and adds what they miss: an address with "at" and "dot"
spelt out, a phone number without its country code, or a card number with a mistyped digit.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from casebook.llm import corpus, tagger
from casebook.llm.tagger import OUTSIDE_TAG, Span, Tagger
from casebook.sources.workspace import checkpoint

PII_TYPES = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = TAGS = range(1, len(PII_TYPES) + 1)

# Maximum number of labelled training spans per PII type. Also caps the non-PII snippets.
EXAMPLES_PER_TYPE = 2000

# The lookbehinds keep matching linear by skipping starts that must fail if the previous one did.
_PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    CARD: r"[0-9](?:[ -]?[0-9])++",
    PHONE: r"\+[0-9][ ().0-9-]+[0-9]",
}
_COMPILED_PATTERNS = {tag: regex.compile(pattern) for tag, pattern in _PATTERNS.items()}

# Valid digit counts for each numeric PII type.
_DIGIT_COUNT_RANGES = {IP: range(4, 13), CARD: range(12, 20), PHONE: range(9, 16)}

# Alternative formats of the same value, as (pattern, replacements) pairs.
_OBFUSCATION_RULES = {
    EMAIL: [
        ("@", ("[at]", " [at] ", "(at)", " (at) ", " @ ")),
        (r"\.(?=\w+$)", ("[dot]", " dot ")),
    ],
    IP: [(r"\.", ("[.]",))],
    CARD: [(r"(\d{4})[ -]?(?=\d)", (r"\1 ", r"\1-", r"\1"))],
    PHONE: [(r"^\+\d{1,3}\D", ("",)), ("[()]", ("",)), ("[ -]", ("-", ".", " "))],
}

# Templates for negative examples with digits or brackets. `9` is a digit, `f` a hex digit.
_NON_PII_TEMPLATES = (
    *(
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "999999",
        "9.9",
        "9.9.9",
        "99.99",
        "9,999,999",
        "99%",
    ),
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99:99",
        "9999-9999",
        "(9999)",
        "[99]",
        "+99",
    ),
    *("9999-99-99 99:99", "9 99 9 99 99 9", "$999.99", "(f)", "@ffff"),
    *("f" * 16, "f" * 32, "f" * 40),
)

_CONTEXT_LENGTH = 64
_BATCH_SIZE = 48
_MIN_EMAIL_LENGTH = 7

_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches per type; different types may overlap."""
    return [
        Span(*match.span(), tag)
        for tag, pattern in _COMPILED_PATTERNS.items()
        if tag != EMAIL or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(tag, match[0])
    ]


def find_personal_data(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by start and then in `PII_TYPES` order.

    A span has a `kind`, code point offsets `start` and `end` (exclusive), and a `by_pattern` flag.
    All regex spans are kept. Tagger spans are added if they overlap no regex span and are
    plausible for their type: an email contains an "at", and a number is a standalone token with
    roughly the right digit count. Without a model, only the regexes run. No shuffle is required.

    Null or empty text has no spans. Every row is scanned, including those with null or duplicate
    ids. Empty input returns no rows, and other columns are ignored.
    """
    return corpus.map_texts(
        corpus.select_texts(docs),
        lambda texts: [_detect_spans(texts, model)],
        _SPANS_SCHEMA,
    )


def redact(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """Return each row's `doc_id` and `text`, with PII replaced by placeholders like `<email>`."""

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        texts_with_spans = zip(
            texts.to_pylist(), _detect_spans(texts, model).to_pylist()
        )
        return [
            pa.array(
                [
                    "".join(_iter_redacted_segments(text, spans))
                    for text, spans in texts_with_spans
                ],
                pa.string(),
            )
        ]

    return corpus.map_texts(corpus.select_texts(docs), redact_batch, "text string")


def label_by_patterns(docs: DataFrame) -> DataFrame:
    """Return each `text` with its regex `spans`, as weak labels for an unlabelled corpus."""
    texts_df = docs.select(corpus.text().alias("copy"), corpus.text().alias("text"))
    labelled_df = corpus.map_texts(
        texts_df, lambda texts: [_detect_spans(texts, None)], _SPANS_SCHEMA
    )
    return labelled_df.toDF("text", "spans")


def fit(
    labelled_df: DataFrame, examples_per_type: int = EXAMPLES_PER_TYPE, **train_kwargs
) -> Tagger | None:
    """Train a tagger on rows of `text` and `spans` (`kind`, `start`, `end`).

    Samples by hash up to `examples_per_type` distinct spans per PII type, and as many snippets
    from texts without spans. Each training window inserts a PII value (often obfuscated) or a
    non-PII number into a snippet, so the tagger generalizes beyond a single pattern.
    `train_kwargs` are passed to `tagger.train`. Returns None if there are no spans.
    """
    start_expr = (
        f"int(pmod(xxhash64(text), greatest(length(text) - {_CONTEXT_LENGTH}, 1))) + 1"
    )
    negatives_expr = f"array(('plain' AS kind, substring(text, {start_expr}, {_CONTEXT_LENGTH}) AS example))"
    span_text_expr = f"substring(text, int(s.start + 1), int(least(s.end - s.start, {_CONTEXT_LENGTH})))"
    positives_expr = (
        f"transform(spans, s -> (s.kind AS kind, {span_text_expr} AS example))"
    )
    examples_df = labelled_df.selectExpr(
        f"inline(if(size(spans) > 0, {positives_expr}, {negatives_expr}))"
    )
    examples_df = checkpoint(examples_df.filter("example != ''").distinct())
    examples_by_type = {}
    for kind in ("plain", *PII_TYPES):
        candidates_df = examples_df.filter(examples_df.kind == kind).orderBy(
            xxhash64("example")
        )
        if sample := candidates_df.take(examples_per_type):
            examples_by_type[kind] = [row.example for row in sample]
    snippets = examples_by_type.pop("plain", [""])
    values = {
        TAGS[PII_TYPES.index(kind)]: examples
        for kind, examples in examples_by_type.items()
    }
    return train_pii_tagger(values, snippets, **train_kwargs) if values else None


def train_pii_tagger(
    values: dict[int, Sequence[str]], snippets: Sequence[str], **train_kwargs
) -> Tagger:
    """Train a tagger on each tag's example `values`, inserted into non-PII text snippets."""

    def sample_batch(generator: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        rng = Random(generator.random())
        texts, tags = zip(
            *(
                _generate_training_window(values, snippets, rng)
                for _ in range(_BATCH_SIZE)
            )
        )
        return (
            tagger.encode_symbols("".join(texts)).reshape(_BATCH_SIZE, -1).T,
            np.array(tags).T,
        )

    return tagger.train(sample_batch, len(TAGS) + 1, **train_kwargs)


def _generate_training_window(
    values: dict[int, Sequence[str]], snippets: Sequence[str], rng: Random
) -> tuple[str, list[int]]:
    """Build a tagged window that interleaves random-length snippets with PII and non-PII values."""
    text, tags = "", []
    while len(text) < _CONTEXT_LENGTH:
        tag = rng.choice([OUTSIDE_TAG, OUTSIDE_TAG, *values])
        value = (
            _obfuscate_value(tag, rng.choice(values[tag]), rng)
            if tag
            else _generate_non_pii_value(rng)
        )
        context = rng.choice(snippets)[rng.randrange(_CONTEXT_LENGTH) :][
            : rng.randrange(_CONTEXT_LENGTH)
        ]
        opening_punct = rng.choice(["", "", "", "", '"', "("])
        closing_punct = rng.choice(["", "", *'.,!")'])
        prefix = context + rng.choice("    \n") + opening_punct
        if len(text + prefix + value) > _CONTEXT_LENGTH:
            value = ""
        text += prefix + value + closing_punct + rng.choice("    \n")
        tags += (
            [OUTSIDE_TAG] * len(prefix)
            + [tag] * len(value)
            + [OUTSIDE_TAG] * (len(closing_punct) + 1)
        )
    return text[:_CONTEXT_LENGTH], tags[:_CONTEXT_LENGTH]


def _obfuscate_value(tag: int, value: str, rng: Random) -> str:
    for pattern, replacements in _OBFUSCATION_RULES[tag]:
        if rng.random() < 0.4:
            value = re.sub(pattern, rng.choice(replacements), value)
    return value


def _generate_non_pii_value(rng: Random) -> str:
    return re.sub(
        "f", lambda _: rng.choice("0123456789abcdef"), rng.choice(_NON_PII_TEMPLATES)
    )


def _is_valid(tag: int, value: str) -> bool:
    if tag == EMAIL:
        return True
    if tag == IP:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = _extract_digits(value)
    if len(digits) not in _DIGIT_COUNT_RANGES[tag]:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return tag == PHONE or (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _detect_spans(texts: pa.Array, model: Tagger | None) -> pa.Array:
    strings = texts.to_pylist()
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    predictions = model.spans(strings) if model else repeat(())
    results = []
    for text, is_candidate, tagger_spans in zip(strings, candidate_mask, predictions):
        pattern_spans = sorted(find_pattern_spans(text)) if is_candidate else []
        by_pattern = dict.fromkeys(pattern_spans, True) | dict.fromkeys(
            _filter_tagger_spans(text, pattern_spans, tagger_spans), False
        )
        sorted_spans = sorted(by_pattern, key=lambda span: (span.start, span.tag))
        results.append(
            [
                (PII_TYPES[s.tag - 1], s.start, s.end, by_pattern[s])
                for s in sorted_spans
            ]
        )
    return pa.array(results, pa.list_(_SPAN_TYPE))


def _filter_tagger_spans(
    text: str, pattern_spans: list[Span], tagger_spans: Sequence[Span]
) -> Iterator[Span]:
    """Expand tagger spans to word boundaries and yield the plausible ones.

    Spans that overlap `pattern_spans`, which must be sorted, are dropped.
    """
    prefix_max_end = list(
        accumulate((span.end for span in pattern_spans), max, initial=0)
    )
    prev_end = 0
    for start, end, tag in tagger_spans:
        if start < prev_end:
            continue
        while start > prev_end and text[start - 1 : start + 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        prev_end = end
        if prefix_max_end[
            bisect_left(pattern_spans, (end,))
        ] <= start and _is_plausible(tag, text[start:end]):
            yield Span(start, end, tag)


def _is_plausible(tag: int, value: str) -> bool:
    if tag == EMAIL:
        return len(value) >= _MIN_EMAIL_LENGTH and bool(
            re.search(r"(?i).(@|\Wat\W).", value)
        )
    return len(_extract_digits(value)) in _DIGIT_COUNT_RANGES[tag] and not any(
        map(str.isalpha, value)
    )


def _iter_redacted_segments(text: str, spans: list[dict]) -> Iterator[str]:
    prev_end = 0
    for span in spans:
        if span["end"] > prev_end:
            yield f"{text[prev_end : span['start']]}<{span['kind']}>"
            prev_end = span["end"]
    yield text[prev_end:]
