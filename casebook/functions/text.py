"""Cleaning and searching text columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    contains,
    expr,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

from casebook.functions import kernels
from casebook.functions.sql import as_column, quoted, text_literal

# Missing-value markers in delimited files, matched against the entire field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Listed explicitly because Java's `\s` does not match the separators U+001C to U+001F.
_WHITESPACE_CLASS = r"\x09-\x0D\x1C-\x20"
_PUNCTUATION_PATTERN = f"[^A-Za-z0-9_{_WHITESPACE_CLASS}]+"


def null_if_missing(column: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    if not tokens:
        return as_column(column)
    tokens_sql = ", ".join(map(text_literal, tokens))
    return expr(f"if({quoted(column)} IN ({tokens_sql}), NULL, {quoted(column)})")


def fold_ascii(text: Column | str) -> Column:
    """Apply NFKD and drop non-ASCII characters: `São` becomes `Sao`, `1ª` becomes `1a`."""
    return _apply_kernel(kernels.folded, text)


def strip_punctuation(text: Column | str) -> Column:
    """Remove all characters except ASCII letters, digits, underscores and whitespace."""
    return regexp_replace(as_column(text), _PUNCTUATION_PATTERN, "")


def clean_text(text: Column | str, missing_tokens: Sequence[str] = ()) -> Column:
    """Set `missing_tokens` to null, then apply `fold_ascii` and `strip_punctuation` in one step.

    Case and surrounding whitespace are preserved. If every character is removed, the result is an
    empty string rather than null.
    """
    return _apply_kernel(kernels.cleaned, text, missing_tokens)


def clean_latin1(text: Column | str) -> Column:
    """Apply the equivalent of `clean_text` to Latin-1-decoded text without leaving the JVM.

    Use this for one or two columns in a plan with no other Python step. For many columns,
    `clean_columns` is several times faster because it cleans each distinct value only once.
    """
    non_ascii = [chr(code) for code in range(0x80, 0x100)]
    char_map = dict(
        zip(non_ascii, kernels.cleaned(pa.array(non_ascii)).to_pylist(), strict=True)
    )
    one_to_one = {
        source: target for source, target in char_map.items() if len(target) == 1
    }
    folded = translate(
        as_column(text), "".join(one_to_one), "".join(one_to_one.values())
    )
    for source, target in char_map.items():
        if len(target) > 1:
            folded = replace(folded, lit(source), lit(target))
    return strip_punctuation(folded)


def clean_label(text: Column | str) -> Column:
    """Lowercase already-cleaned text and trim all leading and trailing whitespace."""
    return lower(btrim(as_column(text), lit(kernels.WHITESPACE)))


def normalize_label(text: Column | str) -> Column:
    """Lowercase text and trim surrounding spaces so that stored labels can be compared."""
    return lower(trim(as_column(text)))


def normalize_label_or_null(text: Column | str) -> Column:
    """Apply `normalize_label` and convert empty strings to null."""
    return nullif(normalize_label(text), lit(""))


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return contains_any(text, [f"[^{_WHITESPACE_CLASS}]"])


def item_count(column: str) -> Column:
    """Count the items in a raw `;`-delimited list, including empty ones; 0 if null or missing."""
    value = as_column(column).cast("string")
    delimiter_count = octet_length(value) - octet_length(replace(value, lit(";")))
    return when(~value.isin(*MISSING_TOKENS), delimiter_count + 1).otherwise(0)


def normalize_items(column: str) -> Column:
    """Drop nulls from an array column, then lowercase, deduplicate and sort its items."""
    return expr(
        f"sort_array(array_distinct(transform(array_compact({quoted(column)}), x -> lower(x))))"
    )


def words(text: Column | str) -> Column:
    """Split text on whitespace into lowercase tokens. Null returns an empty array."""
    return regexp_extract_all(lower(coalesce(as_column(text), lit(""))), lit(r"\S+"), 0)


def contains_any(
    text: Column | str, terms: Iterable[str], regex: bool = True
) -> Column:
    """Return whether the text contains any of `terms` (case-sensitive); false for null.

    Terms are trimmed first, and blank terms are ignored.
    """
    text = as_column(text)
    matches = [
        (rlike if regex and not _is_literal_pattern(term) else contains)(
            text, lit(term)
        )
        for term in _trim_terms(terms)
    ]
    return coalesce(reduce(or_, matches), lit(False)) if matches else lit(False)


def may_contain_once_cleaned(column: str, terms: Iterable[str]) -> Column:
    """Build a cheap prefilter on raw text that is true whenever the cleaned text matches a term.

    Non-ASCII text always passes. Cleaning only removes characters from ASCII text, so a literal
    term can match only if all its characters are already present; regex terms are tested with
    punctuation stripped. This discards nearly every row inside the JVM, leaving few to clean.
    """
    col_sql = quoted(column)
    predicates = [f"octet_length({col_sql}) != char_length({col_sql})"]
    for term in _trim_terms(terms):
        char_checks = [
            f"contains({col_sql}, {text_literal(char)})" for char in dict.fromkeys(term)
        ]
        regex_check = f"regexp_replace({col_sql}, r'{_PUNCTUATION_PATTERN}', '') RLIKE {text_literal(term)}"
        predicates.append(
            " AND ".join(char_checks) if _is_literal_pattern(term) else regex_check
        )
    return expr(" OR ".join(predicates))


def _trim_terms(terms: Iterable[str]) -> list[str]:
    return [term.strip() for term in terms if term.strip()]


def _is_literal_pattern(term: str) -> bool:
    """Return whether a term can safely be matched as a literal instead of a regex."""
    return set(term) <= set(kernels.ALLOWED_CHARACTERS)


def _apply_kernel(
    kernel: kernels.Kernel, text: Column | str, tokens: Sequence[str] = ()
) -> Column:
    def normalise(batch: pa.Array) -> pa.Array:
        return kernels.map_distinct_values(batch, kernel, tokens)

    return arrow_udf(normalise, StringType())(as_column(text))
