"""Vectorised string kernels that run on Arrow batches inside Spark tasks.

Spark has no built-in Unicode normalisation, so this is the only cleaning step outside the JVM.
A kernel maps an array of non-null strings to an array of the same length.
"""

import string
from collections.abc import Callable, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Kernel = Callable[[pa.Array], pa.Array]

WHITESPACE = "\t\n\v\f\r\x1c\x1d\x1e\x1f "
ALLOWED_CHARACTERS = string.ascii_letters + string.digits + "_" + WHITESPACE

_ASCII_BYTES = np.arange(256) < 128
_ALLOWED_BYTES = np.isin(np.arange(256), list(ALLOWED_CHARACTERS.encode()))


def map_distinct_values(
    batch: pa.Array, kernel: Kernel, missing_tokens: Sequence[str] = ()
) -> pa.Array:
    """Apply `kernel` once per distinct value in a batch. Nulls and missing tokens map to null."""
    encoded = batch.dictionary_encode()
    values = encoded.dictionary.cast(pa.string())
    indices = encoded.indices
    is_missing = pc.is_in(values, pa.array(missing_tokens, pa.string()))
    if is_missing.true_count:
        indices = pc.if_else(is_missing.take(indices), None, indices)
    return kernel(values).take(indices)


def unchanged(values: pa.Array) -> pa.Array:
    """Return the values unchanged, for columns that only need missing tokens set to null."""
    return values


def folded(values: pa.Array) -> pa.Array:
    """Apply NFKD normalisation and drop non-ASCII characters."""
    return _normalize_and_filter_bytes(values, _ASCII_BYTES)


def cleaned(values: pa.Array) -> pa.Array:
    """Apply NFKD normalisation and keep only ASCII letters, digits, underscores and whitespace."""
    return _normalize_and_filter_bytes(values, _ALLOWED_BYTES)


def filled(values: pa.Array) -> pa.Array:
    """Return whether each value is non-blank after cleaning."""
    return pc.not_equal(pc.ascii_trim(cleaned(values), WHITESPACE), "")


def items(values: pa.Array) -> pa.Array:
    """Split `a; b` or `1: a; 2: b` lists into cleaned, trimmed items. Empty items become null."""
    split_lists = pc.split_pattern(values, ";")
    unnumbered = pc.replace_substring_regex(split_lists.flatten(), r"^ *[0-9]+:", "")
    trimmed = pc.ascii_trim(cleaned(unnumbered), WHITESPACE)
    return pa.ListArray.from_arrays(
        split_lists.offsets, pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )


def years(values: pa.Array) -> pa.Array:
    """Clean and parse each value as `ddMMyyyy`. Return its year as a string, or null if invalid."""
    return pa.array(map(_parse_year, cleaned(values).to_pylist()), pa.string())


def _parse_year(day: str) -> str | None:
    if len(day) != 8 or not day.isdigit():
        return None
    try:
        return str(date(int(day[4:]), int(day[2:4]), int(day[:2])).year)
    except ValueError:
        return None


def _normalize_and_filter_bytes(
    values: pa.Array, allowed_bytes: np.ndarray
) -> pa.Array:
    """Apply NFKD normalisation, then filter the UTF-8 bytes of all values in one operation.

    Every byte of a non-ASCII character is above 127, so no partial characters are left behind.
    """
    if not len(values):
        return values
    _, offset_buffer, byte_buffer = pc.utf8_normalize(values, "NFKD").buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1)
    data = np.frombuffer(byte_buffer, np.uint8, offsets[-1])
    keep_mask = allowed_bytes[data]
    offset_shifts = np.flatnonzero(~keep_mask).searchsorted(offsets).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(values),
        pa.py_buffer(offsets - offset_shifts),
        pa.py_buffer(data[keep_mask]),
    )
