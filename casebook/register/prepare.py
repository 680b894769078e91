"""Clean, filter and cast raw register rows.

The order matters. Missing-value tokens are detected before cleaning, which turns `N.A.` into `NA`.
Integers skip cleaning, which would turn `34.0` into `340`. Dates are parsed after cleaning has
removed their separators. Reject terms are matched against the cleaned key; null keys are retained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, when

from casebook.functions.text import (
    MISSING_TOKENS,
    clean_text,
    contains_any,
    may_contain_once_cleaned,
    null_if_missing,
)
from casebook.operators.cleaning import (
    clean_columns,
    cast_to_schema,
    drop_matching,
    filter_matching,
)
from casebook.operators.profiling import count_cells
from casebook.register.schema import (
    COLUMNS,
    INTEGER_COLUMNS,
    KEY,
    REJECT_TERMS,
    TYPED_SCHEMA,
)

Terms = Sequence[str]


def clean_rows(raw: DataFrame, lists: Sequence[str] = ()) -> DataFrame:
    """Clean the register columns present in `raw`, splitting those in `lists` into arrays."""
    scalar_columns = [
        name for name in raw.columns if name in COLUMNS and name not in lists
    ]
    return clean_columns(
        raw,
        [name for name in scalar_columns if name not in INTEGER_COLUMNS],
        lists=lists,
        verbatim=[name for name in scalar_columns if name in INTEGER_COLUMNS],
        missing_tokens=MISSING_TOKENS,
    )


def kept_rows(
    raw: DataFrame, lists: Sequence[str] = (), reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Apply `clean_rows` and drop rows with a corrupt key."""
    return drop_matching(clean_rows(raw, lists), KEY, reject_terms)


def get_typed_rows(
    raw: DataFrame, lists: Sequence[str] = (), reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Apply `kept_rows` and cast dates and integers to their declared types."""
    return cast_to_schema(kept_rows(raw, lists, reject_terms), TYPED_SCHEMA)


def suspect_key(reject_terms: Terms = REJECT_TERMS) -> Column:
    """Return the raw key if it may contain a reject term after cleaning, otherwise null.

    The result is aliased as the key column, to replace it in jobs that only use it to reject rows.
    """
    may_be_corrupt = (
        may_contain_once_cleaned(KEY, reject_terms) if reject_terms else lit(False)
    )
    return when(may_be_corrupt, expr(KEY)).alias(KEY)


def has_corrupt_key(reject_terms: Terms = REJECT_TERMS) -> Column:
    """Check whether a raw row is rejected for a corrupt key. The result is never null."""
    return contains_any(
        clean_text(suspect_key(reject_terms), MISSING_TOKENS), reject_terms
    )


def get_corrupt_rows(raw: DataFrame, reject_terms: Terms = REJECT_TERMS) -> DataFrame:
    """Return the rejected rows unmodified, with `cleaned_key` added as the first column."""
    candidates = raw.filter(may_contain_once_cleaned(KEY, reject_terms))
    with_key_copy = candidates.selectExpr(f"{KEY} AS cleaned_key", "*")
    cleaned = clean_columns(
        with_key_copy, ["cleaned_key"], missing_tokens=MISSING_TOKENS
    )
    return filter_matching(cleaned, "cleaned_key", reject_terms)


def tally(
    raw: DataFrame,
    columns: Sequence[str] = (),
    lists: Sequence[str] = (),
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Count valid rows (`n_rows`) and non-null keys (`n_keyed`) by the given columns, then cast.

    Rows are pre-aggregated by raw value, so the scan is a simple aggregation and each raw value
    is cleaned and parsed once. The same cleaned values can therefore appear in multiple rows.
    """
    counts = raw.groupBy(suspect_key(reject_terms), *columns, *lists).agg(
        expr("count(*) AS n_rows"), count(null_if_missing(KEY)).alias("n_keyed")
    )
    return get_typed_rows(counts, lists, reject_terms).drop(KEY)


def count_spellings(
    raw: DataFrame,
    columns: Sequence[str],
    reject_terms: Terms = REJECT_TERMS,
    keep_spelling: bool = True,
) -> DataFrame:
    """Count the non-missing values in valid rows by column `position` and raw `spelling`.

    `cleaned` holds the cleaned value. The same spelling can appear in multiple rows.
    """
    with_suspect_key = raw.withColumn("_suspect", suspect_key(reject_terms))
    counts = count_cells(with_suspect_key, columns, by=["_suspect"]).selectExpr(
        "_suspect",
        "position",
        *["value AS spelling"] * keep_spelling,
        "value AS cleaned",
        "n_rows",
    )
    cleaned = clean_columns(
        counts, ["_suspect", "cleaned"], missing_tokens=MISSING_TOKENS
    )
    valid_counts = drop_matching(cleaned, "_suspect", reject_terms)
    return valid_counts.filter("cleaned IS NOT NULL").drop("_suspect")


def explode_items(
    df: DataFrame, lists: Sequence[str], scalar_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode parallel arrays into one typed row per `position`, retaining the key.

    Shorter arrays are padded with nulls. Any `scalar_columns` are copied to each output row. If
    given, an outer explode preserves their values even when all arrays are empty.
    """
    parent_columns = [KEY, *scalar_columns]
    explode_function = "posexplode_outer" if scalar_columns else "posexplode"
    null_filled = df.selectExpr(
        *parent_columns, *(f"coalesce({name}, array()) AS {name}" for name in lists)
    )
    exploded = null_filled.selectExpr(
        *parent_columns,
        f"{explode_function}(arrays_zip({', '.join(lists)})) (place, item)",
    )
    numbered = exploded.selectExpr(
        *parent_columns, "coalesce(place, 0) + 1 AS position", "item.*"
    )
    return cast_to_schema(numbered, TYPED_SCHEMA)
