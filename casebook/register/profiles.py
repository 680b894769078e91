"""Column profiles of the raw register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, year
from pyspark.sql.types import StructType

from casebook.functions import kernels
from casebook.functions.measures import percent
from casebook.functions.parsing import parse_date, parse_double
from casebook.functions.text import MISSING_TOKENS
from casebook.operators import profiling
from casebook.operators.cleaning import clean_columns, drop_matching
from casebook.operators.counting import weighted_mode
from casebook.operators.sketches import approx_distinct, hash_cleaned_cells
from casebook.register.prepare import (
    Terms,
    count_spellings,
    kept_rows,
    suspect_key,
    get_typed_rows,
)
from casebook.register.schema import (
    COLUMNS,
    DATE_COLUMNS,
    INTEGER_COLUMNS,
    KEY,
    LABEL_COLUMNS,
    REJECT_TERMS,
    TYPED_SCHEMA,
)
from casebook.sources.workspace import checkpoint

# Columns that look numeric but would lose their leading zeros if cast to numbers.
CODE_COLUMNS = (KEY, "co_imuno", *DATE_COLUMNS)

_HIGH_CARDINALITY_COLUMNS = (KEY, "ds_reacao_ea")


def text_profile(raw: DataFrame, reject_terms: Terms = REJECT_TERMS) -> DataFrame:
    """Compute the non-null count, distinct count and mode of each cleaned text column.

    High-cardinality columns are cleaned before their only shuffle. The others are aggregated
    first, so only their few distinct values need cleaning.
    """
    low_cardinality_columns = [
        name
        for name in COLUMNS
        if name not in (*INTEGER_COLUMNS, *_HIGH_CARDINALITY_COLUMNS)
    ]
    spellings = count_spellings(
        raw, low_cardinality_columns, reject_terms, keep_spelling=False
    )
    high_cardinality_df = kept_rows(
        raw.select(*_HIGH_CARDINALITY_COLUMNS), reject_terms=reject_terms
    )
    high_cardinality_df = high_cardinality_df.select(
        posexplode(array(*_HIGH_CARDINALITY_COLUMNS)).alias("place", "value")
    )
    cells = spellings.select("position", "cleaned", "n_rows").union(
        high_cardinality_df.dropna().selectExpr(
            f"place + {len(low_cardinality_columns) + 1}", "value", "1L"
        )
    )
    columns = [*low_cardinality_columns, *_HIGH_CARDINALITY_COLUMNS]
    schema_positions = ", ".join(str(COLUMNS.index(name) + 1) for name in columns)
    profile = profiling.describe_text(_merge(cells, col("cleaned")), columns)
    return profile.withColumn(
        "position", expr(f"element_at(array({schema_positions}), position)")
    )


def numeric_profile(raw: DataFrame, reject_terms: Terms = REJECT_TERMS) -> DataFrame:
    """Compute moments, min, max and exact quartiles of raw numbers, including implausible ones."""
    spellings = count_spellings(raw, INTEGER_COLUMNS, reject_terms)
    counts = spellings.withColumn("value", parse_double("spelling", exponent=False))
    return profiling.describe_numeric_counts(counts, INTEGER_COLUMNS)


def top_values(
    raw: DataFrame, k: int = 10, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Return the `k` most frequent values in each column of the cleaned register."""
    counts = _merge(
        count_spellings(raw, COLUMNS, reject_terms), _text_before_cast(COLUMNS)
    )
    return profiling.top_values(counts, COLUMNS, k)


def cast_failures(raw: DataFrame, reject_terms: Terms = REJECT_TERMS) -> DataFrame:
    """Report the values in each date and integer column that fail to cast and load as null."""
    target_schema = StructType(
        [TYPED_SCHEMA[name] for name in (*DATE_COLUMNS, *INTEGER_COLUMNS)]
    )
    spellings = count_spellings(raw, target_schema.names, reject_terms)
    counts = _merge(spellings, _text_before_cast(target_schema.names), "spelling")
    return profiling.cast_failures(counts, target_schema, shown="spelling")


def cleaning_collisions(raw: DataFrame) -> DataFrame:
    """Find cleaned values with multiple raw spellings in one column, including rejected rows."""
    return (
        count_spellings(raw, COLUMNS, reject_terms=())
        .groupBy("position", expr("cleaned AS cleaned_value"))
        .agg(
            expr("count(*) AS n_spellings"),
            expr("sum(n_rows) AS n_rows"),
            weighted_mode("spelling", "n_rows").alias("top_spelling"),
        )
        .filter("n_spellings > 1")
        .select(profiling.column_name(COLUMNS), "*")
        .drop("position")
    )


def completeness_by_state(
    raw: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Compute the fill rate of each column by notifying state and year."""
    with_group_keys = raw.withColumn("_key", suspect_key(reject_terms)).selectExpr(
        "*", "no_estado_notificacao AS _state", "dt_notificacao AS _day"
    )
    fill_flags = clean_columns(
        with_group_keys,
        ["_key", "_state", "_day"],
        filled=COLUMNS,
        missing_tokens=MISSING_TOKENS,
    )
    valid_rows = drop_matching(fill_flags, "_key", reject_terms).withColumn(
        "ano", year(parse_date("_day"))
    )
    measures = [f"count(*) AS n_rows, count_if({name}) AS n_filled" for name in COLUMNS]
    return profiling.aggregate_and_unpivot(
        valid_rows, measures, by=["_state", "ano"]
    ).select(
        expr("_state AS no_estado_notificacao"),
        "ano",
        profiling.column_name(COLUMNS),
        "n_rows",
        "n_filled",
        percent("n_filled", "n_rows").alias("percent_filled"),
    )


def approx_distinct_by_year(
    raw: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Estimate each cleaned column's distinct count by year, plus `unknown` and `all` periods."""
    with_group_keys = raw.withColumns(
        {"_key": suspect_key(reject_terms), "period": col("dt_notificacao")}
    )
    group_kernels = {"_key": kernels.cleaned, "period": kernels.years}
    hashed = hash_cleaned_cells(
        with_group_keys, COLUMNS, group_kernels, MISSING_TOKENS
    ).fillna("unknown", "period")
    return approx_distinct(
        drop_matching(hashed, "_key", reject_terms), COLUMNS, "period"
    )


def code_shapes(raw: DataFrame) -> DataFrame:
    """Profile key, code, date and number patterns, revealing corrupt keys without reject terms."""
    return profiling.profile_value_patterns(raw, (*CODE_COLUMNS, *INTEGER_COLUMNS))


def label_drift(raw: DataFrame) -> DataFrame:
    """Measure year-over-year distribution drift for each label column."""
    typed_rows = get_typed_rows(
        raw.select(suspect_key(), "dt_notificacao", *LABEL_COLUMNS)
    )
    with_year = typed_rows.withColumn("ano", year("dt_notificacao")).filter(
        "ano IS NOT NULL"
    )
    counts = profiling.count_cells(with_year, LABEL_COLUMNS, by=["ano"])
    return profiling.distribution_drift(checkpoint(counts), LABEL_COLUMNS, "ano")


def _text_before_cast(columns: Sequence[str]) -> Column:
    """Return the text that the load casts: raw for integer columns, otherwise cleaned."""
    integer_positions = ", ".join(
        str(columns.index(name) + 1) for name in INTEGER_COLUMNS
    )
    return expr(f"if(position IN ({integer_positions}), spelling, cleaned)")


def _merge(spellings: DataFrame, value: Column, *extra_keys: str) -> DataFrame:
    """Sum spelling counts by column position, `value` and any `extra_keys`."""
    grouped = spellings.groupBy("position", value.alias("value"), *extra_keys)
    return grouped.agg(expr("sum(n_rows) AS n_rows"))
