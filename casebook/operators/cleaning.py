"""DataFrame-level text cleaning, row filtering and type casting."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from casebook.functions import kernels
from casebook.functions.parsing import (
    parse_date,
    parse_double,
    parse_integer,
    parse_long,
)
from casebook.functions.sql import quoted
from casebook.functions.text import contains_any

# String parser for each supported target type.
PARSERS = {
    DateType(): parse_date,
    IntegerType(): parse_integer,
    LongType(): parse_long,
    DoubleType(): parse_double,
}


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def clean_columns(
    df: DataFrame,
    text: Iterable[str] | None = None,
    *,
    lists: Iterable[str] = (),
    filled: Iterable[str] = (),
    verbatim: Iterable[str] = (),
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Clean multiple columns of a batch or streaming DataFrame in one pass, without a shuffle.

    `missing_tokens` are first replaced with null in all specified columns. Then:

    - `text` columns (by default all string columns) are cleaned as in `clean_text`;
    - `lists` columns are split into arrays of cleaned, trimmed items;
    - `filled` columns become booleans indicating whether the cleaned value is non-blank;
    - `verbatim` columns are otherwise unchanged.

    Each distinct value is cleaned once per Arrow batch. This step blocks column pruning and
    predicate pushdown, so select and filter first.
    """
    transforms = (
        (text_columns(df) if text is None else text, kernels.cleaned, StringType()),
        (lists, kernels.items, ArrayType(StringType())),
        (filled, kernels.filled, BooleanType()),
        (verbatim, kernels.unchanged, StringType()),
    )
    kernel_by_column = {
        name: kernel for names, kernel, _ in transforms for name in names
    }
    type_by_kernel = {kernel: data_type for _, kernel, data_type in transforms}
    require_columns(df, kernel_by_column)
    schema = StructType(
        [
            StructField(
                field.name,
                type_by_kernel.get(kernel_by_column.get(field.name), field.dataType),
            )
            for field in df.schema
        ]
    )

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            columns = [
                (
                    kernels.map_distinct_values(
                        values, kernel_by_column[name], missing_tokens
                    )
                    if name in kernel_by_column
                    else values
                )
                for name, values in zip(names, batch.columns, strict=True)
            ]
            yield pa.record_batch(columns, names)

    return df.mapInArrow(clean_batches, schema)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a `ValueError` listing any `columns` that are missing from `df`."""
    present = set(df.columns)
    if missing := [name for name in columns if name not in present]:
        raise ValueError(f"The input lacks the columns {', '.join(missing)}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to their date or numeric types in `schema`; invalid values become null."""
    string_cols = set(text_columns(df))
    cast_exprs = {
        field.name: PARSERS[field.dataType](field.name)
        for field in schema
        if field.name in string_cols and field.dataType != StringType()
    }
    return df.withColumns(cast_exprs) if cast_exprs else df


def filter_matching(df: DataFrame, column: str, patterns: Iterable[str]) -> DataFrame:
    """Return the rows where `column` matches any of the regex `patterns`."""
    return df.filter(contains_any(column, patterns))


def drop_matching(df: DataFrame, column: str, patterns: Iterable[str]) -> DataFrame:
    """Return the exact complement of `filter_matching`, including rows where `column` is null."""
    return df.filter(~contains_any(column, patterns))
