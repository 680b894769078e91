"""Row numbering, ranking and running totals that never sort a whole table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, get, row_number, spark_partition_id

from casebook.functions.sql import array_literal, quoted
from casebook.sources.workspace import checkpoint

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def order_by_all_columns(df: DataFrame) -> list[Column]:
    """Return ascending, nulls-last sort expressions for all columns, from left to right."""
    return [asc_nulls_last(quoted(name)) for name in df.columns]


def sort_into_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into evenly sized range partitions (slices), numbered in order by the `_slice` column.

    Ties are broken by source partition ID, so large groups of duplicates are also spread out. Spark
    samples the range boundaries; checkpointing ensures that all readers see the same ones.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return checkpoint(
        sorted_df.drop("_origin").withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, name: str = "position"
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1.

    Rows are numbered within each slice; only one count per slice is collected to compute offsets.
    """
    sliced_df = sort_into_slices(df, order_by)
    return number_sliced_rows(
        sliced_df, dict(sliced_df.groupBy(SLICE_COLUMN).count().collect()), name
    )


def number_sliced_rows(
    sliced_df: DataFrame, slice_sizes: Mapping[int, int], name: str
) -> DataFrame:
    """Number rows from 1 in their existing order, given the row count of each non-empty slice."""
    offsets = accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=1,
    )
    # The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
    index_in_slice = F.expr(f"monotonically_increasing_id() & {(1 << 33) - 1}")
    offset = get(array_literal(offsets, "bigint"), SLICE_COLUMN)
    return sliced_df.withColumn(name, offset + index_in_slice).drop(SLICE_COLUMN)


def with_surrogate_key(df: DataFrame, name: str, order_by: SortOrder = ()) -> DataFrame:
    """Prepend a gapless surrogate key. Ties are broken on all columns for a deterministic result."""
    numbered = with_row_number(df, [*order_by, *order_by_all_columns(df)], name)
    return numbered.selectExpr(*map(quoted, [name, *df.columns]))


def preview(df: DataFrame, n: int = 10, order_by: SortOrder = ()) -> DataFrame:
    """Return the first `n` rows by `order_by`, or `n` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top `k` rows with their rank as `position`. Each task emits at most `k` rows."""
    position = row_number().over(Window.orderBy(*order_by))
    return preview(df, k, order_by).withColumn("position", position)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their rank as `position`.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")


def last_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the last row per key by the columns or SQL expressions in `order_by`, nulls first.

    Uses an aggregate rather than a window, which allows partial aggregation and supports streaming.
    """
    return _select_row_per_key(df, key, "max", order_by, count_as)


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Return the first row per key by the columns or SQL expressions in `order_by`, nulls last."""
    nulls_last = [term for expr in order_by for term in (f"isnull({expr})", expr)]
    return _select_row_per_key(df, key, "min", nulls_last, count_as)


def _select_row_per_key(
    df: DataFrame,
    key: str,
    agg_func: str,
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    """Select one row per key by comparing structs, sort fields first, so no value is shuffled twice."""
    value_cols = [name for name in df.columns if name != key]
    fields = [
        quoted(term) if term in value_cols else f"{term} AS _{i}"
        for i, term in enumerate(order_by)
    ]
    fields += [quoted(name) for name in value_cols if name not in order_by]
    aggregated = df.groupBy(key).agg(
        F.expr(f"{agg_func}(struct({', '.join(fields)})) AS _row"),
        F.expr("count(*) AS _rows"),
    )
    count_exprs = [f"_rows AS {quoted(count_as)}"] if count_as else []
    return aggregated.selectExpr(
        quoted(key), *(f"_row.{quoted(name)}" for name in value_cols), *count_exprs
    )
