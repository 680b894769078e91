"""Frequency tables and cross-tabulations."""

from collections.abc import Iterable, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    collect_list,
    desc_nulls_last,
    expr,
    from_json,
    inline,
    map_from_entries,
    struct,
    to_json,
)
from pyspark.sql.types import LongType, StructField, StructType

from casebook.functions.measures import percent
from casebook.functions.sql import quoted
from casebook.operators.ordering import top_k, with_row_number
from casebook.sources.workspace import checkpoint


def count_by(
    df: DataFrame, keys: Sequence[str], counted: str | None = None, name: str = "n_rows"
) -> DataFrame:
    """Count rows, or non-null values of `counted`, per group. Null keys form their own group."""
    count_expr = expr(f"count({quoted(counted) if counted else '*'}) AS {quoted(name)}")
    return df.groupBy(*map(quoted, keys)).agg(count_expr)


def value_counts(
    df: DataFrame, column: str, drop_null: bool = True, name: str = "n_rows"
) -> DataFrame:
    """Count the occurrences of each value in `column`."""
    filtered = df.filter(f"{quoted(column)} IS NOT NULL") if drop_null else df
    return count_by(filtered, [column], name=name)


def frequency_order(value_col: str, count_col: str) -> list[Column]:
    """Return sort expressions for count descending, then value ascending, with nulls last."""
    return [desc_nulls_last(quoted(count_col)), asc_nulls_last(quoted(value_col))]


def rank_by_frequency(
    counts: DataFrame, value_col: str, count_col: str, k: int | None = None
) -> DataFrame:
    """Add each value's frequency rank as `position`, keeping only the top `k` if given."""
    order = frequency_order(value_col, count_col)
    return with_row_number(counts, order) if k is None else top_k(counts, order, k)


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    value_col = quoted(value_col)
    count_col = quoted(count_col)
    return expr(
        f"min(if({value_col} IS NULL, NULL, struct(-{count_col}, {value_col} AS value))).value"
    )


def share_by(df: DataFrame, column: str, count_col: str, share_col: str) -> DataFrame:
    """Return the row count and percentage of total rows for each value, including null."""
    counts = value_counts(df, column, drop_null=False, name=count_col)
    return counts.withColumn(
        share_col, percent(count_col, counts.agg(F.sum(count_col)).scalar())
    )


def roll_up_small_groups(
    groups: DataFrame, keys: Sequence[str], count_col: str, min_count: int
) -> DataFrame:
    """Sum `count_col` by `keys`, rolling up groups below `min_count` from the last key to the first.

    In both the input and the result, `n_keys` is the number of keys a row retains; the rest are
    null. Every row is counted in exactly one group, and only the fully rolled-up group can remain
    below `min_count`.
    """

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("n_keys", *map(quoted, keys)).agg(
            F.sum(quoted(count_col)).alias(count_col)
        )

    is_small = f"{quoted(count_col)} < {min_count}"
    for key_index, key in reversed(list(enumerate(keys))):
        rollup_exprs = {
            key: expr(f"if({is_small}, NULL, {quoted(key)})"),
            "n_keys": expr(f"if({is_small}, least({key_index}, n_keys), n_keys)"),
        }
        groups = sum_counts(groups).withColumns(rollup_exprs)
    return sum_counts(groups)


def pivot_counts(
    df: DataFrame,
    group_col: str,
    pivot_col: str,
    counted: str | None = None,
    values: Sequence[str | None] | None = None,
    fill: int | None = None,
) -> DataFrame:
    """Build a crosstab of counts, with one column per string value of `pivot_col`.

    If `values` is omitted, the pivot values are inferred from the data and sorted. Cells with no
    rows are set to `fill`, while cells whose `counted` values are all null are 0.
    """
    counts = count_by(df, [group_col, pivot_col], counted, "_n")
    return pivot_cells(
        checkpoint(counts) if values is None else counts,
        group_col,
        pivot_col,
        "_n",
        values,
        fill,
    )


def pivot_cells(
    counts: DataFrame,
    group_col: str,
    pivot_col: str,
    count_col: str,
    values: Sequence[str | None] | None = None,
    fill: int | None = None,
) -> DataFrame:
    """Pivot pre-aggregated counts into the wide format described in `pivot_counts`.

    Each group's counts are collected into a map, which is then parsed as a struct. This keeps the
    number of expressions in the query plan constant for any number of pivot values.
    """
    if values is None:
        label_rows = counts.select(quoted(pivot_col)).distinct().collect()
        values = sorted(
            (label for (label,) in label_rows),
            key=lambda label: (label is not None, label),
        )
    if not values:
        return counts.select(quoted(group_col)).distinct()
    # Pivot values may be long or differ only in case, so use their digests as field names.
    field_names = [
        "null" if label is None else sha256(label.encode()).hexdigest()
        for label in values
    ]
    field_expr = expr(f"coalesce(sha2({quoted(pivot_col)}, 256), 'null') AS _field")
    sums = counts.groupBy(quoted(group_col), field_expr).agg(
        F.sum(quoted(count_col)).alias("_n")
    )
    map_expr = map_from_entries(collect_list(struct("_field", "_n")))
    count_maps = sums.groupBy(quoted(group_col)).agg(map_expr.alias("_map"))
    schema = StructType([StructField(name, LongType()) for name in field_names])
    pivoted = count_maps.select(
        quoted(group_col), inline(array(from_json(to_json("_map"), schema)))
    )
    filled = pivoted if fill is None else pivoted.fillna(fill, field_names)
    return filled.toDF(group_col, *column_names(values, taken=[group_col]))


def column_names(labels: Iterable[str | None], taken: Iterable[str] = ()) -> list[str]:
    """Return a case-insensitively unique column name per label, suffixing collisions `_2`, `_3`..."""
    used, names = {name.lower() for name in taken}, []
    for label in labels:
        base_name = "null" if label is None else label or "empty"
        name, suffix = base_name, 1
        while name.lower() in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name.lower())
        names.append(name)
    return names
