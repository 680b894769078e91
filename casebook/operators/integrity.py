"""Primary key, referential integrity and content checks for stored tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, NumericType

from casebook.functions.sql import quoted, text_literal
from casebook.operators.counting import count_by
from casebook.operators.joins import filter_by_keys
from casebook.operators.ordering import order_by_all_columns, top_k
from casebook.operators.profiling import column_name, count_cells, aggregate_and_unpivot
from casebook.sources.workspace import checkpoint


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Apply `union_by_name`, adding a leading `source_col` that names each row's source."""
    return union_by_name(
        df.selectExpr(f"{text_literal(name)} AS {quoted(source_col)}", "*")
        for name, df in dfs.items()
    )


def key_violations(frame: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate keys with their total and distinct row counts.

    Keys are counted on their own first, so only the violating rows are compared in full.
    """
    # Wrap the key in a struct for null-safe equality.
    wrapped = frame.selectExpr("*", f"struct({quoted(key)}) AS _key")
    invalid_keys = count_by(wrapped, ["_key"]).filter(
        f"n_rows > 1 OR _key.{quoted(key)} IS NULL"
    )
    invalid_rows = filter_by_keys(wrapped, "_key", checkpoint(invalid_keys))
    return (
        count_by(invalid_rows, frame.columns, name="_copies")
        .groupBy(key)
        .agg(expr("sum(_copies) AS n_rows"), expr("count(*) AS n_versions"))
    )


def check_relationships(
    parent: DataFrame,
    children: Mapping[str, tuple[DataFrame, str]],
    key: str,
    child_ids: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count orphans, childless parents and cardinality violations for each child table.

    `children` maps a name to a DataFrame and its cardinality, `1:1` or `1:N`. All tables are counted
    by key in a single aggregation, which avoids joins and scans the parent once.

    If `child_ids` gives each child's primary key, the same scan validates those too: `faulty_ids`
    and `faulty_parent_keys` count the child IDs and parent keys that are null or duplicated.
    """
    tables = [parent, *(child for child, _ in children.values())]
    if child_ids:
        keys = _union_keys_and_ids(tables, key, [child_ids[name] for name in children])
        grouped = keys.groupBy("is_id", "key", "id")
        is_null_key = "key IS NULL AND NOT is_id"
    else:
        keys = (
            df.selectExpr(f"{quoted(key)} AS key", f"{i} AS t")
            for i, df in enumerate(tables)
        )
        grouped = union_by_name(keys).groupBy("key")
        is_null_key = "key IS NULL"
    counts = grouped.agg(
        *(expr(f"count_if(t = {i}) AS n{i}") for i in range(len(tables)))
    )
    report_exprs = []
    for i, (name, (_, cardinality)) in enumerate(children.items(), start=1):
        if cardinality not in ("1:1", "1:N"):
            raise ValueError(f"Unknown cardinality for {name}: {cardinality}")
        is_orphan = f"key IS NOT NULL AND n0 = 0 AND n{i} > 0"
        is_matched = f"key IS NOT NULL AND n0 > 0 AND n{i} > 0"
        violates_cardinality = (
            f"n0 > 1 OR n{i} > 1" if cardinality == "1:1" else "n0 > 1"
        )
        primary_key_checks = f""",
            count_if(is_id AND n{i} > if(id IS NULL, 0, 1)) AS faulty_ids,
            count_if(n0 > if(key IS NULL, 0, 1)) AS faulty_parent_keys"""
        report_exprs.append(f"""struct(
                {text_literal(name)} AS child,
                '{cardinality}' AS cardinality,
                coalesce(sum(if({is_null_key}, n{i}, 0)), 0) AS null_key_rows,
                count_if({is_orphan}) AS orphan_keys,
                coalesce(sum(if({is_orphan}, n{i}, 0)), 0) AS orphan_rows,
                count_if(key IS NOT NULL AND n0 > 0 AND n{i} = 0) AS childless_keys,
                count_if({is_matched}) AS matched_keys,
                count_if({is_matched} AND ({violates_cardinality})) AS broken_keys
                {primary_key_checks if child_ids else ""})""")
    return counts.selectExpr(f"array({', '.join(report_exprs)}) AS links").selectExpr(
        "inline(links)"
    )


def first_rows_as_text(frame: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows, sorted by all columns, as `position` and a string array `cells`."""
    string_exprs = ", ".join(f"string({quoted(name)})" for name in frame.columns)
    return top_k(frame, order_by_all_columns(frame), n).selectExpr(
        "position", f"array({string_exprs}) AS cells"
    )


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-null and distinct counts, and min and max as strings, per table and column.

    Each table is scanned once, and only its distinct values and their counts are shuffled.
    """
    return union_with_source(
        {name: _compute_column_stats(df) for name, df in tables.items()}, "table_name"
    )


def _union_keys_and_ids(
    tables: Sequence[DataFrame], key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Union every table's `key` and every child's `id`, tagged with table index `t` (parent is 0).

    Primary keys are unique, so partial aggregation before the shuffle would only waste memory.
    """
    parent, *children = tables
    key_dfs = [parent.selectExpr("0 AS t", "false AS is_id", f"{quoted(key)} AS key")]
    for i, (child, id_col) in enumerate(zip(children, id_cols, strict=True), start=1):
        stack_expr = (
            f"stack(2, false, {quoted(key)}, NULL, true, NULL, {quoted(id_col)})"
        )
        key_dfs.append(
            child.selectExpr(f"{i} AS t", f"{stack_expr} AS (is_id, key, id)")
        )
    return union_by_name(key_dfs).repartition("key", "id")


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Compute each column's row, non-null and distinct counts, and its type-aware min and max.

    Uses a single wide aggregation, since a grouped min/max on strings would force every task to
    sort all its values.
    """
    row_count_expr = f"sum(if(position = {len(df.columns) + 1}, n_rows, 0))"
    agg_exprs = []
    for position, field in enumerate(df.schema, start=1):
        is_current_col = f"position = {position}"
        value = f"if({is_current_col}, value, NULL)"
        if isinstance(field.dataType, NumericType | DateType):
            value = f"cast({value} AS {field.dataType.simpleString()})"
        agg_exprs.append(
            f"coalesce({row_count_expr}, 0) AS n_rows, "
            f"coalesce(sum(if({is_current_col}, n_rows, 0)), 0) AS n_filled, "
            f"count_if({is_current_col}) AS n_distinct, "
            f"string(min({value})) AS min_value, string(max({value})) AS max_value"
        )
    stats = aggregate_and_unpivot(_distinct(df), agg_exprs)
    return stats.select(column_name(df.columns), "*").drop("position")


def _distinct(df: DataFrame) -> DataFrame:
    """Return value counts per column, with a trailing constant column for the total row count."""
    with_constant = df.selectExpr("*", "'' AS _every_row")
    return count_cells(with_constant, with_constant.columns)
