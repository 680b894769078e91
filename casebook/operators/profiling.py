"""Profiles of all columns of a table from one scan.

Most start from cell counts, the long table that `count_cells` gives: one row per `position` (the
column's place, from 1) and non-null `value`, with its `n_rows`. Tasks count their own cells before
the shuffle, and costly tests then run once per distinct value instead of once per cell.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    lit,
    nvl2,
    posexplode,
    regexp_replace,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from casebook.functions.parsing import parse_double, parse_long
from casebook.functions.sql import array_literal, quoted
from casebook.functions.text import MISSING_TOKENS, null_if_missing
from casebook.operators.cleaning import (
    PARSERS,
    clean_columns,
    cast_to_schema,
    text_columns,
)
from casebook.operators.counting import frequency_order, weighted_mode, count_by
from casebook.operators.ordering import top_k_per_group
from casebook.operators.quantiles import QUARTILES, describe_value_counts
from casebook.sources.local import from_rows
from casebook.sources.workspace import checkpoint

# `percentile_approx` misses a rank by at most one part in this many.
PERCENTILE_ACCURACY = 1000


def list_columns(frame: DataFrame) -> DataFrame:
    """The `position`, `column_name` and `data_type` of each column."""
    rows = [
        (i, f.name, f.dataType.simpleString())
        for i, f in enumerate(frame.schema, start=1)
    ]
    return from_rows(
        frame.sparkSession, rows, "position int, column_name string, data_type string"
    )


def column_name(columns: Sequence[str]) -> Column:
    """The `column_name` that belongs to a row's `position`."""
    return _lookup_by_position(columns).alias("column_name")


def describe(frame: DataFrame) -> DataFrame:
    """Every column of any table with its place, type, rows and filled values, from one scan.

    Numbers get their moments, extremes and exact quartiles. All other columns get their distinct
    values and the most frequent one as text, the smallest on a tie.
    """
    texts = ", ".join(f"string({quoted(name)})" for name in frame.columns)
    cells = frame.selectExpr(f"posexplode(array({texts})) AS (place, value)")
    cells = cells.selectExpr("place + 1 AS position", "value")
    counts = checkpoint(count_by(cells, cells.columns))
    sizes = counts.groupBy("position").agg(
        expr("sum(n_rows) AS n_rows"), expr("sum(nvl2(value, n_rows, 0)) AS n_filled")
    )
    numeric = [
        i for i, f in enumerate(frame.schema, 1) if isinstance(f.dataType, NumericType)
    ]
    is_number = col("position").isin(numeric)
    values = counts.filter("value IS NOT NULL")
    text = describe_text(values.filter(~is_number), frame.columns).filter(~is_number)
    numbers = values.filter(is_number).withColumn(
        "value", expr("try_cast(value AS DOUBLE)")
    )
    moments = describe_value_counts(
        numbers.filter("NOT isnan(value)"), "position"
    ).drop("n_values")
    described = list_columns(frame)
    for measures in (sizes, text.drop("column_name", "n_filled"), moments):
        described = described.join(measures, "position", "left")
    rest = (name for name in described.columns if name != "column_name")
    return described.fillna(0, ["n_rows", "n_filled"]).select("column_name", *rest)


def count_cells(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """The cell counts of `columns`, as text, optionally within the groups of `by`."""
    texts = ", ".join(f"string({quoted(name)})" for name in columns)
    cells = frame.selectExpr(
        *map(quoted, by), f"posexplode(array({texts})) AS (position, value)"
    )
    counts = count_by(cells.filter("value IS NOT NULL"), [*by, "position", "value"])
    return counts.withColumn("position", expr("position + 1"))


def aggregate_and_unpivot(
    frame: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate side by side, then turn the result on its side.

    `measures` has one SQL list of named aggregates for each column, and each list becomes a row
    with that `position`. An empty table still gives these rows unless it is grouped.
    """
    rows = ", ".join(
        f"struct({i} AS position, {sql})" for i, sql in enumerate(measures, start=1)
    )
    wide = frame.groupBy(*by).agg(expr(f"array({rows}) AS _columns"))
    return wide.selectExpr(*by, "inline(_columns)")


def null_report(
    frame: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Per column, the cells that are null or a missing token, and those blank once cleaned."""
    text = text_columns(frame)
    flags = clean_columns(frame, (), filled=text, missing_tokens=missing_tokens)
    measures = [
        f"count(*) AS n_rows, count(*) - count({quoted(name)}) AS n_null, "
        f"{f'count_if(NOT {quoted(name)})' if name in text else '0L'} AS n_blank"
        for name in frame.columns
    ]
    return aggregate_and_unpivot(flags, measures).select(
        column_name(frame.columns), "*", expr("n_null > 0 AS has_null")
    )


def describe_text(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """From cell counts: each column's values, distinct values and most frequent value."""
    return _aggregate_by_column(
        counts,
        columns,
        expr("sum(n_rows) AS n_filled"),
        expr("count(value) AS n_distinct"),
        weighted_mode("value", "n_rows").alias("top_value"),
        expr("nullif(max(n_rows), 0) AS top_count"),
    )


def top_values(counts: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """From cell counts: each column's `k` most frequent values."""
    named = counts.select(column_name(columns), "value", "n_rows")
    ranked = top_k_per_group(
        named, ["column_name"], frequency_order("value", "n_rows"), k
    )
    return ranked.select("column_name", "position", "value", "n_rows")


def profile_value_patterns(
    frame: DataFrame,
    columns: Sequence[str],
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """How each column's values are written: `9` stands for a digit and `a` for a run of letters.

    In a column of codes, dates or numbers, the rare shapes are the faults.
    """
    counts = count_cells(frame, columns).filter(
        null_if_missing("value", missing_tokens).isNotNull()
    )
    shape = regexp_replace(regexp_replace("value", "[0-9]", "9"), r"\p{L}+", "a")
    return counts.groupBy(column_name(columns), shape.alias("shape")).agg(
        expr("sum(n_rows) AS n_rows"), weighted_mode("value", "n_rows").alias("example")
    )


def distribution_drift(
    counts: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """From cell counts by an integer `period`: how far each column moved since the period before.

    `divergence` is Jensen and Shannon's, from 0 for equal shares to 1 for no value in common.
    `top_mover` is the value whose share changed most, by `change_points` percentage points. Every
    period with values has a row; the measures are null if the one before has none.
    """
    totals = counts.groupBy("position", period).agg(expr("sum(n_rows) AS total"))
    sides = f"stack(2, {period}, n_rows / total, 0D, {period} + 1, 0D, n_rows / total)"
    shares = (
        counts.join(totals, ["position", period])
        .selectExpr("position", "value", f"{sides} AS ({period}, now, before)")
        .groupBy("position", period, "value")
        .agg(expr("sum(now) AS now"), expr("sum(before) AS before"))
    )
    terms = (
        f"if({p} > 0, {p} * log2(2 * {p} / (now + before)), 0)"
        for p in ("now", "before")
    )
    mover = "struct(-abs(now - before), value AS top_mover, 100 * (now - before) AS change_points)"
    return (
        shares.groupBy(column_name(columns), period)
        .agg(
            expr(
                f"if(max(before) > 0, sum({' + '.join(terms)}) / 2, NULL) AS divergence"
            ),
            expr(f"if(max(before) > 0, min({mover}), NULL) AS mover"),
            expr("max(now) > 0 AS has_values"),
        )
        .filter("has_values")
        .select(
            "column_name",
            period,
            "divergence",
            "mover.top_mover",
            "mover.change_points",
        )
    )


def describe_numeric_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """From cell counts whose values are doubles: moments, extremes and exact quartiles."""
    described = describe_value_counts(counts.filter("value IS NOT NULL"), "position")
    complete = _column_positions(counts, columns).join(described, "position", "left")
    return complete.fillna({"n_values": 0}).select(
        column_name(columns), *described.columns[1:]
    )


def describe_numeric(
    frame: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Count, mean, sample deviation, extremes and quartiles of numeric columns.

    Exact quartiles are interpolated. Approximate ones are values of the column and need no sort.
    """
    numbers = [f"nanvl(double({quoted(name)}), NULL)" for name in columns]
    if exact:
        cells = frame.selectExpr(
            f"posexplode(array({', '.join(numbers)})) AS (place, value)"
        )
        cells = cells.selectExpr("place + 1 AS position", "value")
        return describe_numeric_counts(count_by(cells, cells.columns), columns)
    measures = [
        f"count({x}) n_values, avg({x}) mean, stddev_samp({x}) stddev, min({x}) min_value, "
        + "".join(
            f"{_approx_quartiles_sql(x)}[{i}] {name}, "
            for i, name in enumerate(QUARTILES)
        )
        + f"max({x}) max_value"
        for x in numbers
    ]
    return (
        aggregate_and_unpivot(frame, measures)
        .select(column_name(columns), "*")
        .drop("position")
    )


def approx_quartiles(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Three rows per column: a `value` near each quartile, and the exact `n_values`."""
    measures = [
        f"count({x}) n_values, {_approx_quartiles_sql(x)} quartiles"
        for x in map(quoted, columns)
    ]
    percentiles = array_literal(
        (int(100 * share) for share in QUARTILES.values()), "int"
    )
    return (
        aggregate_and_unpivot(frame, measures)
        .select(
            column_name(columns), "*", posexplode(percentiles).alias("i", "percentile")
        )
        .selectExpr("column_name", "percentile", "n_values", "quartiles[i] AS value")
    )


def type_report(
    frame: DataFrame,
    keep_text: Collection[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """The narrowest type, `bigint`, `double` or `string`, that holds all values of a text column.

    Columns without values stay text, as do those in `keep_text`, such as codes with leading zeros.
    """
    columns = text_columns(frame)
    # Missing tokens get a weight of 0 after counting, so they are not looked up for every cell.
    counts = count_cells(frame, columns).withColumn(
        "n_rows", nvl2(null_if_missing("value", missing_tokens), "n_rows", lit(0))
    )
    report = _aggregate_by_column(
        counts,
        columns,
        expr("sum(n_rows) AS n_values"),
        F.sum(nvl2(parse_double("value"), "n_rows", lit(0))).alias("n_numeric"),
        F.sum(nvl2(parse_long("value"), "n_rows", lit(0))).alias("n_whole"),
    )
    is_kept = array_contains(array_literal(keep_text), col("column_name"))
    return report.withColumn("is_kept", is_kept).selectExpr(
        "column_name",
        "position",
        "CASE WHEN is_kept OR n_values = 0 OR n_numeric < n_values THEN 'string' "
        "WHEN n_whole = n_values THEN 'bigint' ELSE 'double' END AS inferred_type",
        "n_values",
        "n_numeric",
        "n_whole",
    )


def apply_types(
    frame: DataFrame, report: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """The table with missing tokens as nulls and the types of its `type_report`."""
    types = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
    inferred = [
        StructField(row.column_name, types[row.inferred_type])
        for row in report.collect()
    ]
    nulled = frame.withColumns(
        {f.name: null_if_missing(f.name, missing_tokens) for f in inferred}
    )
    return cast_to_schema(nulled, StructType(inferred))


def infer_types(
    frame: DataFrame,
    keep_text: Collection[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Turn missing tokens into nulls and give wholly numeric text columns a numeric type."""
    return apply_types(
        frame, type_report(frame, keep_text, missing_tokens), missing_tokens
    )


def cast_failures(
    counts: DataFrame, declared: StructType, shown: str = "value"
) -> DataFrame:
    """From the cell counts of the `declared` columns: the values that `conform` would lose.

    `top_failure` is the most frequent failure, as the column `shown` spells it.
    """
    declared_type = _lookup_by_position(
        [field.dataType.simpleString() for field in declared]
    )
    fails = lit(False)
    for data_type in {field.dataType for field in declared} & PARSERS.keys():
        is_lost = PARSERS[data_type]("value").isNull()
        fails = when(declared_type == data_type.simpleString(), is_lost).otherwise(
            fails
        )
    failures = counts.select(
        "position", "n_rows", when(fails, col(shown)).alias("failure")
    )
    report = _aggregate_by_column(
        failures,
        declared.names,
        expr("sum(n_rows) AS n_values"),
        expr("sum(nvl2(failure, n_rows, 0)) AS n_failed"),
        weighted_mode("failure", "n_rows").alias("top_failure"),
    )
    return report.select(
        "column_name",
        declared_type.alias("declared_type"),
        "n_values",
        "n_failed",
        "top_failure",
    )


def _lookup_by_position(values: Sequence[str]) -> Column:
    return try_element_at(array_literal(values), "position")


def _column_positions(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    return frame.sparkSession.range(1, len(columns) + 1, 1, 1).selectExpr(
        "int(id) AS position"
    )


def _aggregate_by_column(
    counts: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate cell counts by column. A row of weight 0 keeps columns without values present."""
    placeholders = _column_positions(counts, columns).selectExpr(
        "position", "0L AS n_rows"
    )
    complete = counts.unionByName(placeholders, allowMissingColumns=True)
    return (
        complete.groupBy("position").agg(*aggregates).select(column_name(columns), "*")
    )


def _approx_quartiles_sql(value: str) -> str:
    shares = ", ".join(map(str, QUARTILES.values()))
    return f"percentile_approx({value}, array({shares}), {PERCENTILE_ACCURACY})"
