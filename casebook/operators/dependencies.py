"""Measure approximate functional dependencies between the columns of a table."""

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from casebook.operators.counting import count_by, value_counts
from casebook.operators.joins import JoinSide, find_hot_keys, unskewed_side, salted_join
from casebook.sources.local import from_rows
from casebook.sources.workspace import checkpoint

# Minimum distinct count and distinct-to-non-null ratio for dictionary-encoding a column via a join.
MIN_CODED_VALUES = 5000
MIN_CODED_SHARE = 0.05

_DIGEST_BYTES = 32

# Values of these types can be used directly as integer codes.
_NUMBER_TYPES = ("tinyint", "smallint", "int")

# Extra hash bits that keep the per-column collision probability below 1 in 500.
_SPARE_HASH_BITS = 8

# Sentinel for values that occur only once in a dictionary-encoded column. Below all other codes.
_SINGLETON_CODE = -(2**63)


def column_dependencies(df: DataFrame) -> DataFrame:
    """Return metrics per (`determinant`, `dependent`) pair, over rows where both are non-null.

    `n_violations` is the minimum number of rows to remove for the dependency to hold, `n_baseline`
    is the minimum to make the dependent constant, and `strength` is the relative reduction from
    that baseline. Each column pair is counted once for both directions, and values are shuffled
    as integer codes that are equal if and only if the values are.

    A singleton (a value that occurs once) always forms its own group and matches no other row.
    Singletons in high-cardinality columns, such as keys and free text, therefore share one code
    so that their pairs are aggregated before the shuffle.
    """
    normalized_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    normalized_df = normalized_df.withColumns(
        {c: unix_date(c) for c, dtype in normalized_df.dtypes if dtype == "date"}
    )
    pairs_df = (
        _encode_columns(normalized_df, _count_values(normalized_df))
        .selectExpr(f"array({', '.join(normalized_df.columns)}) AS cells")
        .selectExpr("cells", "posexplode(cells) AS (i, a)")
        .filter("a IS NOT NULL")
        .selectExpr("i", "a", "posexplode(cells) AS (j, b)")
        .filter("i < j AND b IS NOT NULL")
    )
    groups_df = (
        count_by(pairs_df, ["i", "j", "a", "b"])
        .selectExpr(
            "stack(2, i, j, a, b, j, i, b, a) AS (source, target, value, other)",
            "n_rows",
        )
        .groupBy("source", "target", "value")
        .agg(
            F.expr("sum(n_rows) AS size"),
            F.expr(f"max(if(other = {_SINGLETON_CODE}, 1, n_rows)) AS agreeing"),
        )
        .withColumn("lone", F.expr(f"value = {_SINGLETON_CODE}"))
    )
    metrics_df = groups_df.groupBy("source", "target").agg(
        F.expr("sum(size) AS n_rows"),
        F.expr("sum(if(lone, size, 1)) AS n_groups"),
        F.expr("count_if(NOT lone AND agreeing < size) AS n_broken_groups"),
        F.expr("sum(if(lone, 0, size - agreeing)) AS n_violations"),
        F.expr("max(if(lone, 1, size)) AS largest"),
    )
    # The dependent's most frequent value is the largest group in the reverse direction.
    largest_sum_sql = "sum(largest) OVER (PARTITION BY least(source, target), greatest(source, target))"
    metrics_df = metrics_df.selectExpr(
        "* EXCEPT (largest)", f"n_rows - {largest_sum_sql} + largest AS n_baseline"
    )
    column_pairs_df = from_rows(
        df.sparkSession,
        (source + target for source, target in permutations(enumerate(df.columns), 2)),
        "source int, determinant string, target int, dependent string",
    )
    result_df = (
        column_pairs_df.join(metrics_df, ["source", "target"], "left")
        .fillna(0)
        .drop("source", "target")
    )
    return result_df.selectExpr(
        "*", "try_divide(n_baseline - n_violations, n_baseline) AS strength"
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Return `n_rows` and a `code` per distinct `value` of column `i`, hashing long values."""
    values_sql = ", ".join(map(_value_or_digest_sql, df.columns))
    non_null_df = df.selectExpr(
        f"posexplode(array({values_sql})) AS (i, value)"
    ).dropna()
    counts_df = value_counts(non_null_df.selectExpr("struct(i, value) AS cell"), "cell")
    return checkpoint(
        counts_df.selectExpr("cell.*", "n_rows", "monotonically_increasing_id() code")
    )


def _encode_columns(df: DataFrame, values: DataFrame) -> DataFrame:
    """Replace each non-null value with an integer code.

    Integers are left as is and categorical values become a short hash, so neither needs a lookup.
    Columns with high cardinality or hash collisions are dictionary-encoded instead: repeated
    values get their codes from a join, and the rest get `_SINGLETON_CODE`. Rows are narrowed
    before those joins to keep the shuffles small.
    """
    stats_df = values.groupBy("i").agg(
        F.expr("count(*) n_values"), F.expr("sum(n_rows) n_rows")
    )
    column_stats = {df.columns[stats.i]: stats for stats in stats_df.collect()}
    high_cardinality_columns = _find_high_cardinality_columns(column_stats)
    hash_widths = {
        name: _hash_bits(column_stats[name].n_values if name in column_stats else 0)
        for name, dtype in df.dtypes
        if name not in high_cardinality_columns and dtype not in _NUMBER_TYPES
    }
    lookup_columns = high_cardinality_columns | _find_colliding_columns(
        values, df.columns, hash_widths
    )
    column_exprs = {
        c: f"nvl2({c}, {_hash_sql(_value_or_digest_sql(c), bits)}, NULL)"
        for c, bits in hash_widths.items()
    }
    column_exprs |= {name: _value_or_digest_sql(name) for name in lookup_columns}
    encoded_df = compact_df = df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )
    for i, name in enumerate(df.columns):
        if name in lookup_columns:
            lookup_df = values.filter(f"i = {i} AND n_rows > 1").selectExpr(
                f"value AS {name}", "code"
            )
            left_side = JoinSide(encoded_df, find_hot_keys(compact_df, name))
            joined_df = salted_join(
                name, left_side, unskewed_side(lookup_df), how="left"
            )
            code = F.expr(f"nvl2({name}, coalesce(code, {_SINGLETON_CODE}), NULL)")
            encoded_df = joined_df.withColumn(name, code).drop("code")
    return encoded_df


def _find_high_cardinality_columns(column_stats: Mapping[str, Row]) -> set[str]:
    """Return the columns worth encoding via a join. This affects only performance, not results."""
    return {
        name
        for name, stats in column_stats.items()
        if stats.n_values >= max(MIN_CODED_VALUES, MIN_CODED_SHARE * stats.n_rows)
    }


def _find_colliding_columns(
    values: DataFrame, columns: list[str], hash_widths: Mapping[str, int]
) -> set[str]:
    """Return the columns that have a hash collision at their given bit width."""
    bits_sql = (
        f"array({', '.join(str(hash_widths.get(name, 0)) for name in columns)})[i]"
    )
    hashes_df = values.filter(f"{bits_sql} > 0").selectExpr(
        f"struct(i, {_hash_sql('value', bits_sql)}) AS cell"
    )
    collisions_df = value_counts(hashes_df, "cell").filter("n_rows > 1")
    return {columns[i] for (i,) in collisions_df.select("cell.i").distinct().collect()}


def _hash_bits(n_values: int) -> int:
    """Return a hash width that makes collisions unlikely. The risk is quadratic in `n_values`."""
    return min(2 * n_values.bit_length() + _SPARE_HASH_BITS, 63)


def _hash_sql(value_sql: str, bits: int | str) -> str:
    return f"shiftrightunsigned(xxhash64({value_sql}), 64 - {bits})"


def _to_binary_sql(column: str) -> str:
    return f"binary(string({column}))"


def _value_or_digest_sql(column: str) -> str:
    value_sql = _to_binary_sql(column)
    return f"if(length({value_sql}) < {_DIGEST_BYTES}, {value_sql}, unhex(sha2({value_sql}, 256)))"
