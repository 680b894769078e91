"""Exact quantiles and moments computed from value counts, for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from casebook.operators.ordering import SLICE_COLUMN, sort_into_slices

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def describe_value_counts(counts: DataFrame, group_col: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and interpolated quartiles per non-null group.

    `counts` must contain `group_col`, `value` (a non-null double) and `n_rows` (its frequency).
    Spark's exact `percentile` holds all of a group's distinct values in one task. This instead sorts
    them into range partitions (slices) and offsets each slice's ranks by the preceding slice sizes.
    """
    sliced_df = sort_into_slices(
        counts.select(group_col, "value", "n_rows"), [group_col, "value"]
    )
    group_window = Window.partitionBy(group_col)
    slice_stats = (
        sliced_df.groupBy(group_col, SLICE_COLUMN)
        .agg(expr("sum(n_rows) AS size"), expr("sum(n_rows * value) AS total"))
        .select(
            group_col,
            SLICE_COLUMN,
            (
                F.sum("size").over(group_window.orderBy(SLICE_COLUMN)) - col("size")
            ).alias("before"),
            F.sum("size").over(group_window).alias("n_values"),
            (
                F.sum("total").over(group_window) / F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )
    running_window = Window.partitionBy(group_col, SLICE_COLUMN).orderBy("value")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = sliced_df.withColumn("within", F.sum("n_rows").over(running_window)).join(
        slice_stats, [group_col, SLICE_COLUMN]
    )
    return ranked.groupBy(group_col, "n_values", "mean").agg(
        expr(
            "sqrt(try_divide(sum(n_rows * pow(value - mean, 2)), n_values - 1)) AS stddev"
        ),
        expr("min(value) AS min_value"),
        *(
            expr(f"{_interpolated_quantile_sql(quantile)} AS {name}")
            for name, quantile in QUARTILES.items()
        ),
        expr("max(value) AS max_value"),
    )


def _interpolated_quantile_sql(quantile: float) -> str:
    """Build SQL that linearly interpolates the value at the 0-based rank `quantile * (n - 1)`."""
    rank = f"{quantile}D * (n_values - 1)"
    lower = f"min(if(before + within > floor({rank}), value, NULL))"
    upper = f"min(if(before + within > ceil({rank}), value, NULL))"
    return f"{lower} + ({rank} - floor({rank})) * ({upper} - {lower})"
