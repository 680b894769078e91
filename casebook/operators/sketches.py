"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from casebook.functions import kernels
from casebook.functions.sql import quoted, text_literal
from casebook.operators.profiling import column_name

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_PRECISION = 14

# Size of the per-task cache used to deduplicate emitted hashes. Does not affect results.
REMEMBERED_VALUES = 1 << 20


def hash_cleaned_cells(
    df: DataFrame,
    columns: Sequence[str],
    by: Mapping[str, kernels.Kernel],
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Return `n_filled` and the `hashes` of cleaned values per column `position` and group.

    Grouping keys come from applying each kernel in `by` to its column. There is no shuffle, so
    every batch emits its own partial results. Duplicates do not change a sketch, so each task
    skips the hashes found in its cache of already emitted values.
    """
    num_columns = len(columns)
    cache_size = REMEMBERED_VALUES

    def clean(cells: pa.Array, kernel: kernels.Kernel = kernels.cleaned) -> pa.Array:
        return kernels.map_distinct_values(cells, kernel, missing_tokens)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(cache_size, np.uint64)
        for batch in filter(len, batches):
            group_keys = pa.record_batch(
                list(map(clean, batch.columns, by.values())), list(by)
            )
            key_hashes = pd.util.hash_pandas_object(
                group_keys.to_pandas(), index=False
            ).to_numpy()
            group_hashes, first_idx, group_ids = np.unique(
                key_hashes, return_index=True, return_inverse=True
            )
            group_idx, column_idx = np.divmod(
                np.arange(len(group_hashes) * num_columns, dtype=np.uint32), num_columns
            )

            cells = batch.columns[-1].flatten().dictionary_encode("encode")
            values = clean(cells.dictionary)
            value_idx = cells.indices.to_numpy()
            not_null = np.array(values.is_valid())[value_idx]
            hashes = pd.util.hash_array(
                np.array(values.fill_null("")), categorize=False
            )
            hashes = hashes[value_idx[not_null]]
            output_idx = (
                group_ids[:, None] * num_columns + np.arange(num_columns)
            ).ravel()[not_null]

            unseen_idx = _find_unseen_indices(
                hashes
                ^ pd.util.hash_array(group_hashes[group_idx] + column_idx)[output_idx],
                seen,
            )
            unseen_idx = unseen_idx[output_idx[unseen_idx].argsort()]
            offsets = (
                output_idx[unseen_idx]
                .searchsorted(np.arange(len(group_idx) + 1))
                .astype(np.int32)
            )
            yield (
                group_keys.take(first_idx[group_idx])
                .append_column("position", pa.array(column_idx + 1, pa.int32()))
                .append_column(
                    "n_filled",
                    pa.array(np.bincount(output_idx, minlength=len(group_idx))),
                )
                .append_column(
                    "hashes",
                    pa.ListArray.from_arrays(offsets, hashes[unseen_idx].view("i8")),
                )
            )

    # Spark transfers one array column to Python faster than many separate columns.
    packed_df = df.selectExpr(
        *map(quoted, by), f"array({', '.join(map(quoted, columns))}) _cells"
    )
    group_ddl = "".join(f"{quoted(name)} string, " for name in by)
    return packed_df.mapInArrow(
        hash_batches, f"{group_ddl}position int, n_filled long, hashes array<long>"
    )


def approx_distinct(
    hashed_df: DataFrame, columns: Sequence[str], group: str, overall: str = "all"
) -> DataFrame:
    """Return each column's exact `n_filled` and estimated cardinality, per `group` and `overall`.

    `hashed_df` is the output of `hash_cleaned_cells`. The overall estimates merge the per-group
    sketches, so the input is scanned only once.
    """
    exploded_df = hashed_df.selectExpr(
        "* EXCEPT (hashes)", "posexplode_outer(hashes) AS (place, hash)"
    )
    sketches_df = exploded_df.groupBy("position", group).agg(
        expr("sum(if(place > 0, 0, n_filled)) AS n_filled"),
        expr(f"hll_sketch_agg(hash, {_HLL_PRECISION}) AS sketch"),
    )
    placeholders_df = hashed_df.sparkSession.range(
        1, len(columns) + 1, 1, 1
    ).selectExpr(
        "int(id) AS position",
        f"{text_literal(overall)} AS {quoted(group)}",
        "0L AS n_filled",
    )
    return (
        sketches_df.withColumn(group, explode(array(group, lit(overall))))
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("position", group)
        .agg(
            expr("sum(n_filled) AS n_filled"),
            expr("hll_sketch_estimate(hll_union_agg(sketch, true)) AS approx_distinct"),
        )
        .select(column_name(columns), group, "n_filled", "approx_distinct")
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values in at least `min_share` of the non-null rows, using a frequent-items sketch.

    Every such value is returned, and none with less than half that share is. `approx_rows` is
    within a tenth of `min_share * n_total` of the true count.
    """
    threshold = 0.75 * min_share
    # The sketch's error is at most 3.5 / max_items_tracked of the total row count.
    max_items_tracked = math.ceil(35 / min_share)
    quoted_column = quoted(column)
    top_k_df = df.where(f"{quoted_column} IS NOT NULL").selectExpr(
        f"approx_top_k({quoted_column}, {math.ceil(2 / min_share)}, {max_items_tracked}) AS found",
        "count(*) AS n_total",
    )
    return (
        top_k_df.selectExpr("inline(found)", "n_total")
        .where(f"count >= {threshold}D * n_total")
        .toDF(column, "approx_rows", "n_total")
    )


def _find_unseen_indices(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Return one index per key not in hash table `seen`; insert them, evicting on collision."""
    slots = keys % len(seen)
    unseen_idx = np.flatnonzero(seen[slots] != keys)
    seen[slots[unseen_idx]] = keys[unseen_idx]
    return unseen_idx[~pd.Index(keys[unseen_idx]).duplicated()]
