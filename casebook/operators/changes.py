"""Change data capture (CDC) operators for upserts and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, equal_null, expr, isnotnull, lag, lead

from casebook.functions.sql import quoted, quote_identifiers
from casebook.operators.joins import filter_by_keys, find_hot_keys, with_shard_counts
from casebook.operators.ordering import SLICE_COLUMN, sort_into_slices


def replace_keys(
    target: DataFrame, key: str, changed_keys: DataFrame, upserts: DataFrame
) -> DataFrame:
    """Remove the rows matching `changed_keys` from `target` and append `upserts`.

    `changed_keys` must be deduplicated and checkpointed.
    """
    unchanged = filter_by_keys(target, key, changed_keys, keep=False)
    return unchanged.unionByName(upserts.select(*target.columns)).select(
        *target.columns
    )


def collapse_runs(
    changes: DataFrame,
    key: str,
    time_col: str,
    sequence_col: str,
    state_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive changes with equal `state_cols` into one SCD Type 2 row.

    Changes are ordered by `time_col`, then `sequence_col`. Each run has a 1-based `version`,
    `valid_from`, `valid_to` (null for the current version) and `n_updates`. Keys must not be null,
    and duplicate changes count once. Hot keys are split into ordered slices that are collapsed
    independently and then merged.
    """
    changes = changes.selectExpr(
        quoted(key),
        f"{quoted(time_col)} AS _time",
        f"{quoted(sequence_col)} AS _sequence",
        f"struct({quote_identifiers(state_cols)}) AS _state",
    )
    if (hot_keys := find_hot_keys(changes, key)) is not None:
        changes = with_shard_counts(changes.distinct(), key, hot_keys)
        is_hot = isnotnull("_shards")
        sliced = sort_into_slices(changes.filter(is_hot), [key, "_time", "_sequence"])
        hot_key_runs = _merge_adjacent_runs(
            _compute_runs(sliced, [key, SLICE_COLUMN]), key
        )
        runs = _compute_runs(changes.filter(~is_hot), [key]).unionByName(hot_key_runs)
    else:
        runs = _compute_runs(changes.distinct(), [key])
    return runs.selectExpr(
        quoted(key),
        "int(version) AS version",
        "_state.*",
        "valid_from",
        "valid_to",
        "n_updates",
    )


def _compute_runs(changes: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Compute runs of equal state per window partition, which one task must be able to sort."""
    window = Window.partitionBy(*partition_cols).orderBy("_time", "_sequence")
    is_run_start = ~equal_null("_state", lag("_state").over(window))
    return (
        changes.withColumn("_starts", is_run_start)
        .withColumn("version", count_if("_starts").over(window))
        .groupBy(*partition_cols, "version", "_state")
        .agg(expr("min(_time) AS valid_from"), expr("count(*) AS n_updates"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*partition_cols).orderBy("version")
            ),
        )
    )


def _merge_adjacent_runs(runs: DataFrame, key: str) -> DataFrame:
    """Merge runs that span slice boundaries and renumber the versions for each key."""
    window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    boundaries = (
        runs.groupBy(key, SLICE_COLUMN)
        .agg(
            expr("min_by(_state, version) AS opening"),
            expr("max_by(_state, version) AS closing"),
            expr("min(valid_from) AS start"),
            expr("count(*) AS n_runs"),
        )
        .withColumn(
            "merged", equal_null("opening", lag("closing").over(window)).cast("int")
        )
        .select(
            key,
            SLICE_COLUMN,
            (expr("sum(n_runs - merged)").over(window) - col("n_runs")).alias("_shift"),
            lead("start").over(window).alias("_next_start"),
        )
    )
    return (
        runs.join(boundaries, [key, SLICE_COLUMN])
        .groupBy(key, expr("version + _shift AS version"), "_state")
        .agg(
            expr("min(valid_from) AS valid_from"),
            expr(
                f"max_by(coalesce(valid_to, _next_start), {SLICE_COLUMN}) AS valid_to"
            ),
            expr("sum(n_updates) AS n_updates"),
        )
    )
