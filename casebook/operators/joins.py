"""Skew-resistant joins for inputs where one key holds a large share of the rows.

Adaptive query execution (AQE) only splits a skewed join whose two inputs come directly from a
shuffle, which excludes chained joins and joins with an aggregate. These operators salt hot keys
explicitly instead.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit

from casebook.functions.sql import quoted
from casebook.sources.workspace import (
    checkpoint,
    estimate_input_bytes,
    run_concurrently,
)

# Keys with more rows than this are considered hot and are split into shards.
ROWS_PER_SHARD = 200_000

# Skip hot key detection below this size, since a single task can handle the whole input.
SMALL_INPUT_BYTES = 4 << 20

# Broadcast size limits for lookup tables and hot key tables, respectively.
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEY_BYTES = 256 << 20

_ROW_OVERHEAD_BYTES = 32
_FILTER_ADDRESS_BITS = 20
_SAMPLED_ROWS_PER_SHARD = 100
_GROUP_SALTS = 1024


@dataclass(frozen=True)
class JoinSide:
    """An input to `salted_join`, with hot key shard counts (`shards`) from `find_hot_keys`."""

    rows: DataFrame
    shards: DataFrame | None = None


class Lookup:
    """A materialized lookup table with few rows per key, for joining to a large table.

    It is broadcast if its measured size is small. Otherwise both sides are shuffled and hot keys
    are salted. For inner and semi joins, a Bloom filter drops most unmatched rows before the shuffle.
    """

    def __init__(self, table: DataFrame, key: str, is_stored: bool = False) -> None:
        self.table = table if is_stored else checkpoint(table)
        self.key = key
        size_bytes = _measure_size_bytes(self.table)
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= MAX_BROADCAST_BYTES

    def onto(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the table to `rows`; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_small:
            return rows.join(broadcast(self.table), self.key, how)
        if how in ("inner", "left_semi"):
            rows = self._sieved(rows)
        return salted_join(
            self.key, many_per_key(rows, self.key), unskewed_side(self.table), how=how
        )

    def _sieved(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` with a fixed-size Bloom filter built from the lookup keys."""
        if dict(rows.dtypes)[self.key] != dict(self.table.dtypes)[self.key]:
            return rows
        key_hash = f"xxhash64({quoted(self.key)})"
        word_index = F.expr(
            f"shiftrightunsigned({key_hash}, {64 - _FILTER_ADDRESS_BITS}) AS _word"
        )
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
        )
        bloom_filter = self.table.groupBy(word_index).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        candidates = rows.select("*", word_index).join(broadcast(bloom_filter), "_word")
        return candidates.filter(f"(({mask}) & ~_bits) = 0").drop("_word", "_bits")


def find_hot_keys(
    frame: DataFrame, key: str, distinct: bool = False
) -> DataFrame | None:
    """Return each `_hot_key` (including null) and its `_shards` count, or None if there are none.

    Hot keys are estimated from a sample, which affects only task balance and never the results.
    With `distinct`, a row sampled more than once counts as one row instead of being scaled up.
    """
    if estimate_input_bytes(frame) < SMALL_INPUT_BYTES:
        return None
    scale_factor = max(ROWS_PER_SHARD // _SAMPLED_ROWS_PER_SHARD, 1)
    if distinct:
        grouped = frame.sample(1 / scale_factor, seed=0).groupBy(
            *map(quoted, frame.columns)
        )
        sample = grouped.agg(F.expr(f"if(count(*) = 1, {scale_factor}, 1) AS _rows"))
    else:
        sample = frame.selectExpr(quoted(key), f"{scale_factor} AS _rows").sample(
            1 / scale_factor, seed=0
        )
    return _find_keys_to_split(sample, key, f"sum(_rows) / {ROWS_PER_SHARD}")


def with_shard_counts(rows: DataFrame, key: str, shard_counts: DataFrame) -> DataFrame:
    """Add a `_shards` column with the shard count for hot keys and null for all other keys.

    If the hot key table is too large to broadcast, fall back to a regular join that AQE can split.
    """
    if _measure_size_bytes(shard_counts) <= MAX_HOT_KEY_BYTES:
        shard_counts = broadcast(shard_counts)
    return rows.join(shard_counts, F.expr(f"{quoted(key)} <=> _hot_key"), "left").drop(
        "_hot_key"
    )


def unskewed_side(frame: DataFrame) -> JoinSide:
    """Build a join side known to have few rows per key, such as an aggregate on the join key."""
    return JoinSide(frame)


def many_per_key(frame: DataFrame, key: str) -> JoinSide:
    """Build a join side that may be skewed, detecting its hot keys."""
    return JoinSide(frame, find_hot_keys(frame, key))


def distinct_side(frame: DataFrame, key: str) -> JoinSide:
    """Build a join side from the deduplicated rows that have a non-null key."""
    non_null_rows = frame.filter(f"{quoted(key)} IS NOT NULL")
    return JoinSide(
        non_null_rows.distinct(), find_hot_keys(non_null_rows, key, distinct=True)
    )


def salted_join(
    key: str, left_side: JoinSide, *right_sides: JoinSide, how: str = "inner"
) -> DataFrame:
    """Join each of `right_sides` to `left_side` on `key`, with the same result as regular joins.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. Each side hashes its hot key rows into
    shards, and the other sides replicate their rows for those keys to every shard. Every side is
    shuffled once and none is broadcast; use `Lookup` for a table that may fit in a broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    if how.startswith("left_") and any(side.shards is not None for side in right_sides):
        raise ValueError(f"Reduce the right side of a {how} join to its distinct keys")
    right_sides = tuple(_drop_null_keys(side, key) for side in right_sides)
    shards_by_side = {
        i: side.shards
        for i, side in enumerate((left_side, *right_sides))
        if side.shards is not None
    }
    if not shards_by_side:
        return reduce(
            lambda acc, side: _merged(acc, side.rows, key, how),
            right_sides,
            left_side.rows,
        )

    tagged_shards = (
        shards.withColumn("_side", lit(index))
        for index, shards in shards_by_side.items()
    )
    shard_exprs = (
        f"max(if(_side = {index}, _shards, 1))" for index in range(len(right_sides) + 1)
    )
    shard_counts = reduce(lambda acc, shards: acc.union(shards), tagged_shards).groupBy(
        "_hot_key"
    )
    shard_counts = checkpoint(
        shard_counts.agg(F.expr(f"array({', '.join(shard_exprs)}) AS _shards"))
    )
    salt_cols = [f"_salt_{index}" for index in shards_by_side]
    joined = _add_salt_columns(
        left_side.rows, 0, key, shard_counts, list(shards_by_side)
    )
    for index, side in enumerate(right_sides, start=1):
        salted = _add_salt_columns(
            side.rows, index, key, shard_counts, list(shards_by_side)
        ).drop("_shards")
        joined = _merged(
            joined, salted.withColumn("_matched", lit(True)), [key, *salt_cols], how
        )
        if how == "left" and index in shards_by_side:
            # A key that is hot on this side matches in at least one shard, so drop unmatched replicas.
            joined = joined.filter(f"_matched OR coalesce(_shards[{index}], 1) = 1")
        joined = joined.drop("_matched")
    return joined.drop("_shards", *salt_cols)


def join_entities(
    parent: DataFrame, children: list[DataFrame], key: str, how: str = "left"
) -> DataFrame:
    """Join a parent table to its child tables on `key`. Null keys never match."""
    sampling_tasks = [
        partial(many_per_key, table, key) for table in (parent, *children)
    ]
    return salted_join(
        key, *run_concurrently(parent.sparkSession, sampling_tasks), how=how
    )


def self_join_pairs(frame: DataFrame, key: str, member: str, other: str) -> DataFrame:
    """Self-join on `key`, pairing each row with every greater `member`, aliased as `other`.

    Intended for results that list pairs. The pair count is quadratic in a key's row count, so rows
    are counted exactly and a large key is split over a grid of shards, each producing roughly
    `ROWS_PER_SHARD` pairs.
    """
    frame = checkpoint(frame)
    shard_counts = _find_keys_to_split(
        frame, key, f"count(*) / {math.isqrt(ROWS_PER_SHARD)}"
    )
    right = frame.selectExpr(quoted(key), f"{quoted(member)} AS {quoted(other)}")
    pairs = salted_join(
        key, JoinSide(frame, shard_counts), JoinSide(right, shard_counts)
    )
    return pairs.filter(f"{quoted(member)} < {quoted(other)}")


def filter_by_keys(
    frame: DataFrame, key: str, keys: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose key is in `keys`, or drop them if `keep` is False.

    `keys` must be distinct and checkpointed. If small, it is broadcast to avoid shuffling `frame`.
    """
    key_lookup = Lookup(keys.select(key), key, is_stored=True)
    return key_lookup.onto(frame, "left_semi" if keep else "left_anti")


def with_group_totals(
    frame: DataFrame, group: str, member: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each non-null `group` to its rows, like a skew-resistant window.

    Rows are salted by `member`, and a group's aggregates are replicated only to the salts present
    in that group. This splits large groups without inflating small ones.
    """
    salted = frame.withColumn(
        "_salt", F.expr(f"pmod(xxhash64({quoted(member)}), {_GROUP_SALTS})")
    )
    aggregated = salted.groupBy(group).agg(
        collect_set("_salt").alias("_salt"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    per_salt = aggregated.withColumn("_salt", explode("_salt"))
    return salted.join(per_salt, [group, "_salt"]).drop("_salt")


def _merged(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Force a sort-merge join, regardless of Spark's size estimate for either side.

    The estimate is derived from compressed file sizes and can be less than 1% of the driver memory
    the rows need when broadcast.
    """
    return left.join(right.hint("merge"), on, how)


def _find_keys_to_split(
    frame: DataFrame, key: str, shard_count_sql: str
) -> DataFrame | None:
    grouped = frame.groupBy(F.expr(f"{quoted(key)} AS _hot_key"))
    hot_keys = checkpoint(
        grouped.agg(F.expr(f"int(ceil({shard_count_sql})) AS _shards")).filter(
            "_shards > 1"
        )
    )
    return None if hot_keys.isEmpty() else hot_keys


def _measure_size_bytes(materialized: DataFrame) -> int:
    size_sql = f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    return materialized.selectExpr(size_sql).first()[0] or 0


def _drop_null_keys(side: JoinSide, key: str) -> JoinSide:
    """Drop null keys from a right side; they never match, so they need no shuffle or shards."""
    shard_counts = (
        None if side.shards is None else side.shards.filter("_hot_key IS NOT NULL")
    )
    return JoinSide(side.rows.filter(f"{quoted(key)} IS NOT NULL"), shard_counts)


def _add_salt_columns(
    rows: DataFrame,
    side_index: int,
    key: str,
    shard_counts: DataFrame,
    skewed_sides: list[int],
) -> DataFrame:
    """Add a salt column per skewed side: hashed for this side, exploded over all salts for others."""
    hash_inputs = (
        f"string({quoted(c)})" if "map<" in dtype else quoted(c)
        for c, dtype in rows.dtypes
    )
    # The partition ID spreads exact duplicates and, unlike a random number, is stable across retries.
    row_hash = f"xxhash64({', '.join(hash_inputs)}, spark_partition_id())"
    salted = with_shard_counts(rows, key, shard_counts)
    for index in skewed_sides:
        shard_count_sql = f"coalesce(_shards[{index}], 1)"
        salt_sql = (
            f"if({shard_count_sql} = 1, 0, int(pmod({row_hash}, {shard_count_sql})))"
            if index == side_index
            else f"explode(sequence(0, {shard_count_sql} - 1))"
        )
        salted = salted.withColumn(f"_salt_{index}", F.expr(salt_sql))
    return salted
