"""Link keys that share a signature, a combination of one row from each of several tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casebook.functions.sql import quoted, quote_identifiers
from casebook.operators.integrity import union_by_name
from casebook.operators.joins import Lookup, many_per_key, salted_join
from casebook.sources.workspace import checkpoint

# Signatures are never materialized for wide keys, those that may have more signatures than this.
MAX_SIGNATURES_PER_KEY = 10_000

_SIGNATURE_SALTS = 10_000


def link_keys_by_signature(parts: Sequence[DataFrame], key: str) -> DataFrame:
    """Return edges (key pairs) that connect all keys sharing a signature.

    A key's signatures are the Cartesian product of its null-free rows across `parts`. Keys with the
    same signature are linked as a two-level tree rather than pairwise. Put the most selective part
    first.
    """
    tables = [
        part.dropna().selectExpr(
            f"{quoted(key)} AS key",
            f"struct({quote_identifiers(name for name in part.columns if name != key)}) AS part_{i}",
        )
        for i, part in enumerate(parts)
    ]
    wide_keys = _keys_with_many_signatures(tables)
    filtered_tables = (
        tables
        if wide_keys.is_empty
        else [wide_keys.onto(table, "left_anti") for table in tables]
    )
    signatures = reduce(lambda left, right: left.join(right, "key"), filtered_tables)
    edges = _link_to_min_key(signatures, quote_identifiers(signatures.columns[1:]))
    if not wide_keys.is_empty:
        edges = edges.union(_link_wide_keys(tables, wide_keys))
    return edges.filter("key != other")


def _link_to_min_key(signatures: DataFrame, signature_sql: str) -> DataFrame:
    """Link each key to the minimum key per signature and salt, and those to the signature's minimum."""
    # Put the hash first so that the sort compares integers instead of full signatures.
    window_sql = f"PARTITION BY digest, {signature_sql}, salt"
    return (
        signatures.selectExpr(
            "*",
            f"xxhash64({signature_sql}) digest",
            f"pmod(hash(key), {_SIGNATURE_SALTS}) salt",
        )
        .withColumn("other", expr(f"min(key) OVER ({window_sql})"))
        .withColumn("salt", expr("if(key = other, -1, salt)"))
        .selectExpr("key", f"min(other) OVER ({window_sql}) AS other")
    )


def _keys_with_many_signatures(tables: list[DataFrame]) -> Lookup:
    """Return the keys whose product of per-table row counts exceeds `MAX_SIGNATURES_PER_KEY`."""
    tagged_keys = union_by_name(
        table.selectExpr("key", f"{i} AS part") for i, table in enumerate(tables)
    )
    product_sql = " * ".join(
        f"greatest(count_if(part = {i}), 1D)" for i in range(len(tables))
    )
    signature_counts = tagged_keys.groupBy("key").agg(expr(f"{product_sql} AS n"))
    return Lookup(
        signature_counts.filter(f"n > {MAX_SIGNATURES_PER_KEY}").select("key"), "key"
    )


def _link_wide_keys(tables: list[DataFrame], wide_keys: Lookup) -> DataFrame:
    """Link wide keys by matching one part at a time, without materializing their signatures.

    Two keys share a signature if and only if they share a row in every part. Every join is salted
    to avoid skew from frequent rows or wide keys.
    """
    edges = None
    for table in tables:
        table = checkpoint(table.toDF("key", "part").distinct())
        wide_key_rows = wide_keys.onto(table, "left_semi").toDF("other", "part")
        if edges is None:
            matches = salted_join(
                "part", many_per_key(table, "part"), many_per_key(wide_key_rows, "part")
            )
        else:
            join_key_sql = "struct(other, part) AS owned"
            candidates = salted_join(
                "key", many_per_key(edges, "key"), many_per_key(table, "key")
            )
            part_lookup = Lookup(wide_key_rows.selectExpr(join_key_sql), "owned")
            matches = part_lookup.onto(
                candidates.selectExpr("key", "other", join_key_sql), "left_semi"
            )
        edges = checkpoint(
            matches.filter("key != other").select("key", "other").distinct()
        )
    return edges
