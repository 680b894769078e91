"""Shard rows by hierarchical weighted rendezvous hashing, using only built-in functions.

Selection follows CRUSH (Weil et al., 2006): each child of a node is scored with an exponential
variate derived from a hash of its name and the row's key, divided by its weight. The child with
the lowest score is selected.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from casebook.llm import corpus
from casebook.operators.ordering import with_row_number
from casebook.sources.workspace import checkpoint

_UNIFORM_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. The weight of a rack or region is the sum of its shard weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_balanced_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    subtree_sizes = shards_per_rack * racks_per_region, shards_per_rack
    return [
        Shard(*(f"from-{n - n % size}" for size in subtree_sizes), n)
        for n in range(num_shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with one more shard. Rows move only to it, never between existing shards.

    The new shard gets its own region, so existing subtree weights are unchanged.
    """
    shard_id = max(shard.number for shard in tree) + 1
    return [*tree, Shard(f"from-{shard_id}", f"from-{shard_id}", shard_id, weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return each key's shard by selecting a region, then a rack in it, then a shard in that rack.

    A shard's expected share of the keys is proportional to its weight. If weights change, a key
    moves only into or out of a subtree whose weight changed. Null is treated like any other key.
    """
    if not tree or len({shard.number for shard in tree}) < len(tree):
        raise ValueError("A tree needs shards, each with a number of its own")
    if not all(0 < shard.weight < math.inf for shard in tree):
        raise ValueError("Weights must be positive; leave out a shard to empty it")
    key_hash, selected_idx, parents = xxhash64(key), lit(0), [()]
    for depth in (1, 2, 3):
        weights: Counter = Counter()
        for shard in sorted(tree, key=lambda shard: shard.path):
            weights[shard.path[:depth]] += shard.weight
        children = {parent: [] for parent in parents}
        for node_idx, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(_node_struct(node_idx, path, weight))
        level_nodes = array(*(array(*nodes) for nodes in children.values()))
        selected_idx, parents = _select_node(
            key_hash, get(level_nodes, selected_idx)
        ), list(weights)
    return get(lit([shard_id for *_, shard_id in parents]), selected_idx)


def assign_shards(
    docs: DataFrame,
    tree: Sequence[Shard],
    key: Column | None = None,
    **extra_columns: Column,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, a contiguous zero-based index within the shard.

    The shard key defaults to the id; using the text instead co-locates duplicates. Slots are
    ordered by a hash of the id and then of the text, so row order within a shard is pseudorandom
    but deterministic. Row numbering for each shard is distributed across tasks.

    Duplicate rows get adjacent slots, a null id is treated like any other id, and null text is
    treated as empty. Empty input returns no rows. Other columns are ignored; use `extra_columns`
    to add expressions over the input to the result.
    """
    return _with_slots(checkpoint(_with_shard_id(docs, tree, key, **extra_columns)))


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, key: Column | None = None
) -> None:
    """Write `doc_id`, `slot` and `text` to a new directory as Parquet, partitioned by `shard`."""
    sharded_df = _with_slots(_with_shard_id(docs, tree, key, text=corpus.text()))
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_shard_id(
    docs: DataFrame, tree: Sequence[Shard], key: Column | None, **extra_columns: Column
) -> DataFrame:
    return docs.select(
        corpus.doc_key().alias("identity"),
        shard_for_key(corpus.doc_id() if key is None else key, tree).alias("shard"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def _with_slots(sharded_df: DataFrame) -> DataFrame:
    numbered_df = with_row_number(
        sharded_df, ["shard", xxhash64("identity.doc_id"), "identity"]
    )
    # Safe to broadcast: there is only one row per shard.
    offsets_df = broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("start"))
    )
    return numbered_df.join(offsets_df, "shard").selectExpr(
        "identity.doc_id", "shard", "position - start AS slot", *sharded_df.columns[2:]
    )


def _node_struct(node_idx: int, path: tuple, weight: float) -> Column:
    return struct(
        lit(node_idx).alias("place"),
        xxhash64(*map(lit, path)).alias("name"),
        lit(float(weight)).alias("weight"),
    )


def _select_node(key_hash: Column, nodes: Column) -> Column:
    """Return the index, within its tree level, of the node with the lowest score for a key."""

    def score_node(node: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, node["name"]), 64 - _UNIFORM_BITS)
        variate = -log((bits + 0.5) / float(1 << _UNIFORM_BITS)) / node["weight"]
        return struct(variate.alias("variate"), node["place"].alias("place"))

    return array_min(transform(nodes, score_node))["place"]
