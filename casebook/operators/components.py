"""Connected components and root resolution for graphs and forests of any size and depth."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from casebook.operators.joins import Lookup
from casebook.sources.workspace import checkpoint

# Limits how many edges a task buffers in memory and contracts at once.
EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column undirected edge list with its `component`.

    The label is an arbitrary member of the component. Each level contracts chunks of edges into
    star graphs. If chunks assign a node to different roots, those roots become neighbours in the
    next, smaller graph. Roots are chosen by a hash seeded with the level, so even a long chain
    needs only a logarithmic number of levels. No single task has to hold all the edges of a
    high-degree node.
    """
    edges = edges.toDF("node", "root")
    labels_by_level = []
    for level in count():
        rebalanced = edges.hint("rebalance", "node")
        to_stars = partial(spanning_stars, level=level, chunk_size=EDGES_PER_CHUNK)
        star_edges = checkpoint(rebalanced.mapInArrow(to_stars, rebalanced.schema))
        level_labels = star_edges.groupBy("node").agg(
            expr(f"min(struct(xxhash64({level}, root), root)).root AS component")
        )
        labels_by_level.append(level_labels)
        edges = star_edges.join(level_labels, "node").where("root != component")
        edges = checkpoint(
            edges.selectExpr("root AS node", "component AS root").distinct()
        )
        if edges.isEmpty():
            break

    labels = labels_by_level.pop()
    for lower_labels in reversed(labels_by_level):
        merged = lower_labels.join(
            labels.toDF("component", "merged"), "component", "left"
        )
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels


def with_roots(forest: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Add the `root` and `depth` of each node in a forest. Roots have a null `parent_col`.

    Uses pointer jumping, so the number of iterations is logarithmic in the depth.
    """
    initial_cols = {
        "root": coalesce(parent_col, node_col),
        "depth": isnotnull(parent_col).cast("int"),
    }
    nodes = checkpoint(forest.withColumns(initial_cols))
    max_hops = 1
    while not nodes.where(col("depth") == max_hops).isEmpty():
        ancestors = nodes.select(node_col, "root", "depth").toDF(
            "root", "_root", "_depth"
        )
        joined = Lookup(ancestors, "root", is_stored=True).onto(nodes, "inner")
        updates = {"root": col("_root"), "depth": expr("depth + _depth")}
        nodes = checkpoint(joined.withColumns(updates).select(nodes.columns))
        max_hops = 2 * max_hops
    return nodes


def spanning_stars(
    batches: Iterator[pa.RecordBatch], level: int = 0, chunk_size: int = EDGES_PER_CHUNK
) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk of a partition's edges to one edge per node, preserving connectivity."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= chunk_size:
                yield _build_star_edges(buffer, level)
                buffer, buffered_rows = [], 0
    if buffer:
        yield _build_star_edges(buffer, level)


def _build_star_edges(batches: list[pa.RecordBatch], level: int) -> pa.RecordBatch:
    """Map each node to the lowest-hash node of its component within the chunk, using union-find."""
    endpoints = pa.concat_arrays([batch[side] for side in (0, 1) for batch in batches])
    endpoints = endpoints.dictionary_encode()
    node_ids = endpoints.dictionary.cast(pa.large_string()).to_numpy(
        zero_copy_only=False
    )
    hash_order = pd.util.hash_array(
        node_ids, hash_key=f"{level:016d}", categorize=False
    ).argsort()
    left, right = hash_order.argsort()[endpoints.indices.to_numpy()].reshape(2, -1)

    parent = np.arange(len(node_ids))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]

    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch([nodes, nodes.take(parent)], ["node", "root"])
