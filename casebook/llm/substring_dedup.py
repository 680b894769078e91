"""Deduplicate passages across documents by compacting the corpus's De Bruijn graph.

Every window of `k` words is an edge from the node of its first `k - 1` words to the node of its
last `k - 1` words, so each document is a walk through the graph.

1. A prefilter on short hashes discards edges that are guaranteed to be unique, as most are.
2. The remaining edges and their nodes are counted across the corpus and joined back to the walks.
3. If an edge, a node and the next edge have equal counts, no walk enters, leaves, starts or ends
   at that node. Chains of such nodes are compacted into one nonbranching path. Any walk that
   overlaps a path covers all of it, so one decision per path applies to all its windows.
4. Each occurrence of a path is verified by the SHA-256 of the words at its source position and
   joined to the path's earliest document. Occurrences in later documents are removed.
"""

from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casebook.llm import corpus
from casebook.llm.blocks import BLOCK_BYTES, REQUEST_SCHEMA, BlockStore, Tally
from casebook.llm.words import (
    Words,
    lengths_to_offsets,
    hash_pairs,
    hash_ngrams,
    split_words,
)

# Gives the prefilter a false positive rate of about 1% on unique edges.
_FILTER_SPARE_BITS = 4

_DIGEST_BYTES = 16
_OCCURRENCES_PER_ROW = 256

_OCCURRENCES_SCHEMA = "occurrences array<struct<number long, start long, end long>>"
_PATH_SCHEMA = f"path binary, block long, number long, first_doc long, n_here long, {_OCCURRENCES_SCHEMA}"
_OUTPUT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_duplicate_passages(
    docs: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed` and deduplicated `text`.

    A word and its trailing whitespace are removed if it is part of a sequence of `window` words
    that also occurs in a document with a smaller id. Words are split on ASCII whitespace without
    normalization, and all windows are matched against the original input. Duplicates within a
    document, or among rows with the same id, are kept. Null ids sort last. Null or empty texts and
    texts shorter than the window are unchanged. Empty input returns no rows, and other columns
    are ignored.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    blocks = BlockStore(corpus.select_texts(docs), block_bytes)
    prefilter = blocks.tally("sieve", spare_bits=_FILTER_SPARE_BITS)
    graph = blocks.tally("graph")

    def build_walks(batch: pa.RecordBatch) -> _BlockWalks:
        return _BlockWalks(batch, window, prefilter, graph)

    def request_prefilter_counts(block_id: int, batch: pa.RecordBatch) -> pa.Table:
        return prefilter.ask(block_id, build_walks(batch).edges)

    def request_graph_counts(
        block_id: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        return graph.ask(block_id, build_walks(batch).sieved(responses)[2])

    def compact_paths(
        block_id: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> pa.Table:
        return build_walks(batch).paths(block_id, responses)

    prefilter_counts = prefilter.totals(
        blocks.map(request_prefilter_counts, REQUEST_SCHEMA)
    )
    graph_counts = graph.totals(
        blocks.join(prefilter_counts, request_graph_counts, REQUEST_SCHEMA)
    )
    duplicates = _with_source_doc(
        blocks.join(prefilter_counts.union(graph_counts), compact_paths, _PATH_SCHEMA)
    )
    return blocks.join(
        duplicates,
        lambda _, batch, paths: build_walks(batch).without(paths),
        _OUTPUT_SCHEMA,
    )


def _with_source_doc(paths: DataFrame) -> DataFrame:
    """Return each block's candidate paths for removal, with the earliest document for each."""
    # A path has one small row per block, regardless of its frequency. The aggregation and the join
    # both reuse this shuffle.
    paths = paths.repartition("path")
    earliest = (
        "min(struct(isnull(first_doc), first_doc, block, number, n_here, occurrences))"
    )
    source_docs = paths.groupBy("path").agg(expr(f"{earliest}.first_doc AS source_doc"))
    is_candidate = "source_doc IS NOT NULL AND (first_doc IS DISTINCT FROM source_doc OR n_here > 1)"
    return (
        paths.join(source_docs.hint("merge"), "path")
        .filter(f"occurrences IS NOT NULL OR {is_candidate}")
        .select("block", "number", "source_doc", "occurrences")
    )


@dataclass(frozen=True)
class _BlockWalks:
    """One block's documents as graph walks. Positions are word indices within the block."""

    rows: pa.RecordBatch
    window: int
    sieve: Tally
    graph: Tally

    @cached_property
    def words(self) -> Words:
        return split_words(self.rows["text"])

    @cached_property
    def starts(self) -> np.ndarray:
        """The start position of each edge."""
        return self.words.run_starts(self.window)

    @cached_property
    def nodes(self) -> np.ndarray:
        """The hash of the node at each position."""
        return hash_ngrams(self.words.hashes(), self.window - 1)

    @cached_property
    def edges(self) -> np.ndarray:
        return hash_pairs(self.nodes[self.starts], self.nodes[self.starts + 1])

    def sieved(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions of possible duplicate edges and their nodes, and hashes of both."""
        is_candidate = self.sieve.look_up(responses, self.edges)[0] > 1
        edge_pos = self.starts[is_candidate]
        node_pos = np.flatnonzero(
            _coverage_mask(edge_pos, edge_pos + 2, len(self.nodes))
        )
        return (
            edge_pos,
            node_pos,
            np.concatenate([self.edges[is_candidate], self.nodes[node_pos]]),
        )

    def compacted(self, responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of each occurrence of a repeated nonbranching path."""
        edge_pos, node_pos, keys = self.sieved(responses)
        edge_freq, node_freq = np.split(
            self.graph.look_up(responses, keys)[0], [len(edge_pos)]
        )
        adjacent = np.flatnonzero(np.diff(edge_pos) == 1)
        node_freq = node_freq[node_pos.searchsorted(edge_pos[adjacent] + 1)]
        nonbranching = adjacent[
            (edge_freq[adjacent] == node_freq) & (node_freq == edge_freq[adjacent + 1])
        ]
        is_start, is_end = edge_freq > 1, edge_freq > 1
        is_start[nonbranching + 1], is_end[nonbranching] = False, False
        return edge_pos[is_start], edge_pos[is_end] + self.window

    def paths(self, block_id: int, responses: pa.Table) -> pa.Table:
        """Return distinct paths keyed by content digest, with their earliest document in the block.

        Occurrence positions are emitted as separate rows with unique keys, so the occurrences of a
        frequent path are never all shuffled to a single task.
        """
        starts, ends = self.compacted(responses)
        normalized, offsets = self.words.spaced()
        spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
        digests = [
            sha256(normalized[start:end]).digest()[:_DIGEST_BYTES]
            for start, end in spans
        ]
        encoded = pa.array(digests, pa.binary()).dictionary_encode()
        path_ids = encoded.indices.cast(pa.int64())
        grouped = pa.table({"number": path_ids, "doc": self._doc_at(starts)}).group_by(
            "number", False
        )
        paths = grouped.aggregate([("doc", "min"), ([], "count_all")])
        paths = paths.rename_columns(["number", "first_doc", "n_here"])
        paths = paths.add_column(0, "path", encoded.dictionary.take(paths["number"]))

        occurrences = pa.StructArray.from_arrays(
            [path_ids, starts, ends], ["number", "start", "end"]
        )
        chunk_offsets = range(0, len(occurrences) + 1, _OCCURRENCES_PER_ROW)
        occurrence_chunks = {
            "path": [
                block_id.to_bytes(8) + offset.to_bytes(4) for offset in chunk_offsets
            ],
            "occurrences": pa.ListArray.from_arrays(
                [*chunk_offsets, len(occurrences)], occurrences
            ),
        }
        combined = pa.concat_tables(
            [paths, pa.table(occurrence_chunks)], promote_options="default"
        )
        return combined.add_column(1, "block", pa.repeat(block_id, len(combined)))

    def without(self, duplicates: pa.Table) -> pa.Table:
        """Return the documents after removing paths that first occur in an earlier document."""
        path_ids, starts, ends = (
            duplicates["occurrences"].combine_chunks().flatten().flatten()
        )
        starts, ends = starts.to_numpy(), ends.to_numpy()
        source_docs = duplicates["source_doc"].take(
            pc.index_in(path_ids, duplicates["number"])
        )
        is_later = np.array(
            pc.greater(self._doc_at(starts), source_docs).fill_null(
                source_docs.is_valid()
            )
        )
        remove_mask = _coverage_mask(
            starts[is_later], ends[is_later], len(self.words.starts)
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": self.words.counts,
                "n_removed": np.diff(lengths_to_offsets(remove_mask)[self.words.first]),
                "text": self.words.texts_without(remove_mask),
            }
        )

    def _doc_at(self, positions: np.ndarray) -> pa.Array:
        return self.rows["doc_id"].take(self.words.text_of[positions])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0
