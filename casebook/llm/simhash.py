"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from casebook.llm import corpus
from casebook.llm.words import concat_ranges, split_words
from casebook.operators.components import connected_components, spanning_stars
from casebook.operators.joins import Lookup
from casebook.sources.workspace import checkpoint

SEED = 42

# Upper bound on the average number of fingerprints per tile. Comparing two tiles takes 8 MB.
TILE_SIZE = 1024

# Target size of a cell (band hash bucket) in tiles. Its fingerprints span about 25 popcounts.
_TILES_PER_CELL = 8

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def compute_fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and repeated shingles count each time.
    A text shorter than `shingle_words` is a single shingle. A text with no words has fingerprint 0.
    """
    words = split_words(texts)
    normalized, offsets = words.spaced()
    normalized = normalized.lower()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    spans = zip(
        offsets[starts].tolist(),
        (offsets[starts + widths.repeat(n_shingles)] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], SEED) for start, end in spans], "<u8"
    )

    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint`, `component_id`, `group_size` and `kept` flag.

    Fingerprints within Hamming distance `radius` share an edge, and each connected component is a
    group. A group's id is its smallest `doc_id`, or null if all its ids are null. The row with that
    id is kept; if ids tie, exactly one is. Fingerprints are deduplicated before comparison.

    Null and blank texts have fingerprint 0, so they are grouped together. Empty input returns no
    rows, and other columns are ignored.
    """
    return _group_near_duplicates(docs, shingle_words, radius).drop("identity")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the row that `find_near_duplicates` keeps for each group, with all its columns."""
    return corpus.filter_by_keep_flags(
        docs, _group_near_duplicates(docs, shingle_words, radius)
    )


def link_fingerprints(distinct: DataFrame, radius: int) -> DataFrame:
    """Return spanning edges of the graph linking distinct fingerprints within `radius` bits.

    Each tile holds fingerprints with the same popcount, so tile pairs whose popcounts differ by
    more than the radius are pruned. All other tile pairs in a cell are compared exhaustively.
    A cell is a hash bucket of one band of bits. Bucketing keeps the work linear and misses no
    matches, because matching fingerprints agree on at least one of `radius + 1` bands. The tile
    pairs of a skewed cell are spread across many tasks.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be from 0 to 63 bits")
    bucketed = _assign_band_buckets(distinct, radius)
    tile_counts = bucketed.groupBy("stack").agg(
        ceil(count("*") / TILE_SIZE).alias("height")
    )
    count_lookup = Lookup(tile_counts, "stack")
    tile_key = expr(
        "struct(stack, pmod(xxhash64(fingerprint), height) AS layer) AS tile"
    )
    tiles = (
        count_lookup.onto(bucketed, "inner")
        .groupBy(tile_key)
        .agg(collect_list("fingerprint"))
    )
    tiles = checkpoint(tiles.toDF("tile", "members"))

    popcounts = expr(
        f"explode(sequence(tile.stack.ones, tile.stack.ones + {radius})) AS ones"
    )
    probes = tiles.select("*", popcounts).withColumn(
        "stack", struct("tile.stack.cell", "ones")
    )
    return (
        count_lookup.onto(probes, "inner")
        .selectExpr("*", "explode(sequence(0, height - 1)) AS layer")
        .withColumn("other", struct("stack", "layer"))
        .filter("tile <= other")
        .join(tiles.toDF("other", "others").hint("merge"), "other")
        .select("members", "others")
        .mapInArrow(partial(_compare_tiles, radius=radius), "node long, root long")
    )


def _assign_band_buckets(distinct: DataFrame, radius: int) -> DataFrame:
    """Return one row per fingerprint and band, keyed by `stack`: its cell and popcount."""
    n_cells = distinct.count() // (TILE_SIZE * _TILES_PER_CELL) + 1
    n_bands = radius + 1
    masks = [
        sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)
    ]
    cell_by_band = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(n_cells))
        + band * n_cells
        for band, mask in enumerate(np.array(masks, np.uint64).view(np.int64).tolist())
    ]
    bucketed = distinct.select(
        "fingerprint", explode(array(*cell_by_band)).alias("cell")
    )
    return bucketed.selectExpr(
        "fingerprint", "(cell, bit_count(fingerprint) AS ones) AS stack"
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    fingerprinted = corpus.map_texts(
        docs.select(corpus.doc_key().alias("identity"), corpus.text().alias("text")),
        lambda texts: [pa.array(compute_fingerprints(texts, shingle_words))],
        "fingerprint long",
    )
    rank = "(isnull(identity.doc_id) AS unnamed, identity, monotonically_increasing_id() AS row)"
    fingerprinted = checkpoint(
        fingerprinted.selectExpr("fingerprint", f"{rank} AS rank")
    )
    min_rank = F.min("rank").alias("rank")
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(min_rank, count("*").alias("size"))
    )
    components = connected_components(
        link_fingerprints(distinct.select("fingerprint"), radius)
    )
    clustered = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    clustered = checkpoint(
        clustered.withColumn("component", coalesce("component", "fingerprint"))
    )

    groups = clustered.groupBy("component").agg(
        min_rank.alias("keeper"), F.sum("size").alias("size")
    )
    duplicate_groups = Lookup(groups.filter("size > 1"), "component")
    members = duplicate_groups.onto(clustered.drop("rank", "size"), "inner").drop(
        "component"
    )
    annotated = Lookup(members, "fingerprint").onto(fingerprinted)
    return annotated.withColumn("keeper", coalesce("keeper", "rank")).selectExpr(
        "rank.identity.doc_id",
        "fingerprint",
        "keeper.identity.doc_id AS component_id",
        "coalesce(size, 1L) AS group_size",
        "rank.row = keeper.row AS kept",
        "rank.identity",
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find matches in each tile pair and emit only enough edges to preserve connectivity."""

    def generate_edges() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_tile, right_tile in zip(*batch.columns):
                left = left_tile.values.to_numpy()
                right = right_tile.values.to_numpy()
                distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                matches = np.flatnonzero((distance <= radius) & (distance > 0))
                if len(matches):
                    endpoints = [
                        left[matches // len(right)],
                        right[matches % len(right)],
                    ]
                    yield pa.record_batch(endpoints, ["node", "root"])

    return spanning_stars(generate_edges())
