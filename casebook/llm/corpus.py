"""Shared helpers for corpus operators: input columns, batch chunking, labels and filtering."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    struct,
    xxhash64,
)

from casebook.operators.joins import Lookup

# Target bytes of text that a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 32


def text() -> Column:
    """Return the `text` column, with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return struct(doc_id(), xxhash64(text()).alias("text_hash"))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text`."""
    return docs_df.select(doc_id(), text().alias("text"))


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into chunks whose `row_sizes` sum to about `chunk_size`."""
    row_sizes = row_sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.unique(
        (row_sizes.cumsum() - row_sizes) // chunk_size, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `chunk_size` bytes of `text`."""
    for batch in batches:
        yield from split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), chunk_size
        )


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    columns: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the non-null `text` column with the `columns` that `func` returns for each chunk."""
    passthrough_schema = docs_df.drop("text").schema

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, chunk_size):
            arrays = [*chunk.drop_columns("text").columns, *func(chunk["text"])]
            yield pa.record_batch(arrays, [str(i) for i in range(len(arrays))])

    return docs_df.mapInArrow(map_partition, f"{passthrough_schema.toDDL()}, {columns}")


def build_label_lookup(labels_df: DataFrame, label_col: str) -> Lookup:
    """Build a lookup of one boolean `label` per `doc_id`, true if any row has 1 in `label_col`.

    Rows with a null id, or with a value other than 0 or 1, are ignored.
    """
    valid_df = labels_df.select(doc_id(), col(label_col).cast("int").alias("label"))
    valid_df = valid_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    return Lookup(
        valid_df.groupBy("doc_id").agg(expr("max(label) = 1 AS label")), "doc_id"
    )


def filter_by_keep_flags(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter documents by `flags_df` (`identity`, `kept`), preserving all their columns.

    Documents without a flag are kept. Rows with the same id and text share an `identity` key; if
    their flags conflict, they are deduplicated to exactly one row.
    """
    key_flags_df = flags_df.groupBy("identity").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    drop_lookup = Lookup(
        key_flags_df.filter("NOT all_stay").drop("all_stay"), "identity"
    )
    keyed_df = docs_df.select(doc_key().alias("identity"), struct("*").alias("row"))
    retained_df = drop_lookup.onto(keyed_df, "left_anti").select("row.*")
    if drop_lookup.table.filter("one_stays").isEmpty():
        return retained_df
    duplicate_groups = (
        drop_lookup.onto(keyed_df, "inner").filter("one_stays").groupBy("identity")
    )
    return retained_df.union(
        duplicate_groups.agg(expr("min_by(row, to_json(row)) AS row")).select("row.*")
    )
