"""Checkpointed stream writers and incrementally updated sink tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from casebook.functions.sql import quoted, quote_identifiers
from casebook.operators.keyed import partition_for_key, find_affected_partitions
from casebook.sources.catalog import (
    KEY_PART,
    Database,
    list_committed_batches,
    read_batches,
    write_batch_folder,
)
from casebook.sources.local import empty_frame

BATCH_ID_COLUMN = "batch_id"

# Number of micro-batches between compactions of a RunningTable's changelog.
COMPACT_EVERY = 100


def build_stream_writer(
    stream_df: DataFrame, database: Database, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints under the database directory and resumes after a restart.

    It triggers every `interval` (e.g. `1 minute`). Without an interval, it processes all
    available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{database.name}.{name}")
        .option("checkpointLocation", database.folder(f"_checkpoints/{name}"))
        .trigger(**trigger)
    )


def for_each_batch(
    stream_df: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `write_batch` must be idempotent, as batches can be retried."""
    # Adaptive query execution is disabled in a streaming query's session. A union uses the session
    # of its first input, so starting from an empty DataFrame runs each batch in the caller's session.
    empty_df = empty_frame(database.spark, stream_df.schema)
    writer = build_stream_writer(stream_df, database, name, interval).outputMode(
        output_mode
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(empty_df.union(batch_df), batch_id)
    ).start()


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by `keys`; in update mode `is_new` is true in a group's first batch only.

    Unlike `dropDuplicates`, partial aggregation deduplicates before the shuffle, so a heavily
    duplicated row does not cause skew. The streaming timestamp is fixed per batch and stays the
    same on replay.
    """
    return (
        stream_df.withColumn("_seen", current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, expr("min(_seen) = max(_seen) AS is_new"))
    )


@dataclass(frozen=True)
class RunningTable:
    """A merge-on-read table with one row per key, where each micro-batch writes only its changes.

    Changes are appended to the changelog table `<name>_log`, and the view `name` merges them by
    key. Each column takes its latest value unless `folds` maps it to `sum`, `min` or `max`. The
    changelog is periodically compacted into a new directory, so read cost does not grow with the
    number of batches. If `parts` is set, files are hash-partitioned on the first key column, so
    key lookups can prune partitions.
    """

    database: Database
    name: str
    schema: StructType
    keys: Sequence[str]
    folds: Mapping[str, str]
    parts: int | None = None

    @classmethod
    def create(
        cls,
        database: Database,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        parts: int | None = None,
        **agg_funcs: str,
    ) -> "RunningTable":
        """Create the changelog table and the view, or recover them after a restart."""
        table = cls(database, name, schema, keys, agg_funcs, parts)
        database.create_table(table.log, table._log_schema, batched=True)
        latest_batch_id = max(
            list_committed_batches(database.spark, f"{database.folder(table.log)}*"),
            default=0,
        )
        if latest_batch_id >= COMPACT_EVERY:
            database.move_table(table.log, table._folder(latest_batch_id))
        columns = ", ".join(table._folded(name) for name in schema.names)
        database.create_view(
            name,
            f"SELECT {columns} FROM {database.qualified(table.log)} GROUP BY {quote_identifiers(keys)}",
        )
        return table

    @property
    def log(self) -> str:
        """The name of the changelog table."""
        return f"{self.name}_log"

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch's changes, overwriting any earlier attempt at the same batch."""
        log_df = changes_df.selectExpr(
            *map(quoted, self.schema.names), f"{batch_id}L AS {BATCH_ID_COLUMN}"
        )
        should_compact = self._folder(batch_id) != self._folder(batch_id - 1)
        if should_compact:
            snapshot_df = self.as_of(batch_id - 1).selectExpr(
                "*", f"{batch_id - 1}L AS {BATCH_ID_COLUMN}"
            )
            log_df = log_df.unionByName(snapshot_df)
        partition_columns = [KEY_PART] if self.parts else []
        if partition_columns:
            log_df = log_df.select("*", partition_for_key(self.keys[0], self.parts))
        # Rebalance to avoid writing one small file per state partition.
        rebalanced_df = log_df.hint("rebalance", *(partition_columns or self.keys))
        write_batch_folder(
            rebalanced_df,
            self._folder(batch_id),
            batch_id,
            self.database.file_format,
            partition_columns,
        )
        if should_compact:
            self.database.move_table(self.log, self._folder(batch_id))
        self.database.refresh_table(self.log)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the changes written by a committed batch."""
        return (
            self._read(batch_id, [batch_id])
            .filter(f"{BATCH_ID_COLUMN} = {batch_id}")
            .drop(BATCH_ID_COLUMN)
        )

    def as_of(self, batch_id: int, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table after `batch_id`.

        If `near` is given, read only the partitions that hold its values of the first key column.
        """
        committed_ids = list_committed_batches(
            self.database.spark, self._folder(batch_id)
        )
        parts = (
            None
            if near is None
            else find_affected_partitions(near, self.keys[0], self.parts)
        )
        log_df = self._read(
            batch_id,
            [
                committed_id
                for committed_id in committed_ids
                if committed_id <= batch_id
            ],
            parts,
        )
        agg_exprs = [
            expr(self._folded(name))
            for name in self.schema.names
            if name not in self.keys
        ]
        return (
            log_df.groupBy(*self.keys).agg(*agg_exprs)
            if agg_exprs
            else log_df.drop(BATCH_ID_COLUMN).distinct()
        )

    @property
    def _log_schema(self) -> StructType:
        return StructType([*self.schema]).add(BATCH_ID_COLUMN, LongType())

    def _folder(self, batch_id: int) -> str:
        n_compactions = batch_id // COMPACT_EVERY
        return self.database.folder(self.log) + (
            f"-{n_compactions}" if n_compactions > 0 else ""
        )

    def _read(
        self, batch_id: int, batch_ids: list[int], parts: list[int] | None = None
    ) -> DataFrame:
        spark = self.database.spark
        log_dir = self._folder(batch_id)
        schema = self._log_schema
        return read_batches(
            spark, log_dir, batch_ids, schema, self.database.file_format, parts
        )

    def _folded(self, column: str) -> str:
        name = quoted(column)
        if column in self.keys:
            return name
        agg_func = self.folds.get(column)
        return (
            f"{agg_func}({name}) AS {name}"
            if agg_func
            else f"max_by({name}, {BATCH_ID_COLUMN}) AS {name}"
        )
