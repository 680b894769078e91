"""Stored tables hash-partitioned by key, so that an update rewrites only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from casebook.functions.sql import quoted
from casebook.operators.changes import replace_keys
from casebook.sources.catalog import KEY_PART, Database, Version
from casebook.sources.workspace import estimate_input_bytes

# Tables get at least MIN_PARTITIONS partitions, and enough to keep each near PARTITION_BYTES.
MIN_PARTITIONS = 16
PARTITION_BYTES = 1 << 30


def partition_for_key(key: str, num_partitions: int) -> Column:
    """Return each row's partition ID. Rows with null keys never change and get their own partition."""
    quoted_key = quoted(key)
    return expr(
        f"nvl2({quoted_key}, int(pmod(xxhash64({quoted_key}), {num_partitions})), {num_partitions}) AS {KEY_PART}"
    )


def find_affected_partitions(
    keys: DataFrame, key: str, num_partitions: int
) -> list[int]:
    """Return the sorted IDs of the partitions that `keys` map to."""
    return sorted(
        partition_id
        for (partition_id,) in keys.select(partition_for_key(key, num_partitions))
        .distinct()
        .collect()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A database table that is read and updated by `key`."""

    database: Database
    name: str
    key: str

    def store(self, version: Version, df: DataFrame) -> None:
        """Overwrite the table, choosing the partition count from the estimated size of `df`."""
        num_partitions = max(
            MIN_PARTITIONS, estimate_input_bytes(df, files_only=True) // PARTITION_BYTES
        )
        version.write_parts(self.name, self._dealt(df, num_partitions), num_partitions)

    def near(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the partitions that `keys` map to, pruning the other partitions."""
        num_partitions = self.database.key_parts(self.name)
        return self.database.read_table(
            self.name,
            num_partitions and find_affected_partitions(keys, self.key, num_partitions),
        )

    def replace(self, version: Version, keys: DataFrame, updates: DataFrame) -> None:
        """Replace the rows for `keys` with `updates`, rewriting only the affected partitions.

        `keys` must be distinct and checkpointed. An unpartitioned table, such as one from a full
        load, is partitioned on its first update.
        """
        num_partitions = self.database.key_parts(self.name)
        affected_partitions = num_partitions and find_affected_partitions(
            keys, self.key, num_partitions
        )
        merged = replace_keys(
            self.database.read_table(self.name, affected_partitions),
            self.key,
            keys,
            updates,
        )
        if num_partitions is None:
            self.store(version, merged)
        elif affected_partitions:
            version.write_parts(
                self.name,
                self._dealt(merged, num_partitions),
                num_partitions,
                affected_partitions,
            )

    def _dealt(self, df: DataFrame, num_partitions: int) -> DataFrame:
        # Rebalancing keeps files per partition low while letting many tasks write a large partition.
        return df.select("*", partition_for_key(self.key, num_partitions)).hint(
            "rebalance", KEY_PART
        )
