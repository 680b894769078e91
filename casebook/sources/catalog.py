"""Catalog databases with atomic table writes that are safe to retry after a failure.

Tables are never overwritten in place. New data is written to a new folder under `_versions` and
committed by writing a manifest of its tables last. The catalog is then updated to point to it. A
session that opens the location resolves each table to the latest committed version containing it.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casebook.functions.sql import quoted, quote_identifiers, text_literal
from casebook.sources.local import empty_frame
from casebook.sources.paths import (
    get_file_system,
    glob_paths,
    qualified_path,
    read_text,
    create_text_file_atomically,
)
from casebook.sources.workspace import run_concurrently, get_shared_folder, unique_name

# Partition column for tables that are hash-partitioned by key.
KEY_PART = "key_part"

VERSIONS = "_versions"
_MANIFEST_FILE = "_tables.json"


@dataclass(frozen=True)
class Database:
    """A database that stores its tables under its location, so later sessions can recover them.

    Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    name: str
    location: str
    file_format: str = "parquet"

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name, quoted for use in SQL."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def folder(self, table: str) -> str:
        """Return the data folder of a table that is written in place."""
        return f"{self.location}/{table}"

    def holds(self, *patterns: str) -> bool:
        """Return whether any path under the location matches one of the glob patterns."""
        return any(glob_paths(self.spark, self.folder(pattern)) for pattern in patterns)

    def create_table(
        self, table: str, schema: StructType, batched: bool = False
    ) -> None:
        """Create an empty table if it does not exist. Set `batched` for use with `write_batch`."""
        options = "OPTIONS (recursiveFileLookup 'true')" if batched else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema.toNullable().toDDL()}) "
            f"USING {self.file_format} {options} LOCATION {text_literal(self.folder(table))}"
        )

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def list_tables(self) -> list[str]:
        """Return the sorted names of all tables and permanent views."""
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.name)}").collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def read_table(
        self, table: str, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruning a hash-partitioned table to the given `partitions`."""
        df = self.spark.table(self.qualified(table))
        if partitions is not None:
            df = df.filter(
                f"{KEY_PART} IN ({', '.join(map(str, partitions)) or 'NULL'})"
            )
        return df.drop(KEY_PART)

    def key_parts(self, table: str) -> int | None:
        """Return the number of hash partitions, or None if the table is not hash-partitioned."""
        return self._newest_layouts().get(table, {}).get("key_parts")

    def refresh_table(self, table: str) -> None:
        """Refresh cached metadata to pick up files written outside the catalog, e.g. by streams."""
        self.spark.catalog.refreshTable(self.qualified(table))

    def overwrite_table(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create the table or replace its data and schema. `df` may read from the same table."""
        with self.new_version() as version:
            version.write(table, df, partition_by)

    def overwrite_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in one commit. If any write fails, no table changes."""
        with self.new_version() as version:
            run_concurrently(
                self.spark, [partial(version.write, *item) for item in tables.items()]
            )

    @contextmanager
    def new_version(self) -> Iterator["Version"]:
        """Yield a new version whose tables are committed together when the block succeeds.

        On failure, its folder is deleted. Superseded data is retained for existing readers.
        """
        names = (path.split("/")[-1] for path in self._paths(f"{VERSIONS}/[0-9]*_*"))
        version_number = max((int(name.split("_")[0]) for name in names), default=0) + 1
        version = Version(self, f"{VERSIONS}/{unique_name(f'{version_number:09d}')}")
        try:
            yield version
            for table in version.layouts:
                self._attached_folder(table)
        except BaseException:
            file_system, version_path = get_file_system(
                self.spark, self.folder(version.folder)
            )
            file_system.delete(version_path, True)
            raise
        if version.layouts:
            manifest_path = self.folder(f"{version.folder}/{_MANIFEST_FILE}")
            create_text_file_atomically(
                self.spark, manifest_path, json.dumps(version.layouts)
            )
            self._attach(version.layouts)

    def reopen(self) -> "Database":
        """Register the latest committed version of each versioned table in the catalog."""
        self._attach(self._newest_layouts())
        return self

    def superseded_folders(self) -> list[str]:
        """Return the committed folders that no table references any more and can be expired."""
        referenced = set()
        for layout in self._newest_layouts().values():
            referenced |= {layout["folder"], *layout.get("parts", {}).values()}
        in_use = {*referenced, *(folder.rpartition("/")[0] for folder in referenced)}
        committed = {
            path.rpartition("/")[0]
            for path in self._paths(f"{VERSIONS}/*/{_MANIFEST_FILE}")
        }
        tables = [
            p
            for p in self._paths(f"{VERSIONS}/*/[!_]*")
            if p.rpartition("/")[0] in committed
        ]
        partitions = (
            path
            for p in tables
            if p in in_use
            for path in self._paths(f"{p}/{KEY_PART}=*")
        )
        return sorted(map(self.folder, {*tables, *partitions} - in_use))

    def move_table(self, table: str, folder: str) -> None:
        """Change the table's location in the catalog without moving any files."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET LOCATION {text_literal(folder)}"
        )

    def write_batch(self, table: str, batch_id: int, df: DataFrame) -> None:
        """Write a batch to a batched table. Rewriting the same batch ID replaces its rows."""
        write_batch_folder(df, self.folder(table), batch_id, self.file_format)
        self.refresh_table(table)

    def _paths(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to the database location."""
        matches = glob_paths(self.spark, self.folder(pattern))
        return [
            "/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in matches
        ]

    def _newest_layouts(self) -> dict[str, dict]:
        entries = sorted(path.rsplit("/", 1) for path in self._paths(f"{VERSIONS}/*/*"))
        committed = {version for version, name in entries if name == _MANIFEST_FILE}
        latest = {name: version for version, name in entries if version in committed}
        layouts = {}
        for version in sorted(set(latest.values())):
            layouts |= json.loads(
                read_text(self.spark, self.folder(f"{version}/{_MANIFEST_FILE}"))
            )
        return layouts

    def _attach(self, layouts: Mapping[str, dict]) -> None:
        run_concurrently(
            self.spark, [partial(self._attach_table, *item) for item in layouts.items()]
        )

    def _attach_table(self, table: str, layout: dict) -> None:
        """Register a table in the catalog. Once complete, the table comment records its folder."""
        if self._attached_folder(table) == layout["folder"]:
            return
        name = self.qualified(table)
        comment = text_literal(layout["folder"])
        partition_cols = quote_identifiers(layout["partition_by"])
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({layout['columns']}) USING {self.file_format} "
            f"LOCATION {text_literal(self.folder(layout['folder']))} "
            + (
                f"PARTITIONED BY ({partition_cols})"
                if partition_cols
                else f"COMMENT {comment}"
            )
        )
        if not partition_cols:
            return
        self.spark.catalog.recoverPartitions(name)
        if partitions := layout.get("parts"):
            partition_specs = " ".join(
                f"PARTITION ({KEY_PART} = {partition}) LOCATION {text_literal(self.folder(folder))}"
                for partition, folder in partitions.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = {comment})")
        self.refresh_table(table)

    def _attached_folder(self, table: str) -> str | None:
        """Return the table's registered version folder, if any. Raise if it is not external.

        Dropping a managed table in order to replace it would delete files that we do not own.
        """
        if not self.has_table(table):
            return None
        metadata = self.spark.catalog.getTable(self.qualified(table))
        if metadata.tableType != "EXTERNAL":
            raise ValueError(
                f"{self.name}.{table} is a view or a managed table; rename it first"
            )
        return metadata.description


@dataclass(frozen=True)
class Version:
    """An uncommitted version folder and the layouts of the tables written to it so far."""

    database: Database
    folder: str
    layouts: dict[str, dict] = field(default_factory=dict)

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a full table to this version."""
        folder = f"{self.folder}/{table}"
        partition_cols = list(partition_by)
        writer = df.write.partitionBy(partition_cols).format(self.database.file_format)
        writer.save(self.database.folder(folder))
        schema = df.schema.toNullable().toDDL()
        self.layouts[table] = {
            "folder": folder,
            "columns": schema,
            "partition_by": partition_cols,
        }

    def read(self, table: str) -> DataFrame:
        """Read an unpartitioned table from this version, for validation before the commit."""
        layout = self.layouts[table]
        database = self.database
        reader = database.spark.read.format(database.file_format).schema(
            layout["columns"]
        )
        return reader.load(database.folder(layout["folder"]))

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        num_partitions: int,
        replaced: Sequence[int] | None = None,
    ) -> None:
        """Write `df` partitioned by `key_part`. If `replaced` is set, retain other partitions."""
        self.write(table, df, [KEY_PART])
        existing = (
            {} if replaced is None else self.database._newest_layouts()[table]["parts"]
        )
        partitions = {
            p: existing[p] for p in existing.keys() - set(map(str, replaced or ()))
        }
        written = self.database._paths(f"{self.folder}/{table}/{KEY_PART}=*")
        partitions |= {folder.rpartition("=")[2]: folder for folder in written}
        self.layouts[table] |= {"key_parts": num_partitions, "parts": partitions}


def ensure_database(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    file_format: str = "parquet",
) -> Database:
    """Open or create a database. The location defaults to the session's warehouse."""
    location_sql = (
        f"LOCATION {text_literal(qualified_path(spark, location))}" if location else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {location_sql}")
    resolved_location = unquote(spark.catalog.getDatabase(name).locationUri)
    return Database(spark, name, resolved_location, file_format).reopen()


def scratch_database(spark: SparkSession, label: str) -> Database:
    """Create a uniquely named database in the shared folder, for jobs with no output database."""
    name = unique_name(f"casebook_{label}")
    return ensure_database(spark, name, f"{get_shared_folder(spark)}/{name}")


def batch_folder(folder: str, batch_id: int) -> str:
    """Return the path of a batch within a table's folder."""
    return f"{folder}/batch-{batch_id:09d}"


def write_batch_folder(
    df: DataFrame,
    folder: str,
    batch_id: int,
    file_format: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write or overwrite a batch, adding a `_SUCCESS` marker once all its files are written."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer = writer.option("partitionOverwriteMode", "static")
    writer.save(
        batch_folder(folder, batch_id), file_format, "overwrite", list(partition_by)
    )


def list_committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Return the IDs of the committed batches in a folder, in ascending order."""
    markers = glob_paths(spark, f"{folder}/batch-*/_SUCCESS")
    return sorted(
        int(marker.split("/")[-2].removeprefix("batch-")) for marker in markers
    )


def read_batches(
    spark: SparkSession,
    folder: str,
    batch_ids: Iterable[int],
    schema: StructType,
    file_format: str,
    partitions: Sequence[int] | None = None,
) -> DataFrame:
    """Read the given batches, isolated from concurrent writes to other batches.

    For hash-partitioned batches, pass `partitions` to read only those partitions.
    """
    paths = [batch_folder(folder, batch_id) for batch_id in batch_ids]
    if partitions is not None:
        partition_glob = f"{KEY_PART}={{{','.join(map(str, partitions))}}}"
        paths = [
            match
            for path in paths
            for match in glob_paths(spark, f"{path}/{partition_glob}")
        ]
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.load(paths, file_format, schema, recursiveFileLookup=True)
