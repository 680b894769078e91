"""Input table readers. Each table is a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from casebook.register.schema import MODEL, RAW_SCHEMA

# Micro-batch size for processing a backlog. Stopping a stream loses at most one batch of work.
STREAM_BATCH_BYTES = 256 << 30


def _delivery_schema(id_column: str) -> StructType:
    return (
        StructType()
        .add(id_column, LongType())
        .add("source_path", StringType())
        .add("received_at", TimestampNTZType())
        .add("payload", BinaryType())
    )


_UPDATE_METADATA_SCHEMA = (
    StructType()
    .add("update_id", LongType())
    .add("change_type", StringType())
    .add("changed_at", TimestampNTZType())
    .add("received_at", TimestampNTZType())
)

SCHEMAS = {
    **MODEL.entities,
    "flat_register": RAW_SCHEMA,
    "register_archives": _delivery_schema("archive_id"),
    "register_files": _delivery_schema("file_id"),
    "register_updates": StructType([*_UPDATE_METADATA_SCHEMA, *RAW_SCHEMA]),
}


def read(
    spark: SparkSession, data_dir: str, table: str, as_found: bool = False
) -> DataFrame:
    """Read a table with its declared schema, or infer one if it has none or `as_found` is set."""
    schema = None if as_found else SCHEMAS.get(table)
    return spark.read.load(f"{data_dir}/{table}.parquet", "parquet", schema)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read(spark, data_dir, table) for table in tables]


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read a table's files as a streaming DataFrame."""
    # Spark treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = f"{data_dir}/{{{table}.parquet}}"
    return spark.readStream.load(
        pattern, "parquet", SCHEMAS[table], maxBytesPerTrigger=batch_bytes
    )
