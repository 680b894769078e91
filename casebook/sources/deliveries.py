"""Read delivered files and ZIP archives into DataFrames.

Deliveries are a DataFrame with one row per file: a BIGINT ID as the first column, `source_path`,
`received_at` and the file's bytes in `payload`. Files too large to inline have their path in the
optional `stored_at` column instead, and tasks stream them from storage.
"""

import codecs
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    arrow_udf,
    coalesce,
    count,
    decode,
    expr,
    length,
    sha2,
    sort_array,
    split,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from casebook.functions.sql import (
    array_literal,
    with_pushdown_barrier,
    quoted,
    text_literal,
)
from casebook.sources import unpacking
from casebook.sources.paths import list_input_paths
from casebook.sources.stores import Stores
from casebook.sources.unpacking import Dialect

PIPE_LATIN1 = Dialect()
MAX_PAYLOAD_BYTES = 64 << 20
CORRUPT_RECORD = "_corrupt_record"

_ROWS_PER_BATCH = 1000


def read_folder_deliveries(
    spark: SparkSession,
    folder: str,
    id_column: str,
    pattern: str = "*",
    max_payload_bytes: int = MAX_PAYLOAD_BYTES,
) -> DataFrame:
    """Read a folder's files as deliveries. Empty files are failed transfers, timestamped on read.

    The ID is a hash of path, size and modification time, so a file that has been replaced, or was
    still being copied during the previous scan, is treated as a new delivery.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    small = files.where(f"length <= {max_payload_bytes}")
    large = files.where(f"length > {max_payload_bytes}").drop("content")
    empty = list_input_paths(files).join(files.select("path"), "path", "left_anti")
    return (
        small.unionByName(
            large.withColumn("stored_at", large.path), allowMissingColumns=True
        )
        .unionByName(empty, allowMissingColumns=True)
        .selectExpr(
            f"xxhash64(path, length, modificationTime) AS {quoted(id_column)}",
            "path AS source_path",
            "coalesce(CAST(modificationTime AS TIMESTAMP_NTZ), localtimestamp()) AS received_at",
            "content AS payload",
            "stored_at",
        )
    )


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    dialect: Dialect = PIPE_LATIN1,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read files with identical headers using Spark's CSV source. Columns default to strings.

    Records with the wrong field count keep their raw text in `_corrupt_record`. If no field
    contains a line break, disable `multi_line` so that Spark can split a file across tasks.
    """
    reader = spark.read.options(
        header=True,
        sep=dialect.separator,
        encoding=_java_charset(dialect.encoding),
        escape='"',
        multiLine=multi_line,
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )
    fields = (schema or reader.csv(paths).schema).fields
    return reader.csv(
        paths, StructType([*fields, StructField(CORRUPT_RECORD, StringType())])
    )


def list_archive_members(archives: DataFrame) -> DataFrame:
    """List each archive's members. An empty or unreadable archive yields one row at position 0."""
    id_column = archives.columns[0]
    member_ddl = (
        "position int, member string, member_bytes bigint, opened boolean, error string"
    )
    members = _flat_map_deliveries(
        archives, [id_column, "source_path"], unpacking.directory_rows, member_ddl
    )
    return members.select(
        id_column,
        "position",
        "source_path",
        "member",
        "member_bytes",
        "opened",
        "error",
    )


def read_blocks(
    deliveries: DataFrame,
    columns: Sequence[str],
    member: str | None = None,
    dialect: Dialect = PIPE_LATIN1,
) -> DataFrame:
    """Split files, or each archive's `member`, into evenly distributed blocks of complete records.

    Each block has the file's `header`, the header indices of `columns` (`places`), its
    `first_record` number, the `previous` record and its `records`. An unreadable delivery yields
    one row with only an `error`. Rebalancing spreads even a single large delivery across tasks.
    """
    blocks = _flat_map_deliveries(
        deliveries,
        [deliveries.columns[0], "source_path"],
        partial(
            unpacking.block_rows, member=member, columns=tuple(columns), dialect=dialect
        ),
        "error string, header array<string>, places array<int>, first_record bigint, "
        "previous string, records array<string>",
    )
    return blocks.hint("rebalance", deliveries.columns[0], "first_record")


def parse_blocks(
    blocks: DataFrame,
    columns: Sequence[str],
    dialect: Dialect = PIPE_LATIN1,
    missing_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Parse blocks into one row per record, resolving string `columns` against each file's header.

    Rows also include the delivery ID, `source_path`, `record_no`, the raw `record` and its `shape`
    (`ok`, `short` or `long` relative to the header's field count). An unreadable delivery yields
    one row with an `error` instead.
    """
    id_column = quoted(blocks.columns[0])
    records = blocks.selectExpr("*", "array_size(header) AS width").selectExpr(
        "* EXCEPT (header, previous, records)",
        "posexplode_outer(records) AS (i, record)",
    )
    fields = with_pushdown_barrier(
        nullify_tokens(split_fields("record", dialect), missing_tokens)
    )
    return records.withColumn("fields", fields).selectExpr(
        id_column,
        "source_path",
        "error",
        "first_record + i AS record_no",
        "record",
        "CASE sign(array_size(fields) - width) "
        "WHEN -1 THEN 'short' WHEN 0 THEN 'ok' WHEN 1 THEN 'long' END AS shape",
        *project_fields("fields", columns),
    )


def read_records(
    deliveries: DataFrame,
    columns: Sequence[str],
    member: str | None = None,
    dialect: Dialect = PIPE_LATIN1,
    missing_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Read records from files, or each archive's `member`, via `read_blocks` and `parse_blocks`."""
    blocks = read_blocks(deliveries, columns, member, dialect)
    return parse_blocks(blocks, columns, dialect, missing_tokens)


def split_fields(record_column: str, dialect: Dialect = PIPE_LATIN1) -> str:
    """Build a SQL expression that splits `record_column` into an array of unquoted fields."""
    text = quoted(record_column)
    terminated = f"concat({text}, {text_literal(dialect.separator)})"
    return f"""
        if(contains({text}, '"'),
           transform(
               regexp_extract_all({terminated}, {text_literal(dialect.field_pattern)}),
               field -> if(startswith(field, '"') AND endswith(field, '"') AND field != '"',
                           replace(substr(field, 2, length(field) - 2), '""', '"'),
                           field)),
           split({text}, {text_literal(re.escape(dialect.separator))}))"""


def nullify_tokens(fields: str, tokens: Sequence[str]) -> str:
    """Build a SQL expression that replaces any of `tokens` in the `fields` array with null."""
    if not tokens:
        return fields
    token_literals = ", ".join(map(text_literal, tokens))
    return f"transform({fields}, cell -> if(cell IN ({token_literals}), NULL, cell))"


def project_fields(fields: str, columns: Sequence[str]) -> list[str]:
    """Build SQL expressions that select `columns` from `fields` by a block's `places` indices."""
    return [
        f"get({fields}, places[{i}]) AS {quoted(name)}"
        for i, name in enumerate(columns)
    ]


def header_drift(
    files: DataFrame, expected_columns: Sequence[str], dialect: Dialect = PIPE_LATIN1
) -> DataFrame:
    """Report each distinct header's file count and schema drift from the expected columns."""
    # Search the bytes as a string to find the line ending without decoding the whole file.
    line = expr(r"CAST(substring_index(CAST(payload AS STRING), '\n', 1) AS BINARY)")
    line = _from_payload_or_storage(
        files,
        when(length("payload") > 0, line),
        lambda file: file.readline().rstrip(b"\n"),
    )
    header = substring_index(decode(line, _java_charset(dialect.encoding)), "\r", 1)
    actual = split("header", re.escape(dialect.separator))
    expected = array_literal(expected_columns)
    return (
        files.select(header.alias("header"), "received_at")
        .groupBy("header")
        .agg(
            count("header").alias("n_files"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where("n_files > 0")
        .withColumns(
            {
                "missing_columns": sort_array(array_except(expected, actual)),
                "extra_columns": sort_array(array_except(actual, expected)),
                "reordered": array_intersect(actual, expected)
                != array_intersect(expected, actual),
            }
        )
    )


def content_digest(deliveries: DataFrame) -> Column:
    """Return the SHA-256 digest of each delivery's content, used to detect resent files."""
    return _from_payload_or_storage(
        deliveries,
        unhex(sha2("payload", 256)),
        lambda file: hashlib.file_digest(file, "sha256").digest(),
    )


def _from_payload_or_storage(
    deliveries: DataFrame, payload_expr: Column, read: Callable
) -> Column:
    """Compute a binary column from the payload, falling back to `read` on the stored file."""
    if "stored_at" not in deliveries.columns:
        return payload_expr
    stores = Stores.of(deliveries.sparkSession)

    def read_file(stored_at: str) -> bytes:
        with unpacking.open_delivery(None, stored_at, stores) as file:
            return read(file)

    def read_stored(locations: pa.Array) -> pa.Array:
        return pa.array(
            [path and read_file(path) for path in locations.to_pylist()], pa.binary()
        )

    return coalesce(payload_expr, arrow_udf(read_stored, "binary")("stored_at"))


def _flat_map_deliveries(
    deliveries: DataFrame,
    passthrough_cols: Sequence[str],
    extract_rows: Callable[..., Iterable[dict]],
    extracted_ddl: str,
) -> DataFrame:
    """Flat-map `extract_rows` over deliveries, emitting Arrow batches of bounded size."""
    if "stored_at" in deliveries.columns:
        extract_rows = partial(extract_rows, stores=Stores.of(deliveries.sparkSession))
    else:
        deliveries = deliveries.withColumn("stored_at", expr("string(NULL)"))
    source = deliveries.selectExpr(
        *map(quoted, passthrough_cols), "payload", "stored_at"
    )
    schema = StructType(
        [*source.schema[: len(passthrough_cols)], *StructType.fromDDL(extracted_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, num_chars = [], 0
        for batch in batches:
            for delivery in batch.to_pylist():
                for row in extract_rows(
                    delivery.pop("payload"), delivery.pop("stored_at")
                ):
                    rows.append(delivery | row)
                    num_chars += sum(map(len, row.get("records", ())))
                    if (
                        num_chars >= unpacking.BLOCK_CHARACTERS
                        or len(rows) >= _ROWS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, num_chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return source.mapInArrow(unpack, schema)


def _java_charset(encoding: str) -> str:
    """Return the canonical charset name, since Spark rejects aliases such as `latin1`."""
    name = codecs.lookup(encoding).name
    return {"iso8859-1": "ISO-8859-1", "ascii": "US-ASCII"}.get(name, name)
