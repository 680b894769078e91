"""Ingest the register from delivered files and archives."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, when

from casebook.functions.parsing import parse_date
from casebook.functions.sql import with_pushdown_barrier, text_literal
from casebook.functions.text import (
    MISSING_TOKENS,
    clean_latin1,
    contains_any,
    may_contain_once_cleaned,
    null_if_missing,
)
from casebook.register.prepare import Terms
from casebook.register.schema import ARCHIVE_MEMBER, COLUMNS, KEY, REJECT_TERMS
from casebook.sources.catalog import Database
from casebook.sources.deliveries import (
    PIPE_LATIN1,
    read_folder_deliveries,
    project_fields,
    parse_blocks,
    read_blocks,
    read_records,
    split_fields,
    nullify_tokens,
)
from casebook.sources.workspace import checkpoint

log = logging.getLogger(__name__)

# Table of unreadable archives and rejected records, with the rejection reason in `fate`.
QUARANTINE = "quarantine"

Source = DataFrame | str


def resolve_archives(
    spark: SparkSession, source: Source, member: str | None
) -> DataFrame:
    """Return `source` if it is a DataFrame, otherwise read the ZIP files in that folder.

    If there is no `member` to extract, every file in the folder is read as a plain register file.
    """
    if isinstance(source, str):
        pattern = "*.[zZ][iI][pP]" if member else "*"
        return read_folder_deliveries(spark, source, "archive_id", pattern)
    return source


def resolve_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return `source` if it is a DataFrame, otherwise read the files in that folder."""
    return (
        read_folder_deliveries(spark, source, "file_id")
        if isinstance(source, str)
        else source
    )


def read_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read all raw records and their `shape` from plain files. Only empty fields become null."""
    records = read_records(resolve_files(spark, source), COLUMNS)
    return records.filter("error IS NULL").drop(
        "source_path", "error", "record_no", "record"
    )


def read_archives(
    source: Source, database: Database, member: str = ARCHIVE_MEMBER
) -> DataFrame:
    """Read the raw register from all readable archives, converting missing-value tokens to null.

    Unreadable archives and records with too many fields are written to the quarantine table.
    """
    archives = resolve_archives(database.spark, source, member)
    blocks = checkpoint(read_blocks(archives, COLUMNS, member))
    records = with_disposition(
        parse_blocks(blocks, COLUMNS, missing_tokens=MISSING_TOKENS), ()
    )
    database.overwrite_table(QUARANTINE, set_aside(records))
    log_unreadable_archives(database)
    return select_accepted_records(records)


def with_disposition(
    records: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Add each record's disposition as `fate`: `unreadable`, `overlong`, `corrupt_key` or `kept`.

    For rejected records, `detail` holds the archive error or the raw record.
    """
    disposition = (
        when(isnotnull("error"), "unreadable")
        .when(expr("shape = 'long'"), "overlong")
        .when(_is_corrupt(KEY, reject_terms), "corrupt_key")
        .otherwise("kept")
    )
    return records.withColumn("fate", disposition).selectExpr(
        "* EXCEPT (error, record, shape)",
        "if(fate = 'kept', NULL, coalesce(error, record)) AS detail",
    )


def select_accepted_records(records: DataFrame) -> DataFrame:
    """Return the archive ID and register columns of the accepted records."""
    return records.filter("fate = 'kept'").drop(
        "source_path", "record_no", "fate", "detail"
    )


def set_aside(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their source, rejection reason and detail."""
    rejected = records.filter("fate != 'kept'")
    return rejected.select("archive_id", "source_path", "record_no", "fate", "detail")


def get_unreadable_archives(database: Database) -> DataFrame:
    """Return the quarantined archives, each with its `error`."""
    unreadable = database.read_table(QUARANTINE).filter("fate = 'unreadable'")
    return unreadable.selectExpr("archive_id", "detail AS error")


def log_unreadable_archives(database: Database) -> None:
    """Log a warning with the number of quarantined archives, if there are any."""
    if unreadable_count := get_unreadable_archives(database).count():
        log.warning(
            "%d unreadable archives are listed in %s.%s",
            unreadable_count,
            database.name,
            QUARANTINE,
        )


def delivery_scorecard(
    spark: SparkSession, source: Source, member: str = ARCHIVE_MEMBER
) -> DataFrame:
    """Report data quality metrics and the date range of each archive, for the data provider.

    `status` is `read`, `empty` (no records) or `unreadable` (see `error`). Missing keys and
    missing or invalid dates are counted only for records that a load would accept.
    """
    archives = resolve_archives(spark, source, member)
    records = read_records(
        archives, [KEY, "dt_notificacao"], member, missing_tokens=MISSING_TOKENS
    )
    # Add a placeholder row per archive so that empty archives still appear in the result.
    placeholders = archives.select("archive_id", "source_path")
    status_sql = (
        "if(count(error) > 0, 'unreadable', if(count(record) > 0, 'read', 'empty'))"
    )
    return (
        records.unionByName(placeholders, allowMissingColumns=True)
        .withColumn(
            "is_kept", expr("shape != 'long'") & ~_is_corrupt(KEY, REJECT_TERMS)
        )
        .withColumn("day", when(col("is_kept"), clean_latin1("dt_notificacao")))
        .withColumn("day", parse_date("day"))
        .groupBy("archive_id", "source_path")
        .agg(
            expr(f"{status_sql} AS status"),
            expr("count(record) AS n_records"),
            expr("count_if(shape = 'short') AS n_short"),
            expr("count_if(shape = 'long') AS n_overlong"),
            expr("count_if(shape != 'long' AND NOT is_kept) AS n_rejected"),
            expr(f"count_if(is_kept AND {KEY} IS NULL) AS n_unkeyed"),
            expr("count_if(is_kept AND day IS NULL) AS n_undated"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("max(error) AS error"),
        )
    )


def repair_torn_records(
    spark: SparkSession, source: Source, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Merge records split in two by an unquoted line break; `torn_column` names the split column.

    A record with a corrupt first field (the tail) is merged with the previous record (the head)
    if the head's first field is not corrupt and the merged field count matches the header. Each
    block stores the record preceding it, so pairing records needs no join or file-wide window.
    """
    blocks = read_blocks(resolve_files(spark, source), COLUMNS)
    id_column = blocks.columns[0]
    separator = PIPE_LATIN1.separator
    first_field_pattern = PIPE_LATIN1.field_pattern.removesuffix(re.escape(separator))
    adjacent_pairs = (
        blocks.selectExpr("*", "array_prepend(records, previous) AS heads")
        .selectExpr(
            id_column,
            "header",
            "places",
            "inline(arrays_zip(heads, records)) AS (head, tail)",
        )
        .withColumn(
            "lead",
            with_pushdown_barrier(
                f"regexp_extract(tail, {text_literal(first_field_pattern)})"
            ),
        )
    )
    split_records = (
        adjacent_pairs.filter(may_contain_once_cleaned("lead", reject_terms))
        .withColumn("head", with_pushdown_barrier(split_fields("head")))
        .withColumn("tail", with_pushdown_barrier(split_fields("tail")))
        .filter("array_size(head) + array_size(tail) = array_size(header) + 1")
        .selectExpr("*", "head[0] AS head_key", "tail[0] AS tail_key")
        .filter(
            _is_corrupt("tail_key", reject_terms)
            & ~_is_corrupt("head_key", reject_terms)
        )
    )
    merged_fields_sql = r"""concat(
        slice(head, 1, size(head) - 1),
        array(element_at(head, -1) || '\n' || tail[0]),
        slice(tail, 2, size(tail) - 1))"""
    return split_records.withColumn(
        "fields", expr(nullify_tokens(merged_fields_sql, MISSING_TOKENS))
    ).selectExpr(
        id_column,
        "element_at(header, size(head)) AS torn_column",
        *project_fields("fields", COLUMNS),
    )


def _is_corrupt(field: str, reject_terms: Terms) -> Column:
    """Check whether a field from a delivered Latin-1 file contains a reject term after cleaning."""
    is_match = contains_any(clean_latin1(null_if_missing(field)), reject_terms)
    return when(may_contain_once_cleaned(field, reject_terms), is_match).otherwise(
        False
    )
