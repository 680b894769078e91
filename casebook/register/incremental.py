"""Incremental, exactly-once loading of archives as they arrive.

Each run writes one numbered batch to every table, and writes its load log batch last as the
commit. If the log batch is incomplete, the next run reuses the batch number and overwrites any
partial output. Concurrent runs against the same database are not supported.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit
from pyspark.sql.types import StructType

from casebook.operators.joins import with_group_totals
from casebook.register import intake
from casebook.register.load import staged_records, build_typed_entities
from casebook.register.prepare import Terms
from casebook.register.schema import ARCHIVE_MEMBER, MODEL, REJECT_TERMS
from casebook.sources.catalog import (
    VERSIONS,
    Database,
    list_committed_batches,
    read_batches,
)
from casebook.sources.deliveries import content_digest
from casebook.sources.workspace import checkpoint, run_concurrently

LOAD_LOG = "load_log"

# Larger backlogs are processed over several runs, oldest first. This caps the number of IDs per
# run, which are broadcast to the scan to avoid shuffling archive payloads.
ARCHIVES_PER_RUN = 1_000_000

_LOG_SCHEMA = (
    "archive_id bigint, status string, n_loaded bigint, n_rejected bigint, n_overlong bigint, "
    "source_path string, received_at timestamp_ntz, digest binary, run int"
)
_QUARANTINE_SCHEMA = "archive_id bigint, source_path string, record_no bigint, fate string, detail string"


def load_new_archives(
    source: intake.Source,
    database: Database,
    reject_terms: Terms = REJECT_TERMS,
    member: str | None = ARCHIVE_MEMBER,
) -> None:
    """Append archives not yet recorded in `load_log` to the entity tables, and log them.

    An archive's status is `unreadable`, `duplicate` (same content as an earlier one) or `loaded`.
    """
    if database.holds(
        "evento/_SUCCESS", "evento/_spark_metadata", f"{VERSIONS}/*/evento"
    ):
        raise ValueError(
            f"{database.name} is kept by full loads, merges or a stream; use another"
        )
    schemas = {
        **MODEL.entities,
        intake.QUARANTINE: StructType.fromDDL(_QUARANTINE_SCHEMA),
        LOAD_LOG: StructType.fromDDL(_LOG_SCHEMA),
    }
    for table, schema in schemas.items():
        database.create_table(table, schema, batched=True)
    archives = intake.resolve_archives(database.spark, source, member)
    while (
        _load_next_batch(archives, database, reject_terms, member) == ARCHIVES_PER_RUN
    ):
        pass


def _load_next_batch(
    archives: DataFrame, database: Database, reject_terms: Terms, member: str | None
) -> int:
    """Load and log the oldest unprocessed archives, and return the number processed."""
    spark = database.spark
    log_dir = database.folder(LOAD_LOG)
    run_ids = list_committed_batches(spark, log_dir)
    run_id = max(run_ids, default=0) + 1
    load_log = read_batches(
        spark, log_dir, run_ids, StructType.fromDDL(_LOG_SCHEMA), database.file_format
    )
    backlog = archives.select("archive_id", "received_at").join(
        load_log, "archive_id", "left_anti"
    )
    pending = checkpoint(
        backlog.orderBy("received_at", "archive_id").limit(ARCHIVES_PER_RUN)
    )
    n_pending, min_received_at = pending.selectExpr(
        "count(*)", "string(min(received_at))"
    ).first()
    if not n_pending:
        return 0

    # The `received_at` filter does not affect the result; it lets the scan skip older payloads.
    recent = archives.filter(f"received_at >= TIMESTAMP_NTZ'{min_received_at}'")
    manifest = checkpoint(
        _with_original_id(_filter_archives(recent, pending), load_log, run_id)
    )
    deduplicated = _filter_archives(recent, manifest.filter("archive_id = original_id"))
    with staged_records(deduplicated, reject_terms, member) as records:
        tables = build_typed_entities(
            intake.select_accepted_records(records), reject_terms=()
        )
        tables[intake.QUARANTINE] = intake.set_aside(records)
        writes = [
            partial(database.write_batch, name, run_id, df)
            for name, df in tables.items()
        ]
        log_entries, *_ = run_concurrently(
            spark,
            [
                lambda: checkpoint(_build_log_entries(manifest, records, load_log)),
                *writes,
            ],
        )
    database.write_batch(LOAD_LOG, run_id, log_entries)
    return n_pending


def _filter_archives(archives: DataFrame, selected: DataFrame) -> DataFrame:
    return archives.join(
        broadcast(selected.select("archive_id")), "archive_id", "left_semi"
    )


def _with_original_id(
    pending: DataFrame, load_log: DataFrame, run_id: int
) -> DataFrame:
    """Return each pending archive's digest and `original_id`, the first archive with that digest."""
    digest = coalesce(content_digest(pending), lit(b"")).alias("digest")
    manifest = pending.select(
        "archive_id", "source_path", "received_at", digest, lit(run_id).alias("run")
    )
    all_archives = checkpoint(manifest).unionByName(load_log.select(*manifest.columns))
    first_id = expr("min_by(archive_id, struct(run, received_at, archive_id))")
    return with_group_totals(
        all_archives, "digest", "archive_id", original_id=first_id
    ).filter(f"run = {run_id}")


def _build_log_entries(
    manifest: DataFrame, records: DataFrame, load_log: DataFrame
) -> DataFrame:
    """Build this run's log entries. Duplicates of an unreadable archive are also `unreadable`."""
    counts = records.groupBy("archive_id").agg(
        expr("count_if(fate = 'kept') AS n_loaded"),
        expr("count_if(fate = 'corrupt_key') AS n_rejected"),
        expr("count_if(fate = 'overlong') AS n_overlong"),
    )
    unreadable = (
        records.select("archive_id", "fate")
        .union(load_log.select("archive_id", "status"))
        .toDF("original_id", "status")
        .filter("status = 'unreadable'")
    )
    status_sql = "coalesce(status, if(archive_id = original_id, 'loaded', 'duplicate'))"
    return (
        manifest.join(unreadable, "original_id", "left")
        .join(counts, "archive_id", "left")
        .withColumn("status", expr(status_sql))
        .fillna(0, counts.columns[1:])
        .select(*load_log.columns)
    )
