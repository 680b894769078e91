"""Jobs that ingest deliveries and load the entity tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from casebook.operators.integrity import union_with_source, summarise_tables
from casebook.plans.inputs import read
from casebook.plans.outputs import ensure_entity_tables
from casebook.register import declared, intake
from casebook.register.incremental import LOAD_LOG, load_new_archives
from casebook.register.load import (
    load_archives,
    load_register,
    read_entities,
    build_typed_entities,
)
from casebook.register.run import run_register
from casebook.register.schema import COLUMNS, MODEL
from casebook.sources import deliveries
from casebook.sources.catalog import Database, scratch_database
from casebook.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def archives_to_entity_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the archives into the five entity tables and summarise each stored column.

    The tables are read back so the summary reflects what was actually written: row, non-null and
    distinct counts, and min/max values. A resent archive is loaded again; only the incremental load
    deduplicates archives.
    """
    database = database or scratch_database(spark, "entities")
    load_archives(read(spark, data_dir, "register_archives"), database)
    return summarise_tables(read_entities(database))


def archives_to_yearly_reports(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load and profile the archives, and return the four yearly reports in long format.

    `report` is `volume`, `gravidade`, `percentual_grave` or `conduta`. `label` is the severity
    class or the action, where applicable.
    """
    database = database or scratch_database(spark, "reports")
    return run_register(read(spark, data_dir, "register_archives"), database).reports


def load_register_entities(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the flat register into the five entity tables and return their union.

    `entity` identifies each row's source table; columns from other tables are null. List values
    are not exploded, so every table has one row per valid input row.
    """
    database = database or scratch_database(spark, "entities")
    load_register(read(spark, data_dir, "flat_register", as_found=True), database)
    return union_with_source(read_entities(database), "entity")


def load_declared_model(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load one event per notification number and one row per dose and drug, with primary keys.

    Unlike the plain load, this produces tables that join without row loss or fan-out.
    Returns all stored rows; `child_id` is the primary key of each child (non-event) row.
    """
    database = database or scratch_database(spark, "model")
    declared.load_declared_model(
        read(spark, data_dir, "flat_register", as_found=True), database
    )
    id_renames = dict.fromkeys(declared.CHILD_ID_COLUMNS.values(), "child_id")
    tables = {
        n: database.read_table(n).withColumnsRenamed(id_renames) for n in MODEL.entities
    }
    return union_with_source(tables, "entity").select("entity", "child_id", *COLUMNS)


def reload_atomically(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Simulate a failed reload, then run a full reload, and summarise the tables after each.

    Demonstrates atomicity: a failed load leaves all five tables unchanged, and a successful load
    replaces all five. Use `load_register_entities` to reload without the simulated failure.
    """
    database = ensure_entity_tables(spark, data_dir, database, *MODEL.entities)
    raw_df = read(spark, data_dir, "flat_register", as_found=True)
    summaries = {}
    try:
        with database.new_version() as version:
            for table, df in list(build_typed_entities(raw_df).items())[:2]:
                version.write(table, df)
            raise InterruptedError(
                f"stopped after writing {' and '.join(version.layouts)}"
            )
    except InterruptedError as exc:
        log.warning("The trial reload of %s failed as planned: %s", database.name, exc)
    summaries["after_failure"] = checkpoint(
        summarise_tables(read_entities(database.reopen()))
    )
    load_register(raw_df, database)
    summaries["after_success"] = summarise_tables(read_entities(database.reopen()))
    return union_with_source(summaries, "phase")


def resume_archive_load(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    backfill_before: str = "2022-01-01",
) -> DataFrame:
    """Backfill the older archives, load the rest incrementally, and return the load log.

    This is how a database is first populated and then kept up to date. The log records each
    archive's status and its counts of loaded, rejected and overlong records.
    """
    database = database or scratch_database(spark, "arrivals")
    archives_df = read(spark, data_dir, "register_archives")
    load_new_archives(
        archives_df.filter(archives_df.received_at < backfill_before), database
    )
    load_new_archives(archives_df, database)
    return database.read_table(LOAD_LOG).drop(
        "source_path", "received_at", "digest", "run"
    )


def list_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of each archive, and any archives that cannot be opened.

    Only archive directories are read, so this is a cheap pre-load check that does not detect
    corruption inside a member.
    """
    return deliveries.list_archive_members(read(spark, data_dir, "register_archives"))


def read_archived_register(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Read the register from all archives into one raw table, quarantining unreadable input.

    Text is unchanged apart from missing tokens, for consumers that need the register before
    cleaning. Rows with corrupt keys are retained.
    """
    database = database or scratch_database(spark, "intake")
    return intake.read_archives(read(spark, data_dir, "register_archives"), database)


def read_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered files and flag records whose field count differs from the header's.

    `shape` is `ok`, `short` or `long`. Only empty fields become null, so the result shows exactly
    what was sent.
    """
    return intake.read_files(spark, read(spark, data_dir, "register_files"))


def repair_torn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble delivered records that were split in two by an embedded newline.

    A normal load keeps the first half as a short row and rejects the second. This returns the
    complete, uncleaned record with the newline restored in its field.
    """
    return intake.repair_torn_records(spark, read(spark, data_dir, "register_files"))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in delivered headers: missing, extra or reordered columns.

    A load silently fills missing columns with nulls and ignores extra ones, so run this check
    first. Returns one row per distinct header line.
    """
    return deliveries.header_drift(read(spark, data_dir, "register_files"), COLUMNS)


def delivery_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid records in each delivered archive.

    The counts show which senders to ask for a new export. Returns one row per archive, with a
    `status` of `read`, `empty` or `unreadable`.
    """
    return intake.delivery_scorecard(spark, read(spark, data_dir, "register_archives"))
