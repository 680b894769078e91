"""Jobs that create, transform, validate and update persisted tables."""

import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casebook.operators import entities, integrity, joins
from casebook.operators.ordering import with_surrogate_key
from casebook.plans.inputs import read, read_tables
from casebook.plans.outputs import ensure_entity_tables
from casebook.register import reshape, updates
from casebook.register.load import read_entities
from casebook.register.schema import KEY, MODEL
from casebook.sources.catalog import Database, ensure_database, scratch_database
from casebook.sources.local import from_local, from_rows, to_local
from casebook.sources.workspace import run_concurrently, get_shared_folder

log = logging.getLogger(__name__)


def create_model_tables(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Create a database of empty tables for each valid model document, and list their columns.

    The job is idempotent because each database name is derived from a hash of its document.
    """
    columns = []
    for model_id, document in to_local(
        read(spark, data_dir, "entity_models")
    ).itertuples(False):
        try:
            model = entities.EntityModel.from_json(document)
        except entities.InvalidModelError as error:
            log.warning("Model %s is invalid: %s", model_id, error)
            continue
        digest = hashlib.sha256(f"{model_id} {document}".encode()).hexdigest()
        name = f"model_{abs(model_id)}_{digest[:12]}"
        database = ensure_database(
            spark, name, f"{location or get_shared_folder(spark)}/{name}"
        )
        entities.create_model_tables(database, model)
        columns += [
            (model_id, *column) for column in entities.catalog_columns(database)
        ]
    return from_rows(
        spark,
        columns,
        "model_id bigint, table_name string, position int, column_name string, data_type string, "
        "is_key boolean",
    )


def overwrite_with_new_schema(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Overwrite a typed copy of the event table with an all-string extract of the flat register.

    Both the data and the schema are replaced under the same table name. Storing dates and
    durations as strings preserves values that casting would turn into null.
    """
    database = ensure_entity_tables(spark, data_dir, database, "evento")
    extract = reshape.events_as_text(read(spark, data_dir, "flat_register"))
    database.overwrite_table("evento", extract)
    return database.read_table("evento")


def preview_entity_tables(
    spark: SparkSession, data_dir: str, rows: int = 10
) -> DataFrame:
    """Return a deterministic preview of the first rows of each entity table.

    Rows are sorted by all columns and returned as string arrays, for manual inspection after a
    load.
    """
    previews = {
        name: integrity.first_rows_as_text(read(spark, data_dir, name), rows)
        for name in MODEL.entities
    }
    return integrity.union_with_source(previews, "table_name")


def report_local_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the patient counts by sex and age through pandas without changing them.

    This is the export path for charts and notebooks: ages stay integers, nulls are preserved, and
    an oversized report raises an error.
    """
    report = (
        read(spark, data_dir, "paciente")
        .groupBy("ds_sexo", "nu_idade")
        .agg(expr("count(*) AS casos"), expr(f"count({KEY}) AS casos_com_numero"))
    )
    return from_local(spark, to_local(report), report.schema)


def year_partitioned_events(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the events partitioned by year, and read back the reporting years.

    Adds the `ano` column and the `condicao_grave` label. Yearly reports on this table benefit from
    partition pruning.
    """
    database = database or scratch_database(spark, "years")
    reshape.write_events_by_year(read(spark, data_dir, "evento"), database)
    return reshape.read_event_years(database)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate keys in the tables whose key should be unique.

    `n_versions` distinguishes exact duplicates (1) from conflicting rows that need resolving.
    """
    tables = [
        "evento",
        *(rel.child for rel in MODEL.relationships if rel.cardinality == "1:1"),
    ]
    checks = [
        partial(integrity.key_violations, read(spark, data_dir, name), KEY)
        for name in tables
    ]
    violations = dict(zip(tables, run_concurrently(spark, checks), strict=True))
    return integrity.union_with_source(violations, "table_name")


def relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphans, childless events and cardinality violations for the four relationships.

    Joins drop the first two and fan out on the last, so these counts indicate how reliable joined
    results are.
    """
    children = {
        rel.child: (read(spark, data_dir, rel.child), rel.cardinality)
        for rel in MODEL.relationships
    }
    return integrity.check_relationships(read(spark, data_dir, "evento"), children, KEY)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, gapless surrogate key to every dose.

    `id_vacina` is assigned by sorting on all columns, so it is independent of the physical layout.
    """
    return with_surrogate_key(read(spark, data_dir, "vacina"), "id_vacina")


def join_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized table by left-joining events to their four child tables.

    All events are kept and orphans are dropped. An event is repeated for each combination of its
    child rows; `case_documents` avoids this fan-out.
    """
    evento, *children = read_tables(spark, data_dir, *MODEL.entities)
    return joins.join_entities(evento, children, KEY)


def case_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per case, with its doses and drugs as nested arrays.

    Unlike a join, this causes no fan-out, which suits a search index or a case viewer. The arrays
    are sorted, deduplicated and never null.
    """
    return reshape.case_documents(
        *read_tables(spark, data_dir, "evento", "vacina", "medicamento")
    )


def explode_one_to_many(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Explode the flat register's list columns and write them as dose and drug tables.

    Elements of parallel lists are matched by `position`. The standard load leaves each list in a
    single field, where its elements cannot be counted.
    """
    database = database or scratch_database(spark, "items")
    tables = reshape.explode_doses_and_drugs(read(spark, data_dir, "flat_register"))
    database.overwrite_tables(tables)
    return integrity.union_with_source(
        {name: database.read_table(name) for name in tables}, "entity"
    )


def dedupe_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flat register, keeping the latest version of each notification.

    Versions are ranked by receipt date, then closure date, then investigation date. The result
    has the event columns and one row per key.
    """
    return reshape.get_latest_versions(read(spark, data_dir, "flat_register"))


def upsert_events(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Merge the update feed into the database's event table, or into a copy if it has none.

    The latest update per key upserts or deletes its event, so corrections need no full reload.
    Rows without an update are unchanged.
    """
    database = ensure_entity_tables(spark, data_dir, database, "evento")
    updates.merge_updates(
        read(spark, data_dir, "register_updates"), database, ["evento"]
    )
    return database.read_table("evento")


def replace_vaccine_rows(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Merge the update feed into the database's dose table, or into a copy if it has none.

    Doses have no key of their own, so a notification's latest update replaces all of its doses.
    """
    database = ensure_entity_tables(spark, data_dir, database, "vacina")
    updates.merge_updates(
        read(spark, data_dir, "register_updates"), database, ["vacina"]
    )
    return database.read_table("vacina")


def merge_updates_into_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    backfill_before: str = "2022-01-01",
) -> DataFrame:
    """Merge the update feed into all five tables, backfill first, and return all rows.

    A notification's rows stay consistent across tables, and a late-arriving update never overwrites
    a newer one. The database's location is reopened before each merge and before the final read.
    """
    database = ensure_entity_tables(spark, data_dir, database, *MODEL.entities)
    feed = read(spark, data_dir, "register_updates")
    is_backfill = feed.received_at < backfill_before
    for batch in (feed.where(is_backfill), feed.where(~is_backfill)):
        updates.merge_updates(batch, database)
    return integrity.union_with_source(read_entities(database.reopen()), "entity")


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level diff of the changes that merging the update feed would make to events.

    Run it before a merge to catch a faulty feed. Inserted and deleted notifications have nothing
    to compare against and are excluded.
    """
    return updates.revision_diff(
        *read_tables(spark, data_dir, "evento", "register_updates")
    )


def status_history(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write each notification's status and severity history as validity intervals (SCD Type 2).

    A merge keeps only the latest version, whereas these intervals support point-in-time
    reporting.
    """
    database = database or scratch_database(spark, "history")
    history = updates.status_history(read(spark, data_dir, "register_updates"))
    database.overwrite_table("status_history", history)
    return database.read_table("status_history")
