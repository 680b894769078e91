"""Load the register into its declared model: unique events, normalized 1:N tables, primary keys."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from casebook.functions.text import MISSING_TOKENS, clean_text, contains_any
from casebook.operators import integrity
from casebook.operators.cleaning import require_columns
from casebook.operators.counting import count_by
from casebook.operators.joins import Lookup
from casebook.operators.ordering import (
    SLICE_COLUMN,
    first_per_key,
    number_sliced_rows,
    sort_into_slices,
    with_row_number,
)
from casebook.register.load import require_replaceable
from casebook.register.prepare import Terms, get_typed_rows
from casebook.register.reshape import LATEST_FIRST, entity_row_count, build_entity_rows
from casebook.register.schema import (
    COLUMNS,
    EVENT_COLUMNS,
    KEY,
    LIST_COLUMNS,
    MODEL,
    REJECT_TERMS,
)
from casebook.sources.catalog import Database, Version
from casebook.sources.workspace import checkpoint, run_concurrently, staged

# The primary key of each child table.
CHILD_ID_COLUMNS = {
    "vacina": "id_vacina",
    "medicamento": "id_medicamento",
    "paciente": "id_pessoa",
    "localidade": "id_localidade",
}

EXCLUDED_ROWS = "set_aside"
RELATIONSHIP_CHECK = "link_check"


def load_declared_model(
    raw: DataFrame, database: Database, reject_terms: Terms = REJECT_TERMS
) -> None:
    """Overwrite the five tables with each notification's latest version, exploding list columns.

    Child IDs follow key and list position. Excluded rows go to `set_aside` unchanged, with the
    reason in `fate`. No table is replaced unless all key and relationship checks pass.
    """
    require_columns(raw, COLUMNS)
    require_replaceable(database)
    clean_key = clean_text(KEY, MISSING_TOKENS)
    row_id = monotonically_increasing_id()
    numbered = raw.select(*COLUMNS, clean_key.alias("_key"), row_id.alias("_number"))
    with staged(numbered) as staged_rows, database.new_version() as version:
        tagged = _with_disposition(staged_rows, reject_terms)
        kept = tagged.filter("fate = 'kept'")
        excluded = tagged.filter("fate != 'kept'").drop("_key")
        writers = (_write_one_to_many, _write_one_to_one, _write_events)
        tasks = [partial(writer, version, kept) for writer in writers]
        tasks.append(partial(version.write, EXCLUDED_ROWS, excluded))
        run_concurrently(database.spark, tasks)
        _validate_integrity(version)


def _with_disposition(df: DataFrame, reject_terms: Terms) -> DataFrame:
    """Tag rows `null_key`, `corrupt_key`, `superseded` or `kept`, ranking only duplicate keys."""
    duplicate_keys = count_by(df, ["_key"]).filter("n_rows > 1")
    duplicates = Lookup(duplicate_keys, "_key").onto(df, "left_semi")
    renames = {
        name: f"given_{name}" for name in COLUMNS if name not in (KEY, *EVENT_COLUMNS)
    }
    events = get_typed_rows(
        duplicates.drop("_key").withColumnsRenamed(renames), reject_terms=reject_terms
    )
    latest = first_per_key(events, KEY, [*LATEST_FIRST, *renames.values()])
    disposition = (
        when(isnull("_key"), "null_key")
        .when(contains_any("_key", reject_terms), "corrupt_key")
        .when(expr("_number != _latest"), "superseded")
        .otherwise("kept")
    )
    latest_lookup = Lookup(
        latest.select(KEY, "_number").toDF("_key", "_latest"), "_key"
    )
    return latest_lookup.onto(df).select(disposition.alias("fate"), "_key", *COLUMNS)


def _write_events(version: Version, kept: DataFrame) -> None:
    version.write("evento", _clean_and_cast(kept.select(_raw_columns("evento"))))


def _write_one_to_one(version: Version, kept: DataFrame) -> None:
    """Write the 1:1 child tables, which share row numbers because each has one row per key."""
    tables = [table for table in CHILD_ID_COLUMNS if table not in LIST_COLUMNS]
    numbered = with_row_number(kept.select(_raw_columns(*tables)), ["_key"])
    for table in tables:
        child_id = col("position").alias(CHILD_ID_COLUMNS[table])
        version.write(
            table, _clean_and_cast(numbered.select(child_id, *_raw_columns(table)))
        )


def _write_one_to_many(version: Version, kept: DataFrame) -> None:
    """Write the 1:N child tables with one sort; cleaning and exploding keep partitions sorted."""
    sorted_rows = sort_into_slices(kept.select(_raw_columns(*LIST_COLUMNS)), ["_key"])
    count_exprs = (
        F.sum(entity_row_count(table)).alias(table) for table in LIST_COLUMNS
    )
    partition_counts = sorted_rows.groupBy(SLICE_COLUMN).agg(*count_exprs).collect()
    for table, list_columns in LIST_COLUMNS.items():
        id_col = CHILD_ID_COLUMNS[table]
        sizes = {row[SLICE_COLUMN]: row[table] for row in partition_counts}
        exploded = build_entity_rows(
            _clean_and_cast(sorted_rows.select(_raw_columns(table)), list_columns),
            table,
        )
        numbered = number_sliced_rows(
            exploded.withColumn(SLICE_COLUMN, spark_partition_id()), sizes, id_col
        )
        version.write(table, numbered.select(id_col, *MODEL.entities[table].names))


def _raw_columns(*tables: str) -> list[str]:
    """Return the column names of `tables`, with the cleaned `_key` in place of the raw key."""
    return [
        "_key",
        *(name for t in tables for name in MODEL.entities[t].names if name != KEY),
    ]


def _clean_and_cast(raw: DataFrame, list_columns: Sequence[str] = ()) -> DataFrame:
    """Clean and cast raw columns. Sort first, as sampling makes a sort evaluate its input twice."""
    return get_typed_rows(raw, list_columns, reject_terms=()).withColumnRenamed(
        "_key", KEY
    )


def _validate_integrity(version: Version) -> None:
    """Write the relationship report, and raise on any relationship or primary key violation."""
    children = {
        rel.child: (version.read(rel.child), rel.cardinality)
        for rel in MODEL.relationships
    }
    events = version.read("evento")
    report = checkpoint(
        integrity.check_relationships(events, children, KEY, CHILD_ID_COLUMNS)
    )
    version.write(RELATIONSHIP_CHECK, report.drop("faulty_ids", "faulty_parent_keys"))
    child_violations = report.filter(
        "null_key_rows + orphan_keys + broken_keys + faulty_ids > 0"
    )
    parent_violations = report.filter("faulty_parent_keys > 0").select(lit("evento"))
    if tables := sorted(
        {
            table
            for (table,) in child_violations.select("child")
            .union(parent_violations)
            .collect()
        }
    ):
        raise RuntimeError(
            f"A key or link of {', '.join(tables)} is broken; nothing was replaced"
        )
