"""Full loads of the five entity tables from a flat register or a set of archives."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from casebook.operators.cleaning import require_columns
from casebook.operators.entities import split_entities
from casebook.register import intake
from casebook.register.audits import CORRUPT_ROWS
from casebook.register.prepare import Terms, get_corrupt_rows, get_typed_rows
from casebook.register.profiles import cast_failures
from casebook.register.schema import ARCHIVE_MEMBER, COLUMNS, MODEL, REJECT_TERMS
from casebook.sources.catalog import Database, Version
from casebook.sources.deliveries import read_records
from casebook.sources.workspace import run_concurrently, staged

CAST_FAILURES = "cast_failures"

Step = Callable[[], None]


def build_typed_entities(
    raw: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> dict[str, DataFrame]:
    """Build a cleaned, typed DataFrame per entity. Each reads and cleans only its own columns."""
    require_columns(raw, COLUMNS)
    return {
        name: get_typed_rows(df, reject_terms=reject_terms)
        for name, df in split_entities(raw, MODEL).items()
    }


def read_entities(database: Database) -> dict[str, DataFrame]:
    """Read the five entity tables, raising if one is missing or has an unexpected schema."""
    tables = {name: database.read_table(name) for name in MODEL.entities}
    for name, table in tables.items():
        if table.schema != MODEL.entities[name]:
            raise ValueError(f"{database.name}.{name} is {table.schema.simpleString()}")
    return tables


def load_register(
    raw: DataFrame, database: Database, reject_terms: Terms = REJECT_TERMS
) -> None:
    """Overwrite the entity tables with the valid rows of a flat register.

    Rejected rows are written to `corrupt_rows`, and counts of failed casts to `cast_failures`.
    The load is atomic: even if it is interrupted, either all tables are replaced or none are.
    """
    require_replaceable(database)
    with database.new_version() as version:
        run_concurrently(
            database.spark,
            [
                *_build_entity_write_steps(
                    build_typed_entities(raw, reject_terms), version
                ),
                lambda: version.write(CAST_FAILURES, cast_failures(raw, reject_terms)),
                lambda: version.write(
                    CORRUPT_ROWS, get_corrupt_rows(raw, reject_terms)
                ),
            ],
        )


def load_archives(
    source: intake.Source,
    database: Database,
    reject_terms: Terms = REJECT_TERMS,
    member: str | None = ARCHIVE_MEMBER,
    **side_tables: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the entity tables with the accepted records of a DataFrame or folder of archives.

    Unreadable archives and records with too many fields or a corrupt key go to `quarantine`.
    `side_tables` maps extra table names to functions that build them from the accepted raw rows.
    If `member` is None, the inputs are read as plain files. All tables are replaced atomically.
    """

    def write_table(
        table_name: str, transform: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> None:
        version.write(table_name, transform(df))

    require_replaceable(database)
    archives = intake.resolve_archives(database.spark, source, member)
    with (
        staged_records(archives, reject_terms, member) as records,
        database.new_version() as version,
    ):
        raw = intake.select_accepted_records(records)
        steps = [
            partial(write_table, table_name, transform, raw)
            for table_name, transform in side_tables.items()
        ]
        steps.append(partial(write_table, intake.QUARANTINE, intake.set_aside, records))
        steps += _build_entity_write_steps(
            build_typed_entities(raw, reject_terms=()), version
        )
        run_concurrently(database.spark, steps)
    intake.log_unreadable_archives(database)


@contextmanager
def staged_records(
    archives: DataFrame, reject_terms: Terms, member: str | None
) -> Iterator[DataFrame]:
    """Stage records with their disposition so that archives are extracted and parsed only once."""
    records = read_records(archives, COLUMNS, member, missing_tokens=())
    with staged(intake.with_disposition(records, reject_terms)) as staged_df:
        yield staged_df


def require_replaceable(database: Database) -> None:
    """Raise for incremental or streaming tables, whose progress an overwrite would invalidate."""
    if database.holds("evento/batch-*", "evento/_spark_metadata"):
        raise ValueError(
            f"{database.name} is kept by incremental loads or a stream; use another"
        )


def _build_entity_write_steps(
    entities: dict[str, DataFrame], version: Version
) -> list[Step]:
    """Build the five write steps. Raise if a wrong folder or member would empty a loaded table."""
    database = version.database
    if database.has_table("evento") and not database.read_table("evento").isEmpty():
        if entities["evento"].isEmpty():
            raise ValueError(
                f"The source has no usable rows; {database.name} is left as it was"
            )
    return [partial(version.write, *entity) for entity in entities.items()]
