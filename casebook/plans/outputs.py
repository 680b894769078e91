"""Helpers for setting up a job's target tables and writing its side outputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casebook.operators.keyed import KeyedTable
from casebook.plans.inputs import read
from casebook.register.load import require_replaceable
from casebook.register.schema import KEY
from casebook.sources.catalog import Database, scratch_database
from casebook.sources.workspace import run_concurrently


def write_table_or_view(name: str, df: DataFrame, database: Database | None) -> None:
    """Overwrite table `name` with `df`, or create a temp view if no database is given."""
    if database:
        database.overwrite_table(name, df)
    else:
        df.createOrReplaceTempView(name)


def ensure_entity_tables(
    spark: SparkSession, data_dir: str, database: Database | None, *tables: str
) -> Database:
    """Return a database with the given entity `tables`, copying missing ones from the inputs."""
    database = database or scratch_database(spark, "entities")
    require_replaceable(database.reopen())
    missing = [
        KeyedTable(database, name, KEY)
        for name in tables
        if not database.has_table(name)
    ]
    with database.new_version() as version:
        tasks = [
            partial(tbl.store, version, read(spark, data_dir, tbl.name))
            for tbl in missing
        ]
        run_concurrently(spark, tasks)
    return database
