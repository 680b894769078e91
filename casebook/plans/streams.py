"""Streaming jobs that process all available input and return the persisted results.

When rerun with the same `database`, a job resumes with the files added since its last run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casebook.operators.integrity import summarise_tables
from casebook.plans.inputs import read, read_stream
from casebook.register.load import read_entities
from casebook.sources.catalog import Database, scratch_database
from casebook.streaming import alerts, register, updates


def stream_load_entities(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Append incoming register rows to the entity tables and summarise each stored column.

    The result matches a full load, without reprocessing old files.
    """
    database = database or scratch_database(spark, "entities")
    raw = read_stream(spark, data_dir, "flat_register")
    for query in register.start_entity_load(raw, database):
        query.awaitTermination()
    for table in database.list_tables():
        database.refresh_table(table)
    return summarise_tables(read_entities(database)).drop("min_value", "max_value")


def stream_severe_share(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Incrementally update the yearly severity report as register rows arrive.

    The `severe_share` table is updated after every micro-batch.
    """
    database = database or scratch_database(spark, "share")
    raw = read_stream(spark, data_dir, "flat_register")
    register.start_severe_share(raw, database).awaitTermination()
    return database.read_table(register.SEVERE_SHARE)


def stream_current_cases(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Maintain the current state of every notification from the update feed.

    Updates may arrive out of order: an older update never overwrites a newer one.
    """
    database = database or scratch_database(spark, "cases")
    feed = read_stream(spark, data_dir, "register_updates")
    updates.start_current_cases(feed, database).awaitTermination()
    return database.read_table(updates.CURRENT_CASES)


def stream_daily_updates(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Count deduplicated updates per day and state, counting those over a week late separately.

    Days are based on event time, not arrival time. Late updates are written to `late_updates`.
    """
    database = database or scratch_database(spark, "daily")
    feed = read_stream(spark, data_dir, "register_updates")
    updates.start_daily_updates(feed, database).awaitTermination()
    return database.read_table(updates.DAILY_UPDATES)


def stream_open_to_close(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    as_of: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Match each case's opening to its closure, and flag cases not closed within 30 days.

    A closure may arrive before its opening. Cases that are still open are evaluated at `as_of`.
    """
    database = database or scratch_database(spark, "spans")
    feed = read_stream(spark, data_dir, "register_updates")
    updates.start_case_spans(feed, database).awaitTermination()
    return updates.with_overdue(database.read_table(updates.CASE_SPANS), as_of)


def stream_lot_alerts(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Emit one alert per vaccine lot that reaches three severe cases, and return those lots.

    The alerts themselves are written to `lot_alerts`, with a snapshot of the metrics at the time
    they were triggered.
    """
    database = database or scratch_database(spark, "alerts")
    evento = read_stream(spark, data_dir, "evento")
    vacina = read(spark, data_dir, "vacina")
    alerts.start_lot_alerts(evento, vacina, database).awaitTermination()
    return database.read_table(alerts.ALERTED_LOTS)
