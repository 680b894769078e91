"""Streaming jobs over raw register rows: entity ingestion and the live severity report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casebook.register.audits import CORRUPT_ROWS
from casebook.register.load import build_typed_entities
from casebook.register.prepare import get_corrupt_rows, get_typed_rows
from casebook.register.schema import KEY, REPORT_YEARS, Years
from casebook.register.yearly import severe_share_by_year
from casebook.sources.catalog import Database
from casebook.sources.workspace import run_concurrently
from casebook.streaming.sinks import RunningTable, for_each_batch, build_stream_writer

SEVERE_SHARE = "severe_share"


def start_entity_load(
    raw_df: DataFrame, database: Database, interval: str | None = None
) -> list[StreamingQuery]:
    """Append incoming rows exactly once to the five entity tables or to `corrupt_rows`.

    Each table has its own streaming query, which reads only that table's columns. Spark's file
    sink commits each micro-batch atomically, so readers never see partial output.
    """

    def start_query(table: str, df: DataFrame) -> StreamingQuery:
        database.create_table(table, df.schema)
        writer = build_stream_writer(df, database, table, interval).format(
            database.file_format
        )
        return writer.toTable(database.qualified(table))

    tables = {**build_typed_entities(raw_df), CORRUPT_ROWS: get_corrupt_rows(raw_df)}
    return run_concurrently(
        database.spark, [partial(start_query, *table) for table in tables.items()]
    )


def start_severe_share(
    raw_df: DataFrame,
    database: Database,
    years: Years = REPORT_YEARS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `severe_share`. State is one row per year, so late data is never dropped."""
    events_df = get_typed_rows(
        raw_df.select(KEY, "dt_notificacao", "ds_encerramento_grave")
    )
    report_df = severe_share_by_year(events_df, years)
    table = RunningTable.create(database, SEVERE_SHARE, report_df.schema, ["ano"])
    return for_each_batch(
        report_df, database, SEVERE_SHARE, table.add, interval, "complete"
    )
