"""Streaming alerts for vaccine lots that reach a threshold of severe cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from casebook.operators.joins import Lookup
from casebook.operators.keyed import KeyedTable
from casebook.register.cases import is_severe
from casebook.register.schema import KEY, LOT
from casebook.sources.catalog import Database
from casebook.sources.workspace import cached
from casebook.streaming.sinks import (
    RunningTable,
    for_each_batch,
    aggregate_with_new_flag,
)

LOT_ALERTS = "lot_alerts"
ALERTED_LOTS = "alerted_lots"
CASE_LOTS = "case_lots"

_LOT_SCHEMA = "ds_imuno string, ds_lote_imuno string, graves bigint, first_day date, last_day date"


def write_case_lots(vacina: DataFrame, database: Database) -> None:
    """Overwrite the lookup table that maps each case to its vaccine lots."""
    case_lots = vacina.select(KEY, *LOT).dropna().distinct()
    with database.new_version() as version:
        KeyedTable(database, CASE_LOTS, KEY).store(version, case_lots)


def start_lot_alerts(
    evento: DataFrame,
    vacina: DataFrame,
    database: Database,
    threshold: int = 3,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that adds one `lot_alerts` row when a lot reaches `threshold` severe cases.

    The `alerted_lots` view shows those lots' current totals. State holds one row per severe case,
    and lot counts are incremented by new cases only, so no per-lot case list is needed. The first
    run writes each key's distinct lots to `case_lots`, and each micro-batch reads only the
    partitions containing its cases. If `vacina` changes, call `write_case_lots` again.
    """
    severe_cases = aggregate_with_new_flag(
        evento.filter(is_severe()).filter(f"{KEY} IS NOT NULL"),
        [KEY],
        expr("min(dt_notificacao) AS first_day"),
        expr("max(dt_notificacao) AS last_day"),
    )
    if not database.has_table(CASE_LOTS):
        write_case_lots(vacina, database)
    case_lots = KeyedTable(database, CASE_LOTS, KEY)
    schema = StructType.fromDDL(_LOT_SCHEMA)
    totals = RunningTable.create(
        database,
        "severe_by_lot",
        schema,
        LOT,
        graves="sum",
        first_day="min",
        last_day="max",
    )
    database.create_table(LOT_ALERTS, schema, batched=True)
    database.create_view(
        ALERTED_LOTS,
        f"SELECT * FROM {database.qualified(totals.name)} WHERE graves >= {threshold}",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.hint("rebalance", KEY)) as changed_cases:
            lot_deltas = (
                Lookup(changed_cases, KEY, is_stored=True)
                .onto(case_lots.near(changed_cases), "inner")
                .groupBy(*LOT)
                .agg(
                    expr("count_if(is_new) AS graves"),
                    expr("min(first_day) AS first_day"),
                    expr("max(last_day) AS last_day"),
                )
            )
            totals.add(lot_deltas, batch_id)
        new_case_counts = totals.changes(batch_id).selectExpr(*LOT, "graves AS gained")
        crossed_threshold = f"graves >= {threshold} AND graves - gained < {threshold}"
        alerts = (
            totals.as_of(batch_id)
            .join(new_case_counts, list(LOT))
            .filter(crossed_threshold)
        )
        database.write_batch(LOT_ALERTS, batch_id, alerts.drop("gained"))

    return for_each_batch(severe_cases, database, LOT_ALERTS, process_batch, interval)
