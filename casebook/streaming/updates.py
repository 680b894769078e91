"""Streaming jobs over the update feed, whose rows can be late, duplicated or out of order.

Late updates must never be dropped, so these queries set no watermark and keep state for every key.
Use a state store that spills to disk, such as RocksDB.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from casebook.functions.text import clean_label
from casebook.operators.joins import Lookup
from casebook.register.cases import is_severe
from casebook.register.prepare import clean_rows
from casebook.register.schema import KEY
from casebook.register.updates import get_latest_updates, get_valid_updates
from casebook.sources.catalog import Database
from casebook.sources.workspace import cached, run_concurrently
from casebook.streaming.sinks import (
    RunningTable,
    for_each_batch,
    aggregate_with_new_flag,
)

CURRENT_CASES = "current_cases"
DAILY_UPDATES = "daily_updates"
LATE_UPDATES = "late_updates"
CASE_SPANS = "case_spans"
CASE_CLOSURES = "case_closures"

# Number of hash partitions in the closures table. Must not change during the life of a stream.
_CLOSURE_PARTS = 32


def start_current_cases(
    updates_df: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Maintain `current_cases` with the latest update per notification, excluding deleted ones.

    Deletes stay in the state as tombstones, so an older update cannot restore a deleted case.
    """
    columns = ["dt_notificacao", "ds_situacao_notificacao"]
    latest_df = get_latest_updates(
        updates_df, [*columns, "ds_encerramento_grave"]
    ).select(
        KEY, "update_id", "changed_at", *columns, is_severe().alias("severe"), "deleted"
    )
    table = RunningTable.create(database, "last_updates", latest_df.schema, [KEY])
    database.create_view(
        CURRENT_CASES,
        f"SELECT * EXCEPT (deleted) FROM {database.qualified(table.name)} WHERE NOT deleted",
    )
    return for_each_batch(latest_df, database, CURRENT_CASES, table.add, interval)


def start_daily_updates(
    updates_df: DataFrame,
    database: Database,
    late_after_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Count deduplicated updates in `daily_updates` and write the late ones to `late_updates`."""
    state_column = "no_estado_notificacao"
    cleaned_df = clean_rows(
        updates_df.select(
            "update_id", "change_type", "changed_at", "received_at", KEY, state_column
        )
    )
    is_late = f"received_at > changed_at + INTERVAL {24 * late_after_days} HOURS"

    def count_updates(df: DataFrame) -> DataFrame:
        return df.groupBy(expr("date(changed_at) AS dia"), state_column).agg(
            expr(f"count_if(NOT ({is_late}) AND change_type != 'delete') AS n_upserts"),
            expr(f"count_if(NOT ({is_late}) AND change_type = 'delete') AS n_deletes"),
            expr(f"count_if({is_late}) AS n_late"),
        )

    agg_funcs = dict.fromkeys(("n_upserts", "n_deletes", "n_late"), "sum")
    counts_table = RunningTable.create(
        database,
        DAILY_UPDATES,
        count_updates(cleaned_df).schema,
        ["dia", state_column],
        **agg_funcs,
    )
    database.create_table(LATE_UPDATES, cleaned_df.schema, batched=True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.filter("is_new").drop("is_new")
        with cached(new_df.hint("rebalance", "update_id")) as cached_df:
            run_concurrently(
                database.spark,
                [
                    lambda: counts_table.add(count_updates(cached_df), batch_id),
                    lambda: database.write_batch(
                        LATE_UPDATES, batch_id, cached_df.filter(is_late)
                    ),
                ],
            )

    flagged_df = aggregate_with_new_flag(cleaned_df, cleaned_df.columns)
    return for_each_batch(flagged_df, database, DAILY_UPDATES, write_batch, interval)


def start_case_spans(
    updates_df: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Maintain `case_spans` with each case's first opening and the first closure at or after it.

    The state holds each case's first opening and its first and last closure, which resolves nearly
    every case without a lookup. A late-arriving earlier opening can make any closure the correct
    one, so all closures are also stored by key, as separate rows to avoid an unbounded list per
    key. They are looked up only for changed cases with closures both before and after the opening.
    """
    upserts_df = get_valid_updates(updates_df, ["ds_situacao_notificacao"]).filter(
        "NOT deleted"
    )
    # Every update belongs to a case-level group (null `closure`). Each closure also forms its own.
    closure_keys = "if(closes, array(NULL, changed_at), array(NULL))"
    milestones_df = (
        upserts_df.withColumn("status", clean_label("ds_situacao_notificacao"))
        .filter("status IN ('aberto', 'encerrado')")
        .withColumn("closes", expr("status = 'encerrado'"))
        .withColumn("closure", expr(f"explode({closure_keys})"))
        .groupBy(KEY, "closure")
        .agg(
            expr("min(if(closes, NULL, changed_at)) AS opened_at"),
            expr("min(if(closes, changed_at, NULL)) AS first_closed"),
            expr("max(if(closes, changed_at, NULL)) AS last_closed"),
        )
    )
    key_columns = [KEY, "closure"]
    closures_table = RunningTable.create(
        database,
        CASE_CLOSURES,
        milestones_df.select(key_columns).schema,
        key_columns,
        _CLOSURE_PARTS,
    )
    span_exprs = [
        KEY,
        "opened_at",
        "if(first_closed >= opened_at, first_closed, NULL) AS closed_at",
    ]
    spans_table = RunningTable.create(
        database, CASE_SPANS, milestones_df.selectExpr(span_exprs).schema, [KEY]
    )
    needs_lookup = "first_closed < opened_at AND last_closed >= opened_at"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.hint("rebalance", *key_columns)) as changed_df:
            closures_table.add(changed_df.filter("closure IS NOT NULL"), batch_id)
            spans_df = changed_df.filter(
                f"opened_at IS NOT NULL AND ({needs_lookup}) IS NOT TRUE"
            )
            spans_df = spans_df.selectExpr(span_exprs)
            unresolved_df = changed_df.filter(needs_lookup).select(KEY, "opened_at")
            lookup = Lookup(unresolved_df, KEY, is_stored=True)
            if not lookup.is_empty:
                closures_df = lookup.onto(
                    closures_table.as_of(batch_id, near=lookup.table), "inner"
                )
                later_closures = closures_df.filter("closure >= opened_at").groupBy(
                    KEY, "opened_at"
                )
                spans_df = spans_df.union(later_closures.agg(F.min("closure")))
            spans_table.add(spans_df, batch_id)

    return for_each_batch(milestones_df, database, CASE_SPANS, write_batch, interval)


def with_overdue(
    spans_df: DataFrame, as_of: datetime, allowed_days: int = 30
) -> DataFrame:
    """Flag cases open for longer than `allowed_days`, measuring unclosed cases up to `as_of`."""
    end_expr = f"coalesce(closed_at, TIMESTAMP_NTZ'{as_of}')"
    return spans_df.selectExpr(
        "*", f"{end_expr} > opened_at + INTERVAL {24 * allowed_days} HOURS AS overdue"
    )
