"""Merge the change data capture (CDC) feed into the stored tables.

Each update either fully replaces or deletes one notification. The latest update for a key is
determined by `changed_at`, then `update_id`, regardless of arrival order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from casebook.functions.measures import percent
from casebook.functions.text import (
    clean_label,
    may_contain_once_cleaned,
    null_if_missing,
)
from casebook.operators.changes import collapse_runs, replace_keys
from casebook.operators.integrity import union_by_name
from casebook.operators.joins import Lookup
from casebook.operators.keyed import KeyedTable
from casebook.operators.ordering import last_per_key
from casebook.register.cases import is_severe
from casebook.register.load import require_replaceable
from casebook.register.prepare import Terms, has_corrupt_key, get_typed_rows
from casebook.register.reshape import build_entity_rows
from casebook.register.schema import (
    EVENT_COLUMNS,
    KEY,
    LIST_COLUMNS,
    MODEL,
    REJECT_TERMS,
)
from casebook.sources.catalog import Database
from casebook.sources.workspace import checkpoint, run_concurrently

REJECTED_UPDATES = "rejected_updates"

# Tracks the latest update applied to each key across all merges, including deletes.
MERGED_UPDATES = "merged_updates"

_ORDER_COLUMNS = ("changed_at", "update_id")


def get_valid_updates(
    updates: DataFrame,
    columns: Sequence[str],
    list_cols: Sequence[str] = (),
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Return updates with a valid key, with ordering columns, `deleted` and typed `columns`."""
    selected = updates.selectExpr(
        KEY, "update_id", "changed_at", "change_type = 'delete' AS deleted", *columns
    )
    return get_typed_rows(selected, list_cols, reject_terms).filter(
        f"{KEY} IS NOT NULL"
    )


def get_latest_updates(
    updates: DataFrame,
    columns: Sequence[str],
    list_cols: Sequence[str] = (),
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Return the latest valid update for each key."""
    return last_per_key(
        get_valid_updates(updates, columns, list_cols, reject_terms),
        KEY,
        _ORDER_COLUMNS,
    )


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the raw updates that `get_valid_updates` drops for a missing or corrupt key."""
    is_key_missing = null_if_missing(KEY).isNull()
    candidates = updates.filter(
        is_key_missing | may_contain_once_cleaned(KEY, REJECT_TERMS)
    )
    return candidates.filter(is_key_missing | has_corrupt_key())


def merge_updates(
    updates: DataFrame,
    database: Database,
    tables: Sequence[str] = tuple(MODEL.entities),
) -> None:
    """Apply upserts and deletes to `tables`, and write invalid updates to `rejected_updates`.

    The merge is idempotent and ignores updates older than the one already applied to their key.
    Only the parts of a table that contain a changed key are rewritten. All tables are committed
    atomically, so an interrupted merge changes nothing.
    """
    require_replaceable(database.reopen())
    columns = [
        name for table in tables for name in MODEL.entities[table].names if name != KEY
    ]
    list_cols = [name for table in tables for name in LIST_COLUMNS.get(table, ())]
    latest = checkpoint(get_latest_updates(updates, columns, list_cols))
    merge_state = KeyedTable(database, MERGED_UPDATES, KEY)
    if has_prior_merge := database.has_table(MERGED_UPDATES):
        applied = merge_state.near(latest).select(
            KEY, struct(*_ORDER_COLUMNS).alias("applied")
        )
        is_stale = coalesce(struct(*_ORDER_COLUMNS) < col("applied"), lit(False))
        latest = checkpoint(
            latest.join(applied, KEY, "left").filter(~is_stale).drop("applied")
        )

    def merge_table(table: str) -> None:
        upserts = build_entity_rows(latest.filter("NOT deleted"), table)
        KeyedTable(database, table, KEY).replace(version, latest, upserts)

    def write_merge_state() -> None:
        if has_prior_merge:
            merge_state.replace(version, latest, latest)
        else:
            merge_state.store(version, latest.select(KEY, *_ORDER_COLUMNS))

    def write_rejected_updates() -> None:
        rejected = get_rejected_updates(updates)
        if has_prior_merge:
            rejected = union_by_name([rejected, database.read_table(REJECTED_UPDATES)])
        version.write(REJECTED_UPDATES, rejected.distinct())

    with database.new_version() as version:
        merge_tasks = [partial(merge_table, table) for table in tables]
        run_concurrently(
            database.spark, [*merge_tasks, write_merge_state, write_rejected_updates]
        )


def apply_event_updates(
    evento: DataFrame, updates: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Return `evento` with updates applied to its existing columns, without modifying any table."""
    columns = [name for name in evento.columns if name != KEY]
    latest = checkpoint(get_latest_updates(updates, columns, reject_terms=reject_terms))
    return replace_keys(evento, KEY, latest, latest.filter("NOT deleted"))


def revision_diff(evento: DataFrame, updates: DataFrame) -> DataFrame:
    """Return old and new values, as strings, of the event fields `merge_updates` would change."""
    latest = get_latest_updates(updates, EVENT_COLUMNS).filter("NOT deleted")
    update_lookup = Lookup(
        latest.selectExpr(KEY, f"struct({', '.join(EVENT_COLUMNS)}) AS new"), KEY
    )
    fields = ", ".join(
        f"'{name}', string({name}), string(new.{name})" for name in EVENT_COLUMNS
    )
    return (
        update_lookup.onto(evento, "inner")
        .selectExpr(KEY, f"stack({len(EVENT_COLUMNS)}, {fields})")
        .toDF(KEY, "column_name", "old_value", "new_value")
        .filter("old_value IS DISTINCT FROM new_value")
        .distinct()
    )


def status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each notification's status, severity and `deleted` flag."""
    changes = get_valid_updates(
        updates, ["ds_situacao_notificacao", "ds_encerramento_grave"]
    )
    not_deleted = expr("NOT deleted")
    states = changes.withColumns(
        {
            "status": when(not_deleted, clean_label("ds_situacao_notificacao")),
            "severe": not_deleted & is_severe(),
        }
    )
    return collapse_runs(
        states, KEY, "changed_at", "update_id", ["status", "severe", "deleted"]
    )


def month_end_status(updates: DataFrame) -> DataFrame:
    """Return month-end notification counts for every month from the first update to the last.

    Each `status_history` interval contributes +1 in its start month and -1 in its end month, so
    the cost does not depend on the interval's length.
    """
    months_sql = "sequence(trunc(min(changed_at), 'month'), date(max(changed_at)), INTERVAL 1 MONTH)"
    calendar = get_valid_updates(updates, []).selectExpr(f"{months_sql} AS months")
    deltas = (
        status_history(updates)
        .filter("NOT deleted")
        .selectExpr(
            "status",
            "severe",
            "stack(2, valid_from, 1, valid_to, -1) AS (moment, step)",
        )
        .filter("moment IS NOT NULL")
    )
    monthly = (
        union_by_name(
            [deltas, calendar.selectExpr("explode(months) AS moment", "0 AS step")]
        )
        .groupBy(expr("last_day(moment) AS month_end"))
        .agg(
            expr("sum(step) AS casos"),
            expr("sum(if(status = 'encerrado', step, 0)) AS encerrados"),
            expr("sum(if(severe, step, 0)) AS graves"),
        )
    )
    # The unpartitioned window only processes one row per month.
    totals = (
        f"sum({name}) OVER (ORDER BY month_end) AS {name}"
        for name in monthly.columns[1:]
    )
    snapshots = monthly.selectExpr("month_end", *totals)
    return snapshots.withColumn("percentual_grave", percent("graves", "casos"))
