"""Reshape the register by dose, latest version, case or year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, year

from casebook.functions.text import item_count
from casebook.operators.ordering import first_per_key
from casebook.register.cases import aggregate_cases, severity_label
from casebook.register.prepare import Terms, explode_items, kept_rows, get_typed_rows
from casebook.register.schema import (
    EVENT_COLUMNS,
    KEY,
    LIST_COLUMNS,
    MODEL,
    REJECT_TERMS,
    REPORT_YEARS,
    Years,
)
from casebook.sources.catalog import Database

EVENTS_BY_YEAR = "evento_por_ano"

# Date columns that determine the latest version of a notification, in order of precedence.
_VERSION_DATES = ("dt_recebimento_notificacao", "dt_encerramento", "dt_investigacao")
LATEST_FIRST = (*(f"-unix_date({name})" for name in _VERSION_DATES), *EVENT_COLUMNS)


def events_as_text(raw: DataFrame, reject_terms: Terms = REJECT_TERMS) -> DataFrame:
    """Return the cleaned event columns of valid rows as strings, so casting loses no values."""
    return kept_rows(raw.select(KEY, *EVENT_COLUMNS), reject_terms=reject_terms)


def explode_doses_and_drugs(
    raw: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> dict[str, DataFrame]:
    """Explode list columns into 1:N tables: `vacina` (per dose) and `medicamento` (per drug)."""
    return {
        entity: explode_items(
            kept_rows(raw.select(KEY, *list_columns), list_columns, reject_terms),
            list_columns,
        )
        for entity, list_columns in LIST_COLUMNS.items()
    }


def build_entity_rows(notifications: DataFrame, table: str) -> DataFrame:
    """Build an entity's rows and their `position` from typed notifications with array columns."""
    columns = MODEL.entities[table].names
    list_columns = LIST_COLUMNS.get(table)
    if not list_columns:
        return notifications.select(*columns, lit(1).alias("position"))
    scalar_columns = [name for name in columns if name not in (KEY, *list_columns)]
    return explode_items(notifications, list_columns, scalar_columns).select(
        *columns, "position"
    )


def entity_row_count(table: str) -> Column:
    """Compute from a raw notification how many rows `build_entity_rows` yields for a 1:N table."""
    list_columns = LIST_COLUMNS[table]
    has_scalar_columns = any(
        name not in (KEY, *list_columns) for name in MODEL.entities[table].names
    )
    return greatest(lit(1 if has_scalar_columns else 0), *map(item_count, list_columns))


def get_latest_versions(
    raw: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Return the latest event row and row count (`n_rows`) per key. All columns break ties."""
    events = get_typed_rows(raw.select(KEY, *EVENT_COLUMNS), reject_terms=reject_terms)
    return first_per_key(
        events.filter(f"{KEY} IS NOT NULL"), KEY, LATEST_FIRST, count_as="n_rows"
    )


def case_documents(
    evento: DataFrame, vacina: DataFrame, medicamento: DataFrame
) -> DataFrame:
    """Build one row per case, with its distinct doses and drugs nested as sorted arrays.

    Child tables are aggregated to one row per key before the join and deduplicated before the
    shuffle, so a task never holds more data for a key than its output document contains.
    """
    dose_sql = "struct(dt_aplicacao_imuno, ds_imuno, ds_lote_imuno, ds_dose_imuno)"
    documents = aggregate_cases(evento).selectExpr(
        KEY, "notified AS dt_notificacao", "severe"
    )
    for name, child_df, element_sql in (
        ("vacinas", vacina, dose_sql),
        ("medicamentos", medicamento, "ds_medicamento"),
    ):
        grouped = child_df.filter(f"{KEY} IS NOT NULL").groupBy(KEY)
        nested = grouped.agg(expr(f"sort_array(collect_set({element_sql})) AS {name}"))
        joined = documents.join(nested, KEY, "left")
        documents = joined.withColumn(name, expr(f"coalesce({name}, array())"))
    return documents


def write_events_by_year(evento: DataFrame, database: Database) -> None:
    """Write events with their year and severity label, partitioned by year.

    Rebalancing by year avoids small files and lets Spark split a skewed year across tasks.
    """
    labelled = evento.withColumns(
        {"condicao_grave": severity_label(), "ano": year("dt_notificacao")}
    )
    database.overwrite_table(EVENTS_BY_YEAR, labelled.hint("rebalance", "ano"), ["ano"])


def read_event_years(database: Database, years: Years = REPORT_YEARS) -> DataFrame:
    """Read the events in the given year range, using partition pruning."""
    events = database.read_table(EVENTS_BY_YEAR).filter(col("ano").between(*years))
    return events.select(KEY, *EVENT_COLUMNS, "ano", "condicao_grave")
