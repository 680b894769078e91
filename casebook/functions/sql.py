"""Helpers for writing expressions over many columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: Column | str) -> Column:
    """Convert a top-level column name to a Column, or return a Column unchanged."""
    return expr(quoted(column)) if isinstance(column, str) else column


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build a constant array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(sql: str) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression.

    The expression is wrapped in a single-row generator, since Spark cannot push a filter on a
    generator's output below it.
    """
    return expr(f"explode(array({sql}))")
