"""Parse dates and numbers from strings. Malformed input returns null instead of raising.

Every cast is guarded by a regex, because Spark's casts are either too lenient (`1d` is a double)
or too strict (`34.0` is not an integer) for register data. Results do not depend on the session's
ANSI mode, time zone or parser policy.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

from casebook.functions.sql import quoted

# `dd/MM/yyyy` after text cleaning strips the slashes.
CLEANED_DATE_FORMAT = "ddMMyyyy"

_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}


def parse_date(column: str, layout: str = CLEANED_DATE_FORMAT) -> Column:
    """Strictly parse a date (year 1 or later) using `layout`: `dd`, `MM`, `yyyy` and separators."""
    return expr(parse_date_sql(column, layout))


def parse_date_sql(name: str, layout: str = CLEANED_DATE_FORMAT) -> str:
    """Build the `parse_date` SQL expression for a column or lambda variable."""
    layout_match = re.fullmatch(
        "(dd|MM|yyyy)[-/. ]?(dd|MM|yyyy)[-/. ]?(dd|MM|yyyy)", layout
    )
    if not layout_match or len(set(layout_match.groups())) < len(_DATE_PART_PATTERNS):
        raise ValueError(f"Unsupported date layout: {layout}")
    col_sql = quoted(name)
    iso_parts = ", ".join(
        f"substr({col_sql}, {layout.index(part) + 1}, {len(part)})"
        for part in _DATE_PART_PATTERNS
    )
    pattern = re.sub(
        "dd|MM|yyyy", lambda part: _DATE_PART_PATTERNS[part[0]], re.escape(layout)
    )
    return _regex_guard_sql(
        col_sql, pattern, f"try_cast(concat_ws('-', {iso_parts}) AS DATE)"
    )


def parse_integer(column: str) -> Column:
    """Parse a 32-bit integer, allowing surrounding spaces, a sign and a zero fraction (`34.0`)."""
    col_sql = quoted(column)
    cast_sql = f"try_cast(substring_index({col_sql}, '.', 1) AS INT)"
    return expr(_regex_guard_sql(col_sql, r" *[+-]?[0-9]+(\.0+)? *", cast_sql))


def parse_long(column: str) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent."""
    col_sql = quoted(column)
    return expr(
        _regex_guard_sql(col_sql, r" *[+-]?[0-9]+ *", f"try_cast({col_sql} AS BIGINT)")
    )


def parse_double(column: str, exponent: bool = True) -> Column:
    """Parse a double with an optional fraction, allowing scientific notation if `exponent`."""
    col_sql = quoted(column)
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)?" + (
        r"([eE][+-]?[0-9]+)? *" if exponent else " *"
    )
    return expr(_regex_guard_sql(col_sql, pattern, f"try_cast({col_sql} AS DOUBLE)"))


def _regex_guard_sql(col_sql: str, pattern: str, value_sql: str) -> str:
    return rf"CASE WHEN {col_sql} RLIKE r'\A{pattern}\z' THEN {value_sql} END"
