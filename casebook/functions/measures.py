"""Labels, ratios and date filters for reports. Ratios with a zero or null denominator are null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_add, try_divide, try_multiply, when

from casebook.functions.sql import quoted


def label_if(condition: Column, true_label: str, false_label: str) -> Column:
    """Return `true_label` where the condition is true and `false_label` where false or null."""
    return when(condition, true_label).otherwise(false_label)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return try_divide(try_multiply(lit(100.0), part), total)


def percent_of_sum(part: Column | str, remainder: Column | str) -> Column:
    """Return `part` as a percentage of `part + remainder`, or null if either is null."""
    return percent(part, try_add(part, remainder))


def risk_ratio(
    cases: Column | str,
    total: Column | str,
    ref_cases: Column | str,
    ref_total: Column | str,
) -> Column:
    """Return the relative risk of a group compared with a reference group."""
    return try_divide(try_divide(cases, total), try_divide(ref_cases, ref_total))


def within_years(date_column: str, start_year: int, end_year: int) -> Column:
    """Build a date predicate for an inclusive year range that can be pushed down to file scans."""
    return expr(
        f"{quoted(date_column)} BETWEEN DATE'{start_year:04d}-01-01' AND DATE'{end_year:04d}-12-31'"
    )
