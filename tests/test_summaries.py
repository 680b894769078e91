"""Test summary statistics of stored tables. All rows are synthetic."""

import re
from datetime import date

from casebook.operators.integrity import summarise_tables
from casebook.sources.local import from_rows
from tests.support import assert_same_rows, physical_plan


def test_tables_are_summarised_without_sorting_their_values(spark):
    records = [
        ("b", 9, date(2021, 1, 2), None),
        ("b", 10, date(2020, 12, 31), None),
        ("", -2, None, None),
        ("é", None, None, None),
    ]
    df = from_rows(spark, records, "text string, number int, day date, unused string")
    summary = summarise_tables({"filled": df, "empty": df.select("number").limit(0)})
    plan = physical_plan(summary)
    assert not re.search(r"SortAggregate\(key=\[\w", plan)
    assert_same_rows(
        summary,
        [
            ("filled", "text", 4, 4, 3, "", "é"),
            ("filled", "number", 4, 3, 3, "-2", "10"),
            ("filled", "day", 4, 2, 2, "2020-12-31", "2021-01-02"),
            ("filled", "unused", 4, 0, 0, None, None),
            ("empty", "number", 0, 0, 0, None, None),
        ],
    )


def test_stored_table_is_summarised_in_a_single_scan(spark, database):
    records = [("10", 10, date(1, 1, 1)), ("9", 9, date(9999, 12, 31)), ("x", -1, None)]
    records = [*records, *records, (None, None, None)]
    database.overwrite_table(
        "t", from_rows(spark, records, "value string, position int, day date")
    )
    summary = summarise_tables({"t": database.read_table("t")})
    plan = physical_plan(summary)
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Sort [" not in plan
    assert_same_rows(
        summary,
        [
            ("t", "value", 7, 6, 3, "10", "x"),
            ("t", "position", 7, 6, 3, "-1", "10"),
            ("t", "day", 7, 4, 2, "0001-01-01", "9999-12-31"),
        ],
    )
