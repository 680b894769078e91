"""Test merges, reloads and the declared model against Python references, including failed runs."""

import re
from collections import Counter, defaultdict
from itertools import zip_longest

import pytest

from casebook.plans import loading, storage
from casebook.plans.inputs import read
from casebook.plans.outputs import ensure_entity_tables
from casebook.register import declared, updates
from casebook.register.load import load_register, read_entities
from casebook.register.schema import COLUMNS, EVENT_COLUMNS, KEY, LIST_COLUMNS, MODEL
from casebook.sources.catalog import Version
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    cleaned,
    is_corrupt_key,
    present,
    read_rows,
    reopen_database,
    rows,
    cast_cell,
)


def items(column: str, cell: str | None) -> list:
    parts = cell.split(";") if present(cell) else []
    texts = [cleaned(re.sub("^ *[0-9]+:", "", part)).strip() or None for part in parts]
    return [
        cast_cell(column, text) if column.startswith("dt_") else text for text in texts
    ]


def build_entity_rows(raw: dict, table: str) -> list[dict]:
    list_columns = LIST_COLUMNS.get(table, ())
    base_row = {
        c: None if c in list_columns else cast_cell(c, raw[c])
        for c in MODEL.entities[table].names
    }
    exploded = zip_longest(*(items(column, raw[column]) for column in list_columns))
    return [base_row | dict(zip(list_columns, cells)) for cells in exploded] or [
        base_row
    ] * (table != "vacina")


def group_by_key(raw_rows: list[dict]) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for raw in raw_rows:
        if present(raw[KEY]) is not None and not is_corrupt_key(raw[KEY]):
            grouped[cleaned(raw[KEY])].append(raw)
    return grouped


def upsert_rows(table: str, stored_rows: list[dict], feed: list[dict]) -> list[dict]:
    updates_by_key = group_by_key(feed)
    latest = (
        max(group, key=lambda u: (u["changed_at"], u["update_id"]))
        for group in updates_by_key.values()
    )
    new_rows = [
        row
        for u in latest
        if u["change_type"] != "delete"
        for row in build_entity_rows(u, table)
    ]
    return [row for row in stored_rows if row[KEY] not in updates_by_key] + new_rows


def read_stored_rows(database) -> dict[str, list[dict]]:
    return {
        name: df.toArrow().to_pylist() for name, df in read_entities(database).items()
    }


def assert_database_matches(database, expected: dict[str, list[dict]]) -> None:
    for name, df in read_entities(reopen_database(database)).items():
        assert_same_rows(df, (row.values() for row in expected[name]))


@pytest.fixture
def stop_at_patients(monkeypatch):
    original_write = Version.write

    def failing_write(self, table, *args):
        if table == "paciente":
            raise InterruptedError
        original_write(self, table, *args)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Version, "write", failing_write)
            job(*args)

    return run


def test_two_runs_merge_the_feed_into_all_five_tables(spark, data_dir):
    feed = read_rows(data_dir, "register_updates")
    cutoffs = sorted(str(update["received_at"]) for update in feed)[len(feed) // 2 :][
        :1
    ]
    expected = [
        (table, *map(row.get, COLUMNS))
        for table in MODEL.entities
        for row in upsert_rows(table, read_rows(data_dir, table), feed)
    ]
    assert_same_rows(
        storage.merge_updates_into_database(spark, data_dir, None, *cutoffs), expected
    )


def test_loaded_and_merged_rows_survive_failures_late_updates_and_restarts(
    spark, data_dirs, database, stop_at_patients
):
    odd_dir = data_dirs["odd"]
    loading.archives_to_entity_tables(spark, odd_dir, database)
    loaded = read_stored_rows(database)
    feed_df = read(spark, odd_dir, "register_updates")
    stop_at_patients(load_register, read(spark, odd_dir, "flat_register"), database)
    stop_at_patients(updates.merge_updates, feed_df, database)
    assert_database_matches(database, loaded)

    storage.upsert_events(spark, odd_dir, database)
    updates.merge_updates(feed_df, reopen_database(database))
    updates.merge_updates(feed_df.filter("changed_at < '2025-02-01'"), database)
    feed_rows = read_rows(odd_dir, "register_updates")
    assert_database_matches(
        database,
        {table: upsert_rows(table, loaded[table], feed_rows) for table in loaded},
    )
    rejected = {
        tuple(u.values())
        for u in feed_rows
        if present(u[KEY]) is None or is_corrupt_key(u[KEY])
    }
    assert_same_rows(
        reopen_database(database).read_table(updates.REJECTED_UPDATES), rejected
    )


def test_single_key_update_rewrites_one_partition(spark, data_dirs, database):
    data_dir = data_dirs["sample"]
    feed_df = read(spark, data_dir, "register_updates")
    files_before = set(
        ensure_entity_tables(spark, data_dir, database, "evento")
        .read_table("evento")
        .inputFiles()
    )
    update_df = (
        feed_df.filter(f"change_type = 'upsert' AND {KEY} LIKE 'NT-%'")
        .orderBy("update_id")
        .limit(1)
    )
    updates.merge_updates(update_df, database, ["evento"])
    files_after = set(database.read_table("evento").inputFiles())
    (replaced_file,), (superseded_dir,) = (
        files_before - files_after,
        database.superseded_folders(),
    )
    assert (
        len(files_before) == len(files_after) > 10
        and superseded_dir.removeprefix("file:") + "/" in replaced_file
    )

    updates.merge_updates(feed_df, database, ["evento"])
    assert_matches_sql(
        reopen_database(database).read_table("evento"), "upsert_events", data_dir
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_atomic_reload_replaces_tables_only_on_success(spark, data_dirs, tables):
    data_dir, expected = data_dirs[tables], []
    valid_rows = [
        row
        for row in read_rows(data_dir, "flat_register")
        if not is_corrupt_key(row[KEY])
    ]
    for table, schema in MODEL.entities.items():
        old_rows = read_rows(data_dir, table)
        for column in schema.names:
            for phase, cells in {
                "after_failure": [row[column] for row in old_rows],
                "after_success": [cast_cell(column, row[column]) for row in valid_rows],
            }.items():
                values = [cell for cell in cells if cell is not None]
                min_max = (
                    (str(min(values)), str(max(values))) if values else (None, None)
                )
                counts = len(cells), len(values), len(set(values))
                expected.append((phase, table, column, *counts, *min_max))
    assert_same_rows(loading.reload_atomically(spark, data_dir), expected)


def test_declared_model_has_latest_versions_and_child_surrogate_keys(
    spark, data_dir, database
):
    def version_sort_key(raw: dict) -> list:
        date_columns = (
            "dt_recebimento_notificacao",
            "dt_encerramento",
            "dt_investigacao",
        )
        date_keys = [
            day and -day.toordinal()
            for day in (cast_cell(c, raw[c]) for c in date_columns)
        ]
        other_values = [
            raw[column] for column in COLUMNS[1:] if column not in EVENT_COLUMNS
        ]
        values = [
            *date_keys,
            *(cast_cell(column, raw[column]) for column in EVENT_COLUMNS),
            *other_values,
        ]
        return [(value is None, value) for value in values]

    raw_rows = read_rows(data_dir, "flat_register")
    expected = []
    latest = [
        min(versions, key=version_sort_key)
        for _, versions in sorted(group_by_key(raw_rows).items())
    ]
    for table in MODEL.entities:
        entity_rows = (row for raw in latest for row in build_entity_rows(raw, table))
        for row_id, row in enumerate(entity_rows, start=1):
            expected.append(
                (table, None if table == "evento" else row_id, *map(row.get, COLUMNS))
            )
    assert_same_rows(loading.load_declared_model(spark, data_dir, database), expected)
    reason_counts = Counter(
        row[0] for row in rows(database.read_table(declared.EXCLUDED_ROWS))
    )
    assert reason_counts.total() == len(raw_rows) - len(latest)
    assert reason_counts["corrupt_key"] == sum(
        is_corrupt_key(raw[KEY]) for raw in raw_rows
    )
