"""Test that streaming jobs match their batch equivalents regardless of arrival order or restarts."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from casebook.cli import get_jobs
from casebook.operators.keyed import KeyedTable
from casebook.plans.inputs import read_stream
from casebook.register.audits import CORRUPT_ROWS
from casebook.register.schema import KEY
from casebook.sources.catalog import ensure_database
from casebook.sources.workspace import unique_name
from casebook.streaming import alerts, sinks, updates
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    rows,
    write_table,
)


@pytest.fixture
def run_in_parts(spark, data_dirs, tmp_path, monkeypatch, settings):
    """Run a job on its input split into three random batches; return the final result and database.

    Each run registers a new database at the same location to simulate a restart without a metastore.
    The second run's checkpoint commit is deleted, so its batch, which also compacts, is replayed.
    """
    settings({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 1)
    odd_dir = data_dirs["odd"]
    input_dir = tmp_path / "inbox"
    location = tmp_path / "database"
    write_table(input_dir / "vacina.parquet", "vacina", read_rows(odd_dir, "vacina"))

    def run(job: str, table: str):
        input_rows = read_rows(odd_dir, table)
        random.Random(6).shuffle(input_rows)
        for part in range(4):
            if part < 3:
                write_table(
                    input_dir / f"{table}.parquet" / f"{part}.parquet",
                    table,
                    input_rows[part::3],
                )
            database = ensure_database(spark, unique_name("stream"), str(location))
            result = get_jobs()[job](spark, str(input_dir), database)
            if part == 1:
                delete_last_commit(location)
        assert_matches_sql(result, job, odd_dir)
        return result, database

    return run


@pytest.fixture
def files_read(monkeypatch, settings):
    """Spy on a method and record the input file count of each DataFrame it returns."""
    settings({"spark.sql.shuffle.partitions": 2})

    def spy_on(cls: type, method_name: str) -> list[int]:
        file_counts = []
        method = getattr(cls, method_name)

        def wrapper(*args, **kwargs):
            df = method(*args, **kwargs)
            file_counts.append(len(df.inputFiles()))
            return df

        monkeypatch.setattr(cls, method_name, wrapper)
        return file_counts

    return spy_on


def delete_last_commit(location: Path) -> None:
    commit_files = [
        *location.glob("_checkpoints/*/commits/1"),
        *location.glob("_checkpoints/*/commits/.1.*"),
    ]
    assert commit_files
    for file in commit_files:
        file.unlink()


def test_streaming_load_quarantines_each_corrupt_row_once(run_in_parts, data_dirs):
    _, database = run_in_parts("stream_load_entities", "flat_register")
    quarantined_df = database.read_table(CORRUPT_ROWS)
    assert_matches_sql(quarantined_df, "quarantine_corrupt_rows", data_dirs["odd"])


def test_single_case_batch_reads_one_case_lots_partition(
    spark, database, tmp_path, files_read
):
    doses = [{KEY: str(n), "ds_imuno": "v", "ds_lote_imuno": "a"} for n in range(500)]
    write_table(tmp_path / "vacina.parquet", "vacina", doses)
    write_table(
        tmp_path / "evento.parquet",
        "evento",
        [{KEY: "7", "ds_encerramento_grave": "Sim"}],
    )
    file_counts = files_read(KeyedTable, "near")
    get_jobs()["stream_lot_alerts"](spark, str(tmp_path), database)
    assert (
        file_counts == [1]
        and len(database.read_table(alerts.CASE_LOTS).inputFiles()) == 16
    )
    assert rows(database.read_table("severe_by_lot")) == [("v", "a", 1, None, None)]


def test_history_is_read_only_when_case_opens_between_closures(
    spark, database, tmp_path, files_read
):
    file_counts = files_read(sinks.RunningTable, "as_of")
    table = "register_updates"
    closures = [(str(n), "Encerrado", day) for n in range(200) for day in (5, 15, 25)]
    for part, changes in enumerate(
        [[*closures, ("1", "Aberto", 1)], [("2", "Aberto", 10)]]
    ):
        feed = [
            {
                KEY: key,
                "ds_situacao_notificacao": status,
                "changed_at": datetime(2024, 1, day),
            }
            | {"change_type": "upsert"}
            for key, status, day in changes
        ]
        write_table(tmp_path / f"{table}.parquet" / f"{part}.parquet", table, feed)
        intervals = get_jobs()["stream_open_to_close"](spark, str(tmp_path), database)
    assert file_counts == [1]
    assert_same_rows(intervals.selectExpr(KEY, "day(closed_at)"), [("1", 5), ("2", 15)])


def test_late_updates_are_recorded_once(run_in_parts, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    counts, database = run_in_parts("stream_daily_updates", "register_updates")
    late_ids = rows(database.read_table(updates.LATE_UPDATES).select("update_id"))
    assert (
        0
        < len(late_ids)
        == len(set(late_ids))
        == sum(n for (n,) in rows(counts.select("n_late")))
    )


def test_each_lot_is_alerted_once(run_in_parts):
    lots_df, database = run_in_parts("stream_lot_alerts", "evento")
    alerts_df = database.read_table(alerts.LOT_ALERTS).filter("graves >= 3")
    assert_same_rows(
        [row[:2] for row in rows(alerts_df)], [row[:2] for row in rows(lots_df)]
    )


def test_running_stream_with_rocksdb_state_store(
    spark, data_dirs, database, tmp_path, settings
):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    settings(
        {
            "spark.sql.streaming.stateStore.providerClass": provider,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    table = "register_updates"
    feed = read_rows(data_dirs["odd"], table)
    for part in range(4):
        write_table(
            tmp_path / f"{table}.parquet" / f"{part}.parquet", table, feed[part::4]
        )
    rate_limited_stream = read_stream(spark, str(tmp_path), table, batch_bytes=1)
    query = updates.start_daily_updates(
        rate_limited_stream, database, interval="0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 4
    counts = database.read_table(updates.DAILY_UPDATES)
    assert_matches_sql(counts, "stream_daily_updates", data_dirs["odd"])
