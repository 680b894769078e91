"""Tests for full and incremental loads against a pure Python reference implementation."""

from collections import Counter
from pathlib import Path

import pytest

from casebook.plans import loading
from casebook.plans.inputs import read
from casebook.register import incremental, intake
from casebook.register.audits import CORRUPT_ROWS
from casebook.register.incremental import LOAD_LOG, load_new_archives
from casebook.register.load import CAST_FAILURES, load_archives, load_register
from casebook.register.run import run_register
from casebook.register.schema import KEY, MODEL
from casebook.sources.catalog import Database, batch_folder
from casebook.sources.local import from_local
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    record_to_dict,
    write_data_dir,
    parse_delimited_file,
    is_corrupt_key,
    physical_plan,
    read_rows,
    rows,
    run_reference_sql,
    cast_cell,
    extract_register_file,
)


class SimulatedCrash(Exception):
    """Raised to simulate a run being killed."""


def classify_records(payload) -> tuple[list[dict], Counter]:
    """Return an archive's valid records and its rejected record counts by reason."""
    header, records = parse_delimited_file(extract_register_file(payload))
    parsed = [
        record_to_dict(header, record)
        for record in records
        if len(record) <= len(header)
    ]
    valid = [record for record in parsed if not is_corrupt_key(record.get(KEY))]
    return valid, Counter(
        overlong=len(records) - len(parsed), corrupt_key=len(parsed) - len(valid)
    )


def get_valid_records(data_dir) -> list[dict]:
    archives = read_rows(data_dir, "register_archives")
    return [
        record
        for archive in archives
        for record in classify_records(archive["payload"])[0]
    ]


def expected_log(data_dir) -> tuple[list[tuple], list[dict]]:
    log, loaded, seen = [], [], set()
    archives = read_rows(data_dir, "register_archives")
    for archive in sorted(archives, key=lambda a: (a["received_at"], a["archive_id"])):
        payload = archive["payload"]
        if extract_register_file(payload) is None or payload in seen:
            log.append(
                (
                    archive["archive_id"],
                    "duplicate" if payload in seen else "unreadable",
                    0,
                    0,
                    0,
                )
            )
            continue
        seen.add(payload)
        valid, reject_counts = classify_records(payload)
        log.append(
            (
                archive["archive_id"],
                "loaded",
                len(valid),
                reject_counts["corrupt_key"],
                reject_counts["overlong"],
            )
        )
        loaded += valid
    return log, loaded


def assert_entities_match(database, records):
    for name, schema in MODEL.entities.items():
        expected = (
            [cast_cell(c, record.get(c)) for c in schema.names] for record in records
        )
        assert database.read_table(name).schema == schema
        assert_same_rows(database.read_table(name), expected)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_archives_are_loaded_and_summarised(spark, data_dir, database):
    summary_df = loading.archives_to_entity_tables(spark, data_dir, database)
    records = get_valid_records(data_dir)
    expected = []
    for name, schema in MODEL.entities.items():
        for column in schema.names:
            values = [
                v
                for r in records
                if (v := cast_cell(column, r.get(column))) is not None
            ]
            min_max = (str(min(values)), str(max(values))) if values else (None, None)
            expected.append(
                (name, column, len(records), len(values), len(set(values)), *min_max)
            )
    assert_same_rows(summary_df, expected)
    assert_entities_match(database, records)


def test_full_load_overwrites_existing_tables_and_partial_output(
    spark, data_dirs, database
):
    database.overwrite_table("evento", spark.range(3))
    spark.range(3).write.parquet(database.folder("vacina"))
    load_archives(read(spark, data_dirs["odd"], "register_archives"), database)
    assert_entities_match(database, get_valid_records(data_dirs["odd"]))


def test_empty_source_does_not_truncate_existing_tables(spark, data_dirs, database):
    database.overwrite_table("evento", spark.range(3))
    with pytest.raises(ValueError, match="no usable rows"):
        load_archives(
            read(spark, data_dirs["odd"], "register_archives"), database, member="typo"
        )
    assert database.read_table("evento").count() == 3


def test_empty_load_can_be_rerun(spark, data_dirs, database):
    for _ in range(2):
        assert loading.load_register_entities(
            spark, data_dirs["empty"], database
        ).isEmpty()


def test_flat_load_writes_corrupt_rows_and_cast_failures(spark, data_dirs, database):
    input_dir = data_dirs["odd"]
    load_register(read(spark, input_dir, "flat_register"), database)
    assert_matches_sql(
        database.read_table(CORRUPT_ROWS), "quarantine_corrupt_rows", input_dir
    )
    assert_matches_sql(database.read_table(CAST_FAILURES), "cast_failures", input_dir)


def test_load_with_missing_columns_fails_without_writing(spark, data_dirs, database):
    with pytest.raises(ValueError, match="ds_sexo"):
        load_register(
            read(spark, data_dirs["odd"], "flat_register").drop("ds_sexo"), database
        )
    assert database.list_tables() == []


def test_end_to_end_reports_match_reference_sql(spark, data_dir, database, tmp_path):
    reference_dir = write_data_dir(tmp_path, flat_register=get_valid_records(data_dir))
    result = run_register(read(spark, data_dir, "register_archives"), database)

    assert_matches_sql(
        database.read_table("text_profile"), "profile_text_columns", reference_dir
    )
    assert_matches_sql(
        database.read_table("numeric_profile"), "profile_numeric_columns", reference_dir
    )
    assert_matches_sql(from_local(spark, result.volume), "annual_volume", reference_dir)
    assert_matches_sql(
        from_local(spark, result.severity), "severity_by_year", reference_dir
    )
    for report in (result.volume, result.severe_share, result.conduct):
        assert report.ano.dropna().is_monotonic_decreasing

    expected = [
        ("volume", year, None, float(n))
        for year, n in rows(run_reference_sql("annual_volume", reference_dir))
    ]
    for year, n_severe, n_non_severe, share in rows(
        run_reference_sql("severe_share_by_year", reference_dir)
    ):
        counts = {"grave": n_severe, "nao grave": n_non_severe}
        expected += [
            ("gravidade", year, k, float(n)) for k, n in counts.items() if n is not None
        ]
        expected.append(("percentual_grave", year, None, share))
    conduct_rows = rows(run_reference_sql("conduct_by_year", reference_dir))
    expected += [
        ("conduta", year, label, float(n))
        for year, label, n in conduct_rows
        if n is not None
    ]
    assert_same_rows(result.reports, expected)


def test_incremental_load_is_idempotent(spark, data_dir, database):
    log, records = expected_log(data_dir)
    assert_same_rows(loading.resume_archive_load(spark, data_dir, database), log)
    assert_entities_match(database, records)

    files_before = set(local_path(database.location).rglob("*"))
    load_new_archives(read(spark, data_dir, "register_archives"), database)
    assert set(local_path(database.location).rglob("*")) == files_before


def test_recovers_from_crashes_between_and_during_writes(
    spark, data_dirs, database, monkeypatch
):
    archives_df = read(spark, data_dirs["odd"], "register_archives")
    load_new_archives(archives_df.filter("received_at < '2021-12-30'"), database)

    original_write_batch = Database.write_batch

    def crash_on_patient_write(self, table, batch, df):
        if table == "paciente":
            raise SimulatedCrash
        original_write_batch(self, table, batch, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Database, "write_batch", crash_on_patient_write)
        load_new_archives(archives_df.filter("received_at < '2021-12-31'"), database)

    load_new_archives(archives_df.filter("received_at < '2022-01-02'"), database)
    # Remove the log batch's _SUCCESS marker to simulate a crash during the final write.
    (local_path(batch_folder(database.folder(LOAD_LOG), 2)) / "_SUCCESS").unlink()
    load_new_archives(archives_df, database)

    log, records = expected_log(data_dirs["odd"])
    assert_same_rows([entry[:5] for entry in rows(database.read_table(LOAD_LOG))], log)
    assert_entities_match(database, records)
    quarantine_df = database.read_table(intake.QUARANTINE).filter(
        "fate != 'unreadable'"
    )
    assert quarantine_df.count() == sum(
        rejected + overlong for *_, rejected, overlong in log
    )


def test_backlog_loads_in_bounded_batches_without_shuffling_payloads(
    spark, data_dirs, database, as_if_large, monkeypatch
):
    plans = []
    original_staged_records = incremental.staged_records

    def staged_records_spy(archives_df, *args):
        plans.append(physical_plan(archives_df))
        return original_staged_records(archives_df, *args)

    monkeypatch.setattr(incremental, "ARCHIVES_PER_RUN", 15)
    monkeypatch.setattr(incremental, "staged_records", staged_records_spy)
    load_new_archives(read(spark, data_dirs["odd"], "register_archives"), database)
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
    log, records = expected_log(data_dirs["odd"])
    assert_same_rows([entry[:5] for entry in rows(database.read_table(LOAD_LOG))], log)
    assert_entities_match(database, records)


def test_full_and_incremental_loads_cannot_share_a_database(spark, data_dirs, database):
    archives_df = read(spark, data_dirs["odd"], "register_archives")
    database.overwrite_table("evento", spark.range(1))
    with pytest.raises(ValueError, match="kept by full loads"):
        load_new_archives(archives_df, database)
    database.write_batch("evento", 1, spark.range(1))
    with pytest.raises(ValueError, match="kept by incremental loads"):
        load_archives(archives_df, database)
