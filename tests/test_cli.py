"""Tests for the command-line interface. The archive contents are synthetic."""

import pytest

from casebook.cli import get_jobs, main
from tests.support import assert_matches_sql, sample_dir, make_zip_archive

REGISTER_CSV = b"""nu_notificacao|dt_notificacao|ds_encerramento_grave|ds_conduta
N-1|01/02/2019|Sim|Mantido
N-2|01/03/2019|N\xe3o|Mantido
N-3|01/04/2019||Suspenso
N-4|01/04/2019|N\xe3o|
TORN|01/05/2019|Sim|Mantido
"""


def test_lists_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_jobs().keys() and all(descriptions.values())
    main(["describe", "annual_volume"])
    assert capsys.readouterr().out.startswith(descriptions["annual_volume"] + "\n\n")


def test_run_writes_job_output_and_tables(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "conduct_by_year",
            data_dir,
            "--output",
            output_path,
            "--database",
            "conduct",
        ]
    )
    assert_matches_sql(spark.read.parquet(output_path), "conduct_by_year", data_dir)
    long_df = spark.read.parquet(output_path)
    wide_df = spark.table("conduct.conduct_table")
    assert wide_df.count() * (len(wide_df.columns) - 1) == long_df.count()


def test_parameters_are_parsed_by_type(spark, tmp_path):
    def run_job(job: str, *overrides: str):
        set_args = [f"--set={override}" for override in overrides]
        main(
            [
                "run",
                job,
                sample_dir("sf0.001"),
                "--output",
                str(tmp_path / job),
                *set_args,
            ]
        )
        return spark.read.parquet(str(tmp_path / job))

    assert run_job("top_vaccines", "k=3").count() == 3
    report_df = run_job("severity_by_year", "years=2024-2025", "reject_terms=BELGIUM")
    assert sorted(row.ano for row in report_df.collect()) == [2024, 2025]
    nowcast_df = run_job("notification_nowcast", "as_of=2021-06-30")
    assert nowcast_df.selectExpr("string(max(dia))").first()[0] == "2021-06-30"
    matches_df = run_job("search_event_terms", "terms=febre", "terms=dor")
    assert (
        0 < matches_df.filter("ds_reacao_ea LIKE '%dor%'").count() < matches_df.count()
    )
    with pytest.raises(SystemExit, match="no parameter"):
        run_job("diagnoses", "k=3")


def test_rejects_database_option_for_job_that_writes_no_tables():
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["run", "diagnoses", "anywhere", "--database", "unused"])


def test_load_ingests_archive_directory_and_prints_report(spark, tmp_path, capsys):
    (tmp_path / "delivery.ZIP").write_bytes(
        make_zip_archive({"data.csv": REGISTER_CSV})
    )
    load_args = ["load", str(tmp_path), "--member", "data.csv", "--reject", "TORN"]
    main([*load_args, "--database", "whole", "--years", "2019", "2019"])
    assert "2019 1 3 25.0" in " ".join(capsys.readouterr().out.split())

    (tmp_path / "again.zip").write_bytes(make_zip_archive({"data.csv": REGISTER_CSV}))
    main([*load_args, "--database", "growing", "--incremental"])
    assert (
        spark.table("whole.evento").count()
        == spark.table("growing.evento").count()
        == 4
    )
    assert spark.table("whole.quarantine").first().source_path.endswith("/delivery.ZIP")
    duplicates_df = spark.table("growing.load_log").filter("status = 'duplicate'")
    assert duplicates_df.first().source_path.endswith("/again.zip")
