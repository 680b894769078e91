"""Test the physical plan properties that determine how the jobs scale."""

import re

from casebook.plans import loading, quality, reports, storage
from casebook.plans.inputs import read
from casebook.register import yearly
from casebook.register.schema import KEY
from tests.support import assert_matches_sql, write_data_dir, physical_plan, sample_dir


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", "".join(re.findall(r"FileScan \w+ \S*\[(.*?)\] ", plan)))
    )


def test_yearly_reports_scan_three_columns_and_clean_after_aggregation(spark):
    plan = physical_plan(reports.severe_share_by_year(spark, sample_dir("sf0.001")))
    assert get_scanned_columns(plan) == {
        "nu_notificacao",
        "dt_notificacao",
        "ds_encerramento_grave",
    }
    assert plan.count("MapInArrow") == 1
    assert "partial_count" in plan.partition("MapInArrow")[2]


def test_year_range_filter_is_pushed_down(spark):
    plan = physical_plan(
        yearly.severity_by_year(read(spark, sample_dir("sf0.001"), "evento"))
    )
    assert "GreaterThanOrEqual(dt_notificacao,2021-01-01)" in plan


def test_year_partitions_are_pruned(spark):
    plan = physical_plan(storage.year_partitioned_events(spark, sample_dir("sf0.001")))
    assert re.search(r"PartitionFilters: \[[^\]]*ano#\d+ >= 2021", plan)


def test_cleaning_all_columns_is_one_arrow_step_without_a_shuffle(spark):
    plan = physical_plan(quality.clean_register_text(spark, sample_dir("sf0.001")))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_records_are_split_once_and_after_the_shuffle(spark):
    plan = physical_plan(loading.read_delimited_files(spark, sample_dir("sf0.001")))
    assert plan.count("split(") == plan.partition("Exchange")[0].count("split(") == 1


def test_five_tables_are_joined_with_one_shuffle_each(spark, data_dirs, as_if_large):
    plan = physical_plan(storage.join_entities(spark, data_dirs["odd"]))
    assert plan.count("Exchange hashpartitioning") == plan.count("FileScan") == 5
    assert "_salt_" in plan and "NestedLoop" not in plan


def test_top_values_are_limited_before_the_final_shuffle(spark):
    plan = physical_plan(quality.top_values_per_column(spark, sample_dir("sf0.001")))
    assert (
        re.search(r"WindowGroupLimit .* Partial", plan) and plan.count("FileScan") == 1
    )


def test_deduplication_uses_partial_aggregation_before_the_shuffle(spark):
    plan = physical_plan(storage.dedupe_notifications(spark, sample_dir("sf0.001")))
    assert (
        "partial_min" in plan and "Window" not in plan and plan.count("Exchange") == 1
    )


def test_approximate_profile_scans_once_and_does_not_shuffle_by_value(spark):
    plan = physical_plan(quality.approx_distinct_profile(spark, sample_dir("sf0.001")))
    assert plan.count("FileScan") == plan.count("MapInArrow") == 1
    assert not re.search(r"Exchange hashpartitioning\([^)]*value", plan)


def test_text_profile_cleans_free_text_before_shuffling(spark):
    plan = physical_plan(quality.profile_text_columns(spark, sample_dir("sf0.001")))
    _, count_first_plan, clean_first_plan = plan.split("MapInArrow")
    assert (
        "ds_reacao_ea" not in get_scanned_columns(count_first_plan)
        and "spelling" not in plan
    )
    assert get_scanned_columns(clean_first_plan) == {"nu_notificacao", "ds_reacao_ea"}
    assert "Exchange" not in clean_first_plan


def test_subtotals_count_distinct_cases_without_grouping_by_case_and_level(
    spark, tmp_path
):
    # Synthetic patient records.
    patients = [
        ("a", 5, "F"),
        ("a", 7, "M"),
        ("a", 31, "F"),
        ("a", None, None),
        ("a", 999, "F"),
    ]
    patients += [
        ("b", 5, "F"),
        ("b", 5, "F"),
        ("b", 31, None),
        ("b", 45, None),
        ("c", 5, "F"),
    ]
    data_dir = write_data_dir(
        tmp_path,
        evento=[{KEY: "a", "ds_encerramento_grave": "Sim"}, {KEY: "a"}, {KEY: "b"}],
        paciente=[
            {KEY: key, "nu_idade": age, "ds_sexo": sex} for key, age, sex in patients
        ],
    )
    report = reports.severity_by_age_and_sex(spark, data_dir)
    plan = physical_plan(report)
    assert not re.search(rf"keys=\[(?=[^\]]*{KEY})[^\]]*level", plan)
    assert "Broadcast" not in plan and plan.count("Exchange") == 4
    assert_matches_sql(report, "severity_by_age_and_sex", data_dir)
