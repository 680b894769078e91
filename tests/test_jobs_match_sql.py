"""Tests that job results match their reference SQL queries run in DuckDB."""

from functools import partial

import pytest

from casebook.cli import get_jobs
from casebook.plans import sql
from casebook.sources.workspace import run_concurrently
from tests.support import assert_matches_sql

# Jobs that salt hot keys or process sorted partitions when their input is large.
SPLITTING_JOBS = [
    "coadministered_vaccines",
    "corrupt_key_audit",
    "drug_spelling_clusters",
    "join_entities",
    "key_violations",
    "linked_case_clusters",
    "lot_severe_clusters",
    "profile_numeric_columns",
    "revision_diff",
    "status_history",
    "stream_lot_alerts",
    "stream_open_to_close",
    "surrogate_keys",
    "upsert_events",
    "vaccine_medication_pairs",
    "vaccine_outcome_crosstab",
]


def check(spark, job: str, data_dir: str) -> None:
    assert_matches_sql(get_jobs()[job](spark, data_dir), job, data_dir)


def test_skew_handling_does_not_change_results(spark, data_dirs, as_if_large):
    run_concurrently(
        spark, [partial(check, spark, job, data_dirs["odd"]) for job in SPLITTING_JOBS]
    )


@pytest.mark.parametrize(
    "job", ["surrogate_keys", "drug_spelling_clusters", "revision_diff"]
)
def test_result_survives_loss_of_shuffle_output_and_cache(
    spark, job, data_dirs, as_if_large
):
    result_df = get_jobs()[job](spark, data_dirs["odd"])
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert_matches_sql(result_df, job, data_dirs["odd"])
