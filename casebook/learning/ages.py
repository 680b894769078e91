"""Impute patient ages from vaccines and other patient features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, expr, struct

from casebook.functions.text import is_not_blank, normalize_label_or_null
from casebook.operators.joins import Lookup, distinct_side, unskewed_side, salted_join
from casebook.register.cases import plausible_age
from casebook.register.schema import KEY
from casebook.sources.workspace import checkpoint

# Smoothing weight: the prior estimate counts as this many patients in each group mean.
PRIOR_PATIENTS = 3

_ADULT_FLAGS = (
    "ds_gestante",
    "ds_mulher_amamentando",
    "ds_profissional_saude",
    "ds_profissional_seguranca",
)

_OWN_AGE = "coalesce(known_age, 0)"
_OWN_COUNT = "nvl2(known_age, 1, 0)"


def impute_missing_age(paciente: DataFrame, vacina: DataFrame) -> DataFrame:
    """Return each key's `known_age`, leave-one-out `estimated_age` and their coalesced `age`.

    The estimate starts at the global mean age. It is refined by the mean for each of the patient's
    vaccines, then for that exact vaccine set, and finally for the vaccine set and features
    combined. A patient's own age is excluded from every aggregate, so comparing `known_age` with
    `estimated_age` measures the error without target leakage.
    """
    features_df = checkpoint(_build_patient_features(paciente))
    age_count, age_sum = features_df.selectExpr(
        "count(known_age)", "coalesce(sum(known_age), 0)"
    ).first()
    global_mean_sql = (
        f"try_divide({age_sum}L - {_OWN_AGE}, {age_count}L - {_OWN_COUNT})"
    )
    features_df = features_df.withColumn("estimate", expr(global_mean_sql))

    vaccines_df = vacina.select(
        KEY, normalize_label_or_null("ds_imuno").alias("vaccine")
    ).dropna()
    doses_df = checkpoint(
        salted_join(KEY, distinct_side(vaccines_df, KEY), unskewed_side(features_df))
    )
    # Average as decimals so the result does not depend on summation order.
    schedules_df = (
        _refine_estimate(doses_df, "vaccine")
        .groupBy(KEY)
        .agg(
            expr("bit_xor(xxhash64(vaccine)) AS schedule"),
            expr("double(avg(CAST(estimate AS DECIMAL(15, 12)))) AS by_vaccines"),
        )
    )
    patients_df = salted_join(
        KEY, unskewed_side(features_df), unskewed_side(schedules_df), how="left"
    )
    patients_df = checkpoint(
        patients_df.withColumn("estimate", coalesce("by_vaccines", "estimate"))
    )
    return _refine_estimate(
        _refine_estimate(patients_df, "schedule"), "schedule", "traits"
    ).selectExpr(
        KEY,
        "known_age",
        "estimate AS estimated_age",
        "coalesce(known_age, estimate) AS age",
    )


def _refine_estimate(rows: DataFrame, *columns: str) -> DataFrame:
    """Blend each row's `estimate` with the leave-one-out mean age, grouped by `columns`."""
    rows = rows.withColumn("peers", struct(*columns))
    totals_df = rows.groupBy("peers").agg(
        expr("count(known_age) AS n_ages"),
        expr("coalesce(sum(known_age), 0) AS sum_ages"),
    )
    smoothed_mean = expr(
        f"(sum_ages - {_OWN_AGE} + {PRIOR_PATIENTS} * estimate)"
        f" / (n_ages - {_OWN_COUNT} + {PRIOR_PATIENTS})"
    )
    refined_df = (
        Lookup(totals_df, "peers")
        .onto(rows, "inner")
        .withColumn("estimate", smoothed_mean)
    )
    return refined_df.drop("peers", "n_ages", "sum_ages")


def _build_patient_features(paciente: DataFrame) -> DataFrame:
    """Aggregate patients to one row per key, with `known_age` and a `traits` feature struct."""
    is_adult = " OR ".join(f"lower(trim({flag})) <=> 'sim'" for flag in _ADULT_FLAGS)
    return (
        paciente.filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(
            F.min(plausible_age()).alias("known_age"),
            struct(
                expr(f"bool_or({is_adult}) AS adult"),
                bool_or(is_not_blank("ds_raca_cor_mae")).alias("mother_recorded"),
                bool_or(is_not_blank("ds_doencas_pre_existentes")).alias(
                    "prior_condition"
                ),
            ).alias("traits"),
        )
    )
