"""Predict case severity from the features available at notification time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    transform,
    when,
)

from casebook.functions.text import normalize_label, words
from casebook.operators.integrity import union_by_name
from casebook.register.cases import age_band, is_severe
from casebook.register.schema import KEY
from casebook.sources.workspace import checkpoint

N_FEATURES = 1 << 14

# Features are hashed into this many buckets, which caps the distinct features per case.
_FEATURE_HASH_BUCKETS = 1 << 20


def predict_severity(
    evento: DataFrame, vacina: DataFrame, paciente: DataFrame, train_before: int = 2023
) -> DataFrame:
    """Predict the probability of a severe outcome, as `score`, for each non-training case.

    Trains a logistic regression on labelled cases first notified before the year `train_before`.
    The `severe` output column is the case's actual label, or null if it is not yet labelled.
    """
    hasher = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    cases_df = hasher.transform(
        checkpoint(_build_case_features(evento, vacina, paciente))
    )
    train_filter = f"severe IS NOT NULL AND year(notified) < {train_before}"
    train_df = cases_df.filter(train_filter).selectExpr(
        "double(severe) AS label", "features"
    )
    inference_df = cases_df.filter(f"({train_filter}) IS NOT TRUE")

    base_rate = train_df.selectExpr("avg(label)").first()[0]
    if base_rate in (None, 0, 1):
        return inference_df.select(
            KEY, "severe", lit(0.5 if base_rate is None else base_rate).alias("score")
        )
    estimator = LogisticRegression(regParam=0.05, tol=1e-3)
    scored_df = estimator.fit(train_df).transform(inference_df)
    return scored_df.select(
        KEY, "severe", get(vector_to_array("probability"), 1).alias("score")
    )


def _build_case_features(
    evento: DataFrame, vacina: DataFrame, paciente: DataFrame
) -> DataFrame:
    """Return one row per case with its label, first notification date and distinct features."""
    events_df = _encode_features(
        evento,
        event=words("ds_evento_adverso"),
        reaction=words("ds_reacao_ea"),
        care=array(normalize_label("ds_atendimento_medico")),
    ).select(
        KEY,
        "traits",
        expr("true AS is_case"),
        when(isnotnull("ds_encerramento_grave"), is_severe()).alias("severe"),
        expr("dt_notificacao AS notified"),
    )
    doses_df = _encode_features(
        vacina,
        dose=array(normalize_label("ds_imuno"), normalize_label("ds_dose_imuno")),
    )
    patients_df = _encode_features(
        paciente,
        person=array(normalize_label("ds_sexo"), age_band().cast("string")),
        pregnant=array(normalize_label("ds_gestante")),
        condition=words("ds_doencas_pre_existentes"),
    )
    return (
        union_by_name(
            [
                events_df,
                doses_df.select(KEY, "traits"),
                patients_df.select(KEY, "traits"),
            ]
        )
        .selectExpr("* EXCEPT (traits)", "explode(traits) AS trait")
        .groupBy(KEY)
        .agg(
            expr("bool_or(is_case) AS is_case"),
            expr("bool_or(severe) AS severe"),
            expr("min(notified) AS notified"),
            expr("sort_array(collect_set(trait)) AS traits"),
        )
        .filter("is_case")
    )


def _encode_features(df: DataFrame, **features: Column) -> DataFrame:
    """Drop rows with a null key and hash string-array features into one integer array, `traits`."""

    def hash_feature(name: str) -> Column:
        return transform(
            features[name], lambda x: pmod(F.hash(lit(name), x), _FEATURE_HASH_BUCKETS)
        )

    valid_df = df.filter(f"{KEY} IS NOT NULL")
    return valid_df.withColumn(
        "traits", array_distinct(concat(*map(hash_feature, features)))
    )
