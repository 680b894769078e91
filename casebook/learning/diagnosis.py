"""Suggest a diagnosis from the free-text description of a reaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, coalesce, expr, lit, sort_array

from casebook.functions.text import is_not_blank, normalize_label_or_null, words
from casebook.operators.counting import weighted_mode, count_by
from casebook.operators.joins import Lookup
from casebook.register.schema import KEY
from casebook.sources.workspace import checkpoint

# Additive smoothing for word counts per diagnosis. A value of 1 would over-smooth rare diagnoses.
SMOOTHING = 0.3

# Log-likelihood gains are summed in fixed point so that ties do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 30


def suggest_diagnosis(evento: DataFrame, train_before: int = 2023) -> DataFrame:
    """Predict a `suggested` diagnosis for each non-training event that has a description.

    Trains naive Bayes on the description words of diagnosed events notified before the year
    `train_before`. The model is a table of counts by word and diagnosis with no size limit, and
    each distinct description is joined to it once. Candidates are the diagnoses that share a word
    with the description. If all its words are out of vocabulary, the most frequent diagnosis is
    used.
    """
    events_df = evento.filter(is_not_blank("ds_reacao_ea")).withColumns(
        {
            "diagnosis": normalize_label_or_null("ds_diagnostico"),
            "words": sort_array(array_distinct(words("ds_reacao_ea"))),
        }
    )
    train_filter = f"diagnosis IS NOT NULL AND year(dt_notificacao) < {train_before}"
    # Append a null word per event so the same aggregation also counts events per diagnosis.
    tokens_df = events_df.filter(train_filter).selectExpr(
        "diagnosis", "explode(array_append(words, NULL)) word"
    )
    counts_df = checkpoint(count_by(tokens_df, tokens_df.columns, name="n"))
    majority_class = (
        counts_df.filter("word IS NULL").agg(weighted_mode("diagnosis", "n")).first()[0]
    )

    words_hash = expr("unhex(sha2(array_join(words, ' '), 256))")
    inference_df = events_df.filter(f"({train_filter}) IS NOT TRUE").withColumn(
        "wording", words_hash
    )
    predictions_df = _predict_diagnosis(
        inference_df.select("wording", "words").distinct(), counts_df
    )
    suggested = coalesce("suggested", lit(majority_class).cast("string")).alias(
        "suggested"
    )
    joined_df = Lookup(predictions_df, "wording").onto(inference_df)
    return joined_df.select(KEY, "ds_reacao_ea", "diagnosis", suggested)


def _predict_diagnosis(descriptions_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return the highest-scoring diagnosis for each description.

    Each in-vocabulary word adds the diagnosis's zero-count log-likelihood, plus a gain if the word
    occurred with that diagnosis in training.
    """
    word_counts_df = counts_df.filter("word IS NOT NULL")
    vocabulary = Lookup(word_counts_df.select("word").distinct(), "word")
    smoothed_total_sql = (
        f"sum(nvl2(word, n, 0)) + {SMOOTHING * vocabulary.table.count()}D"
    )
    diagnoses_df = counts_df.groupBy("diagnosis").agg(
        expr("ln(sum(nvl2(word, 0, n))) AS prior"),
        expr(f"ln({SMOOTHING}D / ({smoothed_total_sql})) AS unseen"),
    )
    gain_sql = f"bigint({_FIXED_POINT_SCALE} * log1p(n / {SMOOTHING}D)) AS gain"
    gain_lookup = Lookup(
        word_counts_df.selectExpr("word", "diagnosis", gain_sql), "word"
    )

    tokens_df = vocabulary.onto(
        descriptions_df.selectExpr("wording", "explode(words) AS word"), "left_semi"
    )
    tokens_df = tokens_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY wording) AS n_known"
    )
    candidates_df = gain_lookup.onto(tokens_df, "inner").groupBy(
        "wording", "n_known", "diagnosis"
    )
    candidates_df = candidates_df.agg(expr(f"sum(gain) / {_FIXED_POINT_SCALE} AS gain"))
    scored_df = Lookup(diagnoses_df, "diagnosis").onto(candidates_df, "inner")
    scored_df = scored_df.withColumn("score", expr("prior + n_known * unseen + gain"))
    return scored_df.groupBy("wording").agg(
        weighted_mode("diagnosis", "score").alias("suggested")
    )
