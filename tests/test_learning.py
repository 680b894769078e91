"""Tests for model accuracy on held-out data, target leakage and degenerate input.

The patients, vaccines and reactions defined in this module are synthetic.
"""

from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from casebook.learning import ages, diagnosis, symptoms, triage
from casebook.learning.shrinkage import GammaMixture
from casebook.operators.kmeans import cluster_sets
from casebook.plans import surveillance
from casebook.plans.inputs import read, read_tables
from casebook.register.schema import KEY
from tests.support import (
    assert_same_rows,
    write_data_dir,
    is_corrupt_key,
    parse_item_set,
    physical_plan,
    read_rows,
    rows,
    cast_cell,
)


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_severity_scores_beat_base_rate_on_held_out_cases(spark, data_dirs):
    scored = table(surveillance.predict_severity(spark, data_dirs["sample"]))
    assert scored[KEY].is_unique and scored.score.between(0, 1).all()
    labeled = scored.dropna().astype({"severe": int})
    n_severe = labeled.severe.sum()
    n_non_severe = (1 - labeled.severe).sum()
    u_statistic = (
        labeled.score.rank()[labeled.severe == 1].sum() - n_severe * (n_severe + 1) / 2
    )
    assert len(labeled) > 1000 and u_statistic / (n_severe * n_non_severe) > 0.8
    assert ((labeled.score - labeled.severe) ** 2).mean() < 0.9 * labeled.severe.var()


def test_severity_scores_have_no_target_leakage(spark, data_dirs):
    events_df, *other_dfs = read_tables(
        spark, data_dirs["odd"], "evento", "vacina", "paciente"
    )
    scored = rows(triage.predict_severity(events_df, *other_dfs))
    is_severe = col(KEY).isin([key for key, severe, _ in scored if severe])
    flipped_label = when(is_severe, "Nao").otherwise(col("ds_encerramento_grave"))
    rescored_df = triage.predict_severity(
        events_df.withColumn("ds_encerramento_grave", flipped_label), *other_dfs
    )
    assert any(severe for _, severe, _ in scored)
    assert {k: s for k, _, s in rows(rescored_df)} == pytest.approx(
        {k: s for k, _, s in scored}, abs=1e-9
    )


@pytest.mark.parametrize(
    ("verdict", "score"), [("Sim", 1.0), ("Nao", 0.0), (None, 0.5)]
)
def test_severity_scores_with_single_class_or_no_labels(
    spark, tmp_path, verdict, score
):
    events = [
        {
            KEY: "old",
            "dt_notificacao": date(2021, 1, 1),
            "ds_encerramento_grave": verdict,
        }
    ]
    input_dir = write_data_dir(
        tmp_path, evento=[*events, {KEY: "new"}, {}], vacina=[{KEY: "x"}], paciente=[]
    )
    expected = [("new", None, score)] + [("old", None, score)] * (verdict is None)
    assert_same_rows(surveillance.predict_severity(spark, input_dir), expected)


def test_diagnosis_accuracy_on_held_out_events(spark, data_dirs):
    predictions = table(surveillance.suggest_diagnosis(spark, data_dirs["sample"]))
    labeled = predictions.dropna(subset="diagnosis")
    assert len(labeled) > 1000 and (labeled.diagnosis == labeled.suggested).mean() > 0.6


def test_held_out_events_with_reaction_text_get_a_training_label(spark, data_dir):
    training_labels, expected = set(), []
    for row in read_rows(data_dir, "evento"):
        label = (row["ds_diagnostico"] or "").strip(" ").lower() or None
        if not (row["ds_reacao_ea"] or "").strip():
            continue
        if label and (row["dt_notificacao"] or date.max).year < 2023:
            training_labels.add(label)
        else:
            expected.append((row[KEY], row["ds_reacao_ea"], label))
    result = rows(surveillance.suggest_diagnosis(spark, data_dir))
    assert_same_rows([row[:3] for row in result], expected)
    assert {row[3] for row in result} <= training_labels
    assert len({(row[1].lower(), row[3]) for row in result}) == len(
        {r[1].lower() for r in result}
    )


def test_diagnosis_model_handles_thousands_of_classes(spark, as_if_large):
    events_df = spark.range(10_000).selectExpr(
        f"string(id) AS {KEY}",
        "make_date(2022 + int(id % 2), 1, 1) AS dt_notificacao",
        "concat('d', id div 2) AS ds_diagnostico",
        "concat('word', id div 2, ' group', id div 20) AS ds_reacao_ea",
    )
    predictions = rows(diagnosis.suggest_diagnosis(events_df))
    assert len(predictions) == 5000 and all(row[2] == row[3] for row in predictions)


def test_age_imputation_uses_every_vaccine(spark, tmp_path):
    patients = {f"baby{n}": (1, "m") for n in range(20)} | {
        f"old{n}": (81, "n") for n in range(20)
    }
    patients |= {"one": (None, "amz"), "other": (None, "anz")}
    input_dir = write_data_dir(
        tmp_path,
        paciente=[{KEY: key, "nu_idade": age} for key, (age, _) in patients.items()],
        vacina=[
            {KEY: key, "ds_imuno": name}
            for key in patients
            for name in patients[key][1]
        ],
    )
    estimates = dict(
        rows(surveillance.impute_missing_age(spark, input_dir)[KEY, "age"])
    )
    assert estimates["one"] < 31 and estimates["other"] > 51


def test_age_imputation_beats_mean_baseline(spark, data_dirs):
    result = table(surveillance.impute_missing_age(spark, data_dirs["sample"]))
    assert result[KEY].is_unique and result.estimated_age.between(0, 120).all()
    assert result.age.equals(result.known_age.fillna(result.estimated_age))
    rmse = np.sqrt(((result.estimated_age - result.known_age) ** 2).mean())
    assert rmse < 0.7 * result.known_age.std()


def test_patients_and_doses_are_not_broadcast(spark, data_dirs, monkeypatch):
    plan_lines = []
    original_checkpoint = ages.checkpoint

    def checkpoint_spy(df):
        plan_lines.extend(physical_plan(df).splitlines())
        return original_checkpoint(df)

    monkeypatch.setattr(ages, "checkpoint", checkpoint_spy)
    surveillance.impute_missing_age(spark, data_dirs["odd"])
    key_joins = [line for line in plan_lines if f"Join [{KEY}" in line]
    assert len(key_joins) == 2 and all("SortMergeJoin" in line for line in key_joins)


def test_age_imputation_has_no_target_leakage(spark, data_dirs):
    patients_df, doses_df = read_tables(spark, data_dirs["odd"], "paciente", "vacina")
    estimates = set()
    for age in ("3", "99", "NULL"):
        modified_df = patients_df.withColumn(
            "nu_idade", expr(f"if({KEY} = 'NT001', {age}, nu_idade)")
        )
        estimates.add(
            ages.impute_missing_age(modified_df, doses_df)
            .where(f"{KEY} = 'NT001'")
            .first()[2]
        )
    assert len(estimates) == 1


def test_single_known_age_is_used_only_for_other_patients(spark, tmp_path, data_dirs):
    patients = [
        {KEY: k, "nu_idade": age}
        for k, age in [("a", 40), ("a", 30), ("b", 999), (None, 5)]
    ]
    result_df = surveillance.impute_missing_age(
        spark, write_data_dir(tmp_path, paciente=patients, vacina=[])
    )
    assert_same_rows(result_df, [("a", 30, None, 30.0), ("b", None, 30.0, 30.0)])
    assert surveillance.impute_missing_age(spark, data_dirs["empty"]).isEmpty()


def test_clusters_sets_without_collecting_members(spark, as_if_large):
    sets_df = spark.range(6).selectExpr(
        "transform(sequence(0, 4999), n -> concat(if(n < 4000, id % 2, id), '-', n)) AS members",
        "9 - id AS weight",
    )
    clusters_df = cluster_sets(sets_df, "members", "weight", 2).drop("members")
    assert_same_rows(clusters_df, [(9 - set_id, set_id % 2) for set_id in range(6)])


@pytest.mark.parametrize("tolerance", [0.0, 0.02])
def test_symptom_profiles_are_a_fixed_point_of_k_means(spark, data_dir, tolerance):
    valid_rows = (
        row
        for row in read_rows(data_dir, "flat_register")
        if not is_corrupt_key(row[KEY])
    )
    profile_counts = Counter(
        ";".join(sorted(parse_item_set(row["ds_evento_adverso"]))) for row in valid_rows
    )
    del profile_counts[""]
    raw_df = read(spark, data_dir, "flat_register")
    result = table(symptoms.symptom_profile_clusters(raw_df, tolerance=tolerance))
    assert sorted(zip(result.events, result.casos)) == sorted(profile_counts.items())
    if profile_counts:
        assert set(result.cluster) == set(range(8))
        cases = result.loc[result.index.repeat(result.casos)].reset_index()
        points = cases.events.str.get_dummies(";")
        centroids = points.groupby(cases.cluster).mean().to_numpy()
        distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[cases.index, cases.cluster]
        assert (
            np.isclose(assigned_distances, distances.min(axis=1)).mean()
            >= 1 - tolerance
        )
        assert (
            assigned_distances.sum()
            < 0.8 * ((points - points.mean()) ** 2).to_numpy().sum()
        )


def test_odds_ratios_maximise_the_likelihood(spark, data_dir):
    design_matrix, outcomes = [], []
    for row in read_rows(data_dir, "flat_register"):
        columns = (
            "ds_encerramento_grave",
            "nu_idade",
            "ds_sexo",
            "ds_doencas_pre_existentes",
        )
        label, age, sex, conditions = (
            cast_cell(column, row[column]) for column in columns
        )
        sex = (sex or "").strip().lower()
        is_valid = (
            label is not None and age in range(121) and sex in ("feminino", "masculino")
        )
        if is_valid and not is_corrupt_key(row[KEY]):
            design_matrix.append(
                [1, age / 10, sex == "masculino", bool((conditions or "").strip())]
            )
            outcomes.append("sim" in label.lower())
    _, odds_ratios, counts = zip(
        *rows(surveillance.severity_odds_model(spark, data_dir))
    )
    assert counts == (len(design_matrix),) * 4
    if design_matrix:
        residuals = outcomes - 1 / (
            1 + np.exp(-np.array(design_matrix) @ np.log(odds_ratios))
        )
        assert np.allclose(residuals @ design_matrix, 0, atol=1e-7)
    else:
        assert odds_ratios == (None,) * 4


@pytest.mark.parametrize(
    "is_left_out",
    [
        lambda age, sex, condition, label: sex == "Masculino",
        lambda age, sex, condition, label: condition and label == "Nao",
        lambda age, sex, condition, label: (age, label)
        in [("20", "Sim"), ("60", "Nao")],
    ],
    ids=["one sex only", "a condition is always severe", "age separates all but a tie"],
)
def test_odds_ratios_are_null_without_a_unique_finite_fit(spark, tmp_path, is_left_out):
    columns = (
        "nu_idade",
        "ds_sexo",
        "ds_doencas_pre_existentes",
        "ds_encerramento_grave",
    )
    cells = product(
        ["20", "40", "60"], ["Feminino", "Masculino"], [None, "Asma"], ["Sim", "Nao"]
    )
    records = [dict(zip(columns, cell)) for cell in cells if not is_left_out(*cell)]
    result_df = surveillance.severity_odds_model(
        spark, write_data_dir(tmp_path, flat_register=records)
    )
    assert {row[1:] for row in rows(result_df)} == {(None, len(records))}


def test_shrinkage_flags_true_signal_but_not_noise_or_confounding(spark, tmp_path):
    counts = {(f"v{v}", f"e{e}", "40"): 30 for v in range(8) for e in range(8)}
    counts |= {(f"v{v}", "harm", "40"): 90 if v == 0 else 2 for v in range(8)}
    counts |= {
        ("new", "odd", "40"): 1,
        ("infant", "crying", "0"): 200,
        ("infant", "e0", "0"): 20,
    }
    columns = ("ds_imuno", "ds_evento_adverso", "nu_idade")
    records = [dict(zip(columns, cell)) for cell in Counter(counts).elements()]
    result_df = surveillance.shrunken_signal_scores(
        spark, write_data_dir(tmp_path, flat_register=records)
    )
    scores = table(result_df).set_index(["vaccine", "event"]).sort_values("position")

    assert (
        list(scores.index[scores.is_signal])
        == [("v0", "harm")]
        == list(scores.index[:1])
    )
    assert scores.expected["infant", "crying"] == pytest.approx(200)
    assert scores.observed["new", "odd"] / scores.expected["new", "odd"] > 1000
    assert scores.eb05.is_monotonic_decreasing


def test_shrunken_scores_cover_every_observed_pair(spark, data_dir):
    pair_counts = Counter(
        pair
        for row in read_rows(data_dir, "flat_register")
        for pair in product(
            parse_item_set(row["ds_imuno"]), parse_item_set(row["ds_evento_adverso"])
        )
        if not is_corrupt_key(row[KEY])
    )
    scores = table(surveillance.shrunken_signal_scores(spark, data_dir))
    assert dict(zip(zip(scores.vaccine, scores.event), scores.observed)) == pair_counts
    assert ((scores.eb05 < scores.eb95) & (scores.ebgm > 0)).all()


def test_fitted_posterior_is_calibrated():
    rng = np.random.default_rng(5)
    n = 6000
    ratios = np.where(rng.random(n) < 0.2, rng.gamma(1, 4, n), rng.gamma(10, 0.1, n))
    expected = np.exp(rng.uniform(-2, 12, n))
    observed = rng.poisson(ratios * expected).astype(float)
    ratios, expected, observed = (
        values[observed > 0] for values in (ratios, expected, observed)
    )
    prior = GammaMixture.fit(observed[:1500], expected[:1500], np.ones(1500))
    scores = prior.posterior(observed, expected)
    assert (ratios < scores.eb05).mean() == pytest.approx(0.05, abs=0.012)
    assert (ratios > scores.eb95).mean() == pytest.approx(0.05, abs=0.012)
    assert np.log(ratios / scores.ebgm).mean() == pytest.approx(0, abs=0.01)
