"""Estimate how age, sex and pre-existing conditions affect the odds of a severe event."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casebook.functions.text import clean_label, is_not_blank
from casebook.register.cases import is_severe, plausible_age
from casebook.register.prepare import tally
from casebook.sources.local import from_rows, to_local

TERMS = ("intercept", "age_decades", "male", "prior_condition")

_MAX_NEWTON_STEPS = 500


def severity_odds_model(raw_df: DataFrame) -> DataFrame:
    """Return unpenalised logistic regression odds ratios, or nulls if no unique finite fit exists.

    Spark aggregates the register to row counts by age, sex, condition and outcome. These counts
    (at most 968) are sufficient statistics, so fitting needs no further pass over the data.
    """
    grouped_df = tally(
        raw_df,
        ["ds_encerramento_grave", "nu_idade", "ds_sexo", "ds_doencas_pre_existentes"],
    )
    counts = to_local(
        grouped_df.withColumns({"sex": clean_label("ds_sexo"), "age": plausible_age()})
        .where("sex IN ('feminino', 'masculino')")
        .dropna(subset=["age", "ds_encerramento_grave"])
        .groupBy(
            "age",
            expr("sex = 'masculino' AS male"),
            is_not_blank("ds_doencas_pre_existentes").alias("prior"),
            is_severe().alias("severe"),
        )
        .agg(expr("sum(n_rows) AS n"))
    ).astype("int64")
    odds_ratios = (
        np.exp(_fit_logistic_regression(counts)).tolist()
        if _is_estimable(counts)
        else [None] * len(TERMS)
    )
    return from_rows(
        raw_df.sparkSession,
        [
            (term, ratio, int(counts.n.sum()))
            for term, ratio in zip(TERMS, odds_ratios, strict=True)
        ],
        "term string, odds_ratio double, n_rows bigint",
    )


def _build_signed_design_matrix(counts: pd.DataFrame) -> np.ndarray:
    """Build the design matrix, with age in years and non-severe rows negated."""
    design = np.column_stack(
        [np.ones(len(counts)), counts.age, counts.male, counts.prior]
    )
    return design * (2 * counts.severe.to_numpy() - 1)[:, None]


def _is_estimable(counts: pd.DataFrame) -> bool:
    """Return whether the design matrix has full rank and no hyperplane separates the outcomes.

    If a separating hyperplane exists (Albert and Anderson, 1984), one also passes through three of
    the groups' minimum- and maximum-age rows. There are few such candidates, and their normal
    vectors are integer-valued.
    """
    ages = counts.groupby(["male", "prior", "severe"]).age
    extreme_points = _build_signed_design_matrix(
        counts.loc[[*ages.idxmin(), *ages.idxmax()]]
    )
    if counts.empty or np.linalg.matrix_rank(extreme_points) < len(TERMS):
        return False
    triples = np.array(list(combinations(extreme_points, len(TERMS) - 1)))
    normals = [
        (-1) ** i * np.linalg.det(np.delete(triples, i, axis=2))
        for i in range(len(TERMS))
    ]
    margins = extreme_points @ np.rint(normals)
    return not ((margins > 0).any(axis=0) ^ (margins < 0).any(axis=0)).any()


def _fit_logistic_regression(counts: pd.DataFrame) -> np.ndarray:
    """Fit maximum-likelihood coefficients using Newton's method with a capped step size."""
    design = _build_signed_design_matrix(counts) / [1, 10, 1, 1]
    weights = counts.n.to_numpy()
    coefficients = np.zeros(len(TERMS))
    for _ in range(_MAX_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, design @ coefficients))
        hessian = design.T @ (
            design * (weights * error_prob * (1 - error_prob))[:, None]
        )
        step = np.linalg.solve(hessian, design.T @ (weights * error_prob))
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return coefficients
