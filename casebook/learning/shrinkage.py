"""Empirical-Bayes signal scores: the gamma-Poisson shrinker of DuMouchel (1999).

Each vaccine-event pair's count is modelled as Poisson with mean `ratio * expected`. The prior on
the ratios is a mixture of two gamma distributions, fitted to the register itself. Low-count pairs
are shrunk towards the prior, while high-count pairs stay close to their observed ratio.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    desc,
    expr,
    lit,
    pandas_udf,
    struct,
    year,
)

from casebook.functions.text import clean_label
from casebook.operators.ordering import with_row_number
from casebook.register.cases import age_band
from casebook.register.signals import count_pairs, extract_vaccine_event_sets
from casebook.sources.local import to_local
from casebook.sources.workspace import checkpoint

# Conventional signal threshold: the ratio must be at least this with 95% posterior probability.
SIGNAL_RATIO = 2.0

# Pairs with observed and expected counts within about 10% of each other are binned for fitting.
_BINS_PER_LOG_UNIT = 10

_LOG_PARAMETER_BOUND = 8.0
_INTEGRATION_POINTS = 200


@dataclass(frozen=True)
class GammaMixture:
    """Gamma mixture prior on the observed/expected ratio. Each array has one row per component."""

    weights: np.ndarray
    shapes: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, observed: np.ndarray, expected: np.ndarray, n_pairs: np.ndarray
    ) -> "GammaMixture":
        """Maximise the zero-truncated likelihood of the binned pairs using compass search."""

        def build_mixture(log_params: np.ndarray) -> GammaMixture:
            odds, *gamma_params = np.exp(log_params)
            return cls(
                np.array([[odds], [1]]) / (odds + 1),
                *np.reshape(gamma_params, (2, 2, 1)),
            )

        def log_likelihood(log_params: np.ndarray) -> float:
            prior = build_mixture(log_params)
            nonzero_prob = -np.expm1(-prior.shapes * np.log1p(expected / prior.rates))
            log_marginal = np.logaddexp(*prior.log_joint(observed, expected))
            return n_pairs @ (
                log_marginal - np.log((prior.weights * nonzero_prob).sum(axis=0))
            )

        # Start from the published values: a diffuse component (weight 1/3) and a concentrated one.
        log_params, step_size = np.log([0.5, 0.2, 2.0, 0.1, 4.0]), 1.0
        # Search each parameter alone, and each shape and rate together to keep their mean fixed.
        directions = np.vstack([np.eye(5), [0, 1, 0, 1, 0], [0, 0, 1, 0, 1]])
        best_score = log_likelihood(log_params)
        while step_size > 0.01:
            previous_score = best_score
            for direction in (*directions, *-directions):
                candidate = np.clip(
                    log_params + step_size * direction,
                    -_LOG_PARAMETER_BOUND,
                    _LOG_PARAMETER_BOUND,
                )
                if (score := log_likelihood(candidate)) > best_score:
                    log_params, best_score = candidate, score
            if best_score - previous_score < 0.01:
                step_size /= 2
        return build_mixture(log_params)

    def log_joint(self, observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each component and count, omitting the factorial."""
        counts, inverse_indices = np.unique(observed, return_inverse=True)
        return (
            np.log(self.weights)
            + (_log_gamma(self.shapes + counts) - _log_gamma(self.shapes))[
                :, inverse_indices
            ]
            - self.shapes * np.log1p(expected / self.rates)
            - observed * np.log1p(self.rates / expected)
        )

    def posterior(self, observed: np.ndarray, expected: np.ndarray) -> pd.DataFrame:
        """Return each pair's geometric mean `ebgm` and 90% credible interval, `eb05` to `eb95`."""
        joint = self.log_joint(observed, expected)
        log_weights = (joint - np.logaddexp(*joint))[..., None]
        shapes = (self.shapes + observed)[..., None]
        rates = (self.rates + expected)[..., None]
        # Integrate the log ratio on a grid around each component so that narrow peaks are resolved.
        grids = np.log(shapes / rates) + np.linspace(
            -10, 6, _INTEGRATION_POINTS
        ) / np.sqrt(shapes)
        edges = np.sort(np.hstack(grids), axis=1)
        midpoints = (edges[:, 1:] + edges[:, :-1]) / 2
        scaled = rates * np.exp(midpoints)
        log_density = shapes * np.log(scaled) - scaled - _log_gamma(shapes)
        mass = np.exp(log_weights + log_density).sum(axis=0) * np.diff(edges)
        mass /= mass.sum(axis=1, keepdims=True)
        cdf = mass.cumsum(axis=1)
        rows = np.arange(len(observed))
        scores = {"ebgm": (mass * midpoints).sum(axis=1)}
        for name, quantile in (("eb05", 0.05), ("eb95", 0.95)):
            bin_idx = (cdf >= quantile).argmax(axis=1)
            excess = (cdf[rows, bin_idx] - quantile) / mass[rows, bin_idx]
            scores[name] = (
                excess * edges[rows, bin_idx] + (1 - excess) * edges[rows, bin_idx + 1]
            )
        return np.exp(pd.DataFrame(scores))


def expected_counts(raw_df: DataFrame) -> DataFrame:
    """Return each vaccine-event pair's `observed` count and `expected` count under independence.

    Independence is assumed only within strata of age band, sex and year. This controls for
    confounding, such as an infant vaccine appearing linked to conditions common in infants.
    """
    reports_df = extract_vaccine_event_sets(
        raw_df, "dt_notificacao", "nu_idade", "ds_sexo"
    )
    sex = array_position(lit(["feminino", "masculino"]), clean_label("ds_sexo"))
    stratum = struct(year("dt_notificacao"), age_band(), coalesce(sex, lit(0)))
    counts_df = count_pairs(
        reports_df.withColumns({"stratum": stratum, "n_rows": lit(1)}), "stratum"
    )
    vaccines_df = counts_df.where("event IS NULL").selectExpr(
        "stratum", "vaccine", "n AS n_vaccine"
    )
    events_df = counts_df.where("vaccine IS NULL").selectExpr(
        "stratum", "event", "n AS n_event"
    )
    strata_df = events_df.where("event IS NULL").selectExpr(
        "stratum", "n_event AS n_stratum"
    )
    return (
        counts_df.groupBy("vaccine", "event")
        .agg(expr("sum(n) AS observed"))
        .join(vaccines_df.join(strata_df, "stratum"), "vaccine")
        .join(events_df, ["stratum", "event"])
        .groupBy("vaccine", "event", "observed")
        .agg(expr("sum(n_vaccine / n_stratum * n_event) AS expected"))
    )


def shrunken_signal_scores(raw_df: DataFrame) -> DataFrame:
    """Return shrinkage estimates for all vaccine-event pairs, ranked by the lower bound `eb05`."""
    pairs_df = checkpoint(expected_counts(raw_df))
    bins = to_local(
        pairs_df.groupBy(
            *(
                expr(f"floor({_BINS_PER_LOG_UNIT} * ln({c}))")
                for c in ("observed", "expected")
            )
        ).agg(
            expr("avg(observed) AS observed"),
            expr("avg(expected) AS expected"),
            expr("count(*) AS pairs"),
        )
    )
    prior = GammaMixture.fit(*bins[["observed", "expected", "pairs"]].to_numpy(float).T)

    @pandas_udf("ebgm double, eb05 double, eb95 double")
    def posterior(observed: pd.Series, expected: pd.Series) -> pd.DataFrame:
        return prior.posterior(observed.to_numpy(float), expected.to_numpy(float))

    scored_df = pairs_df.withColumn(
        "scores", posterior("observed", "expected")
    ).selectExpr(
        *pairs_df.columns, "scores.*", f"scores.eb05 >= {SIGNAL_RATIO} AS is_signal"
    )
    return with_row_number(checkpoint(scored_df), [desc("eb05"), "vaccine", "event"])


def _log_gamma(values: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(values)
