"""Vaccine safety screening on the stored entity tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnotnull, unix_date, when

from casebook.functions.measures import percent, risk_ratio
from casebook.functions.sql import text_literal
from casebook.functions.text import normalize_label, normalize_label_or_null
from casebook.operators.counting import count_by, pivot_cells
from casebook.operators.joins import (
    distinct_side,
    unskewed_side,
    self_join_pairs,
    salted_join,
    with_group_totals,
)
from casebook.register.cases import case_counts, aggregate_cases, is_severe, join_cases
from casebook.register.schema import KEY, LOT
from casebook.sources.workspace import checkpoint

# Maps each crosstab column name to the outcome value it counts.
OUTCOMES = {
    "cura": "cura",
    "sequelas": "cura c sequelas",
    "acompanhamento": "em acompanhamento",
    "obito": "obito",
}
OTHER_OUTCOMES = "outros"

# World Health Organization causality classes. An assessment starts with a code such as `A1`.
CAUSALITY = {
    "A": "consistent",
    "B": "indeterminate",
    "C": "coincidental",
    "D": "unclassifiable",
}
_CAUSALITY_CODE_PATTERN = r"^ *([A-D])[0-9]*(?: |\z)"


def vaccine_outcome_crosstab(
    evento: DataFrame, vacina: DataFrame, outcomes: Mapping[str, str] = OUTCOMES
) -> DataFrame:
    """Count event rows by vaccine and outcome. Multiple doses of the same vaccine count once."""
    entries = ", ".join(
        f"{text_literal(v)}, {text_literal(name)}" for name, v in outcomes.items()
    )
    outcome_sql = (
        f"coalesce(map({entries})[lower(trim(ds_evolucao_caso))], '{OTHER_OUTCOMES}')"
    )
    event_counts = count_by(
        evento.selectExpr(KEY, f"{outcome_sql} AS outcome"), [KEY, "outcome"]
    )
    vaccines = distinct_side(vacina.select(KEY, "ds_imuno"), KEY)
    pairs = salted_join(KEY, vaccines, unskewed_side(event_counts))
    return pivot_cells(
        pairs, "ds_imuno", "outcome", "n_rows", [*outcomes, OTHER_OUTCOMES], fill=0
    )


def causality_by_vaccine(evento: DataFrame, vacina: DataFrame) -> DataFrame:
    """Count severe cases by vaccine and assessed causality class.

    A case with multiple assessments gets the class that most strongly implicates the vaccine.
    """
    class_sql = f"nullif(regexp_extract(upper(ds_casualidade), r'{_CAUSALITY_CODE_PATTERN}'), '')"
    assessments = (
        evento.groupBy(KEY)
        .agg(bool_or(is_severe()).alias("severe"), expr(f"min({class_sql}) AS class"))
        .filter("severe")
    )
    vaccines = distinct_side(
        vacina.select(KEY, normalize_label_or_null("ds_imuno").alias("vaccine")), KEY
    )
    return (
        salted_join(KEY, vaccines, unskewed_side(assessments))
        .groupBy("vaccine")
        .agg(
            expr("count(*) AS graves"),
            *(
                expr(f"count_if(class = '{code}') AS {name}")
                for code, name in CAUSALITY.items()
            ),
            expr("count_if(class IS NULL) AS unassessed"),
        )
        .withColumn(
            "percent_consistent", percent("consistent", expr("graves - unassessed"))
        )
    )


def lot_severe_clusters(
    evento: DataFrame, vacina: DataFrame, window_days: int = 14, min_severe: int = 2
) -> DataFrame:
    """Return the peak window of each lot with at least `min_severe` severe cases in `window_days`.

    Cases are pre-aggregated by day, so each lot's window partition has at most one row per day.
    """
    daily_counts = (
        join_cases(vacina.select(KEY, *LOT).dropna(), evento)
        .groupBy(*LOT, expr("if(severe, notified, NULL) AS day"))
        .agg(*case_counts())
    )
    window = (
        Window.partitionBy(*LOT)
        .orderBy(unix_date("day"))
        .rangeBetween(0, window_days - 1)
    )
    return (
        daily_counts.withColumn(
            "in_span", when(isnotnull("day"), F.sum("graves").over(window))
        )
        .groupBy(*LOT)
        .agg(
            expr("sum(casos) AS casos"),
            expr("sum(graves) AS graves"),
            expr("max(in_span) AS peak_graves"),
            expr("max_by(day, struct(in_span, -unix_date(day))) AS peak_start"),
        )
        .filter(f"peak_graves >= {min_severe}")
    )


def lot_severity_outliers(
    evento: DataFrame, vacina: DataFrame, min_cases: int = 10, z_threshold: float = 3.09
) -> DataFrame:
    """Test each lot's proportion of severe cases against the other lots of the same vaccine.

    `z_score` is the two-proportion z statistic, and `z_threshold` defaults to the upper 99.9%
    limit of a funnel plot. Lots with fewer than `min_cases` cases are too small to test, but are
    still included in the comparison group.
    """
    lots = (
        join_cases(vacina.select(KEY, *LOT).dropna(), evento)
        .groupBy(*LOT)
        .agg(*case_counts())
    )
    with_totals = with_group_totals(
        checkpoint(lots), *LOT, n=F.sum("casos"), hits=F.sum("graves")
    )
    variance_sql = "hits / n * (1 - hits / n) * (1 / casos + try_divide(1, n - casos))"
    return with_totals.filter(f"casos >= {min_cases}").selectExpr(
        *lots.columns,
        "casos * try_divide(hits - graves, n - casos) AS expected_graves",
        f"try_divide((graves - expected_graves) / casos, sqrt({variance_sql})) AS z_score",
        f"coalesce(z_score > {z_threshold}D, false) AS is_outlier",
    )


def coadministered_vaccines(evento: DataFrame, vacina: DataFrame) -> DataFrame:
    """Return the case count and severe percentage for each pair of vaccines given on the same day.

    Doses are deduplicated by case, day and vaccine name before the self-join, so duplicate rows
    do not inflate the number of pairs. Pairing for a day with very many distinct vaccines is
    spread across multiple tasks.
    """
    doses = vacina.select(
        KEY, "dt_aplicacao_imuno", normalize_label("ds_imuno").alias("vaccine")
    )
    visits = join_cases(doses.dropna(), evento).selectExpr(
        f"struct({KEY}, dt_aplicacao_imuno) AS visit", "vaccine AS vaccine_a", "severe"
    )
    return (
        self_join_pairs(visits, "visit", "vaccine_a", "vaccine_b")
        .select(f"visit.{KEY}", "vaccine_a", "vaccine_b", "severe")
        .distinct()
        .groupBy("vaccine_a", "vaccine_b")
        .agg(*case_counts())
        .withColumn("percentual_grave", percent("graves", "casos"))
    )


def vaccine_medication_pairs(
    evento: DataFrame, vacina: DataFrame, medicamento: DataFrame, min_cases: int = 3
) -> DataFrame:
    """Compare each vaccine's proportion of severe cases with and without each drug."""
    vaccines = vacina.select(KEY, normalize_label_or_null("ds_imuno").alias("vaccine"))
    drugs = medicamento.select(
        KEY, normalize_label_or_null("ds_medicamento").alias("drug")
    )
    join_sides = (
        distinct_side(vaccines.dropna(), KEY),
        unskewed_side(aggregate_cases(evento)),
    )
    vaccine_totals = (
        salted_join(KEY, *join_sides).groupBy("vaccine").agg(*case_counts())
    )
    return (
        salted_join(KEY, *join_sides, distinct_side(drugs.dropna(), KEY))
        .groupBy("vaccine", "drug")
        .agg(*case_counts())
        .filter(f"casos >= {min_cases}")
        .join(vaccine_totals.toDF("vaccine", "all_casos", "all_graves"), "vaccine")
        .selectExpr(
            "* EXCEPT (all_casos, all_graves)",
            "all_casos - casos AS casos_without",
            "all_graves - graves AS graves_without",
        )
        .withColumn(
            "risk_ratio",
            risk_ratio("graves", "casos", "graves_without", "casos_without"),
        )
    )
