"""Case severity by prior condition, age, sex and risk group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode_outer, expr, lit

from casebook.functions.measures import percent, risk_ratio
from casebook.functions.text import is_not_blank, normalize_items
from casebook.operators.counting import count_by
from casebook.operators.profiling import aggregate_and_unpivot
from casebook.register.cases import (
    age_band,
    case_counts,
    aggregate_cases,
    is_severe,
    severity_label,
    join_cases,
)
from casebook.register.prepare import tally
from casebook.register.schema import KEY
from casebook.sources.workspace import checkpoint

# Patient columns that flag risk group membership as `Sim` (yes) or `Nao` (no).
RISK_FLAGS = (
    "ds_gestante",
    "ds_mulher_amamentando",
    "ds_profissional_saude",
    "ds_profissional_seguranca",
    "ds_estrangeiro",
    "st_comunidade_tradicional",
)


def severity_by_prior_condition(evento: DataFrame, paciente: DataFrame) -> DataFrame:
    """Count event rows by severity and whether any patient row for the key has a prior condition.

    Both sides are aggregated by key first, so duplicate patient rows cannot cause join fan-out.
    """
    labelled = evento.select(KEY, severity_label().alias("condicao_grave"))
    keys_with_condition = (
        paciente.filter(is_not_blank("ds_doencas_pre_existentes"))
        .select(KEY)
        .distinct()
    )
    return (
        count_by(labelled, labelled.columns)
        .join(keys_with_condition.withColumn("affected", lit(True)), KEY, "left")
        .groupBy("condicao_grave", expr("affected IS NOT NULL AS has_prior_condition"))
        .agg(expr("sum(n_rows) AS casos"))
    )


def severity_by_condition(raw: DataFrame) -> DataFrame:
    """Compare the severity rate for each prior condition with that of rows with no condition.

    Age is a confounder for conditions and severity, so `adjusted_risk_ratio` is a Mantel-Haenszel
    estimate stratified by age band. Rows with no severity classification are excluded.
    """
    conditions_column = "ds_doencas_pre_existentes"
    strata = checkpoint(
        tally(raw, ["nu_idade", "ds_encerramento_grave"], [conditions_column])
        .filter("ds_encerramento_grave IS NOT NULL")
        .withColumns({"band": coalesce(age_band(), lit(-1)), "severe": is_severe()})
        .withColumn("condition", explode_outer(normalize_items(conditions_column)))
        .groupBy("condition", "band")
        .agg(expr("sum(n_rows) AS n"), expr("sum(if(severe, n_rows, 0)) AS hits"))
    )
    baseline = strata.filter("condition IS NULL").selectExpr(
        "band", "n AS n0", "hits AS hits0"
    )
    pooled_ratio_sql = (
        "try_divide(sum(hits / (n + n0) * n0), sum(hits0 / (n + n0) * n))"
    )
    return (
        strata.filter("condition IS NOT NULL")
        .join(baseline, "band", "left")
        .groupBy("condition")
        .agg(
            expr("sum(n) AS casos"),
            expr("sum(hits) AS graves"),
            percent(F.sum("hits"), F.sum("n")).alias("percentual_grave"),
            expr(f"{pooled_ratio_sql} AS adjusted_risk_ratio"),
        )
    )


def severity_by_age_and_sex(evento: DataFrame, paciente: DataFrame) -> DataFrame:
    """Compute case counts and severity rates by age band and sex, with subtotals and a total.

    A case with conflicting patient rows belongs to several groups, but only its first row in each
    is counted. Rows are deduplicated first, so a case never has more rows than the report itself.
    """
    patients = join_cases(
        paciente.select(KEY, age_band().alias("age_band"), "ds_sexo"), evento
    )
    age_window = f"OVER (PARTITION BY {KEY} ORDER BY age_band)"
    flagged = patients.selectExpr(
        "*",
        f"row_number() {age_window} = 1 AS first_of_case",
        f"row_number() {age_window} = rank() {age_window} AS first_of_band",
        f"row_number() OVER (PARTITION BY {KEY}, ds_sexo ORDER BY age_band) = 1 AS first_of_sex",
    )
    memberships = flagged.selectExpr(
        "severe",
        """stack(4,
            'age_sex', age_band, ds_sexo, true,
            'age', age_band, NULL, first_of_band,
            'sex', NULL, ds_sexo, first_of_sex,
            'total', NULL, NULL, first_of_case) AS (level, age_band, ds_sexo, counts)""",
    )
    group_counts = (
        memberships.filter("counts")
        .groupBy("level", "age_band", "ds_sexo")
        .agg(*case_counts())
    )
    return group_counts.withColumn("percentual_grave", percent("graves", "casos"))


def severity_by_risk_group(evento: DataFrame, paciente: DataFrame) -> DataFrame:
    """Compare the severity rate in each risk group with that of cases known to be outside it.

    If a case has conflicting patient rows, yes takes precedence over no.
    """
    no_code, yes_code = 1, 2
    case_flags = paciente.groupBy(KEY).agg(
        *(
            expr(
                f"max(array_position(array('nao', 'sim'), lower(trim({flag})))) AS {flag}"
            )
            for flag in RISK_FLAGS
        )
    )
    measures = [
        f"""'{flag}' AS flag,
        count_if({flag} = {yes_code}) AS n_inside,
        count_if({flag} = {yes_code} AND severe) AS severe_inside,
        count_if({flag} = {no_code}) AS n_outside,
        count_if({flag} = {no_code} AND severe) AS severe_outside"""
        for flag in RISK_FLAGS
    ]
    group_counts = aggregate_and_unpivot(
        case_flags.join(aggregate_cases(evento), KEY), measures
    ).drop("position")
    ratio = risk_ratio("severe_inside", "n_inside", "severe_outside", "n_outside")
    return group_counts.withColumn("risk_ratio", ratio)
