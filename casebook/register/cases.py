"""Case-level helpers. A case is a distinct notification number, which event rows may repeat."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, expr

from casebook.functions.measures import label_if
from casebook.operators.joins import distinct_side, unskewed_side, salted_join
from casebook.register.schema import KEY, MAX_AGE


def is_severe() -> Column:
    """Check if the closing severity field contains `sim` (yes), ignoring case. False if null."""
    return expr("coalesce(ds_encerramento_grave RLIKE '(?i)sim', false)")


def severity_label() -> Column:
    """Map `is_severe` to the labels used in reports."""
    return label_if(is_severe(), "grave", "nao grave")


def plausible_age() -> Column:
    """Return the patient's age, or null if it is out of range."""
    return expr(f"if(nu_idade BETWEEN 0 AND {MAX_AGE}, nu_idade, NULL)")


def age_band() -> Column:
    """Return the lower bound of the patient's 10-year age band, with a single band for 80+."""
    return expr(
        f"if(nu_idade BETWEEN 0 AND {MAX_AGE}, least(nu_idade - nu_idade % 10, 80), NULL)"
    )


def aggregate_cases(evento: DataFrame) -> DataFrame:
    """Aggregate events to one row per case, marked `severe` if any of its rows is severe.

    `notified` and `received` take the earliest date in the case, and `closed` takes the latest.
    """
    return (
        evento.filter(f"{KEY} IS NOT NULL")
        .groupBy(KEY)
        .agg(
            bool_or(is_severe()).alias("severe"),
            expr("min(dt_notificacao) AS notified"),
            expr("min(dt_recebimento_notificacao) AS received"),
            expr("max(dt_encerramento) AS closed"),
        )
    )


def join_cases(details: DataFrame, evento: DataFrame) -> DataFrame:
    """Inner-join the distinct rows of `details` to the output of `aggregate_cases`."""
    return salted_join(
        KEY, distinct_side(details, KEY), unskewed_side(aggregate_cases(evento))
    )


def case_counts() -> list[Column]:
    """Return total (`casos`) and severe (`graves`) count aggregates, assuming one row per case."""
    return [expr("count(*) AS casos"), expr("count_if(severe) AS graves")]
