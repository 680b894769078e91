"""Jobs that screen for safety signals and fit models."""

from pyspark.sql import DataFrame, SparkSession

from casebook.learning import ages, diagnosis, odds, shrinkage, symptoms, triage
from casebook.plans.inputs import read, read_tables
from casebook.register import safety, signals


def vaccine_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate vaccines against case outcomes.

    The output schema is fixed, so results from different runs are comparable.
    """
    return safety.vaccine_outcome_crosstab(
        *read_tables(spark, data_dir, "evento", "vacina")
    )


def causality_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vaccine's severe cases that were assessed as consistent with a causal link.

    A notification only shows that an event followed a dose; this reports investigation findings.
    """
    return safety.causality_by_vaccine(
        *read_tables(spark, data_dir, "evento", "vacina")
    )


def lot_severe_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vaccine lots whose severe cases cluster within a two-week window.

    A cluster is usually the first sign of a manufacturing or storage defect in a lot.
    """
    return safety.lot_severe_clusters(*read_tables(spark, data_dir, "evento", "vacina"))


def lot_severity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lots with a higher share of severe cases than other lots of the same vaccine.

    Unlike a count of severe cases, this is not biased towards large lots.
    """
    return safety.lot_severity_outliers(
        *read_tables(spark, data_dir, "evento", "vacina")
    )


def coadministered_vaccines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vaccine pairs administered on the same day, with their share of severe cases.

    A pair with a much higher severe share than either individual vaccine warrants investigation.
    """
    return safety.coadministered_vaccines(
        *read_tables(spark, data_dir, "evento", "vacina")
    )


def vaccine_medication_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vaccine's share of severe cases with and without each drug.

    This screens for interactions. A high ratio may also reflect the illness that the drug treats.
    """
    tables = read_tables(spark, data_dir, "evento", "vacina", "medicamento")
    return safety.vaccine_medication_pairs(*tables)


def top_events_per_vaccine_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five most frequently reported adverse events per vaccine and year.

    The raw list columns are split, so an event counts whether reported alone or with others.
    """
    return signals.top_events_per_vaccine_year(read(spark, data_dir, "flat_register"))


def vaccine_event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every vaccine-event pair for disproportionate reporting.

    A signal means that an adverse event is reported unusually often with a vaccine; it does not
    imply causation.
    """
    return signals.vaccine_event_signals(read(spark, data_dir, "flat_register"))


def first_signal_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first month in which each vaccine-event pair would have triggered a signal.

    This shows how early monthly screening detects signals, and how many of them are transient.
    """
    return signals.first_signal_month(read(spark, data_dir, "flat_register"))


def shrunken_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vaccine-event pairs by empirical-Bayes ratios, adjusted for age, sex and year.

    Raw ratios have high variance for rare pairs, so estimates are shrunk towards the prior unless
    many rows support them.
    """
    return shrinkage.shrunken_signal_scores(read(spark, data_dir, "flat_register"))


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of adverse events that are reported together.

    The minimum support is 0.1% of the rows with events, and at least two rows.
    """
    return signals.frequent_event_sets(read(spark, data_dir, "flat_register"))


def symptom_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster notifications into eight symptom profiles based on their reported events.

    The profiles reduce thousands of event combinations to a few that can be tracked over time.
    """
    return symptoms.symptom_profile_clusters(read(spark, data_dir, "flat_register"))


def severity_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how prior conditions affect the odds of a severe event, adjusted for age and sex.

    Age is a confounder that a simple crosstab cannot control for: older patients have both more
    conditions and more severe events.
    """
    return odds.severity_odds_model(read(spark, data_dir, "flat_register"))


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent and open cases by how likely they are to be severe.

    The score is used to rank open cases for investigation.
    """
    return triage.predict_severity(
        *read_tables(spark, data_dir, "evento", "vacina", "paciente")
    )


def suggest_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a diagnosis for recent and undiagnosed events from their free text.

    Where an event has a recorded diagnosis, it can be compared with the suggestion to evaluate
    accuracy.
    """
    return diagnosis.suggest_diagnosis(read(spark, data_dir, "evento"))


def impute_missing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every patient's age to impute missing and out-of-range values.

    Patients with a known age get an out-of-sample estimate, which indicates how accurate the
    imputed values are.
    """
    return ages.impute_missing_age(*read_tables(spark, data_dir, "paciente", "vacina"))
