"""Jobs that clean, profile and audit the data."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from casebook.operators import dependencies, profiling
from casebook.operators.cleaning import clean_columns, filter_matching
from casebook.operators.integrity import union_with_source
from casebook.operators.sampling import stratified_sample
from casebook.operators.sketches import frequent_values
from casebook.plans.inputs import read, read_tables
from casebook.plans.outputs import write_table_or_view
from casebook.register import audits, linkage, mentions, places, profiles, repairs
from casebook.register.cases import aggregate_cases
from casebook.register.prepare import clean_rows
from casebook.register.schema import KEY, MODEL, REJECT_TERMS
from casebook.sources.catalog import Database, scratch_database
from casebook.sources.workspace import checkpoint, run_concurrently

log = logging.getLogger(__name__)

# Patterns for reactions that need urgent review: shortness of breath, fainting, seizures, choking.
ALARM_TERMS = ("falta de ar", "desmaio", "convuls(ao|oes)", "garganta fech")


def clean_register_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents and punctuation from every text value in the flat register.

    Missing tokens become null and integer columns keep their raw text. No rows are dropped.
    """
    return clean_rows(read(spark, data_dir, "flat_register"))


def clean_unicode_text(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Clean every text column of a table, regardless of script or value length.

    Ligatures and full-width forms become ASCII; characters with no ASCII equivalent are removed.
    """
    return clean_columns(read(spark, data_dir, table))


def cleaning_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct raw values that map to the same cleaned value.

    Most collisions are intended, but those between keys or between numbers make different values
    indistinguishable.
    """
    return profiles.cleaning_collisions(read(spark, data_dir, "flat_register"))


def quarantine_corrupt_rows(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    reject_terms: Sequence[str] = REJECT_TERMS,
) -> DataFrame:
    """Quarantine and return rows with a corrupt key, and write the rest to `kept_rows`.

    Both outputs keep their raw values so that rejected rows can be traced and corrected.
    """
    raw_df = read(spark, data_dir, "flat_register")
    split = audits.quarantine(
        raw_df, database or scratch_database(spark, "quarantine"), reject_terms
    )
    write_table_or_view("kept_rows", split.kept, database)
    return split.rejected


def corrupt_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per notification number before and after removing corrupt keys.

    Valid numbers are nearly unique, so corrupt ones stand out at the top of the ranking.
    """
    audit = audits.audit_keys(read(spark, data_dir, "flat_register"))
    if audit.has_null_key:
        log.warning("Some rows of the register have no notification number")
    return audit.counts


def search_event_terms(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = ALARM_TERMS
) -> DataFrame:
    """Find the events whose free text matches any of the regular expressions in `terms`.

    The search is case-sensitive. Terms are trimmed, and blank terms match nothing.
    """
    events_df = read(spark, data_dir, "evento").select(
        KEY, "dt_notificacao", "ds_reacao_ea"
    )
    return filter_matching(events_df, "ds_reacao_ea", terms)


def infer_column_types(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Infer each column's type from all its values, and write the cast data to `typed_register`.

    The returned numeric and integer counts show how many values prevent a numeric cast.
    """
    raw_df = read(spark, data_dir, "flat_register")
    report_df = checkpoint(
        profiling.type_report(raw_df, keep_text=profiles.CODE_COLUMNS)
    )
    write_table_or_view(
        "typed_register", profiling.apply_types(raw_df, report_df), database
    )
    return report_df


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and blank values in every register column.

    Blank values, such as `-`, are non-null but empty after cleaning.
    """
    return profiling.null_report(read(spark, data_dir, "flat_register"))


def describe_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (*MODEL.entities, "municipios"),
) -> DataFrame:
    """List each table's columns and types, with text and numeric statistics in one report.

    Schemas are inferred from the tables, and values are profiled as stored.
    """
    tasks = [
        partial(profiling.describe, read(spark, data_dir, n, as_found=True))
        for n in tables
    ]
    return union_with_source(
        dict(zip(tables, run_concurrently(spark, tasks))), "table_name"
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each text column of the cleaned register.

    The non-null count, exact distinct count and most frequent value provide a quick sanity check
    on a load.
    """
    return profiles.text_profile(read(spark, data_dir, "flat_register"))


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the register's numeric columns, with exact quartiles.

    Outliers such as an age of 999 are included, since the profile is meant to expose them.
    """
    return profiles.numeric_profile(read(spark, data_dir, "flat_register"))


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most frequent values in every column of the cleaned register.

    Helps catch placeholders and variant spellings before they distort a report.
    """
    return profiles.top_values(read(spark, data_dir, "flat_register"))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in date and integer columns that fail to cast.

    The load stores them as null. `top_failure` is the most frequent failing value, which usually
    points to the cause.
    """
    return profiles.cast_failures(read(spark, data_dir, "flat_register"))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw register and the severity report.

    Explains why the report's total is below the input row count. The six outcome categories sum
    to that count.
    """
    return audits.reconcile_row_counts(read(spark, data_dir, "flat_register"))


def completeness_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each field by state and year.

    A value counts as populated if it is non-empty after cleaning, whether or not it is valid.
    """
    return profiles.completeness_by_state(read(spark, data_dir, "flat_register"))


def consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notifications with impossible or contradictory field values.

    The rules cover date order, valid ranges for age and month of pregnancy, and male patients
    marked as pregnant. The output is intended for correction at the source.
    """
    return audits.consistency_violations(read(spark, data_dir, "flat_register"))


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of keys, codes, dates and numbers.

    Rare patterns reveal corrupt keys and unexpected formats without predefined rules.
    """
    return profiles.code_shapes(read(spark, data_dir, "flat_register"))


def date_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover dates that the load sets to null or parses incorrectly because of their format.

    Returns one row per column and raw value, ready to join to the raw fields or their list items.
    """
    return repairs.date_corrections(read(spark, data_dir, "flat_register"))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map labels that differ only in case or surrounding spaces to their canonical form.

    Reports compare labels exactly, so without this mapping one category appears as several.
    """
    return repairs.label_variants(read(spark, data_dir, "flat_register"))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in each column's label distribution.

    A large shift often means that a form or coding practice changed, so the years are not directly
    comparable.
    """
    return profiles.label_drift(read(spark, data_dir, "flat_register"))


def uncoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverse events mentioned in a notification's free text but missing from its coded list.

    These are absent from all event counts. Negated mentions also match, so the output needs manual
    review by a medical coder.
    """
    return mentions.uncoded_events(read(spark, data_dir, "flat_register"))


def column_dependencies(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(MODEL.entities)
) -> DataFrame:
    """Measure approximate functional dependencies between each pair of columns in a table.

    A strength near 1 suggests a key or lookup table missing from the model. Rows that violate such
    a dependency are probably errors.
    """
    table_dfs = {name: read(spark, data_dir, name, as_found=True) for name in tables}
    results = {
        name: dependencies.column_dependencies(df) for name, df in table_dfs.items()
    }
    return union_with_source(results, "table_name")


def vaccine_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vaccine names that differ from the most common name for their code.

    Each conflict is a misspelt name or an incorrect code, and misattributes doses in the reports.
    """
    return audits.vaccine_code_conflicts(read(spark, data_dir, "vacina"))


def match_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match free-text towns of residence to the official list, within edit distance 2.

    Case, accents and punctuation are ignored, and the state must match. Unmatched places are
    retained.
    """
    return places.match_place_names(
        *read_tables(spark, data_dir, "localidade", "municipios")
    )


def linked_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster notifications with different numbers that likely refer to the same patient.

    A patient with two notifications is double-counted in every report. Only keys linked to at least
    one other key are returned.
    """
    tables = read_tables(spark, data_dir, "vacina", "paciente", "localidade")
    return linkage.linked_case_clusters(*tables)


def drug_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each drug name without a reference dictionary.

    Spellings at edit distance 1 share a cluster, and the most frequent one in each cluster is
    `canonical`.
    """
    return linkage.drug_spelling_clusters(read(spark, data_dir, "medicamento"))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every register column, per year and overall.

    Unlike the exact profile, this shuffles only sketches rather than values. Estimates are
    typically within 1%.
    """
    return profiles.approx_distinct_by_year(read(spark, data_dir, "flat_register"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the stored numeric columns.

    Each estimate is an actual column value with a rank error of at most 0.1%, computed in one pass
    without a sort.
    """
    events_df, patients_df = read_tables(spark, data_dir, "evento", "paciente")
    duration_df = profiling.approx_quartiles(events_df, ["ds_dia_duracao_ea"])
    return duration_df.union(
        profiling.approx_quartiles(patients_df, ["nu_mes_gestante", "nu_idade"])
    )


def approx_frequent_lots(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the vaccine lots that account for at least `min_share` of doses, using a sketch.

    Memory usage is constant regardless of the number of lots.
    """
    return frequent_values(read(spark, data_dir, "vacina"), "ds_lote_imuno", min_share)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Draw a deterministic sample of cases, stratified by year and severity.

    Intended for manual review. Every stratum contributes at least one case.
    """
    cases_df = aggregate_cases(read(spark, data_dir, "evento")).selectExpr(
        KEY, "year(notified) ano", "severe"
    )
    return stratified_sample(cases_df, KEY, ["ano", "severe"], one_in)
