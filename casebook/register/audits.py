"""Data quality audits for the register."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    when,
)

from casebook.functions.measures import within_years
from casebook.functions.parsing import parse_date_sql, parse_date
from casebook.functions.sql import array_literal
from casebook.functions.text import (
    MISSING_TOKENS,
    clean_label,
    contains_any,
    null_if_missing,
    normalize_label,
)
from casebook.operators.cleaning import clean_columns
from casebook.operators.counting import frequency_order, weighted_mode, count_by
from casebook.operators.joins import with_group_totals
from casebook.operators.ordering import with_row_number
from casebook.register.prepare import (
    Terms,
    clean_rows,
    get_corrupt_rows,
    has_corrupt_key,
    suspect_key,
    get_typed_rows,
)
from casebook.register.schema import KEY, MAX_AGE, REJECT_TERMS, REPORT_YEARS, Years
from casebook.sources.catalog import Database
from casebook.sources.workspace import checkpoint, run_concurrently

# Quarantine table for flat register rows with a corrupt key.
CORRUPT_ROWS = "corrupt_rows"


class KeyAudit(NamedTuple):
    """Row counts per non-null key, and whether any row has a null key."""

    counts: DataFrame
    has_null_key: bool


class QuarantineResult(NamedTuple):
    """The accepted and rejected rows of a raw register, both uncleaned."""

    kept: DataFrame
    rejected: DataFrame


def audit_keys(raw: DataFrame, reject_terms: Terms = REJECT_TERMS) -> KeyAudit:
    """Count rows per cleaned key before and after rejection, most frequent first.

    Rows are rejected using the `suspect_key` fast path, as in the reports. The remaining keys are
    then checked directly against the reject terms to verify that no corrupt key was missed.
    """
    keys = raw.select(KEY).withColumn("_suspect", suspect_key(reject_terms))
    counts = (
        clean_columns(keys, missing_tokens=MISSING_TOKENS)
        .groupBy(KEY)
        .agg(
            expr("count(*) AS n_before"),
            count_if(~contains_any("_suspect", reject_terms)).alias("n_after"),
        )
    )
    ranked = with_row_number(counts, [isnull(KEY), *frequency_order(KEY, "n_before")])
    is_missed = expr("n_after > 0") & contains_any(KEY, reject_terms)
    n_null_keys, n_missed = ranked.agg(
        count_if(isnull(KEY)), count_if(is_missed)
    ).first()
    if n_missed:
        raise RuntimeError(f"{n_missed} corrupt keys were not rejected")
    return KeyAudit(ranked.filter(f"{KEY} IS NOT NULL"), n_null_keys > 0)


def quarantine(
    raw: DataFrame, database: Database, reject_terms: Terms = REJECT_TERMS
) -> QuarantineResult:
    """Quarantine rows with a corrupt key, and reconcile the row counts against the input."""

    def write_and_count_rejected() -> int:
        database.overwrite_table(CORRUPT_ROWS, get_corrupt_rows(raw, reject_terms))
        return database.read_table(CORRUPT_ROWS).count()

    accepted = raw.filter(~has_corrupt_key(reject_terms))
    n_rejected, n_accepted, n_rows = run_concurrently(
        database.spark, [write_and_count_rejected, accepted.count, raw.count]
    )
    if n_accepted + n_rejected != n_rows:
        raise RuntimeError(
            f"{n_accepted} kept and {n_rejected} rejected rows are not {n_rows} rows"
        )
    return QuarantineResult(accepted, database.read_table(CORRUPT_ROWS))


def reconcile_row_counts(
    raw: DataFrame, years: Years = REPORT_YEARS, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Count rows by disposition (`fate`) in the severity report, using the first matching rule."""
    raw_counts = raw.groupBy(
        suspect_key(reject_terms),
        null_if_missing(KEY).isNull().alias("unkeyed"),
        "dt_notificacao",
    ).count()
    parsed = clean_rows(raw_counts).withColumn("day", parse_date("dt_notificacao"))
    rules = {
        "corrupt_key": contains_any(KEY, reject_terms),
        "no_date": isnull("dt_notificacao"),
        "bad_date": isnull("day"),
        "outside_years": ~within_years("day", *years),
        "null_key": col("unkeyed"),
        "counted": lit(True),
    }
    disposition = coalesce(
        *(when(condition, name) for name, condition in rules.items())
    )
    totals_sql = ", ".join(
        f"'{name}', coalesce(sum(if(fate = '{name}', count, 0)), 0)" for name in rules
    )
    totals = parsed.withColumn("fate", disposition).selectExpr(
        f"map({totals_sql}) AS totals"
    )
    return totals.selectExpr("explode(totals) AS (fate, n_rows)")


def consistency_violations(
    raw: DataFrame, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Return one row per accepted row and violated `rule`, ignoring null or unparseable values."""
    columns = (
        "dt_notificacao",
        "dt_recebimento_notificacao",
        "dt_encerramento",
        "dt_aplicacao_imuno",
        "nu_idade",
        "nu_mes_gestante",
        "ds_sexo",
        "ds_gestante",
    )
    typed = get_typed_rows(
        raw.select(KEY, *columns), ["dt_aplicacao_imuno"], reject_terms
    )
    is_male = clean_label("ds_sexo") == "masculino"
    rules = {
        "received_before_notified": expr("dt_recebimento_notificacao < dt_notificacao"),
        "closed_before_notified": expr("dt_encerramento < dt_notificacao"),
        "dose_after_notified": expr(
            f"exists(dt_aplicacao_imuno, given -> {parse_date_sql('given')} > dt_notificacao)"
        ),
        "age_out_of_range": expr(f"nu_idade NOT BETWEEN 0 AND {MAX_AGE}"),
        "month_out_of_range": expr("nu_mes_gestante NOT BETWEEN 1 AND 9"),
        "pregnant_male": (clean_label("ds_gestante") == "sim") & is_male,
    }
    results = typed.select(
        KEY, posexplode(array(*rules.values())).alias("place", "is_broken")
    )
    rule_name = get(array_literal(rules), "place")
    return results.filter("is_broken").select(KEY, rule_name.alias("rule"))


def vaccine_code_conflicts(vacina: DataFrame) -> DataFrame:
    """Return the vaccine names that differ from the most frequent name for the same code."""
    code_names = vacina.select(
        "co_imuno", normalize_label("ds_imuno").alias("other_name")
    ).dropna()
    name_counts = with_group_totals(
        checkpoint(count_by(code_names, code_names.columns)),
        group="co_imuno",
        member="other_name",
        usual_name=weighted_mode("other_name", "n_rows"),
        usual_rows=F.max("n_rows"),
    )
    return name_counts.filter("other_name != usual_name")
