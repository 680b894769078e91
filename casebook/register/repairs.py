"""Correction tables for unparsed or misparsed dates and inconsistent labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from casebook.functions.parsing import parse_date
from casebook.functions.text import clean_label, strip_punctuation
from casebook.operators.counting import weighted_mode
from casebook.operators.joins import with_group_totals
from casebook.operators.profiling import column_name
from casebook.register.prepare import count_spellings
from casebook.register.schema import DATE_COLUMNS, LABEL_COLUMNS

# Three delimited numbers, followed by an optional time component.
_RAW_DATE_PATTERN = (
    r"^ *([0-9]{1,4})[-/.]([0-9]{1,2})[-/.]([0-9]{1,4})(?:[ T][0-9:]+)? *\z"
)


def date_corrections(raw: DataFrame) -> DataFrame:
    """Find raw dates that load as null or as the wrong date, with the correction in `recovered`.

    Handles unpadded days and months, time components, year-first formats and abbreviated years
    such as `21` or `0021` (read as 2021). Values that list multiple dates are split, and each
    date is counted as a separate spelling.
    """
    cell_counts = count_spellings(raw, DATE_COLUMNS)
    items_sql = "transform(split(spelling, ';'), item -> trim(regexp_replace(item, '^ *[0-9]+:', '')))"
    dates_sql = (
        f"explode(if(spelling RLIKE ';|^ *[0-9]+:', {items_sql}, array(spelling)))"
    )
    spellings = (
        cell_counts.withColumn("spelling", expr(dates_sql))
        .filter(col("spelling").rlike(_RAW_DATE_PATTERN))
        .groupBy(column_name(DATE_COLUMNS), "spelling")
        .agg(expr("sum(n_rows) AS n_rows"))
        .withColumn("cleaned", strip_punctuation("spelling"))
    )
    first_part, month, last_part = (
        f"regexp_extract(spelling, r'{_RAW_DATE_PATTERN}', {i})" for i in (1, 2, 3)
    )
    date_parts = spellings.withColumn("loaded_as", parse_date("cleaned")).selectExpr(
        "*",
        f"length({first_part}) = 4 AS year_first",
        f"if(year_first, {last_part}, {first_part}) AS day",
        f"try_cast(if(year_first, {first_part}, {last_part}) AS INT) AS year",
    )
    recovered_date_sql = (
        f"concat(if(year < 100, year + 2000, year), '-', {month}, '-', day)"
    )
    return date_parts.selectExpr(
        "column_name",
        "spelling",
        "loaded_as",
        f"try_cast({recovered_date_sql} AS DATE) AS recovered",
        "n_rows",
    ).filter("recovered IS NOT NULL AND recovered IS DISTINCT FROM loaded_as")


def label_variants(raw: DataFrame) -> DataFrame:
    """Find cleaned labels that differ from a more frequent one only in case or outer whitespace.

    Reports match labels exactly, so each variant causes its `usual_label` to be undercounted.
    """
    label_counts = (
        count_spellings(raw, LABEL_COLUMNS)
        .groupBy(column_name(LABEL_COLUMNS), expr("cleaned AS label"))
        .agg(expr("sum(n_rows) AS n_rows"))
    )
    with_canonical_label = with_group_totals(
        label_counts.withColumn("meaning", struct("column_name", clean_label("label"))),
        group="meaning",
        member="label",
        usual_label=weighted_mode("label", "n_rows"),
        usual_rows=F.max("n_rows"),
    )
    return with_canonical_label.filter("label != usual_label").drop("meaning")
