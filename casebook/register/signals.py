"""Vaccine-event signal detection and adverse event co-occurrence, from the raw list columns."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from casebook.functions.measures import risk_ratio, within_years
from casebook.functions.text import normalize_items
from casebook.operators.counting import frequency_order, count_by
from casebook.operators.itemsets import find_frequent_itemsets
from casebook.operators.joins import Lookup
from casebook.operators.ordering import top_k_per_group
from casebook.register.prepare import suspect_key, tally, get_typed_rows
from casebook.register.schema import REPORT_YEARS, Years
from casebook.sources.workspace import checkpoint

_ITEM_SET_COLUMNS = {"vaccines": "ds_imuno", "events": "ds_evento_adverso"}

# Critical z value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def extract_vaccine_event_sets(raw: DataFrame, *columns: str) -> DataFrame:
    """Return typed `columns` for valid rows, plus lowercase `vaccines` and `events` sets."""
    list_cols = list(_ITEM_SET_COLUMNS.values())
    return _with_item_sets(
        get_typed_rows(raw.select(suspect_key(), *columns, *list_cols), list_cols)
    )


def count_event_sets(raw: DataFrame) -> DataFrame:
    """Count valid rows (`casos`) for each distinct non-empty set of `events`."""
    counts = _with_item_sets(tally(raw, lists=[_ITEM_SET_COLUMNS["events"]]))
    return (
        counts.groupBy("events")
        .agg(expr("sum(n_rows) AS casos"))
        .filter("size(events) > 0")
    )


def count_pairs(reports: DataFrame, *strata: str) -> DataFrame:
    """Count rows (`n`) by `vaccine` and `event`, with all marginal totals, in one aggregation.

    A null vaccine or event marks a marginal total. Only rows with at least one vaccine and one
    event are counted, weighted by `n_rows`.
    """
    return checkpoint(
        reports.selectExpr("*", "explode(array_append(vaccines, NULL)) AS vaccine")
        .selectExpr("*", "explode(array_append(events, NULL)) AS event")
        .groupBy(*strata, "vaccine", "event")
        .agg(expr("sum(if(size(vaccines) > 0 AND size(events) > 0, n_rows, 0)) AS n"))
        .filter("n > 0")
    )


def top_events_per_vaccine_year(
    raw: DataFrame, k: int = 5, years: Years = REPORT_YEARS
) -> DataFrame:
    """Return the `k` most frequently reported individual events for each vaccine and year."""
    pairs = (
        extract_vaccine_event_sets(raw, "dt_notificacao")
        .filter(within_years("dt_notificacao", *years))
        .selectExpr(
            "year(dt_notificacao) AS ano", "explode(vaccines) AS vaccine", "events"
        )
        .selectExpr("ano", "vaccine", "explode(events) AS event")
    )
    counts = count_by(pairs, pairs.columns, name="casos")
    ranked = top_k_per_group(
        counts, ["ano", "vaccine"], frequency_order("event", "casos"), k
    )
    return ranked.select("ano", "vaccine", "position", "event", "casos")


def vaccine_event_signals(raw: DataFrame, min_rows: int = 3) -> DataFrame:
    """Compute the 2x2 contingency table and reporting ratios for each vaccine-event pair.

    `prr` is the proportional reporting ratio and `ror` is the reporting odds ratio. A pair is a
    signal if the lower bound of the 95% confidence interval for `ror` is above 1.
    """
    counts = count_pairs(
        _with_item_sets(tally(raw, lists=list(_ITEM_SET_COLUMNS.values())))
    )
    total = counts.filter("vaccine IS NULL AND event IS NULL").select("n").scalar()
    return _with_ratios(_with_margins(counts, min_rows).withColumn("total", total))


def first_signal_month(raw: DataFrame, min_rows: int = 3) -> DataFrame:
    """Run the `vaccine_event_signals` test on cumulative monthly counts, ignoring undated rows.

    Every pair with at least `min_rows` rows is retested in each month with new rows for any pair,
    because a signal can also weaken as other counts grow. Return the pairs that were ever flagged,
    with their first signal month, their cumulative count in that month and the latest test result.
    """
    reports = extract_vaccine_event_sets(raw, "dt_notificacao").filter(
        "dt_notificacao IS NOT NULL"
    )
    with_month = reports.selectExpr(
        "*", "trunc(dt_notificacao, 'month') AS mes", "1 AS n_rows"
    )
    counts = checkpoint(_cumulative_monthly_counts(count_pairs(with_month, "mes")))
    totals = counts.filter("vaccine IS NULL AND event IS NULL").selectExpr(
        "mes", "n AS total"
    )
    return (
        _with_ratios(_with_margins(counts, min_rows, "mes").join(totals, "mes"), "mes")
        .groupBy("vaccine", "event")
        .agg(
            expr("min(if(is_signal, mes, NULL)) AS first_month"),
            expr("min(if(is_signal, a, NULL)) AS rows_by_then"),
            expr("count(*) AS n_tests"),
            expr("count_if(is_signal) AS n_signals"),
            expr("max_by(is_signal, mes) AS still_signal"),
        )
        .filter("n_signals > 0")
    )


def frequent_event_sets(
    raw: DataFrame, support_divisor: int = 1000, min_rows: int = 2
) -> DataFrame:
    """Find frequent event itemsets of any size.

    An itemset must occur in at least `min_rows` rows and have a support of at least
    `1 / support_divisor` among the rows that have events.
    """
    set_counts = checkpoint(count_event_sets(raw))
    total = set_counts.selectExpr("coalesce(sum(casos), 0)").first()[0]
    min_support_count = max(min_rows, math.ceil(total / support_divisor))
    return find_frequent_itemsets(
        set_counts, "events", "casos", min_support_count
    ).selectExpr(
        "array_join(events, ';') AS events",
        "size(events) AS n_events",
        "casos",
        f"try_divide(casos, {total}) AS support",
    )


def _cumulative_monthly_counts(monthly_counts: DataFrame) -> DataFrame:
    """Compute running totals of `count_pairs` by `mes`, forward-filled across observed months."""
    # These unpartitioned windows only process one row per month.
    calendar = monthly_counts.filter("vaccine IS NULL AND event IS NULL").selectExpr(
        "mes",
        "row_number() OVER (ORDER BY mes) AS step",
        "int(count(*) OVER ()) AS last_step",
    )
    step_lookup = Lookup(calendar, "mes")
    window_sql = "OVER (PARTITION BY vaccine, event ORDER BY step)"
    running_totals = step_lookup.onto(monthly_counts, "inner").selectExpr(
        "vaccine",
        "event",
        f"sum(n) {window_sql} AS n",
        f"sequence(step, coalesce(lead(step) {window_sql} - 1, last_step)) AS steps",
    )
    month_lookup = Lookup(
        step_lookup.table.select("step", "mes"), "step", is_stored=True
    )
    filled = month_lookup.onto(
        running_totals.withColumn("step", explode("steps")), "inner"
    )
    return filled.select("mes", "vaccine", "event", "n")


def _with_margins(counts: DataFrame, min_rows: int, *strata: str) -> DataFrame:
    """Join vaccine and event marginal totals to the `count_pairs` pairs that reach `min_rows`."""
    vaccine_totals = counts.filter("event IS NULL").selectExpr(
        *strata, "vaccine", "n AS n_vaccine"
    )
    event_totals = counts.filter("vaccine IS NULL").selectExpr(
        *strata, "event", "n AS n_event"
    )
    pairs = counts.filter(f"n >= {min_rows}")
    return pairs.join(vaccine_totals, [*strata, "vaccine"]).join(
        event_totals, [*strata, "event"]
    )


def _with_ratios(pairs: DataFrame, *strata: str) -> DataFrame:
    """Derive each pair's contingency table and reporting ratios from its marginals and `total`."""
    contingency = pairs.selectExpr(
        *strata,
        "vaccine",
        "event",
        "n AS a",
        "n_vaccine - n AS b",
        "n_event - n AS c",
        "total - n_vaccine - n_event + n AS d",
    )
    lower_ci_factor = f"exp(-{_Z_95}D * sqrt(1 / a + 1 / b + 1 / c + 1 / d))"
    return (
        contingency.withColumn(
            "prr", risk_ratio("a", expr("a + b"), "c", expr("c + d"))
        )
        .withColumn(
            "ror", expr("if(least(b, c, d) > 0, double(a) * d / (double(b) * c), NULL)")
        )
        .withColumn(
            "ror_low", expr(f"if(least(b, c, d) > 0, ror * {lower_ci_factor}, NULL)")
        )
        .withColumn("is_signal", expr("coalesce(ror_low > 1, false)"))
    )


def _with_item_sets(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: normalize_items(source)
            for name, source in _ITEM_SET_COLUMNS.items()
            if source in df.columns
        }
    )
