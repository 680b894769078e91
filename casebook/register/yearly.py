"""The four yearly reports (volume, severity, severe share, action taken) and change analysis.

Each report takes typed events: either event table rows or the raw register aggregated by `tally`.
Volume counts all rows, while the other reports only count rows with a notification number.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, struct

from casebook.functions.measures import percent_of_sum, within_years
from casebook.functions.text import null_if_missing
from casebook.operators.counting import pivot_cells
from casebook.operators.integrity import union_with_source
from casebook.operators.joins import with_group_totals
from casebook.register.cases import case_counts, is_severe
from casebook.register.prepare import suspect_key, get_typed_rows
from casebook.register.schema import KEY, REPORT_YEARS, Years
from casebook.sources.workspace import checkpoint

# Dimensions used to decompose year-over-year change: vaccine, campaign, adverse event and state.
FACTORS = (
    "ds_imuno",
    "ds_estrategia_imuno",
    "ds_evento_adverso",
    "no_estado_notificacao",
)


def annual_volume(events: DataFrame) -> DataFrame:
    """Count notifications per year, newest first and with the null year last."""
    by_year = _with_year_and_weights(events).groupBy("ano")
    return by_year.agg(expr("sum(n_rows) AS volume_casos")).orderBy(desc("ano"))


def severity_by_year(events: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Count severe and non-severe notifications per year, newest first; empty classes are null."""
    return (
        _weighted_events_in_years(events, years)
        .withColumn("severe", is_severe())
        .groupBy("ano")
        .agg(
            expr("sum(if(severe, n_keyed, NULL)) AS grave"),
            expr("sum(if(severe, NULL, n_keyed)) AS nao_grave"),
        )
        .orderBy(desc("ano"))
    )


def severe_share_by_year(events: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return `severity_by_year` with the percentage of severe notifications added."""
    report = severity_by_year(events, years)
    return report.withColumn("percentual_grave", percent_of_sum("grave", "nao_grave"))


def conduct_counts(events: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Count notifications for each observed combination of year and vaccination schedule action."""
    grouped = _weighted_events_in_years(events, years).groupBy("ano", "ds_conduta")
    return grouped.agg(expr("sum(n_keyed) AS casos"))


def densify_conduct_counts(counts: DataFrame) -> DataFrame:
    """Expand `conduct_counts` to all combinations of its years and actions, null where missing.

    The collected arrays are small, with at most one entry per report year.
    """
    years = counts.agg(collect_set("ano")).scalar()
    return (
        counts.groupBy("ds_conduta")
        .agg(expr("map_from_entries(collect_list(struct(ano, casos))) AS by_year"))
        .withColumn("years", years)
        .selectExpr("explode(years) AS ano", "ds_conduta", "by_year")
        .selectExpr("ano", "ds_conduta", "by_year[ano] AS casos")
    )


def conduct_table(counts: DataFrame) -> DataFrame:
    """Pivot `conduct_counts` to one row per year, newest first, and one column per action."""
    return pivot_cells(counts, "ano", "ds_conduta", "casos").orderBy(desc("ano"))


def preaggregate_events(evento: DataFrame) -> DataFrame:
    """Pre-aggregate the event table into a small table of counts that serves all four reports."""
    year_start = expr("trunc(dt_notificacao, 'year') AS dt_notificacao")
    return evento.groupBy(year_start, "ds_encerramento_grave", "ds_conduta").agg(
        expr("count(*) AS n_rows"), expr(f"count({KEY}) AS n_keyed")
    )


def build_all_reports(events: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Build the four reports as one long-format table of `report`, `ano`, `label` and `value`."""
    severe_share = severe_share_by_year(events, years)
    severity_counts = severe_share.selectExpr(
        "ano", "stack(2, 'grave', grave, 'nao grave', nao_grave) (label, value)"
    )
    reports = {
        "volume": annual_volume(events).toDF("ano", "value"),
        "gravidade": severity_counts.filter("value IS NOT NULL"),
        "percentual_grave": severe_share.selectExpr("ano", "percentual_grave AS value"),
        "conduta": conduct_counts(events, years).toDF("ano", "label", "value"),
    }
    return union_with_source(reports, "report").select(
        "report", "ano", "label", "value"
    )


def compare_reports(
    old_df: DataFrame, new_df: DataFrame, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compare `build_all_reports` for two event tables; values missing on one side are null."""
    sides = {"old": build_all_reports(checkpoint(preaggregate_events(old_df)), years)}
    sides["new"] = build_all_reports(checkpoint(preaggregate_events(new_df)), years)
    agg_exprs = (
        expr(f"max(if(side = '{side}', value, NULL)) AS {side}_value") for side in sides
    )
    return (
        union_with_source(sides, "side")
        .groupBy("report", "ano", "label")
        .agg(*agg_exprs)
    )


def change_drivers(raw: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Decompose the year-over-year change in the severe percentage by the values of each factor.

    Only the first item of a multi-valued field is used. `mix_effect` comes from the value's share
    of rows and `rate_effect` from its own severe percentage (Kitagawa, 1955); within each factor,
    they sum to the total change. Both are null if either year has no rows.
    """
    keyed = raw.filter(null_if_missing(KEY).isNotNull())
    selected = keyed.select(
        suspect_key(), "dt_notificacao", "ds_encerramento_grave", *FACTORS
    )
    stack_args = ", ".join(f"'{name}', lower(get({name}, 0))" for name in FACTORS)
    counts = checkpoint(
        _weighted_events_in_years(
            get_typed_rows(selected, FACTORS), (years[0] - 1, years[1])
        )
        .withColumn("severe", is_severe())
        .selectExpr(
            "ano", "severe", f"stack({len(FACTORS)}, {stack_args}) AS (factor, value)"
        )
        .groupBy("ano", "factor", "value")
        .agg(*case_counts())
    )
    count_cols = ("casos", "graves", "casos_before", "graves_before")
    stack_sql = "stack(2, ano, casos, graves, 0L, 0L, ano + 1, 0L, 0L, casos, graves)"
    yoy_counts = (
        counts.selectExpr(
            "factor", "value", f"{stack_sql} AS (ano, {', '.join(count_cols)})"
        )
        .filter(col("ano").between(*years))
        .groupBy(struct("ano", "factor").alias("whole"), "value")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    totals = {"now": F.sum("casos"), "before": F.sum("casos_before")}
    weights_and_rates = with_group_totals(
        yoy_counts, "whole", "value", **totals
    ).selectExpr(
        "*",
        "try_divide(casos, now) AS w1",
        "try_divide(casos_before, before) AS w0",
        "try_divide(100 * graves, casos) AS r1",
        "try_divide(100 * graves_before, casos_before) AS r0",
    )
    return weights_and_rates.selectExpr(
        "whole.*",
        "value",
        *count_cols,
        "(w1 - w0) * (coalesce(r1, r0) + coalesce(r0, r1)) / 2 AS mix_effect",
        "coalesce(r1 - r0, 0) * (w1 + w0) / 2 AS rate_effect",
    )


def _with_year_and_weights(events: DataFrame) -> DataFrame:
    """Add the notification year, plus `n_rows` and `n_keyed` weights if not pre-aggregated."""
    weights = (
        ()
        if "n_rows" in events.columns
        else ("1 AS n_rows", f"nvl2({KEY}, 1, 0) AS n_keyed")
    )
    return events.selectExpr("*", "year(dt_notificacao) AS ano", *weights)


def _weighted_events_in_years(events: DataFrame, years: Years) -> DataFrame:
    return _with_year_and_weights(events.filter(within_years("dt_notificacao", *years)))
