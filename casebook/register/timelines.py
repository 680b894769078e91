"""Time series reports on the register: trends, spikes, reporting delays and case processing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    desc,
    expr,
    lag,
    lit,
    product,
    try_divide,
    unix_date,
    weekday,
)

from casebook.functions.measures import percent, within_years
from casebook.functions.text import normalize_label
from casebook.operators.counting import count_by
from casebook.operators.integrity import union_by_name
from casebook.operators.quantiles import QUARTILES
from casebook.register.cases import aggregate_cases, is_severe, join_cases
from casebook.register.schema import KEY, REPORT_YEARS, Years


def monthly_volume_trend(evento: DataFrame, years: Years = REPORT_YEARS) -> DataFrame:
    """Return monthly volume, three-month moving average, year-over-year change and running sum."""
    start, end = years
    events = evento.filter(within_years("dt_notificacao", start - 1, end))
    calendar = _build_date_spine(
        evento.sparkSession, date(start - 1, 1, 1), date(end, 12, 1), "MONTH"
    )
    months = union_by_name(
        [
            events.selectExpr(
                "trunc(dt_notificacao, 'month') AS dia", "true AS is_event"
            ),
            calendar,
        ]
    )
    # These unpartitioned windows only process one row per month of the report.
    window = Window.orderBy("dia")
    prior_year_count = lag("casos", 12).over(window)
    return (
        count_by(months, ["dia"], "is_event", "casos")
        .withColumn("moving_mean", avg("casos").over(window.rowsBetween(-2, 0)))
        .withColumn(
            "change_percent", percent(col("casos") - prior_year_count, prior_year_count)
        )
        .filter(f"year(dia) >= {start}")
        .withColumn("running_total", F.sum("casos").over(window))
        .withColumnRenamed("dia", "mes")
    )


def weekly_state_spikes(
    evento: DataFrame,
    localidade: DataFrame,
    baseline_weeks: int = 8,
    min_cases: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Count weekly cases per state and flag spikes above `factor` times the trailing average."""
    state_col = "no_estado_notificacao"
    state_cases = join_cases(localidade.select(KEY, state_col).dropna(), evento)
    weeks = state_cases.selectExpr(
        state_col, "trunc(notified, 'week') AS week_start"
    ).dropna()
    state_window = Window.partitionBy(state_col).orderBy(unix_date("week_start"))
    trailing_sum = F.sum("casos").over(
        state_window.rangeBetween(-7 * baseline_weeks, -1)
    )
    return (
        count_by(weeks, weeks.columns, name="casos")
        .withColumn("baseline", coalesce(trailing_sum, lit(0)) / baseline_weeks)
        .withColumn(
            "is_spike", expr(f"casos >= {min_cases} AND casos > {factor} * baseline")
        )
    )


def reporting_delay_quartiles(evento: DataFrame, vacina: DataFrame) -> DataFrame:
    """Compute exact quartiles of the days from dose to first notification for each vaccine.

    Doses are pre-aggregated by delay, so the memory used by `percentile` is bounded by the number
    of distinct delays.
    """
    doses = join_cases(vacina.select(KEY, "ds_imuno", "dt_aplicacao_imuno"), evento)
    delays = doses.selectExpr(
        "ds_imuno", "datediff(notified, dt_aplicacao_imuno) AS delay"
    )
    probs = ", ".join(map(str, QUARTILES.values()))
    return (
        count_by(delays.filter("delay IS NOT NULL"), delays.columns)
        .groupBy("ds_imuno")
        .agg(
            expr("sum(if(delay >= 0, n_rows, 0)) AS n_doses"),
            expr("sum(if(delay < 0, n_rows, 0)) AS n_negative"),
            expr(
                f"percentile(if(delay >= 0, delay, NULL), array({probs}), n_rows) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)", *(f"found[{i}] AS {q}" for i, q in enumerate(QUARTILES))
        )
    )


def notification_nowcast(evento: DataFrame, as_of: date, days: int = 365) -> DataFrame:
    """Return the cases received by `as_of` and the expected total for each of the last `days` days.

    `completeness` is the proportion of cases received within the time elapsed since that day.
    Recent days are right-truncated (long delays cannot have been observed yet), so it is estimated
    from the reverse-time hazards of the reporting delay (Lawless, 1994).
    """
    case_lags = (
        aggregate_cases(evento)
        .filter(f"received BETWEEN notified AND DATE'{as_of}'")
        .selectExpr(
            "datediff(received, notified) delay",
            f"datediff(DATE'{as_of}', notified) age",
        )
        .filter(f"age < {days}")
        .selectExpr("stack(2, delay, 1, 0, age, 0, 1) AS (lag, arrived, casos)")
    )
    spine = evento.sparkSession.range(0, days, 1, 1).selectExpr(
        "int(id) lag", "0 arrived", "0 casos"
    )
    counts = (
        union_by_name([case_lags, spine])
        .groupBy("lag")
        .sum("arrived", "casos")
        .toDF(*spine.columns)
    )
    # These unpartitioned windows only process one row per day of the report.
    at_risk_sql = "sum(arrived - casos) OVER (ORDER BY lag) + casos"
    tail_window = Window.orderBy(desc("lag")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn(
            "sooner", expr(f"1 - coalesce(try_divide(arrived, {at_risk_sql}), 0)")
        )
        .withColumn(
            "completeness", coalesce(product("sooner").over(tail_window), lit(1.0))
        )
        .selectExpr(
            f"date_sub(DATE'{as_of}', lag) AS dia",
            "casos",
            "completeness",
            "try_divide(casos, completeness) AS expected_casos",
        )
    )


def nowcast_backtest(
    evento: DataFrame,
    years: Years = REPORT_YEARS,
    recent_days: int = 14,
    days: int = 365,
) -> DataFrame:
    """Return the known, final and estimated case counts of recent days for every as-of date.

    As in the nowcast, completeness comes from the reverse-time hazards of delays under `days`,
    here using all cases received by the as-of date. A single day with few cases is a poor
    predictor of its own final count, so unreported cases are estimated from a day-of-week
    baseline scaled to recent volume.
    """
    start = date(years[0], 1, 1)
    end = date(years[1], 12, 31)
    arrivals = (
        aggregate_cases(evento)
        .filter("received >= notified")
        .selectExpr(
            "notified AS dia",
            f"least(datediff(received, notified), {days}) AS lag",
            "1 AS arrived",
        )
    )
    calendar = _build_date_spine(
        evento.sparkSession, start - timedelta(days), end, "DAY"
    )
    grid = calendar.selectExpr(
        "dia", f"explode(sequence(0, {days})) AS lag", "0 AS arrived"
    )
    counts = (
        union_by_name([arrivals, grid])
        .groupBy("dia", "lag")
        .agg(F.sum("arrived").alias("arrived"))
    )

    # From here on there is one row per day and lag, regardless of the number of cases.
    day_window = Window.partitionBy("dia")
    as_of_window = Window.partitionBy("as_of")
    lag_window = Window.partitionBy("lag").orderBy("dia")
    tail_window = as_of_window.orderBy(desc("lag")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    hazard = try_divide(
        F.sum("arrived").over(lag_window), F.sum("n_known").over(lag_window)
    )
    dow_window = Window.partitionBy("as_of", weekday("dia"))
    baseline = try_divide(
        F.sum("n_known").over(dow_window), F.sum("completeness").over(dow_window)
    )
    scale = try_divide(
        F.sum("n_known").over(as_of_window), F.sum("due").over(as_of_window)
    )
    return (
        counts.withColumn("n_known", F.sum("arrived").over(day_window.orderBy("lag")))
        .withColumn("n_final", F.sum("arrived").over(day_window))
        .withColumn("as_of", date_add("dia", "lag"))
        .filter(f"lag < {days} AND as_of <= DATE'{end}'")
        .withColumn("sooner", 1 - coalesce(hazard, lit(0)))
        .filter(f"as_of >= DATE'{start}'")
        .withColumn(
            "completeness", coalesce(product("sooner").over(tail_window), lit(1.0))
        )
        .withColumn("usual", baseline)
        .withColumn("due", expr("usual * completeness"))
        .filter(f"lag < {recent_days}")
        .withColumn("missing", coalesce(expr("usual - due") * scale, lit(0)))
        .selectExpr(
            "as_of", "dia", "n_known", "n_final", "n_known + missing AS estimate"
        )
    )


def open_case_backlog(
    evento: DataFrame, years: Years = REPORT_YEARS, overdue_after_days: int = 60
) -> DataFrame:
    """Return daily counts of opened, closed, still open and overdue cases.

    Each case contributes at most four deltas to the running totals, however long it stays open.
    """
    start = date(years[0], 1, 1)
    end = date(years[1], 12, 31)
    day_before_start = start - timedelta(days=1)
    deltas = (
        _get_cases_with_valid_dates(evento)
        .withColumn("due", date_add("notified", overdue_after_days + 1))
        .selectExpr("""stack(4,
                notified, 1, 0, 0,
                closed, 0, 1, 0,
                due, 0, 0, 1,
                nvl2(closed, greatest(closed, due), NULL), 0, 0, -1
            ) AS (dia, n_opened, n_closed, overdue_change)""")
        .filter(f"dia <= DATE'{end}'")
        .withColumn("dia", expr(f"greatest(dia, DATE'{day_before_start}')"))
    )
    daily_deltas = (
        union_by_name(
            [deltas, _build_date_spine(evento.sparkSession, start, end, "DAY")]
        )
        .groupBy("dia")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in deltas.columns[1:]
            )
        )
    )
    # The unpartitioned window only processes one row per report day, plus one for all earlier days.
    return daily_deltas.selectExpr(
        "dia",
        "n_opened",
        "n_closed",
        "sum(n_opened - n_closed) OVER (ORDER BY dia) AS n_open",
        "sum(overdue_change) OVER (ORDER BY dia) AS n_overdue",
    ).filter(f"dia > DATE'{day_before_start}'")


def time_to_closure(
    evento: DataFrame, as_of: date, years: Years = REPORT_YEARS
) -> DataFrame:
    """Compute Kaplan-Meier curves by notification year, censoring cases still open at `as_of`."""
    durations = (
        _get_cases_with_valid_dates(evento)
        .filter(within_years("notified", *years))
        .selectExpr(
            "year(notified) AS ano",
            f"datediff(least(closed, DATE'{as_of}'), notified) AS dias",
            f"closed <= DATE'{as_of}' AS is_closed",
        )
        .groupBy("ano", "dias")
        .agg(expr("count(*) AS n_ended"), expr("count_if(is_closed) AS n_closed"))
    )
    window = Window.partitionBy("ano")
    survival = product(expr("1 - n_closed / n_at_risk")).over(window.orderBy("dias"))
    return (
        durations.withColumn(
            "n_at_risk", F.sum("n_ended").over(window.orderBy(desc("dias")))
        )
        .filter("n_closed > 0")
        .select("ano", "dias", "n_at_risk", "n_closed", survival.alias("still_open"))
    )


def severity_agreement(evento: DataFrame) -> DataFrame:
    """Compute yearly agreement and Cohen's kappa between initial and closing severity."""
    ratings = (
        evento.filter("ds_encerramento_grave IS NOT NULL")
        .select(
            expr("year(dt_notificacao) AS ano"),
            normalize_label("ds_class_gravidade_ea").alias("class"),
            is_severe().alias("severe"),
        )
        .filter("class IN ('grave', 'nao grave')")
    )
    contingency = ratings.groupBy("ano").agg(
        expr("count_if(class = 'grave' AND severe) AS n_both"),
        expr("count_if(class = 'grave' AND NOT severe) AS n_first_only"),
        expr("count_if(class != 'grave' AND severe) AS n_closure_only"),
        expr("count_if(class != 'grave' AND NOT severe) AS n_neither"),
    )
    proportions = contingency.selectExpr(
        "*",
        "n_both + n_first_only + n_closure_only + n_neither AS n",
        "(n_both + n_neither) / n AS agreement",
        "(n_both + n_first_only) / n AS p",
        "(n_both + n_closure_only) / n AS q",
        "p * q + (1 - p) * (1 - q) AS by_chance",
    )
    kappa_sql = "try_divide(agreement - by_chance, 1 - by_chance) AS kappa"
    return proportions.selectExpr(*contingency.columns, "agreement", kappa_sql)


def _get_cases_with_valid_dates(evento: DataFrame) -> DataFrame:
    """Return the cases that have a notification date and were not closed before it."""
    return aggregate_cases(evento).filter("notified <= coalesce(closed, notified)")


def _build_date_spine(
    spark: SparkSession, start: date, end: date, unit: str
) -> DataFrame:
    sequence_sql = f"sequence(DATE'{start}', DATE'{end}', INTERVAL 1 {unit})"
    return spark.sql(f"SELECT explode({sequence_sql}) AS dia")
