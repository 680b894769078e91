"""Jobs that report on volume, severity, patients, places and case handling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casebook.operators.cleaning import drop_matching
from casebook.operators.counting import rank_by_frequency, share_by, value_counts
from casebook.plans.inputs import read, read_tables
from casebook.plans.outputs import write_table_or_view
from casebook.register import (
    catchments,
    patients,
    places,
    publication,
    timelines,
    updates,
    yearly,
)
from casebook.register.prepare import Terms, tally
from casebook.register.schema import KEY, REJECT_TERMS, REPORT_YEARS, Years
from casebook.sources.catalog import Database
from casebook.sources.workspace import checkpoint

# Default as-of date: the last day the register is assumed to cover.
LAST_DAY = date(2025, 3, 31)


def annual_volume(
    spark: SparkSession, data_dir: str, reject_terms: Terms = REJECT_TERMS
) -> DataFrame:
    """Count notifications per year.

    Reads the flat register. Rows without a valid date are counted under a null year.
    """
    return yearly.annual_volume(_count_raw_events(spark, data_dir, reject_terms))


def severity_by_year(
    spark: SparkSession,
    data_dir: str,
    years: Years = REPORT_YEARS,
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Count severe and non-severe notifications per year.

    Reads the flat register. Rows without a final classification count as non-severe, and rows
    without a notification number are excluded.
    """
    counts_df = _count_raw_events(
        spark, data_dir, reject_terms, "ds_encerramento_grave"
    )
    return yearly.severity_by_year(counts_df, years)


def severe_share_by_year(
    spark: SparkSession,
    data_dir: str,
    years: Years = REPORT_YEARS,
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Compute the percentage of severe notifications per year.

    Reads the flat register. The percentage is null for a year missing either severity class.
    """
    counts_df = _count_raw_events(
        spark, data_dir, reject_terms, "ds_encerramento_grave"
    )
    return yearly.severe_share_by_year(counts_df, years)


def conduct_by_year(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    years: Years = REPORT_YEARS,
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Count notifications by year and vaccination schedule action, and write `conduct_table`.

    Actions are derived from the data. The result has one row per year and action; `conduct_table`
    is pivoted to one column per action.
    """
    event_counts_df = _count_raw_events(spark, data_dir, reject_terms, "ds_conduta")
    conduct_counts_df = checkpoint(yearly.conduct_counts(event_counts_df, years))
    write_table_or_view(
        "conduct_table", yearly.conduct_table(conduct_counts_df), database
    )
    return yearly.densify_conduct_counts(conduct_counts_df)


def restate_yearly_reports(
    spark: SparkSession,
    data_dir: str,
    years: Years = (2021, 2025),
    reject_terms: Terms = REJECT_TERMS,
) -> DataFrame:
    """Preview how merging the update feed would change each metric in the four yearly reports.

    The stored events are read but not modified, so published and restated figures can be compared
    before the merge.
    """
    events_df, updates_df = read_tables(spark, data_dir, "evento", "register_updates")
    projected_df = events_df.select(
        KEY, "dt_notificacao", "ds_encerramento_grave", "ds_conduta"
    )
    old_df = drop_matching(projected_df, KEY, reject_terms)
    return yearly.compare_reports(
        old_df, updates.apply_event_updates(old_df, updates_df, reject_terms), years
    )


def yearly_change_drivers(
    spark: SparkSession, data_dir: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Attribute yearly changes in volume and severity to vaccines, campaigns, events and states.

    Separates mix effects (more notifications from higher-risk groups) from rate effects (worse
    outcomes within the same groups), since the two call for different responses.
    """
    return yearly.change_drivers(read(spark, data_dir, "flat_register"), years)


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reported adverse events by frequency.

    A value that lists several events counts as one category; `top_events_per_vaccine_year` counts
    individual events.
    """
    return _rank_by_frequency(read(spark, data_dir, "evento"), "ds_evento_adverso")


def diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the diagnoses by frequency.

    Events without a diagnosis form a separate category.
    """
    return _rank_by_frequency(read(spark, data_dir, "evento"), "ds_diagnostico")


def top_vaccines(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the `k` most frequently reported vaccines.

    These are counts of doses in notifications. They reflect how widely a vaccine is used and do
    not measure its risk.
    """
    ranked_df = _rank_by_frequency(read(spark, data_dir, "vacina"), "ds_imuno", k)
    return ranked_df.select("position", "ds_imuno", "casos")


def share_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of notifications by sex.

    These are shares of notifications, not population rates.
    """
    return share_by(read(spark, data_dir, "paciente"), "ds_sexo", "casos", "percentual")


def share_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of notifications by race.

    These are shares of notifications, not population rates.
    """
    return share_by(
        read(spark, data_dir, "paciente"), "ds_raca_cor", "casos", "percentual"
    )


def severity_by_prior_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe and non-severe events for patients with and without prior conditions.

    An event with no matching patient row is treated as having no prior condition.
    """
    return patients.severity_by_prior_condition(
        *read_tables(spark, data_dir, "evento", "paciente")
    )


def severity_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the age-adjusted risk of a severe event for each prior condition.

    A ratio above 1 means severe cases are more common than among patients of the same age with no
    prior condition.
    """
    return patients.severity_by_condition(read(spark, data_dir, "flat_register"))


def severity_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report case counts and the share of severe cases by age band and sex, with subtotals.

    `level` identifies each row's grouping set, which distinguishes a subtotal from an unknown age
    or sex.
    """
    return patients.severity_by_age_and_sex(
        *read_tables(spark, data_dir, "evento", "paciente")
    )


def severity_by_risk_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk of a severe event for patients inside and outside each risk group.

    Cases with an unknown flag are excluded from both sides of the comparison.
    """
    return patients.severity_by_risk_group(
        *read_tables(spark, data_dir, "evento", "paciente")
    )


def place_rollup_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report notifications per 100,000 residents at town, state and national level.

    Towns with no notifications are included, since they may be underreporting.
    """
    return places.place_rollup_rates(
        *read_tables(spark, data_dir, "localidade", "municipios")
    )


def referral_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towns into catchment areas by where most residents' out-of-town cases are reported.

    Rates by reporting town are overstated in referral centres and understated around them; rates by
    catchment area avoid this bias.
    """
    return catchments.referral_catchments(
        *read_tables(spark, data_dir, "localidade", "municipios")
    )


def monthly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in notification counts.

    The moving average and year-over-year change separate sustained trends from noise and
    seasonality.
    """
    return timelines.monthly_volume_trend(read(spark, data_dir, "evento"))


def weekly_state_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in each state's weekly case count.

    A spike has at least five cases and more than twice the mean of the preceding eight weeks.
    """
    return timelines.weekly_state_spikes(
        *read_tables(spark, data_dir, "evento", "localidade")
    )


def reporting_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of the delay in days from dose to notification, per vaccine.

    Doses dated after their notification are data errors, counted separately in `n_negative`.
    """
    return timelines.reporting_delay_quartiles(
        *read_tables(spark, data_dir, "evento", "vacina")
    )


def notification_nowcast(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Estimate each recent day's final case count from the notifications received so far.

    Reporting lag makes raw counts always appear to drop over the most recent days.
    """
    return timelines.notification_nowcast(read(spark, data_dir, "evento"), as_of)


def nowcast_backtest(
    spark: SparkSession, data_dir: str, years: Years = REPORT_YEARS
) -> DataFrame:
    """Backtest the nowcast of the trailing two weeks' final counts as of each historical date.

    Each estimate uses only the data available on that date and is paired with the actual final
    count, which indicates how reliable current estimates are.
    """
    return timelines.nowcast_backtest(read(spark, data_dir, "evento"), years)


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open cases per day, and those open for more than 60 days.

    Uses the notification and closure dates rather than the status text.
    """
    return timelines.open_case_backlog(read(spark, data_dir, "evento"))


def time_to_closure(
    spark: SparkSession, data_dir: str, as_of: date = LAST_DAY
) -> DataFrame:
    """Estimate each year's survival curve: the share of cases still open by days elapsed.

    A simple mean over closed cases would be biased low for recent years, whose slow cases are still
    open (right-censored) at `as_of`.
    """
    return timelines.time_to_closure(read(spark, data_dir, "evento"), as_of)


def severity_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the initial and final severity classifications, per year.

    The reports use the final classification. Cohen's `kappa` indicates how well the initial one
    works as a proxy while a case is open.
    """
    return timelines.severity_agreement(read(spark, data_dir, "evento"))


def month_end_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct month-end snapshots of closed and severe case counts from the update feed.

    Shows how later corrections, reopenings and withdrawals have changed the figures.
    """
    return updates.month_end_status(read(spark, data_dir, "register_updates"))


def publishable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notifications by year, place, sex and age, generalising groups too small to publish.

    For groups with fewer than five distinct notifications, town, age band, sex, state and year are
    suppressed in that order until the group is large enough.
    """
    return publication.publishable_counts(read(spark, data_dir, "flat_register"))


def _count_raw_events(
    spark: SparkSession, data_dir: str, reject_terms: Terms, *columns: str
) -> DataFrame:
    raw_df = read(spark, data_dir, "flat_register")
    return tally(raw_df, ["dt_notificacao", *columns], reject_terms=reject_terms)


def _rank_by_frequency(df: DataFrame, column: str, k: int | None = None) -> DataFrame:
    counts_df = value_counts(df, column, drop_null=False, name="casos")
    return rank_by_frequency(counts_df, column, "casos", k)
