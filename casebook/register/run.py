"""End-to-end pipeline: load archives into entity tables, profile the data and build the reports."""

from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

from casebook.register import intake, profiles, yearly
from casebook.register.load import load_archives, read_entities
from casebook.register.prepare import Terms
from casebook.register.schema import ARCHIVE_MEMBER, REJECT_TERMS, REPORT_YEARS, Years
from casebook.sources.catalog import Database
from casebook.sources.local import to_local
from casebook.sources.workspace import checkpoint, run_concurrently


@dataclass(frozen=True)
class RunResult:
    """The four reports as pandas DataFrames (newest year first) and one long-format DataFrame."""

    volume: pd.DataFrame
    severity: pd.DataFrame
    severe_share: pd.DataFrame
    conduct: pd.DataFrame
    reports: DataFrame
    unreadable_archives: DataFrame


def run_register(
    source: intake.Source,
    database: Database,
    reject_terms: Terms = REJECT_TERMS,
    years: Years = REPORT_YEARS,
    member: str | None = ARCHIVE_MEMBER,
) -> RunResult:
    """Load a table or directory of archives into `database` and build the yearly event reports.

    Profiles of the valid rows are written to the `text_profile` and `numeric_profile` tables.
    """
    load_archives(
        source,
        database,
        reject_terms,
        member,
        numeric_profile=partial(profiles.numeric_profile, reject_terms=()),
        text_profile=partial(profiles.text_profile, reject_terms=()),
    )
    events = checkpoint(yearly.preaggregate_events(read_entities(database)["evento"]))
    volume, severe_share, conduct, reports = run_concurrently(
        database.spark,
        [
            lambda: to_local(yearly.annual_volume(events)),
            lambda: to_local(yearly.severe_share_by_year(events, years)),
            lambda: to_local(
                yearly.conduct_table(yearly.conduct_counts(events, years))
            ),
            lambda: yearly.build_all_reports(events, years),
        ],
    )
    return RunResult(
        volume=volume,
        severity=severe_share.drop(columns="percentual_grave"),
        severe_share=severe_share,
        conduct=conduct,
        reports=reports,
        unreadable_archives=intake.get_unreadable_archives(database),
    )
