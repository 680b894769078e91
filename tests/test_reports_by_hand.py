"""Test reports on small inputs against hand-computed results. All notifications are synthetic."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations

import pandas as pd
import pytest

from casebook.plans import quality, reports, surveillance
from casebook.plans.inputs import read
from casebook.register import timelines, yearly
from casebook.register.schema import KEY, MODEL
from tests.support import (
    assert_same_rows,
    cleaned,
    write_data_dir,
    is_corrupt_key,
    present,
    read_rows,
    rows,
    sample_dir,
    cast_cell,
)


def register(tmp_path, columns: str, records) -> str:
    return write_data_dir(
        tmp_path, flat_register=[dict(zip(columns.split(), row)) for row in records]
    )


def test_duplicate_notifications_do_not_bypass_small_group_suppression(spark, tmp_path):
    records = [(key, "Lone") for key in ("N-1", "N-1", "N1", "n.1", " N-1")]
    records += (
        [(None, "Nameless")] * 5
        + [("-", "Nameless")]
        + [(f"M{n}", "Busy") for n in range(5)]
    )
    result = reports.publishable_counts(
        spark, register(tmp_path, f"{KEY} no_municipio", records)
    )
    assert_same_rows(
        result["n_keys", "no_municipio", "casos"], [(5, "Busy", 5), (0, None, 7)]
    )


def test_published_groups_have_at_least_five_distinct_notifications(spark, data_dirs):
    keys_by_group = defaultdict(set)
    for row in read_rows(data_dirs["sample"], "flat_register"):
        columns = ("dt_notificacao", "no_estado", "ds_sexo", "nu_idade", "no_municipio")
        day, state, sex, age, municipality = (
            cast_cell(column, row[column]) for column in columns
        )
        age_band = min(age // 10 * 10, 80) if age in range(121) else None
        if (key := cleaned(present(row[KEY]))) and not is_corrupt_key(key):
            for n_keys in range(1, 6):
                keys_by_group[
                    (day and day.year, state, sex, age_band, municipality)[:n_keys]
                ].add(key)
    published = rows(
        reports.publishable_counts(spark, data_dirs["sample"]).where("n_keys > 0")
    )
    assert all(
        5 <= row[-1] <= len(keys_by_group[row[1 : 1 + row[0]]]) for row in published
    )
    assert len(published) > 500


def test_signal_ends_when_only_background_counts_change(spark, tmp_path):
    counts = {("v", "rash", "01/12/2019"): 9, ("v", "ache", "02/12/2019"): 1}
    counts |= {("w", "rash", "03/12/2019"): 1, ("w", "ache", "04/12/2019"): 9}
    counts |= {("w", "ache", "01/06/2022"): 1, ("w", "rash", "01/02/2025"): 90}
    columns = "ds_imuno ds_evento_adverso dt_notificacao"
    data_dir = register(tmp_path, columns, Counter(counts).elements())
    result = surveillance.first_signal_month(spark, data_dir).where("vaccine = 'v'")
    assert rows(result) == [("v", "rash", date(2019, 12, 1), 9, 3, 2, False)]


def test_counts_are_forward_filled_for_months_without_updates(spark, tmp_path):
    changes = [
        ("a", 1, "Aberto"),
        ("b", 1, "Aberto"),
        ("a", 4, "Encerrado"),
        ("b", 5, "Aberto"),
    ]
    feed = [
        {
            KEY: key,
            "ds_situacao_notificacao": status,
            "changed_at": datetime(2024, month, 20),
        }
        | {"update_id": update_id, "change_type": "upsert"}
        for update_id, (key, month, status) in enumerate(changes)
    ]
    result = reports.month_end_status(
        spark, write_data_dir(tmp_path, register_updates=feed)
    )
    assert_same_rows(
        result.selectExpr("month(month_end)", "casos", "encerrados"),
        [(1, 2, 0), (2, 2, 0), (3, 2, 0), (4, 2, 1), (5, 2, 1)],
    )


def test_dates_inside_lists_are_corrected(spark, tmp_path):
    cells = [
        "1: 5/3/2021; 2: 06/03/2021; 3: 07/03/0021",
        "06/03/2021; 5/3/2021",
        "5/3/2021",
    ]
    result = quality.date_corrections(
        spark, register(tmp_path, "dt_aplicacao_imuno", zip(cells))
    )
    assert_same_rows(
        result.drop("column_name"),
        [
            ("5/3/2021", None, date(2021, 3, 5), 3),
            ("07/03/0021", date(21, 3, 7), date(2021, 3, 7), 1),
        ],
    )


def test_label_drift_covers_every_year_and_the_severity_label(spark, tmp_path):
    severity_by_year = {2019: "Sim", 2020: "Sim", 2024: "Sim", 2025: "Não"}
    records = [
        (f"01/01/{year}", severity) for year, severity in severity_by_year.items()
    ]
    data_dir = register(tmp_path, "dt_notificacao ds_encerramento_grave", records)
    result = quality.label_drift(spark, data_dir)["ano", "divergence"]
    assert_same_rows(result, [(2019, None), (2020, 0.0), (2024, None), (2025, 1.0)])


def test_conduct_pivot_supports_any_number_of_labels(spark):
    counts = spark.range(10_001).selectExpr(
        "2021 ano", "lpad(id, 5, '0') ds_conduta", "id casos"
    )
    (row,) = yearly.conduct_table(counts).collect()
    assert row.asDict() == {"ano": 2021} | {f"{n:05d}": n for n in range(10_001)}


def test_frequent_event_sets_are_weighted_by_case_count(spark, tmp_path):
    counts = {"a;b;c;d": 3, "a;b;e": 2, "b;c;e;f": 1, "g": 2994}
    result = surveillance.frequent_event_sets(
        spark, register(tmp_path, "ds_evento_adverso", zip(Counter(counts).elements()))
    )
    expected = {
        ";".join(itemset): 3 for n in range(1, 5) for itemset in combinations("abcd", n)
    }
    expected |= {
        "a": 5,
        "b": 6,
        "c": 4,
        "e": 3,
        "g": 2994,
        "a;b": 5,
        "b;c": 4,
        "b;e": 3,
    }
    assert dict(rows(result["events", "casos"])) == expected


def test_quarantine_leaves_valid_rows_unchanged(spark, data_dirs, database):
    raw_rows = read_rows(data_dirs["odd"], "flat_register")
    quality.quarantine_corrupt_rows(spark, data_dirs["odd"], database)
    valid_rows = [row.values() for row in raw_rows if not is_corrupt_key(row[KEY])]
    assert_same_rows(database.read_table("kept_rows"), valid_rows)


def test_typed_register_uses_inferred_types(spark, tmp_path):
    columns = f"{KEY} nu_idade ds_sexo"
    records = [("007", "34", "NA"), ("008", "n/a", "F")]
    quality.infer_column_types(spark, register(tmp_path, columns, records))
    typed_register = spark.table("typed_register").select(columns.split())
    assert rows(typed_register) == [("007", 34, None), ("008", None, "F")]


def test_describe_tables_matches_pandas(spark, data_dir):
    expected = []
    for table in (*MODEL.entities, "municipios"):
        stored_rows = read_rows(data_dir, table)
        for position, (name, dtype) in enumerate(
            read(spark, data_dir, table).dtypes, start=1
        ):
            values = [row[name] for row in stored_rows if row[name] is not None]
            if dtype in ("int", "bigint"):
                numeric_stats = pd.Series(values, dtype=float).describe().iloc[1:]
                stats = [None] * 3 + [None if pd.isna(x) else x for x in numeric_stats]
            else:
                value_counts = Counter(map(str, sorted(values))).most_common()
                stats = [
                    len(value_counts),
                    *(value_counts or [(None, None)])[0],
                    *[None] * 7,
                ]
            expected.append(
                (table, name, position, dtype, len(stored_rows), len(values), *stats)
            )
    assert_same_rows(quality.describe_tables(spark, data_dir), expected)


def test_backtest_has_correct_counts_and_no_lookahead_bias(spark, data_dirs):
    events_df = read(spark, data_dirs["sample"], "evento")
    as_of = date(2021, 7, 20)
    cases = events_df.groupBy(KEY).agg(
        {"dt_notificacao": "min", "dt_recebimento_notificacao": "min"}
    )
    cases = cases.dropna()[
        KEY, "min(dt_notificacao)", "min(dt_recebimento_notificacao)"
    ].collect()
    future_keys = [key for key, _, arrival in cases if arrival > as_of]
    full_result, as_of_result = (
        sorted(
            rows(
                timelines.nowcast_backtest(df, (2021, 2021)).where(f"as_of = '{as_of}'")
            )
        )
        for df in (events_df, events_df.where(~events_df[KEY].isin(future_keys)))
    )
    assert [row[1] for row in full_result] == [
        as_of - timedelta(13 - n) for n in range(14)
    ]
    for _, day, n_known, n_final, estimate in full_result:
        arrivals = [
            arrival for _, notified, arrival in cases if arrival >= notified == day
        ]
        assert (n_known, n_final) == (sum(a <= as_of for a in arrivals), len(arrivals))
        assert estimate >= n_known
    assert [row[4] for row in as_of_result] == pytest.approx(
        [row[4] for row in full_result]
    )


def test_backtest_estimates_are_accurate_and_unbiased(spark):
    pdf = reports.nowcast_backtest(spark, sample_dir("sf0.1")).toArrow().to_pandas()
    errors = pdf[["estimate", "n_known"]].sub(pdf.n_final, axis=0).abs().sum()
    totals_by_lag = pdf.groupby(pdf.as_of - pdf.dia)[["estimate", "n_final"]].sum()
    assert len(pdf) == 1461 * 14 and errors.estimate < 0.4 * errors.n_known
    assert (totals_by_lag.estimate / totals_by_lag.n_final).between(0.95, 1.05).all()
