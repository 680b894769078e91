"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pyarrow as pa

from casebook.functions import kernels
from casebook.operators import sketches
from casebook.plans import quality
from casebook.register.schema import COLUMNS, KEY
from tests.support import (
    cleaned,
    write_data_dir,
    is_corrupt_key,
    present,
    read_rows,
    rows,
    cast_cell,
)


def test_approx_distinct_counts_per_year(spark, data_dir):
    values = {(column, "all"): [] for column in COLUMNS}
    for row in read_rows(data_dir, "flat_register"):
        if not is_corrupt_key(row[KEY]):
            day = cast_cell("dt_notificacao", row["dt_notificacao"])
            for column, cell in row.items():
                for period in ("all", str(day.year) if day else "unknown"):
                    values.setdefault((column, period), []).extend(
                        filter(present, [cell])
                    )

    result = rows(quality.approx_distinct_profile(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(values)
    for column, period, n_non_null, estimate in result:
        n_distinct = len(set(map(cleaned, set(values[column, period]))))
        assert n_non_null == len(values[column, period])
        assert abs(estimate - n_distinct) <= 0.05 * n_distinct


def test_estimates_do_not_depend_on_dedup_cache_size(spark, settings, monkeypatch):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    df = spark.range(0, 600, 1, 1).selectExpr(
        "string(id % 2) AS half", "string(id % 30) AS a", "a AS b", "string(NULL) AS c"
    )
    expected = [
        (column, half, *((0, 0) if column == "c" else counts))
        for column in "abc"
        for half, counts in (("0", (300, 15)), ("1", (300, 15)), ("all", (600, 30)))
    ]
    hash_counts = []
    for cache_size in (1, 1 << 20):
        monkeypatch.setattr(sketches, "REMEMBERED_VALUES", cache_size)
        hashed_df = sketches.hash_cleaned_cells(df, [*"abc"], {"half": kernels.cleaned})
        assert (
            sorted(rows(sketches.approx_distinct(hashed_df, [*"abc"], "half")))
            == expected
        )
        hash_counts.append(hashed_df.selectExpr("sum(size(hashes))").first()[0])
    assert hash_counts[0] > hash_counts[1] == 60


def test_extracts_year_only_from_valid_dates():
    year_by_date = {
        "29/02/2020": "2020",
        "01/01/0021": "21",
        "10/10/1582": "1582",
        "３1122021": "2021",
    }
    invalid_dates = [
        "29/02/1900",
        "01/01/0000",
        "1/1/2021",
        " 1012021",
        "01012_21",
        "2021-01-31",
        "",
    ]
    actual = kernels.years(pa.array([*year_by_date, *invalid_dates])).to_pylist()
    assert actual == [*year_by_date.values(), *[None] * len(invalid_dates)]


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    result = rows(quality.approx_numeric_quartiles(spark, data_dir))
    assert len(result) == 9
    for column, percentile, n_values, value in result:
        records = read_rows(
            data_dir, "evento" if column == "ds_dia_duracao_ea" else "paciente"
        )
        values = [row[column] for row in records if row[column] is not None]
        assert n_values == len(values) and value in (values or [None])
        assert 100 * sum(v < value for v in values) <= (percentile + 1) * n_values
        assert 100 * sum(v <= value for v in values) >= (percentile - 1) * n_values


def test_finds_frequent_lots_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, data_dirs
):
    lot_counts = {"hot": 33_000, "common": 200, "rare": 99} | dict.fromkeys(
        map(str, range(66_701)), 1
    )
    doses = [
        {"ds_lote_imuno": lot} for lot in Counter(lot_counts | {None: 500}).elements()
    ]
    result = rows(
        quality.approx_frequent_lots(spark, write_data_dir(tmp_path, vacina=doses))
    )
    assert {lot for lot, _, _ in result} == {"hot", "common"}
    assert all(
        abs(n - lot_counts[lot]) <= 20 and total == 100_000 for lot, n, total in result
    )
    assert quality.approx_frequent_lots(spark, data_dirs["empty"]).isEmpty()


def test_audit_sample_covers_every_stratum(spark, data_dir):
    events_by_key = defaultdict(list)
    for row in read_rows(data_dir, "evento"):
        events_by_key[row[KEY]].append(row)
    strata = {
        key: (
            min(
                (e["dt_notificacao"].year for e in events if e["dt_notificacao"]),
                default=None,
            ),
            any("sim" in (e["ds_encerramento_grave"] or "").lower() for e in events),
        )
        for key, events in events_by_key.items()
        if key is not None
    }
    sizes = Counter(strata.values())
    sample = rows(quality.stratified_audit_sample(spark, data_dir))
    assert all(row[1:] == (*strata[row[0]], sizes[strata[row[0]]]) for row in sample)
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        s: math.ceil(n / 20) for s, n in sizes.items()
    }
