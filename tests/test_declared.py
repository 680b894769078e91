"""Tests for the declared model's shared sorts and integrity checks, using synthetic rows."""

from collections import Counter

import pytest

from casebook.operators import ordering
from casebook.plans import loading
from casebook.register import declared
from casebook.register.schema import KEY, MODEL
from casebook.sources.catalog import Version
from casebook.sources.local import from_rows
from casebook.sources.workspace import checkpoint
from tests.support import assert_same_rows, write_data_dir, physical_plan


def test_child_tables_share_sorts_and_validation_reads_each_table_once(
    spark, data_dirs, database, monkeypatch
):
    sort_plans = []
    read_counts = Counter()
    original_read = Version.read

    def checkpoint_spy(df):
        sort_plans.append(physical_plan(df))
        return checkpoint(df)

    def read_spy(version, table):
        read_counts[table] += 1
        return original_read(version, table)

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(Version, "read", read_spy)
    loading.load_declared_model(spark, data_dirs["odd"], database)
    assert len(sort_plans) == 2 and not any("MapInArrow" in plan for plan in sort_plans)
    assert read_counts == dict.fromkeys(MODEL.entities, 1)


def test_child_ids_are_consecutive_across_partitions(
    spark, tmp_path, database, as_if_large
):
    records = [
        {KEY: "c", "ds_imuno": "x\uff1by", "ds_medicamento": "1: p; 2: q"},
        {KEY: "b", "ds_imuno": "NA", "co_imuno": "", "ds_medicamento": "null"},
        *[{KEY: "a", "ds_imuno": "u; v", "co_imuno": ";;"}] * 2,
        {KEY: "N.A.", "ds_imuno": " "},
        {KEY: "-", "ds_imuno": "é;"},
        {KEY: None, "ds_imuno": "w"},
        {KEY: "BELGIUM", "ds_imuno": "w"},
    ]
    input_dir = write_data_dir(tmp_path, flat_register=records)
    loaded_df = loading.load_declared_model(spark, input_dir, database)
    key_only_rows = [(key, None) for key in ("", "NA", "a", "b", "c")]
    doses = [
        ("", "e"),
        ("", None),
        ("NA", None),
        ("a", "u"),
        ("a", "v"),
        ("a", None),
        ("c", "xy"),
    ]
    drugs = [*key_only_rows[:-1], ("c", "p"), ("c", "q")]
    expected = [("evento", None, *row) for row in key_only_rows]
    for table, child_rows in zip(
        declared.CHILD_ID_COLUMNS,
        (doses, drugs, key_only_rows, key_only_rows),
        strict=True,
    ):
        expected += [
            (table, child_id, *row) for child_id, row in enumerate(child_rows, start=1)
        ]
    item_expr = "coalesce(ds_imuno, ds_medicamento)"
    assert_same_rows(
        loaded_df.selectExpr("entity", "child_id", KEY, item_expr), expected
    )
    assert_same_rows(
        database.read_table(declared.EXCLUDED_ROWS).select("fate", KEY),
        [("superseded", "a"), ("null_key", None), ("corrupt_key", "BELGIUM")],
    )
    relationships_df = database.read_table(declared.RELATIONSHIP_CHECK)
    assert_same_rows(
        relationships_df.filter("child = 'vacina'"),
        [("vacina", "1:N", 0, 0, 0, 1, 4, 0)],
    )


@pytest.mark.parametrize(
    "faulty",
    [
        {"vacina": [(1, "a"), (1, "b")], "paciente": [(1, "a"), (None, "b")]},
        {
            "evento": [(1, "a"), (2, "b"), (3, None)],
            "medicamento": [(1, "a"), (2, None)],
        },
        {"evento": [(1, "a"), (2, "b"), (3, "c"), (4, "c")]},
        {"localidade": [(1, "a"), (2, "a")], "vacina": [(1, "orphan")]},
    ],
)
def test_integrity_error_lists_every_table_with_a_violation(spark, database, faulty):
    with pytest.raises(RuntimeError, match=f"of {', '.join(sorted(faulty))} is broken"):
        with database.new_version() as version:
            for table in MODEL.entities:
                schema = f"{declared.CHILD_ID_COLUMNS.get(table, 'unused')} bigint, {KEY} string"
                records = faulty.get(table, [(1, "a"), (2, "b")])
                version.write(table, from_rows(spark, records, schema))
            declared._validate_integrity(version)
    assert not database.list_tables()
