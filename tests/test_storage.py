"""Test catalog tables, entity models, merges and local table conversion."""

import json
from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from casebook.operators.entities import EntityModel, InvalidModelError, Relationship
from casebook.plans import storage
from casebook.register import updates
from casebook.register.reshape import EVENTS_BY_YEAR
from casebook.register.schema import KEY, MODEL
from casebook.sources import workspace
from casebook.sources.catalog import (
    ensure_database,
    list_committed_batches,
    read_batches,
)
from casebook.sources.local import TooManyRowsError, from_local, to_local
from casebook.sources.paths import glob_paths
from casebook.sources.workspace import get_shared_folder, staged
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    is_corrupt_key,
    present,
    read_rows,
    reopen_database,
    rows,
    sample_dir,
)


def make_model_json(*entities, **extra_fields) -> str:
    return json.dumps(
        {
            "entities": [{"name": n, "attributes": a} for n, a in entities],
            **extra_fields,
        }
    )


def test_table_is_created_once_and_can_be_overwritten_with_any_schema(spark, tmp_path):
    database = ensure_database(
        spark, "spaced", str(tmp_path / "it's a 100% folder"), "orc"
    )
    database.overwrite_table("t", spark.range(2))
    database.create_table("t", MODEL.entities["vacina"])
    assert_same_rows(database.read_table("t"), [(0,), (1,)])

    database.overwrite_table("t", spark.sql("SELECT 'x' AS other"))
    spark.range(1).createOrReplaceTempView("not_a_table")
    assert rows(database.read_table("t")) == [("x",)]
    assert database.list_tables() == ["t"]
    assert [path.name for path in tmp_path.iterdir()] == ["it's a 100% folder"]


def test_write_batch_overwrites_existing_batch(spark, database):
    schema = spark.range(1).schema
    database.create_table("t", schema, batched=True)
    for batch_id, size in [(1, 5), (2, 1), (1, 2)]:
        database.write_batch("t", batch_id, spark.range(size))
    assert_same_rows(database.read_table("t"), [(0,), (0,), (1,)])
    assert list_committed_batches(spark, database.folder("t")) == [1, 2]
    assert (
        read_batches(spark, database.folder("t"), [1], schema, "parquet").count() == 2
    )


def test_failed_overwrite_preserves_existing_rows(spark, database):
    database.overwrite_table("t", spark.range(3))
    with pytest.raises(PySparkException):
        database.overwrite_table(
            "t", database.read_table("t").where("assert_true(id < 2) IS NULL")
        )
    # Simulate the files left by a run that was killed before it could commit or clean up.
    spark.range(9).write.parquet(database.folder("_versions/000000007_killed/t"))
    database = reopen_database(database)
    database.overwrite_table("t", database.read_table("t").selectExpr("id * 2 AS id"))
    assert_same_rows(reopen_database(database).read_table("t"), [(0,), (2,), (4,)])
    assert [folder.split("/")[-2][:9] for folder in database.superseded_folders()] == [
        "000000001"
    ]


def test_managed_table_is_never_dropped(spark, database):
    spark.range(2).write.saveAsTable(database.qualified("t"))
    with pytest.raises(ValueError, match="managed table"):
        database.overwrite_table("t", spark.range(3))
    assert database.reopen().read_table("t").count() == 2


def test_staged_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(spark.range(5)) as staged_df:
        file = staged_df.inputFiles()[0].replace("file://", "file:")
        assert file.startswith(get_shared_folder(spark)) and staged_df.count() == 5
    assert glob_paths(spark, file) == []


def test_local_warehouse_fallback_requires_local_mode(monkeypatch):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/house"}, sparkContext=context
    )
    monkeypatch.setattr(workspace, "qualified_path", lambda _, path: path)
    context.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    context.master = "local[2]"
    assert get_shared_folder(session).startswith("file:/house/")


def test_model_json_is_parsed_into_schemas_and_relationships():
    attributes = [
        {"name": "Id", "type": "int", "pk": True},
        {"name": "1st", "type": "date", "pk": 1},
    ]
    relationships = [{"from": "A", "to": "B", "cardinality": "1:N"}, "not a link"]
    model = EntityModel.from_json(
        make_model_json(("A", attributes), relationships=relationships)
    )
    assert model.entities["a"].simpleString() == "struct<Id:int,1st:date>"
    assert [bool(field.metadata) for field in model.entities["a"]] == [True, False]
    assert model.relationships == (Relationship("a", "b", "1:N"),)


@pytest.mark.parametrize(
    "text",
    [
        '{"entities": [',
        "[]",
        make_model_json(),
        make_model_json(("a", [])),
        make_model_json(("a b", [{"name": "x", "type": "int"}])),
        make_model_json(("a", [{"name": "x\n", "type": "int"}])),
        make_model_json(("a", [{"name": "x", "type": "INT"}])),
        make_model_json(("a", [{"name": "x", "type": ["int"]}])),
        make_model_json(
            ("a", [{"name": "x", "type": "int"}, {"name": "X", "type": "int"}])
        ),
        make_model_json(
            ("a", [{"name": "x", "type": "int"}]), ("A", [{"name": "x", "type": "int"}])
        ),
    ],
)
def test_invalid_model_json_is_rejected(text):
    with pytest.raises(InvalidModelError):
        EntityModel.from_json(text)


def test_create_model_tables_lists_catalog_columns_and_preserves_rows(
    spark, tmp_path, caplog
):
    data_dir, expected = sample_dir("sf0.001"), []
    for model in sorted(
        read_rows(data_dir, "entity_models"), key=lambda m: m["model_id"]
    )[:2]:
        for entity in json.loads(model["model_json"])["entities"]:
            expected += [
                (
                    model["model_id"],
                    entity["name"].lower(),
                    i,
                    a["name"],
                    a["type"],
                    "pk" in a,
                )
                for i, a in enumerate(entity["attributes"], start=1)
            ]
    assert_same_rows(
        storage.create_model_tables(spark, data_dir, str(tmp_path)), expected
    )
    assert caplog.text.count("is invalid") == 2

    table = f"{min(tmp_path.iterdir()).name}.evento"
    spark.sql(f"INSERT INTO {table} ({KEY}) VALUES ('N1')")
    assert_same_rows(
        storage.create_model_tables(spark, data_dir, str(tmp_path)), expected
    )
    assert spark.table(table).count() == 1


def test_previews_return_first_rows_sorted_by_all_columns(spark, data_dir):
    expected = []
    for name in MODEL.entities:
        stored_rows = [list(row.values()) for row in read_rows(data_dir, name)]
        stored_rows.sort(key=lambda row: [(value is None, value) for value in row])
        for position, row in enumerate(stored_rows[:10], start=1):
            expected.append(
                (name, position, [None if v is None else str(v) for v in row])
            )
    assert_same_rows(storage.preview_entity_tables(spark, data_dir), expected)


def test_every_year_is_stored_in_its_own_partition(spark, data_dirs, database):
    storage.year_partitioned_events(spark, data_dirs["sample"], database)
    storage.year_partitioned_events(spark, data_dirs["odd"], database)
    days = [row["dt_notificacao"] for row in read_rows(data_dirs["odd"], "evento")]
    years = [day and day.year for day in days]
    assert_same_rows(database.read_table(EVENTS_BY_YEAR).select("ano"), zip(years))
    files = reopen_database(database).read_table(EVENTS_BY_YEAR).inputFiles()
    assert len({file.split("/")[-2] for file in files}) == len(set(years))


def test_merge_is_idempotent(spark, data_dirs, database):
    odd_dir = data_dirs["odd"]
    for _ in range(2):
        storage.upsert_events(spark, odd_dir, database)
        storage.replace_vaccine_rows(spark, odd_dir, database)

    assert_matches_sql(database.read_table("evento"), "upsert_events", odd_dir)
    assert_matches_sql(database.read_table("vacina"), "replace_vaccine_rows", odd_dir)
    feed = read_rows(odd_dir, "register_updates")
    rejected = {
        tuple(u.values())
        for u in feed
        if present(u[KEY]) is None or is_corrupt_key(u[KEY])
    }
    assert_same_rows(database.read_table(updates.REJECTED_UPDATES), rejected)


def test_missing_local_values_become_null(spark):
    pdf = pd.DataFrame(
        {"text": ["a", float("nan")], "day": [None, date(21, 3, 15)], "x": [1, None]}
    )
    assert rows(from_local(spark, pdf)) == [
        ("a", None, 1.0),
        (None, date(21, 3, 15), None),
    ]


def test_to_local_is_lossless_and_raises_instead_of_truncating(spark):
    report = spark.sql(f"VALUES ({2**62 + 1}, 'nan'), (NULL, NULL)")
    assert rows(from_local(spark, to_local(report, max_rows=2))) == rows(report)
    with pytest.raises(TooManyRowsError):
        to_local(report, max_rows=1)
