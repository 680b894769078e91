from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from casebook.operators import joins, signatures
from casebook.sources.catalog import Database, scratch_database
from tests import odd_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def database(spark) -> Database:
    return scratch_database(spark, "test")


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings, monkeypatch) -> None:
    """Force large-table code paths on small tables: many partitions, shuffles and skew handling."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    monkeypatch.setattr(joins, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 3)
    monkeypatch.setattr(signatures, "MAX_SIGNATURES_PER_KEY", 3)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty dataset directories, each with every input table."""
    return {
        "sample": sample_dir("sf0.01"),
        "odd": odd_tables.write(tmp_path_factory.mktemp("odd")),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), keep_rows=False),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]
