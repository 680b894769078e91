"""Test that tasks access storage using the session config. All credentials and hosts are fake."""

import hashlib

import pytest
from pyarrow import fs

from casebook.sources import deliveries
from casebook.sources.stores import Stores
from tests.support import rows, make_zip_archive


def make_stores(spark, settings: dict[str, str]) -> Stores:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return Stores.of(session)


@pytest.fixture
def unconnected(monkeypatch) -> None:
    """Stub the remote file system constructors to return their arguments instead of connecting."""
    for name in ("S3FileSystem", "AzureFileSystem", "HadoopFileSystem"):
        monkeypatch.setattr(fs, name, lambda *args, **kwargs: (*args, kwargs))


def test_large_archive_is_read_through_session_scoped_viewfs_mount(spark, tmp_path):
    payload = make_zip_archive({"m": b"a\n1\n2\n"})
    (tmp_path / "large 100%.zip").write_bytes(payload)
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.depot.link./inbox", f"file://{tmp_path}")
    deliveries_df = deliveries.read_folder_deliveries(
        session, "viewfs://depot/inbox", "id", "*", 10
    )

    assert rows(deliveries_df.select("payload")) == [(None,)]
    assert sorted(
        rows(deliveries.read_records(deliveries_df, ["a"], "m").select("a"))
    ) == [("1",), ("2",)]
    assert rows(deliveries.list_archive_members(deliveries_df).select("member")) == [
        ("m",)
    ]
    digests = deliveries_df.select(deliveries.content_digest(deliveries_df))
    assert rows(digests) == [(hashlib.sha256(payload).digest(),)]


def test_viewfs_resolves_longest_matching_link_or_fallback():
    links = {"link./a": "file:/one/", "link./a/b": "file:///two"}
    settings = {
        f"fs.viewfs.mounttable.default.{name}": target for name, target in links.items()
    }
    with pytest.raises(FileNotFoundError):
        Stores(settings).locate("viewfs:/ab/x")
    stores = Stores(
        settings | {"fs.viewfs.mounttable.default.linkFallback": "file:/rest"}
    )
    paths = [stores.locate(f"viewfs:{path}")[1] for path in ("/a/x", "/a/b/x", "/ab/x")]
    assert paths == ["/one/x", "/two/x", "/rest/ab/x"]


def test_s3_bucket_settings_override_global_settings(spark, unconnected):
    global_settings = {"fs.s3a.access.key": "anyone", "fs.s3a.secret.key": "sesame"}
    bucket_settings = {
        "fs.s3a.bucket.in.box.access.key": "clerk",
        "fs.s3a.bucket.in.box.endpoint": "s3.test",
    }
    stores = make_stores(spark, global_settings | bucket_settings)
    (options,), path = stores.locate("s3a://in.box/a b%20.zip")
    assert path == "in.box/a b%20.zip"
    assert options == {
        "scheme": "https",
        "access_key": "clerk",
        "secret_key": "sesame",
        "endpoint_override": "s3.test",
    }
    (options,), _ = stores.locate("s3a://other/a.zip")
    assert options["access_key"] == "anyone"
    assert "sesame" not in repr(stores)


def test_azure_accounts_and_hdfs_nameservices_use_session_settings(spark, unconnected):
    stores = make_stores(spark, {"fs.azure.account.key.depot.dfs.test": "sesame"})
    result = stores.locate("abfss://inbox@depot.dfs.test/a.zip")
    assert result == (("depot", {"account_key": "sesame"}), "inbox/a.zip")

    stores = make_stores(spark, {"dfs.nameservices": "main"})
    (name_node, _, options), path = stores.locate("hdfs://main/a.zip")
    assert (name_node, path) == ("hdfs://main", "/a.zip")
    assert options["extra_conf"]["dfs.nameservices"] == "main"
