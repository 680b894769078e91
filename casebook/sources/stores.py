"""Access the session's storage from Python tasks, which cannot use Hadoop file systems.

The session's Hadoop configuration is serialized with each task, as for Spark's own readers, and
configures the matching PyArrow file system. Unset options fall back to the executor's environment.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A options to their PyArrow equivalents.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_USES_TLS = "connection.ssl.enabled"

_USED_SETTINGS = (
    rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join([*_S3_OPTIONS, _S3_USES_TLS])})$",
    r"^fs\.azure\.account\.key\.",
    r"^fs\.viewfs\.mounttable\.",
    r"^dfs\.",
)


@dataclass(frozen=True)
class Stores:
    """Hadoop settings for storage endpoints and credentials."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "Stores":
        """Capture the storage settings that Spark's readers would use in this session."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        return cls(dict(hadoop_conf.getValByRegex("|".join(_USED_SETTINGS))))

    def locate(self, location: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified Hadoop path to a PyArrow file system and the path within it."""
        scheme, host, path = re.fullmatch(
            r"(?s)([^:/]+):(?://([^/]*))?(.*)", location
        ).groups("")
        match scheme:
            case "file":
                return fs.LocalFileSystem(), path
            case "viewfs":
                return self.locate(self._mounted(host or "default", path))
            case "hdfs":
                name_node = f"hdfs://{host}" if host else "default"
                return (
                    fs.HadoopFileSystem(name_node, 0, extra_conf=dict(self.settings)),
                    path,
                )
            case "s3" | "s3a" | "s3n":
                return self._bucket(host), host + path
            case "abfs" | "abfss":
                container, _, account = host.partition("@")
                key = self.settings.get(f"fs.azure.account.key.{account}")
                return (
                    fs.AzureFileSystem(account.split(".")[0], account_key=key),
                    container + path,
                )
        return fs.FileSystem.from_uri(location)

    def _mounted(self, mount_table: str, path: str) -> str:
        """Resolve a ViewFS path using the longest matching prefix in the mount table."""
        mounts = self._under(f"fs.viewfs.mounttable.{mount_table}.")
        prefix = path
        while prefix and f"link.{prefix}" not in mounts:
            prefix = prefix.rpartition("/")[0]
        target = mounts.get(f"link.{prefix}" if prefix else "linkFallback")
        if target is None:
            raise FileNotFoundError(
                f"The mount table {mount_table} has no link for {path}"
            )
        return target.removesuffix("/") + path.removeprefix(prefix)

    def _bucket(self, name: str) -> fs.FileSystem:
        conf = self._under("fs.s3a.") | self._under(f"fs.s3a.bucket.{name}.")
        options = {
            arrow_key: conf[key]
            for key, arrow_key in _S3_OPTIONS.items()
            if conf.get(key)
        }
        scheme = "http" if conf.get(_S3_USES_TLS) == "false" else "https"
        return fs.S3FileSystem(scheme=scheme, **options)

    def _under(self, prefix: str) -> dict[str, str]:
        items = self.settings.items()
        return {
            key.removeprefix(prefix): value
            for key, value in items
            if key.startswith(prefix)
        }
