"""Files that tasks open by themselves, in the store that Spark's own readers would use.

Python tasks have no Hadoop file systems, so paths are opened with Arrow.  It knows S3 as ``s3://`` only and
not the session's settings, which are handed to it here.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import SparkSession

S3_SETTINGS = {
    "fs.s3a.access.key": "access_key", "fs.s3a.secret.key": "secret_key", "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint": "endpoint_override", "fs.s3a.endpoint.region": "region",
}


@lru_cache(maxsize=4)
def _s3(options: tuple[tuple[str, object], ...]) -> fs.FileSystem:
    return fs.S3FileSystem(**dict(options))


@dataclass(frozen=True)
class Stores:
    """How to open paths from a task; made by ``session_stores`` and sent along with the task."""

    s3_options: tuple[tuple[str, object], ...] = ()

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """The file system and path of a URI or a plain absolute path."""
        scheme, _, rest = uri.partition("://")
        if rest and scheme in ("s3", "s3a", "s3n"):
            return _s3(self.s3_options), rest
        if uri.startswith("file:"):
            uri = "/" + uri.removeprefix("file:").lstrip("/")
        return fs.FileSystem.from_uri(uri)

    def publish(self, uri: str, write: Callable[[BinaryIO], object]) -> None:
        """Write a file under a name of its own, then move it in place: a repeated task replaces it whole."""
        store, path = self.locate(uri)
        draft = f"{path}.{uuid.uuid4().hex}"
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(draft) as out:
            write(out)
        store.move(draft, path)


def session_stores(spark: SparkSession) -> Stores:
    """The stores with the endpoint and keys that the session's ``s3a://`` paths use.

    Without keys, Arrow looks for credentials where the S3 tools do.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    options = {name: value for setting, name in S3_SETTINGS.items() if (value := conf.get(setting))}
    if endpoint := options.get("endpoint_override"):
        if "://" in endpoint:
            options["scheme"], options["endpoint_override"] = endpoint.split("://", 1)
        elif conf.get("fs.s3a.connection.ssl.enabled") == "false":
            options["scheme"] = "http"
        options["force_virtual_addressing"] = conf.get("fs.s3a.path.style.access") != "true"
    return Stores(tuple(sorted(options.items())))
