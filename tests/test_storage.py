"""Paths of each scheme reach the right store; no store is contacted."""

import pickle

import pytest
from pyarrow import fs

from hazelens.sources.storage import Stores, session_stores


@pytest.mark.parametrize("uri,path", [
    ("/a/b c.parquet", "/a/b c.parquet"), ("file:/a/b", "/a/b"), ("file:///a/b", "/a/b")])
def test_local_paths(uri, path):
    store, found = Stores().locate(uri)
    assert isinstance(store, fs.LocalFileSystem) and found == path


def test_s3a_paths_use_the_session_settings(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    # Keys made up for the test.
    given = {"fs.s3a.access.key": "made-up-key", "fs.s3a.secret.key": "made-up-secret",
             "fs.s3a.endpoint": "http://store.example:9000", "fs.s3a.path.style.access": "true",
             "fs.s3a.endpoint.region": "us-east-1"}
    before = {name: conf.get(name) for name in given}
    try:
        for name, value in given.items():
            conf.set(name, value)
        stores = pickle.loads(pickle.dumps(session_stores(spark)))
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    assert dict(stores.s3_options) == {
        "access_key": "made-up-key", "secret_key": "made-up-secret", "endpoint_override": "store.example:9000",
        "scheme": "http", "force_virtual_addressing": False, "region": "us-east-1"}
    for scheme in ("s3", "s3a", "s3n"):
        store, path = stores.locate(f"{scheme}://lake/year=2025/part 0.parquet")
        assert isinstance(store, fs.S3FileSystem) and path == "lake/year=2025/part 0.parquet"


def test_publish_replaces_a_file_whole(tmp_path):
    for text in (b"first", b"second"):
        Stores().publish(f"file:{tmp_path}/new/f", lambda out: out.write(text))
    assert [p.name for p in (tmp_path / "new").iterdir()] == ["f"] and (tmp_path / "new/f").read_bytes() == b"second"
