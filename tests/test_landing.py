"""Files fetched by URL and landed byte for byte."""

from __future__ import annotations

import hashlib
import io
import os
import urllib.request
from email.message import Message

from pyspark.sql import functions as F

from quarry.plans import mirror
from quarry.sources import landing
from quarry.sources.files import probe_urls


def _write(path: str, data: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)
    return f"file://{path}"


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def test_files_land_whole_and_failures_stay_alone(spark, scratch_dir):
    # Contents made up for the test; the large file takes several chunks.
    contents = {"a/x.txt": b"one", "b/x.txt": b"two", "empty": b"", "large": os.urandom(3 * landing.CHUNK_BYTES + 5)}
    urls = {_write(f"{scratch_dir}/in/{name}", data): data for name, data in contents.items()}
    missing = [f"file://{scratch_dir}/in/none", "no address"]
    table = spark.createDataFrame([(url,) for url in [*urls, *missing, *urls, None]], "url string")
    for _ in range(2):
        found = {row.url: row for row in landing.fetch_and_land_files(table, f"{scratch_dir}/out", parallelism=3).collect()}
        assert set(found) == {*urls, *missing}
        for url, data in urls.items():
            row = found[url]
            assert (row.status, row.n_bytes, row.error) == ("landed", len(data), None)
            assert row.md5_hex == hashlib.md5(data).hexdigest() and _read(row.path) == data
        for url in missing:
            row = found[url]
            assert (row.status, row.n_bytes, row.md5_hex, row.attempts) == ("failed", None, None, 1) and row.error
        assert len(os.listdir(f"{scratch_dir}/out/files")) == len(urls)


class _Answer(io.BytesIO):
    """An HTTP answer that announces ten bytes."""

    def __init__(self, data: bytes):
        super().__init__(data)
        self.headers = Message()
        self.headers["Content-Length"] = "10"


def test_a_short_body_never_replaces_a_file(monkeypatch, scratch_dir):
    path = f"{scratch_dir}/file"
    _write(path, b"before")
    answers = [b"12345", b"1", b"1234567890"]
    monkeypatch.setattr(urllib.request, "urlopen", lambda *_, **__: _Answer(answers.pop(0)))
    waits: list[float] = []
    status, *_, error = landing.land_one("http://files.example/a", path, max_tries=2, sleep=waits.append)
    assert status == "failed" and "instead of 10" in error and waits == [1] and _read(path) == b"before"
    assert landing.land_one("http://files.example/a", path, sleep=waits.append)[:2] == ("landed", 10)
    assert _read(path) == b"1234567890" and os.listdir(scratch_dir) == ["file"]


def test_names_differ_for_urls_that_differ(spark):
    urls = ["http://a/x", "http://a/x/", "http://a/X", "http://a/x?b", "http://a/x#b", "http://a/é", "", "http://a/" + "y" * 999]
    table = spark.createDataFrame([(url,) for url in urls], "url string")
    names = [row[0] for row in table.select(landing.own_file_name(F.col("url"))).collect()]
    assert len(set(names)) == len(urls) and max(map(len, names)) < 200 and not any("/" in name for name in names)


def test_a_size_plan_is_fetched_to_its_places(spark, scratch_dir):
    url = _write(f"{scratch_dir}/remote/pr/a.txt", b"new")
    rows = [("p", "a.txt", url, "pr/a.txt", "download"), ("p", "b", f"{url}-none", "pr/b", "download"), ("p", "c", url, "pr/c", "keep")]
    plan = spark.createDataFrame(
        [(page, name, address, mirror.LOCAL_ROOT + path, action) for page, name, address, path, action in rows],
        "page_url string, name string, url string, path string, action string",
    )
    _write(f"{scratch_dir}/local/pr/b", b"old")
    found = {row.name: row for row in mirror.fetch_size_plan(plan, f"{scratch_dir}/local").collect()}
    assert {name: row.status for name, row in found.items()} == {"a.txt": "landed", "b": "failed"}
    assert _read(f"{scratch_dir}/local/pr/a.txt") == b"new" and _read(f"{scratch_dir}/local/pr/b") == b"old"


def test_probes_report_headers_and_failures(spark, scratch_dir):
    urls = [_write(f"{scratch_dir}/a", b"123"), f"file://{scratch_dir}/none", "no address"]
    found = {row.url: row for row in probe_urls(spark.createDataFrame([(url,) for url in urls], "url string")).collect()}
    assert found[urls[0]].content_length == "3" and found[urls[0]].last_modified and found[urls[0]].error is None
    assert all(found[url].error and found[url].status is None for url in urls[1:])
