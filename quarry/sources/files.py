"""File sinks and HTTP sources run inside executor tasks.

Each function maps a DataFrame of work items to a DataFrame of status rows
with ``mapInPandas``: the I/O happens in the task that holds the row, and
only small status rows come back.  ``repartition(n)`` before the call bounds
how many transfers run at once.

The writers are idempotent, because Spark may run a task twice: a payload
goes to a temporary name beside its destination and is renamed over it only
when complete, and a destination already holding the same bytes is left
alone.  Nothing here removes a file it did not create in the same call:
stale files are reported by the plans as ``delete`` rows for the operator's
own tooling, never removed by the library.
"""

from __future__ import annotations

import hashlib
import http.client
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quarry.session import cut_lineage

WRITE_STATUS = "path string, n_bytes long, md5_hex string, status string, error string"
FETCH_STATUS = "url string, status int, content binary, attempts int, error string"
PROBE_STATUS = "url string, status int, content_length string, last_modified string, etag string, error string"
MANIFEST = "path string, size long, modified_at timestamp"
FILE_DIGEST = "path string, size long, md5_hex string"

CHUNK_BYTES = 1 << 20

USER_AGENT = "quarry-mirror/1.0"


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if "://" in path and not path.startswith("file://"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def digest_of(store: fs.FileSystem, path: str) -> tuple[int, str]:
    """Size and MD5 of a file, read in chunks so that it may be larger than memory."""
    digest, size = hashlib.md5(), 0
    with store.open_input_stream(path) as file:
        while chunk := file.read(CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
    return size, digest.hexdigest()


def _same_bytes(store: fs.FileSystem, path: str, data: bytes) -> bool:
    if store.get_file_info(path).size != len(data):
        return False
    return digest_of(store, path)[1] == hashlib.md5(data).hexdigest()


def write_one(path: str, data: bytes) -> tuple[str, str | None]:
    """Write ``data`` to ``path`` via a temporary name; (status, error)."""
    store, target = store_of(path)
    part = f"{target}.part-{uuid.uuid4().hex[:8]}"
    try:
        if _same_bytes(store, target, data):
            return "unchanged", None
        store.create_dir(target.rpartition("/")[0], recursive=True)
        with store.open_output_stream(part) as out:
            out.write(data)
        if store.get_file_info(part).size != len(data):
            raise OSError(f"short write to {part}")
        store.move(part, target)
        return "written", None
    except OSError as exc:
        if store.get_file_info(part).type == fs.FileType.File:
            store.delete_file(part)
        return "failed", f"{type(exc).__name__}: {exc}"


def write_payloads(df: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Write each row's bytes to its path; one status row per file."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for path, content in zip(b[path_col], b[content_col]):
                data = bytes(content) if content is not None else b""
                status, error = write_one(path, data)
                out.append((path, len(data), hashlib.md5(data).hexdigest(), status, error))
            yield pd.DataFrame(out, columns=["path", "n_bytes", "md5_hex", "status", "error"])

    return df.select(path_col, content_col).mapInPandas(run, WRITE_STATUS)


def is_retryable(status: int | None) -> bool:
    """Whether another attempt may help: there was no answer, or the server was busy or broken."""
    return status is None or status == 429 or status >= 500


def fetch_one(url: str, max_tries: int = 5, timeout: float = 120.0, sleep=time.sleep):
    """GET with retries: (status, content, attempts, error).

    Connection errors, 429 and 5xx (also while reading the body) are
    retried, waiting ``min(60, 2**i)`` seconds after failure ``i``; other
    statuses are final.  No wait follows the last attempt.
    """
    status, error = None, None
    for i in range(max_tries):
        try:
            req = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = resp.read()
            return status, body, i + 1, None
        except urllib.error.HTTPError as exc:
            status, error = exc.code, f"HTTPError: {exc.code} {exc.reason}"
        except (OSError, http.client.HTTPException) as exc:
            status, error = None, f"{type(exc).__name__}: {exc}"
        if not is_retryable(status) or i == max_tries - 1:
            return status, None, i + 1, error
        sleep(min(60, 2**i))
    return status, None, max_tries, error


def fetch_urls(df: DataFrame, url_col: str = "url", max_tries: int = 5, timeout: float = 120.0) -> DataFrame:
    """GET every URL (http, https or file) with retries; one row per URL."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(u, *fetch_one(u, max_tries, timeout)) for u in b[url_col]]
            yield pd.DataFrame(rows, columns=["url", "status", "content", "attempts", "error"])

    return df.select(url_col).mapInPandas(run, FETCH_STATUS)


def probe_urls(df: DataFrame, url_col: str = "url", timeout: float = 60.0) -> DataFrame:
    """HEAD every URL, following redirects; headers as text, errors as text."""

    def head(url: str):
        try:
            req = urllib.request.Request(url, method="HEAD", headers={"User-Agent": USER_AGENT})
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                h = resp.headers
                return (getattr(resp, "status", None) or 200, h.get("Content-Length"), h.get("Last-Modified"), h.get("ETag"), None)
        except urllib.error.HTTPError as exc:
            return exc.code, None, None, None, None
        except (OSError, ValueError, http.client.HTTPException) as exc:
            return None, None, None, None, f"{type(exc).__name__}: {exc}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(u, *head(u)) for u in b[url_col]]
            yield pd.DataFrame(rows, columns=["url", "status", "content_length", "last_modified", "etag", "error"])

    return df.select(url_col).mapInPandas(run, PROBE_STATUS)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, at any depth: ``path`` below it, ``size`` and ``modified_at``.

    ``root`` is a folder or URI that every executor can reach, so it does not matter which one lists it.  Each
    level of folders is listed in parallel and saved before the next.  Empty and hidden files count; a missing
    root lists nothing.
    """
    base = root.rstrip("/") + "/"
    entry = f"{MANIFEST}, is_folder boolean"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["path"]:
                store, place = store_of(base + folder)
                found = store.get_file_info(fs.FileSelector(place.rstrip("/") or "/", allow_not_found=True))
                if not found:
                    continue
                below = [info.type == fs.FileType.Directory for info in found]
                yield pd.DataFrame(
                    {
                        "path": [folder + info.base_name + "/" * deeper for info, deeper in zip(found, below)],
                        "size": pd.array([info.size for info in found], dtype="Int64"),
                        "modified_at": pd.to_datetime([info.mtime_ns for info in found], unit="ns", utc=True).floor("us"),
                        "is_folder": below,
                    }
                )

    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        level = cut_lineage(folders.mapInPandas(run, entry))
        levels.append(level.where("not is_folder").drop("is_folder"))
        folders = level.where("is_folder").select("path").repartition("path")
    return reduce(DataFrame.unionAll, levels)


def digest_files(files: DataFrame, root: str) -> DataFrame:
    """``path``, ``size`` and ``md5_hex`` of each file below ``root``, read by the tasks in chunks."""
    base = root.rstrip("/") + "/"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(path, *digest_of(*store_of(base + path))) for path in batch["path"]]
            yield pd.DataFrame(rows, columns=["path", "size", "md5_hex"])

    return files.select("path").mapInPandas(run, FILE_DIGEST)
