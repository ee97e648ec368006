"""Fetching files by URL straight to where they shall lie.

The task that fetches a file also lands it.  The body streams in chunks to a temporary name and is
hashed on the way, so a file may be larger than the worker's memory.  Only a complete file gets its
final name.  What comes back to Spark is a short status row, and one failure stops no other file.

Destinations are folders that every executor can reach: a mounted path, or a URI that Arrow's
file systems know (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import hashlib
import http.client
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import CHUNK_BYTES, USER_AGENT, is_retryable, store_of

LANDING_STATUS = "url string, path string, status string, n_bytes long, md5_hex string, attempts int, error string"


class _Final(Exception):
    """A failure that another attempt would not change."""


def _stream(url: str, store: fs.FileSystem, path: str, timeout: float) -> tuple[int, str]:
    """Size and MD5 of the file that now lies at ``path``."""
    digest, size = hashlib.md5(), 0
    try:
        request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        with urllib.request.urlopen(request, timeout=timeout) as response, store.open_output_stream(path) as out:
            while chunk := response.read(CHUNK_BYTES):
                out.write(chunk)
                digest.update(chunk)
                size += len(chunk)
            announced = response.headers.get("Content-Length")
    except urllib.error.HTTPError as error:
        if is_retryable(error.code):
            raise
        raise _Final(f"HTTPError: {error.code} {error.reason}") from error
    except urllib.error.URLError as error:
        if isinstance(error.reason, FileNotFoundError):
            raise _Final(f"FileNotFoundError: {error.reason}") from error
        raise
    except ValueError as error:  # no URL at all
        raise _Final(f"ValueError: {error}") from error
    if announced and announced.isdigit() and int(announced) != size:
        raise OSError(f"{size} bytes came instead of {announced}")
    return size, digest.hexdigest()


def land_one(
    url: str, path: str, max_tries: int = 5, timeout: float = 120.0, sleep: Callable[[float], None] = time.sleep
) -> tuple[str, int | None, str | None, int, str | None]:
    """Fetch ``url`` to ``path``: status, size, MD5, attempts and error.

    Lost connections, short bodies, 429 and 5xx are tried again after ``min(60, 2**i)`` seconds.
    A file that lay at ``path`` before stays as it was until the new one is complete.
    """
    store, target = store_of(path)
    error = None
    for attempt in range(1, max_tries + 1):
        part = f"{target}.part-{uuid.uuid4().hex[:8]}"
        try:
            store.create_dir(target.rpartition("/")[0], recursive=True)
            size, md5_hex = _stream(url, store, part, timeout)
            store.move(part, target)
            return "landed", size, md5_hex, attempt, None
        except _Final as reason:
            error, last = str(reason), True
        except (OSError, http.client.HTTPException) as reason:
            error, last = f"{type(reason).__name__}: {reason}", attempt == max_tries
        if store.get_file_info(part).type == fs.FileType.File:
            store.delete_file(part)
        if last:
            break
        sleep(min(60, 2 ** (attempt - 1)))
    return "failed", None, None, attempt, error


def land_urls(files: DataFrame, max_tries: int = 5, timeout: float = 120.0) -> DataFrame:
    """Fetch the ``url`` of every row to its ``path``; one status row each.

    The fetches run when the result is computed, and again if it is computed again, so save it before use.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url, path in zip(batch["url"], batch["path"]):
                row = (url, path, *land_one(url, path, max_tries, timeout))
                status = pd.DataFrame([row], columns=[field.split()[0] for field in LANDING_STATUS.split(", ")])
                yield status.astype({"n_bytes": "Int64"})

    return files.select("url", "path").mapInPandas(run, LANDING_STATUS)


def own_file_name(url: Column) -> Column:
    """A file name for a URL: its digest, so that no other URL has it, and its last part, to be recognised."""
    last = F.regexp_replace(F.regexp_extract(url, r"([^/?#]*)/*(?:[?#].*)?$", 1), r"[^A-Za-z0-9._-]", "_")
    return F.concat(F.sha2(url, 256), F.lit("-"), F.substring(last, 1, 80))


def fetch_and_land_files(urls: DataFrame, out_dir: str, parallelism: int | None = None, **options) -> DataFrame:
    """Fetch every distinct ``url`` into ``out_dir/files`` and report on each.

    Returns ``url``, ``path``, ``status`` (landed or failed), ``n_bytes``, ``md5_hex``, ``attempts`` and ``error``.  These
    rows are saved in a new folder under ``out_dir/status`` and read from it, so using them fetches nothing again.
    ``parallelism`` is the number of tasks, and so of transfers at a time; ``options`` go to ``land_urls``.
    """
    files = urls.select("url").where(F.col("url").isNotNull()).distinct()
    if parallelism:
        files = files.repartition(parallelism, "url")
    path = F.concat(F.lit(f"{out_dir.rstrip('/')}/files/"), own_file_name(F.col("url")))
    status = f"{out_dir.rstrip('/')}/status/{uuid.uuid4().hex}"
    land_urls(files.withColumn("path", path), **options).write.parquet(status)
    return urls.sparkSession.read.schema(LANDING_STATUS).parquet(status)
