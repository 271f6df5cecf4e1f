"""Fetch one document per key, in parallel on the executors.

A manifest of keys is spread over tasks and each task fetches its keys with a
pluggable ``fetcher``; responses come back as rows ``(url, http_status, body,
fetched_at)`` and should be landed once (written) before any parsing, because Spark
may rerun a task and every action would fetch again. ``fetch_into`` lands them as they
come, so that a lost task or a stopped job continues where it was.
"""

from __future__ import annotations

import bisect
import datetime as dt
import hashlib
import itertools
import re
import sys
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# fetched_at is the UTC wall time of the fetch.
RESPONSE_SCHEMA = "url string, http_status int, body string, fetched_at timestamp_ntz"

Fetcher = Callable[[str], tuple[int, str | None]]


class HttpFetcher:
    """GET a URL; HTTP errors become their status, a network failure becomes status 0.

    Server errors (5xx) and network failures are retried with exponential backoff;
    a 404 or any other final status is returned as it is.
    """

    def __init__(
        self,
        timeout: float = 30.0,
        headers: dict[str, str] | None = None,
        retries: int = 3,
        backoff_seconds: float = 1.0,
    ):
        self.timeout = timeout
        self.headers = headers or {"User-Agent": "quarry-fetch"}
        self.retries = retries
        self.backoff_seconds = backoff_seconds

    def _once(self, url: str) -> tuple[int, str | None]:
        request = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None

    def __call__(self, url: str) -> tuple[int, str | None]:
        status, body = self._once(url)
        for attempt in range(self.retries):
            if status != 0 and status < 500:
                break
            time.sleep(self.backoff_seconds * 2**attempt)
            status, body = self._once(url)
        return status, body


def url_key(url: str) -> str:
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


def open_store(folder: str):
    """The Arrow file system of a folder given by path or URI, and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri("file://" + folder[5:] if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def land_documents(documents: DataFrame, folder: str) -> None:
    """Write documents ``(url, http_status, body)``, one per URL, to a new folder for ``FolderFetcher`` to serve.

    Many documents share a file. They are sorted by URL in row groups of about a megabyte, so
    that finding one reads little of the folder, however much lies there.
    """
    documents.select("url", "http_status", "body").dropna(subset="url").repartitionByRange("url").sortWithinPartitions(
        "url"
    ).write.options(
        # Bodies differ much in size, so a row group's size is looked at every few rows.
        **{"parquet.block.size": 1 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 10}
    ).parquet(folder)


class FolderFetcher:
    """Serve documents landed in a folder; 404 if absent.

    They are written by ``land_documents``, or lie as text under ``<root>/key=<sha256 of url>/``,
    where a folder ``status=<code>`` below the key gives another status than 200. The root may lie
    on any store that Arrow reads by its URI. URLs asked for in order are found fastest.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.files: list[tuple[str, str]] | None = None  # first URL and path of each file of many documents
        self.path = self.group = None  # the file and row group read last

    def __reduce__(self):
        # What was read stays in its process.
        return type(self), (self.root,)

    def _open(self, path: str) -> None:
        """Open a file of many documents and note the first URL of its row groups."""
        from pyarrow import parquet

        self.path, self.group = path, None
        self.file = parquet.ParquetFile(open_store(self.root)[0].open_input_file(path))
        self.starts = []
        for i in range(self.file.num_row_groups):
            # Very long URLs have no statistics.
            known = self.file.metadata.row_group(i).column(0).statistics
            self.starts.append(known.min if known and known.has_min_max else self.file.read_row_group(i, ["url"])["url"][0].as_py())

    def _row(self, url: str) -> dict | None:
        """The row of a URL in the files of many documents."""
        from pyarrow import compute, fs

        if self.files is None:
            store, folder = open_store(self.root)
            files = []
            for found in store.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
                if found.path.endswith(".parquet"):
                    self._open(found.path)
                    files += [(start, found.path) for start in self.starts[:1]]
            self.files = sorted(files)
        at = bisect.bisect_right(self.files, url, key=lambda f: f[0]) - 1
        if at < 0:
            return None
        if self.path != self.files[at][1]:
            self._open(self.files[at][1])
        group = bisect.bisect_right(self.starts, url) - 1
        if self.group != group:
            self.group, self.rows = group, self.file.read_row_group(group)
        place = compute.index(self.rows["url"], url).as_py()
        return None if place < 0 else self.rows.slice(place, 1).to_pylist()[0]

    def __call__(self, url: str) -> tuple[int, str | None]:
        from pyarrow import fs

        if row := self._row(url):
            return 200 if row["http_status"] is None else row["http_status"], row["body"] or None
        store, folder = open_store(self.root)
        landed = store.get_file_info(fs.FileSelector(f"{folder}/key={url_key(url)}", allow_not_found=True, recursive=True))
        files = sorted(f.path for f in landed if f.path.endswith(".txt"))
        if not files:
            return 404, None
        parts = []
        for path in files:
            with store.open_input_stream(path) as stream:
                parts.append(stream.read().decode())
        status = re.search(r"/status=(\d+)/", files[0])
        return int(status[1]) if status else 200, "".join(parts).removesuffix("\n") or None


def answer(fetcher: Fetcher, url: str) -> tuple[str, int, str | None, dt.datetime]:
    """Fetch one document, as a row of ``RESPONSE_SCHEMA``."""
    status, body = fetcher(url)
    return url, int(status), body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def fetch_documents(manifest: DataFrame, url_col: str, fetcher: Fetcher, partitions: int | None = None) -> DataFrame:
    """Fetch ``url_col`` of every manifest row once; ``partitions`` fetch side by side, by default one per core."""
    # The fetch code travels with the task, so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keys = manifest.select(F.col(url_col).alias("url")).distinct()
    keys = keys.repartition(partitions or manifest.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([answer(fetcher, url) for url in batch["url"]], columns=["url", "http_status", "body", "fetched_at"])

    return keys.mapInPandas(run, RESPONSE_SCHEMA)


def fetch_into(
    manifest: DataFrame, url_col: str, fetcher: Fetcher, folder: str, partitions: int | None = None, together: int = 50
) -> DataFrame:
    """Fetch every URL of the manifest that ``folder`` lacks, and return all rows stored there.

    ``together`` documents at a time are written to a file named after their URLs. A task that
    Spark runs again gets the same URLs in the same order and passes over the files that are
    there, so it fetches at most ``together`` documents twice. A later call asks for URLs without a row only.
    Null URLs are left out. One job at a time writes to a folder.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = manifest.sparkSession
    store, root = open_store(folder)
    store.create_dir(root)
    keys = manifest.select(F.col(url_col).alias("url")).dropna().distinct()
    keys = keys.join(spark.read.schema(RESPONSE_SCHEMA).parquet(folder).select("url"), "url", "left_anti")
    dealt = keys.repartition(partitions or spark.sparkContext.defaultParallelism, "url").sortWithinPartitions("url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow as pa
        from pyarrow import fs, parquet

        store, root = open_store(folder)
        columns = {"url": pa.string(), "http_status": pa.int32(), "body": pa.string(), "fetched_at": pa.timestamp("us")}
        urls = itertools.chain.from_iterable(batch["url"] for batch in batches)
        while some := list(itertools.islice(urls, together)):
            name = url_key("\n".join(some))
            if store.get_file_info(f"{root}/{name}.parquet").type == fs.FileType.NotFound:
                rows = zip(*[answer(fetcher, url) for url in some])
                table = pa.table({c: pa.array(values, kind) for (c, kind), values in zip(columns.items(), rows)})
                # Spark doesn't read names with an underscore in front, so a file counts when it is whole.
                unfinished = f"{root}/_{name}-{uuid.uuid4().hex}"
                parquet.write_table(table, unfinished, filesystem=store)
                store.move(unfinished, f"{root}/{name}.parquet")
            yield pd.DataFrame({"documents": [len(some)]})

    dealt.mapInPandas(run, "documents int").agg(F.sum("documents")).collect()
    return spark.read.schema(RESPONSE_SCHEMA).parquet(folder)
