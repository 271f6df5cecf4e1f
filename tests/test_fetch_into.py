"""A fetch that is cut off and continued. The URLs and answers are made up for the test."""

import os

import pytest

from quarry.sources.fetch import fetch_into


class Service:
    """Logs every request to a file; fails when it is asked for ``broken`` and ``folder/repaired`` is missing."""

    def __init__(self, folder, broken=None):
        self.folder, self.broken = folder, broken

    def __call__(self, url):
        with open(f"{self.folder}/requests-{os.getpid()}", "a") as log:
            log.write(url + "\n")
        if url == self.broken and not os.path.exists(f"{self.folder}/repaired"):
            raise RuntimeError("connection lost")
        return (404, None) if url.endswith("7") else (200, f"body of {url}")


def requests(folder):
    return [u for f in os.listdir(folder) if f.startswith("requests") for u in open(f"{folder}/{f}").read().split()]


def test_continues_where_it_was_cut_off(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/log")
    urls = [f"made-up://{i:03}" for i in range(60)]
    manifest = spark.createDataFrame([(u,) for u in [*urls, *urls[:9], None]], "link string")
    service = Service(f"{tmp_dir}/log", broken=urls[50])
    with pytest.raises(Exception, match="connection lost"):
        fetch_into(manifest, "link", service, f"{tmp_dir}/landed", partitions=1, together=8)
    landed = {r["url"] for r in spark.read.parquet(f"{tmp_dir}/landed").collect()}
    assert landed == set(urls[:48])

    open(f"{tmp_dir}/log/repaired", "w").close()
    rows = fetch_into(manifest, "link", service, f"{tmp_dir}/landed", partitions=3, together=8).collect()
    assert sorted((r["url"], r["http_status"], r["body"]) for r in rows) == [
        (u, 404, None) if u.endswith("7") else (u, 200, f"body of {u}") for u in urls
    ]
    asked = requests(f"{tmp_dir}/log")
    assert all(asked.count(u) == 1 for u in landed)
    fetch_into(manifest, "link", service, f"{tmp_dir}/landed")
    assert len(requests(f"{tmp_dir}/log")) == len(asked)


def test_task_that_runs_again_keeps_its_files(spark, tmp_dir):
    """The same URLs dealt again, as to a second attempt, meet the files of the first."""
    os.makedirs(f"{tmp_dir}/log")
    manifest = spark.createDataFrame([(f"made-up://{i}",) for i in range(20)], "link string")
    rows = fetch_into(manifest, "link", Service(f"{tmp_dir}/log"), f"{tmp_dir}/landed", partitions=2, together=5)
    files = sorted(f for f in os.listdir(f"{tmp_dir}/landed") if f.endswith(".parquet"))
    again = fetch_into(manifest, "link", Service(f"{tmp_dir}/log"), f"{tmp_dir}/second", partitions=2, together=5)
    assert files == sorted(f for f in os.listdir(f"{tmp_dir}/second") if f.endswith(".parquet"))
    assert rows.count() == again.count() == 20
