"""Where jobs keep the tables they write.

A job writes its tables below a run folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``), so every executor can read what another wrote
and a lost executor never takes a table with it. Only when the session names no
checkpoint directory (a local test session) is a fresh local folder set as one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; a local session without one gets a fresh local folder.

    On a cluster a local folder would scatter tables over the machines, so there a missing
    setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="quarry-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint directory."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/quarry-runs/{job}-{uuid.uuid4().hex[:12]}"


def run_concurrently(*steps):
    """Run independent steps (callables that submit Spark jobs) from parallel threads.

    Spark schedules jobs from different threads side by side, so a branch of many small
    jobs overlaps a branch of large ones instead of waiting for it. Two branches that
    both scan large inputs gain nothing: they compete for the same cores. Returns the
    steps' results in order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
