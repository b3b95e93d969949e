"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings every feedwatch job relies on.  Adaptive execution re-plans joins
# and shuffle sizes from runtime statistics and splits skewed join partitions;
# small Arrow batches keep at most a few poll payloads in a Python worker.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "feedwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with feedwatch's settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Jobs that write (stores, archives, exports, stream state) put their output
    under it, so that every executor can read it and lineage is cut by a real
    table rather than by executor-local state.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; feedwatch writes its tables "
                             "under it, and it must be a folder every executor can reach")
        # A single-machine session (tests, a laptop) may use a local folder.
        folder = tempfile.mkdtemp(prefix="feedwatch-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/feedwatch/{label}-{uuid.uuid4().hex[:12]}"


def together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions at the same time, so that small ones share the cluster; returns their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [done.result() for done in [pool.submit(action) for action in actions]]
