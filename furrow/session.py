"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every furrow job relies on: UTC session time for printed times,
# adaptive execution for skew and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


# Lets a task write up to so many partition folders side by side. By default Spark first sorts
# all rows of the task by folder, which takes memory for all of them.
OPEN_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings that the session has within the block only."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def build_session(app_name: str = "furrow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with furrow's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs, checkpoints and lineage cuts of furrow jobs live under it, so
    every executor can reach them and they survive the loss of an executor.
    Only a local session without the setting gets a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; furrow needs a shared folder "
                "for its outputs and checkpoints")
        root = tempfile.mkdtemp(prefix="furrow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/furrow-runs/{name}-{uuid.uuid4().hex}"
