"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# What a task reads at most under ``small_tasks``, from files and from a shuffle. Rows take many times these
# compressed bytes once they are sorted or grouped.
SMALL_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
# Adaptive execution merges small partitions but splits few, so there have to be enough. Up to 200 Spark writes a
# shuffle straight to files and holds no task's rows in memory.
SMALL_TASK_PARTITIONS = 200


def build_session(
    app_name: str = "vinrecon",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the settings the operators rely on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data (about 128 MB of
    shuffle input per partition); adaptive execution then coalesces small partitions and splits
    skewed ones, such as the blank vin that many feed rows share.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_tasks(*sessions: SparkSession) -> Iterator[None]:
    """Inside the block, the queries of ``sessions`` get more tasks as their input grows, not larger ones."""
    before = []
    try:
        for session in sessions:
            partitions = max(SMALL_TASK_PARTITIONS, int(session.conf.get("spark.sql.shuffle.partitions")))
            for key, value in {**SMALL_TASK_SIZES, "spark.sql.shuffle.partitions": str(partitions)}.items():
                before.append((session, key, session.conf.get(key)))
                session.conf.set(key, value)
        yield
    finally:
        for session, key, value in reversed(before):
            session.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode session with no setting
    gets a fresh folder of its own, which also becomes its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="vinrecon-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
