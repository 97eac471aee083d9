"""Session settings the jobs rely on, and the shared working folder.

Calendar dates of instants are taken in UTC unless a job takes a time zone,
so every job pins the session time zone.  Adaptive execution is switched on
so that joins against derived tables pick broadcast or sort-merge at run time
from measured sizes, and skewed join partitions (one hot entity can hold a
tenth of all links) are split.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Feeds declare charsets such as windows-1251; decode them on the JVM, and
    # let a bad byte show up in the round-trip check instead of failing a task.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# News rows are narrow and compress well, and counts and texts turn into several rows
# each, so a task of Spark's usual size unpacks to gigabytes.
TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Snapshots are many small files.  Up to 64 are looked up without a job, and a job
    # that looks up more gives each task its share instead of a single file.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# A shuffled count turns into a row for each change of its windows and each date, many times its size.
WINDOW_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}


def configure(spark: SparkSession, settings: dict[str, str] = JOB_CONF) -> SparkSession:
    """Apply the runtime settings every job assumes and return the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def configure_news(spark: SparkSession) -> SparkSession:
    """Settings for jobs over the news tables: those of every job, and small tasks.

    Shuffles start with five times the usual partitions, which adaptive execution
    merges up to the advisory size.
    """
    partitions = 5 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return configure(spark, JOB_CONF | TASK_CONF | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that the driver and all executors
    share.  Only a session on a single machine may leave it unset; it then gets a
    fresh folder under the system's temporary one.
    """
    sc = spark.sparkContext
    if current := sc.getCheckpointDir():
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="newsmeter-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
