"""Session settings and the shared work folder used to cut lineage and write job output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Settings every clusterlens session should carry. Times are reported in UTC,
#: adaptive execution coalesces small shuffles and splits skewed join
#: partitions, and streaming session windows merge a partition's sessions
#: before the shuffle, so a busy host sends merged bursts, not every event.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clusterlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Spark lists folders within this block in a few tasks for each core.

    By default it takes a task for each file or folder, up to 10,000, whose
    start costs far more than listing one; folders of log files have many.
    """
    return _setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism)


def many_files_a_task(spark: SparkSession) -> AbstractContextManager[None]:
    """A task that Spark runs within this block reads up to about 500 small files.

    By default it reads 32, and writes a file of its own for them.
    """
    return _setting(spark, "spark.sql.files.openCostInBytes", 1 << 18)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, object
    store). Only a local-mode session without the setting gets a fresh temporary
    folder of its own, so that unit tests and laptop runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clusterlens jobs")
        root = tempfile.mkdtemp(prefix="clusterlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run of a job."""
    return "/".join([checkpoint_root(spark), "clusterlens", *parts, uuid.uuid4().hex])


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    It isn't computed again, whichever executors are lost, and Spark knows its size when it plans joins.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
