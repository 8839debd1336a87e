"""Spark session settings and the shared working folder.

Jobs that cut lineage or publish tables write under the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage; only a local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a deployment of these jobs relies on. Adaptive execution re-plans
# joins from runtime sizes and splits skewed shuffle partitions; the session
# time zone is pinned so dates derived from timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallystar",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Master and shuffle partitions stay as submitted unless they are given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _setting(spark: SparkSession, key: str) -> str | None:
    return spark.conf.get(key, None) or spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local runs.

    The value comes from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. A local session with neither gets a new
    folder under the system temporary directory; a cluster session without a
    shared folder is an error, since executors could not read each other's
    local disks.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _setting(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tallystar-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared working folder (not created here)."""
    base = _setting(spark, "spark.tallystar.work.dir")
    if not base:
        # The configured folder itself: what getCheckpointDir() returns is new in each session.
        shared = _setting(spark, "spark.checkpoint.dir") or checkpoint_dir(spark)
        base = shared.rstrip("/") + "/tallystar"
    return "/".join([base.rstrip("/"), *parts])


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the working folder for one run of a job."""
    return work_dir(spark, name, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a plan would otherwise evaluate an expensive or
    order-sensitive subtree twice, and between iterations of loops.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: an eager checkpoint runs one job to compute the rows and
    # another to write them, which would otherwise evaluate ``df`` twice.
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = persisted.checkpoint(eager=True)
    persisted.unpersist()
    return out
