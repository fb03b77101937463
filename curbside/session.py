"""Session settings and shared working folders.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be
shared storage (HDFS, object store, NFS) on a cluster; only a local-mode
session without a setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC so that timestamp_ntz formatting
# never meets a daylight-saving gap, AQE for runtime coalescing and skew
# splitting, Arrow for the few pandas steps, and RocksDB for streaming state
# (per-request state lives off the JVM heap and checkpoints incrementally).
# Recording the Python line of every column expression, for error messages,
# takes a quarter of the time to declare a plan and is off.  Generated methods
# over 8,000 bytes are never compiled by the JVM, so Spark splits them.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "curbside",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the SparkContext (``spark.checkpoint.dir`` or
    ``setCheckpointDir``).  When it is unset and the session runs in local
    mode, a fresh temporary folder is set; on a cluster an unset folder is an
    error, because executors could not read a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running curbside jobs on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/curbside/{job}/{uuid.uuid4().hex}"
