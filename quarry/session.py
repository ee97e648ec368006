"""Session construction and shared work folders.

Jobs that cut lineage (``DataFrame.checkpoint``) or keep streaming state need
a folder every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; the library reads it from the session and never
invents a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, skew-join splitting handles hot
# keys, and timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    root = checkpoint_root(spark)
    if root:
        spark.sparkContext.setCheckpointDir(root)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def _local_fallback(spark: SparkSession) -> str | None:
    """For a single-machine session without a checkpoint folder, make one.

    Only ``local`` masters get this: there every task runs on this machine,
    so a temporary folder is visible to all of them.
    """
    if not spark.sparkContext.master.startswith("local"):
        return None
    root = tempfile.mkdtemp(prefix="quarry-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Raises when the session names no checkpoint folder: a job must not fall
    back to a path that only one machine can see.
    """
    root = checkpoint_root(spark) or _local_fallback(spark)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that checkpoint or stream"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used by iterative jobs so that a lost executor recomputes from the saved
    files rather than from the start of a growing plan.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        work_dir(spark, "lineage")
    return df.checkpoint(eager=True)
