"""Where jobs keep what they write.

Jobs that store snapshots, catalogue files or stream state write below one
root folder. By default that root is the cluster's shared checkpoint folder,
read from the session (``spark.checkpoint.dir``), so every executor sees the
same files; a machine-local temporary folder would be lost with its machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = None
    try:
        root = spark.conf.get(CHECKPOINT_KEY, None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getConf().get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        # A folder named at run time with SparkContext.setCheckpointDir.
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a shared folder for job output")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job below the shared root.

    ``run`` names a particular run; without it a new, unique folder is taken,
    so two runs never overwrite each other's files.
    """
    run = run or uuid.uuid4().hex
    return f"{shared_root(spark)}/lexicard/{job}/{run}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared root and return it."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/lexicard/rdd-checkpoints")
    return root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
