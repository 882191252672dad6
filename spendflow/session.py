"""Where jobs keep their state: folders under the cluster's checkpoint dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write (archives, streaming checkpoints, lineage cuts)
    keep their files there, so every executor sees them.  The setting is
    read from the session.  Only a ``local[...]`` session without one gets
    a fresh folder of its own; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            directory = sc.getCheckpointDir()
    if not directory:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (for example an HDFS or object-store path)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendflow-ckpt-"))
        directory = sc.getCheckpointDir()
    return directory.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/spendflow/{job}-{uuid.uuid4().hex}"
