"""Where jobs keep intermediate tables, checkpoints and outputs.

Jobs cut lineage and stage outputs in the shared folder that the cluster names
in ``spark.checkpoint.dir``.  The setting is read from the session; a folder of
our own is created only when the session runs in local mode and has none
(tests, notebooks), never on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting a local one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                "so that checkpoints and staged tables survive the loss of an executor"
            )
        root = tempfile.mkdtemp(prefix="tablens-")
        spark.conf.set(_CONF_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job step."""
    return f"{checkpoint_root(spark)}/tablens/{name}/{uuid.uuid4().hex}"


def job_path(spark: SparkSession, name: str) -> str:
    """A stable folder under the checkpoint root, for state that must outlive a run (resume, upserts)."""
    return f"{checkpoint_root(spark)}/tablens/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_children(spark: SparkSession, parent: str) -> list[str]:
    """Sub-folders of ``parent`` whose Spark write finished (they hold ``_SUCCESS``), sorted by name.

    Works on any Hadoop file system (HDFS, S3, local), so resumable jobs can
    tell committed output from output left by a stopped run.
    """
    p, fs = _fs(spark, parent)
    if not fs.exists(p):
        return []
    done = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and fs.exists(child.suffix("/_SUCCESS")):
            done.append(child.toString())
    return sorted(done)


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    The plan runs exactly once (an eager ``checkpoint()`` would run it a second
    time to write its files), its lineage is cut, and the table stays readable
    by every later step even if the executors that computed it are lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
