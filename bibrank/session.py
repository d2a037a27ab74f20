"""Session-level helpers: where reliable checkpoints and job output go."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "bibrank.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints, as the session names it.

    The cluster's ``spark.checkpoint.dir`` (or a directory set on the context) is used
    as is.  Only a session running in local mode with neither setting gets a fresh
    scratch folder of its own; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on shared storage; iterative jobs "
                "checkpoint their state there"
            )
        configured = tempfile.mkdtemp(prefix="bibrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table of its own in the checkpoint folder, and read back.

    Cuts lineage on shared storage like a reliable checkpoint does, and besides gives the
    planner the table's real size and lets later reads prune columns.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and cut off from its plan by a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def output_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder for a job's written results when the caller names none.

    Under ``bibrank.output.dir``, when set, every run of a job on the same ``source``
    folder gets the same place, so that reruns find earlier tables and stream progress.
    Otherwise each run gets a new folder in the checkpoint folder.
    """
    parent = spark.conf.get(OUTPUT_CONF, None)
    if parent:
        return f"{parent.rstrip('/')}/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"
    return f"{checkpoint_dir(spark).rstrip('/')}/bibrank-{job}-{uuid.uuid4().hex[:12]}"
