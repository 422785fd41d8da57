"""Where jobs put their outputs and checkpoints.

Iterative jobs cut lineage with ``DataFrame.checkpoint()`` and the query
functions that must write tables use a fresh folder under the shared folder
named by ``spark.checkpoint.dir``; a machine-local temporary folder would not
survive the loss of an executor on a cluster.
"""
from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job that writes tables."""
    return f"{checkpoint_root(spark)}/ridegrid-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system its path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def local_time(moment: dt.datetime) -> Column:
    """A wall-clock time as a zone-free timestamp, whatever the zones of the session and the driver."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
