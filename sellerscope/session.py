"""Where jobs keep what must survive a lost executor or a restart.

Stage tables, stream checkpoints and merge targets live under the shared
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
        if base:
            base = os.path.dirname(base.rstrip("/"))
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return base


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder, so a rerun or a
    restart finds its own earlier tables and checkpoints."""
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(shared_root(spark), "sellerscope", job, tag)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared root and read it back, so that what builds on it doesn't compute it again."""
    path = os.path.join(shared_root(df.sparkSession), "sellerscope", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
