"""Where jobs put the tables they write when the caller names no target.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage that every executor can reach), in a fresh subfolder per
run, so a run never touches another run's files. The session's checkpoint
directory is used as is; when none is set, a caller (a test, for instance)
must set one first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as configured on the session."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lotlens/{job}-{uuid.uuid4().hex[:12]}"
