"""Session helpers: where jobs put checkpoints and the tables they write.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and jobs that
store graphs write under one shared folder. On a cluster that folder must be
the shared location named by ``spark.checkpoint.dir``; it is read from the
session. Only a local session without such a setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure Spark checkpoints there.

    Order of preference: the directory already set on the SparkContext, then
    ``spark.checkpoint.dir``. A local-mode session with neither gets a fresh
    private folder; a cluster session with neither is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="graphweave-checkpoints-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/graphweave-work/{job}/{uuid.uuid4().hex}"
