"""Shared working folders for job output and lineage cuts.

Output of table-level job runs goes to a fresh sub-folder of the folder the
session names in ``spark.checkpoint.dir`` (shared storage on a cluster), or of
the context's checkpoint folder set with ``SparkContext.setCheckpointDir``.
The library never invents a machine-local folder: if neither is set it
raises, and the caller sets one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run has used: ``<root>/rowsmith/<name>/<uuid>``."""
    return f"{shared_root(spark)}/rowsmith/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the shared root (set only if unset)."""
    root = shared_root(spark)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root
