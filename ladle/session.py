"""Where jobs keep working data: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    a local-mode session without the setting gets a fresh local folder, which
    is then also made the checkpoint folder of the session.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder of the cluster")
        path = tempfile.mkdtemp(prefix="ladle-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def unique_name(prefix: str) -> str:
    """A catalog-safe unique name, e.g. for a job's own database."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
