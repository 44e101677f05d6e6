"""Where jobs keep durable intermediate output.

Streaming checkpoints, exported reports and keyed state tables must live on
storage every executor and the driver share. The cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session. Only a local-mode
session without the setting (a developer laptop, a test) gets a fresh
temporary folder, set once for the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set; jobs need a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="cityfeeds-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"
