"""Session settings and the shared work folder.

Jobs that must write intermediate or output tables (streaming checkpoints, merged
tables, archives) put them under the folder the cluster names in
``spark.checkpoint.dir``. Only where that setting is unset, as in local runs and
tests, is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day and hour boundaries, the last of a JSON object's
# repeated names to count, and AQE to size shuffles.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "hearth") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A fresh local folder is made only for a local master with no folder set; on a
    cluster an unset folder is an error, since a folder on one machine is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="hearth-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a result is read more than once (a small aggregate and a scalar
    taken from it, or a model's training input): later reads use the written
    copy instead of recomputing the plan, and survive the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
