"""Session helpers: where jobs keep durable scratch data, and shared table access."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a
    local-mode session without one gets a fresh temporary folder, so that a single-machine run works;
    on a cluster the setting is required because executors must all see the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no context
            root = None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared checkpoint root."""
    try:
        if spark.sparkContext.getCheckpointDir():
            return
    except Exception:
        return
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let Spark list many folders in a few tasks, unless the session says in how many.

    By default each folder gets a task of its own, up to 10,000, and every task sends a report of several KB
    to the driver.
    """
    if spark.conf.get(LISTING, None) in (None, "10000"):
        spark.conf.set(LISTING, "64")


class Tables:
    """A folder holding one Parquet dataset per table, read by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
