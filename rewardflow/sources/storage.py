"""Shared storage for job outputs, stream checkpoints and tables.

Jobs write under the folder named by the session's ``spark.checkpoint.dir``, which
a cluster points at shared storage that survives the loss of any executor. Nothing
is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``; a folder set with
    ``SparkContext.setCheckpointDir`` is used when the setting is absent.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        # A folder set on the context carries a per-application subfolder; it is
        # still the shared storage the session was given.
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a shared folder for job outputs and stream checkpoints"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under ``<checkpoint root>/rewardflow``."""
    return "/".join([checkpoint_root(spark), "rewardflow", *parts])


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for what a job makes of one dataset. It is named after the dataset's path,
    so only another run over the same dataset replaces it."""
    folder = data_dir.rstrip("/")
    mark = hashlib.sha256(folder.encode()).hexdigest()[:12]
    return work_dir(spark, "datasets", f"{folder.rsplit('/', 1)[-1]}-{mark}", *parts)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (its own checkpoints and outputs)."""
    return work_dir(spark, "runs", job, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing an earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)

