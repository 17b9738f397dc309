"""Checkpoints and scratch paths on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if none is set yet.

    Local mode falls back to a temporary directory. On a cluster, the directory must be configured.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="keelwatch-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path on shared storage."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, or to truncate its lineage in a loop."""
    get_checkpoint_dir(rows.sparkSession)
    # toDF assigns new expression IDs; without them, a join back to the source DataFrame can fail to resolve.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute global aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get
