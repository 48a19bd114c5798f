"""Session settings that tune how jobs distribute their work. None of them affects results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SMALL_INPUT_BYTES = "spark.permitloom.smallInputBytes"
HOT_GROUP_ROWS = "spark.permitloom.hotGroupRows"
CHECKPOINT_DIR = "spark.checkpoint.dir"
ARROW_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_input_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size at which data can be broadcast and needs no skew check."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(10 * 1024 * 1024)))


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count a group must exceed to be considered for splitting across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "100000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def arrow_batches_of(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``n_bytes``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_LIMIT, None):
        yield
        return
    spark.conf.set(ARROW_BATCH_LIMIT, n_bytes)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_LIMIT)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    Only local sessions fall back to a temporary directory when none is configured. On a cluster,
    a temporary directory would be lost if its node failed.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="permitloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return (
        f"{checkpoint_dir.rstrip('/')}/permitloom-{sc.applicationId}/{uuid.uuid4().hex}"
    )
