"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from permitloom.llm.blocks import MIB
from permitloom.sources.outputs import materialize
from permitloom.sources.sizes import get_input_bytes

# Typical Parquet row group size. A row group cannot be split across tasks.
ROW_GROUP_BYTES = 128 * MIB
# Just under the largest block size that any operator processes.
ARROW_BATCH_BYTES = 7 * MIB

_ARROW_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    With Spark's much larger default batches, executors retain the buffers in off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONFIG_KEY, ARROW_BATCH_BYTES)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition small inputs with few files to avoid idle cores; never shuffle larger inputs."""
    input_bytes = get_input_bytes(rows)
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, input_bytes // MIB
    )
    if input_bytes <= ROW_GROUP_BYTES and len(rows.inputFiles()) < n_partitions:
        return rows.repartition(n_partitions)
    return rows


def store_step(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result and let Spark clean up its shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_setting)
