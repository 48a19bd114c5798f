"""Shared helpers for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.sources import files
from permitloom.sources.outputs import Outputs


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    outputs: Outputs,
    checkpoint_name: str,
    poll_interval: str | None = None,
) -> None:
    """Run the stream, passing each micro-batch's new or updated rows and ID to ``process_batch``.

    If no micro-batch has ever been committed, ``process_batch`` is called once with an empty
    DataFrame so that the job's tables exist.
    """
    checkpoint_dir = f"{outputs.folder}/checkpoints/{checkpoint_name}"
    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(outputs.spark, f"{checkpoint_dir}/commits"):
        process_batch(outputs.spark.createDataFrame([], stream.schema), 0)


def sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by the key columns and sum all other columns."""
    sum_exprs = (
        F.sum(column).alias(column) for column in df.columns if column not in keys
    )
    return df.groupBy(keys).agg(*sum_exprs)
