"""Estimate a DataFrame's input size from plan statistics, without running a job."""

from pyspark.sql import DataFrame

from permitloom import settings


def get_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the DataFrame's inputs. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input is small enough to broadcast."""
    return get_input_bytes(df) <= settings.small_input_bytes(df.sparkSession)
