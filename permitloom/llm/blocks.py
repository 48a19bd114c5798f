"""Apply vectorised kernels to a column in size-bounded blocks of rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIB = 1 << 20

Kernel = Callable[[pa.Array], pa.Array | Iterator[pa.Array]]


def split_into_blocks(batch: pa.Array | pa.RecordBatch, max_bytes: int) -> Iterator:
    """Yield consecutive slices that either fit within ``max_bytes`` or contain a single row."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        middle = len(batch) // 2
        yield from split_into_blocks(batch.slice(0, middle), max_bytes)
        yield from split_into_blocks(batch.slice(middle), max_bytes)
    elif len(batch):
        yield batch


def iter_blocks(batches: Iterator, max_bytes: int) -> Iterator:
    """Apply ``split_into_blocks`` to each of a task's batches and yield the blocks."""
    for batch in batches:
        yield from split_into_blocks(batch, max_bytes)
    # The Python worker is reused across tasks, so release unused memory before it goes idle.
    pa.default_memory_pool().release_unused()


def apply_block_kernel(
    kernel: Kernel, result_type: str, column: Column, max_bytes: int = MIB
) -> Column:
    """Apply ``kernel`` to each block of ``column`` in an Arrow UDF.

    The kernel returns one value per row, as a single array or an iterator of arrays. Only
    ``column`` is serialised to Python; the rest of each row stays in the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in map(kernel, iter_blocks(batches, max_bytes)):
            yield from [values] if isinstance(values, pa.Array) else values

    # Mark as nondeterministic so the optimizer cannot inline the UDF in a filter and run it twice.
    return F.arrow_udf(run, result_type).asNondeterministic()(column)


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from equal-length Arrow or NumPy arrays, one per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
