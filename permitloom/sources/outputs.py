"""Versioned output tables written by jobs.

Each write creates its own directory (a *part*), ``<table>/<step>-<attempt>``, then commits a
numbered manifest to ``<table>/_live`` listing the table's current parts. A failed job therefore
leaves the previous version readable, reruns create no duplicates, and no deletes or directory
listings are needed. A table supports one writer at a time.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from permitloom import settings
from permitloom.sources import files
from permitloom.sources.sizes import get_input_bytes, is_small

Schema = StructType | str

_FORMAT_OPTIONS = {
    "json": {
        "ignoreNullFields": True,
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    }
}


class Table:
    """A stored table that is overwritten or appended to in numbered steps.

    Passing ``step`` makes a write idempotent: writing the same step again replaces it.

    To commit several tables atomically, set their ``committed_by`` to another table in the same
    directory. They are written under its next step, which stays invisible to readers until that
    table commits the step too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        schema: Schema | None = None,
        partition_by: Sequence[str] = (),
        committed_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self.schema = schema
        self.partition_by = list(partition_by)
        self.committed_by = committed_by

    @property
    def name(self) -> str:
        """The table name, which is the last component of its path."""
        return posixpath.basename(self.path)

    def replace(self, df: DataFrame, step: int | None = None) -> DataFrame:
        """Overwrite the table and return the rows read back from storage."""
        return self._write(df, step, kept=0)

    def append(self, df: DataFrame, step: int | None = None) -> DataFrame:
        """Append to the table and return only the new rows, read back from storage."""
        return self._write(df, step, kept=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot of the table, or the snapshot before the given step."""
        return self._load(self._live_parts(before))

    def read_since(self, step: int) -> DataFrame:
        """Read only the rows written at or after ``step``."""
        parts = self._live_parts()
        recent_parts = [part for part in parts if _parse_step(part) >= step]
        return (
            self._load(recent_parts)
            if recent_parts
            else self._load(parts[-1:]).limit(0)
        )

    def read_last_step(self) -> DataFrame:
        """Read only the rows from the latest write."""
        return self._load(self._live_parts()[-1:])

    def exists(self, before: int | None = None) -> bool:
        """Return whether any write has been committed, optionally before the given step."""
        return bool(self._live_parts(before))

    def has_only_grown(self) -> bool:
        """Return whether the table has been append-only, with no part ever replaced."""
        return self._state()["only_grown"]

    def next_step(self) -> int:
        """Return the step after the last committed one, or 0 for a new table."""
        parts = self._live_parts()
        return _parse_step(parts[-1]) + 1 if parts else 0

    def folders(self) -> list[str]:
        """Return the current data directories, for readers that do not use this class."""
        return [f"{self.path}/{part}" for part in self._live_parts()]

    def _write(self, df: DataFrame, step: int | None, kept: int | None) -> DataFrame:
        """Write a new part, retaining the first ``kept`` parts of earlier steps (all if None)."""
        if step is None:
            step = self._sibling(self.committed_by or self.name).next_step()
        candidates = (f"{step:06d}-{attempt}" for attempt in count(1))
        part = next(
            name
            for name in candidates
            if not files.exists(self.spark, f"{self.path}/{name}")
        )
        part_path = f"{self.path}/{part}"
        options = _FORMAT_OPTIONS.get(self.file_format, {})
        df.write.save(
            part_path, self.file_format, partitionBy=self.partition_by, **options
        )

        current_state = self._state()
        retained_parts = self._live_parts(before=step)[:kept]
        new_state = {
            "parts": [*retained_parts, part],
            "schema": df.schema.jsonValue(),
            "committed_by": self.committed_by,
            "only_grown": current_state["only_grown"]
            and retained_parts == current_state["parts"],
        }
        files.create_text_file(
            self.spark, self._state_path(self._n_states()), json.dumps(new_state)
        )
        return self._load([part], df.schema)

    def _load(
        self, parts: Sequence[str], written_schema: StructType | None = None
    ) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"Nothing has been stored in {self.path}")
        # This option allows reading several identically partitioned directories in one scan.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", "true")
        part_paths = [f"{self.path}/{part}" for part in parts]
        schema = (
            self.schema
            or written_schema
            or StructType.fromJson(self._state()["schema"])
        )
        return reader.load(part_paths, self.file_format, schema)

    def _live_parts(self, before: int | None = None) -> list[str]:
        return self._state(before)["parts"]

    def _state(self, before: int | None = None) -> dict:
        """Return the latest committed manifest, optionally from before the given step."""
        for version in reversed(range(self._n_states())):
            state = json.loads(files.read_text(self.spark, self._state_path(version)))
            step = _parse_step(state["parts"][-1])
            commit_table = state["committed_by"]
            is_in_range = before is None or step < before
            if is_in_range and (
                not commit_table or step < self._sibling(commit_table).next_step()
            ):
                return state
        return {"parts": [], "only_grown": True}

    def _n_states(self) -> int:
        """Count manifests by exponential search, which relies on consecutive version numbers."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._state_path(version))

        upper_bound = next(filter(is_unused, (2**power - 1 for power in count())))
        return bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_unused
        )

    def _state_path(self, version: int) -> str:
        return f"{self.path}/_live/{version:06d}.json"

    def _sibling(self, name: str) -> "Table":
        return Table(self.spark, f"{posixpath.dirname(self.path)}/{name}")


def _parse_step(part: str) -> int:
    return int(part.partition("-")[0])


class MergedTable(Table):
    """A merge-on-read table.

    ``combine`` reduces any rows with the table's schema to those that should be stored, such as
    the latest per key, and must give the same result however they are batched. Small changes to a
    large table can then be written as pending parts and merged on read. Pending parts are compacted
    when there are too many; the base is rewritten only once they exceed a fraction of its size.
    """

    MAX_PENDING_PARTS = 30
    MAX_PENDING_SHARE = 0.25

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self.combine = combine

    def merge(
        self,
        changes_df: DataFrame,
        step: int | None = None,
        batch_df: DataFrame | None = None,
    ) -> None:
        """Merge the changes into the table.

        The size of the changes is estimated from all their inputs. If those include large stored
        tables, pass the source batch as ``batch_df`` to use its size instead.
        """
        parts = self._live_parts(before=step)
        if not parts or self._worth_rewriting(
            parts, changes_df if batch_df is None else batch_df
        ):
            num_retained = 0
        else:
            num_retained = 1 + self._pending_to_keep(parts[1:])
        if parts[num_retained:]:
            changes_df = changes_df.unionByName(self._load(parts[num_retained:]))
        self._write(self.combine(changes_df), step, num_retained)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table with all pending changes merged in."""
        parts = self._live_parts(before)
        return self.combine(self._load(parts)) if len(parts) > 1 else self._load(parts)

    def _worth_rewriting(self, parts: Sequence[str], changes_df: DataFrame) -> bool:
        base_df = self._load(parts[:1])
        pending = parts[1:]
        if is_small(base_df):
            return True
        pending_bytes = get_input_bytes(changes_df) + (
            get_input_bytes(self._load(pending)) if pending else 0
        )
        return pending_bytes > self.MAX_PENDING_SHARE * get_input_bytes(base_df)

    def _pending_to_keep(self, pending: Sequence[str]) -> int:
        """Return how many leading pending parts to exclude from compaction.

        To limit write amplification, compaction starts at the first part that is no larger than
        all later parts combined, or at the last part if there is none.
        """
        if len(pending) < self.MAX_PENDING_PARTS:
            return len(pending)
        sizes = [get_input_bytes(self._load([part])) for part in pending]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return next(compactable_indices, len(pending) - 1)


class Outputs:
    """The output directory for a job's tables. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            str(output_dir).rstrip("/")
            if output_dir
            else settings.new_scratch_path(spark)
        )

    def table(self, name: str, **options) -> Table:
        """Return the named table, passing ``options`` to ``Table``."""
        return Table(self.spark, f"{self.folder}/{name}", **options)

    def merged_table(
        self, name: str, combine: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        """Return the named table as a ``MergedTable``."""
        return MergedTable(self.spark, f"{self.folder}/{name}", combine)

    def write(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite the named table and return the rows read back from storage."""
        return self.table(name, **options).replace(rows)

    def save_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model as a new version, keeping earlier versions."""
        versions = files.list_names(self.spark, f"{self.folder}/{name}")
        model.save(f"{self.folder}/{name}/{len(versions):06d}")

    def latest_model(self, name: str) -> str:
        """Return the path of the model's latest complete version, to pass to ``load``."""
        for version in reversed(files.list_names(self.spark, f"{self.folder}/{name}")):
            path = f"{self.folder}/{name}/{version}"
            if files.exists(self.spark, f"{path}/data/_SUCCESS"):
                return path
        raise FileNotFoundError(f"No model has been stored in {self.folder}/{name}")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the rows in the shared checkpoint directory so they survive executor loss."""
    spark = rows.sparkSession
    path = settings.new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across several writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *writes: Callable[[], object]) -> list:
    """Run independent writes concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
        return [future.result() for future in futures]
