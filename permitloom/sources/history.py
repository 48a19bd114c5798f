"""History of earlier batches, used for lookups and deduplication across batches."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from permitloom.functions.dates import MICROS_PER_SECOND
from permitloom.functions.numbers import floor_div
from permitloom.sources.outputs import Outputs
from permitloom.sources.sizes import is_small

_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


class History:
    """A narrow table of rows from all earlier steps, stored sorted by ``timestamp_col``.

    A batch only needs history for the days it covers. Their bounds are pushed down to the scan as
    literals, so file statistics skip the rest of the history, including gaps between those days.
    """

    def __init__(self, outputs: Outputs, name: str, timestamp_col: str):
        self._time = timestamp_col
        self._table = outputs.merged_table(
            name, lambda df: df.sortWithinPartitions(timestamp_col)
        )

    def add(self, df: DataFrame, step: int, batch_df: DataFrame) -> None:
        """Record the rows from a step's batch, replacing any earlier attempt at that step."""
        self._table.merge(df, step, batch_df)

    def near(
        self, df: DataFrame, step: int, margin_seconds: int = 0
    ) -> DataFrame | None:
        """Return history before ``step`` within ``margin_seconds`` of ``df``'s daily time ranges.

        Return None if no rows match, so the caller can skip a join.
        """
        if not self._table.exists(before=step):
            return None
        timestamp = F.col(self._time)
        micros = F.unix_micros(self._time)
        margin = margin_seconds * MICROS_PER_SECOND
        by_day = df.groupBy(floor_div(micros, _MICROS_PER_DAY).alias("day"))
        ranges = _merge_consecutive_days(
            by_day.agg(F.min(micros) - margin, F.max(micros) + margin)
            .dropna()
            .collect()
        )
        if not ranges:
            return None
        history_df = self._table.read(before=step).filter(
            _in_any_range(timestamp, ranges)
        )
        return None if history_df.isEmpty() else history_df

    def unseen(self, df: DataFrame, keys: list[str], step: int) -> DataFrame:
        """Drop rows whose keys appeared before ``step``. Assumes duplicates share a timestamp."""
        history_df = self.near(df, step)
        if history_df is None:
            return df
        if is_small(df):
            # Broadcast a small batch's keys to avoid shuffling the history.
            history_df = history_df.join(
                F.broadcast(df.select(keys)), keys, "left_semi"
            )
        return df.join(history_df.select(keys), keys, "left_anti")


def _merge_consecutive_days(daily_ranges: list[Row]) -> list[tuple[int, int]]:
    """Merge (day number, start, end) rows into one range per run of consecutive days."""
    ranges = {}
    for index, (day, start, end) in enumerate(sorted(daily_ranges)):
        ranges[day - index] = ranges.get(day - index, (start,))[0], end
    return list(ranges.values())


def _in_any_range(timestamp: Column, ranges: list[tuple[int, int]]) -> Column:
    """Combine the range predicates in a balanced OR tree to keep the expression shallow."""
    if len(ranges) == 1:
        return timestamp.between(
            *(F.timestamp_micros(F.lit(bound)) for bound in ranges[0])
        )
    return _in_any_range(timestamp, ranges[::2]) | _in_any_range(
        timestamp, ranges[1::2]
    )
