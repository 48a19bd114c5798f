"""Streaming jobs that monitor both CRM response logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitloom.functions.dates import MICROS_PER_SECOND, utc_day, utc_hour
from permitloom.functions.numbers import floor_div
from permitloom.operators.responses import union_channels, parse_responses
from permitloom.operators.skew import repartition_if_small
from permitloom.sources.history import History
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import MergedTable, Outputs, cached, run_concurrently
from permitloom.streaming.runner import run_stream, sum_by_key

HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR = 500
# Maximum gap between consecutive failed calls in the same outage.
OUTAGE_GAP_SECONDS = 300

_CALL_KEY = ["channel", "call_id"]


def stream_push_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``hourly_health``: call and item outcome counts per channel and UTC hour.

    Calls are deduplicated against the IDs in ``counted_calls``.
    """
    outputs = Outputs(spark, output_dir)
    seen_calls = History(outputs, "counted_calls", "sent_at")
    hourly_table = outputs.merged_table("hourly_health", hourly_totals)

    def process_batch(batch_df: DataFrame, step: int) -> None:
        responses = parse_responses(repartition_if_small(batch_df))
        calls = responses.select(*_CALL_KEY, "sent_at", "good", "succeeded", "failed")
        _merge_new_calls(calls, _to_hourly_counts, hourly_table, seen_calls, step)

    stream = _read_call_stream(
        Inputs(spark, input_dir), max_files_per_batch, poll_interval
    )
    run_stream(stream, process_batch, outputs, "hourly_health", poll_interval)
    return hourly_table.read()


def stream_crm_outages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``outages``: intervals of calls that need a retry (no response, HTTP 429 or 5xx).

    Each new failed call is a zero-length interval that is merged with the stored outages, so a
    late-arriving call can extend an outage or merge two. Calls are deduplicated against the IDs
    in ``failing_calls``.
    """
    outputs = Outputs(spark, output_dir)
    seen_calls = History(outputs, "failing_calls", "sent_at")
    outages_table = outputs.merged_table("outages", join_outages)

    def process_batch(calls: DataFrame, step: int) -> None:
        _merge_new_calls(calls, _to_outages, outages_table, seen_calls, step)

    status = F.col("http_status")
    failed_calls = _read_call_stream(
        Inputs(spark, input_dir), max_files_per_batch, poll_interval
    ).filter(
        status.isNull()
        | (status == HTTP_TOO_MANY_REQUESTS)
        | (status >= HTTP_SERVER_ERROR)
    )
    run_stream(
        failed_calls.select(*_CALL_KEY, "sent_at"),
        process_batch,
        outputs,
        "outages",
        poll_interval,
    )
    return outages_table.read()


def _merge_new_calls(
    calls: DataFrame,
    to_updates: Callable[[DataFrame], DataFrame],
    target_table: MergedTable,
    seen_calls: History,
    step: int,
) -> None:
    """Deduplicate calls against the history table and merge each one exactly once.

    Deduplicating in the streaming state store would require keeping every ID in state forever.
    """
    with cached(seen_calls.unseen(calls.distinct(), _CALL_KEY, step)) as new_calls:
        run_concurrently(
            target_table.spark,
            lambda: seen_calls.add(
                new_calls.select(*_CALL_KEY, "sent_at"), step, calls
            ),
            lambda: target_table.merge(to_updates(new_calls), step, calls),
        )


def _to_hourly_counts(calls: DataFrame) -> DataFrame:
    return calls.select(
        "channel",
        utc_hour(F.col("sent_at")).alias("hour_start"),
        F.lit(1).cast("bigint").alias("calls"),
        (~F.col("good")).cast("bigint").alias("failed_calls"),
        F.col("succeeded").alias("items_succeeded"),
        F.col("failed").alias("items_failed"),
    )


def _to_outages(calls: DataFrame) -> DataFrame:
    return calls.select(
        F.col("sent_at").alias("started_at"),
        F.col("sent_at").alias("ended_at"),
        (F.col("channel") == "record").cast("bigint").alias("batch_calls"),
        (F.col("channel") == "lead").cast("bigint").alias("lead_calls"),
    )


def hourly_totals(counts: DataFrame) -> DataFrame:
    """Sum the counts by channel and hour."""
    return sum_by_key(counts, ["channel", "hour_start"])


def join_outages(outages: DataFrame) -> DataFrame:
    """Merge outages that overlap or are at most ``OUTAGE_GAP_SECONDS`` apart.

    Outages that start in the same gap-sized time bucket always merge, so they are pre-aggregated
    to one row per bucket regardless of how many calls failed. Buckets are then merged within each
    day. Only the per-day results, whose count is bounded by the date range, are sorted globally.
    """
    time_bucket = floor_div(F.unix_seconds("started_at"), OUTAGE_GAP_SECONDS)
    per_bucket = _aggregate_outages(outages.withColumn("slot", time_bucket), ["slot"])
    per_day = _merge_adjacent_outages(
        per_bucket.withColumn("day", utc_day(F.col("started_at"))), ["day"]
    )
    return _merge_adjacent_outages(per_day, [])


def _merge_adjacent_outages(outages: DataFrame, partition_cols: list[str]) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(prev_max_end)
    flagged = outages.withColumn(
        "is_new", gap_micros > OUTAGE_GAP_SECONDS * MICROS_PER_SECOND
    )
    numbered = flagged.withColumn("outage_no", F.count_if("is_new").over(window))
    return _aggregate_outages(numbered, [*partition_cols, "outage_no"])


def _aggregate_outages(outages: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate each group into one outage, from its earliest start to its latest end."""
    intervals = outages.groupBy(group_cols).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("batch_calls").alias("batch_calls"),
        F.sum("lead_calls").alias("lead_calls"),
    )
    return intervals.drop(*group_cols)


def _read_call_stream(
    inputs: Inputs, max_files_per_batch: int | None, poll_interval: str | None
) -> DataFrame:
    return union_channels(
        inputs.stream("push_responses", max_files_per_batch, poll_interval),
        inputs.stream("lead_responses", max_files_per_batch, poll_interval),
    )
