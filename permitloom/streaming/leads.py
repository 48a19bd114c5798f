"""Streaming jobs for individual leads: those created by the CRM and those posted in requests."""

from pyspark.sql import DataFrame, SparkSession

from permitloom.operators import confirmations, lead_requests
from permitloom.sources.history import History
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, cached, run_concurrently
from permitloom.streaming.runner import run_stream, sum_by_key


def stream_lead_confirmation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``lead_confirmations``: whether each created lead was looked up within ten minutes.

    A stream-stream outer join requires watermarks, which would drop late rows and delay the most
    recent unconfirmed leads. Instead, both sides are stored in ``lead_events``, and each
    micro-batch is matched against the stored events for the same leads and time range.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    history = History(outputs, "lead_events", "at")
    confirmations_table = outputs.merged_table(
        "lead_confirmations", confirmations.fullest_pairings
    )

    def process_batch(batch_df: DataFrame, step: int) -> None:
        with cached(batch_df.distinct()) as new_events:
            stored_events = history.near(new_events, step, confirmations.WINDOW_SECONDS)
            events = (
                new_events
                if stored_events is None
                else confirmations.merge_earlier_events(new_events, stored_events)
            )
            run_concurrently(
                spark,
                lambda: history.add(new_events, step, batch_df),
                lambda: confirmations_table.merge(
                    confirmations.match_creations_to_lookups(events), step, batch_df
                ),
            )

    stream = confirmations.lead_events(
        inputs.stream("lead_responses", max_files_per_batch, poll_interval),
        inputs.stream("lead_details", max_files_per_batch, poll_interval),
    )
    run_stream(stream, process_batch, outputs, "lead_confirmations", poll_interval)
    return confirmations_table.read()


def stream_lead_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Ingest lead requests as they arrive and maintain ``daily_leads`` by UTC day and source.

    Leads are appended to ``accepted_leads`` and invalid requests to ``quarantined_requests``.
    Requests are deduplicated against the IDs in ``seen_requests``.
    """
    outputs = Outputs(spark, output_dir)
    seen_requests = History(outputs, "seen_requests", "received_at")
    accepted_table = outputs.table("accepted_leads")
    quarantine_table = outputs.table("quarantined_requests")
    daily_table = outputs.merged_table("daily_leads", daily_totals)

    def process_batch(batch_df: DataFrame, step: int) -> None:
        new_requests = seen_requests.unseen(
            lead_requests.validate_requests(batch_df), ["request_id"], step
        )
        with cached(new_requests):
            leads, *_ = run_concurrently(
                spark,
                lambda: accepted_table.append(
                    lead_requests.posted_leads(new_requests), step
                ),
                lambda: quarantine_table.append(
                    lead_requests.rejected_requests(new_requests), step
                ),
                lambda: seen_requests.add(
                    new_requests.select("request_id", "received_at"), step, batch_df
                ),
            )
        daily_table.merge(lead_requests.count_daily_leads(leads), step)

    stream = Inputs(spark, input_dir).stream(
        "lead_requests", max_files_per_batch, poll_interval
    )
    run_stream(stream, process_batch, outputs, "daily_leads", poll_interval)
    return daily_table.read()


def daily_totals(counts: DataFrame) -> DataFrame:
    """Sum the counts by day and source."""
    return sum_by_key(counts, ["day", "source"])
