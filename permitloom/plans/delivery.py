"""Jobs that call the live CRM API. See ``CallLog`` for failure handling."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import delivery, lead_requests
from permitloom.operators.batches import BATCH_SIZE
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.delivery import Crm, build_post_requests
from permitloom.operators.leads import summarize_lead_creation, parse_lead_creations
from permitloom.operators.pushes import (
    BATCH_KEY,
    count_batch_outcomes,
    summarize_pushes,
)
from permitloom.operators.skew import latest_per_key
from permitloom.operators.uploads import filter_valid_uploads
from permitloom.plans.call_logs import StepWatermark, CallLog
from permitloom.plans.common import exclude_processed
from permitloom.plans.corrections import CorrectionTables
from permitloom.plans.posted_leads import REQUEST_BATCHES_SCHEMA
from permitloom.plans.resumable import ResumableExport
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, cached


def crm_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    crm: Crm,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
    resend_in_doubt: bool = False,
) -> DataFrame:
    """Send records and leads from valid uploads, look up created leads and summarize per upload.

    Corrections written to the output directory by ``correction_export`` are also sent. Responses
    are appended to ``push_responses``, ``correction_responses``, ``lead_responses`` or
    ``lookup_responses``, and lookup responses are parsed into ``lead_details``. Reruns skip calls
    that the CRM has accepted or permanently rejected, so rerunning also recovers from an outage.
    ``in_doubt`` counts the calls per upload whose responses were lost. If the CRM connection check
    fails, the job aborts before sending anything.
    """
    delivery.check_connection(crm, crm.record_module)
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    export = ResumableExport(inputs, outputs, batch_size, run_stamp)
    export.run(inputs.read("uploads"))

    watermark = StepWatermark(outputs, "delivery_bookmark", rewind=resend_in_doubt)
    make_log = partial(CallLog, outputs, crm=crm, resend_in_doubt=resend_in_doubt)
    pushes = make_log("push_responses", BATCH_KEY)
    leads = make_log("lead_responses", ["record_id"])
    batch_settings = (crm.record_module, crm.pause_seconds)
    lead_settings = (crm.lead_module, 0)
    channels = [
        (export.payloads.record_batches, pushes, *batch_settings),
        (export.payloads.lead_payloads, leads, *lead_settings),
    ]
    corrections = CorrectionTables(outputs)
    if corrections.exported.exists():
        channels += [
            (
                corrections.batches,
                make_log("correction_responses", ["batch_no"]),
                *batch_settings,
            ),
            (corrections.leads, leads, *lead_settings),
        ]
    tables, completion_flags = [export.finished], []
    for payloads, log, module, pause in channels:
        completion_flags.append(
            log.send(
                build_post_requests(watermark.unsettled(payloads), module),
                watermark,
                pause,
            )
        )
        tables += [payloads, log.answers]

    lookups = make_log("lookup_responses", ["lead_id"], resend_in_doubt=True)
    lead_ids = (
        parse_lead_creations(watermark.unsettled(leads.answers))
        .select("lead_id")
        .dropna()
    )
    completion_flags.append(
        lookups.send(
            delivery.build_lookup_requests(lead_ids.distinct(), crm), watermark
        )
    )
    _append_lead_details(outputs, lookups)

    summary = _build_upload_summary(export, pushes, leads, watermark)
    merged_summary = _upsert_table(outputs, "delivery_summary", "upload_id", summary)
    watermark.store([*tables, lookups.answers], all(completion_flags))
    return merged_summary


def lead_request_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    crm: Crm,
    batch_size: int = BATCH_SIZE,
    resend_in_doubt: bool = False,
) -> DataFrame:
    """Send each request's leads to the CRM once, in batches, and return one result per request.

    New requests are appended to ``checked_requests`` and their batches to ``outgoing_requests``.
    Responses are logged in ``request_responses``. A rerun sends new requests, retries transient
    failures and updates ``request_results``.
    """
    delivery.check_connection(crm, crm.lead_module)
    requests = Inputs(spark, input_dir).read("lead_requests")
    outputs = Outputs(spark, output_dir)
    checked_requests = outputs.table("checked_requests")
    batches = outputs.table(
        "outgoing_requests",
        file_format="json",
        schema=REQUEST_BATCHES_SCHEMA,
        committed_by=checked_requests.name,
    )
    if checked_requests.exists():
        requests = exclude_processed(requests, checked_requests.read(), "request_id")
    with cached(lead_requests.validate_requests(requests)) as new_requests:
        batches.append(lead_requests.request_batches(new_requests, batch_size))
        checked_requests.append(new_requests.drop("body", "leads"))

    watermark = StepWatermark(outputs, "request_bookmark", rewind=resend_in_doubt)
    log = CallLog(
        outputs, "request_responses", lead_requests.BATCH_KEY, crm, resend_in_doubt
    )
    post_requests = build_post_requests(watermark.unsettled(batches), crm.lead_module)
    all_complete = log.send(post_requests, watermark, crm.pause_seconds)
    tables = [checked_requests, batches, log.answers]
    results = lead_requests.get_delivery_results(*map(watermark.unsettled, tables))
    merged_results = _upsert_table(outputs, "request_results", "request_id", results)
    watermark.store(tables, all_complete)
    return merged_results


def _append_lead_details(outputs: Outputs, lookup_log: CallLog) -> None:
    """Parse new lookups into a ``lead_details`` step numbered after the last response step read."""
    details = outputs.table("lead_details")
    last_step = lookup_log.answers.next_step() - 1
    if details.next_step() <= last_step:
        responses = lookup_log.answers.read_since(details.next_step())
        details.append(delivery.parse_lead_details(responses), last_step)


def _build_upload_summary(
    export: ResumableExport, pushes: CallLog, leads: CallLog, watermark: StepWatermark
) -> DataFrame:
    uploads = filter_valid_uploads(watermark.unsettled(export.finished))
    batches = watermark.unsettled(export.payloads.record_batches)
    lead_payloads = watermark.unsettled(export.payloads.lead_payloads)
    in_doubt_leads = lead_payloads.join(leads.in_doubt(watermark), "record_id").select(
        "upload_id"
    )
    in_doubt_calls = (
        pushes.in_doubt(watermark).select("upload_id").union(in_doubt_leads)
    )
    in_doubt_counts = in_doubt_calls.groupBy("upload_id").agg(
        F.count("*").alias("in_doubt")
    )
    return (
        summarize_pushes(
            uploads, count_batch_outcomes(batches, watermark.unsettled(pushes.answers))
        )
        .join(
            summarize_lead_creation(
                uploads, lead_payloads, watermark.unsettled(leads.answers)
            ),
            "upload_id",
        )
        .join(in_doubt_counts, "upload_id", "left")
        .fillna(0, "in_doubt")
    )


def _upsert_table(
    outputs: Outputs, name: str, key: str, updates: DataFrame
) -> DataFrame:
    """Upsert ``updates`` into the named table by ``key`` and return the merged table."""
    table = outputs.merged_table(
        name, lambda versions: latest_per_key(versions, [key], ["run_no"])
    )
    table.merge(updates.withColumn("run_no", F.lit(table.next_step())))
    return table.read().drop("run_no")
