"""The end-to-end import pipeline, from uploaded sheets to CRM request payloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import progress
from permitloom.operators.assignment import lookup_territories
from permitloom.operators.batches import BATCH_SIZE, batch_number, compute_batch_sizes
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.leads import summarize_lead_creation
from permitloom.operators.ordering import with_global_row_number, with_predecessor
from permitloom.operators.pushes import count_batch_outcomes, summarize_pushes
from permitloom.operators.routing import filter_by_disposition, route_permits
from permitloom.operators.segments import count_segments, with_segment
from permitloom.operators.skew import broadcast_if_small
from permitloom.operators.unmatched import build_upload_alerts
from permitloom.operators.uploads import (
    rejected_uploads,
    select_upload_facts,
    filter_valid_uploads,
    with_validation_outcome,
)
from permitloom.plans.common import (
    read_permits_and_lookup,
    read_log,
    read_lookup,
    read_upload_facts,
)
from permitloom.plans.exports import PayloadTables
from permitloom.sources import sheet_files
from permitloom.sources.inputs import Inputs
from permitloom.sources.landed_files import LandedFiles
from permitloom.sources.outputs import Outputs, materialize, run_concurrently
from permitloom.sources.schemas import AREA_HEADER, EXTRA_CELLS, REQUIRED_COLUMNS

ROWS_PER_WORKBOOK = 10_000


def permit_import_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Run the full import and return one summary row per upload.

    Writes the ``export_sheets`` tables and ``run_summary``. No requests are sent: their outcomes
    are read from the CRM response logs.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    validated = with_validation_outcome(inputs.read("uploads"))
    permits = inputs.read("permits", required=REQUIRED_COLUMNS)
    routed = export_sheets(validated, permits, inputs, outputs, batch_size, run_stamp)

    assigned = filter_by_disposition(routed, "assigned")
    batches = compute_batch_sizes(assigned, batch_size)
    outcomes = count_batch_outcomes(batches, read_log(inputs, "push_responses"))
    summary = progress.run_summary(
        validated,
        progress.count_routed_permits(routed),
        summarize_pushes(validated, outcomes),
        summarize_lead_creation(
            validated, assigned, read_log(inputs, "lead_responses")
        ),
    )
    return outputs.write("run_summary", summary)


def sheet_file_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    sheet_name: str | None = None,
    null_tokens: Sequence[str] = sheet_files.NULL_TOKENS,
    area_header: str = AREA_HEADER,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Run the import directly from workbooks and CSV exports, and return row counts per file.

    Reads files from ``landing_dir`` if given, otherwise from the ``sheet_files`` table. Each file
    gets an ``upload_id``, and a row's ``record_id`` is ``upload_id * 2**31`` plus its row number.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    landed_files = LandedFiles.of(inputs, landing_dir)
    upload_ids = materialize(
        with_global_row_number(
            landed_files.sheet_ids(), [F.col("file_id")], "upload_id"
        )
    )
    upload_files = landed_files.rows.join(
        broadcast_if_small(upload_ids), "file_id"
    ).withColumn("file_id", F.col("upload_id"))
    parsed = materialize(
        sheet_files.read_sheets(upload_files, sheet_name, null_tokens, area_header)
    )

    validation_results = sheet_files.get_file_validation_results(
        parsed
    ).withColumnRenamed("file_id", "upload_id")
    validated = validation_results.withColumnRenamed("file_name", "file_path")
    permits = sheet_files.to_permits(parsed)
    routed = export_sheets(validated, permits, inputs, outputs, batch_size, run_stamp)
    summary = upload_ids.join(validation_results.drop("headers"), "upload_id").join(
        progress.count_routed_permits(routed), "upload_id", "left"
    )
    return outputs.write("file_summary", summary.fillna(0))


def import_notices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Format each valid upload's eligibility report and unmatched-area alert as messages.

    Writes them to ``notices``, the outbox table for the team's email sender. ``attachments``
    lists the files that ``review_workbooks`` generates with the same ``rows_per_file``.
    """
    inputs = Inputs(spark, input_dir)
    valid_uploads = filter_valid_uploads(
        with_validation_outcome(inputs.read("uploads"))
    )
    permits, lookup = read_permits_and_lookup(inputs)
    reports = count_segments(valid_uploads, with_segment(permits))
    alerts = build_upload_alerts(
        lookup_territories(permits, lookup), valid_uploads
    ).dropna(subset="file_path")
    notices = progress.notices(reports, materialize(alerts), rows_per_file)
    return Outputs(spark, output_dir).write("notices", notices)


def review_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export each valid upload's assigned, unmatched and ineligible rows as workbooks.

    The workbooks are attachments to ``import_notices`` for spreadsheet users. Assigned rows are in
    send order and include their owner, and a loaded sheet's extra columns are preserved. Each
    disposition is split into its own part files. The files are written to ``review_workbooks``
    with the ``sheet_files`` columns, so corrected files can be reimported.
    """
    inputs = Inputs(spark, input_dir)
    permits = inputs.read("permits", required=REQUIRED_COLUMNS, extra=EXTRA_CELLS)
    routed = route_permits(permits, read_upload_facts(inputs), read_lookup(inputs))
    unassigned = filter_by_disposition(routed, "unmatched", "ineligible").withColumn(
        "set", F.concat_ws("-", "upload_id", "disposition")
    )
    in_sheet_order = with_predecessor(
        unassigned, "set", [F.col("record_id")], "record_id"
    )
    rows = filter_by_disposition(routed, "assigned").unionByName(
        in_sheet_order.withColumn("send_index", F.col("earlier_rows")).select(
            routed.columns
        )
    )
    file_key = ["upload_id", "disposition", "part"]
    file_name = progress.workbook_name(*map(F.col, file_key))
    rows = rows.withColumn("part", batch_number(F.col("send_index"), rows_per_file))
    workbooks = sheet_files.build_workbooks(rows, file_key, "send_index").withColumns(
        {"file_id": F.xxhash64(file_name), "file_name": file_name}
    )
    stored = Outputs(spark, output_dir).write("review_workbooks", workbooks)
    return stored.select(*file_key, "file_name", "permits")


def export_sheets(
    validated_uploads: DataFrame,
    permits: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    batch_size: int,
    run_stamp: str,
) -> DataFrame:
    """Route and export the permits of valid uploads, and return the stored rows.

    Writes ``routed_permits``, partitioned by segment and disposition, and derives
    ``record_batches``, ``lead_payloads``, ``segment_report`` and ``unmatched_alerts`` from it.
    Invalid uploads are written to ``rejected_uploads``.
    """
    routed = route_permits(
        permits, select_upload_facts(validated_uploads), read_lookup(inputs), batch_size
    )
    stored, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.write(
            "routed_permits", routed, partition_by=["segment", "disposition"]
        ),
        lambda: outputs.write("rejected_uploads", rejected_uploads(validated_uploads)),
    )
    valid_uploads = filter_valid_uploads(validated_uploads)
    assigned = filter_by_disposition(stored, "assigned")
    eligible = filter_by_disposition(stored, "assigned", "unmatched")
    run_concurrently(
        outputs.spark,
        lambda: PayloadTables(outputs).write(
            assigned, inputs.read("owner_ids"), run_stamp
        ),
        lambda: outputs.write("segment_report", count_segments(valid_uploads, stored)),
        lambda: outputs.write(
            "unmatched_alerts", build_upload_alerts(eligible, valid_uploads)
        ),
    )
    return stored
