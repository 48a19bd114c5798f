"""CRM delivery status reports for uploads and permits."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_month
from permitloom.operators.batches import batch_number
from permitloom.operators.uploads import status_code


def count_routed_permits(routed: DataFrame) -> DataFrame:
    """Count total, eligible, assigned and unmatched permits per upload."""
    disposition = F.col("disposition")
    return routed.groupBy("upload_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if("eligible").alias("eligible"),
        F.count_if(disposition == "assigned").alias("assigned"),
        F.count_if(disposition == "unmatched").alias("unmatched"),
    )


def run_summary(
    checked_uploads: DataFrame,
    routing_counts: DataFrame,
    push_totals: DataFrame,
    lead_totals: DataFrame,
) -> DataFrame:
    """Summarize each checked upload from its routing counts, push totals and lead totals.

    An upload is ``ok`` if the CRM accepted at least one record; the counts show partial failures.
    """
    outcome = F.col("outcome")
    final_outcome = (
        F.when(outcome != "valid", outcome)
        .when(F.col("assigned") == 0, "no_records")
        .when(F.col("succeeded") == 0, "push_failed")
        .otherwise("ok")
    )
    success_message = F.format_string(
        "The CRM accepted %d records and created %d leads for %d assigned permits.",
        "succeeded",
        "leads_created",
        "assigned",
    )
    message = (
        F.when(outcome == "ok", success_message)
        .when(
            outcome == "no_records",
            "The sheet has no eligible permit in a listed area.",
        )
        .when(outcome == "push_failed", "The CRM accepted none of the sheet's records.")
        .otherwise(F.col("message"))
    )
    metric_cols = [
        *routing_counts.drop("upload_id").columns,
        "succeeded",
        "failed",
        "leads_created",
    ]
    return (
        checked_uploads.join(routing_counts, "upload_id", "left")
        .join(push_totals, "upload_id", "left")
        .join(lead_totals, "upload_id", "left")
        .fillna(0, metric_cols)
        .withColumn("outcome", final_outcome)
        .select(
            "upload_id",
            "outcome",
            status_code(outcome == "ok").alias("status_code"),
            (outcome == "ok").alias("status"),
            message.alias("message"),
            *metric_cols,
        )
    )


def workbook_name(upload_id: Column, disposition: Column, part: Column) -> Column:
    """Return the file name of an exported workbook."""
    return F.format_string("upload-%d-%s-%d.xlsx", upload_id, disposition, part)


def notices(
    segment_counts: DataFrame, unmatched_alerts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Format each upload's eligibility report and unmatched-area alert as emails to the team."""

    def build_attachment_names(disposition: str, row_count: Column) -> Column:
        parts = F.when(
            row_count > 0,
            F.sequence(F.lit(0), batch_number(row_count - 1, rows_per_file)),
        )
        format_name = partial(workbook_name, F.col("upload_id"), F.lit(disposition))
        return F.transform(parts, format_name)

    file_name = F.substring_index("file_path", "/", -1)
    unmatched_count = F.zeroifnull("unmatched_rows")
    counts = segment_counts.join(
        unmatched_alerts.drop("file_path"), "upload_id", "left"
    )
    reports = counts.filter(F.col("total_rows") > 0).select(
        "upload_id",
        F.lit("segment_report").alias("kind"),
        F.format_string("Eligibility report for %s", file_name).alias("subject"),
        F.format_string(
            "Of %d permits, %d (%.1f%%) are eligible and %d (%.1f%%) are not. Please check "
            "whether the ineligible ones lack dwelling information, and send them again if so.",
            "total_rows",
            "eligible",
            "eligible_pct",
            "ineligible",
            "ineligible_pct",
        ).alias("body"),
        F.concat_ws(
            ",",
            build_attachment_names("assigned", F.col("eligible") - unmatched_count),
            build_attachment_names("unmatched", unmatched_count),
            build_attachment_names("ineligible", F.col("ineligible")),
        ).alias("attachments"),
    )
    alerts = unmatched_alerts.select(
        "upload_id",
        F.lit("unmatched_alert").alias("kind"),
        F.format_string("Areas without a sales owner in %s", file_name).alias(
            "subject"
        ),
        F.format_string(
            "%d eligible permits with %d different area names found no sales owner; %d others "
            "did. Please add the areas to the territory map or assign the permits by hand.",
            "unmatched_rows",
            "distinct_areas",
            "assigned_rows",
        ).alias("body"),
        F.concat_ws(",", build_attachment_names("unmatched", unmatched_count)).alias(
            "attachments"
        ),
    )
    return reports.unionByName(alerts)


def build_monthly_funnel(
    segmented: DataFrame, upload_facts: DataFrame, sent: DataFrame
) -> DataFrame:
    """Count the permits that passed each funnel stage, by month.

    ``segmented`` contains all permits. ``sent`` contains the assigned permits from valid uploads,
    with their record ``outcome`` and ``has_lead`` columns.
    """
    month = utc_month(F.col("loaded_at")).alias("month")
    is_accepted = F.col("outcome") == "accepted"
    is_valid = F.col("upload_valid")
    ingestion_counts = (
        segmented.groupBy("upload_id", month)
        .agg(F.count("*").alias("received"), F.count_if("eligible").alias("eligible"))
        .join(upload_facts, "upload_id", "left")
        .groupBy("month")
        .agg(
            F.sum("received").alias("received"),
            F.sum(F.when(is_valid, F.col("received"))).alias("validated"),
            F.sum(F.when(is_valid, F.col("eligible"))).alias("eligible"),
        )
    )
    delivery_counts = sent.groupBy(month).agg(
        F.count("*").alias("assigned"),
        F.count_if(is_accepted).alias("records_accepted"),
        F.count_if("has_lead").alias("leads_created"),
        F.count_if(is_accepted & F.col("has_lead")).alias("complete"),
    )
    funnel = ingestion_counts.join(delivery_counts, "month", "left").fillna(0)
    return funnel.withColumn("completion_rate", F.col("complete") / F.col("received"))


def find_record_lead_gaps(permits: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return permits that have either an accepted record or a lead, but not both.

    ``permits`` must have ``lead_calls`` and ``has_lead``; ``outcomes`` covers the sent records.
    """
    has_lead = F.col("has_lead")
    return (
        permits.join(outcomes.select("record_id", "outcome"), "record_id", "left")
        .filter(F.col("outcome").eqNullSafe("accepted") != has_lead)
        .select(
            "record_id",
            "upload_id",
            F.when(has_lead, "record_missing").otherwise("lead_missing").alias("gap"),
            F.coalesce("outcome", F.lit("not_sent")).alias("record_outcome"),
            "lead_calls",
        )
    )
