"""Jobs that propagate territory map and permit corrections to the CRM."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import (
    assignment,
    crm_shapes,
    lead_updates,
    manual_decisions,
    payloads,
)
from permitloom.operators.batches import BATCH_SIZE, with_batch_position
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.leads import parse_lead_creations
from permitloom.operators.ordering import with_global_row_number
from permitloom.operators.skew import broadcast_if_small, lookup_join
from permitloom.plans.common import (
    read_permits_and_lookup,
    read_edited_lookup,
    read_log,
    read_upload_facts,
    with_permit_columns,
)
from permitloom.plans.exports import LEAD_PAYLOADS_SCHEMA, MIXED_BATCHES_SCHEMA
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, cached, materialize, run_concurrently
from permitloom.sources.schemas import REQUIRED_COLUMNS

LEAD_UPDATES_SCHEMA = "lead_id string, sent_record_id bigint, record_id bigint, changed_fields string, payload string"


class CorrectionTables:
    """The ``exported_corrections`` table and the two payload tables that it commits."""

    def __init__(self, outputs: Outputs):
        self.exported = outputs.table("exported_corrections")
        payload_table = partial(
            outputs.table, file_format="json", committed_by=self.exported.name
        )
        self.batches = payload_table("correction_batches", schema=MIXED_BATCHES_SCHEMA)
        self.leads = payload_table("correction_leads", schema=LEAD_PAYLOADS_SCHEMA)


def correction_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Export, once each, unmatched permits since assigned by a territory edit or manually.

    The edited map takes precedence over manual assignments. Records are batched across uploads,
    with batch numbers continuing from the previous run. No lead is exported for a permit that
    already has one in the CRM. Run ``crm_delivery`` on the same output directory to send the
    payloads (see ``CorrectionTables``). Returns all permits exported so far.
    """
    inputs = Inputs(spark, input_dir)
    tables = CorrectionTables(Outputs(spark, output_dir))
    assigned = _get_newly_assigned_permits(inputs)
    first_batch_no = 0
    if tables.exported.exists():
        assigned = assigned.join(tables.exported.read(), "record_id", "left_anti")
        first_batch_no = (
            tables.exported.read().agg(F.max("batch_no") + 1).first()[0] or 0
        )
    assigned = materialize(assigned)
    numbered = with_global_row_number(
        assigned, [F.col("upload_id"), F.col("record_id")], "send_index"
    )
    numbered = numbered.withColumn(
        "send_index", F.col("send_index") + first_batch_no * batch_size
    )
    with_origin = numbered.withColumn("origin", F.struct("record_id", "upload_id"))
    responses = read_log(inputs, "lead_responses").join(
        broadcast_if_small(assigned), "record_id", "semi"
    )
    owner_ids = inputs.read("owner_ids")

    with cached(
        with_permit_columns(with_batch_position(with_origin, batch_size), inputs)
    ) as batched:
        records = materialize(crm_shapes.permit_records(batched, owner_ids, run_stamp))
        without_lead = batched.join(
            parse_lead_creations(responses), "record_id", "left_anti"
        )
        leads = payloads.lead_payloads(crm_shapes.lead_records(without_lead, owner_ids))
        written_leads, _ = run_concurrently(
            spark,
            lambda: tables.leads.append(leads),
            lambda: tables.batches.append(payloads.build_cross_upload_batches(records)),
        )
    exported = (
        records.join(assigned.drop("upload_id"), "record_id")
        .join(written_leads.select("record_id", "payload"), "record_id", "left")
        .select(
            *(
                "record_id",
                "upload_id",
                "source",
                "owner",
                "batch_no",
                "pos",
                "lead_owner",
            ),
            F.isnotnull("payload").alias("lead_exported"),
            payloads.record_json().alias("record_json"),
            F.col("payload").alias("lead_payload"),
        )
    )
    tables.exported.append(exported)
    return tables.exported.read()


def lead_update_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an update for each lead whose permit was later resubmitted with different values.

    Uses the permit's latest row in a valid upload and preserves the lead's owner. The payloads
    contain only the changed fields and overwrite the JSON Lines table ``lead_updates``.
    """
    inputs = Inputs(spark, input_dir)
    (permits, lookup), upload_facts = read_permits_and_lookup(
        inputs
    ), read_upload_facts(inputs)
    id_columns = ("record_id", "sent_record_id")
    created_leads = parse_lead_creations(read_log(inputs, "lead_responses"))
    sent_permits = materialize(lead_updates.get_sent_permits(created_leads))
    owners = (
        assignment.assign_owners(permits, lookup).select("record_id", "owner").dropna()
    )
    version_pairs = materialize(
        lead_updates.find_later_versions(permits, upload_facts.filter("upload_valid"))
        .join(owners.withColumnRenamed(*id_columns), "sent_record_id")
        .join(sent_permits.select("sent_record_id").distinct(), "sent_record_id")
    )

    def build_leads(id_column: str) -> DataFrame:
        """Build a lead from each pair's sent or corrected row, keyed by the sent record's ID."""
        selected = version_pairs.select(
            F.col(id_column).alias("record_id"), "sent_record_id", "owner"
        )
        enriched = _with_upload_facts(
            with_permit_columns(selected, inputs), upload_facts, "left"
        )
        keyed_by_sent_id = enriched.withColumn("record_id", F.col("sent_record_id"))
        return materialize(
            crm_shapes.lead_records(keyed_by_sent_id, inputs.read("owner_ids"))
        )

    lead_versions = run_concurrently(
        spark, *(partial(build_leads, column) for column in reversed(id_columns))
    )
    changed = lead_updates.find_changed_leads(*lead_versions).withColumnRenamed(
        *id_columns
    )
    changed = version_pairs.drop("owner").join(changed, "sent_record_id")
    updates = lookup_join(
        sent_permits, changed, ["sent_record_id"], row_id=["lead_id"], how="inner"
    )
    table = Outputs(spark, output_dir).table(
        "lead_updates", file_format="json", schema=LEAD_UPDATES_SCHEMA
    )
    return table.replace(lead_updates.with_update_payload(updates))


def _get_newly_assigned_permits(inputs: Inputs) -> DataFrame:
    """Return unmatched permits in valid uploads that now have an ``owner``, with its ``source``."""
    unmatched = assignment.unmatched_permits(*read_permits_and_lookup(inputs))
    pending = materialize(unmatched.select("record_id", "upload_id", *REQUIRED_COLUMNS))
    reprocessed = assignment.assign_owners(pending, read_edited_lookup(inputs))
    manual_entries = manual_decisions.build_manual_entries(
        inputs.read("manual_assignments")
    )
    assignments = reprocessed.join(
        manual_decisions.deciding_entries(manual_entries), "record_id", "left"
    ).select(
        "record_id",
        "upload_id",
        F.when(F.isnull("owner"), "manual").otherwise("map").alias("source"),
        F.coalesce("owner", "decision.owner").alias("owner"),
    )
    return _with_upload_facts(
        assignments.dropna(), read_upload_facts(inputs).filter("upload_valid"), "inner"
    )


def _with_upload_facts(
    permits: DataFrame, upload_facts: DataFrame, how: str
) -> DataFrame:
    return permits.join(broadcast_if_small(upload_facts), "upload_id", how)
