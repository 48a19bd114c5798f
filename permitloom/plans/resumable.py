"""A resumable export that writes each upload exactly once, even if interrupted at any point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_midnight
from permitloom.operators.assignment import get_assigned_permits
from permitloom.operators.batches import BATCH_SIZE, with_batch_position
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.skew import filter_to_key_range
from permitloom.operators.uploads import select_upload_facts, with_validation_outcome
from permitloom.plans.common import read_lookup
from permitloom.plans.exports import PayloadTables
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, cached


class ResumableExport:
    """Exports payloads for the uploads that are not yet in ``finished_uploads``.

    Each attempt writes its payloads under that table's next step, then commits by appending its
    uploads to the table. Readers see only committed steps, so payloads from an interrupted attempt
    stay invisible and are overwritten by the next attempt.
    """

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        batch_size: int = BATCH_SIZE,
        run_stamp: str = DEFAULT_RUN_STAMP,
    ):
        self.inputs = inputs
        self.batch_size = batch_size
        self.run_stamp = run_stamp
        self.finished = outputs.table("finished_uploads")
        self._claims = outputs.table("claimed_uploads")
        self.payloads = PayloadTables(outputs, committed_by=self.finished.name)

    def run(self, uploads: DataFrame) -> None:
        """Run one export attempt: claim the pending uploads, write their payloads and commit."""
        claimed_uploads = self.claim(uploads)
        if claimed_uploads is not None:
            self.write_payloads(claimed_uploads)
            self.finished.append(claimed_uploads)

    def claim(self, uploads: DataFrame) -> DataFrame | None:
        """Validate and claim pending uploads for a new ``attempt``. Return None if none remain."""
        if self.finished.exists():
            uploads = uploads.join(self.finished.read(), "upload_id", "left_anti")
            if uploads.isEmpty():
                return None
        attempt = F.lit(self._claims.next_step() + 1)
        return self._claims.replace(
            with_validation_outcome(uploads).withColumn("attempt", attempt)
        )

    def write_payloads(self, claimed_uploads: DataFrame) -> None:
        """Write the payloads of the valid claimed uploads, without committing them."""
        valid_uploads = select_upload_facts(claimed_uploads).filter("upload_valid")
        permits = filter_to_key_range(
            self.inputs.read("permits"), valid_uploads, "upload_id"
        )
        assigned_permits = get_assigned_permits(
            permits, read_lookup(self.inputs), valid_uploads, "inner"
        )
        owner_ids = self.inputs.read("owner_ids")
        step = self.finished.next_step()
        with cached(
            with_batch_position(assigned_permits, self.batch_size)
        ) as batched_permits:
            self.payloads.write(batched_permits, owner_ids, self.run_stamp, step)

    def written_counts(self) -> DataFrame:
        """Return each finished upload's attempt and its written record, batch and lead counts."""
        batch_aggs = F.sum("records").alias("records"), F.count("*").alias("batches")
        batch_counts = (
            self.payloads.record_batches.read().groupBy("upload_id").agg(*batch_aggs)
        )
        lead_agg = F.count("*").alias("leads")
        lead_counts = (
            self.payloads.lead_payloads.read().groupBy("upload_id").agg(lead_agg)
        )
        uploads = self.finished.read().select("upload_id", "attempt")
        return (
            uploads.join(batch_counts, "upload_id", "left")
            .join(lead_counts, "upload_id", "left")
            .fillna(0)
        )


def resume_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Export the uploads that earlier runs have not committed to this output directory."""
    inputs = Inputs(spark, input_dir)
    export = ResumableExport(inputs, Outputs(spark, output_dir), batch_size, run_stamp)
    export.run(inputs.read("uploads"))
    return export.written_counts()


def import_restart(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    split_day: str = "2024-01-01",
) -> DataFrame:
    """Simulate crash recovery and return the resulting output counts for each upload.

    The first attempt exports the uploads received before ``split_day``. The second claims the rest
    and hits the worst case: it stops after writing but before committing. The third completes.
    """
    inputs = Inputs(spark, input_dir)
    uploads = inputs.read("uploads")
    export = ResumableExport(inputs, Outputs(spark, output_dir))
    export.run(uploads.filter(F.col("received_at") < utc_midnight(split_day)))
    uncommitted_uploads = export.claim(uploads)
    if uncommitted_uploads is not None:
        export.write_payloads(uncommitted_uploads)
    export.run(uploads)
    return export.written_counts()
