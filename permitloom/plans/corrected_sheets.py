"""Incremental import of sheets that are corrected and saved again under the same path."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_midnight
from permitloom.operators import versions
from permitloom.operators.assignment import assign_owners_per_upload
from permitloom.operators.batches import BATCH_SIZE, with_batch_position
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.routing import filter_by_disposition
from permitloom.operators.skew import lookup_join
from permitloom.operators.territories import match_areas
from permitloom.operators.uploads import (
    rejected_uploads,
    select_upload_facts,
    with_validation_outcome,
)
from permitloom.plans.common import read_lookup
from permitloom.plans.exports import PayloadTables
from permitloom.plans.loading import SheetLoader
from permitloom.sources.inputs import Inputs
from permitloom.sources.landed_files import LandedFiles
from permitloom.sources.outputs import Outputs, materialize, run_concurrently
from permitloom.sources.schemas import AREA_HEADER
from permitloom.sources.sheet_files import NULL_TOKENS, RECORD_IDS_PER_UPLOAD


class VersionedImport:
    """Loads new sheet versions and exports the permits not yet exported from the same path.

    All rows are appended to ``version_rows``, partitioned by disposition; the exported rows form
    each path's export history. Invalid versions go to ``quarantined_versions``. These tables and
    the payloads are committed only once ``finished_uploads`` lists the versions. That table is
    shared with ``ResumableExport``, so ``crm_delivery`` sends these payloads without re-exporting.
    """

    def __init__(
        self,
        inputs: Inputs,
        outputs: Outputs,
        loader: SheetLoader,
        batch_size: int,
        run_stamp: str,
    ):
        self.inputs = inputs
        self.batch_size = batch_size
        self.run_stamp = run_stamp
        self._loader = loader
        self._finished = outputs.table("finished_uploads")
        commit_options = {"committed_by": self._finished.name}
        self.rows = outputs.table(
            "version_rows", partition_by=["disposition"], **commit_options
        )
        self._quarantine = outputs.table("quarantined_versions", **commit_options)
        self._payloads = PayloadTables(outputs, **commit_options)

    def run(self, landed_files: LandedFiles) -> None:
        """Load new files and import all versions that are loaded but not yet committed."""
        self._loader.load(landed_files)
        first_step = self._finished.next_step()
        last_step = self._loader.uploads.next_step() - 1
        validated_uploads = with_validation_outcome(
            self._loader.uploads.read_since(first_step)
        )
        routed = self._routed(
            validated_uploads, self._loader.permits.read_since(first_step)
        )
        exported = filter_by_disposition(
            self.rows.append(routed, last_step), "exported"
        )
        owner_ids = self.inputs.read("owner_ids")
        run_concurrently(
            self.inputs.spark,
            lambda: self._payloads.write(
                exported, owner_ids, self.run_stamp, last_step
            ),
            lambda: self._quarantine.append(
                rejected_uploads(validated_uploads), last_step
            ),
        )
        self._finished.append(
            validated_uploads.withColumn("attempt", F.lit(last_step + 1)), last_step
        )

    def _routed(self, validated_uploads: DataFrame, permits: DataFrame) -> DataFrame:
        source_files = validated_uploads.selectExpr(
            "upload_id", "file_id AS drop_id", "file_path", "version"
        )
        upload_facts = (
            select_upload_facts(validated_uploads)
            .drop("upload_valid")
            .join(source_files, "upload_id")
        )
        enriched = lookup_join(
            permits, upload_facts, ["upload_id"], row_id=["record_id"]
        ).withColumn("row_no", F.col("record_id") % RECORD_IDS_PER_UPLOAD)
        prior_exports = (
            filter_by_disposition(self.rows.read(), "exported")
            if self.rows.exists()
            else None
        )
        with_areas = match_areas(enriched, read_lookup(self.inputs))
        classified = materialize(
            versions.with_disposition_by_path(with_areas, prior_exports)
        )
        is_exported = F.col("disposition") == "exported"
        assigned = assign_owners_per_upload(
            classified, lambda df: df.filter(is_exported)
        ).drop("turn", "seat")
        batched = with_batch_position(assigned, self.batch_size)
        return batched.unionByName(
            classified.filter(~is_exported), allowMissingColumns=True
        )


def corrected_sheet_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    sheet_name: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    area_header: str = AREA_HEADER,
    split_day: str = "2024-01-01",
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
) -> DataFrame:
    """Import every version of each sheet, exporting only permits that earlier versions did not.

    Reads files from ``landing_dir``. If it is not set, processes the ``sheet_drops`` log in two
    runs: files landed before ``split_day``, then all files. See ``VersionedImport`` for the output
    tables. Returns the disposition of each row of every version imported so far.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    loader = SheetLoader(outputs, sheet_name, null_tokens, area_header)
    importer = VersionedImport(inputs, outputs, loader, batch_size, run_stamp)
    if landing_dir:
        importer.run(LandedFiles.of_folder(spark, landing_dir))
    else:
        drops = inputs.read("sheet_drops")
        for run_drops in (
            drops.filter(F.col("landed_at") < utc_midnight(split_day)),
            drops,
        ):
            importer.run(LandedFiles.of_drops(run_drops))
    routing_columns = ("disposition", "owner", "batch_no", "pos")
    return importer.rows.read().select(
        "drop_id", "row_no", "file_path", "version", *routing_columns
    )
