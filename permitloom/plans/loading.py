"""Incremental loading of landed files into the uploads and permits tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.operators.ordering import with_global_row_number, with_predecessor
from permitloom.operators.skew import broadcast_if_small, lookup_join
from permitloom.sources import sheet_files
from permitloom.sources.landed_files import LandedFiles
from permitloom.sources.outputs import Outputs, materialize, run_concurrently
from permitloom.sources.schemas import AREA_HEADER
from permitloom.sources.sheet_files import NULL_TOKENS


class SheetLoader:
    """Loads ``uploads`` and ``permits``, tracking processed file IDs in ``seen_files``.

    A file becomes an upload unless its content matches the latest upload with the same path. A
    sheet that is corrected, or was first read while partially copied, is therefore reloaded as
    that path's next ``version``. The three tables are committed atomically.
    """

    def __init__(
        self,
        outputs: Outputs,
        sheet_name: str | None = None,
        null_tokens: Sequence[str] = NULL_TOKENS,
        area_header: str = AREA_HEADER,
    ):
        self._read_options = sheet_name, null_tokens, area_header
        self.uploads = outputs.table("uploads")
        self.permits = outputs.table("permits", committed_by=self.uploads.name)
        self._seen = outputs.table("seen_files", committed_by=self.uploads.name)

    def load(self, landed_files: LandedFiles, probe_status: int | None = None) -> None:
        """Append new files as one step, continuing the upload ID sequence in arrival order.

        ``probe_status`` is the result of a connection check; without one, the check is deferred.
        """
        file_ids = landed_files.sheet_ids()
        if self._seen.exists():
            file_ids = file_ids.join(self._seen.read(), "file_id", "left_anti")
        file_ids = materialize(file_ids)
        new_files = materialize(landed_files.read(file_ids))
        new_uploads = materialize(self._numbered(materialize(self._changed(new_files))))
        upload_files = new_files.join(
            broadcast_if_small(new_uploads), "file_id"
        ).select(F.col("upload_id").alias("file_id"), "file_name", "content")
        parsed = materialize(sheet_files.read_sheets(upload_files, *self._read_options))
        is_unreadable = F.col("outcome") == "unreadable"
        validation_results = sheet_files.get_file_validation_results(parsed).select(
            F.col("file_id").alias("upload_id"),
            F.lit(probe_status).cast("int").alias("probe_status"),
            F.lit(probe_status is None).alias("probe_deferred"),
            F.when(~is_unreadable, F.col("headers")).alias("headers"),
            F.when(is_unreadable, F.col("message")).alias("fault"),
        )
        run_concurrently(
            file_ids.sparkSession,
            lambda: self.permits.append(sheet_files.to_permits(parsed)),
            lambda: self._seen.append(file_ids),
        )
        self.uploads.append(new_uploads.join(validation_results, "upload_id"))

    def _changed(self, new_files: DataFrame) -> DataFrame:
        """Return files that differ from their path's prior version, with ``earlier_versions``."""
        files = new_files.select(
            "file_id",
            F.col("file_name").alias("file_path"),
            F.col("landed_at").alias("received_at"),
            F.length("content").cast("bigint").alias("file_bytes"),
            F.sha2("content", 256).alias("digest"),
        )
        empty_uploads = files.limit(0).withColumn("version", F.lit(0))
        existing_uploads = (
            self.uploads.read() if self.uploads.exists() else empty_uploads
        )
        latest_versions = existing_uploads.groupBy("file_path").agg(
            F.max("version").alias("earlier_versions"),
            F.max_by("digest", "version").alias("last"),
        )
        with_previous_digest = with_predecessor(
            files, "file_path", _arrival_order(), "digest"
        )
        return (
            lookup_join(
                with_previous_digest,
                latest_versions,
                ["file_path"],
                row_id=["file_id"],
                probed=files,
            )
            .filter(~F.col("digest").eqNullSafe(F.coalesce("previous", "last")))
            .select(
                *files.columns,
                F.zeroifnull("earlier_versions").alias("earlier_versions"),
            )
        )

    def _numbered(self, changed_files: DataFrame) -> DataFrame:
        next_upload_id = self.uploads.read().count() if self.uploads.exists() else 0
        numbered = with_global_row_number(changed_files, _arrival_order(), "number")
        return with_predecessor(
            numbered, "file_path", _arrival_order(), "digest"
        ).select(
            (F.col("number") + next_upload_id).alias("upload_id"),
            *changed_files.drop("earlier_versions").columns,
            (F.col("earlier_versions") + F.col("earlier_rows") + 1)
            .cast("int")
            .alias("version"),
        )


def _arrival_order() -> list[Column]:
    return [F.unix_micros("received_at"), F.col("file_id")]
