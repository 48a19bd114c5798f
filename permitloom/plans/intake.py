"""Jobs that validate and ingest upload requests and landed sheet files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators import uploads
from permitloom.plans.loading import SheetLoader
from permitloom.sources import sheet_files
from permitloom.sources.inputs import Inputs
from permitloom.sources.landed_files import LandedFiles
from permitloom.sources.outputs import Outputs, cached, run_concurrently
from permitloom.sources.schemas import AREA_HEADER, SHEET_ROWS_SCHEMA
from permitloom.sources.sheet_files import CSV, NULL_TOKENS, WORKBOOK


def validate_uploads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each upload's file, CRM connection status and required columns.

    Writes invalid uploads to ``rejected_uploads`` with their first validation error.
    """
    validated = uploads.with_validation_outcome(
        Inputs(spark, input_dir).read("uploads")
    )
    Outputs(spark, output_dir).write(
        "rejected_uploads", uploads.rejected_uploads(validated)
    )
    return validated.select(
        "upload_id", "outcome", "missing_column", "status_code", "message"
    )


def header_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each upload's missing, unknown and duplicate headers so the sender can fix them."""
    return uploads.find_header_issues(Inputs(spark, input_dir).read("uploads"))


def workbook_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sheet_name: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    area_header: str = AREA_HEADER,
) -> DataFrame:
    """Load the named sheet (default: the first) of every landed workbook into one table.

    Writes rows to ``workbook_rows``, and invalid files with the reason to ``workbook_quarantine``.
    """
    workbooks = sheet_files.filter_by_extension(
        Inputs(spark, input_dir).read("sheet_files"), WORKBOOK
    )
    grid = sheet_files.parse_workbook_grid(workbooks, sheet_name, area_header)
    return _store_sheets(grid, null_tokens, Outputs(spark, output_dir), "workbook")


def csv_sheet_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
    area_header: str = AREA_HEADER,
) -> DataFrame:
    """Load every landed CSV export into one table, using each file's own header row.

    Writes rows to ``csv_rows``, and invalid files with the reason to ``csv_quarantine``.
    """
    csv_files = sheet_files.filter_by_extension(
        Inputs(spark, input_dir).read("sheet_files"), CSV
    )
    grid = sheet_files.parse_csv_grid(csv_files, area_header)
    return _store_sheets(grid, null_tokens, Outputs(spark, output_dir), "csv")


def load_sheet_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    sheet_name: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    area_header: str = AREA_HEADER,
    probe_status: int | None = None,
) -> DataFrame:
    """Append new or changed workbooks and CSV exports to ``uploads`` and ``permits``.

    The output directory then serves as input to every other job. Reads files from ``landing_dir``
    if given, otherwise from the ``sheet_files`` table; see ``SheetLoader``. Without a
    ``probe_status``, the connection check is deferred to the job that sends the requests. Returns
    the new uploads with their permit counts.
    """
    loader = SheetLoader(
        Outputs(spark, output_dir), sheet_name, null_tokens, area_header
    )
    loader.load(LandedFiles.of(Inputs(spark, input_dir), landing_dir), probe_status)
    counts = (
        loader.permits.read_last_step()
        .groupBy("upload_id")
        .agg(F.count("*").alias("permits"))
    )
    return (
        uploads.with_validation_outcome(loader.uploads.read_last_step())
        .join(counts, "upload_id", "left")
        .select("upload_id", "file_id", "file_path", "outcome", "permits")
        .fillna(0)
    )


def _store_sheets(
    grid: DataFrame, null_tokens: Sequence[str], outputs: Outputs, kind: str
) -> DataFrame:
    with cached(
        sheet_files.map_to_sheet_columns(grid, null_tokens).drop("extra_cells")
    ) as parsed:
        rows = sheet_files.get_data_rows(parsed)
        invalid_files = sheet_files.get_file_validation_results(parsed).filter(
            F.col("outcome") != "valid"
        )
        stored, _ = run_concurrently(
            outputs.spark,
            lambda: outputs.write(f"{kind}_rows", rows, schema=SHEET_ROWS_SCHEMA),
            lambda: outputs.write(f"{kind}_quarantine", invalid_files),
        )
    return stored
