"""Jobs that segment permits by their eligibility for a sales call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from permitloom.operators.profiling import profile_keyword_hits
from permitloom.operators.segments import (
    KEYWORDS,
    SEGMENT_COLUMNS,
    count_segments,
    with_segment,
)
from permitloom.operators.skew import lookup_join
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, materialize


def segment_permits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Determine each permit's eligibility from its dwelling information or a keyword match.

    Writes all rows to ``segmented_permits``, partitioned by segment.
    """
    permits = Inputs(spark, input_dir).read("permits", required=SEGMENT_COLUMNS)
    written_df = Outputs(spark, output_dir).write(
        "segmented_permits", with_segment(permits, keywords), partition_by=["segment"]
    )
    return written_df.select("record_id", "upload_id", "eligible", "reason")


def segment_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each upload's eligible and ineligible permits, with percentages.

    Writes ``segment_report`` and its detail rows, ``segment_report_rows`` (partitioned by segment).
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    uploads = inputs.read("uploads")
    permits = inputs.read("permits", required=SEGMENT_COLUMNS)
    # The set of known uploads soon grows too large to broadcast, but the unknown IDs rarely do.
    unknown_upload_ids = (
        permits.select("upload_id").distinct().join(uploads, "upload_id", "left_anti")
    )
    report_permits = lookup_join(
        permits,
        materialize(unknown_upload_ids),
        ["upload_id"],
        row_id=["record_id"],
        how="left_anti",
    )
    written_df = outputs.write(
        "segment_report_rows", with_segment(report_permits), partition_by=["segment"]
    )
    return outputs.write("segment_report", count_segments(uploads, written_df))


def keyword_hits(
    spark: SparkSession, input_dir: str, *, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Measure each keyword's contribution to eligibility and count its substring-only matches."""
    return profile_keyword_hits(Inputs(spark, input_dir).read("permits"), keywords)
