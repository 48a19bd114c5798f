"""Segment permits by their eligibility as sales leads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.numbers import percentage
from permitloom.functions.text import contains_any, is_blank
from permitloom.sources.schemas import require_columns

SEGMENT_COLUMNS = ("dwelling_info", "nature")
# Development types that are eligible even without dwelling information.
KEYWORDS = (
    "premium fsi",
    "units",
    "mall",
    "theatre building",
    "screens",
    "dwelling units",
    "dwellings",
    "school building",
    "hospital",
    "college",
    "inst",
    "kalyana mandapam",
    "auditorium",
    "service apartment",
    "service apartments",
)


def has_dwelling() -> Column:
    """Return whether ``dwelling_info`` is non-blank."""
    return ~is_blank(F.col("dwelling_info"))


def has_keyword(nature: Column, keywords: Sequence[str] = KEYWORDS) -> Column:
    """Return whether a description contains any keyword as a case-insensitive substring."""
    return contains_any(F.lower(nature), [keyword.lower() for keyword in keywords])


def qualifies(dwelling_info: Column, nature: Column) -> Column:
    """Return whether the given values make a permit eligible. The result is never null."""
    return ~is_blank(dwelling_info) | has_keyword(nature)


def is_eligible() -> Column:
    """Return whether the permit has dwelling information or a keyword in its description."""
    return qualifies(F.col("dwelling_info"), F.col("nature"))


def eligible_permits(permits: DataFrame) -> DataFrame:
    """Return only the eligible permits."""
    require_columns(permits, SEGMENT_COLUMNS)
    return permits.filter(is_eligible())


def with_segment(permits: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Add ``reason`` (dwelling, keyword or none), an ``eligible`` flag and a ``segment`` label."""
    require_columns(permits, SEGMENT_COLUMNS)
    matches_keyword = has_keyword(F.col("nature"), keywords)
    reason = F.when(has_dwelling(), "dwelling").when(matches_keyword, "keyword")
    eligible = F.col("reason") != "none"
    return permits.withColumn("reason", reason.otherwise("none")).withColumns(
        {
            "eligible": eligible,
            "segment": F.when(eligible, "eligible").otherwise("ineligible"),
        }
    )


def count_segments(uploads: DataFrame, segmented: DataFrame) -> DataFrame:
    """Return the counts and percentages of eligible and ineligible permits for every upload."""
    counts = segmented.groupBy("upload_id").agg(
        F.count("*").alias("total_rows"),
        F.count_if("eligible").alias("eligible"),
        F.count_if(~F.col("eligible")).alias("ineligible"),
    )
    per_upload = uploads.select("upload_id", "file_path").join(
        counts, "upload_id", "left"
    )
    return per_upload.fillna(0).withColumns(
        {
            "eligible_pct": percentage(F.col("eligible"), F.col("total_rows")),
            "ineligible_pct": percentage(F.col("ineligible"), F.col("total_rows")),
        }
    )
