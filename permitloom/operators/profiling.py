"""Data quality profiling for permit sheets and the eligibility rule."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.dates import utc_month
from permitloom.functions.text import is_null_string, trim
from permitloom.operators.segments import KEYWORDS, has_dwelling
from permitloom.sources.schemas import SHEET_COLUMNS, with_all_sheet_columns


def profile_keyword_hits(
    permits: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Count the permits matching each keyword.

    Also count matches that determine eligibility (``deciding_hits``), do so with no other
    keyword matching (``sole_hits``), or occur only inside other words (``inside_word_hits``).
    """
    # Per keyword: null for no match, true for substring-only, false for a whole-word match.
    match_flags = F.array(
        *(_matches_substring_only(F.col("text"), word.lower()) for word in keywords)
    )
    pattern_counts = (
        permits.select(
            F.lower("nature").alias("text"), (~has_dwelling()).alias("deciding")
        )
        .groupBy("deciding", match_flags.alias("hits"))
        .agg(F.count("*").alias("permits"))
    )
    # A zero-count row ensures every keyword appears in the output, even for empty input.
    placeholder = permits.sparkSession.range(0, 1, 1, 1).select(
        F.lit(False), F.lit([False] * len(keywords)), F.lit(0)
    )
    flags_by_keyword = F.map_from_arrays(F.lit(list(keywords)), "hits")
    is_match = F.isnotnull("inside")
    is_deciding = F.col("deciding")
    conditions = {
        "hits": is_match,
        "deciding_hits": is_match & is_deciding,
        "sole_hits": is_match
        & is_deciding
        & (F.array_size(F.array_compact("hits")) == 1),
        "inside_word_hits": F.col("inside"),
    }
    return (
        pattern_counts.union(placeholder)
        .select("*", F.explode(flags_by_keyword).alias("keyword", "inside"))
        .groupBy("keyword")
        .agg(
            *(
                F.sum(F.when(condition, F.col("permits")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _matches_substring_only(text: Column, word: str) -> Column:
    whole_word_pattern = rf"(?<!\p{{L}}){re.escape(word)}(?!\p{{L}})"
    return F.when(text.contains(word), ~text.rlike(whole_word_pattern))


def profile_monthly_completeness(permits: DataFrame) -> DataFrame:
    """Count nulls, blanks, null-like strings and populated cells by month and column."""
    cell, trimmed = F.col("cell"), F.col("trimmed")
    is_null_like = is_null_string(trimmed)
    is_populated = (trimmed != "") & ~is_null_like
    return (
        with_all_sheet_columns(permits)
        .withColumn("month", utc_month(F.col("loaded_at")))
        .unpivot("month", list(SHEET_COLUMNS), "column_name", "cell")
        .withColumn("trimmed", trim(cell))
        .groupBy("month", "column_name")
        .agg(
            F.count_if(cell.isNull()).alias("nulls"),
            F.count_if(trimmed == "").alias("blanks"),
            F.count_if(is_null_like).alias("null_words"),
            F.count_if(is_populated).alias("filled"),
            F.count_if(is_populated & (trimmed != cell)).alias("padded"),
            F.max(F.length(cell)).alias("max_length"),
        )
    )
