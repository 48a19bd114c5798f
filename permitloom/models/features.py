"""Text feature extraction shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitloom.functions.text import or_empty


def casefold(text: Column) -> Column:
    """Case-fold the text, including mappings like German sharp s to ss; return ``''`` for null."""
    return F.lower(F.upper(F.lower(or_empty(text))))


def distinct_words(text: Column) -> Column:
    """Return the distinct words (runs of letters), sorted so equal word sets group together."""
    words = F.array_remove(F.split(text, r"[^\p{L}\p{M}]+"), "")
    return F.sort_array(F.array_distinct(words))
