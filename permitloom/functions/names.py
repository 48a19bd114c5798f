"""Derive the first and last name that the CRM requires for every lead."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from permitloom.functions.arrays import evaluate_once
from permitloom.functions.text import contains_any, is_blank, collapse_whitespace, trim

MAX_FIRST_NAME_LENGTH = 40
# Substrings that identify an overlong name as a company name.
COMPANY_MARKERS = ("PVT", "LTD", "INC", "LLC", "CORP", "ENTERPRISES", "COMPANY", "CO.")
# Default used when the last name or the whole name is missing.
PLACEHOLDER_NAME = "Digital Lead"


def lead_name(applicant: Column, owner: Column) -> Column:
    """Build a struct of ``name_source``, ``first_name`` and ``last_name``.

    A name within the CRM's length limit is split after its first word (source ``applicant``), and
    a longer one is truncated (``cut``). Blank names and overlong company names fall back to the
    sales owner's name (``owner``).
    """
    owner_name = F.when(is_blank(owner), PLACEHOLDER_NAME).otherwise(trim(owner))

    def resolve_name(name: Column) -> Column:
        is_company = contains_any(F.upper(name), COMPANY_MARKERS)
        truncated = _build_name_struct(
            "cut", F.substring(name, 1, MAX_FIRST_NAME_LENGTH), F.lit(PLACEHOLDER_NAME)
        )
        return (
            F.when(
                F.length(name).between(1, MAX_FIRST_NAME_LENGTH),
                _split_full_name("applicant", name),
            )
            .when((name != "") & ~is_company, truncated)
            .otherwise(_split_full_name("owner", owner_name))
        )

    return evaluate_once(trim(applicant), resolve_name)


def _split_full_name(source: str, name: Column) -> Column:
    def to_name_struct(parts: Column) -> Column:
        first_word = F.substring(parts[0], 1, MAX_FIRST_NAME_LENGTH)
        return F.when(
            F.size(parts) == 2, _build_name_struct(source, first_word, parts[1])
        ).otherwise(_build_name_struct(source, parts[0], F.lit(PLACEHOLDER_NAME)))

    return evaluate_once(F.split(collapse_whitespace(name), " ", 2), to_name_struct)


def _build_name_struct(source: str, first: Column, last: Column) -> Column:
    return F.struct(
        F.lit(source).alias("name_source"),
        first.alias("first_name"),
        last.alias("last_name"),
    )
