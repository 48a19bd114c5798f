"""String trimming, missing-value handling and lookup key normalisation.

Three kinds of missing value are distinguished: *null*; *blank*, which also covers empty and
whitespace-only text; and *null strings* such as ``nan``, which exports write for missing values.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. Spark's built-in trim only strips U+0020.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Strings that represent a missing value, matched case-insensitively.
NULL_STRINGS = ("nan", "none", "null")

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace.

    ``btrim`` scans the whole string, so it is skipped in the common case where both ends are
    visible ASCII.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = _starts_with_visible_ascii(text) & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace-only. Never returns null."""
    return text.isNull() | ~_starts_with_visible_ascii(text) & (
        F.ltrim(text, F.lit(WHITESPACE_CHARS)) == ""
    )


def blank_to_null(text: Column) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return F.when(~is_blank(text), text)


def is_null_string(trimmed: Column) -> Column:
    """Return whether the text is a null string. The length check avoids lowercasing long values."""
    is_short = F.octet_length(trimmed) <= max(map(len, NULL_STRINGS))
    return is_short & F.lower(trimmed).isin(*NULL_STRINGS)


def clean(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank or a null string."""
    is_missing = text.rlike(
        rf"\A{_WHITESPACE_PATTERN}*+(?i:{'|'.join(NULL_STRINGS)})?{_WHITESPACE_PATTERN}*+\z"
    )
    return F.when(~is_missing, trim(text))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " ")


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Return whether any substring occurs in the text, even inside a word. Never returns null."""
    if not substrings:
        return F.lit(False)
    # A lookahead on the first few characters rejects most positions before trying the alternation.
    prefix_pattern = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*substrings)
    )
    return or_empty(text).rlike(
        f"(?={prefix_pattern})(?:{'|'.join(map(re.escape, substrings))})"
    )


def area_key(area: Column) -> Column:
    """Normalise an area name into a lookup key by lowercasing it and removing punctuation.

    Spaces next to removed punctuation are kept, so ``'Oakfield -'`` does not match ``'Oakfield'``.
    Null becomes ``''``, which matches no territory.
    """
    unpunctuated = F.regexp_replace(
        F.lower(trim(area)), rf"[^\p{{L}}\p{{N}}_{_WHITESPACE_PATTERN}]+", ""
    )
    is_plain = area.rlike(r"\A[A-Za-z0-9]++(?: [A-Za-z0-9]++)*+\z")
    return or_empty(
        F.when(is_plain, F.lower(area)).otherwise(collapse_whitespace(unpunctuated))
    )


def split_area_key(key: Column) -> Column:
    """Split an ``area_key`` into non-empty words, preserving their order."""
    return F.array_remove(F.split(key, " "), "")


def permit_key(permission_no: Column) -> Column:
    """Return the key that identifies a permit across sheets; null for digit-free placeholders."""
    return F.when(permission_no.rlike("[0-9]"), F.upper(trim(permission_no)))
