"""Strict JSON parsing of logged HTTP bodies."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark's parser rejects some valid JSON: bodies of roughly this size or larger and, at any size,
# 1,000-digit numbers, 1,000 levels of nesting and 50,000-character field names.
_LARGE_BODY_BYTES = 16_000_000
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_NAME_PATTERN = r'"[^"]{50000,}+"\s*:'
_LONG_NUMBER_OR_DEEP_NESTING_PATTERN = r"[0-9.]{1000}|(?:[\[{][^\[\]{}]*+){999}"

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def parse_json_body(df: DataFrame, schema: str) -> DataFrame:
    """Parse the ``body`` column into a ``document`` struct with the given ``schema``.

    ``document`` is null unless the body is exactly one valid JSON object. In a valid body, a field
    or array element of the wrong type becomes null without affecting its siblings. Any value
    declared as a string yields its JSON text, with numbers keeping their original formatting.
    ``from_json`` guarantees none of this.

    A body that may be valid but exceeds the parser's limits fails the job, because treating it as
    invalid would lose data.
    """
    # JSON allows duplicate keys; Spark supports them only through a session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Quote numbers in string fields first, so the parser does not reformat them.
    string_fields = "|".join(re.findall(r"(\w+): string", schema))
    body = F.regexp_replace(
        "body",
        rf'("(?:{string_fields})"\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])',
        '$1"$2"',
    )
    # The parser also ignores trailing content after the first value. When wrapped as
    # [body, checksum], the checksum is the second element only if the body is exactly one value.
    checksum = F.xxhash64("body").cast("string")
    wrapped_body = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), checksum, F.lit("]"))
    )
    is_single_value = F.try_variant_get("framed_body", "$[1]", "string") == checksum
    error_message = F.format_string(
        "A JSON body of %d bytes is beyond the limits of Spark's parser",
        F.octet_length("body"),
    )
    document = F.when(
        is_single_value, F.try_variant_get("framed_body", "$[0]", schema)
    ).when(_exceeds_parser_limits(F.col("body")), F.raise_error(error_message))
    wrapped_df = df.withColumn("framed_body", wrapped_body)
    return wrapped_df.withColumn("document", document).drop("framed_body")


def restore_key_order(value: Column, array_name: str, field_name: str) -> Column:
    """Restore the original JSON key order in a string field of the array element at ``pos``.

    Parsing into ``document`` sorts the keys of nested objects, so those rare values are extracted
    again from ``body``.
    """
    path = F.format_string(f"$.{array_name}[%d].{field_name}", "pos")
    is_nested = value.startswith("{") | value.startswith("[")
    return F.coalesce(
        F.when(is_nested, F.call_function("get_json_object", "body", path)), value
    )


def _exceeds_parser_limits(body: Column) -> Column:
    """Check whether a body that failed to parse exceeds the parser's limits.

    Counting array elements still works on large bodies because it skips strings of any length.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    exceeds_digits_or_depth = F.regexp_replace(body, _STRING_PATTERN, "").rlike(
        _LONG_NUMBER_OR_DEEP_NESTING_PATTERN
    )
    is_large = (F.octet_length(body) > _LARGE_BODY_BYTES) & is_single_value
    trimmed = F.btrim(body, F.lit(" \t\r\n"))
    has_outer_braces = trimmed.startswith("{") & trimmed.endswith("}")
    return has_outer_braces & (
        is_large | exceeds_digits_or_depth | body.rlike(_LONG_NAME_PATTERN)
    )
