"""Parsing of the CRM push and lead response logs.

Both logs may contain duplicate calls. Duplicates are identical in every column, so they are
removed with ``distinct`` after the required fields have been extracted from the response bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permitloom.functions.text import or_empty
from permitloom.sources.json_bodies import restore_key_order, parse_json_body

HTTP_CREATED = 201
SUCCESS = "success"
# Result item schemas. Each field adds parsing cost, so most callers declare only a subset.
ITEM_STATUS = "status: string"
_FULL_ITEM = f"""
    {ITEM_STATUS},
    code: string,
    message: string,
    details: struct<id: string, api_name: string, Created_By: struct<name: string>>
"""
_REJECTED_ITEM = f"{ITEM_STATUS}, code: string, details: struct<api_name: string>"


def union_channels(push_responses: DataFrame, lead_responses: DataFrame) -> DataFrame:
    """Union both response logs or streams, tagging each row's ``channel`` as record or lead."""
    columns = ("call_id", "sent_at", "http_status", "body")
    return push_responses.select(
        F.lit("record").alias("channel"), *columns
    ).unionByName(lead_responses.select(F.lit("lead").alias("channel"), *columns))


def explode_items(responses: DataFrame, item_schema: str = ITEM_STATUS) -> DataFrame:
    """Return one row per result ``item``, parsed with ``item_schema``, with its zero-based ``pos``.

    A response without items yields one row with both null, because an inner explode would parse
    every body twice. Responses with an unparseable body are flagged as ``invalid``.
    """
    parsed = _with_parsed_body(responses, item_schema).withColumn(
        "invalid", F.isnull("document")
    )
    return parsed.select("*", F.posexplode_outer("document.data").alias("pos", "item"))


def get_item_text(field_path: str) -> Column:
    """Extract an item field, such as ``details.id``, from an ``explode_items`` row."""
    return restore_key_order(F.col(f"item.{field_path}"), "data", field_path)


def _with_parsed_body(responses: DataFrame, item_schema: str) -> DataFrame:
    return parse_json_body(responses, f"struct<data: array<struct<{item_schema}>>>")


def parse_responses(responses: DataFrame, item_schema: str = ITEM_STATUS) -> DataFrame:
    """Replace each raw response body with parsed result columns.

    ``good`` is true for HTTP 201 with a parseable body. ``items`` holds such a response's results,
    one per record sent; ``succeeded`` and ``failed`` count them by status.
    """
    is_http_created = F.col("http_status").eqNullSafe(HTTP_CREATED)
    success_count = F.array_size(F.filter("items", is_success))
    return (
        _with_parsed_body(responses, item_schema)
        .withColumns(
            {
                "good": is_http_created & F.isnotnull("document"),
                "items": F.coalesce(
                    F.when(is_http_created, F.col("document.data")), F.array()
                ),
            }
        )
        .withColumn("succeeded", success_count.cast("bigint"))
        .withColumn("failed", F.array_size("items") - F.col("succeeded"))
        .drop("body", "document")
    )


def is_success(item: Column) -> Column:
    """Return whether a result item reports success. The result is never null."""
    return item["status"].eqNullSafe(SUCCESS)


def extract_result_items(responses: DataFrame) -> DataFrame:
    """Flatten ``union_channels`` output to one row per result item, regardless of HTTP status.

    Duplicates are kept. A response without items yields one row with ``pos`` -1 and the reason
    in ``body_kind``. Unparseable bodies are preserved in ``invalid_body``.
    """
    is_invalid = F.col("invalid")
    body_kind = (
        F.when(F.isnotnull("pos"), "items")
        .when(is_invalid, "invalid")
        .otherwise("no_items")
    )
    return explode_items(responses, _FULL_ITEM).select(
        "channel",
        "call_id",
        F.coalesce("pos", F.lit(-1)).alias("pos"),
        "http_status",
        body_kind.alias("body_kind"),
        get_item_text("status").alias("item_status"),
        get_item_text("code").alias("code"),
        get_item_text("message").alias("message"),
        get_item_text("details.id").alias("crm_id"),
        get_item_text("details.api_name").alias("error_field"),
        get_item_text("details.Created_By.name").alias("created_by"),
        "sent_at",
        F.when(is_invalid, F.col("body")).alias("invalid_body"),
    )


def count_errors(responses: DataFrame) -> DataFrame:
    """Count rejected items in ``union_channels`` output by channel, error code and error field."""
    error_counts = (
        explode_items(responses, _REJECTED_ITEM)
        .filter(F.isnotnull("pos") & ~is_success(F.col("item")))
        .select(
            "channel",
            or_empty(get_item_text("code")).alias("code"),
            or_empty(get_item_text("details.api_name")).alias("error_field"),
            "call_id",
            "pos",
            "sent_at",
        )
        .distinct()
        .groupBy("channel", "code", "error_field")
        .agg(
            F.count("*").alias("items"),
            F.count_distinct("call_id").alias("calls"),
            F.min("sent_at").alias("first_seen"),
            F.max("sent_at").alias("last_seen"),
        )
    )
    # Safe to broadcast: at most two rows, one per channel.
    channel_totals = F.broadcast(
        error_counts.groupBy("channel").agg(F.sum("items").alias("channel_items"))
    )
    share = F.col("items") / F.col("channel_items")
    return (
        error_counts.join(channel_totals, "channel")
        .withColumn("share", share)
        .drop("channel_items")
    )
