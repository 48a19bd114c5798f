"""Resolve not-modified revisits the way a cache freshens a stored response (RFC 9111, 4.3.4)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitloom.llm.tables import store_step
from permitloom.llm.warc.urls import canonical_url
from permitloom.operators.skew import lookup_join

# Headers that a 304 response may update. None of them describes the payload or the connection.
UPDATABLE_HEADERS = (
    "Age",
    "Cache-Control",
    "Content-Location",
    "Date",
    "ETag",
    "Expires",
    "Last-Modified",
    "Vary",
)


def resolve_revisits(
    records: DataFrame, *, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``parse_records``.

    A revisit's original is the latest complete 200 response for the same canonical URL that is
    strictly earlier, with ties broken by the greatest record id. The ``outcome`` is:

    * ``resolved`` if the validators match, or neither side has any. Only these rows get the
      original's ``payload`` and its ``headers``, merged with the revisit's ``updatable_headers``;
    * ``validator_mismatch`` if the first comparable validator differs: payload digest, then ETag,
      then Last-Modified. There is no fallback to older responses, as the page has since changed;
    * ``unverified`` if there are validators, but none is present on both sides;
    * ``no_original`` if no original exists, which is always the case for a null URL or timestamp.

    The other columns are ``record_id``, ``url``, ``canonical_url``, ``captured_at``,
    ``original_id`` and ``original_captured_at``. Duplicate revisits produce duplicate rows, while
    responses are deduplicated by id, URL and timestamp. Extra input columns are ignored.

    The as-of join uses only URLs and timestamps. Payloads are shuffled once, regardless of size.
    """
    is_full_response = (F.col("record_type") == "response") & (F.col("status") == 200)
    is_full_response &= ~F.col("truncated").eqNullSafe(True)
    is_revisit = (F.col("record_type") == "revisit") & F.coalesce(
        F.col("profile").endswith("/server-not-modified"), F.col("status") == 304
    )
    composite_key = F.concat_ws(" ", "record_id", "url", F.unix_micros("captured_at"))
    original_ref = F.struct(
        "captured_at", "record_id", F.unhex(F.md5(composite_key)).alias("key")
    )
    revisit_fields = F.struct("record_id", "url", "payload_digest", "headers")
    visits = store_step(
        records.filter(is_full_response | is_revisit).select(
            canonical_url(F.col("url")).alias("canonical_url"),
            "captured_at",
            F.when(is_full_response, original_ref).alias("original"),
            F.when(is_revisit, revisit_fields).alias("new"),
        )
    )
    prior_originals = _find_latest_prior_original(visits)
    revisits = store_step(
        visits.filter(F.col("new").isNotNull())
        .drop("original")
        .join(prior_originals, ["canonical_url", "captured_at"], "left")
        .withColumn("key", F.col("original.key"))
    )
    responses = records.filter(is_full_response).select(
        original_ref["key"].alias("key"),
        F.struct("payload_digest", "headers", "payload").alias("old"),
    )
    if (
        not visits.groupBy("original.key")
        .count()
        .filter("key is not null and count > 1")
        .isEmpty()
    ):
        responses = responses.dropDuplicates(["key"])
    joined = lookup_join(revisits, responses, ["key"], row_id=["new.record_id"])

    is_resolved = F.col("outcome") == "resolved"
    merged_headers = _merge_headers(
        F.col("old.headers"), F.col("new.headers"), updatable_headers
    )
    return joined.withColumn(
        "outcome", _classify_revisit(F.col("old"), F.col("new"))
    ).select(
        "new.record_id",
        "new.url",
        "canonical_url",
        "captured_at",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_captured_at"),
        F.when(is_resolved, merged_headers).alias("headers"),
        F.when(is_resolved, F.col("old.payload")).alias("payload"),
    )


def _find_latest_prior_original(visits: DataFrame) -> DataFrame:
    """Find the ``original`` for each URL and timestamp that has a revisit.

    Visits are first aggregated to one row per URL and timestamp. A window partition then holds
    only one day of a URL, or that URL's list of days, however skewed the URLs are.
    """
    visits_by_timestamp = (
        visits.dropna(subset=["canonical_url", "captured_at"])
        .groupBy("canonical_url", "captured_at")
        .agg(
            F.max("original").alias("here"),
            F.bool_or(F.isnull("original")).alias("revisited"),
        )
        .withColumn("day", F.to_date("captured_at"))
    )

    def get_previous_original(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last("here", ignorenulls=True).over(window.orderBy(order_col))

    prior_day_originals = (
        visits_by_timestamp.groupBy("canonical_url", "day")
        .agg(F.max("here").alias("here"))
        .select(
            "canonical_url",
            "day",
            get_previous_original("day", "canonical_url").alias("carried"),
        )
    )
    return (
        visits_by_timestamp.withColumn(
            "same_day", get_previous_original("captured_at", "canonical_url", "day")
        )
        .filter("revisited")
        .join(prior_day_originals, ["canonical_url", "day"])
        .select(
            "canonical_url",
            "captured_at",
            F.coalesce("same_day", "carried").alias("original"),
        )
    )


def _classify_revisit(original: Column, revisit: Column) -> Column:
    def get_validators(record: Column) -> Column:
        etag, last_modified = (
            _get_header(record["headers"], name) for name in ("etag", "last-modified")
        )
        return F.array(F.lower(record["payload_digest"]), etag, last_modified)

    def compare_validators(stored: Column, received: Column) -> Column:
        algorithms = (F.substring_index(side[0], ":", 1) for side in (stored, received))
        digest_matches = F.when(
            next(algorithms) == next(algorithms), stored[0] == received[0]
        )
        # A weak ETag in the revisit also matches its strong form; a strong ETag must match exactly.
        etag_matches = (received[1] == stored[1]) | (
            received[1] == F.concat(F.lit("W/"), stored[1])
        )
        validators_match = F.coalesce(
            digest_matches, etag_matches, stored[2] == received[2]
        )
        has_no_validators = F.coalesce(
            stored[1], stored[2], received[1], received[2]
        ).isNull()
        return (
            F.when(~validators_match, "validator_mismatch")
            .when(validators_match | has_no_validators, "resolved")
            .otherwise("unverified")
        )

    outcome = F.zip_with(
        F.array(get_validators(original)),
        F.array(get_validators(revisit)),
        compare_validators,
    )[0]
    return F.when(original.isNull(), "no_original").otherwise(outcome)


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: F.lower(header["name"]) == name), 0)[
        "value"
    ]


def _merge_headers(
    stored: Column, received: Column, updatable: Sequence[str]
) -> Column:
    """Return the stored headers that are not overridden, followed by the updated headers."""

    def apply_updates(updates: Column) -> Column:
        def has_no_update(header: Column) -> Column:
            return ~F.exists(
                updates,
                lambda update: F.lower(update["name"]) == F.lower(header["name"]),
            )

        return F.concat(F.filter(F.coalesce(stored, F.array()), has_no_update), updates)

    allowed_names = [name.lower() for name in updatable]
    updates = F.filter(
        F.coalesce(received, F.array()),
        lambda header: F.lower(header["name"]).isin(allowed_names),
    )
    return F.transform(F.array(updates), apply_updates)[0]
