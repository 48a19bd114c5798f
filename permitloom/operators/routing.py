"""Determine the import disposition of every sheet row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitloom.operators.assignment import get_assigned_permits
from permitloom.operators.batches import BATCH_SIZE, with_batch_position
from permitloom.operators.segments import with_segment
from permitloom.operators.skew import lookup_join
from permitloom.operators.territories import match_areas
from permitloom.sources.outputs import materialize
from permitloom.sources.sizes import is_small


def route_permits(
    permits: DataFrame,
    upload_facts: DataFrame,
    lookup: DataFrame,
    batch_size: int = BATCH_SIZE,
    *,
    keep_rejected: bool = False,
) -> DataFrame:
    """Return the permits from valid uploads with their segment and ``disposition``.

    The disposition is the first that applies of ``ineligible``, ``unmatched`` and ``assigned``.
    With ``keep_rejected``, rows from unknown or invalid uploads are kept as ``rejected``.

    Only assigned rows have ``territory``, ``owner``, ``send_index``, ``batch_no`` and ``pos``, and
    their owner overwrites the sheet's ``sales_person``. Only these rows are sorted; the rest are
    read in a separate scan.
    """
    valid_uploads = upload_facts.filter("upload_valid")
    assigned = with_batch_position(
        get_assigned_permits(permits, lookup, valid_uploads, "inner"), batch_size
    )
    assigned = with_segment(assigned).withColumns(
        {"disposition": F.lit("assigned"), "sales_person": F.col("owner")}
    )
    unassigned_disposition = (
        F.when(~F.col("upload_valid"), "rejected" if keep_rejected else None)
        .when(~F.col("eligible"), "ineligible")
        .when(F.isnull("territory"), "unmatched")
    )
    unassigned = (
        match_areas(with_segment(_with_upload_validity(permits, valid_uploads)), lookup)
        .withColumn("disposition", unassigned_disposition)
        .filter(F.isnotnull("disposition"))
        .drop("territory")
    )
    routed = assigned.unionByName(unassigned, allowMissingColumns=True)
    return routed.drop("turn", "seat", "upload_valid")


def filter_by_disposition(routed: DataFrame, *dispositions: str) -> DataFrame:
    """Return the routed permits that have one of the given dispositions."""
    return routed.filter(F.col("disposition").isin(*dispositions))


def _with_upload_validity(permits: DataFrame, valid_uploads: DataFrame) -> DataFrame:
    """Add the ``upload_valid`` flag.

    If the valid uploads are too large to broadcast, join to the rejected ones, which may still fit.
    """
    if is_small(valid_uploads):
        validity_flags = valid_uploads.select("upload_id", "upload_valid")
        default_validity = False
    else:
        rejected = (
            permits.select("upload_id")
            .distinct()
            .join(valid_uploads, "upload_id", "anti")
        )
        validity_flags = materialize(rejected.withColumn("upload_valid", F.lit(False)))
        default_validity = True
    flagged = lookup_join(permits, validity_flags, ["upload_id"], row_id=["record_id"])
    return flagged.fillna(default_validity, "upload_valid")
