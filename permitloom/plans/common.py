"""Input readers shared by most jobs."""

from pyspark.sql import DataFrame

from permitloom.operators.assignment import get_assigned_permits
from permitloom.operators.batches import BATCH_SIZE, with_batch_position
from permitloom.operators.skew import (
    broadcast_if_small,
    filter_to_key_range,
    repartition_if_small,
)
from permitloom.operators.territories import area_lookup
from permitloom.operators.territory_changes import apply_territory_edits
from permitloom.operators.uploads import select_upload_facts, with_validation_outcome
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import materialize


def read_lookup(inputs: Inputs) -> DataFrame:
    """Build the area lookup from the input territory map."""
    return area_lookup(inputs.read("territories"))


def read_edited_lookup(inputs: Inputs) -> DataFrame:
    """Return the area lookup with all territory edits applied."""
    return apply_territory_edits(read_lookup(inputs), inputs.read("territory_edits"))


def read_upload_facts(inputs: Inputs) -> DataFrame:
    """Validate all uploads and return their facts (see ``select_upload_facts``)."""
    return select_upload_facts(with_validation_outcome(inputs.read("uploads")))


def read_log(inputs: Inputs, table_name: str) -> DataFrame:
    """Read a log and repartition it if small, as JSON bodies are slow to parse for their size."""
    return repartition_if_small(inputs.read(table_name))


def read_permits_and_lookup(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the permits and area lookup that ``operators.assignment`` functions expect."""
    return inputs.read("permits"), read_lookup(inputs)


def read_assigned(
    inputs: Inputs, batch_size: int = BATCH_SIZE, *, with_uploads: bool = False
) -> DataFrame:
    """Return assigned permits with their batch positions and, optionally, upload facts."""
    upload_facts = read_upload_facts(inputs) if with_uploads else None
    return with_batch_position(
        get_assigned_permits(*read_permits_and_lookup(inputs), upload_facts), batch_size
    )


def with_permit_columns(subset: DataFrame, inputs: Inputs) -> DataFrame:
    """Join the remaining permit columns to a narrow subset of permits on ``record_id``.

    The subset is materialized first, so that its actual size determines whether it can be
    broadcast to avoid shuffling the permits.
    """
    permit_details = inputs.read("permits").drop(*subset.drop("record_id").columns)
    return permit_details.join(broadcast_if_small(materialize(subset)), "record_id")


def exclude_processed(df: DataFrame, processed: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key was not processed by an earlier run.

    The anti join uses only the key, so the other columns of historical rows are never shuffled.
    """
    new_keys = materialize(df.select(key).join(processed, key, "left_anti"))
    return filter_to_key_range(df, new_keys, key).join(
        broadcast_if_small(new_keys), key, "left_semi"
    )
