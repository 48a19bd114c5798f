"""Streaming jobs that process incoming permits."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators.assignment import lookup_territories
from permitloom.operators.batches import BATCH_SIZE
from permitloom.operators.crm_shapes import DEFAULT_RUN_STAMP
from permitloom.operators.routing import filter_by_disposition, route_permits
from permitloom.operators.skew import filter_to_key_range, latest_per_key
from permitloom.plans.common import exclude_processed, read_lookup, read_upload_facts
from permitloom.plans.exports import PayloadTables
from permitloom.sources import files
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs, materialize
from permitloom.sources.schemas import TABLE_SCHEMAS
from permitloom.sources.sizes import is_small
from permitloom.streaming.runner import run_stream


def import_landed_permits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    landing_dir: str,
    batch_size: int = BATCH_SIZE,
    run_stamp: str = DEFAULT_RUN_STAMP,
    max_files_per_batch: int = 10_000,
    poll_interval: str | None = None,
) -> DataFrame:
    """Import permits from a landing directory, exactly once across restarts.

    A delivery is a subdirectory of Parquet files that contains whole uploads and is moved in,
    under a new name, once complete. Its rows are appended to ``imported_permits``, partitioned by
    disposition, and their request bodies to ``record_batches`` and ``lead_payloads``. The other
    input tables are reloaded for each micro-batch.

    A file limit alone could split an upload across micro-batches, so each micro-batch reads in
    full every delivery that its ``max_files_per_batch`` files belong to, skipping those already
    recorded in ``imported_deliveries``.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    imported_permits = outputs.table("imported_permits", partition_by=["disposition"])
    imported_deliveries = outputs.merged_table("imported_deliveries", lambda df: df)
    schema = TABLE_SCHEMAS["permits"]

    def import_deliveries(batch_df: DataFrame, step: int) -> None:
        batch_deliveries = batch_df.distinct()
        if imported_deliveries.exists(before=step):
            batch_deliveries = batch_deliveries.join(
                imported_deliveries.read(before=step), "delivery", "left_anti"
            )
        new_deliveries = materialize(batch_deliveries)
        paths = [
            f"{landing_dir}/{_escape_glob(unquote(name))}"
            for (name,) in new_deliveries.collect()
        ]
        if not paths and imported_permits.exists():
            return
        permits = spark.read.schema(schema).parquet(*paths)
        facts = filter_to_key_range(read_upload_facts(inputs), permits, "upload_id")
        if not is_small(facts):
            facts = materialize(
                facts.join(permits.select("upload_id").distinct(), "upload_id")
            )
        routed = route_permits(
            permits, facts, read_lookup(inputs), batch_size, keep_rejected=True
        )
        assigned = filter_by_disposition(
            imported_permits.append(routed, step), "assigned"
        )
        PayloadTables(outputs).write(
            assigned, inputs.read("owner_ids"), run_stamp, step
        )
        imported_deliveries.merge(new_deliveries, step)

    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    delivery = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).alias(
        "delivery"
    )
    delivery_stream = reader.parquet(f"{landing_dir}/*").select(delivery)
    run_stream(
        delivery_stream, import_deliveries, outputs, "imported_permits", poll_interval
    )
    routing_cols = ("disposition", "owner", "batch_no", "pos")
    return imported_permits.read().select("record_id", "upload_id", *routing_cols)


def stream_permit_import(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Backfill permits that have not been imported yet using ``import_landed_permits``.

    Permits are hash-partitioned by upload into ``deliveries`` partitions, and the stream is
    restarted for each one. Deliveries staged by an interrupted run are imported first.
    """
    outputs = Outputs(spark, output_dir)
    staging_table = outputs.table("staged_deliveries", partition_by=["delivery"])
    landing_dir = f"{outputs.folder}/landing"

    def publish_and_import() -> DataFrame:
        [staging_dir], run_no = staging_table.folders(), staging_table.next_step()
        pending_partitions = files.list_partition_names(spark, staging_dir)
        for name in pending_partitions:
            target_dir = f"{landing_dir}/run-{run_no}-{name.replace('=', '-')}"
            files.publish_atomically(spark, f"{staging_dir}/{name}", target_dir)
            if name != pending_partitions[-1]:
                import_landed_permits(
                    spark, input_dir, outputs.folder, landing_dir=landing_dir
                )
        return import_landed_permits(
            spark, input_dir, outputs.folder, landing_dir=landing_dir
        )

    permits = Inputs(spark, input_dir).read("permits")
    if staging_table.exists():
        permits = exclude_processed(permits, publish_and_import(), "record_id")
    staging_table.replace(
        permits.withColumn("delivery", F.pmod(F.xxhash64("upload_id"), deliveries))
    )
    return publish_and_import()


def _escape_glob(name: str) -> str:
    """Escape glob metacharacters so the name is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def stream_unmatched_areas(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_files_per_batch: int | None = None,
    poll_interval: str | None = None,
) -> DataFrame:
    """Maintain ``unmatched_work_list``, the areas without a sales owner, as permits arrive."""
    inputs = Inputs(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    permit_stream = inputs.stream("permits", max_files_per_batch, poll_interval)
    permits = lookup_territories(permit_stream, read_lookup(inputs))
    unmatched_areas = (
        permits.filter(F.isnull("territory"))
        .groupBy("area_key")
        .agg(
            F.count("*").alias("unmatched_rows"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
            F.max_by("area_name", F.struct("loaded_at", "record_id")).alias(
                "latest_spelling"
            ),
        )
    )
    work_list = outputs.merged_table("unmatched_work_list", newest_totals)
    run_stream(
        unmatched_areas, work_list.merge, outputs, "unmatched_work_list", poll_interval
    )
    return work_list.read()


def newest_totals(areas: DataFrame) -> DataFrame:
    """Return the latest running totals for each area, identified by the highest row count."""
    return latest_per_key(areas, ["area_key"], ["unmatched_rows"])
