"""Landing sources for sheet files, which can be listed without reading file contents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.operators.skew import broadcast_if_small, filter_to_key_range
from permitloom.sources.files import exists
from permitloom.sources.inputs import Inputs
from permitloom.sources.sheet_files import CSV, WORKBOOK, filter_by_extension


@dataclass(frozen=True)
class LandedFiles:
    """Landed files as rows of ``file_id``, ``file_name``, ``landed_at`` and ``content``.

    An ID identifies one file version, so saving a file again gives it a new ID. Rows may contain
    duplicates.
    """

    rows: DataFrame
    in_folder: bool = False

    @classmethod
    def of(cls, inputs: Inputs, landing_dir: str | None) -> "LandedFiles":
        """List files from ``landing_dir`` if given, otherwise from the ``sheet_files`` table."""
        if landing_dir:
            return cls.of_folder(inputs.spark, landing_dir)
        return cls(
            inputs.read("sheet_files").withColumn("landed_at", F.current_timestamp())
        )

    @classmethod
    def of_folder(cls, spark: SparkSession, path: str) -> "LandedFiles":
        """List a directory or single file, deriving IDs from path, size and modification time.

        Zero-byte files are not listed.
        """
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no file or folder at {path}")
        id_columns = (
            f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
        )
        files_df = spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        ).select(
            F.xxhash64(*id_columns).alias("file_id"),
            F.col("path").alias("file_name"),
            F.col("modificationTime").alias("landed_at"),
            "content",
        )
        return cls(files_df, in_folder=True)

    @classmethod
    def of_drops(cls, drops_df: DataFrame) -> "LandedFiles":
        """List the file versions recorded in the ``sheet_drops`` log."""
        return cls(
            drops_df.withColumnsRenamed(
                {"drop_id": "file_id", "file_path": "file_name"}
            )
        )

    def sheet_ids(self) -> DataFrame:
        """Return the distinct IDs of the workbooks and CSV files."""
        return (
            filter_by_extension(self.rows, WORKBOOK, CSV).select("file_id").distinct()
        )

    def read(self, ids_df: DataFrame) -> DataFrame:
        """Return one row per requested file. A directory source opens only those files."""
        if self.in_folder:
            # The file listing is already on the driver, and Spark prunes it using literal filters.
            id_list = ", ".join(
                ["NULL", *(f"{file_id}L" for (file_id,) in ids_df.collect())]
            )
            return self.rows.filter(f"file_id IN ({id_list})")
        in_range_df = filter_to_key_range(self.rows, ids_df, "file_id")
        return in_range_df.join(
            broadcast_if_small(ids_df), "file_id", "semi"
        ).dropDuplicates(["file_id"])
