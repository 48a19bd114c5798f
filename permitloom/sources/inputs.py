"""Read input tables using their declared schemas."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from permitloom.sources import files
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import SHEET_HEADERS, TABLE_SCHEMAS, require_columns

FORMATS = ("parquet", "orc", "json", "csv")
_STORED = "stored"
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
}


class Inputs:
    """Reads input tables from one or more comma-separated directories, searched in order.

    A table is either a file or directory named ``<table>.<format>``, or a job's output table.
    """

    def __init__(self, spark: SparkSession, input_dirs: str):
        self.spark = spark
        self.folders = [
            input_dir.rstrip("/") for input_dir in str(input_dirs).split(",")
        ]

    def read(
        self, table: str, required: Sequence[str] = (), extra: str = ""
    ) -> DataFrame:
        """Read the table with its declared schema, followed by any ``extra`` fields.

        Missing columns are read as null, except ``required`` columns, which raise an error.
        """
        input_dir, file_format = self._locate(table)
        schema = ", ".join(filter(None, [TABLE_SCHEMAS[table], extra]))
        if file_format == _STORED:
            paths = Outputs(self.spark, input_dir).table(table).folders()
            file_format = "parquet"
        else:
            paths = [f"{input_dir}/{table}.{file_format}"]
        if file_format == "csv":
            return self._read_csv(schema, paths, required)
        if required:
            require_columns(self.spark.read.load(paths, format=file_format), required)
        return self.spark.read.load(paths, format=file_format, schema=schema)

    def stream(
        self,
        table: str,
        max_files_per_batch: int | None = None,
        poll_interval: str | None = None,
    ) -> DataFrame:
        """Read the table as a stream that picks up new files.

        For a table that jobs append to, each run reads only the data committed when it starts.
        """
        input_dir, file_format = self._locate(table)
        if file_format == "csv":
            raise ValueError(
                f"'{table}' cannot be streamed: CSV files may differ in column order"
            )
        if file_format == _STORED:
            stored_table = Outputs(self.spark, input_dir).table(table)
            if not stored_table.has_only_grown():
                raise ValueError(
                    f"'{table}' cannot be streamed: a job has replaced rows of it"
                )
            if poll_interval:
                raise ValueError(
                    f"'{table}' cannot be polled: run the stream after its writer"
                )
            parts = ",".join(map(posixpath.basename, stored_table.folders()))
            path_glob = f"{stored_table.path}/{{{parts}}}"
            file_format = "parquet"
        else:
            # A file stream needs a directory or a glob; this glob also matches a single file.
            path_glob = f"{input_dir}/{{{table}}}.{file_format}"
        return self.spark.readStream.load(
            path_glob,
            format=file_format,
            schema=TABLE_SCHEMAS[table],
            **(
                {"maxFilesPerTrigger": max_files_per_batch}
                if max_files_per_batch
                else {}
            ),
        )

    def _locate(self, table: str) -> tuple[str, str]:
        """Return the first directory that contains the table, along with the table's format."""
        for input_dir in self.folders:
            for file_format in FORMATS:
                if files.exists(self.spark, f"{input_dir}/{table}.{file_format}"):
                    return input_dir, file_format
            if Outputs(self.spark, input_dir).table(table).exists():
                return input_dir, _STORED
        raise FileNotFoundError(
            f"There is no table '{table}' in {', '.join(self.folders)}, "
            f"neither stored by a job nor as {', '.join(FORMATS)}"
        )

    def _read_csv(
        self, schema: str, paths: list[str], required: Sequence[str]
    ) -> DataFrame:
        """Match columns by name or sheet header; an explicit schema would match by position."""
        columns_by_header = {header: column for column, header in SHEET_HEADERS.items()}
        raw_df = self.spark.read.options(**_CSV_OPTIONS).csv(paths)
        raw_df = raw_df.toDF(
            *(columns_by_header.get(name, name) for name in raw_df.columns)
        )
        require_columns(raw_df, required)
        return raw_df.select(
            *(
                (F.col(field.name) if field.name in raw_df.columns else F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in StructType.fromDDL(schema)
            )
        )
