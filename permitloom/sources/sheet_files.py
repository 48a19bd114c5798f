"""Parse landed workbooks and CSV exports, each with its own header row, into one table.

Both formats are first parsed into *grid rows*: ``file_id``, ``file_name``, a 1-based ``row_no`` and
``cells``, plus the file's validation status (``outcome``), the positions of the sheet columns
(``places``), its unmapped columns (``extras``) and any parse error (``fault``). Every file, even an
empty one, has a row 1 containing its ``headers``.

Areas are read from the configured ``area_header`` column, falling back to the default area header.
If a sheet lacks the default header, the configured one is renamed to it in ``headers``, so
downstream jobs do not depend on the setting.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permitloom import settings
from permitloom.sources import xlsx, xlsx_writer
from permitloom.sources.schemas import (
    AREA_HEADER,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    get_first_missing_header,
    build_missing_header_message,
)

WORKBOOK, CSV = ".xlsx", ".csv"
# Strings that spreadsheet programs and exports use for missing values.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")
# Exceeds any file's row count, since Spark cannot read binary files larger than 2 GiB.
RECORD_IDS_PER_UPLOAD = 2**31

# Process files in chunks of rows, so headers are matched once per chunk and a large file does not
# become one oversized row.
_ROWS_PER_CHUNK = 1000
_CHUNKS_PER_ARROW_BATCH = 50
_CHUNK_SCHEMA = (
    "file_id bigint, file_name string, headers array<string>, fault string, "
    "first_row_no bigint, rows array<array<string>>"
)
_GRID_COLUMNS = (
    "file_id file_name row_no cells outcome places extras fault headers".split()
)

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"\G{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\n"


def filter_by_extension(files_df: DataFrame, *extensions: str) -> DataFrame:
    """Filter to files with one of the given extensions, ignoring file name case."""
    return files_df.where(
        reduce(operator.or_, map(F.lower("file_name").endswith, extensions))
    )


def read_sheets(
    files_df: DataFrame,
    sheet_name: str | None,
    null_tokens: Sequence[str],
    area_header: str,
) -> DataFrame:
    """Parse all workbooks and CSV files and apply ``map_to_sheet_columns`` to their rows."""
    workbook_grid_df = parse_workbook_grid(
        filter_by_extension(files_df, WORKBOOK), sheet_name, area_header
    )
    csv_grid_df = parse_csv_grid(filter_by_extension(files_df, CSV), area_header)
    return map_to_sheet_columns(workbook_grid_df.unionByName(csv_grid_df), null_tokens)


def parse_workbook_grid(
    files_df: DataFrame, sheet_name: str | None = None, area_header: str = AREA_HEADER
) -> DataFrame:
    """Parse each workbook's named or first sheet into grid rows, dropping trailing empty rows."""
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    # Pickle the reader by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(xlsx)

    def read_chunks(file_id: int, file_name: str, content: bytes) -> Iterator[tuple]:
        try:
            sheet, parse_error = xlsx.read_sheet(content, sheet_name) or [[]], None
        except xlsx.READ_ERRORS as error:
            sheet, parse_error = [[]], f"The workbook cannot be read: {error}"
        for start in range(0, len(sheet), _ROWS_PER_CHUNK):
            rows = sheet[start : start + _ROWS_PER_CHUNK]
            yield file_id, file_name, sheet[0], parse_error, start + 1, rows

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        chunks = (chunk for file in files for chunk in read_chunks(**file))
        while chunk_batch := list(islice(chunks, _CHUNKS_PER_ARROW_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk_batch)], schema=arrow_schema
            )

    # Parsing costs far more than shuffling the compressed bytes, so repartition to balance it.
    num_partitions = settings.shuffle_partitions(files_df.sparkSession)
    repartitioned_df = files_df.select("file_id", "file_name", "content").repartition(
        num_partitions, "file_id"
    )
    return _explode_chunks(
        repartitioned_df.mapInArrow(parse_batches, schema), area_header
    )


def parse_csv_grid(files_df: DataFrame, area_header: str = AREA_HEADER) -> DataFrame:
    """Parse each UTF-8 CSV file into one grid row per record, skipping empty lines.

    Spark's CSV source would apply one header to all files and silently repair malformed ones.
    """
    raw = F.col("content").cast("string")
    decoded = F.when(F.is_valid_utf8(raw), F.concat(raw, F.lit("\n")))
    without_bom = F.substr(
        decoded, raw.startswith("\N{BYTE ORDER MARK}").cast("int") + 1
    )
    # Record matches are contiguous, so they cover the whole text unless a quote is unclosed.
    parse_error = F.when(F.isnull("text"), "The file is not valid UTF-8.").when(
        F.octet_length(F.array_join("records", "")) < F.octet_length("text"),
        "A quoted field is never closed.",
    )
    records = F.when(
        F.isnull("fault"), F.array_remove(F.array_remove("records", "\n"), "\r\n")
    )
    last_row_no = F.greatest(F.array_size("records"), F.lit(1))
    chunks_df = (
        files_df.select("file_id", "file_name", without_bom.alias("text"))
        .withColumn("records", F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0))
        .withColumn("fault", parse_error)
        .withColumn("records", records)
        .withColumn(
            "headers", F.coalesce(_split_csv_record(F.get("records", 0)), F.array())
        )
        .withColumn(
            "first_row_no", F.sequence(F.lit(1), last_row_no, F.lit(_ROWS_PER_CHUNK))
        )
        .withColumn("first_row_no", F.explode_outer("first_row_no"))
        .withColumn(
            "records", F.slice("records", F.col("first_row_no"), _ROWS_PER_CHUNK)
        )
        .repartition("file_id", "first_row_no")
    )
    return _explode_chunks(
        chunks_df.withColumn("rows", F.transform("records", _split_csv_record)),
        area_header,
    )


def _split_csv_record(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        quoted = F.regexp_extract(field, rf"\A{_QUOTED_PATTERN}", 0)
        between_quotes = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
        unescaped = F.replace(between_quotes, F.lit('""'), F.lit('"'))
        suffix = F.substr(field, F.length(quoted) + 1)
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    return F.transform(
        F.regexp_extract_all(record, F.lit(rf"\G({_FIELD_PATTERN})(?:,|\r?\n)"), 1),
        unquote,
    )


def _with_header_positions(chunks_df: DataFrame, area_header: str) -> DataFrame:
    """Add column positions as ``places``; rename ``area_header`` if the default one is missing."""
    headers = F.col("headers")
    resolved_area_header = F.when(
        F.array_contains(headers, area_header), area_header
    ).otherwise(AREA_HEADER)
    expected = F.array(
        *map(F.lit, (SHEET_HEADERS | {"area_name": resolved_area_header}).values())
    )
    positions = F.transform(
        expected, lambda header: (F.array_position(headers, header) - 1).cast("int")
    )
    renamed = F.transform(
        headers,
        lambda header: F.when(header == area_header, AREA_HEADER).otherwise(header),
    )
    normalized_headers = F.when(
        F.array_contains(headers, AREA_HEADER), headers
    ).otherwise(renamed)
    return chunks_df.withColumn("places", positions).withColumn(
        "headers", normalized_headers
    )


def _explode_chunks(chunks_df: DataFrame, area_header: str) -> DataFrame:
    headers = F.col("headers")
    error_outcome = F.when(F.isnotnull("fault"), "unreadable").when(
        get_first_missing_header(headers).isNotNull(), "missing_column"
    )
    columns = F.transform(
        headers,
        lambda header, index: F.struct(header.alias("header"), index.alias("place")),
    )
    extra_columns = F.filter(
        columns, lambda column: ~F.array_contains("places", column["place"])
    )
    row_no = F.col("first_row_no").cast("bigint") + F.coalesce("index", F.lit(0))
    return (
        _with_header_positions(chunks_df, area_header)
        .withColumns(
            {"outcome": error_outcome.otherwise("valid"), "extras": extra_columns}
        )
        .select("*", F.posexplode_outer("rows").alias("index", "cells"))
        .withColumns({"row_no": row_no, "headers": F.when(row_no == 1, headers)})
        .select(*_GRID_COLUMNS)
    )


def map_to_sheet_columns(
    grid_df: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Map the cells of each grid row to sheet columns by header.

    For duplicate headers, the leftmost is used. Valid files keep all rows; invalid files keep only
    row 1, which holds the file's ``outcome`` (valid, unreadable or missing_column), ``message``
    and ``headers``. Cells from unmapped columns are preserved in ``extra_cells``.
    """
    headers = F.col("headers")
    outcome = F.col("outcome")
    header_error = build_missing_header_message(
        get_first_missing_header(headers), headers
    )

    def get_cell(column_index: int) -> Column:
        cell = F.get("cells", F.col("places")[column_index])
        return F.when(~cell.isin("", *null_tokens), cell)

    def build_extra_cell(column: Column) -> Column:
        value = F.get("cells", column["place"])
        return F.struct(column["header"].alias("header"), value.alias("value"))

    return grid_df.where((outcome == "valid") | (F.col("row_no") == 1)).select(
        "file_id",
        "file_name",
        "row_no",
        "outcome",
        F.when(outcome == "missing_column", header_error)
        .otherwise(F.col("fault"))
        .alias("message"),
        "headers",
        *(get_cell(index).alias(column) for index, column in enumerate(SHEET_COLUMNS)),
        F.transform("extras", build_extra_cell).alias("extra_cells"),
    )


def get_data_rows(mapped_df: DataFrame) -> DataFrame:
    """Return the rows of every valid file, excluding header rows."""
    return mapped_df.where(F.col("row_no") > 1).select(
        "file_id", "row_no", *SHEET_COLUMNS
    )


def to_permits(mapped_df: DataFrame) -> DataFrame:
    """Convert data rows to permit records. ``file_id`` must be the 0-based upload ID."""
    return mapped_df.where(F.col("row_no") > 1).select(
        (F.col("file_id") * RECORD_IDS_PER_UPLOAD + F.col("row_no")).alias("record_id"),
        F.col("file_id").alias("upload_id"),
        F.current_timestamp().alias("loaded_at"),
        *SHEET_COLUMNS,
        "extra_cells",
    )


def get_file_validation_results(mapped_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``outcome``, ``message`` and ``headers``."""
    header_rows_df = mapped_df.where(F.col("row_no") == 1)
    return header_rows_df.select(
        "file_id", "file_name", "outcome", "message", "headers"
    )


def build_workbooks(df: DataFrame, file_key: list[str], order_by: str) -> DataFrame:
    """Build one workbook per ``file_key``, with its row count (``permits``) and binary ``content``.

    The sheet holds the sheet columns followed by ``extra_cells``, sorted by ``order_by``. One task
    serializes each file, so the rows per key must be bounded and come from a single source sheet.
    """
    extras = F.col("extra_cells")
    cells = F.concat(
        F.array(*SHEET_COLUMNS), F.coalesce(extras["value"], F.array())
    ).alias("cells")
    extra_headers = F.coalesce(F.first(extras["header"]), F.array())
    headers = F.concat(F.lit(list(SHEET_HEADERS.values())), extra_headers)
    sorted_rows = F.sort_array(F.collect_list(F.struct(order_by, cells)))["cells"]
    grids_df = df.groupBy(file_key).agg(
        F.count("*").alias("permits"),
        F.array_prepend(sorted_rows, headers).alias("grid"),
    )
    cloudpickle.register_pickle_by_value(xlsx_writer)

    def serialize_workbook(grid: pa.ListScalar) -> bytes:
        cell_values = grid.values.flatten().to_numpy(zero_copy_only=False)
        return xlsx_writer.write_sheet(cell_values.reshape(len(grid), -1).tolist())

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            workbook_bytes = pa.array(
                map(serialize_workbook, batch["grid"]), pa.binary()
            )
            yield batch.drop_columns("grid").append_column("content", workbook_bytes)

    return grids_df.mapInArrow(
        serialize_batches, grids_df.drop("grid").schema.add("content", "binary")
    )
