"""Helpers for building test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permitloom import settings
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import SHEET_HEADERS, TABLE_SCHEMAS

# Forces small inputs through the code paths for large, skewed data, in a time zone far from UTC.
LARGE_INPUT_CONF = {
    settings.SMALL_INPUT_BYTES: "-1",
    settings.HOT_GROUP_ROWS: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@contextmanager
def configured(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def add_rows(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named input table and return the input directory."""
    for table_name, rows in tables.items():
        table_path = input_dir / f"{table_name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_path.iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows), table_path / f"{file_index}.parquet"
        )
    return str(input_dir)


def permit(record_id: int, **cells) -> dict:
    """Build an eligible permit row for upload 1, with optional column overrides."""
    row = {"record_id": record_id, "upload_id": 1, "loaded_at": at("2024-03-01")}
    return row | {"dwelling_info": "2", "area_name": "Oakfield"} | cells


def upload(upload_id: int, **changes) -> dict:
    """Build a valid upload row, with optional column overrides."""
    return {
        "upload_id": upload_id,
        "file_path": f"/landing/sheet{upload_id}.xlsx",
        "received_at": at("2024-03-01"),
        "file_bytes": 100,
        "probe_status": 200,
        "headers": list(SHEET_HEADERS.values()),
    } | changes


def make_territory_rows(*entries: tuple[str, str]) -> list[dict]:
    """Build territory mapping rows from (area, owner) pairs in priority order."""
    return [
        {"priority": priority, "area": area, "owner": owner}
        for priority, (area, owner) in enumerate(entries)
    ]


def answer(
    call_id: int, sent_at: str, *items: dict, http_status: int = 201, **overrides
) -> dict:
    """Build a CRM response log row containing the given result items."""
    row = {"call_id": call_id, "sent_at": at(sent_at), "http_status": http_status}
    return row | {"body": json.dumps({"data": items})} | overrides


def created(crm_id: str) -> dict:
    """Build the result item for a successfully created CRM record."""
    return {"status": "success", "details": {"id": crm_id}}


def stored(
    spark: SparkSession, output_dir: str | Path, table_name: str, **options
) -> DataFrame:
    """Read an output table the same way a subsequent run would."""
    return Outputs(spark, output_dir).table(table_name, **options).read()


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps normalised to UTC."""
    return _normalise_result(result).to_pylist()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (tuple(row[name] for name in columns or row) for row in records(result))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _normalise_result(actual)
    expected = _normalise_result(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_counts = Counter(collect_sorted_rows(actual))
    expected_counts = Counter(collect_sorted_rows(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (extra[:3], missing[:3]) == ([], [])


def evaluate_column_function(
    spark: SparkSession, function, arguments: Iterable
) -> list:
    """Evaluate a column function on each argument or argument tuple. Inputs must share a type."""
    rows = [row if isinstance(row, tuple) else (row,) for row in arguments]
    table = pa.table({f"argument_{i}": values for i, values in enumerate(zip(*rows))})
    result_col: Column = function(*map(F.col, table.schema.names))
    result_df = spark.createDataFrame(table).select(result_col.alias("value"))
    return [row["value"] for row in records(result_df)]


def _normalise_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))
