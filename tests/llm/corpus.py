"""Test corpus builders and a shared assertion for operators that add columns."""

from collections.abc import Callable, Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import records

# Names that an operator might use for temporary columns.
INTERNAL_COLUMN_NAMES = (
    "fields found more hash new attempts slice before count row_key stays size".split()
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame. IDs start at 0 unless ``doc_id`` is passed in ``columns``."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts, **columns}))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(records(df), key=lambda row: row["doc_id"])]


def words(count: int, seed: int, vocab_size: int = 100_000) -> list[str]:
    """Generate ``count`` random words."""
    return [
        f"w{word_id}" for word_id in Random(seed).choices(range(vocab_size), k=count)
    ]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a constant string column for each internal name, a dotted name and each of ``names``."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, "a.b", *names], F.lit("mine"))
    )


def assert_preserves_rows(spark: SparkSession, operator: Callable, text: str) -> None:
    """Assert consistent output for null IDs, duplicates, column name collisions and empty input."""
    docs_df = documents(spark, [text, text, text], doc_id=[7, 7, None])
    baseline_df = operator(docs_df)
    [expected] = {repr(row | {"doc_id": None}) for row in records(baseline_df)}
    added_columns = [
        name.upper() for name in baseline_df.columns if name not in docs_df.columns
    ]
    collision_df = operator(with_clashing_columns(docs_df, *added_columns))
    assert sorted(collision_df.columns) == sorted(
        [*baseline_df.columns, *INTERNAL_COLUMN_NAMES, "a.b"]
    )
    rows = records(collision_df)
    assert sorted(row["doc_id"] or 0 for row in rows) == [0, 7, 7]
    for row in rows:
        assert {row[name] for name in INTERNAL_COLUMN_NAMES} == {"mine"}
        assert (
            repr({name: row[name] for name in baseline_df.columns} | {"doc_id": None})
            == expected
        )
    empty_df = operator(documents(spark, []))
    assert (empty_df.dtypes, records(empty_df)) == (baseline_df.dtypes, [])
