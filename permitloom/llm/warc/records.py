"""Split WARC files (ISO 28500) into records and parse the records into columns."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitloom.llm.blocks import MIB

_HEADER_TERMINATOR = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length: *(\d+)", re.IGNORECASE | re.MULTILINE
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: ``path`` and ``record`` bytes.

    A task holds one raw file in memory and decompresses it record by record. A truncated or
    non-WARC file fails the job with an error that names the file.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_path, content in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            try:
                for records in _iter_record_batches(content.as_buffer()):
                    yield pa.record_batch(
                        {"path": pa.repeat(file_path, len(records)), "record": records}
                    )
            except (EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(
                    f"{file_path} is not a whole WARC file: {error}"
                ) from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "path string, record binary")


def parse_records(records: DataFrame, *, record: str = "record") -> DataFrame:
    """Parse raw record bytes into columns, one row per input row. Other columns are ignored.

    The WARC header provides ``record_id``, ``record_type``, ``url``, ``captured_at``, ``profile``,
    ``payload_digest`` and ``truncated``. The HTTP message provides ``status``, ``headers`` as
    ordered name-value pairs, and ``payload``, the raw body. Missing or malformed fields are null,
    and a record without an HTTP header block has empty ``headers``.
    """
    raw, warc_header, block, http_header = map(F.col, ("raw", "head", "block", "http"))

    def extract_field(name: str) -> Column:
        value = F.regexp_extract(
            warc_header, rf"\n(?i:{name}):[ \t]*<?([^\r\n]*[^\s>])", 1
        )
        return F.nullif(value, F.lit(""))

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(name.alias("name"), value.alias("value"))

    unfolded = F.regexp_replace(F.make_valid_utf8(http_header), r"\r\n[ \t]+", " ")
    lines = F.regexp_extract_all(
        F.coalesce(unfolded, F.lit("")), F.lit(r"\n([^\s:]+:[^\r\n]*)")
    )
    content_length = extract_field("Content-Length").try_cast("int")
    return (
        records.select(F.col(record).cast("binary").alias("raw"))
        .withColumn("head", _extract_header_block(raw, "WARC/"))
        .withColumn(
            "block", F.substr(raw, _body_start_position(warc_header), content_length)
        )
        .withColumn("http", _extract_header_block(block, "HTTP/"))
        .select(
            extract_field("WARC-Record-ID").alias("record_id"),
            F.lower(extract_field("WARC-Type")).alias("record_type"),
            extract_field("WARC-Target-URI").alias("url"),
            extract_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
            extract_field("WARC-Profile").alias("profile"),
            extract_field("WARC-Payload-Digest").alias("payload_digest"),
            extract_field("WARC-Truncated").isNotNull().alias("truncated"),
            F.regexp_extract(http_header, r"^\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            F.transform(lines, parse_header).alias("headers"),
            F.substr(block, _body_start_position(http_header)).alias("payload"),
        )
    )


def _extract_header_block(message: Column, prefix: str) -> Column:
    text = message.cast("string")
    return F.when(
        text.startswith(prefix), F.substring_index(text, _HEADER_TERMINATOR, 1)
    )


def _body_start_position(header: Column) -> Column:
    return F.octet_length(header) + len(_HEADER_TERMINATOR) + 1


def _iter_record_batches(content: pa.Buffer) -> Iterator[list[bytes]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    batch, batch_bytes = [], 0
    while line := stream.readline():
        if line.strip():
            batch.append(_read_record_remainder(line, stream))
            batch_bytes += len(batch[-1])
        if batch_bytes > 4 * MIB:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _read_record_remainder(header: bytes, stream: io.BufferedIOBase) -> bytes:
    while header.startswith(b"WARC/") and (line := stream.readline()):
        header += line
        if not line.strip() and (
            length_match := _CONTENT_LENGTH_PATTERN.search(header)
        ):
            block = stream.read(int(length_match[1]))
            if len(block) == int(length_match[1]):
                return header + block
    raise EOFError("a record is incomplete")
