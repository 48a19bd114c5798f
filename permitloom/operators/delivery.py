"""Send requests to the live CRM from the executors and log responses in the standard schemas."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from http import HTTPStatus

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permitloom.operators.uploads import HTTP_OK
from permitloom.sources.crm_transport import IN_DOUBT, HttpResponse, Transport
from permitloom.sources.json_bodies import parse_json_body

LOOKUP_SCHEMA = """struct<data: array<struct<
    Owner: struct<name: string, id: string>, First_Name: string, Last_Name: string
>>>"""

# Auth and rate-limit errors are not specific to one request; later requests would fail too.
STOP_STATUSES = (401, 403, 429)
# Approximate per-connection buffer size for requests, and likewise for responses.
BUFFER_BYTES = 4 * 1024 * 1024

# Approximate size of a log row in Python, excluding its body.
_LOG_ROW_BYTES = 500
_RESPONSE_SCHEMA = "sent_at timestamp, http_status int, body string"
# Spark's row ids use 33 bits plus the partition id bits; the wave number goes in the bits above.
_WAVE_SHIFT = 43
MAX_CONNECTIONS = 2 ** (_WAVE_SHIFT - 33)


@dataclass(frozen=True)
class Crm:
    """CRM endpoint, rate-limit and retry settings.

    ``connections`` is the number of concurrent requests. It depends on the CRM's rate limit, not
    the cluster size. Each connection waits ``pause_seconds`` between batches. A throttled request
    is attempted up to ``throttled_tries`` times, with exponential backoff from ``backoff_seconds``.
    Responses are persisted about every ``calls_per_wave`` requests, which bounds how many a crash
    can leave in doubt.
    """

    transport: Transport
    record_module: str = "Permits"
    lead_module: str = "Leads"
    connections: int = 8
    pause_seconds: float = 1.0
    backoff_seconds: float = 2.0
    throttled_tries: int = 6
    calls_per_wave: int = 2_000

    def __post_init__(self):
        if not 1 <= self.connections <= MAX_CONNECTIONS:
            raise ValueError(
                f"The number of connections must be from 1 to {MAX_CONNECTIONS}"
            )
        if min(self.calls_per_wave, self.throttled_tries) < 1:
            raise ValueError(
                "A wave must have at least one call, and a call at least one try"
            )


def check_connection(crm: Crm, module: str) -> None:
    """Raise unless the CRM is reachable, accepts the credentials and has the module."""
    status, _ = crm.transport(module, None, "connection-check")
    if status not in (HTTPStatus.OK, HTTPStatus.NO_CONTENT):
        reason = (
            "gives no answer" if status is None else f"answers with status {status}"
        )
        raise ConnectionError(f"Nothing was sent: asked for {module}, the CRM {reason}")


def build_post_requests(payloads: DataFrame, module: str) -> DataFrame:
    """Build a request that posts each JSON ``payload`` to a CRM module."""
    return payloads.withColumn("path", F.lit(module))


def build_lookup_requests(lead_ids: DataFrame, crm: Crm) -> DataFrame:
    """Build a request that fetches each ``lead_id``."""
    encoded_id = F.replace(F.url_encode("lead_id"), F.lit("+"), F.lit("%20"))
    path = F.concat(F.lit(f"{crm.lead_module}/"), encoded_id).alias("path")
    return lead_ids.select("lead_id", path, F.lit(None).cast("string").alias("payload"))


def parse_lead_details(lookup_log: DataFrame) -> DataFrame:
    """Parse the logged lookups that returned a lead into the ``lead_details`` schema."""
    parsed = parse_json_body(
        lookup_log.where(F.col("http_status") == HTTP_OK), LOOKUP_SCHEMA
    )
    exploded = parsed.select(
        "*", F.posexplode_outer("document.data").alias("pos", "lead")
    )
    return exploded.where(F.col("pos") == 0).select(
        F.col("call_id").alias("fetch_id"),
        "lead_id",
        F.col("sent_at").alias("fetched_at"),
        F.col("lead.Owner").alias("owner"),
        F.col("lead.First_Name").alias("first_name"),
        F.col("lead.Last_Name").alias("last_name"),
    )


def is_terminal_response() -> Column:
    """Return whether a logged response is a success or a non-retryable error."""
    status = F.col("http_status")
    is_non_retryable = status.between(400, 499) & ~status.isin(408, *STOP_STATUSES)
    return (status.between(200, 299) | is_non_retryable).eqNullSafe(True)


def is_in_doubt() -> Column:
    """Return whether a logged request may have been processed although its response is unknown."""
    return F.isnull("http_status") & F.col("body").eqNullSafe(IN_DOUBT)


def send_requests(
    requests: DataFrame,
    keys: Sequence[str],
    crm: Crm,
    wave_no: int,
    pause_seconds: float,
) -> DataFrame:
    """Return one log row per request attempt. Evaluation sends the requests, so evaluate only once.

    A transport error is logged as a request without a response. A connection rejected with one of
    ``STOP_STATUSES`` skips its remaining requests. A retried Spark task cannot tell how far the
    previous attempt got, so it skips its POST requests and logs them as in doubt.

    Requests and responses are streamed, so memory use does not grow with the wave size.
    """
    transport = crm.transport
    backoff = crm.backoff_seconds
    max_attempts = crm.throttled_tries
    schema = StructType(
        [*requests.select(*keys).schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def send_once(request: dict) -> HttpResponse:
        if request["payload"] is not None and TaskContext.get().attemptNumber():
            return None, IN_DOUBT
        try:
            return transport(request["path"], request["payload"], request["call_key"])
        except Exception as error:
            return None, f"The call failed with {type(error).__name__}."

    def send_with_backoff(request: dict) -> Iterator[dict]:
        key_values = {key: request[key] for key in keys}
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(backoff * 2 ** (attempt - 1))
            sent_at, (status, body) = time.time_ns() // 1000, send_once(request)
            yield key_values | {"sent_at": sent_at, "http_status": status, "body": body}
            if status != HTTPStatus.TOO_MANY_REQUESTS:
                return

    def send_until_stop_status(pending: Iterator[dict]) -> Iterator[dict]:
        for request_no, request in enumerate(pending):
            if request_no and pause_seconds:
                time.sleep(pause_seconds)
            log_rows = list(send_with_backoff(request))
            yield from log_rows
            if log_rows[-1]["http_status"] in STOP_STATUSES:
                return

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _iter_log_batches(
            send_until_stop_status(_rows(batches)), arrow_schema
        )
        # Drain the input: a worker with unread input is closed and could lose in-flight responses.
        for _ in batches:
            pass

    call_key = F.sha2(F.concat_ws("/", "path", *keys, "payload"), 256)
    # With no upstream shuffle, the stage is never resubmitted.
    coalesced = requests.withColumn("call_key", call_key).coalesce(crm.connections)
    return _numbered(coalesced.mapInArrow(send_partition, schema), wave_no)


def build_in_doubt_log(
    requests: DataFrame, keys: Sequence[str], wave_no: int
) -> DataFrame:
    """Build log rows that mark every request of an interrupted wave as in doubt."""
    in_doubt = requests.coalesce(MAX_CONNECTIONS).select(
        *keys,
        F.col("begun_at").alias("sent_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.lit(IN_DOUBT).alias("body"),
    )
    return _numbered(in_doubt, wave_no)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*batch.columns):
            yield {name: value.as_py() for name, value in zip(names, values)}


def _iter_log_batches(
    log_rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in log_rows:
        buffer.append(row)
        n_bytes += _LOG_ROW_BYTES + len(row["body"] or "")
        if n_bytes >= BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _numbered(responses: DataFrame, wave_no: int) -> DataFrame:
    call_id = F.monotonically_increasing_id() + (wave_no << _WAVE_SHIFT)
    return responses.select(call_id.alias("call_id"), "*")
