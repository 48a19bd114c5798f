"""Tests for WARC parsing and revisit resolution. All records, valid or malformed, are synthetic."""

import gzip
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import PySparkException

from permitloom.llm.queries import archived_revisits
from permitloom.llm.warc import (
    canonical_url,
    parse_records,
    read_warc,
    resolve_revisits,
)
from tests.helpers import at, evaluate_column_function, records, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns

START = at("2024-03-01")
NOT_MODIFIED = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    kind, name, hours, http_message, url="http://site.example/", **fields
) -> bytes:
    fields |= {"Type": kind, "Record-ID": f"<{name}>", "Target-URI": url}
    if hours is not None:
        fields["Date"] = f"{START + timedelta(hours=hours):%Y-%m-%dT%H:%M:%SZ}"
    warc_headers = "".join(
        f"WARC-{key}: {value}\r\n" for key, value in fields.items() if value
    )
    return (
        f"WARC/1.1\r\n{warc_headers}Content-Length: {len(http_message)}\r\n\r\n".encode()
        + http_message
        + b"\r\n\r\n"
    )


def response(name, hours, *headers, body=b"page", status=200, **fields) -> bytes:
    header_block = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""])
    return record("response", name, hours, header_block.encode() + body, **fields)


def revisit(name, hours, *headers, **fields) -> bytes:
    header_block = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""])
    return record(
        "revisit",
        name,
        hours,
        header_block.encode(),
        **{"Profile": NOT_MODIFIED} | fields,
    )


def resolved(spark, archive):
    raw_df = spark.createDataFrame([(content,) for content in archive], "record binary")
    parsed_df = parse_records(with_clashing_columns(raw_df, "head", "url"))
    return resolve_revisits(
        with_clashing_columns(parsed_df, "key", "outcome", "original")
    )


def test_canonical_urls(spark):
    cases = {
        " HTTP://Me@Site.Example.:80 ": "http://site.example/",
        "https://site.example:443/A/./b/../c#top": "https://site.example/A/c",
        "http://site.example?z=1&&utm_source=x&a=2": "http://site.example/?a=2&z=1",
        "https://www.site.example:80/a/b/..?gclid=1": "https://www.site.example:80/a/",
        "http://site.example/../.well/a//b/#x?y": "http://site.example/.well/a//b/",
        "/relative": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, canonical_url, cases) == list(cases.values())


def test_revisit_inherits_payload_and_merges_only_allowed_headers(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 400_000
    original_headers = (
        "Content-Type: text/html;",
        "  charset=é",
        'ETag: "1"',
        "Vary: A",
        "Vary: B",
    )
    revisit_headers = (
        'etag: "1"',
        "VARY: C",
        "Content-Type: wrong",
        "Connection: close",
        "Age: 0",
    )
    members = [
        response("old", 0, *original_headers, body=body),
        record("request", "asked", 1, b"GET /"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (tmp_path / "b.warc").write_bytes(
        revisit("new", 1, *revisit_headers, url="<HTTP://site.example#x>")
    )
    [row] = records(archived_revisits(spark, str(tmp_path)))
    assert (row["outcome"], row["original_id"], row["payload"]) == (
        "resolved",
        "old",
        body,
    )
    assert [tuple(header.values()) for header in row["headers"]] == [
        ("Content-Type", "text/html; charset=é"),
        ("etag", '"1"'),
        ("VARY", "C"),
        ("Age", "0"),
    ]


@pytest.mark.parametrize(
    "content", [response("a", 0)[:-6], gzip.compress(response("a", 0))[:-9]]
)
def test_truncated_file_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "cut.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="cut.warc is not a whole WARC file"):
        read_warc(spark, str(tmp_path)).collect()


def test_validators_determine_revisit_outcome(spark):
    may = "Last-Modified: May"
    june = "Last-Modified: June"
    cases = [
        (['ETag: "a"', may], ['ETag: "a"', june], "resolved"),
        (['ETag: "a"', may], ['ETag: "b"', may], "validator_mismatch"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "validator_mismatch"),
        (['ETag: "a"', may], [may], "resolved"),
        ([may], [june], "validator_mismatch"),
        ([may], ['ETag: "a"'], "unverified"),
        ([may], [], "unverified"),
        ([], [], "resolved"),
    ]
    archive = [
        response("x", 0, may, **{"Payload-Digest": "sha1:A"}),
        revisit("y", 1, may, **{"Payload-Digest": "sha1:B"}),
        revisit("z", 1, may, **{"Payload-Digest": "md5:B"}),
    ]
    for i, (original_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://site.example/{i}"
        archive += [
            response("old", 0, *original_headers, url=url),
            revisit(i, 1, *revisit_headers, url=url),
        ]
    outcomes = [outcome for *_, outcome in cases] + ["validator_mismatch", "resolved"]
    rows = collect_sorted_rows(
        resolved(spark, archive), "record_id", "outcome", "payload"
    )
    assert [row[1:] for row in rows] == [
        (o, b"page" if o == "resolved" else None) for o in outcomes
    ]


def test_original_is_latest_complete_response_before_revisit(spark):
    archive = [
        response("older", 0, 'ETag: "0"'),
        *[response("tie-a", 1), response("tie-b", 1, body=b"")] * 2,
        response("error", 2, status=404),
        response("partial", 3, Truncated="length"),
        response("same instant", 4),
        response("undated", None),
        *[revisit("repeated", 4)] * 2,
        revisit("stale", 4, 'ETag: "0"'),
        revisit("too early", 0),
        revisit("undated", None),
        revisit("without url", 4, url=None),
        revisit(
            "other profile",
            4,
            Profile="http://netpreserve.org/identical-payload-digest",
        ),
        record("revisit", "bare", 4, b"", Profile=NOT_MODIFIED),
        *[None, b"", b"\xff not a record"],
    ]
    assert collect_sorted_rows(
        resolved(spark, archive), "record_id", "outcome", "original_id", "payload"
    ) == [
        ("bare", "resolved", "tie-b", b""),
        *[("repeated", "resolved", "tie-b", b"")] * 2,
        ("stale", "unverified", "tie-b", None),
        ("too early", "no_original", None, None),
        ("undated", "no_original", None, None),
        ("without url", "no_original", None, None),
    ]


def test_random_histories_with_skewed_urls(spark, at_either_size):
    rng = Random(1)
    visits = [
        (
            f"http://site.example/{min(rng.randrange(30), 20)}",
            rng.randrange(300),
            f"{i:03}",
        )
        for i in range(600)
    ]
    responses, revisits = visits[:120], visits[120:]
    archive = [
        response(name, hours, url=url, body=name.encode())
        for url, hours, name in responses
    ]
    archive += [revisit(name, hours, url=url) for url, hours, name in revisits]
    expected = []
    for url, hours, name in revisits:
        earlier = [visit for visit in responses if visit[0] == url and visit[1] < hours]
        expected.append((name, max(earlier)[2].encode() if earlier else None))
    assert (
        collect_sorted_rows(resolved(spark, archive), "record_id", "payload")
        == expected
    )


def test_empty_archive_returns_no_rows(spark):
    assert records(resolved(spark, [])) == []
