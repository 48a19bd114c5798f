"""Tests for quarantined records. The malformed bodies are synthetic."""

import pytest

from permitloom.plans import answers, intake, posted_leads
from tests.helpers import (
    add_rows,
    answer,
    at,
    created,
    permit,
    stored,
    make_territory_rows,
    collect_sorted_rows,
    upload,
)


def test_invalid_uploads_are_quarantined_with_first_validation_error(spark, tmp_path):
    uploads = [
        upload(1, file_bytes=None, probe_status=None, headers=None),
        upload(2, probe_status=201, headers=None),
        upload(3, headers=None),
        upload(4, headers=["Area Name"]),
        upload(
            5,
            headers=["Nature of Development", None, "Dwelling Unit Info", "area name"],
        ),
        upload(6, file_bytes=0),
    ]
    data_dir = add_rows(tmp_path, uploads=uploads)
    results = collect_sorted_rows(intake.validate_uploads(spark, data_dir, data_dir))
    assert [result[:4] for result in results] == [
        (1, "no_file", None, 400),
        (2, "no_connection", None, 400),
        (3, "unreadable", None, 400),
        (4, "missing_column", "Dwelling Unit Info", 400),
        (5, "missing_column", "Area Name", 400),
        (6, "valid", None, 200),
    ]
    assert "'Area Name'" in results[4][4] and "area name" in results[4][4]
    rejected_rows = collect_sorted_rows(
        stored(spark, data_dir, "rejected_uploads"), "upload_id", "outcome"
    )
    assert rejected_rows == [result[:2] for result in results[:5]]


def test_malformed_responses_are_quarantined_once_with_raw_body(spark, tmp_path):
    html_response = answer(1, "2024-03-01", http_status=502, record_id=1) | {
        "body": "<html>"
    }
    valid_response = answer(1, "2024-03-01", created("9"), upload_id=1, batch_no=0)
    data_dir = add_rows(
        tmp_path,
        lead_responses=[html_response, html_response],
        push_responses=[valid_response],
    )
    answers.response_items(spark, data_dir, data_dir)
    invalid_df = stored(spark, data_dir, "invalid_responses")
    assert collect_sorted_rows(invalid_df, "channel", "call_id", "body") == [
        ("lead", 1, "<html>")
    ]
    items_df = stored(spark, data_dir, "response_items")
    assert collect_sorted_rows(items_df, "channel", "pos", "crm_id") == [
        ("lead", -1, None),
        ("record", 0, "9"),
    ]


def test_rejected_records_are_stored_with_error_message(spark, tmp_path):
    items = [created("9"), {"status": "error", "message": "too long"}, {}]
    data_dir = add_rows(
        tmp_path,
        permits=map(permit, range(4)),
        territories=make_territory_rows(("Oakfield", "Ann")),
        push_responses=[answer(1, "2024-03-01", *items, upload_id=1, batch_no=0)],
    )
    outcomes_df = answers.response_reconcile(spark, data_dir, data_dir)
    assert collect_sorted_rows(outcomes_df, "record_id", "outcome")[::3] == [
        (0, "accepted"),
        (3, "no_item"),
    ]
    rejected_df = stored(spark, data_dir, "record_outcomes").filter(
        "outcome = 'rejected'"
    )
    assert collect_sorted_rows(rejected_df, "record_id", "error_message") == [
        (1, "too long"),
        (2, "Unknown error"),
    ]


@pytest.mark.parametrize(
    "job", [posted_leads.lead_request_validation, posted_leads.lead_request_ingest]
)
def test_invalid_requests_are_quarantined_once_with_body_and_reason(
    spark, tmp_path, job
):
    reasons_by_body = {
        "[{}]": "malformed",
        '{"leads": "[{}]"}': "not_list",
        '{"leads": []}': "empty_list",
    }
    requests = [
        {"request_id": request_id, "received_at": at("2024-03-01"), "body": body}
        for request_id, body in enumerate([*reasons_by_body, '{"leads": [1]}'])
    ]
    data_dir = add_rows(tmp_path, lead_requests=requests * 2)
    job(spark, data_dir, data_dir)
    rejected_df = stored(spark, data_dir, "rejected_requests")
    assert collect_sorted_rows(rejected_df, "body", "outcome") == sorted(
        reasons_by_body.items()
    )
