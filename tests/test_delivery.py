"""Tests for CRM delivery. Responses and the token are fake, and no test uses the network."""

import gc
import io
import json
import tracemalloc
import urllib.error
import urllib.request
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
import pytest

from permitloom.operators import delivery
from permitloom.plans.call_logs import StepWatermark, CallLog
from permitloom.plans.delivery import crm_delivery, lead_request_delivery
from permitloom.sources.crm_transport import IN_DOUBT, http_transport
from permitloom.sources.outputs import Outputs
from tests.helpers import (
    add_rows,
    at,
    make_df,
    permit,
    stored,
    make_territory_rows,
    collect_sorted_rows,
    upload,
)
from tests.stand_in_crm import accepted, make_fake_crm

NAMES = [f"Name{number}" for number in range(5)]


@pytest.fixture
def folder(tmp_path):
    return add_rows(
        tmp_path,
        permits=[
            *(
                permit(record_id, applicant_name=name)
                for record_id, name in enumerate(NAMES)
            ),
            permit(9, upload_id=2),
        ],
        uploads=[upload(1), upload(2, probe_status=500)],
        territories=make_territory_rows(("Oakfield", "Ann")),
        owner_ids=[],
    )


def test_responses_are_logged_with_report_input_schemas(spark, folder):
    summary_df = crm_delivery(spark, folder, folder, crm=make_fake_crm(), batch_size=2)
    assert collect_sorted_rows(
        summary_df, "upload_id", "batches", "succeeded", "leads_confirmed"
    ) == [(1, 3, 5, 5)]
    for table in ("push_responses", "lead_responses", "lead_details"):
        assert stored(spark, folder, table).dtypes == make_df(spark, table, []).dtypes
    details = collect_sorted_rows(
        stored(spark, folder, "lead_details"), "lead_id", "first_name"
    )
    assert details == [
        (f"Name{number} /", f"Leads/Name{number}%20%2F") for number in range(5)
    ]


@pytest.mark.parametrize(
    ("status", "reason"), [(None, "no answer"), (401, "status 401")]
)
def test_failed_connection_check_prevents_delivery(
    spark, folder, tmp_path, status, reason
):
    with pytest.raises(ConnectionError, match=reason):
        crm_delivery(
            spark, folder, tmp_path / "out", crm=delivery.Crm(lambda *_: (status, None))
        )
    assert not (tmp_path / "out").exists()


def test_rerun_retries_only_failed_requests(spark, folder):
    first_run_df = crm_delivery(
        spark, folder, folder, crm=make_fake_crm("Name2"), batch_size=2
    )
    assert collect_sorted_rows(
        first_run_df, "failed_batches", "succeeded", "leads_confirmed"
    ) == [(1, 3, 4)]
    rerun_df = crm_delivery(spark, folder, folder, crm=make_fake_crm(), batch_size=2)
    assert collect_sorted_rows(rerun_df, "all_ok", "all_confirmed") == [(True, True)]
    assert collect_sorted_rows(stored(spark, folder, "push_responses"), "batch_no") == [
        (0,),
        (1,),
        (1,),
        (2,),
    ]
    responses_df = stored(spark, folder, "lead_responses")
    assert collect_sorted_rows(responses_df, "record_id") == [
        (0,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]
    assert responses_df.select("call_id").distinct().count() == 6
    assert stored(spark, folder, "lookup_responses").count() == 5


def test_interrupted_run_preserves_responses_from_completed_waves(
    spark, folder, monkeypatch
):
    original_send_wave = CallLog._send_wave

    def fail_before_last_wave(log, *args):
        if log.answers.next_step() == 2:
            raise InterruptedError
        return original_send_wave(log, *args)

    crm = make_fake_crm(calls_per_wave=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CallLog, "_send_wave", fail_before_last_wave)
        crm_delivery(spark, folder, folder, crm=crm)
    initial_responses = collect_sorted_rows(stored(spark, folder, "lead_responses"))
    assert initial_responses

    assert collect_sorted_rows(
        crm_delivery(spark, folder, folder, crm=crm), "leads_confirmed"
    ) == [(5,)]
    all_responses = collect_sorted_rows(stored(spark, folder, "lead_responses"))
    assert len(all_responses) == 5 and set(initial_responses) <= set(all_responses)


@pytest.fixture
def deliver(spark, folder, tmp_path):
    """Return a single-connection job runner that can inject a fault at the fourth of five leads."""

    def run_delivery(*fault, resend_in_doubt=False, **crm_options):
        fault_args = ('"First_Name":"Name3"', *fault) if fault else ()
        crm = make_fake_crm(
            *fault_args, journal=tmp_path / "journal", connections=1, **crm_options
        )
        summary_df = crm_delivery(
            spark, folder, folder, crm=crm, resend_in_doubt=resend_in_doubt
        )
        return collect_sorted_rows(summary_df, "leads_confirmed", "in_doubt")

    return run_delivery


def get_lead_statuses(spark, folder) -> list:
    responses_df = stored(spark, folder, "lead_responses")
    return [
        status
        for _, status in collect_sorted_rows(responses_df, "call_id", "http_status")
    ]


def test_mid_wave_error_is_logged_without_losing_other_responses(
    spark, folder, tmp_path, deliver
):
    assert deliver(RuntimeError("no token")) == [(4, 0)]
    assert deliver() == [(5, 0)]
    assert get_lead_statuses(spark, folder) == [201, 201, 201, None, 201, 201]
    assert accepted(tmp_path / "journal", "Leads") == NAMES


@pytest.mark.parametrize("is_noticed", [True, False])
def test_crashed_wave_is_marked_in_doubt_and_not_resent(
    tmp_path, deliver, monkeypatch, is_noticed
):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="exited unexpectedly"
    ):
        if not is_noticed:
            patch.setattr(CallLog, "_log_lost_wave", lambda _: None)
        deliver("crash")
    assert deliver() == [(0, 5)]
    assert accepted(tmp_path / "journal", "Leads") == NAMES[:4]


def test_in_doubt_request_is_resent_only_when_enabled(spark, folder, deliver):
    assert deliver((None, IN_DOUBT)) == deliver() == [(4, 1)]
    assert deliver(resend_in_doubt=True) == [(5, 0)]
    assert get_lead_statuses(spark, folder) == [201, 201, 201, None, 201, 201]


@pytest.mark.parametrize(("status", "tries"), [(401, 1), (429, 3)])
def test_auth_error_or_rate_limit_aborts_delivery(
    spark, folder, tmp_path, deliver, status, tries
):
    with pytest.raises(ConnectionError, match=f"status {status}"):
        deliver((status, "{}"), throttled_tries=3, backoff_seconds=0.1)
    assert get_lead_statuses(spark, folder) == [201] * 3 + [status] * tries
    send_times = collect_sorted_rows(
        stored(spark, folder, "lead_responses").where("record_id = 3"), "sent_at"
    )
    for backoff, ((earlier,), (later,)) in zip((0.1, 0.2), pairwise(send_times)):
        assert later - earlier >= timedelta(seconds=backoff)
    assert deliver() == [(5, 0)]
    assert accepted(tmp_path / "journal", "Leads") == NAMES


def test_permanent_failure_is_not_retried(spark, folder, deliver):
    assert deliver((400, "{}")) == deliver(resend_in_doubt=True) == [(4, 0)]
    assert get_lead_statuses(spark, folder) == [201, 201, 201, 400, 201]


def test_incremental_run_does_not_reread_completed_steps(
    spark, folder, tmp_path, deliver
):
    deliver()
    # Corrupt the fully processed files so that any attempt to reread them fails.
    for table in ("record_batches", "lead_payloads", "lead_responses", "lead_details"):
        for path in (tmp_path / table).glob("*/part-*"):
            path.write_bytes(b"unreadable")
    add_rows(tmp_path, permits=[permit(20, upload_id=3)], uploads=[upload(3)])
    assert deliver() == [(1, 0), (5, 0)]


def test_lead_requests_are_delivered_once_with_one_result_each(spark, tmp_path):
    def make_request(request_id: int, *names: str) -> dict:
        body = json.dumps({"leads": [{"Lead_Name": name} for name in names]})
        return {"request_id": request_id, "received_at": at("2024-03-01"), "body": body}

    def run_delivery(*requests: dict, fail_on="nobody"):
        crm = make_fake_crm(fail_on, journal=tmp_path / "journal")
        folder = add_rows(tmp_path, lead_requests=requests)
        results_df = lead_request_delivery(spark, folder, folder, crm=crm, batch_size=2)
        return collect_sorted_rows(
            results_df, "request_id", "outcome", "status_code", "created", "failed"
        )

    assert run_delivery(
        *[make_request(1, "A", "B", "Zed1")] * 2,
        make_request(2),
        make_request(3, "Zed2"),
        fail_on="Zed",
    ) == [
        (1, "partly_created", 200, 2, 1),
        (2, "empty_list", 400, 0, 0),
        (3, "failed", 500, 0, 1),
    ]
    assert (
        run_delivery(make_request(3, "Zed2"), make_request(4, "C"))
        == run_delivery()
        == [
            (1, "created", 200, 3, 0),
            (2, "empty_list", 400, 0, 0),
            (3, "created", 200, 1, 0),
            (4, "created", 200, 1, 0),
        ]
    )
    assert accepted(tmp_path / "journal", "Leads") == ["A", "B", "C", "Zed1", "Zed2"]
    assert stored(spark, tmp_path, "request_responses").count() == 6


def test_connection_sends_batches_in_order_with_pauses(spark, folder):
    crm = make_fake_crm(connections=1, pause_seconds=0.2)
    crm_delivery(spark, folder, folder, crm=crm, batch_size=2)
    send_times = collect_sorted_rows(
        stored(spark, folder, "push_responses"), "batch_no", "sent_at"
    )
    pauses = [later - earlier for (_, earlier), (_, later) in pairwise(send_times)]
    assert len(pauses) == 2 and min(pauses) >= timedelta(seconds=0.2)


def send_large_payloads(spark, folder, transport) -> None:
    """POST 1,000 synthetic payloads over one connection. Each is its ID padded to 100 kB."""
    payloads_df = spark.range(1000).selectExpr(
        "id", "rpad(string(id), 100000, ' ') AS payload"
    )
    outputs = Outputs(spark, folder)
    crm = delivery.Crm(transport, connections=1)
    log = CallLog(outputs, "answers", ["id"], crm, resend_in_doubt=False)
    log.send(
        delivery.build_post_requests(payloads_df, "Leads"),
        StepWatermark(outputs, "bookmark"),
    )


def test_connection_memory_is_bounded_for_large_wave(spark, tmp_path):
    def echo_and_measure_memory(path, payload, call_key):
        if int(payload) == 0:
            # Trigger Arrow's lazy pandas import first to exclude it from the measurement.
            pa.array([payload])
            gc.collect()
            tracemalloc.start()
        if int(payload) == 999:
            _, peak_python_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            arrow_bytes = sum(
                obj.nbytes for obj in gc.get_objects() if type(obj) is pa.RecordBatch
            )
            (tmp_path / "held_bytes").write_text(
                str(max(peak_python_bytes, arrow_bytes))
            )
        return 201, payload

    original_conf = spark.conf.getAll
    send_large_payloads(spark, tmp_path, echo_and_measure_memory)
    assert int((tmp_path / "held_bytes").read_text()) < 30_000_000
    echoed_df = stored(spark, tmp_path, "answers").where(
        "body = rpad(string(id), 100000, ' ')"
    )
    assert collect_sorted_rows(echoed_df, "call_id", "id") == [
        (number, number) for number in range(1000)
    ]
    assert spark.conf.getAll == original_conf


def test_auth_error_early_in_large_wave_preserves_responses(spark, tmp_path):
    def accept_first_fifty(path, payload, call_key):
        return (201 if int(payload) < 50 else 401), payload

    with pytest.raises(ConnectionError, match="status 401"):
        send_large_payloads(spark, tmp_path, accept_first_fifty)
    statuses = collect_sorted_rows(
        stored(spark, tmp_path, "answers"), "id", "http_status"
    )
    assert statuses == list(enumerate([201] * 50 + [401]))


def test_http_transport_reports_responses_http_errors_and_network_failures(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if request.full_url.endswith("silent"):
            raise TimeoutError
        if request.full_url.endswith("closed"):
            raise urllib.error.URLError(ConnectionRefusedError())
        status = 429 if request.full_url.endswith("busy") else 201
        response = urllib.error.HTTPError(
            request.full_url, status, "", {}, io.BytesIO("é".encode())
        )
        if status == 429:
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = http_transport("https://crm.example/api/", lambda: "Bearer made-up")
    responses = [transport(path, "{}", "key") for path in ("Leads", "busy", "silent")]
    assert responses == [(201, "é"), (429, "é"), (None, IN_DOUBT)]
    assert transport("closed", None, "key") == (None, None)
    assert [request.get_method() for request in requests] == [
        "POST",
        "POST",
        "POST",
        "GET",
    ]
    assert requests[0].full_url == "https://crm.example/api/Leads"
    assert requests[0].get_header("Authorization") == "Bearer made-up"
