"""Streams end as the batch rules say, however they are cut, delayed, stopped and replayed."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from permitloom.plans import exports_sql, posted_leads_sql
from permitloom.plans.exports import PayloadTables
from permitloom.plans.intake_sql import VALID_UPLOAD_IDS
from permitloom.sources.history import History
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import MergedTable, Outputs
from permitloom.streaming import (
    crm_health,
    crm_health_sql,
    leads,
    leads_sql,
    permits,
    permits_sql,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    add_rows,
    answer,
    assert_same_rows,
    at,
    created,
    make_df,
    run_sql,
    stored,
    collect_sorted_rows,
)

RESPONSE_TABLES = ["push_responses", "lead_responses"]
STREAMS = {
    permits.stream_unmatched_areas: (["permits"], permits_sql.STREAM_UNMATCHED_AREAS),
    crm_health.stream_push_health: (RESPONSE_TABLES, crm_health_sql.STREAM_PUSH_HEALTH),
    crm_health.stream_crm_outages: (RESPONSE_TABLES, crm_health_sql.STREAM_CRM_OUTAGES),
    leads.stream_lead_confirmation: (
        ["lead_responses", "lead_details"],
        leads_sql.STREAM_LEAD_CONFIRMATION,
    ),
    leads.stream_lead_requests: (["lead_requests"], leads_sql.STREAM_LEAD_REQUESTS),
}


def run_with_crash_before_commit(monkeypatch, owner: type, method: str, run) -> None:
    """Stop a run when a micro-batch has written its output but is not yet noted as done."""
    write = getattr(owner, method)

    def write_and_stop(*arguments):
        write(*arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(owner, method, write_and_stop)
        run()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_late_and_replayed_rows_count_once(
    spark, tmp_path, monkeypatch, at_either_size, job
):
    logs, sql = STREAMS[job]
    tables = generate_edge_case_tables(seed=2)
    folder = add_rows(tmp_path / "in", territories=tables["territories"])

    def deliver(quarter: int) -> None:
        add_rows(tmp_path / "in", **{log: tables[log][quarter::4] for log in logs})

    def run():
        return job(spark, folder, tmp_path / "out", max_files_per_batch=1)

    deliver(0)
    assert_same_rows(run(), run_sql(folder, sql))
    deliver(1)
    run_with_crash_before_commit(monkeypatch, MergedTable, "merge", run)
    deliver(2)
    deliver(3)
    for _ in range(2):
        assert_same_rows(run(), run_sql(folder, sql))

    if job is leads.stream_lead_requests:
        accepted = stored(spark, tmp_path / "out", "accepted_leads")
        assert_same_rows(
            accepted, run_sql(folder, posted_leads_sql.LEAD_REQUEST_INGEST)
        )
        bad = f"FROM ({posted_leads_sql.LEAD_REQUEST_VALIDATION}) WHERE outcome <> 'valid'"
        quarantined = stored(spark, tmp_path / "out", "quarantined_requests")
        assert collect_sorted_rows(quarantined, "request_id") == collect_sorted_rows(
            run_sql(folder, bad), "request_id"
        )


def test_the_streamed_import_exports_each_permit_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run():
        return permits.stream_permit_import(spark, awkward_dir, tmp_path, deliveries=4)

    run_with_crash_before_commit(monkeypatch, PayloadTables, "write", run)
    for _ in range(2):
        assert_same_rows(run(), run_sql(awkward_dir, permits_sql.STREAM_PERMIT_IMPORT))
    payloads = PayloadTables(Outputs(spark, tmp_path))
    assert len(payloads.lead_payloads.folders()) == 4
    for table, sql in [
        (payloads.record_batches, exports_sql.RECORD_BATCH_EXPORT),
        (payloads.lead_payloads, exports_sql.LEAD_PAYLOAD_EXPORT),
    ]:
        expected = run_sql(
            awkward_dir, f"FROM ({sql}) WHERE upload_id IN ({VALID_UPLOAD_IDS})"
        )
        assert_same_rows(table.read(), expected)


def test_the_streamed_import_takes_in_permits_that_land_between_runs(spark, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    folder = add_rows(tmp_path, **tables | {"permits": []})
    for parity in (0, 1):
        add_rows(
            tmp_path,
            permits=[
                row for row in tables["permits"] if row["upload_id"] % 2 == parity
            ],
        )
        imported = permits.stream_permit_import(
            spark, folder, tmp_path / "out", deliveries=1
        )
        assert_same_rows(imported, run_sql(folder, permits_sql.STREAM_PERMIT_IMPORT))


def test_a_backlog_is_cut_into_micro_batches_of_whole_deliveries(
    spark, awkward_dir, tmp_path
):
    rows = Inputs(spark, awkward_dir).read("permits")
    for number, name in enumerate(["a b%", "c{1}", "d"]):
        delivery = rows.filter(f"pmod(upload_id, 3) = {number}").repartition(3)
        delivery.write.parquet(f"{tmp_path}/landing/{name}")
    imported = permits.import_landed_permits(
        spark,
        awkward_dir,
        tmp_path,
        landing_dir=f"{tmp_path}/landing",
        max_files_per_batch=1,
    )
    assert_same_rows(imported, run_sql(awkward_dir, permits_sql.STREAM_PERMIT_IMPORT))
    assert len(Outputs(spark, tmp_path).table("imported_permits").folders()) == 3


def test_a_stream_follows_a_log_that_a_job_adds_to(spark, tmp_path):
    folder = add_rows(tmp_path, push_responses=[])
    log = Outputs(spark, folder).table("lead_responses")
    for calls in (1, 2):
        log.append(
            make_df(spark, "lead_responses", [answer(calls, "2024-03-01", record_id=1)])
        )
        assert collect_sorted_rows(
            crm_health.stream_push_health(spark, folder, folder), "calls"
        ) == [(calls,)]
    with pytest.raises(ValueError, match="cannot be polled"):
        crm_health.stream_push_health(spark, folder, folder, poll_interval="1 second")
    log.replace(log.read())
    with pytest.raises(ValueError, match="has replaced rows"):
        crm_health.stream_push_health(spark, folder, folder)


def test_a_late_row_reads_only_its_own_day_of_the_history(spark, tmp_path):
    def on(*days: int):
        return spark.createDataFrame(
            [(day, at(f"2024-03-{day:02}")) for day in days], ["day", "at"]
        )

    history = History(Outputs(spark, tmp_path), "seen", "at")
    history.add(on(*range(1, 31)), 0, on(1))
    assert collect_sorted_rows(history.near(on(2, 22, 23), 1), "day") == [
        (2,),
        (22,),
        (23,),
    ]


def test_a_lead_with_very_many_events_is_paired_exactly(spark, tmp_path):
    def instant(number: int) -> str:
        return (
            at("2024-03-01") + timedelta(milliseconds=number**2 * 70 % 1_500_000)
        ).isoformat()

    calls = [
        answer(key, instant(key), created("L1"), record_id=1) for key in range(600)
    ]
    lookups = [
        {"fetch_id": n, "lead_id": "L1", "fetched_at": at(instant(n))}
        for n in range(9000)
    ]
    folder = add_rows(tmp_path, lead_responses=calls, lead_details=lookups)
    expected = run_sql(folder, leads_sql.STREAM_LEAD_CONFIRMATION)
    assert_same_rows(leads.stream_lead_confirmation(spark, folder), expected)


def test_a_late_call_joins_two_outages_across_midnight(spark, tmp_path):
    def failing(call_id: int, sent_at: str) -> dict:
        return answer(
            call_id, sent_at, http_status=503, record_id=1, upload_id=1, batch_no=0
        )

    apart = [failing(1, "2024-03-01T23:56"), failing(2, "2024-03-02T00:06")]
    too_late = failing(3, "2024-03-02T00:11:00.000001")
    folder = add_rows(tmp_path, lead_responses=[*apart, too_late], push_responses=[])
    assert crm_health.stream_crm_outages(spark, folder, folder).count() == 3
    add_rows(tmp_path, push_responses=[failing(1, "2024-03-02T00:01")])
    assert collect_sorted_rows(
        crm_health.stream_crm_outages(spark, folder, folder)
    ) == [
        (at("2024-03-01T23:56"), at("2024-03-02T00:06"), 1, 2),
        (too_late["sent_at"], too_late["sent_at"], 0, 1),
    ]


def test_a_lead_is_confirmed_by_lookups_from_its_call_to_ten_minutes_later(
    spark, tmp_path
):
    def confirm(*times: str, calls=()):
        lookups = [
            {
                "fetch_id": hash(time),
                "lead_id": "L1",
                "fetched_at": at(f"2024-03-01T{time}"),
            }
            for time in times
        ]
        folder = add_rows(tmp_path, lead_details=lookups, lead_responses=calls)
        confirmations = leads.stream_lead_confirmation(spark, folder, folder)
        return collect_sorted_rows(confirmations, "confirmed_at", "lookups")

    call = answer(1, "2024-03-01T10:04", created("L1"), record_id=1)
    assert confirm("10:03:59.999999") == []
    assert confirm("10:14:00.000001", calls=[call]) == [(None, 0)]
    assert confirm("10:14") == [(at("2024-03-01T10:14"), 1)]
    assert confirm("10:04") == [(at("2024-03-01T10:04"), 2)]


def test_a_small_delivery_does_not_rewrite_the_history(spark, tmp_path, as_if_large):
    def calls(ids):
        return [answer(hash((key,)), "2024-03-01T10:00", record_id=1) for key in ids]

    folder = add_rows(tmp_path, lead_responses=calls(range(20_000)), push_responses=[])
    crm_health.stream_push_health(spark, folder, folder)
    history = Outputs(spark, folder).table("counted_calls")
    [first] = history.folders()
    add_rows(tmp_path, lead_responses=calls([0, 20_000]))
    assert collect_sorted_rows(
        crm_health.stream_push_health(spark, folder, folder), "calls"
    ) == [(20_001,)]
    assert history.folders()[:-1] == [first]


def test_a_stream_may_start_before_its_first_file(spark, tmp_path):
    for log in RESPONSE_TABLES:
        (tmp_path / f"{log}.parquet").mkdir()
    assert crm_health.stream_push_health(spark, tmp_path, tmp_path).isEmpty()
    add_rows(
        tmp_path,
        lead_responses=[answer(1, "2024-03-01T10:59", created("L1"), record_id=1)],
    )
    hourly = crm_health.stream_push_health(spark, tmp_path, tmp_path)
    assert collect_sorted_rows(hourly) == [("lead", at("2024-03-01T10:00"), 1, 0, 1, 0)]
