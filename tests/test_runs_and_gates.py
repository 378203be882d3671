"""Requested runs and write gates, on small made-up rows with the expected verdicts worked out by hand."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline import jobs
from tallyline.operators import gates, run_requests

DAY = dt.date(2024, 5, 1), dt.date(2024, 5, 31)
ASKED = dt.datetime(2024, 6, 1)
SOURCES = "run_id string, package_id string, file_name string, code string"
LOOKUP = (
    "struct<environment string, provider string, supplier_invoice_account string, mapping_version string, schema_version string, "
    "schema_fingerprint string, input_hash string, period_start date, period_end date, service_ids array<string>>"
)


def test_periods(spark):
    other = dt.date(2024, 4, 1), dt.date(2024, 4, 30)
    good = ("late fixture", "kim", "2024-06-02T00:00:00+10:00")
    rows = [
        ("none asked", "production", None, None, None, None, None, "invoice"),
        ("same", "production", *DAY, None, None, None, "invoice"),
        ("half", "production", DAY[0], None, *good, "blocked"),
        ("production", "production", *other, *good, "blocked"),
        ("allowed", "dev", *other, *good, "overridden"),
        ("no actor", "dev", *other, "late fixture", " ", good[2], "blocked"),
        ("no zone", "dev", *other, "late fixture", "kim", "2024-06-02T00:00:00", "blocked"),
        ("expired", "dev", *other, "late fixture", "kim", "2024-05-31T23:59:59Z", "blocked"),
        ("no date", "dev", *other, "late fixture", "kim", "2024-13-45T00:00:00Z", "blocked"),
        ("no lines", "dev", None, None, None, None, None, "no_invoice_period"),
        ("no source", "dev", None, None, None, None, None, "no_invoice_period"),
    ]
    requests = spark.createDataFrame(
        [(*r[:7], ASKED) for r in rows],
        "run_id string, environment string, requested_start date, requested_end date, override_reason string, "
        "override_actor string, override_expires_at string, requested_at timestamp",
    )
    packages = {"no lines": "empty", "no source": None}
    sources = spark.createDataFrame([(r[0], packages.get(r[0], "p"), "f", None) for r in rows], SOURCES)
    lines = spark.createDataFrame(
        [("p", DAY[0], dt.date(2024, 5, 9)), ("p", dt.date(2024, 5, 2), DAY[1]), ("empty", None, None)],
        "package_id string, period_start date, period_end date",
    )
    found = run_requests.resolve_periods(requests, sources, lines).collect()
    assert {r.run_id: r.decision for r in found} == {r[0]: r[7] for r in rows}
    assert {(r.period_start, r.period_end) for r in found if r.decision != "no_invoice_period"} == {DAY}


def test_provenance(spark):
    base = dict(
        provider="Telstra", file_name="a.csv", accounts=["1"], invoice_ids=["i"], period_start=DAY[0], period_end=DAY[1],
        parser_contract="telstra", selection_scope="single_invoice", size_bytes=10, sha256="AB",
    )
    changes = {
        "fine": ({}, []), "file": ({"file_name": "b.csv"}, ["file", "run_start"]), "accounts": ({"accounts": ["1", "2"]}, ["account"]),
        "no invoice": ({"invoice_ids": None}, ["invoice"]), "reversed": ({"period_start": dt.date(2025, 1, 1)}, ["period"]),
        "contract": ({"parser_contract": None}, ["parser_contract"]), "latest": ({"selection_scope": "latest"}, ["selection_scope"]),
        "size": ({"size_bytes": 11}, ["size"]), "sum": ({"sha256": "cd"}, ["checksum"]), "not started": ({}, ["run_start"]),
    }
    schema = (
        "receipt_id bigint, run_id string, kind string, provider string, file_name string, accounts array<string>, invoice_ids array<string>, "
        "period_start date, period_end date, parser_contract string, selection_scope string, size_bytes bigint, sha256 string"
    )
    rows = [(i, run, "manifest", *(base | c).values()) for i, (run, (c, _)) in enumerate(changes.items())]
    starts = [(100 + i, run, "start", " telstra ", "a.csv", *[None] * 8) for i, run in enumerate(changes) if run != "not started"]
    receipts = spark.createDataFrame(rows + starts + rows[:1], schema)
    sources = spark.createDataFrame([(run, "p", "a.csv", None) for run in changes], SOURCES)
    landed = spark.createDataFrame([("p", "a.csv", 10, "ab")] * 2, "package_id string, file_name string, size_bytes bigint, sha256 string")
    routes = spark.createDataFrame([("p", "telstra")], "package_id string, parser_key string")
    found = run_requests.check_provenance(receipts, sources, landed, routes).collect()
    assert len(found) == len(changes)
    assert {r.run_id: r.failed for r in found} == {run: failed for run, (_, failed) in changes.items()}


def test_candidate_binding(spark):
    echo = ("dev", "Vocus", "77", "1", "1", "f", "h")
    requests = spark.createDataFrame([("r", (*echo, *DAY, ["5", "6"])), ("none", None)], f"run_id string, lookup {LOOKUP}")
    billing = spark.createDataFrame(
        [("c5", "Vocus", "77", "5", *DAY), ("c6", "Vocus", "78", "6", *DAY), ("c7", "Vocus", "77", "7", *DAY)],
        "candidate_id string, provider string, supplier_invoice_account string, supplier_service_id_normalized string, period_start date, period_end date",
    )
    cases = [
        ("r", echo, [("5", "c5"), (None, "c7")], []),
        ("r", echo, [], []),
        ("r", echo, None, ["associations"]),
        ("r", echo, [("6", "c6")], ["candidates"]),
        ("r", echo, [("5", "unheard of")], ["candidates", "services"]),
        ("r", echo, [("7", "c7")], ["services"]),
        ("r", (*echo[:6], None), [("5", "c5")], ["input_hash"]),
        ("none", echo, [], ["lookup", *run_requests.LOOKUP_FIELDS]),
    ]
    fields = ", ".join(f"{name} string" for name in run_requests.LOOKUP_FIELDS)
    responses = spark.createDataFrame(
        [(i, run, *e, a) for i, (run, e, a, _) in enumerate(cases)],
        f"response_id bigint, run_id string, {fields}, associations array<struct<service_id string, candidate_id string>>",
    )
    found = run_requests.verify_candidate_binding(requests, responses, billing).collect()
    assert {r.response_id: r.failed for r in found} == {i: c[3] for i, c in enumerate(cases)}


def test_first_reason_stops_a_run(spark):
    # run, intake, purpose, source code, started, proven, quarantined, decision, bound -> stop
    cases = [
        ("a", "manual_upload", "reconciliation", "SOURCE_AMBIGUOUS", False, None, None, "no_invoice_period", None, "SOURCE_AMBIGUOUS"),
        ("b", "manual_upload", "reconciliation", None, None, None, True, "invoice", True, "RUN_NOT_STARTED"),
        ("c", "provider_api", "parser_validation", None, None, False, True, "invoice", None, "PROVENANCE_INVALID"),
        ("d", "manual_upload", "parser_validation", None, None, None, True, "blocked", None, "PACKAGE_QUARANTINED"),
        ("e", "provider_api", "reconciliation", None, None, True, False, "blocked", None, "PERIOD_BLOCKED"),
        ("f", "manual_upload", "reconciliation", None, True, None, False, "overridden", None, "LOOKUP_MISMATCH"),
        ("g", "manual_upload", "reconciliation", None, True, None, False, "invoice", True, None),
        ("h", "manual_upload", "parser_validation", None, None, None, False, "invoice", None, None),
    ]

    def table(i, name, kind="boolean"):
        return spark.createDataFrame([(c[0], c[i]) for c in cases if c[i] is not None], f"run_id string, {name} {kind}")

    requests = spark.createDataFrame([c[:3] for c in cases], "run_id string, intake_mode string, run_purpose string")
    sources = spark.createDataFrame([(c[0], c[0], "f", c[3]) for c in cases], SOURCES)
    stops = run_requests.stop_codes(
        requests, sources, table(4, "started"), table(5, "ok"), table(6, "quarantined").withColumnRenamed("run_id", "package_id"),
        table(7, "decision", "string"), table(8, "ok"),
    )
    assert {r.run_id: r.stop_code for r in stops.collect()} == {c[0]: c[9] for c in cases}
    matches = spark.createDataFrame([("g", 2, "no_match"), ("g", 3, "auto_matched"), ("h", 4, "no_match"), ("a", 5, "no_match")], "package_id string, amount int, status string")
    found = {r.run_id: tuple(r)[3:] for r in run_requests.run_results(stops, matches).collect()}
    assert (found["a"], found["g"], found["h"]) == ((None,) * 5, (2, 5, 1, 1, 0), (1, 4, None, None, None))


def test_enablement(spark):
    tenant = "72e440c3-ae9b-40a6-a5d3-f5d45611ff00"
    body = f'{{"mode": "%s", "operation": "%s", "cmdb_tenant_id": "{tenant}"}}'
    cases = [("execute_explicit", "enable_user", []), ("execute", "enable_user", ["generic_execute"]),
             ("execute_explicit", "create_user", ["tenant"]), ("execute_explicit", "reset", ["environment", "tenant", "handler"])]
    envelopes = spark.createDataFrame(
        [(str(i), ASKED, body % c[:2]) for i, c in enumerate(cases)] + [("list", ASKED, "[]")], "document_id string, received_at timestamp, body string"
    )
    both = ["enable_user", "create_user"]
    policies = spark.createDataFrame([
        ("dev", "environment", True, both, None, None), ("off", "environment", None, None, None, None),
        (tenant, "tenant", None, both, None, None), (f"{{{tenant.upper()}}}", "tenant", None, ["enable_user"], None, None),
        ("enable_user", "operation", True, None, True, "t"), ("create_user", "operation", True, None, True, "t"),
    ], "name string, kind string, enabled boolean, operations array<string>, implemented boolean, tool_name string")
    found = gates.check_enablement(envelopes, policies, ("dev", "off")).collect()
    assert {r.document_id: r.failed for r in found if r.environment == "dev"} == {str(i): c[2] for i, c in enumerate(cases)}
    assert all({"write_gate", "environment"} <= set(r.failed) for r in found if r.environment == "off")


def test_next_step(spark):
    # ticket, table, approval, planned, audit codes, failed gates, closable, attempted -> action, reason
    cases = [
        ("a", "incident", None, True, ["NOT_M365"], ["ticket"], True, True, "close", None),
        ("b", "incident", None, True, [], [], False, True, "verify", None),
        ("c", "incident", None, False, ["ACTION_NOT_APPROVED", "TENANT_NOT_FOUND"], ["plan"], False, False, "stop", "TENANT_NOT_FOUND"),
        ("d", "sc_req_item", None, False, ["ACTION_NOT_APPROVED"], ["plan"], False, False, "await_approval", "RITM_NOT_APPROVED"),
        ("e", "sc_req_item", "approved", False, ["ACTION_NOT_APPROVED"], ["plan"], False, False, "plan", None),
        ("f", "incident", None, True, ["PLAN_CHANGED"], ["plan_unchanged"], False, False, "await_approval", "PLAN_CHANGED"),
        ("g", "incident", None, True, [], ["operation", "tool"], False, False, "bind", None),
        ("h", "incident", None, True, [], ["operation", "claim", "tool"], False, False, "claim", None),
    ]

    def table(columns, *at):
        return spark.createDataFrame([tuple(c[i] for i in at) for c in cases], columns)

    flag = lambda i, name: table("sys_id string, on boolean", 0, i).filter("on").select(F.col("sys_id").alias(name))
    found = gates.plan_ticket_run(
        table("sys_id string, number string", 0, 0), table("sys_id string, ticket_table string, formal_approval string", 0, 1, 2),
        flag(3, "ticket_sys_id"), table("sys_id string, codes array<string>", 0, 4), table("sys_id string, failed array<string>", 0, 5),
        flag(6, "sys_id"), flag(7, "sys_id"),
    )
    assert {r.sys_id: (r.action, r.reason) for r in found.collect()} == {c[0]: c[8:] for c in cases}


@pytest.fixture(scope="module")
def gated(spark, sf001):
    return jobs.evaluate_gates(spark, sf001).collect()


def test_gates_agree_with_the_ticket_audit(spark, sf001, gated):
    """A ticket that the audit finds fault with has a blocked gate, and nothing may write without a usable claim."""
    faulty = {r.sys_id for r in jobs.audit_change_tickets(spark, sf001).filter("size(codes) > 0").collect()}
    assert len(gated) == len({r.sys_id for r in gated}) > 0
    before_claim = {r.sys_id for r in gated if set(r.failed) - {"ticket", "operation", "claim", "connected_tenant", "tool"}}
    assert faulty <= before_claim
    assert all(r.may_write == (r.headline is None) for r in gated)


def test_every_run_request_is_answered_and_leaves_its_outputs(spark, sf001, tmp_path):
    rows = jobs.process_run_requests(spark, sf001, str(tmp_path)).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/run_requests.parquet").count() == len({r.run_id for r in rows})
    (folder,) = os.listdir(tmp_path)
    report = spark.read.parquet(f"{tmp_path}/{folder}/reconciled-output")
    written = Counter({r.run_id: r["count"] for r in report.groupBy("run_id").count().collect()})
    assert written == {r.run_id: r.lines for r in rows if r.auto_matched is not None and r.lines}
    for r in rows:
        assert (r.lines is None) == (r.stop_code is not None)
        if r.auto_matched is not None:
            assert r.auto_matched + r.no_match + r.multi_match == r.lines


def test_tables_that_grow_with_the_tickets_are_not_broadcast(spark):
    rows = spark.range(3).selectExpr(
        "string(id) sys_id", "string(id) ticket_sys_id", "'n' number", "'incident' ticket_table", "'approved' formal_approval",
        "array('PLAN_CHANGED') codes", "array('plan') failed",
    )
    found = gates.plan_ticket_run(rows, rows, rows, rows, rows, rows, rows.select("sys_id"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["action"] for r in found.collect()} == {"close"}
