"""Envelope checks on documents made up for these tests, tokens and secrets included."""

import datetime as dt
import json

import pytest

from tallyline.operators import envelopes
from tallyline.session import configure

TOKEN = ".".join(["made-up-for-this-test"] * 3)
FIELD = (
    "section:string,field:string,value_type:string,required:boolean,const_value:string,max_length:bigint,"
    "pattern:string,max_items:bigint"
)
POLICIES = f"name string, kind string, implemented boolean, fields array<struct<{FIELD}>>"
RULES = [
    ("parameters", "name", "string", True, None, 5, "[a-z]+", None),
    ("parameters", "ids", "array", False, None, None, None, 2),
    ("intended_state", "enabled", "boolean", True, "true", None, None, None),
]


@pytest.fixture(scope="module")
def policies(spark):
    configure(spark)
    rows = [("rename_user", "operation", True, RULES), ("production", "environment", None, None)]
    return spark.createDataFrame(rows, POLICIES)


def documents(spark, *bodies):
    rows = [(f"d{i}", dt.datetime(2024, 1, 1), b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "document_id string, received_at timestamp, body string")


TARGET = {"object_type": "user", "identifier_type": "user_principal_name", "identifier": "u@x.example", "resolved_object_id": "22222222-2222-4222-8222-222222222222"}
PLAN = {"work_note_id": "n-1", "fingerprint": "f" * 64, "operation_schema_version": "1.0"}
APPROVAL = {
    "activity_id": "a-1", "approver_id": "p-1", "approval_policy_version": "1", "approver_source": "servicenow",
    "approved_at": "2024-01-01T00:00:00Z", "plan_fingerprint": "f" * 64,
}


def planned(**changes):
    return {
        "schema_version": "1.0", "mode": "planning", "request_id": "r-1", "correlation_id": "c-1",
        "ticket": {"sys_id": "0" * 31 + "a", "table": "incident", "number": "INC1", "state_version": "3"},
        "customer": {"id": "x", "name": "Made Up", "cmdb_record_id": "m-1", "automation_enabled": True},
        "cmdb_tenant_id": "11111111-1111-4111-8111-111111111111", "tenant_assertion": {"assertion": "a" * 40},
        "operation": "rename_user", "operation_schema_version": "1.0", "target": TARGET,
        "intended_state": {"enabled": True}, "parameters": {"name": "abc"}, "risk": "standard",
    } | changes


@pytest.mark.parametrize("parameters,state,problems", [
    ({"name": "abc", "ids": ["a", "b"]}, {"enabled": True}, []),
    ({}, {"enabled": True}, [("parameters", "name", "missing")]),
    ({"name": "abc", "other": 1}, {"enabled": True}, [("parameters", "other", "unknown")]),
    ({"name": 1}, {"enabled": True}, [("parameters", "name", "type")]),
    ({"name": "abc"}, {"enabled": False}, [("intended_state", "enabled", "constant")]),
    ({"name": "abcdef"}, {"enabled": True}, [("parameters", "name", "length")]),
    ({"name": "ab1"}, {"enabled": True}, [("parameters", "name", "pattern")]),
    ({"name": "abc", "ids": ["a", "b", "c"]}, {"enabled": True}, [("parameters", "ids", "items")]),
    ({"name": "abc", "ids": [1]}, {"enabled": True}, [("parameters", "ids", "item_type")]),
])
def test_operation_fields(spark, policies, parameters, state, problems):
    docs = documents(spark, planned(parameters=parameters, intended_state=state))
    found = envelopes.check_operation_fields(docs, policies).select("section", "field", "problem").collect()
    assert [tuple(r) for r in found] == problems


def test_verdicts(spark, policies):
    docs = documents(
        spark, planned(), planned(operation="unheard_of"), planned(schema_version="2.0"), "[1]", planned(mode="other"),
        planned(parameters={"name": "ABC"}),
    )
    rows = {r["document_id"]: r for r in envelopes.validate_envelopes(spark, docs, policies).collect()}
    invalid = envelopes.INVALID
    assert [rows[f"d{i}"]["safe_reason_code"] for i in range(6)] == ["VALID", "UNSUPPORTED_OPERATION", invalid, invalid, invalid, invalid]
    assert rows["d5"]["errors"] == ["parameters.name pattern"] and [r["valid"] for r in rows.values()].count(True) == 1


def test_prohibited_content_at_any_depth(spark, policies):
    deep = {"password": "x"}
    for _ in range(200):
        deep = {"a": deep}
    docs = documents(spark, deep, {"b": [TOKEN, f"see {TOKEN}", "x" * 5_000], "private_key": 1})
    found = {tuple(r) for r in envelopes.scan_prohibited_content(spark, docs).collect()}
    assert found == {
        ("d0", "$" + ".a" * 200 + ".password", "name"), ("d1", "$.b[0]", "token_value"),
        ("d1", "$.b[2]", "oversized"), ("d1", "$.private_key", "name"),
    }


def executed(**changes):
    return planned(
        mode="execute_explicit", attempt_id="t-1", plan=PLAN, approval=APPROVAL, claim={"assertion": "c" * 40},
        execution_binding={"request_id": "r-1", "fingerprint": "f" * 64, "assertion": "b" * 40},
    ) | changes


@pytest.mark.parametrize("section,changes,paths", [
    ("ticket", {"sys_id": "0" * 31, "number": None, "table": "problem"}, ["ticket.number", "ticket.sys_id", "ticket.table"]),
    ("ticket", {"sys_id": "A" * 32, "other": 1}, ["ticket.other"]),
    ("customer", {"automation_enabled": "true", "name": "x" * 257}, ["customer.automation_enabled", "customer.name"]),
    ("target", {"object_type": "group", "identifier_type": "name", "resolved_object_id": None}, ["target.identifier_type", "target.object_type", "target.resolved_object_id"]),
    ("plan", {"fingerprint": "F" * 64, "operation_schema_version": "2.0"}, ["approval.plan_fingerprint", "plan.fingerprint", "plan.operation_schema_version"]),
    ("approval", {"approver_source": "mail", "approved_at": "x" * 65, "approver_id": " x"}, ["approval.approved_at", "approval.approver_id", "approval.approver_source"]),
])
def test_every_section_has_its_rules(spark, policies, section, changes, paths):
    good = executed()
    docs = documents(spark, executed(), executed(**{section: good[section] | changes}), executed(**{section: "text"}))
    rows = envelopes.check_envelope_sections(docs, policies).collect()
    found = {d: sorted(r["path"] for r in rows if r["document_id"] == d) for d in ("d0", "d1", "d2")}
    named = [section, "approval.plan_fingerprint"] if section == "plan" else [section]
    assert found == {"d0": [], "d1": paths, "d2": sorted(named)}
    verdicts = {r["document_id"]: r for r in envelopes.validate_envelopes(spark, docs, policies).collect()}
    assert verdicts["d0"]["errors"] == [] and verdicts["d0"]["valid"]
    assert verdicts["d1"]["errors"] == [f"invalid {p}" for p in paths] + (["execution_binding does not match"] if section == "plan" else [])


def test_created_targets_and_risks(spark, policies):
    known = policies.union(spark.createDataFrame([(name, "operation", True, RULES) for name in ("create_user", "disable_user")], POLICIES))
    create = {"operation": "create_user", "target": TARGET | {"resolved_object_id": None}}
    docs = documents(
        spark, planned(**create), planned(operation="create_user"), planned(operation="disable_user"), planned(operation="disable_user", risk="high"),
        planned(mode="verify_only", risk="none"), planned(operation="unknown", risk="none"), planned(risk=None),
    )
    found = {tuple(r) for r in envelopes.check_envelope_sections(docs, known).collect()}
    assert found == {("d1", "target.resolved_object_id"), ("d2", "risk"), ("d6", "risk")}


@pytest.mark.parametrize("change,problem", [
    ({"pattern": "("}, "pattern"), ({"value_type": "number"}, "value_type"), ({"section": "other"}, "section"), ({"field": " "}, "field"),
    ({"field": "ids"}, "field"), ({"required": None}, "required"), ({"const_value": "1"}, "const_value"), ({"const_value": "{"}, "const_value"), ({"max_length": -1}, "bounds"),
])
def test_faulty_rules_stop_only_their_operation(spark, policies, change, problem):
    names = [f.split(":")[0] for f in FIELD.split(",")]
    rule = tuple((dict(zip(names, RULES[0])) | change)[n] for n in names)
    extra = spark.createDataFrame([("bad_rules", "operation", True, [rule, RULES[1]])], POLICIES)
    both = policies.union(extra)
    faults = envelopes.check_operation_registry(both).collect()
    assert {(r["operation"], r["problem"], r["code"]) for r in faults} == {("bad_rules", problem, envelopes.INVALID_REGISTRY)}
    docs = documents(spark, planned(), planned(operation="bad_rules"))
    assert {r["document_id"]: r["safe_reason_code"] for r in envelopes.validate_envelopes(spark, docs, both).collect()} == {"d0": "VALID", "d1": envelopes.INVALID_REGISTRY}
    assert envelopes.check_operation_fields(docs, both).count() == 0
