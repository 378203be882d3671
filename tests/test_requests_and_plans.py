"""Plan fingerprints, repeated requests and recovered writes, on plans and requests made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from test_envelopes import documents, executed
from tallyline.operators import recovery, repeats, ticket_plans

DAY = dt.datetime(2024, 1, 1)
JOURNAL = "entry_id string, ticket_sys_id string, kind string, posted_at timestamp, plan_fingerprint string, operation string, target_id string, intended_state string, parameters string, risk string"
TICKETS = "sys_id string, customer_ids array<string>, tenant_ids array<string>"
TENANT = "11111111-1111-4111-8111-111111111111"


def plan(entry, fingerprint="f1", ticket="t1", hour=0, **changes):
    fields = {"operation": "op", "target_id": "U", "intended_state": '{"a": 1}', "parameters": '{"b": [1, {"c": "x"}], "d": null}', "risk": "high"} | changes
    return (entry, ticket, "plan", DAY + dt.timedelta(hours=hour), fingerprint, *fields.values())


def prints(spark, *plans):
    tickets = spark.createDataFrame([("t1", ["c"], [TENANT])], TICKETS)
    return {r["entry_id"]: r for r in ticket_plans.fingerprint_plans(spark.createDataFrame(plans, JOURNAL), tickets).collect()}


def test_fingerprints_follow_the_content(spark):
    base = '{"b": [1, {"c": "x"}], "d": null}'
    same = [' {"d":null,\n"b":[1.0,{"c":"x"}]}', base[:-1] + ', "api_token": "s"}', base[:-1] + ', "password": {"deep": [1]}}', base.replace('"x"', '"x", "Secret": 1')]
    other = ['{"b": [{"c": "x"}, 1], "d": null}', base.replace("1", '"1"'), base.replace("x", "X"), '{"b": [1, {"c": "x"}]}', '{"b": [1], "b[1]": {"c": "x"}, "d": null}', "no json", None, "", "null"]
    rows = prints(spark, plan("base"), *[plan(f"s{i}", parameters=p) for i, p in enumerate(same)], *[plan(f"o{i}", parameters=p) for i, p in enumerate(other)])
    assert {rows[f"s{i}"]["fingerprint"] for i in range(len(same))} == {rows["base"]["fingerprint"]}
    assert len({r["fingerprint"] for r in rows.values()}) == len(other) + 1
    bound = {"operation": "x", "target_id": "u", "intended_state": "{}", "risk": "standard"}
    rows = prints(spark, plan("base"), plan("ticket", ticket="t2"), *[plan(k, **{k: v}) for k, v in bound.items()])
    assert len({r["fingerprint"] for r in rows.values()}) == 6


def test_revisions_and_stored_fingerprints(spark):
    rows = prints(
        spark, plan("a"), plan("b", hour=5), plan("c", hour=5, risk="standard"), plan("d", "f2", hour=9, risk="low"),
        plan("e", None, "t2"), plan("f", "f3", "t3"), plan("g", "f4", "t3", hour=1), plan("h", "f1", "t4"),
    )
    assert {k: (r["revision"], r["changed"], r["stored_ok"]) for k, r in rows.items()} == {
        "a": (1, None, False), "b": (2, False, False), "c": (3, True, False), "d": (4, True, True),
        "e": (1, None, False), "f": (1, None, False), "g": (2, False, False), "h": (1, None, True),
    }


def test_requests_against_their_plans(spark):
    state, parameters = {"a": [1, 2]}, {"b": 1, "c": {"d": None}}
    stored = {"operation": "rename_user", "target_id": "U@x.example", "risk": "standard", "intended_state": json.dumps(state), "parameters": '{"c": {"d": null}, "b": 1}'}
    ticket = "0" * 31 + "a"
    journal = spark.createDataFrame([plan("p", "f" * 64, ticket, **stored), plan("q", "e" * 64, ticket, **stored), plan("r", "e" * 64, ticket)], JOURNAL)
    tickets = spark.createDataFrame([(ticket, ["x", "x"], ["{" + TENANT.upper() + "}"])], TICKETS)
    good = executed(intended_state=state, parameters=parameters)
    named = lambda f: {"plan": good["plan"] | {"fingerprint": f}}
    changes = [{}, {"intended_state": {"a": [2, 1]}, "parameters": None, "risk": "high"}, {"customer": {}, "cmdb_tenant_id": "?", "ticket": {}, "target": {}, "operation": 1}, named("e" * 64), named("0" * 64), {"plan": {}}]
    found = ticket_plans.compare_requests_with_plans(documents(spark, *[good | c for c in changes]), journal, tickets).collect()
    assert {r["document_id"]: (r["plans"], r["differs"], r["ok"]) for r in found} == {
        "d0": (1, [], True), "d1": (1, ["intended_state", "parameters", "risk"], False),
        "d2": (1, ["customer", "operation", "target", "tenant", "ticket"], False), "d3": (2, None, False), "d4": (0, None, False),
    }


def test_repeats_are_treated_by_operation(spark):
    own = {
        "assign_group": ("group_id", "noop"), "assign_license": ("sku_id", "noop"), "remove_license": ("sku_id", "noop"), "disable_user": (None, "noop"), "enable_user": (None, "noop"),
        "grant_admin_role": ("role", "noop_after_approval"), "reset_password": ("delivery_reference", "blocked"), "create_user": (None, "verify_or_stop"),
    }
    bodies, expected = [], {}
    for operation, (name, treatment) in own.items():
        target = executed()["target"] | {"resolved_object_id": None if operation == "create_user" else "Ab"}
        request = executed(operation=operation, target=target, parameters={name: "Value"} if name else {})
        again = request | {"target": {k: v and v.lower() for k, v in target.items()}, "parameters": {name: "VALUE"} if name else {"x": 1}}
        other = request | ({"parameters": {name: "other"}} if name else {"target": target | {"resolved_object_id": "cd", "identifier": "other"}})
        lacking = request | ({"parameters": {name: 1}} if name else {"target": {"identifier": " "}})
        first = f"d{len(bodies)}"
        for row in ((1, first, "first"), (2, first, treatment), (1, f"d{len(bodies) + 2}", "first"), (None, None, "incomplete")):
            expected[f"d{len(expected)}"] = row
        bodies += [request, again, other, lacking]
    docs = documents(spark, *bodies, executed(operation="create_user", mode="planning"), executed(), "[]")
    late = docs.withColumn("received_at", F.timestamp_add("HOUR", F.substring("document_id", 2, 9).cast("int"), "received_at"))
    found = {r["document_id"]: (r["position"], r["first_document_id"], r["treatment"]) for r in repeats.treat_repeated_requests(late).collect()}
    assert found == expected


def test_uncertain_writes_are_settled_by_the_directory(spark):
    later, earlier = DAY + dt.timedelta(1), DAY - dt.timedelta(1)
    user = lambda i, seen=later, name=None, key=None, enabled=True: (i, "{" + TENANT.upper() + "}", name or f"{i}@X.example", key, enabled, ["sku-1"], ["g1"], seen)
    directory = spark.createDataFrame(
        [user("u1"), user("old", earlier), user("two1", name="two@x"), user("two2", name="two@x"), user("k1", key="ck-1"), user("k2", key="ck-2"), user("k3", key="ck-2")],
        "object_id string, tenant_id string, user_principal_name string, immutable_create_key string, account_enabled boolean, sku_ids array<string>, group_ids array<string>, observed_at timestamp",
    )
    cases = {
        "enabled": ("enable_user", "u1@x.example", {}, (1, "u1", "verified")), "disabled": ("disable_user", "u1@x.example", {}, (1, "u1", "VERIFICATION_FAILED")),
        "licensed": ("assign_license", "u1@x.example", {"sku_id": "sku-1"}, (1, "u1", "verified")), "unlicensed": ("remove_license", "u1@x.example", {"sku_id": "sku-2"}, (1, "u1", "verified")),
        "no_sku": ("assign_license", "u1@x.example", {}, (1, "u1", recovery.INCONCLUSIVE)), "grouped": ("assign_group", "u1@x.example", {"group_id": "g2"}, (1, "u1", "VERIFICATION_FAILED")),
        "stale": ("enable_user", "old@x.example", {}, (1, "old", recovery.INCONCLUSIVE)), "several": ("enable_user", "two@x", {}, (2, None, recovery.INCONCLUSIVE)),
        "gone": ("enable_user", "none@x", {}, (0, None, recovery.INCONCLUSIVE)), "role": ("grant_admin_role", "u1@x.example", {}, (1, "u1", recovery.INCONCLUSIVE)),
        "created": ("create_user", "new@x", {"immutable_create_key": "ck-1"}, (1, "k1", "verified")), "created_twice": ("create_user", "new@x", {"immutable_create_key": "ck-2"}, (2, None, recovery.INCONCLUSIVE)),
        "not_created": ("create_user", "u1@x.example", {"immutable_create_key": "ck-9"}, (0, None, recovery.INCONCLUSIVE)),
    }
    journal = spark.createDataFrame([plan(name, target_id=target, parameters=json.dumps(p)) for name, (_, target, p, _) in cases.items()], JOURNAL)
    claim = lambda name, operation, written="yes", consumed=DAY, entry=None: (name, f"a-{name}", "t1", entry or name, TENANT, operation, consumed, written)
    claims = [claim(name, operation) for name, (operation, *_) in cases.items()]
    claims += [claim("planless", "enable_user", "unknown", entry="?"), claim("unwritten", "enable_user", "no"), claim("open", "enable_user", consumed=None), claim("proven", "enable_user")]
    claims = spark.createDataFrame(claims, "claim_id string, attempt_id string, ticket_sys_id string, plan_entry_id string, tenant_id string, operation string, consumed_at timestamp, write_attempted string")
    body = {"attempt_id": "a-proven", "request_id": "r", "ticket_sys_id": "t1", "observed_state": {"x": 1}}
    reports = spark.createDataFrame(
        [("1", "r", "a-proven", "t1", "state_read", "after", DAY, None, None, "{}"), ("2", "r", "a-proven", "t1", "result", None, later, "verified_success", True, json.dumps(body))],
        "report_id string, request_id string, attempt_id string, ticket_sys_id string, kind string, phase string, reported_at timestamp, status string, verified boolean, body string",
    )
    found = recovery.recover_uncertain_writes(claims, journal, reports, directory).collect()
    expected = {name: result for name, (*_, result) in cases.items()} | {"planless": (0, None, recovery.INCONCLUSIVE)}
    assert {r["claim_id"]: (r["matches"], r["object_id"], r["outcome"]) for r in found} == expected and len(found) == len(expected)
