"""The gates in front of every write, and the one next step of each ticket.

A gate that is false blocks, and so does one that nothing in the tables settles. What is known
per ticket is joined by merging, as every such table grows with the tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import normalize_tenant
from tallyline.functions.json import string_at
from tallyline.operators.envelopes import check_operation_fields, objects
from tallyline.operators.tickets import (
    AUTOMATION_ASSIGNEE, OPEN_STATES, TICKET_TABLES, bind_approvals, detect_plan_changes, latest_plans,
    resolve_targets, resolve_tenants, triage_tickets,
)

ENVIRONMENTS = ("production", "staging", "dev")
# Gates that are only settled once an execution request exists.
REQUEST_GATES = ("operation", "tool")
APPROVAL_CODES = ("RITM_NOT_APPROVED", "ACTION_NOT_APPROVED", "PLAN_CHANGED")


def _failed(gates: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in gates.items()]))


def check_enablement(envelopes: DataFrame, policies: DataFrame, environments: tuple[str, ...] = ENVIRONMENTS) -> DataFrame:
    """Per request document and environment: what keeps its operation from being executed there.

    failed lists, in order: generic_execute (the mode that names no tool of its own), write_gate, environment,
    tenant (the operation isn't enabled there) and handler. Where a tenant is listed more than
    once, every listing must allow the operation. Documents that are no JSON objects give no rows.
    """
    v, operation = F.col("v"), F.col("operation")
    asked = objects(envelopes).select(
        "document_id", string_at(v, "$.mode").alias("mode"), string_at(v, "$.operation").alias("operation"),
        normalize_tenant(string_at(v, "$.cmdb_tenant_id")).alias("tenant"),
        F.explode(F.array(*[F.lit(e) for e in environments])).alias("environment"),
    )

    def of(kind: str) -> DataFrame:
        return policies.filter(F.col("kind") == kind)

    places = of("environment").select(F.col("name").alias("environment"), F.col("enabled").alias("gate"), F.col("operations").alias("here"))
    listed = F.coalesce("operations", F.array().cast("array<string>"))
    tenants = of("tenant").groupBy(normalize_tenant(F.col("name")).alias("tenant")).agg(F.collect_list(listed).alias("listings"))
    handlers = of("operation").select(F.col("name").alias("operation"), (F.col("enabled") & F.col("implemented")).alias("handler"), "tool_name")
    failed = _failed({
        "generic_execute": F.col("mode") != "execute",
        "write_gate": F.col("gate"),
        "environment": F.array_contains("here", operation),
        "tenant": F.forall("listings", lambda x: F.array_contains(x, operation)),
        "handler": F.col("handler") & F.col("tool_name").isNotNull(),
    })
    return (
        asked.join(places, "environment", "left").join(tenants, "tenant", "left").join(handlers, "operation", "left")
        .select("document_id", "environment", "operation", failed.alias("failed"), (F.size(failed) == 0).alias("enabled"))
    )


def _claims(tickets: DataFrame, plans: DataFrame, claims: DataFrame, events: DataFrame, tenants: DataFrame, at: Column) -> DataFrame:
    """Per ticket with claims on its current plan: whether one was consumed, one may be used, and in which tenant."""
    versions = events.groupBy("ticket_sys_id").agg(F.max("version").alias("version"))
    own = (
        claims.join(plans.hint("merge"), (claims["ticket_sys_id"] == plans["sys_id"]) & (claims["plan_entry_id"] == plans["latest_plan_entry_id"]))
        .join(versions.hint("merge"), "ticket_sys_id", "left")
        .join(tickets.select("sys_id", at.alias("at")).hint("merge"), "sys_id")
        .join(tenants.select("sys_id", "mapped_tenant").hint("merge"), "sys_id", "left")
    )
    now = F.col("at")
    usable = (
        F.col("signature_valid") & F.col("consumed_at").isNull() & (F.col("lease_end") > now)
        & (F.col("operation") == F.col("plan_operation")) & (F.col("expected_version") == F.col("version"))
    )
    connected = (normalize_tenant(F.col("tenant_id")) == F.col("mapped_tenant")) & (F.col("assertion_expires_at") > now)
    return own.groupBy("sys_id").agg(
        F.bool_or(F.col("consumed_at").isNotNull()).alias("consumed"),
        F.bool_or(usable).alias("claimed"), F.bool_or(connected).alias("connected"),
    )


def _requests(envelopes: DataFrame, policies: DataFrame, environment: str) -> DataFrame:
    """Each ticket's latest execution request, with what is wrong with it."""
    v = F.col("v")
    latest = (
        objects(envelopes).select(string_at(v, "$.ticket.sys_id").alias("sys_id"), F.struct(
            "received_at", "document_id", string_at(v, "$.mode").alias("mode"), string_at(v, "$.operation").alias("operation"),
        ).alias("d"))
        .filter(F.col("sys_id").isNotNull()).groupBy("sys_id").agg(F.max("d").alias("d"))
        .select("sys_id", "d.document_id", "d.mode", F.col("d.operation").alias("requested"))
    )
    broken = check_operation_fields(envelopes, policies).select("document_id").distinct().withColumn("broken", F.lit(True))
    enabled = check_enablement(envelopes, policies, (environment,)).select("document_id", "enabled")
    return latest.join(broken.hint("merge"), "document_id", "left").join(enabled.hint("merge"), "document_id", "left")


def evaluate_gates(
    tickets: DataFrame, tenant_map: DataFrame, directory: DataFrame, journal: DataFrame, claims: DataFrame,
    events: DataFrame, envelopes: DataFrame, policies: DataFrame, environment: str = "production", at: Column | None = None,
) -> DataFrame:
    """Per ticket: every gate that blocks a write, in checklist order, and the first as headline.

    Leases and assertions are judged at ``at``, by default the time at which the ticket's row was
    last updated; pass the current time to decide on a live system.
    """
    at = F.col("updated_at") if at is None else at
    triaged = triage_tickets(tickets)
    tenants = resolve_tenants(triaged, tenant_map)
    targets = resolve_targets(triaged, tenants, directory)
    plans = latest_plans(journal).withColumnRenamed("ticket_sys_id", "sys_id").select("sys_id", "latest_plan_entry_id", "plan_operation")
    approvals = bind_approvals(tickets, journal).select(F.col("ticket_sys_id").alias("sys_id"), "approval_entry_id")
    changes = detect_plan_changes(journal).select(F.col("ticket_sys_id").alias("sys_id"), "plan_changed")
    out = (
        tickets.select("sys_id", "ticket_table", "state", "assigned_to", "formal_approval")
        .join(triaged.select("sys_id", F.col("code").isNull().alias("single")).hint("merge"), "sys_id")
        .join(plans.hint("merge"), "sys_id", "left").join(approvals.hint("merge"), "sys_id", "left").join(changes.hint("merge"), "sys_id", "left")
        .join(_claims(tickets, plans, claims, events, tenants, at).hint("merge"), "sys_id", "left")
        .join(tenants.select("sys_id", F.coalesce("code", F.lit("OK")).alias("tenant_code")).hint("merge"), "sys_id", "left")
        .join(targets.select("sys_id", F.col("code").isNull().alias("found")).hint("merge"), "sys_id", "left")
        .join(_requests(envelopes, policies, environment).hint("merge"), "sys_id", "left")
    )
    planned = F.col("latest_plan_entry_id").isNotNull()
    failed = _failed({
        "ticket": F.col("ticket_table").isin(*TICKET_TABLES) & F.col("state").isin(*OPEN_STATES) & (F.col("assigned_to") == AUTOMATION_ASSIGNEE),
        "single_action": F.col("single"),
        "formal_approval": (F.col("ticket_table") == "incident") | (F.col("formal_approval") == "approved"),
        "plan": planned,
        "approval": F.col("approval_entry_id").isNotNull(),
        # an approval that names no fingerprint is only valid when it follows the latest plan
        "plan_unchanged": F.coalesce(~F.col("plan_changed"), F.col("approval_entry_id").isNotNull()),
        "approval_unused": planned & ~F.coalesce("consumed", F.lit(False)),
        "tenant": F.col("tenant_code").isin("OK", "AUTOMATION_NOT_ENABLED"),
        "automation_enabled": F.col("tenant_code").isin("OK", "TENANT_MISMATCH"),
        "target": F.col("found"),
        "operation": (F.col("requested") == F.col("plan_operation")) & F.col("enabled") & F.col("broken").isNull(),
        "claim": F.col("claimed"),
        "connected_tenant": F.col("connected"),
        "tool": F.col("mode") == "execute_explicit",
    })
    return out.select("sys_id", failed.alias("failed"), F.get(failed, 0).alias("headline"), (F.size(failed) == 0).alias("may_write"))


def attempted_writes(claims: DataFrame, events: DataFrame) -> DataFrame:
    """Tickets for which a write was, or may have been, attempted."""
    tried = F.col("write_attempted").isin("yes", "unknown")
    return (
        claims.filter(F.col("consumed_at").isNotNull() | tried).select(F.col("ticket_sys_id").alias("sys_id"))
        .union(events.filter((F.col("state") == "write_started") | tried).select("ticket_sys_id"))
        .distinct()
    )


def plan_ticket_run(
    selected: DataFrame, tickets: DataFrame, plans: DataFrame, audit: DataFrame, gates: DataFrame,
    closable: DataFrame, attempted: DataFrame,
) -> DataFrame:
    """The one next step of every selected ticket, with the code that it waits for or stops at.

    A ticket with an attempted write is closed or verified, never planned, claimed or bound again.
    """
    codes = F.coalesce("codes", F.array().cast("array<string>"))
    stops = F.filter(codes, lambda c: ~c.isin(*APPROVAL_CODES))
    unapproved = (F.col("ticket_table") == "sc_req_item") & ~F.coalesce(F.col("formal_approval") == "approved", F.lit(False))
    bindable = F.size(F.array_except("failed", F.array(*[F.lit(g) for g in REQUEST_GATES]))) == 0

    def step(action: str, reason: Column | None = None) -> Column:
        return F.struct(F.lit(action).alias("action"), (F.lit(None).cast("string") if reason is None else reason).alias("reason"))

    following = (
        F.when(F.col("closable"), step("close"))
        .when(F.col("attempted"), step("verify"))
        .when(F.size(stops) > 0, step("stop", F.get(stops, 0)))
        .when(unapproved, step("await_approval", F.lit("RITM_NOT_APPROVED")))
        .when(F.col("planned").isNull(), step("plan"))
        .when(F.size(codes) > 0, step("await_approval", F.get(codes, 0)))
        .when(bindable, step("bind"))
        .otherwise(step("claim"))
    )
    return (
        selected.select("sys_id", "number")
        .join(tickets.select("sys_id", "ticket_table", "formal_approval").hint("merge"), "sys_id")
        .join(plans.select(F.col("ticket_sys_id").alias("sys_id"), F.lit(True).alias("planned")).hint("merge"), "sys_id", "left")
        .join(audit.select("sys_id", "codes").hint("merge"), "sys_id", "left")
        .join(gates.select("sys_id", "failed").hint("merge"), "sys_id", "left")
        .join(closable.select("sys_id").distinct().withColumn("closable", F.lit(True)).hint("merge"), "sys_id", "left")
        .join(attempted.withColumn("attempted", F.lit(True)).hint("merge"), "sys_id", "left")
        .select("sys_id", "number", following.alias("next")).select("sys_id", "number", "next.*")
    )
