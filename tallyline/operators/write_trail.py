"""The trail of every directory write: back to its claim and approved plan, forward to its proof."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.recovery import proven_attempts
from tallyline.operators.tickets import audit_claims, valid_approvals

WRITE = ["ticket_sys_id", "attempt_id"]


def approved_plans(journal: DataFrame) -> DataFrame:
    """(plan_entry_id, approved_at): every plan with a valid approval, and the time of the first."""
    plans = journal.where("kind = 'plan'").select(
        "ticket_sys_id", F.col("entry_id").alias("plan_entry_id"), F.col("posted_at").alias("plan_posted_at"), "plan_fingerprint",
        *[F.col(name).alias(f"plan_{name}") for name in ("operation", "target_id", "intended_state")],
    )
    return valid_approvals(plans, journal).groupBy("plan_entry_id").agg(F.min("posted_at").alias("approved_at"))


def audit_completed_writes(claims: DataFrame, tickets: DataFrame, journal: DataFrame, reports: DataFrame, events: DataFrame) -> DataFrame:
    """Every (ticket, attempt) that wrote or may have written, with the links missing from its trail.

    A write shows in a claim, in a dispatch report or in the ticket's state log; an unknown
    outcome counts as a write. ``faults`` are sorted: no sound claim (``unclaimed``), no plan that
    was approved before its claim was consumed (``unapproved``), no formal approval of a requested
    item (``ritm_not_approved``), sent more than once (``repeated``), never proven (``unproven``),
    and closed all the same (``closed_unproven``).
    """
    wrote = F.coalesce(F.col("write_attempted") != "no", F.lit(True))
    # only a claim that was consumed once can be sound, so this pair names one row
    sound = audit_claims(claims).where("ok").select("claim_id", "consumed_at", F.lit(True).alias("claimed"))
    claimed = claims.join(sound, ["claim_id", "consumed_at"], "left").join(approved_plans(journal), "plan_entry_id", "left")
    signs = [
        claimed.select(*WRITE, wrote.alias("wrote"), "claimed", (F.col("approved_at") < F.col("consumed_at")).alias("approved")),
        reports.where((F.col("kind") == "write_dispatch") & wrote).select(*WRITE, F.lit(True).alias("wrote"), F.lit(1).alias("sent")),
        events.where("state = 'write_started'").select(*WRITE, F.lit(True).alias("wrote")),
        proven_attempts(reports).select(*WRITE, F.lit(True).alias("proven")),
    ]
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), signs).where("ticket_sys_id is not null and attempt_id is not null")
    flags = ("claimed", "approved", "proven")
    writes = known.groupBy(*WRITE).agg(
        F.bool_or("wrote").alias("wrote"), F.count("sent").alias("sent"), *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags]
    ).where("wrote")

    formal = tickets.select(F.col("sys_id").alias("ticket_sys_id"), F.expr("ticket_table <> 'sc_req_item' or coalesce(formal_approval = 'approved', false)").alias("formal"))
    closed = events.where("state = 'closed'").select("ticket_sys_id", F.lit(True).alias("closed")).distinct()
    faults = {
        "closed_unproven": ~F.col("proven") & F.col("closed"), "repeated": F.col("sent") > 1, "ritm_not_approved": ~F.coalesce("formal", F.lit(False)),
        "unapproved": ~F.col("approved"), "unclaimed": ~F.col("claimed"), "unproven": ~F.col("proven"),
    }
    return writes.join(formal, "ticket_sys_id", "left").join(closed, "ticket_sys_id", "left").select(
        *WRITE, F.array_compact(F.array(*[F.when(missing, F.lit(name)) for name, missing in faults.items()])).alias("faults")
    )


# DuckDB statement of audit_completed_writes over the tables it reads, used to test the job.
AUDIT_COMPLETED_WRITES_SQL = r"""
WITH sent AS (
  SELECT ticket_sys_id t, attempt_id a FROM attempt_reports WHERE kind = 'write_dispatch' AND write_attempted IS DISTINCT FROM 'no'
), writes AS (
  SELECT ticket_sys_id t, attempt_id a FROM claims WHERE write_attempted IS DISTINCT FROM 'no'
  UNION SELECT t, a FROM sent
  UNION SELECT ticket_sys_id, attempt_id FROM ticket_events WHERE state = 'write_started'
), sound AS (
  SELECT ticket_sys_id t, attempt_id a FROM claims c
  WHERE consumed_at BETWEEN lease_start AND lease_end AND consumed_version = expected_version AND consumed_attempt_id = attempt_id
    AND signature_valid AND assertion_expires_at >= consumed_at
    AND (SELECT count(consumed_at) FROM claims d WHERE d.claim_id = c.claim_id) = 1
), approved AS (
  SELECT c.ticket_sys_id t, c.attempt_id a FROM claims c
  JOIN journal_entries p ON p.entry_id = c.plan_entry_id AND p.kind = 'plan'
  JOIN journal_entries v ON v.ticket_sys_id = p.ticket_sys_id AND v.kind = 'approval'
  WHERE v.channel = 'work_notes' AND v.author_role = 'designated_approver' AND v.posted_at > p.posted_at AND v.posted_at < c.consumed_at
    AND (v.plan_fingerprint = p.plan_fingerprint OR contains(v.body, p.plan_fingerprint)
         OR (contains(v.body, p.operation) AND contains(v.body, p.target_id) AND contains(v.body, p.intended_state)))
), results AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END j FROM attempt_reports WHERE kind = 'result'
), proven AS (
  SELECT ticket_sys_id t, attempt_id a FROM results r
  WHERE status = 'verified_success' AND verified AND j->>'attempt_id' = attempt_id AND j->>'request_id' = request_id
    AND j->>'ticket_sys_id' = ticket_sys_id AND json_type(j, '$.observed_state') = 'OBJECT' AND len(json_keys(j, '$.observed_state')) > 0
    AND EXISTS (SELECT 1 FROM attempt_reports e WHERE e.kind = 'state_read' AND e.phase = 'after' AND e.request_id = r.request_id
                AND e.attempt_id = r.attempt_id AND e.reported_at < r.reported_at)
), judged AS (
  SELECT t, a, (t, a) IN (SELECT (t, a) FROM proven) proven FROM writes WHERE t IS NOT NULL AND a IS NOT NULL
)
SELECT t AS ticket_sys_id, a AS attempt_id, list_filter([
  CASE WHEN NOT proven AND t IN (SELECT ticket_sys_id FROM ticket_events WHERE state = 'closed') THEN 'closed_unproven' END,
  CASE WHEN (SELECT count(*) FROM sent s WHERE s.t = w.t AND s.a = w.a) > 1 THEN 'repeated' END,
  CASE WHEN NOT EXISTS (SELECT 1 FROM tickets k WHERE k.sys_id = w.t AND (k.ticket_table <> 'sc_req_item' OR k.formal_approval = 'approved')) THEN 'ritm_not_approved' END,
  CASE WHEN (t, a) NOT IN (SELECT (t, a) FROM approved) THEN 'unapproved' END,
  CASE WHEN (t, a) NOT IN (SELECT (t, a) FROM sound) THEN 'unclaimed' END,
  CASE WHEN NOT proven THEN 'unproven' END], lambda x: x IS NOT NULL) AS faults
FROM judged w
"""
