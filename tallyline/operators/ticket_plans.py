"""What a ticket's plans would do: their fingerprints, and whether execution requests still say the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import normalize_tenant
from tallyline.functions.json import member, parse_strict, scalar_text, string_at, walk_json
from tallyline.functions.ordering import position_in_time
from tallyline.operators.envelopes import names_secret, objects

FINGERPRINT_VERSION = "plan-1"
JSON_FIELDS = ("parameters", "intended_state")


def _canonical(plans: DataFrame) -> DataFrame:
    """(entry_id, parameters, intended_state): a hash of each JSON text's values, null for texts that aren't JSON.

    The order of members and white space don't count, nor do members with secret-bearing names and what
    is inside them.
    """
    texts = plans.select("entry_id", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in JSON_FIELDS])).alias("t"))
    docs = texts.select(F.struct("entry_id", "t.field").alias("id"), parse_strict(F.col("t.text")).alias("v")).where("v is not null")
    kind = F.schema_of_variant("v")
    value = F.when(kind.startswith("OBJECT"), "{").when(kind.startswith("ARRAY"), "[").otherwise(scalar_text(F.col("v")))
    values = walk_json(docs, "_tallyline_plan_texts").where(~F.exists("place", names_secret)).select("id", F.struct("place", value.alias("value")).alias("value"))
    hashed = values.groupBy("id").agg(F.sha2(F.to_json(F.sort_array(F.collect_list("value"))), 256).alias("hash"))
    return hashed.groupBy("id.entry_id").agg(*[F.max(F.when(F.col("id.field") == f, F.col("hash"))).alias(f"{f}_hash") for f in JSON_FIELDS])


def fingerprint_plans(journal: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every plan with a fingerprint of its content, its revision, and whether the stored one identifies it.

    Content is what the plan would do and to whom: ticket, its customers and tenants, target, operation, parameters,
    intended state and risk. Times, authors, ids and secrets aren't part of it. ``changed`` compares
    with the ticket's previous plan. ``stored_ok`` is false without a stored fingerprint, if the
    ticket has another one for the same content, or the same one for other content.
    """
    sets = [F.sort_array(F.array_distinct(c)).alias(c) for c in ("customer_ids", "tenant_ids")]
    plans = journal.where(F.col("kind") == "plan").join(tickets.select(F.col("sys_id").alias("ticket_sys_id"), *sets), "ticket_sys_id", "left")
    plans = plans.join(_canonical(plans), "entry_id", "left")
    content = F.struct(
        "ticket_sys_id", "customer_ids", "tenant_ids", "target_id", "operation", "risk",
        *[c for f in JSON_FIELDS for c in (f"{f}_hash", F.when(F.col(f"{f}_hash").isNull(), F.col(f)).alias(f))],
    )
    fingerprint = F.concat(F.lit(f"{FINGERPRINT_VERSION}:"), F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256))
    plans = plans.select("entry_id", "ticket_sys_id", "posted_at", "plan_fingerprint", fingerprint.alias("fingerprint"))
    revised = position_in_time(plans, "posted_at", "entry_id", "revision", by=("ticket_sys_id",))
    previous = revised.select("ticket_sys_id", (F.col("revision") + 1).alias("revision"), F.col("fingerprint").alias("previous"))
    stored = plans.groupBy("ticket_sys_id", "fingerprint").agg(F.count_distinct("plan_fingerprint").alias("names"))
    named = plans.groupBy("ticket_sys_id", "plan_fingerprint").agg(F.count_distinct("fingerprint").alias("contents"))
    out = revised.join(previous, ["ticket_sys_id", "revision"], "left").join(stored, ["ticket_sys_id", "fingerprint"]).join(named, ["ticket_sys_id", "plan_fingerprint"], "left")
    return out.select(
        "entry_id", "ticket_sys_id", "fingerprint", "revision", (F.col("fingerprint") != F.col("previous")).alias("changed"),
        (F.col("plan_fingerprint").isNotNull() & (F.col("names") == 1) & F.coalesce(F.col("contents") == 1, F.lit(False))).alias("stored_ok"),
    )


def compare_requests_with_plans(envelopes: DataFrame, journal: DataFrame, tickets: DataFrame) -> DataFrame:
    """What each execution request has otherwise than the plan whose fingerprint it names.

    ``plans`` counts the plans with that fingerprint. ``differs`` is null unless there is exactly one;
    values that are absent, null or unreadable on either side differ.
    """
    v = F.col("v")
    asked = objects(envelopes).withColumn("plan_fingerprint", string_at(v, "$.plan.fingerprint")).where("plan_fingerprint is not null")
    named = journal.where(F.col("kind") == "plan").groupBy("plan_fingerprint").agg(
        F.count(F.lit(1)).alias("plans"), F.min(F.struct("entry_id", "ticket_sys_id", "target_id", "operation", "risk", *JSON_FIELDS)).alias("plan")
    )
    of = tickets.select(F.col("sys_id").alias("ticket"), "customer_ids", "tenant_ids")
    both = asked.join(named, "plan_fingerprint", "left").join(of, F.col("plan.ticket_sys_id") == F.col("ticket"), "left")

    def only(values: Column, value: Column) -> Column:
        return (F.size(F.array_distinct(values)) == 1) & (F.get(values, 0) == value)

    def json_text(value: Column) -> Column:
        return F.nullif(F.to_json(value), F.lit("null"))

    same = {
        "customer": only(F.col("customer_ids"), string_at(v, "$.customer.id")),
        "intended_state": json_text(member(v, "$.intended_state")) == json_text(parse_strict(F.col("plan.intended_state"))),
        "operation": string_at(v, "$.operation") == F.col("plan.operation"),
        "parameters": json_text(member(v, "$.parameters")) == json_text(parse_strict(F.col("plan.parameters"))),
        "risk": string_at(v, "$.risk") == F.col("plan.risk"),
        "target": F.lower(string_at(v, "$.target.identifier")) == F.lower("plan.target_id"),
        "tenant": only(F.transform("tenant_ids", normalize_tenant), normalize_tenant(string_at(v, "$.cmdb_tenant_id"))),
        "ticket": string_at(v, "$.ticket.sys_id") == F.col("plan.ticket_sys_id"),
    }
    differs = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in same.items()]))
    plans = F.coalesce("plans", F.lit(0))
    out = both.select("document_id", plans.alias("plans"), F.when(plans == 1, differs).alias("differs"))
    return out.withColumn("ok", F.coalesce(F.size("differs") == 0, F.lit(False)))
