"""Writes whose outcome was never proven: settled by looking at the directory, never by writing again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import normalize_tenant
from tallyline.functions.json import parse_strict, string_at
from tallyline.operators.attempts import decide_closeout

INCONCLUSIVE = "VERIFICATION_INCONCLUSIVE"


def proven_attempts(reports: DataFrame) -> DataFrame:
    """(ticket_sys_id, attempt_id) with a result that allows closing the ticket."""
    closable = decide_closeout(reports).where("closable").select("report_id")
    return reports.join(closable, "report_id", "left_semi").select("ticket_sys_id", "attempt_id").distinct()


def recover_uncertain_writes(claims: DataFrame, journal: DataFrame, reports: DataFrame, directory: DataFrame) -> DataFrame:
    """Per consumed claim whose write isn't proven: what the directory shows of it.

    The target is looked up by name in the claim's tenant, a created user by the key that the plan
    gave it. Exactly one match that was observed after the claim was consumed decides between
    ``verified`` and ``VERIFICATION_FAILED``; everything else is inconclusive.
    """
    uncertain = claims.where("consumed_at is not null and coalesce(write_attempted <> 'no', true)").join(proven_attempts(reports), ["ticket_sys_id", "attempt_id"], "left_anti")
    p = parse_strict(F.col("parameters"))
    plans = journal.where(F.col("kind") == "plan").select(
        F.col("entry_id").alias("plan_entry_id"), F.lower("target_id").alias("target"),
        *[string_at(p, f"$.{name}").alias(name) for name in ("immutable_create_key", "sku_id", "group_id")],
    )
    create = F.col("operation") == "create_user"
    sought = uncertain.join(plans, "plan_entry_id", "left").withColumns({
        "tenant": normalize_tenant(F.col("tenant_id")), "by_key": create, "identity": F.when(create, F.col("immutable_create_key")).otherwise(F.col("target")),
    })
    identities = F.array(
        F.struct(F.lit(False).alias("by_key"), F.lower("user_principal_name").alias("identity")),
        F.struct(F.lit(True).alias("by_key"), F.col("immutable_create_key").alias("identity")),
    )
    users = directory.select(normalize_tenant(F.col("tenant_id")).alias("tenant"), F.struct("object_id", "observed_at", "account_enabled", "sku_ids", "group_ids").alias("user"), F.inline(identities))
    found = users.groupBy("tenant", "by_key", "identity").agg(F.count(F.lit(1)).alias("matches"), F.min_by("user", "user.object_id").alias("user"))
    out = sought.join(found, ["tenant", "by_key", "identity"], "left")

    only, operation = F.col("matches") == 1, F.col("operation")
    aim = (
        F.when(operation == "disable_user", ~F.col("user.account_enabled"))
        .when(operation == "enable_user", F.col("user.account_enabled"))
        .when(operation == "assign_license", F.array_contains("user.sku_ids", F.col("sku_id")))
        .when(operation == "remove_license", ~F.array_contains("user.sku_ids", F.col("sku_id")))
        .when(operation == "assign_group", F.array_contains("user.group_ids", F.col("group_id")))
        .when(create, True)
    )
    seen = F.when(only & (F.col("user.observed_at") > F.col("consumed_at")), F.when(aim, "verified").when(~aim, "VERIFICATION_FAILED"))
    return out.select(
        "claim_id", "consumed_at", "ticket_sys_id", "attempt_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.when(only, F.col("user.object_id")).alias("object_id"), F.coalesce(seen, F.lit(INCONCLUSIVE)).alias("outcome"),
    )
