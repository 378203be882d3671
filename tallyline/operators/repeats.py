"""Execution requests that ask again for a change, and how each operation treats them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.json import string_at
from tallyline.functions.ordering import position_in_time
from tallyline.functions.text import populated
from tallyline.operators.envelopes import objects

EXECUTING_MODES = ("execute", "execute_explicit")
TENANT, OBJECT = "cmdb_tenant_id", "target.resolved_object_id"
# For each operation, what makes two requests the same change, and what becomes of a repeat.
SAME_CHANGE = {
    "assign_group": ((TENANT, OBJECT, "parameters.group_id"), "noop"),
    "assign_license": ((TENANT, OBJECT, "parameters.sku_id"), "noop"),
    "create_user": ((TENANT, "target.identifier"), "verify_or_stop"),
    "disable_user": ((TENANT, OBJECT), "noop"),
    "enable_user": ((TENANT, OBJECT), "noop"),
    "grant_admin_role": ((TENANT, OBJECT, "parameters.role"), "noop_after_approval"),
    "remove_license": ((TENANT, OBJECT, "parameters.sku_id"), "noop"),
    "reset_password": ((TENANT, OBJECT, "parameters.delivery_reference"), "blocked"),
}


def treat_repeated_requests(envelopes: DataFrame) -> DataFrame:
    """Each execution request's position among those for the same change, and its treatment.

    Requests are ordered by arrival. The first of a change is treated as ``first``; one that lacks a
    value which would identify its change is ``incomplete`` and has no position.
    """
    v = F.col("v")
    operation = string_at(v, "$.operation")
    values, repeat = F.lit(None).cast("array<string>"), F.lit(None).cast("string")
    for name, (paths, treatment) in SAME_CHANGE.items():
        values = F.when(operation == name, F.array(*[F.lower(string_at(v, f"$.{p}")) for p in paths])).otherwise(values)
        repeat = F.when(operation == name, treatment).otherwise(repeat)
    asked = objects(envelopes).where(string_at(v, "$.mode").isin(*EXECUTING_MODES) & operation.isin(*SAME_CHANGE))
    asked = asked.select("document_id", "received_at", operation.alias("operation"), values.alias("change"), repeat.alias("repeat"))
    whole = F.forall("change", populated)
    placed = position_in_time(asked.where(whole), "received_at", "document_id", by=("operation", "change"))
    first = placed.where(F.col("position") == 1).select("operation", "change", F.col("document_id").alias("first_document_id"))
    treated = placed.join(first, ["operation", "change"]).select(
        "document_id", "operation", "position", "first_document_id", F.when(F.col("position") == 1, "first").otherwise(F.col("repeat")).alias("treatment"),
    )
    return treated.unionByName(asked.where(~whole).select("document_id", "operation", F.lit("incomplete").alias("treatment")), allowMissingColumns=True)
