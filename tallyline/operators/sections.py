"""The sections of an execution request, and the rule table that its operations are checked by."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.ids import TICKET_TABLES, is_guid, matches
from tallyline.functions.json import boolean_at, is_object, member, object_keys, string_at

INVALID_REGISTRY = "INVALID_OPERATION_REGISTRY"
OPERATION_NAME = r"\A[a-z][a-z0-9_]*\z"
FIELD_SECTIONS = ("parameters", "intended_state")
VALUE_TYPES = ("string", "boolean", "array")

SCHEMA_VERSION = "1.0"
SAFE_ID = r"\A[A-Za-z0-9][A-Za-z0-9 ._:@/#\-]{0,255}\z"
FINGERPRINT = r"\A[0-9a-f]{64}\z"
APPROVER_SOURCE = "servicenow"
IDENTIFIER_TYPES = ("object_id", "user_principal_name", "immutable_create_key")
# The risk a request may declare; other operations may declare either.
RISKS = {
    "disable_user": "high", "grant_admin_role": "high",
    "assign_license": "standard", "create_user": "standard", "enable_user": "standard",
}


def section_rules(v: Column) -> dict[str, dict[str, Column]]:
    """For each section of the document ``v``, the fields it has to have and whether their values are right."""

    def text(path: str) -> Column:
        return string_at(v, f"$.{path}")

    def safe(path: str) -> Column:
        return matches(text(path), SAFE_ID)

    resolved = member(v, "$.target.resolved_object_id")
    is_null = F.schema_of_variant(resolved) == "VOID"
    return {
        "ticket": {
            "number": safe("ticket.number"), "sys_id": matches(text("ticket.sys_id"), r"\A[0-9a-fA-F]{32}\z"),
            "table": text("ticket.table").isin(*TICKET_TABLES), "state_version": safe("ticket.state_version"),
        },
        "customer": {
            **{name: safe(f"customer.{name}") for name in ("id", "name", "cmdb_record_id")},
            "automation_enabled": boolean_at(v, "$.customer.automation_enabled"),
        },
        "target": {
            "object_type": text("target.object_type") == "user", "identifier_type": text("target.identifier_type").isin(*IDENTIFIER_TYPES),
            "identifier": safe("target.identifier"),
            "resolved_object_id": F.when(text("operation") == "create_user", is_null).otherwise(is_guid(text("target.resolved_object_id"))),
        },
        "plan": {
            "work_note_id": safe("plan.work_note_id"), "fingerprint": matches(text("plan.fingerprint"), FINGERPRINT),
            "operation_schema_version": text("plan.operation_schema_version") == SCHEMA_VERSION,
        },
        "approval": {
            **{name: safe(f"approval.{name}") for name in ("activity_id", "approver_id", "approval_policy_version")},
            "approver_source": text("approval.approver_source") == APPROVER_SOURCE, "approved_at": F.length(text("approval.approved_at")) <= 64,
            "plan_fingerprint": text("approval.plan_fingerprint") == text("plan.fingerprint"),
        },
    }


def wrong_fields(v: Column) -> Column:
    """Sorted paths of the fields of ``v`` that are missing, unknown or have a wrong value.

    A section that is no object gives its own name, and one that is absent nothing. The risk is
    checked in every mode that changes or plans something.
    """
    found = []
    for section, fields in section_rules(v).items():
        held = member(v, f"$.{section}")
        wrong = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(f"{section}.{name}")) for name, ok in fields.items()]))
        unknown = F.transform(F.array_except(object_keys(held), F.lit(list(fields))), lambda k: F.concat(F.lit(f"{section}."), k))
        found.append(F.when(held.isNull(), F.lit([]).cast("array<string>")).when(~is_object(held), F.lit([section])).otherwise(F.concat(wrong, unknown)))
    operation, risk = string_at(v, "$.operation"), string_at(v, "$.risk")
    allowed = F.when(risk.isin("standard", "high"), True)
    for name, only in RISKS.items():
        allowed = F.when(operation == name, risk == only).otherwise(allowed)
    checked = ~F.coalesce(string_at(v, "$.mode") == "verify_only", F.lit(False))
    risk_path = F.when(checked & ~F.coalesce(allowed, F.lit(False)), F.lit(["risk"])).otherwise(F.lit([]).cast("array<string>"))
    return F.array_sort(F.concat(*found, risk_path))


def operations(policies: DataFrame) -> DataFrame:
    return policies.where(F.col("kind") == "operation")


def _faults(rule: Column, repeated: Callable[[Column], Column]) -> Column:
    """What is wrong with one field rule of an operation."""
    constant = F.schema_of_variant(F.try_parse_json(rule["const_value"]))
    fits = (
        F.when(rule["value_type"] == "string", constant == "STRING")
        .when(rule["value_type"] == "boolean", constant == "BOOLEAN")
        .otherwise(constant.startswith("ARRAY"))
    )
    # the pattern is compiled here, as a broken one would stop every job that uses it
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), rule["pattern"])
    return F.array_compact(F.array(
        F.when(~F.coalesce(rule["section"].isin(*FIELD_SECTIONS), F.lit(False)), F.lit("section")),
        F.when(F.coalesce(F.trim(rule["field"]) == "", F.lit(True)) | repeated(rule), F.lit("field")),
        F.when(~F.coalesce(rule["value_type"].isin(*VALUE_TYPES), F.lit(False)), F.lit("value_type")),
        F.when(rule["required"].isNull(), F.lit("required")),
        F.when(rule["const_value"].isNotNull() & ~F.coalesce(fits, F.lit(False)), F.lit("const_value")),
        F.when(rule["pattern"].isNotNull() & compiled.isNull(), F.lit("pattern")),
        F.when(F.least("rule.max_length", "rule.max_items") < 0, F.lit("bounds")),
    ))


def check_operation_registry(policies: DataFrame) -> DataFrame:
    """(operation, section, field, problem, code): every fault in the rules of operations, none if all are sound.

    problem names the part of a field's rule that is unusable: section, field (blank, or ruled
    twice), value_type, required, const_value, pattern or bounds; for a whole operation ``name`` (not in lower
    case with underscores), ``implemented`` (unknown), ``fields`` (none) or ``repeated``.
    """
    named = operations(policies).select(F.col("name").alias("operation"), "implemented", "fields")
    whole = named.groupBy("operation").agg(F.count(F.lit(1)).alias("n"), F.bool_and(F.col("implemented").isNotNull()).alias("known"), F.max(F.size("fields")).alias("rules"))
    problems = F.array_compact(F.array(
        F.when(~matches(F.col("operation"), OPERATION_NAME), F.lit("name")), F.when(~F.col("known"), F.lit("implemented")),
        F.when(F.coalesce(F.col("rules") <= 0, F.lit(True)), F.lit("fields")), F.when(F.col("n") > 1, F.lit("repeated")),
    ))
    whole = whole.select("operation", F.lit(None).cast("string").alias("section"), F.lit(None).cast("string").alias("field"), F.explode(problems).alias("problem"))
    rules = named.select("operation", "fields", F.explode("fields").alias("rule"))
    same = lambda rule: F.size(F.filter("fields", lambda f: (f["section"] == rule["section"]) & (f["field"] == rule["field"]))) > 1
    parts = rules.select("operation", "rule.section", "rule.field", F.explode(_faults(F.col("rule"), same)).alias("problem"))
    return whole.union(parts).distinct().withColumn("code", F.lit(INVALID_REGISTRY))


def sound_operations(policies: DataFrame) -> DataFrame:
    """The policies of operations whose rules have no fault."""
    faulty = check_operation_registry(policies).select(F.col("operation").alias("name"))
    return operations(policies).join(faulty, "name", "left_anti").select(policies.columns)
