"""Execution-request envelopes: syntax, fields, identifiers, assertions, secrets and duplicates.

Each document is parsed once into a VARIANT (strictly: one JSON value, nothing after
it) and every check reads that VARIANT with built-in functions. The walk over nested
content is a recursive CTE with a lateral ``variant_explode``, so documents of any shape
are scanned inside the JVM, in parallel across documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.ids import BOUNDED_ID, SYS_ID, TICKET_TABLES, is_guid, matches
from tallyline.functions.json import is_object, member, object_keys, parse_strict, string_at, walk_json
from tallyline.operators.sections import (
    FIELD_SECTIONS, INVALID_REGISTRY, OPERATION_NAME, SAFE_ID, SCHEMA_VERSION, check_operation_registry, operations, sound_operations,
    wrong_fields,
)

MIN_LENGTH = 2
MAX_LENGTH = 32_768
MAX_STRING = 4_096
MIN_ASSERTION = 32
INVALID = "INVALID_EXECUTION_ENVELOPE"
# Bounds of an operation's own fields where its rules set none.
MAX_FIELD = 512
MAX_ITEMS = 64

# Fields every mode requires, then what each mode adds.
BASE_FIELDS = (
    "schema_version", "mode", "request_id", "correlation_id", "ticket", "customer",
    "cmdb_tenant_id", "tenant_assertion", "operation", "operation_schema_version",
    "target", "intended_state",
)
PLANNING = BASE_FIELDS + ("parameters", "risk")
EXECUTION_BINDING = PLANNING + ("attempt_id", "plan", "approval", "claim")
EXECUTE = EXECUTION_BINDING + ("execution_binding",)
VERIFY_ONLY = BASE_FIELDS + ("attempt_id", "claim_id", "state_version", "write_attempted")
VERIFY_EXPLICIT = tuple(dict.fromkeys(EXECUTE + VERIFY_ONLY + ("execution_tenant_assertion",)))
MODE_FIELDS = {
    "planning": (PLANNING, ()),
    "execution_binding": (EXECUTION_BINDING, ()),
    "execute": (EXECUTE, ()),
    "execute_explicit": (EXECUTE, ()),
    "verify_only": (VERIFY_ONLY, ("parameters",)),
    "verify_explicit": (VERIFY_EXPLICIT, ()),
}

ASSERTION_FIELDS = (
    "tenant_assertion.assertion", "claim.assertion", "execution_binding.assertion",
    "execution_tenant_assertion.assertion",
)
# Three dot-joined segments of 20 or more URL-safe characters: a bearer-token shape.
TOKEN_SHAPE = r"\A[A-Za-z0-9_-]{20,}\.[A-Za-z0-9_-]{20,}\.[A-Za-z0-9_-]{20,}\z"
# Key fragments that mark secret-bearing names, in any case; a space also stands for an
# underscore, a hyphen or nothing.
PROHIBITED_NAMES = (
    "password", "passwd", "secret", "token", "authorization", "private key", "certificate",
    "credential", "cookie", "graph url", "graph body", "graph query", "graph scope", "shell", "command",
)


def parsed_envelopes(envelopes: DataFrame) -> DataFrame:
    """document_id, received_at, length, the strict VARIANT ``v`` and ``is_object``."""
    v = parse_strict(F.col("body"))
    return envelopes.select(
        "document_id", "received_at", F.length("body").alias("length"), v.alias("v"),
    ).select("*", is_object(F.col("v")).alias("_obj"))


def check_envelope_syntax(envelopes: DataFrame) -> DataFrame:
    """Size bounds, strict JSON and object shape; null code when the document passes."""
    p = parsed_envelopes(envelopes)
    ok = F.col("length").between(MIN_LENGTH, MAX_LENGTH) & F.col("_obj")
    return p.select(
        "document_id", F.col("length").cast("int").alias("length"), ok.alias("is_object"),
        F.when(~ok, F.lit(INVALID)).alias("code"),
    )


def objects(envelopes: DataFrame) -> DataFrame:
    return parsed_envelopes(envelopes).filter(F.col("_obj"))


def _missing_and_unknown(v: Column) -> tuple[Column, Column]:
    """Sorted names of the required fields that ``v`` lacks, and of those that its mode doesn't know."""
    mode, keys = string_at(v, "$.mode"), object_keys(v)
    required = F.array(*[F.lit(x) for x in BASE_FIELDS])
    allowed = F.array(*[F.lit(x) for x in BASE_FIELDS])
    for name, (req, optional) in MODE_FIELDS.items():
        required = F.when(mode == name, F.array(*[F.lit(x) for x in req])).otherwise(required)
        allowed = F.when(mode == name, F.array(*[F.lit(x) for x in req + optional])).otherwise(allowed)
    return F.array_sort(F.array_except(required, keys)), F.array_sort(F.array_except(keys, allowed))


def _known_mode(v: Column) -> Column:
    return F.coalesce(string_at(v, "$.mode").isin(*MODE_FIELDS), F.lit(False))


def check_envelope_fields(envelopes: DataFrame) -> DataFrame:
    """Missing required and unknown top-level fields per the document's mode."""
    v = F.col("v")
    missing, unknown = _missing_and_unknown(v)
    return objects(envelopes).select(
        "document_id", string_at(v, "$.mode").alias("mode"), _known_mode(v).alias("known_mode"), missing.alias("missing"), unknown.alias("unknown"),
    )


def _assertion_ok(text: Column) -> Column:
    return F.coalesce(F.length(text).between(MIN_ASSERTION, MAX_STRING) & ~text.rlike(TOKEN_SHAPE), F.lit(False))


def check_assertions(envelopes: DataFrame) -> DataFrame:
    """Every present assertion: length and token shape; non-strings fail."""
    o = objects(envelopes)
    items = F.array(*[
        F.struct(F.lit(path).alias("field"), member(F.col("v"), "$." + path).alias("value"))
        for path in ASSERTION_FIELDS
    ])
    e = o.select("document_id", F.explode(items).alias("a")).filter(F.col("a.value").isNotNull())
    s = F.when(F.schema_of_variant("a.value") == "STRING", F.try_variant_get("a.value", "$", "string"))
    return e.select("document_id", F.col("a.field").alias("field"), F.length(s).cast("int").alias("length"), _assertion_ok(s).alias("ok"))


def check_envelope_identifiers(envelopes: DataFrame) -> DataFrame:
    """Bounded request and correlation ids, ticket sys_id and table, and the tenant GUID."""
    o = objects(envelopes)
    v = F.col("v")
    return o.select(
        "document_id",
        matches(string_at(v, "$.request_id"), BOUNDED_ID).alias("request_id_ok"),
        matches(string_at(v, "$.correlation_id"), BOUNDED_ID).alias("correlation_id_ok"),
        matches(string_at(v, "$.ticket.sys_id"), SYS_ID).alias("sys_id_ok"),
        F.coalesce(string_at(v, "$.ticket.table").isin(*TICKET_TABLES), F.lit(False)).alias("table_ok"),
        is_guid(string_at(v, "$.cmdb_tenant_id")).alias("tenant_ok"),
    )


def find_duplicate_requests(envelopes: DataFrame) -> DataFrame:
    """Envelopes sharing a request id, or an idempotency key of tenant, operation and target."""
    o = objects(envelopes)
    v = F.col("v")
    rid = string_at(v, "$.request_id")
    key = F.concat_ws(
        "|", F.lower(string_at(v, "$.cmdb_tenant_id")), string_at(v, "$.operation"),
        F.lower(string_at(v, "$.target.identifier")),
    )
    present = (
        string_at(v, "$.cmdb_tenant_id").isNotNull() & string_at(v, "$.operation").isNotNull()
        & string_at(v, "$.target.identifier").isNotNull()
    )
    rows = o.select("document_id", rid.alias("request_id"), F.when(present, key).alias("idem_key")).filter(
        F.col("request_id").isNotNull()
    )
    by_request = rows.groupBy("request_id").agg(F.count(F.lit(1)).alias("request_count"))
    by_key = rows.filter(F.col("idem_key").isNotNull()).groupBy("idem_key").agg(F.count(F.lit(1)).alias("key_count"))
    out = rows.join(by_request, "request_id", "left").join(by_key, "idem_key", "left")
    repeated = (F.col("request_count") > 1) | F.coalesce(F.col("key_count") > 1, F.lit(False))
    return out.select("document_id", "request_id", "idem_key", "request_count", "key_count", repeated.alias("repeated"))


def check_plan_approval_agreement(envelopes: DataFrame) -> DataFrame:
    """The approval names the plan's fingerprint; the execution binding repeats request and fingerprint."""
    o = objects(envelopes)
    v = F.col("v")
    with_plan = o.filter(is_object(member(v, "$.plan")))
    fp = string_at(v, "$.plan.fingerprint")
    binding = member(v, "$.execution_binding")
    binding_ok = F.when(
        binding.isNotNull(),
        F.coalesce(
            (string_at(v, "$.execution_binding.request_id") == string_at(v, "$.request_id"))
            & (string_at(v, "$.execution_binding.fingerprint") == fp),
            F.lit(False),
        ),
    )
    return with_plan.select(
        "document_id",
        matches(fp, r"\A[0-9a-f]{64}\z").alias("fingerprint_ok"),
        F.coalesce(string_at(v, "$.approval.plan_fingerprint") == fp, F.lit(False)).alias("approval_ok"),
        binding_ok.alias("binding_ok"),
    )


def names_secret(key: Column) -> Column:
    """Whether the name of a JSON member looks secret-bearing."""
    return key.rlike("(?i)" + "|".join(PROHIBITED_NAMES).replace(" ", "[ _-]?"))


def scan_prohibited_content(spark: SparkSession, envelopes: DataFrame) -> DataFrame:
    """JSON paths whose names look secret-bearing or whose string values are oversized or token-shaped.

    The value itself is never returned.
    """
    docs = parsed_envelopes(envelopes).filter(F.col("v").isNotNull()).select(F.col("document_id").alias("id"), "v")
    walked = walk_json(docs, "_tallyline_scan_docs").select(
        F.col("id").alias("document_id"), F.concat(F.lit("$"), F.array_join("place", "")).alias("path"), "key", "v"
    )
    s = F.when(F.schema_of_variant("v") == "STRING", F.try_variant_get("v", "$", "string"))
    token = (
        F.lower(s).startswith("bearer ")
        | (s.contains("-----BEGIN") & s.contains("PRIVATE KEY"))
        | s.rlike(TOKEN_SHAPE)
    )
    kinds = F.array_compact(F.array(
        F.when(F.coalesce(names_secret(F.col("key")), F.lit(False)), F.lit("name")),
        F.when(F.length(s) > MAX_STRING, F.lit("oversized")),
        F.when(F.coalesce(F.length(s) <= MAX_STRING, F.lit(False)) & F.coalesce(token, F.lit(False)), F.lit("token_value")),
    ))
    return walked.select("document_id", "path", F.explode(kinds).alias("kind"))


def _problems(rule: Column, value: Column) -> Column:
    """What is wrong with the VARIANT ``value`` of a field under its ``rule``, in order."""
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    items = F.when(kind.startswith("ARRAY"), F.try_variant_get(value, "$", "array<variant>"))
    typed = (
        F.when(rule["value_type"] == "string", kind == "STRING")
        .when(rule["value_type"] == "boolean", kind == "BOOLEAN")
        .when(rule["value_type"] == "array", kind.startswith("ARRAY"))
        .otherwise(False)
    )
    whole = F.concat(F.lit(r"\A(?:"), rule["pattern"], F.lit(r")\z"))
    found = F.array(
        F.when(F.to_json(value) != rule["const_value"], "constant"),
        F.when(F.length(text) > F.coalesce(rule["max_length"], F.lit(MAX_FIELD)), "length"),
        F.when(~F.rlike(text, whole), "pattern"),
        F.when(F.size(items) > F.coalesce(rule["max_items"], F.lit(MAX_ITEMS)), "items"),
        F.when(F.exists(items, lambda x: F.schema_of_variant(x) != "STRING"), "item_type"),
    )
    return (
        F.when(value.isNull(), F.array(F.when(rule["required"], "missing")))
        .when(~typed, F.array(F.lit("type")))
        .otherwise(found)
    )


def _operation_problems(v: Column, fields: Column) -> Column:
    """(section, field, problem) of every rule in ``fields`` that the document ``v`` breaks."""

    def of(section: str) -> Column:
        def problems(part: Column) -> Column:
            held, rules = part["held"], part["rules"]
            unknown = F.transform(
                F.array_except(F.map_keys(held), F.transform(rules, lambda f: f["field"])),
                lambda k: F.struct(F.lit(section).alias("section"), k.alias("field"), F.lit("unknown").alias("problem")),
            )
            broken = F.flatten(F.transform(rules, lambda f: F.transform(
                F.array_compact(_problems(f, F.try_element_at(held, f["field"]))),
                lambda p: F.struct(F.lit(section).alias("section"), f["field"].alias("field"), p.alias("problem")),
            )))
            return F.concat(unknown, broken)

        held = F.try_variant_get(v, f"$.{section}", "map<string,variant>")
        part = F.struct(held.alias("held"), F.filter(fields, lambda f: f["section"] == section).alias("rules"))
        # a section that is no object gives nothing here
        return F.flatten(F.transform(F.filter(F.array(part), lambda x: x["held"].isNotNull()), problems))

    return F.concat(*map(of, FIELD_SECTIONS))


def check_operation_fields(envelopes: DataFrame, policies: DataFrame) -> DataFrame:
    """One row (document_id, operation, section, field, problem) per broken rule of the operation.

    The rules for an operation's parameters and intended state are in ``policies``. problem is
    missing, unknown, type, constant, length, pattern, items (too many) or item_type. Documents
    whose operation has no rules or faulty ones, and sections that are no objects, give no rows.
    """
    rules = sound_operations(policies).select(F.col("name").alias("operation"), "fields")
    docs = objects(envelopes).withColumn("operation", string_at(F.col("v"), "$.operation")).join(F.broadcast(rules), "operation")
    return docs.select("document_id", "operation", F.inline(_operation_problems(F.col("v"), F.col("fields"))))


def _document_errors(v: Column, fields: Column) -> Column:
    """All errors of a JSON object but its prohibited content, section by section."""

    def text(path: str) -> Column:
        return string_at(v, f"$.{path}")

    def unless(ok: Column, message: str) -> Column:
        return F.when(~F.coalesce(ok, F.lit(False)), F.lit(message))

    def given(path: str) -> Column:
        return member(v, f"$.{path}").isNotNull()

    missing, unknown = _missing_and_unknown(v)
    versions = [unless(text(f) == SCHEMA_VERSION, f"invalid {f}") for f in ("schema_version", "operation_schema_version")]
    identifiers = [
        unless(matches(text("operation"), OPERATION_NAME), "invalid operation"),
        unless(matches(text("request_id"), BOUNDED_ID), "invalid request_id"),
        unless(matches(text("correlation_id"), BOUNDED_ID), "invalid correlation_id"),
        unless(is_guid(text("cmdb_tenant_id")), "invalid cmdb_tenant_id"),
        unless(~given("attempt_id") | matches(text("attempt_id"), BOUNDED_ID), "invalid attempt_id"),
        *[unless(~given(f) | matches(text(f), SAFE_ID), f"invalid {f}") for f in ("claim_id", "state_version")],
        unless(~given("write_attempted") | text("write_attempted").isin("no", "yes", "unknown"), "invalid write_attempted"),
    ]
    assertions = [unless(~given(f) | _assertion_ok(text(f)), f"invalid assertion: {f}") for f in sorted(ASSERTION_FIELDS)]
    binding = (text("execution_binding.request_id") == text("request_id")) & (text("execution_binding.fingerprint") == text("plan.fingerprint"))
    return F.concat(
        F.transform(missing, lambda x: F.concat(F.lit("missing field: "), x)),
        F.transform(unknown, lambda x: F.concat(F.lit("unknown field: "), x)),
        F.array_compact(F.array(*versions, *identifiers, *assertions)),
        F.transform(wrong_fields(v), lambda x: F.concat(F.lit("invalid "), x)),
        F.array_compact(F.array(unless(~given("execution_binding") | binding, "execution_binding does not match"))),
        F.array_sort(F.transform(
            F.coalesce(_operation_problems(v, fields), F.lit([]).cast("array<struct<section:string,field:string,problem:string>>")),
            lambda p: F.concat_ws(" ", F.concat_ws(".", p["section"], p["field"]), p["problem"]),
        )),
        F.array_compact(F.array(unless(_known_mode(v), "unknown mode"))),
    )


def validate_envelopes(spark: SparkSession, envelopes: DataFrame, policies: DataFrame) -> DataFrame:
    """The validator's verdict per document: valid, safe reason code and ordered errors.

    Each document is parsed once and every section checked: size and syntax, fields, versions,
    identifiers, assertions, the sections of ``wrong_fields``, the execution binding, the operation's
    own fields, then prohibited content. An operation that ``policies`` doesn't know is reported
    alone, and so is one whose rules are faulty: nothing can be said about its documents. Whether
    the ticket, customer, target or approver exists is not decided here, only how they are named.
    """
    v, operation = F.col("v"), string_at(F.col("v"), "$.operation")
    faulty = check_operation_registry(policies).select("operation", F.lit(True).alias("faulty")).distinct()
    known = operations(policies).select(F.col("name").alias("operation"), "fields", F.lit(True).alias("supported")).dropDuplicates(["operation"])
    known = known.join(faulty, "operation", "left").withColumn("fields", F.when(F.col("faulty").isNull(), F.col("fields")))
    secrets = scan_prohibited_content(spark, envelopes).groupBy("document_id").agg(
        F.array_sort(F.collect_set(F.concat(F.lit("prohibited content ("), F.col("kind"), F.lit(") at "), F.col("path")))).alias("secrets")
    )
    docs = parsed_envelopes(envelopes).withColumn("operation", operation).join(F.broadcast(known), "operation", "left").join(secrets, "document_id", "left")

    readable = F.col("length").between(MIN_LENGTH, MAX_LENGTH) & F.col("_obj")
    unsupported = F.col("supported").isNull() & matches(F.col("operation"), OPERATION_NAME)
    errors = (
        F.when(~readable, F.array(F.lit("envelope is not a JSON object of 2 to 32768 characters")))
        .when(F.col("faulty"), F.array(F.lit("the rules of the operation are faulty")))
        .when(unsupported, F.array(F.lit("operation is not supported")))
        .otherwise(F.concat(_document_errors(v, F.col("fields")), F.coalesce("secrets", F.lit([]).cast("array<string>"))))
    )
    judged = docs.select(
        "document_id", errors.alias("errors"), (string_at(v, "$.mode") == "execute").alias("generic"),
        F.when(readable & F.col("faulty"), INVALID_REGISTRY).when(readable & unsupported, "UNSUPPORTED_OPERATION").alias("code"),
    )
    reason = F.coalesce("code", F.when(F.size("errors") > 0, INVALID).when(F.col("generic"), "GENERIC_EXECUTE_NOT_PRODUCTION_PATH").otherwise("VALID"))
    return judged.select("document_id", (reason == "VALID").alias("valid"), reason.alias("safe_reason_code"), "errors")


def check_envelope_sections(envelopes: DataFrame, policies: DataFrame) -> DataFrame:
    """(document_id, path): every wrong field of the sections of documents whose operation is known."""
    known = operations(policies).select(F.col("name").alias("operation")).distinct()
    docs = objects(envelopes).withColumn("operation", string_at(F.col("v"), "$.operation")).join(F.broadcast(known), "operation", "left_semi")
    return docs.select("document_id", F.explode(wrong_fields(F.col("v"))).alias("path"))
