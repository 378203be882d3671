"""Requested reconciliation runs: provenance of the invoice, billing period and billing lookup.

A run reconciles one selected invoice package. Each check here gives every run or record its own
verdict, so one run that has to stop never holds up the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import canonical_carrier, populated, strip

LOOKUP_FIELDS = (
    "environment", "provider", "supplier_invoice_account", "mapping_version",
    "schema_version", "schema_fingerprint", "input_hash",
)
# An ISO date-time names its zone with Z or an offset at its end.
ZONED = r"T.*(Z|[+-]\d{2}:?\d{2})\z"


def _names(checks: dict[str, Column]) -> Column:
    """Names of the checks that aren't true, in order; an unknown result isn't true."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in checks.items()]))


def latest_copy(receipts: DataFrame, kind: str) -> DataFrame:
    """The receipts of one kind, each once however often it was listed."""
    return receipts.filter(F.col("kind") == kind).dropDuplicates(["receipt_id"])


def resolve_periods(requests: DataFrame, sources: DataFrame, lines: DataFrame) -> DataFrame:
    """Each run's effective billing period, which always is the one that its invoice covers.

    decision is ``no_invoice_period`` (nothing selected, or no line with dates), ``invoice`` (no
    other period requested), ``overridden`` or ``blocked``. A request for another period blocks a
    production run; elsewhere it needs a reason, an actor and an expiry with a time zone that
    lies after the request. Half a requested period counts as another one.
    """
    covered = lines.groupBy("package_id").agg(F.min("period_start").alias("start"), F.max("period_end").alias("end"))
    out = requests.join(sources.select("run_id", "package_id"), "run_id", "left").join(covered, "package_id", "left")
    asked = F.col("requested_start").isNotNull() | F.col("requested_end").isNotNull()
    same = F.col("requested_start").eqNullSafe(F.col("start")) & F.col("requested_end").eqNullSafe(F.col("end"))
    expiry = strip(F.col("override_expires_at"))
    expires = F.when(expiry.rlike(ZONED), F.try_to_timestamp(expiry))
    allowed = (
        (F.col("environment") != "production") & populated(F.col("override_reason"))
        & populated(F.col("override_actor")) & (expires > F.col("requested_at"))
    )
    decision = (
        F.when(F.col("start").isNull() | F.col("end").isNull(), "no_invoice_period")
        .when(~asked | same, "invoice")
        .when(F.coalesce(allowed, F.lit(False)), "overridden")
        .otherwise("blocked")
    )
    return out.select(
        "run_id", "package_id", F.col("start").alias("period_start"), F.col("end").alias("period_end"),
        "requested_start", "requested_end", decision.alias("decision"),
    )


def check_provenance(receipts: DataFrame, sources: DataFrame, landed: DataFrame, routes: DataFrame) -> DataFrame:
    """Per invoice download manifest: what it fails to bind to the run's selected file.

    failed lists, in order: file, account, invoice, period, parser_contract, selection_scope,
    size, checksum and run_start (the run's start names another carrier or file, or there is none).
    """
    manifests = latest_copy(receipts, "manifest").join(
        sources.select("run_id", "package_id", F.col("file_name").alias("selected")), "run_id", "left"
    )
    files = landed.select("package_id", F.col("file_name").alias("selected"), "size_bytes", F.lower("sha256").alias("sha256")).distinct()
    held = (
        manifests.select("receipt_id", "package_id", "selected", F.col("size_bytes").alias("size"), F.lower("sha256").alias("sum"))
        .join(files, ["package_id", "selected"])
        .groupBy("receipt_id")
        .agg(F.bool_or(F.col("size") == F.col("size_bytes")).alias("size_ok"), F.bool_or(F.col("sum") == F.col("sha256")).alias("sum_ok"))
    )
    who = F.struct(canonical_carrier(F.col("provider")).alias("carrier"), "file_name")
    starts = latest_copy(receipts, "start").groupBy("run_id").agg(F.min(who).alias("first"), F.max(who).alias("last"))
    out = (
        manifests.join(held, "receipt_id", "left").join(starts, "run_id", "left")
        .join(routes.select("package_id", "parser_key"), "package_id", "left")
    )

    def one(values: str) -> Column:
        return F.size(F.array_distinct(F.filter(values, populated))) == 1

    failed = _names({
        "file": F.col("file_name") == F.col("selected"),
        "account": one("accounts"),
        "invoice": one("invoice_ids"),
        "period": F.col("period_start") <= F.col("period_end"),
        "parser_contract": F.col("parser_contract") == F.col("parser_key"),
        "selection_scope": F.col("selection_scope") == "single_invoice",
        "size": F.col("size_ok"),
        "checksum": F.col("sum_ok"),
        "run_start": (F.col("first") == who) & (F.col("last") == who),
    })
    return out.select("run_id", "receipt_id", failed.alias("failed"), (F.size(failed) == 0).alias("ok"))


def verify_candidate_binding(requests: DataFrame, responses: DataFrame, billing: DataFrame) -> DataFrame:
    """Per answer to a billing lookup: which parts differ from the lookup that the run froze.

    failed lists ``lookup`` (the run froze none), the echoed fields that differ,
    ``associations`` (none given), ``candidates`` (a record that doesn't exist or belongs to
    another carrier, account or period) and ``services`` (a service that wasn't asked for, or isn't the
    record's own). Records without a service are billing-only and may belong to any.
    """
    bound = responses.join(requests.select("run_id", "lookup"), "run_id", "left")
    records = billing.select(
        F.col("candidate_id"), F.col("provider").alias("b_provider"), F.col("supplier_invoice_account").alias("b_account"),
        F.col("supplier_service_id_normalized").alias("b_service"), F.col("period_start").alias("b_start"), F.col("period_end").alias("b_end"),
    )
    service = F.col("service_id")
    own = (
        (F.col("b_provider") == canonical_carrier(F.col("lookup.provider"))) & (F.col("b_account") == F.col("lookup.supplier_invoice_account"))
        & (F.col("b_start") <= F.col("lookup.period_end")) & (F.col("b_end") >= F.col("lookup.period_start"))
    )
    asked = service.isNull() | (F.array_contains("lookup.service_ids", service) & (F.col("b_service") == service))
    judged = (
        bound.select("response_id", "lookup", F.inline("associations"))
        .join(records, "candidate_id", "left")
        .groupBy("response_id")
        .agg(F.bool_and(F.coalesce(own, F.lit(False))).alias("own"), F.bool_and(F.coalesce(asked, F.lit(False))).alias("asked"))
    )
    failed = _names({
        "lookup": F.col("lookup").isNotNull(),
        **{name: F.col(name) == F.col(f"lookup.{name}") for name in LOOKUP_FIELDS},
        "associations": F.col("associations").isNotNull(),
        "candidates": F.coalesce("own", F.lit(True)),
        "services": F.coalesce("asked", F.lit(True)),
    })
    return bound.join(judged, "response_id", "left").select(
        "run_id", "response_id", failed.alias("failed"), (F.size(failed) == 0).alias("ok")
    )


def _single(checked: DataFrame, name: str) -> DataFrame:
    """(run_id, name): whether the run has exactly one row and that row is ok."""
    return checked.groupBy("run_id").agg(((F.count(F.lit(1)) == 1) & F.bool_and("ok")).alias(name))


def started_runs(requests: DataFrame, sources: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per run with a recorded start: whether that start is the only one, may run and agrees with the request."""
    starts = latest_copy(receipts, "start").select(
        "run_id", "can_run", *[F.col(c).alias(f"s_{c}") for c in ("provider", "environment", "run_purpose", "source_move_mode", "file_name")]
    )
    both = starts.join(requests.drop("file_name"), "run_id").join(sources.select("run_id", "file_name"), "run_id", "left")
    agrees = F.col("can_run") & (F.upper(strip(F.col("s_provider"))) == F.upper(strip(F.col("provider"))))
    for name in ("environment", "run_purpose", "source_move_mode", "file_name"):
        agrees = agrees & (F.col(f"s_{name}") == F.col(name))
    return _single(both.select("run_id", F.coalesce(agrees, F.lit(False)).alias("ok")), "started")


def stop_codes(
    requests: DataFrame, sources: DataFrame, started: DataFrame, provenance: DataFrame,
    quarantine: DataFrame, periods: DataFrame, binding: DataFrame,
) -> DataFrame:
    """(run_id, package_id, stop_code, reconciles): the first reason that stops each run, or null."""
    out = (
        requests.select("run_id", "intake_mode", (F.col("run_purpose") == "reconciliation").alias("reconciles"))
        .join(sources.select("run_id", "package_id", "code"), "run_id", "left")
        .join(started, "run_id", "left")
        .join(_single(provenance, "proven"), "run_id", "left")
        .join(periods.select("run_id", "decision"), "run_id", "left")
        .join(_single(binding, "bound"), "run_id", "left")
        .join(quarantine.select("package_id", "quarantined"), "package_id", "left")
    )

    def no(name: str) -> Column:
        return ~F.coalesce(F.col(name), F.lit(False))

    stop = (
        F.when(F.col("code").isNotNull(), F.col("code"))
        .when((F.col("intake_mode") == "manual_upload") & F.col("reconciles") & no("started"), "RUN_NOT_STARTED")
        .when((F.col("intake_mode") == "provider_api") & no("proven"), "PROVENANCE_INVALID")
        .when(F.col("quarantined"), "PACKAGE_QUARANTINED")
        .when(F.col("decision").isin("blocked", "no_invoice_period"), "PERIOD_BLOCKED")
        .when(F.col("reconciles") & no("bound"), "LOOKUP_MISMATCH")
    )
    return out.select("run_id", "package_id", stop.alias("stop_code"), "reconciles")


def run_results(stops: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per run: its package, why it stopped, or the lines, money and match counts of its package."""
    statuses = ("auto_matched", "no_match", "multi_match")
    counts = matches.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"),
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses],
    )
    passed, matched = F.col("stop_code").isNull(), F.col("stop_code").isNull() & F.col("reconciles")
    return stops.join(counts, "package_id", "left").select(
        "run_id", "package_id", "stop_code",
        F.when(passed, F.coalesce("lines", F.lit(0))).cast("bigint").alias("lines"),
        F.when(passed, F.coalesce("amount", F.lit(0))).cast("decimal(24,6)").alias("amount"),
        *[F.when(matched, F.coalesce(s, F.lit(0))).cast("bigint").alias(s) for s in statuses],
    )
