"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

Every job reads whole tables (``<tables_dir>/<name>.parquet``) and returns a DataFrame; the
caller decides whether to collect, count or write it. Jobs that need a stage several times
write it to the shared folder before they return.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import (
    accounting, attempts, billing_audits, carriers, envelopes, gates, landing, lookups, matching, persistence, precedence,
    publication, recovery, repeats, reports, run_requests, runs, sections, ticket_events, ticket_plans, tickets, write_trail,
)
from tallyline.operators import lines as line_ops
from tallyline.plans.materialize import materialize
from tallyline.plans.reconciliation import Reconciliation
from tallyline.plans.versions import resumable
from tallyline.session import checkpoint_root, configure
from tallyline.sources.tables import read_table


def _recon(spark: SparkSession, tables_dir: str) -> Reconciliation:
    configure(spark)
    return Reconciliation(spark, tables_dir)


# --- carrier layouts ---------------------------------------------------------------------

def ingest_aapt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AAPT record-family rows split into named fields, with the package's rec001 flag."""
    return carriers.ingest_aapt(_recon(spark, tables_dir).annotated)


def ingest_telstra(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telstra detail rows in current or legacy shape; unknown headers keep null fields."""
    return carriers.ingest_telstra(_recon(spark, tables_dir).annotated)


def ingest_optus_voice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optus DAT records with their tag; SRVS and WUSG fields split out."""
    return carriers.ingest_optus_voice(_recon(spark, tables_dir).annotated)


def ingest_optus_pdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Optus PDF service lines with page provenance."""
    return carriers.ingest_optus_pdf(_recon(spark, tables_dir).annotated)


def ingest_vocus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocus invoice rows; CN labels kept as trace fields."""
    return carriers.ingest_vocus(_recon(spark, tables_dir).annotated)


def ingest_megaport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Megaport invoice rows, every record after the header."""
    return carriers.ingest_megaport(_recon(spark, tables_dir).annotated)


def ingest_equinix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equinix XLSX Detail rows of packages with no unsupported or unknown member."""
    return carriers.ingest_equinix(_recon(spark, tables_dir).annotated)


# --- lines -----------------------------------------------------------------------------

def classify_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each physical record as charge, reference or suppressed with a reason."""
    return line_ops.classify_source_rows(_recon(spark, tables_dir).annotated)


def normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed invoice line per charge record."""
    return _recon(spark, tables_dir).normalized


def normalize_service_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalized service id of each invoice line."""
    return line_ops.normalize_service_ids(_recon(spark, tables_dir).normalized)


def pick_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen Telstra description and the header it came from."""
    return line_ops.pick_description(_recon(spark, tables_dir).lines_x)


def derive_billing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing window of each invoice line."""
    return line_ops.derive_billing_window(_recon(spark, tables_dir).normalized)


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount text of each line as an exact decimal, or invalid."""
    return line_ops.parse_amounts(_recon(spark, tables_dir).normalized)


def round_equinix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equinix lines rounded half-up to cents, each with its residue."""
    return line_ops.round_equinix_lines(_recon(spark, tables_dir).normalized)


def invalid_amount_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fatal finding per invoice line whose amount is no plain decimal number."""
    return line_ops.invalid_amount_findings(_recon(spark, tables_dir).normalized)


# --- accounting --------------------------------------------------------------------------

def quarantine_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every package with its fatal finding codes and whether it is withheld."""
    return _recon(spark, tables_dir).quarantine


def aggregate_usage_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AAPT usage lines collapsed per service and window; other lines passed through."""
    r = _recon(spark, tables_dir)
    clean = r.lines.join(accounting.clean_packages(r.quarantine), "package_id", "left_semi")
    return accounting.aggregate_usage_by_rule(clean).select(
        "package_id", "member_path", "first_row_no", "record_type", "service_id_normalized",
        "period_start", "period_end", "line_count", "amount", "is_aggregate",
    )


def usage_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which aggregated line each usage line of a clean package went into."""
    r = _recon(spark, tables_dir)
    clean = r.lines.join(accounting.clean_packages(r.quarantine), "package_id", "left_semi")
    return accounting.usage_lineage(clean, accounting.aggregate_usage_by_rule(clean))


def row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package: every record accounted for by class, and the balance check."""
    r = _recon(spark, tables_dir)
    return accounting.row_accounting(r.annotated, r.lines)


def financial_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per package: input and output money totals and the carrier's header total."""
    r = _recon(spark, tables_dir)
    return accounting.financial_totals(r.annotated, r.lines)


def duplicate_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical charge records within a member, listed for review."""
    return accounting.duplicate_charges(_recon(spark, tables_dir).annotated)


def parse_invoice_packages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Normalized, aggregated invoice lines of every clean package, also published with their accounts.

    ``output`` is the folder that publications are kept in (see ``publish_parsed``).
    """
    r = _recon(spark, tables_dir)
    folder = publish_parsed(r, output)
    publication.list_outputs(spark, folder, publication.OUTPUTS[:1]).write.parquet(f"{folder}/manifest")
    return r.parsed


def carrier_spend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced money and lines per carrier, supplier account and month."""
    return reports.carrier_spend_by_month(_recon(spark, tables_dir).parsed)


def usage_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quantiles per carrier and month."""
    return reports.usage_amount_quantiles(_recon(spark, tables_dir).normalized)


def new_and_ceased_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services appearing or disappearing between consecutive invoiced months."""
    return reports.new_and_ceased_services(_recon(spark, tables_dir).lines)


# --- landing -----------------------------------------------------------------------------

def index_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file or member with listing count and emptiness."""
    return landing.index_sources(_recon(spark, tables_dir).landed)


def screen_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ZIP members with the reasons they are unsafe."""
    return landing.screen_archive_members(_recon(spark, tables_dir).landed)


def route_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package's parser key, or the routing failure."""
    return landing.route_packages(_recon(spark, tables_dir).landed)


def select_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed file that each run request means: one, none or ambiguous, never the latest."""
    return landing.select_source(_recon(spark, tables_dir).landed, _t(spark, tables_dir, "run_requests"))


# --- matching ----------------------------------------------------------------------------

def read_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing records in the canonical billing schema."""
    return _recon(spark, tables_dir).billing


def retrieve_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (line, billing candidate) pair under the retrieval rule."""
    return _recon(spark, tables_dir).pairs.select(*matching.LINE_KEY, "candidate_id")


def associate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's rule, candidate ids and candidate count."""
    r = _recon(spark, tables_dir)
    return matching.associate_lines(r.parsed, r.pairs)


def classify_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's match status and, when auto-matched, its candidate."""
    return _recon(spark, tables_dir).matches


def flag_one_to_many(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equinix lines reaching several customer services: review only."""
    r = _recon(spark, tables_dir)
    return matching.flag_one_to_many(r.parsed, r.pairs)


def billing_only_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope billing records that no invoice line reached."""
    return _recon(spark, tables_dir).billing_only


def build_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen lookup request per provider, account and window."""
    return matching.build_lookup_keys(_recon(spark, tables_dir).parsed)


def amount_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced minus billed amount per auto-matched line."""
    r = _recon(spark, tables_dir)
    return matching.amount_variance(r.matches, r.billing)


def exception_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded billing evidence per unresolved line."""
    return _recon(spark, tables_dir).evidence


def reconcile_by_precedence(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The reconciliation report under several matching rules, the strongest evidence first.

    Matched lines and rows that need review are published apart, by provider, year and month, in
    a new folder of ``output`` or of the session's shared folder.
    """
    r = _recon(spark, tables_dir)
    found = materialize(precedence.candidates_by_rule(r.parsed, r.billing), "candidates")
    report = materialize(precedence.match_by_precedence(r.parsed, r.billing, found), "report")
    folder = f"{output or checkpoint_root(spark) + '/precedence-reports'}/{uuid.uuid4().hex}"
    matched = F.col("status") == "auto_matched"
    publication.write_by_month(report.where(matched), f"{folder}/matched")
    publication.write_by_month(report.where(~matched), f"{folder}/review")
    return report.select(*precedence.RESULT_COLUMNS)


def budget_investigations(spark: SparkSession, tables_dir: str, budget: int = 10_000) -> DataFrame:
    """How many evidence records each unresolved line gets out of one budget, the costliest first."""
    r = _recon(spark, tables_dir)
    return matching.budget_investigations(r.exception_lines, r.billing, budget)


def unbilled_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services that suppliers charge for but that no billing record covers in any month."""
    r = _recon(spark, tables_dir)
    return matching.unbilled_services(r.parsed, r.pairs)


def find_missing_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which customers are billed for a supplier account without a usable invoice of it."""
    r = _recon(spark, tables_dir)
    return billing_audits.find_missing_invoices(r.billing, r.lines, r.quarantine)


def customer_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer account and month: what matched services cost at the suppliers and what is billed."""
    r = _recon(spark, tables_dir)
    return billing_audits.customer_margins(r.matches, r.billing)


# --- reports -----------------------------------------------------------------------------

def raw_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every supplier line with its status, plus billing-only records."""
    return _recon(spark, tables_dir).raw


def exception_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved report rows."""
    return _recon(spark, tables_dir).exceptions


def refined_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw report rows with investigation and review columns."""
    return _recon(spark, tables_dir).refined


def check_report_preservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows lost or added by the refined report (empty when preserved)."""
    r = _recon(spark, tables_dir)
    return reports.check_report_preservation(r.raw, r.refined)


def reconciliation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money per run and status, with subtotals and a grand total."""
    return reports.reconciliation_summary(_recon(spark, tables_dir).raw)


def invoice_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: matched and review lines and money, billing-only rows."""
    return reports.invoice_month_summary(_recon(spark, tables_dir).report_rows)


def reconcile_invoices(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The reconciliation run: publishes everything it finds, and returns the raw report.

    ``output`` is the folder that publications are kept in (see ``publish``). Beside the usual
    files, this run leaves its summary, the exceptions and a log of its stages. Nothing is
    written back to the billing system.
    """
    r = _recon(spark, tables_dir)
    folder = publish(r, output)
    publication.log_stage(spark, folder, "persistence", "skipped")
    reports.reconciliation_summary(r.raw).write.parquet(f"{folder}/summary")
    r.exceptions.write.parquet(f"{folder}/exceptions")
    publication.log_stage(spark, folder, "final_publication")
    return r.raw


def resume_reconciliation_run(spark: SparkSession, tables_dir: str, run_id: str | None = None) -> DataFrame:
    """The reconciliation report of run ``run_id``, continued from the stages it completed before.

    Stages are kept under the run's own folder in the session's shared folder. Restart a run
    with the inputs it started with; other inputs are another run.
    """
    configure(spark)
    store = resumable(f"{checkpoint_root(spark)}/reconciliations/{run_id or uuid.uuid4().hex}")
    r = Reconciliation(spark, tables_dir, store=store)
    return reports.raw_report(store(r.report_rows, "report"))


def persist_results(spark: SparkSession, tables_dir: str, output: str | None = None,
                    policy: persistence.PersistencePolicy = persistence.PersistencePolicy(core_rows=True)) -> DataFrame:
    """Persist the raw report and the accepted resolutions, each if its gate in ``policy`` is open.

    They replace what an earlier run persisted in ``output``, or in the session's shared folder.
    """
    r = _recon(spark, tables_dir)
    return persistence.persist_results(r.raw, persistence.accepted_resolutions(r.refined), policy, output or f"{checkpoint_root(spark)}/persisted")


def publish_parsed(r: Reconciliation, output: str | None = None) -> str:
    """Write parsed lines, findings, row accounting and financial totals; returns their folder.

    Every publication is a new folder in ``output``, or in the session's shared folder, so a
    rerun appends to nothing and the files of earlier runs stay as they were.
    """
    folder = f"{output or checkpoint_root(r.spark) + '/outputs'}/{uuid.uuid4().hex}"
    totals = materialize(accounting.financial_totals(r.annotated, r.lines), "totals")
    totals.write.parquet(f"{folder}/financial-totals")
    accounting.row_accounting(r.annotated, r.lines).write.parquet(f"{folder}/row-accounting")
    accounting.run_findings(r.quarantine, totals).write.parquet(f"{folder}/findings")
    publication.log_stage(r.spark, folder, "parsing_accounting")
    publication.write_by_month(r.parsed, f"{folder}/parsed-output")
    publication.log_stage(r.spark, folder, "parsed_publication")
    return folder


def publish(r: Reconciliation, output: str | None = None) -> str:
    """Write what ``publish_parsed`` does, then the raw report and a manifest; returns their folder."""
    folder = publish_parsed(r, output)
    publication.write_by_month(r.report_rows, f"{folder}/reconciled-output")
    publication.log_stage(r.spark, folder, "raw_report")
    publication.list_outputs(r.spark, folder).write.parquet(f"{folder}/manifest")
    return folder


def write_outputs(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish a reconciliation and count the rows in each written partition."""
    folder = publish(_recon(spark, tables_dir), output)
    parsed = publication.written_rows(spark, f"{folder}/parsed-output", "parsed")
    return parsed.union(publication.written_rows(spark, f"{folder}/reconciled-output", "report"))


def verify_publication(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish a reconciliation and check its files against the manifest."""
    return verify_outputs(spark, publish(_recon(spark, tables_dir), output))


def verify_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each file in a publication's ``folder`` or named by its manifest: verified, altered, missing or extra."""
    return publication.verify_files(spark.read.parquet(f"{folder}/manifest"), publication.list_outputs(spark, folder))


# --- reconciliation runs -------------------------------------------------------------------

def audit_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reconciliation run's state and the violations of the run rules."""
    return runs.audit_runs(read_table(spark, tables_dir, "run_log"))


def run_stage_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage durations per environment and stage."""
    return runs.run_stage_durations(read_table(spark, tables_dir, "run_log"))


def resolve_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run's billing period and whether a differing request stops it."""
    requests = _t(spark, tables_dir, "run_requests")
    r = _recon(spark, tables_dir)
    return run_requests.resolve_periods(requests, landing.select_source(r.landed, requests), r.normalized)


def check_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per invoice download manifest: what it fails to bind to the run's selected file."""
    landed = _t(spark, tables_dir, "landed_files")
    sources = landing.select_source(landed, _t(spark, tables_dir, "run_requests"))
    return run_requests.check_provenance(_t(spark, tables_dir, "run_receipts"), sources, landed, landing.route_packages(landed))


def freeze_billing_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The billing lookup that each reconciliation run's invoice lines call for, against the recorded one."""
    return lookups.freeze_billing_lookups(_t(spark, tables_dir, "run_requests"), _t(spark, tables_dir, "run_log"), _recon(spark, tables_dir).parsed)


def verify_candidate_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per answer to a billing lookup: which parts differ from the frozen lookup."""
    return run_requests.verify_candidate_binding(
        _t(spark, tables_dir, "run_requests"), _t(spark, tables_dir, "lookup_responses"), _recon(spark, tables_dir).billing
    )


def process_run_requests(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every requested run from source selection to matching, or the first reason that stopped it.

    Parsed lines are written before any billing lookup is checked, and stay when a run stops. Runs
    that pass leave their raw report. Both lie in a new folder of ``output``, or of the session's
    shared folder.
    """
    r = _recon(spark, tables_dir)
    folder = f"{output or checkpoint_root(spark) + '/runs'}/{uuid.uuid4().hex}"
    requests, receipts = _t(spark, tables_dir, "run_requests"), _t(spark, tables_dir, "run_receipts")
    sources = materialize(landing.select_source(r.landed, requests), "sources")
    chosen = sources.select("package_id").distinct()
    publication.write_by_month(r.parsed.join(chosen, "package_id", "left_semi"), f"{folder}/parsed-output")
    stops = materialize(run_requests.stop_codes(
        requests, sources,
        run_requests.started_runs(requests, sources, receipts),
        run_requests.check_provenance(receipts, sources, r.landed, landing.route_packages(r.landed)),
        r.quarantine,
        run_requests.resolve_periods(requests, sources, r.lines),
        run_requests.verify_candidate_binding(requests, _t(spark, tables_dir, "lookup_responses"), r.billing),
    ), "stops")
    passed = stops.filter(F.col("stop_code").isNull() & F.col("reconciles")).select("run_id", "package_id")
    publication.write_by_month(r.report_rows.join(passed, "package_id"), f"{folder}/reconciled-output")
    return run_requests.run_results(stops, r.matches)


# --- change control --------------------------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def select_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible open tickets of the automation user, positioned and paged."""
    return tickets.select_tickets(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "ticket_events"))


def triage_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's triage code and single customer, tenant, target and operation."""
    return tickets.triage_tickets(_t(spark, tables_dir, "tickets"))


def resolve_tenants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mapped tenant of each triaged ticket, or why there is none."""
    triaged = tickets.triage_tickets(_t(spark, tables_dir, "tickets"))
    return tickets.resolve_tenants(triaged, _t(spark, tables_dir, "tenant_map"))


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directory object of each ticket's target inside its tenant."""
    triaged = tickets.triage_tickets(_t(spark, tables_dir, "tickets"))
    tenants = tickets.resolve_tenants(triaged, _t(spark, tables_dir, "tenant_map"))
    return tickets.resolve_targets(triaged, tenants, _t(spark, tables_dir, "directory_users"))


def classify_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required risk of each plan against its declared risk."""
    return tickets.classify_risk(_t(spark, tables_dir, "journal_entries"))


def detect_plan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose plan changed after the approval that named it."""
    return tickets.detect_plan_changes(_t(spark, tables_dir, "journal_entries"))


def fingerprint_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every plan with a fingerprint of what it would do, and whether the stored one identifies it."""
    return ticket_plans.fingerprint_plans(_t(spark, tables_dir, "journal_entries"), _t(spark, tables_dir, "tickets"))


def compare_requests_with_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each execution request has otherwise than the approved plan that it names."""
    return ticket_plans.compare_requests_with_plans(*[_t(spark, tables_dir, name) for name in ("envelopes", "journal_entries", "tickets")])


def bind_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid approval of each ticket's current plan and the formal approval gate."""
    return tickets.bind_approvals(_t(spark, tables_dir, "tickets"), _t(spark, tables_dir, "journal_entries"))


def approval_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approvals bound to more than one consumed claim attempt."""
    return tickets.approval_reuse(_t(spark, tables_dir, "claims"))


def audit_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every claim consumption with its flags."""
    return tickets.audit_claims(_t(spark, tables_dir, "claims"))


def audit_change_tickets(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per ticket: failed gates in checklist order and readiness to claim.

    Each run leaves its audit as a new folder in ``output``, or in the session's shared folder.
    """
    names = ("tickets", "tenant_map", "directory_users", "journal_entries", "claims")
    audit = tickets.audit_change_tickets(*[_t(spark, tables_dir, name) for name in names])
    folder = f"{output or checkpoint_root(spark) + '/ticket-audits'}/{uuid.uuid4().hex}"
    audit.write.parquet(folder)
    return spark.read.schema(audit.schema).parquet(folder)


def check_enablement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request document and environment: what keeps its operation from being executed there."""
    return gates.check_enablement(_t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "policies"))


def evaluate_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticket: every gate that blocks a write, in checklist order."""
    names = ("tickets", "tenant_map", "directory_users", "journal_entries", "claims", "ticket_events", "envelopes", "policies")
    return gates.evaluate_gates(*[_t(spark, tables_dir, name) for name in names])


def plan_ticket_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one next step of every eligible ticket."""
    reports_in = _t(spark, tables_dir, "attempt_reports")
    closable = attempts.decide_closeout(reports_in).filter("closable").join(reports_in.hint("merge"), "report_id")
    events = _t(spark, tables_dir, "ticket_events")
    return gates.plan_ticket_run(
        select_tickets(spark, tables_dir), _t(spark, tables_dir, "tickets"), tickets.latest_plans(_t(spark, tables_dir, "journal_entries")),
        audit_change_tickets(spark, tables_dir), evaluate_gates(spark, tables_dir),
        closable.select(F.col("ticket_sys_id").alias("sys_id")), gates.attempted_writes(_t(spark, tables_dir, "claims"), events),
    )


def tenant_mapping_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose tenant mapping would stop automation."""
    return tickets.tenant_mapping_issues(_t(spark, tables_dir, "tenant_map"))


def audit_ticket_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's state log audit."""
    return ticket_events.audit_ticket_states(_t(spark, tables_dir, "ticket_events"))


def select_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which failure events notify."""
    return ticket_events.select_notifications(_t(spark, tables_dir, "ticket_events"))


def ticket_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ticket activity summary."""
    return ticket_events.ticket_run_summary(_t(spark, tables_dir, "ticket_events"))


def ticket_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from discovery to closure of each closed ticket."""
    return ticket_events.ticket_cycle_times(_t(spark, tables_dir, "ticket_events"))


def failure_code_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per month and reason code."""
    return ticket_events.failure_code_trend(_t(spark, tables_dir, "ticket_events"))


def compare_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: whether observed state shows a no-op, a verified change, a failure or nothing provable."""
    return attempts.compare_state(_t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "attempt_reports"))


def classify_write_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempt: write outcome and second-write flag."""
    return attempts.classify_write_outcomes(_t(spark, tables_dir, "attempt_reports"))


def recover_uncertain_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the directory shows of every write whose outcome was never proven."""
    names = ("claims", "journal_entries", "attempt_reports", "directory_users")
    return recovery.recover_uncertain_writes(*[_t(spark, tables_dir, name) for name in names])


def audit_completed_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every directory write with the links missing between its claim, approved plan and proof."""
    names = ("claims", "tickets", "journal_entries", "attempt_reports", "ticket_events")
    return write_trail.audit_completed_writes(*[_t(spark, tables_dir, name) for name in names])


def check_result_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result: bound fields that differ from the request."""
    return attempts.check_result_binding(_t(spark, tables_dir, "attempt_reports"))


def decide_closeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result: whether the ticket may close, else the first failing reason."""
    return attempts.decide_closeout(_t(spark, tables_dir, "attempt_reports"))


def check_envelope_syntax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and strict-JSON object check of every envelope."""
    return envelopes.check_envelope_syntax(_t(spark, tables_dir, "envelopes"))


def check_envelope_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unknown top-level fields per mode."""
    return envelopes.check_envelope_fields(_t(spark, tables_dir, "envelopes"))


def check_operation_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fault in the rules by which operations are checked."""
    return sections.check_operation_registry(_t(spark, tables_dir, "policies"))


def check_envelope_sections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every wrong field in the sections of the requests whose operation is known.

    The rules of the operations are checked first. Their faults are written as a new folder in
    ``output``, or in the session's shared folder.
    """
    faults = check_operation_registry(spark, tables_dir)
    faults.write.parquet(f"{output or checkpoint_root(spark) + '/registry-faults'}/{uuid.uuid4().hex}")
    return envelopes.check_envelope_sections(_t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "policies"))


def check_assertions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and shape of every assertion field."""
    return envelopes.check_assertions(_t(spark, tables_dir, "envelopes"))


def check_envelope_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier checks inside each envelope."""
    return envelopes.check_envelope_identifiers(_t(spark, tables_dir, "envelopes"))


def find_duplicate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes sharing a request id or idempotency key."""
    return envelopes.find_duplicate_requests(_t(spark, tables_dir, "envelopes"))


def treat_repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that ask again for the same change, and how their operation treats the repeat."""
    return repeats.treat_repeated_requests(_t(spark, tables_dir, "envelopes"))


def check_plan_approval_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan, approval and execution-binding agreement inside each envelope."""
    return envelopes.check_plan_approval_agreement(_t(spark, tables_dir, "envelopes"))


def scan_prohibited_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret-like names and token-shaped or oversized values at any depth."""
    return envelopes.scan_prohibited_content(spark, _t(spark, tables_dir, "envelopes"))


def validate_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validator's verdict per envelope."""
    return envelopes.validate_envelopes(spark, _t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "policies"))


def check_operation_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule of an operation that an envelope's parameters or intended state break."""
    return envelopes.check_operation_fields(_t(spark, tables_dir, "envelopes"), _t(spark, tables_dir, "policies"))
