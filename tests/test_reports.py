"""Accounting, matching, reports and publication on small invoices made up for the tests."""

import datetime as dt
from decimal import Decimal

from tallyline import jobs
from tallyline.operators import accounting, matching, reports

JAN, END = dt.date(2024, 1, 1), dt.date(2024, 1, 31)
LINES = (
    "package_id string, member_path string, first_row_no bigint, provider string, account string, "
    "service_id_normalized string, period_start date, period_end date, amount decimal(18,6)"
)
BILLING = (
    "candidate_id string, provider string, supplier_invoice_account string, supplier_service_id_normalized string, "
    "customer_service_id string, period_start date, period_end date, amount decimal(18,2)"
)
REPORT = (
    "row_kind string, package_id string, member_path string, first_row_no bigint, candidate_id string, "
    "provider string, account string, amount decimal(18,6), status string"
)


def lines(spark):
    service = {1: "s1", 2: "s2", 3: "s3", 4: "s3"}
    return spark.createDataFrame(
        [("p", "m", i, "Vocus", "A", service[i], JAN, END, Decimal(i)) for i in service], LINES
    )


def billing(spark):
    rows = [("c1", "s1"), ("c2", "s2"), ("c3", "s2"), ("c4", "s9"), ("c5", "s8")]
    return spark.createDataFrame([(c, "Vocus", "A", s, "x", JAN, END, Decimal(1)) for c, s in rows], BILLING)


def test_matching(spark):
    pairs = matching.retrieve_candidates(lines(spark), billing(spark))
    status = {r["first_row_no"]: (r["status"], r["candidate_id"]) for r in matching.classify_matches(lines(spark), pairs).collect()}
    assert status == {1: ("auto_matched", "c1"), 2: ("multi_match", None), 3: ("no_match", None), 4: ("no_match", None)}
    only = matching.billing_only_records(lines(spark), billing(spark), pairs)
    assert {r["candidate_id"] for r in only.collect()} == {"c4", "c5"}
    unbilled = [tuple(r) for r in matching.unbilled_services(lines(spark), pairs).collect()]
    assert unbilled == [("Vocus", "A", "s3", 2, Decimal(7), 1, JAN, JAN)]


def test_evidence_is_capped_per_line(spark):
    """Thirty records and many lines of one account and month."""
    many = spark.range(500).selectExpr(
        "'p' as package_id", "'m' as member_path", "id as first_row_no", "'Vocus' as provider", "'A' as account",
        "date'2024-01-01' as period_start", "date'2024-01-31' as period_end",
    )
    records = spark.createDataFrame([(f"c{i:02d}", "Vocus", "A", "s", "x", JAN, END, Decimal(1)) for i in range(30)], BILLING)
    rows = matching.exception_evidence(many, records).where("first_row_no in (0, 499)").collect()
    assert sorted((r["first_row_no"], r["rank"], r["candidate_id"], r["truncated"]) for r in rows) == [
        (n, i + 1, f"c{i:02d}", True) for n in (0, 499) for i in range(20)
    ]


def test_a_lost_line_unbalances_its_package(spark):
    records = spark.createDataFrame([("p", "reference"), *[("p", "charge")] * 3], "package_id string, row_class string")
    kept = spark.createDataFrame(
        [("p", "AAPT", "rec010", "s", JAN, END)] * 2 + [("p", "AAPT", "rec002", "s", JAN, END)],
        "package_id string, provider string, record_type string, service_id_normalized string, period_start date, period_end date",
    )
    whole = accounting.row_accounting(records, kept).first()
    assert (whole["aggregation_in"], whole["aggregation_out"], whole["passthrough"], whole["balanced"]) == (2, 1, 1, True)
    assert not accounting.row_accounting(records, kept.where("record_type = 'rec010'")).first()["balanced"]


def test_preservation_names_each_difference(spark):
    row = lambda n, status: ("line", "p", "m", n, None, "Vocus", "A", Decimal(1), status)
    raw = spark.createDataFrame([row(1, "no_match"), row(2, "no_match"), row(3, "no_match")], REPORT)
    refined = spark.createDataFrame([row(1, "no_match"), row(2, "auto_matched"), row(4, "no_match")], REPORT)
    found = reports.check_report_preservation(raw, refined).collect()
    assert {(r["change"], r["first_row_no"]) for r in found} == {("changed", 2), ("lost", 3), ("added", 4)}


def test_published_files_are_verified(spark, sf001, tmp_path):
    """Also after a rerun, which leaves the first publication alone."""
    written = jobs.write_outputs(spark, sf001, str(tmp_path))
    counts = dict(written.groupBy("output").agg({"rows_written": "sum"}).collect())
    assert counts == {"parsed": jobs.parse_invoice_packages(spark, sf001).count(), "report": jobs.raw_report(spark, sf001).count()}
    again = jobs.write_outputs(spark, sf001, str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, written.collect()))
    for folder in tmp_path.iterdir():
        assert {r["status"] for r in jobs.verify_outputs(spark, str(folder)).collect()} == {"verified"}


def test_runs_leave_their_accounts(spark, sf001, tmp_path):
    parsed = jobs.parse_invoice_packages(spark, sf001, str(tmp_path / "parse"))
    raw = jobs.reconcile_invoices(spark, sf001, str(tmp_path / "reconcile"))
    read = lambda run, name: spark.read.parquet(f"{next((tmp_path / run).iterdir())}/{name}")
    withheld = jobs.quarantine_packages(spark, sf001).where("quarantined").count()
    for run in ("parse", "reconcile"):
        assert read(run, "parsed-output").count() == parsed.count()
        assert read(run, "findings").where("fatal").select("package_id").distinct().count() == withheld
        assert read(run, "row-accounting").where("balanced").count() == read(run, "row-accounting").count() > 0
        assert read(run, "financial-totals").where("balanced").count() > 0
    assert {r[0].split("/")[0] for r in read("parse", "manifest").select("relative_path").collect()} == {"parsed-output"}
    assert read("reconcile", "exceptions").count() == raw.where("status <> 'auto_matched'").count()
    assert read("reconcile", "summary").count() > 0
    stages = [r["stage"] for r in read("reconcile", "run-log").orderBy("ts").collect()]
    assert stages == ["parsing_accounting", "parsed_publication", "raw_report", "persistence", "final_publication"]


def test_warnings_withhold_nothing(spark):
    quarantine = spark.createDataFrame([("a", ["UNKNOWN_LAYOUT"]), ("b", []), ("c", [])], "package_id string, codes array<string>")
    totals = spark.createDataFrame([("a", 0), ("b", 5), ("c", None)], "package_id string, header_difference int")
    found = accounting.run_findings(quarantine, totals).collect()
    assert {tuple(r) for r in found} == {("a", "UNKNOWN_LAYOUT", True), ("b", "HEADER_TOTAL_DIFFERS", False)}


def test_each_ticket_audit_is_kept(spark, sf001, tmp_path):
    for runs in (1, 2):
        audit = jobs.audit_change_tickets(spark, sf001, str(tmp_path))
        assert [spark.read.parquet(str(f)).count() for f in tmp_path.iterdir()] == [audit.count()] * runs
