"""Usage aggregation, associations, lookups and summaries of invoices, on made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from tallyline.operators import accounting, matching, reports

JAN, END, FEB, APR = dt.date(2024, 1, 1), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 4, 1)
KEY = "package_id string, member_path string, first_row_no bigint"


def test_usage_is_aggregated_and_traced(spark):
    rows = [
        ("p", "m2", 1, "AAPT", "rec010", "s", "1.10"), ("p", "m1", 7, "AAPT", "rec010", "s", "2"), ("p", "m1", 9, "AAPT", "rec010", "s", "-0.1"), ("p", "m1", 8, "AAPT", "rec010", None, "4"),
        ("p", "m1", 1, "AAPT", "rec002", "s", "8"), ("q", "m1", 1, "Vocus", None, "s", None),
    ]
    lines = spark.createDataFrame(
        [(p, m, n, provider, "A", kind, s, JAN, END, a and Decimal(a)) for p, m, n, provider, kind, s, a in rows],
        "package_id string, member_path string, row_no bigint, provider string, account string, record_type string, service_id_normalized string, period_start date, period_end date, amount decimal(18,6)",
    )
    out = accounting.aggregate_usage_by_rule(lines)
    assert {(r["package_id"], r["member_path"], r["first_row_no"]): (r["line_count"], r["amount"], r["is_aggregate"]) for r in out.collect()} == {
        ("p", "m1", 7): (3, Decimal("3"), True), ("p", "m1", 8): (1, Decimal(4), True), ("p", "m1", 1): (1, Decimal(8), False), ("q", "m1", 1): (1, None, False),
    }
    lineage = {(r["member_path"], r["row_no"]): (r["output_member_path"], r["first_row_no"]) for r in accounting.usage_lineage(lines, out).collect()}
    assert lineage == {("m2", 1): ("m1", 7), ("m1", 7): ("m1", 7), ("m1", 9): ("m1", 7), ("m1", 8): ("m1", 8)}


def test_associations_and_one_to_many(spark):
    lines = spark.createDataFrame([("p", "m", i, "Vocus" if i == 4 else "Equinix") for i in range(1, 5)], f"{KEY}, provider string")
    pairs = spark.createDataFrame(
        [("p", "m", 1, "c2", "x"), ("p", "m", 1, "c1", "y"), ("p", "m", 1, "c1", "y"), ("p", "m", 2, "c3", "x"), ("p", "m", 2, "c4", None), ("p", "m", 4, "c1", "x"), ("p", "m", 4, "c2", "y")],
        f"{KEY}, candidate_id string, customer_service_id string",
    )
    found = {r["first_row_no"]: (r["candidate_ids"], r["candidate_count"]) for r in matching.associate_lines(lines, pairs).collect()}
    assert found == {1: (["c1", "c2"], 2), 2: (["c3", "c4"], 2), 3: ([], 0), 4: (["c1", "c2"], 2)}
    assert [tuple(r) for r in matching.flag_one_to_many(lines, pairs).collect()] == [("p", "m", 1, ["x", "y"], True)]


def test_lookups_and_variance(spark):
    lines = spark.createDataFrame(
        [("Vocus", "A", "2", JAN, END), ("Vocus", "A", "1", JAN, END), ("Vocus", "A", "1", JAN, END), ("Vocus", "A", None, JAN, END), ("Vocus", None, "1", JAN, END), ("Vocus", "A", "1", JAN, None), ("Vocus", "a", None, JAN, END)],
        "provider string, account string, service_id_normalized string, period_start date, period_end date",
    )
    assert {(r["account"], tuple(r["service_ids"]), r["line_count"]) for r in matching.build_lookup_keys(lines).collect()} == {("A", ("1", "2"), 4), ("a", (), 1)}
    matches = spark.createDataFrame(
        [("p", "m", 1, "auto_matched", "c", Decimal("1.005")), ("p", "m", 2, "auto_matched", "c", None), ("p", "m", 3, "no_match", None, Decimal(1))], f"{KEY}, status string, candidate_id string, amount decimal(18,6)"
    )
    billing = spark.createDataFrame([("c", Decimal("2.00"))], "candidate_id string, amount decimal(18,2)")
    assert [(r["first_row_no"], r["variance"]) for r in matching.amount_variance(matches, billing).collect()] == [(1, Decimal("-0.995"))]


def test_services_between_invoiced_months(spark):
    """February and March have no invoice, so April follows January."""
    line = lambda service, start, account="A": ("Vocus", account, service, start)
    lines = spark.createDataFrame(
        [line("stays", JAN), line("stays", END), line("goes", JAN), line("stays", APR), line("comes", APR), line("first", JAN, "B"), line(None, FEB), line("undated", None)],
        "provider string, account string, service_id_normalized string, period_start date",
    )
    assert {tuple(r)[1:] for r in reports.new_and_ceased_services(lines).collect()} == {("A", APR, "comes", "new"), ("A", APR, "goes", "ceased")}


def test_summaries(spark):
    rows = spark.createDataFrame(
        [("p", "Vocus", "auto_matched", Decimal(1), JAN), ("p", "Vocus", "no_match", None, END), ("p", "Vocus", "multi_match", Decimal(2), END), (None, "Vocus", "billing_only", Decimal(4), JAN), ("q", None, "no_match", Decimal(8), None)],
        "package_id string, provider string, status string, amount decimal(18,6), period_start date",
    )
    by_run = {tuple(r)[:3]: (r["rows"], r["amount"]) for r in reports.reconciliation_summary(rows).collect()}
    assert by_run == {
        ("p", "auto_matched", False): (1, 1), ("p", "no_match", False): (1, 0), ("p", "multi_match", False): (1, 2), (None, "billing_only", False): (1, 4), ("q", "no_match", False): (1, 8),
        ("p", None, True): (3, 3), ("q", None, True): (1, 8), (None, None, True): (5, 15),
    }
    assert {tuple(r) for r in reports.invoice_month_summary(rows).collect()} == {("Vocus", JAN, 1, 1, 2, 2, 1), (None, None, 0, 0, 1, 8, 0)}
