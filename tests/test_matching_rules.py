"""Matching under several rules, the shared budget of investigations, and billing lookups, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from test_reports import END, JAN, LINES
from tallyline import jobs
from tallyline.operators import lookups, matching, precedence

BILLING = (
    "candidate_id string, provider string, supplier_invoice_account string, service_provider_account string, "
    "supplier_service_id_normalized string, period_start date, period_end date, amount decimal(18,2)"
)


def test_each_line_is_judged_by_its_best_rule(spark):
    services = ["auto", "tie", "conflict", "provisional", "tie2", "gone", None]
    lines = [("p", "m", i, "Vocus", "A", s, JAN, END, Decimal(i)) for i, s in enumerate(services)]
    # the account of line 7 has one record without a service, that of line 8 none at all
    lines += [("p", "m", 7, "Vocus", "B", "x", JAN, END, Decimal(7)), ("p", "m", 8, "Vocus", "C", "x", JAN, END, None), ("p", "m", 9, "Vocus", "A", "auto", None, None, Decimal(9))]
    records = [
        ("a1", "A", None, "auto"), ("a2", "Z", "A", "auto"),  # the second only under rule 2
        ("t1", "A", "A", "tie"), ("t2", "A", "", "tie"), ("t3", None, "A", "tie"),
        ("c1", "A", "Z", "conflict"), ("p1", None, "A", "provisional"), ("u1", None, "A", "tie2"), ("u2", None, "A", "tie2"),
        ("n1", "A", None, None), ("n2", "A", None, None), ("b1", "B", None, None), ("o1", "B", None, "other"),
    ]
    late = ("l1", "Vocus", "A", None, "gone", END + dt.timedelta(1), END + dt.timedelta(9), Decimal(1))
    # a record of three months is found once
    billing = [(c, "Vocus", a, b, s, dt.date(2023, 12, 1), dt.date(2024, 2, 29), Decimal(1)) for c, a, b, s in records] + [late]
    lines, billing = spark.createDataFrame(lines, LINES), spark.createDataFrame(billing, BILLING)
    rows = precedence.match_by_precedence(lines, billing, precedence.candidates_by_rule(lines, billing)).collect()
    assert {r["first_row_no"]: (r["status"], r["rule"], r["candidates"], r["candidate_id"]) for r in rows if r["row_kind"] == "line"} == {
        0: ("auto_matched", 1, 1, "a1"), 1: ("multi_match", 1, 2, None), 2: ("conflict", 1, 1, "c1"), 3: ("provisional", 2, 1, "p1"),
        4: ("multi_match", 2, 2, None), 5: ("multi_match", 3, 2, None), 6: ("multi_match", 3, 2, None), 7: ("incomplete_evidence", 3, 1, "b1"),
        8: ("no_match", None, 0, None), 9: ("no_match", None, 0, None),
    }
    # l1 doesn't overlap, and records without that supplier invoice account are out of scope
    assert {r["candidate_id"] for r in rows if r["row_kind"] == "billing_only"} == {"o1"}
    assert len(rows) == 11


def test_first_rule_alone_agrees_with_plain_matching(spark, sf001):
    plain = {tuple(r[:3]): r for r in jobs.classify_matches(spark, sf001).select(*matching.LINE_KEY, "status", "candidate_id", "amount").collect()}
    rows = jobs.reconcile_by_precedence(spark, sf001).where("row_kind = 'line'").collect()
    assert {(r["package_id"], r["member_path"], r["first_row_no"]) for r in rows} == set(plain) and len(rows) == len(plain)
    assert sum(r["amount"] or 0 for r in rows) == sum(r["amount"] or 0 for r in plain.values())
    for r in rows:
        old = plain[r["package_id"], r["member_path"], r["first_row_no"]]
        assert (r["rule"] == 1) == (old["status"] != "no_match")
        if r["status"] == "auto_matched":
            assert (old["status"], old["candidate_id"]) == ("auto_matched", r["candidate_id"])


def test_budget_goes_to_the_costliest_lines(spark):
    amounts = [Decimal(5), Decimal(-9), None, Decimal(5), Decimal(7), Decimal(8)]
    accounts = ["A", "A", "A", "A", "B", "C"]  # 30, 3 and no records
    lines = spark.createDataFrame([("p", "m", i, "Vocus", a, "s", JAN, END, n) for i, (a, n) in enumerate(zip(accounts, amounts))], LINES)
    billing = spark.createDataFrame([(f"{a}{i}", "Vocus", a, None, "s", JAN, END, Decimal(1)) for a, n in (("A", 30), ("B", 3)) for i in range(n)], BILLING)
    granted = lambda budget: {r["first_row_no"]: (r["available"], r["granted"], r["cut"]) for r in matching.budget_investigations(lines.repartition(5), billing, budget).collect()}
    assert granted(30) == {1: (30, 20, True), 5: (0, 0, False), 4: (3, 3, False), 0: (30, 7, True), 3: (30, 0, True), 2: (30, 0, True)}
    assert sum(n for _, n, _ in granted(1000).values()) == 83


def test_lookups_are_frozen_with_an_order_free_hash(spark):
    parsed = spark.createDataFrame([("p", "m", i, "Vocus", "A" if i else None, f"s{i % 3}", JAN, END, Decimal(i)) for i in range(50)], LINES)
    frozen = lambda df: lookups.account_lookups(df).first()
    first = frozen(parsed)
    assert (first["account"], first["line_count"], first["service_ids"], len(first["input_hash"])) == ("A", 49, ["s0", "s1", "s2"], 64)
    assert frozen(parsed.orderBy(F.desc("first_row_no")).repartition(7)) == first
    changes = {"member_path": F.lit("n"), "first_row_no": F.lit(99), "service_id_normalized": F.lit(None).cast("string"), "period_end": F.lit(END + dt.timedelta(1))}
    hashes = {frozen(parsed.withColumn(c, F.when(F.col("first_row_no") == 7, new).otherwise(F.col(c))))["input_hash"] for c, new in changes.items()}
    assert len(hashes | {first["input_hash"]}) == 5
    assert frozen(parsed.withColumn("amount", F.lit(0)))["input_hash"] == first["input_hash"]

    lookup = lambda provider, account, end, services: (provider, account, JAN, end, services)
    requests = spark.createDataFrame(
        [
            ("same", "reconciliation", lookup("Vocus", "A", END, ["s2", "s1", "s0", "s9"])), ("other", "reconciliation", lookup("vocus", "B", JAN, ["s1"])),
            ("none", "reconciliation", None), ("parse", "parser_validation", None), ("two", "reconciliation", None),
        ],
        "run_id string, run_purpose string, lookup struct<provider:string,supplier_invoice_account:string,period_start:date,period_end:date,service_ids:array<string>>",
    )
    log = spark.createDataFrame([(r, "p") for r in ("same", "same", "other", "none", "parse", "two")] + [("two", "q")], "run_id string, package_id string")
    assert {r["run_id"]: r["differs"] for r in lookups.freeze_billing_lookups(requests, log, parsed).collect()} == {
        "same": [], "other": ["account", "period", "provider", "services"], "none": None,
    }
