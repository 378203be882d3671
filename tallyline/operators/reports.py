"""Reconciliation reports: raw and refined reports, exceptions, summaries and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.matching import LINE_KEY

REPORT_COLUMNS = [
    "row_kind", "package_id", "member_path", "first_row_no", "candidate_id",
    "provider", "account", "amount", "status",
]
UNRESOLVED = ("no_match", "multi_match", "billing_only")
SUM_TYPE = "decimal(28,6)"


def report_rows(matches: DataFrame, billing_only: DataFrame) -> DataFrame:
    """Raw report rows plus the month each row belongs to (``period_start``).

    ``matches`` are classified lines carrying their ``period_start``; billing-only rows
    carry the billing record's period.
    """
    lines = matches.select(
        F.lit("line").alias("row_kind"), *LINE_KEY, "candidate_id", "provider", "account",
        F.col("amount").cast("decimal(18,6)").alias("amount"), "status", "period_start",
    )
    extra = billing_only.select(
        F.lit("billing_only").alias("row_kind"),
        F.lit(None).cast("string").alias("package_id"),
        F.lit(None).cast("string").alias("member_path"),
        F.lit(None).cast("bigint").alias("first_row_no"),
        "candidate_id", "provider",
        F.col("supplier_invoice_account").alias("account"),
        F.col("amount").cast("decimal(18,6)").alias("amount"),
        F.lit("billing_only").alias("status"),
        "period_start",
    )
    return lines.unionByName(extra)


def raw_report(rows: DataFrame) -> DataFrame:
    """Every supplier line with its status, plus billing-only records; one row per line."""
    return rows.select(*REPORT_COLUMNS)


def exception_set(raw: DataFrame) -> DataFrame:
    """The unresolved report rows; only these go to investigation."""
    return raw.filter(F.col("status").isin(*UNRESOLVED))


def reconciliation_summary(raw: DataFrame) -> DataFrame:
    """Rows and money per run (package) and status, with run subtotals and a grand total."""
    g = raw.rollup("package_id", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_TYPE).alias("amount"),
        F.grouping("package_id").alias("_gp"),
        F.grouping("status").alias("_gs"),
    )
    keep = (F.col("_gs") == 0) | F.col("package_id").isNotNull() | (F.col("_gp") == 1)
    return g.filter(keep).select(
        "package_id", "status", (F.col("_gs") == 1).alias("is_subtotal"), "rows", "amount"
    )


def invoice_month_summary(rows: DataFrame) -> DataFrame:
    """Per carrier and month: matched lines and money, lines needing review, billing-only rows."""
    month = F.trunc(F.col("period_start"), "month")
    matched = F.col("status") == "auto_matched"
    review = F.col("status").isin("no_match", "multi_match")
    zero = F.lit(0).cast(SUM_TYPE)
    return rows.groupBy("provider", month.alias("month")).agg(
        F.count_if(matched).alias("matched_lines"),
        F.coalesce(F.sum(F.when(matched, F.col("amount"))).cast(SUM_TYPE), zero).alias("matched_amount"),
        F.count_if(review).alias("review_lines"),
        F.coalesce(F.sum(F.when(review, F.col("amount"))).cast(SUM_TYPE), zero).alias("review_amount"),
        F.count_if(F.col("status") == "billing_only").alias("billing_only"),
    )


def carrier_spend_by_month(parsed: DataFrame) -> DataFrame:
    """Invoiced money, line counts and packages per carrier, supplier account and month."""
    return parsed.groupBy("provider", "account", F.trunc(F.col("period_start"), "month").alias("month")).agg(
        F.sum("line_count").cast("bigint").alias("lines"),
        F.coalesce(F.sum("amount").cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE)).alias("amount"),
        F.count_distinct("package_id").alias("packages"),
    )


def usage_amount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per carrier and month.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it aggregates
    map-side like a sum; relative rank error is 1/accuracy.
    """
    base = lines.filter(F.col("amount").isNotNull() & F.col("period_start").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return base.groupBy("provider", F.trunc(F.col("period_start"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q")
    ).select(
        "provider", "month", "lines",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def new_and_ceased_services(lines: DataFrame) -> DataFrame:
    """Services appearing (new) or disappearing (ceased) between consecutive invoiced months."""
    base = lines.filter(
        F.col("account").isNotNull() & F.col("service_id_normalized").isNotNull() & F.col("period_start").isNotNull()
    )
    present = base.select(
        "provider", "account", F.trunc(F.col("period_start"), "month").alias("month"), "service_id_normalized"
    ).distinct()
    months = present.select("provider", "account", "month").distinct()
    w = Window.partitionBy("provider", "account").orderBy("month")
    steps = months.select("provider", "account", "month", F.lag("month").over(w).alias("prev_month")).filter(
        F.col("prev_month").isNotNull()
    )
    keys = ["provider", "account", "month", "service_id_normalized"]
    cur = present.join(steps, ["provider", "account", "month"], "inner")
    prev_as_cur = present.select(
        "provider", "account", F.col("month").alias("prev_month"), "service_id_normalized"
    )
    new = cur.join(prev_as_cur, ["provider", "account", "prev_month", "service_id_normalized"], "left_anti").select(
        *keys, F.lit("new").alias("change")
    )
    prev_in_step = steps.join(prev_as_cur, ["provider", "account", "prev_month"], "inner")
    ceased = prev_in_step.join(present, keys, "left_anti").select(*keys, F.lit("ceased").alias("change"))
    return new.unionByName(ceased)


def refined_report(raw: DataFrame, evidence: DataFrame, reviews: DataFrame | None = None) -> DataFrame:
    """Every raw report row unchanged, plus investigation and human-review columns.

    Evidence and reviews are first reduced to one row per report row, so the left joins
    can never add or drop a raw row.
    """
    ev = evidence.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("evidence_count"), F.bool_or("truncated").alias("evidence_truncated")
    )
    out = raw.join(ev, [raw[k].eqNullSafe(ev[k]) for k in LINE_KEY], "left").select(
        raw["*"], "evidence_count", "evidence_truncated"
    )
    unresolved = F.col("status").isin(*UNRESOLVED)
    investigation = (
        F.when(~unresolved, "not_required")
        .when(F.col("row_kind") == "billing_only", "billing_only")
        .when(F.coalesce(F.col("evidence_count"), F.lit(0)) > 0, "evidence_found")
        .otherwise("no_evidence")
    )
    out = out.select(
        *REPORT_COLUMNS,
        F.coalesce(F.col("evidence_count"), F.lit(0)).cast("bigint").alias("evidence_count"),
        F.coalesce(F.col("evidence_truncated"), F.lit(False)).alias("evidence_truncated"),
        investigation.alias("investigation_status"),
    )
    if reviews is None:
        return out.select(
            "*",
            F.when(F.col("status").isin(*UNRESOLVED), F.lit("pending")).alias("review_status"),
            F.lit(None).cast("string").alias("reviewer"),
            F.lit(None).cast("string").alias("review_note"),
        )
    key = ["row_kind", "package_id", "member_path", "first_row_no", "candidate_id"]
    latest = (
        reviews.groupBy(*key)
        .agg(F.max(F.struct("reviewed_at", "review_status", "reviewer", "review_note")).alias("r"))
    )
    joined = out.join(latest, [out[k].eqNullSafe(latest[k]) for k in key], "left")
    return joined.select(
        out["*"],
        F.coalesce(F.col("r.review_status"), F.when(F.col("status").isin(*UNRESOLVED), F.lit("pending"))).alias("review_status"),
        F.col("r.reviewer").alias("reviewer"),
        F.col("r.review_note").alias("review_note"),
    )


def check_report_preservation(raw: DataFrame, refined: DataFrame) -> DataFrame:
    """Raw rows lost from, added to or changed in the refined report, compared on raw columns.

    A line is the same row by its place in the source, a billing-only row by its record.
    Changed rows are given as they are in the refined report.
    """

    def rows(df: DataFrame, name: str) -> DataFrame:
        record = F.when(F.col("row_kind") == "billing_only", F.col("candidate_id"))
        return df.groupBy(F.struct("row_kind", *LINE_KEY, record.alias("record")).alias("row")).agg(
            F.array_sort(F.collect_list(F.struct(*REPORT_COLUMNS))).alias(name)
        )

    both = rows(raw, "old").join(rows(refined, "new"), "row", "full_outer")
    change = F.when(F.col("new").isNull(), "lost").when(F.col("old").isNull(), "added").when(F.col("new") != F.col("old"), "changed")
    return both.select(change.alias("change"), F.inline(F.coalesce("new", "old"))).where("change is not null")
