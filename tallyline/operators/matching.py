"""Matching invoice lines to billing records.

The retrieval rule is an equi-join on (provider, supplier invoice account, normalized
service id) with an inclusive period-overlap residual. To keep a hot key (one account
with a long history, or the account-level service ``10000``) from becoming one huge
join partition, both sides are also keyed by calendar month: each side is exploded over
the months its period covers (bounded by the period length, usually one to three
months) and a pair is emitted only in the first month both periods share, so no pair is
produced twice and no dedup shuffle is needed. Adaptive execution still splits any
skewed partition that remains.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import canonical_carrier, normalize_service_id
from tallyline.plans.running import running_total

LINE_KEY = ["package_id", "member_path", "first_row_no"]
RULE_ID = "service_account_period"
EVIDENCE_LIMIT = 20
EVIDENCE_WINDOW = ["provider", "account", "period_start", "period_end"]

BILLING_COLUMNS = {
    "candidate_id": "string",
    "provider": "string",
    "supplier_invoice_account": "string",
    "service_provider_account": "string",
    "metadata_account": "string",
    "customer_billing_account": "string",
    "customer_service_id": "string",
    "supplier_service_id": "string",
    "period_start": "date",
    "period_end": "date",
    "amount": "decimal(18,2)",
    "status": "string",
}


@dataclass(frozen=True)
class BillingMapping:
    """How one environment's billing columns map to the canonical billing schema.

    ``columns`` maps canonical name to physical column name; unmapped names are taken
    as-is. ``version`` is recorded with every lookup so a response can be checked
    against the mapping it was produced under.
    """

    version: str = "1"
    columns: dict[str, str] = field(default_factory=dict)

    def physical(self, name: str) -> str:
        return self.columns.get(name, name)


def check_billing_schema(billing: DataFrame, mapping: BillingMapping) -> None:
    """Raise when a mapped column is missing or has a different type than declared."""
    types = {f.name: f.dataType.simpleString() for f in billing.schema.fields}
    problems = []
    for name, expected in BILLING_COLUMNS.items():
        phys = mapping.physical(name)
        if phys not in types:
            problems.append(f"{name}: column {phys!r} missing")
        elif types[phys] != expected:
            problems.append(f"{name}: column {phys!r} is {types[phys]}, expected {expected}")
    if problems:
        raise ValueError("billing source does not match mapping version " + mapping.version + ": " + "; ".join(problems))


def read_billing(billing: DataFrame, mapping: BillingMapping | None = None) -> DataFrame:
    """Billing records in the canonical schema; typed accounts stay apart, none is dropped."""
    mapping = mapping or BillingMapping()
    check_billing_schema(billing, mapping)

    def c(name: str) -> Column:
        return F.col(mapping.physical(name))

    return billing.select(
        c("candidate_id").alias("candidate_id"),
        canonical_carrier(c("provider")).alias("provider"),
        c("supplier_invoice_account").alias("supplier_invoice_account"),
        c("service_provider_account").alias("service_provider_account"),
        c("metadata_account").alias("metadata_account"),
        c("customer_billing_account").alias("customer_billing_account"),
        c("customer_service_id").alias("customer_service_id"),
        normalize_service_id(c("supplier_service_id")).alias("supplier_service_id_normalized"),
        c("period_start").alias("period_start"),
        c("period_end").alias("period_end"),
        c("amount").alias("amount"),
        c("status").alias("status"),
    )


def covered_months(start: Column, end: Column) -> Column:
    lo = F.trunc(F.least(start, end), "month")
    hi = F.trunc(F.greatest(start, end), "month")
    return F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))


def overlaps(l_start: Column, l_end: Column, b_start: Column, b_end: Column) -> Column:
    return (b_start <= l_end) & (b_end >= l_start)


def first_shared_month(l_start: Column, l_end: Column, b_start: Column, b_end: Column) -> Column:
    return F.greatest(
        F.trunc(F.least(l_start, l_end), "month"), F.trunc(F.least(b_start, b_end), "month")
    )


def _bucketed_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    ok = F.lit(True)
    for k in keys + ["period_start", "period_end"]:
        ok = ok & F.col(k).isNotNull()
    return lines.filter(ok).select("*", F.explode(covered_months(F.col("period_start"), F.col("period_end"))).alias("_month"))


def _bucketed_billing(billing: DataFrame, keys: list[str]) -> DataFrame:
    ok = F.lit(True)
    for k in keys + ["period_start", "period_end"]:
        ok = ok & F.col(k).isNotNull()
    return billing.filter(ok).select("*", F.explode(covered_months(F.col("period_start"), F.col("period_end"))).alias("_month"))


def retrieve_candidates(lines: DataFrame, billing: DataFrame) -> DataFrame:
    """(line, candidate) pairs under the retrieval rule; lines without candidates give none.

    ``billing`` is the canonical frame from ``read_billing``. Extra candidate columns
    (customer_service_id, amount) are kept for the views built on the pairs.
    """
    lb = _bucketed_lines(
        lines.select(*LINE_KEY, "provider", "account", "service_id_normalized", "period_start", "period_end"),
        ["provider", "account", "service_id_normalized"],
    ).select(
        *LINE_KEY,
        F.col("provider").alias("_p"), F.col("account").alias("_a"), F.col("service_id_normalized").alias("_s"),
        F.col("period_start").alias("l_start"), F.col("period_end").alias("l_end"), "_month",
    )
    bb = _bucketed_billing(
        billing.select(
            "candidate_id", "provider", "supplier_invoice_account", "supplier_service_id_normalized",
            "customer_service_id", "period_start", "period_end", "amount",
        ),
        ["provider", "supplier_invoice_account", "supplier_service_id_normalized"],
    ).select(
        "candidate_id", "customer_service_id", F.col("amount").alias("billed_amount"),
        F.col("provider").alias("_p"), F.col("supplier_invoice_account").alias("_a"),
        F.col("supplier_service_id_normalized").alias("_s"),
        F.col("period_start").alias("b_start"), F.col("period_end").alias("b_end"), "_month",
    )
    pairs = lb.join(bb, ["_p", "_a", "_s", "_month"], "inner").filter(
        overlaps(F.col("l_start"), F.col("l_end"), F.col("b_start"), F.col("b_end"))
        & (F.col("_month") == first_shared_month(F.col("l_start"), F.col("l_end"), F.col("b_start"), F.col("b_end")))
    )
    return pairs.select(*LINE_KEY, "candidate_id", "customer_service_id", "billed_amount")


def associate_lines(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every line with its rule, sorted distinct candidate ids and their count (ties all kept)."""
    per_line = pairs.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("candidate_id")).alias("candidate_ids"))
    out = lines.select(*LINE_KEY).join(per_line, LINE_KEY, "left")
    ids = F.coalesce(F.col("candidate_ids"), F.array().cast("array<string>"))
    return out.select(
        *LINE_KEY, F.lit(RULE_ID).alias("rule_id"), ids.alias("candidate_ids"),
        F.size(ids).cast("bigint").alias("candidate_count"),
    )


def classify_matches(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per line: auto_matched with exactly one candidate, no_match, or multi_match."""
    per_line = pairs.groupBy(*LINE_KEY).agg(
        F.count_distinct("candidate_id").alias("n"), F.min("candidate_id").alias("only")
    )
    out = lines.select(*LINE_KEY, "provider", "account", "amount").join(per_line, LINE_KEY, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    status = F.when(n == 0, "no_match").when(n >= 2, "multi_match").otherwise("auto_matched")
    return out.select(
        *LINE_KEY, "provider", "account", "amount", status.alias("status"),
        F.when(n == 1, F.col("only")).alias("candidate_id"),
    )


def flag_one_to_many(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Equinix lines whose candidates carry two or more customer services: review only."""
    eq = lines.filter(F.col("provider") == "Equinix").select(*LINE_KEY)
    services = (
        pairs.join(eq, LINE_KEY, "left_semi")
        .filter(F.col("customer_service_id").isNotNull())
        .groupBy(*LINE_KEY)
        .agg(F.array_sort(F.collect_set("customer_service_id")).alias("customer_service_ids"))
    )
    return services.filter(F.size("customer_service_ids") >= 2).select(
        *LINE_KEY, "customer_service_ids", F.lit(True).alias("review_only")
    )


def billing_in_scope(lines: DataFrame, billing: DataFrame) -> DataFrame:
    """Billing records sharing provider and account with some line whose window overlaps."""
    windows = _bucketed_lines(
        lines.select("provider", "account", "period_start", "period_end").distinct(),
        ["provider", "account"],
    ).select(
        F.col("provider").alias("_p"), F.col("account").alias("_a"),
        F.col("period_start").alias("l_start"), F.col("period_end").alias("l_end"), "_month",
    )
    bb = _bucketed_billing(billing, ["provider", "supplier_invoice_account"]).select(
        "*", F.col("provider").alias("_p"), F.col("supplier_invoice_account").alias("_a"),
    )
    cond = (
        (bb["_p"] == windows["_p"]) & (bb["_a"] == windows["_a"]) & (bb["_month"] == windows["_month"])
        & overlaps(windows["l_start"], windows["l_end"], bb["period_start"], bb["period_end"])
    )
    hits = bb.join(windows, cond, "left_semi")
    return hits.drop("_p", "_a", "_month").dropDuplicates(["candidate_id"])


def billing_only_records(lines: DataFrame, billing: DataFrame, pairs: DataFrame) -> DataFrame:
    """In-scope billing records that no invoice line reached."""
    scoped = billing_in_scope(lines, billing)
    return scoped.join(pairs.select("candidate_id"), "candidate_id", "left_anti").select(
        "candidate_id", "provider", "supplier_invoice_account", "customer_service_id",
        "period_start", "period_end", "amount",
    )


def build_lookup_keys(lines: DataFrame) -> DataFrame:
    """The frozen lookup request: distinct service ids and line count per provider, account, window."""
    keys = ["provider", "account", "period_start", "period_end"]
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return lines.filter(ok).groupBy(*keys).agg(
        F.array_sort(F.collect_set("service_id_normalized")).alias("service_ids"),
        F.count(F.lit(1)).alias("line_count"),
    )


def amount_variance(matches: DataFrame, billing: DataFrame) -> DataFrame:
    """Invoiced minus billed amount of each auto-matched line; informational only."""
    auto = matches.filter((F.col("status") == "auto_matched") & F.col("amount").isNotNull())
    b = billing.select("candidate_id", F.col("amount").alias("billed_amount"))
    out = auto.join(b, "candidate_id", "inner")
    return out.select(
        *LINE_KEY, "candidate_id", F.col("amount").alias("invoice_amount"), "billed_amount",
        (F.col("amount") - F.col("billed_amount")).cast("decimal(20,6)").alias("variance"),
    )


def unbilled_services(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Charged services none of whose lines reaches a billing record, with months and money."""
    service = ["provider", "account", "service_id_normalized"]
    reached = lines.select(*LINE_KEY, *service).join(pairs.select(*LINE_KEY), LINE_KEY, "left_semi").select(*service)
    charged = lines.filter(F.col("account").isNotNull() & F.col("service_id_normalized").isNotNull())
    month = F.trunc("period_start", "month")
    return charged.join(reached.distinct(), service, "left_anti").groupBy(*service).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(24,6)").alias("amount"),
        F.count_distinct(month).alias("months"), F.min(month).alias("first_month"), F.max(month).alias("last_month"),
    )


def evidence_by_window(exception_lines: DataFrame, billing: DataFrame) -> DataFrame:
    """(window, candidate_id): the billing records of the account that overlap each window of the lines.

    Lines of one account and window share their evidence, so it is gathered per window.
    """
    lb = _bucketed_lines(exception_lines.select(*EVIDENCE_WINDOW).distinct(), ["provider", "account"]).select(
        F.col("provider").alias("_p"), F.col("account").alias("_a"),
        F.col("period_start").alias("l_start"), F.col("period_end").alias("l_end"), "_month",
    )
    bb = _bucketed_billing(
        billing.select("candidate_id", "provider", "supplier_invoice_account", "period_start", "period_end"),
        ["provider", "supplier_invoice_account"],
    ).select(
        "candidate_id", F.col("provider").alias("_p"), F.col("supplier_invoice_account").alias("_a"),
        F.col("period_start").alias("b_start"), F.col("period_end").alias("b_end"), "_month",
    )
    return lb.join(bb, ["_p", "_a", "_month"], "inner").filter(
        overlaps(F.col("l_start"), F.col("l_end"), F.col("b_start"), F.col("b_end"))
        & (F.col("_month") == first_shared_month(F.col("l_start"), F.col("l_end"), F.col("b_start"), F.col("b_end")))
    ).select(
        F.col("_p").alias("provider"), F.col("_a").alias("account"),
        F.col("l_start").alias("period_start"), F.col("l_end").alias("period_end"), "candidate_id",
    )


def exception_evidence(exception_lines: DataFrame, billing: DataFrame, limit: int = EVIDENCE_LIMIT) -> DataFrame:
    """Bounded billing evidence per unresolved line: the first ``limit`` records by candidate id.

    Evidence shares provider and supplier invoice account with the line and overlaps its
    window, whatever its service. The cap is the feature (an investigation budget); the
    per-line total is counted exactly to set ``truncated``.
    """
    pairs = evidence_by_window(exception_lines, billing)
    totals = pairs.groupBy(*EVIDENCE_WINDOW).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*EVIDENCE_WINDOW).orderBy("candidate_id")
    top = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return exception_lines.select(*LINE_KEY, *EVIDENCE_WINDOW).join(top.join(totals, EVIDENCE_WINDOW), EVIDENCE_WINDOW).select(
        *LINE_KEY, "candidate_id", F.col("rank").cast("int").alias("rank"), (F.col("_n") > limit).alias("truncated"),
    )


def budget_investigations(exception_lines: DataFrame, billing: DataFrame, budget: int, limit: int = EVIDENCE_LIMIT) -> DataFrame:
    """How many evidence records each unresolved line is granted out of one ``budget`` for all.

    A line wants all that is ``available``, up to ``limit``. Lines are served by absolute amount,
    the largest first and unknown ones last, until the budget is spent; ``cut`` marks those that
    got less than there is.
    """
    counts = evidence_by_window(exception_lines, billing).groupBy(*EVIDENCE_WINDOW).agg(F.count(F.lit(1)).alias("available"))
    lines = exception_lines.select(*LINE_KEY, *EVIDENCE_WINDOW, F.abs("amount").alias("cost")).join(counts, EVIDENCE_WINDOW, "left")
    lines = lines.select(*LINE_KEY, "cost", F.coalesce("available", F.lit(0)).alias("available")).withColumn("wanted", F.least("available", F.lit(limit)))
    served = running_total(lines, "wanted", [F.desc_nulls_last("cost"), *map(F.asc, LINE_KEY)], "spent")
    granted = F.greatest(F.least("wanted", F.lit(budget) - (F.col("spent") - F.col("wanted"))), F.lit(0)).cast("bigint")
    return served.select(*LINE_KEY, "available", granted.alias("granted"), (granted < F.col("available")).alias("cut"))


# DuckDB statement of read_billing over the billing_records table, used to test the job.
READ_BILLING_SQL = r"""
SELECT candidate_id,
       CASE upper(trim(provider)) WHEN 'AAPT' THEN 'AAPT' WHEN 'TELSTRA' THEN 'Telstra' WHEN 'OPTUS' THEN 'Optus'
            WHEN 'VOCUS' THEN 'Vocus' WHEN 'MEGAPORT' THEN 'Megaport' WHEN 'EQUINIX' THEN 'Equinix' END AS provider,
       supplier_invoice_account, service_provider_account, metadata_account, customer_billing_account,
       customer_service_id,
       CASE WHEN trim(supplier_service_id) = '' THEN NULL
            WHEN regexp_matches(trim(supplier_service_id), '^0+$') THEN '0'
            ELSE ltrim(trim(supplier_service_id), '0') END AS supplier_service_id_normalized,
       period_start, period_end, amount, status
FROM billing_records
"""
