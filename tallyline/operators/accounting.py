"""Package findings, quarantine, usage aggregation and the row and money accounting.

All per-package facts are aggregations with map-side partial aggregation, so a package
holding a large share of all rows never lands whole in one task; per-member facts come
from the small member catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import amount_is_valid, parse_amount
from tallyline.operators.carriers import UNKNOWN_LAYOUTS, member_catalog
from tallyline.operators.landing import route_packages, unsafe_archive_packages

TOTAL_TYPE = "decimal(24,6)"
# What usage lines of a package share when they are aggregated into one.
USAGE_GROUP = ("service_id_normalized", "period_start", "period_end")

# Every fatal finding code a package can carry.
FATAL_CODES = (
    "AMBIGUOUS_ROUTE", "INVALID_AMOUNT", "MISSING_MEMBER", "NO_SERVICE_LINES",
    "UNKNOWN_LAYOUT", "UNKNOWN_PROVIDER", "UNSAFE_ARCHIVE", "UNSUPPORTED_FORMAT",
)


def _member_line_stats(lines_x: DataFrame) -> DataFrame:
    return lines_x.groupBy("package_id", "member_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~amount_is_valid(F.col("amount_text"))).alias("n_invalid"),
    )


def package_findings(
    records: DataFrame, landed: DataFrame, lines_x: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Fatal findings as rows (package_id, member_path, code); member_path null for package-wide."""
    if catalog is None:
        catalog = member_catalog(records, landed)
    catalog = catalog.join(
        _member_line_stats(lines_x), ["package_id", "member_path"], "left"
    )
    lay = F.col("layout")
    member_codes = F.array_compact(
        F.array(
            F.when(lay == "unsupported", F.lit("UNSUPPORTED_FORMAT")),
            F.when(lay.isin(*UNKNOWN_LAYOUTS), F.lit("UNKNOWN_LAYOUT")),
            F.when((lay == "optus_pdf") & (F.coalesce(F.col("n_lines"), F.lit(0)) == 0), F.lit("NO_SERVICE_LINES")),
            F.when(F.col("n_invalid") > 0, F.lit("INVALID_AMOUNT")),
            F.when(
                (F.col("provider") == "AAPT") & ~F.coalesce(F.col("pkg_has_rec001"), F.lit(False)),
                F.lit("MISSING_MEMBER"),
            ),
        )
    )
    per_member = catalog.select(
        "package_id", F.lit(None).cast("string").alias("member_path"), F.explode(member_codes).alias("code")
    )
    # Routing codes come from the landing listing; packages only seen in records have no provider.
    routed = route_packages(landed).filter(F.col("code").isNotNull()).select(
        "package_id", F.lit(None).cast("string").alias("member_path"), "code"
    )
    unlisted = (
        catalog.filter(F.col("provider").isNull())
        .select("package_id", F.lit(None).cast("string").alias("member_path"), F.lit("UNKNOWN_PROVIDER").alias("code"))
    )
    unsafe = unsafe_archive_packages(landed).select(
        "package_id", F.lit(None).cast("string").alias("member_path"), "code"
    )
    return per_member.unionByName(routed).unionByName(unlisted).unionByName(unsafe).distinct()


def quarantine_packages(
    records: DataFrame, landed: DataFrame, lines_x: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Every package with its sorted fatal codes; any code withholds the whole package."""
    if catalog is None:
        catalog = member_catalog(records, landed)
    # every package appears in the catalog: it lists landed members and members with records
    packages = catalog.select("package_id").distinct()
    codes = (
        package_findings(records, landed, lines_x, catalog)
        .select("package_id", "code").distinct()
        .groupBy("package_id").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    )
    out = packages.join(codes, "package_id", "left")
    codes_col = F.coalesce(F.col("codes"), F.array().cast("array<string>"))
    return out.select("package_id", codes_col.alias("codes"), (F.size(codes_col) > 0).alias("quarantined"))


def run_findings(quarantine: DataFrame, totals: DataFrame) -> DataFrame:
    """(package_id, code, fatal): why packages are withheld, and warnings that withhold nothing.

    The one warning is a header total that differs from the sum of the package's lines.
    """
    fatal = quarantine.select("package_id", F.explode("codes").alias("code"), F.lit(True).alias("fatal"))
    differs = totals.where("header_difference <> 0")
    return fatal.union(differs.select("package_id", F.lit("HEADER_TOTAL_DIFFERS").alias("code"), F.lit(False).alias("fatal")))


def clean_packages(quarantine: DataFrame) -> DataFrame:
    return quarantine.filter(~F.col("quarantined")).select("package_id")


def aggregate_usage_by_rule(lines: DataFrame) -> DataFrame:
    """Collapse AAPT rec010 usage lines per package, service and window; others pass through.

    Output lines keep provider and account of their first source line (lowest
    member_path, then row_no). Amount sums are exact decimals.
    """
    usage = (F.col("provider") == "AAPT") & (F.col("record_type") == "rec010")
    keys = ["package_id", "service_id_normalized", "period_start", "period_end"]
    grouped = (
        lines.filter(usage)
        .groupBy(*keys)
        .agg(
            F.min(F.struct("member_path", "row_no", "provider", "account")).alias("first"),
            F.count(F.lit(1)).alias("line_count"),
            F.sum("amount").cast("decimal(18,6)").alias("amount"),
        )
        .select(
            "package_id", F.col("first.member_path").alias("member_path"),
            F.col("first.row_no").alias("first_row_no"),
            F.col("first.provider").alias("provider"), F.col("first.account").alias("account"),
            F.lit("rec010").alias("record_type"), "service_id_normalized", "period_start", "period_end",
            "line_count", "amount", F.lit(True).alias("is_aggregate"),
        )
    )
    passthrough = lines.filter(~F.coalesce(usage, F.lit(False))).select(
        "package_id", "member_path", F.col("row_no").alias("first_row_no"), "provider", "account",
        "record_type", "service_id_normalized", "period_start", "period_end",
        F.lit(1).cast("bigint").alias("line_count"), "amount", F.lit(False).alias("is_aggregate"),
    )
    return grouped.unionByName(passthrough)


def usage_lineage(lines: DataFrame, aggregated: DataFrame) -> DataFrame:
    """Source line to output row: which aggregated row each rec010 line went into."""
    usage = lines.filter((F.col("provider") == "AAPT") & (F.col("record_type") == "rec010"))
    groups = aggregated.filter("is_aggregate").select(
        "package_id", "service_id_normalized", "period_start", "period_end",
        F.col("member_path").alias("output_member_path"), "first_row_no",
    )
    keys = ["package_id", "service_id_normalized", "period_start", "period_end"]
    cond = [usage[k].eqNullSafe(groups[k]) for k in keys]
    return usage.join(groups, cond, "inner").select(
        usage["package_id"], usage["member_path"], usage["row_no"],
        groups["output_member_path"], groups["first_row_no"],
    )


def row_accounting(annotated: DataFrame, lines: DataFrame) -> DataFrame:
    """Per package: records by class, aggregation in and out, passthrough and the balance check."""
    counts = annotated.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("row_class") == "charge").alias("charge"),
        F.count_if(F.col("row_class") == "reference").alias("reference"),
        F.count_if(F.col("row_class") == "suppressed").alias("suppressed"),
    )
    # counted from the lines themselves, so that a lost line unbalances its package
    usage = F.coalesce((F.col("provider") == "AAPT") & (F.col("record_type") == "rec010"), F.lit(False))
    agg = (
        lines.withColumn("usage", usage)
        .groupBy("package_id", "usage", *[F.when(F.col("usage"), F.col(c)).alias(c) for c in USAGE_GROUP])
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("package_id")
        .agg(
            F.sum(F.when(F.col("usage"), F.col("n"))).alias("aggregation_in"),
            F.count_if("usage").alias("aggregation_out"),
            F.sum(F.when(~F.col("usage"), F.col("n"))).alias("passthrough"),
        )
    )
    out = counts.join(agg, "package_id", "left").fillna(0, ["aggregation_in", "aggregation_out", "passthrough"])
    passthrough = F.col("passthrough")
    return out.select(
        "package_id", "raw", "charge", "reference", "suppressed",
        F.col("aggregation_in").cast("bigint").alias("aggregation_in"),
        F.col("aggregation_out").cast("bigint").alias("aggregation_out"),
        passthrough.alias("passthrough"),
        (passthrough + F.col("aggregation_out")).cast("bigint").alias("final"),
        (
            (F.col("raw") == F.col("charge") + F.col("reference") + F.col("suppressed"))
            & (F.col("charge") == passthrough + F.col("aggregation_in"))
        ).alias("balanced"),
    )


def header_totals(annotated: DataFrame) -> DataFrame:
    """The carrier's own invoice total per package: AAPT rec001 InvoiceTotal or Optus PDF Total Due."""
    aapt_total = F.when(
        (F.col("layout") == "aapt") & (F.col("family") == "rec001") & (F.col("row_no") > 0),
        F.get(F.col("fields"), 3),
    )
    optus_total = F.when(
        (F.col("layout") == "optus_pdf") & (F.col("page_no") == 1) & F.col("record_text").startswith("Total Due"),
        F.regexp_replace(F.regexp_replace(F.col("record_text"), "^Total Due", ""), "[$,]", ""),
    )
    text = F.coalesce(aapt_total, optus_total)
    return (
        annotated.filter(text.isNotNull())
        .groupBy("package_id")
        .agg(F.min(F.struct("member_path", "row_no", parse_amount(text).alias("v"))).alias("h"))
        .select("package_id", F.col("h.v").cast(TOTAL_TYPE).alias("header_total"))
    )


def financial_totals(annotated: DataFrame, lines: DataFrame) -> DataFrame:
    """Input against output money per package; the header total is reported, not enforced.

    The output total is the sum after usage aggregation, computed as if no package were
    quarantined, exactly like the row accounting.
    """
    aggregated = aggregate_usage_by_rule(lines)
    inputs = lines.groupBy("package_id").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("input_total"),
        F.count_if(~amount_is_valid(F.col("amount_text"))).alias("invalid_count"),
    )
    outputs = aggregated.groupBy("package_id").agg(F.sum("amount").cast(TOTAL_TYPE).alias("output_total"))
    out = inputs.join(outputs, "package_id", "left").join(header_totals(annotated), "package_id", "left")
    zero = F.lit(0).cast(TOTAL_TYPE)
    inp = F.coalesce(F.col("input_total"), zero)
    outp = F.coalesce(F.col("output_total"), zero)
    return out.select(
        "package_id", inp.alias("input_total"), "invalid_count", outp.alias("output_total"),
        (inp == outp).alias("balanced"), "header_total",
        (F.col("header_total") - inp).cast(TOTAL_TYPE).alias("header_difference"),
    )


def duplicate_charges(annotated: DataFrame) -> DataFrame:
    """Identical charge records within a member: kept as separate lines, listed for review."""
    return (
        annotated.filter(F.col("row_class") == "charge")
        .groupBy("package_id", "member_path", "record_text")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.array_sort(F.collect_list("row_no")).alias("row_nos"))
        .filter(F.col("occurrences") >= 2)
    )


def parse_invoice_packages(lines: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Aggregated invoice lines of every clean package, with provider and account."""
    clean = lines.join(clean_packages(quarantine), "package_id", "left_semi")
    return aggregate_usage_by_rule(clean).select(
        "package_id", "member_path", "first_row_no", "provider", "account", "record_type",
        "service_id_normalized", "period_start", "period_end", "line_count", "amount",
    )


__all__ = [
    "FATAL_CODES", "package_findings", "quarantine_packages", "run_findings", "clean_packages",
    "aggregate_usage_by_rule", "usage_lineage", "row_accounting", "header_totals",
    "financial_totals", "duplicate_charges", "parse_invoice_packages",
]
