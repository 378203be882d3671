"""Invoice lines: one typed line per charge record, with provenance and billing window.

Normalized lines are the hub of the reconciliation side: accounting, matching and the
reports all start from it. It is one projection over the annotated records (a single
scan and a single catalog join), so Catalyst keeps it in one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import (
    MONEY,
    amount_is_valid,
    field,
    month_start,
    normalize_service_id,
    parse_amount,
    parse_date,
)
from tallyline.operators.carriers import telstra_description

LINE_COLUMNS = [
    "package_id", "member_path", "row_no", "provider", "record_type", "account",
    "service_id_raw", "service_id_normalized", "description", "period_start", "period_end",
    "amount", "amount_text",
]


def _f(i: int) -> Column:
    return field(F.col("fields"), i)


def dmy(c: Column) -> Column:
    return parse_date(c, True)


def iso(c: Column) -> Column:
    return parse_date(c, False)


def classify_source_rows(annotated: DataFrame) -> DataFrame:
    """Every physical record labelled charge, reference or suppressed with a reason."""
    return annotated.select("package_id", "member_path", "row_no", "row_class", "reason")


def _window(start: Column, end: Column) -> tuple[Column, Column]:
    both = start.isNotNull() & end.isNotNull()
    return F.when(both, start), F.when(both, end)


def _month(d: Column) -> tuple[Column, Column]:
    return month_start(d), F.last_day(d)


def _prior_month(d: Column) -> tuple[Column, Column]:
    first = F.add_months(month_start(d), -1)
    return first, F.last_day(first)


def line_fields(charges: DataFrame) -> DataFrame:
    """Typed line columns for annotated charge records (any layout), plus line extras."""
    lay = F.col("layout")
    fam = F.col("family")
    tag = F.col("tag")
    svc_fam = fam.isin("rec002", "rec005", "rec006")
    cur = lay == "telstra_current"
    leg = lay == "telstra_legacy"

    account = (
        F.when(lay.isin("aapt", "telstra_current", "telstra_legacy", "vocus", "megaport", "equinix_detail"), _f(0))
        .when(lay == "optus_dat", _f(1))
        .when(lay == "optus_pdf", F.col("page_account"))
    )
    service_raw = (
        F.when(lay == "aapt", F.when(fam != "rec004", _f(1)))
        .when(cur | leg, _f(1))
        .when(lay == "optus_dat", _f(2))
        .when(lay == "optus_pdf", _f(0))
        .when(lay.isin("vocus", "megaport"), _f(2))
        .when(lay == "equinix_detail", _f(3))
    )
    tel_desc, _ = telstra_description(lay, F.col("fields"))
    description = (
        F.when(lay == "aapt", F.when(svc_fam, _f(2)).when(fam == "rec004", _f(1)))
        .when(cur | leg, tel_desc)
        .when(lay == "optus_dat", F.when(tag == "SRVS", _f(3)))
        .when(lay == "optus_pdf", _f(1))
        .when(lay.isin("vocus", "megaport"), _f(3))
        .when(lay == "equinix_detail", _f(4))
    )
    amount_text = (
        F.when(lay == "aapt", F.when(fam == "rec004", _f(4)).otherwise(_f(5)))
        .when(cur, _f(8))
        .when(leg, _f(6))
        .when(lay == "optus_dat", F.when(tag == "SRVS", _f(6)).otherwise(_f(4)))
        .when(lay == "optus_pdf", _f(3))
        .when(lay.isin("vocus", "megaport"), _f(6))
        .when(lay == "equinix_detail", _f(5))
    )
    # Billing window. AAPT, Telstra and Optus PDFs write dd/mm/yyyy dates; the others ISO.
    pdf_period = F.split(_f(2), " - ")
    ranges = [
        (lay == "aapt", F.when(svc_fam, dmy(_f(3))).when(fam == "rec004", dmy(_f(2))),
         F.when(svc_fam, dmy(_f(4))).when(fam == "rec004", dmy(_f(3)))),
        (cur, dmy(_f(6)), dmy(_f(7))),
        (leg, dmy(_f(4)), dmy(_f(5))),
        (lay == "optus_dat", iso(_f(4)), iso(_f(5))),
        (lay == "optus_pdf", dmy(F.get(pdf_period, 0)), dmy(F.get(pdf_period, 1))),
    ]
    month_of = [
        ((lay == "aapt") & (fam == "rec010"), _month(dmy(_f(2)))),
        ((lay == "optus_dat") & (tag == "WUSG"), _month(iso(_f(3)))),
        (lay == "vocus", _month(iso(_f(7)))),
        (lay.isin("megaport", "equinix_detail"), _prior_month(iso(_f(1)))),
    ]
    start = F.lit(None).cast("date")
    end = F.lit(None).cast("date")
    for cond, s, e in reversed(ranges):
        ws, we = _window(s, e)
        start = F.when(cond, ws).otherwise(start)
        end = F.when(cond, we).otherwise(end)
    for cond, (s, e) in reversed(month_of):
        start = F.when(cond, s).otherwise(start)
        end = F.when(cond, e).otherwise(end)

    record_type = (
        F.when(lay == "aapt", fam)
        .when(cur, "current")
        .when(leg, "legacy")
        .when(lay == "optus_dat", tag)
        .when(lay == "optus_pdf", "pdf")
        .otherwise("detail")
    )
    amount = parse_amount(amount_text)
    amount = F.when(lay == "equinix_detail", F.round(amount, 2).cast(MONEY)).otherwise(amount)
    service_norm = F.when((lay == "aapt") & (fam == "rec004"), F.lit("10000")).otherwise(
        normalize_service_id(service_raw)
    )
    return charges.select(
        "package_id", "member_path", "row_no", "provider",
        record_type.alias("record_type"),
        account.alias("account"),
        service_raw.alias("service_id_raw"),
        service_norm.alias("service_id_normalized"),
        description.alias("description"),
        start.alias("period_start"),
        end.alias("period_end"),
        amount.alias("amount"),
        amount_text.alias("amount_text"),
        # extras used by the subsidiary views; dropped from the normalized lines
        "layout", "fields", "record_text",
    )


def normalize_service_ids(lines: DataFrame) -> DataFrame:
    return lines.select("package_id", "member_path", "row_no", "service_id_raw", "service_id_normalized")


def pick_description(lines_x: DataFrame) -> DataFrame:
    """Telstra description from the first populated field in precedence order, and its header."""
    tel = lines_x.filter(F.col("layout").isin("telstra_current", "telstra_legacy"))
    value, source = telstra_description(F.col("layout"), F.col("fields"))
    return tel.select("package_id", "member_path", "row_no", value.alias("description"), source.alias("source_field"))


def derive_billing_window(lines: DataFrame) -> DataFrame:
    return lines.select("package_id", "member_path", "row_no", "period_start", "period_end")


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Amount text to an exact decimal, failing closed: invalid text gives null and valid false."""
    return lines.select(
        "package_id", "member_path", "row_no",
        F.col("amount_text").alias("text"),
        parse_amount(F.col("amount_text")).alias("amount"),
        amount_is_valid(F.col("amount_text")).alias("valid"),
    )


def round_equinix_lines(lines: DataFrame) -> DataFrame:
    """Equinix lines rounded one by one, half away from zero, with each line's residue."""
    eq = lines.filter((F.col("provider") == "Equinix") & amount_is_valid(F.col("amount_text")))
    unrounded = parse_amount(F.col("amount_text"))
    rounded = F.round(unrounded, 2).cast(MONEY)
    return eq.select(
        "package_id", "member_path", "row_no",
        unrounded.alias("unrounded"), rounded.alias("amount"),
        (unrounded - rounded).cast(MONEY).alias("residue"),
    )


def invalid_amount_findings(lines: DataFrame) -> DataFrame:
    """One INVALID_AMOUNT finding per line whose amount text is not a valid decimal."""
    return lines.filter(~amount_is_valid(F.col("amount_text"))).select(
        "package_id", "member_path", "row_no",
        F.lit("INVALID_AMOUNT").alias("code"), F.lit(True).alias("fatal"),
    )
