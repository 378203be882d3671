"""Carrier layouts: route every physical record to its layout and split it into fields.

``carrier_records`` holds one row per physical record of a decoded invoice member, and
``landed_files`` says which carrier folder each package landed in. A small *member
catalog* (one row per member) decides the layout of each member from its provider, its
landed media type and its header record; the large record table then needs a single join
to that catalog and one projection to become typed rows. No step collects a member or a
package into one task: the catalog join is an ordinary (or broadcast, when AQE sees it is
small) equi-join, and the only per-package facts are aggregated from the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import (
    canonical_carrier,
    field,
    parse_date,
    populated,
    split_csv,
    strip,
)

# Header lines of the known CSV and sheet layouts, exactly as the carriers write them.
TELSTRA_CURRENT_HEADER = (
    "Account,Service,CALL_TYPE,Number Description 1,Number Description 2,"
    "Service Description 2,Start,End,Amount"
)
TELSTRA_LEGACY_HEADER = "Account,Service,Description,Charge Description,Start,End,Amount"
VOCUS_HEADER = "Account,CN Label,Service,Description,Charge From,Charge To,Amount,Invoice Date"
MEGAPORT_HEADER = "Account,Invoice Date,Service,Description,From,To,Amount"
EQUINIX_HEADER = "Account\tInvoice Date\tSite\tService\tDescription\tAmount"

# AAPT record families: rec001 is the invoice header record, the others carry charges.
AAPT_FAMILIES = ("rec001", "rec002", "rec004", "rec005", "rec006", "rec010")

# Layouts whose row 0 is a header record.
_HEADED = (
    "aapt", "aapt_other", "telstra_current", "telstra_legacy", "telstra_unknown",
    "vocus", "vocus_unknown", "megaport", "megaport_unknown",
    "equinix_detail", "equinix_unknown", "equinix_other",
)
_CSV_LAYOUTS = (
    "aapt", "aapt_other", "telstra_current", "telstra_legacy", "telstra_unknown",
    "vocus", "vocus_unknown", "megaport", "megaport_unknown",
)
_TAB_LAYOUTS = ("equinix_detail", "equinix_unknown", "equinix_other", "equinix_summary")

# Member layouts that are not recognized: an unknown header, sheet or member name.
UNKNOWN_LAYOUTS = (
    "telstra_unknown", "vocus_unknown", "megaport_unknown", "equinix_unknown", "equinix_other",
    "aapt_other", "optus_other",
)

# How the page-1 line that names a PDF invoice's account begins.
PDF_ACCOUNT = "Account Number"
PDF_PERIOD = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} - [0-9]{2}/[0-9]{2}/[0-9]{4}$"


def package_providers(landed: DataFrame) -> DataFrame:
    """One row per package: its carrier, or null when the folder names no carrier.

    A package whose rows name different folders has no single provider.
    """
    return (
        landed.groupBy("package_id")
        .agg(
            F.count_distinct(F.lower(strip(F.col("provider_folder")))).alias("folders"),
            F.min(canonical_carrier(F.col("provider_folder"))).alias("carrier"),
            F.count_if(canonical_carrier(F.col("provider_folder")).isNull()).alias("unknown_rows"),
        )
        .select(
            "package_id",
            F.when((F.col("folders") == 1) & (F.col("unknown_rows") == 0), F.col("carrier")).alias("provider"),
            (F.col("folders") > 1).alias("mixed_folders"),
        )
    )


def member_catalog(records: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per (package_id, member_path) with provider, media type and layout.

    ``page_account`` is the account that page 1 of an Optus PDF names, null when its lines differ.
    """
    landed_members = landed.groupBy("package_id", "member_path").agg(
        F.min_by("media_type", "file_id").alias("media_type")
    )
    first = F.col("row_no") == 0
    names_account = (F.col("page_no") == 1) & F.col("record_text").startswith(PDF_ACCOUNT)
    account = F.when(names_account, strip(F.substring("record_text", len(PDF_ACCOUNT) + 1, 2**31 - 1)))
    headers = (
        records.filter(first | names_account)
        .groupBy("package_id", "member_path")
        .agg(
            F.min(F.when(first, F.col("record_text"))).alias("header"),
            F.min(F.when(first, F.col("sheet"))).alias("sheet"),
            F.bool_or(first).alias("in_records"),
            F.when(F.min(account) == F.max(account), F.min(account)).alias("page_account"),
        )
    )
    members = landed_members.join(headers, ["package_id", "member_path"], "full_outer")
    members = members.join(package_providers(landed), "package_id", "left")

    provider = F.col("provider")
    media = F.lower(F.col("media_type"))
    path = F.lower(F.col("member_path"))
    header = F.col("header")
    family = F.regexp_extract(F.col("member_path"), r"^(rec[0-9]{3})_", 1)
    layout = (
        F.when(provider.isNull(), "no_provider")
        .when(media == "xls", "unsupported")
        .when((media == "pdf") & (provider != "Optus"), "unsupported")
        .when(provider == "AAPT", F.when(family.isin(*AAPT_FAMILIES), "aapt").otherwise("aapt_other"))
        .when(
            provider == "Telstra",
            F.when(header == TELSTRA_CURRENT_HEADER, "telstra_current")
            .when(header == TELSTRA_LEGACY_HEADER, "telstra_legacy")
            .otherwise("telstra_unknown"),
        )
        .when(
            provider == "Optus",
            F.when(path.endswith(".dat"), "optus_dat")
            .when(path.endswith(".pdf"), "optus_pdf")
            .otherwise("optus_other"),
        )
        .when(provider == "Vocus", F.when(header == VOCUS_HEADER, "vocus").otherwise("vocus_unknown"))
        .when(provider == "Megaport", F.when(header == MEGAPORT_HEADER, "megaport").otherwise("megaport_unknown"))
        .when(
            provider == "Equinix",
            F.when(media != "xlsx", "unsupported")
            .when(
                F.col("sheet") == "Detail",
                F.when(header == EQUINIX_HEADER, "equinix_detail").otherwise("equinix_unknown"),
            )
            .when(F.col("sheet") == "Summary", "equinix_summary")
            .otherwise("equinix_other"),
        )
    )
    members = members.select(
        "package_id", "member_path", "media_type", "provider", "mixed_folders",
        F.coalesce(F.col("in_records"), F.lit(False)).alias("in_records"),
        layout.alias("layout"),
        F.when(provider == "AAPT", F.nullif(family, F.lit(""))).alias("family"),
        F.when(layout == "optus_pdf", F.col("page_account")).alias("page_account"),
    )
    pkg = Window.partitionBy("package_id")
    return members.select(
        "*",
        F.max((F.col("family") == "rec001") & F.col("in_records")).over(pkg).alias("pkg_has_rec001"),
        F.max((F.col("layout") == "unsupported")).over(pkg).alias("pkg_has_unsupported"),
        F.max((F.col("layout") == "equinix_unknown")).over(pkg).alias("pkg_has_bad_detail"),
        F.max(F.col("layout") == "optus_pdf").over(pkg).alias("pkg_has_pdf"),
        F.max(F.col("layout") == "optus_dat").over(pkg).alias("pkg_has_dat"),
    )


def annotate_records(records: DataFrame, landed: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Every carrier record with its member's layout, its split fields and its row class.

    Adds ``provider``, ``layout``, ``family``, ``fields`` (array of field texts), ``tag``
    (Optus record tag), ``row_class`` (charge, reference or suppressed) and ``reason``.
    """
    if catalog is None:
        catalog = member_catalog(records, landed)
    r = records.join(catalog, ["package_id", "member_path"], "left")
    layout = F.coalesce(F.col("layout"), F.lit("no_provider"))
    text = F.col("record_text")
    fields = (
        F.when(layout.isin(*_CSV_LAYOUTS), split_csv(text))
        .when(layout == "optus_dat", F.split(text, r"\|", -1))
        .when(layout == "optus_pdf", F.split(text, " {2,}", -1))
        .when(layout.isin(*_TAB_LAYOUTS), F.split(text, "\t", -1))
    )
    r = r.select(
        "package_id", "member_path", "sheet", "page_no", "row_no", "record_text",
        "provider", "media_type", layout.alias("layout"), "family", "page_account",
        "pkg_has_rec001", "pkg_has_unsupported", "pkg_has_bad_detail", "pkg_has_pdf", "pkg_has_dat",
        fields.alias("fields"),
    )
    tag = F.when(F.col("layout") == "optus_dat", field(F.col("fields"), 0))
    is_service_line = F.coalesce(
        (F.col("layout") == "optus_pdf")
        & (F.col("page_no") >= 2)
        & (F.size("fields") == 4)
        & field(F.col("fields"), 2).rlike(PDF_PERIOD),
        F.lit(False),
    )
    # CSV and sheet members start with a header whatever becomes of their other rows
    paged = F.lower(F.col("member_path")).rlike(r"\.(dat|pdf)$") | F.coalesce(F.lower(F.col("media_type")) == "pdf", F.lit(False))
    headed = F.col("layout").isin(*_HEADED) | (F.col("layout").isin("no_provider", "unsupported") & ~paged)
    header_row = (F.col("row_no") == 0) & headed
    eq_blocked = F.coalesce(F.col("pkg_has_unsupported"), F.lit(False)) | F.coalesce(
        F.col("pkg_has_bad_detail"), F.lit(False)
    )
    cls = (
        F.when(header_row, _cls("reference"))
        .when(F.col("layout") == "no_provider", _cls("suppressed", "UNKNOWN_PROVIDER"))
        .when(F.col("layout") == "unsupported", _cls("suppressed", "UNSUPPORTED_FORMAT"))
        .when(F.col("layout") == "equinix_summary", _cls("reference"))
        .when(
            F.col("layout") == "aapt",
            F.when(F.col("family") == "rec001", _cls("reference"))
            .otherwise(_cls("charge")),
        )
        .when(
            F.col("layout") == "optus_dat",
            F.when(tag.isin("HDR", "TRL"), _cls("reference"))
            .when(tag.isin("SRVS", "WUSG"), _cls("charge"))
            .otherwise(_cls("suppressed", "UNSUPPORTED_ROW")),
        )
        .when(
            F.col("layout") == "optus_pdf",
            F.when(F.col("page_no") == 1, _cls("reference"))
            .when(is_service_line, _cls("charge"))
            .otherwise(_cls("suppressed", "UNSUPPORTED_ROW")),
        )
        .when(
            F.col("layout").isin("telstra_current", "telstra_legacy", "vocus", "megaport"),
            _cls("charge"),
        )
        .when(
            F.col("layout") == "equinix_detail",
            F.when(~eq_blocked, _cls("charge"))
            .when(F.coalesce(F.col("pkg_has_unsupported"), F.lit(False)), _cls("suppressed", "UNSUPPORTED_FORMAT"))
            .otherwise(_cls("suppressed", "UNKNOWN_LAYOUT")),
        )
        .when(F.col("layout").isin(*UNKNOWN_LAYOUTS), _cls("suppressed", "UNKNOWN_LAYOUT"))
        .otherwise(_cls("suppressed", "UNSUPPORTED_ROW"))
    )
    return r.select(
        "*",
        tag.alias("tag"),
        is_service_line.alias("is_service_line"),
        cls.getField("c").alias("row_class"),
        cls.getField("r").alias("reason"),
    )


def _cls(row_class: str, reason: str | None = None) -> Column:
    return F.struct(F.lit(row_class).alias("c"), F.lit(reason).cast("string").alias("r"))


def _f(i: int) -> Column:
    return field(F.col("fields"), i)


def _data_rows(annotated: DataFrame, *layouts: str) -> DataFrame:
    return annotated.filter(F.col("layout").isin(*layouts) & (F.col("row_no") > 0))


def ingest_aapt(annotated: DataFrame) -> DataFrame:
    """AAPT record-family rows with named text fields and the package's rec001 flag."""
    fam = F.col("family")
    svc_fam = fam.isin("rec002", "rec005", "rec006")
    rows = _data_rows(annotated, "aapt")
    return rows.select(
        "package_id", "member_path", "row_no", fam.alias("family"),
        _f(0).alias("account"),
        F.when(svc_fam | (fam == "rec010"), _f(1)).alias("service"),
        F.when(svc_fam, _f(2)).when(fam == "rec004", _f(1)).alias("description"),
        F.when(svc_fam, _f(3)).when(fam == "rec004", _f(2)).alias("from_text"),
        F.when(svc_fam, _f(4)).when(fam == "rec004", _f(3)).alias("to_text"),
        F.when(fam == "rec010", _f(2)).alias("usage_date"),
        F.when(fam == "rec010", _f(3)).alias("usage_type"),
        F.when(fam == "rec010", _f(4)).alias("units"),
        F.when(svc_fam | (fam == "rec010"), _f(5))
        .when(fam == "rec004", _f(4))
        .alias("amount_text"),
        F.coalesce(F.col("pkg_has_rec001"), F.lit(False)).alias("has_rec001"),
    )


def ingest_telstra(annotated: DataFrame) -> DataFrame:
    """Telstra detail rows in the current or legacy shape; unknown shapes keep null fields."""
    shape = F.regexp_replace(F.col("layout"), "^telstra_", "")
    cur = F.col("layout") == "telstra_current"
    leg = F.col("layout") == "telstra_legacy"
    known = cur | leg
    rows = _data_rows(annotated, "telstra_current", "telstra_legacy", "telstra_unknown")
    return rows.select(
        "package_id", "member_path", "row_no", shape.alias("shape"),
        F.when(known, _f(0)).alias("account"),
        F.when(known, _f(1)).alias("service"),
        F.when(cur, _f(2)).alias("call_type"),
        F.when(cur, _f(3)).alias("number_description_1"),
        F.when(cur, _f(4)).alias("number_description_2"),
        F.when(cur, _f(5)).alias("service_description_2"),
        F.when(leg, _f(2)).alias("description"),
        F.when(leg, _f(3)).alias("charge_description"),
        F.when(cur, _f(6)).when(leg, _f(4)).alias("start_text"),
        F.when(cur, _f(7)).when(leg, _f(5)).alias("end_text"),
        F.when(cur, _f(8)).when(leg, _f(6)).alias("amount_text"),
    )


def ingest_optus_voice(annotated: DataFrame) -> DataFrame:
    """Optus DAT records: SRVS and WUSG rows with fields, HDR and TRL with the tag only."""
    tag = F.col("tag")
    srvs = tag == "SRVS"
    wusg = tag == "WUSG"
    rows = annotated.filter(F.col("layout") == "optus_dat")
    return rows.select(
        "package_id", "member_path", "row_no", tag.alias("tag"),
        F.when(srvs | wusg, _f(1)).alias("account"),
        F.when(srvs | wusg, _f(2)).alias("service"),
        F.when(srvs, _f(3)).alias("description"),
        F.when(srvs, _f(4)).when(wusg, _f(3)).alias("from_text"),
        F.when(srvs, _f(5)).alias("to_text"),
        F.when(srvs, _f(6)).when(wusg, _f(4)).alias("amount_text"),
        F.coalesce(tag.isin("SRVS", "WUSG", "HDR", "TRL"), F.lit(False)).alias("is_supported"),
    )


def _pdf_period(i: int) -> Column:
    return F.try_to_date(F.split(_f(2), " - ").getItem(i), "dd/MM/yyyy")


def ingest_optus_pdf(annotated: DataFrame) -> DataFrame:
    """Service lines of Optus PDF page text (page 2 onwards), with page provenance."""
    rows = annotated.filter(F.col("is_service_line"))
    start, end = _pdf_period(0), _pdf_period(1)
    both = start.isNotNull() & end.isNotNull()
    return rows.select(
        "package_id", "member_path", "row_no", "page_no",
        _f(0).alias("service"), _f(1).alias("description"),
        F.when(both, start).alias("period_start"), F.when(both, end).alias("period_end"),
        _f(3).alias("amount_text"),
    )


def ingest_vocus(annotated: DataFrame) -> DataFrame:
    """Vocus invoice rows; the CN label is kept as a trace field, never as an account."""
    rows = _data_rows(annotated, "vocus")
    return rows.select(
        "package_id", "member_path", "row_no",
        _f(0).alias("account"), F.coalesce(_f(1), F.lit("")).alias("cn_label"),
        _f(2).alias("service"), _f(3).alias("description"),
        _f(4).alias("charge_from_text"), _f(5).alias("charge_to_text"),
        _f(6).alias("amount_text"), parse_date(_f(7), False).alias("invoice_date"),
    )


def ingest_megaport(annotated: DataFrame) -> DataFrame:
    """Megaport invoice rows: every record after the header, discounts included."""
    rows = _data_rows(annotated, "megaport")
    return rows.select(
        "package_id", "member_path", "row_no",
        _f(0).alias("account"), parse_date(_f(1), False).alias("invoice_date"),
        _f(2).alias("service"), _f(3).alias("description"),
        _f(4).alias("from_text"), _f(5).alias("to_text"), _f(6).alias("amount_text"),
    )


def ingest_equinix(annotated: DataFrame) -> DataFrame:
    """Equinix XLSX Detail rows of packages holding no XLS, PDF or unknown Detail member."""
    rows = _data_rows(annotated, "equinix_detail").filter(F.col("row_class") == "charge")
    return rows.select(
        "package_id", "member_path", "sheet", "row_no",
        _f(0).alias("account"), parse_date(_f(1), False).alias("invoice_date"),
        _f(2).alias("site"), _f(3).alias("service"), _f(4).alias("description"),
        _f(5).alias("amount_text"),
    )


def telstra_description(layout: Column, fields: Column) -> tuple[Column, Column]:
    """First populated description field of a Telstra row and the header it came from."""
    cands = {
        "telstra_current": [(2, "CALL_TYPE"), (4, "Number Description 2"),
                            (5, "Service Description 2"), (3, "Number Description 1")],
        "telstra_legacy": [(2, "Description"), (3, "Charge Description")],
    }
    value = F.lit(None).cast("string")
    source = F.lit(None).cast("string")
    for lay, order in cands.items():
        v = F.lit(None).cast("string")
        s = F.lit(None).cast("string")
        for i, name in reversed(order):
            fi = field(fields, i)
            v = F.when(populated(fi), fi).otherwise(v)
            s = F.when(populated(fi), F.lit(name)).otherwise(s)
        value = F.when(layout == lay, v).otherwise(value)
        source = F.when(layout == lay, s).otherwise(source)
    return value, source
