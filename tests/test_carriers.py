"""Carrier layouts, lines and accounting on small hand-built packages (made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyline.operators import accounting, carriers, lines
from tallyline.plans.reconciliation import Reconciliation

LANDED = "file_id long, package_id string, provider_folder string, file_name string, member_path string, media_type string, size_bytes long, packed_bytes long, sha256 string, encrypted boolean, is_link boolean, landed_at timestamp"
RECORDS = "package_id string, member_path string, sheet string, page_no int, row_no long, record_text string"


def landed_row(fid, pkg, folder, name, member, media, packed=10):
    return (fid, pkg, folder, name, member, media, 100, packed, "ab" * 32, False, False, dt.datetime(2024, 5, 1))


@pytest.fixture(scope="module")
def recon(spark):
    landed = [
        landed_row(1, "A1", "AAPT", "1.zip", "rec001_1.txt", "zip"),
        landed_row(2, "A1", "AAPT", "1.zip", "rec004_1.txt", "zip"),
        landed_row(3, "A1", "AAPT", "1.zip", "rec010_1.txt", "zip"),
        landed_row(4, "M1", " megaport ", "m.csv", "m.csv", "csv", None),
        landed_row(5, "E1", "Equinix", "e.xlsx", "e.xlsx", "xlsx", None),
        landed_row(6, "T1", "Telstra", "t.csv", "t.csv", "csv", None),
        landed_row(7, "X1", "OptusVoice", "x.pdf", "x.pdf", "pdf", None),
        landed_row(9, "X2", "Unknown Carrier", "x.csv", "x.csv", "csv", None),
        landed_row(8, "A2", "AAPT", "2.zip", "rec002_2.txt", "zip"),
    ]
    records = [
        ("A1", "rec001_1.txt", None, None, 0, "Account,Invoice,InvoiceDate,InvoiceTotal"),
        ("A1", "rec001_1.txt", None, None, 1, "0001,INV1,01/05/2024,30.00"),
        ("A1", "rec004_1.txt", None, None, 0, "Account,Description,From,To,Amount"),
        ("A1", "rec004_1.txt", None, None, 1, '0001,"Rack, space",01/04/2024,30/04/2024,10.00'),
        ("A1", "rec010_1.txt", None, None, 0, "Account,Service,UsageDate,UsageType,Units,Amount"),
        ("A1", "rec010_1.txt", None, None, 1, "0001,000120,03/04/2024,DATA,5,7.50"),
        ("A1", "rec010_1.txt", None, None, 2, "0001,000120,04/04/2024,DATA,5,7.50"),
        ("A1", "rec010_1.txt", None, None, 3, "0001,000,05/04/2024,DATA,5,5.00"),
        ("M1", "m.csv", None, None, 0, "Account,Invoice Date,Service,Description,From,To,Amount"),
        ("M1", "m.csv", None, None, 1, 'MP1,2024-01-15,svc-1,"Line one\nline two",2023-12-01,2023-12-31,-12.50'),
        ("E1", "e.xlsx", "Detail", None, 0, "Account\tInvoice Date\tSite\tService\tDescription\tAmount"),
        ("E1", "e.xlsx", "Detail", None, 1, "EQX1\t2024-03-31\tSY1\t1-0009\tPower\t2.675"),
        ("E1", "e.xlsx", "Detail", None, 2, "EQX1\t2024-03-31\tSY1\t1-0009\tPower\t-2.675"),
        ("T1", "t.csv", None, None, 0, "Account,Service,CALL_TYPE,Number Description 1,Number Description 2,Service Description 2,Start,End,Amount"),
        ("T1", "t.csv", None, None, 1, "0012,0400, ,ND1,,SD2,01/08/2024,31/08/2024, 15.00 "),
        ("X1", "x.pdf", None, 1, 0, "Invoice Number 1"),
        ("X2", "x.csv", None, None, 0, "Account,Amount"),
        ("X2", "x.csv", None, None, 1, "1,2.00"),
        ("A2", "rec002_2.txt", None, None, 0, "Account,Service,Description,From,To,Amount"),
        ("A2", "rec002_2.txt", None, None, 1, "0002,0001,Port,01/04/2024,30/04/2024,1e3"),
    ]
    return Reconciliation.from_frames(spark, spark.createDataFrame(records, RECORDS), spark.createDataFrame(landed, LANDED))


def by_key(df, *key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_every_record_is_classified_once(recon):
    rows = lines.classify_source_rows(recon.annotated).collect()
    assert len(rows) == recon.records.count()
    classes = {(r.package_id, r.row_no, r.member_path): (r.row_class, r.reason) for r in rows}
    assert classes[("X1", 0, "x.pdf")] == ("suppressed", "UNKNOWN_PROVIDER")
    assert classes[("A1", 1, "rec001_1.txt")] == ("reference", None)
    assert classes[("M1", 1, "m.csv")] == ("charge", None)
    assert classes[("X2", 0, "x.csv")] == ("reference", None)
    assert classes[("X2", 1, "x.csv")] == ("suppressed", "UNKNOWN_PROVIDER")


def test_lines_fields_ids_windows_and_money(recon):
    got = by_key(recon.lines, "package_id", "member_path", "row_no")
    rack = got[("A1", "rec004_1.txt", 1)]
    assert rack.description == "Rack, space"
    assert rack.service_id_raw is None and rack.service_id_normalized == "10000"
    usage = got[("A1", "rec010_1.txt", 1)]
    assert usage.service_id_raw == "000120" and usage.service_id_normalized == "120"
    assert (usage.period_start, usage.period_end) == (dt.date(2024, 4, 1), dt.date(2024, 4, 30))
    assert got[("A1", "rec010_1.txt", 3)].service_id_normalized == "0"
    mp = got[("M1", "m.csv", 1)]
    assert mp.provider == "Megaport" and mp.description == "Line one\nline two"
    assert (mp.period_start, mp.period_end) == (dt.date(2023, 12, 1), dt.date(2023, 12, 31))
    assert mp.amount == Decimal("-12.5")
    eq1, eq2 = got[("E1", "e.xlsx", 1)], got[("E1", "e.xlsx", 2)]
    assert eq1.amount == Decimal("2.68") and eq2.amount == Decimal("-2.68")
    assert (eq1.period_start, eq1.period_end) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    tel = got[("T1", "t.csv", 1)]
    assert tel.description == "SD2" and tel.amount == Decimal("15")
    bad = got[("A2", "rec002_2.txt", 1)]
    assert bad.amount is None and bad.amount_text == "1e3"


def test_quarantine_and_aggregation(recon):
    q = by_key(recon.quarantine, "package_id")
    assert q[("A2",)].codes == ["INVALID_AMOUNT", "MISSING_MEMBER"]
    assert q[("X1",)].codes == ["UNKNOWN_PROVIDER"]
    assert q[("A1",)].quarantined is False
    parsed = recon.parsed.collect()
    assert {r.package_id for r in parsed} == {"A1", "M1", "E1", "T1"}
    usage = [r for r in parsed if r.record_type == "rec010"]
    counts = sorted((r.service_id_normalized, r.line_count, r.amount) for r in usage)
    assert counts == [("0", 1, Decimal("5")), ("120", 2, Decimal("15"))]


def test_row_accounting_balances(recon):
    acc = by_key(accounting.row_accounting(recon.annotated, recon.lines), "package_id")
    a1 = acc[("A1",)]
    assert (a1.raw, a1.charge, a1.reference, a1.aggregation_in, a1.aggregation_out, a1.final) == (8, 4, 4, 3, 2, 3)
    assert all(r.balanced for r in acc.values())


def test_ingest_equinix_rounding_residue(recon):
    r = by_key(lines.round_equinix_lines(recon.lines), "row_no")
    assert r[(1,)].residue == Decimal("-0.005") and r[(2,)].residue == Decimal("0.005")


def test_aapt_ingest_flags_missing_rec001(recon):
    rows = by_key(carriers.ingest_aapt(recon.annotated), "package_id", "row_no", "member_path")
    assert rows[("A2", 1, "rec002_2.txt")].has_rec001 is False
    assert rows[("A1", 1, "rec004_1.txt")].has_rec001 is True


def test_optus_lines(spark):
    """DAT rows have ISO dates and their own accounts; PDF lines take the account that page 1 names."""
    landed = [
        landed_row(1, "D", "Optus", "d.dat", "d.dat", "dat", None),
        *[landed_row(i, "P", "optus", f"{i}.pdf", f"{i}.pdf", "pdf", None) for i in (2, 3, 4)],
    ]
    service = "0005  Phone  01/02/2024 - 29/02/2024  4.00"
    records = [
        ("D", "d.dat", None, None, 0, "HDR|OPT1|1|2024-03-04"),
        ("D", "d.dat", None, None, 1, "SRVS|OPT1|007|Rack|2024-01-15|2024-02-14|2.50"),
        ("D", "d.dat", None, None, 2, "WUSG|OPT1|007|2024-02-10|-1.00"),
        ("D", "d.dat", None, None, 3, "SRVS|OPT1|007|Rack|2024-02-30|2024-03-14|2.50"),
        ("P", "2.pdf", None, 1, 0, "Account Number  OPT2 "), ("P", "2.pdf", None, 1, 1, "Account Number OPT2"), ("P", "2.pdf", None, 2, 2, service),
        ("P", "3.pdf", None, 1, 0, "Account Number OPT2"), ("P", "3.pdf", None, 1, 1, "Account Number OPT3"), ("P", "3.pdf", None, 2, 2, service),
        ("P", "4.pdf", None, 1, 0, "Total Due $4.00"), ("P", "4.pdf", None, 2, 1, "Account Number OPT4"), ("P", "4.pdf", None, 2, 2, service),
    ]
    found = Reconciliation.from_frames(spark, spark.createDataFrame(records, RECORDS), spark.createDataFrame(landed, LANDED)).normalized
    day = dt.date
    assert {(r.member_path, r.row_no): (r.record_type, r.account, r.service_id_normalized, r.period_start, r.period_end) for r in found.collect()} == {
        ("d.dat", 1): ("SRVS", "OPT1", "7", day(2024, 1, 15), day(2024, 2, 14)),
        ("d.dat", 2): ("WUSG", "OPT1", "7", day(2024, 2, 1), day(2024, 2, 29)),
        ("d.dat", 3): ("SRVS", "OPT1", "7", None, None),
        ("2.pdf", 2): ("pdf", "OPT2", "5", day(2024, 2, 1), day(2024, 2, 29)),
        ("3.pdf", 2): ("pdf", None, "5", day(2024, 2, 1), day(2024, 2, 29)),
        ("4.pdf", 2): ("pdf", None, "5", day(2024, 2, 1), day(2024, 2, 29)),
    }
