"""Column expressions for carrier record text: field splitting, amounts, ids, dates.

Everything here returns a ``Column`` built from built-in Spark SQL functions, so it
runs inside whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six carriers, spelled as their landing folders are canonically named.
CARRIERS = ("AAPT", "Telstra", "Optus", "Vocus", "Megaport", "Equinix")

# One CSV field: either a double-quoted field (quotes doubled inside) or an unquoted run
# without commas. Each match starts with the comma before the field; the record gets one too,
# so that an empty first field takes a character and the search goes on right after it.
_CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

# A valid amount: optional minus, 1-12 integer digits, optional point and 1-6 fraction digits.
AMOUNT_PATTERN = r"^-?[0-9]{1,12}(\.[0-9]{1,6})?$"

MONEY = "decimal(18,6)"


def strip(col: Column) -> Column:
    """Text with leading and trailing white space removed (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def canonical_carrier(col: Column) -> Column:
    """The carrier name equal to the trimmed value ignoring case, else null."""
    key = F.upper(strip(col))
    out = F.lit(None).cast("string")
    for name in reversed(CARRIERS):
        out = F.when(key == F.lit(name.upper()), F.lit(name)).otherwise(out)
    return out


def split_csv(col: Column) -> Column:
    """Split one comma-separated record into its fields, honouring double quotes.

    A quoted field loses its enclosing quotes and has doubled quotes collapsed; other
    fields are returned untouched (no trimming). Quoted commas and newlines stay inside
    their field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda x: F.when(
            x.startswith('"') & x.endswith('"') & (F.length(x) >= 2),
            F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(x),
    )


def field(arr: Column, index: int) -> Column:
    """Zero-based field of a split record; null when the record is shorter."""
    return F.get(arr, F.lit(index))


def parse_amount(text: Column) -> Column:
    """Exact decimal of a trimmed amount text, null unless it is a plain decimal number."""
    t = strip(text)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(MONEY))


def amount_is_valid(text: Column) -> Column:
    return F.coalesce(strip(text).rlike(AMOUNT_PATTERN), F.lit(False))


def normalize_service_id(col: Column) -> Column:
    """Trimmed id without leading zeros (one zero kept when all are zeros); null when blank."""
    t = strip(col)
    return F.when(t != "", F.regexp_replace(t, r"^0+(?=.)", ""))


def parse_date(text: Column, day_first: Column | bool) -> Column:
    """Date of ``dd/mm/yyyy`` text when ``day_first`` else ISO ``yyyy-mm-dd``; null if invalid."""
    t = strip(text)
    dmy = F.try_to_date(t, "dd/MM/yyyy")
    iso = F.try_to_date(t, "yyyy-MM-dd")
    if isinstance(day_first, bool):
        return dmy if day_first else iso
    return F.when(day_first, dmy).otherwise(iso)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def populated(col: Column) -> Column:
    """A text is populated when it is non-null and not blank after trimming."""
    return col.isNotNull() & (strip(col) != "")
