"""Landed sources: the file index, archive screening, parser routing and source selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import canonical_carrier, strip

# Archive limits (ours): a member over 1 GiB, or expanding more than 100 times, is unsafe.
MAX_MEMBER_BYTES = 1_073_741_824
MAX_EXPANSION_RATIO = 100

PARSER_KEYS = {
    "AAPT": "aapt", "Telstra": "telstra", "Vocus": "vocus", "Megaport": "megaport", "Equinix": "equinix",
}


def index_sources(landed: DataFrame) -> DataFrame:
    """One row per landed file or archive member, with its listing count and emptiness.

    Identical repeats collapse; disagreeing repeats take the values of the lowest file_id.
    Empty files and names starting with ``_`` are kept.
    """
    first = F.min(F.struct("file_id", "provider_folder", "media_type", "size_bytes", "sha256"))
    return (
        landed.groupBy("package_id", "file_name", "member_path")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("listing_count"))
        .select(
            "package_id", "file_name", "member_path",
            "f.provider_folder", "f.media_type", "f.size_bytes", "f.sha256",
            "listing_count",
            (F.col("f.size_bytes") == 0).alias("is_empty"),
        )
    )


def screen_archive_members(landed: DataFrame) -> DataFrame:
    """ZIP members with every reason that makes them unsafe; ``safe`` when there is none."""
    zips = landed.filter(F.col("media_type") == "zip")
    path = F.col("member_path")
    traversal = F.array_contains(F.split(path, r"[/\\]"), "..")
    absolute = path.rlike(r"^([/\\]|[A-Za-z]:)")
    too_large = F.col("size_bytes") > F.lit(MAX_MEMBER_BYTES)
    ratio = F.col("size_bytes") > F.col("packed_bytes") * F.lit(MAX_EXPANSION_RATIO)
    per_member = zips.groupBy("package_id", "member_path").agg(
        F.bool_or(F.coalesce(traversal, F.lit(False))).alias("traversal"),
        F.bool_or(F.coalesce(absolute, F.lit(False))).alias("absolute"),
        F.bool_or(F.coalesce(F.col("is_link"), F.lit(True))).alias("link"),
        F.bool_or(F.coalesce(F.col("encrypted"), F.lit(True))).alias("encrypted"),
        (F.count_distinct("file_id") > 1).alias("duplicate_name"),
        F.bool_or(F.coalesce(too_large, F.lit(True))).alias("too_large"),
        F.bool_or(F.coalesce(ratio, F.lit(True))).alias("ratio"),
    )
    codes = ["absolute", "duplicate_name", "encrypted", "link", "ratio", "too_large", "traversal"]
    reasons = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in codes]))
    return per_member.select(
        "package_id", "member_path", reasons.alias("reasons"), (F.size(reasons) == 0).alias("safe")
    )


def unsafe_archive_packages(landed: DataFrame) -> DataFrame:
    """Packages holding at least one unsafe archive member, with code UNSAFE_ARCHIVE."""
    return (
        screen_archive_members(landed)
        .filter(~F.col("safe"))
        .select("package_id", F.lit("UNSAFE_ARCHIVE").alias("code"))
        .distinct()
    )


def route_packages(landed: DataFrame) -> DataFrame:
    """Each package's parser from its declared provider and its member types.

    The extension alone never picks a provider; an Optus package holding both PDF and
    voice (ZIP/DAT) members, or a package whose rows name different folders, is ambiguous.
    """
    is_pdf = F.lower(F.col("media_type")) == "pdf"
    is_voice = (F.lower(F.col("media_type")) == "zip") | F.lower(F.col("member_path")).endswith(".dat")
    pkg = landed.groupBy("package_id").agg(
        F.count_distinct(F.lower(strip(F.col("provider_folder")))).alias("folders"),
        F.min(canonical_carrier(F.col("provider_folder"))).alias("carrier"),
        F.count_if(canonical_carrier(F.col("provider_folder")).isNull()).alias("unknown_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(is_pdf, F.lit(False))).alias("pdf_rows"),
        F.count_if(F.coalesce(is_voice & ~F.coalesce(is_pdf, F.lit(False)), F.lit(False))).alias("voice_rows"),
    )
    mixed = F.col("folders") > 1
    provider = F.when(~mixed & (F.col("unknown_rows") == 0), F.col("carrier"))
    optus_key = (
        F.when(F.col("pdf_rows") == F.col("rows"), "optus_pdf")
        .when(F.col("voice_rows") == F.col("rows"), "optus_excel_voice")
    )
    key = F.lit(None).cast("string")
    for name, k in PARSER_KEYS.items():
        key = F.when(provider == name, F.lit(k)).otherwise(key)
    key = F.when(provider == "Optus", optus_key).otherwise(key)
    optus_both = (provider == "Optus") & (F.col("pdf_rows") > 0) & (F.col("voice_rows") > 0)
    code = (
        F.when(mixed, "AMBIGUOUS_ROUTE")
        .when(provider.isNull(), "UNKNOWN_PROVIDER")
        .when(optus_both, "AMBIGUOUS_ROUTE")
    )
    return pkg.select(
        "package_id",
        provider.alias("provider"),
        F.when(code.isNull(), key).alias("parser_key"),
        code.alias("code"),
    )


def select_source(index: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request (run_id, provider, optional exact file_name): none, one or ambiguous.

    The matching file is kept only when exactly one matches; the latest is never picked.
    A named request joins on (carrier, file_name); an unnamed one joins a per-carrier
    summary, which has at most one row per carrier, so no request fans out over files.
    """
    files = index.select(
        canonical_carrier(F.col("provider_folder")).alias("_carrier"), "package_id", "file_name",
    ).distinct()
    one = F.min(F.struct("package_id", "file_name")).alias("m")
    by_name = files.groupBy("_carrier", "file_name").agg(F.count(F.lit(1)).alias("matches"), one)
    by_carrier = files.groupBy("_carrier").agg(F.count(F.lit(1)).alias("matches"), one)
    req = requests.select(
        "run_id", canonical_carrier(F.col("provider")).alias("_carrier"), F.col("file_name").alias("_want"),
    )
    named = req.filter(F.col("_want").isNotNull()).join(
        by_name.withColumnRenamed("file_name", "_want"), ["_carrier", "_want"], "left"
    )
    unnamed = req.filter(F.col("_want").isNull()).join(F.broadcast(by_carrier), "_carrier", "left")
    both = named.unionByName(unnamed).select("run_id", F.coalesce(F.col("matches"), F.lit(0)).alias("matches"), "m")
    return both.select(
        "run_id", "matches",
        F.when(F.col("matches") == 0, "SOURCE_NOT_FOUND")
        .when(F.col("matches") > 1, "SOURCE_AMBIGUOUS")
        .alias("code"),
        F.when(F.col("matches") == 1, F.col("m.package_id")).alias("package_id"),
        F.when(F.col("matches") == 1, F.col("m.file_name")).alias("file_name"),
    )


# DuckDB statement of index_sources over the landed_files table, used to test the job.
INDEX_SOURCES_SQL = r"""
SELECT package_id, file_name, member_path,
       f.provider_folder AS provider_folder, f.media_type AS media_type,
       f.size_bytes AS size_bytes, f.sha256 AS sha256,
       listing_count, f.size_bytes = 0 AS is_empty
FROM (
  SELECT package_id, file_name, member_path,
         arg_min(struct_pack(provider_folder := provider_folder, media_type := media_type,
                             size_bytes := size_bytes, sha256 := sha256), file_id) AS f,
         count(*) AS listing_count
  FROM landed_files GROUP BY package_id, file_name, member_path
)
"""

# DuckDB statement of screen_archive_members over the landed_files table.
SCREEN_ARCHIVE_MEMBERS_SQL = r"""
WITH m AS (
  SELECT package_id, member_path,
         bool_or(list_contains(string_split_regex(member_path, '[/\\]'), '..')) AS traversal,
         bool_or(regexp_matches(member_path, '^([/\\]|[A-Za-z]:)')) AS absolute,
         bool_or(coalesce(is_link, true)) AS link,
         bool_or(coalesce(encrypted, true)) AS encrypted,
         count(DISTINCT file_id) > 1 AS duplicate_name,
         bool_or(coalesce(size_bytes > 1073741824, true)) AS too_large,
         bool_or(coalesce(size_bytes > packed_bytes * 100, true)) AS ratio
  FROM landed_files WHERE media_type = 'zip' GROUP BY package_id, member_path
), r AS (
  SELECT package_id, member_path,
         list_filter([CASE WHEN absolute THEN 'absolute' END, CASE WHEN duplicate_name THEN 'duplicate_name' END,
                      CASE WHEN encrypted THEN 'encrypted' END, CASE WHEN link THEN 'link' END,
                      CASE WHEN ratio THEN 'ratio' END, CASE WHEN too_large THEN 'too_large' END,
                      CASE WHEN traversal THEN 'traversal' END], lambda x: x IS NOT NULL) AS reasons
  FROM m
)
SELECT package_id, member_path, reasons, len(reasons) = 0 AS safe FROM r
"""
