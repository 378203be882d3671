"""Blocking and allowing pages by rules on host and path, also under their other addresses.

A rule names a host and the beginning of a path; it fits the host, its subdomains and every
path that begins so. The longest fitting rule decides. Pages without a rule of their own
are judged by the addresses that redirect to them, or to which they redirect or point as
their canonical address: if any of those is blocked, so are they. A page that a rule allows
stays allowed, whatever its other addresses are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import let, up_to
from tallyline.llm.components import connected_components
from tallyline.sources.tables import read_table

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Tags that name another address of the page, whatever the order of their attributes.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
AMPERSAND = r"(?i)&(?:amp|#0*38|#x0*26);"  # as HTML writes it
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """``url`` with scheme and host in lower case, where case makes no difference."""
    origin = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    return F.concat(F.translate(origin, _UPPER, _LOWER), F.substring(url, F.length(origin) + 1, F.length(url)))


def rules_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    rows = [F.struct(F.lit(h).alias("rule_host"), F.lit(p).alias("rule_path"), F.lit(v).alias("ruling")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def rule_for(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, ruling): the longest rule that fits each distinct url, for those with one.

    Of equally long rules an allowing one wins, then the first in alphabetical order.
    """

    def suffixes(labels: Column) -> Column:
        return F.transform(up_to(F.size(labels)), lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    hosts = urls.select("url", path_of(F.col("url")).alias("path"), host_of(F.col("url")).alias("host")).where("host <> ''")
    parts = hosts.select("url", "path", F.explode(let(F.split("host", r"\."), suffixes)).alias("rule_host"))
    fits = parts.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.struct(F.length(rule).alias("length"), (F.col("ruling") == "allow").alias("allows"), rule.alias("rule"), "ruling")
    return fits.groupBy("url").agg(F.max(best).alias("best")).select("url", "best.rule", "best.ruling")


def address_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) from each page's url to the addresses its HTML redirects or points to.

    Targets without a scheme are completed from the page's own scheme and host.
    """
    url, html = F.col("url"), F.col("html")
    found = pages.select("url", F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))).alias("to"))
    found = found.withColumn("to", F.regexp_replace("to", AMPERSAND, "&"))
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    origin = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    to = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(scheme, F.lit(":"), F.col("to")))
        .when(F.col("to").startswith("/"), F.concat(origin, F.col("to")))
        .otherwise(F.concat(F.when(folder.endswith("/") & (folder != F.concat(scheme, F.lit("://"))), folder).otherwise(F.concat(origin, F.lit("/"))), F.col("to")))
    )
    return found.where("to <> '' and url is not null").select(url.alias("a"), to.alias("b"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """``pages`` as structs ``row`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` adds known redirects (a, b) to those found in the pages. A page without a
    url, or whose url has no host, fits no rule and has no other address: it is allowed.
    """
    edges = address_links(pages)
    edges = edges if links is None else edges.union(links.select("a", "b"))
    groups = connected_components(edges.select(address_of(F.col("a")).alias("a"), address_of(F.col("b")).alias("b")))
    blocked = (
        groups.join(rule_for(groups.select(F.col("node").alias("url")), rules), F.col("node") == F.col("url"))
        .where("ruling = 'block'")
        .select("root")
        .distinct()
    )
    tainted = groups.join(blocked, "root").select(F.col("node").alias("address"), F.lit(True).alias("tainted"))
    own = rule_for(pages.select("url").where("url is not null").distinct(), rules)
    whole = pages.select(F.struct("*").alias("row"), "url", address_of(F.col("url")).alias("address"))
    verdict = F.coalesce(F.col("ruling"), F.when(F.col("tainted"), "block").otherwise("allow"))
    return (
        whole.join(own, "url", "left")
        .join(tainted, "address", "left")
        .select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule", verdict.alias("verdict"))
    )


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    out = judge_urls(read_table(spark, tables_dir, "pages"), rules_table(spark, RULES))
    return out.select("row.page_id", "host", "path", "rule", "verdict")
