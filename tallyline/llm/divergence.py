"""How far each source's choice of words lies from that of the other sources of its language.

Groups of documents (one language, one source) and the terms they use form a sparse matrix. A
comparison of all groups multiplies it row by row: a group's terms are looked up in the index from
terms to groups, and what each shared term adds goes straight into one sum per peer. Only these
sums leave a block of terms, never a pair of entries. Terms that a group lacks still have a
smoothed share there, which is the same for all of them, so their part follows from counts alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import documents, let, stage, text_of

ship_by_value(__name__)

SCALE = 1_000_000_000  # shares are whole numbers of billionths
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GROUP = ("lang", "source")


def terms_of(text: Column) -> Column:
    """Runs of ASCII letters and characters beyond ASCII, with A to Z in lower case."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"), "")


def share(count: str, total: str) -> Column:
    """The smoothed share of ``count``, in billionths; exact for counts of any size."""
    return F.expr(f"1 + cast({SCALE} as decimal(38,0)) * ({count} + 1) div ({total})")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def count_terms(groups: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in the group, and its documents."""

    def firsts(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.struct(w.alias("term"), F.coalesce(F.get(words, i - 1) != w, F.lit(True)).alias("first")))

    words = groups.select(*GROUP, F.inline(let(F.sort_array(terms_of(F.col("text"))), firsts)))
    return words.groupBy(*GROUP, "term").agg(F.count(F.lit(1)).alias("n"), F.count_if("first").alias("docs"))


def shared_terms(index: DataFrame) -> DataFrame:
    """(a, b, shared): what the terms that groups ``a`` and ``b`` both use add to their distance.

    ``index`` lists each term's groups with their shares ``p`` of the term and ``none`` of any
    term they lack. What both would add without the other's use of the term is taken off.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = lambda p, q: (p - q) ** 2 // q
        for batch in batches:
            lists = batch.column("groups")
            sizes, flat = np.asarray(lists.value_lengths()), lists.flatten()
            group, p, none = (np.asarray(flat.field(name)) for name in ("id", "p", "none"))
            ids, own = np.unique(group, return_inverse=True)
            term, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            by_group = np.argsort(own, kind="stable")
            for row in np.split(by_group, np.searchsorted(own[by_group], np.arange(1, len(ids)))):
                if not len(row):
                    continue
                n = sizes[term[row]]
                a = np.repeat(row, n)  # each use of a term by this group, beside every use by a peer
                b = np.arange(len(a)) + np.repeat(starts[term[row]] - (np.cumsum(n) - n), n)
                sums = np.zeros(len(ids), np.int64)
                np.add.at(sums, own[b], far(p[a], p[b]) - far(p[a], none[b]) - far(none[a], p[b]) + far(none[a], none[b]))
                yield pa.RecordBatch.from_pydict({"a": np.full(len(ids), group[row[0]]), "b": ids, "shared": sums})

    return index.mapInArrow(run, "a bigint, b bigint, shared bigint").groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): each group's distance to its peers, and its own terms.

    Rows of part ``pair`` hold the distance to every other source of the language, the largest
    first; those of part ``term`` the ``top`` terms that the group uses more than its language
    does. Terms in fewer than ``least`` documents of a language don't count; rows repeated verbatim
    are documents of their own. Null texts, languages and sources are empty ones. A group without
    terms is compared like any other; in a language without terms all distances are 0. The result
    holds every pair of sources, so their number is what bounds a term's list of groups.
    """
    texts = docs.select(text_of(docs).alias("text"), *[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in GROUP])
    counts = count_terms(texts)
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("everywhere"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    terms = stage(terms.where(F.col("docs") >= least).drop("docs"), "terms")
    uses = terms.select("lang", "term", "everywhere", F.inline("uses"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("everywhere").alias("lang_words"))
    groups = texts.select(*GROUP).distinct().join(uses.groupBy(*GROUP).agg(F.sum("n").alias("words"), F.count(F.lit(1)).alias("used")), [*GROUP], "left")
    groups = groups.join(languages, "lang", "left").fillna(0).withColumn("none", F.when(F.col("terms") > 0, share("0", "words + terms")))
    groups = stage(groups.withColumn("id", F.monotonically_increasing_id()), "groups")

    weighted = uses.join(groups, [*GROUP]).withColumns({"p": share("n", "words + terms"), "q": share("everywhere", "lang_words + terms")})
    index = weighted.groupBy("lang", "term").agg(F.collect_list(F.struct("id", "p", "none")).alias("groups")).select("groups")
    both = shared_terms(index)

    # the distance from each group to one without terms and back, for all shares that such groups have
    held = weighted.groupBy("lang", "id", "p").agg(F.count(F.lit(1)).alias("n"))
    held = held.unionByName(groups.select("lang", "id", F.col("none").alias("p"), (F.col("terms") - F.col("used")).alias("n")))
    bare = groups.where("none is not null").select("lang", F.col("none").alias("bare")).distinct()
    alone = held.join(bare, "lang").groupBy("id", "bare").agg(
        F.sum(F.col("n") * distance("p", "bare")).alias("there"), F.sum(F.col("n") * distance("bare", "p")).alias("back")
    )
    alone = stage(alone, "distances")

    a, b = (groups.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "id", "none", "terms")]) for side in "ab")
    pairs = a.join(b, "lang").where("id_a <> id_b")
    pairs = pairs.join(alone.select(F.col("id").alias("id_a"), F.col("bare").alias("none_b"), "there"), ["id_a", "none_b"], "left")
    pairs = pairs.join(alone.select(F.col("id").alias("id_b"), F.col("bare").alias("none_a"), "back"), ["id_b", "none_a"], "left")
    pairs = pairs.join(both.toDF("id_a", "id_b", "shared"), ["id_a", "id_b"], "left")
    value = F.col("there") + F.col("back") - F.col("terms_a") * distance("none_a", "none_b") + F.coalesce("shared", F.lit(0))
    pairs = pairs.select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"), F.coalesce(value, F.lit(0)).alias("value"))
    own = weighted.where("p > q").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))

    rank = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(own.withColumn("rank", rank).where(F.col("rank") <= top))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source's distance to the others of its language, and the terms that set it apart."""
    return compare_sources(documents(spark, tables_dir))
