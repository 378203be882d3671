"""Removing passages of lines that the corpus already holds.

Every run of three consecutive lines is hashed. A run found more than once keeps its first
occurrence, in order of document id and line; the lines of all later occurrences are
removed, overlapping occurrences as one stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import documents, keyed, let, row_key, text_of, up_to

WINDOW = 3


def _windows(text: Column, width: int) -> Column:
    """For each run of ``width`` lines that is not blank: its first line and a 96-bit hash."""

    def of(lines: Column) -> Column:
        def at(i: Column) -> Column:
            run = [F.get(lines, i + k) for k in range(width)]
            return F.struct(
                i.alias("line"),
                F.xxhash64(*run).alias("hash"),
                F.hash(*run).alias("check"),
                (F.concat(*run) == "").alias("blank"),
            )

        return F.transform(up_to(F.size(lines) - (width - 1)), at)

    return let(F.transform(F.split(text, "\n"), F.trim), of)


def _without(text: Column, starts: Column, width: int) -> Column:
    """Lines of ``text`` outside the runs of ``width`` lines that begin at the sorted ``starts``."""

    def of(lines: Column) -> Column:
        def gap(k: Column) -> Column:
            begin = F.when(k == 0, F.lit(0)).otherwise(F.get(starts, k - 1) + width)
            end = F.when(k == F.size(starts), F.size(lines)).otherwise(F.get(starts, k))
            return F.slice(lines, begin + 1, F.greatest(end - begin, F.lit(0)))

        return F.flatten(F.transform(up_to(F.size(starts) + 1), gap))

    return let(F.split(text, "\n"), of)


def later_occurrences(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """(key, starts): the sorted first lines of each document's repeated runs.

    An occurrence that overlaps the first one of the same run, as within a line repeated
    many times, is not counted, so the first occurrence stays whole.
    """
    runs = keyed(docs).select("key", F.inline(_windows(F.col("text"), width))).where(~F.col("blank")).drop("blank")
    first = (
        runs.groupBy("hash", "check")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "line")).alias("first"))
        .where("n > 1")
    )
    here = F.struct("key", "line")
    apart = (F.col("key") != F.col("first.key")) | (F.col("line") >= F.col("first.line") + width)
    return (
        runs.join(first, ["hash", "check"])
        .where((here != F.col("first")) & apart)
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("line")).alias("starts"))
    )


def remove_repeated_lines(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` as structs ``row`` with ``cleaned`` text, ``n_lines`` and ``n_removed``.

    Lines are compared without the spaces around them. Runs of blank lines are no
    repetition, and documents of fewer than three lines stay as they are. A document made
    only of repeated runs keeps its row with an empty text. Rows repeated verbatim count
    as one document.
    """
    whole = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"), text_of(docs).alias("text"))
    joined = whole.join(later_occurrences(docs, width), "key", "left")
    kept = joined.select(
        "row", "text", F.size(F.split("text", "\n")).alias("n_lines"),
        F.when(F.col("starts").isNotNull(), _without(F.col("text"), F.col("starts"), width)).alias("kept"),
    )
    return kept.select(
        "row",
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("cleaned"),
        "n_lines",
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_removed"),
    )


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after line deduplication and how many lines went."""
    out = remove_repeated_lines(documents(spark, tables_dir))
    return out.select("row.doc_id", F.col("cleaned").alias("text"), "n_lines", "n_removed")
