"""Finding passages of benchmarks in documents, also with some words replaced.

Words are compared at fixed patterns of positions. A pattern skips some positions, so that
a replaced word there does no harm. Wherever a document and a benchmark item agree on a
pattern, the two are laid side by side in that alignment and compared word by word. Items
too short for the patterns are sought as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import broadcast_if_small, documents, keyed, let, stage, up_to
from tallyline.sources.tables import read_table

# Positions that count. With up to one word in five replaced, whichever they are, one of the
# patterns fits any passage that is long enough for all of them.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
OVERLAP = 13
SIMILARITY = 0.8
TELLING = 3  # words from which a passage says something wherever it stands
# A character, with its marks, of the scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*"


def word_hashes(text: Column) -> Column:
    """A hash of each word (letters and digits, in lower case) of ``text``, in order.

    In scripts without spaces between words, each character counts as a word.
    """
    # texts with as many bytes as characters hold none of those scripts
    spaced = F.when(F.octet_length(text) > F.length(text), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    words = F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed_hashes(words: Column) -> Column:
    """(place, seed) for every pattern at every position where it fits."""

    def of(pattern: tuple[int, ...]) -> Column:
        return F.transform(
            up_to(F.size(words) - pattern[-1]),
            lambda i: F.struct(i.alias("place"), F.xxhash64(F.lit(pattern[-2]), *[F.get(words, i + k) for k in pattern]).alias("seed")),
        )

    return F.concat(*map(of, SEEDS))


def _find_whole(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where the documents hold ``items`` of a few words unchanged, as ``find_leaks`` returns it."""
    sizes = [r[0] for r in items.select(F.size("item")).distinct().collect()]  # as many as the patterns are long, at most

    def of(words: Column) -> Column:
        def runs(n: int) -> Column:
            run = lambda i: F.struct(i.alias("start_word"), F.size(words).alias("of"), F.xxhash64(F.lit(n), F.slice(words, i + 1, n)).alias("run"))
            return F.transform(up_to(F.size(words) - (n - 1)), run)

        return F.concat(*map(runs, sizes))

    sought = items.select("item_id", F.size("item").alias("n_words"), F.xxhash64(F.size("item"), "item").alias("run"))
    found = keyed(docs).select("key", F.inline(let(word_hashes(F.col("text")), of))).join(broadcast_if_small(sought), "run")
    found = found.where((F.col("n_words") >= TELLING) | (F.col("n_words") == F.col("of")))
    return found.select("key", "item_id", "start_word", "n_words", F.lit(1.0).alias("similarity")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = OVERLAP, similarity: float = SIMILARITY) -> DataFrame:
    """(key, item_id, start_word, n_words, similarity), one row per document, item and alignment.

    A leak is an item, or an aligned stretch of ``overlap`` of its words, in which at least
    the share ``similarity`` of words is equal. Reported is the item if it is found whole,
    else the best stretch. Items shorter than the longest pattern are found only whole and
    unchanged; those of fewer than TELLING words, which any text may hold, only where a document is
    nothing else. Null or empty texts match nothing. Items repeated verbatim count once.
    """
    items = benchmark.select("item_id", word_hashes(F.coalesce("text", F.lit(""))).alias("item")).distinct()
    items, long = stage(items.where(F.size("item") > 0), "items"), F.size("item") > max(s[-1] for s in SEEDS)
    short, items = items.where(~long), items.where(long)
    sought = stage(items.select("item_id", F.xxhash64("item").alias("version"), F.inline(_seed_hashes(F.col("item")))).withColumnRenamed("place", "item_place"), "seeds")
    seeds = keyed(docs).select("key", F.inline(let(word_hashes(F.col("text")), _seed_hashes)))
    hits = seeds.join(broadcast_if_small(sought), "seed")
    hits = stage(hits.select("key", "item_id", "version", (F.col("place") - F.col("item_place")).alias("shift")).distinct(), "hits")

    words = keyed(docs).join(broadcast_if_small(hits.select("key").distinct()), "key", "left_semi").distinct()
    words = words.select("key", word_hashes(F.col("text")).alias("words"))
    pairs = hits.join(words, "key").join(items.withColumn("version", F.xxhash64("item")), ["item_id", "version"])
    same = F.transform("item", lambda w, i: F.when(F.col("shift") + i >= 0, F.coalesce((F.get("words", F.col("shift") + i) == w).cast("int"), F.lit(0))).otherwise(0))
    span = F.least(F.size("item"), F.lit(overlap))

    def best(flags: Column) -> Column:
        def stretch(start: Column, size: Column) -> Column:
            equal = F.aggregate(F.slice(flags, start + 1, size), F.lit(0), lambda n, x: n + x)
            return F.struct((equal / size).alias("similarity"), (F.col("shift") + start).alias("start_word"), size.alias("n_words"))

        whole = stretch(F.lit(0), F.size(flags))
        part = F.array_max(F.transform(up_to(F.size(flags) - span + 1), lambda i: stretch(i, span)))
        return F.when(whole["similarity"] >= similarity, whole).otherwise(part)

    found = pairs.select("key", "item_id", let(same, best).alias("best")).where(F.col("best.similarity") >= similarity)
    found = found.select("key", "item_id", "best.start_word", "best.n_words", "best.similarity")
    return found if short.isEmpty() else found.union(_find_whole(docs, short))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document: where it is and how much of it is equal."""
    leaks = find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return leaks.select("key.doc_id", "item_id", "start_word", "n_words", "similarity")
