"""Cleaning documents line by line, and rejecting those of which too little is left.

Each line is judged by itself: whether it reads like prose, lists links, or says what pages say
everywhere. Lines that fail go. A document that loses most of its words with them was no prose
to begin with. Documents with hardly any words, or that mostly repeat themselves, are rejected
before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import documents, let, text_of, up_to

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5  # words in a window that counts as repeated
LEAST_WORDS = 10
MOST_REPEATED = 0.2
MOST_LOST = 0.5

# A sentence ends here, perhaps with quotes or brackets after the mark. Thai and Lao have no such mark.
SENTENCE_END = r"""[.!?:;…。！？؟۔।։။។][\p{Pe}\p{Pf}"']*(\s|$)|[\p{IsThai}\p{IsLao}]"""
MARK = r"[!-/:-@\[-`{-~]"
SPARE_MARKS = 5  # marks that a line may have besides one for each word
LINK_SEPARATOR = r"\s[|>»›•·](?=\s)"
LINKS = 2  # separators from which a line is navigation
# What pages say everywhere, whatever they are about.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "terms of (use|service)", "privacy policy", "cookie",
    "enable javascript", "skip to (main )?content", "sign up for", "subscribe to our", "share (this|on)", "lorem ipsum",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
)
BOILERPLATE_WORDS = 25  # longer lines speak of these things rather than being them


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of the ``words`` lie in a window of words that the text holds twice or more."""

    def hashes(words: Column) -> Column:
        return F.transform(up_to(F.size(words) - (window - 1)), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def twice(windows: Column) -> Column:
        same = lambda w, i: F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False)) | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, same), lambda w: w["place"]))

    def covered(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        # overlapping windows count once
        longer = lambda done, i: F.struct((done["n"] + i + window - F.greatest(i, done["end"])).alias("n"), (i + window).alias("end"))
        n = F.aggregate(let(windows, twice), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), longer, lambda done: done["n"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), n).otherwise(0)  # most texts repeat nothing

    return let(let(words, hashes), covered)


def reads_well(line: Column, words: Column) -> Column:
    """Whether a line with that many words passes the rules on punctuation, navigation and boilerplate."""
    punctuation = line.rlike(SENTENCE_END) & (F.regexp_count(line, F.lit(MARK)) <= words + SPARE_MARKS)
    navigation = F.regexp_count(line, F.lit(LINK_SEPARATOR)) >= LINKS
    boilerplate = (words <= BOILERPLATE_WORDS) & line.rlike("(?iu)" + "|".join(BOILERPLATE))
    return punctuation & ~navigation & ~boilerplate


def clean_lines(docs: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """``docs`` as structs ``row`` with their ``cleaned`` text, what was counted, and ``kept``.

    n_words, word_chars, n_symbols, n_dup_lines (lines that equal an earlier one) and n_repeat_words
    describe the text as given, n_lost_words what its failed lines held. ``base_failed`` documents
    have fewer than LEAST_WORDS words or repeat too many; kept ones pass that and lose at most the
    share ``most_lost`` of their words. Lines without a word stay. Null and empty texts have no words
    and aren't kept. Every row is judged by itself, so repeated rows get the same verdict.
    """
    judged = lambda line: let(F.size(words_of(line)), lambda n: F.struct(line.alias("line"), n.alias("n"), ((n == 0) | reads_well(line, n)).alias("good")))
    rows = docs.select(F.struct("*").alias("row"), text_of(docs).alias("text"))
    rows = rows.select("row", "text", words_of(F.col("text")).alias("words"), F.transform(F.split("text", "\n"), judged).alias("lines"))
    full = F.filter("lines", lambda x: x["n"] > 0)
    counted = rows.select(
        "row", F.array_join(F.transform(F.filter("lines", lambda x: x["good"]), lambda x: x["line"]), "\n").alias("cleaned"),
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(F.transform(full, lambda x: x["line"])))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        F.aggregate(F.filter("lines", lambda x: ~x["good"]), F.lit(0), lambda n, x: n + x["n"]).cast("bigint").alias("n_lost_words"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MOST_REPEATED) * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= most_lost * F.col("n_words")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping after cleaning, and what speaks for or against them."""
    return clean_lines(documents(spark, tables_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words"
    )
