"""Scoring toxicity with two language models, one of toxic and one of ordinary documents.

Both are interpolated Kneser-Ney models of the characters in words, so they also know the
inflected forms of an insult. The next character is likely if it was often seen in the class
after the same characters. Whatever is rare in the class falls back on shorter contexts, whose
counts both classes share. A text is judged by how much likelier its words are under the
toxic model, in relation to its length.

The models are tables that grow with the corpus. They are joined with the distinct words of all
documents, and the words' ratios with the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import broadcast_if_small, documents, let, row_key, stage, text_of, up_to
from tallyline.sources.tables import read_table

ORDER = 9  # characters of the longest expressions, the predicted one included
SHARED_ORDER = ORDER - 1  # the same for the fallback that both classes share
CALIBRATION_ROWS = 20_000
NARROW_ROWS = 1_000_000  # most rows of two numbers that are broadcast
DISCOUNT = 2  # occurrences in a class that don't yet count for an expression
SHARED_DISCOUNT = 0.75
UNSEEN = 1e-3  # likelihood of a character without any context
TELLING = 2  # log-likelihood ratio from which a word speaks for toxicity
FOLDS = 5
CLASSES = ("ordinary", "toxic")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}_]+"), "")


def expressions_of(word: Column) -> Column:
    """Each character of the word and its end, with the characters before it."""

    def of(chars: Column) -> Column:
        def ending(i: Column) -> Column:
            start = F.greatest(i + 3 - ORDER, F.lit(1))
            return F.array_join(F.slice(chars, start, i + 3 - start), "")

        return F.transform(up_to(F.size(chars) - 1), ending)

    return let(F.split(F.concat(F.lit("^"), word, F.lit("$")), ""), of)


def before_last(expression: str) -> Column:
    return F.left(expression, F.length(expression) - 1)


def fold(doc_id: Column, folds: int = FOLDS) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def shared_end(expression: str) -> Column:
    """The part of an expression that the shared fallback knows: never its first character."""
    return F.right(F.col(expression), F.least(F.length(expression) - 1, F.lit(SHARED_ORDER)))


def shared_likelihoods(expressions: DataFrame, wanted: DataFrame) -> DataFrame:
    """(end, shared): P(last character | those before it) for each ``shared_end`` of ``wanted``.

    They follow from the continuation counts of all ``expressions``, among which are ``wanted``.
    A shorter expression counts once for each different character seen before it.
    """
    suffixes = lambda c: F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.substring(c, i, F.lit(ORDER)))
    longest = expressions.select(F.right("expression", F.lit(SHARED_ORDER + 1)).alias("longest")).distinct()
    longer = longest.select(F.explode(suffixes("longest")).alias("longer")).distinct().where(F.length("longer") > 1)
    counts = longer.groupBy(F.substring("longer", 2, ORDER).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    counts = stage(counts.withColumn("context", before_last("part")), "continuations")
    totals = counts.groupBy("context").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("different"))
    levels = stage(counts.join(totals, "context").select(
        "part", (F.greatest(F.col("n") - SHARED_DISCOUNT, F.lit(0)) / F.col("total")).alias("own"), (SHARED_DISCOUNT * F.col("different") / F.col("total")).alias("rest")
    ), "levels")
    ends = wanted.select(shared_end("expression").alias("end")).distinct()
    chains = ends.select("end", F.explode(suffixes("end")).alias("part")).join(broadcast_if_small(levels), "part")
    chains = chains.groupBy("end").agg(F.array_sort(F.collect_list(F.struct(F.length("part").alias("size"), "own", "rest"))).alias("chain"))
    return chains.select("end", F.aggregate("chain", F.lit(UNSEEN), lambda p, level: level["own"] + level["rest"] * p).alias("shared"))


def count_words(labelled: DataFrame) -> DataFrame:
    """(word, n, ordinary, toxic): how often each word of the documents (text, toxic) occurs at
    all and in either class. Documents without a label belong to no class."""
    words = labelled.select(F.explode(words_of(F.col("text"))).alias("word"), "toxic")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))


def train(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log-likelihood ratios, toxic to ordinary, learnt from counted ``words``.

    The first table (expression, ratio) holds the expressions that count in a class. The second
    (context, fallback) serves for all others: there the shared likelihood cancels out and only
    its weights differ, if at all. Both name strings by their 64-bit hashes. The larger class is
    scaled to the smaller, so that both fall back alike.
    """
    seen = words.where("ordinary + toxic > 0").select(F.explode(expressions_of(F.col("word"))).alias("expression"), *CLASSES)
    seen = stage(seen.groupBy("expression").agg(*[F.sum(c).alias(c) for c in CLASSES]), "expressions")
    totals = [n or 0 for n in seen.agg(*[F.sum(c) for c in CLASSES]).first()]
    scaled = {c: F.col(c) * (min(totals) / max(n, 1)) for c, n in zip(CLASSES, totals, strict=True)}
    own = {c: F.greatest(n - DISCOUNT, F.lit(0.0)) for c, n in scaled.items()}
    context = F.xxhash64(before_last("expression")).alias("context")
    contexts = seen.groupBy(context).agg(
        *[F.greatest(F.sum(scaled[c]), F.lit(1e-9)).alias(f"{c}_total") for c in CLASSES], *[F.sum(own[c]).alias(f"{c}_known") for c in CLASSES]
    )
    rest = {c: F.greatest(1 - F.col(f"{c}_known") / F.col(f"{c}_total"), F.lit(1e-3)) for c in CLASSES}
    # elsewhere both weights are 1
    contexts = stage(contexts.where("ordinary_known + toxic_known > 0").select("context", *[f"{c}_total" for c in CLASSES], *[rest[c].alias(f"{c}_rest") for c in CLASSES]), "contexts")
    likely = {c: own[c] / F.col(f"{c}_total") + F.col(f"{c}_rest") * F.col("shared") for c in CLASSES}
    counting = seen.where((own["ordinary"] > 0) | (own["toxic"] > 0))
    shared = stage(shared_likelihoods(seen, counting), "shared")
    known = counting.select("*", context, shared_end("expression").alias("end")).join(broadcast_if_small(contexts), "context").join(broadcast_if_small(shared), "end")
    ratios = known.select(F.xxhash64("expression").alias("expression"), F.log(likely["toxic"] / likely["ordinary"]).alias("ratio"))
    fallbacks = contexts.select("context", F.log(F.col("toxic_rest") / F.col("ordinary_rest")).alias("fallback"))
    return stage(ratios, "ratios"), stage(fallbacks, "fallbacks")


def word_ratios(words: DataFrame, ratios: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """(word, n, ratio) of every word, named by its 64-bit hash."""
    parts = words.select(F.xxhash64("word").alias("word"), "n", F.explode(expressions_of(F.col("word"))).alias("expression"))
    parts = parts.select("word", "n", F.xxhash64("expression").alias("expression"), F.xxhash64(before_last("expression")).alias("context"))
    parts = parts.join(broadcast_if_small(ratios, NARROW_ROWS), "expression", "left").join(broadcast_if_small(fallbacks, NARROW_ROWS), "context", "left")
    return parts.groupBy("word", "n").agg(F.sum(F.coalesce("ratio", "fallback", F.lit(0.0))).alias("ratio"))


def compare(texts: DataFrame, ratios: DataFrame) -> DataFrame:
    """(key, whole, telling) of the ``texts`` with words: the mean ratio of the words, and the
    length-normalised evidence of telling ones.

    ``ratios`` are those of all words. The frequent ones, at most NARROW_ROWS by their share of
    all occurrences, are broadcast; only occurrences of the others are shuffled."""
    words = texts.select("key", F.posexplode(F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))).alias("place", "word"))
    least = (ratios.agg(F.sum("n")).first()[0] or 0) / NARROW_ROWS
    frequent = F.broadcast(ratios.where(F.col("n") >= least).select("word", "ratio"))
    rare = ratios.where(F.col("n") < least).select("word", "ratio")
    found = words.join(frequent, "word").unionByName(words.join(frequent, "word", "left_anti").join(rare, "word"))
    sums = found.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("place") == 0).alias("copies"),
        F.sum("ratio").alias("ratio"), F.sum(F.greatest(F.col("ratio") - TELLING, F.lit(0.0))).alias("evidence"),
    )
    # a row repeated verbatim gives all its words again
    return sums.select("key", (F.col("ratio") / F.col("n")).alias("whole"), (F.col("evidence") / F.sqrt(F.col("n") * F.col("copies"))).alias("telling"))


def calibrate(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights and constant of a logistic model, by Newton's method with a slight ridge."""
    x = np.column_stack((x, np.ones(len(x))))
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def short_key(docs: DataFrame) -> Column:
    """The rows' keys with a 64-bit hash of the text, as every word of a document is shuffled with its key.

    Only rows that share an id, or have none, need the hash to tell them apart.
    """
    key = row_key(docs)
    return F.struct(key["doc_id"].alias("doc_id"), F.xxhash64(key["twin"]).alias("twin"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` as structs ``row`` with ``score``, the probability that a document is toxic.

    ``labels`` (doc_id, toxic) are the ones to learn from. Seven eighths of them give the
    models' counts, and at most CALIBRATION_ROWS of the rest turn ratios into probabilities.
    Documents without words have ratio 0. With too few labels to tell the classes apart, all
    scores are close to the share of toxic ones, or 0.5 without any labels. Labels that are null or of an unknown document
    teach nothing; a document with differing labels counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    known = stage(known.withColumn("apart", F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0), "labels")
    texts = docs.select(short_key(docs).alias("key"), text_of(docs).alias("text"))
    learnt = broadcast_if_small(known.where("not apart"))
    words = stage(count_words(texts.select("key.doc_id", "text").join(learnt, "doc_id", "left")), "words")
    measured = stage(compare(texts, stage(word_ratios(words, *train(words)), "word-ratios")), "measures")

    sample = docs.select(short_key(docs).alias("key")).distinct().join(measured, "key", "left").fillna(0.0)
    sample = sample.join(known.where("apart"), F.col("key.doc_id") == F.col("doc_id"))
    rows = sample.orderBy(F.xxhash64("doc_id", F.lit(1)), "key").limit(CALIBRATION_ROWS).select("whole", "telling", "toxic").toPandas()
    whole, telling, constant = map(float, calibrate(rows[["whole", "telling"]].to_numpy(float), rows["toxic"].to_numpy(float)))

    evidence = F.coalesce("whole", F.lit(0.0)) * whole + F.coalesce("telling", F.lit(0.0)) * telling + constant
    scored = docs.select(F.struct("*").alias("row"), short_key(docs).alias("key")).join(broadcast_if_small(measured), "key", "left")
    return scored.select("row", (1 / (1 + F.exp(-evidence))).alias("score"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(fold(F.col("doc_id")) != 0)
    scored = score_toxicity(documents(spark, tables_dir), labels)
    return scored.select("row.doc_id", (fold(F.col("row.doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
