"""Judging the quality of documents without labelled examples.

Simple heuristics overlap: each calls some documents good or bad and abstains on the others.
How far each can be trusted follows from how they agree over the whole corpus:
expectation-maximisation estimates the accuracy of each, and with that the probability that
a document is good. Those probabilities then train a linear scorer on hashed features,
which sees more of a text than the heuristics do and judges every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import documents, keyed, row_key, stage, text_of

ship_by_value(__name__)

# (name, ordinary up to, bad from) of the measures. A labeller for each calls a document bad
# from its limit on and else abstains, as one good trait doesn't make a good document.
MEASURES = (
    ("repeated", 0.03, 0.12),  # words equal to the word before
    ("monotonous", 0.55, 0.75),  # words seen before within the same hundred words
    ("symbols", 0.005, 0.03),  # characters that are neither letters, digits, spaces nor . , ; : ' -
    ("capitals", 0.08, 0.2),  # capitals among the letters
    ("unworded", 0.03, 0.15),  # words other than letters with at most one mark behind
    ("crowded", 0.02, 0.1),  # words with two or more marks in a row
)
# Two more call a document good: when all measures are ordinary, and when none is bad.
LABELLERS = (*[name for name, _, _ in MEASURES], "ordinary", "unsuspicious")
FEATURES = 1 << 11
TRAINING_ROWS = 8_000
THRESHOLD = 0.5


def byte_classes() -> np.ndarray:
    """Letters and digits by kind, white space as one; other bytes are left as they are."""
    table = np.arange(256, dtype=np.uint8)
    for chars, to in ((b"abcdefghijklmnopqrstuvwxyz", b"a"), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"A"), (b"0123456789", b"0"), (b" \t\r\f\v", b" ")):
        table[list(chars)] = to[0]
    table[128:] = ord("a")
    return table


def measures(text: str, classes: np.ndarray) -> tuple[list[float], np.ndarray]:
    """The labellers' measures and the text's bytes by class."""
    data = text.encode("utf-8", "surrogatepass")
    kinds = classes[np.frombuffer(data, np.uint8)]
    counts = np.bincount(kinds, minlength=256)
    letters, capitals = counts[ord("a")] + counts[ord("A")], counts[ord("A")]
    plain = counts[[*b"aA0 \n.,;:'-"]].sum()
    words = data.split()
    n = max(len(words), 1)
    space = (kinds == ord(" ")) | (kinds == ord("\n"))
    mark = ~(space | (kinds == ord("a")) | (kinds == ord("A")) | (kinds == ord("0")))
    before = np.concatenate(([True], space[:-1])) if len(kinds) else space
    double = mark.copy()
    double[1:] &= mark[:-1]
    double[:1] = False
    alone = mark & before
    doubles = double & ~np.concatenate(([False], double[:-1])) if len(kinds) else double
    return [
        sum(map(eq, words, words[1:])) / n,
        1 - sum(len(set(words[i : i + 100])) for i in range(0, len(words), 100)) / n if words else 0.0,
        float(len(kinds) - plain) / max(len(kinds), 1),
        capitals / max(letters, 1),
        (alone.sum() + doubles.sum()) / n,
        doubles.sum() / n,
    ], kinds


def features(values: list[float], kinds: np.ndarray, size: int) -> np.ndarray:
    """Hashed shares of three-character shapes, and the measures."""
    out = np.zeros(size, np.float32)
    if len(kinds) > 2:
        k = kinds.astype(np.uint32)
        shapes = ((k[:-2] << np.uint32(16) | k[1:-1] << np.uint32(8) | k[2:]) * np.uint32(2_654_435_761)) >> np.uint32(16)
        out += np.sqrt(np.bincount(shapes % np.uint32(size - len(values)), minlength=size) / len(shapes))
    out[size - len(values) :] = np.sqrt(values)
    return out


def votes(values: list[float]) -> list[int]:
    """1 for good, -1 for bad and 0 for an abstention, by labeller."""
    bad = [-int(v >= limit) for v, (_, _, limit) in zip(values, MEASURES, strict=True)]
    ordinary = all(v <= limit for v, (_, limit, _) in zip(values, MEASURES, strict=True))
    return [*bad, int(ordinary), int(not any(bad))]


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each pattern of votes, and the accuracy of each labeller.

    Abstentions say nothing. At the start, all labellers are trusted alike.
    """
    cast, accuracy, share = patterns != 0, np.full(patterns.shape[1], 0.8), 0.5
    for _ in range(rounds):
        weights = np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-np.clip(patterns @ weights + np.log(share / (1 - share)), -60, 60)))
        right = np.where(patterns == 1, good[:, None], 1 - good[:, None]) * cast
        before = accuracy
        accuracy = np.clip((counts @ right + 8) / (counts @ cast + 10), 0.01, 0.999)
        share = (counts @ good + 1) / (counts.sum() + 2)
        if np.abs(accuracy - before).max() < 1e-9:
            break
    return good, accuracy


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, rounds: int = 400) -> np.ndarray:
    """Weights (the last is the constant) of a logistic model of the probabilities ``y``."""
    weights, speed = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    # a few rows at a time, as a copy of them all in double precision takes twice the room of the rows
    squares = [(x[i : i + 256].astype(np.float64) ** 2).sum(1) for i in range(0, len(x), 256)]
    step = 4 / (1 + np.concatenate(squares).mean()) if len(x) else 0
    for _ in range(rounds if len(x) else 0):
        ahead = weights + 0.9 * speed
        miss = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1].astype(np.float32) + ahead[-1], -30, 30))) - y
        slope = np.append(miss.astype(np.float32) @ x / len(x) + ridge * ahead[:-1], miss.mean())
        speed = 0.9 * speed - step * slope
        weights = weights + speed
    return weights


def judge_quality(docs: DataFrame, training_rows: int = TRAINING_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` as structs ``row`` with ``score`` (0 to 1, higher is better) and ``kept``.

    The labellers vote on every document. The scorer is trained on at most ``training_rows``
    documents, those with the smallest hashes of their ids, and scores all. Documents
    without text are rejected with score 0. Rows repeated verbatim get equal scores.
    """
    names = list(LABELLERS)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = byte_classes()
        for batch in batches:
            yield pd.DataFrame([votes(measures(t, classes)[0]) for t in batch["text"]], columns=names)

    texts = keyed(docs).where(F.trim("text") != "")
    ballots = texts.select("text").mapInPandas(vote, ", ".join(f"{n} int" for n in names))
    counted = ballots.groupBy(*names).count().collect()  # at most 3 to the number of labellers
    patterns = np.array([r[:-1] for r in counted], int).reshape(-1, len(names))
    good, _ = posteriors(patterns, np.array([r[-1] for r in counted], float))
    known = {tuple(map(int, p)): float(g) for p, g in zip(patterns, good, strict=True)}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = byte_classes()
        for batch in batches:
            seen = [measures(t, classes) for t in batch["text"]]
            yield batch[["key"]].assign(x=[zlib.compress(features(v, k, FEATURES).tobytes(), 1) for v, k in seen], y=[known.get(tuple(votes(v)), 0.5) for v, _ in seen])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches for row in zip(batch["x"], batch["y"], strict=True)]
        if rows:
            x = np.empty((len(rows), FEATURES), np.float32)
            for i, (packed, _) in enumerate(rows):
                x[i] = np.frombuffer(zlib.decompress(packed), np.float32)
            yield pd.DataFrame({"weights": [fit_linear(x, np.array([y for _, y in rows]))]})

    order = (F.xxhash64("key"), "key")
    chosen = texts.select("key").orderBy(*order).limit(training_rows)
    sample = texts.join(F.broadcast(chosen), "key", "left_semi").mapInPandas(describe, "key struct<doc_id:bigint,twin:binary>, x binary, y double")
    # trained in a task, so that the driver gets the weights and none of the rows
    trained = sample.orderBy(*order).limit(training_rows).select("x", "y").mapInPandas(train, "weights array<double>").first()
    weights = np.array(trained["weights"]) if trained else np.zeros(FEATURES + 1)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        classes = byte_classes()
        x = np.stack([features(*measures(t, classes), FEATURES) for t in text]) if len(text) else np.zeros((0, FEATURES))
        own = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -60, 60)))
        return pd.Series(np.where(text.str.strip() == "", 0.0, own))

    scored = docs.select(F.struct("*").alias("row"), score(text_of(docs)).alias("score"))
    return scored.select("row", "score", (F.col("score") >= threshold).alias("kept"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    return judge_quality(documents(spark, tables_dir)).select("row.doc_id", "score", "kept")
