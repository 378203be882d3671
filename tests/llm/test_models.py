"""Quality and toxicity against the labels of documents that were not learnt from."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from odd_rows import no_documents, odd_documents
from tallyline.llm import toxicity
from tallyline.llm.quality import FEATURES, judge_quality, posteriors, score_quality
from tallyline.llm.toxicity import SHARED_DISCOUNT, UNSEEN, expressions_of, score_documents, score_toxicity, shared_end, shared_likelihoods
from tallyline.sources.tables import read_table


def test_accuracies_are_recovered():
    pick = np.random.default_rng(1)
    good, true = pick.random(20_000) < 0.7, np.array([0.95, 0.9, 0.8, 0.7])
    right = pick.random((20_000, 4)) < true
    votes = np.where(right == good[:, None], 1, -1) * (pick.random((20_000, 4)) < 0.8)
    patterns, inverse, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    belief, accuracy = posteriors(patterns, counts)
    assert np.abs(accuracy - true).max() < 0.03
    assert ((belief[inverse.ravel()] > 0.5) == good).mean() > 0.9


def test_quality_agrees_with_labels(spark, sf001):
    labels = read_table(spark, sf001, "labels").where("quality is not null")
    rows = score_quality(spark, sf001).join(labels, "doc_id").collect()
    assert np.mean([r["kept"] for r in rows if r["quality"] == 1]) > 0.98
    assert np.mean([r["kept"] for r in rows if r["quality"] == 0]) < 0.15


def test_training_rows_stay_off_the_driver(spark):
    docs = spark.range(1_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Made up for the test, number "), "id").alias("text"))
    tracemalloc.start()
    scored = judge_quality(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scored.count() == 1_000
    assert peak < 1_000 * FEATURES * np.dtype(np.float32).itemsize / 2


def test_toxicity_agrees_with_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = score_documents(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    ordinary = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert np.mean(toxic) > 0.9 and np.mean(ordinary) < 0.02


def test_shared_likelihoods_equal_a_recursive_model(spark):
    words = spark.createDataFrame([("banana",), ("bandana",), ("ananas",), ("\u00e9\U0001f600",), ("incomprehensible",)], "word string")
    expressions = words.select(F.explode(expressions_of(F.col("word"))).alias("expression")).distinct()
    seen = [r[0] for r in expressions.collect()]
    assert {"^b", "^ba", "^banana$", "rehensibl", "^\u00e9\U0001f600$"} <= set(seen) and max(map(len, seen)) == 9
    ends = {x[i:] for x in seen for i in range(len(x))}

    def likelihood(end):
        if not end:
            return UNSEEN
        before = lambda x: sum(y[1:] == x for y in ends if len(y) > 1)
        others = [n for n in (before(x) for x in ends if len(x) == len(end) and x[:-1] == end[:-1]) if n]
        return (max(before(end) - SHARED_DISCOUNT, 0) + SHARED_DISCOUNT * len(others) * likelihood(end[1:])) / sum(others)

    found = {r["end"]: r["shared"] for r in shared_likelihoods(expressions, expressions).collect()}
    known = [r[0] for r in expressions.select(shared_end("expression")).distinct().collect()]
    assert set(known) == {x[1:] for x in seen}
    assert all(abs(found[x] - likelihood(x)) < 1e-9 for x in known)


def test_rare_words_count_like_frequent_ones(spark, monkeypatch):
    texts = spark.createDataFrame([(1, "a a a b"), (2, "b c"), (2, "b c"), (3, " ")], "key int, text string")
    ratios = spark.createDataFrame([("a", 3, 5.0), ("b", 3, 1.0), ("c", 2, -1.0)], "word string, n int, ratio double").withColumn("word", F.xxhash64("word"))
    for rows in (1_000, 3, 1):  # all words are frequent, some are, none is
        monkeypatch.setattr(toxicity, "NARROW_ROWS", rows)
        found = {r["key"]: (r["whole"], r["telling"]) for r in toxicity.compare(texts, ratios).collect()}
        assert found == {1: (4.0, 4.5), 2: (0.0, 0.0)}


def test_odd_rows(spark):
    docs, none = odd_documents(spark), no_documents(spark)
    rows = judge_quality(docs).collect()
    assert len(rows) == 12 and all(0 <= r["score"] <= 1 for r in rows)
    assert not any(r["kept"] for r in rows if not (r["row"]["text"] or "").strip())
    assert judge_quality(none).count() == 0
    labels = spark.createDataFrame([(1, 1), (3, 0), (5, 0), (None, 1), (6, None), (99, 1), (5, 0)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        rows = score_toxicity(docs, known).collect()
        assert len(rows) == 12 and all(0 <= r["score"] <= 1 for r in rows)
        assert score_toxicity(none, known).count() == 0
