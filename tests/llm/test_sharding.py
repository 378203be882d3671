from collections import Counter

from odd_rows import no_documents, odd_documents
from tallyline.llm.sharding import assign_shards, lookup_table


def test_table_is_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = [names[i] for i in lookup_table(names, 10_007)]
    shares = Counter(table)
    assert len(table) == 10_007 and max(shares.values()) - min(shares.values()) <= 1
    without = [names[:-1][i] for i in lookup_table(names[:-1], 10_007)]
    moved = sum(a != b for a, b in zip(table, without) if a != "s9")
    assert moved < 0.15 * len(table)


def test_placement(spark):
    docs = spark.range(5_000).selectExpr("id as doc_id", "'' as text")
    placed = assign_shards(docs, ["a", "b", "c"], 101).collect()
    table = lookup_table(["a", "b", "c"], 101)
    assert len(placed) == 5_000 and all("abc"[table[r["slot"]]] == r["shard"] for r in placed)
    assert min(Counter(r["shard"] for r in placed).values()) > 1_400


def test_odd_rows(spark):
    placed = assign_shards(odd_documents(spark)).collect()
    assert len(placed) == 12 and len({r["shard"] for r in placed if r["row"]["doc_id"] == 1}) == 1
    assert assign_shards(no_documents(spark)).count() == 0
