import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from odd_rows import no_documents, odd_documents
from tallyline.llm.simhash import links_within, near_duplicates, near_links, simhash


def plain_simhash(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint():
    for text in ("", " \n", "One", "A b", "a  B\tc", "\u00c9t\u00e9 \u00a0x y\x1cz A a a a a a a", "w " * 70_000):
        assert simhash(text, 3) == plain_simhash(text)


def roots(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("tile", [2, 2048])
def test_links_connect_what_all_pairs_connect(spark, tile):
    pick = random.Random(4)
    values = {pick.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(6):
            v ^= 1 << pick.randrange(64) | 1 << pick.randrange(64)
            values.add(v)
    values = [int(v) for v in np.array(sorted(values), np.uint64).view(np.int64)]
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp bigint"), 2, tile).collect()
    assert set(map(tuple, links)) <= {(a, b) for a in values for b in values}
    assert roots(values, links) == roots(values, pairs)


def test_links_within_one_tile():
    assert links_within(np.array([0, 1, 3, 7, 255], np.uint64), 1) == [(0, 1), (0, 3), (0, 7)]


def test_near_and_odd_documents(spark):
    rows = {(r["key"]["doc_id"], r["key"]["twin"]): r for r in near_duplicates(odd_documents(spark)).collect()}
    assert len(rows) == 11
    assert {r["component_id"] for r in rows.values() if r["fp"] == 0} == {2}
    by_id = {k[0]: r["component_id"] for k, r in rows.items()}
    assert by_id[6] == 5 and by_id[7] == 7
    assert near_duplicates(no_documents(spark)).count() == 0


def test_fingerprints_by_block_are_not_broadcast(spark):
    # few enough to be broadcast, but not once each is there for every pair of pieces
    links = near_links(spark.range(3000).select(F.xxhash64("id").alias("fp")).distinct())
    links.collect()
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()
