"""Near-duplicate documents by SimHash fingerprints and exact comparison in tiles.

A fingerprint has a bit for each bit of the shingles' hashes, set when most of them set it.
Fingerprints within ``radius`` bits of each other are linked. Cut into ``radius + 2``
pieces, two such fingerprints agree in at least two pieces, so fingerprints are brought
together by every pair of pieces. Those that meet are compared exactly, in tiles of bounded
size, by exclusive-or and bit counts; two tiles whose population counts lie further apart
than the radius can't hold a link and are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import documents, keyed, stage
from tallyline.llm.components import connected_components

ship_by_value(__name__)

SHINGLE, RADIUS, SEED, TILE = 3, 2, 42, 2048
STRIP = 1 << 16


def simhash(text: str, width: int) -> int:
    """Fingerprint of the word shingles of ``text``, repeats included; 0 without words."""
    import xxhash

    # on bytes, lower() and split() know the ASCII letters and white space only
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends[min(width, len(words)) - 1 :] - 1).tolist()
    set_bits, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), STRIP):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i : i + STRIP], ends[i : i + STRIP])], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """(key, fp): every document's fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.array([simhash(t, width) for t in batch["text"]], np.uint64).view(np.int64)
            yield batch[["doc_id", "twin"]].assign(fp=own)

    found = keyed(docs).select("key.*", "text").mapInPandas(run, "doc_id bigint, twin binary, fp bigint")
    return found.select(F.struct("doc_id", "twin").alias("key"), "fp")


def links_within(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect ``values`` (unsigned, distinct) just as all pairs within ``radius`` do."""
    links, left = [], values
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for i in range(0, len(front), 64):
                near |= (np.bitwise_count(front[i : i + 64, None] ^ left) <= radius).any(0)
            front, left = left[near], left[~near]
            links += [(root, x) for x in front]
    return links


def near_links(fps: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` within ``radius`` bits."""
    pieces = radius + 2
    edges = [round(64 * i / pieces) for i in range(pieces + 1)]
    cut = [F.shiftrightunsigned("fp", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    blocks = F.array(*[F.struct(F.lit(n).alias("pair"), cut[i].alias("x"), cut[j].alias("y")) for n, (i, j) in enumerate(combinations(range(pieces), 2))])
    met = fps.select("fp", F.explode(blocks).alias("block"))
    # joined by merging: Spark takes the blocks to be no larger than the fingerprints they come from, and would broadcast them
    met = met.join(met.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1").hint("merge"), "block")
    small = met.where(F.col("n") <= tile).groupBy("block").agg(F.collect_list("fp").alias("values")).select("values")
    # more than fit a tile: cut by population count, and further by hash
    part = F.pmod(F.xxhash64("fp"), F.ceil(F.col("n") / tile))
    tiles = met.where(F.col("n") > tile).groupBy("block", F.bit_count("fp").alias("bits"), part.alias("part")).agg(F.collect_list("fp").alias("values"))
    a, b = tiles.alias("a"), tiles.alias("b").hint("merge")
    ahead = (F.col("b.bits") > F.col("a.bits")) | ((F.col("b.bits") == F.col("a.bits")) & (F.col("b.part") >= F.col("a.part")))
    pairs = a.join(b, (F.col("a.block") == F.col("b.block")) & ahead & (F.col("b.bits") <= F.col("a.bits") + radius))
    large = pairs.select(F.array_distinct(F.concat("a.values", "b.values")).alias("values"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [x for v in batch["values"] for x in links_within(np.asarray(v, np.int64).view(np.uint64), radius)]
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return small.union(large).mapInPandas(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """(key, fp, root, component_id) of every document.

    ``root`` is the smallest fingerprint that can be reached over links, and tells components
    apart. ``component_id`` is the smallest doc_id in the component, null only where no
    document there has an id; components that share an id may have it in common. Documents without words have
    fingerprint 0, which links like any other. Rows repeated verbatim each give a row.
    """
    found = stage(fingerprints(docs, width), "simhashes")
    distinct = found.groupBy("fp").agg(F.min("key.doc_id").alias("least"))
    groups = connected_components(near_links(distinct.select("fp"), radius))
    rooted = distinct.join(groups, F.col("fp") == F.col("node"), "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    rooted = stage(rooted, "components")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return found.join(rooted.join(least, "root").select("fp", "root", "component_id"), "fp").select("key", "fp", "root", "component_id")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the component it belongs to."""
    out = near_duplicates(documents(spark, tables_dir))
    return out.select("key.doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
