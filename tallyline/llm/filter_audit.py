"""What each quality filter removes, alone and after others, in every order of the filters.

Five filters look at a document: four at its text alone, the last at whether an earlier document
has the same text. That is found with radix tries: each holds the texts of a stretch of the
alphabet, branching where they differ, with the smallest id of a text at its end. A first trie
for each batch settles copies that lie together, so only one of them travels on with its text.
Every document ends as a mask of the filters it fails, and counts of masks answer all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import documents, let, stage, text_of, up_to
from tallyline.sources.tables import read_table

ship_by_value(__name__)

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COPY = 1 << FILTERS.index("E")
SPACES = r"[\x20\x09-\x0D]+"
TRIE_BYTES = 64 << 20  # of different texts that one trie holds
PREFIX = 64
ROW = "doc_id bigint, part string, mask int, n bigint"


def own_mask(text: Column) -> Column:
    """Bits of the filters that the text fails by itself: few words, repeated words, capitals, symbols."""

    def of(words: Column) -> Column:
        capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
        fails = (F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words), 100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]"))
        return sum((F.when(bad, 1 << i).otherwise(0) for i, bad in enumerate(fails)), F.lit(0))

    return let(F.array_remove(F.split(text, SPACES), ""), of)


class Node:
    """A point that texts reach after the same bytes; ``least`` is the smallest id of those that end here."""

    __slots__ = ("branches", "least")

    def __init__(self):
        self.branches: dict[int, tuple[bytes, Node]] = {}
        self.least: float | None = None


def common_bytes(a: bytes, b: bytes) -> int:
    """The length of the longest prefix that two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: Node, text: bytes, doc_id: float) -> Node:
    """The node at the end of ``text``, made if it's new, with ``doc_id`` taken into account."""
    node, rest = root, text
    while rest:
        label, below = node.branches.get(rest[0], (b"", None))
        if below is None:
            node.branches[rest[0]] = rest, below = rest, Node()
            node, rest = below, b""
        elif rest.startswith(label):
            node, rest = below, rest[len(label) :]
        else:
            same = common_bytes(label, rest)
            fork = Node()
            fork.branches[label[same]] = label[same:], below
            node.branches[rest[0]] = label[:same], fork
            node, rest = fork, rest[same:]
    node.least = doc_id if node.least is None else min(node.least, doc_id)
    return node


def read_into(root: Node, rows: pd.DataFrame) -> pd.DataFrame:
    """The rows with ``rank``, their id or infinity, and the ``end`` of their text in the trie."""
    rank = rows["doc_id"].astype("Float64").fillna(float("inf")).astype(float)
    return rows.assign(rank=rank, end=[insert(root, t, i) for t, i in zip(rows["text"], rank, strict=True)])


def settle_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks all copies in a batch but the first of each text, which alone keeps its text."""
    for batch in batches:
        rows = read_into(Node(), batch)
        later = rows["rank"] > [end.least for end in rows["end"]]
        settled = rows.assign(n=1, text=None, mask=rows["mask"] | COPY)[later]
        # rows with equal ids and texts share their verdict
        firsts = rows[~later].assign(end=rows["end"].map(id)).groupby(["end", "part"], sort=False)
        firsts = firsts.agg(doc_id=("doc_id", "first"), mask=("mask", "first"), n=("text", "size"), text=("text", "first")).reset_index()
        yield pd.concat([x[["doc_id", "part", "mask", "n", "text"]] for x in (settled, firsts)])


def settle_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks copies among all rows of a partition."""
    root = Node()
    parts = [read_into(root, batch).drop(columns="text") for batch in batches]
    for rows in parts:
        copies = rows["rank"] > [end.least for end in rows["end"]]
        yield rows.assign(mask=rows["mask"].where(~copies, rows["mask"] | COPY))[["doc_id", "part", "mask", "n"]]


def by_prefix(texts: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``texts`` in ranges of their order, equal ones together, with about ``trie_bytes`` in each.

    The ranges are cut by a prefix, which grows until no prefix holds more text than one trie may.
    """
    size, parts = PREFIX, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        prefix, length = F.substring("text", 1, size), F.octet_length("text")
        kinds = texts.groupBy(F.xxhash64(prefix).alias("prefix"), F.xxhash64("text").alias("text")).agg(F.max(length).alias("bytes"))
        held = kinds.groupBy("prefix").agg(F.sum("bytes").alias("held"), F.max("bytes").alias("longest"))
        fullest, longest, total = held.agg(F.max("held"), F.max(F.when(F.col("held") > trie_bytes, F.col("longest"))), F.sum("held")).first()
        if (fullest or 0) <= trie_bytes or size >= longest:
            return texts.repartitionByRange(max(parts, -(-(total or 0) // trie_bytes)), prefix)
        size *= 8


def failure_masks(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """(doc_id, part, mask, n): which filters the documents of each source fail, as bits.

    A document is a copy if one with a smaller id has the same text. Rows without an id come after
    all others; those with equal ids and texts aren't copies of each other and give one row with
    their number ``n``.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(docs["source"].cast("string"), F.lit("")).alias("part"),
        own_mask(text_of(docs)).alias("mask"), F.lit(1).cast("bigint").alias("n"), text_of(docs).cast("binary").alias("text"),
    )
    rows = stage(rows.mapInPandas(settle_batches, f"{ROW}, text binary"), "texts")
    open_rows = by_prefix(rows.where("text is not null"), trie_bytes)
    return rows.where("text is null").drop("text").union(open_rows.mapInPandas(settle_partition, ROW))


def audit_filters(docs: DataFrame, labels: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per source (``part``), order of the filters and step, with what that step does there.

    kept, removed, redundant (failing documents that were already gone), unique_fails (documents that
    fail this filter only), good_lost and toxic_lost (removed ones with that label), and shapley (what
    this filter removes, summed over all orders). Null texts and sources are empty ones. Labels
    of unknown documents and null labels count nothing; of differing ones the larger holds.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = failure_masks(docs, trie_bytes).join(known, "doc_id", "left")
    labelled = lambda name: F.sum(F.when(F.col(name) == 1, F.col("n")).otherwise(0))
    masks = stage(rows.groupBy("part", "mask").agg(F.sum("n").alias("n"), labelled("quality").alias("good"), labelled("toxic").alias("toxic")), "masks")

    bit = lambda place: F.call_function("shiftleft", F.lit(1), F.instr(F.lit(FILTERS), F.substring("filter_order", place, 1)) - 1)
    steps = masks.select("*", F.explode(F.lit(ORDERS)).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumns({"own": bit(F.col("step")), "before": F.aggregate(up_to(F.col("step") - 1), F.lit(0), lambda n, i: n + bit(i + 1))})
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    count = lambda condition, what="n": F.sum(F.when(condition, F.col(what)).otherwise(0))
    out = steps.groupBy("part", "filter_order", "step", "own").agg(
        count(~fails & ~gone).alias("kept"), count(fails & ~gone).alias("removed"), count(fails & gone).alias("redundant"),
        count(F.col("mask") == F.col("own")).alias("unique_fails"), count(fails & ~gone, "good").alias("good_lost"), count(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    return out.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five quality filters overlap on the documents of each source, in every order."""
    return audit_filters(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
