"""Stable placement of documents on shards through a lookup table.

Each shard has its own order of preference over the slots of a table of prime size. The
shards take turns, each claiming the first free slot of its order, until the table is full.
Slots are then shared almost evenly, and adding or removing a shard moves few of them. A
document is placed by the slot its id hashes to.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import documents, row_key

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))


def lookup_table(shards: tuple[str, ...] | list[str], slots: int = SLOTS) -> list[int]:
    """For each slot the index of the shard that claimed it; ``slots`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, at least one, and no more than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1])
    table = [-1] * slots
    free = slots
    while free:
        for shard, order in enumerate(orders[:free]):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % slots
            table[order[0]] = shard
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: tuple[str, ...] | list[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``docs`` as structs ``row`` with ``slot`` and ``shard``.

    The lookup table has ``slots`` rows, whatever the corpus, so it is broadcast and
    placing costs no shuffle. Rows without an id are placed by their text, so that they
    don't meet on one shard; equal ids always meet.
    """
    spark = docs.sparkSession
    claimed = ",".join(map(str, lookup_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(claimed), ",")).alias("slot", "owner"))
    table = table.select("slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    key = row_key(docs)
    place = F.when(key["doc_id"].isNull(), F.xxhash64(key["twin"])).otherwise(F.xxhash64(key["doc_id"]))
    placed = docs.select(F.struct("*").alias("row"), F.pmod(place, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")


def write_shards(docs: DataFrame, path: str, shards: tuple[str, ...] | list[str] = SHARDS) -> None:
    """Write ``docs`` under ``path`` with one folder per shard."""
    placed = assign_shards(docs, shards).select("row.*", F.col("shard").alias("_shard"))
    placed.repartition("_shard", F.pmod(F.xxhash64("doc_id"), F.lit(16))).write.partitionBy("_shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(documents(spark, tables_dir)).select("row.doc_id", "row.source", "slot", "shard")
