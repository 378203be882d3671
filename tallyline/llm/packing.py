"""Packing tokenized documents into sequences of fixed length by best fit.

Documents go longest first, each into the sequence with the smallest gap that still takes
it. Lengths and gaps are whole numbers up to the sequence length, so the work proceeds in
supersteps: all documents of one length are matched at once with the gaps in order of size,
their ranks within the length decide which document gets which place, and the gaps are
updated for the next length. The result is that of placing the documents one by one. Only
the number of documents per length is gathered; ranking and placing are distributed.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import documents, row_key, stage, text_of

ship_by_value(__name__)

SEQUENCE = 1024
END_OF_DOCUMENT = 2
SPLITS = 256
VOCABULARY = "byte_bpe_50k"  # the name of its two files: ranks (.tiktoken) and a full definition (.json)
SPECIAL = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "key struct<doc_id:bigint,twin:binary>, piece int, start bigint, length bigint, ids_crc32 bigint"


def encoder(ranks: bytes, definition: bytes) -> Callable[[str], list[int]]:
    """What turns a text into ids of the byte-level BPE whose vocabulary files have these contents.

    The fast library gives up on very long runs of white space; the other one then gives the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    pairs = (line.split() for line in ranks.splitlines() if line)
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens=SPECIAL)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every document's ids, cut to ``capacity``.

    ``vocabulary`` is the path of the vocabulary's files without their endings. Of a document
    longer than the capacity only the first piece may be shorter.
    """
    # these go with the tasks: machines need no copy
    ranks, definition = (Path(f"{vocabulary}.{kind}").read_bytes() for kind in ("tiktoken", "json"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks, definition)
        for batch in batches:
            rows = []
            for doc_id, twin, text in zip(batch["doc_id"], batch["twin"], batch["text"], strict=True):
                ids = np.array([*encode(text), end], "<u4")
                cut = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                key = {"doc_id": None if pd.isna(doc_id) else int(doc_id), "twin": twin}
                rows += [(key, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True))]
            yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(row_key(docs).alias("key"), text_of(docs).alias("text")).select("key.*", "text")
    return rows.mapInPandas(run, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` items of each length, longest first.

    Each (length, first, last, sequence, each, offset) places the items ranked ``first`` to
    ``last`` of that length: ``each`` of them one after the other from ``offset`` on in
    every sequence from ``sequence`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = {g: [] for g in range(capacity + 1)}
    places, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[length], length
        while left:
            while gap < capacity and not gaps[gap]:
                gap += 1
            each = gap // length
            if gap < capacity:
                sequence, n = gaps[gap].pop()
            else:
                sequence, n = used, -(-left // each)
                used += n
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            places.append((length, rank, rank + placed - 1, sequence, each, capacity - gap))
            for first, many, taken in ((sequence, full, each), (sequence + full, rest > 0, rest), (sequence + full + (rest > 0), n - full - (rest > 0), 0)):
                if many:
                    gaps[gap - taken * length].append((first, int(many)))
            rank, left = rank + placed, left - placed
    return places


def pack(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id and offset.

    Every document ends with the id ``end``, so an empty or null text is one piece of one
    id. Rows repeated verbatim are packed as often as they occur.
    """
    pieces = stage(token_pieces(docs, vocabulary, capacity, end), "pieces")
    # a length shared by very many pieces is ranked in parts
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("key", "piece"), F.lit(SPLITS)).cast("int"))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most one row per possible length
    schema = "length bigint, first bigint, last bigint, sequence bigint, each bigint, offset bigint"
    places = docs.sparkSession.createDataFrame(pd.DataFrame(best_fit(counts, capacity), columns=[c.split()[0] for c in schema.split(", ")], dtype="int64"), schema)
    here = F.row_number().over(Window.partitionBy("length", "part").orderBy("key", "piece")) - 1
    ranked = pieces.withColumn("here", here).join(F.broadcast(sizes), ["length", "part"])  # lengths x SPLITS rows at most
    ranked = ranked.withColumn("rank", F.col("here") + F.col("before"))
    spot = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(places), "length").where("rank between first and last").select(
        "key", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(spot / F.col("each"))).alias("sequence_id"),
        (F.col("offset") + spot % F.col("each") * F.col("length")).alias("offset"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 ids."""
    return place_documents(documents(spark, tables_dir))


def place_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).select("key.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
