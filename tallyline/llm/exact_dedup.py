"""Finding documents with equal texts through composable polynomial fingerprints.

A text is hashed in chunks, each a polynomial in its bytes modulo two primes. The hash of a
whole text follows from those of its chunks: what stands before a chunk is shifted by the
chunk's length and added. The chunks of a huge document can therefore be hashed on many
machines. Documents with equal fingerprints are then compared chunk by chunk, so that only
truly equal texts are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import documents, keyed, stage, up_to

ship_by_value(__name__)

CHUNK = 1 << 16
# (prime, base) of each polynomial. Primes below 2^31 keep every product within 64 bits.
POLYNOMIALS = ((2_147_483_647, 1_000_003), (2_147_483_629, 754_974_721))
CHUNK_HASHES = "key struct<doc_id:bigint,twin:binary>, chunk_no int, size bigint, hashes array<bigint>, shifts array<bigint>"


def _powers(prime: int, base: int, n: int) -> np.ndarray:
    """base^0 to base^(n-1) modulo the prime, by doubling."""
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime)))
    return out[:n]


def chunk_hashes(data: pa.Array, polynomials, tables) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sizes of the binary values, and for each polynomial their hashes, for a whole batch."""
    data = data.cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    held = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    sizes, hashes = np.diff(ends), []
    for (prime, _), powers in zip(polynomials, tables, strict=True):
        own = [
            int((held[a:b].astype(np.uint64) + np.uint64(1)) @ powers[: b - a][::-1] % np.uint64(prime)) if b > a else 0
            for a, b in zip(ends[:-1], ends[1:], strict=True)
        ]
        hashes.append(np.array(own, np.int64))
    return sizes, hashes


def fingerprints(docs: DataFrame, polynomials=POLYNOMIALS, chunk: int = CHUNK) -> DataFrame:
    """(key, size, hashes): the fingerprint of every document's bytes.

    Texts of more than one chunk are dealt out by chunk; the others are hashed in place.
    """
    data = keyed(docs).select("key", F.col("text").cast("binary").alias("data"))
    size = F.octet_length("data")
    pieces = data.where(size > chunk).select("key", "data", F.explode(up_to(F.ceil(size / chunk))).alias("chunk_no"))
    pieces = pieces.select("key", "chunk_no", F.substring("data", F.col("chunk_no") * chunk + 1, F.lit(chunk)).alias("data"))
    single = data.where(size <= chunk).select("key", F.lit(0).alias("chunk_no"), "data")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [_powers(p, b, chunk) for p, b in polynomials]
        for batch in batches:
            sizes, hashes = chunk_hashes(batch.column("data"), polynomials, tables)
            shifts = [[pow(b, int(n), p) for p, b in polynomials] for n in sizes]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("chunk_no"), pa.array(sizes), pa.array(np.stack(hashes, 1).tolist(), pa.list_(pa.int64())), pa.array(shifts, pa.list_(pa.int64()))],
                ["key", "chunk_no", "size", "hashes", "shifts"],
            )

    parts = pieces.repartition("key", "chunk_no").mapInArrow(run, CHUNK_HASHES)
    start = F.array(*[F.lit(0).cast("bigint") for _ in polynomials])
    append = lambda done, part: F.array(*[(done[i] * part["shifts"][i] + part["hashes"][i]) % p for i, (p, _) in enumerate(polynomials)])
    # a row repeated verbatim gives each chunk twice; the set keeps one
    joined = parts.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("chunk_no", "size", "hashes", "shifts"))).alias("parts"))
    combined = joined.select("key", F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, part: n + part["size"]).alias("size"), F.aggregate("parts", start, append).alias("hashes"))
    return single.mapInArrow(run, CHUNK_HASHES).select("key", "size", "hashes").union(combined)


def _equal_to_first(suspects: DataFrame, chunk: int) -> DataFrame:
    """(key, keep_id, same): whether each suspect equals the one of its class that would stay."""
    parts = suspects.select("key", "class", "keep", F.explode(up_to(F.greatest(F.ceil(F.octet_length("data") / chunk), F.lit(1)))).alias("chunk_no"), "data")
    parts = parts.select("key", "class", "keep", "chunk_no", F.substring("data", F.col("chunk_no") * chunk + 1, F.lit(chunk)).alias("data"))
    kept = parts.where(F.col("key") == F.col("keep")).select("class", "chunk_no", F.col("data").alias("kept"))
    return parts.join(kept, ["class", "chunk_no"], "left").groupBy("key", "keep").agg(F.every(F.coalesce(F.col("data") == F.col("kept"), F.lit(False))).alias("same"))


def equal_texts(docs: DataFrame, polynomials=POLYNOMIALS, chunk: int = CHUNK) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest doc_id stays; rows without an id come last.
    Rows repeated verbatim are one document and give one row. Empty and null texts are
    equal to each other.
    """
    found = stage(fingerprints(docs, polynomials, chunk).select("key", F.struct("size", "hashes").alias("class")).distinct(), "fingerprints")
    groups = found.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.max("key").alias("keep")).where("n > 1").drop("n")
    open_rows = found.join(groups, "class")
    texts = keyed(docs).select("key", F.col("text").cast("binary").alias("data"))
    suspects = stage(open_rows.join(texts, "key").dropDuplicates(["key"]), "suspects")
    settled = []
    while True:
        compared = stage(_equal_to_first(suspects, chunk), "compared")
        settled.append(compared.where("same").select("key", "keep"))
        if compared.where("not same").isEmpty():
            break
        # texts that only share the fingerprint go on without those that found their equal
        rest = suspects.drop("keep").join(compared.where("not same").select("key"), "key", "left_semi")
        suspects = stage(rest.join(rest.groupBy("class").agg(F.max("key").alias("keep")), "class"), "suspects")
    twins = settled[0]
    for more in settled[1:]:
        twins = twins.union(more)
    members = found.select("key").join(twins, "key", "left").select("key", F.coalesce("keep", "key").alias("keep"))
    sizes = members.groupBy("keep").agg(F.count(F.lit(1)).alias("group_size"))
    digests = keyed(docs).select("key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")).distinct()
    return members.join(sizes, "keep").join(digests, "key").select(
        "key.doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("key") == F.col("keep")).alias("kept"), "text_sha256"
    )


def find_equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with its text stays."""
    return equal_texts(documents(spark, tables_dir))
