"""Removing long byte strings that occur more than once in the corpus.

Of all suffixes only a sample is compared. In every window of ``length`` bytes the suffix
whose next GRAM bytes have the smallest hash is its anchor, so equal windows have their
anchors at the same place, and consecutive windows mostly share one. Windows with a common
anchor form a zone. Whole zones are compared first. Where zones have the same anchor string
but differ, the verdict on each of their windows is induced from the hashes of the windows
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.shipping import ship_by_value
from tallyline.llm.common import broadcast_if_small, documents, keyed, row_key, stage, text_of

ship_by_value(__name__)

LENGTH = 400
GRAM_SHARE = 2  # an anchor string has this fraction of the window's bytes
BLOCK = 1 << 20
CROWD = 4096
_BASE = 0x9E3779B97F4A7C15
ZONE = "doc_id bigint, twin binary, start bigint, windows int, gram bigint, zone bigint"


class Hashes:
    """Hashes of any substring of a block of bytes, as a polynomial modulo 2^64."""

    def __init__(self, size: int):
        rng = np.random.default_rng(20_240_101)
        self.letters = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.up, self.down = (np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size, b, np.uint64)))) for b in (_BASE, pow(_BASE, -1, 1 << 64)))

    def read(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[: len(data)], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((sums[end] - sums[start]) * self.down[start])

    def every(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Of all substrings of ``length`` bytes, in order."""
        n = len(sums) - length
        return self._mixed((sums[length:] - sums[:n]) * self.down[:n])

    @staticmethod
    def _mixed(own: np.ndarray) -> np.ndarray:
        own = (own ^ (own >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return own ^ (own >> np.uint64(29))


def zones(data: np.ndarray, length: int, hashes: Hashes) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash and zone hash of each zone of a block."""
    gram, n = max(length // GRAM_SHARE, 1), len(data) - length + 1
    sums = hashes.read(data)
    grams = hashes.every(sums, gram)
    # the smallest hash, and of equal ones the first, in each run of `width` suffixes
    width = length - gram + 1
    order = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    rows = np.full(-(-len(order) // width) * width, np.uint64(2**64 - 1))
    rows[: len(order)] = order
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    end = np.concatenate((start[1:], [n]))
    anchor = anchor[start]
    shape = (anchor - start).astype(np.uint64) * np.uint64(_BASE) + (end - start).astype(np.uint64)
    return start, end - start, grams[anchor], hashes.of(sums, start, end - 1 + length) ^ shape


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _zones_of(texts: DataFrame, length: int, block: int) -> DataFrame:
    """The zones of all documents. Huge ones are read in blocks; a zone that is cut at a
    block's end has no equal and is settled window by window."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Hashes(block + length)
        for batch in batches:
            parts = []
            for i, text in enumerate(batch["text"]):
                data = np.frombuffer(_bytes(text), np.uint8)
                for at in range(0, len(data) - length + 1, block):
                    start, n, gram, zone = zones(data[at : at + block + length - 1], length, hashes)
                    parts.append((np.full(len(start), i), start + at, n, gram.view(np.int64), zone.view(np.int64)))
            row, start, n, gram, zone = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 5
            owner = batch[["doc_id", "twin"]].iloc[row].reset_index(drop=True)
            yield owner.assign(start=start, windows=n, gram=gram, zone=zone)

    return texts.mapInPandas(run, ZONE)


def _window_hashes(data: bytes, length: int, hashes: Hashes) -> np.ndarray:
    return hashes.every(hashes.read(np.frombuffer(data, np.uint8)), length)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edge[::2], edge[1::2]


def _shared_windows(parts: DataFrame, length: int) -> DataFrame:
    """(doc_id, twin, start, windows): runs of windows that ``parts`` of the same gram share.

    ``parts`` are dealt out by gram, which may have up to CROWD members, and read in order,
    one gram after another.
    """

    def settle(rows: pd.DataFrame, hashes: Hashes) -> pd.DataFrame:
        own = [_window_hashes(d, length, hashes) for d in rows["data"]]
        every, inverse, n = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        shared = n[inverse] > 1
        out, at = [], 0
        for i, one in enumerate(own):
            out += [(i, a, b - a) for a, b in zip(*_runs(shared[at : at + len(one)]), strict=True)]
            at += len(one)
        index, start, windows = np.array(out, np.int64).reshape(-1, 3).T
        found = rows[["doc_id", "twin"]].iloc[index].reset_index(drop=True)
        return found.assign(start=rows["start"].to_numpy()[index] + start, windows=windows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, held = Hashes(2 * length), []
        for batch in batches:
            cut = int(np.searchsorted(batch["gram"], batch["gram"].iloc[-1])) if len(batch) else 0
            if cut:  # all but the last gram of the batch are complete
                yield settle(pd.concat([*held, batch.iloc[:cut]]), hashes)
                held = []
            held.append(batch.iloc[cut:])
        if sum(map(len, held)):
            yield settle(pd.concat(held), hashes)

    return parts.repartition("gram").sortWithinPartitions("gram").mapInPandas(run, "doc_id bigint, twin binary, start bigint, windows int")


def _crowded_windows(parts: DataFrame, length: int) -> DataFrame:
    """The same for grams with any number of members: every window is a row, counted by hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = Hashes(2 * length)
        for batch in batches:
            own = [_window_hashes(d, length, hashes) for d in batch["data"]]
            row = np.repeat(np.arange(len(own)), [len(x) for x in own])
            out = batch[["doc_id", "twin", "gram"]].iloc[row].reset_index(drop=True)
            at = np.concatenate([s + np.arange(len(x)) for s, x in zip(batch["start"], own, strict=True)]) if own else []
            yield out.assign(start=at, hash=np.concatenate(own).view(np.int64) if own else [])

    windows = parts.mapInPandas(run, "doc_id bigint, twin binary, gram bigint, start bigint, hash bigint")
    common = windows.groupBy("gram", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return windows.join(common, ["gram", "hash"]).select("doc_id", "twin", "start", F.lit(1).alias("windows"))


def _merged(spans: pd.Series) -> pd.Series:
    """Sorted runs of windows, with those that touch or overlap made one."""
    out = []
    for own in spans:
        runs = []
        for s in own:
            end = s["start"] + s["windows"]
            if runs and s["start"] <= runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], end)
            else:
                runs.append([s["start"], end])
        out.append([{"start": a, "windows": b - a} for a, b in runs])
    return pd.Series(out)


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD, block: int = BLOCK) -> DataFrame:
    """(key, spans): start and number of windows of ``length`` bytes that occur elsewhere too."""
    texts = keyed(docs).select("key.*", "text")
    found = _zones_of(texts.where(F.octet_length("text") >= length), length, block)
    here = F.struct("doc_id", "twin", "start", "windows")
    kinds = stage(found.groupBy("gram", "zone").agg(F.count(F.lit(1)).alias("n"), F.min(here).alias("first")), "zones")
    repeated = kinds.where("n > 1").select("gram", "zone")
    whole = found.join(repeated, ["gram", "zone"]).select("doc_id", "twin", "start", "windows")

    # zones that differ from others with their anchor: one of each kind is read again
    grams = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    differing = kinds.join(grams, "gram").select("first.*", "gram", "kinds")
    wanted = stage(differing.groupBy(F.struct("doc_id", "twin").alias("key")).agg(F.collect_list(F.struct("start", "windows", "gram", "kinds")).alias("zones")), "differing")
    data = keyed(docs).select("key", F.col("text").cast("binary").alias("data")).join(broadcast_if_small(wanted, 100_000), "key")
    parts = data.select("key.*", "data", F.explode("zones").alias("z")).select(
        "doc_id", "twin", "z.*", F.substring("data", (F.col("z.start") + 1).cast("int"), F.col("z.windows") + (length - 1)).alias("data")
    )
    parts = stage(parts.dropDuplicates(["doc_id", "twin", "start"]), "parts")
    few = _shared_windows(parts.where(F.col("kinds") <= crowd), length)
    many = _crowded_windows(parts.where(F.col("kinds") > crowd), length)
    spans = whole.union(few).union(many)
    owned = spans.groupBy(F.struct("doc_id", "twin").alias("key")).agg(F.array_sort(F.collect_set(F.struct("start", "windows"))).alias("spans"))
    return owned.select("key", F.pandas_udf(_merged, "array<struct<start:bigint,windows:bigint>>")("spans").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD, block: int = BLOCK) -> DataFrame:
    """``docs`` as structs ``row`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Removed is each byte inside a string of ``length`` bytes that starts anywhere else too,
    in the same document or another. Strings never cross documents, and all are judged on
    the texts as given, so no copy is spared. What is left may cut a character in two, hence
    the bytes. Rows repeated verbatim are repeats of each other.
    """
    spans = stage(repeated_spans(docs, length, crowd, block), "spans")

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for t, own in zip(text, spans, strict=True):
            data = _bytes(t)
            keep, runs, end = [], 0, 0
            for s in own if own is not None else ():
                if s["start"] > end or not runs:
                    keep.append(data[end : s["start"]])
                    runs += 1
                end = max(end, s["start"] + s["windows"] + length - 1)
            keep.append(data[end:])
            kept = b"".join(keep)
            out.append((kept, len(data), len(data) - len(kept), runs))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    whole = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key"), text_of(docs).alias("text"))
    return whole.join(broadcast_if_small(spans, 100_000), "key", "left").select("row", cut("text", "spans").alias("cut")).select("row", "cut.*")


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated, and the digest of what is left."""
    out = remove_repeats(documents(spark, tables_dir))
    return out.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
