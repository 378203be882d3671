"""Preparing the documents of a corpus for training: from quality filter to packed sequences.

``run`` applies the stages in order. Each works on all documents the one before it kept, is
written as Parquet and read again, so a stage that fails can be repeated from the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.common import row_key
from tallyline.llm.decontamination import find_leaks
from tallyline.llm.line_dedup import remove_repeated_lines
from tallyline.llm.packing import place_documents
from tallyline.llm.quality import judge_quality
from tallyline.llm.simhash import near_duplicates
from tallyline.session import checkpoint_root
from tallyline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that the quality classifier rejects."""
    return judge_quality(docs).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With the text that is left after line deduplication, and its length."""
    out = remove_repeated_lines(docs)
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned")}
    kinds = dict(docs.dtypes)
    return out.select(*[new[c].cast(kinds[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With one document of each group of near-duplicates, the one with the smallest id."""
    groups = near_duplicates(docs)
    first = groups.groupBy("root").agg(F.min("key").alias("key")).select("key")
    kept = docs.select(F.struct("*").alias("row"), row_key(docs).alias("key")).join(first, "key")
    return kept.dropDuplicates(["key"]).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without the documents that hold a passage of a benchmark."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("key").distinct()
    return docs.select(F.struct("*").alias("row"), row_key(docs).alias("key")).join(leaks, "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 1024 ids."""
    return place_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of ``tables_dir``."""
    docs, folder = read_table(spark, tables_dir, "documents"), f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
