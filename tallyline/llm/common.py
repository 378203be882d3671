"""What the corpus operators share: row keys, staged tables and local bindings in expressions.

Operators take a DataFrame with ``doc_id`` and ``text`` and whatever else it carries. A
null text is an empty text. A row is addressed by ``key``, its id together with a 128-bit
hash of its text, so rows that share an id (or have none) but differ in text stay apart,
however many there are, and rows repeated verbatim get one common verdict.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.materialize import materialize as stage
from tallyline.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_of(df: DataFrame) -> Column:
    return F.coalesce(df["text"].cast("string"), F.lit(""))


def row_key(df: DataFrame) -> Column:
    twin = F.substring(F.unhex(F.sha2(text_of(df).cast("binary"), 256)), 1, 16)
    return F.struct(df["doc_id"].cast("bigint").alias("doc_id"), twin.alias("twin"))


def keyed(df: DataFrame) -> DataFrame:
    """(key, text) of every row, without the other columns."""
    return df.select(row_key(df).alias("key"), text_of(df).alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    A column that a lambda names is otherwise computed again for each element.
    """
    return F.transform(F.array(value), body)[0]


def up_to(n: Column) -> Column:
    """The integers 0 to n - 1; an empty array when n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n.cast("int") - 1)).otherwise(F.array().cast("array<int>"))


def broadcast_if_small(staged: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``staged`` marked for broadcast when it has at most ``rows`` rows, else as it is.

    Meant for tables from ``stage`` with narrow rows, whose rows are counted from the files'
    footers. A larger one is joined by a shuffle.
    """
    return F.broadcast(staged) if staged.count() <= rows else staged
