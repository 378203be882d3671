"""Splitting CSV records, and positions in a large table."""

import pytest
from pyspark.sql import functions as F

from tallyline.functions.ordering import position_in_time
from tallyline.functions.text import split_csv


@pytest.mark.parametrize("record,fields", [
    ("a,b,c", ["a", "b", "c"]),
    (",b,c", ["", "b", "c"]),
    (",,c", ["", "", "c"]),
    ("a,,c", ["a", "", "c"]),
    ("a,b,", ["a", "b", ""]),
    ("", [""]),
    (",", ["", ""]),
    ('"a,1",b,3.50', ["a,1", "b", "3.50"]),
    ('a,"say ""x""",3.50', ["a", 'say "x"', "3.50"]),
    ('"",b,3.50', ["", "b", "3.50"]),
    ('a,"two\nlines",3.50', ["a", "two\nlines", "3.50"]),
])
def test_split_csv(spark, record, fields):
    assert spark.createDataFrame([(record,)], "r string").select(split_csv(F.col("r"))).first()[0] == fields


def test_positions_are_complete(spark):
    """Three million rows with all their columns kept, many of them at the same instant."""
    rows = spark.range(3_000_000).select(
        F.timestamp_seconds(1_700_000_000 + F.pmod(F.xxhash64("id"), F.lit(1_000_000))).alias("at"),
        F.sha1(F.col("id").cast("string")).alias("tie"), F.lit("x").alias("other"),
    )
    ranked = position_in_time(rows, "at", "tie")
    n, distinct, least, most = ranked.agg(F.count("position"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert (n, distinct, least, most) == (3_000_000, 3_000_000, 1, 3_000_000)
    first = [r["tie"] for r in rows.orderBy("at", "tie").limit(50).collect()]
    assert [r["tie"] for r in ranked.where("position <= 50").orderBy("position").collect()] == first
