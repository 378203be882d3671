"""Running totals over a whole table, in any order, without a task that reads all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.materialize import materialize


def running_total(df: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over every row up to this one in ``order``.

    Rows are dealt out in ranges of the order, which has to tell them all apart, and stored with the
    number of their range. Each range is summed by itself, and the sums of those before it are added.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    sums = ranges.groupBy("_range").agg(F.sum(value).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranges.withColumn("_within", within).join(sums, "_range").select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
