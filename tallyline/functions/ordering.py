"""1-based positions in time, over a whole table or within groups, without a task that ranks them all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_in_time(df: DataFrame, time: str, tie: str, name: str = "position", by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``name`` = 1-based rank of each row by ``time``, then ``tie`` (together unique).

    With ``by``, which must not be null, rows are ranked among those that share these columns.
    Rows are ranked within their hour, and the number of rows in all earlier hours is added.
    Only those counts, one row per hour, are summed in one task. Rows without a time come first.
    """
    hours = df.withColumn("_hour", F.coalesce(F.date_trunc("hour", time), F.lit("0001-01-01").cast("timestamp")))
    before = Window.partitionBy(*by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.groupBy(*by, "_hour").agg(F.count(F.lit(1)).alias("_n")).select(
        *by, "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy(*by, "_hour").orderBy(time, tie))
    ranked = hours.withColumn("_within", within).join(offsets, [*by, "_hour"])
    return ranked.select(*df.columns, (F.col("_before") + F.col("_within")).cast("bigint").alias(name))
