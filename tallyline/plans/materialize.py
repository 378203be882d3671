"""Storing the stages that several outputs share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyline.session import checkpoint_root


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a new Parquet table in the session's shared folder and read it back.

    Later plans start from the files: they read only the columns they need, and a lost
    executor never sets off the work before them again.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
