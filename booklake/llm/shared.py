"""Storing intermediate results where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booklake.session import shared_dir

#: Column that tells the rows of a numbered table apart.
ROW = "stored_row"


def keep(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the cluster's shared checkpoint folder and return the stored copy.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_numbered(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` as ``keep`` does, with a number of its own for each row in the column ROW.

    The numbers are stored because they could differ if ``df`` was computed again.
    """
    return keep(df.withColumn(ROW, F.monotonically_increasing_id()), purpose)
