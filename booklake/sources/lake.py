"""The partitioned Parquet lake: session writers, the manifest and readers.

Layout under a lake root::

    events/trade_date=D/symbol=S/          book events with the ordinal i
    snapshots/trade_date=D/symbol=S/       snapshot rows of stored event sessions
    trades/trade_date=D/symbol=S/
    order_book/trade_date=D/symbol=S/      replayed books (nested arrays)
    level_book/trade_date=D/symbol=S/
    mirror/trade_date=D/                   raw account order mirror
    mirror_processed/trade_date=D/         processed mirror, a separate dataset
    dropcopy_trades/trade_date=D/
    account_positions/                     the whole current positions table
    manifest/                              one row per written session and run

Session datasets are written with dynamic partition overwrite, so a rerun
replaces exactly the sessions it writes and leaves every other one alone.
Spark writes no empty partition, so the manifest records every written
session with its row count; a session whose files are empty is still known
to be stored. The manifest is append-only (one small file per run) and the
newest row of a session wins.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booklake.functions import titles as TT

SESSION_PARTITIONS = ["trade_date", "symbol"]

MANIFEST = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/{dataset}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    sort_cols: list[str] | None = None,
    redistribute: bool = True,
) -> None:
    """Overwrite exactly the partitions present in ``df``.

    With ``redistribute`` rows are range-partitioned on the partition and
    sort columns first, so a very large session spreads over several tasks
    (and files) instead of one, and each task writes few folders. Results
    that are already distributed by session (the replayed books) skip that
    shuffle: re-sampling them for range bounds would recompute them.
    Every file is sorted by the sort columns.
    """
    keys = [*partition_cols, *(sort_cols or [])]
    if redistribute:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        df = df.repartitionByRange(parts, *keys)
    ordered = df.sortWithinPartitions(*keys)
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def record_manifest(spark: SparkSession, root: str, counts: DataFrame, run_id: str) -> None:
    """Append one row per written session: dataset, kind, symbol, trade_date, rows."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = counts.select(
        F.col("dataset").cast("string"),
        F.col("kind").cast("string"),
        F.col("symbol").cast("string"),
        F.col("trade_date").cast("date"),
        F.col("rows").cast("long"),
        F.lit(run_id).alias("run_id"),
        F.lit(now).cast("timestamp").alias("written_at"),
    )
    rows.repartition(1).write.mode("append").parquet(dataset_path(root, "manifest"))


def read_manifest(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Stored sessions from the manifest, newest row per session; one run's rows with ``run_id``."""
    try:
        rows = spark.read.schema(MANIFEST).parquet(dataset_path(root, "manifest"))
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST)
    if run_id is not None:
        return rows.where(F.col("run_id") == run_id)
    newest = Window.partitionBy("dataset", "kind", "symbol", "trade_date").orderBy(
        F.col("written_at").desc(), F.col("run_id").desc()
    )
    return rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")


def read_lake(spark: SparkSession, root: str, dataset: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored dataset; partition columns come back typed (dates as dates)."""
    path = dataset_path(root, dataset)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored_sessions(manifest: DataFrame) -> DataFrame:
    """Manifest rows in the shape of parsed lake files: dataset, kind, symbol, trade_date.

    Sessions whose last run left no rows do not count, except for snapshots,
    which may be empty.
    """
    return manifest.where((F.col("rows") > 0) | (F.col("kind") == TT.SNAPSHOT)).select("dataset", "kind", "symbol", "trade_date")


KIND_OF_DATASET = {
    "events": TT.INCREMENTAL,
    "snapshots": TT.SNAPSHOT,
    "trades": TT.TRADES,
    "mirror": TT.MIRROR,
    "mirror_processed": TT.MIRROR_PROCESSED,
    "order_book": TT.BOOK,
    "level_book": TT.BOOK,
}

# The manifest files snapshots under the events dataset, as the catalog does.
MANIFEST_DATASET = {"snapshots": "events"}
