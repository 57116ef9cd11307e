"""File arrivals: an append-only audit of every lake file, first seen once.

Listings of the lake (one table per scan, with a ``scan`` number) land as
Parquet files in a folder; a Structured Streaming query reads that folder,
oldest file first, and appends to the audit table each path it has not seen
before, with the length and modification time of its first scan.

Each micro-batch keeps one row per path (its earliest scan) and anti-joins
against the audit table before appending. The stream's checkpoint records
which listing files were consumed, so a stopped query resumes where it left
off; a batch replayed after a failure finds its paths already audited and
appends nothing, so no path is ever written twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

LISTING_SCAN = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("directory", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("scan", T.IntegerType()),
    ]
)

AUDIT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("first_scan", T.IntegerType()),
    ]
)


# The fixed schema of Spark's binaryFile source.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit table; empty before the first append."""
    try:
        return spark.read.schema(AUDIT).parquet(audit_path)
    except AnalysisException:
        return spark.createDataFrame([], AUDIT)


def first_sightings(listing: DataFrame) -> DataFrame:
    """One row per path: length and modification time of its earliest scan."""
    first = F.min_by(F.struct("length", "modified", "scan"), "scan")
    return listing.groupBy("path").agg(first.alias("f")).select(
        "path", "f.length", "f.modified", F.col("f.scan").cast("int").alias("first_scan")
    )


def _appender(audit_path: str):
    def append_new(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = read_audit(spark, audit_path).select("path")
        new = first_sightings(batch).join(seen, "path", "left_anti")
        new.write.mode("append").parquet(audit_path)

    return append_new


def listing_stream(spark: SparkSession, listing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Listing rows as a stream, one listing file per micro-batch, oldest first."""
    return (
        spark.readStream.schema(LISTING_SCAN)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(listing_dir)
    )


def file_arrivals(
    spark: SparkSession,
    listing_dir: str,
    audit_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the audit stream; with ``available_now`` it stops after consuming what is there.

    Otherwise it polls the listing folder every ``interval`` (for example
    ``'5 minutes'``) until stopped.
    """
    writer = listing_stream(spark, listing_dir).writeStream.foreachBatch(_appender(audit_path)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def lake_file_stream(spark: SparkSession, lake_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """New files of a lake folder as a stream of listing rows, straight from the file system.

    Spark's file source reports each new file once (its checkpoint remembers
    what was seen); the file contents are never read. Hidden folders and
    names starting with '_' are not reported by the file source.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(lake_root)
    path = F.regexp_replace(F.col("path"), r"^file:(//)?(?=/)", "")
    return files.select(
        path.alias("path"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("directory"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modified"),
        F.lit(None).cast("int").alias("scan"),
    )


def lake_arrivals(
    spark: SparkSession,
    lake_root: str,
    audit_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Audit new files of a lake folder directly (first-seen once), without listing tables."""

    def append_new(batch: DataFrame, batch_id: int) -> None:
        seen = read_audit(batch.sparkSession, audit_path).select("path")
        new = batch.dropDuplicates(["path"]).join(seen, "path", "left_anti")
        new.select("path", "length", "modified", F.lit(batch_id).cast("int").alias("first_scan")).write.mode("append").parquet(audit_path)

    writer = lake_file_stream(spark, lake_root).writeStream.foreachBatch(append_new).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()
