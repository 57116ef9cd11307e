"""Expected lake files that have not come by their deadline, watched as a stream.

The stream's clock is the latest modification time it has seen. A batch moves
the clock on, and looks at the files whose deadlines lie in between. Arrivals
are kept by trade date, so it only reads those of the dates that are due.
Every batch writes under its own number what it read and found: a batch that
is repeated after a failure replaces its own output and reports nothing twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from booklake.functions import titles as TT
from booklake.plans import catalog as C
from booklake.streaming.arrivals import LISTING_SCAN

FILE = ["dataset", "symbol", "trade_date"]
ARRIVALS = "batch long, trade_date date, dataset string, symbol string, modified timestamp"
CLOCK = "batch long, latest timestamp"
OVERDUE = "batch long, dataset string, symbol string, trade_date date, deadline timestamp"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the watch; empty before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def deadline(trade_date: Column, hours: int) -> Column:
    """So many hours after the UTC midnight that ends the day."""
    return F.timestamp_micros((F.unix_date(trade_date) + 1) * F.lit(86_400_000_000) + F.lit(hours * 3_600_000_000))


def arrivals(files: DataFrame) -> DataFrame:
    """The expected files that listing rows bring, and when."""
    parsed = C.parsed_files(files)
    name = F.when(F.col("dataset") == "events", F.col("kind")).when(F.col("dataset") == F.col("kind"), F.col("dataset"))
    symbol = F.when(F.col("dataset") != "mirror", F.col("symbol"))
    return parsed.select("trade_date", name.alias("dataset"), symbol.alias("symbol"), "modified").where(F.col("dataset").isin(*C.EVENT_TYPES, TT.TRADES, TT.MIRROR))


def overdue_files(spark: SparkSession, listings: str, catalog: DataFrame, store: str, checkpoint: str, hours: int = 2, interval: str | None = None) -> StreamingQuery:
    """Follow listing files in the folder ``listings``, in the order of modification, and keep a report under ``store``.

    ``catalog`` holds the titles of the expected files. Takes what is there and
    stops, or looks again every ``interval`` until it is stopped. A later start
    with the same ``checkpoint`` goes on from there.
    """

    def watch(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        write = lambda rows, name, *by: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", *by).parquet(f"{store}/{name}")
        before = _table(session, f"{store}/clock", CLOCK).where(F.col("batch") < number).agg(F.max("latest")).first()[0]
        now = batch.agg(F.max("modified")).first()[0]
        if now is None or (before and now <= before):
            now = before
        write(arrivals(batch).withColumn("batch", F.lit(number)), "arrivals", "trade_date")
        nothing = session.createDataFrame([], LISTING_SCAN)
        due = C.gap_report(catalog, nothing).withColumn("deadline", deadline(F.col("trade_date"), hours)).where(F.col("deadline") < F.lit(now))
        due = due.where(F.col("deadline") >= F.lit(before)) if before else due
        came = _table(session, f"{store}/arrivals", ARRIVALS).where(F.col("batch") <= number)
        if before:  # deadlines since then belong to these dates
            came = came.where(deadline(F.col("trade_date"), hours) >= F.lit(before))
        on_time = came.where(F.col("modified") <= deadline(F.col("trade_date"), hours)).select(*[F.col(c).alias(f"came_{c}") for c in FILE]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"came_{c}")) for c in FILE]
        write(due.join(on_time, same, "left_anti").select(F.lit(number).alias("batch"), *FILE, "deadline"), "overdue")
        write(session.range(1).select(F.lit(number).alias("batch"), F.lit(now).cast("timestamp").alias("latest")), "clock")

    rows = spark.readStream.schema(LISTING_SCAN).parquet(listings)
    writer = rows.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def read_overdue(spark: SparkSession, store: str) -> DataFrame:
    """Every file that was not there by its deadline, each once."""
    return _table(spark, f"{store}/overdue", OVERDUE).select(*FILE, "deadline")
