"""How often the costly steps run. All rows here are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from booklake.functions.timecols import utc_date
from booklake.operators.executions import execution_quality
from booklake.operators.replay import Replay
from booklake.sources.schemas import INCREMENTALS, SNAPSHOTS

NOON = dt.datetime(2025, 2, 3, 12, tzinfo=dt.timezone.utc)


def test_quotes_of_executions_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def price(n):
        made.add(1)
        return float(n)

    quotes = spark.range(40).select(
        F.lit("ABCD1").alias("symbol"), F.lit(NOON.date()).alias("trade_date"), F.lit("bid").alias("book_side"), F.col("id").alias("inc_code"),
        F.timestamp_seconds(F.col("id") * 100 + int(NOON.timestamp())).alias("ts"), price.asNondeterministic()("id").alias("bid_price"), F.lit(50.0).alias("ask_price"),
    )
    own = spark.createDataFrame(
        [(7, "ABCD1", NOON + dt.timedelta(seconds=1050), "TRADE", "BUY", 31.0, 2)],
        "account_id long, symbol string, timestamp timestamp, exec_type string, side string, price double, quantity long",
    )
    assert [tuple(r) for r in execution_quality(own, quotes).collect()] == [(7, "ABCD1", 1, 2, 0, 1.0)]
    assert made.value == 40


def test_a_session_that_one_task_can_take_is_replayed_once(spark):
    events = spark.range(140_000).select(
        *[F.lit({"symbol": "ABCD1", "event_type": "STATUS", "status": "OPEN"}.get(f.name)).cast(f.dataType).alias(f.name)
          if f.name not in ("id", "ts", "msg_seq_num") else
          (F.lit(NOON) if f.name == "ts" else F.col("id").cast(f.dataType)).alias(f.name) for f in INCREMENTALS.fields]
    )
    _, _, long = Replay(events, spark.createDataFrame([], SNAPSHOTS)).parts()
    assert long is None


def test_events_are_gone_over_once_to_choose_and_size_the_sessions(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def symbol(n):
        seen.add(1)
        return f"ABCD{n % 3}"

    text = {"event_type": F.lit("STATUS"), "status": F.when(F.col("id") % 3 < 2, "OPEN"), "ts": F.lit(NOON), "symbol": symbol.asNondeterministic()("id")}
    events = spark.range(60).select(*[text.get(f.name, F.col("id")).cast(f.dataType).alias(f.name) for f in INCREMENTALS.fields])
    whole, _, _ = Replay(events, spark.createDataFrame([], SNAPSHOTS)).parts()
    assert seen.value == 60
    assert {r["symbol"] for r in whole.select("symbol").distinct().collect()} == {"ABCD0", "ABCD1"}


def test_dates_are_taken_without_decimals(spark):
    times = spark.createDataFrame([(t,) for t in (-86_400_000_001, -86_400_000_000, -1, 0, 86_399_999_999, None)], "us long")
    day = utc_date(F.timestamp_micros("us"))
    assert "decimal" not in str(day).lower()
    found = [r[0] for r in times.select(F.unix_date(day)).collect()]
    assert found == [-2, -1, -1, 0, 0, None]
