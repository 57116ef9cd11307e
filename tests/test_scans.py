"""Block-wise running counts equal a plain session window, whatever the block size."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from booklake.operators.events import normalize_events
from booklake.operators.scans import blocked_carry, blocked_running, carry
from booklake.sources.tables import Sources


@pytest.mark.parametrize("block_bits", [0, 3, 10, 20])
def test_blocked_running_matches_window(spark, data_dir, block_bits):
    events = normalize_events(Sources(spark, os.path.join(data_dir, "odd")).incrementals)
    keys = ["symbol", "trade_date"]
    flag = F.col("event_type") == "STARTED"
    got = blocked_running(events, keys, ["id"], {"starts": flag}, block_bits=block_bits)
    w = Window.partitionBy(*keys).orderBy("id")
    want = events.withColumn("i", F.row_number().over(w) - 1).withColumn(
        "starts", F.sum(flag.cast("long")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    cols = ["symbol", "trade_date", "id", "i"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    # Repeated ids are copies, so the running count per id is compared by its largest value.
    def per_id(df):
        return sorted(map(tuple, df.groupBy(*keys, "id").agg(F.max("starts")).collect()))

    assert per_id(got) == per_id(want)


@pytest.mark.parametrize("bits", [0, 2, 8])
def test_blocked_carry_matches_windows(spark, data_dir, bits):
    # The order must be total for lag and lead to be defined: one row per trade id.
    trades = Sources(spark, os.path.join(data_dir, "odd")).trades.dropDuplicates(["trade_id"]).withColumn("trade_date", F.to_date("ts"))
    keys = ["symbol", "trade_date"]
    order = [F.col("trade_id")]
    block = F.shiftright(F.col("trade_id"), bits)
    rows = trades.withColumn("_b", F.when(F.col("buyer") % 3 == 0, F.col("buyer")))
    got = blocked_carry(rows, keys, block, order, {"fill": "_b"})
    got = blocked_carry(got, keys, block, order, {"back": "_b"}, descending=True)
    got = blocked_carry(got, keys, block, order, {"prev": "trade_id"}, exclusive=True)
    got = blocked_carry(got, keys, block, order, {"next": "trade_id"}, exclusive=True, descending=True)
    w = Window.partitionBy(*keys).orderBy("trade_id")
    want = (
        rows.withColumn("fill", F.last("_b", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("back", F.first("_b", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("prev", F.last("trade_id", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("next", F.first("trade_id", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)))
    )
    cols = ["symbol", "trade_date", "trade_id", "fill", "back", "prev", "next"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


@pytest.mark.parametrize("long_group", [0, 12, 1 << 21])
@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_only_long_groups_are_carried_in_blocks(spark, long_group, exclusive, descending):
    """Invented groups of 1 to 30 rows; a row without a key or a block counts as in ``blocked_carry``."""
    rows = [(k, n, n if n % 4 == 1 else None) for k in range(1, 31) for n in range(k)] + [(None, 1, 1), (3, None, 1)]
    df = spark.createDataFrame(rows, "k int, n int, v int")
    args = [["k"], F.shiftright("n", 2), [F.col("n")], {"fill": "v"}, exclusive, descending]
    got, want = carry(df, *args, long_group=long_group), blocked_carry(df, *args)
    assert sorted(map(repr, got.select("k", "n", "fill").collect())) == sorted(map(repr, want.select("k", "n", "fill").collect()))
    if long_group == 1 << 21:
        assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()
