"""Running counts over a session that stay parallel when one session is huge.

A running count over a session in arrival order is, done directly, a window
partitioned by the session: one task per session, however large it is. Here
a session is cut into *blocks* of consecutive ids (``id >> block_bits``):

1. count (and sum the flags) per (session, block): a map-side partial
   aggregate, so only one small row per block crosses the network;
2. turn the block totals into per-block offsets with a window over the
   small block table (one row per block);
3. number the rows inside each (session, block) and add the offset.

The large rows are shuffled once, by (session, block); a block holds at most
``2**block_bits`` distinct ids, so no task receives more than one block of any
session, and a hot session spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booklake.session import materialize

# Ids per block, as a power of two: large enough that the block table stays
# tiny next to the events, small enough that one block fits in one task.
BLOCK_BITS = 20

# Rows that one task sorts and fills at once; only longer groups are worth cutting into blocks.
LONG_GROUP = 1 << 21


def blocked_running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    flags: dict[str, Column] | None = None,
    ordinal: str = "i",
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add a zero-based ``ordinal`` by ``order`` (first column ``id``) within ``keys``,
    and for each name in ``flags`` the running sum of that integer column, current row
    included.
    """
    flags = flags or {}
    # An arithmetic shift is floor division by 2**block_bits, negative ids included.
    rows = df.withColumn("_blk", F.shiftright(F.col(order[0]), block_bits))
    for name, expr in flags.items():
        rows = rows.withColumn(f"_f_{name}", expr.cast("long"))
    totals = rows.groupBy(*keys, "_blk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_f_{name}").alias(f"_t_{name}") for name in flags]
    )
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "_blk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_o_n"),
        *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}") for name in flags],
    )
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.join(offsets, [*keys, "_blk"], "inner")
    out = out.withColumn(ordinal, F.row_number().over(inside).cast("long") - F.lit(1) + F.col("_o_n"))
    for name in flags:
        out = out.withColumn(name, F.sum(f"_f_{name}").over(running) + F.col(f"_o_{name}"))
    drop = ["_blk", "_o_n", *[c for name in flags for c in (f"_f_{name}", f"_o_{name}")]]
    return out.drop(*drop)


def blocked_carry(
    df: DataFrame,
    keys: list[str],
    block: Column,
    order: list[Column],
    values: dict[str, str],
    exclusive: bool = False,
    descending: bool = False,
) -> DataFrame:
    """Carry the last non-NULL value of columns along ``order`` within ``keys``, block by block.

    ``values`` maps an output column to the input column it fills. ``block``
    must not decrease along ``order`` (for example a time bucket of the
    first order column). With ``exclusive`` the current row is left out
    (the value of the nearest earlier row, as ``lag`` gives for columns
    that are never NULL); with ``descending`` values are carried backwards
    (the nearest later row, as ``lead``).

    Each block reports its last non-NULL value per column (a partial
    aggregate), a window over that small block table turns them into
    carry-ins, and a window inside each (keys, block) fills the rows,
    falling back to the carry-in. The input is read twice, so it should be
    cheap to read again (a scan or a checkpoint).
    """
    rows = df.withColumn("_blk", -block if descending else block).withColumn("_ord", F.struct(*order))
    pick = F.min_by if descending else F.max_by
    lasts = rows.groupBy(*keys, "_blk").agg(
        *[pick(F.col(src), F.when(F.col(src).isNotNull(), F.col("_ord"))).alias(f"_l_{out}") for out, src in values.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(
        *keys, "_blk", *[F.last(f"_l_{out}", ignorenulls=True).over(earlier).alias(f"_c_{out}") for out in values]
    )
    sort = [c.desc() for c in order] if descending else order
    end = -1 if exclusive else Window.currentRow
    inside = Window.partitionBy(*keys, "_blk").orderBy(*sort).rowsBetween(Window.unboundedPreceding, end)
    out = rows.join(carry, [*keys, "_blk"], "inner")
    for name, src in values.items():
        out = out.withColumn(name, F.coalesce(F.last(F.col(src), ignorenulls=True).over(inside), F.col(f"_c_{name}")))
    return out.drop("_blk", "_ord", *[f"_c_{name}" for name in values])


def carry_whole(
    df: DataFrame, keys: list[str], order: list[Column], values: dict[str, str], exclusive: bool = False, descending: bool = False
) -> DataFrame:
    """As ``blocked_carry``, with each group whole in one task: one shuffle, and the input is read once."""
    sort = [c.desc() for c in order] if descending else order
    before = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    return df.select("*", *[F.last(F.col(src), ignorenulls=True).over(before).alias(name) for name, src in values.items()])


def carry(
    df: DataFrame,
    keys: list[str],
    block: Column,
    order: list[Column],
    values: dict[str, str],
    exclusive: bool = False,
    descending: bool = False,
    long_group: int = LONG_GROUP,
) -> DataFrame:
    """As ``blocked_carry``, but only groups of more than ``long_group`` rows are cut into blocks.

    Blocks of a short group hold a few rows each, so their summaries would be
    nearly as large as the rows. The keys are counted first; the input should
    be cheap to read again.
    """
    df = df.where(reduce(and_, (F.col(k).isNotNull() for k in keys)))
    sizes = df.groupBy(*keys).count()

    def whole(rows: DataFrame) -> DataFrame:
        # Rows without a block come before all others, whichever the direction, and are left out.
        placed = [block.isNull() if descending else block.isNotNull(), *order]
        return carry_whole(rows, keys, placed, values, exclusive, descending).where(block.isNotNull())

    if (sizes.agg(F.max("count")).first()[0] or 0) <= long_group:
        return whole(df)
    long = F.broadcast(sizes.where(F.col("count") > long_group).select(*keys))
    short = whole(df.join(long, keys, "left_anti"))
    cut = materialize(df.join(long, keys, "left_semi"))
    return short.unionByName(blocked_carry(cut, keys, block, order, values, exclusive, descending))
