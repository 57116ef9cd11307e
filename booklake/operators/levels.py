"""Level books: order-book rows collapsed into price levels.

Levels are found for a batch of rows at a time; no shuffle. Those of a replay
are found where its books are made.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booklake.operators import levelruns
from booklake.operators.levelruns import level_rows, levels_of
from booklake.operators.replay import Replay
from booklake.sources.schemas import LEVEL, ORDER_BOOK

BOOK_KEY = ["symbol", "trade_date", "book_side", "inc_code"]
LEVEL_BOOK = T.StructType([*ORDER_BOOK.fields[:-1], T.StructField("levels", T.ArrayType(LEVEL))])
# Levels of a book row that are kept unless more or fewer are asked for.
MAX_LEVELS = 100

# Executors receive the work on whole batches by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(levelruns)


def levels_expr(orders: str = "orders", max_levels: int | None = MAX_LEVELS) -> Column:
    """Levels of an order array column.

    A level is a maximal run of adjacent slots with equal non-NULL price; a
    run of holes is one level (0.0, 0, 0, 0); an order with NULL price is a
    level of its own with level_len 1. A level has the run's price, summed
    quantity (NULL only if all its quantities are) and first broker;
    level_len counts the slots of that price in
    the whole row. Only the first ``max_levels`` levels are built; truncation
    counts levels, not slots.
    """
    collapse = F.arrow_udf(lambda rows: levels_of(rows, max_levels), T.ArrayType(LEVEL))
    return collapse(F.col(orders))


def build_level_book(order_book: DataFrame | Replay, max_levels: int = MAX_LEVELS) -> DataFrame | Replay:
    """One level-book row per order-book row, same key, ts, message and event type.

    A replay stays one: its levels are found where its books are made.
    """
    if isinstance(order_book, Replay):
        return order_book.through(lambda books: level_rows(books, max_levels), LEVEL_BOOK)
    return order_book.select(
        *BOOK_KEY,
        "ts",
        "msg_seq_num",
        "event_type",
        levels_expr("orders", max_levels).alias("levels"),
    )


def depth_prices(levels: str, n: int) -> Column:
    """Prices of levels 0..n-1, 0.0 where the row has no such level."""
    return F.expr(
        f"transform(sequence(0, {int(n) - 1}), j -> CASE WHEN j < size({levels}) THEN get({levels}, j).price "
        "ELSE CAST(0.0 AS DOUBLE) END)"
    )


def depth_quantities(levels: str, n: int) -> Column:
    """Quantities of levels 0..n-1, 0 where the row has no such level."""
    return F.expr(
        f"transform(sequence(0, {int(n) - 1}), j -> CASE WHEN j < size({levels}) THEN get({levels}, j).quantity "
        "ELSE CAST(0 AS BIGINT) END)"
    )


def project_depth(level_book: DataFrame, n: int = 10) -> DataFrame:
    """Top-``n`` level prices and quantities of each level-book row, padded with zeros."""
    return level_book.select(
        *BOOK_KEY,
        depth_prices("levels", n).alias("prices"),
        depth_quantities("levels", n).alias("quantities"),
    )
