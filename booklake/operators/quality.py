"""Book integrity checks: every violating row, not just the first.

The checks look at one row of a level book or of quotes at a time, so they
need no shuffle.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booklake.operators import levelruns
from booklake.operators.levelruns import check_rows
from booklake.operators.replay import Replay

BOOK_KEY = ["symbol", "trade_date", "book_side", "inc_code"]

# Executors receive the checks by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(levelruns)


def check_spread(quote_rows: DataFrame) -> DataFrame:
    """Quote rows that are locked or crossed (ask - bid <= 0) while the ask is not empty."""
    spread = F.col("ask_price") - F.col("bid_price")
    bad = (
        F.col("ask_price").isNotNull()
        & F.col("bid_price").isNotNull()
        & (F.col("ask_price") != F.lit(0.0))
        & (spread <= F.lit(0.0))
    )
    return quote_rows.where(bad).select(*BOOK_KEY, spread.alias("spread"))


def with_checks(level_book: DataFrame | Replay) -> DataFrame:
    """``level_book`` with the outcome of its row checks as ``out_of_order`` and ``holed``.

    Of the levels only the first is kept. A replay is checked where its books are made.
    """
    checks = [T.StructField(name, T.BooleanType()) for name in ("out_of_order", "holed")]
    schema = T.StructType([*level_book.schema.fields, *checks])
    if isinstance(level_book, Replay):
        return level_book.through(check_rows, schema).rows()
    return level_book.mapInArrow(lambda batches: map(check_rows, batches), schema)


def check_price_order(level_book: DataFrame | Replay) -> DataFrame:
    """Level-book rows whose prices before the first empty level are out of order.

    Bids must not rise and asks must not fall with depth; the deepest level
    is compared too and NULL prices are skipped.
    """
    return with_checks(level_book).where("out_of_order").select(*BOOK_KEY)


def check_book_holes(level_book: DataFrame | Replay) -> DataFrame:
    """Level-book rows with a non-zero price at any depth after the first empty level."""
    return with_checks(level_book).where("holed").select(*BOOK_KEY)


def book_integrity_report(quote_rows: DataFrame, checked: DataFrame) -> DataFrame:
    """Violations of all three checks, tagged 'spread', 'price_order' or 'hole'.

    ``checked`` is a level book after ``with_checks``; its levels are not read.
    """
    spread = check_spread(quote_rows).select(F.lit("spread").alias("check"), *BOOK_KEY)
    order = checked.where("out_of_order").select(F.lit("price_order").alias("check"), *BOOK_KEY)
    holes = checked.where("holed").select(F.lit("hole").alias("check"), *BOOK_KEY)
    return spread.unionByName(order).unionByName(holes)
