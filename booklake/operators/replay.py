"""Order-book replay: the book state of each side after every applied event.

The replay is a sequential fold: what a position means depends on every
earlier event of the side. The plan is:

1. attach snapshot images to the STARTED rows only (a small join);
2. hash-partition by session, number each session's events and route them to
   their sides, all in one shuffle;
3. fold each side with ``mapInArrow``. The fold holds one book at a time and
   emits Arrow batches of bounded size, so books stream instead of being
   materialised. A session's books come from one task and make one file.

A session too long for one task is replayed twice. A snapshot reset (a STARTED
event whose ts has snapshot rows) clears both sides, so its sides split into
independent *segments* at their resets. The first pass goes over the segments in
parallel and writes no books: it keeps the applied events, cut into parts that
each start with the book so far (``book_history``). The parts are then expanded
in parallel, so a session without resets still spreads over many tasks.

Book rows hold original order ids; a hole is a NULL element; trailing holes
are trimmed and an empty side is [].
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from booklake.operators import bookfold
from booklake.operators.bookfold import ReplayError, fold_batches, fold_history
from booklake.operators.events import nan_to_null, normalize_events, open_sessions, route_sides
from booklake.operators.scans import blocked_running
from booklake.session import SESSION_KEYS, materialize
from booklake.sources.schemas import ORDER_BOOK, SNAPSHOT_ORDER

K = list(SESSION_KEYS)
SEGMENT_KEYS = [*K, "book_side", "_seg"]
# The order in which books are stored, so that writing them needs no other sort.
FILE_ORDER = ["trade_date", "symbol", "book_side", "_seg", "i"]

# A session with more events is replayed twice, so that it spreads over tasks. One task applies this many in about half a minute.
LONG_SESSION = 1 << 21
# Events that one task replays on average, or fewer, and applied events in a part of a long session.
TASK_EVENTS = 1 << 17

# Executors receive the fold by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(bookfold)

__all__ = ["Replay", "ReplayError", "book_history", "build_order_book", "expand_history", "replay", "replay_input"]


def snapshot_keys(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("symbol", "ts").distinct()


def sequenced_with_segments(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events with the ordinal ``i`` and per-side reset counts ``_seg_bid``, ``_seg_ask``.

    A reset is a STARTED event whose (symbol, ts) has snapshot rows; it
    counts for the sides its event is routed to, and it opens the segment it
    belongs to. Ordinals and reset counts are running sums over the session
    computed block by block, so a very large session is numbered in parallel.
    """
    started = F.coalesce(F.col("event_type") == "STARTED", F.lit(False))
    with_snap = snapshot_keys(snapshots).withColumn("_has_snap", F.lit(True))
    # Only STARTED rows (a few per session) meet the snapshot keys.
    flagged = (
        events.where(started)
        .join(with_snap, ["symbol", "ts"], "left")
        .unionByName(events.where(~started).withColumn("_has_snap", F.lit(None).cast("boolean")))
    )
    reset = started & F.coalesce(F.col("_has_snap"), F.lit(False))
    side = F.coalesce(F.col("side"), F.lit(""))
    seq = blocked_running(
        flagged,
        K,
        ["id"],
        {"_seg_bid": reset & (side != "A"), "_seg_ask": reset & (side != "B")},
    )
    return seq.drop("_has_snap")


def side_images(snapshots: DataFrame) -> DataFrame:
    """For every (symbol, ts) with snapshot rows, the images of both sides, ``bid`` and ``ask``.

    The side without rows gets [], so the STARTED event still clears it.
    Rows are sorted by position then message; when a position repeats, the
    row of the highest message comes last and wins when loaded.
    """
    row = F.struct(
        F.col("position").cast("int").alias("position"),
        nan_to_null("price"),
        F.col("quantity").cast("long").alias("quantity"),
        F.col("broker").cast("int").alias("broker"),
        F.col("order_id").cast("long").alias("order_id"),
        F.col("msg_seq_num").cast("long").alias("msg_seq_num"),
    )
    key = F.struct(F.col("position"), F.col("msg_seq_num"), row.alias("row"))

    def side_list(code: str):
        picked = F.collect_list(F.when(F.col("side") == code, key))
        return F.transform(F.sort_array(picked), lambda x: x["row"])

    images = snapshots.groupBy("symbol", "ts").agg(side_list("B").alias("bid"), side_list("A").alias("ask"))
    return images.select("symbol", "ts", *[F.col(side).cast(F.ArrayType(SNAPSHOT_ORDER)).alias(side) for side in ("bid", "ask")])


def with_images(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events with the images ``bid`` and ``ask`` on the STARTED rows that have a snapshot."""
    started = F.coalesce(F.col("event_type") == "STARTED", F.lit(False))
    # Only STARTED rows (a few per session) meet the snapshots.
    resets = events.where(started).join(side_images(snapshots), ["symbol", "ts"], "left")
    return resets.unionByName(events.where(~started), allowMissingColumns=True)


def side_events(events: DataFrame, seg: Column) -> DataFrame:
    """Numbered events with images as rows of the sides that they apply to."""
    routed = route_sides(events.where(F.col("event_type").isNotNull()))
    snap = F.when(F.col("book_side") == "bid", F.col("bid")).otherwise(F.col("ask")).alias("snap")
    columns = ["i", "ts", "msg_seq_num", "event_type", "position", "price", "quantity", "broker", "order_id"]
    return routed.select(*K, "book_side", seg.cast("long").alias("_seg"), *columns, snap)


def replay_input(events: DataFrame, snapshots: DataFrame, tasks: int | None = None) -> DataFrame:
    """Side events with snapshot images, sorted for the fold, each session whole in one task."""
    columns = [*K, "id", "ts", "msg_seq_num", "event_type", "side", "position", "price", "quantity", "broker", "order_id"]
    dealt = with_images(events.select(*columns), snapshots).repartition(tasks or _tasks(events), *K)
    numbered = dealt.withColumn("i", F.row_number().over(Window.partitionBy(*K).orderBy("id")).cast("long") - 1)
    return side_events(numbered, F.lit(0)).sortWithinPartitions(*FILE_ORDER)


def segment_input(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As ``replay_input``, but each segment of a session may go to another task."""
    seq = with_images(sequenced_with_segments(events, snapshots), snapshots)
    return sorted_segments(side_events(seq, F.when(F.col("book_side") == "bid", F.col("_seg_bid")).otherwise(F.col("_seg_ask"))))


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def sorted_segments(stream: DataFrame) -> DataFrame:
    """Rows dealt by session, side and segment, in the order of their events."""
    # The fold is CPU-bound Python: keep the configured parallelism instead of
    # letting adaptive execution coalesce small shuffles into one task.
    return stream.repartition(_tasks(stream), *SEGMENT_KEYS).sortWithinPartitions(*FILE_ORDER)


def split_sessions(events: DataFrame, long_session: int) -> tuple[DataFrame, int, DataFrame | None]:
    """Events of the open sessions that one task can take whole, the tasks to deal them to, and those of longer sessions."""
    # One row per session, stored so that the events are gone over once for it.
    sizes = materialize(open_sessions(events))
    total, most = sizes.agg(F.sum("events"), F.max("events")).first()
    tasks = max(_tasks(events), (total or 0) // TASK_EVENTS + 1)

    def of(sessions: DataFrame) -> DataFrame:
        return events.join(F.broadcast(sessions.select(*K)), K, "left_semi")

    if (most or 0) <= long_session:
        return of(sizes), tasks, None
    is_long = F.col("events") > long_session
    return of(sizes.where(~is_long)), tasks, of(sizes.where(is_long))


def _fold(stream: DataFrame, view: Callable | None = None, schema: T.StructType = ORDER_BOOK, apart: bool = False) -> DataFrame:
    if view is None:
        return stream.mapInArrow(fold_batches, schema)
    return stream.mapInArrow(lambda batches: fold_batches(batches, view=view, apart=apart), schema)


def _history(stream: DataFrame, every: int) -> DataFrame:
    return stream.mapInArrow(lambda batches: fold_history(batches, every), stream.schema)


def book_history(events: DataFrame, snapshots: DataFrame, every: int, long_session: int = LONG_SESSION) -> DataFrame:
    """The applied events of each open session's sides in parts of ``every`` events.

    Parts are numbered by ``_seg`` and can be replayed one by one, since each
    starts with the book so far or with an empty one. Between these books
    only the changes are kept, so a history is far smaller than all books.
    """
    whole, tasks, long = split_sessions(events, long_session)
    history = _history(replay_input(whole, snapshots, tasks), every)
    return history if long is None else history.unionByName(_history(segment_input(long, snapshots), every))


def expand_history(history: DataFrame, view: Callable | None = None, schema: T.StructType = ORDER_BOOK, apart: bool = False) -> DataFrame:
    """Book rows of the parts of a history, or of its ``wanted`` events if it has such a column."""
    return _fold(sorted_segments(history), view, schema, apart)


@dataclass(frozen=True)
class Replay:
    """The order books of every open session, before they are made.

    Whole books are large, and most uses need a small part of each. ``through``
    takes this part in the task that replays the session, so that the books
    never leave it.
    """

    incrementals: DataFrame
    snapshots: DataFrame
    long_session: int = LONG_SESSION
    views: tuple[Callable, ...] = ()
    schema: T.StructType = ORDER_BOOK

    def through(self, view: Callable, schema: T.StructType) -> Replay:
        """The replay with ``view`` applied to each Arrow batch of its rows, which gives rows of ``schema``.

        Rows of one side in a batch follow each other without a gap.
        """
        return replace(self, views=(*self.views, view), schema=schema)

    def parts(self) -> tuple[DataFrame, int, DataFrame | None]:
        """Rows of the sessions that one task can take whole, the tasks to deal them to, and rows of longer sessions."""
        views = self.views
        view = (lambda books: reduce(lambda rows, take: take(rows), views, books)) if views else None
        whole, tasks, long = split_sessions(normalize_events(self.incrementals), self.long_session)
        books = _fold(replay_input(whole, self.snapshots, tasks), view, self.schema)
        if long is None:
            return books, tasks, None
        parts = materialize(_history(segment_input(long, self.snapshots), min(self.long_session, TASK_EVENTS)))
        return books, tasks, expand_history(parts, view, self.schema, apart=True)

    def rows(self) -> DataFrame:
        books, _, long = self.parts()
        return books if long is None else books.unionByName(long)


def build_order_book(incrementals: DataFrame, snapshots: DataFrame, long_session: int = LONG_SESSION) -> DataFrame:
    """Order books of every open session: one row per side per applied event.

    Columns: symbol, trade_date, book_side, inc_code (the event ordinal),
    ts, msg_seq_num, event_type, orders. Sessions of more than
    ``long_session`` events are replayed in parts.
    """
    return Replay(incrementals, snapshots, long_session).rows()


def skipped_events(events: DataFrame, order_book: DataFrame) -> DataFrame:
    """Sequenced events of replayed sessions that produced no book row on either side.

    ``events`` carry the ordinal ``i`` (``prepared_events``) and are limited
    to the sessions that were replayed; an anti join on (session, i) finds
    the events the replay skipped because they share a snapshot's message.
    """
    emitted = order_book.select(*K, F.col("inc_code").alias("i"))
    return events.join(emitted, [*K, "i"], "left_anti").select(*K, "i", "id", "msg_seq_num", "event_type")


def attach_events(order_book: DataFrame, events: DataFrame) -> DataFrame:
    """Every book row with the columns of the event that produced it (same session, i = inc_code)."""
    ev = events.select(
        *K,
        F.col("i").alias("inc_code"),
        "id",
        "side",
        "position",
        nan_to_null("price"),
        "quantity",
        "broker",
        "order_id",
        "status",
    )
    rows = order_book.select(*K, "book_side", "inc_code")
    return rows.join(ev, [*K, "inc_code"], "inner").select(
        *K, "book_side", "inc_code", "id", "side", "position", "price", "quantity", "broker", "order_id", "status"
    )
