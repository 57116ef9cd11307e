"""The sequential fold behind the order-book replay.

This module runs inside Python workers. It imports nothing from the package,
so the replay can ship it to executors by value and a cluster does not need
the package installed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

# Output columns of a book row, in order.
BOOK_COLUMNS = ["symbol", "trade_date", "book_side", "inc_code", "ts", "msg_seq_num", "event_type", "orders"]

_ORDER_FIELDS = [
    pa.field("price", pa.float64()),
    pa.field("quantity", pa.int64()),
    pa.field("broker", pa.int32()),
    pa.field("order_id", pa.int64()),
]


# Event type of a row that is no event but holds a side's book, to continue a replay from.
SAVED_STATE = "(saved state)"


class ReplayError(ValueError):
    """An event addresses a slot that cannot exist (position below 1)."""


class Side:
    """One side's book: its orders, best first, and None for a hole.

    An order may be any object; the fold below uses numbers.
    """

    __slots__ = ("slots", "ignored")

    def __init__(self, orders=(), ignored=None):
        """A book that continues from its ``slots`` and the message that its latest snapshot came with."""
        self.slots = list(orders)
        self.ignored = ignored

    def trim(self):
        slots = self.slots
        while slots and slots[-1] is None:
            slots.pop()

    def put(self, idx: int, order):
        slots = self.slots
        if idx >= len(slots):
            slots += [None] * (idx + 1 - len(slots))
        slots[idx] = order

    def insert(self, idx: int, order):
        if idx < len(self.slots) and self.slots[idx] is not None:
            self.slots.insert(idx, order)
        else:
            self.put(idx, order)

    def delete(self, idx: int):
        if idx < len(self.slots):
            del self.slots[idx]
            self.trim()

    def drop_top(self, count: int):
        if count > 0:
            del self.slots[:count]
            self.trim()

    def load(self, snap):
        self.slots = []
        for position, order in snap or ():
            pos = 1 if position is None else position
            if pos < 1:
                raise ReplayError(f"snapshot order at position {pos}")
            self.put(pos - 1, order)

    def apply(self, event_type: str, message, position, order, snap, i: int) -> bool:
        """Take one event; False if it is skipped because it shares the message of the latest snapshot.

        ``snap`` holds the (position, order) pairs of the side's snapshot, if there is one.
        """
        if event_type == "STARTED":
            if snap is not None:
                self.load(snap)
                self.ignored = message
        elif event_type == SAVED_STATE:
            self.load(snap)
        elif event_type != "STATUS" and self.ignored is not None and message == self.ignored:
            return False
        elif event_type == "INSERT":
            self.insert(_position(position, event_type, i) - 1, order)
        elif event_type == "DELETE":
            self.delete(_position(position, event_type, i) - 1)
        elif event_type == "CHANGE":
            self.put(_position(position, event_type, i) - 1, order)
        elif event_type == "DELETE_FROM":
            self.drop_top(1 if position is None else int(position))
        elif event_type == "DELETE_THRU":
            self.slots = []
        return True


def _position(value, event_type: str, i: int) -> int:
    pos = 1 if value is None else int(value)
    if pos < 1:
        raise ReplayError(f"{event_type} at position {pos} (event ordinal {i})")
    return pos


# Largest number of order slots gathered before an output batch is sent, so
# a deep book never makes one output batch (and its Python lists) huge.
MAX_SLOTS_PER_BATCH = 1 << 20


class EventBatch:
    """A batch of sorted events and every order that a book can hold while they are applied.

    Orders are numbered: first those of the book that the batch before left
    (``held``), then the events' own, then those of snapshots. Books hold these
    numbers, and Arrow looks up the orders of many books at once.
    """

    def __init__(self, rb: pa.RecordBatch, side: Side, before: EventBatch | None):
        self.rb = rb
        held = before.look_up(side.slots) if before else pa.array([], pa.struct(_ORDER_FIELDS))
        side.slots = [None if order is None else at for at, order in enumerate(side.slots)]
        own = _orders([rb.column(f.name) for f in _ORDER_FIELDS])
        snap = rb.column("snap")
        rows = snap.flatten()
        fields = dict(zip((f.name for f in rows.type), rows.flatten()))
        self.orders = pa.concat_arrays([held, own, _orders([fields[f.name] for f in _ORDER_FIELDS])])
        self.own = range(len(held), len(held) + len(own))
        pairs = list(zip(fields["position"].to_pylist(), range(len(held) + len(own), len(self.orders))))
        self.snaps, at = {}, 0
        for r, size in enumerate(pc.list_value_length(snap).to_pylist()) if snap.null_count < len(snap) else ():
            if size is not None:
                self.snaps[r] = pairs[at : at + size]
                at += size

    def look_up(self, numbers: list) -> pa.StructArray:
        return self.orders.take(pa.array(numbers, pa.int64()))

    def events(self) -> Iterator[tuple]:
        """(key of the book, event type, message, position, order, snapshot, ordinal) of each event."""
        column = lambda name: _values(self.rb.column(name))
        keys = zip(column("symbol"), _values(self.rb.column("trade_date").cast(pa.int32())), column("book_side"), column("_seg"))
        snaps = map(self.snaps.get, range(self.rb.num_rows))
        # An event without a position means the first one.
        positions = _values(self.rb.column("position").fill_null(1))
        return zip(keys, column("event_type"), column("msg_seq_num"), positions, self.own, snaps, column("i"))

    def books(self, keep: list[int], offsets: list[int], slots: list) -> pa.RecordBatch:
        """Book rows of the events ``keep``, whose orders are the ``slots`` between the ``offsets``."""
        columns = ["symbol", "trade_date", "book_side", "i", "ts", "msg_seq_num", "event_type"]
        events = self.rb.select(columns).take(pa.array(keep, pa.int64()))
        orders = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.look_up(slots))
        return pa.RecordBatch.from_arrays([*events.columns, orders], names=BOOK_COLUMNS)


def _values(column: pa.Array) -> list:
    """The column as a list, made from its few different texts or from plain numbers, which is far faster than value by value."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        coded = column.dictionary_encode()
        texts = [*coded.dictionary.to_pylist(), None]
        return [texts[code] for code in coded.indices.fill_null(len(texts) - 1).to_numpy().tolist()]
    return column.to_pylist() if column.null_count else column.to_numpy().tolist()


def _orders(columns: list[pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays([c.cast(f.type) for c, f in zip(columns, _ORDER_FIELDS)], fields=_ORDER_FIELDS)


def fold_batches(
    batches: Iterator[pa.RecordBatch],
    max_slots: int = MAX_SLOTS_PER_BATCH,
    view: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda books: books,
    apart: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Fold sorted events into book rows, carrying the book across batches.

    Output batches are what ``view`` makes of at most about ``max_slots`` order
    slots; ``apart`` keeps different segments in different batches. A column
    ``wanted``, if there is one, chooses the events whose books are given.
    """
    key, side, batch = None, Side(), None
    for rb in batches:
        batch = EventBatch(rb, side, batch)
        wanted = rb.column("wanted").to_pylist() if "wanted" in rb.schema.names else None
        keep, offsets, slots = [], [0], []
        for r, (k, event_type, message, position, order, snap, i) in enumerate(batch.events()):
            if k != key:
                if apart and keep:
                    yield view(batch.books(keep, offsets, slots))
                    keep, offsets, slots = [], [0], []
                key, side = k, Side()
            if not side.apply(event_type, message, position, order, snap, i):
                continue
            if event_type == SAVED_STATE or (wanted is not None and not wanted[r]):
                continue
            keep.append(r)
            slots += side.slots
            offsets.append(len(slots))
            if len(slots) >= max_slots:
                yield view(batch.books(keep, offsets, slots))
                keep, offsets, slots = [], [0], []
        if keep:
            yield view(batch.books(keep, offsets, slots))


def fold_history(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    """The applied ones of sorted events, cut into parts of ``every`` events that can be replayed one by one.

    A part is named by the ordinal of its first event in ``_seg``. Each part
    but the first of a segment starts with a row that holds the book so far.
    """
    key, side, batch, taken, part = None, Side(), None, 0, 0
    for rb in batches:
        batch = EventBatch(rb, side, batch)
        keep, parts = [], []
        starts, offsets, positions, held = [], [0], [], []
        for r, (k, event_type, message, position, order, snap, i) in enumerate(batch.events()):
            if k != key:
                key, side, taken, part = k, Side(), 0, i
            before = list(side.slots) if taken == every else None
            if not side.apply(event_type, message, position, order, snap, i):
                continue
            if before is not None:
                taken, part = 0, i
                starts.append(r)
                positions += [at for at, o in enumerate(before, 1) if o is not None]
                held += [o for o in before if o is not None]
                offsets.append(len(held))
            taken += 1
            keep.append(r)
            parts.append(part)
        names, schema = rb.schema.names, rb.schema
        events = rb.take(pa.array(keep, pa.int64()))
        yield events.set_column(names.index("_seg"), schema.field("_seg"), pa.array(parts, pa.int64()))
        if starts:
            first = rb.take(pa.array(starts, pa.int64()))
            of = schema.field("snap").type
            fields = dict(zip((f.name for f in _ORDER_FIELDS), batch.look_up(held).flatten())) | {"position": pa.array(positions, pa.int32())}
            rows = [fields[f.name] if f.name in fields else pa.nulls(len(held), f.type) for f in of.value_type]
            books = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(rows, fields=list(of.value_type)), type=of)
            blank = {"event_type": pa.array([SAVED_STATE] * len(starts)), "snap": books, "_seg": first.column("i"), "i": pc.subtract(first.column("i"), 1)}
            yield pa.RecordBatch.from_arrays([blank.get(name, first.column(name)).cast(schema.field(name).type) for name in names], schema=schema)
